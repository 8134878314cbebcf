"""Main text of web pages, with site-wide boilerplate found from a style tree per host.

Pages of a host are merged into one tree of page elements.  A branch matters if its content
varies over the pages: for each node the entropy of its contents, relative to the pages that
have it, tells menus and notices (the same everywhere) from articles.  A single block that
most pages repeat goes too, even where its branch also holds the article.  Branches that the
markup itself names as navigation, adverts, comments and the like go as well, unless they hold
the article.  Article and main elements decide only on hosts with too few pages for a tree.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.common import stage

# A tag that isn't closed ends where the next one begins.
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)"
                   r"|<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*'|[\"'])*+)(?:>|(?=<)|\Z)", re.S)
ATTRIBUTE = re.compile(r"(?<![\w-])(class|id|role|hidden|aria-hidden)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?", re.I)
# Elements whose content is never page text.
RAW = {"script", "style", "noscript", "template", "iframe", "textarea", "title", "xmp", "noembed", "noframes"}
SILENT = RAW | {"head", "svg", "math", "canvas", "object", "audio", "video", "select", "button", "datalist"}
# Elements that are not part of an article.
ASIDE = {"nav", "footer", "aside", "form", "menu", "dialog", "header"}
# Elements that don't end a line of text.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
          "var", "wbr", "img"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# A new start tag of the key ends an open element of these names.
ENDS = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
        "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
# Words in class, id and role values that name a part outside the article.
ROLE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "sponsor", "sponsored", "promo", "banner", "popup",
    "modal", "nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "header", "masthead", "footer", "sidebar",
    "aside", "widget", "related", "share", "sharing", "social", "comment", "comments", "disqus", "reply", "replies",
    "cookie", "cookies", "consent", "gdpr", "notice", "notices", "newsletter", "subscribe", "signup", "login", "search",
    "copyright", "legal", "pagination", "pager", "skip", "toolbar", "contentinfo", "complementary", "form"}
COMMENT_WORDS = {"comment", "comments", "reply", "replies"}
HEADINGS = {"header", "masthead"}  # inside an article they hold its title
LEAST_PAGES = 8      # a host with fewer pages says nothing about what repeats
IMPORTANCE = 0.2     # branches below this entropy are boilerplate
REPEATED = 0.5       # and so are blocks on more than this share of the pages that have their branch
ROOT = "/"           # stands for the whole page; no branch has this path


def _named_aside(tag: str, attributes: str, inside: bool) -> tuple[bool, bool]:
    """Whether an element is hidden, and whether its names say that it stands beside the article."""
    named = False
    words = COMMENT_WORDS if tag == "article" else ROLE_WORDS - HEADINGS if inside else ROLE_WORDS
    for name, *values in ATTRIBUTE.findall(attributes):
        value = "".join(values).lower()
        if name.lower() in ("hidden", "aria-hidden"):
            if name.lower() == "hidden" or value == "true":
                return True, True
        elif tag not in ("body", "html", "main") and words & set(re.split(r"[^a-z]+", value)):
            named = True
    return False, named


def text_blocks(page: str) -> list[tuple[str, str, bool]]:
    """Text blocks in page order: (branch of the enclosing elements, text, inside an article).

    White space inside a block becomes one space.  Blocks without text are left out, and so
    are those in elements whose tag or names say that they stand beside the article.  Names can
    mislead: an element that holds an article or main element, or most of a page without any, stays.
    The time grows with the length of the page, whatever tags are left open.
    """
    out: list[tuple[str, str, bool, int]] = []
    held: list[str] = []
    # Open elements that are not inline: name, branch, whether silent, whether in an article, last aside around it.
    stack: list[tuple[str, str, bool, bool, int]] = [("", "", False, False, 0)]
    opened: Counter[str] = Counter()
    around, sizes, holds = [0], [0], [False]    # for each aside: the one around it, its text, whether an article is in it

    def close_block() -> None:
        if held:
            text = " ".join(html.unescape("".join(held)).split())
            held.clear()
            if text:
                _, branch, _, inside, aside = stack[-1]
                out.append((branch, text, inside, aside))
                sizes[aside] += len(text)

    def leave(k: int) -> None:
        opened.subtract(x[0] for x in stack[k:])
        del stack[k:]

    at, size = 0, len(page)
    while at < size:
        m = TOKEN.search(page, at)
        if not m:
            if not stack[-1][2]:
                held.append(page[at:])
            break
        if m.start() > at and not stack[-1][2]:
            held.append(page[at:m.start()])
        at = m.end()
        if m[2] is None:
            continue
        tag = m[2].lower()
        if m[1]:
            if tag in INLINE and not opened[tag]:
                continue
            close_block()
            if opened[tag]:
                for k in range(len(stack) - 1, 0, -1):
                    if stack[k][0] == tag:
                        leave(k)
                        break
                    if tag in ("p", "li") and stack[k][0] in ("article", "main", "table", "section", "div", "nav", "footer", "aside", "header"):
                        break
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else size
            close_block()
            continue
        hidden, named = _named_aside(tag, m[3], stack[-1][3]) if m[3] else (False, False)
        if tag in INLINE and not named:
            continue
        close_block()
        if tag in EMPTY:
            continue
        while len(stack) > 1 and (stack[-1][0] == "p" and tag not in INLINE or stack[-1][0] in ENDS.get(tag, ())):
            leave(len(stack) - 1)
        _, branch, off, inside, aside = stack[-1]
        article = tag in ("article", "main") and not named
        holds[aside] |= article
        if named or tag in ASIDE and not (tag == "header" and inside):
            around.append(aside)
            sizes.append(0)
            holds.append(False)
            aside = len(around) - 1
        kind = " ".join(sorted(re.findall(r"[a-z_-]+", "".join(v for n, *vs in ATTRIBUTE.findall(m[3]) for v in vs
                                                                if n.lower() == "class").lower()))) if m[3] else ""
        stack.append((tag, xxhash.xxh3_64_hexdigest(f"{branch}/{tag}.{kind}"), off or hidden or tag in SILENT, inside or article, aside))
        opened[tag] += 1
    close_block()
    for k in range(len(around) - 1, 0, -1):
        sizes[around[k]] += sizes[k]
        holds[around[k]] |= holds[k]
    beside = [False]
    for k in range(1, len(around)):
        misnamed = holds[k] or not holds[0] and 2 * sizes[k] > sizes[0]
        beside.append(beside[around[k]] or not misnamed)
    return [(branch, text, inside) for branch, text, inside, aside in out if not beside[aside]]


def page_host(url: str) -> Column:
    """Lower-case host of a page address without a leading www; empty if there is none."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^\s*(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.regexp_replace(F.lower(host), r"^www\.", "")


def _hash(*parts: str) -> int:
    """Signed 64-bit hash of a branch (its path) or of a block (its path and text)."""
    return xxhash.xxh3_64_intdigest("\n".join(parts)) - 2 ** 63


def site_boilerplate(pages: DataFrame) -> DataFrame:
    """For each ``host`` with enough pages, the hashes (``low``) of what its pages repeat.

    These are branches whose content hardly varies, and blocks that most pages with the
    branch have.  Importance is the entropy of a branch's contents over the pages that have
    it, divided by its largest possible value.  Counts are summed per (host, branch,
    content), so a host that holds most pages is spread over all tasks.
    """
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for host, page in zip(frame["host"], frame["html"]):
                found: dict[str, list[str]] = {ROOT: [""]}
                for path, text, _ in text_blocks(page):
                    found.setdefault(path, []).append(text)
                for path, texts in found.items():
                    branch = _hash(path)
                    rows.append((host, branch, _hash(path, *texts), 1, int(len(texts) == 1)))
                    if len(texts) > 1:
                        rows += [(host, branch, _hash(path, t), 0, 1) for t in set(texts)]
            yield pd.DataFrame(rows, columns=["host", "branch", "content", "whole", "block"]).astype(
                {"branch": "int64", "content": "int64", "whole": "int64", "block": "int64"})

    seen = stage(pages.select(page_host("url").alias("host"), "html").where("host != '' AND html != ''")
                 .mapInPandas(count, "host string, branch long, content long, whole long, block long")
                 .groupBy("host", "branch", "content").agg(F.sum("whole").alias("whole"), F.sum("block").alias("block")), "site-text")
    branches = (seen.where("whole > 0").groupBy("host", "branch")
                .agg(F.sum("whole").alias("pages"), F.sum(F.col("whole") * F.ln("whole")).alias("nln"))
                .where(F.col("pages") >= LEAST_PAGES))
    # The root has the same content on every page, so each host with enough pages has a row.
    low = branches.where((F.ln("pages") - F.col("nln") / F.col("pages")) / F.ln("pages") < IMPORTANCE).select("host", "branch")
    repeated = (seen.where(F.col("block") > REPEATED * LEAST_PAGES).join(branches, ["host", "branch"])
                .where(F.col("block") > REPEATED * F.col("pages")).select("host", "content"))
    return low.union(repeated).groupBy("host").agg(F.collect_set("branch").alias("low"))


def _main_text(page: str | None, low: np.ndarray | None) -> str:
    blocks = text_blocks(page) if page else []
    if low is not None:
        gone = set(low.tolist())
        kept = [t for p, t, _ in blocks if _hash(p) not in gone and _hash(p, t) not in gone]
        if kept:
            return " ".join(kept)
    return " ".join([t for _, t, inside in blocks if inside] or [t for _, t, _ in blocks])


def extract_main_text(pages: DataFrame, key: str = "page_id") -> DataFrame:
    """The article text of every page: the key, ``url``, ``text`` and ``n_chars``.

    Reads columns ``url`` and ``html``.  A null or empty page has an empty text.  Where site
    statistics are missing or would remove all of a page, its article and main elements are
    taken, or all of it if it has none.
    """
    low = stage(site_boilerplate(pages), "site-text")
    kind = pages.schema[key].dataType.simpleString()

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = list(map(_main_text, frame["html"], frame["low"]))
            yield pd.DataFrame({"key": frame["key"], "url": frame["url"], "text": texts, "n_chars": list(map(len, texts))})

    rows = pages.select(F.col(key).alias("key"), "url", "html").withColumn("host", page_host("url")).join(low, "host", "left")
    return (rows.select("key", "url", "html", "low")
            .mapInPandas(run, f"key {kind}, url string, text string, n_chars long").withColumnRenamed("key", key))
