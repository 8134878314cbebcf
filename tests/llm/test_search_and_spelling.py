"""Ranked search and spelling variants against brute force."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd

from storelens.llm import lexical_search, spelling_variants

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def ranked(docs, items, k):
    counts = {d: Counter(TERM.findall(ascii_lower(t or ""))) for d, t in docs}
    size = {d: c.total() for d, c in counts.items()}
    n, total = sum(v > 0 for v in size.values()), sum(size.values())
    df = Counter(t for c in counts.values() for t in c)
    asked = defaultdict(set)
    for i, text in items:
        asked[i] |= set(TERM.findall(ascii_lower(text or "")))
    out = set()
    for i, terms in asked.items():
        scores = []
        for d, c in counts.items():
            m = 10 + 90 * size[d] * n // max(total, 1)
            s = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                    for t in terms if c[t])
            scores += [(-s, d)] if s > 0 else []
        out |= {(i, r, d, -s) for r, (s, d) in enumerate(sorted(scores)[:k], 1)}
    return out


def test_search_equals_scoring_every_document(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(60)] + ["É", "é", "漢字", "Ab9", "ab9"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, rng.choice([" ", "-", ", "]).join(rng.choices(words, weights, k=rng.choice([1, 3, 3, 10, 10, 40])))) for i in range(1500)]
    docs += [(2000 + i, "w1 w2 w3") for i in range(30)] + [(3000, None), (3001, ""), (3002, "?! \x7f"), (3003, "w5 " * 20000)]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(1, 12)))) for i in range(40)]
    items += [(3, "w7 w7 w50"), (90, None), (91, "..."), (92, "unseen"), (None, "w1")]
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "0 AS score", "1 AS length").repartition(5)
    index = lexical_search.build_index(table)
    asked = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "0 AS rank")
    got = [tuple(r) for r in lexical_search.search(index, asked, 7).collect()]
    assert len(got) == len(set(got)) and set(got) == ranked(docs, items, 7)


def test_search_in_blocks_and_in_empty_tables(spark, monkeypatch):
    docs = [(i, f"a b{i % 3} c{i}") for i in range(20)]
    items = [(i, f"b{i % 3} c{i}") for i in range(9)]
    table, asked = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id int, text string")
    monkeypatch.setattr(lexical_search, "ITEMS", 2)
    assert {tuple(r) for r in lexical_search.search(lexical_search.build_index(table), asked).collect()} == ranked(docs, items, 10)
    assert lexical_search.search(lexical_search.build_index(table), asked.limit(0)).count() == 0
    assert lexical_search.search(lexical_search.build_index(table.limit(0)), asked).count() == 0


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def spellings(docs):
    n = Counter()
    for d, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            w = ascii_lower(run)
            h = zlib.crc32(f"{'' if d is None else d}:{w}".encode())
            if h % 97 == 0:
                w = w[:h % len(w)] + w[h % len(w) + 1:]
            n[w] += 1
    n = {w: c for w, c in n.items() if len(w) >= 5 and c >= 3}
    near = {w: [x for x in n if one_edit(w, x)] for w in n}
    best = {w: min(x, key=lambda v: (-n[v], v)) for w, x in near.items() if x}
    form = {w: b for w, b in best.items() if n[b] >= 2 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w
    return {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


def made_documents(rng, documents):
    """Documents of made-up words, many of them one letter away from others."""
    base = ["".join(rng.choices("abcdeéß", k=rng.randint(4, 9))) for _ in range(120)]
    words = list(base)
    for w in base:
        for _ in range(4):
            i = rng.randrange(len(w))
            words.append(rng.choice([w[:i] + w[i + 1:], w[:i] + rng.choice("abcé") + w[i:], w[:i] + rng.choice("xyz") + w[i + 1:]]))
    weights = [1 / (1 + i % 50) for i in range(len(words))]
    docs = [(i, " ".join(rng.choices(words, weights, k=60)).replace("a", rng.choice("aA"))) for i in range(documents)]
    return docs + [(9001, None), (9002, ""), (None, "Straße straße STRASSE, straße"), (9003, "q" * 30000 + " ÀÀÀÀÀ àààààà"), (9003, "q" * 30000), (9003, "q" * 30000)]


def test_spellings_equal_brute_force(spark):
    docs = made_documents(random.Random(4), 400)
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS n", "2 AS word")
    got = [tuple(r) for r in spelling_variants.group_spellings(table).collect()]
    assert len(got) == len(set(got)) and set(got) == spellings(docs)
    assert spelling_variants.group_spellings(table.limit(0)).count() == 0


def test_spellings_do_not_depend_on_how_words_are_dealt(spark, monkeypatch):
    """Coarse trees with many small leaves, so that near words live in different ones."""
    monkeypatch.setattr(spelling_variants, "LEAF_WORDS", 20)
    docs = made_documents(random.Random(8), 300)
    got = {tuple(r) for r in spelling_variants.group_spellings(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got == spellings(docs)


def test_boxes_reach_every_leaf_with_a_point_inside():
    rng = np.random.default_rng(3)
    points = rng.integers(0, 3, (600, 90)).astype(np.int32) * (rng.random((600, 90)) < 0.08)
    tree = spelling_variants.CountTree(points, 10)
    reached = {(int(q), leaf) for leaf, rows in tree.touched(points, 1, 1) for q in rows}
    for leaf, members in enumerate(tree.leaves):
        apart = points[members][:, None] - points[None]
        inside = (np.maximum(apart, 0).sum(2) <= 1) & (np.maximum(-apart, 0).sum(2) <= 1)
        assert {(int(q), leaf) for q in np.flatnonzero(inside.any(0))} <= reached


def test_near_words_of_any_length():
    for length in (6, 1999, 6000):
        words = ["a" * length, "a" * (length - 1) + "b", "a" * (length - 2) + "bb", "b" + "a" * (length - 1)]
        got = spelling_variants._near_in_leaves(pd.DataFrame({"cell": 1, "role": spelling_variants.HOME, "word": words, "n": 3}))
        pairs = {(words.index(a), words.index(b)) for a, b in zip(got["word"], got["near"])}
        assert len(got) == 6 and pairs == {(0, 1), (1, 0), (1, 2), (2, 1), (0, 3), (3, 0)}
