"""Groups spelling variants of words by k-d trees over their letter counts.

One edit changes a word's letter counts by two at most: a replaced letter takes one away and
adds another, an inserted letter adds one.  So for each pair of word lengths that one edit can
link, the near words of a word lie within a small box of its letter counts.  A coarse tree for
each length, grown from a sample, deals the words to tasks; a word also visits the leaves that
its box touches.  Each task grows a fine tree over its words, searches the boxes in it, and
verifies the order of the letters.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.common import per_group, spans, stage

RUN = re.compile("[a-zÀ-ÿ]+").findall
DROPPED_IN = 97        # one in so many (document, word) pairs loses a letter
LETTERS = [*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]
LEAF_WORDS = 4000      # words that a task compares at once
FINE_WORDS = 32        # words in a leaf of a task's own tree
SAMPLED = 200_000      # most words that the coarse trees are grown from
MOST = np.iinfo(np.int32).max


def count_words(docs: DataFrame, key: str, text: str, shortest: int, fewest: int) -> DataFrame:
    """Occurrences of every word of at least ``shortest`` letters and ``fewest`` occurrences.

    Words are runs of letters up to U+00FF with A-Z lower-cased.  A checksum of document and
    word decides whether a letter is dropped from the word throughout that document.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter[str] = Counter()
        for frame in frames:
            for doc, x in zip(frame["doc"], frame["text"]):
                start = zlib.crc32(f"{doc}:".encode())
                for word, n in Counter(RUN(x.encode().lower().decode())).items():
                    if len(word) < shortest:
                        continue
                    h = zlib.crc32(word.encode(), start)
                    if h % DROPPED_IN == 0:
                        at = h % len(word)
                        word = word[:at] + word[at + 1:]
                        if len(word) < shortest:
                            continue
                    held[word] += n
                if len(held) > 500_000:
                    yield pd.DataFrame(held.items(), columns=["word", "n"])
                    held.clear()
        yield pd.DataFrame(held.items(), columns=["word", "n"])

    rows = docs.select(F.coalesce(F.col(key).cast("string"), F.lit("")).alias("doc"), F.col(text).alias("text"))
    return (rows.where("text IS NOT NULL").mapInPandas(run, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= fewest))


def letter_counts(words: list[str]) -> np.ndarray:
    """How often each letter occurs in each word."""
    out = np.zeros((len(words), 256), np.int32)
    codes = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
    np.add.at(out, (np.repeat(np.arange(len(words)), list(map(len, words))), codes), 1)
    return out[:, LETTERS]


class CountTree:
    """A k-d tree: each node splits its points at a count of one letter."""

    def __init__(self, points: np.ndarray, leaf: int):
        self.nodes: list[tuple] = []     # (letter, cut, left node, right node) or (leaf number,)
        self.leaves: list[np.ndarray] = []
        self._grow(points, np.arange(len(points)), leaf)

    def _grow(self, points: np.ndarray, rows: np.ndarray, leaf: int) -> int:
        node = len(self.nodes)
        self.nodes.append((len(self.leaves),))
        if len(rows) > leaf:
            own = points[rows]
            middle = np.sort(own, axis=0)[len(rows) // 2]
            above = np.stack([(own > middle - 1).sum(0), (own > middle).sum(0)])
            up, letter = np.unravel_index(np.argmax(np.minimum(above, len(rows) - above)), above.shape)
            cut = int(middle[letter]) - 1 + int(up)
            right = own[:, letter] > cut
            if 0 < right.sum() < len(rows):  # else all points are equal
                self.nodes[node] = (int(letter), cut, self._grow(points, rows[~right], leaf),
                                    self._grow(points, rows[right], leaf))
                return node
        self.leaves.append(rows)
        return node

    def touched(self, points: np.ndarray, more: int, fewer: int) -> Iterator[tuple[int, np.ndarray]]:
        """Leaves with the points whose box reaches them: ``more`` letters added, ``fewer`` taken."""
        todo = [(0, np.arange(len(points)), np.zeros(len(points), np.int32), np.zeros(len(points), np.int32), {})]
        while todo:
            node, rows, added, taken, box = todo.pop()
            if not len(rows):
                continue
            if len(self.nodes[node]) == 1:
                yield self.nodes[node][0], rows
                continue
            letter, cut, left, right = self.nodes[node]
            low, high = box.get(letter, (0, MOST))
            count = points[rows, letter]
            over = taken + np.maximum(count - cut, 0) - np.maximum(count - high, 0)
            fits = over <= fewer
            todo.append((left, rows[fits], added[fits], over[fits], {**box, letter: (low, cut)}))
            under = added + np.maximum(cut + 1 - count, 0) - np.maximum(low - count, 0)
            fits = under <= more
            todo.append((right, rows[fits], under[fits], taken[fits], {**box, letter: (cut + 1, high)}))


def coarse_trees(words: DataFrame) -> dict[int, tuple[int, CountTree]]:
    """For each length with many words, the number of its first leaf and its tree.

    The trees decide which task compares what, not which words are near, so a sample will do.
    """
    total = words.count()
    share = min(1.0, SAMPLED / max(total, 1), 50 / LEAF_WORDS)
    picked = F.pmod(F.xxhash64("word"), F.lit(1_000_000)) < int(share * 1_000_000)
    # At most about SAMPLED short words reach the driver.
    by_length: dict[int, list[str]] = {}
    for (word,) in words.where(picked & (F.length("word") <= 64)).select("word").collect():
        by_length.setdefault(len(word), []).append(word)
    trees, first = {}, 1
    for length, sample in sorted(by_length.items()):
        tree = CountTree(letter_counts(sorted(sample)), max(2, int(LEAF_WORDS * share)))
        tree.leaves = [None] * len(tree.leaves)
        if len(tree.leaves) > 1:
            trees[length] = (first, tree)
            first += len(tree.leaves)
    return trees


HOME, SAME, SHORTER = 0, 1, 2    # why a word is in a leaf: it lives there, or its box reaches in


def _deal(trees: dict[int, tuple[int, CountTree]]):
    """Send each word to its leaf and to those where near words may live.

    Lengths without a coarse tree are one leaf, numbered by the negative length.  Words of
    equal length visit leaves after their own only, so each pair meets once.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for length, part in frame.groupby(frame["word"].str.len()):
                length, rows, out = int(length), np.arange(len(part)), []
                points = letter_counts(part["word"].tolist())
                home = np.full(len(part), -length)
                if length in trees:
                    first, tree = trees[length]
                    for leaf, at in tree.touched(points, 0, 0):
                        home[at] = first + leaf
                    for leaf, at in tree.touched(points, 1, 1):
                        at = at[home[at] < first + leaf]
                        out.append((at, np.full(len(at), first + leaf), SAME))
                out.append((rows, home, HOME))
                if length + 1 in trees:
                    first, tree = trees[length + 1]
                    out += [(at, np.full(len(at), first + leaf), SHORTER) for leaf, at in tree.touched(points, 1, 0)]
                else:
                    out.append((rows, np.full(len(part), -length - 1), SHORTER))
                for at, cell, role in out:
                    yield part.iloc[at].assign(cell=cell, role=role)[["cell", "role", "word", "n"]]
    return run


def _one_edit(longer: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether the words, rows of letters, differ by one replaced or one inserted letter."""
    if longer.shape == other.shape:
        return (longer != other).sum(1) == 1
    before = np.logical_and.accumulate(longer[:, :-1] == other, axis=1).sum(1)
    after = np.logical_and.accumulate((longer[:, 1:] == other)[:, ::-1], axis=1).sum(1)
    return before + after >= other.shape[1]


def _near_in_leaves(frame: pd.DataFrame) -> pd.DataFrame:
    """Near words of every leaf in the frame, each pair from both sides."""
    found = []
    role, word, n = frame["role"].to_numpy(), frame["word"].to_numpy(), frame["n"].to_numpy()
    for lo, hi in spans(frame["cell"].to_numpy()):
        home = lo + np.flatnonzero(role[lo:hi] == HOME)
        if not len(home):
            continue
        points = letter_counts(word[home].tolist())
        tree = CountTree(points, FINE_WORDS)
        for kinds, fewer in (((HOME, SAME), 1), ((SHORTER,), 0)):
            asking = lo + np.flatnonzero(np.isin(role[lo:hi], kinds))
            if not len(asking):
                continue
            letters, own = (np.frombuffer("".join(word[x]).encode("latin-1"), np.uint8).reshape(len(x), -1)
                            for x in (asking, home))
            counts = letter_counts(word[asking].tolist())
            # Squared distances of letter counts by one matrix product; whole numbers, so exact.
            exact = np.float32 if own.shape[1] < 2000 else np.float64
            here, there = counts.astype(exact), points.astype(exact)
            here_size, there_size = (here * here).sum(axis=1), (there * there).sum(axis=1)
            for leaf, all_rows in tree.touched(counts, 1, fewer):
                for rows in np.array_split(all_rows, len(all_rows) // 2000 + 1):
                    members = tree.leaves[leaf]
                    apart = here_size[rows][:, None] + there_size[members] - 2 * (here[rows] @ there[members].T)
                    a, b = np.nonzero(apart == 1 + fewer)
                    a, b = rows[a], members[b]
                    near = _one_edit(own[b], letters[a])
                    a, b = asking[a[near]], home[b[near]]
                    once = (role[a] != HOME) | (a < b)
                    found.append((a[once], b[once]))
    a, b = (np.concatenate([f[i] for f in found] or [np.empty(0, np.int64)]) for i in (0, 1))
    a, b = np.concatenate([a, b]), np.concatenate([b, a])
    return pd.DataFrame({"word": word[a], "near": word[b], "near_n": n[b]})


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words that differ by one letter inserted, deleted or replaced, both ways round.

    ``words`` has distinct words of letters up to U+00FF and their number ``n``.
    """
    dealt = words.mapInPandas(_deal(coarse_trees(words)), "cell long, role int, word string, n long")
    return dealt.repartition("cell").sortWithinPartitions("cell").mapInPandas(
        per_group("cell", _near_in_leaves), "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """The last word reached from each word that has a form.

    Forms are at least twice as frequent each time, so chains are short and have no circles.
    Each round doubles the steps taken.
    """
    steps = stage(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stage(steps.join(ahead, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "spelling-roots")
        steps = moved.select("word", "root")
        if not moved.where("moved").take(1):
            return steps


def group_spellings(docs: DataFrame, shortest: int = 5, fewest: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every word with its more usual spelling, if it has one, and the last in that chain.

    Words have at least ``shortest`` letters and ``fewest`` occurrences ``n``.  ``form`` is the
    most frequent of a word's ``n_near`` near words (ties: the first in code-point order) if it
    is at least twice as frequent, else null; ``root`` follows the forms to their end.  Null
    texts have no words; a null key counts as empty; repeated rows count each time.
    """
    words = stage(count_words(docs, key, text, shortest, fewest), "spelling-words")
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"),
        F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best"))
    form_n = -F.col("best.less")
    usual = form_n >= 2 * F.col("n")
    formed = stage(words.join(best, "word", "left").select(
        "word", F.when(usual, F.col("best.form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, form_n).alias("form_n")), "spelling-forms")
    roots = _roots(formed.where("form IS NOT NULL"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
