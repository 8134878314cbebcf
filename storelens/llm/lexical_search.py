"""Ranked lexical search over an index whose documents are grouped by length.

``build_index`` keeps the term counts of every document in a narrow table that serves any
number of searches.  A term's impact in a document depends on how often it occurs there and on
the document's length normaliser only.  So each task groups its documents into strata of equal
normaliser and sorts postings by term, stratum and frequency: an impact is worked out once for
all documents that share the three.  The best impacts of a stratum bound its scores.  Strata
are visited from the highest bound down, until no bound reaches the scores already found.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.common import WordHashes, stage

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
LENGTH_SHARE = 90        # percentage of the normaliser that follows the document's length
ITEMS = 1000             # search items answered in one pass over the index
ITEM_CHARACTERS = 20_000_000


def terms_of(text: str | None) -> list[bytes]:
    """Terms of a text, in order, with A-Z lower-cased."""
    return text.encode().translate(TERM_BYTES).split() if text else []


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write one row for each document: its key, its term count, and each term's frequency.

    Terms are kept as 64-bit hashes.  A null text has no terms.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for frame in frames:
            rows = []
            for doc, x in zip(frame["doc"], frame["text"]):
                counts = Counter(terms_of(x))
                rows.append((doc, counts.total(), hashes.of(list(counts)).tobytes(),
                             np.fromiter(counts.values(), np.uint32, len(counts)).tobytes()))
            yield pd.DataFrame(rows, columns=["doc", "length", "terms", "counts"])

    return stage(docs.selectExpr(f"`{key}` AS doc", f"`{text}` AS text").where("doc IS NOT NULL")
                 .mapInPandas(run, "doc long, length long, terms binary, counts binary"), "lexical-index")


def _slices(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """All positions within [start, stop) of every pair."""
    sizes = stops - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Strata:
    """Postings of some documents, sorted by term, normaliser and frequency."""

    def __init__(self, frame: pd.DataFrame, vocabulary: np.ndarray, documents: int, total: int):
        self.doc = frame["doc"].to_numpy()
        terms = np.frombuffer(b"".join(frame["terms"]), np.uint64)
        counts = np.frombuffer(b"".join(frame["counts"]), np.uint32)
        row = np.repeat(np.arange(len(frame)), frame["terms"].str.len().to_numpy() // 8)
        term = np.searchsorted(vocabulary, terms)
        asked = vocabulary[np.minimum(term, len(vocabulary) - 1)] == terms
        term, row, tf = term[asked], row[asked], counts[asked].astype(np.int64)
        # The normaliser is 100 for a document of mean length.
        norm = 100 - LENGTH_SHARE + LENGTH_SHARE * frame["length"].to_numpy() * documents // max(total, 1)
        self.norm, stratum = np.unique(norm, return_inverse=True)
        order = np.lexsort((tf, stratum[row], term))
        term, tf, self.row = term[order], tf[order], row[order]
        of = stratum[self.row]
        new = np.ones(len(term) + 1, bool)  # where term and stratum change: the start of a list
        new[1:-1] = (term[1:] != term[:-1]) | (of[1:] != of[:-1])
        fresh = new.copy()                  # where the frequency changes too
        fresh[1:-1] |= tf[1:] != tf[:-1]
        cell = np.flatnonzero(fresh[:-1])
        self.impact = (10 ** 9 * tf[cell] // (1000 * tf[cell] + 8 * self.norm[of[cell]])).astype(np.float64)
        self.cell = np.cumsum(fresh[:-1]) - 1
        self.bounds = np.flatnonzero(new)
        lists = self.bounds[:-1]
        self.of, self.best = of[lists], self.impact[self.cell[self.bounds[1:] - 1]]
        self.first = np.searchsorted(term[lists], np.arange(len(vocabulary) + 1))

    def search(self, terms: np.ndarray, weights: np.ndarray, top: list[tuple[int, int]], k: int) -> list[tuple[int, int]]:
        """The ``k`` best of ``top`` and of these documents, as (-score, document) in order.

        Scores are whole numbers below 2^53, so sums of doubles are exact.
        """
        lists = _slices(self.first[terms], self.first[terms + 1])
        weight = np.repeat(weights, self.first[terms + 1] - self.first[terms])
        bound = np.bincount(self.of[lists], self.best[lists] * weight, len(self.norm))
        size = 16
        while True:
            least = -top[-1][0] if len(top) == k else 1
            open_ = np.flatnonzero(bound >= least)
            if not len(open_):
                return top
            if len(open_) > size:
                open_ = open_[np.argpartition(-bound[open_], size)[:size]]
            visit = np.zeros(len(bound), bool)
            visit[open_] = True
            bound[open_] = 0
            size *= 4
            now = visit[self.of[lists]]
            at = _slices(self.bounds[lists[now]], self.bounds[lists[now] + 1])
            per = np.repeat(weight[now], self.bounds[lists[now] + 1] - self.bounds[lists[now]])
            score = np.bincount(self.row[at], self.impact[self.cell[at]] * per, len(self.doc))
            found = np.flatnonzero(score >= least)
            if len(found) > k:
                limit = np.partition(score[found], -k)[-k]
                found = found[score[found] >= limit]
            top = sorted([*top, *zip((-score[found]).astype(np.int64).tolist(), self.doc[found].tolist())])[:k]


def _query_blocks(items: DataFrame, key: str, text: str) -> Iterator[list[tuple[object, set[bytes]]]]:
    """Items with their distinct terms, in blocks of bounded size; rows of one key are one item."""
    block, size = [], 0
    rows = items.selectExpr(f"`{key}` AS item", f"`{text}` AS text").orderBy("item").toLocalIterator()
    for item, same in groupby(rows, lambda r: r["item"]):
        terms: set[bytes] = set()
        for r in same:
            terms.update(terms_of(r["text"]))
            size += len(r["text"] or "")
        block.append((item, terms))
        if len(block) >= ITEMS or size >= ITEM_CHARACTERS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _search_block(index: DataFrame, block: list[tuple[object, set[bytes]]], kind: str, documents: int, total: int,
                  k: int) -> DataFrame:
    spark, hashes = index.sparkSession, WordHashes()
    asked = [np.unique(hashes.of(list(terms))) for _, terms in block]
    vocabulary = np.unique(np.concatenate(asked))

    def holding(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros(len(vocabulary), np.int64)
        for frame in frames:
            terms = np.frombuffer(b"".join(frame["terms"]), np.uint64)
            at = np.searchsorted(vocabulary, terms)
            at = at[vocabulary[np.minimum(at, len(vocabulary) - 1)] == terms] if len(vocabulary) else at[:0]
            held += np.bincount(at, minlength=len(vocabulary))
        yield pd.DataFrame({"term": np.flatnonzero(held), "n": held[held > 0]})

    found = index.select("terms").mapInPandas(holding, "term long, n long").groupBy("term").agg(F.sum("n")).collect()
    weight = np.zeros(len(vocabulary))
    for term, df in found:
        weight[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))
    queries = [np.searchsorted(vocabulary, terms) for terms in asked]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        top: list[list[tuple[int, int]]] = [[] for _ in queries]
        for frame in frames:
            if len(frame) and len(vocabulary):
                strata = Strata(frame, vocabulary, documents, total)
                for i, terms in enumerate(queries):
                    if len(terms):
                        top[i] = strata.search(terms, weight[terms], top[i], k)
        yield pd.DataFrame([(i, doc, -score) for i, best in enumerate(top) for score, doc in best],
                           columns=["item", "doc", "score"])

    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc("doc"))
    best = (index.mapInPandas(run, "item int, doc long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))
    names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(block)], f"item int, key {kind}")
    return best.join(names, "item").select("key", "rank", "doc", "score")


def search(index: DataFrame, items: DataFrame, k: int = 10, key: str = "item_id", text: str = "text",
           doc_key: str = "doc_id") -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item, ranked from 1.

    Equal scores go to the lower document key.  Rows with the same item key are one item with
    the terms of all of them.  Items without terms, and items none of whose terms occurs, have
    no rows.  Items are answered in blocks, so their number is not limited by memory.
    """
    documents, total = index.where("length > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    kind = items.schema[key].dataType.simpleString()
    out = index.sparkSession.createDataFrame([], f"key {kind}, rank int, doc long, score long")
    for block in _query_blocks(items, key, text):
        out = out.unionByName(_search_block(index, block, kind, documents, total, k))
    return out.withColumnsRenamed({"key": key, "doc": doc_key})
