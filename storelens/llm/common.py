"""Helpers shared by the corpus operators: words, staged tables, grouped partitions."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.session import new_run_dir


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the corpus: ``name.parquet`` in the data folder, a file or a folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stage(df: DataFrame, job: str) -> DataFrame:
    """Write a table once to the shared work folder and read it back.

    This cuts the lineage: a lost executor costs a re-read of files that all machines
    share, not a recomputation, and several readers don't repeat the work.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_remainder(column: str, divisor: int) -> Column:
    """crc32 of the id written as text, modulo ``divisor``: a stable split into folds."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor


def ascii_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z lower-cased, as UTF-8 bytes."""
    return text.encode().lower().split() if text else []


class WordHashes(dict):
    """64-bit word hashes, remembered up to ``limit`` words to bound a worker's memory."""

    def __init__(self, limit: int = 500_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def per_group(key: str, work: Callable[[pd.DataFrame], pd.DataFrame]
              ) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Run ``work`` on frames that hold whole groups, over a partition sorted by ``key``.

    Many small groups share one call, which spares the cost that applyInPandas has for
    each group.  The input must be partitioned and sorted by the key.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for frame in frames:
            if not len(frame):
                continue
            keys = frame[key].to_numpy()
            if held and held[-1][key].iloc[-1] != keys[0]:
                yield work(pd.concat(held, ignore_index=True))
                held = []
            first = int(np.argmax(keys == keys[-1]))
            if first:
                yield work(pd.concat([*held, frame.iloc[:first]], ignore_index=True))
                held = []
            held.append(frame.iloc[first:])
        if held:
            yield work(pd.concat(held, ignore_index=True))
    return run


def spans(keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of each run of equal keys."""
    if len(keys):
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        yield from zip([0, *cuts.tolist()], [*cuts.tolist(), len(keys)])


def smallest_reachable(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the smallest id reachable by links."""
    order = np.argsort(ids, kind="stable")
    linked = linked[np.ix_(order, order)].copy()
    np.fill_diagonal(linked, True)
    label = np.arange(len(ids))
    while True:
        # argmax finds the first link, so the lowest label among the neighbours, once sorted
        by_label = np.argsort(label, kind="stable")
        lowest = label[by_label][np.argmax(linked[:, by_label], axis=1)]
        if (lowest == label).all():
            break
        label = lowest
    out = np.empty(len(ids), ids.dtype)
    out[order] = ids[order][label]
    return out


def in_blocks(df: DataFrame, group: str, member: str, size: int) -> DataFrame:
    """Cut groups into blocks and give every pair of a group's blocks a task key.

    Adds ``cell`` (the key), ``block`` and ``crossing`` (the cell compares two different
    blocks).  A group of up to ``size`` rows is one cell.  A larger one costs more cells,
    never a larger one, and every pair of its rows still meets in exactly one cell where
    ``crossing`` equals "the two rows have different blocks".
    """
    counts = df.groupBy(group).agg(F.count(F.lit(1)).alias("group_rows")).where("group_rows > 1")
    rows = (df.join(counts, group)
            .withColumn("blocks", F.ceil(F.col("group_rows") / size).cast("int"))
            .withColumn("block", F.pmod(F.xxhash64(member), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    return (rows.withColumn("crossing", F.col("block") != F.col("other"))
            .withColumn("cell", F.xxhash64(group, F.least("block", "other"), F.greatest("block", "other")))
            .drop("group_rows", "blocks", "other"))


def crc32_of(data: bytes) -> int:
    return zlib.crc32(data)
