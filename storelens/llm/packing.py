"""Pack tokenised documents into fixed windows from a histogram of their lengths.

Every document is cut into whole windows and one remainder.  Remainders are counted in
length bins; a non-negative least squares fit says how often to repeat each combination of
up to three bins that fills a window, and what rounding leaves over is packed greedily, bin
by bin.  The plan depends on the histogram only, so it is as small for a trillion tokens as
for a thousand, and each piece finds its place in it from its rank within its bin.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.bpe import PATTERN
from storelens.llm.common import stage

Pattern = tuple[tuple[int, ...], int]
WIDE_GAP = re.compile(r"\s{10000}")


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 that minimises |a x - b|, by adding and dropping columns (active sets)."""
    x, free = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    gram, target = a.T @ a, a.T @ b
    tolerance = 1e-7 * max(1.0, float(np.abs(target).max(initial=0)))
    for _ in range(3 * a.shape[0]):
        gradient = np.where(free, -np.inf, target - gram @ x)
        if gradient.max(initial=-np.inf) <= tolerance:
            break
        free[int(gradient.argmax())] = True
        while True:
            on = np.flatnonzero(free)
            best = np.linalg.lstsq(gram[np.ix_(on, on)], target[on], rcond=None)[0]
            if (best > 0).all():
                x[:] = 0
                x[on] = best
                break
            low = best <= 0
            step = (x[on][low] / np.maximum(x[on][low] - best[low], 1e-300)).min()
            x[on] += step * (best - x[on])
            gone = on[low & (x[on] <= 1e-9 * max(1.0, x.max()))]
            if not len(gone):
                gone = on[low][:1]
            x[gone] = 0
            free[gone] = False
    return x


def plan_windows(histogram: np.ndarray) -> list[Pattern]:
    """Patterns of bins and their repeats that use up every piece of the histogram.

    ``histogram[i]`` counts pieces that need up to ``i + 1`` units of a window that has
    ``len(histogram)`` units.  No pattern needs more than a window.
    """
    size, left = len(histogram), histogram.astype(np.int64).copy()
    have = np.flatnonzero(left) + 1
    combos = [(size,)] if left[-1] else []
    combos += [(a, size - a) for a in have if a <= size - a and left[size - a - 1]]
    combos += [(a, b, size - a - b) for a in have for b in have
               if a <= b <= size - a - b and left[size - a - b - 1]]
    out: list[Pattern] = []
    if combos:
        fill = np.zeros((size, len(combos)))
        for k, combo in enumerate(combos):
            for b in combo:
                fill[b - 1, k] += 1
        for k in np.argsort(-(x := nonnegative_least_squares(fill, left.astype(float)))):
            uses = fill[:, k].astype(np.int64)
            times = min(int(x[k] + 1e-6), *(left[uses > 0] // uses[uses > 0]).tolist())
            if times > 0:
                left -= times * uses
                out.append((tuple(int(b) for b in combos[k]), times))
    while left.any():
        rest, room, pattern = left.copy(), size, []
        while room and rest[:room].any():
            b = int(np.flatnonzero(rest[:room])[-1]) + 1
            rest[b - 1] -= 1
            room -= b
            pattern.append(b)
        uses = np.bincount(np.array(pattern) - 1, minlength=size)
        times = int((left[uses > 0] // uses[uses > 0]).min())
        left -= times * uses
        out.append((tuple(pattern), times))
    return out


def ranks_of(vocabulary: bytes) -> dict[bytes, int]:
    """Tokens as bytes with their ids, from a byte-level vocabulary whose ids follow its merges."""
    model = json.loads(vocabulary)["model"]
    ids = model["vocab"]
    made = [ids[m.replace(" ", "") if isinstance(m, str) else "".join(m)] for m in model["merges"]]
    if any(a >= b for a, b in pairwise(made)):
        raise ValueError("the ids of the vocabulary must follow its merges")
    # Visible Latin-1 characters stand for their own byte, those from U+0100 on for the other bytes in turn.
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in visible}
    byte_of |= {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(visible)))}
    return {bytes(map(byte_of.__getitem__, token)): i for token, i in ids.items()}


@lru_cache(maxsize=1)
def _worker_tokenizer(vocabulary: bytes) -> Callable[[str], np.ndarray]:
    """Ids of a text: tiktoken is the faster library, tokenizers copes with gaps of any width."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    import tiktoken
    from tokenizers import Tokenizer

    patient = Tokenizer.from_str(vocabulary.decode())
    patient.encode_special_tokens = True
    fast = tiktoken.Encoding("fast", pat_str=PATTERN, mergeable_ranks=ranks_of(vocabulary), special_tokens={})

    def ids_of(text: str) -> np.ndarray:
        return np.array(patient.encode(text, add_special_tokens=False).ids if WIDE_GAP.search(text)
                        else fast.encode_ordinary(text), "<u4")
    return ids_of


def cut_documents(docs: DataFrame, vocabulary: bytes, window: int = 2048, end_id: int = 1,
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenise every text, add ``end_id``, and cut the ids into windows and a remainder.

    Columns: the key, start, length, ids_crc32 and doc_tokens.  Null texts count as empty
    and give one piece that holds the end alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    end = np.array([end_id], "<u4").tobytes()

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids_of = _worker_tokenizer(shared.value)
        for frame in frames:
            rows = []
            for k, x in zip(frame["key"].to_numpy(), frame["text"]):
                ids = (ids_of(x).tobytes() if x else b"") + end
                n = len(ids) // 4
                rows += [(k, s, min(window, n - s), zlib.crc32(ids[4 * s:4 * (s + window)]), n)
                         for s in range(0, n, window)]
            yield pd.DataFrame(rows, columns=["key", "start", "length", "ids_crc32", "doc_tokens"])

    kind = docs.schema[key].dataType.simpleString()
    return (docs.selectExpr(f"`{key}` AS key", f"`{text}` AS text")
            .mapInPandas(run, f"key {kind}, start long, length long, ids_crc32 long, doc_tokens long")
            .withColumnRenamed("key", key))


def pack(docs: DataFrame, vocabulary: bytes, window: int = 2048, unit: int = 8, end_id: int = 1,
         key: str = "doc_id", text: str = "text") -> DataFrame:
    """Place every token of every document in a window: one row per piece.

    Adds ``sequence_id`` and ``offset`` to the columns of :func:`cut_documents`.  Pieces
    of a sequence follow each other without gaps from 0 and never exceed the window.  An
    empty table gives no rows; keys may repeat.
    """
    spark = docs.sparkSession
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = stage(cut_documents(docs, vocabulary, window, end_id, key, text)
                   .withColumn("bin", F.ceil(F.col("length") / unit).cast("int"))
                   .withColumn("slice", F.pmod(F.xxhash64(key, "start", "ids_crc32"), F.lit(slices))), "packing")
    per_slice = pieces.groupBy("bin", "slice").agg(F.count(F.lit(1)).alias("n"))
    histogram = np.zeros(window // unit, np.int64)
    for b, n in per_slice.groupBy("bin").agg(F.sum("n")).collect():  # one row per bin at most
        histogram[b - 1] = n
    seen, base, plan = np.zeros(len(histogram) + 1, np.int64), 0, []
    for pattern, times in plan_windows(histogram):
        for slot, b in enumerate(pattern):
            plan.append((int(b), int(seen[b]), int(seen[b] + times), base, slot))
            seen[b] += times
        base += times
    places = spark.createDataFrame(plan, "bin int, first long, stop long, base long, slot int")
    before = per_slice.withColumn("before", F.sum("n").over(
        Window.partitionBy("bin").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)))
    ranked = (pieces.withColumn("rank", F.row_number().over(
        Window.partitionBy("bin", "slice").orderBy(key, "start", "ids_crc32")) - 1)
        .join(before.drop("n"), ["bin", "slice"])
        .withColumn("rank", F.col("rank") + F.coalesce("before", F.lit(0))))
    # The plan has a few rows per bin, whatever the number of documents.
    placed = ranked.join(F.broadcast(places), "bin").where("rank >= first AND rank < stop").withColumn(
        "sequence_id", F.col("base") + F.col("rank") - F.col("first"))
    offset = F.coalesce(F.sum("length").over(Window.partitionBy("sequence_id").orderBy("slot")
                                             .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return placed.withColumn("offset", offset).select(
        key, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
