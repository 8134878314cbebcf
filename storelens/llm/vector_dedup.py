"""Near-duplicate vectors through a forest of random-projection trees.

Each tree cuts the space along random directions, one per level, at medians taken from a
bounded sample.  Vectors close to a cut go to both sides, so a similar pair is seldom parted,
and several trees make a miss in all of them negligible.  Every vector is placed in every
tree; vectors that share a leaf and a label are compared, and a pair counts in the first leaf
that it shares, so no pair is counted twice and none has to be written out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.common import in_blocks, per_group, smallest_reachable, spans, stage
from storelens.llm.graph import connected_components

TREES = 4
LEAF = 256          # vectors of one label that a leaf should hold
SAMPLE = 10_000     # vectors that the cuts are fitted on; all vectors are placed
BLOCK = 1024        # rows of a leaf compared at once
MOST_LEVELS = 16


def fit_forest(sample: np.ndarray, levels: int, trees: int, seed: int = 7) -> list[tuple[np.ndarray, np.ndarray]]:
    """Directions by level and cuts by node (heap order) of each tree."""
    rng = np.random.default_rng(seed)
    forest = []
    for _ in range(trees):
        directions = rng.standard_normal((levels, sample.shape[1]))
        directions /= np.linalg.norm(directions, axis=1, keepdims=True)
        along, node = sample @ directions.T, np.zeros(len(sample), np.int64)
        cuts = np.zeros(2 ** levels - 1)
        for level in range(levels):
            middle = float(np.median(along[:, level])) if len(sample) else 0.0
            first = 2 ** level - 1
            cuts[first:2 * first + 1] = middle
            order = np.argsort(node, kind="stable")
            for lo, hi in spans(node[order]):
                if hi - lo >= 16:  # with fewer, the median of all is the better estimate
                    cuts[first + node[order[lo]]] = np.median(along[order[lo:hi], level])
            node = 2 * node + (along[:, level] > cuts[first + node])
        forest.append((directions, cuts))
    return forest


def leaves_of(vectors: np.ndarray, forest: list[tuple[np.ndarray, np.ndarray]], margin: float
              ) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and leaf numbers (unique over all trees), sorted by row and leaf."""
    rows, leaves = [], []
    for tree, (directions, cuts) in enumerate(forest):
        along = vectors @ directions.T
        row, node = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
        for level in range(len(directions)):
            past = along[row, level] - cuts[2 ** level - 1 + node]
            left, right = past <= margin, past >= -margin
            row, node = np.concatenate([row[left], row[right]]), np.concatenate([2 * node[left], 2 * node[right] + 1])
        rows.append(row)
        leaves.append(node + (tree << len(directions)))
    row, leaf = np.concatenate(rows), np.concatenate(leaves)
    order = np.lexsort((leaf, row))
    return row[order], leaf[order]


def _unit_rows(column: pd.Series) -> np.ndarray:
    x = np.stack(column.to_list()).astype(np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _compare_leaves(threshold: float):
    """Links of each vector first seen in this cell, and a link to the smallest id reached."""
    def work(frame: pd.DataFrame) -> pd.DataFrame:
        out = []
        for lo, hi in spans(frame["cell"].to_numpy()):
            part = frame.iloc[lo:hi]
            ids, copies, leaf = part["id"].to_numpy(), part["copies"].to_numpy(), int(part["leaf"].iloc[0])
            x, block = _unit_rows(part["embedding"]), part["block"].to_numpy()
            linked = x @ x.T >= threshold
            np.fill_diagonal(linked, False)
            if part["crossing"].any():
                # Rows of one block meet in the cell where that block stands alone.
                linked &= block[:, None] != block[None]
            if not linked.any():
                continue
            root = smallest_reachable(linked, ids)
            earlier = [(k, v) for k, all_leaves in enumerate(part["leaves"]) for v in all_leaves if v < leaf]
            if earlier:
                row, other = np.array(earlier).T
                _, column, times = np.unique(other, return_inverse=True, return_counts=True)
                shared = times[column] > 1
                row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
                if len(row):
                    member = np.zeros((hi - lo, int(column.max()) + 1), np.float32)
                    member[row, column] = 1
                    linked &= (member @ member.T) == 0
            out.append(pd.DataFrame({"id": ids, "links": linked @ copies, "root": root}))
        return pd.concat(out) if out else pd.DataFrame({"id": [], "links": [], "root": []}).astype("int64")
    return work


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93, trees: int = TREES,
                           key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Vectors of equal label and length linked by a cosine of at least ``threshold``.

    Returns the key, ``n_links`` (other vectors linked directly), ``component_id`` (smallest
    key reachable by links) and ``kept`` (key = component_id).  A vector links with nothing
    if it is null, empty or zero, holds a null or non-finite component, or has no label.  Each
    length that occurs is searched by itself.  Keys must be bigint, unique and not null.
    """
    everything = vectors.selectExpr(f"`{key}` AS id", f"CAST(`{vector}` AS array<double>) AS embedding",
                                    f"`{label}` AS label")
    sound = everything.where(F.col("label").isNotNull() & (F.size("embedding") > 0)
                             & F.forall("embedding", lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
                             & F.exists("embedding", lambda v: v != 0))
    lengths = sorted(r[0] for r in sound.select(F.size("embedding")).distinct().collect())
    members = vectors.sparkSession.createDataFrame([], "id long, links long, component long")
    for length in lengths:
        members = members.unionByName(_linked(sound.where(F.size("embedding") == length), threshold, trees))
    return (everything.select("id").join(members, "id", "left")
            .select(F.col("id").alias(key), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col(key) == F.col("component_id")))


def _linked(sound: DataFrame, threshold: float, trees: int) -> DataFrame:
    """Links and component of each vector; all have the same length and a label."""
    job = "vector-duplicates"
    first = sound.groupBy("label", "embedding").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    classes = stage(first, job)
    most = classes.groupBy("label").count().agg(F.max("count")).first()[0]
    levels = int(np.clip(np.ceil(np.log2(max(most, 1) / LEAF)), 0, MOST_LEVELS))
    sample = [r.embedding for r in classes.orderBy(F.xxhash64("first")).limit(SAMPLE).select("embedding").collect()]
    points = _unit_rows(pd.Series(sample))
    forest = fit_forest(points, levels, trees)
    # Half of the typical difference of a linked pair along a random direction.
    margin = 0.5 * float(np.sqrt(max(0.0, 2 - 2 * threshold) / points.shape[1]))
    shared = sound.sparkSession.sparkContext.broadcast(forest)

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if not len(frame):
                continue
            row, leaf = leaves_of(_unit_rows(frame["embedding"]), shared.value, margin)
            yield frame.assign(leaves=np.split(leaf, np.flatnonzero(row[1:] != row[:-1]) + 1))

    kind = sound.schema["label"].dataType.simpleString()
    placed = (classes.select(F.col("first").alias("id"), "copies", "label", "embedding")
              .mapInPandas(place, f"id long, copies long, label {kind}, embedding array<double>, leaves array<long>")
              .withColumn("leaf", F.explode("leaves")).withColumn("group", F.xxhash64("label", "leaf")))
    found = stage(in_blocks(stage(placed, job), "group", "id", BLOCK)
                  .select("cell", "id", "copies", "leaf", "leaves", "block", "crossing", "embedding")
                  .repartition("cell").sortWithinPartitions("cell")
                  .mapInPandas(per_group("cell", _compare_leaves(threshold)), "id long, links long, root long"), job)
    links = found.groupBy("id").agg(F.sum("links").alias("links")).withColumnRenamed("id", "first")
    component = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")), job)
    return (sound.select("id", "label", "embedding").join(classes, ["label", "embedding"])
            .select("id", "first", "copies").join(links, "first", "left")
            .join(component.withColumnRenamed("id", "first"), "first", "left")
            .select("id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                    F.coalesce("component_id", "first").alias("component")))
