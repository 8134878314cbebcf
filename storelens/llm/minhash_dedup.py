"""Near-duplicate texts by a chosen-path similarity join over word shingles.

Texts with equal shingle sets are collapsed first.  Each remaining set gets minwise tokens:
two sets agree on one with a probability equal to their Jaccard similarity.  A tree branches
every set along selected tokens, so its nodes hold sets that share all tokens on their path.
Nodes that are small enough are compared exhaustively, larger ones branch again, and
independent trees repeat this until a similar pair is all but certain to meet.  What meets
forms candidate groups; links within a group are confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.common import (WordHashes, ascii_words, in_blocks, per_group, smallest_reachable, spans,
                                  stage)
from storelens.llm.graph import connected_components

SLOTS = 64          # minwise tokens per set
TREES = 3           # independent trees
BRANCHES = 2        # tokens followed at each level
FIRST, LAST = 2, 5  # levels at which nodes may be compared
NODE = 128          # largest node compared at once before the last level
PIVOTS = 8          # sets that the others of a larger node are held against first
BLOCK = 256         # rows of a candidate group confirmed at once
MIX = np.uint64(0x9E3779B97F4A7C15)


def _scrambled(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word shingles of a text.

    Fewer words than ``size`` make one shingle; a text without words has an empty set.
    """
    words = ascii_words(text)
    if not words:
        return np.empty(0, np.uint64)
    h = hashes.of(words)
    size = min(size, len(words))
    out = np.full(len(h) - size + 1, np.uint64(size))
    for k in range(size):
        out = _scrambled(out * MIX + h[k:len(h) - size + 1 + k])
    return np.unique(out)


def minwise_tokens(shingles: np.ndarray, slots: int = SLOTS) -> np.ndarray:
    """One 32-bit minimum per slot, each under its own multiplicative order."""
    factors = _scrambled(np.arange(1, slots + 1, dtype=np.uint64) * MIX) | np.uint64(1)
    low = np.full(slots, np.iinfo(np.uint64).max, np.uint64)
    for a in range(0, len(shingles), 4096):
        low = np.minimum(low, (shingles[a:a + 4096, None] * factors).min(axis=0))
    return (low >> np.uint64(32)).astype(np.uint32)


def _signatures(size: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for frame in frames:
            rows = []
            for key, text in zip(frame["id"], frame["text"]):
                s = shingle_set(text, size, hashes)
                same = _scrambled(s + MIX)
                tokens = minwise_tokens(s)
                rows.append((key, len(s), int(s.sum().view(np.int64)), int(np.bitwise_xor.reduce(same).view(np.int64))
                             if len(s) else 0, tokens.astype(np.uint8).tobytes(), tokens.view(np.int32)))
            yield pd.DataFrame(rows, columns=["id", "n_shingles", "sum_key", "xor_key", "sketch", "tokens"])
    return run


def _compare_node(least: float):
    """Groups of sets in each node whose sketches agree in at least that share of slots."""
    def work(frame: pd.DataFrame) -> pd.DataFrame:
        ids = frame["id"].to_numpy()
        sketch = np.frombuffer(b"".join(frame["sketch"]), np.uint8).reshape(len(ids), -1)
        a, b = [], []
        need = least * sketch.shape[1]
        for lo, hi in spans(frame["node"].to_numpy()):
            s, own = sketch[lo:hi], ids[lo:hi]
            if hi - lo == 2:
                if (s[0] == s[1]).sum() >= need:
                    a.append(own[:1])
                    b.append(own[1:])
                continue
            agree = np.empty((hi - lo, hi - lo), bool)
            for k in range(0, hi - lo, 64):
                agree[k:k + 64] = (s[k:k + 64, None] == s[None]).sum(axis=2, dtype=np.uint8) >= need
            root = smallest_reachable(agree, own)
            a.append(own[own != root])
            b.append(root[own != root])
        return pd.DataFrame({"a": np.concatenate(a) if a else np.empty(0, np.int64),
                             "b": np.concatenate(b) if b else np.empty(0, np.int64)})
    return work


def _compare_pivots(close: float, loose: float):
    """Hold each row of a large node against the node's pivots.

    Yields links from each row to its first loosely similar pivot, and between the pivots that
    some row is similar to.  A row that isn't close to any pivot comes back with its node.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if not len(frame):
                continue
            own = np.frombuffer(b"".join(frame["sketch"]), np.uint8).reshape(len(frame), -1)
            keys = [[p["id"] for p in row] for row in frame["pivots"]]
            row = np.repeat(np.arange(len(frame)), list(map(len, keys)))
            pivot = np.concatenate(keys).astype(np.int64)
            sketch = np.frombuffer(b"".join(p["sketch"] for r in frame["pivots"] for p in r), np.uint8).reshape(len(row), -1)
            alike = (own[row] == sketch).mean(axis=1)
            near = alike >= loose
            at, first = np.unique(row[near], return_index=True)
            head = np.zeros(len(frame), np.int64)
            head[at] = pivot[near][first]
            ids = frame["id"].to_numpy()
            links = np.unique(np.concatenate([np.stack([ids[at], head[at]], 1), np.stack([pivot[near], head[row[near]]], 1)]), axis=0)
            links = links[links[:, 0] != links[:, 1]]
            yield pd.DataFrame({"a": links[:, 0], "b": links[:, 1]}).assign(node=None, tree=None)
            done = np.bincount(row[alike >= close], minlength=len(frame)) > 0
            yield frame.loc[~done, ["id", "node", "tree"]].rename(columns={"id": "a"}).assign(b=None)[["a", "b", "node", "tree"]]
    return run


def _with_company(rows: DataFrame, sets: DataFrame, job: str) -> DataFrame:
    """Rows that share their node, with the node's size and their sketch.

    Most sets are alone in their node, so nodes are counted on narrow rows first.
    """
    sizes = rows.groupBy("node").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return stage(rows.join(sizes, "node").join(sets.select("id", "sketch"), "id"), job)


def _candidate_groups(sets: DataFrame, threshold: float, job: str) -> DataFrame:
    """Links between sets that met in a node and look similar, as columns a and b.

    Branching can't break up a large group of near copies, so the sets of a large node are
    first held against a few of them, the pivots.  Whatever is similar to a set close to a
    pivot can't be far from the pivot (Jaccard distance obeys the triangle inequality): a
    looser limit puts both into the pivot's candidate group, and the close set is done.  The
    limits leave room for errors of the sketches; similar sets also meet in other nodes.  What
    is left is compared exhaustively, or branches again where it is still too much.
    """
    def token(tree, level: int, branch: int):
        return F.element_at("tokens", 1 + (tree * LAST + level) * BRANCHES + branch)

    def compared(rows: DataFrame) -> DataFrame:
        # A sketch slot agrees by chance at times, and misses by a few standard errors at most.
        return (rows.select("node", "id", "sketch").repartition("node").sortWithinPartitions("node")
                .mapInPandas(per_group("node", _compare_node(threshold - 0.2)), "a long, b long"))

    paths = [(t, *p) for t in range(TREES) for p in np.ndindex(*[BRANCHES] * FIRST)]
    rows = sets.select("id", F.inline(F.array(*[F.struct(
        F.lit(t).alias("tree"), F.xxhash64(F.lit(t), *[token(t, level, int(b)) for level, b in enumerate(p)]).alias("node"))
        for t, *p in paths])))
    found = []
    for level in range(FIRST, LAST + 1):
        met = _with_company(rows, sets, job)
        found.append(compared(met.where(F.col("n") <= NODE)))
        large = met.where(F.col("n") > NODE)
        if not large.take(1):
            break
        draw = F.xxhash64("id", "node")
        pivots = (large.groupBy("node", F.pmod(draw, F.lit(PIVOTS)).alias("turn"))
                  .agg(F.min_by(F.struct("id", "sketch"), draw).alias("pivot"))
                  .groupBy("node").agg(F.collect_list("pivot").alias("pivots")))
        seen = stage(large.join(pivots, "node").select("id", "node", "tree", "sketch", "pivots").mapInPandas(
            _compare_pivots(threshold - 0.05, threshold - 0.4), "a long, b long, node long, tree int"), job)
        found.append(seen.where("b IS NOT NULL").select("a", "b"))
        left = _with_company(seen.where("b IS NULL").select(F.col("a").alias("id"), "node", "tree"), sets, job)
        found.append(compared(left.where(F.col("n") <= NODE)))
        rest = left.where(F.col("n") > NODE)
        if level == LAST:
            found.append(compared(in_blocks(rest, "node", "id", NODE).select(F.col("cell").alias("node"), "id", "sketch")))
        elif rest.take(1):
            rows = rest.join(sets.select("id", "tokens"), "id").select("id", "tree", F.explode(F.array(*[
                F.xxhash64("node", token(F.col("tree"), level, b)) for b in range(BRANCHES)])).alias("node"))
        else:
            break
    return reduce(DataFrame.unionByName, found)


def _confirm(percent: int):
    """Links between full sets: 100 * intersection >= percent * union, in whole numbers."""
    def work(frame: pd.DataFrame) -> pd.DataFrame:
        ids = frame["id"].to_numpy()
        a, b = [], []
        for lo, hi in spans(frame["cell"].to_numpy()):
            own, sets = ids[lo:hi], [np.frombuffer(x, np.uint64) for x in frame["shingles"].iloc[lo:hi]]
            size = np.array(list(map(len, sets)))
            _, column = np.unique(np.concatenate(sets), return_inverse=True)
            row, shared = np.repeat(np.arange(hi - lo), size), np.zeros((hi - lo, hi - lo), np.float32)
            order = np.argsort(column, kind="stable")
            row, column = row[order], column[order]
            step = max(1, 4_000_000 // (hi - lo))
            for c in range(0, int(column[-1]) + 1, step):
                x, y = np.searchsorted(column, [c, c + step])
                has = np.zeros((hi - lo, step), np.float32)
                has[row[x:y], column[x:y] - c] = 1
                shared += has @ has.T
            shared = np.rint(shared).astype(np.int64)
            linked = 100 * shared >= percent * (size[:, None] + size[None] - shared)
            root = smallest_reachable(linked, own)
            a.append(own[own != root])
            b.append(root[own != root])
        return pd.DataFrame({"a": np.concatenate(a) if a else np.empty(0, np.int64),
                             "b": np.concatenate(b) if b else np.empty(0, np.int64)})
    return work


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group texts linked by a Jaccard similarity of at least ``percent`` hundredths.

    Returns the key, ``n_shingles``, ``component_id`` (smallest key reachable by links, its
    own included) and ``kept`` (key = component_id).  Null texts and texts without words
    have no shingles and link with nothing.  Keys must be bigint, unique and not null.
    """
    job = "near-duplicates"
    source = docs.selectExpr(f"`{key}` AS id", f"`{text}` AS text")
    all_sets = stage(source.mapInPandas(_signatures(shingle_words),
                                        "id long, n_shingles long, sum_key long, xor_key long, "
                                        "sketch binary, tokens array<int>"), job)
    same = ["n_shingles", "sum_key", "xor_key"]
    filled = all_sets.where("n_shingles > 0")
    first = filled.groupBy(*same).agg(F.min("id").alias("first"))
    copies = stage(filled.select("id", *same).join(first, same).select("id", "first"), job)
    distinct = filled.join(copies.where("id = first").select("id"), "id").select("id", "sketch", "tokens")
    groups = connected_components(_candidate_groups(distinct, percent / 100, job), job)

    def full_sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for frame in frames:
            yield pd.DataFrame({"id": frame["id"], "component_id": frame["component_id"], "shingles": [
                shingle_set(x, shingle_words, hashes).tobytes() for x in frame["text"]]})

    # On large tables this join always shuffles the texts.  It does so on small ones too, so that the
    # cost grows in proportion.
    members = stage(source.join(groups.hint("merge"), "id").select("id", "component_id", "text")
                    .mapInPandas(full_sets, "id long, component_id long, shingles binary"), job)
    links = (in_blocks(members, "component_id", "id", BLOCK).select("cell", "id", "shingles")
             .repartition("cell").sortWithinPartitions("cell")
             .mapInPandas(per_group("cell", _confirm(percent)), "a long, b long"))
    linked = connected_components(links, job)
    reached = copies.join(linked.withColumnRenamed("id", "first"), "first", "left").select(
        "id", F.coalesce("component_id", "first").alias("component_id"))
    return (all_sets.select("id", "n_shingles").join(reached, "id", "left")
            .select(F.col("id").alias(key), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(key) == F.col("component_id")))
