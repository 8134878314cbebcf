"""Near-duplicate texts and vectors against brute force, with large groups of copies."""

from __future__ import annotations

import random

import numpy as np

from storelens.llm import minhash_dedup, vector_dedup
from storelens.llm.common import ascii_words
from storelens.llm.graph import connected_components


def smallest_linked(ids, links):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def test_components_of_long_chains(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(300)] + [(1000, 2000), (5, 5)] + [(3000, 3000 + i) for i in range(200)]
    rng.shuffle(links)
    got = {r.id: r.component_id for r in connected_components(spark.createDataFrame(links, "a long, b long"), "t").collect()}
    ids = {i for a, b in links if a != b for i in (a, b)}
    assert got == {k: v for k, v in smallest_linked(ids, links).items()}
    assert connected_components(spark.createDataFrame([], "a long, b long"), "t").count() == 0


def test_text_groups_equal_brute_force(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", "  \n", "one", "One", "one two", "ONE two"]
    for _ in range(60):  # some groups of near copies, made up for the test
        base = [rng.choice(words) for _ in range(rng.randint(5, 120))]
        for _ in range(rng.choice([1, 1, 2, 3])):
            texts.append(" ".join(rng.choice(words) if rng.random() < 0.03 else w for w in base))
    base = [rng.choice(words) for _ in range(80)]
    texts += [" ".join(rng.choice(words) if rng.random() < 0.04 else w for w in base) for _ in range(300)]
    texts += [" ".join(base)] * 150
    rows = list(enumerate(texts, 10))
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS node", "2 AS id", "3 AS sketch")
    sets = {}
    for k, t in rows:
        w = ascii_words(t)
        sets[k] = {tuple(w[i:i + 2]) for i in range(max(1, len(w) - 1))} if w else set()
    ids = list(sets)
    links = [(a, b) for i, a in enumerate(ids) for b in ids[i + 1:]
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = smallest_linked(ids, links)
    got = {r.doc_id: r for r in minhash_dedup.near_duplicates(df, 2).collect()}
    assert {k: r.n_shingles for k, r in got.items()} == {k: len(s) for k, s in sets.items()}
    assert {k: r.component_id for k, r in got.items()} == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())
    assert minhash_dedup.near_duplicates(df.limit(0), 2).count() == 0


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((900, 16))
    near = base[:1] + 0.05 * rng.standard_normal((400, 16))
    x = np.vstack([base, near, np.repeat(base[1:2], 50, 0), base[2:40] + 0.1 * rng.standard_normal((38, 16))])
    label = [int(i) % 2 if i < 900 else 0 for i in range(len(x))]
    rows = [(i, v.tolist(), n) for i, (v, n) in enumerate(zip(x, label))]
    rows += [(5000, None, 0), (5001, [0.0] * 16, 0), (5002, [float("nan")] * 16, 0), (5003, [None] * 16, 0), (5004, [], 0),
             (5005, x[1].tolist(), None), (5006, [1.0], 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").selectExpr("*", "1 AS id", "2 AS links")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (np.array(label)[:, None] == np.array(label)[None])
    np.fill_diagonal(linked, False)
    expected = smallest_linked(range(len(x)), np.argwhere(np.triu(linked)).tolist())
    got = {r.vec_id: r for r in vector_dedup.near_duplicate_vectors(df).collect()}
    found = sum(got[i].n_links for i in range(len(x)))
    assert 0.99 * linked.sum() <= found <= linked.sum()
    assert all(got[i].n_links <= linked[i].sum() for i in range(len(x)))
    assert np.mean([got[i].component_id == expected[i] for i in range(len(x))]) > 0.99
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i in range(5000, 5007))
    assert vector_dedup.near_duplicate_vectors(df.limit(0)).count() == 0


def test_vectors_of_every_length_are_compared(spark):
    rows = [(i, [float(i), 1.0, 0.0], 1) for i in range(1, 9)] + [(20, [1.0, 2.0, 3.0, 4.0], 1), (21, [2.0, 4.0, 6.0, 8.0], 1), (22, [1.0, 2.0, 3.0, 4.0], 2),
                                                                  (30, [1.0], 1), (31, [7.0], 1), (32, [-1.0], 1)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_dedup.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert {i: got[i] for i in (20, 21, 22, 30, 31, 32)} == {20: (1, 20), 21: (1, 20), 22: (0, 22), 30: (1, 30), 31: (1, 30), 32: (0, 32)}
