"""Byte-pair encoding against the public encoder, and packing laws."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pytest
import tiktoken

from storelens.llm import bpe, packing

TEXTS = [None, "", " ", "a", "Hello  world\n\n x", "it's <|endoftext|> 123456", "é漢🙂 \t\r\n", "ab" * 3000, "a" * 500, "same", "same"]


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_vocabulary("byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def public(ranks):
    return tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=bpe.BytePairEncoder(ranks).rank, special_tokens={})


def test_ids_equal_those_of_the_public_encoder(ranks, public):
    coder = bpe.BytePairEncoder(ranks)
    cache = bpe.ChunkCache(coder.encode, limit=50)
    rng = random.Random(3)
    parts = ["a", "b", "th", "ing", "é", " ", "  ", "\n", "\t", "'s", "\x1c", "12", "漢", "🙂", "-", "!!", " ", "À"]
    made = ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(3000)]
    for text in [*filter(None, TEXTS), *made]:
        ids = cache.ids_of(text)
        assert np.frombuffer(ids, "<u4").tolist() == public.encode_ordinary(text), text
        assert coder.decode(ids) == text.encode()


def test_round_trip_digests(spark, ranks, public):
    df = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").selectExpr("*", "1 AS key", "2 AS n_tokens")
    got = {r.doc_id: r for r in bpe.encode_round_trip(df, ranks).collect()}
    for k, text in enumerate(TEXTS):
        ids = np.array(public.encode_ordinary(text or ""), "<u4").tobytes()
        assert (got[k].n_tokens, got[k].ids_sha256) == (len(ids) // 4, hashlib.sha256(ids).hexdigest())
        assert got[k].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert bpe.encode_round_trip(df.limit(0), ranks).count() == 0


def test_every_token_is_packed_once_without_gaps(spark):
    from tokenizers import Tokenizer

    vocabulary = bpe.read_vocabulary("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_str(vocabulary.decode())
    tokenizer.encode_special_tokens = True
    texts = [*TEXTS * 3, "a" + " " * 12_000 + "b"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS length", "2 AS bin")
    rows = packing.pack(df, vocabulary, window=64).collect()
    windows: dict[int, list] = {}
    for r in rows:
        windows.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in windows.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64
    for k, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = sorted((r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == k)
        assert [s for s, _, _ in own] == np.cumsum([0, *[n for _, n, _ in own]])[:-1].tolist()
        assert sum(n for _, n, _ in own) == len(ids) == next(r.doc_tokens for r in rows if r.doc_id == k)
        assert all(zlib.crc32(ids[s:s + n].tobytes()) == c for s, n, c in own)
    assert packing.pack(df.limit(0), vocabulary).count() == 0


def test_ranks_come_from_the_vocabulary(ranks):
    assert packing.ranks_of(bpe.read_vocabulary("byte_bpe_50k.json")) == bpe.BytePairEncoder(ranks).rank
    with pytest.raises(ValueError):
        packing.ranks_of(b'{"model": {"vocab": {"a": 0, "b": 1, "ab": 3, "ba": 2}, "merges": ["a b", "b a"]}}')


def test_the_plan_uses_up_any_histogram_and_fills_windows():
    rng = np.random.default_rng(5)
    for counts in (rng.integers(0, 900, 64), rng.integers(0, 2, 64), np.eye(64, dtype=int)[40] * 100, np.zeros(64, int)):
        plan = packing.plan_windows(counts)
        used = np.zeros(64, int)
        for pattern, times in plan:
            assert sum(pattern) <= 64 and times > 0
            np.add.at(used, np.array(pattern) - 1, times)
        assert (used == counts).all()
    counts = rng.integers(500, 900, 64)
    assert (counts * np.arange(1, 65)).sum() / (64 * sum(t for _, t in packing.plan_windows(counts))) > 0.97
