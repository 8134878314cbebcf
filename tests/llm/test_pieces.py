"""SentencePiece encoding and decoding against the public library."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import sentencepiece

from storelens.llm import piece_bpe
from storelens.llm.bpe import read_vocabulary

PARTS = ["a", "b", "the", "ing", "in", "er", " ", "  ", "    ", "\n", "\t", "\x00", "▁", "é", "é", "ß", "漢", "梦", "🙂", "<s>", "<0x0A>", "12", "!!", "À"]


@pytest.fixture(scope="module")
def model():
    return read_vocabulary("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def public(model):
    return sentencepiece.SentencePieceProcessor(model_proto=model)


@pytest.fixture(scope="module")
def coder(model):
    return piece_bpe.PieceEncoder(model)


def test_ids_and_texts_equal_those_of_the_library(coder, public):
    rng = random.Random(5)
    for text in ["", " ", "a" * 3000, " " * 700, *("".join(rng.choices(PARTS, k=rng.randint(1, 16))) for _ in range(4000))]:
        ids = coder.encode(text)
        assert ids.tolist() == public.encode(text, add_eos=True), text
        assert coder.decode(ids) == public.decode(ids.tolist())


def test_any_ids_decode_as_in_the_library(coder, public):
    rng = random.Random(6)
    for _ in range(2000):
        ids = [rng.choice([rng.randrange(1, 300), rng.randrange(1, 32000)]) for _ in range(rng.randint(0, 9))]
        assert coder.decode(np.array(ids, np.uint32)) == public.decode(ids), ids


def test_every_piece_stands_where_merging_puts_it(coder):
    """The table of last tokens gives what merging pair by pair gives."""
    rng = random.Random(7)
    for _ in range(500):
        text = "▁" + "".join(rng.choices("theinrsao", k=rng.randint(1, 20)))
        assert coder.encode_letters(text) == [coder.id[p] for p in coder.merge(text)]


def test_round_trip_digests(spark, model, public):
    texts = [None, "", " x", "Hello  world\n", "é漢🙂", "ab" * 4000, "same", "same"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS key", "2 AS n_tokens")
    got = {r.doc_id: r for r in piece_bpe.encode_round_trip(df, model).collect()}
    for k, text in enumerate(texts):
        ids = public.encode(text or "", add_eos=True)
        assert got[k].n_tokens == len(ids)
        assert got[k].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert got[k].decoded_sha256 == hashlib.sha256(public.decode(ids).encode()).hexdigest()
    assert piece_bpe.encode_round_trip(df.limit(0), model).count() == 0
