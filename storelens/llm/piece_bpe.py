"""SentencePiece encoding and decoding through a table of last tokens.

Merging by score gives every prefix of a text exactly one encoding, so every prefix has
exactly one last token.  An Aho-Corasick automaton lists the pieces that end at a position;
the one that could stand after the last token of the text before it, without a merge across
the border, is the last token there.  Once the table reaches the end of the text, the ids
are read from it backwards.  The work is linear in the length of the text.
"""

from __future__ import annotations

import codecs
import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, pairwise

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame

from storelens.llm.bpe import ChunkCache

SPACE = "▁"    # stands for a space inside pieces
PROBE = " A ﬁ\t  é "
NONE = -np.inf  # score of two pieces that can't merge
# The text after a space, up to the next space that follows another character.
CHUNKS = re.compile(" ( *[^ ]+| *)").findall

# Bytes that aren't UTF-8 become one replacement character each.
codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceEncoder:
    """Encodes and decodes with the pieces and scores of a SentencePiece BPE model.

    The model must have byte fallback, put one space before a text and leave all else in it
    as it is; other models raise ValueError.
    """

    def __init__(self, model: bytes):
        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        if source.normalize(PROBE) != SPACE + PROBE.replace(" ", SPACE):
            raise ValueError("the model changes texts before it splits them")
        every = range(source.get_piece_size())
        self.pieces = [source.id_to_piece(i) for i in every]
        special = [source.is_control(i) or source.is_unknown(i) for i in every]
        self.single = [source.is_byte(i) for i in every]
        if any(map(source.is_unused, every)) or sum(self.single) != 256:
            raise ValueError("the model has unused pieces or no byte fallback")
        self.end = source.eos_id()
        self.byte_ids = [source.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.id = {self.pieces[i]: i for i in every if not special[i] and not self.single[i]}
        self.letters = {p for p in self.id if len(p) == 1}
        if not self.letters.issuperset("".join(self.id)):
            raise ValueError("the model has pieces with letters that aren't pieces")
        if any(SPACE in piece.lstrip(SPACE) for piece in self.id):
            raise ValueError("the model has pieces with a space after another character")
        self.score = {p: source.get_score(i) for p, i in self.id.items()}
        self.bytes = [b"" if special[i] else bytes([int(p[3:5], 16)]) if self.single[i]
                      else p.replace(SPACE, " ").encode() for i, p in enumerate(self.pieces)]
        self.decimal = [str(i) for i in every]
        self.length = list(map(len, self.pieces))
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.id.items():
            self.automaton.add_word(piece, (len(piece) - 1, i))
        self.automaton.make_automaton()
        self.apart: dict[int, bool] = {}
        self.known = ChunkCache(self.encode_chunk, limit=800_000)

    def merge(self, text: str) -> list[str]:
        """Pieces of a short text, found merge by merge: the best score first, then the leftmost."""
        parts, score = list(text), self.score
        scores = [score.get(a + b, NONE) for a, b in pairwise(parts)]
        while scores and (best := max(scores)) > NONE:
            i = scores.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del scores[i]
            for k in (i - 1, i):
                if 0 <= k < len(scores):
                    scores[k] = score.get(parts[k] + parts[k + 1], NONE)
        return parts

    def _stay_apart(self, pair: int) -> bool:
        """Whether two neighbouring pieces come out of their joined text unchanged.

        The end id stands for the border before the first piece.
        """
        if len(self.apart) > 1_000_000:
            self.apart.clear()
        parts = [self.pieces[i] for i in (pair >> 32, pair & 0xFFFFFFFF) if i != self.end]
        self.apart[pair] = fit = self.merge("".join(parts)) == parts
        return fit

    def encode_letters(self, text: str) -> list[int]:
        """Ids of a text whose characters are all pieces, with spaces written as in pieces."""
        last = [self.end] + [-1] * len(text)
        apart = self.apart
        for end, (before, i) in self.automaton.iter(text):
            if last[end + 1] < 0:
                pair = last[end - before] << 32 | i
                fit = apart.get(pair)
                if fit or fit is None and self._stay_apart(pair):
                    last[end + 1] = i
        out: list[int] = []
        at, length = len(text), self.length
        while at:
            i = last[at]
            out.append(i)
            at -= length[i]
        out.reverse()
        return out

    def encode_chunk(self, chunk: str) -> list[int]:
        """Ids of a space and ``chunk``, which has no space after another character."""
        text = SPACE + chunk.replace(" ", SPACE)
        if self.letters.issuperset(text):
            return self.encode_letters(text)
        out: list[int] = []
        for known, run in groupby(text, self.letters.__contains__):
            # Characters without a piece merge with nothing: their UTF-8 bytes stand for them.
            out += self.encode_letters("".join(run)) if known else [self.byte_ids[b] for b in "".join(run).encode()]
        return out

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text, with the end id; an empty text has the end id only.

        No merge crosses the border before a space that follows another character, so texts
        are cut there and repeated chunks are encoded once.
        """
        text = text.replace(SPACE, " ")
        chunks = []
        if text:
            plain = "  " not in text and text[0] != " " != text[-1]
            chunks = text.split(" ") if plain else CHUNKS(" " + text)
        return np.frombuffer(b"".join(map(self.known.__getitem__, chunks)) + self.end.to_bytes(4, "little"), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        """Text of ids: without control pieces and without the space put before a text."""
        joined = b"".join(map(self.bytes.__getitem__, ids.tolist()))
        if len(ids) and not self.single[ids[0]]:
            joined = joined.removeprefix(b" ")
        return joined.decode("utf-8", "each_byte")


@lru_cache(maxsize=1)
def _worker_encoder(model: bytes) -> PieceEncoder:
    """One encoder for all tasks of a Python worker, so that its tables stay warm."""
    return PieceEncoder(model)


def encode_round_trip(docs: DataFrame, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text, decode the ids again, and return digests of both.

    ``ids_sha256`` is taken over the decimal ids joined by one space, ``decoded_sha256``
    over the decoded text in UTF-8.  A null text counts as empty and has the end id only.
    Repeated and null keys each get their row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = _worker_encoder(shared.value)
        for frame in frames:
            rows = []
            for x in frame["text"]:
                ids = coder.encode(x or "")
                rows.append((len(ids), hashlib.sha256(" ".join(map(coder.decimal.__getitem__, ids.tolist())).encode()).hexdigest(),
                             hashlib.sha256(coder.decode(ids).encode()).hexdigest()))
            out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            out.insert(0, "key", frame["key"].to_numpy())
            yield out

    kind = docs.schema[key].dataType.simpleString()
    return (docs.selectExpr(f"`{key}` AS key", f"`{text}` AS text")
            .mapInPandas(run, f"key {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
            .withColumnRenamed("key", key))
