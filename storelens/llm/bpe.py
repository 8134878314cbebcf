"""Byte-level BPE encoding and decoding with an Aho-Corasick automaton over the vocabulary.

Merging pairs one by one takes quadratic time on long pieces.  Instead the automaton finds
the tokens at each position, the encoder walks from longest match to longest match, and
steps back wherever two neighbouring tokens could not stand side by side after merging.
That test is remembered per token pair, so the result equals the merges exactly.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame

# The split pattern the rank files were made with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A space before a visible character always starts a new piece, so texts can be cut there.
CUT = re.compile(r" (?=[!-~À-ɏ])")


def chunks(text: str) -> list[str]:
    """Cut a text at spaces that begin a piece; joined, the chunks give the text again."""
    first, *rest = CUT.split(text)
    return [first, *[" " + x for x in rest]] if first else [" " + x for x in rest]


class ChunkCache(dict):
    """Ids of chunks as 32-bit integers in bytes, up to ``limit`` chunks in memory."""

    def __init__(self, encode: Callable[[str], Iterable[int]], limit: int = 400_000):
        super().__init__()
        self.encode, self.limit = encode, limit

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        ids = array("I", self.encode(chunk)).tobytes()
        if len(chunk) <= 64:
            self[chunk] = ids
        return ids

    def ids_of(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, chunks(text)))


class BytePairEncoder:
    """Encodes and decodes by a list of token ranks."""

    def __init__(self, rank_file: bytes, pattern: str = PATTERN):
        self.tokens: list[bytes] = []
        for line in rank_file.splitlines():
            if line:
                token, rank = line.split()
                if int(rank) != len(self.tokens):
                    raise ValueError("ranks must count up from 0 without gaps")
                self.tokens.append(base64.b64decode(token))
        self.rank = {t: i for i, t in enumerate(self.tokens)}
        self.find = regex.compile(pattern).findall
        self.length = list(map(len, self.tokens))
        self.automaton = ahocorasick.Automaton()
        for i, token in enumerate(self.tokens):
            self.automaton.add_word(token.decode("latin-1"), (len(token) - 1, i))
        self.automaton.make_automaton()
        # For each token, the longest token that is a proper prefix of it, or -1.
        self.shorter = [next((self.rank[t[:k]] for k in range(len(t) - 1, 0, -1) if t[:k] in self.rank), -1)
                        for t in self.tokens]
        self.merged: dict[tuple[int, int], int] = {}
        self.parts: list[tuple[int, int]] = []
        self.fits_memo: dict[int, bool] = {}
        self.pieces: dict[str, list[int]] = {}
        for i, token in enumerate(self.tokens):
            self.parts.append(self._last_merge(i, token))
        self.fits_memo.clear()

    def _last_merge(self, i: int, token: bytes) -> tuple[int, int]:
        """The two tokens whose merge makes token ``i``; a single byte stands for itself."""
        for cut in range(len(token) - 1, 0, -1):
            a, b = self.rank.get(token[:cut], i), self.rank.get(token[cut:], i)
            if a < i and b < i and self._meet(a, b):
                self.merged[a, b] = i
                return a, b
        return i, i

    def _meet(self, a: int, b: int) -> bool:
        """Whether ``a`` and ``b`` stay apart when their bytes are merged by rank.

        Undo merges on both sides of the border, latest first.  A merge across the border
        that ranks before the merge just undone would have happened first.
        """
        bound = len(self.tokens)
        while True:
            if self.merged.get((a, b), bound) < bound:
                return False
            if a > b:
                bound, inner = a, self.parts[a][1]
                if inner == a:
                    bound, inner = b + 1, self.parts[b][0]
                    if inner == b:
                        return True
                    b = inner
                else:
                    a = inner
            else:
                bound, inner = b + 1, self.parts[b][0]
                if inner == b:
                    bound, inner = a, self.parts[a][1]
                    if inner == a:
                        return True
                    a = inner
                else:
                    b = inner

    def _remember(self, pair: int) -> bool:
        if len(self.fits_memo) > 1_000_000:
            self.fits_memo.clear()
        self.fits_memo[pair] = fit = self._meet(pair >> 32, pair & 0xFFFFFFFF)
        return fit

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one piece of the split pattern."""
        whole = self.rank.get(piece)
        if whole is not None:
            return [whole]
        longest = [0] * len(piece)
        for end, (before, i) in self.automaton.iter(piece.decode("latin-1")):
            longest[end - before] = i  # matches come by their end, so the last is the longest
        out: list[int] = []
        dead = bytearray(len(piece) + 1)
        fits, length, shorter = self.fits_memo, self.length, self.shorter
        pos, i, stop = 0, longest[0], len(piece)
        while True:
            while i >= 0:
                if not dead[pos + length[i]]:
                    if not out:
                        break
                    pair = out[-1] << 32 | i
                    fit = fits.get(pair)
                    if fit or fit is None and self._remember(pair):
                        break
                i = shorter[i]
            if i >= 0:
                out.append(i)
                pos += length[i]
                if pos == stop:
                    return out
                i = longest[pos]
            else:
                dead[pos] = 1
                i = out.pop()
                pos -= length[i]
                i = shorter[i]

    def encode(self, text: str) -> list[int]:
        out: list[int] = []
        for piece in self.find(text):
            ids = self.pieces.get(piece)
            if ids is None:
                ids = self.encode_piece(piece.encode())
                if len(self.pieces) >= 400_000:
                    self.pieces.clear()
                if len(piece) <= 64:
                    self.pieces[piece] = ids
            out += ids
        return out

    def decode(self, ids: bytes) -> bytes:
        """Bytes of ids given as little-endian 32-bit integers."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file from ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


@lru_cache(maxsize=1)
def _worker_coder(rank_file: bytes) -> tuple[BytePairEncoder, ChunkCache]:
    """One encoder for all tasks of a Python worker, so that its caches stay warm."""
    coder = BytePairEncoder(rank_file)
    return coder, ChunkCache(coder.encode)


def encode_round_trip(docs: DataFrame, rank_file: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text, decode the ids again, and return digests of both.

    A null or empty text has no ids; both digests are then those of no bytes.  Repeated
    keys each get their row.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(rank_file)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder, cache = _worker_coder(ranks.value)
        for frame in frames:
            rows = []
            for x in frame["text"]:
                ids = cache.ids_of(x) if x else b""
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(coder.decode(ids)).hexdigest()))
            out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            out.insert(0, "key", frame["key"].to_numpy())
            yield out

    kind = docs.schema[key].dataType.simpleString()
    return (docs.selectExpr(f"`{key}` AS key", f"`{text}` AS text")
            .mapInPandas(run, f"key {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
            .withColumnRenamed("key", key))
