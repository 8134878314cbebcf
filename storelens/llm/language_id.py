"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams of one to three letters, word borders
included, by rank.  A document gets the same list, and its language is the profile whose
ranks differ least in total from the document's (the out-of-place distance).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROFILE = 300
UNKNOWN = "und"
BORDER = 32


@lru_cache(maxsize=1)
def letter_numbers() -> np.ndarray:
    """For each code point a 10-bit number of its lower-case letter, or BORDER for no letter.

    Letters below U+0400 keep their own number, later ones share numbers.
    """
    out = np.full(0x110000, BORDER, np.int32)
    for code in range(0x110000):
        if (c := chr(code)).isalpha():
            low = ord(c.lower()[0])
            out[code] = low if low < 1024 else 64 + low % 960
    return out


def ngrams(text: str) -> np.ndarray:
    """All n-grams of one to three letters as integers; a word border counts as a letter.

    Grams of borders alone are left out.
    """
    c = letter_numbers()[np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32)]
    c = c[np.concatenate([[True], (c[1:] != BORDER) | (c[:-1] != BORDER)])]
    solid = c != BORDER
    pair = c[:-1] << 10 | c[1:]
    triple = pair[:-1] << 10 | c[2:]
    return np.concatenate([c[solid], pair[solid[:-1] | solid[1:]], triple[solid[1:-1]]])


def counted(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    grams = np.sort(grams)
    first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]])) if len(grams) else np.empty(0, np.int64)
    return grams[first], np.diff(first, append=len(grams))


def ranked(grams: np.ndarray, most: int = PROFILE) -> np.ndarray:
    """The most frequent grams first; equally frequent ones by their number."""
    values, counts = counted(grams)
    if len(values) > most:
        least = np.partition(counts, len(counts) - most)[len(counts) - most]
        values, counts = values[counts >= least], counts[counts >= least]
    return values[np.argsort(-counts, kind="stable")][:most]


def learn_profiles(docs: DataFrame, lang: str = "lang", text: str = "text") -> dict[str, np.ndarray]:
    """The profile of each language in ``docs``, from the n-gram counts of all its texts.

    Counts are summed inside each batch first, then over the cluster.  Only the top of each
    profile reaches the driver.
    """
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for name, texts in frame.groupby("lang")["text"]:
                held, size = [], 0
                for k, x in enumerate(texts, 1):
                    held.append(ngrams(x))
                    size += len(held[-1])
                    if size > 4_000_000 or k == len(texts):
                        values, counts = counted(np.concatenate(held))
                        held, size = [], 0
                        yield pd.DataFrame({"lang": name, "gram": values, "n": counts})

    rows = docs.selectExpr(f"`{lang}` AS lang", f"`{text}` AS text").where("lang IS NOT NULL AND text != ''")
    counts = rows.mapInPandas(count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= PROFILE)
    found: dict[str, list] = {}
    for r in top.select("lang", "gram", "rank").orderBy("lang", "rank").collect():
        found.setdefault(r.lang, []).append(r.gram)
    return {k: np.array(v, np.int32) for k, v in found.items()}


class Identifier:
    def __init__(self, profiles: dict[str, np.ndarray]):
        self.names = sorted(profiles)
        self.grams = np.unique(np.concatenate([profiles[n] for n in self.names])) if profiles else np.empty(0, np.int32)
        self.rank = np.full((len(self.grams) + 1, len(self.names)), -1, np.int64)
        for k, n in enumerate(self.names):
            self.rank[np.searchsorted(self.grams, profiles[n]), k] = np.arange(len(profiles[n]))

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and a score from 0 to 1: how close the ranks are to the profile's."""
        if not text or not self.names or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        own = ranked(ngrams(text))
        if not len(own):
            return UNKNOWN, 0.0
        at = np.searchsorted(self.grams, own)
        known = self.grams[np.minimum(at, len(self.grams) - 1)] == own
        rank = self.rank[np.where(known, at, len(self.grams))]
        apart = np.where(rank < 0, PROFILE, np.abs(rank - np.arange(len(own))[:, None])).sum(axis=0)
        best = int(apart.argmin())
        return self.names[best], 1.0 - float(apart[best]) / (PROFILE * len(own))


def identify_languages(docs: DataFrame, training: Column, key: str = "doc_id", lang: str = "lang",
                       text: str = "text") -> DataFrame:
    """Predict the language of every text from profiles of the rows where ``training`` holds.

    Returns the key, ``lang_pred`` and ``score``.  Null texts and texts without a letter get
    ``und`` and 0, and so does everything if there is nothing to learn from; a tie goes to
    the first language by name.
    """
    model = Identifier(learn_profiles(docs.where(training), lang, text))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [shared.value.predict(x) for x in frame["text"]]
            yield pd.DataFrame({"key": frame["key"], "lang_pred": [x[0] for x in found], "score": [x[1] for x in found]})

    kind = docs.schema[key].dataType.simpleString()
    return (docs.selectExpr(f"`{key}` AS key", f"`{text}` AS text")
            .mapInPandas(run, f"key {kind}, lang_pred string, score double").withColumnRenamed("key", key))
