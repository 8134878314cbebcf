"""Toxicity scores from a subsequence string kernel and a support vector machine.

Two words are alike if they share letter triples in order, gaps allowed at a cost, so an
insult with an extra, missing or separated letter is still close to itself.  Words are
mapped by their kernel with a set of landmark words (Nystroem), a linear support vector
machine separates the most suspicious words of sentences from toxic and clean documents,
and a document's three most suspicious words are turned into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.common import ascii_words

SAMPLE = 3000       # labelled documents of either class that the model learns from
LANDMARKS = 128     # landmark words from toxic documents, and half as many from clean ones
SPAN = 5            # letters from the first to the last of a triple, at most
POWER = 4           # a higher power of the kernel tells close words apart more sharply
CLEAN_WORDS = 4000  # words of clean sentences, closest to an insult, that the machine learns from
WORST = 3           # most suspicious words that decide on a document
DECAY = 0.6         # cost of each letter that a shared triple spans
PIECE = 20          # longer words are scored in overlapping pieces
KINDS = 39          # a-z, twelve kinds of bytes of other letters, and the border of a word
# Keeps a-z, marks bytes of other letters, and drops digits and signs put between letters.
SYMBOLS = bytes(b if 97 <= b <= 122 else 123 + b % 12 for b in range(256))
BORDER = bytes([97 + KINDS - 1])
DROPPED = bytes(b for b in range(128) if not 97 <= b <= 122)
SPACED = re.compile(rb"(?<![a-z])(?:[a-z][^a-z0-9]){3,}[a-z](?![a-z])")
SENTENCE = re.compile(r"[.!?\n]+")


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words; letters set apart by single signs are read as one more word."""
    words = ascii_words(text)
    if words:
        words += [x.translate(None, DROPPED) for x in SPACED.findall(b" ".join(words))]
    return words


@lru_cache(maxsize=PIECE + 1)
def _triples(n: int) -> tuple[np.ndarray, np.ndarray]:
    at = np.array([c for c in combinations(range(n), 3) if c[2] - c[0] < SPAN]).T
    return at, (DECAY ** (at[2] - at[0] + 1)).astype(np.float32)


def triple_features(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and weights of all letter triples of equally long words; weights have unit norm."""
    at, weight = _triples(words.shape[1])
    gram = (words[:, at[0]] * KINDS + words[:, at[1]]) * KINDS + words[:, at[2]]
    order = np.argsort(gram.astype(np.uint16), axis=1, kind="stable")
    flat = np.take_along_axis(gram + np.arange(len(gram))[:, None] * KINDS ** 3, order, 1).ravel()
    first = np.flatnonzero(np.concatenate([[True], flat[1:] != flat[:-1]]))
    total = np.add.reduceat(weight[order].ravel(), first)
    norm = np.sqrt(np.bincount(flat[first] // KINDS ** 3, total.astype(np.float64) ** 2, len(gram)))
    return gram, weight / norm[:, None].astype(np.float32)


def _letters(word: bytes) -> bytes:
    """The word's letters between two border marks."""
    return BORDER + word.translate(SYMBOLS, DROPPED) + BORDER


Landmarks = tuple[np.ndarray, np.ndarray]


def kernel(words: list[bytes], landmarks: Landmarks) -> np.ndarray:
    """Kernel of each word with every landmark, from 0 to 1.

    A long word counts by its best piece; one under three letters is like nothing.
    """
    row_of, weights = landmarks
    out, by_length = np.zeros((len(words), weights.shape[1]), np.float32), {}
    for k, word in enumerate(words):
        letters = _letters(word)
        n = len(letters)
        for a in range(0, max(1, n - PIECE // 2), PIECE // 2) if n > PIECE else (0,):
            piece = letters[a:a + PIECE]
            if len(piece) > 4:
                by_length.setdefault(len(piece), []).append((k, piece))
    for n, pieces in by_length.items():
        for a in range(0, len(pieces), 500):
            row = np.array([k for k, _ in pieces[a:a + 500]])
            code = np.frombuffer(b"".join(p for _, p in pieces[a:a + 500]), np.uint8).reshape(-1, n).astype(np.int64) - 97
            gram, weight = triple_features(code)
            np.maximum.at(out, row, np.matmul(weight[:, None], weights[row_of[gram]])[:, 0] ** POWER)
    return out


def _feature_matrix(words: list[bytes]) -> Landmarks:
    """Unit feature vectors of words as columns, with rows only for triples that occur.

    The first part gives each triple's row; row 0 is that of all other triples.
    """
    row_of, cells = np.zeros(KINDS ** 3, np.int32), []
    for k, word in enumerate(words):
        gram, weight = triple_features(np.frombuffer(_letters(word)[:PIECE], np.uint8)[None].astype(np.int64) - 97)
        cells.append((gram[0], np.full(gram.shape[1], k), weight[0]))
    gram, column, weight = map(np.concatenate, zip(*cells))
    own = np.unique(gram)
    row_of[own] = np.arange(1, len(own) + 1)
    weights = np.zeros((len(own) + 1, len(words)), np.float32)
    np.add.at(weights, (row_of[gram], column), weight)
    return row_of, weights


def _judge(words: list[bytes], landmarks: Landmarks, verdict: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """One number per word from its kernel values, worked out in parts to bound the memory."""
    return np.concatenate([verdict(kernel(words[a:a + 10_000], landmarks)) for a in range(0, len(words), 10_000)]
                          or [np.zeros(0)])


def _support_vector_machine(x: np.ndarray, y: np.ndarray, importance: np.ndarray, cost: float = 2000.0, steps: int = 1500) -> tuple[np.ndarray, float]:
    """Weights and offset that minimise |w|^2 / 2 + cost * mean squared hinge, classes weighed equally."""
    x1 = np.hstack([x, np.ones((len(x), 1))])
    share = importance * np.where(y > 0, 0.5 / max(importance[y > 0].sum(), 1), 0.5 / max(importance[y < 0].sum(), 1))
    w, past = np.zeros(x1.shape[1]), np.zeros(x1.shape[1])
    rate = 1 / (1 + 2 * cost * np.linalg.norm(x1 * np.sqrt(share)[:, None], 2) ** 2)
    for k in range(steps):
        ahead = w + k / (k + 3) * (w - past)
        short = np.maximum(0, 1 - y * (x1 @ ahead))
        slope = np.append(ahead[:-1], 0) - 2 * cost * x1.T @ (share * y * short)
        past, w = w, ahead - rate * slope
    return w[:-1], float(w[-1])


def _logistic(x: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Weights and offset of P(label = 1 | x), by Newton steps with a small penalty.

    Weights below 0 are taken out and the rest fitted again, so more suspicion never lowers
    the probability.
    """
    x, beta = np.column_stack([x, np.ones(len(x))]), np.zeros(x.shape[1] + 1)
    for step in range(100):
        if step % 25 == 0:
            x[:, :-1] *= beta[:-1] >= 0
            beta[:-1] = np.maximum(beta[:-1], 0)
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        h = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(beta))
        beta += np.clip(np.linalg.solve(h, x.T @ (label - p) - 0.1 * beta), -3, 3)
    return np.append(np.maximum(beta[:-1], 0), beta[-1])


def _worst(values: np.ndarray) -> np.ndarray:
    """The highest decisions, highest first, within [-1, 1].

    Long texts hold some odd word by chance, so three must agree; in a text of under 50
    words two or one decide, and the last of them stands for the missing ones.
    """
    if not len(values):
        return np.full(WORST, -1.0)
    n = min(WORST, 1 + len(values) // 25)
    top = np.sort(np.partition(values, len(values) - n)[-n:])[::-1]
    return np.clip(np.pad(top, (0, WORST - n), mode="edge"), -1, 1)


class ToxicWords(dict):
    """How suspicious each word is: the machine's decision, remembered for many words."""

    def __init__(self, landmarks: Landmarks, alpha: np.ndarray, bias: float, weights: np.ndarray, limit: int = 500_000):
        super().__init__()
        self.landmarks, self.alpha, self.bias, self.weights, self.limit = landmarks, alpha, bias, weights, limit

    def score(self, texts: Iterable[str | None]) -> list[float]:
        """A probability for each text."""
        out, part, size = [], [], 0
        for text in texts:
            part.append(words_of(text))
            size += len(part[-1])
            if size > 300_000:
                out += self._score(part)
                part, size = [], 0
        return out + self._score(part)

    def _score(self, lists: list[list[bytes]]) -> list[float]:
        if len(self) > self.limit:
            self.clear()
        new = list({w for words in lists for w in words if w not in self})
        self.update(zip(new, _judge(new, self.landmarks, lambda k: k @ self.alpha + self.bias).tolist()))
        worst = [_worst(np.fromiter(map(self.__getitem__, words), np.float64, len(words))) for words in lists]
        return [float(1 / (1 + np.exp(-(x @ self.weights[:-1] + self.weights[-1])))) for x in worst]


def spellings(word: bytes) -> list[bytes]:
    """The word with one letter doubled, one put in or one left out, at every inner place."""
    inner = range(1, len(word) - 1)
    return [word[:k] + x + word[k:] for k in inner for x in (word[k:k + 1], b"x")] + [
        word[:k] + word[k + 1:] for k in inner if len(word) > 5]


def learn(texts: list[str | None], toxic: np.ndarray) -> ToxicWords:
    """Fit the model on labelled documents.

    Landmarks are the words that mark toxic documents most clearly, and the words of clean
    ones most like them.  A sentence stands for its most suspicious word.  Sentences of toxic documents
    that hold a marking word teach what is toxic, also with a letter added or left out;
    the words of clean sentences that come closest to those teach what isn't.
    With one class or none every text gets the share of toxic documents.
    """
    toxic = np.asarray(toxic, int)
    if not len(toxic) or toxic.min() == toxic.max():
        share = float(np.clip(toxic.mean() if len(toxic) else 0, 0.01, 0.99))
        return ToxicWords((np.zeros(KINDS ** 3, np.int32), np.zeros((1, 1), np.float32)), np.zeros(1), 0.0, np.append(np.zeros(WORST), np.log(share / (1 - share))))
    number: dict[bytes, int] = {}  # each word is held once, however often it occurs
    of_sentence = [[s for s in ([number.setdefault(w, len(number)) for w in (x.translate(None, DROPPED) for x in words_of(part))
                                 if len(w) > 2] for part in SENTENCE.split(t or "")) if s] for t in texts]
    vocabulary = list(number)
    has = [Counter(), Counter()]
    for y, d in zip(toxic, of_sentence):
        has[y].update({k for s in d for k in s})
    n0, n1 = (toxic == 0).sum(), (toxic == 1).sum()

    def clarity(word: int) -> float:
        p = (has[0][word] + has[1][word] + 1) / (n0 + n1 + 2)
        return (has[1][word] / n1 - has[0][word] / n0) / np.sqrt(p * (1 - p) * (1 / n0 + 1 / n1))

    order = sorted(has[1], key=lambda k: (-clarity(k), vocabulary[k]))[:LANDMARKS]
    # Rare words are over-represented in one class by chance, so a marking word must recur.
    insults = [k for k in order if clarity(k) > 6 and has[1][k] > max(2, 0.008 * n1)] or order[:1]
    if not insults:
        return learn([], toxic[:0])
    marked = [vocabulary[k] for k in insults]
    insults = set(insults)
    suspicion = _judge(vocabulary, _feature_matrix(marked), lambda k: k.max(axis=1))
    clean = Counter()
    for y, d in zip(toxic, of_sentence):
        if not y:
            clean.update({max(s, key=suspicion.__getitem__) for s in d} - insults)
    # The clean sentences' words closest to an insult teach the most.
    taught = sorted(clean, key=lambda k: (-suspicion[k], k))[:CLEAN_WORDS]
    near = [vocabulary[k] for k in taught[:LANDMARKS // 2]]
    bad = marked + [v for w in marked for v in spellings(w)]
    landmarks = _feature_matrix(marked + near)
    values, vectors = np.linalg.eigh(kernel(marked + near, landmarks).astype(np.float64))
    kept = values > 1e-3
    whiten = vectors[:, kept] / np.sqrt(values[kept])
    x = kernel([vocabulary[k] for k in taught] + bad, landmarks) @ whiten
    importance = np.concatenate([[clean[k] for k in taught], np.where(np.arange(len(bad)) < len(marked), 10.0, 1.0)])
    w, bias = _support_vector_machine(x, np.repeat([-1.0, 1.0], [len(taught), len(bad)]), importance)
    alpha = (whiten @ w).astype(np.float32)
    suspicion = _judge(vocabulary, landmarks, lambda k: k @ alpha + bias)
    worst = np.array([_worst(suspicion[[k for s in d for k in s]]) for d in of_sentence])
    return ToxicWords(landmarks, alpha, bias, _logistic(worst, toxic))


def learn_from(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
               sample: int = SAMPLE) -> ToxicWords:
    """Fit on up to ``sample`` labelled rows of either class, chosen by a hash of the key."""
    marks = labels.selectExpr(f"`{key}` AS key", f"`{label}` AS toxic").where("toxic IN (0, 1)")
    rows = []
    for value in (0, 1):
        some = marks.where(F.col("toxic") == value).orderBy(F.xxhash64("key"), "key").limit(sample)
        rows += docs.selectExpr(f"`{key}` AS key", f"`{text}` AS text").join(F.broadcast(some), "key").select(
            "key", "text", "toxic").collect()
    rows.sort(key=lambda r: (r.key, r.text or ""))
    return learn([r.text for r in rows], np.array([r.toxic for r in rows], int))


def score_toxicity(docs: DataFrame, model: ToxicWords, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Probability that each whole text is toxic: the key and ``score``.

    Null and empty texts, and those without a word of three letters, get the score of a text
    that shares nothing with any insult.
    """
    model.clear()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            # A worker keeps the broadcast model, and with it the words it has judged.
            yield pd.DataFrame({"key": frame["key"], "score": shared.value.score(frame["text"])})

    kind = docs.schema[key].dataType.simpleString()
    return (docs.selectExpr(f"`{key}` AS key", f"`{text}` AS text")
            .mapInPandas(run, f"key {kind}, score double").withColumnRenamed("key", key))
