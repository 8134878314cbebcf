"""Log-likelihood of whole documents under a gated recurrent language model.

Word counts cover the whole training corpus.  The most frequent words get classes of
similar frequency; the network predicts the class and then the word within it, which keeps
the softmax small.  Words beyond those share a last class, in which the corpus counts give
each word's probability.  The network is trained by truncated backpropagation in numpy on
all training documents, once each, in as many shards of bounded size as they need.  The shards
of a round are trained in parallel and their weights averaged, and the next round goes on from
there.  A document is scored in windows that pass the state on, so its whole text counts.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.common import WordHashes, ascii_words, stage

END = b"\n"          # stands for the end of a text; no word can contain it
HEAD = 50_000        # most frequent words, which have a place in the vocabulary
COUNTED = 400_000    # at most so many words have counts that every task holds; a join brings those of others
CLASSES, MEMBERS = 100, 100     # word classes of the network, and words in each
STATE = 32           # numbers in the state, and in a word's vector
WINDOW = 32          # steps through which errors are sent back
STREAMS = 256        # parts of a shard read side by side
SHARD_TOKENS = 1_000_000    # tokens that a shard should hold
PIECE = 20_000       # longer documents are cut, so that their pieces spread over the shards
ROUNDS = 4           # parts of the shards; each part starts from what those before learned
RATE = 0.035         # size of the first steps, which shrink to nothing by the last
FAN_IN = 8           # networks averaged at once
BLOCK = 1024         # tokens whose softmax is worked out at once


@dataclass
class Vocabulary:
    """Counts of the most frequent words by hash; the order gives class and place."""
    number: dict[int, int]
    count: np.ndarray
    total: int
    distinct: int
    later: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))    # hashes of further words, in order
    later_count: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    @classmethod
    def of(cls, counts: DataFrame) -> Vocabulary:
        """From a table of words and their counts."""
        sizes = counts.groupBy("n").agg(F.count(F.lit(1)).alias("words")).toPandas().sort_values("n", ascending=False)
        held = sizes["n"][sizes["words"].cumsum() <= COUNTED]
        top = counts.orderBy(F.desc("n"), "word").limit(HEAD).toPandas()
        later = counts.where(F.col("n") >= int(held.min())).toPandas().sort_values("word") if len(held) else top[:0]
        return cls(dict(zip(top["word"].tolist(), range(len(top)))), top["n"].to_numpy(np.int64),
                   int((sizes["n"] * sizes["words"]).sum()), int(sizes["words"].sum()),
                   later["word"].to_numpy(np.int64), later["n"].to_numpy(np.int64))

    def later_counts(self, hashed: np.ndarray) -> np.ndarray:
        """Counts of words beyond the head; 0 for those that aren't held."""
        if not len(self.later):
            return np.zeros(len(hashed), np.int64)
        at = np.minimum(np.searchsorted(self.later, hashed), len(self.later) - 1)
        return np.where(self.later[at] == hashed, self.later_count[at], 0)

    @property
    def rest(self) -> tuple[int, int]:
        """Tokens and distinct words that the network's classes don't hold."""
        own = min(len(self.count), CLASSES * MEMBERS)
        return self.total - int(self.count[:own].sum()), self.distinct - own


def _hashed(hashes: WordHashes, text: str | None) -> np.ndarray:
    return hashes.of([*ascii_words(text), END]).view(np.int64)


def count_words(texts: DataFrame) -> DataFrame:
    """Corpus count of every token of column ``text``, as ``word`` (a hash) and ``n``."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, seen = WordHashes(), Counter()

        def emit() -> pd.DataFrame:
            out = pd.DataFrame({"word": hashes.of(list(seen)).view(np.int64), "n": np.fromiter(seen.values(), np.int64, len(seen))})
            seen.clear()
            return out

        for frame in frames:
            for text in frame["text"]:
                seen.update(ascii_words(text))
                if len(seen) > 400_000:
                    yield emit()
            seen[END] += len(frame)
        if seen:
            yield emit()

    return texts.select("text").mapInPandas(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Network:
    """Gated recurrent cell with a class-factored softmax.

    It starts from the word counts, so training only has to learn what the context adds.
    """

    def __init__(self, count: np.ndarray, rest: int, seed: int = 1):
        rng = np.random.default_rng(seed)
        words = CLASSES * MEMBERS

        def small(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) / np.sqrt(STATE)).astype(np.float32)

        share = np.full(words, 1e-3)
        share[:len(count)] = count[:words]
        classes = np.append(share.reshape(CLASSES, MEMBERS).sum(axis=1), rest + 1)
        self.w = {"embed": small(words + 1, STATE), "input": small(STATE, 3 * STATE), "state": small(STATE, 3 * STATE),
                  "gate": np.zeros(3 * STATE, np.float32), "class": small(STATE, CLASSES + 1) * 0.1,
                  "class_bias": np.log(classes / classes.sum()).astype(np.float32), "word": small(words, STATE) * 0.1,
                  "word_bias": np.log(share / np.repeat(classes[:-1], MEMBERS)).astype(np.float32)}

    def inputs(self, words: np.ndarray) -> np.ndarray:
        """What words add to the gates: a column for each word, a matrix for each row of ``words``."""
        x = self.w["input"].T @ self.w["embed"][words].swapaxes(-1, -2)
        x += self.w["gate"][:, None]
        return x

    def step(self, x: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state of each column, with the gates that led to it."""
        u = self.w["state"].T @ h
        gates = x[:2 * STATE] + u[:2 * STATE]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        z, r, un = gates[:STATE], gates[STATE:], u[2 * STATE:]
        n = r * un
        n += x[2 * STATE:]
        np.tanh(n, out=n)
        out = h - n
        out *= z
        out += n
        return out, z, r, n, un

    def _choice(self, part: str, own: slice, h: np.ndarray, target: np.ndarray, slope: dict | None,
                out: np.ndarray, back: np.ndarray | None) -> None:
        """Adds the log probability of ``target`` among the outcomes ``own`` of a softmax; with ``slope``, gradients too."""
        weights, bias = self.w[part][:, own].T if part == "class" else self.w[part][own], self.w[f"{part}_bias"][own]
        at = np.arange(len(target))
        p = h @ weights.T
        p += bias
        out += p[at, target]
        np.exp(p, out=p)
        total = p.sum(axis=1)
        if not 1e-30 < total.min() <= total.max() < 1e30:  # beyond the range of numbers: relative to the largest
            p = h @ weights.T + bias
            most = p.max(axis=1)
            out -= most
            np.exp(p - most[:, None], out=p)
            total = p.sum(axis=1)
        out -= np.log(total)
        if slope is None:
            return
        # The gradient is p / -total; the few columns of h are divided instead of the many of p.
        p[at, target] -= total
        share = -1 / total
        slope[f"{part}_bias"][own] += share @ p
        more = p @ weights
        more *= share[:, None]
        back += more
        h = h * share[:, None]
        if part == "class":
            slope[part][:, own] += h.T @ p
        else:
            slope[part][own] += p.T @ h

    def word_scores(self, h: np.ndarray, target: np.ndarray, slope: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log probability of each target after state ``h``; with ``slope``, adds gradients.

        A target of CLASSES * MEMBERS or more is the class of all other words.
        """
        kind = np.minimum(target // MEMBERS, CLASSES).astype(np.uint8)
        order = np.argsort(kind, kind="stable")
        kind, place, h = kind[order], (target % MEMBERS)[order], h[order]
        value, back = np.zeros(len(order), h.dtype), None if slope is None else np.zeros_like(h)

        def add(part: str, own: slice, which: np.ndarray, first: int, last: int) -> None:
            for a in range(first, last, BLOCK):
                on = slice(a, min(a + BLOCK, last))
                self._choice(part, own, h[on], which[on], slope, value[on], None if back is None else back[on])

        add("class", slice(None), kind, 0, len(order))
        cuts = np.searchsorted(kind, np.arange(CLASSES + 1)).tolist()
        for c in range(CLASSES):
            add("word", slice(c * MEMBERS, (c + 1) * MEMBERS), place, cuts[c], cuts[c + 1])
        there = np.empty_like(order)
        there[order] = np.arange(len(order))
        return value[there], None if back is None else back[there]

    def slopes(self, seen: np.ndarray, target: np.ndarray, h: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray, float]:
        """Gradients of the log probability of ``target`` (steps x streams), sent back through all steps.

        Also returns the last state and the log probability itself.
        """
        x, states, past = self.inputs(seen), [np.ascontiguousarray(h.T)], []
        for now in x:
            after, *gates = self.step(now, states[-1])
            states.append(after)
            past.append(gates)
        slope = {k: np.zeros_like(v) for k, v in self.w.items()}
        value, back = self.word_scores(np.concatenate([s.T for s in states[1:]]), target.ravel(), slope)
        back, dh = back.reshape(*seen.shape, STATE), np.zeros_like(states[0])
        for k in range(len(seen) - 1, -1, -1):
            (z, r, n, un), gates = past[k], x[k]    # gradients take the place of the inputs
            dh += back[k].T
            keep = 1 - z
            keep *= dh
            dn = n * n
            np.subtract(1, dn, out=dn)
            dn *= keep
            np.subtract(states[k], n, out=n)
            n *= z
            np.multiply(n, keep, out=gates[:STATE])
            inner = dn * r
            un *= inner
            np.subtract(1, r, out=r)
            np.multiply(un, r, out=gates[STATE:2 * STATE])
            gates[2 * STATE:] = inner
            slope["state"] += states[k] @ gates.T
            dh *= z
            dh += self.w["state"] @ gates
            gates[2 * STATE:] = dn
            slope["input"] += (gates @ self.w["embed"][seen[k]]).T
        slope["gate"] += x.sum(axis=(0, 2))
        # Equal words share their vector, so their gradients are summed.
        each, seen = (x.swapaxes(1, 2) @ self.w["input"].T).reshape(-1, STATE), seen.ravel()
        order = np.argsort(seen.astype(np.int16), kind="stable")
        words = seen[order]
        starts = np.flatnonzero(np.diff(words, prepend=-1))
        slope["embed"][words[starts]] = np.add.reduceat(each[order], starts)
        return slope, states[-1].T, float(value.sum())

    def train(self, stream: np.ndarray, rate: float, last_rate: float, streams: int = STREAMS) -> None:
        """One pass over a token stream, cut into parallel streams, with Adam steps per window."""
        streams = max(1, min(streams, (len(stream) - 1) // WINDOW))
        steps = (len(stream) - 1) // streams
        if steps < 1:
            return
        x = stream[:steps * streams].reshape(streams, steps).T
        y = stream[1:steps * streams + 1].reshape(streams, steps).T
        mean = {k: np.zeros_like(v) for k, v in self.w.items()}
        square = {k: np.zeros_like(v) for k, v in self.w.items()}
        h = np.zeros((streams, STATE), np.float32)
        for t, a in enumerate(range(0, steps, WINDOW), 1):
            slope, h, _ = self.slopes(x[a:a + WINDOW], y[a:a + WINDOW], h)
            size = (rate + (last_rate - rate) * a / steps) * (1 - 0.99 ** t) ** 0.5 / (1 - 0.9 ** t)
            share = 1 / x[a:a + WINDOW].size
            for k in slope:
                flat = [part[k].reshape(-1) for part in (slope, mean, square, self.w)]
                for lo in range(0, flat[0].size, 16 * BLOCK):
                    g, m, s, w = (part[lo:lo + 16 * BLOCK] for part in flat)
                    m *= 0.9
                    m += g * (0.1 * share)
                    g *= share
                    g *= g
                    g *= 0.01
                    s *= 0.99
                    s += g
                    np.sqrt(s, out=g)
                    g += 1e-6
                    np.divide(m, g, out=g)
                    g *= size
                    w += g

    def score(self, documents: list[np.ndarray], start: int) -> np.ndarray:
        """Natural log probability of each document, its state carried from window to window."""
        out = np.zeros(len(documents))
        order = np.argsort([-len(d) for d in documents], kind="stable")     # longest first
        length = np.array([len(documents[k]) for k in order])
        if not length.any():
            return out
        words, begin = np.concatenate([documents[k] for k in order]), np.cumsum(length) - length
        seen = np.roll(words, 1)
        seen[begin[length > 0]] = start
        on = np.searchsorted(-length, -np.arange(length[0]), side="left")    # documents that reach each step
        h, states, at, held = np.zeros((STATE, len(order)), np.float32), [], [], 0
        for k, width in enumerate(on.tolist()):
            at.append(begin[:width] + k)
            h = self.step(self.inputs(seen[at[-1]]), h[:, :width])[0]
            states.append(h.T)
            held += width
            if held >= WINDOW * STREAMS or k + 1 == len(on):
                value, _ = self.word_scores(np.concatenate(states), words[np.concatenate(at)])
                out += np.bincount(np.concatenate([np.arange(len(x)) for x in at]), value, len(order))
                states, at, held = [], [], 0
        total = np.empty_like(out)
        total[order] = out
        return total


class Places(dict):
    """Places of words in the vocabulary, HEAD for words beyond it; remembered up to ``limit`` words."""

    def __init__(self, vocabulary: Vocabulary, limit: int = 500_000):
        super().__init__()
        self.number, self.limit, self.hashes = vocabulary.number, limit, WordHashes(1)

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        self[word] = value = self.number.get(int(self.hashes.of([word]).view(np.int64)[0]), HEAD)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def token_streams(texts: DataFrame, vocabulary: Broadcast, shards: int, key: str = "key") -> DataFrame:
    """Every token of ``texts`` as its place in the network's classes: one ``stream`` for each ``shard``."""
    def number(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places = Places(vocabulary.value)
        for frame in frames:
            rows = []
            for k, text in zip(frame["key"], frame["text"]):
                tokens = np.minimum(places.of([*ascii_words(text), END]), CLASSES * MEMBERS).astype(np.int16)
                rows += [(k, a // PIECE, tokens[a:a + PIECE].tobytes()) for a in range(0, len(tokens), PIECE)]
            yield pd.DataFrame(rows, columns=["key", "piece", "tokens"])

    def join(frame: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"shard": frame["shard"].iloc[:1], "stream": [b"".join(frame.sort_values(["key", "piece"])["tokens"])]})

    kind = texts.schema[key].dataType.simpleString()
    return (texts.select(F.col(key).alias("key"), "text").mapInPandas(number, f"key {kind}, piece long, tokens binary")
            .withColumn("shard", F.pmod(F.xxhash64("key", "piece"), F.lit(shards)))
            .groupBy("shard").applyInPandas(join, "shard long, stream binary"))


def _average(parts: Iterable[tuple[dict[str, np.ndarray], int]]) -> tuple[dict[str, np.ndarray], int]:
    """Mean of the networks' weights, each counted by its tokens, and the sum of the tokens."""
    mean, total = {}, 0
    for weights, tokens in parts:
        total += tokens
        mean = {k: mean[k] + (w - mean[k]) * (tokens / total) if mean else w.astype(np.float64) for k, w in weights.items()}
    return {k: w.astype(np.float32) for k, w in mean.items()}, total


def _fit_shards(weights: bytes, end: int, rate: float, last_rate: float):
    def fit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        nodes = []

        def trained() -> Iterator[tuple[dict[str, np.ndarray], int]]:
            for frame in frames:
                for shard, stream in zip(frame["shard"], frame["stream"]):
                    own, tokens = pickle.loads(weights), np.frombuffer(stream, np.int16).astype(np.int64)
                    own.train(np.append(end, tokens), rate, last_rate)
                    nodes.append(shard)
                    yield own.w, len(tokens)

        mean, total = _average(trained())
        if nodes:
            yield pd.DataFrame({"node": nodes[:1], "weights": [pickle.dumps(mean)], "tokens": [total]})
    return fit


def _merge(frame: pd.DataFrame) -> pd.DataFrame:
    mean, total = _average((pickle.loads(w), n) for w, n in zip(frame["weights"], frame["tokens"]))
    return pd.DataFrame({"node": frame["node"].iloc[:1], "weights": [pickle.dumps(mean)], "tokens": [total]})


def train_network(texts: DataFrame, vocabulary: Vocabulary, key: str = "key") -> Network:
    """A network that has learned from every text once, in rounds of shards trained in parallel."""
    context = texts.sparkSession.sparkContext
    shards = max(1, -(-vocabulary.total // SHARD_TOKENS))
    streams = stage(token_streams(texts, context.broadcast(vocabulary), shards, key), "language-model")
    end = min(Places(vocabulary)[END], CLASSES * MEMBERS)
    network, row = Network(vocabulary.count, vocabulary.rest[0]), "node long, weights binary, tokens long"
    rounds = min(ROUNDS, shards)
    for turn in range(rounds):
        left = len(range(turn, shards, rounds))
        fit = _fit_shards(pickle.dumps(network), end, RATE * (1 - turn / rounds), RATE * (1 - (turn + 1) / rounds))
        # Ranges give each shard of the round a task of its own.
        trained = streams.where(F.col("shard") % rounds == turn).repartitionByRange(left, "shard").mapInPandas(fit, row)
        while left > FAN_IN:  # so that the driver gets a few networks, however many shards there are
            left = -(-left // FAN_IN)
            trained = trained.withColumn("node", F.pmod("node", F.lit(left))).groupBy("node").applyInPandas(_merge, row)
        mean, _ = _average((pickle.loads(r.weights), r.tokens) for r in trained.collect())
        if mean:
            network.w = mean
    return network


def score_documents(docs: DataFrame, training: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text with a model of the rows where ``training`` holds.

    Returns the key, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability from add-one word counts) and
    ``score`` (log10 probability under the recurrent model).  All words never seen count as
    one outcome in both.  Null texts count as empty: an end alone.  Keys must be unique.
    """
    job = "language-model"
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    learn = docs.where(training).select(F.col(key).alias("key"), F.col(text).alias("text"))
    counts = stage(count_words(learn), job)
    vocabulary = Vocabulary.of(counts)
    network = train_network(learn, vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, network))
    other, (rest_tokens, rest_words) = CLASSES * MEMBERS, vocabulary.rest
    whole = np.log10(vocabulary.total + vocabulary.distinct + 1)
    rest = np.log10(rest_tokens + rest_words + 1)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary, network = shared.value
        places, hashes = Places(vocabulary), WordHashes()
        weight = np.append(np.log10(vocabulary.count + 1), np.zeros(HEAD + 1 - len(vocabulary.count)))
        end = min(places[END], other)
        for frame in frames:
            for a in range(0, len(frame), 4096):
                part = frame.iloc[a:a + 4096]
                number, rare = [], []
                for text in part["text"]:
                    words = [*ascii_words(text), END]
                    number.append(places.of(words))
                    rare.append(hashes.of([words[k] for k in np.flatnonzero(number[-1] == HEAD).tolist()]).view(np.int64))
                score = network.score([np.minimum(x, other) for x in number], end) / np.log(10)
                size = np.array([len(x) for x in rare])
                n = vocabulary.later_counts(np.concatenate(rare))
                row = np.repeat(np.arange(len(part)), size)
                later = np.bincount(row, np.log10(n + 1), len(part))
                yield pd.DataFrame({
                    "key": part["key"].to_numpy(), "n_tokens": list(map(len, number)),
                    "n_held": [len(x) for x in number] - np.bincount(row[n == 0], minlength=len(part)),
                    "base": [float(weight[x].sum()) for x in number] + later,
                    # Words outside the classes share what the network gives to all others.
                    "score": [s + float(weight[x[x >= other]].sum()) - rest * int((x >= other).sum()) for s, x in zip(score, number)] + later,
                    "rare": [x[k == 0] for x, k in zip(rare, np.split(n, np.cumsum(size)[:-1]))]})

    kind = docs.schema[key].dataType.simpleString()
    scored = stage(rows.mapInPandas(run, f"key {kind}, n_tokens long, n_held long, base double, score double, rare array<long>"), job)
    # Counts that tasks don't hold come by a join; most texts need few.
    rare = (scored.select("key", F.explode("rare").alias("word")).join(counts, "word").groupBy("key")
            .agg(F.count(F.lit(1)).alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("more")))
    more = F.coalesce("more", F.lit(0.0))
    return scored.drop("rare").join(rare, "key", "left").select(
        F.col("key").alias(key), "n_tokens", (F.col("n_held") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(int(vocabulary.total)).cast("long").alias("train_tokens"),
        (F.col("base") + more - F.col("n_tokens") * F.lit(float(whole))).alias("base_score"),
        (F.col("score") + more).alias("score"))
