"""Document quality rules from a table of thresholds, as one projection of built-in functions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
# Frequent function words of English, German, French and Spanish.
STOP_WORDS = [
    "the", "and", "of", "to", "in", "is", "that", "for", "with", "was", "a", "on", "are", "be", "by",
    "der", "die", "das", "und", "ein", "eine", "den", "ist", "von", "zu", "mit", "auf", "nicht",
    "le", "la", "les", "de", "des", "et", "une", "un", "du", "que", "est", "en", "dans", "pour",
    "el", "los", "las", "y", "del", "por", "para", "con", "no", "se", "su", "al",
]

PUNCTUATION = ".,;:!?\"'()[]{}<>*_-–—…«»“”„‘’¿¡"


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines", "n_repeat_words", "n_stop_words",
          "n_doubled_words", "n_exclaimed")


@dataclass(frozen=True)
class Rule:
    """A measure must lie within [low, high]; None leaves a side open.

    Texts of fewer than ``from_words`` words are too short for the measure and pass.
    """
    measure: str
    low: float | None = None
    high: float | None = None
    from_words: int = 0


RULES = (
    Rule("n_words", 10, None),
    Rule("mean_word_chars", 2.0, 15.0),
    Rule("symbols_per_word", None, 0.3),
    Rule("stop_word_share", 0.02, None, from_words=50),
    Rule("dup_line_share", None, 0.4),
    Rule("doubled_word_share", None, 0.25),
    Rule("exclaimed_share", None, 0.3),
)


def bind(value: Column, body) -> Column:
    """``body`` applied to ``value`` computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _without(text: Column, characters: str) -> Column:
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def _repeated_words(hashes: Column, window: int) -> Column:
    """Words covered by windows of ``window`` words that occur twice or more."""
    windows = F.transform(F.slice(hashes, 1, F.greatest(F.size(hashes) - (window - 1), F.lit(0))),
                          lambda x, i: F.xxhash64(x, *[F.get(hashes, i + k) for k in range(1, window)]))

    def starts(s: Column) -> Column:
        """Positions of repeated windows: equal neighbours once sorted by hash."""
        return F.sort_array(F.transform(
            F.filter(s, lambda x, i: (x["h"] == F.get(s, i + 1)["h"]) | (
                (i > 0) & (x["h"] == F.get(s, F.greatest(i - 1, F.lit(0)))["h"]))), lambda x: x["i"]))

    def covered(at: Column) -> Column:
        return F.aggregate(F.transform(at, lambda x, i: F.least(
            F.lit(window), F.coalesce(F.get(at, i + 1) - x, F.lit(window)))), F.lit(0).cast("long"), lambda a, x: a + x)

    def count(w: Column) -> Column:
        marked = F.sort_array(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        # Most texts repeat no window, and then nothing needs sorting.
        return F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("long")).otherwise(
            bind(marked, lambda s: bind(starts(s), covered)))

    return bind(windows, count)


def measures(text: str = "text", window: int = 5) -> Column:
    """A struct of all counts of one text; a null text counts as empty."""
    whole = F.coalesce(F.col(text), F.lit(""))
    length = F.length(whole)
    spaced = whole
    for c in "\t\n\v\f\r":
        spaced = F.replace(spaced, F.lit(c), F.lit(" "))

    def of_words(words: Column) -> Column:
        lines = F.filter(F.split(whole, "\n", -1), lambda x: x.rlike(WORD))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(_without(whole, WHITE_SPACE)).cast("long").alias("word_chars"),
            (length - F.length(_without(whole, SYMBOLS))).cast("long").alias("n_symbols"),
            bind(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")).alias("n_dup_lines"),
            F.size(lines).cast("long").alias("n_lines"),
            bind(F.transform(words, lambda w: F.xxhash64(w)), lambda h: _repeated_words(h, window)).alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: F.btrim(F.lower(w), F.lit(PUNCTUATION)).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
            F.size(F.filter(words, lambda w, i: (i > 0) & (w == F.get(words, F.greatest(i - 1, F.lit(0)))))
                   ).cast("long").alias("n_doubled_words"),
            (length - F.length(_without(whole, "!"))).cast("long").alias("n_exclaimed"))

    return bind(F.array_remove(F.split(spaced, " ", -1), ""), of_words)


def verdict(m: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """True where every rule of the table holds for the measures in struct ``m``."""
    words, lines = F.greatest(m["n_words"], F.lit(1)), F.greatest(m["n_lines"], F.lit(1))
    value = {
        "n_words": m["n_words"], "mean_word_chars": m["word_chars"] / words,
        "symbols_per_word": m["n_symbols"] / words, "stop_word_share": m["n_stop_words"] / words,
        "dup_line_share": m["n_dup_lines"] / lines, "exclaimed_share": m["n_exclaimed"] / words,
        "doubled_word_share": m["n_doubled_words"] / words,
    }
    held = F.lit(True)
    for rule in rules:
        short = m["n_words"] < rule.from_words
        if rule.low is not None:
            held = held & (short | (value[rule.measure] >= rule.low))
        if rule.high is not None:
            held = held & (short | (value[rule.measure] <= rule.high))
    return held


def check_quality(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All columns of ``docs`` plus a struct ``quality`` with the measures and ``kept``.

    ``base_failed`` marks texts of under 10 words, or with over a fifth of their words in
    five-word windows that occur more than once; such texts are never kept.  Null and
    empty texts have no words and fail.  The struct's name replaces an existing column.
    """
    def judged(m: Column) -> Column:
        failed = (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])
        return F.struct(*[m[c].alias(c) for c in COUNTS], failed.alias("base_failed"),
                        (~failed & verdict(m, rules)).alias("kept"))

    # One expression that names the counts once: a filter on a field doesn't count again for each rule.
    return docs.withColumn("quality", bind(measures(text), judged))
