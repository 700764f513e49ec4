"""Rule-based quality filter for documents.

``THRESHOLDS`` lists, for each measured ratio, the range a good document lies
in. ``score_quality`` compiles the table into one projection of built-in
functions: no shuffle, no Python, one pass over the text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.text import WHITE_SPACE, let, words

SYMBOLS = "#*$%&|<>"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a", "and", "are", "as", "be", "by", "for", "from", "in", "is", "it", "of", "on", "that", "the", "this",
    "to", "was", "with",
    "als", "auf", "das", "dem", "den", "der", "des", "die", "ein", "eine", "ist", "mit", "nicht", "sich", "und",
    "von", "zu",
    "au", "ce", "dans", "du", "en", "est", "et", "la", "le", "les", "ne", "par", "pas", "pour", "que", "qui",
    "sur", "un", "une",
    "al", "con", "de", "del", "el", "es", "las", "los", "no", "para", "por", "se", "su", "y",
)


@dataclass(frozen=True)
class Threshold:
    """A document passes when ``low <= metric <= high``; None leaves a side open."""

    metric: str
    low: float | None = None
    high: float | None = None


THRESHOLDS = (
    Threshold("mean_word_length", 2.0, 14.0),
    Threshold("symbols_per_word", None, 0.1),
    Threshold("stop_word_share", 0.05, None),
    Threshold("repeated_line_share", None, 0.5),
)


def _repeated_words(tokens: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text.

    Windows are compared by a 64-bit hash: sorting them brings equal windows
    together, and the covered words follow from the sorted window starts.
    """

    def windows(w: Column) -> Column:
        starts = F.when(F.size(w) >= 3, F.sequence(F.lit(0), F.size(w) - 3))
        return F.sort_array(F.transform(starts, lambda i: F.struct(
            F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("i"))))

    def repeated(s: Column) -> Column:
        same = lambda x, j: F.coalesce(F.get(s, j)["h"] == x["h"], F.lit(False))
        return F.sort_array(F.transform(F.filter(s, lambda x, j: same(x, j - 1) | same(x, j + 1)), lambda x: x["i"]))

    def covered(p: Column) -> Column:
        width = F.transform(p, lambda v, j: F.least(F.lit(3), F.coalesce(F.get(p, j + 1) - v, F.lit(3))))
        return F.aggregate(width, F.lit(0), lambda total, n: total + n)

    return F.coalesce(let(let(let(tokens, windows), repeated), covered), F.lit(0)).cast("long")


def measures(text: Column) -> Column:
    """A struct of counts over the whole ``text``; a null text has none of anything."""
    text = F.coalesce(text, F.lit(""))

    def with_words(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            _repeated_words(w).alias("n_repeat_words"),
            F.size(F.filter(w, lambda x: F.lower(x).isin(*STOP_WORDS))).alias("n_stop_words"),
        )

    def with_lines(lines: Column) -> Column:
        return F.struct(
            F.size(lines).alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        )

    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, WHITE_SPACE, "")) > 0)
    return F.struct(
        let(words(text), with_words).alias("by_word"),
        let(lines, with_lines).alias("by_line"),
        F.length(F.translate(text, WHITE_SPACE, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
    )


def passes(thresholds: tuple[Threshold, ...] = THRESHOLDS) -> Column:
    """The threshold table as one condition over the columns of ``score_quality``."""
    ok = F.lit(True)
    for t in thresholds:
        if t.low is not None:
            ok = ok & (F.col(t.metric) >= t.low)
        if t.high is not None:
            ok = ok & (F.col(t.metric) <= t.high)
    return ok


def score_quality(docs: DataFrame, thresholds: tuple[Threshold, ...] = THRESHOLDS, min_words: int = 50,
                  max_repeat_percent: int = 50) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    ``base_failed`` marks texts with fewer than ``min_words`` words or with more
    than ``max_repeat_percent`` percent of their words in repeated three-word
    windows; ``kept`` also needs every threshold to hold. Null, empty and blank
    texts have zero counts and fail. Repeated rows are judged one by one.
    """
    m = docs.select("doc_id", measures(F.col("text")).alias("m"))
    counted = m.select(
        "doc_id", F.col("m.by_word.n_words"), F.col("m.word_chars"), F.col("m.n_symbols"),
        F.col("m.by_line.n_dup_lines"), F.col("m.by_word.n_repeat_words"),
        F.col("m.by_word.n_stop_words").alias("_stop"), F.col("m.by_line.n_lines").alias("_lines"))
    n = F.greatest(F.col("n_words"), F.lit(1))
    rated = counted.select(
        "*",
        (F.col("word_chars") / n).alias("mean_word_length"),
        (F.col("n_symbols") / n).alias("symbols_per_word"),
        (F.col("_stop") / n).alias("stop_word_share"),
        (F.col("n_dup_lines") / F.greatest(F.col("_lines"), F.lit(1))).alias("repeated_line_share"))
    failed = (F.col("n_words") < min_words) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeat_percent)
    return rated.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & passes(thresholds)).alias("kept"),
        "mean_word_length", "symbols_per_word", "stop_word_share", "repeated_line_share")
