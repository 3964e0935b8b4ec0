"""Document quality rules, compiled from a table of thresholds into one projection.

Every figure is a built-in Spark expression, so the rules run without user functions
and need neither a shuffle nor a second pass.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.columns import let

SPACES = "[\\x20\\x09-\\x0D]+"
SYMBOLS = "[^#*$%&|<>]+"
REPEAT_WINDOW = 8

# Frequent function words of English, French, Spanish and German.
STOP_WORDS = [
    "the", "of", "and", "to", "a", "in", "is", "that", "it", "for", "on", "was", "with", "as",
    "de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "pour", "est",
    "el", "y", "los", "se", "del", "por", "las", "con", "no",
    "der", "die", "und", "den", "von", "zu", "das", "mit", "sich", "auf", "ist", "im",
]


class Threshold(NamedTuple):
    """Keeps a document only if ``figure`` lies from ``least`` to ``most``."""

    figure: str
    least: float | None
    most: float | None


THRESHOLDS = [
    Threshold("mean_word_chars", 2.0, 15.0),
    Threshold("symbols_per_word", None, 0.1),
    Threshold("marks_per_word", None, 0.5),
    Threshold("stop_word_ratio", 0.01, None),
    Threshold("repeated_line_ratio", None, 0.5),
]


def _covered(places: Column, width: int) -> Column:
    """Number of words in windows of ``width`` at the given ascending places."""
    return F.aggregate(
        places, F.struct(F.lit(0).cast("long").alias("n"), F.lit(-width).alias("last")),
        lambda acc, p: F.struct((acc["n"] + F.least(F.lit(width), p - acc["last"])).alias("n"),
                                p.alias("last")),
        lambda acc: acc["n"])


def _repeat_words(words: Column) -> Column:
    """Words lying in windows that occur twice or more within the text."""
    n = REPEAT_WINDOW

    def repeated(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(
            windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(ordered, lambda s: _covered(F.array_sort(F.transform(F.filter(
            F.transform(s, lambda e, i: F.when(
                (F.get(s, i - 1)["h"] == e["h"]) | (F.get(s, i + 1)["h"] == e["h"]), e["i"])),
            lambda p: p.isNotNull()), lambda p: p)), n))

    windows = F.transform(F.sequence(F.lit(1), F.size(words) - (n - 1)),
                          lambda i: F.xxhash64(F.slice(words, i, n)))
    return F.when(F.size(words) < n, F.lit(0).cast("long")).otherwise(let(
        windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w),
                                  F.lit(0).cast("long")).otherwise(repeated(w))))


def text_figures(text: Column) -> Column:
    """The counts that the rules are built on, as one struct."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]"))
    count = lambda column, name: column.cast("long").alias(name)
    return let(F.array_remove(F.split(text, SPACES), ""), lambda words: F.struct(
        count(F.size(words), "n_words"),
        count(F.length(F.regexp_replace(text, SPACES, "")), "word_chars"),
        count(F.length(F.regexp_replace(text, SYMBOLS, "")), "n_symbols"),
        count(F.length(F.regexp_replace(text, "[^!?]+", "")), "n_marks"),
        count(F.size(F.filter(words, lambda w: w.isin(STOP_WORDS))), "n_stop_words"),
        let(lines, lambda x: F.struct(
            count(F.size(x), "all"), count(F.size(F.array_distinct(x)), "distinct"))).alias("lines"),
        count(_repeat_words(words), "n_repeat_words")))


def apply_rules(docs: DataFrame, thresholds: list[Threshold] | None = None,
                text_col: str = "text", out: str = "quality") -> DataFrame:
    """``docs`` with a struct column ``out`` of counts, ratios and verdicts.

    ``base_failed``: under 20 words, or over 30% of the words in repeated windows of 8.
    ``failed_rules``: the figures outside their thresholds.  ``kept``: neither.
    A null text counts as empty and is rejected; ratios of an empty text are 0.  Any
    column named ``out`` is replaced; all others stay as they are.
    """
    thresholds = THRESHOLDS if thresholds is None else thresholds
    figures = lambda q: {
        "mean_word_chars": q["word_chars"] / F.greatest(q["n_words"], F.lit(1)),
        "symbols_per_word": q["n_symbols"] / F.greatest(q["n_words"], F.lit(1)),
        "marks_per_word": q["n_marks"] / F.greatest(q["n_words"], F.lit(1)),
        "stop_word_ratio": q["n_stop_words"] / F.greatest(q["n_words"], F.lit(1)),
        "repeated_line_ratio": (q["lines"]["all"] - q["lines"]["distinct"])
        / F.greatest(q["lines"]["all"], F.lit(1)),
    }

    def verdict(q: Column) -> Column:
        ratios = figures(q)
        failed = [F.when(F.lit(False) if t.least is None else ratios[t.figure] < t.least, t.figure)
                  .when(F.lit(False) if t.most is None else ratios[t.figure] > t.most, t.figure)
                  for t in thresholds]
        failed = F.array_compact(F.array(*failed)) if failed else F.array().cast("array<string>")
        base = (q["n_words"] < 20) | (100 * q["n_repeat_words"] > 30 * q["n_words"])
        return F.struct(
            q["n_words"].alias("n_words"), q["word_chars"].alias("word_chars"),
            q["n_symbols"].alias("n_symbols"),
            (q["lines"]["all"] - q["lines"]["distinct"]).alias("n_dup_lines"),
            q["n_repeat_words"].alias("n_repeat_words"),
            *[value.alias(name) for name, value in ratios.items()],
            base.alias("base_failed"), failed.alias("failed_rules"),
            (~base & (F.size(failed) == 0)).alias("kept"))

    return docs.withColumn(out, let(text_figures(docs[text_col]), verdict))
