"""Words of text lines: one row per occurrence, counts per window and totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.functions.text import tokens

WORD_WINDOW = "10 seconds"


def line_tokens(lines: DataFrame, time_col: str = "arrival_time") -> DataFrame:
    """One row per word occurrence: ``time_col, word``."""
    return lines.select(F.col(time_col), F.explode(tokens(F.col("value"))).alias("word"))


def count_words(words: DataFrame, time_col: str = "arrival_time", size: str = WORD_WINDOW) -> DataFrame:
    """Count per word per tumbling window of ``time_col``; counts restart each
    window. Partial counts are combined before the shuffle, so frequent words
    do not skew it."""
    return (
        words.groupBy("word", F.window(F.col(time_col), size).alias("w"))
        .agg(F.count(F.lit(1)).alias("cnt"))
        .select("word", F.col("w.end").alias("window_end"), "cnt")
    )


def word_totals(lines: DataFrame) -> DataFrame:
    """Per word: occurrences over all lines and the number of lines holding it.

    Each line contributes ``(word, 1, 0)`` per occurrence and ``(word, 0, 1)``
    per distinct word, exploded together - one scan, one shuffle, no line ids."""
    toks = tokens(F.col("value"))
    marks = F.concat(
        F.transform(toks, lambda w: F.struct(w.alias("word"), F.lit(1).alias("o"), F.lit(0).alias("l"))),
        F.transform(F.array_distinct(toks), lambda w: F.struct(w.alias("word"), F.lit(0).alias("o"), F.lit(1).alias("l"))),
    )
    return (
        lines.select(F.inline(marks))
        .groupBy("word")
        .agg(F.sum("o").cast("long").alias("cnt"), F.sum("l").cast("long").alias("lines"))
    )
