"""Word jobs over received text lines ``text_lines (arrival_time, value)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventflow.operators import words
from eventflow.session import read_table, use_utc


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "text_lines")


def line_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per word occurrence with the line's arrival time."""
    return words.line_tokens(_lines(spark, folder))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts per 10-second window of arrival time."""
    return words.count_words(words.line_tokens(_lines(spark, folder)))


def word_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences and lines of every word over all text."""
    return words.word_totals(_lines(spark, folder))
