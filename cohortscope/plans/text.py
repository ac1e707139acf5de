"""Text and number jobs over ``text_lines`` (files read line by line) and the campaign log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortscope.operators import text as X
from cohortscope.session import fresh_dir
from cohortscope.sinks.tables import export
from cohortscope.sources.files import read_text
from cohortscope.sources.tables import read_table


def _lines(spark, tables_dir):
    return read_table(spark, tables_dir, "text_lines")


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each space-separated token over all lines (case and punctuation kept)."""
    return X.token_count(_lines(spark, tables_dir))


def count_matching_lines_in_files(spark: SparkSession, text_path: str, needles=("a", "b")) -> DataFrame:
    """For each needle, the number of lines of the text files at ``text_path`` containing it."""
    return X.matching_lines(read_text(spark, text_path), needles)


def word_frequency_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences and lines of each NFC, lower-cased word."""
    return X.word_frequency(_lines(spark, tables_dir))


def top_words(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent normalised words over all lines, ties kept."""
    return X.top_words(_lines(spark, tables_dir), k)


def top_words_approx(spark: SparkSession, tables_dir: str, support: float = 0.001,
                     error: float = 0.0005) -> DataFrame:
    """Frequent normalised words with estimated counts, found in one pass over the text."""
    return X.frequent_words_approx(_lines(spark, tables_dir), support, error)


def line_stats_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: lines, blank lines, whitespace-separated words, longest line, last line number."""
    return X.line_stats(_lines(spark, tables_dir))


def text_export_roundtrip(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write every line as plain text to a new folder, then read the folder back as lines."""
    path = path or fresh_dir(spark, "text_export")
    export(_lines(spark, tables_dir).select("value"), "text", path)
    return read_text(spark, path)


def scale_filter_sum(spark: SparkSession, tables_dir: str, factor: int = 3, threshold: int = 10) -> DataFrame:
    """Planned audiences times ``factor``: total, and count and sum above ``threshold``."""
    return X.scale_filter_sum(read_table(spark, tables_dir, "campaign_log"), "target_count", factor, threshold)
