"""Text jobs over ``text_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstat.operators.words import word_count as count_words
from reelstat.sources.tables import read_table


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word frequencies over all lines of all text files."""
    return count_words(read_table(spark, folder, "text_lines").select("value"))
