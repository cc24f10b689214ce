"""Word counting where words are the pieces between single U+0020 spaces."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def word_count(lines: DataFrame, column: str = "value") -> DataFrame:
    """Count every piece of ``split(line, ' ')``, empty pieces included, case kept.

    A line with s spaces gives s + 1 pieces, so an empty line contributes one empty word.
    Tabs, carriage returns and other white space stay part of the words. The count is a
    partial-then-final aggregate, so frequent words are combined before the shuffle.
    """
    pieces = lines.select(F.explode(F.split(F.col(column), " ", -1)).alias("word"))
    return pieces.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
