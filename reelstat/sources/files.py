"""File sources and sinks: CSV catalogs, JSON run records, marked log lines, shared views.

CSV catalog files keep quoted multi-line fields and ``""`` escapes, so they are read with
``multiLine``. Spark then reads each file in one task (a record may span any line break),
so throughput scales with the number of files; convert once to Parquet for repeated use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelstat.sources import run_records as rr

CSV_READ_OPTIONS = {"header": "true", "quote": '"', "escape": '"'}
# Spark reads both an empty field and a quoted empty field as null when nullValue is the
# empty string (the default); files meant for an exact round trip write null as this token.
ROUND_TRIP_NULL = "\\N"
# Writing: keep leading and trailing spaces, which the writer would trim by default.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: StructType | str | None = None,
    multiline: bool = True,
    columns: Sequence[str] | None = None,
    null_value: str | None = None,
) -> DataFrame:
    """Read CSV files with a header, quoted multi-line fields and doubled quotes.

    Without ``schema`` the types are inferred, which costs an extra pass over the files;
    pass one for production reads. ``columns`` keeps only those columns. ``null_value``
    is the text that stands for null (default: an empty field).
    """
    reader = spark.read.options(**CSV_READ_OPTIONS).option("multiLine", str(multiline).lower())
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    df = reader.csv(path)
    return df.select(*columns) if columns else df


def write_csv(df: DataFrame, path: str, null_value: str = ROUND_TRIP_NULL) -> None:
    """Write CSV that ``read_csv(..., null_value=ROUND_TRIP_NULL)`` reads back unchanged:
    spaces, empty strings and nulls are all kept apart."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).option("nullValue", null_value).csv(path)


def read_run_records(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Run records from JSON documents (one object per file, pretty or compact, BOM allowed)."""
    return spark.read.schema(rr.RUN_RECORD_SCHEMA).options(multiLine="true", **rr.STRICT_JSON).json(paths)


def read_documents(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Whole text files, one per row: ``file_id, path, content, exported_at``.

    The id is a hash of the path, so it stays the same in whatever order files are listed;
    ``exported_at`` is the file's modification time.
    """
    files = spark.read.format("binaryFile").load(paths)
    return files.select(
        F.xxhash64("path").alias("file_id"),
        "path",
        F.col("content").cast("string").alias("content"),
        F.col("modificationTime").alias("exported_at"),
    )


def write_json(df: DataFrame, path: str) -> None:
    """Write records as UTF-8 JSON lines, non-ASCII text kept, replacing earlier output."""
    df.write.mode("overwrite").option("encoding", "UTF-8").json(path)


def to_marked_lines(df: DataFrame, marker: str = rr.RESULT_MARKER, columns: Sequence[str] | None = None) -> DataFrame:
    """One log line per row: ``marker`` followed by the row (or ``columns``) as JSON."""
    cols: list[str | Column] = list(columns or df.columns)
    return df.select(F.concat(F.lit(marker), F.to_json(F.struct(*cols))).alias("line"))


def shared_view(df: DataFrame, name: str) -> DataFrame:
    """Keep ``df`` cached and name it as a temporary view; unpersist it when done."""
    cached = df.persist()
    cached.createOrReplaceTempView(name)
    return cached


def read_lines(spark: SparkSession, path: str | Sequence[str], line_sep: str | None = None) -> DataFrame:
    """One row per line of text files, as ``value``; line breaks are not part of the text.

    By default a line ends at LF, CRLF or a lone CR. Pass ``line_sep="\\n"`` to end lines
    only at LF, so carriage returns stay part of the text (as in word counts that keep them).
    """
    reader = spark.read if line_sep is None else spark.read.option("lineSep", line_sep)
    return reader.text(path)
