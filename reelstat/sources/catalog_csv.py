"""Parse catalog CSV exports stored one file per row (``file_id``, ``content``).

Rules: a leading BOM is dropped; records end at LF or CRLF outside quotes; fields are
comma-separated; a field that starts with a double quote runs to its closing quote, may hold
commas and line breaks, and writes a quote as two quotes. An unquoted empty field is null,
a quoted empty field is ''. Nothing is trimmed and text such as ``NA`` stays. The first
record is the header; later records are data, numbered from 1 per file. A final line break
adds no record. Records are cut or padded to the catalog's 11 columns and flagged
``malformed`` when their field count differs.

Spark's CSV reader cannot report a record's field count or tell a quoted empty field from an
unquoted one, so each file is tokenised by a small Python helper inside ``mapInPandas``.
Files stored as rows are independent, so Spark spreads them over tasks.

A large export file is read line by line in many tasks (``scan_catalog_paths``). Whether a
line starts inside a quoted field depends on all lines before it, but its effect is small:
it leads from each of the two states, outside and inside quotes, to one of the two. These
steps are composed within blocks and then over blocks, which gives every line its record.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import islice

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from reelstat.plans.presets import CATALOG_COLUMNS
from reelstat.session import write_once

# Functions of this module run inside Python workers; ship them by value so executors need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_UNQUOTED = r"(?:[^,\r\n]|\r(?!\n))*"
_FIELD = re.compile(r'"((?:[^"]|"")*)(?:"|\Z)(' + _UNQUOTED + r")|(" + _UNQUOTED + r")", re.S)

RECORDS_PER_FRAME = 10_000


def split_records(text: str) -> Iterator[list[str | None]]:
    """Yield the records of one CSV text as lists of fields (None for unquoted empties)."""
    return _records(text.removeprefix("\ufeff"))


def _records(text: str) -> Iterator[list[str | None]]:
    n = len(text)
    pos = 0
    if n == 0:
        return
    record: list[str | None] = []
    while True:
        m = _FIELD.match(text, pos)
        if m.group(1) is not None:
            record.append(m.group(1).replace('""', '"') + m.group(2))
        else:
            record.append(m.group(3) if m.group(3) != "" else None)
        pos = m.end()
        if pos >= n:
            yield record
            return
        ch = text[pos]
        if ch == ",":
            pos += 1
            continue
        # A record ends at LF or CRLF.
        pos += 2 if text.startswith("\r\n", pos) else 1
        yield record
        record = []
        if pos >= n:
            return


def _file_parser(columns: Sequence[str]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Parser that builds only ``columns`` and holds the records of one part of one file."""
    width = len(CATALOG_COLUMNS)
    places = [CATALOG_COLUMNS.index(c) for c in columns]
    names = ["file_id", "record_no", *columns, "malformed"]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file_id, content in zip(batch["file_id"], batch["content"]):
                records = split_records(content or "")
                next(records, None)  # header
                rows = (
                    (file_id, number, *[fields[i] if i < len(fields) else None for i in places], len(fields) != width)
                    for number, fields in enumerate(records, start=1)
                )
                while part := list(islice(rows, RECORDS_PER_FRAME)):
                    yield pd.DataFrame(part, columns=names)

    return parse


def _ends_inside(line: str, at: int) -> bool:
    """Whether a line leaves a quoted field open, if a field starts at ``at``."""
    while True:
        found = _FIELD.match(line, at)
        at = found.end()
        if found[1] is not None and at == len(line) and not _closed(line, found.end(1)):
            return True
        # A carriage return before the line's end ends the record, as the line break does.
        if at >= len(line) or line[at] != ",":
            return False
        at += 1


def _closed(line: str, end: int) -> bool:
    return end < len(line) and line[end] == '"'


def line_steps(line: str) -> tuple[bool, bool]:
    """Whether the next line starts inside quotes, if this one starts outside and if inside.

    ``line`` comes with its line break.
    """
    return _ends_inside(line, 0), _ends_inside('"' + line, 0)


def record_of_lines(text: str) -> list[str | None]:
    """The record whose lines are ``text``. A quote left open at the end of the file closes there."""
    return next(_records(text if _ends_inside(text + "\n", 0) else text + "\n"))


def _with_steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        steps = [line_steps(line + "\n") for line in batch["value"]]
        yield batch.assign(from_outside=[a for a, _ in steps], from_inside=[b for _, b in steps])


def _composed(rows: DataFrame, order: WindowSpec) -> DataFrame:
    """Adds ``fixed`` and ``swaps``: all steps up to a row lead to state ``fixed`` or, where that is
    null, to the state before the first row, changed if ``swaps`` is odd."""
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    swap = (F.col("from_outside") & ~F.col("from_inside")).cast("int")
    rows = rows.withColumn("swaps", F.sum(swap).over(upto))
    fixed = F.when(F.col("from_outside") == F.col("from_inside"), F.col("from_outside") != (F.col("swaps") % 2 == 1))
    last = F.last(fixed, ignorenulls=True).over(upto)
    return rows.withColumn("fixed", last != (F.col("swaps") % 2 == 1))


def _after(start: Column) -> Column:
    return F.coalesce("fixed", start != (F.col("swaps") % 2 == 1))


def scan_catalog_paths(spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str] = CATALOG_COLUMNS) -> DataFrame:
    """Like ``scan_catalog_files`` for files at ``paths``, each read by as many tasks as it has blocks.

    ``file_id`` is a hash of the path. Lines don't tell whether the file ends with a line break, so
    a quoted field left open at its end never includes that break.
    """
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        F.xxhash64("_metadata.file_path").alias("file_id"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("place"), "value"
    )
    # Written once: blocks depend on the session and may differ when the files are read again.
    lines = write_once(lines.mapInPandas(_with_steps, "file_id long, block long, place long, value string, from_outside boolean, from_inside boolean"), "export-lines")
    within = Window.partitionBy("file_id", "block").orderBy("place")
    placed = write_once(_composed(lines, within), "placed-lines")

    # Blocks are steps themselves, composed in the same way; there are few of them.
    last = placed.groupBy("file_id", "block").agg(F.max_by(F.struct("fixed", "swaps"), "place").alias("s"))
    leads = lambda inside: F.coalesce("s.fixed", F.lit(inside) != (F.col("s.swaps") % 2 == 1))
    blocks = last.select("file_id", "block", leads(False).alias("from_outside"), leads(True).alias("from_inside"))
    along = Window.partitionBy("file_id").orderBy("block")
    starts = _composed(blocks, along).withColumn("_end", _after(F.lit(False)))
    starts = write_once(starts.select("file_id", "block", F.lag("_end", 1, False).over(along).alias("start")), "block-starts")

    inside = placed.join(starts, ["file_id", "block"]).withColumn("_end", _after(F.col("start")))
    inside = inside.withColumn("opens", ~F.coalesce(F.lag("_end").over(within), "start"))
    opened = inside.groupBy("file_id", "block").agg(F.count_if("opens").alias("n"))
    before = opened.select("file_id", "block", F.coalesce(F.sum("n").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    number = F.col("before") + F.count_if("opens").over(within.rowsBetween(Window.unboundedPreceding, 0)) - 1
    numbered = inside.join(before, ["file_id", "block"]).select("file_id", number.alias("record_no"), "block", "place", "value").filter("record_no > 0")
    texts = numbered.groupBy("file_id", "record_no").agg(F.array_sort(F.collect_list(F.struct("block", "place", "value"))).alias("lines"))
    texts = texts.select("file_id", "record_no", F.array_join(F.col("lines.value"), "\n").alias("text"))

    width, places = len(CATALOG_COLUMNS), [CATALOG_COLUMNS.index(c) for c in columns]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fields = [record_of_lines(text) for text in batch["text"]]
            found = {c: [f[i] if i < len(f) else None for f in fields] for c, i in zip(columns, places, strict=True)}
            yield pd.DataFrame({"file_id": batch["file_id"], "record_no": batch["record_no"], **found, "malformed": [len(f) != width for f in fields]})

    return texts.mapInPandas(parse, _schema(columns))


def _schema(columns: Sequence[str]) -> str:
    return ", ".join(["file_id bigint", "record_no bigint", *[f"{c} string" for c in columns], "malformed boolean"])


def scan_catalog_files(files: DataFrame, columns: Sequence[str] = CATALOG_COLUMNS) -> DataFrame:
    """One text row per data record of each file; see the module docstring for the rules."""
    return files.select("file_id", "content").mapInPandas(_file_parser(columns), _schema(columns))


def scan_catalog_columns(files: DataFrame, columns: Sequence[str] = ("movie_id", "rating_score", "genres")) -> DataFrame:
    return scan_catalog_files(files, columns).drop("malformed")


def source_date(path_col: str = "path") -> F.Column:
    """Export date encoded in ``exports/YYYY/MM/DD/...`` paths."""
    return F.to_date(F.regexp_extract(F.col(path_col), r"exports/(\d{4}/\d{2}/\d{2})/", 1), "yyyy/MM/dd")
