"""Benchmark run records: JSON documents and ``A3_RESULT_JSON={...}`` log lines.

A run record is ``{engine, executors, runs_seconds, average_seconds, result_rows}``. Records
are parsed with ``from_json`` against a fixed schema. Whether the text is a JSON object at
all is decided by a strict parse into ``map<string,string>``: Spark's JSON reader accepts
single-quoted strings and NaN by default, which JSON does not, so both are switched off.
A typed field that does not fit its type is null while the record still counts as parsed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelstat.functions.parsing import strip_bom

RESULT_MARKER = "A3_RESULT_JSON="
RUN_RECORD_SCHEMA = "engine string, executors int, runs_seconds array<double>, average_seconds double, result_rows bigint"
RECORD_FIELDS = ("engine", "executors", "runs_seconds", "average_seconds", "result_rows")

# A result line: the marker, an opening brace, and the rest of the line up to its last '}'.
_LINE_RECORD = r"A3_RESULT_JSON=(\{.*\})"
# The same inside multi-line text: '[^\n]' keeps each match on one line.
_TEXT_RECORDS = r"A3_RESULT_JSON=(\{[^\n]*\})"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_record(line: str | Column) -> Column:
    """The record text of a result line, or null when the line holds none."""
    text = F.regexp_extract(_col(line), "(?s)" + _LINE_RECORD, 1)
    return F.when(text != "", text)


def last_text_record(content: str | Column) -> Column:
    """Record text of the last result line in multi-line text, or null."""
    found = F.regexp_extract_all(strip_bom(content), F.lit(_TEXT_RECORDS), 1)
    return F.try_element_at(found, F.lit(-1))


# JSON as specified: no single-quoted strings, no NaN or Infinity literals.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(text: str | Column) -> Column:
    """Whether the whole text is one JSON object.

    The parser stops after the first complete value and ignores what follows. The text is
    therefore read as the first of two array elements. The second holds the text's digest,
    which the text cannot contain itself, so it only comes back from its own place.
    """
    digest = F.sha2(_col(text), 256)
    padded = F.concat(F.lit("["), _col(text), F.lit(',{"end":"'), digest, F.lit('"}]'))
    both = F.from_json(padded, "array<map<string,string>>", STRICT_JSON)
    whole = (F.size(both) == 2) & F.get(both, F.lit(0)).isNotNull() & (F.get(both, F.lit(1))["end"] == digest)
    return F.coalesce(whole, F.lit(False))


def parse_record(text: str | Column) -> Column:
    """Struct of the record's fields when ``text`` is a JSON object, else null."""
    return F.when(is_json_object(text), F.from_json(_col(text), RUN_RECORD_SCHEMA, STRICT_JSON))


def record_columns(record: str) -> list[Column]:
    return [F.col(f"{record}.{f}").alias(f) for f in RECORD_FIELDS]


def is_json_path(path: str | Column) -> Column:
    return F.lower(_col(path)).endswith(".json")
