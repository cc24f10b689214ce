"""Lenient parsing of numbers exported as text.

Raw catalog exports carry numbers such as ``1994``, `` 1994 ``, ``1994.0``, ``1994.7``,
``8.7分``, ``1.2万``, ``NaN`` or 20-digit overflows. The rules here accept, after trimming
U+0020 spaces, an optional sign, digits and an optional dot followed by digits. Whole-number
targets drop the fraction (truncation, as a non-ANSI cast would), real targets keep it.
Anything else, and values that overflow the target type, become null. The expressions are
plain Spark built-ins, so they behave the same with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shape of a number after trimming: sign, integer digits, optional dot and digits.
NUMBER_PATTERN = r"^([+-]?[0-9]+)(\.[0-9]+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: str | Column) -> Column:
    """Trim U+0020 spaces only; tabs, U+3000 and other white space stay."""
    return F.trim(_col(c))


def parse_whole(c: str | Column, data_type: str = "bigint") -> Column:
    """Parse text to a whole number of ``data_type``, dropping any fraction; else null."""
    digits = F.regexp_extract(strip_spaces(c), NUMBER_PATTERN, 1)
    return digits.try_cast(data_type)


def parse_real(c: str | Column) -> Column:
    """Parse text to a double, keeping the fraction; NaN, units and other text give null."""
    text = strip_spaces(c)
    value = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def strip_bom(c: str | Column) -> Column:
    """Remove one leading byte-order mark."""
    return F.regexp_replace(_col(c), "^\\x{FEFF}", "")
