"""Exact arithmetic helpers.

Means reported to a fixed number of places are computed from integer sums so that the
half-up rounding is exact whatever the group size: a double sum depends on the order rows
arrive in, and a decimal quotient rounded at its own scale can round twice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scores are summed as whole numbers of this many decimal places, as many as a double of
# their size can tell apart. A decimal(38) sum of them has room for 10**20 rows.
SCORE_SCALE = 15


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_units(c: str | Column, scale: int = SCORE_SCALE) -> Column:
    """A decimal-valued double below 100,000 as a whole number of ``10**-scale`` units."""
    exact = _col(c).cast(f"decimal({scale + 5},{scale})")
    return (exact * F.lit(10**scale).cast(f"decimal({scale + 1},0)")).cast("decimal(38,0)")


def round_half_up_ratio(numerator: str | Column, denominator: str | Column, places: int) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``places`` decimals.

    Both inputs are whole numbers; the division is done in integer arithmetic, so the
    result is exact. Null when the denominator is null or zero.
    """
    num = _col(numerator).cast("decimal(38,0)")
    den = _col(denominator).cast("decimal(38,0)")
    a = F.abs(num) * F.lit(2 * 10**places).cast("decimal(38,0)") + F.abs(den)
    b = F.abs(den) * F.lit(2).cast("decimal(38,0)")
    # floor(a / b) without a rounded intermediate quotient: subtract the exact remainder.
    quotient = ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")
    sign = F.signum(num) * F.signum(den)
    value = (quotient * sign.cast("decimal(38,0)")).cast("double") / F.lit(float(10**places))
    return F.when(den != 0, value)


def exact_mean(units_sum: str | Column, count: str | Column, places: int, scale: int = SCORE_SCALE) -> Column:
    """Mean of values summed as ``10**-scale`` units, rounded half up to ``places``."""
    return round_half_up_ratio(units_sum, _col(count).cast("decimal(38,0)") * F.lit(10**scale).cast("decimal(38,0)"), places)


def clamp01(c: str | Column) -> Column:
    """Clamp to [0, 1]; null stays null (``greatest``/``least`` alone would skip nulls)."""
    x = _col(c)
    return F.when(x.isNotNull(), F.least(F.greatest(x, F.lit(0.0)), F.lit(1.0)))
