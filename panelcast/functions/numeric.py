"""Null-safe numeric helpers.

Spark runs with ANSI semantics, so division by zero raises; pandas would give
NaN or infinity instead.  These helpers return SQL NULL in those cases and turn
NaN into NULL at the sources, so comparisons such as ``NaN > 3`` never flag a
row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_SENTINEL = -999.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_value(c: str | Column, sentinel: float | None = MISSING_SENTINEL) -> Column:
    """NaN and the missing-value sentinel become NULL; other values pass unchanged."""
    x = _col(c).cast("double")
    bad = F.isnan(x)
    if sentinel is not None:
        bad = bad | (x == F.lit(float(sentinel)))
    return F.when(bad, F.lit(None).cast("double")).otherwise(x)


def safe_div(num: Column, den: Column) -> Column:
    """``num / den``, NULL when the denominator is zero or NULL."""
    return F.when(den != 0, num / den)


def safe_corr(y: str | Column, x: str | Column) -> Column:
    """Pearson correlation over complete pairs; NULL for zero variance or under 2 pairs.

    Built from ``regr_*`` aggregates, so it is an ordinary (partial) aggregate.
    """
    yc, xc = _col(y), _col(x)
    sxy = F.regr_sxy(yc, xc)
    den = F.regr_sxx(yc, xc) * F.regr_syy(yc, xc)
    return F.when((F.regr_count(yc, xc) >= 2) & (den > 0), sxy / F.sqrt(den))


def round_half_even(c: str | Column, digits: int) -> Column:
    """Round half to even on the decimal value of the number, as a DOUBLE.

    The value is first fixed to 10 decimal places, so a mean that is a decimal
    tie (12.035) rounds the same whether its binary form lands just above or
    just below the tie.
    """
    return F.bround(_col(c).cast("decimal(38,10)"), digits).cast("double")


def round_near_even(c: str | Column, digits: int, near: float = 1e-9) -> Column:
    """Round to ``digits`` decimals, as a DOUBLE; a value within ``near`` of a midpoint takes the even last digit."""
    unit = float(10**digits)
    scaled = _col(c) * unit
    low = F.floor(scaled)
    over = scaled - low - 0.5
    up = F.when(F.abs(over) <= near * unit, F.pmod(low, F.lit(2))).otherwise((over > 0).cast("long"))
    return (low + up) / F.lit(unit)


def clamp_scale(x: str | Column, lo: Column, hi: Column) -> Column:
    """Clamp ``x`` to ``[lo, hi]`` and map it to 0..1; NULL for a null value or a zero range."""
    xc = _col(x)
    clamped = F.least(F.greatest(xc, lo), hi)
    return F.when(xc.isNotNull() & (hi != lo), (clamped - lo) / (hi - lo))
