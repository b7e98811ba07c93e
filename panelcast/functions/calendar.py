"""Seasonal encodings of the calendar month."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_sin(month: str | Column = "month") -> Column:
    """``sin(2 * pi * month / 12)`` for a month in 1..12."""
    return F.sin(_col(month).cast("double") * (2.0 * math.pi / 12.0))


def month_cos(month: str | Column = "month") -> Column:
    """``cos(2 * pi * month / 12)`` for a month in 1..12."""
    return F.cos(_col(month).cast("double") * (2.0 * math.pi / 12.0))
