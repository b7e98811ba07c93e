"""Month keys: conversions among (year, month), an integer key, ``YYYY-MM`` and dates.

The month key is ``year * 12 + month - 1``; horizon arithmetic is integer
arithmetic on it.  Observations are dated on the 15th of their month.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MID_MONTH_DAY = 15


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_key(year: str | Column = "year", month: str | Column = "month") -> Column:
    """Integer month key ``year * 12 + month - 1``."""
    return (_col(year) * 12 + _col(month) - 1).cast("int")


def key_year(key: str | Column) -> Column:
    return F.floor(_col(key) / 12).cast("int")


def key_month(key: str | Column) -> Column:
    return (F.pmod(_col(key), F.lit(12)) + 1).cast("int")


def key_to_ym(key: str | Column) -> Column:
    """``YYYY-MM`` text of a month key."""
    return F.format_string("%04d-%02d", key_year(key), key_month(key))


def ym_to_key(ym: str | Column) -> Column:
    """Month key of a ``YYYY-MM`` text; null when the text is not of that form."""
    c = _col(ym)
    ok = c.rlike(r"^[0-9]{4}-[0-9]{2}$")
    y = F.substring(c, 1, 4).cast("int")
    m = F.substring(c, 6, 2).cast("int")
    return F.when(ok & m.between(1, 12), (y * 12 + m - 1).cast("int"))


def midmonth_date(year: str | Column = "year", month: str | Column = "month") -> Column:
    """The 15th of the month; null for a month outside 1..12."""
    y, m = _col(year), _col(month)
    return F.when(m.between(1, 12), F.make_date(y, m, F.lit(MID_MONTH_DAY)))


def next_ym(ym: str | Column) -> Column:
    """The month after a ``YYYY-MM`` text, as ``YYYY-MM``."""
    return key_to_ym(ym_to_key(ym) + 1)

