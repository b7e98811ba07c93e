"""Horizon buckets: named inclusive ranges of forecast horizons."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_BUCKET = "h_na"


def bucket_name(horizon: str | Column, buckets: str | Column) -> Column:
    """Name of the first bucket whose inclusive ``h_start..h_end`` holds the horizon.

    ``buckets`` is an ``ARRAY<STRUCT<name, h_start, h_end>>`` column; a horizon in
    no bucket gets ``h_na``.
    """
    h = F.col(horizon) if isinstance(horizon, str) else horizon
    b = F.col(buckets) if isinstance(buckets, str) else buckets
    hit = F.filter(b, lambda x: (h >= x["h_start"]) & (h <= x["h_end"]))
    return F.coalesce(F.try_element_at(hit, F.lit(1))["name"], F.lit(NO_BUCKET))
