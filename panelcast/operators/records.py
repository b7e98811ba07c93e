"""Record years: how often series were warmer or colder than ever before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def record_years(annual: DataFrame, min_before: int = 30, margin: float = 1e-9) -> DataFrame:
    """Warm and cold records per year, next to the number that a climate without a trend would give.

    A series counts in a year if it has at least ``min_before`` earlier ones.  A
    record is beaten by more than ``margin``.  In a steady climate each of ``n``
    years is as likely as the others to be the warmest, so the last one is with
    a chance of ``1 / n``.
    """
    before = Window.partitionBy("series").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    rows = annual.select(
        "year",
        "temp_c",
        F.count("*").over(before).alias("n"),
        F.max("temp_c").over(before).alias("warmest"),
        F.min("temp_c").over(before).alias("coldest"),
    )
    counted = rows.filter(F.col("n") >= min_before).groupBy("year").agg(
        F.count("*").alias("n_series"),
        F.count_if(F.col("temp_c") > F.col("warmest") + margin).alias("n_warm"),
        F.count_if(F.col("temp_c") < F.col("coldest") - margin).alias("n_cold"),
        F.sum(1 / (F.col("n") + 1)).alias("expected"),
    )
    return counted.withColumns({"warm_ratio": F.col("n_warm") / F.col("expected"), "cold_ratio": F.col("n_cold") / F.col("expected")})
