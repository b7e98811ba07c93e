"""Annual anomalies combined by country."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.months import month_key


def latest_country(panel: DataFrame) -> DataFrame:
    """The country that each series names in its latest month."""
    last = F.max(F.struct(month_key("year", "month").alias("k"), "country"))
    return panel.groupBy("series").agg(last.alias("l")).select("series", F.col("l.country").alias("country"))


def country_years(annual: DataFrame, countries: DataFrame) -> DataFrame:
    """Plain mean of the anomalies of a country's series per year, and how many series that year has."""
    rows = annual.filter(F.col("anom").isNotNull()).select("series", "year", "anom")
    return rows.join(countries, "series").groupBy("country", "year").agg(F.avg("anom").alias("anom"), F.count("*").alias("n_series"))


def country_warming(years: DataFrame, annual: DataFrame, countries: DataFrame) -> DataFrame:
    """Trend and warmest year of each country's record, ranked by trend.

    The slope is null with fewer than two years; such countries rank last.
    The ranking sorts one row per country.
    """
    used = annual.filter(F.col("anom").isNotNull()).select("series").distinct()
    sizes = used.join(countries, "series").groupBy(F.col("country").alias("_country")).agg(F.count("*").alias("n_series"))
    warmest = F.max(F.struct("anom", (-F.col("year")).alias("before")))
    record = years.groupBy("country").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        warmest.alias("w"),
        F.when(F.count("*") >= 2, 10 * F.regr_slope("anom", F.col("year").cast("double"))).alias("slope_per_decade"),
    )
    order = Window.orderBy(F.col("slope_per_decade").desc_nulls_last(), "country")
    return record.join(sizes, F.col("country").eqNullSafe(F.col("_country"))).select(
        "country",
        "n_series",
        "first_year",
        "last_year",
        (-F.col("w.before")).cast("int").alias("warmest_year"),
        F.col("w.anom").alias("warmest_anom"),
        "slope_per_decade",
        F.row_number().over(order).alias("rank"),
    )
