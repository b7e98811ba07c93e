"""What late revisions of monthly readings change in the annual table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.numeric import clean_value
from panelcast.operators.normals import annual_base
from panelcast.operators.schema import date_fields


def revision_impact(raw: DataFrame, published_at: str, min_months: int = 10) -> DataFrame:
    """Years with months that changed since ``published_at``, with annual figures before and after.

    The readings are grouped once: each month keeps the value that won among
    the loads before that time, and the one that wins now.  A month that is
    absent counts as one without a value, and a year needs ``min_months`` values
    to have annual figures.  Years whose anomaly only moved with the series'
    base are not listed.
    """
    reading = F.struct("loaded_at", F.col("temp_c").isNotNull(), "temp_c")
    published = F.col("loaded_at") < F.lit(published_at).cast("timestamp")
    months = (
        date_fields(raw)
        .select("series", "year", "month", "loaded_at", "_ok", clean_value("temp_c", -999.0).alias("temp_c"))
        .groupBy("series", "year", "month")
        .agg(F.max(F.when(published, reading))["temp_c"].alias("old"), F.max(reading)["temp_c"].alias("new"), F.max("_ok").alias("_ok"))
        .filter("_ok")
    )
    annual = months.groupBy("series", "year").agg(
        F.count_if(~F.col("old").eqNullSafe(F.col("new"))).alias("months_changed"),
        *[F.when(F.count(side) >= min_months, F.avg(side)).alias(f"temp_{side}") for side in ("old", "new")],
    )
    return annual.select(
        "*", *[(F.col(f"temp_{side}") - annual_base(f"temp_{side}")).alias(f"anom_{side}") for side in ("old", "new")]
    ).filter("months_changed > 0")
