"""Reference windows, monthly normals, anomalies and annual tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_WINDOW = (1981, 2010)
ANNUAL_BASE = (1991, 2024)


def reference_windows(panel: DataFrame, overrides: DataFrame | None = None, default: tuple[int, int] = DEFAULT_WINDOW) -> DataFrame:
    """Attach each row's reference window as ``ref_start``/``ref_end``.

    A series' window is its override's ``chosen_start..chosen_end`` when both are
    set, else that override row's ``default_start..default_end``, else
    ``default``.  Overrides naming series without rows are ignored (left join
    from the panel).  ``overrides`` holds one row per series; the planner
    broadcasts it only when its measured size is under the broadcast threshold.
    """
    d0, d1 = default
    if overrides is None:
        return panel.withColumns({"ref_start": F.lit(d0), "ref_end": F.lit(d1)})
    o = overrides.select(
        "series",
        F.col("chosen_start").alias("_cs"),
        F.col("chosen_end").alias("_ce"),
        F.col("default_start").alias("_ds"),
        F.col("default_end").alias("_de"),
    )
    both = F.col("_cs").isNotNull() & F.col("_ce").isNotNull()
    return (
        panel.join(o, "series", "left")
        .withColumn("ref_start", F.coalesce(F.when(both, F.col("_cs")), F.col("_ds"), F.lit(d0)).cast("int"))
        .withColumn("ref_end", F.coalesce(F.when(both, F.col("_ce")), F.col("_de"), F.lit(d1)).cast("int"))
        .drop("_cs", "_ce", "_ds", "_de")
    )


def climatology(windowed: DataFrame) -> DataFrame:
    """Mean of non-null ``temp_c`` per series and calendar month inside the window.

    ``windowed`` is a panel with ``ref_start``/``ref_end`` (see
    :func:`reference_windows`).  A series and month with no value in its window
    gives no row.  Partial aggregation runs before the shuffle.
    """
    inside = F.col("year").between(F.col("ref_start"), F.col("ref_end")) & F.col("temp_c").isNotNull()
    return (
        windowed.filter(inside)
        .groupBy("series", "month")
        .agg(
            F.min("ref_start").alias("ref_start"),
            F.min("ref_end").alias("ref_end"),
            F.avg("temp_c").alias("clim_temp_c"),
        )
        .select("series", "month", "ref_start", "ref_end", "clim_temp_c")
    )


def monthly_anomalies(windowed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``anomaly_c = temp_c - clim_temp_c``, one row per panel row.

    The normal is a windowed mean over (series, month) rather than a join
    against the climatology table, so the mean is computed in
    one pass, without a shuffle where the panel is kept by series.  Rows with no normal keep a null
    ``clim_temp_c`` and ``anomaly_c``.
    """
    inside = F.col("year").between(F.col("ref_start"), F.col("ref_end"))
    w = Window.partitionBy("series", "month")
    clim = F.avg(F.when(inside, F.col("temp_c"))).over(w)
    extra = keep or []
    return (
        windowed.withColumn("clim_temp_c", clim)
        .select(
            "series",
            "year",
            "month",
            "temp_c",
            "clim_temp_c",
            (F.col("temp_c") - F.col("clim_temp_c")).alias("anomaly_c"),
            *extra,
        )
    )


def window_coverage(panel: DataFrame, start: int, end: int, n_min: int, valid_only: bool = False) -> DataFrame:
    """Per series: months reaching ``n_min`` distinct years in ``start..end``, and the total.

    Rows with a null value count unless ``valid_only``.
    """
    rows = panel.filter(F.col("year").between(start, end))
    if valid_only:
        rows = rows.filter(F.col("temp_c").isNotNull())
    per_month = rows.groupBy("series", "month").agg(F.count_distinct("year").alias("n"))
    return per_month.groupBy("series").agg(
        F.count_if(F.col("n") >= n_min).cast("int").alias("months_meeting_min"),
        F.sum("n").cast("int").alias("total_month_counts"),
    )


def reference_periods(
    panel: DataFrame,
    default: tuple[int, int] = DEFAULT_WINDOW,
    n_min: int = 25,
    length: int = 30,
    valid_only: bool = False,
) -> DataFrame:
    """Choose a reference window per series.

    The default window is taken when all 12 calendar months reach ``n_min``
    distinct years in it.  Otherwise every ``length``-year window starting
    between the series' first year and last year minus ``length - 1`` is scored:
    most months meeting the minimum, then most rows, then centre nearest the
    default's centre, then earliest start.  A span shorter than ``length`` has
    no candidate (``reason_if_not_ok = 'no_window'``).

    Candidate scores come from a sliding count over a per-series year grid, so
    the work is linear in the panel; series whose default window is complete
    are filtered out before the grid is built.
    """
    d0, d1 = default
    centre = (d0 + d1) / 2.0
    rows = panel.select("series", "year", "month", "temp_c")
    if valid_only:
        rows = rows.filter(F.col("temp_c").isNotNull())
    spans = panel.groupBy("series").agg(F.min("year").alias("ymin"), F.max("year").alias("ymax"))
    dflt = window_coverage(panel, d0, d1, n_min, valid_only)
    base = spans.join(dflt, "series", "left").withColumn(
        "default_ok", F.coalesce(F.col("months_meeting_min") == 12, F.lit(False))
    )

    need = base.filter(~F.col("default_ok") & (F.col("ymax") - F.col("ymin") + 1 >= length)).select("series", "ymin", "ymax")
    grid = need.withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12)))).withColumn(
        "year", F.explode(F.sequence(F.col("ymin"), F.col("ymax")))
    )
    present = rows.join(need.select("series"), "series", "left_semi").select("series", "year", "month").distinct().withColumn("p", F.lit(1))
    counts = (
        grid.join(present, ["series", "month", "year"], "left")
        .withColumn("p", F.coalesce(F.col("p"), F.lit(0)))
        .withColumn(
            "cnt",
            F.sum("p").over(Window.partitionBy("series", "month").orderBy("year").rangeBetween(0, length - 1)),
        )
        .filter(F.col("year") <= F.col("ymax") - (length - 1))
    )
    scored = counts.groupBy("series", F.col("year").alias("start")).agg(
        F.count_if(F.col("cnt") >= n_min).cast("int").alias("mm"),
        F.sum("cnt").cast("int").alias("tot"),
    )
    best = scored.groupBy("series").agg(
        F.min(
            F.struct(
                (-F.col("mm")).alias("neg_mm"),
                (-F.col("tot")).alias("neg_tot"),
                F.abs(F.col("start") + (length - 1) / 2.0 - centre).alias("dist"),
                F.col("start").alias("start"),
            )
        ).alias("b")
    ).select(
        "series",
        F.col("b.start").alias("f_start"),
        (-F.col("b.neg_mm")).cast("int").alias("f_mm"),
        (-F.col("b.neg_tot")).cast("int").alias("f_tot"),
    )

    out = base.join(best, "series", "left")
    has_fb = F.col("f_start").isNotNull()
    dok = F.col("default_ok")
    return out.select(
        "series",
        F.lit(d0).cast("int").alias("default_start"),
        F.lit(d1).cast("int").alias("default_end"),
        F.when(dok, F.lit(d0)).when(has_fb, F.col("f_start")).cast("int").alias("chosen_start"),
        F.when(dok, F.lit(d1)).when(has_fb, F.col("f_start") + (length - 1)).cast("int").alias("chosen_end"),
        F.when(dok, F.col("months_meeting_min")).when(has_fb, F.col("f_mm")).cast("int").alias("months_meeting_min"),
        F.when(dok, F.col("total_month_counts")).when(has_fb, F.col("f_tot")).cast("int").alias("total_month_counts"),
        (~dok & has_fb).alias("fallback_used"),
        (dok | (has_fb & (F.col("f_mm") == 12))).alias("ok_full_coverage"),
        F.when(~dok & ~has_fb, F.lit("no_window")).alias("reason_if_not_ok"),
    )


def windows_from_periods(periods: DataFrame, default: tuple[int, int] = DEFAULT_WINDOW) -> DataFrame:
    """Turn chosen reference periods into an overrides-shaped table (series, windows)."""
    return periods.select(
        "series",
        F.col("default_start"),
        F.col("default_end"),
        F.col("chosen_start"),
        F.col("chosen_end"),
    )


def annual_means(panel: DataFrame, min_months: int = 10) -> DataFrame:
    """Unweighted yearly mean of non-null values, for years with at least ``min_months``."""
    return (
        panel.groupBy("series", "year")
        .agg(F.count("temp_c").alias("n_months"), F.avg("temp_c").alias("temp_c"))
        .filter(F.col("n_months") >= min_months)
        .select("series", "year", "n_months", "temp_c")
    )


def annual_base(value: str, base: tuple[int, int] = ANNUAL_BASE) -> Column:
    """The mean of a series' annual values in the years ``base``, on each of its rows."""
    return F.avg(F.when(F.col("year").between(*base), F.col(value))).over(Window.partitionBy("series"))


def annual_anomalies(annual: DataFrame, base: tuple[int, int] = ANNUAL_BASE, keep: list[str] | None = None) -> DataFrame:
    """Add each series' base (mean of its annual means in ``base``) and ``anom = temp_c - base``; columns in ``keep`` stay."""
    return annual.withColumn("base", annual_base("temp_c", base)).select(
        "series", "year", "temp_c", "base", (F.col("temp_c") - F.col("base")).alias("anom"), *(keep or [])
    )
