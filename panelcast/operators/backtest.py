"""Backtest design: forecast origins, folds, horizon buckets and simple baselines.

Cutoffs and the (cutoff, horizon) grid are small by construction: their size
depends on the calendar span, the cutoff step and the longest horizon, never on
the number of series.  They are still broadcast only after their row count has
been checked (:func:`broadcast_if_small`); past the limit the planner picks a
shuffle join instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.buckets import bucket_name
from panelcast.functions.months import key_month, key_to_ym, key_year, month_key

FREQ_STEP = {"yearly": 12, "quarterly": 3, "monthly": 1}
GRID_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = GRID_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` when it has at most ``max_rows`` rows, else leave the join to the planner."""
    return F.broadcast(df) if df.count() <= max_rows else df


def with_month_key(df: DataFrame) -> DataFrame:
    return df.withColumn("k", month_key("year", "month"))


def plan_steps(plans: DataFrame) -> DataFrame:
    """Plan settings with the cutoff step in months (12 yearly, 3 quarterly, 1 monthly)."""
    step = F.lit(None).cast("int")
    for name, months in FREQ_STEP.items():
        step = F.when(F.lower(F.col("cutoff_freq")) == name, F.lit(months)).otherwise(step)
    return plans.withColumn("step", step)


def backtest_cutoffs(anomalies_k: DataFrame, plans: DataFrame) -> DataFrame:
    """Forecast origins per plan, with the share of series having enough history and future.

    Cutoffs run from the global first month key plus ``min_history_months`` to
    the global last key minus ``horizons_max``, every plan step.  A series has
    enough history at cutoff ``c`` when ``c - kmin >= m`` and enough future when
    ``kmax - c >= H``.  The shares are computed from a histogram of series spans
    (distinct (kmin, kmax) pairs, bounded by the calendar), so the work does not
    grow with the number of series once the spans are aggregated.
    """
    spans = anomalies_k.groupBy("series").agg(F.min("k").alias("kmin"), F.max("k").alias("kmax"))
    hist = spans.groupBy("kmin", "kmax").agg(F.count("*").alias("n_series"))
    glob = hist.agg(
        F.min("kmin").alias("gmin"), F.max("kmax").alias("gmax"), F.sum("n_series").alias("countries_total")
    )
    p = plan_steps(plans).crossJoin(glob)
    first = F.col("gmin") + F.col("min_history_months")
    last = F.col("gmax") - F.col("horizons_max")
    cuts = p.select(
        "plan_id",
        "horizons_max",
        "min_history_months",
        "countries_total",
        F.explode(F.when(F.col("step").isNotNull() & (first <= last), F.sequence(first, last, F.col("step")))).alias(
            "cutoff_key"
        ),
    )
    c = F.col("cutoff_key")
    hist_ok = (c - F.col("kmin")) >= F.col("min_history_months")
    fut_ok = (F.col("kmax") - c) >= F.col("horizons_max")
    n = F.col("n_series")
    joined = broadcast_if_small(cuts).crossJoin(hist)
    agg = joined.groupBy("plan_id", "cutoff_key", "countries_total").agg(
        F.sum(F.when(hist_ok, n).otherwise(0)).alias("h"),
        F.sum(F.when(fut_ok, n).otherwise(0)).alias("f"),
        F.sum(F.when(hist_ok & fut_ok, n).otherwise(0)).alias("b"),
    )
    tot = F.col("countries_total")
    return agg.select(
        F.col("plan_id").cast("bigint"),
        key_to_ym("cutoff_key").alias("cutoff_ym"),
        F.col("cutoff_key").cast("int"),
        tot.cast("bigint").alias("countries_total"),
        (F.col("h") / tot).alias("share_with_history_ok"),
        (F.col("f") / tot).alias("share_with_future_ok"),
        (F.col("b") / tot).alias("share_with_both_ok"),
    )


def backtest_folds(cutoffs: DataFrame) -> DataFrame:
    """Number each plan's cutoffs from 1 in time order; ``cutoff_key`` is dropped."""
    w = Window.partitionBy("plan_id").orderBy("cutoff_key")
    return cutoffs.select(
        "plan_id",
        F.row_number().over(w).cast("int").alias("fold_id"),
        "cutoff_ym",
        "share_with_history_ok",
        "share_with_future_ok",
        "share_with_both_ok",
    )


def horizon_buckets(plans: DataFrame) -> DataFrame:
    """Bucket name of every horizon 1..horizons_max of every plan (``h_na`` when none holds it)."""
    return plans.select(
        F.col("plan_id").cast("bigint"),
        F.explode(F.sequence(F.lit(1), F.col("horizons_max"))).alias("horizon"),
        "buckets",
    ).select("plan_id", F.col("horizon").cast("int"), bucket_name("horizon", "buckets").alias("bucket"))


def plan_cutoffs(cutoffs: DataFrame, plan_id: int = 1) -> DataFrame:
    return cutoffs.filter(F.col("plan_id") == plan_id).select("cutoff_ym", "cutoff_key")


def horizon_grid(cutoffs: DataFrame, h_start: int | F.Column, h_end: int | F.Column) -> DataFrame:
    """(cutoff, horizon, target key) for every cutoff and horizon in ``h_start..h_end``."""
    hs = F.lit(h_start) if isinstance(h_start, int) else h_start
    he = F.lit(h_end) if isinstance(h_end, int) else h_end
    return cutoffs.select(
        "cutoff_ym", "cutoff_key", F.explode(F.sequence(hs, he)).alias("horizon")
    ).withColumn("target_k", (F.col("cutoff_key") + F.col("horizon")).cast("int"))


def baseline_climatology(anomalies_k: DataFrame, cutoffs: DataFrame, horizons: int = 60) -> DataFrame:
    """Forecast each target month by its climatology; a row exists only where the target row does."""
    grid = broadcast_if_small(horizon_grid(cutoffs, 1, horizons))
    return anomalies_k.join(grid, anomalies_k["k"] == grid["target_k"]).select(
        "series",
        "year",
        "month",
        "cutoff_ym",
        F.col("horizon").cast("int"),
        F.col("clim_temp_c").alias("pred_c"),
        F.col("temp_c").alias("truth_c"),
        F.lit("climatology").alias("baseline"),
    )


def calendar_lag(anomalies_k: DataFrame, months: int = 12) -> DataFrame:
    """Add the anomaly ``months`` calendar months earlier and whether that row exists.

    A range frame on the month key finds the earlier row, so this is one window
    pass over the series partitioning instead of a self-join.
    """
    w = Window.partitionBy("series").orderBy("k").rangeBetween(-months, -months)
    return anomalies_k.withColumn("_src_rows", F.count(F.lit(1)).over(w)).withColumn(
        "_src_anom", F.max("anomaly_c").over(w)
    )


def baseline_lag12(anomalies_k: DataFrame, cutoffs: DataFrame, horizons: int = 60) -> DataFrame:
    """Seasonal naive forecast: target climatology plus the anomaly 12 calendar months earlier.

    Only horizons up to 12; both the target row and the row 12 months earlier
    must exist.
    """
    src = calendar_lag(anomalies_k, 12).filter(F.col("_src_rows") > 0)
    grid = broadcast_if_small(horizon_grid(cutoffs, 1, min(12, horizons)))
    return src.join(grid, src["k"] == grid["target_k"]).select(
        "series",
        "year",
        "month",
        "cutoff_ym",
        F.col("horizon").cast("int"),
        (F.col("_src_anom") + F.col("clim_temp_c")).alias("pred_c"),
        F.col("temp_c").alias("truth_c"),
        F.lit("lag12").alias("baseline"),
    )


def series_keys(anomalies_k: DataFrame) -> DataFrame:
    return anomalies_k.select("series").distinct()


def _span(cutoffs: DataFrame, first: int, last: int) -> tuple[F.Column, F.Column]:
    """The months from ``first`` after the earliest cutoff to ``last`` after the latest."""
    ends = cutoffs.agg(F.min("cutoff_key"), F.max("cutoff_key")).first()
    return F.lit((ends[0] or 0) + first), F.lit((ends[1] or 0) + last)


def forecast_targets(anomalies_k: DataFrame, climatology: DataFrame, cutoffs: DataFrame, horizons: int = 60) -> DataFrame:
    """Climatology and truth for every series, cutoff and horizon, including months past the data.

    Where the series has a row at the target month, its ``clim_temp_c`` and
    ``temp_c`` are used (either may be null).  Where it has none, the series'
    climatology for that calendar month is used and the truth is null.  The
    choice depends on the row's presence, not on null values.

    Each month of a series is looked up once; the join that repeats months per
    cutoff comes last.
    """
    first, last = _span(cutoffs, 1, horizons)
    months = series_keys(anomalies_k).select("series", F.explode(F.sequence(first, last)).alias("k")).withColumn("month", key_month("k"))
    obs = anomalies_k.select("series", "k", F.col("clim_temp_c").alias("_oc"), F.col("temp_c").alias("_ot"), F.lit(True).alias("_present"))
    clim = climatology.select("series", "month", F.col("clim_temp_c").alias("_cc"))
    known = months.join(obs, ["series", "k"], "left").join(clim, ["series", "month"], "left").select(
        "series",
        "k",
        "month",
        F.when(F.col("_present"), F.col("_oc")).otherwise(F.col("_cc")).alias("clim_c"),
        F.when(F.col("_present"), F.col("_ot")).alias("truth_c"),
    )
    grid = broadcast_if_small(horizon_grid(cutoffs, 1, horizons).withColumnRenamed("target_k", "k"))
    return known.join(grid, "k").select("series", "cutoff_ym", F.col("horizon").cast("int"), key_year("k").alias("year"), "month", "clim_c", "truth_c")


def filled_history(anomalies_k: DataFrame, cutoffs: DataFrame, length: int = 60) -> DataFrame:
    """The ``length`` calendar months ending at each cutoff, per series, gaps filled in the span.

    A null takes the last earlier non-null value inside the span; leading nulls
    take the first later one.  Values outside the span are never used, and a
    span with no value stays null.

    Each month of a series stores its last and next known value once, with their
    months, which tell whether they lie in a span.  The join that repeats
    months per cutoff comes last, so nothing repeated is sorted or shuffled.
    """
    first, last = _span(cutoffs, 1 - length, 0)
    rows = anomalies_k.select("series", "k", "anomaly_c")
    known = rows.filter(F.col("anomaly_c").isNotNull())
    w = Window.partitionBy("series").orderBy("k")
    known = known.withColumns({"before": F.lag("k").over(w), "next": F.lead("k").over(w), "next_value": F.lead("anomaly_c").over(w)})
    # A known value stands for its own month and the gap behind it; the first one also for the months before it.
    start = F.greatest(F.when(F.col("before").isNull(), first).otherwise(F.col("k")), first)
    end = F.least(F.coalesce(F.col("next") - 1, last), last)
    at = F.explode(F.when(start <= end, F.sequence(start, end))).alias("at")
    behind, ahead = F.col("at") >= F.col("k"), F.col("at") <= F.col("k")
    months = known.select("series", "k", "anomaly_c", "next", "next_value", at).select(
        "series",
        F.col("at").alias("k"),
        F.when(behind, F.struct("k", "anomaly_c")).alias("last"),
        F.when(ahead, F.struct("k", "anomaly_c")).otherwise(F.struct(F.col("next").alias("k"), F.col("next_value").alias("anomaly_c"))).alias("following"),
    )
    nothing = F.lit(None).cast("struct<k: int, anomaly_c: double>")
    unknown = rows.groupBy("series").agg(F.count("anomaly_c").alias("n")).filter("n = 0")
    unknown = unknown.select("series", F.explode(F.sequence(first, last)).alias("k"), nothing.alias("last"), nothing.alias("following"))
    back = F.explode(F.sequence(F.lit(1 - length), F.lit(0))).alias("back")
    spans = cutoffs.select("cutoff_ym", "cutoff_key", back).withColumn("k", F.col("cutoff_key") + F.col("back"))
    value = F.coalesce(
        F.when(F.col("last.k") > F.col("cutoff_key") - length, F.col("last.anomaly_c")),
        F.when(F.col("following.k") <= F.col("cutoff_key"), F.col("following.anomaly_c")),
    )
    return months.unionByName(unknown).join(broadcast_if_small(spans.drop("back")), "k").select("series", "cutoff_ym", "cutoff_key", F.col("k").cast("int"), value.alias("anomaly_c"))
