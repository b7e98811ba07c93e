"""Quality checks: outlier flags, persistence diagnostics and consistency checks."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions.numeric import round_half_even, safe_corr, safe_div
from panelcast.operators.quantiles import exact_quantiles

DEFAULT_LIMITS = {"abs_limit": 60.0, "jump_limit": 15.0, "z_limit": 3.0, "zrob_limit": 4.0}
MAD_SCALE = 1.4826



def series_order() -> Window:
    """Rows of a series in (year, month) order."""
    return Window.partitionBy("series").orderBy("year", "month")


def series_month() -> Window:
    """One series' values for one calendar month."""
    return Window.partitionBy("series", "month")


def range_flags(panel: DataFrame, limit: float = 60.0) -> DataFrame:
    """``flag_abs_range``: ``|temp_c| > limit``; a null value gives false."""
    return panel.withColumn("flag_abs_range", F.coalesce(F.abs(F.col("temp_c")) > limit, F.lit(False)))


def seasonal_zscore(panel: DataFrame, z_limit: float = 3.0) -> DataFrame:
    """``z = (x - mean) / sample std`` within (series, calendar month), and ``flag_z_gt3``.

    ``z`` is null for a null value, a group with fewer than 2 values, or a zero
    std.  The window partitions by (series, month), which a ``series``
    partitioning already satisfies.
    """
    x = F.col("temp_c")
    w = series_month()
    ok = x.isNotNull() & (F.count(x).over(w) >= 2) & (F.stddev_samp(x).over(w) > 0)
    z = F.when(ok, (x - F.avg(x).over(w)) / F.stddev_samp(x).over(w))
    return panel.withColumn("z", z).withColumn("flag_z_gt3", F.coalesce(F.abs(F.col("z")) > z_limit, F.lit(False)))


def seasonal_robust_zscore(panel: DataFrame, zrob_limit: float = 4.0) -> DataFrame:
    """``z_robust = (x - median) / (1.4826 * MAD)`` within (series, calendar month), and ``flag_zrob_gt4``.

    MAD is the median absolute deviation from the median; ``z_robust`` is null
    when MAD is 0.  A group is one series' values of one calendar month (at
    most one per year), so the exact medians are bounded work.
    """
    x = F.col("temp_c")
    w = series_month()
    df = panel.withColumn("_med", F.median(x).over(w))
    df = df.withColumn("_mad", F.median(F.abs(x - F.col("_med"))).over(w))
    zr = F.when(x.isNotNull() & (F.col("_mad") > 0), (x - F.col("_med")) / (F.lit(MAD_SCALE) * F.col("_mad")))
    return (
        df.withColumn("z_robust", zr)
        .withColumn("flag_zrob_gt4", F.coalesce(F.abs(F.col("z_robust")) > zrob_limit, F.lit(False)))
        .drop("_med", "_mad")
    )


def jump_flags(panel: DataFrame, threshold: float = 15.0) -> DataFrame:
    """``temp_prev`` (previous row of the series, whatever the gap) and ``flag_jump_gt15``."""
    x = F.col("temp_c")
    df = panel.withColumn("temp_prev", F.lag(x).over(series_order()))
    return df.withColumn("flag_jump_gt15", F.coalesce(F.abs(x - F.col("temp_prev")) > threshold, F.lit(False)))


def flag_outliers(
    panel: DataFrame,
    abs_limit: float = 60.0,
    z_limit: float = 3.0,
    zrob_limit: float = 4.0,
    jump_limit: float = 15.0,
) -> DataFrame:
    """Flag suspicious values; no row is removed and no flag is null.

    Composes :func:`range_flags`, :func:`seasonal_zscore`,
    :func:`seasonal_robust_zscore` and :func:`jump_flags` and adds their OR.
    Tests are strict inequalities on absolute values.  A panel kept
    by series is not shuffled: every window stays within a series.
    """
    df = panel.select("series", "year", "month", "temp_c")
    df = jump_flags(seasonal_robust_zscore(seasonal_zscore(range_flags(df, abs_limit), z_limit), zrob_limit), jump_limit)
    anyf = F.col("flag_abs_range") | F.col("flag_z_gt3") | F.col("flag_zrob_gt4") | F.col("flag_jump_gt15")
    return df.select(
        "series",
        "year",
        "month",
        "temp_c",
        "z",
        "z_robust",
        "temp_prev",
        "flag_abs_range",
        "flag_z_gt3",
        "flag_zrob_gt4",
        "flag_jump_gt15",
        anyf.alias("flag_any_outlier"),
    )


def outlier_summary(flags: DataFrame) -> DataFrame:
    """Per series: rows, flagged rows, their share (4 decimals, half to even) and per-flag counts."""
    return flags.groupBy("series").agg(
        F.count("*").alias("n_rows"),
        F.count_if("flag_any_outlier").alias("n_flagged"),
        round_half_even(F.count_if("flag_any_outlier") / F.count("*"), 4).alias("pct_flagged"),
        F.count_if("flag_abs_range").alias("n_abs_range"),
        F.count_if("flag_z_gt3").alias("n_z_gt3"),
        F.count_if("flag_zrob_gt4").alias("n_zrob_gt4"),
        F.count_if("flag_jump_gt15").alias("n_jump_gt15"),
    )


def lag_autocorrelation(a: str = "anomaly_c", lagged: str = "_lag", n_rows: F.Column | None = None, lag: int = 12) -> F.Column:
    """Per-series aggregate: Pearson correlation of a value with its value ``lag`` rows earlier.

    Over complete pairs; null under ``lag + 1`` rows, under 2 pairs or with zero
    variance.  ``lagged`` is the column holding the lagged value.
    """
    n = n_rows if n_rows is not None else F.count("*")
    return F.when(n >= lag + 1, safe_corr(a, lagged))


def monthly_trend(a: str = "anomaly_c", position: str = "_pos", per: float = 120.0) -> F.Column:
    """Per-series aggregate: least-squares slope of a value on row position, times ``per``.

    Nulls keep their position; needs 12 rows and 3 values.
    """
    return F.when((F.count("*") >= 12) & (F.count(a) >= 3), F.regr_slope(a, position) * per)


def series_diagnostics(anomalies: DataFrame, lag: int = 12) -> DataFrame:
    """Per series: lag-12 autocorrelation, decadal trend, mean and sample std of anomalies.

    Lags and positions count rows in (year, month) order, not calendar months.
    """
    a = F.col("anomaly_c")
    df = (
        anomalies.withColumn("_pos", (F.row_number().over(series_order()) - 1).cast("double"))
        .withColumn("_lag", F.lag(a, lag).over(series_order()))
    )
    return df.groupBy("series").agg(
        F.count("*").alias("n_rows"),
        F.count(a).alias("n_valid_anomaly"),
        lag_autocorrelation("anomaly_c", "_lag", lag=lag).alias("autocorr_lag12"),
        monthly_trend("anomaly_c", "_pos").alias("trend_decade_c"),
        F.avg(a).alias("mean_anomaly_c"),
        F.stddev_samp(a).alias("std_anomaly_c"),
    )


def diagnostics_summary(diag: DataFrame) -> DataFrame:
    """Exact medians of autocorrelation and trend over series, and the share with positive autocorrelation."""
    spark = diag.sparkSession
    counts = diag.agg(
        F.count("*").alias("countries"),
        F.count_if(F.col("autocorr_lag12") > 0).alias("pos"),
    ).first()
    med_ac = exact_quantiles(diag, "autocorr_lag12", [0.5])[0]
    med_tr = exact_quantiles(diag, "trend_decade_c", [0.5])[0]
    countries = int(counts["countries"])
    share = counts["pos"] / countries if countries else None
    return spark.createDataFrame(
        [(countries, med_ac, med_tr, share)],
        "countries BIGINT, median_autocorr_lag12 DOUBLE, median_trend_decade_c DOUBLE, share_positive_autocorr DOUBLE",
    )


def consistency_checks(climatology: DataFrame, anomalies: DataFrame, clean: DataFrame | None = None, tol: float = 0.15) -> DataFrame:
    """Per series: 12 climatology months; in-window monthly mean anomalies under ``tol``; row counts match.

    ``anomalies`` must carry ``ref_start``/``ref_end``.  A check whose input is
    missing is null.
    """
    clim = climatology.groupBy("series").agg(F.count_distinct("month").alias("clim_months"))
    inside = F.col("year").between(F.col("ref_start"), F.col("ref_end")) & F.col("anomaly_c").isNotNull()
    per_month = (
        anomalies.filter(inside).groupBy("series", "month").agg(F.avg("anomaly_c").alias("m"))
        .groupBy("series")
        .agg(F.count_if(F.abs(F.col("m")) < tol).alias("months_ok"))
    )
    rows = anomalies.groupBy("series").agg(F.count("*").alias("anomaly_rows"))
    out = clim.join(rows, "series", "full_outer").join(per_month, "series", "left")
    if clean is not None:
        out = out.join(clean.groupBy("series").agg(F.count("*").alias("clean_rows")), "series", "left")
        match = F.col("anomaly_rows") == F.col("clean_rows")
    else:
        out = out.withColumn("clean_rows", F.lit(None).cast("bigint"))
        match = F.lit(None).cast("boolean")
    cm = F.coalesce(F.col("clim_months"), F.lit(0)).cast("bigint")
    return out.select(
        "series",
        cm.alias("clim_months"),
        F.coalesce(F.col("anomaly_rows"), F.lit(0)).cast("bigint").alias("anomaly_rows"),
        F.coalesce(F.col("clean_rows"), F.lit(0)).cast("bigint").alias("clean_rows"),
        (cm == 12).alias("climatology_12_months_ok"),
        F.when(F.col("anomaly_rows").isNotNull(), F.coalesce(F.col("months_ok") == 12, F.lit(False))).alias("mean_anom_in_ref_ok"),
        match.alias("rows_match_clean"),
    )


def consistency_summary(checks: DataFrame) -> DataFrame:
    """Share of series passing each check; a null check counts as a failure."""
    n = F.count("*")
    return checks.agg(
        n.alias("countries"),
        safe_div(F.count_if(F.coalesce("climatology_12_months_ok", F.lit(False))), n).alias("share_climatology_12_months_ok"),
        safe_div(F.count_if(F.coalesce("mean_anom_in_ref_ok", F.lit(False))), n).alias("share_mean_anom_in_ref_ok"),
        safe_div(F.count_if(F.coalesce("rows_match_clean", F.lit(False))), n).alias("share_rows_match_clean"),
    )


def run_manifest(spark: SparkSession, totals: dict[str, int], params: dict) -> DataFrame:
    """One row of stage totals with the parameters as JSON text and the creation time."""
    names = ("n_rows", "n_series", "n_flagged", "n_complete_windows", "n_fallback_windows")
    row = [*(totals[name] for name in names), json.dumps(params, sort_keys=True)]
    return spark.createDataFrame([row], ", ".join(f"{n} bigint" for n in names) + ", params string").withColumn("created_at", F.current_timestamp())


def null_shares(df: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` columns with the highest share of nulls (ties by name); no rows for an empty table."""
    cols = df.columns
    n = F.count("*")
    aggs = [n.alias("__n")] + [
        (F.count_if(F.col(c).isNull() | (F.isnan(c) if dict(df.dtypes)[c] in ("double", "float") else F.lit(False))) / n).alias(c)
        for c in cols
    ]
    one = df.agg(*aggs).filter(F.col("__n") > 0)
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("share_na")) for c in cols]))
    long = one.select(stack.alias("s")).select("s.column", "s.share_na")
    return ranked_top(long, [F.col("share_na").desc(), F.col("column").asc()], top, ["column", "share_na"])


def ranked_top(df: DataFrame, order: list, top: int, cols: list[str]) -> DataFrame:
    """The first ``top`` rows in ``order`` with a 1-based ``rank``.

    ``orderBy().limit()`` is planned as a per-partition top-k followed by a
    merge of at most ``top`` rows per partition, so only those rows meet in
    one task before they are numbered.
    """
    best = df.orderBy(*order).limit(top)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select(
        F.col("rank").cast("int"), *cols
    )


def target_correlation(features: DataFrame, top: int = 10, min_pairs: int = 12) -> DataFrame:
    """Top ``top`` series by correlation of the next-month target with ``anom_lag1``."""
    y, x = "target_anom_t_plus_1", "anom_lag1"
    per = features.groupBy("series").agg(
        F.regr_count(y, x).alias("n"), safe_corr(y, x).alias("corr_target_vs_lag1")
    ).filter((F.col("n") >= min_pairs) & F.col("corr_target_vs_lag1").isNotNull())
    order = [F.col("corr_target_vs_lag1").desc(), F.col("series").asc()]
    return ranked_top(per, order, top, ["series", "corr_target_vs_lag1"])


def manifest_params(limits: dict | None = None, n_min: int = 25, default: tuple[int, int] = (1981, 2010)) -> dict:
    lim = dict(DEFAULT_LIMITS if limits is None else limits)
    return {
        "abs_limit": lim["abs_limit"],
        "jump_limit": lim["jump_limit"],
        "z_limit": lim["z_limit"],
        "zrob_limit": lim["zrob_limit"],
        "n_min": n_min,
        "default_start": default[0],
        "default_end": default[1],
    }

