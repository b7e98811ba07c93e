"""Scoring forecasts: errors, per-series and global metrics, rankings and the go / no-go gate."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.buckets import NO_BUCKET
from panelcast.functions.numeric import safe_div
from panelcast.operators.backtest import broadcast_if_small

BASELINES = ["climatology", "lag12"]
MODEL_LABEL = "model_ridge"

FORECAST_COLUMNS = ["series", "year", "month", "cutoff_ym", "horizon", "pred_anom", "pred_c", "truth_c"]


def bucket_map(horizon_buckets: DataFrame, plan_id: int = 1) -> DataFrame:
    """Horizon to bucket name for one plan (at most ``horizons_max`` rows)."""
    return horizon_buckets.filter(F.col("plan_id") == plan_id).select("horizon", "bucket")


def with_bucket(df: DataFrame, buckets: DataFrame) -> DataFrame:
    """Attach the bucket of each row's horizon; ``h_na`` beyond the plan's horizons."""
    b = broadcast_if_small(buckets, 100_000)
    return df.join(b, "horizon", "left").withColumn("bucket", F.coalesce(F.col("bucket"), F.lit(NO_BUCKET)))


def forecast_errors(forecasts: DataFrame, buckets: DataFrame) -> DataFrame:
    """Absolute and squared error of each forecast (null when either side is null), with its bucket."""
    e = F.col("pred_c") - F.col("truth_c")
    return with_bucket(forecasts, buckets).withColumns({"ae": F.abs(e), "se": e * e})


def metrics_by_series(errors: DataFrame, by: list[str]) -> DataFrame:
    """Count, MAE and RMSE of non-null errors per ``by`` columns; both metrics null when none."""
    return errors.groupBy(*by).agg(
        F.count("ae").alias("n"),
        F.avg("ae").alias("MAE"),
        F.sqrt(F.avg("se")).alias("RMSE"),
    )


def metrics_global(by_series: DataFrame, who: str) -> DataFrame:
    """Unweighted mean over series of per-series MAE and RMSE (not a pooled RMSE)."""
    return by_series.groupBy(who, "bucket").agg(
        F.count_distinct("series").alias("countries"),
        F.avg("MAE").alias("MAE"),
        F.avg("RMSE").alias("RMSE"),
    )


def blended_by_series(blended: DataFrame) -> DataFrame:
    """MAE and RMSE per series and bucket, with and without blending, over rows with a prediction and a truth."""
    scored = F.col("pred_c").isNotNull() & F.col("truth_c").isNotNull()
    metrics = []
    for side, pred in (("model", "pred_c"), ("blend", "pred_c_blend")):
        e = F.when(scored, F.col(pred) - F.col("truth_c"))
        metrics += [F.avg(F.abs(e)).alias(f"MAE_{side}"), F.sqrt(F.avg(e * e)).alias(f"RMSE_{side}")]
    return blended.groupBy("series", "bucket").agg(F.count_if(scored).alias("n"), *metrics)


def blended_global(by_series: DataFrame) -> DataFrame:
    """One row per bucket with a null series: all scored rows, and plain means of the series' metrics."""
    means = [F.avg(c).alias(c) for c in ("MAE_model", "RMSE_model", "MAE_blend", "RMSE_blend")]
    return by_series.groupBy("bucket").agg(F.sum("n").alias("n"), *means).select(F.lit(None).cast("string").alias("series"), "bucket", "n", "MAE_model", "RMSE_model", "MAE_blend", "RMSE_blend")


def blending_gain(metrics: DataFrame) -> DataFrame:
    """Add ``gain``, the share of the model's RMSE that blending removes."""
    return metrics.withColumn("gain", safe_div(F.col("RMSE_model") - F.col("RMSE_blend"), F.col("RMSE_model")))


def _baseline_pairs(by_series: DataFrame) -> DataFrame:
    b = F.col("baseline")
    return by_series.groupBy("series", "bucket").agg(
        F.max(F.when(b == "climatology", F.col("RMSE"))).alias("rmse_clim"),
        F.max(F.when(b == "lag12", F.col("RMSE"))).alias("rmse_lag12"),
        F.count_if(b == "climatology").alias("has_clim"),
        F.count_if(b == "lag12").alias("has_lag12"),
    )


def baseline_win_share(by_series: DataFrame) -> DataFrame:
    """Share of series where lag-12 RMSE is strictly under climatology's, per bucket with both."""
    pairs = _baseline_pairs(by_series)
    win = F.col("rmse_clim").isNotNull() & F.col("rmse_lag12").isNotNull() & (F.col("rmse_lag12") < F.col("rmse_clim"))
    agg = pairs.groupBy("bucket").agg(
        F.count("*").alias("countries"),
        F.count_if(win).alias("wins"),
        F.sum("has_clim").alias("n_clim"),
        F.sum("has_lag12").alias("n_lag12"),
    )
    return agg.filter((F.col("n_clim") > 0) & (F.col("n_lag12") > 0)).select(
        "bucket", (F.col("wins") / F.col("countries")).alias("wins_lag12_over_clim_share"), "countries"
    )


def best_baseline_by_bucket(global_metrics: DataFrame) -> DataFrame:
    """Baseline with the lowest non-null global RMSE per bucket (ties to the first name)."""
    best = global_metrics.filter(F.col("RMSE").isNotNull()).groupBy("bucket").agg(
        F.min(F.struct("RMSE", "baseline", "MAE")).alias("b")
    )
    return best.select("bucket", F.col("b.baseline").alias("best_baseline"), F.col("b.RMSE").alias("RMSE"), F.col("b.MAE").alias("MAE"))


def top_per_group(df: DataFrame, group: str, order: list, top: int) -> DataFrame:
    """Rank rows within ``group`` and keep the first ``top`` (1-based ``rank``).

    A rank filter over a window is planned with a group limit that also runs
    before the shuffle, so each task forwards at most ``top`` rows per group and
    a hot group never gathers all its rows in one task.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top).withColumn(
        "rank", F.col("rank").cast("int")
    )


def worst_regressions(by_series: DataFrame, top: int = 10) -> DataFrame:
    """Per bucket, the ``top`` series where lag-12 RMSE most exceeds climatology's."""
    pairs = _baseline_pairs(by_series).withColumn("delta_rmse", F.col("rmse_lag12") - F.col("rmse_clim"))
    pos = pairs.filter(F.col("delta_rmse") > 0)
    ranked = top_per_group(pos, "bucket", [F.col("delta_rmse").desc(), F.col("series").asc()], top)
    return ranked.select("bucket", "rank", "series", "delta_rmse")


def best_baseline_by_series(by_series: DataFrame) -> DataFrame:
    """Lowest-RMSE baseline per series and bucket; null RMSEs last; ties to the first name."""
    best = by_series.groupBy("series", "bucket").agg(
        F.min(
            F.struct(
                F.col("RMSE").isNull().alias("no_rmse"),
                F.col("RMSE").alias("RMSE"),
                F.col("baseline").alias("baseline"),
                F.col("MAE").alias("MAE"),
            )
        ).alias("b")
    )
    return best.select(
        "series",
        "bucket",
        F.col("b.baseline").alias("best_baseline"),
        F.col("b.RMSE").alias("RMSE_best"),
        F.col("b.MAE").alias("MAE_best"),
    )


def model_improvement(model_by_series: DataFrame, best: DataFrame) -> DataFrame:
    """``(RMSE_best - RMSE_model) / RMSE_best`` per series and bucket; null for a zero or missing RMSE."""
    m = model_by_series.select("series", "bucket", F.col("RMSE").alias("RMSE_model"))
    j = m.join(best, ["series", "bucket"], "inner")
    return j.select(
        "series",
        "bucket",
        "RMSE_model",
        "best_baseline",
        "RMSE_best",
        safe_div(F.col("RMSE_best") - F.col("RMSE_model"), F.col("RMSE_best")).alias("improvement_pct"),
    )


def model_win_share(improvement: DataFrame) -> DataFrame:
    """Share of series with a positive improvement over their best baseline, per bucket."""
    return improvement.groupBy("bucket").agg(
        F.count("*").alias("countries"),
        (F.count_if(F.col("improvement_pct") > 0) / F.count("*")).alias("share_model_better"),
    )


def leaderboard(model_global: DataFrame, baseline_global: DataFrame) -> DataFrame:
    """Model and baseline global metrics in one table, ordered by bucket, then name."""
    m = model_global.select(F.col("who"), "bucket", "countries", "MAE", "RMSE")
    b = baseline_global.select(F.col("baseline").alias("who"), "bucket", "countries", "MAE", "RMSE")
    return m.unionByName(b).orderBy("bucket", "who")


def acceptance_gate(
    improvement: DataFrame,
    baseline_by_series: DataFrame,
    model_global: DataFrame,
    baseline_global: DataFrame,
    buckets: DataFrame,
    min_share: float = 0.7,
    min_gain: float = 0.10,
    worse_factor: float = 1.1,
    max_worse_share: float = 0.10,
    binding_horizon: int = 24,
) -> DataFrame:
    """Go / no-go per bucket.

    * ``share_beats_both``: series whose model RMSE is below every non-null
      baseline RMSE of that series and bucket, over all series in the bucket;
      a series without a baseline RMSE has beaten none.
    * ``global_gain``: relative gain of the model's global RMSE over the lowest
      baseline global RMSE.
    * ``share_much_worse``: series with model RMSE above ``worse_factor`` times
      their best baseline's.

    The first two verdicts bind only buckets starting at or before
    ``binding_horizon``; ``go`` holds when no verdict is false.
    ``buckets`` holds (bucket, h_start) of the plan.
    """
    base_worst = baseline_by_series.filter(F.col("RMSE").isNotNull()).groupBy("series", "bucket").agg(
        F.min("RMSE").alias("min_base_rmse")
    )
    per = improvement.join(base_worst, ["series", "bucket"], "left")
    beats = F.coalesce(F.col("RMSE_model") < F.col("min_base_rmse"), F.lit(False))
    worse = F.col("RMSE_model") > F.lit(worse_factor) * F.col("RMSE_best")
    shares = per.groupBy("bucket").agg(
        (F.count_if(beats) / F.count("*")).alias("share_beats_both"),
        (F.count_if(F.coalesce(worse, F.lit(False))) / F.count("*")).alias("share_much_worse"),
    )
    low = baseline_global.filter(F.col("RMSE").isNotNull()).groupBy("bucket").agg(F.min("RMSE").alias("low_rmse"))
    mg = model_global.select("bucket", F.col("RMSE").alias("model_rmse"))
    gain = low.join(mg, "bucket").select(
        "bucket", safe_div(F.col("low_rmse") - F.col("model_rmse"), F.col("low_rmse")).alias("global_gain")
    )
    starts = buckets.select("bucket", "h_start")
    out = shares.join(gain, "bucket", "left").join(starts, "bucket", "left")
    binds = F.coalesce(F.col("h_start") <= binding_horizon, F.lit(True))
    beats_ok = F.when(binds, F.col("share_beats_both") >= min_share)
    gain_ok = F.when(binds, F.col("global_gain") >= min_gain)
    worse_ok = F.col("share_much_worse") <= max_worse_share
    return out.select(
        "bucket",
        "share_beats_both",
        "global_gain",
        "share_much_worse",
        beats_ok.alias("beats_ok"),
        gain_ok.alias("gain_ok"),
        worse_ok.alias("worse_ok"),
        (F.coalesce(beats_ok, F.lit(True)) & F.coalesce(gain_ok, F.lit(True)) & F.coalesce(worse_ok, F.lit(True))).alias("go"),
    )


def stack_forecasts(*tables: DataFrame) -> DataFrame:
    """Concatenate baseline and model forecasts by column name; missing columns become null.

    ``who`` names the forecaster: the baseline of baseline rows, the model of model rows.
    """
    columns = FORECAST_COLUMNS + ["baseline", "model"]
    parts = [t.select(*[c for c in t.columns if c in columns]) for t in tables]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return stacked.select(F.coalesce("baseline", "model").alias("who"), *columns)
