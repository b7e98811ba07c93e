"""Shared stages of a run: each is built once, written, and reused by later jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import normals, schema
from panelcast.plans.run import PanelRun

PANEL_ORDER = ["series", "year", "month"]


def run_of(spark: SparkSession, base_dir: str) -> PanelRun:
    return PanelRun.get(spark, base_dir)


def panel(run: PanelRun) -> DataFrame:
    """The clean monthly panel (one row per series and calendar month)."""
    return run.stage(
        "panel",
        lambda: schema.conform_monthly(run.input("monthly_obs"), buckets=run.series_buckets()),
        sort_within=PANEL_ORDER,
        by_series=True,
        totals={"n_rows": F.count("*")},
    )


def windowed_panel(run: PanelRun) -> DataFrame:
    """The panel with each series' reference window attached."""
    return normals.reference_windows(panel(run), run.input("reference_overrides"))


def anomalies(run: PanelRun) -> DataFrame:
    """Monthly anomalies, with the reference window each row used."""
    return run.stage(
        "anomalies",
        lambda: normals.monthly_anomalies(windowed_panel(run), keep=["ref_start", "ref_end"]),
        sort_within=PANEL_ORDER,
        by_series=True,
    )


def climatology(run: PanelRun) -> DataFrame:
    return run.stage("climatology", lambda: normals.climatology(windowed_panel(run)), by_series=True)


def periods(run: PanelRun) -> DataFrame:
    complete = F.col("ok_full_coverage") & ~F.col("fallback_used")
    totals = {"n_series": F.count("*"), "n_complete_windows": F.count_if(complete), "n_fallback_windows": F.count_if("fallback_used")}
    return run.stage("reference_periods", lambda: normals.reference_periods(panel(run)), totals=totals)


def annual_means(run: PanelRun) -> DataFrame:
    return run.stage("annual_means", lambda: normals.annual_means(panel(run)))


def annual(run: PanelRun) -> DataFrame:
    """Annual table: yearly means, the 1991-2024 base and the annual anomaly."""
    return run.stage(
        "annual",
        lambda: normals.annual_anomalies(normals.annual_means(panel(run))),
        sort_within=["series", "year"],
    )


def anomaly_rows(run: PanelRun) -> DataFrame:
    """Anomalies with the month key ``k``."""
    a = anomalies(run)
    return a.withColumn("k", (F.col("year") * 12 + F.col("month") - 1).cast("int"))


def flags(run: PanelRun) -> DataFrame:
    """Outlier flags at the default limits."""
    from panelcast.operators import quality

    totals = {"n_flagged": F.count_if("flag_any_outlier")}
    return run.stage("flags", lambda: quality.flag_outliers(panel(run)), sort_within=PANEL_ORDER, totals=totals)


def features(run: PanelRun) -> DataFrame:
    """The model feature table."""
    from panelcast.operators import features as feat

    return run.stage("features", lambda: feat.feature_table(anomalies(run)), sort_within=PANEL_ORDER, by_series=True)


def feature_rows(run: PanelRun) -> DataFrame:
    """The feature table for jobs that read it once and write none; it is many times the size of the panel."""
    from panelcast.operators import features as feat

    return feat.feature_table(anomalies(run))


def plans(run: PanelRun) -> DataFrame:
    return run.input("backtest_plans")


def plan_settings(run: PanelRun, plan_id: int = 1) -> dict:
    """One plan's settings as a small dict (the plan table is configuration, a few rows)."""
    key = f"plan_settings_{plan_id}"
    cached = run._stages.get(key)
    if cached is None:
        row = plans(run).filter(F.col("plan_id") == plan_id).first()
        if row is None:
            raise ValueError(f"backtest plan {plan_id} not found")
        cached = row.asDict(recursive=True)
        run._stages[key] = cached
    return cached


def cutoffs(run: PanelRun) -> DataFrame:
    """Forecast origins of every plan."""
    from panelcast.operators import backtest

    return run.stage("cutoffs", lambda: backtest.backtest_cutoffs(anomaly_rows(run), plans(run)))


def plan_cutoffs(run: PanelRun, plan_id: int = 1) -> DataFrame:
    from panelcast.operators import backtest

    return backtest.plan_cutoffs(cutoffs(run), plan_id)


def buckets(run: PanelRun) -> DataFrame:
    from panelcast.operators import backtest

    return run.stage("horizon_buckets", lambda: backtest.horizon_buckets(plans(run)))


def plan_bucket_map(run: PanelRun, plan_id: int = 1) -> DataFrame:
    from panelcast.operators import evaluate

    return evaluate.bucket_map(buckets(run), plan_id)


def plan_bucket_starts(run: PanelRun, plan_id: int = 1) -> DataFrame:
    """(bucket, h_start, h_end) of one plan, in list order."""
    return plans(run).filter(F.col("plan_id") == plan_id).select(F.posexplode("buckets").alias("pos", "b")).select(
        "pos", F.col("b.name").alias("bucket"), F.col("b.h_start").alias("h_start"), F.col("b.h_end").alias("h_end")
    )


def baseline_forecasts(run: PanelRun, cutoffs: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Climatology and lag-12 forecasts from the plan's cutoffs, or from ``cutoffs``.

    They have many times the rows of the panel and follow from it by one join, so
    jobs that only score or look them up take them from here and write none.
    """
    from panelcast.operators import backtest

    h = int(plan_settings(run)["horizons_max"])
    at = plan_cutoffs(run) if cutoffs is None else cutoffs
    return backtest.baseline_climatology(anomaly_rows(run), at, h), backtest.baseline_lag12(anomaly_rows(run), at, h)


def baseline_clim(run: PanelRun) -> DataFrame:
    return run.stage("baseline_climatology", lambda: baseline_forecasts(run)[0])


def baseline_lag(run: PanelRun) -> DataFrame:
    return run.stage("baseline_lag12", lambda: baseline_forecasts(run)[1])


def baseline_by_series(run: PanelRun) -> DataFrame:
    """Count, MAE and RMSE per series, baseline and bucket over both baselines."""
    from panelcast.operators import evaluate

    def build():
        clim, lag = baseline_forecasts(run)
        errs = evaluate.forecast_errors(clim.unionByName(lag), plan_bucket_map(run))
        return evaluate.metrics_by_series(errs, ["series", "baseline", "bucket"])

    return run.stage("baseline_metrics_by_series", build)


def baseline_global(run: PanelRun) -> DataFrame:
    from panelcast.operators import evaluate

    return run.stage("baseline_metrics_global", lambda: evaluate.metrics_global(baseline_by_series(run), "baseline"))


def feed(run: PanelRun) -> DataFrame:
    return run.input("forecast_feed")


def model_by_series(run: PanelRun) -> DataFrame:
    """Metrics of the delivered model forecasts (all models and cutoffs pooled) per series and bucket."""
    from panelcast.operators import evaluate

    def build():
        errs = evaluate.forecast_errors(feed(run), plan_bucket_map(run))
        m = evaluate.metrics_by_series(errs, ["series", "bucket"])
        return m.select(F.lit(evaluate.MODEL_LABEL).alias("who"), "series", "bucket", "n", "MAE", "RMSE")

    return run.stage("model_metrics_by_series", build)


def model_global(run: PanelRun) -> DataFrame:
    from panelcast.operators import evaluate

    return run.stage("model_metrics_global", lambda: evaluate.metrics_global(model_by_series(run), "who"))


def best_by_series(run: PanelRun) -> DataFrame:
    from panelcast.operators import evaluate

    return run.stage("best_baseline_by_series", lambda: evaluate.best_baseline_by_series(baseline_by_series(run)))


def improvement(run: PanelRun) -> DataFrame:
    from panelcast.operators import evaluate

    return run.stage("model_improvement", lambda: evaluate.model_improvement(model_by_series(run), best_by_series(run)))


def attached(run: PanelRun) -> DataFrame:
    """Model rows of the feed with both baselines attached and one chosen, plus the plan-1 bucket."""
    from panelcast.operators import blend, evaluate

    def build():
        model = feed(run).filter(F.col("model") == "ridge")
        delivered = plan_cutoffs(run).join(model.select("cutoff_ym").distinct(), "cutoff_ym", "left_semi")
        att = blend.attach_baseline(model, *baseline_forecasts(run, delivered))
        return evaluate.with_bucket(att, plan_bucket_map(run))

    return run.stage("attached_baselines", build)


def blend_weights(run: PanelRun) -> DataFrame:
    from panelcast.operators import blend

    return run.stage("blend_weights", lambda: blend.blend_weights(attached(run)))


def latest(run: PanelRun) -> DataFrame:
    from panelcast.operators import publish

    return publish.latest_forecasts(feed(run))


def extended_panel(run: PanelRun, cutoff_ym: str | None = None) -> DataFrame:
    """The panel, without months after ``cutoff_ym`` if given, with the latest forecasts appended."""
    from panelcast.operators import publish

    def build():
        observed = publish.trim_after_cutoff(panel(run), cutoff_ym) if cutoff_ym else panel(run)
        return publish.append_forecasts(observed, latest(run))

    return run.stage(f"extended_panel_{cutoff_ym}" if cutoff_ym else "extended_panel", build, sort_within=PANEL_ORDER)
