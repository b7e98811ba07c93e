"""Modelling jobs: per-series ridge backtests, direct models and the production forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.months import key_to_ym
from panelcast.operators import backtest as bt
from panelcast.operators import evaluate, models
from panelcast.plans import stages
from panelcast.plans.backtest import BACKTEST_CTE
from panelcast.plans.features import FEATURES_PART
from panelcast.plans.run import PanelRun
from panelcast.plans.stages import run_of

HORIZONS = 60


def cutoff_list(cutoffs: DataFrame) -> list[tuple[str, int]]:
    """The cutoff list is configuration-sized (calendar span / step), so it is collected."""
    return [(r["cutoff_ym"], int(r["cutoff_key"])) for r in cutoffs.orderBy("cutoff_key").collect()]


def _plan_h(run: PanelRun) -> int:
    return int(stages.plan_settings(run)["horizons_max"])


def backtest_models(run: PanelRun) -> DataFrame:
    cuts = cutoff_list(stages.plan_cutoffs(run))
    return run.stage("ridge_models", lambda: models.fit_models(stages.feature_rows(run), cuts))


def last_month(run: PanelRun) -> tuple[str, int]:
    """The last month that any series has, as text and as month key."""
    last = stages.anomaly_rows(run).agg(F.max("k").alias("cutoff_key"))
    return cutoff_list(last.select(key_to_ym("cutoff_key").alias("cutoff_ym"), "cutoff_key"))[0]


def production_models(run: PanelRun) -> DataFrame:
    """One ridge per series, fitted on all its history."""
    return run.stage("production_models", lambda: models.fit_models(stages.feature_rows(run), [last_month(run)]))


def _rolled(run: PanelRun) -> DataFrame:
    """Recursive forecasts of every fitted model, for jobs that only score them and write none."""
    return models.roll_forward(backtest_models(run), stages.anomaly_rows(run), stages.climatology(run), HORIZONS)


def _recursive(run: PanelRun) -> DataFrame:
    return run.stage("ridge_forecasts", lambda: _rolled(run))


def _direct(run: PanelRun) -> DataFrame:
    """Direct forecasts for horizons 7 to 24, for jobs that only score them and write none."""
    cuts = cutoff_list(stages.plan_cutoffs(run))
    return models.forecast_direct(stages.feature_rows(run), stages.anomaly_rows(run), cuts, 7, min(24, _plan_h(run)))


def training_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature rows and usable columns of every (series, plan-1 cutoff) training set."""
    run = run_of(spark, base_dir)
    t = models.training_sets(stages.features(run), stages.plan_cutoffs(run))
    return t.select("series", "cutoff_ym", "year", "month", "target", "use_cols")


def time_series_splits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expanding train / validation splits of every training set."""
    run = run_of(spark, base_dir)
    return models.time_series_splits(stages.features(run), stages.plan_cutoffs(run))


def standardize_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable features centred and scaled by their fit's training rows, for every split and the final fit."""
    run = run_of(spark, base_dir)
    return models.standardize_features(stages.features(run), stages.plan_cutoffs(run))


def direct_training_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled training rows of the direct models, horizons 7 to 24."""
    run = run_of(spark, base_dir)
    return models.direct_training_sets(
        stages.features(run), stages.anomaly_rows(run), stages.plan_cutoffs(run), 7, min(24, _plan_h(run))
    )


def select_alpha(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation RMSE of each penalty and the chosen one, per series and cutoff."""
    return models.select_alpha(backtest_models(run_of(spark, base_dir)))


def fit_ridge(spark: SparkSession, base_dir: str) -> DataFrame:
    """One fitted ridge per series and plan-1 cutoff; written as ``ridge_models``."""
    return models.fit_ridge(backtest_models(run_of(spark, base_dir)))


def forecast_recursive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recursive 60-month forecasts of every fitted model; written as ``ridge_forecasts``."""
    return _recursive(run_of(spark, base_dir))


def forecast_direct(spark: SparkSession, base_dir: str) -> DataFrame:
    """Direct forecasts for horizons 7 to 24; written as ``direct_forecasts``."""
    run = run_of(spark, base_dir)
    return run.stage("direct_forecasts", lambda: _direct(run))


def forecast_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Production forecast: each series fitted on all history and rolled 60 months past the last month."""
    run = run_of(spark, base_dir)
    return run.stage(
        "production_forecasts",
        lambda: models.roll_forward(production_models(run), stages.anomaly_rows(run), stages.climatology(run), HORIZONS),
    )


def ridge_backtest_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recursive ridge backtest scored per bucket next to both baselines; writes metrics and the board."""
    run = run_of(spark, base_dir)
    fc = _recursive(run)
    errs = evaluate.forecast_errors(fc, stages.plan_bucket_map(run))
    by_series = evaluate.metrics_by_series(errs, ["series", "bucket"]).withColumn("who", F.lit(evaluate.MODEL_LABEL))
    by_series = run.workspace.write(by_series, "ridge_metrics_by_series")
    glob = evaluate.metrics_global(by_series, "who")
    run.workspace.write(glob, "ridge_metrics_global")
    board = evaluate.leaderboard(glob, stages.baseline_global(run))
    return run.workspace.write(board.coalesce(1), "ridge_leaderboard")


# DuckDB reference SQL over the input tables.
MODEL_CTE = BACKTEST_CTE + FEATURES_PART + """,
tr0 AS (SELECT f.*, c.cutoff_ym, c.cutoff_key FROM feat f JOIN c1 c ON f.k <= c.cutoff_key),
tr1 AS (
  SELECT *, count(*) OVER w AS n_,
         max(CAST(mon_sin IS NULL AS INTEGER)) OVER w AS z_mon_sin,
         max(CAST(mon_cos IS NULL AS INTEGER)) OVER w AS z_mon_cos,
         max(CAST(anom_lag1 IS NULL AS INTEGER)) OVER w AS z_anom_lag1,
         max(CAST(anom_lag12 IS NULL AS INTEGER)) OVER w AS z_anom_lag12,
         max(CAST(roll_mean_3 IS NULL AS INTEGER)) OVER w AS z_roll_mean_3,
         max(CAST(roll_std_3 IS NULL AS INTEGER)) OVER w AS z_roll_std_3,
         max(CAST(anom_lag24 IS NULL AS INTEGER)) OVER w AS z_anom_lag24,
         max(CAST(roll_mean_12 IS NULL AS INTEGER)) OVER w AS z_roll_mean_12
  FROM tr0 WINDOW w AS (PARTITION BY series, cutoff_ym)
),
training AS (
  SELECT series, cutoff_ym, year, month, target_anom_t_plus_1 AS target,
         list_filter([CASE WHEN z_mon_sin = 0 THEN 'mon_sin' END, CASE WHEN z_mon_cos = 0 THEN 'mon_cos' END, CASE WHEN z_anom_lag1 = 0 THEN 'anom_lag1' END, CASE WHEN z_anom_lag12 = 0 THEN 'anom_lag12' END, CASE WHEN z_roll_mean_3 = 0 THEN 'roll_mean_3' END, CASE WHEN z_roll_std_3 = 0 THEN 'roll_std_3' END, CASE WHEN z_anom_lag24 = 0 THEN 'anom_lag24' END, CASE WHEN z_roll_mean_12 = 0 THEN 'roll_mean_12' END],
                     lambda v: v IS NOT NULL) AS use_cols
  FROM tr1 WHERE n_ >= 120
),
sp0 AS (
  SELECT series, cutoff_ym, year, month, count(*) OVER w AS n_,
         row_number() OVER (PARTITION BY series, cutoff_ym ORDER BY year, month) - 1 AS pos
  FROM training WINDOW w AS (PARTITION BY series, cutoff_ym)
),
sp1 AS (SELECT *, CASE WHEN n_ >= 100 THEN 3 ELSE 2 END AS s_ FROM sp0 WHERE n_ >= 60),
sp2 AS (SELECT *, n_ // (s_ + 1) AS v_, unnest(generate_series(0, s_ - 1)) AS split FROM sp1),
splits AS (
  SELECT series, cutoff_ym, CAST(split AS INTEGER) AS split, year, month,
         CASE WHEN pos < n_ - (s_ - split) * v_ THEN 'train'
              WHEN pos < n_ - (s_ - split) * v_ + v_ THEN 'valid' END AS role
  FROM sp2
)
"""

TRAINING_SETS_SQL = "WITH " + MODEL_CTE + "SELECT * FROM training"
TIME_SERIES_SPLITS_SQL = "WITH " + MODEL_CTE + "SELECT * FROM splits WHERE role IS NOT NULL"


def _ridge_by_series(run: PanelRun) -> DataFrame:
    def build():
        errs = evaluate.forecast_errors(_rolled(run), stages.plan_bucket_map(run))
        m = evaluate.metrics_by_series(errs, ["series", "bucket"])
        return m.select(F.lit(evaluate.MODEL_LABEL).alias("who"), "series", "bucket", "n", "MAE", "RMSE")

    return run.stage("ridge_metrics_by_series", build)


def ridge_model_improvement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Relative RMSE gain of the recursive ridge backtest over each series' best baseline, per bucket."""
    run = run_of(spark, base_dir)
    return evaluate.model_improvement(_ridge_by_series(run), stages.best_by_series(run))


def ridge_acceptance_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Go / no-go per bucket for the recursive ridge backtest against both baselines."""
    run = run_of(spark, base_dir)
    by_series = _ridge_by_series(run)
    return evaluate.acceptance_gate(
        evaluate.model_improvement(by_series, stages.best_by_series(run)),
        stages.baseline_by_series(run),
        evaluate.metrics_global(by_series, "who"),
        stages.baseline_global(run),
        stages.plan_bucket_starts(run).select("bucket", "h_start"),
    )


def direct_backtest_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Direct models scored per bucket next to the recursive model and both baselines."""
    run = run_of(spark, base_dir)
    errs = evaluate.forecast_errors(_direct(run), stages.plan_bucket_map(run))
    d_series = evaluate.metrics_by_series(errs, ["series", "bucket"]).withColumn("who", F.lit("model_ridge_direct"))
    d_global = evaluate.metrics_global(run.workspace.write(d_series, "direct_metrics_by_series"), "who")
    r_global = evaluate.metrics_global(_ridge_by_series(run), "who")
    board = evaluate.leaderboard(d_global.unionByName(r_global), stages.baseline_global(run))
    return board
