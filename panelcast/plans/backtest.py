"""Backtest jobs: origins, folds, buckets, baselines and their scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import backtest as bt
from panelcast.operators import evaluate
from panelcast.plans import stages
from panelcast.plans.normals import PANEL_CTE
from panelcast.plans.stages import run_of


def backtest_cutoffs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast origins of every plan with history and future coverage; writes cutoffs and plan settings."""
    run = run_of(spark, base_dir)
    cuts = stages.cutoffs(run)
    run.workspace.write_json(stages.plans(run), "backtest_plans")
    return cuts


def backtest_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each plan's cutoffs numbered as folds in time order."""
    return bt.backtest_folds(stages.cutoffs(run_of(spark, base_dir)))


def horizon_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bucket name of every horizon of every plan."""
    return stages.buckets(run_of(spark, base_dir))


def baseline_climatology(spark: SparkSession, base_dir: str) -> DataFrame:
    """Climatology forecasts for every series, plan-1 cutoff and horizon with an observed target row."""
    return stages.baseline_clim(run_of(spark, base_dir))


def baseline_lag12(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seasonal naive forecasts for horizons up to 12."""
    return stages.baseline_lag(run_of(spark, base_dir))


def baseline_metrics_by_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, MAE and RMSE per series, baseline and bucket."""
    return stages.baseline_by_series(run_of(spark, base_dir))


def baseline_metrics_global(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean over series of per-series MAE and RMSE per baseline and bucket."""
    return stages.baseline_global(run_of(spark, base_dir))


def baseline_win_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of series where lag-12 beats climatology, per bucket."""
    return evaluate.baseline_win_share(stages.baseline_by_series(run_of(spark, base_dir)))


def best_baseline_by_bucket(spark: SparkSession, base_dir: str) -> DataFrame:
    """Baseline with the lowest global RMSE per bucket."""
    return evaluate.best_baseline_by_bucket(stages.baseline_global(run_of(spark, base_dir)))


def worst_regressions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per bucket, the ten series where lag-12 most exceeds climatology's RMSE."""
    return evaluate.worst_regressions(stages.baseline_by_series(run_of(spark, base_dir)))


def best_baseline_by_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lowest-RMSE baseline per series and bucket."""
    return stages.best_by_series(run_of(spark, base_dir))


def forecast_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Climatology and truth for every target month of every series and plan-1 cutoff."""
    run = run_of(spark, base_dir)
    h = int(stages.plan_settings(run)["horizons_max"])
    return bt.forecast_targets(stages.anomaly_rows(run), stages.climatology(run), stages.plan_cutoffs(run), h)


def filled_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 60 months ending at each plan-1 cutoff, gaps filled within the span."""
    run = run_of(spark, base_dir)
    return bt.filled_history(stages.anomaly_rows(run), stages.plan_cutoffs(run)).drop("cutoff_key")


def stack_forecasts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Baseline and delivered model forecasts in one table, matched by column name."""
    run = run_of(spark, base_dir)
    return evaluate.stack_forecasts(*stages.baseline_forecasts(run), stages.feed(run))


def forecast_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Absolute and squared error of each delivered forecast, with its plan-1 bucket."""
    run = run_of(spark, base_dir)
    e = evaluate.forecast_errors(stages.feed(run), stages.plan_bucket_map(run))
    return e.select("run_id", "series", "cutoff_ym", "horizon", "model", "pred_c", "truth_c", "ae", "se", "bucket")


def model_metrics_by_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, MAE and RMSE of the delivered model forecasts per series and bucket."""
    return stages.model_by_series(run_of(spark, base_dir))


def model_metrics_global(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean over series of the model's per-series MAE and RMSE per bucket."""
    return stages.model_global(run_of(spark, base_dir))


def model_improvement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Relative RMSE gain of the model over each series' best baseline."""
    return stages.improvement(run_of(spark, base_dir))


def model_win_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of series where the model beats its best baseline, per bucket."""
    return evaluate.model_win_share(stages.improvement(run_of(spark, base_dir)))


def leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model and baseline global metrics in one table, written ordered by bucket and name."""
    run = run_of(spark, base_dir)
    board = evaluate.leaderboard(stages.model_global(run), stages.baseline_global(run))
    return run.workspace.write(board.coalesce(1), "leaderboard").orderBy("bucket", "who")


def acceptance_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Go / no-go per bucket."""
    run = run_of(spark, base_dir)
    return evaluate.acceptance_gate(
        stages.improvement(run),
        stages.baseline_by_series(run),
        stages.model_global(run),
        stages.baseline_global(run),
        stages.plan_bucket_starts(run).select("bucket", "h_start"),
    )


def month_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each delivered cutoff as month key, mid-month date and next month."""
    from panelcast.operators import explore

    return explore.month_keys(stages.feed(run_of(spark, base_dir)))



# DuckDB reference SQL over the input tables.
BACKTEST_CTE = PANEL_CTE + """,
spans AS (SELECT series, min(k) AS kmin, max(k) AS kmax FROM ak GROUP BY series),
gspan AS (SELECT min(kmin) AS gmin, max(kmax) AS gmax, count(*) AS n FROM spans),
psteps AS (
  SELECT plan_id, horizons_max AS hmax, min_history_months AS mh,
         CASE lower(cutoff_freq) WHEN 'yearly' THEN 12 WHEN 'quarterly' THEN 3 WHEN 'monthly' THEN 1 END AS step
  FROM backtest_plans
),
cuts AS (
  SELECT p.plan_id, p.hmax, p.mh, g.n, unnest(generate_series(g.gmin + p.mh, g.gmax - p.hmax, p.step)) AS cutoff_key
  FROM psteps p, gspan g WHERE p.step IS NOT NULL AND g.gmin + p.mh <= g.gmax - p.hmax
),
cutoffs AS (
  SELECT c.plan_id, printf('%04d-%02d', c.cutoff_key // 12, c.cutoff_key % 12 + 1) AS cutoff_ym,
         CAST(c.cutoff_key AS INTEGER) AS cutoff_key, c.n AS countries_total,
         count(*) FILTER (WHERE c.cutoff_key - s.kmin >= c.mh) / c.n AS share_with_history_ok,
         count(*) FILTER (WHERE s.kmax - c.cutoff_key >= c.hmax) / c.n AS share_with_future_ok,
         count(*) FILTER (WHERE c.cutoff_key - s.kmin >= c.mh AND s.kmax - c.cutoff_key >= c.hmax) / c.n AS share_with_both_ok
  FROM cuts c, spans s GROUP BY c.plan_id, c.cutoff_key, c.n
),
pb AS (
  SELECT plan_id, pos, buckets[pos].name AS name, buckets[pos].h_start AS hs, buckets[pos].h_end AS he
  FROM (SELECT plan_id, buckets, generate_subscripts(buckets, 1) AS pos FROM backtest_plans)
),
hz AS (SELECT plan_id, CAST(unnest(generate_series(1, horizons_max)) AS INTEGER) AS horizon FROM backtest_plans),
hb AS (
  SELECT hz.plan_id, hz.horizon, coalesce(arg_min(pb.name, pb.pos), 'h_na') AS bucket
  FROM hz LEFT JOIN pb ON pb.plan_id = hz.plan_id AND hz.horizon BETWEEN pb.hs AND pb.he GROUP BY 1, 2
),
b1 AS (SELECT horizon, bucket FROM hb WHERE plan_id = 1),
h1 AS (SELECT horizons_max AS hmax FROM backtest_plans WHERE plan_id = 1),
c1 AS (SELECT cutoff_ym, cutoff_key FROM cutoffs WHERE plan_id = 1),
bclim AS (
  SELECT a.series, a.year, a.month, c.cutoff_ym, CAST(a.k - c.cutoff_key AS INTEGER) AS horizon,
         a.clim_temp_c AS pred_c, a.temp_c AS truth_c, 'climatology' AS baseline
  FROM ak a JOIN c1 c ON a.k - c.cutoff_key BETWEEN 1 AND (SELECT hmax FROM h1)
),
blag AS (
  SELECT t.series, t.year, t.month, c.cutoff_ym, CAST(t.k - c.cutoff_key AS INTEGER) AS horizon,
         s.anomaly_c + t.clim_temp_c AS pred_c, t.temp_c AS truth_c, 'lag12' AS baseline
  FROM ak t JOIN ak s ON s.series = t.series AND s.k = t.k - 12
  JOIN c1 c ON t.k - c.cutoff_key BETWEEN 1 AND least(12, (SELECT hmax FROM h1))
),
berr AS (
  SELECT x.*, coalesce(b.bucket, 'h_na') AS bucket, abs(x.pred_c - x.truth_c) AS ae, (x.pred_c - x.truth_c) ^ 2 AS se
  FROM (SELECT * FROM bclim UNION ALL SELECT * FROM blag) x LEFT JOIN b1 b USING (horizon)
),
bser AS (SELECT series, baseline, bucket, count(ae) AS n, avg(ae) AS MAE, sqrt(avg(se)) AS RMSE FROM berr GROUP BY ALL),
bglob AS (SELECT baseline, bucket, count(DISTINCT series) AS countries, avg(MAE) AS MAE, avg(RMSE) AS RMSE FROM bser GROUP BY ALL),
bpair AS (
  SELECT series, bucket, max(RMSE) FILTER (WHERE baseline = 'climatology') AS rc, max(RMSE) FILTER (WHERE baseline = 'lag12') AS rl,
         count(*) FILTER (WHERE baseline = 'climatology') AS hc, count(*) FILTER (WHERE baseline = 'lag12') AS hl
  FROM bser GROUP BY ALL
),
bbest AS (
  SELECT series, bucket, arg_min(baseline, (RMSE IS NULL, coalesce(RMSE, 0), baseline)) AS best_baseline,
         arg_min(RMSE, (RMSE IS NULL, coalesce(RMSE, 0), baseline)) AS RMSE_best,
         arg_min(MAE, (RMSE IS NULL, coalesce(RMSE, 0), baseline)) AS MAE_best
  FROM bser GROUP BY ALL
),
merr AS (
  SELECT f.*, coalesce(b.bucket, 'h_na') AS bucket, abs(f.pred_c - f.truth_c) AS ae, (f.pred_c - f.truth_c) ^ 2 AS se
  FROM forecast_feed f LEFT JOIN b1 b USING (horizon)
),
mser AS (SELECT 'model_ridge' AS who, series, bucket, count(ae) AS n, avg(ae) AS MAE, sqrt(avg(se)) AS RMSE FROM merr GROUP BY ALL),
mglob AS (SELECT who, bucket, count(DISTINCT series) AS countries, avg(MAE) AS MAE, avg(RMSE) AS RMSE FROM mser GROUP BY ALL),
impr AS (
  SELECT m.series, m.bucket, m.RMSE AS RMSE_model, b.best_baseline, b.RMSE_best,
         CASE WHEN b.RMSE_best <> 0 THEN (b.RMSE_best - m.RMSE) / b.RMSE_best END AS improvement_pct
  FROM mser m JOIN bbest b USING (series, bucket)
)
"""

BACKTEST_CUTOFFS_SQL = "WITH " + BACKTEST_CTE + "SELECT * FROM cutoffs"
BACKTEST_FOLDS_SQL = "WITH " + BACKTEST_CTE + """
SELECT plan_id, CAST(row_number() OVER (PARTITION BY plan_id ORDER BY cutoff_key) AS INTEGER) AS fold_id, cutoff_ym,
       share_with_history_ok, share_with_future_ok, share_with_both_ok
FROM cutoffs
"""
HORIZON_BUCKETS_SQL = "WITH " + BACKTEST_CTE + "SELECT plan_id, horizon, bucket FROM hb"
BASELINE_CLIMATOLOGY_SQL = "WITH " + BACKTEST_CTE + "SELECT * FROM bclim"
BASELINE_LAG12_SQL = "WITH " + BACKTEST_CTE + "SELECT * FROM blag"
BASELINE_METRICS_BY_SERIES_SQL = "WITH " + BACKTEST_CTE + "SELECT * FROM bser"
BASELINE_METRICS_GLOBAL_SQL = "WITH " + BACKTEST_CTE + "SELECT * FROM bglob"
BASELINE_WIN_SHARE_SQL = "WITH " + BACKTEST_CTE + """
SELECT bucket, count(*) FILTER (WHERE rc IS NOT NULL AND rl IS NOT NULL AND rl < rc) / count(*) AS wins_lag12_over_clim_share,
       count(*) AS countries
FROM bpair GROUP BY bucket HAVING sum(hc) > 0 AND sum(hl) > 0
"""
BEST_BASELINE_BY_BUCKET_SQL = "WITH " + BACKTEST_CTE + """
SELECT bucket, arg_min(baseline, (RMSE, baseline)) AS best_baseline, min(RMSE) AS RMSE,
       arg_min(MAE, (RMSE, baseline)) AS MAE
FROM bglob WHERE RMSE IS NOT NULL GROUP BY bucket
"""
WORST_REGRESSIONS_SQL = "WITH " + BACKTEST_CTE + """
SELECT bucket, CAST(rank AS INTEGER) AS rank, series, delta_rmse FROM (
  SELECT bucket, series, rl - rc AS delta_rmse,
         row_number() OVER (PARTITION BY bucket ORDER BY rl - rc DESC, series) AS rank
  FROM bpair WHERE rc IS NOT NULL AND rl IS NOT NULL AND rl - rc > 0
) WHERE rank <= 10
"""
BEST_BASELINE_BY_SERIES_SQL = "WITH " + BACKTEST_CTE + "SELECT * FROM bbest"
FORECAST_TARGETS_SQL = "WITH " + BACKTEST_CTE + """,
grid AS (
  SELECT s.series, c.cutoff_ym, CAST(h AS INTEGER) AS horizon, CAST(c.cutoff_key + h AS INTEGER) AS tk
  FROM (SELECT DISTINCT series FROM ak) s, c1 c, (SELECT unnest(generate_series(1, (SELECT hmax FROM h1))) AS h)
)
SELECT g.series, g.cutoff_ym, g.horizon, CAST(g.tk // 12 AS INTEGER) AS year, CAST(g.tk % 12 + 1 AS INTEGER) AS month,
       CASE WHEN a.k IS NOT NULL THEN a.clim_temp_c ELSE cl.clim_temp_c END AS clim_c,
       CASE WHEN a.k IS NOT NULL THEN a.temp_c END AS truth_c
FROM grid g LEFT JOIN ak a ON a.series = g.series AND a.k = g.tk
LEFT JOIN clim cl ON cl.series = g.series AND cl.month = g.tk % 12 + 1
"""
FILLED_HISTORY_SQL = "WITH " + BACKTEST_CTE + """,
grid AS (
  SELECT s.series, c.cutoff_ym, CAST(c.cutoff_key - b AS INTEGER) AS k
  FROM (SELECT DISTINCT series FROM ak) s, c1 c, (SELECT unnest(generate_series(0, 59)) AS b)
),
j AS (SELECT g.series, g.cutoff_ym, g.k, a.anomaly_c FROM grid g LEFT JOIN ak a USING (series, k))
SELECT series, cutoff_ym, k,
       coalesce(last_value(anomaly_c IGNORE NULLS) OVER (PARTITION BY series, cutoff_ym ORDER BY k
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                first_value(anomaly_c IGNORE NULLS) OVER (PARTITION BY series, cutoff_ym ORDER BY k
                     ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS anomaly_c
FROM j
"""
STACK_FORECASTS_SQL = "WITH " + BACKTEST_CTE + """
SELECT baseline AS who, series, year, month, cutoff_ym, horizon, NULL::DOUBLE AS pred_anom, pred_c, truth_c, baseline,
       NULL::VARCHAR AS model FROM bclim
UNION ALL
SELECT baseline, series, year, month, cutoff_ym, horizon, NULL, pred_c, truth_c, baseline, NULL FROM blag
UNION ALL
SELECT model, series, year, month, cutoff_ym, horizon, pred_anom, pred_c, truth_c, NULL, model FROM forecast_feed
"""
FORECAST_ERRORS_SQL = "WITH " + BACKTEST_CTE + """
SELECT run_id, series, cutoff_ym, horizon, model, pred_c, truth_c, ae, se, bucket FROM merr
"""
MODEL_METRICS_BY_SERIES_SQL = "WITH " + BACKTEST_CTE + "SELECT * FROM mser"
MODEL_METRICS_GLOBAL_SQL = "WITH " + BACKTEST_CTE + "SELECT * FROM mglob"
MODEL_IMPROVEMENT_SQL = "WITH " + BACKTEST_CTE + "SELECT * FROM impr"
MODEL_WIN_SHARE_SQL = "WITH " + BACKTEST_CTE + """
SELECT bucket, count(*) AS countries, count(*) FILTER (WHERE improvement_pct > 0) / count(*) AS share_model_better
FROM impr GROUP BY bucket
"""
LEADERBOARD_SQL = "WITH " + BACKTEST_CTE + """
SELECT who, bucket, countries, MAE, RMSE FROM mglob
UNION ALL SELECT baseline, bucket, countries, MAE, RMSE FROM bglob
"""
ACCEPTANCE_GATE_SQL = "WITH " + BACKTEST_CTE + """,
per AS (
  SELECT i.*, (SELECT min(b.RMSE) FROM bser b WHERE b.series = i.series AND b.bucket = i.bucket AND b.RMSE IS NOT NULL) AS min_base
  FROM impr i
),
sh AS (
  SELECT bucket,
         count(*) FILTER (WHERE RMSE_model IS NOT NULL AND RMSE_model < min_base) / count(*) AS share_beats_both,
         count(*) FILTER (WHERE RMSE_model > 1.1 * RMSE_best) / count(*) AS share_much_worse
  FROM per GROUP BY bucket
),
gg AS (
  SELECT l.bucket, CASE WHEN l.low <> 0 THEN (l.low - m.RMSE) / l.low END AS global_gain
  FROM (SELECT bucket, min(RMSE) AS low FROM bglob WHERE RMSE IS NOT NULL GROUP BY bucket) l JOIN mglob m USING (bucket)
),
st AS (SELECT name AS bucket, hs FROM pb WHERE plan_id = 1),
v AS (
  SELECT sh.bucket, share_beats_both, global_gain, share_much_worse,
         CASE WHEN coalesce(st.hs <= 24, true) THEN share_beats_both >= 0.7 END AS beats_ok,
         CASE WHEN coalesce(st.hs <= 24, true) THEN global_gain >= 0.10 END AS gain_ok,
         share_much_worse <= 0.10 AS worse_ok
  FROM sh LEFT JOIN gg USING (bucket) LEFT JOIN st USING (bucket)
)
SELECT *, coalesce(beats_ok, true) AND coalesce(gain_ok, true) AND coalesce(worse_ok, true) AS go FROM v
"""
MONTH_KEYS_SQL = """
SELECT cutoff_ym, CAST(y * 12 + m - 1 AS INTEGER) AS cutoff_key, make_date(y, m, 15) AS cutoff_date,
       printf('%04d-%02d', (y * 12 + m) // 12, (y * 12 + m) % 12 + 1) AS next_ym,
       count(*) FILTER (WHERE cutoff_key IS NOT NULL AND cutoff_key <> y * 12 + m - 1) AS feed_key_mismatch
FROM (SELECT *, CAST(substr(cutoff_ym, 1, 4) AS INTEGER) AS y, CAST(substr(cutoff_ym, 6, 2) AS INTEGER) AS m FROM forecast_feed)
GROUP BY cutoff_ym, y, m
"""
