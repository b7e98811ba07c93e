"""Jobs that post-process and publish forecasts: shrink, blend, splice, trim, append, roll up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import blend, evaluate, hindcast, intake, models, publish, review
from panelcast.operators.schema import PANEL_COLUMNS
from panelcast.plans import modelling, stages
from panelcast.plans.backtest import BACKTEST_CTE
from panelcast.plans.run import PanelRun
from panelcast.plans.stages import run_of
from panelcast.sources.tables import write_per_series

TRIM_CUTOFF = "2019-01"
PUBLISH_CUTOFF = "2024-12"


def shrink_to_climatology(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered forecasts clipped to ±3 and faded towards climatology between horizons 6 and 18."""
    return blend.shrink_to_climatology(stages.feed(run_of(spark, base_dir)), clip_anom=3.0, start=6, end=18, wmax=0.6)


def splice_horizons(spark: SparkSession, base_dir: str) -> DataFrame:
    """The base model's horizons 7-24 replaced by the direct model's forecasts."""
    f = stages.feed(run_of(spark, base_dir))
    return blend.splice_horizons(f.filter(F.col("model") == "ridge"), f.filter(F.col("model") == "ridge_direct"))


def attach_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered model forecasts with both baselines and the chosen one."""
    a = stages.attached(run_of(spark, base_dir))
    return a.select(
        "run_id", "series", "year", "month", "cutoff_ym", "horizon", "pred_c", "truth_c", "base_clim", "base_lag12", "pred_c_base"
    )


def blend_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """One blending weight per mid-range bucket minimising pooled RMSE."""
    return stages.blend_weights(run_of(spark, base_dir))


def blend_forecasts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model forecasts blended with their chosen baseline; written as ``blended_forecasts``."""
    run = run_of(spark, base_dir)
    b = blend.blend_forecasts(stages.attached(run), stages.blend_weights(run)).select(
        "run_id", "series", "year", "month", "cutoff_ym", "horizon", "w", "pred_c", "pred_c_blend", "truth_c"
    )
    return run.workspace.write(b, "blended_forecasts")


def trim_after_cutoff(spark: SparkSession, base_dir: str) -> DataFrame:
    """The panel without months after 2019-01; written as ``trimmed_panel``."""
    run = run_of(spark, base_dir)
    t = publish.trim_after_cutoff(stages.panel(run).select(*PANEL_COLUMNS), TRIM_CUTOFF)
    return run.workspace.write(t, "trimmed_panel")


def trim_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows the 2019-01 trim keeps and drops, per series and in total."""
    return publish.trim_report(stages.panel(run_of(spark, base_dir)), TRIM_CUTOFF)


def latest_forecasts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered forecasts at the latest cutoff of the whole feed."""
    return stages.latest(run_of(spark, base_dir))


def append_forecasts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each series extended with up to 60 latest forecast months; written as ``extended_panel``."""
    return stages.extended_panel(run_of(spark, base_dir))


def annual_with_projections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Annual table over observed and appended months, projected years marked; writes the master table."""
    run = run_of(spark, base_dir)
    ann = publish.annual_with_projections(stages.extended_panel(run, PUBLISH_CUTOFF))
    return run.workspace.write(ann, "annual_with_projections", sort_within=["series", "year"])


def blended_backtest_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """What blending buys: errors of blended and unblended forecasts per series and bucket, and over all series."""
    run = run_of(spark, base_dir)
    blended = blend.blend_forecasts(stages.attached(run), stages.blend_weights(run))
    by_series = run.workspace.write(evaluate.blending_gain(evaluate.blended_by_series(blended)), "blended_metrics_by_series")
    overall = run.workspace.write(evaluate.blending_gain(evaluate.blended_global(by_series)), "blended_metrics_global")
    return by_series.unionByName(overall)


def forecast_feed_intake(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered forecasts, each accepted or refused with a reason; writes both parts as tables of their own."""
    run = run_of(spark, base_dir)
    judged = run.workspace.write(intake.take_in_forecasts(stages.feed(run), stages.panel(run)), "feed_judged")
    run.workspace.write(judged.filter(F.col("status") == "accepted").drop("status"), "feed_accepted")
    run.workspace.write(judged.filter(F.col("status") != "accepted"), "feed_quarantine")
    return judged


def _stable_forecasts(run: PanelRun, fitted: DataFrame) -> DataFrame:
    """Forecasts that cannot run away: clipped to ±3, damped when fed back, and faded towards climatology."""
    rolled = models.roll_forward(
        fitted, stages.anomaly_rows(run), stages.climatology(run), modelling.HORIZONS, clip_anom=3.0, damping=0.9
    )
    normal = F.col("pred_c") - F.col("pred_anom")
    fade = blend.ramp_weight(F.col("horizon"), 6, 18, 0.6)
    faded = rolled.withColumns({"pred_c_base": normal, "pred_c": normal + (1 - fade) * F.col("pred_anom")})
    return evaluate.with_bucket(faded, stages.plan_bucket_map(run))


def _stable_backtest(run: PanelRun) -> DataFrame:
    return run.stage("stable_backtest", lambda: _stable_forecasts(run, modelling.backtest_models(run)))


def _stable_weights(run: PanelRun) -> DataFrame:
    return run.stage("stable_blend_weights", lambda: blend.blend_weights(_stable_backtest(run)))


def forecast_latest_published(spark: SparkSession, base_dir: str) -> DataFrame:
    """From the production models to the published annual table.

    The blending weights come from a backtest with the same settings.  Writes
    the monthly forecasts, the extended panel, and the annual table per series
    and as one sorted table.
    """
    run = run_of(spark, base_dir)
    blended = blend.blend_forecasts(_stable_forecasts(run, modelling.production_models(run)), _stable_weights(run))
    monthly = run.workspace.write(
        blended.select("series", "year", "month", "cutoff_ym", "horizon", F.col("pred_c_blend").alias("pred_c"), "model"),
        "published_forecasts",
    )
    extended = run.workspace.write(publish.append_months(stages.panel(run), monthly), "published_panel", sort_within=stages.PANEL_ORDER)
    last_year = modelling.last_month(run)[1] // 12
    annual = run.workspace.write(publish.annual_with_projections(extended, last_observed_year=last_year), "published_annual")
    write_per_series(annual, run.workspace.new_path("published_annual_by_series"), order=("year",))
    return run.workspace.write(annual.orderBy("series", "year"), "published_annual_master")


def forecast_release_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest accepted forecasts, with those to hold back; writes released and held ones as tables of their own."""
    run = run_of(spark, base_dir)
    accepted = intake.take_in_forecasts(stages.feed(run), stages.panel(run)).filter(F.col("status") == "accepted")
    checked = run.workspace.write(review.release_check(accepted, stages.panel(run)), "checked_forecasts")
    run.workspace.write(checked.filter(~F.col("held")).select("series", "model", "cutoff_ym", "horizon", "year", "month", "pred_c"), "released_forecasts")
    run.workspace.write(checked.filter("held"), "held_forecasts")
    return checked


def projection_hindcast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Annual projections of every past delivery against what followed; writes the years and the scores."""
    run = run_of(spark, base_dir)
    accepted = intake.take_in_forecasts(stages.feed(run), stages.panel(run)).filter(F.col("status") == "accepted")
    years = run.workspace.write(hindcast.projected_years(accepted, stages.windowed_panel(run)), "hindcast_years")
    return run.workspace.write(hindcast.projection_scores(years), "hindcast_scores")


def projection_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published annual projections with a range from past errors at the same distance; writes the errors and the ranges."""
    run = run_of(spark, base_dir)
    published = forecast_latest_published(spark, base_dir).filter("is_projection")
    past = blend.blend_forecasts(_stable_backtest(run), _stable_weights(run))
    errors = run.workspace.write(hindcast.past_errors(past, modelling.last_month(run)[1]), "projection_errors")
    return run.workspace.write(hindcast.with_ranges(published, errors), "projection_ranges")


# DuckDB reference SQL over the input tables.
BLEND_CTE = BACKTEST_CTE + """,
att AS (
  SELECT f.run_id, f.series, f.year, f.month, f.cutoff_ym, f.horizon, f.pred_c, f.truth_c,
         c.pred_c AS base_clim, l.pred_c AS base_lag12
  FROM forecast_feed f
  LEFT JOIN bclim c ON c.series = f.series AND c.year = f.year AND c.month = f.month
                   AND c.cutoff_ym = f.cutoff_ym AND c.horizon = f.horizon
  LEFT JOIN blag l ON l.series = f.series AND l.year = f.year AND l.month = f.month
                  AND l.cutoff_ym = f.cutoff_ym AND l.horizon = f.horizon
  WHERE f.model = 'ridge'
),
att2 AS (
  SELECT *, CASE WHEN truth_c IS NOT NULL AND base_clim IS NOT NULL AND base_lag12 IS NOT NULL
                 THEN CASE WHEN abs(base_lag12 - truth_c) < abs(base_clim - truth_c) THEN base_lag12 ELSE base_clim END
                 ELSE coalesce(base_clim, base_lag12) END AS pred_c_base
  FROM att
),
ab AS (SELECT a.*, coalesce(b.bucket, 'h_na') AS bucket FROM att2 a LEFT JOIN b1 b USING (horizon)),
sc AS (SELECT * FROM ab WHERE pred_c IS NOT NULL AND truth_c IS NOT NULL AND pred_c_base IS NOT NULL),
wgrid AS (SELECT i, CASE WHEN i = 40 THEN 0.8 ELSE i * (0.8 / 40) END AS w FROM range(41) t(i)),
bk AS (SELECT * FROM (VALUES ('h07_12'), ('h13_24')) v(bucket)),
werr AS (
  SELECT bk.bucket, g.i, g.w, count(sc.pred_c) AS n_rows,
         avg(((1 - g.w) * sc.pred_c + g.w * sc.pred_c_base - sc.truth_c) ^ 2) AS e
  FROM bk CROSS JOIN wgrid g LEFT JOIN sc ON sc.bucket = bk.bucket GROUP BY 1, 2, 3
),
bw AS (
  SELECT bucket, coalesce(arg_min(w, i) FILTER (WHERE e = me), 0.0) AS w, sqrt(max(me)) AS rmse, max(n_rows) AS n_rows
  FROM (SELECT *, min(e) OVER (PARTITION BY bucket) AS me FROM werr) GROUP BY bucket
),
tp AS (SELECT * FROM panel WHERE year * 12 + month - 1 <= 2024 * 12 + 11),
lf AS (
  SELECT regexp_replace(series, '^\\s+|\\s+$', '', 'g') AS series, year, month, horizon, pred_c
  FROM forecast_feed WHERE cutoff_ym = (SELECT max(cutoff_ym) FROM forecast_feed)
),
one AS (
  SELECT series, year, month, pred_c AS temp_c FROM (
    SELECT *, row_number() OVER (PARTITION BY series, year, month ORDER BY horizon, pred_c NULLS LAST) AS rn FROM lf
  ) WHERE rn = 1
),
lastk AS (SELECT series, max(year * 12 + month - 1) AS lk FROM tp GROUP BY series),
app AS (
  SELECT o.series, o.year, o.month, make_date(o.year, o.month, 15) AS date, o.temp_c,
         row_number() OVER (PARTITION BY o.series ORDER BY o.year, o.month) AS rn
  FROM one o JOIN lastk l USING (series) WHERE o.year * 12 + o.month - 1 > l.lk
),
ext AS (
  SELECT series, year, month, date, temp_c, false AS is_forecast FROM tp
  UNION ALL SELECT series, year, month, date, temp_c, true FROM app WHERE rn <= 60
)
"""

SHRINK_TO_CLIMATOLOGY_SQL = """
SELECT run_id, series, cutoff_ym, horizon, model, w, pa AS pred_anom_out, (pred_c - pred_anom) + (1 - w) * pa AS pred_c_out
FROM (SELECT *, CASE WHEN horizon <= 6 THEN 0.0 WHEN horizon >= 18 THEN 0.6 ELSE 0.6 * (horizon - 6) / 12 END AS w,
             CASE WHEN pred_anom IS NOT NULL THEN least(greatest(pred_anom, -3.0), 3.0) END AS pa
      FROM forecast_feed)
"""
SPLICE_HORIZONS_SQL = """
SELECT * FROM forecast_feed WHERE model = 'ridge' AND horizon NOT BETWEEN 7 AND 24
UNION ALL SELECT * FROM forecast_feed WHERE model = 'ridge_direct'
"""
ATTACH_BASELINE_SQL = "WITH " + BLEND_CTE + """
SELECT run_id, series, year, month, cutoff_ym, horizon, pred_c, truth_c, base_clim, base_lag12, pred_c_base FROM att2
"""
BLEND_WEIGHTS_SQL = "WITH " + BLEND_CTE + "SELECT * FROM bw"
BLEND_FORECASTS_SQL = "WITH " + BLEND_CTE + """
SELECT run_id, series, year, month, cutoff_ym, horizon, w, pred_c,
       CASE WHEN w > 0 THEN (1 - w) * pred_c + w * pred_c_base ELSE pred_c END AS pred_c_blend, truth_c
FROM (SELECT ab.*, CASE WHEN pred_c_base IS NOT NULL THEN coalesce(bw.w, 0.0) ELSE 0.0 END AS w
      FROM ab LEFT JOIN bw USING (bucket))
"""
TRIM_AFTER_CUTOFF_SQL = "WITH " + BLEND_CTE + """
SELECT series, country, year, month, date, temp_c FROM panel WHERE year * 12 + month - 1 <= 2019 * 12
"""
TRIM_REPORT_SQL = "WITH " + BLEND_CTE + """
SELECT series, count(*) FILTER (WHERE year * 12 + month - 1 <= 2019 * 12) AS kept,
       count(*) FILTER (WHERE year * 12 + month - 1 > 2019 * 12) AS dropped
FROM panel GROUP BY ROLLUP (series)
"""
LATEST_FORECASTS_SQL = "SELECT * FROM forecast_feed WHERE cutoff_ym = (SELECT max(cutoff_ym) FROM forecast_feed)"
APPEND_FORECASTS_SQL = "WITH " + BLEND_CTE + "SELECT * FROM ext"
ANNUAL_WITH_PROJECTIONS_SQL = "WITH " + BLEND_CTE + """,
ay AS (
  SELECT series, year, avg(temp_c) AS t, count(*) FILTER (WHERE is_forecast) AS nf
  FROM ext GROUP BY 1, 2 HAVING count(temp_c) >= 10
)
SELECT series, year, t AS temp_c, base, t - base AS anom, nf AS n_forecast_months, year > 2024 AS is_projection
FROM (SELECT *, avg(CASE WHEN year BETWEEN 1991 AND 2024 THEN t END) OVER (PARTITION BY series) AS base FROM ay)
"""
BLENDED_BACKTEST_METRICS_SQL = "WITH " + BLEND_CTE + """,
bl AS (
  SELECT series, bucket, pred_c - truth_c AS em,
         CASE WHEN pred_c_base IS NOT NULL AND w > 0 THEN (1 - w) * pred_c + w * pred_c_base ELSE pred_c END - truth_c AS eb
  FROM ab LEFT JOIN bw USING (bucket)
),
per AS (
  SELECT series, bucket, count(em) AS n, avg(abs(em)) AS MAE_model, sqrt(avg(em * em)) AS RMSE_model,
         avg(abs(eb)) AS MAE_blend, sqrt(avg(eb * eb)) AS RMSE_blend
  FROM bl GROUP BY series, bucket
),
every AS (
  SELECT * FROM per
  UNION ALL
  SELECT NULL, bucket, CAST(sum(n) AS BIGINT), avg(MAE_model), avg(RMSE_model), avg(MAE_blend), avg(RMSE_blend) FROM per GROUP BY bucket
)
SELECT *, CASE WHEN RMSE_model <> 0 THEN (RMSE_model - RMSE_blend) / RMSE_model END AS gain FROM every
"""
FORECAST_FEED_INTAKE_SQL = "WITH " + BLEND_CTE + """,
keyed AS (
  SELECT run_id, regexp_replace(series, '^\\s+|\\s+$', '', 'g') AS series, cutoff_ym, cutoff_key AS delivered,
         CASE WHEN regexp_full_match(cutoff_ym, '[0-9]{4}-(0[1-9]|1[0-2])')
              THEN CAST(left(cutoff_ym, 4) AS INTEGER) * 12 + CAST(right(cutoff_ym, 2) AS INTEGER) - 1 END AS cutoff_key,
         horizon, year, month, model, pred_c
  FROM forecast_feed
),
judged AS (
  SELECT *, CASE
    WHEN cutoff_key IS NULL OR delivered <> cutoff_key OR month IS NULL OR month NOT BETWEEN 1 AND 12
         OR (year * 12 + month - 1 = cutoff_key + horizon) IS NOT TRUE THEN 'bad_key'
    WHEN series IS NULL OR series NOT IN (SELECT series FROM panel WHERE series IS NOT NULL) THEN 'unknown_series'
    WHEN pred_c IS NULL OR isnan(pred_c) THEN 'no_prediction' END AS refusal
  FROM keyed
)
SELECT run_id, series, cutoff_ym, cutoff_key, horizon, year, month, model, pred_c,
       coalesce(refusal, CASE WHEN row_number() OVER (PARTITION BY series, cutoff_ym, horizon, model, refusal
                                                      ORDER BY run_id DESC NULLS LAST, pred_c) = 1
                              THEN 'accepted' ELSE 'repeated' END) AS status
FROM judged
"""
_ACCEPTED_CTE = BLEND_CTE + ",\naccepted AS (SELECT * FROM (" + FORECAST_FEED_INTAKE_SQL.replace("WITH " + BLEND_CTE + ",", "WITH ") + ") WHERE status = 'accepted')"
FORECAST_RELEASE_CHECK_SQL = "WITH " + _ACCEPTED_CTE + """,
f AS (SELECT *, year * 12 + month - 1 AS k FROM accepted WHERE cutoff_ym = (SELECT max(cutoff_ym) FROM accepted)),
h AS (SELECT series, month, temp_c, year * 12 + month - 1 AS k FROM panel WHERE year * 12 + month - 1 <= (SELECT max(cutoff_key) FROM f)),
m AS (SELECT series, month, median(temp_c) AS med FROM h GROUP BY ALL),
st AS (
  SELECT h.series, h.month, avg(temp_c) AS mean, stddev_samp(temp_c) AS sd, any_value(med) AS med, median(abs(temp_c - med)) AS mad
  FROM h JOIN m USING (series, month) GROUP BY ALL
),
s AS (
  SELECT f.series, f.model, f.cutoff_ym, f.horizon, f.year, f.month, f.pred_c,
         CASE WHEN sd > 0 THEN (f.pred_c - mean) / sd END AS z, CASE WHEN mad > 0 THEN (f.pred_c - med) / (1.4826 * mad) END AS z_robust,
         coalesce(b.pred_c, h.temp_c) AS temp_prev
  FROM f LEFT JOIN st USING (series, month)
  LEFT JOIN f b ON b.series = f.series AND b.model = f.model AND b.k = f.k - 1
  LEFT JOIN h ON h.series = f.series AND h.k = f.k - 1
),
g AS (SELECT *, coalesce(abs(pred_c) > 60, false) OR coalesce(abs(z) > 3, false) OR coalesce(abs(z_robust) > 4, false)
             OR coalesce(abs(pred_c - temp_prev) > 15, false) AS flagged FROM s)
SELECT *, NOT EXISTS (SELECT 1 FROM g l WHERE l.series = g.series AND l.model = g.model AND l.horizon >= g.horizon AND NOT l.flagged) AS held FROM g
"""
PROJECTION_HINDCAST_SQL = "WITH " + _ACCEPTED_CTE + """,
runs AS (SELECT DISTINCT cutoff_ym, cutoff_key, model FROM accepted),
cl AS (
  SELECT r.cutoff_ym, r.model, w.series, w.month, avg(w.temp_c) AS c
  FROM runs r JOIN win w ON w.year * 12 + w.month - 1 <= r.cutoff_key AND w.year BETWEEN w.ref_start AND w.ref_end GROUP BY ALL
),
mo AS (
  SELECT a.cutoff_ym, a.cutoff_key, a.model, a.series, a.year, a.pred_c AS p, cl.c, 1 AS ahead
  FROM accepted a LEFT JOIN cl USING (cutoff_ym, model, series, month) WHERE a.year * 12 + a.month - 1 > a.cutoff_key
  UNION ALL
  SELECT r.cutoff_ym, r.cutoff_key, r.model, p.series, p.year, p.temp_c, p.temp_c, 0 FROM runs r JOIN panel p ON p.year * 12 + p.month - 1 <= r.cutoff_key
),
yr AS (
  SELECT cutoff_ym, cutoff_key, model, series, year, CASE WHEN count(p) >= 10 THEN avg(p) END AS proj, CASE WHEN count(c) >= 10 THEN avg(c) END AS norm
  FROM mo GROUP BY ALL HAVING sum(ahead) > 0
),
e AS (
  SELECT yr.*, proj - a.temp_c AS e, norm - a.temp_c AS en, year - (cutoff_key + 1) // 12 + 1 AS lead
  FROM yr JOIN annual_m a USING (series, year) WHERE proj IS NOT NULL AND norm IS NOT NULL
)
SELECT cutoff_ym, model, CAST(lead AS INTEGER) AS lead, count(*) AS n_series, avg(e) AS bias, avg(abs(e)) AS MAE, sqrt(avg(e * e)) AS RMSE,
       sqrt(avg(en * en)) AS RMSE_normal, CASE WHEN avg(en * en) > 0 THEN 1 - sqrt(avg(e * e)) / sqrt(avg(en * en)) END AS skill
FROM e GROUP BY cutoff_ym, model, lead
"""
