"""Quality jobs: outlier flags, diagnostics, consistency checks and the run manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import countries, quality, review
from panelcast.plans import stages
from panelcast.plans.normals import PANEL_CTE
from panelcast.plans.stages import run_of


def flag_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outlier flags for every panel row; writes the flags, the per-series summary and the limits used."""
    run = run_of(spark, base_dir)
    flags = stages.flags(run)
    run.workspace.write(quality.outlier_summary(flags), "outlier_summary")
    limits = spark.createDataFrame([tuple(quality.DEFAULT_LIMITS.values())], ", ".join(f"{k} DOUBLE" for k in quality.DEFAULT_LIMITS))
    run.workspace.write_json(limits, "outlier_limits")
    return flags


def outlier_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagged rows per series, in total and per flag, with the flagged share."""
    return quality.outlier_summary(stages.flags(run_of(spark, base_dir)))


def series_diagnostics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lag-12 autocorrelation, decadal trend, mean and spread of each series' anomalies."""
    run = run_of(spark, base_dir)
    return run.stage("series_diagnostics", lambda: quality.series_diagnostics(stages.anomalies(run)))


def diagnostics_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median autocorrelation and trend across series and the share with positive autocorrelation."""
    return quality.diagnostics_summary(series_diagnostics(spark, base_dir))


def consistency_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-series checks of the normals and anomalies against the clean panel."""
    run = run_of(spark, base_dir)
    return quality.consistency_checks(stages.climatology(run), stages.anomalies(run), stages.panel(run))


def consistency_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of series passing each consistency check."""
    return quality.consistency_summary(consistency_checks(spark, base_dir))


def run_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage totals and parameters of a run's first stages, also written as JSON.

    The totals were taken while the stages were written, so no stage is read again.
    """
    run = run_of(spark, base_dir)
    totals = {}
    for stage in (stages.panel, stages.periods, stages.flags):
        stage(run)
    for name in ("panel", "reference_periods", "flags"):
        totals |= run.totals(name)
    return run.workspace.write_json(quality.run_manifest(spark, totals, quality.manifest_params()), "run_manifest")


def null_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature-table columns with the highest share of nulls."""
    return quality.null_shares(stages.feature_rows(run_of(spark, base_dir)))


def target_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Series with the highest correlation between the next-month target and the one-month lag."""
    return quality.target_correlation(stages.feature_rows(run_of(spark, base_dir)))


def outlier_review(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagged readings beside what the country's other series showed in the same month; written for the reviewer."""
    run = run_of(spark, base_dir)
    found = review.outlier_review(stages.flags(run), stages.anomalies(run), countries.latest_country(stages.panel(run)))
    return run.workspace.write(found, "outlier_review")


def outlier_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far flagged readings bend each series' normals, annual anomalies and trend."""
    run = run_of(spark, base_dir)
    return review.outlier_impact(stages.flags(run), run.input("reference_overrides"))


# DuckDB reference SQL over the input tables.

FLAGS_CTE = PANEL_CTE + """,
g AS (
  SELECT *, avg(temp_c) OVER wm AS mean_, stddev_samp(temp_c) OVER wm AS sd_,
         count(temp_c) OVER wm AS cnt_, median(temp_c) OVER wm AS med_
  FROM panel WINDOW wm AS (PARTITION BY series, month)
),
g2 AS (SELECT *, median(abs(temp_c - med_)) OVER (PARTITION BY series, month) AS mad_ FROM g),
zz AS (
  SELECT *,
         CASE WHEN temp_c IS NOT NULL AND cnt_ >= 2 AND sd_ > 0 THEN (temp_c - mean_) / sd_ END AS z,
         CASE WHEN temp_c IS NOT NULL AND mad_ > 0 THEN (temp_c - med_) / (1.4826 * mad_) END AS z_robust,
         lag(temp_c) OVER (PARTITION BY series ORDER BY year, month) AS temp_prev
  FROM g2
),
flags AS (
  SELECT series, year, month, temp_c, z, z_robust, temp_prev,
         coalesce(abs(temp_c) > 60, false) AS flag_abs_range,
         coalesce(abs(z) > 3, false) AS flag_z_gt3,
         coalesce(abs(z_robust) > 4, false) AS flag_zrob_gt4,
         coalesce(abs(temp_c - temp_prev) > 15, false) AS flag_jump_gt15
  FROM zz
),
flagged AS (SELECT *, flag_abs_range OR flag_z_gt3 OR flag_zrob_gt4 OR flag_jump_gt15 AS flag_any_outlier FROM flags),
diag_rows AS (
  SELECT series, anomaly_c AS a, CAST(row_number() OVER w - 1 AS DOUBLE) AS pos, lag(anomaly_c, 12) OVER w AS l12
  FROM anom WINDOW w AS (PARTITION BY series ORDER BY year, month)
),
diag AS (
  SELECT series, count(*) AS n_rows, count(a) AS n_valid_anomaly,
         CASE WHEN count(*) >= 13 AND regr_count(a, l12) >= 2 AND regr_sxx(a, l12) * regr_syy(a, l12) > 0
              THEN regr_sxy(a, l12) / sqrt(regr_sxx(a, l12) * regr_syy(a, l12)) END AS autocorr_lag12,
         CASE WHEN count(*) >= 12 AND count(a) >= 3 THEN regr_slope(a, pos) * 120 END AS trend_decade_c,
         avg(a) AS mean_anomaly_c, stddev_samp(a) AS std_anomaly_c
  FROM diag_rows GROUP BY series
),
checks AS (
  SELECT s.series, coalesce(cm.clim_months, 0) AS clim_months, coalesce(ar.anomaly_rows, 0) AS anomaly_rows,
         coalesce(cr.clean_rows, 0) AS clean_rows, coalesce(cm.clim_months, 0) = 12 AS climatology_12_months_ok,
         CASE WHEN ar.anomaly_rows IS NOT NULL THEN coalesce(mo.months_ok = 12, false) END AS mean_anom_in_ref_ok,
         ar.anomaly_rows = cr.clean_rows AS rows_match_clean
  FROM (SELECT series FROM clim UNION SELECT series FROM anom) s
  LEFT JOIN (SELECT series, count(DISTINCT month) AS clim_months FROM clim GROUP BY 1) cm USING (series)
  LEFT JOIN (SELECT series, count(*) AS anomaly_rows FROM anom GROUP BY 1) ar USING (series)
  LEFT JOIN (SELECT series, count(*) AS clean_rows FROM panel GROUP BY 1) cr USING (series)
  LEFT JOIN (SELECT series, count(*) FILTER (WHERE abs(m) < 0.15) AS months_ok
             FROM (SELECT series, month, avg(anomaly_c) AS m FROM anomw
                   WHERE year BETWEEN ref_start AND ref_end AND anomaly_c IS NOT NULL GROUP BY 1, 2) GROUP BY 1) mo USING (series)
)
"""

FLAG_OUTLIERS_SQL = "WITH " + FLAGS_CTE + "SELECT * FROM flagged"
OUTLIER_SUMMARY_SQL = "WITH " + FLAGS_CTE + """
SELECT series, count(*) AS n_rows, count(*) FILTER (WHERE flag_any_outlier) AS n_flagged,
       CAST(round_even(CAST(count(*) FILTER (WHERE flag_any_outlier) / count(*) AS DECIMAL(38, 10)), 4) AS DOUBLE) AS pct_flagged,
       count(*) FILTER (WHERE flag_abs_range) AS n_abs_range, count(*) FILTER (WHERE flag_z_gt3) AS n_z_gt3,
       count(*) FILTER (WHERE flag_zrob_gt4) AS n_zrob_gt4, count(*) FILTER (WHERE flag_jump_gt15) AS n_jump_gt15
FROM flagged GROUP BY series
"""
SERIES_DIAGNOSTICS_SQL = "WITH " + FLAGS_CTE + "SELECT * FROM diag"
DIAGNOSTICS_SUMMARY_SQL = "WITH " + FLAGS_CTE + """
SELECT count(*) AS countries, median(autocorr_lag12) AS median_autocorr_lag12,
       median(trend_decade_c) AS median_trend_decade_c,
       count(*) FILTER (WHERE autocorr_lag12 > 0) / count(*) AS share_positive_autocorr
FROM diag
"""
CONSISTENCY_CHECKS_SQL = "WITH " + FLAGS_CTE + "SELECT * FROM checks"
CONSISTENCY_SUMMARY_SQL = "WITH " + FLAGS_CTE + """
SELECT count(*) AS countries,
       count(*) FILTER (WHERE climatology_12_months_ok) / count(*) AS share_climatology_12_months_ok,
       count(*) FILTER (WHERE mean_anom_in_ref_ok) / count(*) AS share_mean_anom_in_ref_ok,
       count(*) FILTER (WHERE rows_match_clean) / count(*) AS share_rows_match_clean
FROM checks
"""
OUTLIER_REVIEW_SQL = "WITH " + FLAGS_CTE + """,
home AS (SELECT series, arg_max(country, year * 12 + month) AS country FROM panel GROUP BY series),
placed AS (SELECT a.series, h.country, a.year, a.month, a.anomaly_c FROM anom a JOIN home h USING (series)),
f AS (
  SELECT g.series, p.country, g.year, g.month, g.temp_c, p.anomaly_c,
         CAST(flag_abs_range AS INTEGER) + CAST(flag_z_gt3 AS INTEGER) + CAST(flag_zrob_gt4 AS INTEGER) + CAST(flag_jump_gt15 AS INTEGER) AS n_flags
  FROM flagged g JOIN placed p USING (series, year, month) WHERE flag_any_outlier
)
SELECT *, anomaly_c - peer_anomaly AS departure FROM (
  SELECT f.*, count(p.anomaly_c) AS n_peers, median(p.anomaly_c) AS peer_anomaly
  FROM f LEFT JOIN placed p ON p.country = f.country AND p.year = f.year AND p.month = f.month AND p.series <> f.series
  GROUP BY ALL
)
"""
OUTLIER_IMPACT_SQL = "WITH " + FLAGS_CTE + """,
sides AS (
  SELECT w.series, w.year, w.month, side, w.year BETWEEN w.ref_start AND w.ref_end AS inside,
         CASE WHEN side = 'all' OR NOT f.flag_any_outlier THEN w.temp_c END AS t
  FROM win w JOIN flagged f USING (series, year, month) CROSS JOIN (VALUES ('all'), ('kept')) s(side)
),
mo AS (SELECT series, month, side, avg(t) FILTER (WHERE inside) AS c FROM sides GROUP BY ALL),
ms AS (SELECT a.series, max(abs(a.c - k.c)) AS d FROM mo a JOIN mo k USING (series, month) WHERE a.side = 'all' AND k.side = 'kept' GROUP BY a.series),
yr AS (SELECT series, side, year, avg(t) AS t FROM sides GROUP BY ALL HAVING count(t) >= 10),
an AS (SELECT *, t - avg(t) FILTER (WHERE year BETWEEN 1991 AND 2024) OVER (PARTITION BY series, side) AS anom FROM yr),
ys AS (SELECT a.series, max(abs(a.anom - k.anom)) AS d FROM an a JOIN an k USING (series, year) WHERE a.side = 'all' AND k.side = 'kept' GROUP BY a.series),
tr AS (SELECT series, side, count(*) AS n, CASE WHEN count(anom) >= 2 THEN 10 * regr_slope(anom, year) END AS slope FROM an GROUP BY ALL),
nf AS (SELECT series, count(*) FILTER (WHERE flag_any_outlier) AS n_flagged FROM flagged GROUP BY series)
SELECT nf.series, n_flagged, coalesce(a.n, 0) AS years_all, coalesce(k.n, 0) AS years_kept,
       CASE WHEN ms.d < 1e-9 THEN 0.0 ELSE ms.d END AS normal_shift, CASE WHEN ys.d < 1e-9 THEN 0.0 ELSE ys.d END AS anom_shift,
       a.slope AS slope_all, k.slope AS slope_kept
FROM nf LEFT JOIN ms USING (series) LEFT JOIN ys USING (series)
LEFT JOIN tr a ON a.series = nf.series AND a.side = 'all' LEFT JOIN tr k ON k.series = nf.series AND k.side = 'kept'
"""
