"""Jobs behind an interactive viewer of annual values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import explore
from panelcast.plans import publishing, stages
from panelcast.plans.normals import PANEL_CTE
from panelcast.plans.stages import run_of


def value_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Display ranges: exact 1st and 99th percentiles of annual temperature, ±3 for anomalies."""
    run = run_of(spark, base_dir)
    return run.stage("value_range", lambda: explore.value_range(stages.annual(run)), write=False)


def approx_value_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 1st and 99th percentiles of annual temperature from a mergeable sketch."""
    return explore.approx_value_range(stages.annual(run_of(spark, base_dir)))


def scale_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Annual values clamped to their display range and rescaled to 0..1."""
    run = run_of(spark, base_dir)
    return explore.scale_values(stages.annual(run), value_range(spark, base_dir))


def year_value_maps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per year, display name to rounded anomaly and temperature; written as JSON."""
    run = run_of(spark, base_dir)
    maps = explore.year_value_maps(stages.annual(run))
    run.workspace.write_json(maps.select("year", F.to_json("anom").alias("anom"), F.to_json("abs").alias("abs")), "year_value_maps")
    return maps


def normalize_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """File-safe key and display name of every place name."""
    return explore.normalize_names(run_of(spark, base_dir).input("place_names"))


def resolve_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place names matched to series through aliases and spellings."""
    run = run_of(spark, base_dir)
    return run.stage(
        "resolved_names",
        lambda: explore.resolve_names(run.input("place_names"), run.input("name_aliases"), explore.name_keys(stages.annual(run))),
    )


def year_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """One anomaly per place for 2024, or the latest year when 2024 is absent."""
    run = run_of(spark, base_dir)
    return explore.year_snapshot(resolve_names(spark, base_dir), stages.annual(run))


def dense_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every series aligned to all years of the annual table."""
    run = run_of(spark, base_dir)
    return run.stage("dense_series", lambda: explore.dense_series(stages.annual(run)))


def annual_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares line of each series' rounded annual anomalies against year position."""
    return explore.annual_trend(dense_series(spark, base_dir))


def series_extent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minimum, midpoint, maximum and span of each series' annual values."""
    return explore.series_extent(dense_series(spark, base_dir))


def place_panels(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the viewer shows when a place is picked: value, trend and history with projections; written as JSON."""
    run = run_of(spark, base_dir)
    annual = publishing.annual_with_projections(spark, base_dir)
    resolved = explore.resolve_names(run.input("place_names"), run.input("name_aliases"), explore.name_keys(annual))
    return run.workspace.write_json(explore.place_panels(resolved, annual), "place_panels")


# DuckDB reference SQL over the input tables.
VIEWER_CTE = PANEL_CTE + """,
vr AS (SELECT CAST(round_even(CAST(quantile_cont(temp_c, 0.01) AS DECIMAL(38, 10)), 1) AS DOUBLE) AS lo, CAST(round_even(CAST(quantile_cont(temp_c, 0.99) AS DECIMAL(38, 10)), 1) AS DOUBLE) AS hi FROM annual),
disp AS (SELECT *, regexp_replace(replace(series, '_', ' '), '^\\s+|\\s+$', '', 'g') AS display FROM annual),
dd AS (
  SELECT year, display, series, anom, temp_c FROM (
    SELECT *, row_number() OVER (PARTITION BY year, display ORDER BY series DESC) AS rn FROM disp
  ) WHERE rn = 1
),
keys AS (SELECT display, max(series) AS series FROM disp GROUP BY display),
pn AS (SELECT place_id, name, regexp_replace(name, '^\\s+|\\s+$', '', 'g') AS tn FROM place_names),
pa AS (SELECT pn.*, a.name IS NOT NULL AS aliased, a.target FROM pn LEFT JOIN name_aliases a ON a.name = pn.tn),
pk AS (
  SELECT *, regexp_replace(replace(replace(CASE WHEN aliased THEN target ELSE tn END, '_', ' '), '.', ''),
                           '^\\s+|\\s+$', '', 'g') AS key
  FROM pa
),
tries AS (
  SELECT place_id, 0 AS pos, key AS cand FROM pk
  UNION ALL SELECT place_id, 1, replace(key, '-', ' ') FROM pk
  UNION ALL SELECT place_id, 2, replace(key, ' ', '-') FROM pk
),
hits AS (
  SELECT t.place_id, arg_min(k.display, t.pos) AS display, arg_min(k.series, t.pos) AS series
  FROM tries t JOIN keys k ON k.display = t.cand GROUP BY t.place_id
),
resolved AS (SELECT pk.place_id, pk.name, pk.key, h.display, h.series FROM pk LEFT JOIN hits h USING (place_id)),
yrs AS (SELECT year, CAST(row_number() OVER (ORDER BY year) - 1 AS INTEGER) AS idx FROM (SELECT DISTINCT year FROM annual)),
dense AS (
  SELECT s.series, y.year, y.idx, CAST(round_even(CAST(a.anom AS DECIMAL(38, 10)), 3) AS DOUBLE) AS value, y.year > 2024 AS is_projection
  FROM (SELECT DISTINCT series FROM annual) s CROSS JOIN yrs y LEFT JOIN annual a ON a.series = s.series AND a.year = y.year
)
"""

VALUE_RANGE_SQL = "WITH " + VIEWER_CTE + """
SELECT 'abs' AS metric, lo, hi FROM vr UNION ALL SELECT 'anom', -3.0, 3.0
"""
SCALE_VALUES_SQL = "WITH " + VIEWER_CTE + """
SELECT series, year,
       CASE WHEN temp_c IS NOT NULL AND hi <> lo THEN (least(greatest(temp_c, lo), hi) - lo) / (hi - lo) END AS t_abs,
       CASE WHEN anom IS NOT NULL THEN (least(greatest(anom, -3.0), 3.0) + 3.0) / 6.0 END AS t_anom
FROM annual, vr
"""
YEAR_VALUE_MAPS_SQL = "WITH " + VIEWER_CTE + """
SELECT year, map_from_entries(list((display, CAST(round_even(CAST(anom AS DECIMAL(38, 10)), 3) AS DOUBLE)))) AS anom,
       map_from_entries(list((display, CAST(round_even(CAST(temp_c AS DECIMAL(38, 10)), 2) AS DOUBLE)))) AS abs
FROM dd GROUP BY year
"""
NORMALIZE_NAMES_SQL = """
SELECT place_id, name, CASE WHEN s = '' THEN 'UNKNOWN' ELSE s END AS safe_name,
       regexp_replace(replace(name, '_', ' '), '^\\s+|\\s+$', '', 'g') AS display_name
FROM (SELECT *, regexp_replace(regexp_replace(name, '[^A-Za-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g') AS s FROM place_names)
"""
RESOLVE_NAMES_SQL = "WITH " + VIEWER_CTE + "SELECT * FROM resolved"
YEAR_SNAPSHOT_SQL = "WITH " + VIEWER_CTE + """,
yr AS (SELECT CAST(CASE WHEN count(*) FILTER (WHERE year = 2024) > 0 THEN 2024 ELSE max(year) END AS INTEGER) AS y FROM annual)
SELECT r.place_id, (SELECT y FROM yr) AS year, CAST(round_even(CAST(d.anom AS DECIMAL(38, 10)), 3) AS DOUBLE) AS value
FROM resolved r LEFT JOIN dd d ON d.display = r.display AND d.year = (SELECT y FROM yr)
"""
DENSE_SERIES_SQL = "WITH " + VIEWER_CTE + "SELECT * FROM dense"
ANNUAL_TREND_SQL = "WITH " + VIEWER_CTE + """
SELECT series, count(value) AS n_points,
       CASE WHEN count(value) >= 2 THEN regr_slope(value, idx) ELSE 0.0 END AS slope,
       CASE WHEN count(value) >= 2 THEN regr_intercept(value, idx) WHEN count(value) = 1 THEN max(value) ELSE 0.0 END AS intercept,
       CASE WHEN count(value) >= 2 THEN regr_slope(value, idx) ELSE 0.0 END * 10 AS slope_per_decade
FROM dense GROUP BY series
"""
SERIES_EXTENT_SQL = "WITH " + VIEWER_CTE + """
SELECT series, min(value) AS ymin, (min(value) + max(value)) / 2 AS ymid, max(value) AS ymax,
       CASE WHEN max(value) - min(value) = 0 THEN 1e-6 ELSE max(value) - min(value) END AS span
FROM dense GROUP BY series
"""
