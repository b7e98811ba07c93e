"""Publishing and viewer jobs compared with their DuckDB reference SQL."""

import pytest

from panelcast.plans import publishing, viewer
from tests.oracle import assert_matches

CASES = [
    (publishing.shrink_to_climatology, publishing.SHRINK_TO_CLIMATOLOGY_SQL, None),
    (publishing.splice_horizons, publishing.SPLICE_HORIZONS_SQL, None),
    (publishing.attach_baseline, publishing.ATTACH_BASELINE_SQL, None),
    (publishing.blend_weights, publishing.BLEND_WEIGHTS_SQL, ["bucket"]),
    (publishing.blend_forecasts, publishing.BLEND_FORECASTS_SQL, None),
    (publishing.trim_after_cutoff, publishing.TRIM_AFTER_CUTOFF_SQL, ["series", "year", "month"]),
    (publishing.trim_report, publishing.TRIM_REPORT_SQL, ["series"]),
    (publishing.latest_forecasts, publishing.LATEST_FORECASTS_SQL, None),
    (publishing.append_forecasts, publishing.APPEND_FORECASTS_SQL, ["series", "year", "month"]),
    (publishing.annual_with_projections, publishing.ANNUAL_WITH_PROJECTIONS_SQL, ["series", "year"]),
    (viewer.value_range, viewer.VALUE_RANGE_SQL, ["metric"]),
    (viewer.scale_values, viewer.SCALE_VALUES_SQL, ["series", "year"]),
    (viewer.year_value_maps, viewer.YEAR_VALUE_MAPS_SQL, ["year"]),
    (viewer.normalize_names, viewer.NORMALIZE_NAMES_SQL, ["place_id"]),
    (viewer.resolve_names, viewer.RESOLVE_NAMES_SQL, ["place_id"]),
    (viewer.year_snapshot, viewer.YEAR_SNAPSHOT_SQL, ["place_id"]),
    (viewer.dense_series, viewer.DENSE_SERIES_SQL, ["series", "year"]),
    (viewer.annual_trend, viewer.ANNUAL_TREND_SQL, ["series"]),
    (viewer.series_extent, viewer.SERIES_EXTENT_SQL, ["series"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql, key):
    base = request.getfixturevalue(folder)
    assert_matches(job(spark, base), base, sql, key)
