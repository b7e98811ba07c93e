"""Properties that must hold for any input.  Panels are generated for the tests."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelcast.operators import features, normals, schema

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

values = st.lists(st.one_of(st.none(), st.floats(-40, 40, allow_nan=False)), min_size=30, max_size=90)


def panel_rows(vals, start_year=1978):
    rows = []
    for i, v in enumerate(vals):
        rows.append(("s", start_year + i // 12, i % 12 + 1, v))
    return rows


@SETTINGS
@given(values)
def test_in_window_anomalies_average_zero(spark, vals):
    df = spark.createDataFrame(panel_rows(vals), "series STRING, year INT, month INT, temp_c DOUBLE")
    a = normals.monthly_anomalies(normals.reference_windows(df, None, (1980, 1983)))
    means = (
        a.filter(F.col("year").between(1980, 1983) & F.col("anomaly_c").isNotNull())
        .groupBy("month")
        .agg(F.avg("anomaly_c").alias("m"))
        .collect()
    )
    assert all(abs(r["m"]) < 1e-9 for r in means)


@SETTINGS
@given(values, st.integers(20, 29), st.floats(-10, 10, allow_nan=False))
def test_future_does_not_change_past_features(spark, vals, cut, shift):
    def feats(vs):
        rows = [("s", 2000 + i // 12, i % 12 + 1, v, 0.0, v) for i, v in enumerate(vs)]
        df = spark.createDataFrame(rows, "series STRING, year INT, month INT, temp_c DOUBLE, clim_temp_c DOUBLE, anomaly_c DOUBLE")
        out = features.feature_table(df, drop_incomplete=False).orderBy("year", "month").collect()
        cols = ["anom_lag1", "anom_lag12", "anom_lag24", "roll_mean_3", "roll_std_3", "roll_mean_12", "recent_trend_36"]
        return [[r[c] for c in cols] for r in out[: cut + 1]]

    changed = [v if i <= cut or v is None else v + shift for i, v in enumerate(vals)]
    a, b = feats(vals), feats(changed)
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            assert (x is None and y is None) or math.isclose(x, y, rel_tol=1e-12, abs_tol=1e-12)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(1, 12), st.integers(0, 5), st.one_of(st.none(), st.floats(-5, 5, allow_nan=False))), min_size=1, max_size=60), st.integers(1, 7))
def test_clean_panel_ignores_order_and_partitioning(spark, rows, parts):
    raw = [(f"s{s}", "c", None, 2000, m, v, __import__("datetime").datetime(2024, 1, 1 + load)) for s, m, load, v in rows]
    schema_txt = "series STRING, country STRING, date STRING, year INT, month INT, temp_c DOUBLE, loaded_at TIMESTAMP"
    a = schema.conform_monthly(spark.createDataFrame(raw, schema_txt)).collect()
    b = schema.conform_monthly(spark.createDataFrame(list(reversed(raw)), schema_txt).repartition(parts)).collect()
    key = lambda r: (r["series"], r["year"], r["month"])
    assert sorted(a, key=key) == sorted(b, key=key)
