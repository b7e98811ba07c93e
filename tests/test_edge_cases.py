"""Small hand-worked cases for the operators.  All inputs are made up for the tests."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from panelcast.operators import backtest, evaluate, explore, features, models, normals, quality

PANEL = "series STRING, year INT, month INT, temp_c DOUBLE"


def panel(spark, rows):
    return spark.createDataFrame(rows, PANEL)


def by_key(rows, *key):
    return {tuple(r[k] for k in key): r for r in rows}


def test_constant_group_gives_null_scores(spark):
    df = panel(spark, [("s", y, 1, 5.0) for y in (2000, 2001, 2002)])
    out = quality.flag_outliers(df).collect()
    assert all(r["z"] is None and r["z_robust"] is None for r in out)
    assert not any(r["flag_z_gt3"] or r["flag_zrob_gt4"] for r in out)


def test_robust_outlier_is_flagged_but_plain_z_is_not(spark):
    df = panel(spark, [("s", 2000 + i, 1, v) for i, v in enumerate([1.0, 2.0, 3.0, 4.0, 50.0])])
    last = quality.flag_outliers(df).filter("year = 2004").first()
    assert round(last["z_robust"], 2) == 31.70 and last["flag_zrob_gt4"]
    assert round(last["z"], 2) == 1.79 and not last["flag_z_gt3"]


def test_limits_are_strict(spark):
    df = panel(spark, [("s", 2000, 1, 45.0), ("s", 2000, 2, 60.0)])
    out = quality.flag_outliers(df).collect()
    assert not any(r["flag_abs_range"] or r["flag_jump_gt15"] for r in out)


def complete(years):
    return [("s", y, m, 10.0 + m) for y in years for m in range(1, 13)]


def test_short_span_has_no_window(spark):
    r = normals.reference_periods(panel(spark, complete(range(2000, 2011)))).first()
    assert r["reason_if_not_ok"] == "no_window" and r["chosen_start"] is None
    assert r["fallback_used"] is False and r["ok_full_coverage"] is False


def test_fallback_window_nearest_default_centre(spark):
    r = normals.reference_periods(panel(spark, complete(range(1940, 1991)))).first()
    assert (r["chosen_start"], r["chosen_end"]) == (1961, 1990)
    assert r["fallback_used"] and r["ok_full_coverage"] and r["months_meeting_min"] == 12


def test_default_window_taken_when_complete(spark):
    r = normals.reference_periods(panel(spark, complete(range(1975, 2015)))).first()
    assert (r["chosen_start"], r["chosen_end"], r["fallback_used"]) == (1981, 2010, False)
    assert r["total_month_counts"] == 360


def test_thin_year_is_dropped(spark):
    rows = [("s", 2000, m, 1.0) for m in range(1, 10)] + [("s", 2001, m, 2.0) for m in range(1, 11)]
    out = normals.annual_means(panel(spark, rows)).collect()
    assert [(r["year"], r["n_months"]) for r in out] == [(2001, 10)]


ANOM = "series STRING, year INT, month INT, temp_c DOUBLE, clim_temp_c DOUBLE, anomaly_c DOUBLE"


def anomalies(spark, values, start=(2000, 1), skip=()):
    rows, y, m = [], *start
    for v in values:
        while (y, m) in skip:
            y, m = (y + 1, 1) if m == 12 else (y, m + 1)
        rows.append(("s", y, m, v, 0.0, v))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return spark.createDataFrame(rows, ANOM)


def test_rolling_features_need_full_frames(spark):
    out = features.feature_table(anomalies(spark, [1.0, 2.0, 3.0, 4.0]), drop_incomplete=False).orderBy("month").collect()
    assert [r["roll_mean_3"] for r in out[:3]] == [None, None, None]
    assert out[3]["roll_mean_3"] == 2.0 and math.isclose(out[3]["roll_std_3"], 0.816496580927726)


def test_lags_count_rows_not_months(spark):
    out = features.feature_table(anomalies(spark, [1.0, 3.0], skip={(2000, 2)}), drop_incomplete=False).collect()
    march = [r for r in out if r["month"] == 3][0]
    assert march["anom_lag1"] == 1.0


def test_warm_up_rows(spark):
    out = features.feature_table(anomalies(spark, [float(i % 7) for i in range(60)])).collect()
    assert len(out) == 47
    assert sum(r["anom_lag24"] is None for r in out) == 12
    assert sum(r["recent_trend_36"] is None for r in out) == 36


PLANS = "plan_id BIGINT, cutoff_freq STRING, horizons_max INT, min_history_months INT, buckets ARRAY<STRUCT<name: STRING, h_start: INT, h_end: INT>>"


def plans(spark):
    b = [("h01_03", 1, 3), ("h04_06", 4, 6), ("h07_12", 7, 12), ("h13_24", 13, 24), ("h25_60", 25, 60)]
    return spark.createDataFrame([(1, "yearly", 60, 24, b)], PLANS)


def test_cutoffs_need_history_and_horizon(spark):
    for months, want in ((84, 0), (85, 1)):
        a = models.with_key(anomalies(spark, [0.5] * months))
        assert backtest.backtest_cutoffs(a, plans(spark)).count() == want


def test_bucket_names(spark):
    out = by_key(backtest.horizon_buckets(plans(spark)).collect(), "horizon")
    assert out[(3,)]["bucket"] == "h01_03" and out[(25,)]["bucket"] == "h25_60" and len(out) == 60


def test_splits_of_122_rows(spark):
    rows = [("s", 1900 + i // 12, i % 12 + 1, 0.0, 0.0) for i in range(122)]
    feats = spark.createDataFrame(rows, f"series STRING, year INT, month INT, {models.TARGET} DOUBLE, mon_sin DOUBLE")
    s = models.time_series_splits(feats, spark.createDataFrame([("2010-01", 2010 * 12)], "cutoff_ym STRING, cutoff_key INT"))
    counts = {(r["split"], r["role"]): r["n"] for r in s.groupBy("split", "role").agg(F.count("*").alias("n")).collect()}
    assert counts == {(0, "train"): 32, (0, "valid"): 30, (1, "train"): 62, (1, "valid"): 30, (2, "train"): 92, (2, "valid"): 30}


def test_history_fill_inside_span(spark):
    vals = [None, 1.0, None, 3.0, None]
    rows = [("s", 2000, m + 1, v, 0.0, v) for m, v in enumerate(vals)]
    a = models.with_key(spark.createDataFrame(rows, ANOM))
    cuts = spark.createDataFrame([("2000-05", 2000 * 12 + 4)], "cutoff_ym STRING, cutoff_key INT")
    out = backtest.filled_history(a, cuts, length=5).orderBy("k").collect()
    assert [r["anomaly_c"] for r in out] == [1.0, 1.0, 1.0, 3.0, 3.0]


def test_global_rmse_is_mean_of_series_rmse(spark):
    rows = [("a", "b", "x", 1.0, 1.0)] + [("c", "b", "x", 3.0, 9.0)] * 3
    errs = spark.createDataFrame(rows, "series STRING, baseline STRING, bucket STRING, ae DOUBLE, se DOUBLE")
    g = evaluate.metrics_global(evaluate.metrics_by_series(errs, ["series", "baseline", "bucket"]), "baseline").first()
    assert g["RMSE"] == 2.0 and g["countries"] == 2


def test_name_spellings_and_exclusions(spark):
    places = spark.createDataFrame([(1, "A B"), (2, "Gone"), (3, "Nowhere")], "place_id BIGINT, name STRING")
    aliases = spark.createDataFrame([("Gone", None)], "name STRING, target STRING")
    keys = spark.createDataFrame([("A-B", "A-B"), ("Gone", "Gone")], "display STRING, series STRING")
    out = by_key(explore.resolve_names(places, aliases, keys).collect(), "place_id")
    assert out[(1,)]["series"] == "A-B"
    assert out[(2,)]["series"] is None and out[(2,)]["key"] is None
    assert out[(3,)]["series"] is None


@pytest.mark.parametrize("probs", [[0.01, 0.99], [0.5]])
def test_exact_quantiles_match_numpy(spark, probs):
    import numpy as np

    from panelcast.operators.quantiles import exact_quantiles

    vals = [float((i * 7919) % 1013) / 7.0 for i in range(5000)] + [None]
    df = spark.createDataFrame([(v,) for v in vals], "v DOUBLE")
    got = exact_quantiles(df, "v", probs, max_local=300)
    want = np.quantile(np.array([v for v in vals if v is not None]), probs)
    assert np.allclose(got, want, rtol=0, atol=1e-12)


def test_lenient_loader_drops_bad_dates_and_missing_values(spark):
    from panelcast.operators.schema import clean_monthly

    df = spark.createDataFrame(
        [("s", "2000-01-15", 1999, 7, 1.0), ("s", "bad", 2000, 2, 2.0), ("s", "2000-03-15", None, None, None)],
        "series STRING, date STRING, year INT, month INT, temp_c DOUBLE",
    )
    assert [(r["year"], r["month"], r["temp_c"]) for r in clean_monthly(df).collect()] == [(2000, 1, 1.0)]


def test_fit_skips_series_too_short_for_any_cutoff(spark):
    long_rows = [("long", 1950 + i // 12, i % 12 + 1, 0.0, 0.0, float(i % 5)) for i in range(200)]
    short_rows = [("short", 1960 + i // 12, i % 12 + 1, 0.0, 0.0, float(i % 3)) for i in range(40)]
    feats = features.feature_table(spark.createDataFrame(long_rows + short_rows, ANOM))
    fitted = models.fit_models(feats, [("1966-08", 1966 * 12 + 7)], min_rows=120).collect()
    assert [r["series"] for r in fitted] == ["long"]
