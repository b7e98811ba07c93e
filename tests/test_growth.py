"""Jobs keep to what they need, so that their disk and shuffles grow no faster than the panel."""

import os

import os
from datetime import datetime

import pytest

from panelcast.operators import countries, features, normals as normal_tables, quality as checks, review
from panelcast.operators.schema import conform_monthly
from panelcast.plans import backtest, modelling, publishing, quality, stages, streams
from panelcast.plans.run import PanelRun
from tests.test_tables_streams import rows_of, same


@pytest.mark.parametrize(
    "streamed, batch",
    [
        (streams.stream_outlier_flags, quality.flag_outliers),
    ],
)
def test_streams_read_tables_of_several_files(spark, odd, tmp_path, streamed, batch):
    spark.read.parquet(f"{odd}/monthly_obs.parquet").repartition(3).write.parquet(f"{tmp_path}/monthly_obs.parquet")
    got, want = streamed(spark, str(tmp_path)), batch(spark, str(tmp_path))
    assert want.count() > 0
    assert same(rows_of(got, want.columns), rows_of(want, want.columns))


def test_readings_are_not_sorted_before_they_are_dealt_out(spark):
    raw = spark.createDataFrame([("A", "X", "2001-01-15", None, None, 1.0, datetime(2025, 1, 1))], "series string, country string, date string, year int, month int, temp_c double, loaded_at timestamp")
    plan = conform_monthly(raw)._jdf.queryExecution().executedPlan().toString()
    assert "Sort " not in plan[plan.index("Exchange") :]


@pytest.mark.parametrize(
    "job, unneeded",
    [
        (backtest.baseline_metrics_by_series, "baseline_climatology"),
        (publishing.attach_baseline, "baseline_climatology"),
        (backtest.stack_forecasts, "baseline_climatology"),
        (modelling.ridge_model_improvement, "ridge_forecasts"),
        (modelling.direct_backtest_leaderboard, "direct_forecasts"),
        (modelling.forecast_latest, "features"),
        (quality.null_shares, "features"),
    ],
)
def test_forecasts_that_are_only_scored_or_looked_up_are_not_written(spark, sf001, job, unneeded):
    PanelRun.reset()
    assert not job(spark, sf001).isEmpty()
    assert not os.path.exists(stages.run_of(spark, sf001).workspace.path(unneeded).removeprefix("file:"))


@pytest.mark.parametrize(
    "job",
    [
        lambda run: features.feature_table(stages.anomalies(run)),
        lambda run: checks.flag_outliers(stages.panel(run)),
        lambda run: checks.series_diagnostics(stages.anomalies(run)),
        lambda run: normal_tables.annual_anomalies(normal_tables.annual_means(stages.panel(run))),
    ],
)
def test_work_within_a_series_needs_no_shuffle(spark, sf001, job):
    plan = job(stages.run_of(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan


def test_anomalies_are_dealt_out_by_country_once(spark, sf001):
    run = stages.run_of(spark, sf001)
    found = review.outlier_review(stages.flags(run), stages.anomalies(run), countries.latest_country(stages.panel(run)))
    assert found._jdf.queryExecution().executedPlan().toString().count("hashpartitioning(country") == 1
