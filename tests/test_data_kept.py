"""Data that differs from the usual tables must come through whole."""

import datetime
import shutil

import numpy as np
import pandas as pd
from panelcast.operators.quantiles import exact_quantiles
from panelcast.plans import modelling
from panelcast.sources.tables import read_table, write_table


def test_csv_keeps_spaces_and_empty_text(spark, tmp_path):
    rows = [(" A ", ""), ("A", None), ("b", " ")]
    df = spark.createDataFrame(rows, "series string, country string")
    write_table(df, f"{tmp_path}/t.csv")
    assert sorted(map(tuple, read_table(spark, f"{tmp_path}/t.csv", df.schema).collect()), key=str) == sorted(rows, key=str)


def test_repeated_values_do_not_reach_the_driver(spark):
    values = [1.0] * 500 + [2.0] * 500 + [1.5]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert exact_quantiles(df, "v", [0.25, 0.5, 0.75, 0.4999], max_local=10) == np.quantile(values, [0.25, 0.5, 0.75, 0.4999]).tolist()


def test_jobs_can_run_in_any_order(spark, sf001):
    first = modelling.ridge_model_improvement(spark, sf001)
    modelling.ridge_backtest_leaderboard(spark, sf001)
    assert first.count() == modelling.ridge_model_improvement(spark, sf001).count()
