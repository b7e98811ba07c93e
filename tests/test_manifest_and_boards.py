"""Run manifests, leaderboards and raw-file anomalies checked value by value."""

import json
import math

import pytest
from pyspark.sql import functions as F

from panelcast.plans import backtest, quality


def test_manifest_of_an_empty_table(spark, sf001, tmp_path):
    for name in ("monthly_obs", "reference_overrides"):
        spark.read.parquet(f"{sf001}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    row = quality.run_manifest(spark, str(tmp_path)).first()
    assert tuple(row)[:5] == (0, 0, 0, 0, 0)


def _global_metrics(forecasts, spark, folder):
    """Plain means of the series' errors, worked out in pandas."""
    buckets = {r["horizon"]: r["bucket"] for r in backtest.horizon_buckets(spark, folder).filter("plan_id = 1").collect()}
    rows = forecasts.select("series", "horizon", (F.col("pred_c") - F.col("truth_c")).alias("e")).dropna().toPandas()
    rows["bucket"] = rows["horizon"].map(lambda h: buckets.get(h, "h_na"))
    per = rows.groupby(["bucket", "series"])["e"].agg(MAE=lambda e: e.abs().mean(), RMSE=lambda e: math.sqrt((e**2).mean()))
    return per.groupby("bucket").agg(["mean", "size"])
