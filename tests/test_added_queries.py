"""Queries built on the library's own ridge backtest, checked with pandas on collected inputs."""

import math

import numpy as np

from panelcast.plans import backtest, modelling


def _bucket(h, buckets):
    for name, lo, hi in buckets:
        if lo <= h <= hi:
            return name
    return "h_na"


def test_ridge_improvement_and_gate_match_pandas(spark, sf001):
    buckets = [("h01_03", 1, 3), ("h04_06", 4, 6), ("h07_12", 7, 12), ("h13_24", 13, 24), ("h25_60", 25, 60)]
    fc = modelling.forecast_recursive(spark, sf001).toPandas()
    fc["bucket"] = fc["horizon"].map(lambda h: _bucket(h, buckets))
    fc["e"] = fc["pred_c"] - fc["truth_c"]
    ok = fc.dropna(subset=["e"])
    model = ok.groupby(["series", "bucket"]).agg(rmse=("e", lambda e: math.sqrt(np.mean(e**2)))).reset_index()
    best = backtest.best_baseline_by_series(spark, sf001).toPandas()
    want = model.merge(best, on=["series", "bucket"])
    want["imp"] = (want["RMSE_best"] - want["rmse"]) / want["RMSE_best"]
    got = modelling.ridge_model_improvement(spark, sf001).toPandas()
    m = got.merge(want, on=["series", "bucket"])
    assert len(m) == len(got) == len(want) > 0
    assert np.allclose(m["RMSE_model"], m["rmse"], rtol=1e-9)
    assert np.allclose(m["improvement_pct"], m["imp"], rtol=1e-9, equal_nan=True)

    gate = {r["bucket"]: r for r in modelling.ridge_acceptance_gate(spark, sf001).collect()}
    worse = want.assign(w=want["rmse"] > 1.1 * want["RMSE_best"]).groupby("bucket")["w"].mean()
    for b, share in worse.items():
        assert math.isclose(gate[b]["share_much_worse"], share)
        assert gate[b]["worse_ok"] == (share <= 0.10)
