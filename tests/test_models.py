"""Ridge models checked against a direct, per-group NumPy implementation of the same rules."""

import math

import numpy as np
import pytest

from panelcast.operators import models
from panelcast.plans import modelling
from tests.oracle import assert_matches

FEATS = ["mon_sin", "mon_cos", "anom_lag1", "anom_lag12", "roll_mean_3", "roll_std_3", "anom_lag24", "roll_mean_12"]


def brute_fit(x, y, alpha):
    mu = x.mean(axis=0)
    sd = x.std(axis=0)
    sd[sd == 0] = 1.0
    z = (x - mu) / sd
    beta = np.linalg.solve(z.T @ z + alpha * np.eye(x.shape[1]), z.T @ (y - y.mean()))
    return beta, mu, sd, y.mean()


def brute_select(x, y, alphas, default):
    n = len(y)
    if n < 60:
        return default, None
    s = 3 if n >= 100 else 2
    v = n // (s + 1)
    scores = []
    for a in alphas:
        errs = []
        for i in range(s):
            te = n - (s - i) * v
            b, mu, sd, yb = brute_fit(x[:te], y[:te], a)
            pred = yb + ((x[te : te + v] - mu) / sd) @ b
            errs.append(math.sqrt(np.mean((y[te : te + v] - pred) ** 2)))
        scores.append(float(np.mean(errs)))
    return alphas[int(np.argmin(scores))], scores


def test_training_sets_sql(spark, sf001):
    assert_matches(modelling.training_sets(spark, sf001), sf001, modelling.TRAINING_SETS_SQL, ["series", "cutoff_ym", "year", "month"])


def test_time_series_splits_sql(spark, sf001):
    assert_matches(
        modelling.time_series_splits(spark, sf001), sf001, modelling.TIME_SERIES_SPLITS_SQL, ["series", "cutoff_ym", "split", "year", "month"]
    )


def test_standardized_features_match_loop(spark):
    # Made-up rows: one feature varies, one is constant until row 110, one has a null.
    rows = [("a", 2000 + i // 12, i % 12 + 1, float(i % 7), 1.0 if i < 110 else 2.0, None if i == 5 else 0.5, 0.1 * i) for i in range(130)]
    rows.append(("a", 2015, 1, 3.0, 1.0, 1.0, None))
    feats = spark.createDataFrame(rows, "series string, year int, month int, anom_lag1 double, anom_lag12 double, mon_sin double, target_anom_t_plus_1 double")
    cutoffs = spark.createDataFrame([("2009-12", 2009 * 12 + 11), ("2010-10", 2010 * 12 + 9), ("2005-01", 2005 * 12)], "cutoff_ym string, cutoff_key int")
    got = {(r["cutoff_ym"], r["split"], r["year"] * 12 + r["month"] - 1 - 24000, r["feature"]): r for r in models.standardize_features(feats, cutoffs).collect()}
    want = {}
    for ym, n in (("2009-12", 120), ("2010-10", 130)):
        v = n // 4
        for split, train, used in [(-1, n, n)] + [(i, n - (3 - i) * v, n - (3 - i) * v + v) for i in range(3)]:
            for name, at in (("anom_lag1", 3), ("anom_lag12", 4)):
                x = np.array([r[at] for r in rows[:used]])
                mean, sd = x[:train].mean(), x[:train].std() or 1.0
                want.update({(ym, split, i, name): (mean, sd, (x[i] - mean) / sd) for i in range(used)})
    assert got.keys() == want.keys()
    for key, expected in want.items():
        np.testing.assert_allclose([got[key][c] for c in ("mean", "scale", "value_scaled")], expected, rtol=1e-9, atol=1e-9)


def test_repeated_training_rows_are_neither_sorted_nor_shuffled(spark, sf001):
    plan = modelling.training_sets(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" in plan.split("Window")[0] and "Aggregate" not in plan.split("Join")[0]


def brute_roll(hist, model, cutoff_key, horizons=60):
    h = [np.nan if v is None else v for v in hist]
    out = []
    for step in range(1, horizons + 1):
        month = (cutoff_key + step) % 12 + 1
        last3 = h[-3:]
        x = {
            "mon_sin": math.sin(2 * math.pi * month / 12),
            "mon_cos": math.cos(2 * math.pi * month / 12),
            "anom_lag1": h[-1],
            "anom_lag12": h[-12],
            "anom_lag24": h[-24],
            "roll_mean_3": float(np.mean(last3)),
            "roll_std_3": float(np.std(last3)),
            "roll_mean_12": float(np.mean(h[-12:])),
        }
        if any(np.isnan(x[c]) for c in model["use_cols"]):
            break
        pred = model["intercept"] + sum(
            c * (x[n] - m) / s for n, m, s, c in zip(model["use_cols"], model["means"], model["scales"], model["coef"])
        )
        out.append(pred)
        h.append(pred)
    return out
