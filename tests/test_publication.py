"""Revisions, country records, feed intake and the published forecast."""

import numpy as np
import pandas as pd
import pytest

from panelcast.operators import models
from panelcast.plans import modelling, publishing, stages


def test_published_forecast_matches_pandas(spark, sf001):
    run = stages.run_of(spark, sf001)

    def stable(fitted):
        f = models.roll_forward(fitted, stages.anomaly_rows(run), stages.climatology(run), 60, clip_anom=3.0, damping=0.9).toPandas()
        assert f["pred_anom"].abs().max() <= 3
        f["clim"] = f["pred_c"] - f["pred_anom"]
        f["pred_c"] = f["clim"] + (1 - ((f["horizon"] - 6) / 12).clip(0, 1) * 0.6) * f["pred_anom"]
        return f

    past, future = stable(modelling.backtest_models(run)), stable(modelling.production_models(run))
    for low, high in ((7, 12), (13, 24)):
        part = past[past["horizon"].between(low, high)].dropna(subset=["pred_c", "truth_c"])
        errors = [np.mean(((1 - w) * part["pred_c"] + w * part["clim"] - part["truth_c"]) ** 2) for w in np.linspace(0, 0.8, 41)]
        w = np.linspace(0, 0.8, 41)[int(np.argmin(errors))] if len(part) else 0.0
        rows = future["horizon"].between(low, high)
        future.loc[rows, "pred_c"] = (1 - w) * future["pred_c"] + w * future["clim"]

    panel = stages.panel(run).select("series", "year", "month", "temp_c").toPandas().assign(appended=0)
    added = future[["series", "year", "month", "pred_c"]].rename(columns={"pred_c": "temp_c"}).assign(appended=1)
    yearly = pd.concat([panel, added]).groupby(["series", "year"]).agg(temp_c=("temp_c", "mean"), n=("temp_c", "count"), appended=("appended", "sum")).reset_index()
    yearly = yearly[yearly["n"] >= 10]
    base = yearly[yearly["year"].between(1991, 2024)].groupby("series")["temp_c"].mean()
    want = yearly.assign(anom=yearly["temp_c"] - yearly["series"].map(base))
    got = publishing.forecast_latest_published(spark, sf001).toPandas()
    both = got.merge(want, on=["series", "year"], suffixes=("", "_want"))
    assert len(both) == len(got) == len(want) > 0
    assert np.allclose(both["temp_c"], both["temp_c_want"]) and np.allclose(both["anom"], both["anom_want"], equal_nan=True)
    assert (both["n_forecast_months"] == both["appended"]).all()
    last_year = int(future["cutoff_ym"].iloc[0][:4])
    assert (both["is_projection"] == (both["year"] > last_year)).all() and both["is_projection"].any()
