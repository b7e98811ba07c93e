"""Fair comparisons: equal terms for all forecasters, and weights that only know the past."""

import math

import pytest
from panelcast.plans import publishing, viewer

SCORED = "series string, cutoff_ym string, bucket string, horizon int, year int, month int, ridge double, climatology double, lag12 double, truth double"


def _weight(rows):
    """The best of 41 weights by trying each on every row."""
    if not rows:
        return 0.0
    grid = [i * 0.02 for i in range(41)]
    errors = [sum(((1 - w) * r[6] + w * r[7] - r[9]) ** 2 for r in rows) for w in grid]
    return next(w for w, e in zip(grid, errors) if e <= min(errors) + 1e-12)


def _rounded(value, digits):
    scaled = value * 10**digits
    low = math.floor(scaled)
    near = abs(scaled - low - 0.5) <= 1e-9 * 10**digits
    return (low + (low % 2 if near else scaled - low > 0.5)) / 10**digits


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_place_panels_equal_a_plain_version(spark, request, tables):
    folder = request.getfixturevalue(tables)
    annual = publishing.annual_with_projections(spark, folder).collect()
    years = sorted({r["year"] for r in annual})
    values = {(r["series"], r["year"]): r for r in annual}
    places = {r["place_id"] for r in spark.read.parquet(f"{folder}/place_names.parquet").select("place_id").collect()}
    panels = viewer.place_panels(spark, folder).collect()
    assert len(panels) == 2 * len(places) and {r["place_id"] for r in panels} == places
    assert any(r["series"] for r in panels) and not all(r["series"] for r in panels)
    for r in panels:
        column, digits = {"anom": ("anom", 3), "abs": ("temp_c", 2)}[r["metric"]]
        given = [values.get((r["series"], y)) for y in years]
        history = [None if v is None or v[column] is None else _rounded(v[column], digits) for v in given]
        points = [(i, v) for i, v in enumerate(history) if v is not None]
        slope = 0.0
        if len(points) > 1:
            x, y = (sum(p[i] for p in points) / len(points) for i in (0, 1))
            slope = 10 * sum((i - x) * (v - y) for i, v in points) / sum((i - x) ** 2 for i, _ in points)
        assert r["history"] == history and r["n_points"] == len(points) and r["value"] == history[years.index(r["year"])]
        assert r["slope_per_decade"] == pytest.approx(slope, abs=1e-9)
        assert (r["y_min"], r["y_max"]) == (min((v for _, v in points), default=None), max((v for _, v in points), default=None))
