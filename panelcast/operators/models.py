"""Per-series ridge models: training sets, splits, penalty choice, fits and forecasts.

The tables that describe training (training sets, splits, standardised
features, direct training sets) are plain Spark jobs; they expose the rules
for other learners and for cross-checks.  The fits themselves run as grouped
Arrow functions with one series per group: a series is at most a few
thousand monthly rows, so a group is bounded whatever the panel size, and all
cutoffs of the series are fitted from one set of prefix sums
(:mod:`panelcast.operators.ridge`).  The recursive roll-out runs in
``mapInPandas`` over model rows, vectorised across the rows of each batch.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.months import key_month, key_year
from panelcast.operators import ridge
from panelcast.operators.backtest import broadcast_if_small
from panelcast.operators.features import MODEL_FEATURES

RECURSIVE_ALPHAS = (0.1, 1.0, 10.0)
DIRECT_ALPHAS = (30.0, 100.0, 300.0)
DEFAULT_DIRECT_ALPHAS = (10.0, 100.0, 300.0)
TARGET = "target_anom_t_plus_1"

MODEL_SCHEMA = (
    "series STRING, cutoff_ym STRING, cutoff_key INT, n_train BIGINT, use_cols ARRAY<STRING>, "
    "means ARRAY<DOUBLE>, scales ARRAY<DOUBLE>, coef ARRAY<DOUBLE>, intercept DOUBLE, alpha DOUBLE, "
    "cv ARRAY<STRUCT<alpha: DOUBLE, cv_rmse: DOUBLE, chosen: BOOLEAN>>"
)
FORECAST_SCHEMA = (
    "series STRING, year INT, month INT, cutoff_ym STRING, horizon INT, pred_anom DOUBLE, pred_c DOUBLE, "
    "truth_c DOUBLE, model STRING"
)


def with_key(df: DataFrame) -> DataFrame:
    return df.withColumn("k", (F.col("year") * 12 + F.col("month") - 1).cast("int"))


def _features_present(df: DataFrame, feature_list: list[str]) -> list[str]:
    return [c for c in feature_list if c in df.columns]


# ---------------------------------------------------------------------------
# Training tables (declarative)
# ---------------------------------------------------------------------------


def _placed_rows(features: DataFrame, feats: list[str]) -> DataFrame:
    """Feature rows with a target, partitioned by series and numbered from 1 in time order."""
    rows = with_key(features).filter(F.col(TARGET).isNotNull()).select("series", "year", "month", "k", TARGET, *feats)
    return rows.withColumn("position", F.row_number().over(Window.partitionBy("series").orderBy("k")))


def _set_profiles(features: DataFrame, cutoffs: DataFrame, min_rows: int, feats: list[str]) -> DataFrame:
    """Rows and usable columns of every training set: ``series, cutoff_ym, cutoff_key, n_rows, use_cols``."""
    rows = with_key(features).filter(F.col(TARGET).isNotNull()).select("series", "k", *feats)
    c = broadcast_if_small(cutoffs.select("cutoff_ym", "cutoff_key"))
    filled = [F.count(name).alias(f"_n_{name}") for name in feats]
    counts = rows.join(c, rows["k"] <= c["cutoff_key"]).groupBy("series", "cutoff_ym", "cutoff_key").agg(F.count("*").alias("n_rows"), *filled)
    use_cols = F.array_compact(F.array(*[F.when(F.col(f"_n_{name}") == F.col("n_rows"), F.lit(name)) for name in feats]))
    return counts.filter(F.col("n_rows") >= min_rows).select("series", "cutoff_ym", "cutoff_key", "n_rows", use_cols.alias("use_cols"))


def _with_splits(sets: DataFrame) -> DataFrame:
    """Splits of every training set: rows up to ``n_train`` train, those after it up to ``n_used`` validate."""
    s = F.when(F.col("n_rows") >= 100, 3).otherwise(2)
    size = F.floor(F.col("n_rows") / (F.col("_s") + 1)).cast("int")
    split = sets.filter(F.col("n_rows") >= 60).withColumn("_s", s).withColumn("_v", size).withColumn("split", F.explode(F.sequence(F.lit(0), F.col("_s") - 1)))
    n_train = F.col("n_rows") - (F.col("_s") - F.col("split")) * F.col("_v")
    return split.withColumn("n_train", n_train).withColumn("n_used", F.col("n_train") + F.col("_v")).drop("_s", "_v")


def training_sets(features: DataFrame, cutoffs: DataFrame, min_rows: int = 120, feature_list: list[str] | None = None) -> DataFrame:
    """Feature rows each (series, cutoff) model may train on, and the columns it may use.

    Rows are those with ``k <= cutoff_key`` (the row at the cutoff included);
    ``use_cols`` keeps the features with no null among them; groups under
    ``min_rows`` rows give nothing.  Every training set is a prefix of its
    series, so its size and columns are counted first, and the join that
    repeats the rows per cutoff comes last: no repeated row is sorted or
    shuffled.
    """
    feats = _features_present(features, feature_list or MODEL_FEATURES)
    sets = _set_profiles(features, cutoffs, min_rows, feats)
    return _placed_rows(features, feats).join(sets, "series").filter(F.col("position") <= F.col("n_rows")).select(
        "series", "cutoff_ym", "year", "month", F.col(TARGET).alias("target"), "use_cols", *feats, "k", "cutoff_key"
    )


def time_series_splits(features: DataFrame, cutoffs: DataFrame, min_rows: int = 120, feature_list: list[str] | None = None) -> DataFrame:
    """Expanding train / validation splits of every training set.

    For ``n`` rows in time order: none below 60; else ``s = 3`` splits from 100
    rows (2 below), ``v = n // (s + 1)``; split ``i`` validates positions
    ``n - (s - i) v`` to ``n - (s - i) v + v - 1`` and trains on all earlier
    positions.  One row per split and row used.
    """
    feats = _features_present(features, feature_list or MODEL_FEATURES)
    splits = _with_splits(_set_profiles(features, cutoffs, min_rows, feats))
    role = F.when(F.col("position") <= F.col("n_train"), F.lit("train")).otherwise(F.lit("valid"))
    used = _placed_rows(features, []).join(splits, "series").filter(F.col("position") <= F.col("n_used"))
    return used.select("series", "cutoff_ym", "split", "year", "month", role.alias("role"))


def standardize_features(features: DataFrame, cutoffs: DataFrame, min_rows: int = 120, feature_list: list[str] | None = None) -> DataFrame:
    """Centre and scale each usable feature with statistics from a fit's training rows only.

    Fits are the splits plus split -1 (the whole training set).  A zero std
    becomes 1.  One row per row of the fit (training and validation) and
    feature.  Training rows are the first ones of a series, so running means
    and deviations over the series hold the statistics of every fit.
    """
    feats = _features_present(features, feature_list or MODEL_FEATURES)
    sets = _set_profiles(features, cutoffs, min_rows, feats)
    whole = sets.withColumns({"split": F.lit(-1), "n_train": F.col("n_rows"), "n_used": F.col("n_rows")})
    so_far = Window.partitionBy("series").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    rows = _placed_rows(features, feats)

    def running(name: str) -> F.Column:
        value = F.col(name).cast("double")
        return F.struct(F.lit(name).alias("feature"), F.avg(value).over(so_far).alias("mean"), F.stddev_pop(value).over(so_far).alias("sd"))

    stats = rows.select("series", F.col("position").alias("n_train"), F.array(*map(running, feats)).alias("stats"))
    fits = whole.unionByName(_with_splits(sets)).join(stats, ["series", "n_train"]).select(
        "series", "cutoff_ym", "split", "n_used", F.filter("stats", lambda s: F.array_contains("use_cols", s["feature"])).alias("stats")
    )
    values = F.create_map(*[x for name in feats for x in (F.lit(name), F.col(name).cast("double"))])
    long = rows.select("series", "year", "month", "position", values.alias("values")).join(fits, "series").filter(F.col("position") <= F.col("n_used"))
    scale = F.when(F.col("sd") > 0, F.col("sd")).otherwise(F.lit(1.0))
    return long.select("series", "cutoff_ym", "split", "year", "month", "values", F.inline("stats")).select(
        "series", "cutoff_ym", "split", "year", "month", "feature", "mean", scale.alias("scale"),
        ((F.col("values")[F.col("feature")] - F.col("mean")) / scale).alias("value_scaled"),
    )


def direct_training_sets(
    features: DataFrame,
    anomalies_k: DataFrame,
    cutoffs: DataFrame,
    h_start: int = 7,
    h_end: int = 24,
    min_rows: int = 120,
    feature_list: list[str] | None = None,
) -> DataFrame:
    """Training rows of the direct models: per horizon ``h``, feature rows with ``k <= cutoff - h``.

    ``use_cols`` is chosen over those rows before unlabelled rows are dropped;
    the label ``y_target`` is the anomaly ``h`` calendar months later.  Groups
    under ``min_rows`` labelled rows give nothing.

    Everything that decides about a group is known per series: the month from
    which a feature has a null, and for each horizon the month that completes
    ``min_rows`` labels.  So rows are repeated per horizon and cutoff in the last
    step, and no repeated row is sorted or shuffled.
    """
    feats = _features_present(features, feature_list or MODEL_FEATURES)
    horizons = range(h_start, h_end + 1)
    rows = with_key(features).select("series", "k", *feats, F.lit(True).alias("_row"))
    months = anomalies_k.select("series", "k", "anomaly_c").join(rows, ["series", "k"], "left")
    ahead = Window.partitionBy("series").orderBy("k")
    labels = F.array(*[F.max("anomaly_c").over(ahead.rangeBetween(h, h)) for h in horizons])
    labelled = months.withColumn("labels", labels).filter("_row").drop("_row", "anomaly_c")
    so_far = ahead.rowsBetween(Window.unboundedPreceding, 0)
    counts = F.array(*[F.count(F.col("labels")[i]).over(so_far) for i in range(len(horizons))])
    ready = [F.min(F.when(F.col("counts")[i] >= min_rows, F.col("k"))) for i in range(len(horizons))]
    first_null = [F.min(F.when(F.col(c).isNull(), F.col("k"))) for c in feats]
    of_series = labelled.withColumn("counts", counts).groupBy("series").agg(F.array(*ready).alias("ready"), F.array(*first_null).alias("nulls"))
    long = labelled.select("series", "k", "labels").join(of_series, "series").select(
        "series", "k", "nulls", F.inline(F.arrays_zip(F.array(*map(F.lit, horizons)).alias("horizon"), F.col("labels").alias("y_target"), F.col("ready").alias("from")))
    )
    until = F.col("cutoff_key") - F.col("horizon")
    cuts = broadcast_if_small(cutoffs.select("cutoff_ym", "cutoff_key"))
    use_cols = F.array_compact(F.array(*[F.when(F.coalesce(F.col("nulls")[i] > until, F.lit(True)), F.lit(c)) for i, c in enumerate(feats)]))
    return long.filter(F.col("y_target").isNotNull()).join(cuts, (F.col("k") <= until) & (F.col("from") <= until)).select(
        "series", "cutoff_ym", "horizon", key_year("k").alias("year"), key_month("k").alias("month"), "y_target", use_cols.alias("use_cols")
    )


# ---------------------------------------------------------------------------
# Grouped fits
# ---------------------------------------------------------------------------


def _column(table: pa.Table, name: str, order: np.ndarray | None = None) -> np.ndarray:
    """A numeric column as float array with NaN for null, in ``order`` if given."""
    values = table[name].cast(pa.float64()).to_numpy().astype(float)
    return values if order is None else values[order]


def _month_keys(table: pa.Table) -> np.ndarray:
    return table["k"].to_numpy().astype(np.int64)


def _lists(values: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """``values`` cut into lists of the given lengths."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), values)


MODEL_ARROW = pa.schema(
    [
        ("series", pa.string()),
        ("cutoff_ym", pa.string()),
        ("cutoff_key", pa.int32()),
        ("n_train", pa.int64()),
        ("use_cols", pa.list_(pa.string())),
        ("means", pa.list_(pa.float64())),
        ("scales", pa.list_(pa.float64())),
        ("coef", pa.list_(pa.float64())),
        ("intercept", pa.float64()),
        ("alpha", pa.float64()),
        ("cv", pa.list_(pa.struct([("alpha", pa.float64()), ("cv_rmse", pa.float64()), ("chosen", pa.bool_())]))),
    ]
)
FORECAST_ARROW = pa.schema(
    [
        ("series", pa.string()),
        ("year", pa.int32()),
        ("month", pa.int32()),
        ("cutoff_ym", pa.string()),
        ("horizon", pa.int32()),
        ("pred_anom", pa.float64()),
        ("pred_c", pa.float64()),
        ("truth_c", pa.float64()),
        ("model", pa.string()),
    ]
)


def _forecast_table(series: str, cutoff_ym: np.ndarray, month_keys: np.ndarray, horizon: np.ndarray, pred_anom, pred_c, truth_c, label: str) -> pa.Table:
    """Forecasts of one series; NaN becomes null."""
    n = len(month_keys)
    columns = [
        pa.repeat(pa.scalar(series, pa.string()), n),
        pa.array(month_keys // 12, pa.int32()),
        pa.array(month_keys % 12 + 1, pa.int32()),
        pa.array(cutoff_ym, pa.string()),
        pa.array(horizon, pa.int32()),
        *[pa.array(c, pa.float64(), from_pandas=True) for c in (pred_anom, pred_c, truth_c)],
        pa.repeat(pa.scalar(label, pa.string()), n),
    ]
    return pa.Table.from_arrays(columns, schema=FORECAST_ARROW)


def _fit_series(
    rows: pa.Table,
    feats: list[str],
    cutoffs: list[tuple[str, int]],
    alphas: list[float],
    default_alpha: float,
    min_rows: int,
) -> pa.Table:
    rows = rows.filter(pc.is_valid(rows[TARGET]))
    if not rows.num_rows or not cutoffs:
        return MODEL_ARROW.empty_table()
    k = _month_keys(rows)
    order = np.argsort(k, kind="stable")
    x = np.column_stack([_column(rows, c, order) for c in feats])
    m = ridge.prefix_moments(x, _column(rows, TARGET, order))
    keys = np.array([c for _, c in cutoffs])
    n_c = np.searchsorted(k[order], keys, side="right")
    ok = np.nonzero(n_c >= min_rows)[0]
    if ok.size == 0:
        return MODEL_ARROW.empty_table()
    masks = m.first_null[None, :] >= n_c[ok][:, None]
    sel = ridge.select_alphas(m, n_c[ok], masks, list(alphas), default_alpha)
    final = ridge.fit_prefixes(m, n_c[ok], masks, sel.chosen)
    used = masks.sum(axis=1)
    parts = [pa.array(part[sel.tried], from_pandas=True) for part in (sel.alpha, sel.score, sel.best)]
    scores = pa.StructArray.from_arrays(parts, fields=list(MODEL_ARROW.field("cv").type.value_type))
    columns = [
        pa.repeat(rows["series"][0], ok.size),
        pa.array([cutoffs[i][0] for i in ok], pa.string()),
        pa.array(keys[ok], pa.int32()),
        pa.array(n_c[ok], pa.int64()),
        _lists(pa.array(np.array(feats, dtype=object)[np.nonzero(masks)[1]], pa.string()), used),
        *[_lists(pa.array(part[masks], pa.float64()), used) for part in (final.mean, final.scale, final.beta)],
        pa.array(final.intercept, pa.float64()),
        pa.array(sel.chosen, pa.float64()),
        _lists(scores, sel.tried.sum(axis=1)),
    ]
    return pa.Table.from_arrays(columns, schema=MODEL_ARROW)


def fit_models(
    features: DataFrame,
    cutoffs: list[tuple[str, int]],
    alphas: tuple[float, ...] = RECURSIVE_ALPHAS,
    default_alpha: float = 1.0,
    min_rows: int = 120,
    feature_list: list[str] | None = None,
) -> DataFrame:
    """Choose the penalty and fit one ridge per (series, cutoff) on ``target_anom_t_plus_1``.

    ``cutoffs`` is the small list of (cutoff_ym, cutoff_key).  Training rows of
    a cutoff are the series' feature rows with ``k <= cutoff_key``; features
    with a null there are left out; sets under ``min_rows`` give no model.
    Each group is one series.
    """
    feats = _features_present(features, feature_list or MODEL_FEATURES)
    data = with_key(features).select("series", "k", *feats, TARGET)
    cut = [(str(a), int(b)) for a, b in cutoffs]

    def fit(rows: pa.Table) -> pa.Table:
        return _fit_series(rows, feats, cut, list(alphas), default_alpha, min_rows)

    return data.groupBy("series").applyInArrow(fit, MODEL_SCHEMA)


def select_alpha(models: DataFrame) -> DataFrame:
    """Penalty scores per (series, cutoff): mean validation RMSE and the chosen penalty."""
    return models.select("series", "cutoff_ym", F.explode("cv").alias("c")).select(
        "series", "cutoff_ym", F.col("c.alpha").alias("alpha"), F.col("c.cv_rmse").alias("cv_rmse"), F.col("c.chosen").alias("chosen")
    )


def fit_ridge(models: DataFrame) -> DataFrame:
    """The fitted model table: columns, means, scales, coefficients, intercept, penalty, rows."""
    return models.select("series", "cutoff_ym", "use_cols", "means", "scales", "coef", "intercept", "alpha", "n_train")


# ---------------------------------------------------------------------------
# Recursive roll-out
# ---------------------------------------------------------------------------


def _dense_series(obs: pa.Table):
    """Dense per-month arrays of one series: anomaly, normal, value and whether it has a row."""
    if not obs.num_rows:
        return 0, np.zeros(0), np.zeros(0), np.zeros(0), np.zeros(0, dtype=bool)
    k = _month_keys(obs)
    kmin = int(k.min())
    span = int(k.max()) - kmin + 1
    anom = np.full(span, np.nan)
    norm = np.full(span, np.nan)
    temp = np.full(span, np.nan)
    present = np.zeros(span, dtype=bool)
    i = k - kmin
    anom[i] = _column(obs, "anomaly_c")
    norm[i] = _column(obs, "clim_temp_c")
    temp[i] = _column(obs, "temp_c")
    present[i] = True
    return kmin, anom, norm, temp, present


def _take(arr: np.ndarray, idx: np.ndarray, fill) -> np.ndarray:
    ok = (idx >= 0) & (idx < arr.size)
    out = np.full(idx.shape, fill, dtype=arr.dtype if arr.size else type(fill))
    out[ok] = arr[idx[ok]]
    return out


def filled_spans(anom: np.ndarray, kmin: int, cutoff_keys: np.ndarray, length: int) -> np.ndarray:
    """The ``length`` months ending at each cutoff, filled forward then backward inside each span."""
    ks = cutoff_keys[:, None] - np.arange(length - 1, -1, -1)[None, :]
    vals = _take(anom, ks - kmin, np.nan).astype(float)
    return pd.DataFrame(vals).ffill(axis=1).bfill(axis=1).to_numpy(dtype=float)


def _roll_arrays(beta, mean, scale, mask, intercept, ck, hist0, feats, horizons, clip_anom, damping):
    """Vectorised recursion over models; returns (row, horizon, pred_anom) of the steps that ran."""
    n, p = beta.shape
    pos = {f: i for i, f in enumerate(feats)}
    hist_len = hist0.shape[1]
    hist = np.full((n, hist_len + horizons), np.nan)
    hist[:, :hist_len] = hist0
    alive = np.ones(n, dtype=bool)
    damp = min(max(damping, 0.0), 1.0)
    out_r, out_h, out_p = [], [], []
    length = hist_len
    with np.errstate(invalid="ignore", over="ignore"):
        for h in range(1, horizons + 1):
            month = (ck + h) % 12 + 1
            col = {
                "mon_sin": np.sin(2 * np.pi * month / 12),
                "mon_cos": np.cos(2 * np.pi * month / 12),
                "anom_lag1": hist[:, length - 1],
                "anom_lag12": hist[:, length - 12],
                "anom_lag24": hist[:, length - 24],
                "roll_mean_3": hist[:, length - 3 : length].mean(axis=1),
                "roll_std_3": hist[:, length - 3 : length].std(axis=1),
                "roll_mean_12": hist[:, length - 12 : length].mean(axis=1),
            }
            x = np.empty((n, p))
            for f, j in pos.items():
                x[:, j] = col[f]
            alive &= ~(np.isnan(x) & mask).any(axis=1)
            z = np.where(mask, (x - mean) / scale, 0.0)
            pred = intercept + (beta * z).sum(axis=1)
            if clip_anom > 0:
                pred = np.clip(pred, -clip_anom, clip_anom)
            alive &= np.isfinite(pred)
            idx = np.nonzero(alive)[0]
            out_r.append(idx)
            out_h.append(np.full(idx.size, h))
            out_p.append(pred[idx])
            hist[:, length] = np.where(alive, damp * pred, np.nan)
            length += 1
            if not alive.any():
                break
    return np.concatenate(out_r), np.concatenate(out_h), np.concatenate(out_p)


def _roll_series(
    fitted: pa.Table, rows: pa.Table, feats: list[str], horizons: int, length: int, clip_anom: float, damping: float, label: str
) -> pa.Table:
    if not fitted.num_rows:
        return FORECAST_ARROW.empty_table()
    n, p = fitted.num_rows, len(feats)
    beta, mean, scale = np.zeros((n, p)), np.zeros((n, p)), np.ones((n, p))
    mask = np.zeros((n, p), dtype=bool)
    names = fitted["use_cols"].combine_chunks()
    at = np.repeat(np.arange(n), pc.list_value_length(names).to_numpy()), pc.index_in(names.flatten(), value_set=pa.array(feats)).to_numpy()
    mask[at] = True
    for part, column in ((mean, "means"), (scale, "scales"), (beta, "coef")):
        part[at] = fitted[column].combine_chunks().flatten().to_numpy()
    ck = fitted["cutoff_key"].to_numpy().astype(np.int64)
    kmin, anom, norm, temp, present = _dense_series(rows)
    clim_by_month = np.full(13, np.nan)
    for normal in fitted["normals"][0].as_py() or []:
        clim_by_month[normal["month"]] = np.nan if normal["clim_temp_c"] is None else normal["clim_temp_c"]
    hist0 = filled_spans(anom, kmin, ck, length)
    r, h, pa_ = _roll_arrays(beta, mean, scale, mask, _column(fitted, "intercept"), ck, hist0, feats, horizons, clip_anom, damping)
    tk = ck[r] + h
    there = _take(present, tk - kmin, False).astype(bool)
    norm_t = np.where(there, _take(norm, tk - kmin, np.nan), clim_by_month[tk % 12 + 1])
    truth = np.where(there, _take(temp, tk - kmin, np.nan), np.nan)
    cutoff_ym = fitted["cutoff_ym"].to_numpy()[r]
    return _forecast_table(fitted["series"][0].as_py(), cutoff_ym, tk, h, pa_, norm_t + pa_, truth, label)


def roll_forward(
    models: DataFrame,
    anomalies_k: DataFrame,
    climatology: DataFrame,
    horizons: int = 60,
    clip_anom: float = 0.0,
    damping: float = 1.0,
    label: str = "ridge",
    length: int = 60,
    feature_list: list[str] | None = None,
) -> DataFrame:
    """Predict horizons 1..``horizons`` for each model, feeding predictions back as history.

    The history of a model is the ``length`` calendar months ending at its
    cutoff, filled forward then backward inside that span.  Features of each
    step come from the history: calendar terms of the target month, lags 1, 12
    and 24, mean and population std of the last 3 values and mean of the last
    12.  A model stops at the first step where a feature it uses is null.
    ``clip_anom > 0`` clips predictions (output and feedback); ``damping``
    scales only the value fed back.  ``pred_c`` adds the target month's normal:
    the target row's when the series has that row, else the series' normal for
    that calendar month; ``truth_c`` is the target row's value.

    Models, with the few normals of their series, and anomaly rows are co-grouped by
    series, so each task holds one series (its models and at most one row per month); spans and
    targets are array lookups and the recursion is vectorised over the
    series' cutoffs.
    """
    feats = list(feature_list or MODEL_FEATURES)
    normals = climatology.groupBy("series").agg(F.collect_list(F.struct("month", "clim_temp_c")).alias("normals"))
    m = models.select("series", "cutoff_ym", "cutoff_key", "use_cols", "means", "scales", "coef", "intercept").join(normals, "series", "left")
    a = anomalies_k.select("series", "k", "anomaly_c", "clim_temp_c", "temp_c")

    def run(fitted: pa.Table, rows: pa.Table) -> pa.Table:
        return _roll_series(fitted, rows, feats, horizons, length, clip_anom, damping, label)

    return m.groupBy("series").cogroup(a.groupBy("series")).applyInArrow(run, FORECAST_SCHEMA)


# ---------------------------------------------------------------------------
# Direct models
# ---------------------------------------------------------------------------


def _direct_series(
    rows: pa.Table,
    anomalies: pa.Table,
    feats: list[str],
    cutoffs: list[tuple[str, int]],
    h_start: int,
    h_end: int,
    alphas: list[float],
    min_rows: int,
    label: str,
) -> pa.Table:
    if not rows.num_rows or not anomalies.num_rows or not cutoffs or h_end < h_start:
        return FORECAST_ARROW.empty_table()
    fk, ak = _month_keys(rows), _month_keys(anomalies)
    f_order, a_order = np.argsort(fk, kind="stable"), np.argsort(ak, kind="stable")
    fk, ak = fk[f_order], ak[a_order]
    x = np.column_stack([_column(rows, c, f_order) for c in feats])
    a_anom, a_clim, a_temp = (_column(anomalies, c, a_order) for c in ("anomaly_c", "clim_temp_c", "temp_c"))
    null = np.isnan(x)
    first_null_all = np.where(null.any(axis=0), null.argmax(axis=0), len(fk))
    keys = np.array([c for _, c in cutoffs], dtype=np.int64)
    names = np.array([name for name, _ in cutoffs], dtype=object)

    def lookup(kk: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        i = np.searchsorted(ak, kk)
        i_c = np.minimum(i, len(ak) - 1)
        hit = (i < len(ak)) & (ak[i_c] == kk)
        return hit, i_c

    # feature row exactly at each cutoff
    fi = np.searchsorted(fk, keys)
    fi_c = np.minimum(fi, len(fk) - 1)
    at_cut = (fi < len(fk)) & (fk[fi_c] == keys)
    out = []
    for h in range(h_start, h_end + 1):
        hit, idx = lookup(fk + h)
        y = np.where(hit, a_anom[idx], np.nan)
        lab = ~np.isnan(y)
        if lab.sum() < min_rows:
            continue
        kv = fk[lab]
        m = ridge.prefix_moments(x[lab], y[lab])
        n_all = np.searchsorted(fk, keys - h, side="right")
        n_lab = np.searchsorted(kv, keys - h, side="right")
        tgt_hit, tgt_i = lookup(keys + h)
        ok = np.nonzero((n_lab >= min_rows) & at_cut & tgt_hit)[0]
        if ok.size == 0:
            continue
        masks = first_null_all[None, :] >= n_all[ok][:, None]
        xc = x[fi_c[ok]]
        complete = ~(np.isnan(xc) & masks).any(axis=1)
        ok, masks, xc = ok[complete], masks[complete], xc[complete]
        if ok.size == 0:
            continue
        sel = ridge.select_alphas(m, n_lab[ok], masks, list(alphas), float(alphas[0]))
        fits = ridge.fit_prefixes(m, n_lab[ok], masks, sel.chosen)
        z = np.where(masks, (xc - fits.mean) / fits.scale, 0.0)
        pred = fits.intercept + (fits.beta * z).sum(axis=1)
        ti = tgt_i[ok]
        out.append((names[ok], keys[ok] + h, np.full(ok.size, h), pred, a_clim[ti] + pred, a_temp[ti]))
    if not out:
        return FORECAST_ARROW.empty_table()
    return _forecast_table(rows["series"][0].as_py(), *map(np.concatenate, zip(*out)), label)


def forecast_direct(
    features: DataFrame,
    anomalies_k: DataFrame,
    cutoffs: list[tuple[str, int]],
    h_start: int = 7,
    h_end: int = 24,
    alphas: tuple[float, ...] = DIRECT_ALPHAS,
    min_rows: int = 120,
    label: str = "ridge_direct",
    feature_list: list[str] | None = None,
) -> DataFrame:
    """One ridge per (series, cutoff, horizon) applied to the feature row at the cutoff.

    Training rows for horizon ``h`` are feature rows with ``k <= cutoff - h``,
    labelled with the anomaly ``h`` calendar months later (unlabelled rows
    dropped after the columns are chosen).  A forecast needs a complete feature
    row at the cutoff and an observed target row.  Features and anomalies are
    co-grouped by series, so each task holds one series.
    """
    feats = _features_present(features, feature_list or MODEL_FEATURES)
    al = list(alphas) if alphas else list(DEFAULT_DIRECT_ALPHAS)
    f = with_key(features).select("series", "k", *feats)
    # A new name, as features made from the same anomalies have the same column.
    a = anomalies_k.select(F.col("series").alias("series"), "k", "anomaly_c", "clim_temp_c", "temp_c")
    cut = [(str(c), int(k)) for c, k in cutoffs]

    def fit(rows: pa.Table, anomalies: pa.Table) -> pa.Table:
        return _direct_series(rows, anomalies, feats, cut, h_start, h_end, al, min_rows, label)

    return f.groupBy("series").cogroup(a.groupBy("series")).applyInArrow(fit, FORECAST_SCHEMA)
