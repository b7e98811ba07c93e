"""Model features built from monthly anomalies."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.calendar import month_cos, month_sin
from panelcast.functions.months import month_key
from panelcast.operators.schema import ANOMALY_COLUMNS, adapt_schema, require_columns


def series_order() -> Window:
    """Rows of a series in (year, month) order."""
    return Window.partitionBy("series").orderBy("year", "month")


MODEL_FEATURES = [
    "mon_sin",
    "mon_cos",
    "anom_lag1",
    "anom_lag12",
    "roll_mean_3",
    "roll_std_3",
    "anom_lag24",
    "roll_mean_12",
]

FEATURE_COLUMNS = ANOMALY_COLUMNS + [
    "mon_sin",
    "mon_cos",
    "anom_lag1",
    "anom_lag12",
    "anom_lag24",
    "roll_mean_3",
    "roll_std_3",
    "roll_mean_12",
    "trend_k_norm",
    "recent_trend_36",
    "target_anom_t_plus_1",
]

REQUIRED_FOR_MODEL = ["anom_lag1", "anom_lag12", "roll_mean_3", "roll_std_3", "target_anom_t_plus_1"]


def calendar_features(panel: DataFrame) -> DataFrame:
    """Add ``mon_sin`` and ``mon_cos`` of the calendar month."""
    return panel.withColumns({"mon_sin": month_sin("month"), "mon_cos": month_cos("month")})


def _frame(lo: int, hi: int):
    return series_order().rowsBetween(lo, hi)


def _full_mean(col: str, n: int) -> F.Column:
    """Mean of the previous ``n`` rows, null unless all ``n`` are non-null."""
    w = _frame(-n, -1)
    return F.when(F.count(col).over(w) == n, F.avg(col).over(w))


def lag_features(df: DataFrame, value: str = "anomaly_c", lags: tuple[int, ...] = (1, 12, 24)) -> DataFrame:
    """``anom_lag<n>``: the value ``n`` rows back in the series (rows, not calendar months)."""
    return df.withColumns({f"anom_lag{n}": F.lag(value, n).over(series_order()) for n in lags})


def rolling_features(df: DataFrame, value: str = "anomaly_c") -> DataFrame:
    """Mean and population std of the previous 3 rows, mean of the previous 12.

    Each is null unless every value of its frame is there; the current row is
    not in the frame.
    """
    w3 = _frame(-3, -1)
    return df.withColumns(
        {
            "roll_mean_3": _full_mean(value, 3),
            "roll_std_3": F.when(F.count(value).over(w3) == 3, F.stddev_pop(value).over(w3)),
            "roll_mean_12": _full_mean(value, 12),
        }
    )


def recent_trend(df: DataFrame, value: str = "anomaly_c", span: int = 36, min_values: int = 12) -> DataFrame:
    """Mean of the previous ``span`` rows minus the mean of the ``span`` before them.

    Each mean needs at least ``min_values`` non-null values.
    """
    near, far = _frame(-span, -1), _frame(-2 * span, -span - 1)
    trend = F.when(
        (F.count(value).over(near) >= min_values) & (F.count(value).over(far) >= min_values),
        F.avg(value).over(near) - F.avg(value).over(far),
    )
    return df.withColumn(f"recent_trend_{span}", trend)


def centered_time_index(df: DataFrame, scale: float = 120.0, mean_of: DataFrame | None = None) -> DataFrame:
    """``trend_k_norm = (k - mean k) / scale`` with the mean over the whole input.

    The mean is a one-row aggregate joined back by broadcast, not an
    unpartitioned window, so the rows stay where they are.  ``mean_of`` names
    the table to average when ``df`` is a repartitioned copy of it, so the
    average reads the source (partial sums per task) instead of shuffling it.
    """
    k = month_key("year", "month")
    mean_k = (mean_of if mean_of is not None else df).agg(F.avg(k.cast("double")).alias("_mean_k"))
    return df.crossJoin(F.broadcast(mean_k)).withColumn("trend_k_norm", (k - F.col("_mean_k")) / scale).drop("_mean_k")


def next_month_target(df: DataFrame, value: str = "anomaly_c") -> DataFrame:
    """``target_anom_t_plus_1``: the next row's value in the series."""
    return df.withColumn("target_anom_t_plus_1", F.lead(value, 1).over(series_order()))


def feature_table(anomalies: DataFrame, mapping: Mapping[str, str] | None = None, drop_incomplete: bool = True) -> DataFrame:
    """Calendar terms, row lags, rolling statistics, trend terms and the next-month target.

    Composes :func:`calendar_features`, :func:`lag_features`,
    :func:`rolling_features`, :func:`centered_time_index`,
    :func:`recent_trend` and :func:`next_month_target`.  All lags and frames
    count rows of a series in (year, month) order, not calendar months.  Every
    window has the same partition and order keys, so Spark plans one exchange
    and one sort for all of them.

    With ``drop_incomplete``, rows lacking ``anom_lag1``, ``anom_lag12``,
    ``roll_mean_3``, ``roll_std_3`` or the target are dropped (warm-up rows and
    each series' last row).
    """
    df = adapt_schema(anomalies, mapping or {})
    require_columns(df, ANOMALY_COLUMNS, "anomalies")
    base = df.select(*ANOMALY_COLUMNS)
    out = centered_time_index(base)
    out = next_month_target(recent_trend(rolling_features(lag_features(calendar_features(out)))))
    if drop_incomplete:
        out = out.dropna(subset=REQUIRED_FOR_MODEL)
    return out.select(*FEATURE_COLUMNS)
