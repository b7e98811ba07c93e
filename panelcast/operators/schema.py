"""Schema checks, column mapping and the clean monthly panel."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.months import midmonth_date
from panelcast.functions.numeric import clean_value

PANEL_COLUMNS = ["series", "country", "year", "month", "date", "temp_c"]
ANOMALY_COLUMNS = ["series", "year", "month", "temp_c", "clim_temp_c", "anomaly_c"]
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def require_columns(df: DataFrame, required: Iterable[str], what: str = "input") -> DataFrame:
    """Raise ``ValueError`` naming the missing columns; return ``df`` otherwise."""
    have = set(df.columns)
    missing = [c for c in required if c not in have]
    if missing:
        raise ValueError(f"{what} lacks required columns {missing}; it has {sorted(have)}")
    return df


def adapt_schema(df: DataFrame, mapping: Mapping[str, str], required: list[str] | None = None) -> DataFrame:
    """Copy a source column to each *missing* required column named in ``mapping``.

    ``mapping`` is ``{required_name: source_name}``.  Columns already present are
    kept as they are.  The required columns come first, in order, followed by the
    remaining columns.
    """
    required = required or ANOMALY_COLUMNS
    out = df
    for dst, src in mapping.items():
        if dst not in out.columns and src in out.columns:
            out = out.withColumn(dst, F.col(src))
    require_columns(out, required, "anomalies")
    rest = [c for c in out.columns if c not in required]
    return out.select(*required, *rest)


def date_fields(raw: DataFrame) -> DataFrame:
    """Resolve ``year`` and ``month`` from ``date`` and add ``_ok`` (the row is usable).

    ``year``/``month`` come from ``date`` when it is a valid ISO ``yyyy-MM-dd``
    date and from the ``year``/``month`` columns when ``date`` is null; a
    present but invalid date, a null year or a month outside 1..12 makes the
    row unusable.  All three are computed in one projection, where generated
    code evaluates the date parse once.
    """
    d = F.col("date")
    parsed = F.when(d.rlike(ISO_DATE), F.try_to_date(d, "yyyy-MM-dd"))
    year = F.when(d.isNull(), F.col("year")).otherwise(F.year(parsed)).cast("int")
    month = F.when(d.isNull(), F.col("month")).otherwise(F.month(parsed)).cast("int")
    ok = (d.isNull() | parsed.isNotNull()) & year.isNotNull() & month.between(1, 12)
    return raw.withColumns({"year": year, "month": month, "_ok": F.coalesce(ok, F.lit(False))})


def clean_dates(raw: DataFrame) -> DataFrame:
    """The usable rows of :func:`date_fields`."""
    return date_fields(raw).filter(F.col("_ok")).drop("_ok")


def conform_monthly(raw: DataFrame, sentinel: float = -999.0, buckets: int | None = None) -> DataFrame:
    """One clean row per series and calendar month from loaded readings.

    * ``year``/``month`` come from ``date`` when it is a valid ISO ``yyyy-MM-dd``
      date, and from the ``year``/``month`` columns when ``date`` is null.  A
      present but invalid date, a null year or a month outside 1..12 drops the row.
    * NaN and the ``sentinel`` become null; null-valued rows are kept.
    * Per (series, year, month) the latest ``loaded_at`` wins; at equal load time
      a non-null value beats null, then the larger value wins.  Exact repeats
      collapse.

    Rows are dealt out by series and year before they are compared, so repeated
    loads of one series never gather in one task, and no row is sorted before the
    shuffle, where a task may hold far more rows than fit its memory.  After it a
    series holds at most one row per calendar month, which bounds every later
    per-series window.  With ``buckets``, rows are dealt out by series into so many
    parts instead, for a panel that is kept by series; all loads of a series then
    meet in one task.  Unusable rows are dropped after the aggregate, on an
    aggregate output, so the date parse is not copied into a pushed-down filter.
    (A group never mixes usable and unusable rows: those have a null year or a
    month outside 1..12.)
    """
    require_columns(raw, ["series", "country", "date", "year", "month", "temp_c", "loaded_at"], "monthly readings")
    rows = date_fields(raw).select(
        "series",
        "country",
        "loaded_at",
        "year",
        "month",
        "_ok",
        clean_value("temp_c", sentinel).alias("temp_c"),
    )
    best = F.max(
        F.struct(
            F.col("loaded_at").alias("loaded_at"),
            F.col("temp_c").isNotNull().alias("has_value"),
            F.col("temp_c").alias("temp_c"),
            F.col("country").alias("country"),
        )
    )
    dealt = rows.repartition(buckets, "series") if buckets else rows.repartition("series", "year")
    return (
        dealt.groupBy("series", "year", "month")
        .agg(best.alias("w"), F.max("_ok").alias("_ok"))
        .filter(F.col("_ok"))
        .select(
            "series",
            F.col("w.country").alias("country"),
            "year",
            "month",
            midmonth_date("year", "month").alias("date"),
            F.col("w.temp_c").alias("temp_c"),
        )
    )


def clean_monthly(df: DataFrame, key: str = "series") -> DataFrame:
    """Lenient loader form: a ``date`` column, when present, overrides year and month.

    A date that does not parse drops the row, as does a missing year, month or
    value.  Without ``date``, ``year`` and ``month`` are required and cast.
    Returns ``key, year, month, temp_c``.
    """
    if "date" in df.columns:
        d = F.coalesce(F.col("date").cast("string"), F.lit(""))
        parsed = F.coalesce(F.try_to_date(d, "yyyy-MM-dd"), F.try_to_date(d, "yyyy-MM-dd HH:mm:ss"))
        year, month = F.year(parsed), F.month(parsed)
    else:
        require_columns(df, ["year", "month"], "monthly table")
        year, month = F.col("year").try_cast("int"), F.col("month").try_cast("int")
    require_columns(df, [key, "temp_c"], "monthly table")
    out = df.select(
        F.col(key).alias(key),
        year.cast("int").alias("year"),
        month.cast("int").alias("month"),
        clean_value(F.col("temp_c").try_cast("double"), None).alias("temp_c"),
    )
    return out.dropna(subset=["year", "month", "temp_c"])
