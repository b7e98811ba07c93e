"""Table reader and writer chosen by file suffix.

``.csv`` (with a header), ``.parquet`` and ``.feather`` are understood; any
other suffix is an error, so a typo never silently writes the wrong format.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: Stands for null in CSV files, so that empty text stays text; fields without any character are null as well.
CSV_NULL = "\\N"
SUFFIXES = (".csv", ".parquet", ".feather")


def table_format(path: str) -> str:
    """The format named by a path's suffix (case-insensitive)."""
    low = path.rstrip("/").lower()
    for suffix in SUFFIXES:
        if low.endswith(suffix):
            return suffix[1:]
    raise ValueError(f"Unsupported table suffix for {path!r}; use one of {', '.join(SUFFIXES)}")


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a CSV (header, typed by ``schema`` or inferred), Parquet or Feather table."""
    fmt = table_format(path)
    if fmt == "csv":
        reader = spark.read.option("header", True).option("nullValue", CSV_NULL)
        reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
        return reader.csv(path)
    if fmt == "parquet":
        return spark.read.parquet(path)
    from panelcast.sources.feather import read_feather

    return read_feather(spark, path, schema)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write CSV with a header, or Parquet, chosen by the suffix of ``path``."""
    fmt = table_format(path)
    if fmt == "csv":
        exact = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "nullValue": CSV_NULL}
        df.write.mode(mode).options(**exact).csv(path)
    elif fmt == "parquet":
        df.write.mode(mode).parquet(path)
    else:
        raise ValueError(f"Writing {fmt!r} tables is not supported; use .csv or .parquet")


def read_input(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def write_per_series(df: DataFrame, path: str, key: str = "series", order: tuple[str, ...] = ("year", "month")) -> None:
    """Write one folder per series (``<key>=<value>``), rows sorted in time order within each.

    The rows are shuffled by the key first, so each series is written by one
    task as one file.  With very many series prefer :func:`write_table`: a
    folder per key means as many small files.
    """
    (
        df.repartition(key)
        .sortWithinPartitions(key, *[c for c in order if c in df.columns])
        .write.mode("overwrite")
        .partitionBy(key)
        .parquet(path)
    )
