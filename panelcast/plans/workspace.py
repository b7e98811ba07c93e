"""Where jobs write their tables.

Stage tables (the clean panel, anomalies, features, model tables, forecasts)
are written as Parquet into a shared folder and read back.  That cuts the
lineage, so a lost executor only recomputes from the last written table, and
the read-back scan keeps column pruning and filter pushdown for later stages.

The folder is the cluster's checkpoint folder (``spark.checkpoint.dir``, or the
SparkContext's checkpoint directory), unless ``panelcast.output.dir`` names one.
The library never invents a machine-local folder: without either setting, a
job that writes raises an error.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "panelcast.output.dir"

def shared_root(spark: SparkSession) -> str | None:
    """The shared folder named by the session's settings."""
    conf = spark.conf
    out = conf.get(OUTPUT_DIR_CONF, None)
    if out:
        return out
    try:
        cp = spark.sparkContext.getCheckpointDir()
    except Exception:
        cp = None
    if cp:
        return cp
    return conf.get("spark.checkpoint.dir", None) or None


class Workspace:
    """A run-specific folder under the shared root, with Parquet and CSV writers."""

    def __init__(self, spark: SparkSession, root: str | None = None, run_id: str | None = None):
        self.spark = spark
        base = root or shared_root(spark)
        self.run_id = run_id or uuid.uuid4().hex[:12]
        self.root = f"{base.rstrip('/')}/panelcast-runs/{self.run_id}" if base else None
        self._writes: Counter[str] = Counter()

    @property
    def enabled(self) -> bool:
        return self.root is not None

    def path(self, name: str) -> str:
        if self.root is None:
            raise ValueError(f"No shared folder configured; set spark.checkpoint.dir or {OUTPUT_DIR_CONF}")
        return f"{self.root}/{name}"

    def new_path(self, name: str) -> str:
        """A path for ``name`` that no earlier write has, as tables returned before may still read theirs."""
        self._writes[name] += 1
        return self.path(name if self._writes[name] == 1 else f"{name}-{self._writes[name]}")

    def write(
        self,
        df: DataFrame,
        name: str,
        partition_by: list[str] | None = None,
        sort_within: list[str] | None = None,
        buckets: tuple[int, str] | None = None,
    ) -> DataFrame:
        """Write ``df`` as Parquet under ``name`` and return the table read back.

        ``buckets`` is a number and a column: rows with the same value share one of so
        many buckets, and jobs that group or join by this column need not shuffle
        the table again.
        """
        target = self.new_path(name)
        if buckets:
            table = re.sub(r"\W", "_", f"panelcast_{self.run_id}_{target.rsplit('/', 1)[-1]}")
            writer = df.repartition(*buckets).write.mode("overwrite").option("compression", "zstd").option("path", target)
            writer.bucketBy(*buckets).sortBy(*(sort_within or [buckets[1]])).saveAsTable(table)
            return self.spark.table(table)
        out = df.sortWithinPartitions(*sort_within) if sort_within else df
        writer = out.write.mode("overwrite").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        return self.spark.read.parquet(target)

    def write_json(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as JSON lines under ``name`` and return the rows read back."""
        target = self.new_path(name)
        df.write.json(target)
        return self.spark.read.schema(df.schema).json(target)
