"""A run over one folder of input tables.

A :class:`PanelRun` reads the input tables of one folder, builds each stage
(clean panel, anomalies, features, ...) at most once, writes it to the
workspace and hands the written table to later stages.  Jobs ask the run for
the stages they need, so running several jobs in one session shares the
upstream work the way a scheduled pipeline shares its intermediate tables.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from panelcast.plans.workspace import Workspace
from panelcast.sources.tables import read_input

#: About so many readings share a bucket; a task sorts them in memory.
BUCKET_READINGS = 500_000


def input_state(spark: SparkSession, base_dir: str) -> tuple:
    """Name, change time, size and file count of each input table, so that new data starts a new run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(base_dir)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    tables = []
    for table in files.listStatus(folder):
        content = files.getContentSummary(table.getPath())
        tables.append((table.getPath().getName(), table.getModificationTime(), content.getLength(), content.getFileCount()))
    return tuple(sorted(tables))


class PanelRun:
    _runs: dict[tuple, "PanelRun"] = {}

    def __init__(self, spark: SparkSession, base_dir: str, workspace: Workspace | None = None):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")
        self.workspace = workspace or Workspace(spark)
        self._stages: dict[str, DataFrame] = {}
        self._totals: dict[str, dict] = {}
        self._buckets: int | None = None

    @classmethod
    def get(cls, spark: SparkSession, base_dir: str) -> "PanelRun":
        key = (id(spark), base_dir.rstrip("/"), input_state(spark, base_dir))
        run = cls._runs.get(key)
        if run is None:
            run = cls(spark, base_dir)
            cls._runs[key] = run
        return run

    @classmethod
    def reset(cls) -> None:
        """Forget all runs, so the next job rebuilds its stages from the inputs."""
        cls._runs.clear()

    def input(self, name: str) -> DataFrame:
        return read_input(self.spark, self.base_dir, name)

    def stage(
        self,
        name: str,
        build: Callable[[], DataFrame],
        write: bool = True,
        sort_within: list[str] | None = None,
        partition_by: list[str] | None = None,
        totals: dict[str, Column] | None = None,
        by_series: bool = False,
    ) -> DataFrame:
        """Build stage ``name`` once; when ``write``, write it and return the written table.

        ``totals`` are sums over the stage's rows that are taken while it is written.
        With ``by_series``, the rows of a series are kept together, so that later
        stages work on whole series without a shuffle.
        """
        df = self._stages.get(name)
        if df is None:
            df = build()
            if write:
                seen = Observation()
                if totals:
                    df = df.observe(seen, *[total.alias(label) for label, total in totals.items()])
                buckets = (self.series_buckets(), "series") if by_series else None
                df = self.workspace.write(df, name, partition_by=partition_by, sort_within=sort_within, buckets=buckets)
                self._totals[name] = seen.get if totals else {}
            self._stages[name] = df
        return df

    def series_buckets(self) -> int:
        """Number of buckets for tables kept by series; it grows with the readings."""
        if self._buckets is None:
            readings = self.input("monthly_obs").count()
            self._buckets = max(self.spark.sparkContext.defaultParallelism, math.ceil(readings / BUCKET_READINGS))
        return self._buckets

    def totals(self, name: str) -> dict:
        """The totals of a stage that was written."""
        return self._totals[name]
