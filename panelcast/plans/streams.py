"""Streaming jobs: readings arrive as files and keyed tables stay current across restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import merge
from panelcast.plans.run import PanelRun
from panelcast.plans.stages import run_of
from panelcast.streaming import readings as rs

SOURCE_TABLE = "monthly_obs"


def _paths(run: PanelRun, name: str) -> tuple[str, str, str]:
    if not run.workspace.enabled:
        raise ValueError("Streaming jobs need a checkpoint: set spark.checkpoint.dir or panelcast.output.dir on the session")
    root = run.workspace.path(f"streams/{name}")
    return f"{root}/table", f"{root}/checkpoint", f"{root}/derived"


def _source(run: PanelRun) -> tuple[str, str]:
    """Folder and file names of the readings: a folder of their own, or one file beside other tables."""
    table = run.spark._jvm.org.apache.hadoop.fs.Path(f"{run.base_dir}/{SOURCE_TABLE}.parquet")
    files = table.getFileSystem(run.spark._jsc.hadoopConfiguration())
    return (table.toString(), "*") if files.getFileStatus(table).isDirectory() else (run.base_dir, table.getName())


def _run(spark: SparkSession, base_dir: str, name: str, derived_build=None, scope=None) -> tuple[str, str]:
    run = run_of(spark, base_dir)
    table_dir, cp_dir, derived_dir = _paths(run, name)
    schema = run.input(SOURCE_TABLE).schema
    folder, names = _source(run)
    stream = rs.read_readings_stream(spark, folder, schema, file_glob=names)
    derived = [(derived_dir, derived_build, scope)] if derived_build else None
    rs.start_keyed_readings(stream, table_dir, cp_dir, derived).awaitTermination()
    return table_dir, derived_dir


def stream_monthly_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest reading per series and month, kept by a restartable stream over the loaded readings."""
    table_dir, _ = _run(spark, base_dir, "readings")
    return merge.as_panel(rs.keyed_table(spark, table_dir))


def stream_outlier_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outlier flags kept current while readings stream in; touched series are re-flagged whole."""
    _, derived = _run(spark, base_dir, "flags", rs.flags_for, ["series"])
    return rs.current_flags(spark, derived)


def stream_annual_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Annual means kept current while readings stream in, revisions included."""
    _, derived = _run(spark, base_dir, "annual", rs.annual_for, ["series", "year"])
    return rs.current_annual(spark, derived)
