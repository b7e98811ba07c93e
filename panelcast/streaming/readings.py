"""Monthly readings as a stream: a keyed latest-value table and tables derived from it.

Per (series, year, month) the winning reading is kept: latest load, then a value
over null, then the larger value.  Each micro-batch is brought down to its own
winners, and ``foreachBatch`` writes them under the batch id, so a batch replayed
after a failure overwrites its own output and nothing is doubled.  The current
table is the winner of every key over the last snapshot and the writes since, so
a late row (older load) never wins.  All readings are kept in these files and none
in the memory of the executors, whatever the number of keys.  The checkpoint holds
the source offsets, so a stop and restart continues where it stopped.

Derived tables are kept current the same way: after each batch the series (or
series-years) it touched are recomputed from the keyed table and written under
the batch id; the current table takes, per series (or series-year), the
version of the latest batch.  A recomputation covers one series at most, so its
cost is bounded by the series length, not the panel size.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from panelcast.operators import merge
from panelcast.operators.quality import flag_outliers
from panelcast.streaming.update_log import UpdateLog


def read_readings_stream(spark: SparkSession, folder: str, schema: StructType, file_glob: str = "*.parquet", max_files: int | None = None) -> DataFrame:
    """Readings arriving as Parquet files in ``folder`` (optionally a few files per micro-batch)."""
    r = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return r.parquet(folder)


def readings_log(spark: SparkSession, table_dir: str, every: int = 10) -> UpdateLog:
    """The stored updates of the keyed table, with a snapshot after ``every`` batches."""
    return UpdateLog(spark, table_dir, lambda rows: merge.latest_per_key(rows.drop("batch_id")), every)


def derived_log(spark: SparkSession, folder: str, scope: list[str], every: int = 10) -> UpdateLog:
    """The stored updates of a derived table, each of which replaces whole ``scope`` groups."""
    return UpdateLog(spark, folder, lambda rows: latest_version(rows, scope), every)


def keyed_table(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The current keyed table, or None before the first batch."""
    return readings_log(spark, table_dir).read()


def latest_version(log: DataFrame, by: list[str]) -> DataFrame:
    """Rows of the latest batch that wrote each group ``by``."""
    w = Window.partitionBy(*by)
    return log.withColumn("_last", F.max("batch_id").over(w)).filter(F.col("batch_id") == F.col("_last")).drop("_last", "batch_id")


def start_keyed_readings(
    readings: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    derived: list[tuple[str, Callable[[DataFrame, DataFrame], DataFrame], list[str]]] | None = None,
    available_now: bool = True,
    snapshot_every: int = 10,
) -> StreamingQuery:
    """Start the stream that keeps the latest reading per key in ``table_dir``.

    ``derived`` lists ``(folder, build, scope)``: after each batch,
    ``build(keyed_rows_of_touched_scope, touched_keys)`` is recomputed for the
    touched ``scope`` groups and written to ``folder``.  All tables are
    summed up in a snapshot after ``snapshot_every`` batches, so that no batch
    reads more than that many updates.
    """
    spark = readings.sparkSession
    table = readings_log(spark, table_dir, snapshot_every)

    def write_batch(arrived: DataFrame, batch_id: int) -> None:
        changed = table.write(merge.latest_per_key(arrived), batch_id)
        for folder, build, scope in derived or []:
            touched = changed.select(*scope).distinct()
            rows = table.read().join(touched, scope, "left_semi")
            derived_log(spark, folder, scope, snapshot_every).write(build(rows, touched), batch_id)

    writer = merge.clean_rows(readings).writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def flags_for(rows: DataFrame, touched: DataFrame) -> DataFrame:
    """Outlier flags of the touched series, recomputed over each whole series."""
    return flag_outliers(merge.as_panel(rows).repartition("series"))


def annual_for(rows: DataFrame, touched: DataFrame) -> DataFrame:
    """Annual means of the touched series-years, with a tombstone for years that fell under 10 months."""
    yearly = rows.groupBy("series", "year").agg(F.count("temp_c").alias("n_months"), F.avg("temp_c").alias("temp_c"))
    return touched.join(yearly, ["series", "year"], "left").select(
        "series", "year", F.coalesce("n_months", F.lit(0)).cast("bigint").alias("n_months"), "temp_c"
    )


def current_flags(spark: SparkSession, folder: str) -> DataFrame:
    return derived_log(spark, folder, ["series"]).read()


def current_annual(spark: SparkSession, folder: str, min_months: int = 10) -> DataFrame:
    t = derived_log(spark, folder, ["series", "year"]).read()
    return t.filter(F.col("n_months") >= min_months).select("series", "year", "n_months", "temp_c")
