"""Tables that a stream keeps current: updates per batch, and now and then a snapshot of what they come to."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class UpdateLog:
    """The updates that batches write below ``folder``, read from the last snapshot on.

    ``current`` makes the table's rows of a snapshot and later updates; rows have
    the ``batch_id`` that wrote them, and ``current`` returns them without it.  An
    update holds no row that another one of its own replaces, so a single update
    or snapshot is the table as it stands.
    Once ``every`` updates have followed a snapshot, the next one is written, so a
    reader opens ``every`` folders at most, however long the stream has run.  A
    batch that runs again after a failure replaces its own update and snapshot.
    What came before the last snapshot is no longer read and stays until the
    table's owner removes it.
    """

    def __init__(self, spark: SparkSession, folder: str, current: Callable[[DataFrame], DataFrame], every: int = 10):
        self.spark, self.folder, self.current, self.every = spark, folder.rstrip("/"), current, every

    def places(self, before: int | None = None) -> list[str]:
        """Folders of the last whole snapshot and the updates since, of all batches or those ``before`` one."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path
        files = path(self.folder).getFileSystem(self.spark._jsc.hadoopConfiguration())
        names = [f.getPath().getName() for f in files.listStatus(path(self.folder))] if files.exists(path(self.folder)) else []
        places: list[str] = []
        written = [(int(batch), kind) for kind, _, batch in (name.partition("-") for name in names) if kind in ("snapshot", "update")]
        for batch, kind in sorted(written, key=lambda w: (-w[0], w[1])):  # a batch's snapshot holds its update
            place = f"{self.folder}/{kind}-{batch}"
            if (before is None or batch < before) and files.exists(path(f"{place}/_SUCCESS")):
                places.append(place)
                if kind == "snapshot":
                    break
        return places

    def read(self) -> DataFrame | None:
        """The current table, or None before the first batch."""
        places = self.places()
        if not places:
            return None
        rows = self.spark.read.parquet(*places)
        return self.current(rows) if len(places) > 1 else rows.drop("batch_id")

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Add a batch's update and return it as written."""
        earlier = self.places(before=batch_id)
        update = f"{self.folder}/update-{batch_id}"
        rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").option("compression", "zstd").parquet(update)
        if len(earlier) + 1 >= self.every:
            table = self.current(self.spark.read.parquet(update, *earlier))
            table.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").option("compression", "zstd").parquet(f"{self.folder}/snapshot-{batch_id}")
        return self.spark.read.parquet(update).drop("batch_id")
