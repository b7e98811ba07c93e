"""Round trips through files, keyed upserts and streams that stop and restart."""

import os
import tempfile

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from panelcast.sources.tables import read_table, write_table
from panelcast.streaming import readings as rs
from tests.oracle import _close, _norm


def rows_of(df, cols):
    return sorted(tuple(_norm(v) for v in r) for r in df.select(*cols).collect())


def same(a, b):
    return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))


def test_unknown_suffix_is_refused(spark):
    df = spark.createDataFrame([(1,)], "a INT")
    with pytest.raises(ValueError):
        write_table(df, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/x.txt")
    with pytest.raises(ValueError):
        read_table(spark, "/nowhere/x.json")


@pytest.fixture(scope="module")
def arriving(spark, odd):
    """The odd readings cut into 6 files, written out of load order (later loads first)."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = spark.read.parquet(f"{odd}/monthly_obs.parquet")
    parts = raw.withColumn("_part", F.ntile(6).over(Window.orderBy(F.col("loaded_at").desc(), "series", "year", "month")))
    names = []
    for i in range(1, 7):
        target = os.path.join(folder, f"part{i}")
        parts.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(target)
        names.append(target)
    return raw.schema, names


def _stream_in_two_runs(spark, schema, parts, derived=None):
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table, cp = f"{out}/table", f"{out}/cp"
    dd = [(f"{out}/derived", derived[0], derived[1])] if derived else None

    def land(i):
        for f in os.listdir(parts[i]):
            if f.endswith(".parquet"):
                os.link(os.path.join(parts[i], f), os.path.join(landing, f"{i}-{f}"))

    for i in range(3):
        land(i)
    s = rs.read_readings_stream(spark, landing, schema, max_files=1)
    rs.start_keyed_readings(s, table, cp, dd, snapshot_every=2).awaitTermination()
    for i in range(3, 6):
        land(i)
    s = rs.read_readings_stream(spark, landing, schema, max_files=2)
    rs.start_keyed_readings(s, table, cp, dd, snapshot_every=2).awaitTermination()
    return table, f"{out}/derived"


def made_up_readings(spark, series: int) -> DataFrame:
    """One load of a year for each of so many series, made up for the tests."""
    return spark.range(series * 12).selectExpr(
        "concat('S', id div 12) AS series", "'X' AS country", "CAST(NULL AS STRING) AS date", "2001 AS year", "CAST(id % 12 + 1 AS INT) AS month",
        "CAST(id % 30 AS DOUBLE) AS temp_c", "TIMESTAMP '2025-01-01' AS loaded_at",
    )


def test_stream_keeps_no_readings_in_memory(spark, tmp_path):
    raw = made_up_readings(spark, 3)
    raw.write.parquet(f"{tmp_path}/landing")
    stream = rs.start_keyed_readings(rs.read_readings_stream(spark, f"{tmp_path}/landing", raw.schema), f"{tmp_path}/table", f"{tmp_path}/cp")
    stream.awaitTermination()
    assert stream.lastProgress is not None and not stream.lastProgress["stateOperators"]
    assert rs.keyed_table(spark, f"{tmp_path}/table").count() == 36


def test_batches_read_few_files_however_long_a_stream_runs(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    want = {}
    for batch in range(50):
        if batch % 17 == 0:  # as after a restart
            log = rs.derived_log(spark, folder, ["series"], every=5)
        rows = [(f"s{batch % 7}", batch, part) for part in range(1 + batch % 3)]
        want[f"s{batch % 7}"] = rows
        log.write(spark.createDataFrame(rows, "series string, value int, part int").coalesce(1), batch)
        assert len(log.places()) <= 5
    assert sorted(tuple(r) for r in log.read().collect()) == sorted(r for rows in want.values() for r in rows)


def test_a_batch_that_runs_again_replaces_its_update_and_snapshot(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    log = rs.derived_log(spark, folder, ["series"], every=2)
    assert log.read() is None
    put = lambda value, batch: log.write(spark.createDataFrame([("a", value)], "series string, value int"), batch)
    put(1, 0)
    put(2, 1)
    assert [os.path.basename(p) for p in log.places()] == ["snapshot-1"]
    put(3, 1)
    assert [tuple(r) for r in log.read().collect()] == [("a", 3)]
