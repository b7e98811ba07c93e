"""Helpers shared by the corpus operators: durable intermediate tables, row keys and word hashes."""

from __future__ import annotations

import tempfile
import uuid

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

#: Odd multipliers of the polynomial hashes over word sequences, and their inverses modulo 2**64.
BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
INVERSES = tuple(pow(b, -1, 1 << 64) for b in BASES)

_POWERS: dict[int, np.ndarray] = {}


def shared_folder(spark: SparkSession) -> str:
    """The folder that the driver and all executors reach.

    It is ``spark.checkpoint.dir``.  Only a session that runs in one local
    process may do without the setting; it then gets a new temporary folder.
    """
    context = spark.sparkContext
    folder = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if folder is None:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="corpus-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
        folder = context.getCheckpointDir()
    return folder


def hand_over_few_texts(spark: SparkSession, rows: int = 1000) -> None:
    """Let the session hand at most ``rows`` rows at a time to Python workers.

    Whole texts are long rows; the usual 10,000 of them fill much of the memory
    that a worker and its executor have for each other.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    given = int(spark.conf.get(name))
    if not 0 < given <= rows:
        spark.conf.set(name, str(rows))


def durable(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and go on from there, so that a lost executor repeats nothing before it."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Like ``durable``, but as Parquet, which takes less room for large tables."""
    path = f"{shared_folder(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def per_key(rows: DataFrame, keys: list[str], *sums: Column) -> DataFrame:
    """``rows.groupBy(*keys).agg(*sums)``, to be joined with ``rows`` on the same keys.

    The keys are grouped as one struct, so that the join deals its rows out by
    itself and Spark can split the rows of a hot key; after a plain ``groupBy``
    the join would share its partitions, which cannot be split.
    """
    return rows.groupBy(F.struct(*keys).alias("_keys")).agg(*sums).select("_keys.*", "*").drop("_keys")


def with_own_names(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with all columns but ``used`` renamed, so that they clash with no column added on the way; ``toDF(*docs.columns)`` names them back."""
    return docs.toDF(*(name if name in used else f"given{i}" for i, name in enumerate(docs.columns)))


def row_key(text: str = "text") -> Column:
    """Tells rows with the same id but other texts apart."""
    return F.xxhash64(F.col(text))


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word."""
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def _powers(base: int, n: int) -> np.ndarray:
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 4096), base, np.uint64)
        steps[0] = 1
        known = _POWERS[base] = np.multiply.accumulate(steps)
    return known[:n]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(hashes: np.ndarray, width: int, which: int = 0) -> np.ndarray:
    """A hash of every run of ``width`` consecutive words, from one running sum; ``which`` picks the multiplier."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _powers(BASES[which], len(hashes)), out=sums[1:])
    return mixed((sums[width:] - sums[:n]) * _powers(INVERSES[which], n))


def dealt_in_blocks(members: DataFrame, id_column: str) -> DataFrame:
    """Copies of rows, so that each pair of rows of a group meets in exactly one small task.

    A row has ``blocks``, the number of parts that its group is split into.  It
    goes to the part that its id picks, and a copy to every pair of parts that
    includes this one: ``low`` and ``high`` name the pair, ``block`` the row's
    part.  Group the result by the group, ``low`` and
    ``high``; with one part, that is the group itself.
    """
    block = F.pmod(F.xxhash64(id_column), "blocks").cast("int")
    return (
        members.withColumn("block", block)
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .drop("blocks", "other")
    )


def spanning_links(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Few of the given links that connect the same ids."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    kept = []
    for x, y in zip(a.tolist(), b.tolist()):
        if (p := root(x)) != (q := root(y)):
            parent[max(p, q)] = min(p, q)
            kept.append((x, y))
    return kept
