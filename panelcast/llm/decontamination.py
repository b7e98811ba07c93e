"""Removal of benchmark passages from training texts, with Spark functions alone."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import row_key, with_own_names

#: Benchmark windows that are sent to every executor; more are joined by a shuffle.
BROADCAST_WINDOWS = 2_000_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A word: digits, letters from a to z and everything outside ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: What is no word as written, before lower-casing.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*+"
#: A word as written with what is in front of it, or the end of the text.  No character is tried twice.
WORD_AS_WRITTEN = BETWEEN + r"(?:[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]++|\z)"


def words(text: str = "text") -> Column:
    """Words of a text with A-Z as a-z; none for null."""
    plain = F.when(F.col(text).rlike(r"[^\x00-\x7F]"), F.translate(text, UPPER, LOWER)).otherwise(F.lower(text))
    return F.coalesce(F.regexp_extract_all(plain, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def _windows(words_column: str, width: int) -> Column:
    """``start, width, window`` of each run of ``width`` words."""
    starts = F.when(F.size(words_column) >= width, F.sequence(F.lit(1), F.size(words_column) - width + 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.struct(i.alias("start"), F.lit(width).alias("width"), F.array_join(F.slice(words_column, i, width), " ").alias("window")))


def benchmark_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """``window, size, items``: the distinct word runs of the items, and the ids of the items that contain each."""
    items = benchmark.select("item_id", words().alias("words")).where(F.size("words") > 0)
    short = [r[0] for r in items.select(F.size("words")).where(F.size("words") < width).distinct().collect()]
    parts = [items.where(F.size("words") >= width).select("item_id", F.inline(_windows("words", width)))]
    parts += [items.where(F.size("words") == n).select("item_id", F.inline(_windows("words", n))) for n in short]
    return reduce(DataFrame.union, parts).groupBy("window", F.col("width").alias("size")).agg(F.collect_set("item_id").alias("items"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """Documents with benchmark windows: ``doc_id, key, hits, items``.

    ``hits`` are the positions, from 1, of words inside any occurrence of a
    window, ``items`` the ids of the items found.  An item shorter than a
    window is one window.  The windows form a hash table on every executor that
    the documents' word runs are looked up in, so no text is shuffled; equal
    hashes are told apart by the words themselves.
    """
    known = benchmark_windows(benchmark, width).cache()
    sizes = {r["size"]: r["count"] for r in known.groupBy("size").count().collect()}
    if not sizes:
        return docs.select("doc_id", row_key().alias("key"), F.array().cast("array<int>").alias("hits"), F.array().cast("array<string>").alias("items")).limit(0)
    table = known.drop("size")
    table = F.broadcast(table) if sum(sizes.values()) <= BROADCAST_WINDOWS else table
    spelled = docs.select("doc_id", row_key().alias("key"), words().alias("words"))
    runs = spelled.select("doc_id", "key", F.inline(F.concat(*(_windows("words", n) for n in sorted(sizes)))))
    positions = F.flatten(F.transform(F.collect_set(F.struct("start", "width")), lambda h: F.sequence(h["start"], h["start"] + h["width"] - 1)))
    return (
        runs.join(table, "window")
        .groupBy("doc_id", "key")
        .agg(F.array_distinct(positions).alias("hits"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
    )


def measure_leaks(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """Contamination of every document: ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``.

    The digest is of the found item ids, sorted as strings and joined by
    commas.  Null and empty texts have no words.  Repeated rows give repeated
    results, rows with a null id are judged like others, items with null texts
    are never found, and other columns are ignored.
    """
    found = find_leaks(docs, benchmark, width).withColumnRenamed("doc_id", "id")
    items = F.coalesce(F.array_sort(F.transform("items", lambda i: i.cast("string"))), F.array().cast("array<string>"))
    sized = docs.select("doc_id", row_key().alias("doc_key"), F.size(words()).cast("long").alias("n_words"))
    return sized.join(found, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("doc_key") == F.col("key")), "left").select(
        "doc_id",
        "n_words",
        F.coalesce(F.size("hits"), F.lit(0)).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.coalesce(F.size("hits"), F.lit(0)) > 0).alias("contaminated"),
    )


def remove_leaks(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """``docs`` without the words of benchmark windows; clean texts stay as they are, and texts without other words become empty."""
    found = find_leaks(docs, benchmark, width).select(F.col("doc_id").alias("_id"), F.col("key").alias("_key"), F.col("hits").alias("_hits"))

    def rest(written: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(1), F.size(written)), "_hits")
        return F.ltrim(F.regexp_replace(F.array_join(F.transform(left, lambda i: F.element_at(written, i)), ""), rf"\A{BETWEEN}\z", ""))

    cut = F.transform(F.array(F.regexp_extract_all("text", F.lit(WORD_AS_WRITTEN), F.lit(0))), rest)[0]
    own = with_own_names(docs, "doc_id", "text")
    joined = own.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (row_key() == F.col("_key")), "left")
    return joined.withColumn("text", F.when(F.col("_hits").isNull(), F.col("text")).otherwise(cut)).select(*own.columns).toDF(*docs.columns)


def document_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which texts of ``documents`` contain passages of ``benchmark``, and how much of them."""
    return measure_leaks(spark.read.parquet(f"{base_dir}/documents.parquet"), spark.read.parquet(f"{base_dir}/benchmark.parquet"))
