"""Passages that repeat across documents: seeds from winnowed anchors, extended to full windows."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import durable, row_key, stored, window_hashes, with_own_names, word_hashes

#: Words of an anchor.
SEED_WORDS = 10

_WORD_WITH_SPACE = re.compile(rb"[ \t-\r]*[^ \t-\r]+")


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def anchors(hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the winnowed seeds: each run of ``length`` words contains one that its words alone determine."""
    seeds = window_hashes(hashes, SEED_WORDS)
    span = length - SEED_WORDS + 1
    if len(seeds) < span:
        return np.empty(0, np.int64), seeds[:0]
    least = np.lib.stride_tricks.sliding_window_view(seeds, span).argmin(axis=1)
    at = np.unique(least + np.arange(len(least)))
    return at, seeds[at]


def extended(seeds: np.ndarray, n_words: int, length: int) -> np.ndarray:
    """Starts of all runs of ``length`` words that contain a seed."""
    change = np.zeros(n_words + 1, np.int64)
    np.add.at(change, np.maximum(seeds + SEED_WORDS - length, 0), 1)
    np.add.at(change, seeds + 1, -1)
    return np.flatnonzero(np.cumsum(change)[: max(0, n_words - length + 1)])


def covered(starts: np.ndarray, n_words: int, length: int) -> np.ndarray:
    """Which words lie in a run that begins at one of ``starts``."""
    change = np.zeros(n_words + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + length, n_words), -1)
    return np.cumsum(change)[:n_words] > 0


def _slices(batch: pd.DataFrame, rows: int = 500) -> Iterator[pd.DataFrame]:
    return (batch.iloc[at : at + rows] for at in range(0, len(batch), rows))


def _rows_of(batch: pd.DataFrame, found: dict[str, list[np.ndarray]]) -> pd.DataFrame:
    """One row per found value, with the keys of the document it is from."""
    counts = [len(x) for x in next(iter(found.values()))]
    keys = {k: np.repeat(batch[k].to_numpy(np.int64), counts) for k in ("_id", "_key")}
    return pd.DataFrame(keys | {k: np.concatenate(v) for k, v in found.items()})


def with_repeats(docs: DataFrame, length: int) -> DataFrame:
    """``docs`` with two columns that tell where each text repeats an earlier document, both null if it does not.

    ``_starts`` lists the positions of ``length``-word runs that also occur in
    a document with a smaller id.  ``_whole`` marks a copy of an earlier text,
    which repeats it everywhere.

    Seeds that occur in several documents lead to the runs around them, and
    equal runs are matched by their hashes, so neither pairs of documents nor
    the other runs are ever listed.  The texts are shuffled once: both joins
    with them have the same columns and keys.
    """
    docs = docs.withColumns({"_id": F.col("doc_id").cast("long"), "_key": row_key()})
    row, with_id = ["_id", "_key"], docs.where("_id is not null")

    def seeded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in batches:
            for batch in _slices(whole):
                found = [anchors(word_hashes(_words(text)), length) for text in batch["text"]]
                yield _rows_of(batch, {"at": [at.astype(np.int32) for at, _ in found], "seed": [seed.view(np.int64) for _, seed in found]})

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in batches:
            for batch in _slices(whole[whole["at"].notna()]):
                found = {"start": [], "one": [], "two": []}
                for text, at in zip(batch["text"], batch["at"]):
                    hashes = word_hashes(_words(text))
                    starts = extended(np.asarray(at, np.int64), len(hashes), length)
                    found["start"].append(starts.astype(np.int32))
                    found["one"].append(window_hashes(hashes, length)[starts].view(np.int64))
                    found["two"].append((window_hashes(hashes, length, 1)[starts] >> np.uint64(33)).astype(np.int32))
                yield _rows_of(batch, found)

    digests = with_id.select(*row, F.sha2("text", 256).alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("_id").alias("first"), F.max("_id").alias("last")).where("first < last").drop("last")
    copies = durable(digests.join(firsts, "digest").where("_id > first").select(*row).distinct())

    seeds = stored(with_id.select(*row, "text").mapInPandas(seeded, "_id long, _key long, at int, seed long"))
    shared = durable(seeds.groupBy("seed").agg(F.min("_id").alias("a"), F.max("_id").alias("b")).where("a < b").select("seed"))
    places = seeds.join(shared, "seed").groupBy(*row).agg(F.collect_set("at").alias("at")).join(copies, row, "left_anti")

    runs = docs.join(places, row, "left").mapInPandas(windows, "_id long, _key long, start int, one long, two int")
    owners = runs.groupBy("one", "two").agg(F.min("_id").alias("first"))
    later = runs.join(owners, ["one", "two"]).where("_id > first").groupBy(*row).agg(F.collect_set("start").alias("_starts"))
    found = later.withColumn("_whole", F.lit(False)).unionByName(copies.select(*row, F.lit(True).alias("_whole"), F.array().cast("array<int>").alias("_starts")))
    return docs.join(found, row, "left").drop(*row)


def _kept(text: str | None, whole: bool | None, starts, length: int) -> tuple[list[bytes], np.ndarray]:
    words = _words(text)
    if whole is True:
        return words, np.full(len(words), len(words) < length)
    return words, ~covered(np.asarray(starts, np.int64), len(words), length) if starts is not None else np.ones(len(words), bool)


def measure_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """What is left of each text without its repeated passages: ``doc_id, n_words, n_removed, kept_sha256``.

    A word goes if a run of ``length`` consecutive words around it also occurs
    in a document with a smaller id; runs are judged on the given texts.  The
    digest is of the remaining words, joined by single spaces.  Null and empty
    texts have no words.  A row with a null id neither loses words nor counts
    as an earlier document.  Repeated rows give repeated results, and other
    columns are ignored.
    """

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc, text, whole, starts in batch.itertuples(index=False):
                words, keep = _kept(text, whole, starts, length)
                left = words if keep.all() else [w for w, k in zip(words, keep.tolist()) if k]
                out.append((doc, len(words), len(words) - len(left), hashlib.sha256(b" ".join(left)).hexdigest()))
            frame = pd.DataFrame(out, columns=["doc_id", "n_words", "n_removed", "kept_sha256"])
            yield frame.assign(doc_id=batch["doc_id"].to_numpy())

    narrow = docs.select(F.col("doc_id").cast("long"), "text")
    return with_repeats(narrow, length).select("doc_id", "text", "_whole", "_starts").mapInPandas(measured, "doc_id long, n_words long, n_removed long, kept_sha256 string")


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, by the rule of ``measure_repeats``.

    What remains keeps its white space; a text without repeats stays as it is.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series, wholes: pd.Series, starts: pd.Series) -> pd.Series:
        out = []
        for text, whole, at in zip(texts, wholes, starts):
            _, keep = _kept(text, whole, at, length)
            if not keep.all():
                text = b"".join(w for w, k in zip(_WORD_WITH_SPACE.findall(text.encode()), keep.tolist()) if k).decode().lstrip()
            out.append(text)
        return pd.Series(out, dtype=object)

    # Otherwise a filter on the new texts would be moved before this step and cut every text a second time.
    cut_once = cut.asNondeterministic()
    rest = F.when(F.col("_whole").isNull(), F.col("text")).otherwise(cut_once("text", "_whole", "_starts"))
    own = with_own_names(docs, "doc_id", "text")
    return with_repeats(own, length).withColumn("text", rest).select(*own.columns).toDF(*docs.columns)


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of ``documents`` that repeat 50-word passages of earlier documents, and a digest of the rest."""
    return measure_repeats(spark.read.parquet(f"{base_dir}/documents.parquet"))
