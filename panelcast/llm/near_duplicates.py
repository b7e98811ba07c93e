"""Near-duplicate texts: SuperMinHash signatures, bands, full comparison and grouping."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import dealt_in_blocks, durable, mixed, spanning_links, window_hashes, word_hashes
from panelcast.llm.components import connected_components

#: Slots of a signature.
SLOTS = 256
#: Shingles whose ranks are drawn together; it bounds the working memory.
DRAWN = 1 << 17
#: Different texts that one task holds of either side when it compares a large group of candidates.
BLOCK = 512
#: Shingles that are compared at once within a block.
COLUMNS = 4096

STEP_SEEDS = mixed(np.arange(1000, 1000 + SLOTS, dtype=np.uint64))
SLOT_SEEDS = mixed(np.arange(1, SLOTS + 1, dtype=np.uint64)) | np.uint64(1)


def band_rows(percent: int, missed: float = 1e-4) -> int:
    """Most slots per band with which sets that are ``percent`` alike miss all bands with a chance of at most ``missed``."""
    return next(r for r in range(16, 0, -1) if r == 1 or (1 - (percent / 100) ** r) ** (SLOTS // r) <= missed)


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``width`` words, with A-Z as a-z; a shorter text is one run."""
    words = (text or "").encode().lower().split()
    return np.unique(window_hashes(word_hashes(words), min(width, len(words)))) if words else np.empty(0, np.uint64)


def signatures(sets: list[np.ndarray], size: int = SLOTS) -> np.ndarray:
    """SuperMinHash signatures of non-empty sets, one row each; ``size`` is a power of two.

    Every element ranks the slots in an order of its own: a random first slot,
    then steps of a random odd width.  In step ``j`` it offers ``j`` plus a
    random fraction to its ``j``-th slot, and a slot keeps its smallest offer.
    Later steps only offer more, so a set is done once all of its slots are
    filled, which takes few steps for all but small sets.
    """
    out = np.full((len(sets), size), np.inf)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    element = np.concatenate(sets)
    flat = out.reshape(-1)
    for begin in range(0, len(element), DRAWN):
        row, key = owner[begin : begin + DRAWN] * size, element[begin : begin + DRAWN]
        walk = mixed(key)
        first, width = walk.view(np.int64) >> 32, walk.view(np.int64) | 1
        for j in range(size):
            draw = mixed(key ^ STEP_SEEDS[j])
            np.minimum.at(flat, row + ((first + j * width) & (size - 1)), j + (draw >> np.uint64(12)) / 2.0**52)
            going = (out.max(axis=1) >= j + 1)[row // size]
            if not going.all():
                row, key, first, width = row[going], key[going], first[going], width[going]
                if not len(row):
                    break
    return out


def describe(docs: DataFrame, width: int, rows: int) -> DataFrame:
    """``doc_id, n_shingles, set_key, bands`` of every document; the key stands for the whole set."""

    n_bands = SLOTS // rows
    seeds = SLOT_SEEDS[: n_bands * rows].reshape(n_bands, rows)

    def described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in batches:
            for at in range(0, len(whole), 500):
                batch = whole.iloc[at : at + 500]
                sets = [shingles(t, width) for t in batch["text"]]
                bands = np.zeros((len(sets), n_bands), np.int64)
                if some := [i for i, s in enumerate(sets) if len(s)]:
                    ranks = signatures([sets[i] for i in some])[:, : n_bands * rows].copy().view(np.uint64).reshape(len(some), n_bands, rows)
                    bands[some] = mixed((mixed(ranks) * seeds).sum(axis=2, dtype=np.uint64)).view(np.int64)
                keys = [mixed(s).sum(dtype=np.uint64).tobytes() + mixed(s ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum(dtype=np.uint64).tobytes() for s in sets]
                yield pd.DataFrame({"doc_id": batch["doc_id"], "n_shingles": [len(s) for s in sets], "set_key": keys, "bands": list(bands)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(described, "doc_id long, n_shingles long, set_key binary, bands array<long>")


def _common(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all sets on the left with all on the right."""
    values, column = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    owner = np.repeat(np.arange(len(left) + len(right)), [len(s) for s in (*left, *right)])
    split = sum(map(len, left))
    shared = np.zeros(len(values), bool)
    shared[column[:split]] = True
    other = np.zeros(len(values), bool)
    other[column[split:]] = True
    place = np.cumsum(shared & other) - 1
    use = (shared & other)[column]
    owner, column = owner[use], place[column[use]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(left), len(right)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [first, first + COLUMNS])
        table = np.zeros((len(left) + len(right), COLUMNS), np.float32)
        table[owner[a:b], column[a:b] - first] = 1
        total += table[: len(left)] @ table[len(left) :].T
    return total


def confirmed_links(candidates: DataFrame, width: int, percent: int) -> DataFrame:
    """Links ``a, b`` between texts of one candidate group whose full shingle sets are similar enough.

    ``candidates`` has ``doc_id, text, grp, blocks``.  A group of more than one
    block is compared block against block, each pair of blocks in a task of its
    own.  A task returns no more links than it takes to connect its documents.
    """

    def compared(pairs: pd.DataFrame) -> pd.DataFrame:
        sides = [pairs[pairs["block"] == b] for b in sorted(pairs["block"].unique())]
        sets = [[shingles(t, width) for t in side["text"]] for side in sides]
        ids = [side["doc_id"].to_numpy() for side in sides]
        if len(sides) == 1:
            sets, ids = sets * 2, ids * 2
        common = _common(*sets)
        sizes = [np.array([len(s) for s in side]) for side in sets]
        a, b = np.nonzero(common * (100 + percent) >= percent * (sizes[0][:, None] + sizes[1][None, :]))
        a, b = ids[0][a], ids[1][b]
        return pd.DataFrame(spanning_links(a[a != b], b[a != b]), columns=["a", "b"], dtype="int64")

    dealt = dealt_in_blocks(candidates.select("doc_id", "text", "grp", "blocks"), "doc_id")
    return dealt.groupBy("grp", "low", "high").applyInPandas(compared, "a long, b long")


def group_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap: ``doc_id, n_shingles, component_id, kept``.

    Two documents are linked when ``100 * intersection >= percent * union`` for
    their sets of distinct ``width``-word runs (a shorter text is one run).
    ``component_id`` is the smallest id reachable over links, and ``kept`` marks
    that document.  Null texts and texts without words have empty sets and no
    links.  Rows that share an id count as one document.  Rows with a null id
    are kept, with a null ``component_id``.  Other columns are ignored.

    Texts with equal sets are reduced to one first.  Bands of the signatures
    then give candidate groups, in which full sets are compared, so signatures
    decide about no link.  A pair at the least similarity misses all bands with
    a chance of at most 0.0001.
    """
    described = durable(describe(docs, width, band_rows(percent)))
    with_id = described.where("doc_id is not null and n_shingles > 0")
    sets = durable(with_id.groupBy("set_key").agg(F.min("doc_id").alias("first_id"), F.first("bands").alias("bands")))
    buckets = sets.select("first_id", F.posexplode("bands").alias("band", "hash"))
    shared = buckets.groupBy("band", "hash").agg(F.min("first_id").alias("least"), F.max("first_id").alias("most")).where("least < most").drop("most")
    groups = durable(connected_components(buckets.join(shared, ["band", "hash"]).select("first_id", "least")))
    sizes = groups.groupBy("component_id").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = groups.join(sizes, "component_id").select(F.col("id").alias("doc_id"), F.col("component_id").alias("grp"), "blocks")
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    links = confirmed_links(texts.join(members, "doc_id"), width, percent)
    same = with_id.join(sets.select("set_key", "first_id"), "set_key").where("doc_id <> first_id").select("doc_id", "first_id")
    found = connected_components(links.union(same)).withColumnRenamed("id", "doc_id")
    return described.join(found, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-equal texts in ``documents``: 3-word runs, similarity of 0.85 or more."""
    return group_near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"), width=3, percent=85)
