"""Token counts of whole texts by byte-pair merging, without producing token ids."""

from __future__ import annotations

from heapq import heapify, heappop, heappush
from operator import add

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.pieces import Vocabulary, loaded, model_path, read_model

#: Distinct chunks whose counts a Python worker remembers before it starts afresh.
REMEMBERED = 1_000_000


def merges(symbols: list[str], scores: dict[str, float]) -> int:
    """Join neighbours in place, best-scored pair first and leftmost among equals; return the number of joins.

    ``before`` and ``after`` link the symbols that are left, the heap holds the
    pairs that can be joined.  A joined symbol leaves an empty string behind,
    and heap entries that no longer describe two neighbours are skipped.
    """
    n, find = len(symbols), scores.get
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))
    heap = [(-score, i, pair) for i, pair in enumerate(map(add, symbols, symbols[1:])) if (score := find(pair)) is not None]
    heapify(heap)
    done = 0
    while heap:
        _, i, pair = heappop(heap)
        j = after[i]
        if j == n or not symbols[i] or symbols[i] + symbols[j] != pair:
            continue
        symbols[i], symbols[j] = pair, ""
        after[i] = k = after[j]
        done += 1
        if k < n:
            before[k] = i
            if (score := find(joined := pair + symbols[k])) is not None:
                heappush(heap, (-score, i, joined))
        if (h := before[i]) >= 0 and (score := find(joined := symbols[h] + pair)) is not None:
            heappush(heap, (-score, h, joined))
    return done


class ChunkCounts(dict):
    """Tokens per chunk of text, counted on first sight."""

    def __init__(self, model: bytes):
        super().__init__()
        self.vocabulary = Vocabulary(model)

    def __missing__(self, chunk: str) -> int:
        v, symbols = self.vocabulary, list(chunk)
        count = 0 if v.characters.issuperset(symbols) else sum(v.unknown_size(s) - 1 for s in symbols if s not in v.characters)
        count += len(symbols) - merges(symbols, v.scores)
        self[chunk] = count
        return count

    def of(self, text: str | None) -> int:
        if not text:
            return 0
        if len(self) > REMEMBERED:
            self.clear()
        return sum(map(self.__getitem__, self.vocabulary.chunks(text)))


def token_count(text: Column | str, model: bytes) -> Column:
    """Tokens of each text under a byte-pair SentencePiece model; null and empty texts have none."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        counts = loaded(ChunkCounts, model)
        return pd.Series([counts.of(t) for t in texts], dtype="int64")

    return count(text)


def count_tokens(docs: DataFrame, model: str, limit: int = 4096) -> DataFrame:
    """Size of every document: ``doc_id, n_bytes, n_tokens, over_limit``.

    Whole texts are counted, as the model's own library does without special
    tokens.  A null text counts as empty.  Repeated rows give repeated results,
    a null id stays null, and other columns are ignored.  No row moves between
    tasks.
    """
    return docs.select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        token_count("text", read_model(model)).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts of the table ``documents``, to size training runs and find texts over the context limit."""
    return count_tokens(spark.read.parquet(f"{base_dir}/documents.parquet"), model_path())
