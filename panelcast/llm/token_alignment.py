"""How the tokens of two tokenizers line up in the same texts, and which pairs of tokens go together in a corpus.

Pairs are counted outside memory.  Tasks that tokenize cut their pair-document
records by token id into sorted, compressed runs.  Few runs at a time are merged
with a heap until each part has one list of pairs and counts, ordered by the
second tokenizer's token, so that its best partners show in passing.  The counts
then go back to the runs, which tell what each document contributes.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from hashlib import sha256
from heapq import merge
from pathlib import Path

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import stored
from panelcast.llm.pieces import SPACE, loaded, model_path, read_model

#: Parts that pairs are cut into by the lowest bits of the second token id.
PARTS = 32
#: Bits that a token id may have.
ID_BITS = 20
#: Bytes of text per run, if texts are not longer themselves.
RUN_BYTES = 3 << 20
#: Runs that are merged at once, and runs that receive counts at once.
FAN_IN = 64
#: How byte-level models cut texts before they merge.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _bytes_of_letters() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 characters as themselves, and other bytes as letters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(plain))
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteLevelTokens:
    """Token ids under a byte-level ``tokenizers`` file, and the bytes of each token."""

    def __init__(self, content: bytes):
        model = json.loads(content)["model"]
        letters = _bytes_of_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if letters.keys() >= set(token)}
        merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("merges must have ids in the order in which they apply")
        special = {token for token in ranks if token.startswith(b"<|") and token.endswith(b"|>") and ranks[token] not in set(merged)}
        ranks = {token: i for token, i in ranks.items() if token not in special}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.surface = [b""] * (max(model["vocab"].values()) + 1)
        for token, i in ranks.items():
            self.surface[i] = token

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text with a space in front; their bytes always give the text back."""
        return [self.encoding.encode_ordinary(f" {text}") for text in texts]


class PieceTokens:
    """Token ids under a SentencePiece model, and the bytes of each token."""

    def __init__(self, content: bytes):
        self.processor = p = sentencepiece.SentencePieceProcessor(model_proto=content)
        pieces = [p.id_to_piece(i) for i in range(p.vocab_size())]
        self.surface = [bytes([int(t[3:5], 16)]) if p.is_byte(i) else t.replace(SPACE, " ").encode() for i, t in enumerate(pieces)]

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text; the model puts a space in front itself."""
        return self.processor.encode(texts, num_threads=1)


def _compressed(*arrays: np.ndarray) -> bytes:
    """Whole numbers as zstd; bytes of the same weight lie together, which makes them shorter."""
    columns = b"".join(np.ascontiguousarray(a.astype(np.int64).view(np.uint8).reshape(-1, 8).T).tobytes() for a in arrays)
    sizes = np.array([len(arrays), *map(len, arrays)], np.int64).tobytes()
    return zstandard.ZstdCompressor(level=1).compress(sizes + columns)


def _arrays(data: bytes) -> list[np.ndarray]:
    raw = zstandard.ZstdDecompressor().decompress(data)
    count = int(np.frombuffer(raw, np.int64, 1)[0])
    at, found = 8 * (count + 1), []
    for size in np.frombuffer(raw, np.int64, count, 8).tolist():
        found.append(np.ascontiguousarray(np.frombuffer(raw, np.uint8, 8 * size, at).reshape(8, size).T).view(np.int64).reshape(-1))
        at += 8 * size
    return found


def _pair_numbers(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One number per pair of ids: the part, then the rest of ``b``, then ``a``."""
    return ((b % PARTS << ID_BITS) // PARTS + b // PARTS << ID_BITS) + a


def _parts(pairs: np.ndarray) -> np.ndarray:
    return (pairs >> ID_BITS) * PARTS >> ID_BITS


def _runs(pairs: np.ndarray, text: np.ndarray, n: int) -> list[tuple[int, bytes]]:
    """The links of ``n`` texts as one run per part."""
    records, links = np.unique(pairs * n + text, return_counts=True)
    pairs, text = records // n, records % n
    first = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
    sizes, totals, pairs = np.diff(first, append=len(text)), np.add.reduceat(links, first), pairs[first]
    found, part, bounds = [], _parts(pairs), np.append(first, len(text))
    for p in np.unique(part).tolist():
        i, j = np.searchsorted(part, [p, p + 1])
        own = slice(bounds[i], bounds[j])
        found.append((p, _compressed(pairs[i:j], sizes[i:j], totals[i:j], text[own], links[own])))
    return found


class Aligner:
    """Aligns the tokens of two tokenizers, many texts at a time."""

    def __init__(self, contents: tuple[bytes, bytes]):
        self.sides = ByteLevelTokens(contents[0]), PieceTokens(contents[1])
        if max(len(side.surface) for side in self.sides) > 1 << ID_BITS:
            raise ValueError(f"vocabularies of more than {1 << ID_BITS} tokens are not supported")
        # Each token's number with the sign that follows it: within a group, at the end of a side, at the end of a group.
        self.written = [f"{i}{sign}".encode() for side, signs in zip(self.sides, (",|", ",;")) for sign in signs for i in range(len(side.surface))]
        self.sizes = [np.array([len(s) for s in side.surface], np.int64) for side in self.sides]

    def align(self, texts: list[str | None]) -> tuple[pd.DataFrame, list[tuple[int, bytes]]]:
        """Figures for each text, and a run of pair records for each part that has some.

        A run lists its pairs, each pair's number of texts and of links, and
        then, pair by pair, the texts and the links in each.
        """
        n = len(texts)
        given = [i for i, t in enumerate(texts) if t]
        encoded = [side.encode([texts[i] for i in given]) for side in self.sides]
        same = [b"".join(map(self.sides[1].surface.__getitem__, ids)) == f" {texts[i]}".encode() for i, ids in zip(given, encoded[1])]
        kept = np.array([i for i, ok in zip(given, same) if ok], np.int64)
        figures = pd.DataFrame({c: np.zeros(n, np.int64) for c in ("n_a", "n_b", "n_groups", "n_links")}).assign(groups_sha256="")
        if not len(kept):
            return figures, []
        counts = [np.array([len(x) for x, ok in zip(ids, same) if ok]) for ids in encoded]
        a, b = (np.concatenate([np.asarray(x, np.int64) for x, ok in zip(ids, same) if ok]) for ids in encoded)
        end_a, end_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        text_ends = end_a[np.cumsum(counts[0]) - 1]

        ends_a, ends_b = np.zeros((2, text_ends[-1] + 1), bool)
        ends_a[end_a] = ends_b[end_b] = True
        last_a, last_b = ends_b[end_a], ends_a[end_b]
        groups_a, groups_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.append(0, np.flatnonzero(last_b) + 1)[groups_a]] = a + last_a * len(self.sizes[0])
        order[np.arange(len(b)) + (np.flatnonzero(last_a) + 1)[groups_b]] = b + last_b * len(self.sizes[1]) + 2 * len(self.sizes[0])
        bounds = np.append(0, np.cumsum(counts[0] + counts[1])).tolist()
        digests = [sha256(b"".join(map(self.written.__getitem__, order[s:e].tolist()))[:-1]).hexdigest() for s, e in zip(bounds, bounds[1:])]

        # Between two neighbouring token ends of either side lies exactly one overlap.
        ends = np.flatnonzero(ends_a | ends_b)
        links = np.diff(np.searchsorted(ends, text_ends, "right"), prepend=0)
        groups = np.diff(np.cumsum(last_a)[np.cumsum(counts[0]) - 1], prepend=0)
        for name, values in {"n_a": counts[0], "n_b": counts[1], "n_groups": groups, "n_links": links, "groups_sha256": digests}.items():
            figures.loc[kept, name] = values
        in_a, in_b = (np.cumsum(of_side[ends]) - of_side[ends] for of_side in (ends_a, ends_b))
        pairs = _pair_numbers(a[in_a], b[in_b])
        return figures, _runs(pairs, np.repeat(kept, links), n)


def tokenize_into_runs(docs: DataFrame, contents: tuple[bytes, bytes]) -> DataFrame:
    """Rows of two kinds: figures of a document, at a ``place`` in its ``run``, or a ``part`` of a run's pair records in ``data``."""

    def tokenized(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        run = TaskContext.get().partitionId() << 32
        for batch in batches:
            sizes = np.cumsum([len(t or "") for t in batch["text"]])
            for _, rows in batch.groupby(sizes // RUN_BYTES):
                figures, runs = loaded(Aligner, contents).align(rows["text"].tolist())
                run += 1
                figures = figures.assign(doc_id=rows["doc_id"].to_numpy(), run=run, place=range(len(rows)), part=None, data=None)
                yield figures
                for part, data in runs:
                    yield pd.DataFrame(dict.fromkeys(figures.columns, [None]) | {"run": [run], "part": [part], "data": [data]})

    schema = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, doc_id long, run long, place long, part int, data binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(tokenized, schema)


def _merged(lists: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Sums per pair over sorted lists, merged with a heap."""
    pairs, totals = [-1], [0]
    for pair, links in merge(*(zip(p.tolist(), n.tolist()) for p, n in lists)):
        if pair == pairs[-1]:
            totals[-1] += links
        else:
            pairs.append(pair)
            totals.append(links)
    return np.array(pairs[1:], np.int64), np.array(totals[1:], np.int64)


def count_pairs(runs: DataFrame, groups: int) -> DataFrame:
    """One sorted list of pairs and their links per part: ``part, data``; a task merges about ``FAN_IN`` lists."""

    def combined(lists: pd.DataFrame) -> pd.DataFrame:
        pairs, totals = _merged([tuple(_arrays(data)[:2]) for data in lists["data"]])
        return pd.DataFrame({"part": lists["part"].iloc[:1], "grp": lists["grp"].iloc[:1], "data": [_compressed(pairs, totals)]})

    @F.pandas_udf("binary")
    def totals_only(runs: pd.Series) -> pd.Series:
        return pd.Series([_compressed(pairs, totals) for pairs, _, totals, *_ in map(_arrays, runs)], dtype=object)

    lists = runs.withColumn("data", totals_only("data"))
    while True:
        lists = lists.groupBy("part", "grp").applyInPandas(combined, "part int, grp long, data binary")
        if groups == 1:
            return lists.select("part", "data")
        groups = -(-groups // FAN_IN)
        lists = stored(lists).withColumn("grp", F.col("grp") % groups)


def contributions(runs: DataFrame, counted: DataFrame) -> DataFrame:
    """What each part adds to the documents of each run: ``run, data``, the latter with places, best links and sums of counts."""

    def sent_back(records: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        pairs, totals = _arrays(counts["data"].iloc[0])
        token = pairs >> ID_BITS
        first = np.flatnonzero(np.append(True, token[1:] != token[:-1]))
        best = totals == np.repeat(np.maximum.reduceat(totals, first), np.diff(np.append(first, len(pairs))))
        out = []
        for data in records["data"]:
            own, texts, _, place, links = _arrays(data)
            at = np.repeat(np.searchsorted(pairs, own), texts)
            places, where = np.unique(place, return_inverse=True)
            sums = np.zeros((2, len(places)), np.int64)
            np.add.at(sums[0], where, links * best[at])
            np.add.at(sums[1], where, links * totals[at])
            out.append(_compressed(places, *sums))
        return pd.DataFrame({"run": records["run"], "data": out})

    copies = runs.select("part", F.col("grp").alias("receiver")).distinct().join(counted, "part").select(F.col("part").alias("of"), "receiver", "data")
    return runs.groupBy("part", "grp").cogroup(copies.groupBy("of", "receiver")).applyInPandas(sent_back, "run long, data binary")


def align_tokenizers(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """How two tokenizers' tokens overlap in each document, and how usual the overlaps are.

    ``byte_level`` is a ``tokenizers`` file (side a), ``pieces`` a SentencePiece
    model (side b); both read the text with a space in front.  Returns ``doc_id,
    n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``.  Tokens
    whose bytes overlap are linked, and groups end where tokens of both sides
    end.  The count of a pair of ids is its number of links in all documents;
    ``n_best`` tells how many links have the highest count of their id of side
    b.  The digest is of the ids, group by group.

    Texts that are null or empty, or whose tokens do not give their bytes back,
    have no tokens, and an empty digest.  Repeated rows are counted as often as
    they occur, a null id stays null, and other columns are ignored.
    """
    contents = Path(byte_level).read_bytes(), read_model(pieces)
    rows = stored(tokenize_into_runs(docs, contents))
    runs = rows.where("part is not null")
    groups = max(1, -(-runs.select("run").distinct().count() // FAN_IN))
    runs = runs.select("part", F.pmod(F.xxhash64("run"), F.lit(groups)).alias("grp"), "run", "data")
    sent = contributions(runs, stored(count_pairs(runs, groups)))

    def finished(figures: pd.DataFrame, parts: pd.DataFrame) -> pd.DataFrame:
        figures = figures.sort_values("place")
        sums = np.zeros((2, len(figures)), np.int64)
        for places, *added in map(_arrays, parts["data"]):
            sums[:, places] += added
        return figures.drop(columns=["run", "place"]).assign(n_best=sums[0], count_sum=sums[1])

    figures = rows.where("part is null").drop("part", "data")
    both = figures.groupBy("run").cogroup(sent.groupBy("run"))
    found = both.applyInPandas(finished, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
    return found


def document_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alignment of a byte-level and a piece vocabulary over the table ``documents``, to carry weights from one to the other."""
    return align_tokenizers(spark.read.parquet(f"{base_dir}/documents.parquet"), model_path("byte_bpe_50k.json"), model_path())
