"""SentencePiece encoding as a search for the best path over pieces, and decoding."""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import mixed
from panelcast.llm.pieces import SPACE, Vocabulary, loaded, model_path, read_model
from panelcast.llm.token_counts import merges

BASE = np.uint64(0x9E3779B97F4A7C15)
#: Chunks, and pairs of pieces, that a Python worker remembers; beyond that it keeps what the current texts need.
REMEMBERED = 400_000
#: Characters that advance together at most; it bounds the working memory.
BATCH = 1 << 16
#: Texts that are encoded together.
TEXTS = 500


def _codes(texts: list[str]) -> np.ndarray:
    return np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)


class PieceCodec:
    """Encoder and decoder for one byte-pair model."""

    def __init__(self, model: bytes):
        self.vocabulary = v = Vocabulary(model)
        self.known: dict[str, bytes] = {}
        whole = [p for p in v.ids if self._merged(p) == [p]]
        keys = np.array([self._key(p) for p in whole], np.uint64)
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], np.array([v.ids[p] for p in whole], np.int64)[order]
        self.longest = max(map(len, whole))
        self.pieces = [v.processor.id_to_piece(i) for i in range(v.processor.vocab_size())]
        self.neighbours: dict[int, bool] = {}
        self.surface = [p.replace(SPACE, " ").encode() for p in self.pieces]
        for b, i in enumerate(v.byte_ids or ()):
            self.surface[i] = bytes([b])

    @staticmethod
    def _key(piece: str) -> np.uint64:
        value = 0
        for code in mixed(_codes([piece])).tolist():
            value = (value * int(BASE) + code) % (1 << 64)
        return np.uint64(value)

    def _merged(self, text: str) -> list[str]:
        symbols = list(text)
        merges(symbols, self.vocabulary.scores)
        return [s for s in symbols if s]

    def _stay_apart(self, pairs: np.ndarray) -> np.ndarray:
        """Whether merging leaves two neighbouring pieces as they are; a pair is ``left * vocabulary size + right``."""
        distinct, back = np.unique(pairs, return_inverse=True)
        size, known, answers = len(self.pieces), self.neighbours, []
        for pair in distinct.tolist():
            if (answer := known.get(pair)) is None:
                left, right = self.pieces[pair // size], self.pieces[pair % size]
                answer = known[pair] = self._merged(left + right) == [left, right]
            answers.append(answer)
        return np.array(answers, bool)[back]

    def segment(self, parts: list[str]) -> list[list[int]]:
        """Pieces of parts that all have the same length.

        At each end position, the hashes of all substrings that end there are
        looked up among the pieces' sorted keys, for all parts at once.  A
        found piece scores one if the piece before it, on the path to its
        start, stays apart from it under merging, else zero.  Merging has only
        one result, so the best-scored start leads along the path that merging
        takes, and going back from the end gives its pieces.
        """
        n, length = len(parts), len(parts[0])
        codes = mixed(_codes(parts)).reshape(n, length)
        powers = np.multiply.accumulate(np.array([1, *[BASE] * self.longest], np.uint64))
        prefix = np.zeros((n, length + 1), np.uint64)
        start, piece = np.zeros((n, length + 1), np.int64), np.zeros((n, length + 1), np.int64)
        rows = np.arange(n)
        for end in range(1, length + 1):
            prefix[:, end] = prefix[:, end - 1] * BASE + codes[:, end - 1]
            begins = np.arange(max(0, end - self.longest), end)
            wanted = prefix[:, end, None] - prefix[:, begins] * powers[end - begins]
            at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            score = self.keys[at] == wanted
            row, k = np.nonzero(score & (begins > 0))
            if len(row):
                score[row, k] = self._stay_apart(piece[row, begins[k]] * len(self.pieces) + self.ids[at[row, k]])
            pick = score.argmax(axis=1)
            start[:, end], piece[:, end] = begins[pick], self.ids[at[rows, pick]]
        result: list[list[int]] = [[] for _ in parts]
        end, active = np.full(n, length), rows
        while len(active):
            for row, i in zip(active.tolist(), piece[active, end[active]].tolist()):
                result[row].append(i)
            end[active] = start[active, end[active]]
            active = active[end[active] > 0]
        return [ids[::-1] for ids in result]

    def learn(self, chunks: set[str]) -> None:
        """Find the ids of chunks that are new to this worker."""
        v, split, by_length, found = self.vocabulary, {c: self.vocabulary.parts(c) for c in chunks}, defaultdict(list), {}
        for part in {p for parts in split.values() for p in parts}:
            if len(part) == 1:
                found[part] = [v.ids[part]] if part in v.ids else [v.byte_ids[b] for b in part.encode()] if v.byte_ids else [v.processor.unk_id()]
            else:
                by_length[len(part)].append(part)
        for length, parts in by_length.items():
            step = max(1, BATCH // length)
            for i in range(0, len(parts), step):
                found.update(zip(parts[i : i + step], self.segment(parts[i : i + step])))
        for chunk, parts in split.items():
            self.known[chunk] = array("i", [i for p in parts for i in found[p]]).tobytes()

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text; a null text has none."""
        chunks = [self.vocabulary.chunks(text) if text else [] for text in texts]
        needed = set().union(*chunks)
        if len(self.known) > REMEMBERED:
            self.known = {c: self.known[c] for c in needed & self.known.keys()}
        if len(self.neighbours) > REMEMBERED:
            self.neighbours.clear()
        self.learn(needed - self.known.keys())
        return [np.frombuffer(b"".join(map(self.known.__getitem__, c)), np.int32) for c in chunks]

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids, without the space that encoding puts in front."""
        text = b"".join(map(self.surface.__getitem__, ids.tolist())).decode(errors="replace")
        return text.removeprefix(" ")


def encode_texts(docs: DataFrame, model: str) -> DataFrame:
    """Token ids of every document: ``doc_id, n_tokens, token_ids, round_trip``.

    ``round_trip`` tells whether decoding the ids gives the text back.  Null
    and empty texts have no tokens and count as given back.  Repeated rows give
    repeated results, a null id stays null, and other columns are ignored.
    """
    content, kind = read_model(model), docs.schema["doc_id"].dataType

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = loaded(PieceCodec, content)
        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS):
                batch = whole.slice(at, TEXTS)
                texts = batch.column(1).to_pylist()
                ids = codec.encode(texts)
                sizes = np.array([len(x) for x in ids], np.int64)
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0),
                        pa.array(sizes),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids))),
                        pa.array([codec.decode(x) == (t or "") for x, t in zip(ids, texts)]),
                    ],
                    ["doc_id", "n_tokens", "token_ids", "round_trip"],
                )
        codec.known.clear()

    return docs.select("doc_id", "text").mapInArrow(encoded, f"doc_id {kind.simpleString()}, n_tokens long, token_ids array<int>, round_trip boolean")


def decode_texts(encoded: DataFrame, model: str) -> DataFrame:
    """Texts of token ids: ``encoded`` with a column ``text`` in place of ``token_ids``; null ids give null."""
    content = read_model(model)

    @F.pandas_udf("string")
    def decoded(ids: pd.Series) -> pd.Series:
        codec = loaded(PieceCodec, content)
        return pd.Series([None if x is None else codec.decode(np.asarray(x)) for x in ids], dtype=object)

    return encoded.withColumn("text", decoded("token_ids")).drop("token_ids")


def document_token_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """The table ``documents`` as token ids, checked by decoding them again."""
    return encode_texts(spark.read.parquet(f"{base_dir}/documents.parquet"), model_path())
