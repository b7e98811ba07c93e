"""Language identification with hyperdimensional letter-gram profiles."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import with_own_names

#: Components of every vector, and letters of a gram.  Chance alone gives unlike texts a cosine of about 1 / sqrt(DIMENSIONS).
DIMENSIONS, GRAM = 8192, 3
#: Labelled documents that profiles are learned from, on average, if there are more.
LEARNED_ROWS = 20_000
#: Tasks that the learned documents are dealt to.
LEARNING_TASKS = 24
#: Bits per letter in the number of a gram.
BITS = 21


class GramVectors:
    """Random vectors of letters, bound into vectors of letter grams.

    A letter's vector of plus and minus ones comes from its code point.  A gram
    is the product of its letters' vectors, each rotated by its place, so that
    the same letters in another order give another vector.
    """

    def __init__(self):
        codes = np.arange(0x110000)
        self.letter = np.fromiter(map(str.isalpha, map(chr, codes)), bool, len(codes))
        self.letters: dict[int, np.ndarray] = {}

    def _letter(self, code: int) -> np.ndarray:
        if code not in self.letters:
            if len(self.letters) >= 10_000:
                self.letters.clear()
            self.letters[code] = np.random.default_rng(code).choice(np.array([-1, 1], np.int8), DIMENSIONS)
        return self.letters[code]

    def _of(self, grams: np.ndarray) -> np.ndarray:
        vectors = np.ones((len(grams), DIMENSIONS), np.int8)
        for i in range(GRAM):
            codes, which = np.unique((grams >> (BITS * i)) & ((1 << BITS) - 1), return_inverse=True)
            vectors *= np.stack([np.roll(self._letter(c), i) for c in codes.tolist()])[which]
        return vectors.astype(np.float32)

    def summed(self, grams: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Weighted sums of the grams' vectors, one for each row of ``weights``."""
        return sum((weights[:, at : at + 100] @ self._of(grams[at : at + 100]) for at in range(0, len(grams), 100)), np.zeros((len(weights), DIMENSIONS)))

    def products(self, grams: np.ndarray, prototypes: np.ndarray) -> np.ndarray:
        """Products of each gram's vector, scaled to length one, with each prototype."""
        parts = [self._of(grams[at : at + 100]) @ prototypes.T for at in range(0, len(grams), 100)]
        return np.concatenate([np.zeros((0, len(prototypes)), np.float32), *parts]) / np.sqrt(DIMENSIONS)

    def _spelled(self, text: str | None) -> np.ndarray:
        """Grams of the lower-cased letters, where anything between words is one mark."""
        codes = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        letter = self.letter[codes]
        codes = np.where(letter, codes, 0)[letter | np.append(True, letter[:-1])]
        if len(codes) < GRAM:
            return codes[:0]
        return sum(codes[i : len(codes) - GRAM + 1 + i] << (BITS * i) for i in range(GRAM))

    def counted(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All grams of some texts; then, for each gram of each text, the text's place, the gram's place and its share.

        The squares of a text's shares sum to one, so the sum of its grams'
        vectors with these weights has length one but for chance.
        """
        counts = [np.unique(self._spelled(t), return_counts=True) for t in texts]
        grams, column = np.unique(np.concatenate([np.empty(0, np.int64), *(g for g, _ in counts)]), return_inverse=True)
        shares = np.concatenate([np.empty(0), *(n / np.linalg.norm(n) for _, n in counts if len(n))])
        return grams, np.repeat(np.arange(len(texts)), [len(g) for g, _ in counts]), column, shares


_VECTORS: list[GramVectors] = []


def _vectors() -> GramVectors:
    if not _VECTORS:
        _VECTORS.append(GramVectors())
    return _VECTORS[0]


@dataclass
class Profiles:
    """One prototype vector of length one per language."""

    languages: list[str]
    prototypes: np.ndarray


def learn_profiles(labelled: DataFrame, rows: int = LEARNED_ROWS) -> Profiles:
    """Profiles from documents with ``text`` and a non-null ``lang``.

    Of more than ``rows`` documents, a share that gives about so many is used,
    picked by a hash of the text.  Few tasks sum their vectors, and the driver
    gets one vector per language.
    """
    labelled = labelled.where("lang is not null and text is not null").select("lang", "text")
    share = min(1.0, rows / max(1, labelled.count()))
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.lit(int(share * (1 << 20))))

    def summed(batches):
        sums: dict[str, np.ndarray] = {}
        for whole in batches:
            for at in range(0, len(whole), 400):
                batch = whole.iloc[at : at + 400]
                languages, of_text = np.unique(batch["lang"].to_numpy(str), return_inverse=True)
                grams, text, column, shares = _vectors().counted(batch["text"].tolist())
                weights = np.bincount(of_text[text] * len(grams) + column, shares, len(languages) * len(grams)).reshape(len(languages), len(grams))
                for lang, total in zip(languages.tolist(), _vectors().summed(grams, weights)):
                    sums[lang] = sums.get(lang, 0) + total
        for lang, total in sums.items():
            yield pd.DataFrame({"lang": [lang], "total": [total]})

    def added(parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"lang": parts["lang"].iloc[:1], "total": [np.sum(parts["total"].tolist(), axis=0)]})

    schema = "lang string, total array<double>"
    table = sample.repartition(LEARNING_TASKS).mapInPandas(summed, schema).groupBy("lang").applyInPandas(added, schema).toPandas().sort_values("lang")
    if not len(table):
        return Profiles([], np.zeros((0, DIMENSIONS), np.float32))
    prototypes = np.array(table["total"].tolist(), np.float64)
    norms = np.linalg.norm(prototypes, axis=1, keepdims=True)
    return Profiles(table["lang"].tolist(), (prototypes / np.maximum(norms, 1e-9)).astype(np.float32))


class GramScores:
    """Products of grams with the prototypes, worked out on first sight, so that a text costs a few sums."""

    def __init__(self, profiles: Profiles):
        self.profiles = profiles
        self._forget()

    def _forget(self):
        self.grams, self.scores = np.empty(0, np.int64), np.empty((0, len(self.profiles.languages)), np.float32)

    def _of(self, grams: np.ndarray) -> np.ndarray:
        if len(self.grams) > 500_000:
            self._forget()
        new = np.setdiff1d(grams, self.grams)
        if len(new):
            known = np.concatenate([self.grams, new])
            order = np.argsort(known)
            self.grams, self.scores = known[order], np.concatenate([self.scores, _vectors().products(new, self.profiles.prototypes)])[order]
        return self.scores[np.searchsorted(self.grams, grams)]

    def cosines(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Cosine of each text with each prototype, and whether the text has letters."""
        grams, text, column, shares = _vectors().counted(texts)
        scores = self._of(grams)
        cosines = [np.bincount(text, shares * scores[column, k], len(texts)) for k in range(scores.shape[1])]
        return np.stack(cosines, axis=1), np.bincount(text, minlength=len(texts)) > 0


def language_of(text: Column | str, profiles: Profiles) -> Column:
    """``lang_pred`` and ``score`` of each text: the closest profile and its cosine, from 0 to 1.

    A text that is null or has no letter, and any text without profiles, gets
    ``und`` and 0.  Among equally close profiles, the first in the alphabet wins.
    """

    @F.pandas_udf("lang_pred string, score double")
    def closest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        gram_scores = GramScores(profiles)
        for texts in batches:
            names, scores = ["und"] * len(texts), np.zeros(len(texts))
            for at in range(0, len(texts) if profiles.languages else 0, 200):
                cosines, known = gram_scores.cosines(texts.iloc[at : at + 200].tolist())
                names[at : at + 200] = [profiles.languages[i] if k else "und" for i, k in zip(cosines.argmax(axis=1), known)]
                scores[at : at + 200] = np.where(known, cosines.max(axis=1).clip(0, 1), 0.0)
            yield pd.DataFrame({"lang_pred": names, "score": scores})

    return closest(text)


def identify_languages(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` by ``language_of``, in place of columns of these names."""
    kept = docs.drop("lang_pred", "score")
    own = with_own_names(kept, "text")
    judged = own.withColumn("language", language_of("text", profiles)).select(*own.columns, "language.*")
    return judged.toDF(*kept.columns, "lang_pred", "score")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every text in ``documents``, with profiles learned from three quarters of the labelled rows."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(True))
    profiles = learn_profiles(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text", held_out.alias("held_out")), profiles).drop("text")
