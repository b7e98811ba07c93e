"""Severity of toxic texts by cumulative-link ordinal regression on word features."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

#: Labelled documents that the model is fitted on, on average, if there are more.
FITTED_ROWS = 8_000
#: Feature slots, and documents that a feature must occur in to count.
SLOTS, LEAST_DOCS = 1 << 18, 5
#: Strength of the penalty on weights, and steps of the fit.
PENALTY, STEPS = 2e-3, 400
#: Numbers of letters at the start of a word that make features of their own, for inflected words.
STEMS = (4, 5)

_WORD = re.compile(r"[^\W\d_]+")


@lru_cache(maxsize=500_000)
def _slots(word: str) -> tuple[int, ...]:
    return tuple(xxh32_intdigest(w) % SLOTS for w in (word, *(f"{n} {word[:n]}" for n in STEMS)))


def features(text: str | None) -> np.ndarray:
    """Feature slots of the distinct words of a text and of their first letters."""
    return np.unique(np.array([s for w in set(_WORD.findall((text or "").lower())) for s in _slots(w)], np.int32))


@dataclass
class SeverityModel:
    """One weight per feature, and rising thresholds between the grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, texts: pd.Series) -> np.ndarray:
        """Probabilities that each text's grade lies above 0, above 1 and so on."""
        strength = np.array([self.weights[features(t)].sum() for t in texts])
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - strength[:, None], -50, 50)))


def fit_severity(found: list[np.ndarray], grades: np.ndarray) -> SeverityModel:
    """Fit the chance of a grade above ``k`` as ``sigmoid(weights - threshold k)``, with the same weights for all ``k``.

    Accelerated gradient steps; after each, small weights shrink to zero.
    Features of more than half of the documents are left out, and the others
    are scaled by how rare they are, so that a rare but telling word counts.
    """
    n, top = len(found), int(grades.max()) if len(grades) else 0
    if top == 0:
        return SeverityModel(np.zeros(SLOTS, np.float32), np.array([50.0]))
    row, slot = np.repeat(np.arange(n), [len(f) for f in found]), np.concatenate(found)
    docs = np.bincount(slot, minlength=SLOTS)
    use = ((docs >= LEAST_DOCS) & (docs <= n / 2))[slot]
    row, slot = row[use], slot[use]
    kinds, column = np.unique(slot, return_inverse=True)
    scale = np.sqrt(n / docs[kinds])

    def strengths(weights: np.ndarray) -> np.ndarray:
        return np.bincount(row, (weights * scale)[column], minlength=n)

    def slopes(errors: np.ndarray) -> np.ndarray:
        return np.bincount(column, errors[row], minlength=len(kinds)) * scale / n

    steepest, largest = np.ones(len(kinds)), 1.0
    for _ in range(20):
        steepest = slopes(strengths(steepest / max(largest, 1e-9)))
        largest = np.linalg.norm(steepest)
    rate = 4 / (1.1 * top * max(largest, 1.0))

    is_above = grades[:, None] > np.arange(top)
    share = is_above.mean(axis=0).clip(1e-6, 1 - 1e-6)
    thresholds, momentum = np.log((1 - share) / share), 1.0
    w = ahead = np.zeros(len(kinds))
    for _ in range(STEPS):
        error = 1 / (1 + np.exp(np.clip(thresholds - strengths(ahead)[:, None], -50, 50))) - is_above
        step = ahead - rate * slopes(error.sum(axis=1))
        new = np.sign(step) * np.maximum(np.abs(step) - rate * PENALTY, 0)
        after = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead, w, momentum = new + (momentum - 1) / after * (new - w), new, after
        thresholds = np.maximum.accumulate(thresholds + error.mean(axis=0))
    weights = np.zeros(SLOTS, np.float32)
    weights[kinds] = w * scale
    return SeverityModel(weights, thresholds)


def graded(found: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Grades 0, 1 and 2 from yes-or-no labels.

    Grade 0 is not toxic.  Toxic texts with more than the median number of
    features that occur almost only in toxic texts are grade 2, others grade 1.
    """
    slot = np.concatenate([*found, np.empty(0, np.int32)]).astype(np.int64)
    marked = np.repeat(toxic, [len(f) for f in found])
    total, bad = np.bincount(slot, minlength=SLOTS), np.bincount(slot[marked], minlength=SLOTS)
    telling = (total >= LEAST_DOCS) & (bad >= 0.9 * total)
    counts = np.array([telling[f].sum() for f in found])
    return np.where(toxic, np.where(counts > np.median(counts[toxic]), 2, 1), 0) if toxic.any() else np.zeros(len(found), int)


def learn_severity(labelled: DataFrame, rows: int = FITTED_ROWS) -> SeverityModel:
    """A model from ``text`` and ``toxic`` (0 or 1); null labels are left out.

    Of more than ``rows`` documents, a share that gives about so many is used,
    picked by a hash of the text.
    """
    labelled = labelled.where("toxic is not null").select("text", "toxic")
    share = min(1.0, rows / max(1, labelled.count()))
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.lit(int(share * (1 << 20))))

    def described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"found": [features(t).tobytes() for t in batch["text"]], "toxic": batch["toxic"] > 0})

    rows_found = sample.mapInPandas(described, "found binary, toxic boolean").toPandas()
    found = [np.frombuffer(f, np.int32) for f in rows_found["found"]]
    return fit_severity(found, graded(found, rows_found["toxic"].to_numpy(bool)))


def severity_of(text: Column | str, model: SeverityModel) -> Column:
    """``severity``, the expected grade, and ``p_toxic``, the chance of any grade above 0."""

    @F.pandas_udf("severity double, p_toxic double")
    def judged(texts: pd.Series) -> pd.DataFrame:
        above = model.above(texts)
        return pd.DataFrame({"severity": above.sum(axis=1), "p_toxic": above[:, 0]})

    return judged(text)


def rate_toxicity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Severity of every document: ``doc_id, severity, p_toxic, toxic``.

    A text without words, null included, has the severity of a text without
    telling words.  Repeated rows give repeated results, a null id stays null,
    and other columns are ignored.
    """
    return docs.select("doc_id", severity_of("text", model).alias("s")).select("doc_id", "s.*", (F.col("s.p_toxic") >= 0.5).alias("toxic"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Severity of every text in ``documents``, learned from the table ``labels``."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").select("doc_id", "toxic")
    return rate_toxicity(docs, learn_severity(docs.join(labels, "doc_id")))
