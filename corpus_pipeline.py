"""Cleaning of a document table for training: language, near-duplicates, repeated passages, benchmark leaks, tokens."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import hand_over_few_texts, shared_folder, with_own_names
from panelcast.llm.decontamination import remove_leaks
from panelcast.llm.language_id import identify_languages, learn_profiles
from panelcast.llm.near_duplicates import group_near_duplicates
from panelcast.llm.piece_codec import encode_texts
from panelcast.llm.pieces import model_path
from panelcast.llm.repeated_passages import remove_repeats

#: A text this far from all language profiles is in none of these languages.  Short labelled
#: texts that no profile had seen scored 0.08 and more, texts in other scripts up to 0.03.
LEAST_LANGUAGE_SCORE = 0.05
#: Texts with fewer letters are too short to judge.
LEAST_LETTERS = 15


def _with_cut_texts(docs: DataFrame, cut: DataFrame) -> DataFrame:
    """``cut`` without texts that have nothing left, and with the lengths of what is left."""
    left = cut.where(F.col("text").isNotNull() & F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and texts unlike every language that the table's labels teach; keep those too short to judge."""
    hand_over_few_texts(spark)
    own = with_own_names(docs, "text")
    judged = identify_languages(own, learn_profiles(docs))
    too_short = ~F.col("text").rlike(rf"(?s)^(?:\P{{L}}*+\p{{L}}){{{LEAST_LETTERS}}}")
    return judged.where((F.col("lang_pred") != "und") & ((F.col("score") >= LEAST_LANGUAGE_SCORE) | too_short)).select(*own.columns).toDF(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, and rows without an id.

    Of several rows with that id, the one whose hash is smallest stays, so that a repeated run keeps the same.
    """
    hand_over_few_texts(spark)
    own = with_own_names(docs, "doc_id", "text")
    own = own.withColumn("row", F.xxhash64("text", F.to_json(F.struct(*own.drop("text").columns))))
    kept = group_near_duplicates(docs).where("kept and doc_id is not null").select("doc_id").distinct()
    chosen = own.groupBy("doc_id").agg(F.min("row").alias("row")).join(kept, "doc_id")
    left = own.join(chosen, ["doc_id", "row"], "left_semi").dropDuplicates(["doc_id", "row"])
    return left.select(*own.columns).union(own.where("doc_id is null")).drop("row").toDF(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words and more that an earlier document has."""
    hand_over_few_texts(spark)
    return _with_cut_texts(docs, remove_repeats(docs))


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut runs of ten words that occur in the table ``benchmark``."""
    return _with_cut_texts(docs, remove_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the texts that are left."""
    hand_over_few_texts(spark)
    return encode_texts(docs, model_path())


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", cut_benchmark_passages),
    ("token_ids", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each stage is written to the shared folder and read by the next."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
