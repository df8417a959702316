"""Preparation of a text corpus in five stages, from raw documents to tokens.

``run`` applies the stages to the table documents.  Every stage takes what the
one before kept and is written as Parquet before the next one reads it, so a
lost executor never sends the work back further than one stage.  All stages but
the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm import bpe, decontamination, language, near_duplicates, personal_data
from trendlens.llm.common import read_columns, stored

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that can be told; lang becomes the predicted one."""
    docs = docs.select(*COLUMNS)
    found = language.identify(docs, language.train(docs))
    return found.filter(F.col("lang_pred") != language.UNKNOWN).withColumn("lang", F.col("lang_pred")).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates: the one with the smallest doc_id."""
    found = near_duplicates.near_duplicates(docs.select("doc_id", "text"), near_duplicates.CORPUS_SHINGLE)
    others = stored(found.filter(~F.col("kept")).select("doc_id").distinct(), "copies")
    return docs.select(*COLUMNS).join(others, "doc_id", "left_anti").select(*COLUMNS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = decontamination.leaks(docs, read_columns(spark, sf_dir, "benchmark", "item_id", "text"))
    leaking = stored(found.select("doc_id").distinct(), "leaks")
    return docs.select(*COLUMNS).join(leaking, "doc_id", "left_anti").select(*COLUMNS)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a placeholder where personal data stood."""
    masked = personal_data.mask(docs.select(*COLUMNS))
    return masked.withColumn("n_chars", F.char_length("text").cast("long")).select(*COLUMNS)


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The ids of every document, and whether they decode to its text."""
    tokens = bpe.encode_and_decode(docs.select("doc_id", "text", "lang", "source"), bpe.default_tokenizer())
    return tokens.select("doc_id", "lang", "source", bpe.n_ids().alias("n_tokens"), "token_ids",
                         (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))


STAGES = [
    ("language ID", keep_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of the last stage, over all documents."""
    docs = read_columns(spark, sf_dir, "documents", *COLUMNS)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
