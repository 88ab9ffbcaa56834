"""From raw documents to packed training sequences, in five stages.

Each stage is a function ``(spark, docs, base_dir) -> DataFrame`` over everything that the
stage before it kept. Its result is written as Parquet and read again as the next one's
input, so a failed run can go on from the last finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuepulse.llm import exact_dedup, jaccard, language, packing, secrets
from venuepulse.sources.scratch import stored
from venuepulse.llm.words import tokenizer_path
from venuepulse.session import new_work_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; the model learns from the documents' own labels."""
    return language.keep_identified(docs, language.train_language_model(docs))


def keep_one_copy(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one of the documents that differ in white space only."""
    return exact_dedup.drop_duplicates(docs)


def keep_one_version(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates.

    An id that several texts share loses only those texts that are near duplicates.
    """
    version = F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("body"))
    linked = jaccard.link_documents(docs.select(version.alias("version"), "text"), "version")
    # As a stored table its size is known, so a short list spares the texts a shuffle.
    others = stored(linked.where("version <> component_id").select("version"), "near-duplicates")
    return docs.join(others, version == others["version"], "left_anti")


def remove_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace credentials and keys in the texts by a marker; no document is dropped."""
    cleaned = secrets.redact_secrets(docs, f"{new_work_dir(spark, 'secret-ledger')}/ledger")
    if "n_chars" not in docs.columns:
        return cleaned
    size = F.coalesce(F.char_length("text"), F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return cleaned.withColumn("n_chars", size)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", keep_one_copy),
    ("near duplicates", keep_one_version),
    ("secrets", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over ``<base_dir>/documents.parquet``; returns the packed pieces."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
