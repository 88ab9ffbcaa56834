"""One function per corpus job, ``(spark, base_dir) -> DataFrame`` over a folder of ``<table>.parquet``.

Each runs its operator over the whole table and returns one comparable row per
document: counts, positions and digests instead of texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venuepulse.llm import exact_dedup, jaccard, language, licences, neighbours, packing, quality, secrets, simhash, tokens, warc
from venuepulse.llm.words import tokenizer_path
from venuepulse.session import new_work_dir


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A fixed fold per document, by checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents with the same text but for white space, and which of them stays."""
    return exact_dedup.duplicate_verdicts(_table(spark, base_dir, "documents"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials and keys per document: counts by kind, all spans, and their digest."""
    ledger = f"{new_work_dir(spark, 'secret-ledger')}/ledger"
    found = secrets.scan_secrets(_table(spark, base_dir, "documents"), ledger)

    def kind(span: Column) -> Column:
        return F.split_part(span["rule"], F.lit("@"), F.lit(1))

    spans = F.array_join(F.transform("found", lambda s: F.concat_ws(":", kind(s), s["start"], s["end"])), ",")

    def count(name: str) -> Column:
        return F.size(F.filter("found", lambda s: kind(s) == name)).cast("long")

    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(spans.cast("binary"), 256).alias("base_sha256"), spans.alias("spans"))


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence texts and notices per document: their number, the licences, and all spans with the Dice coefficient."""
    found = licences.scan_licences(_table(spark, base_dir, "documents"))
    spans = F.transform("found", lambda s: F.concat_ws(":", s["licence"], s["start"], s["end"], F.round(s["dice"], 4)))
    return found.select(
        "doc_id", F.size("found").cast("long").alias("n_found"),
        F.array_join(F.array_sort(F.array_distinct("found.licence")), ",").alias("licences"),
        F.array_join(spans, ",").alias("spans"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document as pieces of at most 2048 tokens, placed in as few training sequences as possible."""
    return packing.pack_documents(
        _table(spark, base_dir, "documents"), tokenizer_path("word_bpe_49k.json"), with_ids=False)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to web archives, index the archives, and list what the index holds."""
    folder = new_work_dir(spark, "archives")
    pages = _table(spark, base_dir, "pages")
    warc.write_archives(pages, f"{folder}/warc")
    warc.write_index(warc.read_archives(spark, f"{folder}/warc"), f"{folder}/index")
    kind = pages.schema["page_id"].dataType
    return warc.read_index(spark, f"{folder}/index").select(
        F.col("page_id").cast(kind), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from two of three folds; ``held_out`` marks the third."""
    docs = _table(spark, base_dir, "documents")
    held_out = F.coalesce(_fold(3) == 1, F.lit(False))
    model = language.train_language_model(docs.where(~held_out))
    return language.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quality score for every document, learned from three of four folds; ``held_out`` marks the fourth."""
    docs = _table(spark, base_dir, "documents")
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    model = quality.train_quality_model(docs, _table(spark, base_dir, "labels").where(~held_out))
    return quality.score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, by inner product."""
    vectors = _table(spark, base_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def token_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    path = tokenizer_path("byte_bpe_50k.json")
    decoded = tokens.transcode(_table(spark, base_dir, "documents"), path)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents linked by a Jaccard index of at least 0.8 over five-word shingles, with their components."""
    return jaccard.link_documents(_table(spark, base_dir, "documents"))


def fingerprint_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents whose SimHash fingerprints differ in at most three bits, with their groups."""
    return simhash.near_duplicates(_table(spark, base_dir, "documents"))
