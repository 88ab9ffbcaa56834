"""Exact deduplication that shuffles only rows whose text may be repeated.

Two passes over a Bloom filter. The first sets, for every text, two bits in one
block of the filter and keeps the bits that were set at least twice. In the
second pass a text whose two bits are not both kept is certainly unique and
passes straight through; the others, repeats and a few false alarms, are grouped
exactly. Texts are equal when they are identical without ASCII white space.

Defined results: a null text counts as empty, so null and blank texts form one
group. Of equal texts the longest original stays, then the smallest id; a null id
sorts before others. Rows that repeat an id with the same text share one verdict,
and :func:`drop_duplicates` keeps one of them. An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuepulse.sources.scratch import stored

WHITE_SPACE = " \t\n\x0b\f\r"
BLOCK_BITS = 32768  # bits that bitmap_construct_agg packs into one binary value
BITS_PER_ROW = 16
# The filter is broadcast, so its size has a ceiling of 8192 blocks of 4 KB. Beyond
# half a billion rows more unique texts take the exact way; no result changes.
MAX_BLOCKS = 8192


def _digests(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.col(id_col).alias("id"),
        F.char_length(text).alias("n_chars"),
        F.unhex(F.sha2(F.translate(text, WHITE_SPACE, "").cast("binary"), 256)).alias("digest"))


def _cells(digest: Column, blocks: int) -> tuple[Column, Column]:
    """The filter block of a digest and its two bits there."""
    spread = F.xxhash64(digest)
    bits = F.array(F.shiftright(spread, 16).bitwiseAND(BLOCK_BITS - 1), F.shiftright(spread, 40).bitwiseAND(BLOCK_BITS - 1))
    return F.pmod(F.xxhash64(digest, F.lit(1)), F.lit(blocks)), bits


def _repeat_filter(digests: DataFrame, blocks: int) -> DataFrame:
    """One bitmap per filter block with the bits that more than one row set."""
    block, bits = _cells(F.col("digest"), blocks)
    return (
        digests.select(block.alias("block"), F.explode(F.array_distinct(bits)).alias("bit"))
        .groupBy("block", "bit").count().where("count > 1")
        .groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bitmap"))
    )


def _maybe_repeated(rows: DataFrame, seen_twice: DataFrame, blocks: int) -> DataFrame:
    """``rows`` (with a digest) and the column ``maybe_repeated``."""
    block, bits = _cells(F.col("digest"), blocks)

    def is_set(bit: Column) -> Column:
        byte = F.conv(F.hex(F.substring(F.col("bitmap"), (F.shiftright(bit, 3) + 1).cast("int"), F.lit(1))), 16, 10)
        return F.getbit(byte.cast("int"), bit.bitwiseAND(7).cast("int")) == 1

    return (
        rows.withColumn("block", block).join(F.broadcast(seen_twice), "block", "left")
        .withColumn("maybe_repeated", F.coalesce(is_set(bits[0]) & is_set(bits[1]), F.lit(False)))
        .drop("block", "bitmap")
    )


def _prepare(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame, int]:
    digests = stored(_digests(docs, id_col, text_col), "text-digests")
    blocks = min(MAX_BLOCKS, digests.count() * BITS_PER_ROW // BLOCK_BITS + 1)
    return digests, _repeat_filter(digests, blocks), blocks


def _groups(repeats: DataFrame) -> DataFrame:
    best = F.min(F.struct((-F.col("n_chars")).alias("shortness"), F.col("id")))
    return repeats.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"), best["id"].alias("keep_id"))


def duplicate_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``id_col``, keep_id, group_size, kept and text_sha256 (of the text without white space)."""
    digests, seen_twice, blocks = _prepare(docs, id_col, text_col)
    marked = _maybe_repeated(digests, seen_twice, blocks)
    repeats = marked.where("maybe_repeated")
    # A stored table of groups lets adaptive execution split the rows of a very large group.
    grouped = repeats.join(stored(_groups(repeats), "text-groups"), "digest").select("id", "digest", "keep_id", "group_size")
    unique = marked.where("NOT maybe_repeated").select(
        "id", "digest", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    return unique.unionByName(grouped).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, all columns unchanged; only possible repeats are shuffled."""
    digests, seen_twice, blocks = _prepare(docs, id_col, text_col)
    groups = _groups(_maybe_repeated(digests, seen_twice, blocks).where("maybe_repeated"))
    keep = stored(groups, "text-groups").select("digest", "keep_id")
    text = F.coalesce(F.col(text_col), F.lit(""))
    packed = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(id_col).alias("id"),
        F.unhex(F.sha2(F.translate(text, WHITE_SPACE, "").cast("binary"), 256)).alias("digest"),
        F.char_length(text).alias("n_chars"))
    marked = _maybe_repeated(packed, seen_twice, blocks)
    winners = (
        marked.where("maybe_repeated").join(keep, "digest")
        .where(F.col("id").eqNullSafe(F.col("keep_id")))
        .groupBy("digest").agg(F.max_by("row", "n_chars").alias("row"))
    )
    return marked.where("NOT maybe_repeated").select("row.*").unionByName(winners.select("row.*"))
