"""Byte-level BPE through a table of distinct words.

The words of all documents are counted on the cluster, and each word of the table is
encoded once. Encoding a document looks its words up by position and joins their ids;
decoding looks up the piece of each id. The table holds the ``TABLE_WORDS`` most frequent
words of at most ``WORD_LENGTH`` characters, a bounded size, so every task can hold it
and no document is shuffled. Rarer words are encoded where they occur and remembered.

Defined results: a null text counts as empty, with no ids. Rows that repeat are encoded
alike. An empty table gives no rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuepulse.sources.scratch import stored
from venuepulse.llm.words import BYTE_LETTERS, ID, SpacedEncoder, load_tokenizer

TABLE_WORDS = 200_000
WORD_LENGTH = 40
COUNTED_AT_ONCE = 300_000


def _count(batches: Iterator[pa.RecordBatch]):
    def block(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                          names=["word", "uses"])

    counts: Counter = Counter()
    for batch in batches:
        for text in batch.column(0):
            counts.update((text.as_py() or "").split(" ")[1:])  # the words that follow a space
            if len(counts) > COUNTED_AT_ONCE:
                yield block(counts)
                counts.clear()
    yield block(counts)


def _encode_words(batches: Iterator[pa.RecordBatch], tokenizer: str):
    encoder = SpacedEncoder(tokenizer)
    for batch in batches:
        words = batch.column(0)
        yield pa.RecordBatch.from_arrays(
            [words, pa.array([encoder.words[w.as_py()] for w in words], pa.binary())], names=["word", "ids"])


def word_table(docs: DataFrame, tokenizer: str, text_col: str = "text") -> dict[str, bytes]:
    """The most frequent words of ``docs`` and the ids of each with the space before it."""
    counted = docs.select(F.col(text_col).alias("text")).mapInArrow(_count, "word string, uses long")
    uses = stored(counted.where(F.char_length("word") <= WORD_LENGTH).groupBy("word").agg(F.sum("uses").alias("uses"))
                  .where("uses > 1"), "word-counts").withColumn("class", F.floor(F.log2("uses") * 8))
    room, least = TABLE_WORDS, None
    for row in uses.groupBy("class").count().orderBy(F.desc("class")).collect():  # a few hundred rows at most
        if row["count"] > room:
            break
        room, least = room - row["count"], row["class"]
    top = uses.where(F.col("class") >= least if least is not None else F.lit(False)).select("word")
    table = top.mapInArrow(partial(_encode_words, tokenizer=tokenizer), "word string, ids binary").toArrow()
    return dict(zip(table["word"].to_pylist(), table["ids"].to_pylist()))


def _encode(batches: Iterator[pa.RecordBatch], tokenizer: str, table: dict[str, bytes]):
    encoder = SpacedEncoder(tokenizer, table)
    for batch in batches:
        for at in range(0, batch.num_rows, 256):  # few texts at once: ids take more room than text
            part = batch.slice(at, 256)
            ids = [encoder(text.as_py() or "") for text in part.column(1)]
            ends = np.cumsum([0, *map(len, ids)]) // ID.itemsize
            flat = pa.array(np.frombuffer(b"".join(ids), ID).view("<i4"))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)], names=["id", "ids"])


def encode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``id_col`` and the token ids of its whole text."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    table = word_table(docs, tokenizer, text_col)
    return source.mapInArrow(partial(_encode, tokenizer=tokenizer, table=table), f"id {kind}, ids array<int>").withColumnRenamed(
        "id", id_col)


def _transcode(batches: Iterator[pa.RecordBatch], tokenizer: str, table: dict[str, bytes]):
    yield from _decode(_encode(batches, tokenizer, table), tokenizer)


def transcode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``id_col``, the ids of its whole text and the text that they stand for.

    As :func:`decode` after :func:`encode`, but in one Python process per task instead of two.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    table = word_table(docs, tokenizer, text_col)
    return source.mapInArrow(partial(_transcode, tokenizer=tokenizer, table=table), f"id {kind}, ids array<int>, text string").withColumnRenamed(
        "id", id_col)


def _pieces(tokenizer: str) -> list[bytes]:
    """The bytes of every id, special tokens included."""
    loaded = load_tokenizer(tokenizer)
    special = {i: token.content.encode() for i, token in loaded.get_added_tokens_decoder().items()}
    letters = {letter: byte for byte, letter in BYTE_LETTERS.items()}
    vocabulary = {i: bytes(letters[c] for c in piece) for piece, i in loaded.get_vocab(with_added_tokens=False).items() if i not in special}
    vocabulary |= special
    return [vocabulary.get(i, b"") for i in range(max(vocabulary) + 1)]


def _decode(batches: Iterator[pa.RecordBatch], tokenizer: str):
    pieces = _pieces(tokenizer)
    for batch in batches:
        texts = [b"".join(map(pieces.__getitem__, ids.values.to_numpy().tolist())).decode(errors="replace") if ids.is_valid else None
                 for ids in batch.column(1)]
        columns = [batch.column(0), batch.column(1), pa.array(texts, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, names=["id", "ids", "text"])


def decode(tokens: DataFrame, tokenizer: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Per row: ``id_col``, ids and the text that the ids stand for."""
    source = tokens.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(partial(_decode, tokenizer=tokenizer), f"id {kind}, ids array<int>, text string").withColumnRenamed("id", id_col)
