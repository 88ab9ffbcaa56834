"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_near_duplicates_leave_other_texts_of_their_id(spark):
    words = [f"word{i}" for i in range(60)]
    text, changed, other = " ".join(words), " ".join([*words[:-1], "end"]), " ".join(reversed(words))
    rows = [(1, text, "x"), (2, changed, "x"), (2, other, "y"), (None, None, None), (3, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, version string")
    kept = corpus_pipeline.keep_one_version(spark, docs, "")
    assert kept.columns == docs.columns
    assert set(map(tuple, kept.collect())) == {rows[0], *rows[2:]} and kept.count() == 4
    assert corpus_pipeline.keep_one_version(spark, docs.limit(0), "").count() == 0


def test_stages_keep_clean_documents_and_change_the_others(spark):
    """Each stage on its own, then the whole chain. The texts and the credential are made up for the test."""
    words = {"aa": "kala mana tavi suomo reka".split(), "bb": "schtz grund pfeil krumm zwerg".split()}
    rows = []
    for i in range(60):
        lang = ("aa", "bb")[i % 2]
        rows.append((i, " ".join(random.Random(i).choices(words[lang], k=60)), lang, i))
    secret = rows[4][1] + " password = hunter2hunter2 " + rows[6][1]
    rows += [(100, secret, "aa", 9), (101, rows[0][1].replace(" ", "  ") + "\n", "aa", 9), (102, "½ ² 123 --", None, 9), (103, None, "aa", 9),
             (104, rows[2][1] + " " + rows[8][1] + " kala", "aa", 9), (105, rows[2][1] + " " + rows[8][1] + " mana", "aa", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long")

    def ids(df):
        return {r.doc_id for r in df.collect()}

    everything = {r[0] for r in rows}
    assert ids(corpus_pipeline.keep_known_languages(spark, docs, "")) == everything - {102, 103}
    assert ids(corpus_pipeline.keep_one_copy(spark, docs, "")) == everything - {0}  # the longer copy stays
    assert ids(corpus_pipeline.keep_one_version(spark, docs, "")) == everything - {101, 105}
    cleaned = {r.doc_id: r for r in corpus_pipeline.remove_secrets(spark, docs, "").collect()}
    assert "hunter2" not in cleaned[100].text and cleaned[100].n_chars == len(cleaned[100].text)
    assert {i for i, r in cleaned.items() if r.text != dict((r[0], r[1]) for r in rows)[i]} == {100}
    assert corpus_pipeline.remove_secrets(spark, docs.drop("n_chars"), "").columns == ["doc_id", "text", "lang"]

    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, "")
        assert kept.columns == docs.columns, name
    pieces = corpus_pipeline.pack_sequences(spark, kept, "")
    assert ids(pieces) == everything - {0, 102, 103, 105}
    assert pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").isEmpty()
