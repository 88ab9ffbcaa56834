"""Secret scanning with a ledger of contents that were scanned before.

Every version of a document is addressed by the SHA-256 of its text. The ledger
holds, per content, the rule versions that have scanned it and what they found.
A run scans only pairs of content and rule version that the ledger lacks, each
content once however many documents carry it, appends the findings, and joins
them back to every document with that content. Raising a rule's version makes the
next run scan all contents again with that rule alone.

Defined results: a null text counts as empty and has no findings. Rows that repeat
an id each get the findings of their own text. An empty table gives no rows.
Positions count code points; the end is exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose group ``group`` has at least ``least`` characters."""

    kind: str
    version: int
    pattern: str
    group: int
    least: int

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule("assign", 1, r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}", 0, 20),
    Rule("hex", 1, r"[0-9a-f]{24,}", 0, 24),
)
FOUND = "array<struct<rule:string,start:int,end:int>>"
LEDGER = f"blob binary, rules array<string>, found {FOUND}"
REDACTED = "[secret]"


def _spans(text: Column, rule: Rule) -> Column:
    """All matches of one rule: the text between matches and the matches alternate, so lengths add up to positions."""
    pattern = F.lit(rule.pattern)
    hits = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.char_length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.char_length).alias("size"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.char_length).alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.lit(None).cast(FOUND).alias("found"))
    start = start.withField("found", F.array().cast(FOUND))

    def step(state: Column, hit: Column) -> Column:
        begin = state["at"] + hit["gap"]
        end = begin + F.coalesce(hit["size"], F.lit(0))
        span = F.struct(F.lit(rule.key).alias("rule"), begin.alias("start"), end.alias("end"))
        kept = F.when(hit["value"] >= rule.least, F.array(span)).otherwise(F.array().cast(FOUND))
        return F.struct(end.alias("at"), F.concat(state["found"], kept).alias("found"))

    return F.when(text.rlike(rule.pattern), F.aggregate(hits, start, step)["found"]).otherwise(F.array().cast(FOUND))


def _read_ledger(spark, path: str) -> DataFrame:
    try:
        return spark.read.schema(LEDGER).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER)


def scan_secrets(
    docs: DataFrame, ledger: str, id_col: str = "doc_id", text_col: str = "text", rules: tuple[Rule, ...] = RULES,
) -> DataFrame:
    """Per row of ``docs``: ``id_col``, blob and found (rule, start, end), by start and then rule order.

    ``ledger`` is a folder of Parquet files on storage that the cluster shares;
    it is created by the first run and appended to by later ones.
    """
    spark = docs.sparkSession
    current = F.array(*[F.lit(r.key) for r in rules])
    versions = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    versions = versions.withColumn("blob", F.unhex(F.sha2(F.col("text").cast("binary"), 256)))
    scanned = _read_ledger(spark, ledger).groupBy("blob").agg(F.flatten(F.collect_list("rules")).alias("rules"))
    # One row carries each content to the scan; which one does not matter.
    unseen = (
        versions.groupBy("blob").agg(F.min("id").alias("id"))
        .join(scanned, "blob", "left")
        .select("blob", "id", F.array_except(current, F.coalesce("rules", F.array().cast("array<string>"))).alias("rules"))
        .where(F.size("rules") > 0)
    )
    carriers = versions.alias("v").join(
        unseen.alias("u").hint("shuffle_hash"),
        F.col("v.id").eqNullSafe(F.col("u.id")) & (F.col("v.blob") == F.col("u.blob")))
    found = F.concat(*[
        F.when(F.array_contains("u.rules", r.key), _spans(F.col("v.text"), r)).otherwise(F.array().cast(FOUND))
        for r in rules])
    carriers.select("v.blob", "u.rules", found.cast(FOUND).alias("found")).write.mode("append").parquet(ledger)

    order = F.array_position(current, F.col("span.rule"))
    findings = (
        _read_ledger(spark, ledger).select("blob", F.explode("found").alias("span"))
        .where(F.array_contains(current, F.col("span.rule")))
        .groupBy("blob").agg(F.array_sort(F.collect_set(F.struct(
            F.col("span.start").alias("start"), order.alias("rank"), F.col("span.end").alias("end"),
            F.col("span.rule").alias("rule")))).alias("found"))
    )
    return versions.select("id", "blob").join(findings, "blob", "left").select(
        F.col("id").alias(id_col), "blob",
        F.coalesce(F.transform("found", lambda s: F.struct(s["rule"], s["start"], s["end"])), F.array().cast(FOUND))
        .cast(FOUND).alias("found"))


def redact_secrets(docs: DataFrame, ledger: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every found span of the text replaced by a marker; rows without findings are unchanged.

    Overlapping spans become one marker. Rows are matched by id and content.
    """
    hits = scan_secrets(docs, ledger, id_col, text_col).where(F.size("found") > 0).dropDuplicates(["blob"]).select("blob", "found")
    text = F.col("text")
    first = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        between = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(span["start"] >= state["at"], F.concat(state["out"], between, F.lit(REDACTED)))
            .otherwise(state["out"]).alias("out"))

    cleaned = F.when(F.col("found").isNull(), text).otherwise(F.aggregate(
        "found", first, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.char_length(text)))))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(text_col).alias("text"))
    rows = rows.withColumn("blob", F.unhex(F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)))
    return rows.join(hits, "blob", "left").withColumn("row", F.col("row").withField(f"`{text_col}`", cleaned)).select("row.*")
