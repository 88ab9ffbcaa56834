"""Live stays that late and out-of-order check-ins correct.

Event time is cut into slots as long as ``max_stay``, so a check-in can only change stays
of its user in its own slot and the one before. Each micro-batch stores its check-ins by
slot, reads back the slots around them, and appends the stays of every (user, slot) it
touched under its batch id. Readers take each (user, slot) from the newest batch that has
it (:func:`current_stays`), so the result equals the stays of all check-ins so far,
however late one arrives. A batch replayed after a failure overwrites its own rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from venuepulse.functions.time import interval_micros
from venuepulse.operators.stays import crowd_at, user_stays
from venuepulse.sources.messages import parse_checkin_messages
from venuepulse.sources.sinks import read_batch_partitions, write_batch_partition
from venuepulse.streaming.sources import start

STAY_COLUMNS = ["checkin_id", "user_id", "venue_id", "stay_start", "stay_end"]
_CHECKINS = "user_id bigint, checkin_id bigint, venue_id bigint, created_at timestamp"


def user_stays_stream(messages: DataFrame, target: str, checkpoint: str, max_stay: str = "2 hours",
                      every: str = "5 seconds", available_now: bool = False, clock: str | None = None) -> StreamingQuery:
    """Store the stays that each micro-batch adds or changes in ``target``; read them with :func:`current_stays`.

    With ``clock`` each batch also stores the latest check-in time there that was not in the future when received.
    """
    spark = messages.sparkSession
    archive = f"{checkpoint}/checkins"
    slot_us = interval_micros(max_stay)

    def slot(time: str) -> Column:
        return F.floor(F.unix_micros(time) / F.lit(slot_us)).cast("long")

    def process(batch: DataFrame, batch_id: int) -> None:
        new = (parse_checkin_messages(batch).where(F.col("created_at").isNotNull())
               .select("user_id", "checkin_id", "venue_id", "created_at", "received_at", slot("created_at").alias("slot"))).cache()
        try:
            around = sorted({row["slot"] + step for row in new.select("slot").distinct().collect() for step in (-1, 0, 1)})
            if not around:
                return
            if clock:
                past = new.where("created_at <= received_at").select(F.unix_micros(F.max("created_at")).alias("moment"))
                write_batch_partition(past.where("moment IS NOT NULL"), clock, batch_id)
            (new.drop("received_at").withColumn("batch_id", F.lit(batch_id).cast("long")).hint("rebalance", "slot")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("slot", "batch_id").parquet(archive))
            touched = new.select("user_id", F.explode(F.array(F.col("slot") - 1, F.col("slot"))).alias("slot")).distinct()
            # Only the folders of these slots are listed and read.
            stored = (spark.read.schema(f"{_CHECKINS}, slot bigint, batch_id bigint").option("basePath", archive)
                      .parquet(f"{archive}/slot={{{','.join(map(str, around))}}}"))
            theirs = stored.join(new.select("user_id").distinct(), "user_id", "left_semi")
            stays = user_stays(theirs, max_stay).withColumn("slot", slot("stay_start")).join(
                touched, ["user_id", "slot"], "left_semi")
            write_batch_partition(stays.select(*STAY_COLUMNS, "slot"), target, batch_id)
        finally:
            new.unpersist()

    return start(messages.writeStream.foreachBatch(process), checkpoint, every, available_now)


def live_crowd(spark: SparkSession, target: str, clock: str, max_stay: str = "2 hours", as_of: datetime | None = None) -> DataFrame:
    """Per venue the users who are there at one moment: (venue_id, users, as_of).

    The moment is ``as_of`` or the newest time in ``clock``. Stays are looked up when asked, so one that has
    ended no longer counts although its user sent nothing new. Only the stays of two slots are read.
    """
    if as_of is None:
        times = read_batch_partitions(spark, clock, "moment long, batch_id long")
        newest = times.agg(F.max("moment")).collect()[0][0] if times is not None else None
        moment = F.timestamp_micros(F.lit(newest).cast("long"))
    else:
        moment = F.lit(as_of)
    slot = F.floor(F.unix_micros(moment) / F.lit(interval_micros(max_stay)))
    return crowd_at(current_stays(spark, target, (slot - 1, slot)), moment)


def current_stays(spark: SparkSession, target: str, slots: tuple[Column, Column] | None = None) -> DataFrame:
    """The stays of all check-ins received so far, or only those that start between two time slots."""
    stored = read_batch_partitions(spark, target)
    if stored is not None and slots is not None:
        stored = stored.where(F.col("slot").between(*slots))
    if stored is None:
        return spark.createDataFrame([], "checkin_id bigint, user_id bigint, venue_id bigint, "
                                         "stay_start timestamp, stay_end timestamp")
    newest = F.rank().over(Window.partitionBy("user_id", "slot").orderBy(F.desc("batch_id")))
    return stored.withColumn("_age", newest).where("_age = 1").select(*STAY_COLUMNS)
