"""Replaying the check-in history through the live path, at a chosen pace.

The history is first written once in order of time, cut into files. A streaming query then
sends a few of these files at each trigger. Its file sink publishes a piece whole or not at
all, and its checkpoint knows what has been sent, so a replay that was stopped goes on where
it was when it is called again with the same folders, and every check-in reaches a file feed
exactly once. A message topic may get the piece that was under way when a replay died twice.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuepulse.sources.sinks import checkin_payload, latest_version, write_version
from venuepulse.streaming.jobs import to_files
from venuepulse.streaming.sources import start


def replay_history(checkins: DataFrame, feed: str, root: str, pieces: int = 12, every: str = "5 seconds",
                   fmt: str = "parquet", **options: str) -> None:
    """Send every row of ``checkins`` as a message to ``feed``, in about ``pieces`` pieces, and return when all are sent.

    ``feed`` is a folder that :func:`~venuepulse.streaming.sources.message_stream` can read at the
    same time, or with ``fmt="kafka"`` a topic (pass the broker options). ``root`` holds the
    ordered history and the checkpoint of this replay. Rows are dealt by time and id, so that many
    check-ins of one moment still spread over files. An empty history sends nothing.
    """
    spark = checkins.sparkSession
    files = max(pieces, int(spark.conf.get("spark.sql.shuffle.partitions")))
    history = f"{root}/history"
    version = latest_version(spark, history)
    if version is None:
        write_version(checkins.repartitionByRange(files, "created_at", "checkin_id"), history)
        version = latest_version(spark, history)
    rows = (spark.readStream.schema(checkins.schema).option("maxFilesPerTrigger", ceil(files / pieces))
            .parquet(f"{history}/version={version}"))
    payload = F.col("payload").cast("binary")
    if fmt == "kafka":
        writer = checkin_payload(rows).select(payload.alias("value")).writeStream.format("kafka").options(topic=feed, **options)
        query = start(writer, f"{root}/checkpoint", every)
    else:
        query = to_files(checkin_payload(rows).select(F.current_timestamp().alias("received_at"), payload.alias("payload")),
                         feed, f"{root}/checkpoint", every)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
