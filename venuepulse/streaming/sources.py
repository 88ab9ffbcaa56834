"""Streaming sources of check-in messages and helpers to run a query."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from venuepulse import schemas


def conform_kafka(df: DataFrame) -> DataFrame:
    """Kafka source columns renamed to the message schema."""
    return df.select(
        F.col("partition").cast("int").alias("topic_partition"),
        F.col("offset").cast("long").alias("message_offset"),
        F.col("timestamp").alias("received_at"),
        F.col("timestampType").cast("int").alias("timestamp_type"),
        "topic",
        F.col("key").alias("message_key"),
        F.col("value").alias("payload"),
    )


def _is_file(spark: SparkSession, path: str, create: bool) -> bool:
    """Whether ``path`` is a single file, asked of the path alone; with ``create`` a missing folder is made."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if files.exists(place):
        return files.getFileStatus(place).isFile()
    if create and files.globStatus(place) is None:  # a pattern without matches gives an empty list
        files.mkdirs(place)
    return False


def message_stream(spark: SparkSession, path: str | None = None, fmt: str = "parquet",
                   max_files_per_trigger: int | None = None, create: bool = False, **options: str) -> DataFrame:
    """Check-in messages as a streaming DataFrame in the message schema.

    ``fmt="kafka"`` subscribes to a topic (pass ``subscribe`` and the broker
    options). For files, ``path`` is a folder of Parquet files or a single
    file; a single file is streamed from its folder through a file-name filter.
    With ``create`` the folder may be missing until the first message is sent.
    """
    if fmt == "kafka":
        return conform_kafka(spark.readStream.format("kafka").options(**options).load())
    reader = spark.readStream.schema(schemas.CHECKIN_MESSAGES).format(fmt).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path, create):
        folder, name = posixpath.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)


def start(writer: DataStreamWriter, checkpoint: str, every: str | None = "5 seconds",
          available_now: bool = False) -> StreamingQuery:
    """Start a query with a checkpoint, in processing-time batches or once over what is available."""
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif every:
        writer = writer.trigger(processingTime=every)
    return writer.start()


def run_available(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Process everything available now, wait for it and return the stopped query."""
    query = start(writer, checkpoint, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
