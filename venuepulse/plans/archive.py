"""Nightly archive: the live feed's check-ins become part of the stored history.

The history lies beside the service's other tables, where :class:`venuepulse.plans.tables.Tables`
finds it, so every batch query run afterwards counts the new check-ins too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuepulse import schemas
from venuepulse.operators.quality import checkin_dedup
from venuepulse.plans.tables import history_path
from venuepulse.sources.growing import add_unseen, read_grown
from venuepulse.sources.messages import MESSAGE_ID, tag_messages
from venuepulse.sources.scratch import stored


def first_message_per_checkin(tagged: DataFrame) -> DataFrame:
    """Check-ins of valid, dated messages; of messages that share a check-in id, the first received."""
    columns = schemas.CHECKINS.fieldNames()
    first = F.min(F.struct("received_at", *MESSAGE_ID, *columns[1:])).alias("first")
    return tagged.where("reason IS NULL").groupBy("checkin_id").agg(first).select(
        "checkin_id", *[F.col("first")[c].alias(c) for c in columns[1:]])


def archive_checkins(spark: SparkSession, messages: DataFrame, checkins: DataFrame, root: str) -> DataFrame:
    """Add the feed's check-ins to the history below ``root`` and return the whole history.

    The first run starts the history with ``checkins``, replays counted once. A check-in id that history
    holds keeps its row. Messages that are no check-in or have no readable time (reason ``no_time``) go to
    ``<root>/unarchived_messages``. Each table changes in one step, and a run that died is completed by
    the next one, since both only take what they lack.
    """
    history = history_path(root)
    if read_grown(spark, history, schemas.CHECKINS) is None:
        add_unseen(checkin_dedup(checkins), history, ["checkin_id"], "created_at")
    undated = F.when(F.col("created_at").isNull(), F.lit("no_time"))
    tagged = stored(tag_messages(messages).withColumn("reason", F.coalesce("reason", undated)), "tagged-messages")
    add_unseen(first_message_per_checkin(tagged), history, ["checkin_id"], "created_at")
    add_unseen(tagged.where("reason IS NOT NULL").select(*MESSAGE_ID, "received_at", "raw", "reason"),
               f"{root}/unarchived_messages", MESSAGE_ID, "received_at")
    return read_grown(spark, history, schemas.CHECKINS)
