"""Lazy access to the service's tables in one folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from venuepulse import schemas
from venuepulse.sources.growing import read_grown
from venuepulse.sources.tables import read_table, table_path


def history_path(base_dir: str) -> str:
    """Where the nightly archive keeps the check-in history inside a folder of tables."""
    return f"{base_dir.rstrip('/')}/checkin_history"


class Tables:
    """The six tables of the check-in service, read with their fixed schemas."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def path(self, name: str) -> str:
        """Location of table ``name``."""
        return table_path(self.base_dir, name)

    @cached_property
    def venues(self) -> DataFrame:
        """The venue dimension."""
        return read_table(self.spark, self.base_dir, "venues")

    @cached_property
    def members(self) -> DataFrame:
        """Member accounts."""
        return read_table(self.spark, self.base_dir, "members")

    @cached_property
    def friendships(self) -> DataFrame:
        """Directed follow edges (user_id follows friend_id)."""
        return read_table(self.spark, self.base_dir, "friendships")

    @cached_property
    def ratings(self) -> DataFrame:
        """Rating events."""
        return read_table(self.spark, self.base_dir, "ratings")

    @cached_property
    def checkins(self) -> DataFrame:
        """Historical check-ins: the archive once there is one, else the table as delivered."""
        archived = read_grown(self.spark, history_path(self.base_dir), schemas.CHECKINS)
        return read_table(self.spark, self.base_dir, "checkins") if archived is None else archived

    @cached_property
    def messages(self) -> DataFrame:
        """Raw live check-in messages."""
        return read_table(self.spark, self.base_dir, "checkin_messages")
