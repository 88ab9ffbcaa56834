"""Fixed, typed schemas of the input tables and of the message feed."""

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


VENUES = _schema(
    ("venue_id", LongType()),
    ("venue_name", StringType()),
    ("category", StringType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
)

MEMBERS = _schema(
    ("user_id", LongType()),
    ("handle", StringType()),
    ("home_latitude", DoubleType()),
    ("home_longitude", DoubleType()),
    ("home_city", StringType()),
    ("joined_at", TimestampType()),
)

# Directed edge: user_id follows friend_id. Files keep the friend first.
FRIENDSHIPS = _schema(("friend_id", LongType()), ("user_id", LongType()))

RATINGS = _schema(
    ("user_id", LongType()),
    ("venue_id", LongType()),
    ("rating", DoubleType()),
    ("rated_at", TimestampType()),
)

CHECKINS = _schema(
    ("checkin_id", LongType()),
    ("user_id", LongType()),
    ("venue_id", LongType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("created_at", TimestampType()),
)

# Raw messages as a message-broker source delivers them.
CHECKIN_MESSAGES = _schema(
    ("topic_partition", IntegerType()),
    ("message_offset", LongType()),
    ("received_at", TimestampType()),
    ("timestamp_type", IntegerType()),
    ("topic", StringType()),
    ("message_key", BinaryType()),
    ("payload", BinaryType()),
)

# Typed check-ins parsed from messages, with the message identity kept.
PARSED_CHECKINS = _schema(
    ("topic_partition", IntegerType()),
    ("message_offset", LongType()),
    ("received_at", TimestampType()),
    ("checkin_id", LongType()),
    ("user_id", LongType()),
    ("venue_id", LongType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("created_at", TimestampType()),
)

FRIEND_AVERAGES = _schema(("user_id", LongType()), ("venue_id", LongType()), ("rating", DoubleType()))

TABLES = {
    "venues": VENUES,
    "members": MEMBERS,
    "friendships": FRIENDSHIPS,
    "ratings": RATINGS,
    "checkins": CHECKINS,
    "checkin_messages": CHECKIN_MESSAGES,
}
