"""Column expressions. Each returns a ``Column`` evaluated inside Spark."""

from venuepulse.functions.geo import haversine_km, within_box
from venuepulse.functions.scales import crowd_tier, intensity
from venuepulse.functions.text import (
    as_id,
    as_number,
    category_key,
    clean_text,
    event_time,
    ingest_time,
    field,
    split_fields,
    strip_ws,
)
from venuepulse.functions.time import epoch_bucket, hour_of_day, utc_date, utc_text

__all__ = [
    "as_id",
    "as_number",
    "category_key",
    "clean_text",
    "crowd_tier",
    "epoch_bucket",
    "event_time",
    "field",
    "haversine_km",
    "hour_of_day",
    "ingest_time",
    "intensity",
    "split_fields",
    "strip_ws",
    "utc_date",
    "utc_text",
    "within_box",
]
