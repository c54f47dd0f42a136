"""Column-level building blocks: payload decoding and time labels."""

from windlake.functions.telemetry import parse_event_time, parse_telemetry
from windlake.functions.time import (
    as_timestamp,
    bucket_start,
    hour_label,
    nearest_slot_label,
    stamp_update_time,
)

__all__ = [
    "as_timestamp",
    "bucket_start",
    "hour_label",
    "nearest_slot_label",
    "parse_event_time",
    "parse_telemetry",
    "stamp_update_time",
]
