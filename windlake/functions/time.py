"""Time labels used by the rollups and reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOT_MINUTES = 10


def as_timestamp(value) -> Column:
    """A timestamp literal from text, a ``datetime`` or a Column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(value).cast("timestamp")


def bucket_start(ts: Column, minutes: int = SLOT_MINUTES) -> Column:
    """Start of the ``minutes``-wide interval since the epoch that holds ``ts``."""
    step = minutes * 60
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / step) * step)


def nearest_slot_label(ts: Column, minutes: int = SLOT_MINUTES) -> Column:
    """The nearest ``minutes`` mark: seconds dropped, minute rounded half up.

    10:04:59 gives 10:00 and 10:05:00 gives 10:10; from 23:55 the label is the
    next midnight. Equivalently ``ts + minutes/2`` floored to a multiple of
    ``minutes`` since the epoch, so ``label - ts`` lies in (-half, +half].
    """
    step = minutes * 60
    return F.timestamp_seconds(F.floor((F.unix_seconds(ts) + step // 2) / step) * step)


def hour_label(ts: Column) -> Column:
    """24-hour clock text without a leading zero, such as ``9:05`` or ``23:59``."""
    return F.date_format(ts, "H:mm")


def stamp_update_time(df: DataFrame, as_of=None) -> DataFrame:
    """Add the audit column ``last_update_at``.

    With ``as_of`` every row gets that instant; without it, the run's start
    time, one value shared by all rows of the run.
    """
    value = F.current_timestamp() if as_of is None else as_timestamp(as_of)
    return df.withColumn("last_update_at", value)
