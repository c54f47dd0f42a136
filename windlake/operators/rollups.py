"""Time-bucket aggregates of the turbine and weather readings, and key reduction.

All aggregates are declarative (``avg``, ``min``, ``max`` of a struct), so
Spark combines them map-side before the shuffle: a device that sends a third
of all messages still only ships one partial row per bucket and task. The
functions accept batch or streaming input; a streaming caller adds its
watermark on ``timestamp`` first, and the grouping on the ``window`` struct
lets Spark evict closed buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windlake.functions.time import nearest_slot_label

TURBINE_MEASURES = ("rpm", "angle")
WEATHER_MEASURES = ("temperature", "humidity", "windspeed")


def latest_direction() -> Column:
    """Wind direction of the latest reading in a group.

    Among readings of the same second the greatest non-null text in binary
    order wins; null only when all of them lack a direction.
    """
    return F.max(F.struct("timestamp", "winddirection")).getField("winddirection")


def _bucketed(df: DataFrame, width: str, aggs: list[Column]) -> DataFrame:
    return (
        df.where(F.col("timestamp").isNotNull())
        .groupBy("date", F.window("timestamp", width).alias("agg_window"), "deviceId")
        .agg(*aggs, F.min("timestamp").alias("first_seen"))
    )


def _means(names: Sequence[str]) -> list[Column]:
    return [F.avg(n).alias(n) for n in names]


def _ten_minute(df: DataFrame, aggs: list[Column], out: Sequence[str]) -> DataFrame:
    return _bucketed(df, "10 minutes", aggs).select(
        "date",
        F.col("agg_window.start").alias("bucket_start"),
        nearest_slot_label(F.col("first_seen")).alias("window"),
        "deviceId",
        *out,
    )


def turbine_ten_minute(turbine: DataFrame) -> DataFrame:
    """Mean rpm and angle per date, 10-minute bucket and device.

    Rows are grouped by the bucket that holds them but labelled (``window``)
    by the nearest 10-minute mark of the bucket's earliest reading, so a
    bucket first seen in its last five minutes takes the next bucket's start,
    and from 23:55 the next midnight while ``date`` stays. Two buckets can
    thus share ``(date, window, deviceId)``; ``bucket_start`` tells them apart.
    """
    return _ten_minute(turbine, _means(TURBINE_MEASURES), TURBINE_MEASURES)


def weather_ten_minute(weather: DataFrame) -> DataFrame:
    """Mean temperature, humidity and wind speed plus the latest wind direction,
    per date, 10-minute bucket and station, labelled as in ``turbine_ten_minute``."""
    aggs = _means(WEATHER_MEASURES) + [latest_direction().alias("winddirection")]
    return _ten_minute(weather, aggs, (*WEATHER_MEASURES, "winddirection"))


def turbine_hourly(turbine: DataFrame) -> DataFrame:
    """Mean rpm and angle per date, clock hour (``window`` = its start) and device."""
    return _bucketed(turbine, "1 hour", _means(TURBINE_MEASURES)).select(
        "date", F.col("agg_window.start").alias("window"), "deviceId", *TURBINE_MEASURES
    )


def weather_hourly(weather: DataFrame) -> DataFrame:
    """Hourly weather means and latest wind direction per date, hour and station."""
    aggs = _means(WEATHER_MEASURES) + [latest_direction().alias("winddirection")]
    return _bucketed(weather, "1 hour", aggs).select(
        "date",
        F.col("agg_window.start").alias("window"),
        "deviceId",
        *WEATHER_MEASURES,
        "winddirection",
    )


def keep_greatest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the row whose ``order_by`` values are greatest.

    Ties on ``order_by`` go to the greatest remaining columns in their order,
    so the choice is deterministic and a second pass changes nothing. Nulls
    count as smallest and a null key is a key like any other. It is one
    ``max`` over a struct, which Spark pre-aggregates map-side, so a hot key
    never gathers its rows in one task.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    best = F.max(F.struct(*order_by, *rest)).alias("_best")
    return df.groupBy(*keys).agg(best).select(
        *[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in df.columns]
    )


def dedup_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] | None = None) -> DataFrame:
    """One row per key ahead of a merge.

    With ``order_by`` the kept row is the greatest by those columns (then by
    the other columns); without it an arbitrary row of each key is kept.
    """
    if order_by:
        return keep_greatest(df, keys, order_by)
    return df.dropDuplicates(list(keys))
