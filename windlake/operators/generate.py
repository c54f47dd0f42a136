"""Seed tables for the operations database: a maintenance calendar and a power grid.

Both are generated per device row with ``explode(sequence(...))``, so the work
spreads over however many partitions hold the device list, and every value
is a fixed function of the keys: the same inputs always give the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windlake.functions.time import as_timestamp

# One day in eight is a maintenance day, as in the operations database.
MAINTENANCE_ONE_IN = 8
# Power output range of a turbine and the decimals the database keeps.
POWER_MAX = 300
POWER_DECIMALS = 5


def _unit_hash(*cols: Column, buckets: int) -> Column:
    """A well-mixed integer in [0, buckets) from the given columns."""
    return F.pmod(F.xxhash64(*cols), F.lit(buckets))


def maintenance_calendar(devices: DataFrame, start, end, flag: Column | None = None) -> DataFrame:
    """One row per device and day from ``start`` to ``end``, both included.

    ``devices`` has a ``deviceId`` column (repeats are removed). ``maintenance``
    is 1 on about one day in eight, chosen by a hash of device and date,
    unless another ``flag`` Column of ``deviceId`` and ``date`` is given.
    """
    days = F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"), F.expr("INTERVAL 1 DAY"))
    cal = devices.select("deviceId").distinct().select("deviceId", F.explode(days).alias("date"))
    if flag is None:
        flag = (_unit_hash(F.col("deviceId"), F.col("date"), buckets=MAINTENANCE_ONE_IN) == 0).cast("int")
    return cal.select("deviceId", "date", flag.cast("int").alias("maintenance"))


def power_grid(devices: DataFrame, start, end, value: Column | None = None, minutes: int = 10) -> DataFrame:
    """One row per device and ``minutes`` slot from ``start`` to ``end``, both included.

    ``date`` is the slot's UTC date. ``power`` is uniform over 0 to 300 with at
    most five decimals, a hash of device and slot, unless another ``value``
    Column of ``deviceId`` and ``window`` is given.
    """
    slots = F.sequence(as_timestamp(start), as_timestamp(end), F.expr(f"INTERVAL {int(minutes)} MINUTES"))
    grid = devices.select("deviceId").distinct().select("deviceId", F.explode(slots).alias("window"))
    if value is None:
        scale = 10**POWER_DECIMALS
        value = _unit_hash(F.col("deviceId"), F.col("window"), buckets=POWER_MAX * scale + 1) / F.lit(float(scale))
    return grid.select(
        "deviceId", F.to_date("window").alias("date"), "window", value.cast("double").alias("power")
    )
