"""Gold joins: turbine readings with site weather, maintenance flag and power.

All joins are inner equi-joins with bag semantics; null keys never match. No
side is forced to broadcast, because every side grows with the fleet and the
calendar: Spark plans sort-merge joins, and adaptive execution switches a side
to broadcast only when its measured size is under the broadcast threshold.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windlake.functions.time import hour_label, stamp_update_time
from windlake.schemas import GOLD_COLUMNS, KEY

WEATHER_VALUES = ["temperature", "humidity", "windspeed", "winddirection"]


def join_weather(turbine: DataFrame, weather: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Give every turbine row the site weather of its date and window.

    The station id is dropped and the turbine's kept, with the turbine
    columns named in ``carry``. The join assumes one station per window:
    with two, every turbine row appears twice.
    """
    w = weather.select("date", "window", *WEATHER_VALUES)
    t = turbine.select("date", "window", "deviceId", "rpm", "angle", *carry)
    return t.join(w, ["date", "window"])


def join_maintenance(df: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Add the daily maintenance flag to each row of the same device and day."""
    m = maintenance.select("date", "deviceId", "maintenance")
    return df.join(m, ["date", "deviceId"])


def join_power(df: DataFrame, power: DataFrame) -> DataFrame:
    """Add the power sample stamped exactly at each row's window.

    A turbine row labelled with the next midnight keeps its own date and so
    finds no power row; an hourly row meets only the sample at minute 0.
    """
    p = power.select("date", "window", "deviceId", "power")
    return df.join(p, ["date", "window", "deviceId"])


def _four_way(turbine, weather, maintenance, power) -> DataFrame:
    return join_power(join_maintenance(join_weather(turbine, weather), maintenance), power)


def gold_ten_minute(turbine, weather, maintenance, power, as_of=None) -> DataFrame:
    """Ten-minute gold rows with a fresh ``last_update_at``.

    ``turbine`` and ``weather`` are the keyed ten-minute silver tables;
    maintenance and power rows are taken as landed, repeats included.
    """
    gold = _four_way(turbine, weather, maintenance, power).select(*GOLD_COLUMNS)
    return stamp_update_time(gold, as_of)


def gold_hourly(turbine, weather, maintenance, power) -> DataFrame:
    """Hourly gold rows: the four-way join plus the clock label ``hour``."""
    gold = _four_way(turbine, weather, maintenance, power).select(*GOLD_COLUMNS)
    return gold.withColumn("hour", hour_label(F.col("window")))


def stale_rows(gold: DataFrame, versions: DataFrame) -> DataFrame:
    """Hourly gold rows whose turbine row in silver has changed since.

    ``versions`` are the rows of the silver table's change log that came after
    gold was last brought up to date, with their ``batch``; the latest one of
    each key counts. Returns the means gold holds beside those of silver.
    """
    latest = versions.groupBy(*KEY).agg(F.max_by(F.struct("rpm", "angle"), "batch").alias("silver"))
    held = gold.groupBy(*KEY).agg(F.max("rpm").alias("gold_rpm"), F.max("angle").alias("gold_angle"))
    return held.join(latest, KEY).select(
        *KEY, "gold_rpm", F.col("silver.rpm").alias("silver_rpm"), "gold_angle", F.col("silver.angle").alias("silver_angle")
    )


# The saved verification query: ten-minute gold recomputed straight from the
# four silver tables, written independently of gold_ten_minute. It carries the
# turbine silver row's own last_update_at.
GOLD_CHECK_SQL = """
SELECT t.date, t.`window`, t.deviceId, t.rpm, t.angle, t.last_update_at,
       w.temperature, w.humidity, w.windspeed, w.winddirection,
       m.maintenance, p.power
FROM {turbine} AS t
JOIN {weather} AS w ON t.date = w.date AND t.`window` = w.`window`
JOIN {maintenance} AS m ON t.date = m.date AND t.deviceId = m.deviceId
JOIN {power} AS p ON t.date = p.date AND t.`window` = p.`window` AND t.deviceId = p.deviceId
"""


def gold_check(spark: SparkSession, turbine, weather, maintenance, power) -> DataFrame:
    """Run the verification query over the four silver tables."""
    return spark.sql(
        GOLD_CHECK_SQL, turbine=turbine, weather=weather, maintenance=maintenance, power=power
    )


def _round_significant(c, digits: int = 9):
    # Scientific text with digits-1 decimals holds exactly `digits` significant
    # digits; reading it back gives the rounded double.
    return F.when(c.isNull() | F.isnan(c), c).otherwise(
        F.format_string(f"%.{digits - 1}e", c).cast("double")
    )


def gold_check_diff(gold: DataFrame, check: DataFrame, digits: int = 9) -> DataFrame:
    """Rows whose multiplicity differs between gold and the verification query.

    Both sides are compared as bags over every column but ``last_update_at``,
    nulls equal to nulls and doubles rounded to ``digits`` significant digits.
    Each row counts once for its side and against the other. Equal rows cancel
    out before anything is rounded, so only what is left takes that work.
    ``side`` says which table holds the row more often and ``copies`` by how many.
    """
    doubles = {"rpm", "angle", "temperature", "humidity", "windspeed", "power"}
    rounded = [_round_significant(F.col(c), digits).alias(c) if c in doubles else F.col(c) for c in GOLD_COLUMNS]

    def net(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*GOLD_COLUMNS).agg(F.sum("_net").cast("bigint").alias("_net")).where(F.col("_net") != 0)

    both = (df.select(*GOLD_COLUMNS, F.lit(sign).alias("_net")) for df, sign in ((gold, 1), (check, -1)))
    counted = net(net(reduce(DataFrame.unionByName, both)).select(*rounded, "_net"))
    side = F.when(F.col("_net") > 0, "gold_only").otherwise("check_only")
    return counted.select(
        side.alias("side"), *GOLD_COLUMNS, F.abs("_net").cast("bigint").alias("copies")
    )
