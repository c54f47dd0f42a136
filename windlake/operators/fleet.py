"""Fleet reports over power readings, weather and maintenance: outages, drift,
power quantiles, energy at every level, and the weather nearest to a reading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windlake.operators.rollups import keep_greatest

SLOT = "10 minutes"
#: Values a summary of one turbine's day may keep. Ranks read from merged
#: summaries are then off by less than half a percent.
SKETCH_SIZE = 800


def latest_power(power: DataFrame) -> DataFrame:
    """One reading per turbine and slot: the latest extract's, then the greatest."""
    rows = power.where(F.col("window").isNotNull()).select("deviceId", "window", "extracted_at", "power")
    return keep_greatest(rows, ["deviceId", "window"], ["extracted_at", "power"]).drop("extracted_at")


def outage_episodes(power: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Every unbroken run of slots in which a turbine produced nothing.

    ``power`` has one reading per turbine and ten-minute slot (see
    :func:`latest_power`), ``maintenance`` one flag per turbine and day. A
    reading above zero or a missing slot ends an outage; midnight doesn't.
    ``fleet_power`` is the fleet's mean output meanwhile: high for a fault, low
    for a calm. Runs are put together as session windows, which merge within
    each task first, so a turbine's history is never sorted in one place.
    """
    fleet = power.groupBy("window").agg(F.avg("power").alias("fleet"))
    planned = maintenance.where("maintenance = 1").select("deviceId", "date", F.lit(1).alias("planned"))
    idle = power.where("power <= 0").join(fleet, "window").withColumn("date", F.to_date("window")).join(planned, ["deviceId", "date"], "left")
    return idle.groupBy("deviceId", F.session_window("window", SLOT).alias("outage")).agg(
        F.count("*").alias("slots"), F.count("planned").alias("maintenance_slots"), F.avg("fleet").alias("fleet_power")
    ).select("deviceId", F.col("outage.start").alias("started_at"), F.col("outage.end").alias("ended_at"), "slots", "maintenance_slots", "fleet_power")


def power_sketches(power: DataFrame) -> DataFrame:
    """A mergeable summary of each turbine's readings of a day."""
    return power.groupBy("deviceId", F.to_date("window").alias("date")).agg(
        F.kll_sketch_agg_double("power", SKETCH_SIZE).alias("readings")
    )


def power_quantiles(sketches: DataFrame, period: Column, name: str) -> DataFrame:
    """Readings and the power exceeded 90, 50 and 10 percent of the time, per
    turbine and period of whole days, from the stored summaries alone."""
    merged = sketches.groupBy("deviceId", period.alias(name)).agg(F.kll_merge_agg_double("readings").alias("all"))
    exceeded = {"p90": 0.1, "p50": 0.5, "p10": 0.9}
    return merged.select(
        "deviceId", name, F.kll_sketch_get_n_double("all").alias("readings"),
        *(F.kll_sketch_get_quantile_double("all", F.lit(rank)).alias(column) for column, rank in exceeded.items()),
    )


def energy_summary(gold: DataFrame) -> DataFrame:
    """Power generated and turbines under maintenance, per day, month and in
    all, for each turbine and for the fleet (null ``deviceId``).

    Gold is reduced to one row per turbine and day first; all six levels come
    from one pass over these.
    """
    days = gold.groupBy("date", F.trunc("date", "month").alias("month"), "deviceId").agg(
        F.sum("power").alias("power"), F.max("maintenance").alias("maintenance")
    )
    periods = ([days.date, days.month], [days.month], [])
    levels = [[*period, *turbine] for period in periods for turbine in ([days.deviceId], [])]
    by_day, by_month = F.grouping("date") == 0, F.grouping("month") == 0
    return days.groupingSets(levels, "date", "month", "deviceId").agg(
        F.when(by_day, "day").when(by_month, "month").otherwise("all").alias("period"),
        F.when(by_day, F.col("date")).otherwise(F.col("month")).alias("period_start"),
        F.sum("power").alias("power_generated"),
        F.count_distinct(F.when(F.col("maintenance") == 1, F.col("deviceId"))).alias("broken_turbines"),
    ).select("period", "period_start", "deviceId", "power_generated", "broken_turbines")


def power_drift_points(power: DataFrame, least: float = 1e-6) -> DataFrame:
    """When each turbine's output began to fall behind or run ahead of the fleet's.

    A reading's excess is its power above the fleet's mean of that slot. The
    change lies where the running sum of excess, less the turbine's own mean,
    is furthest from zero (earliest of equals); turbines that stay within
    ``least`` have none. Sums run within days and then over days, so no task
    sorts a turbine's whole history.
    """
    fleet = power.groupBy("window").agg(F.avg("power").alias("fleet"))
    rows = power.join(fleet, "window").select("deviceId", "window", F.to_date("window").alias("day"), (F.col("power") - F.col("fleet")).alias("excess"))
    usual = rows.groupBy("deviceId").agg(F.avg("excess").alias("usual"), F.max("window").alias("last"))
    rows = rows.join(usual, "deviceId").withColumn("off", F.col("excess") - F.col("usual"))
    before = Window.partitionBy("deviceId").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("deviceId", "day").agg(F.sum("off").alias("sum"))
    days = days.select("deviceId", "day", F.coalesce(F.sum("sum").over(before), F.lit(0.0)).alias("carried"))
    in_day = Window.partitionBy("deviceId", "day").orderBy("window").rowsBetween(Window.unboundedPreceding, 0)
    drift = F.abs(F.col("carried") + F.sum("off").over(in_day))
    drifts = rows.join(days, ["deviceId", "day"]).withColumn("drift", drift).where(F.col("window") < F.col("last")).select("deviceId", "window", "drift")
    most = drifts.groupBy("deviceId").agg(F.max("drift").alias("most")).where(F.col("most") > least)
    turned = drifts.join(most, "deviceId").where(F.col("drift") >= F.col("most") - least).groupBy("deviceId").agg(F.min("window").alias("turned"))
    later = F.col("window") > F.col("turned")
    return rows.join(turned, "deviceId").groupBy("deviceId").agg(
        F.min(F.when(later, F.col("window"))).alias("changed_at"),
        F.avg(F.when(~later, F.col("excess"))).alias("excess_before"), F.avg(F.when(later, F.col("excess"))).alias("excess_after"),
    )


def nearest_weather(turbine: DataFrame, weather: DataFrame, within_seconds: int = 600) -> DataFrame:
    """Every turbine reading with the weather measured nearest to it in time.

    Weather up to ``within_seconds`` earlier or later counts, the earlier of
    two equally near; of several readings in a second the greatest one, by
    temperature, humidity, windspeed and winddirection, null being lowest.
    Readings without a time are left out. The search runs over the distinct
    seconds of both sides, in blocks of ``within_seconds`` that also see the
    weather of both neighbours; readings then only look up their second.
    """
    values = ["temperature", "humidity", "windspeed", "winddirection"]
    block = F.floor(F.unix_seconds("timestamp") / within_seconds)
    readings = turbine.where(F.col("timestamp").isNotNull())
    measured = weather.where(F.col("timestamp").isNotNull()).groupBy("timestamp").agg(F.max(F.struct(*values)).alias("weather"))
    measured = measured.withColumn("found", F.struct(F.col("timestamp").alias("weather_at"), "weather.*")).select(
        "timestamp", "found", F.explode(F.array(block - 1, block, block + 1)).alias("block")
    )
    asked = readings.select("timestamp").distinct().select("timestamp", block.alias("block"))
    up_to = Window.partitionBy("block").orderBy("timestamp").rangeBetween(Window.unboundedPreceding, 0)
    # Read backwards, as a frame up to a block's end would start anew at each second.
    back_to = Window.partitionBy("block").orderBy(F.desc("timestamp")).rangeBetween(Window.unboundedPreceding, 0)
    both = measured.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    seen = both.select(
        "timestamp", "asked",
        F.last("found", ignorenulls=True).over(up_to).alias("earlier"),
        F.last("found", ignorenulls=True).over(back_to).alias("later"),
    ).where("asked")

    def away(side: str) -> Column:
        seconds = F.abs(F.unix_seconds(f"{side}.weather_at") - F.unix_seconds("timestamp"))
        return F.when(seconds <= within_seconds, seconds)

    nearer = F.when(F.coalesce(away("earlier") <= away("later"), away("earlier").isNotNull()), F.col("earlier")).when(away("later").isNotNull(), F.col("later"))
    nearest = seen.select("timestamp", nearer.alias("found"))
    return readings.join(nearest, "timestamp").select("timestamp", "deviceId", "rpm", "angle", "found.weather_at", *(f"found.{v}" for v in values))
