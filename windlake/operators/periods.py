"""Maintenance history as validity periods, kept from daily flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def unbroken_runs(days: DataFrame) -> DataFrame:
    """Runs of days, ``first`` to ``last``, on which a turbine's ``maintenance``
    stays the same; a changed flag or a missing day ends one.

    ``days`` has one row per ``deviceId`` and ``date``.
    """
    time = Window.partitionBy("deviceId").orderBy("date")
    goes_on = (F.lag("maintenance").over(time) == F.col("maintenance")) & (F.date_add(F.lag("date").over(time), 1) == F.col("date"))
    marked = days.select("deviceId", "date", "maintenance", F.coalesce(goes_on, F.lit(False)).alias("goes_on"))
    numbered = marked.withColumn("run", F.count_if(~F.col("goes_on")).over(time))
    return numbered.groupBy("deviceId", "run").agg(
        F.min("maintenance").alias("maintenance"), F.min("date").alias("first"), F.max("date").alias("last")
    ).drop("run")


def validity_periods(days: DataFrame) -> DataFrame:
    """The unbroken runs of ``days`` as validity periods.

    ``valid_to`` is the day after a period's last one, and null for the
    turbine's latest period, which stays valid.
    """
    latest = F.lead("first").over(Window.partitionBy("deviceId").orderBy("first")).isNull()
    return unbroken_runs(days).select(
        "deviceId", "maintenance", F.col("first").alias("valid_from"), F.when(~latest, F.date_add("last", 1)).alias("valid_to")
    )


def maintenance_payoff(days: DataFrame, performance: DataFrame, around: int = 7) -> DataFrame:
    """What each maintenance stay brought: the turbine's performance in the
    ``around`` days before it against those after it.

    ``performance`` has the ``actual_power`` and ``expected_power`` of each
    turbine and day. Days under maintenance are left out. ``gain`` is 0.2 for 20 %
    more. Stays without performance around them have nulls.
    """
    broken = days.where("maintenance = 1")
    stays = unbroken_runs(broken).select("deviceId", F.col("first").alias("first_day"), F.col("last").alias("last_day"))
    ranges = {"before": ("first_day", -around, -1), "after": ("last_day", 1, around)}
    asked = F.array(*(
        F.struct(F.lit(side).alias("side"), F.date_add(day, n).alias("date"))
        for side, (day, first, last) in ranges.items() for n in range(first, last + 1)
    ))
    healthy = performance.join(broken, ["deviceId", "date"], "left_anti")
    near = stays.select("deviceId", "first_day", F.explode(asked).alias("at")).select("deviceId", "first_day", "at.*").join(healthy, ["deviceId", "date"])

    def total(column: str, side: str):
        return F.sum(F.when(F.col("side") == side, F.col(column)))

    shares = near.groupBy("deviceId", "first_day").agg(
        *(F.try_divide(total("actual_power", side), total("expected_power", side)).alias(f"performance_{side}") for side in ranges)
    )
    return stays.join(shares, ["deviceId", "first_day"], "left").select(
        "deviceId", "first_day", "last_day", "performance_before", "performance_after",
        (F.try_divide("performance_after", "performance_before") - 1).alias("gain"),
    )


def readings_by_period(periods: DataFrame, turbine: DataFrame) -> DataFrame:
    """Each period with the number of its turbine's ``readings`` and their mean ``rpm``.

    Readings are summed per turbine and day first. Closed periods meet them
    day by day; the latest one takes all days from its first.
    """
    daily = turbine.where(F.col("date").isNotNull()).groupBy("deviceId", "date").agg(
        F.count("*").alias("n"), F.sum("rpm").alias("total"), F.count("rpm").alias("measured")
    )
    closed = periods.where(F.col("valid_to").isNotNull())
    closed_days = closed.select("deviceId", "valid_from", F.explode(F.sequence("valid_from", F.date_sub("valid_to", 1))).alias("date"))
    open_ones = periods.where(F.col("valid_to").isNull()).select("deviceId", "valid_from")
    met = closed_days.join(daily, ["deviceId", "date"]).unionByName(open_ones.join(daily, "deviceId").where("date >= valid_from"))
    sums = met.groupBy("deviceId", "valid_from").agg(*(F.sum(c).alias(c) for c in ("n", "total", "measured")))
    return periods.join(sums, ["deviceId", "valid_from"], "left").select(
        "deviceId", "maintenance", "valid_from", "valid_to", F.coalesce("n", F.lit(0)).alias("readings"), F.try_divide("total", "measured").alias("rpm")
    )
