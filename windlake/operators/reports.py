"""Saved report queries, chart datasets and dashboard counters.

Every report takes an explicit ``as_of`` instant (text, ``datetime`` or a
Column; ``None`` means the current time), so a dashboard can be recomputed for
any moment and gives the same answer twice. Date cut-offs compare ``date``
with the as-of day, which Spark pushes into the Parquet scan and uses to prune
``date`` partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windlake.functions.time import as_timestamp

# Turbine ids that the loss reports leave out: the operations database lists
# turbine 10, which sends no telemetry.
EXCLUDED_TURBINES = ("WindTurbine-10",)


def _as_of(as_of) -> Column:
    return F.current_timestamp() if as_of is None else as_timestamp(as_of)


def up_to_day(as_of) -> Column:
    """Rows dated on or before the as-of day (the date's midnight is <= as_of)."""
    return F.col("date") <= F.to_date(_as_of(as_of))


def gold_to_date(gold: DataFrame, as_of=None) -> DataFrame:
    """All gold rows dated up to the as-of day, repeats kept."""
    return gold.where(up_to_day(as_of))


def recent(df: DataFrame, as_of=None, days: int = 7) -> DataFrame:
    """Rows with ``window >= as_of - days`` and ``date`` up to the as-of day.

    Later windows of the as-of day pass, as does a row labelled with the next
    midnight. The redundant lower bound on ``date`` (one day early, because a
    label can run into the next day) lets Spark prune date partitions.
    """
    start = _as_of(as_of) - F.make_dt_interval(F.lit(days))
    return df.where(
        (F.col("window") >= start)
        & up_to_day(as_of)
        & (F.col("date") >= F.date_sub(F.to_date(start), 1))
    )


def recent_turbine(turbine_silver: DataFrame, as_of=None, days: int = 7) -> DataFrame:
    """Ten-minute turbine silver rows of the last ``days`` days."""
    return recent(turbine_silver, as_of, days)


def recent_weather(weather_silver: DataFrame, as_of=None, days: int = 7) -> DataFrame:
    """Ten-minute weather silver rows of the last ``days`` days."""
    return recent(weather_silver, as_of, days)


def maintenance_status(maintenance: DataFrame, as_of=None) -> DataFrame:
    """Per maintenance row up to the as-of day: the turbine id when it was
    under maintenance, else null. Healthy rows are kept."""
    flagged = F.when(F.col("maintenance") == 1, F.col("deviceId"))
    return maintenance.where(up_to_day(as_of)).select(
        "date", flagged.alias("maintenance_turbine")
    )


def daily_summary(gold: DataFrame, as_of=None) -> DataFrame:
    """Per day up to the as-of day, newest first: all power generated, and the
    number of distinct turbines with a maintenance flag of 1 (0 if none)."""
    broken = F.count_distinct(F.when(F.col("maintenance") == 1, F.col("deviceId")))
    return (
        gold_to_date(gold, as_of)
        .groupBy("date")
        .agg(F.sum("power").alias("power_generated"), broken.cast("bigint").alias("broken_turbines"))
        .orderBy(F.desc("date"))
    )


def _loss_parts(power: DataFrame, maintenance: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Power and maintenance reduced to one row per (date, deviceId) and joined.

    Over the bag join of power and maintenance rows of a turbine and day, the
    sum of power where the flag is 0 equals (sum of power) x (number of flag-0
    rows), and the sum of all power equals (sum of power) x (number of rows).
    Reducing both sides first shrinks the power side about 144-fold before the
    join shuffle; the sums stay exact because power values are binary fractions.
    """
    p = power.groupBy("date", "deviceId").agg(F.sum("power").alias("_p"))
    m = maintenance.groupBy("date", "deviceId").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(F.col("maintenance") == 0, 1)).alias("_n0"),
    )
    return p.join(m, ["date", "deviceId"]).select(
        *keys,
        (F.col("_p") * F.col("_n0")).alias("_actual"),
        (F.col("_p") * F.col("_n")).alias("_theoretical"),
    )


def _keep_devices(df: DataFrame, exclude: Sequence[str]) -> DataFrame:
    return df.where(~F.col("deviceId").isin(list(exclude))) if exclude else df


def power_loss_daily(
    power: DataFrame, maintenance: DataFrame, as_of=None, exclude: Sequence[str] = EXCLUDED_TURBINES
) -> DataFrame:
    """Per date and device up to the as-of day: power produced outside
    maintenance, all power, and the deficit lost to maintenance."""
    p = _keep_devices(power.where(up_to_day(as_of)), exclude)
    m = _keep_devices(maintenance.where(up_to_day(as_of)), exclude)
    parts = _loss_parts(p, m, ["date", "deviceId"])
    return (
        parts.groupBy("date", "deviceId")
        .agg(F.sum("_actual").alias("daily_actual_power"), F.sum("_theoretical").alias("daily_theoretical_power"))
        .withColumn("daily_deficit", F.col("daily_theoretical_power") - F.col("daily_actual_power"))
        .orderBy("date", "deviceId")
    )


def power_loss_total(
    power: DataFrame, maintenance: DataFrame, exclude: Sequence[str] = EXCLUDED_TURBINES
) -> DataFrame:
    """All-time totals of actual power, theoretical power and deficit in one row.

    There is no date cut-off, so future-dated rows count; the row holds three
    nulls when nothing joins.
    """
    parts = _loss_parts(_keep_devices(power, exclude), _keep_devices(maintenance, exclude), [])
    return parts.agg(
        F.sum("_actual").alias("daily_actual_power"), F.sum("_theoretical").alias("daily_theoretical_power")
    ).withColumn("daily_deficit", F.col("daily_theoretical_power") - F.col("daily_actual_power"))


# Chart datasets: each chart aggregates a saved query again and is sorted by
# its x column.


def _chart(df: DataFrame, by: Sequence[str], sums: Sequence[str]) -> DataFrame:
    return df.groupBy(*by).agg(*[F.sum(c).alias(c) for c in sums]).orderBy(by[0])


def power_by_window(gold_to_date_rows: DataFrame) -> DataFrame:
    """Gold power summed per window and turbine."""
    return _chart(gold_to_date_rows, ["window", "deviceId"], ["power"])


def rpm_by_window(recent_turbine_rows: DataFrame) -> DataFrame:
    """Ten-minute rpm summed per window and turbine."""
    return _chart(recent_turbine_rows, ["window", "deviceId"], ["rpm"])


def angle_by_window(recent_turbine_rows: DataFrame) -> DataFrame:
    """Ten-minute angle summed per window and turbine."""
    return _chart(recent_turbine_rows, ["window", "deviceId"], ["angle"])


def temperature_humidity_by_window(recent_weather_rows: DataFrame) -> DataFrame:
    """Sums (not means) of temperature and humidity per window, all stations together."""
    return _chart(recent_weather_rows, ["window"], ["temperature", "humidity"])


def windspeed_by_direction(recent_weather_rows: DataFrame) -> DataFrame:
    """Wind speed summed per window and wind direction (case kept, null its own group)."""
    return _chart(recent_weather_rows, ["window", "winddirection"], ["windspeed"])


def deficit_by_day(loss_daily: DataFrame) -> DataFrame:
    """Fleet-wide deficit per date."""
    return _chart(loss_daily, ["date"], ["daily_deficit"])


def production_by_day(loss_daily: DataFrame) -> DataFrame:
    """Actual power per date and turbine."""
    return _chart(loss_daily, ["date", "deviceId"], ["daily_actual_power"])


def maintenance_count_by_day(status: DataFrame) -> DataFrame:
    """Distinct turbines under maintenance per date; 0 on a healthy day."""
    return (
        status.groupBy("date")
        .agg(F.count_distinct("maintenance_turbine").cast("bigint").alias("maintenance_turbine"))
        .orderBy("date")
    )


def zero_fill_series(df: DataFrame, x: str, series: str, y: str) -> DataFrame:
    """Complete a chart so every observed x has every observed series.

    The output is by definition the product of the distinct x values and the
    distinct series, with ``y`` from the input or 0 where the pair is absent
    or null; a null series is a series of its own.
    """
    grid = df.select(x).distinct().crossJoin(df.select(series).distinct())
    data = df.select(F.col(x).alias("_x"), F.col(series).alias("_s"), F.col(y).alias("_y"))
    cond = grid[x].eqNullSafe(data["_x"]) & grid[series].eqNullSafe(data["_s"])
    return (
        grid.join(data, cond, "left")
        .select(x, series, F.coalesce(F.col("_y"), F.lit(0.0)).alias(y))
        .orderBy(x)
    )


# Dashboard counters take one row of a report.


def latest_day_power(summary: DataFrame) -> DataFrame:
    """``power_generated`` on the newest date of the daily summary (no row if empty)."""
    return summary.orderBy(F.desc("date")).select("date", "power_generated").limit(1)


def latest_day_broken_turbines(summary: DataFrame) -> DataFrame:
    """``broken_turbines`` on the newest date of the daily summary (no row if empty)."""
    return summary.orderBy(F.desc("date")).select("date", "broken_turbines").limit(1)


def total_power_lost(loss_total: DataFrame) -> DataFrame:
    """The all-time deficit from the single row of ``power_loss_total``."""
    return loss_total.select("daily_deficit")


# Operations reports added on top of the saved dashboard queries.


def weather_alert_daily(weather: DataFrame, threshold: float = 30.0) -> DataFrame:
    """Per station and day: readings, readings above the alert threshold and
    the highest temperature, ordered by date and station. Readings without a
    time have no day and are left out."""
    hot = F.col("temperature") > F.lit(float(threshold))
    return (
        weather.where(F.col("date").isNotNull())
        .groupBy("date", "deviceId")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("readings"),
            F.count(F.when(hot, 1)).cast("bigint").alias("alerts"),
            F.max("temperature").alias("max_temperature"),
        )
        .orderBy("date", "deviceId")
    )


def turbine_power_curve(gold: DataFrame, band_width: float = 1.0) -> DataFrame:
    """Mean power and rotor speed per turbine and wind-speed band.

    Bands are ``band_width`` wide, labelled by their lower edge; the gold rows
    (turbine windows with site weather and power) are counted as they are,
    so a turbine whose curve sits below the fleet's at the same wind is
    under-performing. Rows without wind speed are left out.
    """
    band = (F.floor(F.col("windspeed") / F.lit(float(band_width))) * F.lit(float(band_width))).alias("wind_band")
    return (
        gold.where(F.col("windspeed").isNotNull())
        .groupBy("deviceId", band)
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("windows"),
            F.avg("power").alias("mean_power"),
            F.avg("rpm").alias("mean_rpm"),
        )
        .orderBy("deviceId", "wind_band")
    )


def arrival_lag_daily(parsed: DataFrame, arrival_col: str = "enqueued_at", delay_minutes: int = 10) -> DataFrame:
    """Per UTC arrival day: readings with a time, those arriving more than
    ``delay_minutes`` after their reading time (the ones a watermark of that
    delay can drop), more than an hour and more than a day late, those stamped
    after their own arrival, and the largest lag in seconds. Shows how much
    telemetry the streaming variant's watermark would discard."""
    lag = F.unix_seconds(F.col(arrival_col)) - F.unix_seconds(F.col("timestamp"))

    def count_if(cond):
        return F.count(F.when(cond, 1)).cast("bigint")

    return (
        parsed.where(F.col("timestamp").isNotNull())
        .groupBy(F.to_date(arrival_col).alias("arrival_date"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("readings"),
            count_if(lag > delay_minutes * 60).alias("late_beyond_delay"),
            count_if(lag > 3600).alias("late_over_hour"),
            count_if(lag > 86400).alias("late_over_day"),
            count_if(lag < 0).alias("stamped_after_arrival"),
            F.max(lag).cast("bigint").alias("max_lag_seconds"),
        )
        .orderBy("arrival_date")
    )


def device_silences(readings: DataFrame, after_seconds: int = 600) -> DataFrame:
    """Times of more than ``after_seconds`` in which a device sent no reading.

    A device that is silent still has a row without an end, measured up to the
    latest reading of all devices. Gaps are looked for within each device's
    day and then between its days, so no task sorts a device's whole history.
    """
    times = (
        readings.where(F.col("timestamp").isNotNull() & F.col("deviceId").isNotNull())
        .select("deviceId", "timestamp", F.to_date("timestamp").alias("day")).distinct()
    )
    days = times.groupBy("deviceId", "day").agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    in_day = Window.partitionBy("deviceId", "day").orderBy("timestamp")
    within = times.select("deviceId", F.col("timestamp").alias("silent_from"), F.lead("timestamp").over(in_day).alias("silent_to"))
    by_day = Window.partitionBy("deviceId").orderBy("day")
    between = days.select("deviceId", F.col("last").alias("silent_from"), F.lead("first").over(by_day).alias("silent_to"))
    gaps = within.where(F.col("silent_to").isNotNull()).unionByName(between)
    latest = days.agg(F.max("last")).scalar()
    micros = F.unix_micros(F.coalesce("silent_to", latest)) - F.unix_micros("silent_from")
    return gaps.withColumn("micros", micros).where(F.col("micros") > after_seconds * 1_000_000).select(
        "deviceId", "silent_from", "silent_to", F.floor(F.col("micros") / 1_000_000).cast("bigint").alias("seconds")
    )


def gold_join_losses(turbine: DataFrame, weather: DataFrame, maintenance: DataFrame, power: DataFrame) -> DataFrame:
    """Per day, how many turbine silver rows lack a partner in the gold joins.

    A row that lacks several partners counts for each; ``in_gold`` counts the
    rows that lack none. Partners are reduced to their keys first, so repeats
    among them do not multiply turbine rows.
    """
    rows = turbine.select("date", "window", "deviceId")
    for partner, keys, flag in (
        (weather, ["date", "window"], "weather"),
        (maintenance, ["date", "deviceId"], "maintenance"),
        (power, ["date", "window", "deviceId"], "power"),
    ):
        rows = rows.join(partner.select(*keys).distinct().withColumn(f"has_{flag}", F.lit(True)), keys, "left")
    missing = {f"no_{flag}": F.col(f"has_{flag}").isNull() for flag in ("weather", "maintenance", "power")}
    complete = F.col("has_weather") & F.col("has_maintenance") & F.col("has_power")
    return rows.groupBy("date").agg(
        F.count(F.lit(1)).alias("silver_rows"),
        *(F.count_if(lacks).alias(name) for name, lacks in missing.items()),
        F.count_if(complete).alias("in_gold"),
    )


def turbine_performance_daily(gold: DataFrame) -> DataFrame:
    """Each turbine's daily power against what the healthy fleet makes of the
    same wind.

    A wind-speed band is one unit wide; its expected power is the mean over
    all rows outside maintenance. Bands without such rows are left out. Rows
    are summed per day, turbine and band before bands are compared.
    """
    healthy = F.when(F.col("maintenance") == 0, F.col("power"))
    cells = (
        gold.where(F.col("windspeed").isNotNull())
        .groupBy("date", "deviceId", F.floor("windspeed").alias("band"))
        .agg(F.sum("power").alias("made"), F.count(F.lit(1)).alias("n"), F.sum(healthy).alias("well_made"), F.count(healthy).alias("well_n"))
    )
    bands = (
        cells.groupBy("band").agg(F.sum("well_made").alias("total"), F.sum("well_n").alias("rows"))
        .where("rows > 0").select("band", (F.col("total") / F.col("rows")).alias("usual"))
    )
    return (
        cells.join(bands, "band").groupBy("date", "deviceId")
        .agg(F.sum("made").alias("actual_power"), F.sum(F.col("n") * F.col("usual")).alias("expected_power"))
        .withColumn("performance", F.try_divide("actual_power", "expected_power"))
    )
