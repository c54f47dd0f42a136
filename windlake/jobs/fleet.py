"""Fleet jobs: outages, drift, power quantiles, energy at every level, maintenance
periods and the weather at each reading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windlake.jobs import common
from windlake.operators import fleet, power_forecast
from windlake.operators.periods import maintenance_payoff as payoff
from windlake.operators.periods import readings_by_period
from windlake.operators.reports import gold_to_date, turbine_performance_daily
from windlake.operators.rollups import keep_greatest
from windlake.operators.routing import route_turbine, route_weather
from windlake.plans.history import MAINTENANCE_KEY, MAINTENANCE_ORDER
from windlake.plans.maintenance_history import load_extract
from windlake.sources.tables import materialize, replace_table


def outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every production outage of each turbine, planned or not."""
    flags = keep_greatest(common.maintenance(spark, data_dir), MAINTENANCE_KEY, MAINTENANCE_ORDER)
    return fleet.outage_episodes(fleet.latest_power(common.power(spark, data_dir)), flags)


def power_quantiles(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Power that each turbine exceeds 90, 50 and 10 percent of the time, per week.

    The daily summaries are stored, and any other period can be read from them.
    """
    path = common.layout(spark, "quantiles", root).derived("power_sketches")
    daily = replace_table(fleet.power_sketches(fleet.latest_power(common.power(spark, data_dir))), path, "date")
    return fleet.power_quantiles(daily, F.to_date(F.date_trunc("week", "date")), "week_start")


def energy_summary_levels(spark: SparkSession, data_dir: str, as_of: str = common.REPORT_AS_OF) -> DataFrame:
    """Production per day, month and in all, for each turbine and the fleet."""
    return fleet.energy_summary(gold_to_date(common.gold(spark, data_dir, as_of), as_of))


def power_drift_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each turbine's output began to depart from the fleet's."""
    return fleet.power_drift_points(fleet.latest_power(common.power(spark, data_dir)))


def nearest_weather_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every turbine reading with the weather measured nearest to it.

    The search reads the telemetry three times, so it is decoded once and staged.
    """
    readings = materialize(common.parsed(spark, data_dir))
    return fleet.nearest_weather(route_turbine(readings), route_weather(readings))


def maintenance_periods(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Maintenance history, loaded extract by extract, with the telemetry of each period."""
    lay = common.layout(spark, "maintenance", root)
    flags = common.maintenance(spark, data_dir)
    times = flags.select("extracted_at").distinct().sort("extracted_at").collect()
    for (extracted_at,) in times:
        periods = load_extract(spark, flags.where(F.col("extracted_at") == F.lit(extracted_at)), lay)
    return readings_by_period(periods, common.turbine_rows(spark, data_dir))


def maintenance_payoff(spark: SparkSession, data_dir: str, as_of: str = common.REPORT_AS_OF) -> DataFrame:
    """Each turbine's performance before and after every maintenance stay."""
    flags = keep_greatest(common.maintenance(spark, data_dir), MAINTENANCE_KEY, MAINTENANCE_ORDER)
    return payoff(flags, turbine_performance_daily(gold_to_date(common.gold(spark, data_dir, as_of), as_of)))


def power_forecast_daily(
    spark: SparkSession, data_dir: str, as_of: str = common.REPORT_AS_OF, root: str | None = None
) -> DataFrame:
    """Each turbine's mean power, forecast one day ahead, for the days after ``as_of``.

    The model learns from the days up to then. It is saved as ``forecast_model``,
    for the next day's forecast without training, and its error on the later
    days as ``forecast_errors``.
    """
    lay = common.layout(spark, "forecast", root)
    days = materialize(power_forecast.turbine_days(fleet.latest_power(common.power(spark, data_dir))))
    until = common.as_of_day(as_of)
    model = power_forecast.train(days, until)
    ahead = power_forecast.forecast(model, days.where(F.col("date") > F.lit(until)))
    if model is not None:
        model.write().overwrite().save(lay.derived("forecast_model"))
        replace_table(power_forecast.errors(ahead), lay.derived("forecast_errors"))
    return ahead.select("deviceId", "date", "forecast", "actual")
