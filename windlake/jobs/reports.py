"""Report jobs: saved queries, chart datasets and counters for one as-of time,
each computed from the tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windlake.jobs import common
from windlake.operators import failure_risk
from windlake.operators import reports as R
from windlake.operators.gold import gold_ten_minute
from windlake.operators.rollups import dedup_by_key as dedup
from windlake.operators.rollups import keep_greatest
from windlake.plans.dashboard import dashboard_refresh as publish
from windlake.plans.dashboard import report_datasets
from windlake.session import new_run_dir
from windlake.sources.tables import materialize, overwrite, replace_table


def gold_to_date(spark: SparkSession, data_dir: str, as_of: str = common.REPORT_AS_OF) -> DataFrame:
    """All ten-minute gold rows dated up to the as-of day."""
    return R.gold_to_date(common.gold(spark, data_dir, as_of), as_of)


def recent_turbine(spark: SparkSession, data_dir: str, as_of: str = common.REPORT_AS_OF) -> DataFrame:
    """Ten-minute turbine silver rows of the last seven days."""
    return R.recent_turbine(common.turbine_silver(spark, data_dir, as_of), as_of)


def recent_weather(spark: SparkSession, data_dir: str, as_of: str = common.REPORT_AS_OF) -> DataFrame:
    """Ten-minute weather silver rows of the last seven days."""
    return R.recent_weather(common.weather_silver(spark, data_dir, as_of), as_of)


def maintenance_status(spark: SparkSession, data_dir: str, as_of: str = common.REPORT_AS_OF) -> DataFrame:
    """Per maintenance row up to the as-of day, the turbine id if it was down."""
    return R.maintenance_status(common.maintenance(spark, data_dir), as_of)


def daily_summary(spark: SparkSession, data_dir: str, as_of: str = common.REPORT_AS_OF) -> DataFrame:
    """Fleet power and turbines under maintenance per day, newest first."""
    return R.daily_summary(common.gold(spark, data_dir, as_of), as_of)


def daily_power_and_downtime(spark: SparkSession, data_dir: str, as_of: str = common.REPORT_AS_OF) -> DataFrame:
    """The headline report in one batch run that writes nothing: raw messages
    are parsed, routed, bucketed, reduced, joined into gold and summarised."""
    return daily_summary(spark, data_dir, as_of)


def power_loss_daily(spark: SparkSession, data_dir: str, as_of: str = common.REPORT_AS_OF) -> DataFrame:
    """Per day and turbine: actual and theoretical power and the deficit."""
    return R.power_loss_daily(common.power(spark, data_dir), common.maintenance(spark, data_dir), as_of)


def power_loss_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time fleet totals of actual and theoretical power and the deficit."""
    return R.power_loss_total(common.power(spark, data_dir), common.maintenance(spark, data_dir))


def power_by_window(spark: SparkSession, data_dir: str, as_of: str = common.REPORT_AS_OF) -> DataFrame:
    """Chart: gold power summed per window and turbine, up to the as-of day."""
    return R.power_by_window(gold_to_date(spark, data_dir, as_of))


def rpm_by_window(spark: SparkSession, data_dir: str, as_of: str = common.REPORT_AS_OF) -> DataFrame:
    """Chart: ten-minute rpm summed per window and turbine over the last seven days."""
    return R.rpm_by_window(recent_turbine(spark, data_dir, as_of))


def angle_by_window(spark: SparkSession, data_dir: str, as_of: str = common.REPORT_AS_OF) -> DataFrame:
    """Chart: ten-minute angle summed per window and turbine over the last seven days."""
    return R.angle_by_window(recent_turbine(spark, data_dir, as_of))


def temperature_humidity_by_window(spark: SparkSession, data_dir: str, as_of: str = common.REPORT_AS_OF) -> DataFrame:
    """Chart: temperature and humidity summed per window over the last seven days."""
    return R.temperature_humidity_by_window(recent_weather(spark, data_dir, as_of))


def windspeed_by_direction(spark: SparkSession, data_dir: str, as_of: str = common.REPORT_AS_OF) -> DataFrame:
    """Chart: wind speed summed per window and wind direction over the last seven days."""
    return R.windspeed_by_direction(recent_weather(spark, data_dir, as_of))


def zero_fill_series(spark: SparkSession, data_dir: str, as_of: str = common.REPORT_AS_OF) -> DataFrame:
    """The wind speed chart completed with 0 for every missing window and direction.

    The chart is staged once, so finding its series and filling the grid read
    the small staged table instead of computing the chart twice.
    """
    chart = materialize(windspeed_by_direction(spark, data_dir, as_of))
    return R.zero_fill_series(chart, "window", "winddirection", "windspeed")


def deficit_by_day(spark: SparkSession, data_dir: str, as_of: str = common.REPORT_AS_OF) -> DataFrame:
    """Chart: fleet-wide power deficit per day."""
    return R.deficit_by_day(power_loss_daily(spark, data_dir, as_of))


def production_by_day(spark: SparkSession, data_dir: str, as_of: str = common.REPORT_AS_OF) -> DataFrame:
    """Chart: actual power produced per day and turbine."""
    return R.production_by_day(power_loss_daily(spark, data_dir, as_of))


def maintenance_count_by_day(spark: SparkSession, data_dir: str, as_of: str = common.REPORT_AS_OF) -> DataFrame:
    """Chart: distinct turbines under maintenance per day, 0 on healthy days."""
    return R.maintenance_count_by_day(maintenance_status(spark, data_dir, as_of))


def latest_day_power(spark: SparkSession, data_dir: str, as_of: str = common.REPORT_AS_OF) -> DataFrame:
    """Counter: power generated on the newest day of the daily summary."""
    return R.latest_day_power(daily_summary(spark, data_dir, as_of))


def latest_day_broken_turbines(spark: SparkSession, data_dir: str, as_of: str = common.REPORT_AS_OF) -> DataFrame:
    """Counter: turbines under maintenance on the newest day of the daily summary."""
    return R.latest_day_broken_turbines(daily_summary(spark, data_dir, as_of))


def total_power_lost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counter: all-time power lost to maintenance across the fleet."""
    return R.total_power_lost(power_loss_total(spark, data_dir))


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One power reading per turbine and slot: the one from the latest extract,
    then the greatest power."""
    return dedup(common.power(spark, data_dir), ["deviceId", "date", "window"], ["extracted_at"])


def dashboard_refresh(
    spark: SparkSession, data_dir: str, as_of: str = common.REPORT_AS_OF, root: str | None = None
) -> DataFrame:
    """Publish every report dataset for ``as_of`` as a table; rows per table.

    Silver and gold are written once first, by date, so the nineteen datasets
    read the published tables instead of recomputing the chain from raw
    messages, and only the dates they need. ``root`` is the folder that the
    published tables stay in, each replacing the previous one; without it the
    run gets a folder of its own.
    """
    root = root or new_run_dir(spark, "dashboard")
    turbine = replace_table(common.turbine_silver(spark, data_dir, as_of), f"{root}/silver_agg_turbine_data", "date")
    weather = replace_table(common.weather_silver(spark, data_dir, as_of), f"{root}/silver_agg_weather_data", "date")
    m, p = common.maintenance(spark, data_dir), common.power(spark, data_dir)
    gold = replace_table(gold_ten_minute(turbine, weather, m, p, as_of), f"{root}/gold_turbine_data", "date")
    datasets = report_datasets(spark, gold, turbine, weather, m, p, as_of)
    return publish(spark, datasets, f"{root}/reports")


def weather_alert_daily(spark: SparkSession, data_dir: str, threshold: float = 30.0) -> DataFrame:
    """Weather readings and alerts (temperature above ``threshold``) per station and day."""
    return R.weather_alert_daily(common.weather_rows(spark, data_dir), threshold)


def turbine_power_curve(spark: SparkSession, data_dir: str, as_of: str = common.REPORT_AS_OF) -> DataFrame:
    """Mean power and rpm per turbine and 1 m/s wind-speed band, from ten-minute gold."""
    return R.turbine_power_curve(common.gold(spark, data_dir, as_of))


def arrival_lag_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per arrival day that arrive later than the 10-minute watermark allows."""
    return R.arrival_lag_daily(common.parsed(spark, data_dir, keep=("enqueued_at",)))


def device_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Times of more than ten minutes in which a turbine or station sent nothing."""
    return R.device_silences(common.parsed(spark, data_dir))


def gold_join_losses(spark: SparkSession, data_dir: str, as_of: str = common.REPORT_AS_OF) -> DataFrame:
    """Turbine silver rows per day that miss gold, by the partner they lack."""
    return R.gold_join_losses(
        common.turbine_silver(spark, data_dir, as_of), common.weather_silver(spark, data_dir, as_of),
        common.maintenance(spark, data_dir), common.power(spark, data_dir),
    )


def turbine_performance_daily(spark: SparkSession, data_dir: str, as_of: str = common.REPORT_AS_OF) -> DataFrame:
    """Daily power of each turbine against the healthy fleet at the same wind."""
    return R.turbine_performance_daily(gold_to_date(spark, data_dir, as_of))


def turbine_failure_risk(
    spark: SparkSession, data_dir: str, as_of: str = common.REPORT_AS_OF, root: str | None = None
) -> DataFrame:
    """Chance that each turbine needs maintenance on the day after each gold day.

    Saves the model as ``model``, for scoring new days without training, and how
    a model of the earlier days did on the latest ones as ``held_out``, both
    under ``root`` if it is given.
    """
    flags = keep_greatest(common.maintenance(spark, data_dir), ["date", "deviceId"], ["extracted_at", "maintenance"])
    days = failure_risk.turbine_days(gold_to_date(spark, data_dir, as_of))
    days = materialize(failure_risk.label_next_day(days, flags, common.as_of_day(as_of)))
    labelled = days.where("label is not null")
    if labelled.isEmpty():
        return days.select("date", "deviceId", "label", F.lit(None).cast("double").alias("risk"))
    folder = root or new_run_dir(spark, "failure-risk")
    held_out = failure_risk.held_out_measures(labelled)
    if held_out is not None:
        overwrite(held_out, f"{folder}/held_out")
    model = failure_risk.train(labelled)
    model.write().overwrite().save(f"{folder}/model")
    return failure_risk.score(model, days).select("date", "deviceId", "label", "risk")
