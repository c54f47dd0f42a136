"""Dashboard refresh: every saved report query and chart dataset for one
as-of time, each published as its own table."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windlake.operators import gold as G
from windlake.operators import reports as R
from windlake.sources.tables import replace_table


def report_datasets(
    spark: SparkSession,
    gold: DataFrame,
    turbine_silver: DataFrame,
    weather_silver: DataFrame,
    maintenance: DataFrame,
    power: DataFrame,
    as_of,
) -> dict[str, DataFrame]:
    """The report datasets as DataFrames over the published gold and silver tables."""
    to_date = R.gold_to_date(gold, as_of)
    summary = R.daily_summary(gold, as_of)
    status = R.maintenance_status(maintenance, as_of)
    loss_daily = R.power_loss_daily(power, maintenance, as_of)
    loss_total = R.power_loss_total(power, maintenance)
    recent_t = R.recent_turbine(turbine_silver, as_of)
    recent_w = R.recent_weather(weather_silver, as_of)
    return {
        "gold_to_date": to_date,
        "daily_summary": summary,
        "maintenance_status": status,
        "power_loss_daily": loss_daily,
        "power_loss_total": loss_total,
        "recent_turbine": recent_t,
        "recent_weather": recent_w,
        "power_by_window": R.power_by_window(to_date),
        "rpm_by_window": R.rpm_by_window(recent_t),
        "angle_by_window": R.angle_by_window(recent_t),
        "temperature_humidity_by_window": R.temperature_humidity_by_window(recent_w),
        "windspeed_by_direction": R.windspeed_by_direction(recent_w),
        "deficit_by_day": R.deficit_by_day(loss_daily),
        "production_by_day": R.production_by_day(loss_daily),
        "maintenance_count_by_day": R.maintenance_count_by_day(status),
        "latest_day_power": R.latest_day_power(summary),
        "latest_day_broken_turbines": R.latest_day_broken_turbines(summary),
        "total_power_lost": R.total_power_lost(loss_total),
        "gold_check": G.gold_check(spark, turbine_silver, weather_silver, maintenance, power),
    }


def dashboard_refresh(spark: SparkSession, datasets: dict[str, DataFrame], out_root: str) -> DataFrame:
    """Write each dataset over its previous table under ``out_root`` and
    report the rows of every published table (read back from storage)."""
    def publish(item):
        name, df = item
        published = replace_table(df, f"{out_root}/{name}")
        return published.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
            F.lit(name).alias("dataset"), "rows"
        )

    # The datasets are independent, so their writes run as concurrent jobs.
    with ThreadPoolExecutor(max_workers=min(8, len(datasets))) as pool:
        counts = list(pool.map(publish, datasets.items()))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
