"""Gold jobs: the four-way joins of the ten-minute and hourly variants and the
saved verification query, computed in batch from the tables in ``data_dir``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from windlake.jobs import common
from windlake.operators import gold as G
from windlake.operators import rollups
from windlake.plans.incremental import incremental_refresh as refresh
from windlake.session import new_run_dir
from windlake.sources.tables import materialize, replace_table

#: After the second database extract, and a week later.
REFRESH_TIMES = ("2024-03-29 12:00:00", "2024-04-05 00:00:00")


def join_weather(spark: SparkSession, data_dir: str, as_of: str = common.REPORT_AS_OF) -> DataFrame:
    """Ten-minute turbine silver rows with the site weather of their window."""
    return G.join_weather(
        common.turbine_silver(spark, data_dir, as_of), common.weather_silver(spark, data_dir, as_of)
    )


def join_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each power reading with the maintenance flags of its turbine and day."""
    joined = G.join_maintenance(common.power(spark, data_dir), common.maintenance(spark, data_dir))
    return joined.select("deviceId", "date", "window", "power", "maintenance")


def join_power(spark: SparkSession, data_dir: str, as_of: str = common.REPORT_AS_OF) -> DataFrame:
    """Ten-minute turbine silver rows with the power sample at their window."""
    t = common.turbine_silver(spark, data_dir, as_of).select("date", "window", "deviceId", "rpm", "angle")
    return G.join_power(t, common.power(spark, data_dir)).select(
        "date", "window", "deviceId", "rpm", "angle", "power"
    )


def gold_ten_minute(
    spark: SparkSession, data_dir: str, as_of: str = common.REPORT_AS_OF, root: str | None = None
) -> DataFrame:
    """Compute ten-minute gold and publish it by date, in place of the previous gold table.

    ``root`` is the folder that the published tables stay in; without it the
    run gets a folder of its own.
    """
    path = f"{root or new_run_dir(spark, 'gold')}/gold_turbine_data"
    return replace_table(common.gold(spark, data_dir, as_of), path, "date")


def incremental_refresh(
    spark: SparkSession, data_dir: str, times: Sequence[str] = REFRESH_TIMES,
    root: str | None = None, namespace: str | None = None,
) -> DataFrame:
    """Refresh the published silver, gold and report tables at each of ``times``.

    Each refresh sees the rows that had arrived by then and recomputes only
    the dates that rows new to it touch. Returns gold after the last one.
    """
    lay = common.layout(spark, "incremental", root, namespace)
    for time in times:
        gold = refresh(
            spark, common.source(spark, data_dir, "hub_messages"), common.maintenance(spark, data_dir),
            common.power(spark, data_dir), lay, time,
        )
    return gold


def gold_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly gold rows with the hour-start power sample and clock label."""
    return G.gold_hourly(
        rollups.turbine_hourly(common.turbine_rows(spark, data_dir)),
        rollups.weather_hourly(common.weather_rows(spark, data_dir)),
        common.maintenance(spark, data_dir),
        common.power(spark, data_dir),
    )


def gold_check(spark: SparkSession, data_dir: str, as_of: str = common.REPORT_AS_OF) -> DataFrame:
    """The saved verification query over the four silver tables."""
    return G.gold_check(
        spark,
        common.turbine_silver(spark, data_dir, as_of),
        common.weather_silver(spark, data_dir, as_of),
        common.maintenance(spark, data_dir),
        common.power(spark, data_dir),
    )


def gold_check_diff(spark: SparkSession, data_dir: str, as_of: str = common.REPORT_AS_OF) -> DataFrame:
    """Rows on which gold and the verification query disagree; empty when consistent.

    The two silver tables are staged once and both sides are computed from
    them, as they would be from the published silver tables.
    """
    turbine = materialize(common.turbine_silver(spark, data_dir, as_of))
    weather = materialize(common.weather_silver(spark, data_dir, as_of))
    m, p = common.maintenance(spark, data_dir), common.power(spark, data_dir)
    gold = G.gold_ten_minute(turbine, weather, m, p, as_of)
    return G.gold_check_diff(gold, G.gold_check(spark, turbine, weather, m, p))
