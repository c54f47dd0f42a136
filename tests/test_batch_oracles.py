"""Every batch job against its reference SQL, on the smallest data set and on
the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from helpers import assert_same_bag, duck
from windlake.jobs import fleet, gold, reports, sources, telemetry
from windlake.jobs import reference_sql as S

CASES = [
    ("parse_telemetry", telemetry.parse_telemetry, S.PARSE_TELEMETRY_SQL, None),
    ("route_turbine", telemetry.route_turbine, S.ROUTE_TURBINE_SQL, None),
    ("route_weather", telemetry.route_weather, S.ROUTE_WEATHER_SQL, None),
    ("nearest_slot_label", telemetry.nearest_slot_label, S.NEAREST_SLOT_LABEL_SQL, None),
    ("hour_label", telemetry.hour_label, S.HOUR_LABEL_SQL, None),
    ("stamp_update_time", telemetry.stamp_update_time, S.STAMP_UPDATE_TIME_SQL, None),
    ("weather_alert_flag", telemetry.weather_alert_flag, S.WEATHER_ALERT_FLAG_SQL, None),
    ("telemetry_parse_audit", telemetry.telemetry_parse_audit, S.TELEMETRY_PARSE_AUDIT_SQL, None),
    ("telemetry_quality_load", telemetry.telemetry_quality_load, S.TELEMETRY_QUARANTINE_SQL, None),
    ("turbine_ten_minute", telemetry.turbine_ten_minute, S.TURBINE_TEN_MINUTE_SQL, None),
    ("weather_ten_minute", telemetry.weather_ten_minute, S.WEATHER_TEN_MINUTE_SQL, None),
    ("turbine_hourly", telemetry.turbine_hourly, S.TURBINE_HOURLY_SQL, None),
    ("weather_hourly", telemetry.weather_hourly, S.WEATHER_HOURLY_SQL, None),
    ("apply_changes_scd1", telemetry.apply_changes_scd1, S.TURBINE_SILVER_SQL, None),
    ("weather_silver_ten_minute", telemetry.weather_silver_ten_minute, S.WEATHER_SILVER_SQL, None),
    ("join_weather", gold.join_weather, S.JOIN_WEATHER_SQL, None),
    ("join_maintenance", gold.join_maintenance, S.JOIN_MAINTENANCE_SQL, None),
    ("join_power", gold.join_power, S.JOIN_POWER_SQL, None),
    ("gold_ten_minute", gold.gold_ten_minute, S.GOLD_TEN_MINUTE_SQL, None),
    ("gold_hourly", gold.gold_hourly, S.GOLD_HOURLY_SQL, None),
    ("gold_check", gold.gold_check, S.GOLD_CHECK_SQL, None),
    ("gold_check_diff", gold.gold_check_diff, S.GOLD_CHECK_DIFF_SQL, None),
    ("gold_to_date", reports.gold_to_date, S.GOLD_TO_DATE_SQL, None),
    ("recent_turbine", reports.recent_turbine, S.RECENT_TURBINE_SQL, None),
    ("recent_weather", reports.recent_weather, S.RECENT_WEATHER_SQL, None),
    ("maintenance_status", reports.maintenance_status, S.MAINTENANCE_STATUS_SQL, None),
    ("daily_summary", reports.daily_summary, S.DAILY_SUMMARY_SQL, "date"),
    ("daily_power_and_downtime", reports.daily_power_and_downtime, S.DAILY_SUMMARY_SQL, "date"),
    ("power_loss_daily", reports.power_loss_daily, S.POWER_LOSS_DAILY_SQL, "date"),
    ("power_loss_total", reports.power_loss_total, S.POWER_LOSS_TOTAL_SQL, None),
    ("power_by_window", reports.power_by_window, S.POWER_BY_WINDOW_SQL, "window"),
    ("rpm_by_window", reports.rpm_by_window, S.RPM_BY_WINDOW_SQL, "window"),
    ("angle_by_window", reports.angle_by_window, S.ANGLE_BY_WINDOW_SQL, "window"),
    (
        "temperature_humidity_by_window",
        reports.temperature_humidity_by_window,
        S.TEMPERATURE_HUMIDITY_BY_WINDOW_SQL,
        "window",
    ),
    ("windspeed_by_direction", reports.windspeed_by_direction, S.WINDSPEED_BY_DIRECTION_SQL, "window"),
    ("zero_fill_series", reports.zero_fill_series, S.ZERO_FILL_SERIES_SQL, "window"),
    ("deficit_by_day", reports.deficit_by_day, S.DEFICIT_BY_DAY_SQL, "date"),
    ("production_by_day", reports.production_by_day, S.PRODUCTION_BY_DAY_SQL, "date"),
    ("maintenance_count_by_day", reports.maintenance_count_by_day, S.MAINTENANCE_COUNT_BY_DAY_SQL, "date"),
    ("latest_day_power", reports.latest_day_power, S.LATEST_DAY_POWER_SQL, None),
    ("latest_day_broken_turbines", reports.latest_day_broken_turbines, S.LATEST_DAY_BROKEN_TURBINES_SQL, None),
    ("total_power_lost", reports.total_power_lost, S.TOTAL_POWER_LOST_SQL, None),
    ("device_silences", reports.device_silences, S.DEVICE_SILENCES_SQL, None),
    ("gold_join_losses", reports.gold_join_losses, S.GOLD_JOIN_LOSSES_SQL, None),
    ("turbine_performance_daily", reports.turbine_performance_daily, S.TURBINE_PERFORMANCE_DAILY_SQL, None),
    ("dedup_by_key", reports.dedup_by_key, S.DEDUP_BY_KEY_SQL, None),
    ("jdbc_list_schemas", sources.jdbc_list_schemas, S.LIST_SCHEMAS_SQL, None),
    ("jdbc_list_columns", sources.jdbc_list_columns, S.LIST_COLUMNS_SQL, None),
    ("dashboard_refresh", reports.dashboard_refresh, S.DASHBOARD_REFRESH_SQL, None),
    ("copy_to_landing", sources.copy_to_landing, S.LANDED_POWER_COPY_SQL, None),
    ("table_overwrite_roundtrip", sources.table_overwrite_roundtrip, S.LOAD_LOG_ROUNDTRIP_SQL, None),
    ("record_load_times", sources.record_load_times, S.LOAD_LOG_AFTER_LOAD_SQL, None),
    ("weather_alert_daily", reports.weather_alert_daily, S.WEATHER_ALERT_DAILY_SQL, "date"),
    ("turbine_power_curve", reports.turbine_power_curve, S.TURBINE_POWER_CURVE_SQL, "deviceId"),
    ("outage_episodes", fleet.outage_episodes, S.OUTAGE_EPISODES_SQL, None),
    ("maintenance_periods", fleet.maintenance_periods, S.MAINTENANCE_PERIODS_SQL, None),
    ("maintenance_payoff", fleet.maintenance_payoff, S.MAINTENANCE_PAYOFF_SQL, None),
    ("energy_summary_levels", fleet.energy_summary_levels, S.ENERGY_SUMMARY_SQL, None),
    ("power_drift_points", fleet.power_drift_points, S.POWER_DRIFT_POINTS_SQL, None),
    ("nearest_weather_join", fleet.nearest_weather_join, S.NEAREST_WEATHER_SQL, None),
    ("arrival_lag_daily", reports.arrival_lag_daily, S.ARRIVAL_LAG_DAILY_SQL, "arrival_date"),
]


def test_seed_generators_follow_their_rules(spark, sf_small):
    cal = sources.maintenance_calendar(spark, sf_small)
    grid = sources.power_grid(spark, sf_small)
    devices = spark.read.parquet(f"{sf_small}/maintenance_days.parquet").select("deviceId").distinct().count()
    assert cal.count() == 68 * devices and grid.count() == 9649 * devices
    assert cal.select("deviceId", "date").distinct().count() == cal.count()
    stats = grid.agg({"power": "avg"}).first()[0], grid.agg({"power": "min"}).first()[0], grid.agg({"power": "max"}).first()[0]
    assert abs(stats[0] - 150) <= 5 and 0 <= stats[1] and stats[2] <= 300
    share = cal.agg({"maintenance": "avg"}).first()[0]
    if cal.count() >= 1000:
        assert 0.10 <= share <= 0.15
    assert grid.where("round(power, 5) != power").count() == 0
    again = sources.maintenance_calendar(spark, sf_small)
    assert cal.exceptAll(again).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql,ordered_by", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, name, job, sql, ordered_by):
    data_dir = data_root / folder
    if not data_dir.exists():
        data_dir = data_root.parent / folder
    if not data_dir.exists():
        pytest.skip(f"no {folder} data set")
    expected = duck(str(data_dir), sql)
    assert_same_bag(job(spark, str(data_dir)), expected, ordered_by)


def test_gold_agrees_with_verification_query(spark, sf_small):
    assert gold.gold_check_diff(spark, sf_small).count() == 0
