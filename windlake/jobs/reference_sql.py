"""Reference SQL (DuckDB dialect) stating what the batch jobs return.

Each constant computes one job's result over the source tables registered as
views under their own names (``hub_messages``, ``maintenance_days``,
``power_readings``, ``etl_load_log``, ``source_catalog``). They are written
independently of the Spark code and serve as its test oracle. Times are
naive UTC timestamps; the report instant is 2024-03-22 12:00:00.
"""

from __future__ import annotations

# Decoded messages: the eight reading fields, their UTC date and the message they came in.
_PARSED = r"""
msg AS (
  SELECT sequence_no, body, enqueued_at, TRY_CAST(decode(body) AS JSON) AS j0 FROM hub_messages
),
obj AS (
  SELECT sequence_no, body, enqueued_at, CASE WHEN json_type(j0) = 'OBJECT' THEN j0 END AS j FROM msg
),
parsed0 AS (
  SELECT sequence_no, body, timezone('UTC', enqueued_at) AS enqueued_at,
    CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR' THEN coalesce(
      try_strptime(j ->> '$.timestamp', '%Y-%m-%d %H:%M:%S'),
      try_strptime(j ->> '$.timestamp', '%Y-%m-%dT%H:%M:%SZ'),
      try_strptime(j ->> '$.timestamp', '%Y-%m-%dT%H:%M:%S')) END AS "timestamp",
    CASE WHEN json_type(j, '$.deviceId') = 'VARCHAR' THEN j ->> '$.deviceId' END AS deviceId,
    CASE WHEN json_type(j, '$.temperature') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(j ->> '$.temperature' AS DOUBLE) END AS temperature,
    CASE WHEN json_type(j, '$.humidity') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(j ->> '$.humidity' AS DOUBLE) END AS humidity,
    CASE WHEN json_type(j, '$.windspeed') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(j ->> '$.windspeed' AS DOUBLE) END AS windspeed,
    CASE WHEN json_type(j, '$.winddirection') = 'VARCHAR' THEN j ->> '$.winddirection' END AS winddirection,
    CASE WHEN json_type(j, '$.rpm') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(j ->> '$.rpm' AS DOUBLE) END AS rpm,
    CASE WHEN json_type(j, '$.angle') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(j ->> '$.angle' AS DOUBLE) END AS angle
  FROM obj
),
parsed AS (SELECT *, CAST("timestamp" AS DATE) AS date FROM parsed0),
turbine AS (SELECT date, "timestamp", deviceId, rpm, angle FROM parsed WHERE temperature IS NULL),
weather AS (
  SELECT date, deviceId, "timestamp", temperature, humidity, windspeed, winddirection
  FROM parsed WHERE temperature IS NOT NULL
)"""

# Ten-minute and hourly buckets; the label is the rounded earliest reading.
_BUCKETS = r"""
tb AS (
  SELECT *, CAST(floor(epoch("timestamp") / 600) * 600 AS BIGINT) AS b10,
         CAST(floor(epoch("timestamp") / 3600) * 3600 AS BIGINT) AS b60
  FROM turbine WHERE "timestamp" IS NOT NULL
),
wb AS (
  SELECT *, CAST(floor(epoch("timestamp") / 600) * 600 AS BIGINT) AS b10,
         CAST(floor(epoch("timestamp") / 3600) * 3600 AS BIGINT) AS b60
  FROM weather WHERE "timestamp" IS NOT NULL
),
t10 AS (
  SELECT date, make_timestamp(b10 * 1000000) AS bucket_start,
    make_timestamp(CAST(floor((epoch(min("timestamp")) + 300) / 600) * 600 AS BIGINT) * 1000000) AS "window",
    deviceId, avg(rpm) AS rpm, avg(angle) AS angle
  FROM tb GROUP BY date, b10, deviceId
),
wl10 AS (
  SELECT *, max("timestamp") OVER (PARTITION BY date, b10, deviceId) AS last_ts FROM wb
),
w10 AS (
  SELECT date, make_timestamp(b10 * 1000000) AS bucket_start,
    make_timestamp(CAST(floor((epoch(min("timestamp")) + 300) / 600) * 600 AS BIGINT) * 1000000) AS "window",
    deviceId, avg(temperature) AS temperature, avg(humidity) AS humidity, avg(windspeed) AS windspeed,
    max(CASE WHEN "timestamp" = last_ts THEN winddirection END) AS winddirection
  FROM wl10 GROUP BY date, b10, deviceId
),
t60 AS (
  SELECT date, make_timestamp(b60 * 1000000) AS "window", deviceId, avg(rpm) AS rpm, avg(angle) AS angle
  FROM tb GROUP BY date, b60, deviceId
),
wl60 AS (
  SELECT *, max("timestamp") OVER (PARTITION BY date, b60, deviceId) AS last_ts FROM wb
),
w60 AS (
  SELECT date, make_timestamp(b60 * 1000000) AS "window", deviceId,
    avg(temperature) AS temperature, avg(humidity) AS humidity, avg(windspeed) AS windspeed,
    max(CASE WHEN "timestamp" = last_ts THEN winddirection END) AS winddirection
  FROM wl60 GROUP BY date, b60, deviceId
)"""

# Keyed ten-minute silver (latest bucket per label) and the landed tables.
_SILVER = r"""
ts AS (
  SELECT date, "window", deviceId, rpm, angle, TIMESTAMP '2024-03-22 12:00:00' AS last_update_at
  FROM t10 QUALIFY row_number() OVER (PARTITION BY date, "window", deviceId ORDER BY bucket_start DESC) = 1
),
ws AS (
  SELECT date, "window", deviceId, temperature, humidity, windspeed, winddirection,
         TIMESTAMP '2024-03-22 12:00:00' AS last_update_at
  FROM w10 QUALIFY row_number() OVER (PARTITION BY date, "window", deviceId ORDER BY bucket_start DESC) = 1
),
m AS (
  SELECT deviceId, date, maintenance, timezone('UTC', extracted_at) AS extracted_at, maintenance_reason
  FROM maintenance_days
),
p AS (
  SELECT deviceId, date, timezone('UTC', "window") AS "window", power, timezone('UTC', extracted_at) AS extracted_at
  FROM power_readings
),
gold AS (
  SELECT t.date, t."window", t.deviceId, t.rpm, t.angle, w.temperature, w.humidity, w.windspeed,
         w.winddirection, m.maintenance, p.power, TIMESTAMP '2024-03-22 12:00:00' AS last_update_at
  FROM ts t
  JOIN ws w ON t.date = w.date AND t."window" = w."window"
  JOIN m ON t.date = m.date AND t.deviceId = m.deviceId
  JOIN p ON t.date = p.date AND t."window" = p."window" AND t.deviceId = p.deviceId
),
gold_to_date AS (SELECT * FROM gold WHERE date <= DATE '2024-03-22'),
daily AS (
  SELECT date, sum(power) AS power_generated,
         CAST(count(DISTINCT CASE WHEN maintenance = 1 THEN deviceId END) AS BIGINT) AS broken_turbines
  FROM gold_to_date GROUP BY date
),
recent_t AS (
  SELECT * FROM ts WHERE "window" >= TIMESTAMP '2024-03-15 12:00:00' AND date <= DATE '2024-03-22'
),
recent_w AS (
  SELECT * FROM ws WHERE "window" >= TIMESTAMP '2024-03-15 12:00:00' AND date <= DATE '2024-03-22'
),
pm AS (
  SELECT p.deviceId, p.date, p."window", p.power, m.maintenance
  FROM p JOIN m ON p.date = m.date AND p.deviceId = m.deviceId
),
loss_daily AS (
  SELECT date, deviceId,
    sum(CASE WHEN maintenance = 0 THEN power ELSE 0 END) AS daily_actual_power,
    sum(power) AS daily_theoretical_power,
    sum(power) - sum(CASE WHEN maintenance = 0 THEN power ELSE 0 END) AS daily_deficit
  FROM pm WHERE date <= DATE '2024-03-22' AND deviceId NOT IN ('WindTurbine-10')
  GROUP BY date, deviceId
),
loss_total AS (
  SELECT sum(CASE WHEN maintenance = 0 THEN power ELSE 0 END) AS daily_actual_power,
    sum(power) AS daily_theoretical_power,
    sum(power) - sum(CASE WHEN maintenance = 0 THEN power ELSE 0 END) AS daily_deficit
  FROM pm WHERE deviceId NOT IN ('WindTurbine-10')
),
status AS (
  SELECT date, CASE WHEN maintenance = 1 THEN deviceId END AS maintenance_turbine
  FROM m WHERE date <= DATE '2024-03-22'
),
wind AS (
  SELECT "window", winddirection, sum(windspeed) AS windspeed FROM recent_w GROUP BY "window", winddirection
)"""


def _with(*parts: str, body: str) -> str:
    return "WITH " + ",".join(parts) + "\n" + body.strip() + "\n"


def _all(body: str) -> str:
    return _with(_PARSED, _BUCKETS, _SILVER, body=body)


PARSE_TELEMETRY_SQL = _with(
    _PARSED,
    body='SELECT "timestamp", deviceId, temperature, humidity, windspeed, winddirection, rpm, angle, date FROM parsed',
)
ROUTE_TURBINE_SQL = _with(_PARSED, body="SELECT * FROM turbine")
ROUTE_WEATHER_SQL = _with(_PARSED, body="SELECT * FROM weather")
NEAREST_SLOT_LABEL_SQL = _with(
    _PARSED,
    body="""SELECT ts, make_timestamp(CAST(floor((epoch(ts) + 300) / 600) * 600 AS BIGINT) * 1000000) AS label
FROM (SELECT DISTINCT "timestamp" AS ts FROM parsed WHERE "timestamp" IS NOT NULL)""",
)
HOUR_LABEL_SQL = _with(
    _PARSED,
    body="""SELECT ts, CAST(hour(ts) AS VARCHAR) || ':' || lpad(CAST(minute(ts) AS VARCHAR), 2, '0') AS hour
FROM (SELECT DISTINCT "timestamp" AS ts FROM parsed WHERE "timestamp" IS NOT NULL)""",
)
STAMP_UPDATE_TIME_SQL = _with(
    _PARSED, body="SELECT *, TIMESTAMP '2024-03-22 12:00:00' AS last_update_at FROM turbine"
)
WEATHER_ALERT_FLAG_SQL = _with(_PARSED, body="SELECT *, temperature > 30 AS weatherAlert FROM weather")
TELEMETRY_PARSE_AUDIT_SQL = _with(
    _PARSED,
    body="""SELECT CAST(enqueued_at AS DATE) AS arrival_date,
  CAST(count(*) AS BIGINT) AS messages,
  CAST(count(*) FILTER (WHERE "timestamp" IS NULL AND deviceId IS NULL AND temperature IS NULL
    AND humidity IS NULL AND windspeed IS NULL AND winddirection IS NULL AND rpm IS NULL
    AND angle IS NULL) AS BIGINT) AS unreadable,
  CAST(count(*) FILTER (WHERE "timestamp" IS NULL) AS BIGINT) AS no_timestamp,
  CAST(count(*) FILTER (WHERE deviceId IS NULL) AS BIGINT) AS no_device,
  CAST(count(*) FILTER (WHERE temperature IS NULL) AS BIGINT) AS turbine_rows,
  CAST(count(*) FILTER (WHERE temperature IS NOT NULL) AS BIGINT) AS weather_rows
FROM parsed GROUP BY 1""",
)
TELEMETRY_QUARANTINE_SQL = _with(
    _PARSED,
    """judged AS (
  SELECT DISTINCT sequence_no, enqueued_at, body, CASE
    WHEN coalesce(CAST("timestamp" AS VARCHAR), deviceId, CAST(temperature AS VARCHAR), CAST(humidity AS VARCHAR),
      CAST(windspeed AS VARCHAR), winddirection, CAST(rpm AS VARCHAR), CAST(angle AS VARCHAR)) IS NULL THEN 'unreadable'
    WHEN "timestamp" IS NULL THEN 'no_timestamp'
    WHEN deviceId IS NULL THEN 'no_device'
    WHEN temperature IS NULL AND (humidity IS NOT NULL OR windspeed IS NOT NULL OR winddirection IS NOT NULL) THEN 'no_temperature'
    WHEN sequence_no > min(sequence_no) OVER (PARTITION BY body) THEN 'redelivered' END AS reason
  FROM parsed
)""",
    body="SELECT * FROM judged WHERE reason IS NOT NULL",
)
TURBINE_TEN_MINUTE_SQL = _with(_PARSED, _BUCKETS, body="SELECT * FROM t10")
WEATHER_TEN_MINUTE_SQL = _with(_PARSED, _BUCKETS, body="SELECT * FROM w10")
TURBINE_HOURLY_SQL = _with(_PARSED, _BUCKETS, body="SELECT * FROM t60")
WEATHER_HOURLY_SQL = _with(_PARSED, _BUCKETS, body="SELECT * FROM w60")
TURBINE_SILVER_SQL = _all("SELECT * FROM ts")
WEATHER_SILVER_SQL = _all("SELECT * FROM ws")
JOIN_WEATHER_SQL = _all(
    """SELECT t.date, t."window", t.deviceId, t.rpm, t.angle, w.temperature, w.humidity, w.windspeed, w.winddirection
FROM ts t JOIN ws w ON t.date = w.date AND t."window" = w."window\""""
)
JOIN_MAINTENANCE_SQL = _all("SELECT * FROM pm")
JOIN_POWER_SQL = _all(
    """SELECT t.date, t."window", t.deviceId, t.rpm, t.angle, p.power
FROM ts t JOIN p ON t.date = p.date AND t."window" = p."window" AND t.deviceId = p.deviceId"""
)
GOLD_TEN_MINUTE_SQL = _all("SELECT * FROM gold")
GOLD_HOURLY_SQL = _all(
    """SELECT t.date, t."window", t.deviceId, t.rpm, t.angle, w.temperature, w.humidity, w.windspeed,
  w.winddirection, m.maintenance, p.power,
  CAST(hour(t."window") AS VARCHAR) || ':' || lpad(CAST(minute(t."window") AS VARCHAR), 2, '0') AS hour
FROM t60 t
JOIN w60 w ON t.date = w.date AND t."window" = w."window"
JOIN m ON t.date = m.date AND t.deviceId = m.deviceId
JOIN p ON t.date = p.date AND t."window" = p."window" AND t.deviceId = p.deviceId"""
)
GOLD_CHECK_SQL = _all(
    """SELECT date, "window", deviceId, rpm, angle, last_update_at, temperature, humidity, windspeed,
  winddirection, maintenance, power FROM gold"""
)
GOLD_TO_DATE_SQL = _all("SELECT * FROM gold_to_date")
DAILY_SUMMARY_SQL = _all("SELECT * FROM daily ORDER BY date DESC")
RECENT_TURBINE_SQL = _all("SELECT * FROM recent_t")
RECENT_WEATHER_SQL = _all("SELECT * FROM recent_w")
MAINTENANCE_STATUS_SQL = _all("SELECT * FROM status")
POWER_LOSS_DAILY_SQL = _all("SELECT * FROM loss_daily ORDER BY date, deviceId")
POWER_LOSS_TOTAL_SQL = _all("SELECT * FROM loss_total")
POWER_BY_WINDOW_SQL = _all(
    'SELECT "window", deviceId, sum(power) AS power FROM gold_to_date GROUP BY ALL ORDER BY "window"'
)
RPM_BY_WINDOW_SQL = _all('SELECT "window", deviceId, sum(rpm) AS rpm FROM recent_t GROUP BY ALL ORDER BY "window"')
ANGLE_BY_WINDOW_SQL = _all(
    'SELECT "window", deviceId, sum(angle) AS angle FROM recent_t GROUP BY ALL ORDER BY "window"'
)
TEMPERATURE_HUMIDITY_BY_WINDOW_SQL = _all(
    'SELECT "window", sum(temperature) AS temperature, sum(humidity) AS humidity FROM recent_w GROUP BY ALL ORDER BY "window"'
)
WINDSPEED_BY_DIRECTION_SQL = _all('SELECT * FROM wind ORDER BY "window"')
ZERO_FILL_SERIES_SQL = _all(
    """SELECT x."window", s.winddirection, coalesce(w.windspeed, 0) AS windspeed
FROM (SELECT DISTINCT "window" FROM wind) x
CROSS JOIN (SELECT DISTINCT winddirection FROM wind) s
LEFT JOIN wind w ON w."window" = x."window" AND w.winddirection IS NOT DISTINCT FROM s.winddirection
ORDER BY x."window\""""
)
DEFICIT_BY_DAY_SQL = _all("SELECT date, sum(daily_deficit) AS daily_deficit FROM loss_daily GROUP BY date ORDER BY date")
PRODUCTION_BY_DAY_SQL = _all(
    "SELECT date, deviceId, sum(daily_actual_power) AS daily_actual_power FROM loss_daily GROUP BY ALL ORDER BY date"
)
MAINTENANCE_COUNT_BY_DAY_SQL = _all(
    """SELECT date, CAST(count(DISTINCT maintenance_turbine) AS BIGINT) AS maintenance_turbine
FROM status GROUP BY date ORDER BY date"""
)
LATEST_DAY_POWER_SQL = _all("SELECT date, power_generated FROM daily ORDER BY date DESC LIMIT 1")
LATEST_DAY_BROKEN_TURBINES_SQL = _all("SELECT date, broken_turbines FROM daily ORDER BY date DESC LIMIT 1")
TOTAL_POWER_LOST_SQL = _all("SELECT daily_deficit FROM loss_total")
DEDUP_BY_KEY_SQL = _all(
    """SELECT deviceId, date, "window", power, extracted_at FROM p
QUALIFY row_number() OVER (PARTITION BY deviceId, date, "window" ORDER BY extracted_at DESC, power DESC) = 1"""
)
LIST_SCHEMAS_SQL = """SELECT DISTINCT table_schema FROM source_catalog WHERE table_type = 'BASE TABLE'
"""
LIST_COLUMNS_SQL = """SELECT table_schema, table_name, column_name, ordinal_position, column_default, is_nullable,
  data_type, character_maximum_length
FROM source_catalog
WHERE table_type = 'BASE TABLE'
  AND table_schema IN (SELECT table_schema FROM source_catalog WHERE table_type = 'BASE TABLE')
ORDER BY table_schema, table_name, ordinal_position
"""

# Streaming jobs, once drained, equal these batch results.
_CLOSED = r"""
t10c AS (
  SELECT * FROM t10
  WHERE bucket_start + INTERVAL 10 MINUTE <= (SELECT max("timestamp") FROM tb) - INTERVAL 10 MINUTE
),
w10c AS (
  SELECT * FROM w10
  WHERE bucket_start + INTERVAL 10 MINUTE <= (SELECT max("timestamp") FROM wb) - INTERVAL 10 MINUTE
)"""
_CLOSED_SILVER = _SILVER.replace("FROM t10 QUALIFY", "FROM t10c QUALIFY").replace("FROM w10 QUALIFY", "FROM w10c QUALIFY")

MESSAGE_STREAM_SCAN_SQL = "SELECT body AS value FROM hub_messages\n"
PARTITIONED_STREAM_SINK_SQL = _with(_PARSED, body='SELECT "timestamp", deviceId, rpm, angle, date FROM turbine')
TABLE_STREAM_SCAN_SQL = ROUTE_TURBINE_SQL
STREAM_FANOUT_SQL = _with(
    _PARSED,
    body="""SELECT 'turbine' AS route, date, "timestamp", deviceId, rpm, angle,
  CAST(NULL AS DOUBLE) AS temperature, CAST(NULL AS DOUBLE) AS humidity, CAST(NULL AS DOUBLE) AS windspeed,
  CAST(NULL AS VARCHAR) AS winddirection
FROM turbine
UNION ALL
SELECT 'weather', date, "timestamp", deviceId, NULL, NULL, temperature, humidity, windspeed, winddirection
FROM weather""",
)
STREAM_WATERMARKED_WINDOW_SQL = _with(_PARSED, _BUCKETS, _CLOSED, body="SELECT * FROM t10c")
STREAM_STATIC_JOIN_SQL = _with(
    _PARSED,
    _BUCKETS,
    body="""SELECT t.date, t."window", t.deviceId, t.rpm, t.angle, w.temperature, w.humidity, w.windspeed, w.winddirection
FROM t60 t JOIN w60 w ON t.date = w.date AND t."window" = w."window\"""",
)
STREAM_STREAM_JOIN_SQL = _all(
    """SELECT t.date, t."window", t.deviceId, t.rpm, t.angle, w.temperature, w.humidity, w.windspeed,
  w.winddirection, m.maintenance, p.power
FROM t60 t
JOIN w60 w ON t.date = w.date AND t."window" = w."window"
JOIN m ON t.date = m.date AND t.deviceId = m.deviceId
JOIN p ON t.date = p.date AND t."window" = p."window" AND t.deviceId = p.deviceId"""
)
TEN_MINUTE_GOLD_FLOW_SQL = _with(_PARSED, _BUCKETS, _CLOSED, _CLOSED_SILVER, body="SELECT * FROM gold")
# Keys of the hourly gold table with their turbine means and clock label; the
# weather, maintenance and power values of a key with several joined rows are
# not fixed, so they are left out.
HOURLY_GOLD_KEYS_SQL = _all(
    """SELECT DISTINCT t.date, t."window", t.deviceId, t.rpm, t.angle,
  CAST(hour(t."window") AS VARCHAR) || ':' || lpad(CAST(minute(t."window") AS VARCHAR), 2, '0') AS hour
FROM t60 t
JOIN w60 w ON t.date = w.date AND t."window" = w."window"
JOIN m ON t.date = m.date AND t.deviceId = m.deviceId
JOIN p ON t.date = p.date AND t."window" = p."window" AND t.deviceId = p.deviceId"""
)

# Row count of every published report dataset.
DASHBOARD_REFRESH_SQL = _all(
    """SELECT 'gold_to_date' AS dataset, CAST(count(*) AS BIGINT) AS rows FROM gold_to_date
UNION ALL SELECT 'daily_summary', count(*) FROM daily
UNION ALL SELECT 'maintenance_status', count(*) FROM status
UNION ALL SELECT 'power_loss_daily', count(*) FROM loss_daily
UNION ALL SELECT 'power_loss_total', count(*) FROM loss_total
UNION ALL SELECT 'recent_turbine', count(*) FROM recent_t
UNION ALL SELECT 'recent_weather', count(*) FROM recent_w
UNION ALL SELECT 'power_by_window', count(*) FROM (SELECT DISTINCT "window", deviceId FROM gold_to_date)
UNION ALL SELECT 'rpm_by_window', count(*) FROM (SELECT DISTINCT "window", deviceId FROM recent_t)
UNION ALL SELECT 'angle_by_window', count(*) FROM (SELECT DISTINCT "window", deviceId FROM recent_t)
UNION ALL SELECT 'temperature_humidity_by_window', count(*) FROM (SELECT DISTINCT "window" FROM recent_w)
UNION ALL SELECT 'windspeed_by_direction', count(*) FROM wind
UNION ALL SELECT 'deficit_by_day', count(*) FROM (SELECT DISTINCT date FROM loss_daily)
UNION ALL SELECT 'production_by_day', count(*) FROM loss_daily
UNION ALL SELECT 'maintenance_count_by_day', count(*) FROM (SELECT DISTINCT date FROM status)
UNION ALL SELECT 'latest_day_power', least(count(*), 1) FROM daily
UNION ALL SELECT 'latest_day_broken_turbines', least(count(*), 1) FROM daily
UNION ALL SELECT 'total_power_lost', 1
UNION ALL SELECT 'gold_check', count(*) FROM gold"""
)

LANDED_POWER_COPY_SQL = """SELECT deviceId, date, timezone('UTC', "window") AS "window", power,
  timezone('UTC', extracted_at) AS extracted_at FROM power_readings
"""
LOAD_LOG_ROUNDTRIP_SQL = """SELECT table_name, timezone('UTC', last_etl_run_time) AS last_etl_run_time FROM etl_load_log
"""
LOAD_LOG_AFTER_LOAD_SQL = """SELECT table_name, timezone('UTC', last_etl_run_time) AS last_etl_run_time FROM etl_load_log
WHERE last_etl_run_time IS NULL OR timezone('UTC', last_etl_run_time) >= TIMESTAMP '2024-03-22 12:00:00'
UNION ALL SELECT 'dbo.maintenance_days', TIMESTAMP '2024-03-22 12:00:00'
UNION ALL SELECT 'dbo.power_readings', TIMESTAMP '2024-03-22 12:00:00'
"""

WEATHER_ALERT_DAILY_SQL = _with(
    _PARSED,
    body="""SELECT date, deviceId, CAST(count(*) AS BIGINT) AS readings,
  CAST(count(*) FILTER (WHERE temperature > 30) AS BIGINT) AS alerts, max(temperature) AS max_temperature
FROM weather WHERE date IS NOT NULL GROUP BY date, deviceId ORDER BY date, deviceId""",
)
TURBINE_POWER_CURVE_SQL = _all(
    """SELECT deviceId, floor(windspeed / 1.0) * 1.0 AS wind_band, CAST(count(*) AS BIGINT) AS windows,
  avg(power) AS mean_power, avg(rpm) AS mean_rpm
FROM gold WHERE windspeed IS NOT NULL GROUP BY ALL ORDER BY deviceId, wind_band"""
)

# Gold and the verification query agree on consistent tables: no rows.
GOLD_CHECK_DIFF_SQL = _all(
    """SELECT CAST(NULL AS VARCHAR) AS side, date, "window", deviceId, rpm, angle, temperature, humidity,
  windspeed, winddirection, maintenance, power, CAST(0 AS BIGINT) AS copies
FROM gold WHERE FALSE"""
)

ARRIVAL_LAG_DAILY_SQL = _with(
    _PARSED,
    body="""SELECT CAST(enqueued_at AS DATE) AS arrival_date, CAST(count(*) AS BIGINT) AS readings,
  CAST(count(*) FILTER (WHERE lag > 600) AS BIGINT) AS late_beyond_delay,
  CAST(count(*) FILTER (WHERE lag > 3600) AS BIGINT) AS late_over_hour,
  CAST(count(*) FILTER (WHERE lag > 86400) AS BIGINT) AS late_over_day,
  CAST(count(*) FILTER (WHERE lag < 0) AS BIGINT) AS stamped_after_arrival,
  CAST(max(lag) AS BIGINT) AS max_lag_seconds
FROM (SELECT enqueued_at, floor(epoch(enqueued_at)) - epoch("timestamp") AS lag
      FROM parsed WHERE "timestamp" IS NOT NULL)
GROUP BY 1 ORDER BY 1""",
)

DEVICE_SILENCES_SQL = _with(
    _PARSED,
    body="""SELECT deviceId, silent_from, silent_to,
  CAST(floor(epoch(coalesce(silent_to, latest)) - epoch(silent_from)) AS BIGINT) AS seconds
FROM (SELECT deviceId, "timestamp" AS silent_from, max("timestamp") OVER () AS latest,
        lead("timestamp") OVER (PARTITION BY deviceId ORDER BY "timestamp") AS silent_to
      FROM (SELECT DISTINCT deviceId, "timestamp" FROM parsed WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL))
WHERE epoch(coalesce(silent_to, latest)) - epoch(silent_from) > 600""",
)
GOLD_JOIN_LOSSES_SQL = _all(
    """SELECT date, count(*) AS silver_rows, count(*) FILTER (WHERE NOT w) AS no_weather,
  count(*) FILTER (WHERE NOT m) AS no_maintenance, count(*) FILTER (WHERE NOT p) AS no_power,
  count(*) FILTER (WHERE w AND m AND p) AS in_gold
FROM (SELECT date,
        EXISTS (SELECT 1 FROM ws WHERE ws.date = ts.date AND ws."window" = ts."window") AS w,
        EXISTS (SELECT 1 FROM maintenance_days d WHERE d.date = ts.date AND d.deviceId = ts.deviceId) AS m,
        EXISTS (SELECT 1 FROM power_readings r
                WHERE r.date = ts.date AND r."window" = ts."window" AND r.deviceId = ts.deviceId) AS p
      FROM ts)
GROUP BY date"""
)
TURBINE_PERFORMANCE_DAILY_SQL = _all(
    """SELECT date, deviceId, sum(power) AS actual_power, sum(usual) AS expected_power,
  sum(power) / nullif(sum(usual), 0) AS performance
FROM gold_to_date
JOIN (SELECT floor(windspeed) AS band, avg(power) AS usual FROM gold_to_date
      WHERE maintenance = 0 AND windspeed IS NOT NULL GROUP BY 1) ON band = floor(windspeed)
GROUP BY date, deviceId"""
)

# Gold after two refreshes: only dates of rows that arrived after the first carry the time of the second.
INCREMENTAL_GOLD_SQL = _all(
    """SELECT date, "window", deviceId, rpm, angle, temperature, humidity, windspeed, winddirection, maintenance, power,
  CASE WHEN date IN (
    SELECT date FROM parsed WHERE enqueued_at > TIMESTAMP '2024-03-29 12:00:00' AND date IS NOT NULL
    UNION ALL SELECT date FROM maintenance_days WHERE extracted_at > TIMESTAMP '2024-03-29 12:00:00'
    UNION ALL SELECT date FROM power_readings WHERE extracted_at > TIMESTAMP '2024-03-29 12:00:00'
  ) THEN TIMESTAMP '2024-04-05 00:00:00' ELSE TIMESTAMP '2024-03-29 12:00:00' END AS last_update_at
FROM gold"""
)

SILENCE_ALARMS_SQL = _with(
    _PARSED,
    body="""SELECT deviceId, enqueued_at AS last_seen, enqueued_at + INTERVAL 10 MINUTE AS alarm_at
FROM (SELECT *, lead(enqueued_at) OVER (PARTITION BY deviceId ORDER BY enqueued_at) AS next
      FROM (SELECT DISTINCT deviceId, enqueued_at FROM parsed WHERE deviceId IS NOT NULL))
WHERE coalesce(next, (SELECT max(enqueued_at) FROM parsed)) > enqueued_at + INTERVAL 10 MINUTE""",
)

# One power reading per turbine and slot, one maintenance flag per turbine and day.
_LATEST = r"""
pr AS (
  SELECT deviceId, "window", power FROM power_readings WHERE "window" IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY deviceId, "window" ORDER BY extracted_at DESC, power DESC) = 1
),
md AS (
  SELECT deviceId, date, maintenance FROM maintenance_days
  QUALIFY row_number() OVER (PARTITION BY deviceId, date
    ORDER BY extracted_at DESC, maintenance DESC, maintenance_reason DESC NULLS LAST) = 1
),
fleet AS (SELECT "window", avg(power) AS fleet FROM pr GROUP BY "window")"""

OUTAGE_EPISODES_SQL = _with(
    _LATEST,
    body="""SELECT p.deviceId, min(p."window") AS started_at, max(p."window") + INTERVAL 10 MINUTE AS ended_at,
  count(*) AS slots, count(*) FILTER (WHERE maintenance = 1) AS maintenance_slots, avg(fleet) AS fleet_power
FROM (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY deviceId ORDER BY "window") AS episode
      FROM (SELECT *, coalesce(lag(power) OVER w > 0 OR "window" - lag("window") OVER w > INTERVAL 10 MINUTE, TRUE) AS starts
            FROM pr WINDOW w AS (PARTITION BY deviceId ORDER BY "window"))
      WHERE power <= 0) p
JOIN fleet USING ("window")
LEFT JOIN md ON md.deviceId = p.deviceId AND md.date = CAST(p."window" AS DATE)
GROUP BY p.deviceId, episode""",
)

MAINTENANCE_PERIODS_SQL = _with(
    _PARSED, _LATEST,
    body=""", runs AS (
  SELECT deviceId, any_value(maintenance) AS maintenance, min(date) AS valid_from, max(date) + 1 AS ended
  FROM (SELECT *, date - CAST(row_number() OVER (PARTITION BY deviceId, maintenance ORDER BY date) AS INTEGER) AS run FROM md)
  GROUP BY deviceId, maintenance, run
), periods AS (
  SELECT deviceId, maintenance, valid_from,
    CASE WHEN valid_from < max(valid_from) OVER (PARTITION BY deviceId) THEN ended END AS valid_to FROM runs
)
SELECT p.deviceId, maintenance, valid_from, valid_to, count(t.date) AS readings, avg(rpm) AS rpm
FROM periods p LEFT JOIN turbine t
  ON t.deviceId = p.deviceId AND t.date >= valid_from AND (valid_to IS NULL OR t.date < valid_to)
GROUP BY ALL""",
)

ENERGY_SUMMARY_SQL = _all(
    """SELECT CASE WHEN grouping(date) = 0 THEN 'day' WHEN grouping(month) = 0 THEN 'month' ELSE 'all' END AS period,
  coalesce(date, month) AS period_start, deviceId, sum(power) AS power_generated,
  count(DISTINCT CASE WHEN maintenance = 1 THEN device END) AS broken_turbines
FROM (SELECT *, deviceId AS device, CAST(date_trunc('month', date) AS DATE) AS month FROM gold_to_date)
GROUP BY GROUPING SETS ((date, month, deviceId), (date, month), (month, deviceId), (month), (deviceId), ())
HAVING count(*) > 0"""
)

POWER_DRIFT_POINTS_SQL = _with(
    _LATEST,
    body=""", e AS (SELECT deviceId, "window", power - fleet AS excess FROM pr JOIN fleet USING ("window")),
d AS (
  SELECT *, abs(sum(excess - usual) OVER w) AS drift, lead("window") OVER w AS following
  FROM (SELECT *, avg(excess) OVER (PARTITION BY deviceId) AS usual FROM e)
  WINDOW w AS (PARTITION BY deviceId ORDER BY "window")
),
cut AS (
  SELECT deviceId, min("window") AS turned, min(following) AS changed_at
  FROM (SELECT *, max(drift) OVER (PARTITION BY deviceId) AS most FROM d WHERE following IS NOT NULL)
  WHERE most > 1e-6 AND drift >= most - 1e-6 GROUP BY deviceId
)
SELECT deviceId, changed_at, avg(excess) FILTER (WHERE "window" <= turned) AS excess_before,
  avg(excess) FILTER (WHERE "window" > turned) AS excess_after
FROM e JOIN cut USING (deviceId) GROUP BY deviceId, changed_at""",
)

# All pairs within ten minutes of each other, the best for each reading.
NEAREST_WEATHER_SQL = _with(
    _PARSED,
    body=""", t AS (SELECT DISTINCT "timestamp" FROM turbine WHERE "timestamp" IS NOT NULL),
near AS (
  SELECT t."timestamp", w."timestamp" AS weather_at, temperature, humidity, windspeed, winddirection
  FROM t JOIN weather w ON w."timestamp" BETWEEN t."timestamp" - INTERVAL 10 MINUTE AND t."timestamp" + INTERVAL 10 MINUTE
  QUALIFY row_number() OVER (PARTITION BY t."timestamp" ORDER BY abs(epoch(w."timestamp") - epoch(t."timestamp")), w."timestamp",
    temperature DESC NULLS LAST, humidity DESC NULLS LAST, windspeed DESC NULLS LAST, winddirection DESC NULLS LAST) = 1
)
SELECT "timestamp", deviceId, rpm, angle, weather_at, temperature, humidity, windspeed, winddirection
FROM turbine LEFT JOIN near USING ("timestamp") WHERE "timestamp" IS NOT NULL""",
)

MAINTENANCE_PAYOFF_SQL = _with(
    _LATEST,
    body=f""", perf AS (
  SELECT * FROM ({TURBINE_PERFORMANCE_DAILY_SQL}) q
  WHERE NOT EXISTS (SELECT 1 FROM md WHERE md.deviceId = q.deviceId AND md.date = q.date AND maintenance = 1)
), stays AS (
  SELECT deviceId, min(date) AS first_day, max(date) AS last_day
  FROM (SELECT *, date - CAST(row_number() OVER (PARTITION BY deviceId ORDER BY date) AS INTEGER) AS run FROM md WHERE maintenance = 1)
  GROUP BY deviceId, run
), around AS (
  SELECT s.*,
    (SELECT sum(actual_power) / nullif(sum(expected_power), 0) FROM perf p
     WHERE p.deviceId = s.deviceId AND p.date BETWEEN first_day - 7 AND first_day - 1) AS performance_before,
    (SELECT sum(actual_power) / nullif(sum(expected_power), 0) FROM perf p
     WHERE p.deviceId = s.deviceId AND p.date BETWEEN last_day + 1 AND last_day + 7) AS performance_after
  FROM stays s
)
SELECT *, performance_after / nullif(performance_before, 0) - 1 AS gain FROM around""",
)
