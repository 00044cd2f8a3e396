"""Dashboard data as queries: current conditions, forecasts, alerts, trend and history.

The ``*_SQL`` constants state the same results in plain SQL over the tables
(DuckDB dialect); the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazecast.operators import current as cur
from hazecast.operators import forecast as fc
from hazecast.operators.features import tail_rows
from hazecast.plans import common

LATEST_SQL = """
latest AS (
  SELECT * FROM observations
  QUALIFY row_number() OVER (PARTITION BY city ORDER BY "timestamp" DESC, ingest_seq DESC) = 1
)"""

_HORIZONS_SQL = "(VALUES (0, 24), (1, 48), (2, 72)) AS h(day_index, horizon_hours)"

_PREDICTION_SQL = """CASE WHEN {aqi} IS NULL THEN NULL
  ELSE greatest(0.0, {aqi} + 5.0 * sin(((0 + h.horizon_hours) % 24) / 24.0 * 2.0 * pi()) + 2.0 * h.day_index) END"""

_CATEGORY_SQL = """CASE WHEN {x} <= 50 THEN 'Good' WHEN {x} <= 100 THEN 'Moderate'
  WHEN {x} <= 150 THEN 'Unhealthy for Sensitive Groups' WHEN {x} <= 200 THEN 'Unhealthy'
  WHEN {x} <= 300 THEN 'Very Unhealthy' ELSE 'Hazardous' END"""

_COLOR_SQL = """CASE WHEN {x} <= 50 THEN 'green' WHEN {x} <= 100 THEN 'yellow' WHEN {x} <= 150 THEN 'orange'
  WHEN {x} <= 200 THEN 'red' WHEN {x} <= 300 THEN 'purple' ELSE 'maroon' END"""

HEURISTIC_FORECAST_SQL = f"""
WITH {LATEST_SQL}
SELECT city, CAST(h.horizon_hours AS INTEGER) AS horizon_hours, {_PREDICTION_SQL.format(aqi="aqi")} AS prediction
FROM latest CROSS JOIN {_HORIZONS_SQL}
"""

FORECAST_CALENDAR_SQL = f"""
WITH {LATEST_SQL},
f AS (
  SELECT city, CAST(h.horizon_hours AS INTEGER) AS horizon_hours, {_PREDICTION_SQL.format(aqi="aqi")} AS prediction
  FROM latest CROSS JOIN {_HORIZONS_SQL}
)
SELECT city, horizon_hours,
  TIMESTAMP '2024-06-20 00:00:00' + horizon_hours * INTERVAL 1 HOUR AS target_time,
  strftime(TIMESTAMP '2024-06-20 00:00:00' + horizon_hours * INTERVAL 1 HOUR, '%b %d') AS day_label,
  prediction, {_CATEGORY_SQL.format(x="prediction")} AS category, {_COLOR_SQL.format(x="prediction")} AS color,
  'heuristic' AS method
FROM f
"""

FORECAST_ALERTS_SQL = f"""
WITH {LATEST_SQL},
f AS (
  SELECT city, CAST(h.horizon_hours AS INTEGER) AS horizon_hours, {_PREDICTION_SQL.format(aqi="aqi")} AS prediction
  FROM latest CROSS JOIN {_HORIZONS_SQL}
)
SELECT city, horizon_hours,
  strftime(TIMESTAMP '2024-06-20 00:00:00' + horizon_hours * INTERVAL 1 HOUR, '%b %d') AS day_label,
  prediction, {_CATEGORY_SQL.format(x="prediction")} AS category
FROM f WHERE prediction > 150
"""

CURRENT_CONDITIONS_SQL = f"""
WITH {LATEST_SQL}
SELECT city, "timestamp", aqi, pm25, temperature, {_CATEGORY_SQL.format(x="aqi")} AS category,
  {_COLOR_SQL.format(x="aqi")} AS color,
  CASE WHEN aqi > 150 THEN 'hazard' WHEN aqi > 100 THEN 'warning' ELSE 'none' END AS alert_level
FROM latest
"""

POLLUTANT_BREAKDOWN_SQL = f"""
WITH {LATEST_SQL}
SELECT * FROM (
  SELECT city, 'PM2.5' AS label, pm25 AS value FROM latest UNION ALL
  SELECT city, 'PM10', pm10 FROM latest UNION ALL
  SELECT city, 'O3', o3 FROM latest UNION ALL
  SELECT city, 'NO2', no2 FROM latest UNION ALL
  SELECT city, 'SO2', so2 FROM latest UNION ALL
  SELECT city, 'CO', co FROM latest
) WHERE value IS NOT NULL
"""

_DEDUPED_SQL = """
deduped AS (
  SELECT * FROM observations
  QUALIFY row_number() OVER (PARTITION BY city, "timestamp" ORDER BY ingest_seq DESC) = 1
)"""

RECENT_TREND_SQL = f"""
WITH {_DEDUPED_SQL},
t AS (SELECT city, "timestamp", aqi, row_number() OVER (PARTITION BY city ORDER BY "timestamp" DESC) AS rn FROM deduped)
SELECT city, CAST(row_number() OVER (PARTITION BY city ORDER BY "timestamp") AS INTEGER) AS pos, "timestamp", aqi
FROM t WHERE rn <= 168
"""

HISTORY_TAIL_SQL = f"""
WITH {_DEDUPED_SQL},
t AS (SELECT *, row_number() OVER (PARTITION BY city ORDER BY "timestamp" DESC) AS rn FROM deduped)
SELECT city, "timestamp", aqi, pm25, ingest_seq FROM t WHERE rn <= 72
"""

DASHBOARD_SNAPSHOT_SQL = f"""
WITH {_DEDUPED_SQL},
t AS (SELECT city, "timestamp", aqi, row_number() OVER (PARTITION BY city ORDER BY "timestamp" DESC) AS rn FROM deduped),
c AS (
  SELECT city, max(CASE WHEN rn = 1 THEN aqi END) AS current_aqi, avg(aqi) AS mean_24
  FROM t WHERE rn <= 24 GROUP BY city
),
f AS (
  SELECT city, CAST(h.horizon_hours AS INTEGER) AS horizon_hours, current_aqi, mean_24,
    {_PREDICTION_SQL.format(aqi="current_aqi")} AS prediction
  FROM c CROSS JOIN {_HORIZONS_SQL}
)
SELECT city, horizon_hours, current_aqi, mean_24,
  TIMESTAMP '2024-06-20 00:00:00' + horizon_hours * INTERVAL 1 HOUR AS target_time,
  strftime(TIMESTAMP '2024-06-20 00:00:00' + horizon_hours * INTERVAL 1 HOUR, '%b %d') AS day_label,
  prediction, {_CATEGORY_SQL.format(x="prediction")} AS category,
  coalesce(prediction > 150, false) AS alert
FROM f
"""


def heuristic_forecast(spark: SparkSession, data_dir: str, as_of=fc.DEFAULT_AS_OF) -> DataFrame:
    """Fallback three-day forecast for each city from its latest reading."""
    obs = common.observations(spark, data_dir).select("city", "timestamp", "ingest_seq", "aqi")
    latest = cur.latest_reading(obs).select("city", "aqi")
    return fc.heuristic_forecast(latest, as_of).select("city", "horizon_hours", "prediction")


def forecast_calendar(spark: SparkSession, data_dir: str, as_of=fc.DEFAULT_AS_OF) -> DataFrame:
    """Heuristic forecasts with target time, day label, category and colour."""
    return fc.city_forecast(common.observations(spark, data_dir), as_of).select(
        "city", "horizon_hours", "target_time", "day_label", "prediction", "category", "color", "method"
    )


def forecast_alerts(spark: SparkSession, data_dir: str, as_of=fc.DEFAULT_AS_OF, threshold: float = 150) -> DataFrame:
    """Forecast days whose predicted index is strictly above the threshold."""
    cal = fc.city_forecast(common.observations(spark, data_dir), as_of)
    return fc.forecast_alerts(cal, threshold).select("city", "horizon_hours", "day_label", "prediction", "category")


def current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's current index, PM2.5, temperature, category, colour and alert level."""
    return cur.current_conditions(common.observations(spark, data_dir))


def pollutant_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's latest reading unpivoted into one row per present pollutant."""
    return cur.pollutant_breakdown(common.observations(spark, data_dir))


def recent_trend(spark: SparkSession, data_dir: str, n: int = 168) -> DataFrame:
    """Each city's last ``n`` readings, oldest first, numbered from 1."""
    tail = tail_rows(common.deduped(spark, data_dir, ["aqi"]).select("city", "timestamp", "aqi"), n)
    oldest_first = Window.partitionBy("city").orderBy("timestamp")
    return tail.select("city", F.row_number().over(oldest_first).cast("int").alias("pos"), "timestamp", "aqi")


def history_tail(spark: SparkSession, data_dir: str, n: int = 72) -> DataFrame:
    """Each city's last ``n`` rows: the context for scoring a current reading.

    ``operators.features.tail_rows`` keeps whole rows for scoring; this view
    lists the key, index, PM2.5 and landing sequence.
    """
    rows = common.deduped(spark, data_dir, ["aqi", "pm25"])
    return tail_rows(rows, n).select("city", "timestamp", "aqi", "pm25", "ingest_seq")


def dashboard_snapshot(spark: SparkSession, data_dir: str, as_of=fc.DEFAULT_AS_OF) -> DataFrame:
    """Per city: current index, its 24-reading mean, the three-day forecast and alert days."""
    return fc.dashboard_snapshot(common.deduped(spark, data_dir, ["aqi"]), as_of)
