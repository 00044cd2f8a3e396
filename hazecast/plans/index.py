"""Row-level queries: the PM2.5 index, health bands, calendar parts and alert levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazecast.functions import calendar as cal
from hazecast.functions.index import alert_level, category, color
from hazecast.functions.index import pm25_index as index_from_pm25
from hazecast.plans import common

BANDS_SQL = """CASE
  WHEN {x} >= 0.0 AND {x} <= 12.0 THEN (50.0 - 0.0) / (12.0 - 0.0) * ({x} - 0.0) + 0.0
  WHEN {x} >= 12.1 AND {x} <= 35.4 THEN (100.0 - 51.0) / (35.4 - 12.1) * ({x} - 12.1) + 51.0
  WHEN {x} >= 35.5 AND {x} <= 55.4 THEN (150.0 - 101.0) / (55.4 - 35.5) * ({x} - 35.5) + 101.0
  WHEN {x} >= 55.5 AND {x} <= 150.4 THEN (200.0 - 151.0) / (150.4 - 55.5) * ({x} - 55.5) + 151.0
  WHEN {x} >= 150.5 AND {x} <= 250.4 THEN (300.0 - 201.0) / (250.4 - 150.5) * ({x} - 150.5) + 201.0
  WHEN {x} >= 250.5 AND {x} <= 350.4 THEN (400.0 - 301.0) / (350.4 - 250.5) * ({x} - 250.5) + 301.0
  WHEN {x} >= 350.5 AND {x} <= 500.4 THEN (500.0 - 401.0) / (500.4 - 350.5) * ({x} - 350.5) + 401.0
  ELSE 500.0 END"""

PM25_INDEX_SQL = f"""
SELECT city, "timestamp", ingest_seq, pm25,
  CASE WHEN pm25 IS NULL THEN NULL ELSE {BANDS_SQL.format(x="pm25")} END AS index_value
FROM observations
"""

PM25_INDEX_TRUNCATED_SQL = f"""
WITH t AS (
  SELECT *, CAST(trunc(CAST(pm25 AS DECIMAL(38, 9)) * 10) / 10 AS DOUBLE) AS x FROM observations
)
SELECT city, "timestamp", ingest_seq, pm25,
  CASE WHEN x IS NULL OR x < 0 THEN NULL ELSE {BANDS_SQL.format(x="x")} END AS index_value
FROM t
"""

_CATEGORY_SQL = """CASE WHEN aqi <= 50 THEN 'Good' WHEN aqi <= 100 THEN 'Moderate'
  WHEN aqi <= 150 THEN '{third}' WHEN aqi <= 200 THEN 'Unhealthy'
  WHEN aqi <= 300 THEN 'Very Unhealthy' ELSE 'Hazardous' END"""

INDEX_CATEGORY_SQL = f"""
SELECT city, "timestamp", ingest_seq, aqi,
  {_CATEGORY_SQL.format(third="Unhealthy for Sensitive Groups")} AS category,
  {_CATEGORY_SQL.format(third="USG")} AS short_category
FROM observations
"""

INDEX_COLOR_SQL = """
SELECT city, "timestamp", ingest_seq, aqi,
  CASE WHEN aqi <= 50 THEN 'green' WHEN aqi <= 100 THEN 'yellow' WHEN aqi <= 150 THEN 'orange'
    WHEN aqi <= 200 THEN 'red' WHEN aqi <= 300 THEN 'purple' ELSE 'maroon' END AS color
FROM observations
"""

CALENDAR_PARTS_SQL = """
SELECT city, "timestamp", ingest_seq,
  CAST(hour("timestamp") AS INTEGER) AS hour_of_day,
  CAST(isodow("timestamp") - 1 AS INTEGER) AS weekday,
  CAST(month("timestamp") AS INTEGER) AS month_of_year,
  CAST("timestamp" AS DATE) AS reading_date
FROM observations
"""

CURRENT_ALERTS_SQL = """
SELECT city, "timestamp", ingest_seq, aqi,
  CASE WHEN aqi > 150 THEN 'hazard' WHEN aqi > 100 THEN 'warning' ELSE 'none' END AS alert_level
FROM observations
"""


def pm25_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The PM2.5 index of every stored row; a value in no band scores 500."""
    obs = common.observations(spark, data_dir)
    return obs.select("city", "timestamp", "ingest_seq", "pm25", index_from_pm25("pm25").alias("index_value"))


def pm25_index_truncated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The PM2.5 index with gaps closed by truncation to one decimal; negatives give NULL."""
    obs = common.observations(spark, data_dir)
    return obs.select("city", "timestamp", "ingest_seq", "pm25", index_from_pm25("pm25", "truncate").alias("index_value"))


def index_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health category of every stored index value, long and short forms."""
    obs = common.observations(spark, data_dir)
    return obs.select(
        "city", "timestamp", "ingest_seq", "aqi",
        category("aqi").alias("category"), category("aqi", short=True).alias("short_category"),
    )


def index_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display colour of every stored index value."""
    obs = common.observations(spark, data_dir)
    return obs.select("city", "timestamp", "ingest_seq", "aqi", color("aqi").alias("color"))


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, weekday (Monday = 0), month and date recomputed from each timestamp."""
    obs = common.observations(spark, data_dir)
    return obs.select(
        "city", "timestamp", "ingest_seq",
        cal.hour_of_day("timestamp").alias("hour_of_day"),
        cal.weekday("timestamp").alias("weekday"),
        cal.month_of_year("timestamp").alias("month_of_year"),
        cal.reading_date("timestamp").alias("reading_date"),
    )


def current_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert level of every stored reading."""
    obs = common.observations(spark, data_dir)
    return obs.select("city", "timestamp", "ingest_seq", "aqi", alert_level("aqi").alias("alert_level"))
