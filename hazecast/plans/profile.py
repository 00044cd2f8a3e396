"""Profiling queries and the whole profiling job over the stored observations.

The ``*_SQL`` constants state the same results in plain SQL over the tables
(DuckDB dialect); the tests compare the two.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.operators import profile as prof
from hazecast.plans import common
from hazecast.session import scratch_path

CLEAN_SQL = """
clean AS (
  SELECT * REPLACE (
    CASE WHEN isnan(aqi) THEN NULL ELSE aqi END AS aqi,
    CASE WHEN isnan(pm25) THEN NULL ELSE pm25 END AS pm25)
  FROM observations
)"""

DATASET_COUNTS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(DISTINCT CAST("timestamp" AS DATE)) AS BIGINT) AS date_count,
  CAST(count(DISTINCT city) AS BIGINT) AS city_count
FROM observations
"""

_SUMMARY_PART = """
SELECT '{m}' AS measure, CAST(count({m}) AS BIGINT) AS n, avg({m}) AS mean, stddev_samp({m}) AS std,
  min({m}) AS min, quantile_cont({m}, 0.25) AS q1, quantile_cont({m}, 0.5) AS median,
  quantile_cont({m}, 0.75) AS q3, max({m}) AS max
FROM observations"""

SUMMARY_STATS_SQL = "\nUNION ALL\n".join(_SUMMARY_PART.format(m=m) for m in prof.SUMMARY_MEASURES)

_SERIES_SUMMARY_PART = """
SELECT city, '{m}' AS measure, CAST(count({m}) AS BIGINT) AS n, avg({m}) AS mean, stddev_samp({m}) AS std,
  min({m}) AS min, quantile_cont({m}, 0.25) AS q1, quantile_cont({m}, 0.5) AS median,
  quantile_cont({m}, 0.75) AS q3, max({m}) AS max
FROM observations GROUP BY city"""

SERIES_SUMMARY_STATS_SQL = "\nUNION ALL\n".join(_SERIES_SUMMARY_PART.format(m=m) for m in prof.SUMMARY_MEASURES)

MONTHLY_PROFILE_SQL = """
SELECT CAST(month("timestamp") AS INTEGER) AS month, avg(aqi) AS mean, max(aqi) AS max, min(aqi) AS min,
  stddev_samp(aqi) AS std
FROM observations GROUP BY 1
"""

SERIES_MONTHLY_PROFILE_SQL = """
SELECT city, CAST(month("timestamp") AS INTEGER) AS month, avg(aqi) AS mean, max(aqi) AS max, min(aqi) AS min,
  stddev_samp(aqi) AS std
FROM observations GROUP BY 1, 2
"""

WEEKDAY_PROFILE_SQL = """
SELECT CAST(isodow("timestamp") - 1 AS INTEGER) AS day_of_week, avg(aqi) AS mean, max(aqi) AS max, min(aqi) AS min
FROM observations GROUP BY 1
"""

HOURLY_PROFILE_SQL = """
SELECT CAST(hour("timestamp") AS INTEGER) AS hour, avg(aqi) AS mean, max(aqi) AS max, min(aqi) AS min
FROM observations GROUP BY 1
"""

_CORR_PART = """
SELECT {by}'{m}' AS measure,
  CASE WHEN regr_sxx(aqi, {m}) > 0 AND regr_syy(aqi, {m}) > 0
       THEN regr_sxy(aqi, {m}) / sqrt(regr_sxx(aqi, {m}) * regr_syy(aqi, {m})) END AS r
FROM observations{group}"""

TARGET_CORRELATIONS_SQL = (
    "WITH c AS ("
    + "\nUNION ALL\n".join(_CORR_PART.format(m=m, by="", group="") for m in prof.CORRELATION_MEASURES)
    + ")\nSELECT measure, r, CAST(row_number() OVER (ORDER BY r DESC NULLS LAST, measure) AS INTEGER) AS rank FROM c"
)

SERIES_CORRELATIONS_SQL = (
    "WITH c AS ("
    + "\nUNION ALL\n".join(_CORR_PART.format(m=m, by="city, ", group=" GROUP BY city") for m in prof.CORRELATION_MEASURES)
    + ")\nSELECT city, measure, r,"
    + " CAST(row_number() OVER (PARTITION BY city ORDER BY r DESC NULLS LAST, measure) AS INTEGER) AS rank FROM c"
)

_SEVERITY_SQL = """CASE WHEN aqi <= 50 THEN 1 WHEN aqi <= 100 THEN 2 WHEN aqi <= 150 THEN 3
  WHEN aqi <= 200 THEN 4 WHEN aqi <= 300 THEN 5 ELSE 6 END"""

_BANDS_SQL = """(VALUES (1, 'Good'), (2, 'Moderate'), (3, 'USG'), (4, 'Unhealthy'), (5, 'Very Unhealthy'),
  (6, 'Hazardous')) AS b(severity, category)"""

CATEGORY_DISTRIBUTION_SQL = f"""
WITH s AS (SELECT {_SEVERITY_SQL} AS severity FROM observations),
t AS (SELECT count(*) AS total FROM observations)
SELECT CAST(b.severity AS INTEGER) AS severity, b.category,
  CAST((SELECT count(*) FROM s WHERE s.severity = b.severity) AS BIGINT) AS n,
  100.0 * (SELECT count(*) FROM s WHERE s.severity = b.severity) / nullif((SELECT total FROM t), 0) AS pct
FROM {_BANDS_SQL}
"""

SERIES_CATEGORY_DISTRIBUTION_SQL = f"""
WITH s AS (SELECT city, {_SEVERITY_SQL} AS severity FROM observations),
cities AS (SELECT city, count(*) AS total FROM observations GROUP BY city)
SELECT c.city, CAST(b.severity AS INTEGER) AS severity, b.category,
  CAST(count(s.severity) AS BIGINT) AS n,
  100.0 * count(s.severity) / c.total AS pct
FROM cities c CROSS JOIN {_BANDS_SQL}
LEFT JOIN s ON s.city = c.city AND s.severity = b.severity
GROUP BY c.city, b.severity, b.category, c.total
"""

WORST_READINGS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY aqi DESC, "timestamp", city, ingest_seq) AS INTEGER) AS rank,
  city, "timestamp", aqi, pm25,
  CASE WHEN aqi <= 50 THEN 'Good' WHEN aqi <= 100 THEN 'Moderate' WHEN aqi <= 150 THEN 'USG'
    WHEN aqi <= 200 THEN 'Unhealthy' WHEN aqi <= 300 THEN 'Very Unhealthy' ELSE 'Hazardous' END AS category
FROM observations WHERE aqi IS NOT NULL
ORDER BY aqi DESC, "timestamp", city, ingest_seq
LIMIT 10
"""


def _section_sql(section: str, sql: str, bucket: str, stats: list[str]) -> str:
    parts = [
        f"SELECT '{section}' AS section, CAST({bucket} AS VARCHAR) AS bucket, '{st}' AS statistic, "
        f"CAST({st} AS DOUBLE) AS value FROM ({sql})"
        for st in stats
    ]
    return "\nUNION ALL\n".join(parts)


PROFILE_REPORT_SQL = "\nUNION ALL\n".join(
    [
        _section_sql("counts", DATASET_COUNTS_SQL, "'all'", ["row_count", "date_count", "city_count"]),
        _section_sql("summary", SUMMARY_STATS_SQL, "measure", ["n", "mean", "std", "min", "q1", "median", "q3", "max"]),
        _section_sql("monthly", MONTHLY_PROFILE_SQL, "month", ["mean", "max", "min", "std"]),
        _section_sql("weekday", WEEKDAY_PROFILE_SQL, "day_of_week", ["mean", "max", "min"]),
        _section_sql("hourly", HOURLY_PROFILE_SQL, "hour", ["mean", "max", "min"]),
        _section_sql("correlation", TARGET_CORRELATIONS_SQL, "measure", ["r"]),
        _section_sql("category", CATEGORY_DISTRIBUTION_SQL, "category", ["n", "pct"]),
        _section_sql("worst", WORST_READINGS_SQL, "rank", ["aqi", "pm25"]),
    ]
)


def dataset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows, distinct dates and distinct cities."""
    return prof.dataset_counts(common.observations(spark, data_dir))


def approx_dataset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact rows and approximate distinct dates, cities and city-hours, for very large stores."""
    return prof.approx_dataset_counts(common.observations(spark, data_dir))


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, minimum, quartiles and maximum of the main measures."""
    return prof.summary_stats(common.observations(spark, data_dir))


def approx_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and distinct counts of the main measures, for very large stores."""
    return prof.approx_summary_stats(common.observations(spark, data_dir))


def series_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-city summary of the main measures."""
    return prof.summary_stats(common.observations(spark, data_dir), by=["city"])


def monthly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index statistics by month of year, pooling years and cities."""
    return prof.monthly_profile(common.observations(spark, data_dir))


def series_monthly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-city index statistics by month of year."""
    return prof.monthly_profile(common.observations(spark, data_dir), by=["city"]).select(
        "city", "month", "mean", "max", "min", "std"
    )


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index statistics by weekday, Monday = 0."""
    return prof.weekday_profile(common.observations(spark, data_dir))


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index statistics by hour of day."""
    return prof.hourly_profile(common.observations(spark, data_dir))


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of the index with each pollutant and weather measure, strongest first."""
    return prof.target_correlations(common.observations(spark, data_dir))


def series_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-city correlation of the index with each measure."""
    return prof.target_correlations(common.observations(spark, data_dir), by=["city"])


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share of rows in each health category."""
    return prof.category_distribution(common.observations(spark, data_dir))


def series_category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-city rows and share of rows in each health category."""
    return prof.category_distribution(common.observations(spark, data_dir), by=["city"])


def worst_readings(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` stored hourly readings with the highest index."""
    return prof.worst_readings(common.observations(spark, data_dir), n)


def _long(df: DataFrame, section: str, bucket, stats: list[str]) -> DataFrame:
    arr = F.array(*[F.struct(F.lit(s).alias("statistic"), F.col(s).cast("double").alias("value")) for s in stats])
    return df.select(F.lit(section).alias("section"), bucket.cast("string").alias("bucket"), F.inline(arr))


def profile_tables(obs: DataFrame) -> DataFrame:
    """All profile sections over one input as a long (section, bucket, statistic, value) table."""
    parts = [
        _long(prof.dataset_counts(obs), "counts", F.lit("all"), ["row_count", "date_count", "city_count"]),
        _long(prof.summary_stats(obs), "summary", F.col("measure"), ["n", "mean", "std", "min", "q1", "median", "q3", "max"]),
        _long(prof.monthly_profile(obs), "monthly", F.col("month"), ["mean", "max", "min", "std"]),
        _long(prof.weekday_profile(obs), "weekday", F.col("day_of_week"), ["mean", "max", "min"]),
        _long(prof.hourly_profile(obs), "hourly", F.col("hour"), ["mean", "max", "min"]),
        _long(prof.target_correlations(obs), "correlation", F.col("measure"), ["r"]),
        _long(prof.category_distribution(obs), "category", F.col("category"), ["n", "pct"]),
        _long(prof.worst_readings(obs), "worst", F.col("rank"), ["aqi", "pm25"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_profile(spark: SparkSession, store_path: str, report_path: str) -> None:
    """The profiling job: load the store once, compute every section, write the report table.

    The store's profiled columns are persisted for the duration of the job so
    that the eight sections read it once; a missing store is an error.
    """
    from hazecast.sources.store import read_store

    cols = ["city", "timestamp", "ingest_seq", "aqi", *[m for m in prof.CORRELATION_MEASURES], "temperature", "humidity"]
    obs = read_store(spark, store_path).select(*dict.fromkeys(cols)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        profile_tables(obs).coalesce(1).write.mode("overwrite").parquet(report_path)
    finally:
        obs.unpersist()


def profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole profiling job as one long report table."""
    from hazecast.session import table_path

    path = scratch_path(spark, "profile")
    run_profile(spark, table_path(data_dir, "observations"), path)
    return spark.read.parquet(path)
