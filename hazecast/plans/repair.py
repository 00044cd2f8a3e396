"""Repairing the store: hours missing from the series, and hazard episodes in what there is."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.operators import episodes, gaps
from hazecast.plans import common
from hazecast.plans.features import DEDUPED_SQL
from hazecast.plans.ingest import ARCHIVE_SQL, backfill_rows, store_copy
from hazecast.schemas import STORE_NAMES
from hazecast.session import cut_lineage
from hazecast.sources.lock import writer_lock
from hazecast.sources.store import PARTITION_COLUMN, finish_changes, read_store, with_partition

GAP_BACKFILL_SQL = f"""
WITH {ARCHIVE_SQL},
present AS (SELECT DISTINCT city, date_trunc('hour', "timestamp") AS h FROM observations),
following AS (SELECT city, h, lead(h) OVER (PARTITION BY city ORDER BY h) AS n FROM present),
gaps AS (
  SELECT city, h + INTERVAL 1 HOUR AS gap_start, n - INTERVAL 1 HOUR AS gap_end, date_diff('hour', h, n) - 1 AS hours
  FROM following WHERE n > h + INTERVAL 1 HOUR
),
filled AS (
  SELECT g.city, g.gap_start, count(DISTINCT date_trunc('hour', b."timestamp")) AS filled_hours
  FROM gaps g JOIN backfill b ON b.city = g.city AND date_trunc('hour', b."timestamp") BETWEEN g.gap_start AND g.gap_end
  GROUP BY g.city, g.gap_start
)
SELECT g.city, g.gap_start, g.gap_end, CAST(g.hours AS BIGINT) AS hours, CAST(coalesce(f.filled_hours, 0) AS BIGINT) AS filled_hours,
  CAST(g.hours - coalesce(f.filled_hours, 0) AS BIGINT) AS open_hours
FROM gaps g LEFT JOIN filled f ON f.city = g.city AND f.gap_start = g.gap_start
"""

HAZARD_EPISODES_SQL = f"""
WITH {DEDUPED_SQL},
numbered AS (
  SELECT city, "timestamp", aqi, coalesce(aqi > 150 AND NOT isnan(aqi), false) AS high,
    row_number() OVER (PARTITION BY city ORDER BY "timestamp") AS place
  FROM deduped
),
runs AS (
  SELECT *, place - row_number() OVER (PARTITION BY city ORDER BY "timestamp") AS run FROM numbered WHERE high
)
SELECT city, min("timestamp") AS start_time, max("timestamp") AS end_time, count(*) AS readings, avg(aqi) AS mean_aqi,
  max(aqi) AS peak_aqi, arg_min("timestamp", (-aqi, "timestamp")) AS peak_time
FROM runs GROUP BY city, run
"""


def fill_gaps(spark: SparkSession, air_raw: DataFrame, weather_raw: DataFrame, store_path: str) -> DataFrame:
    """The repair job: add the hours that the store lacks and the archives hold.

    Only hours between a city's first and last stored hour are filled; stored rows
    stay as they are. Returns one row per gap: ``city``, ``gap_start``, ``gap_end``
    and its ``hours``, of which ``filled_hours`` were filled and ``open_hours`` must
    still be requested. A run that is stopped and repeated fills what is left.
    """
    with writer_lock(spark, store_path):
        finish_changes(spark, store_path)
        missing = gaps.missing_hours(read_store(spark, store_path))
        hours = missing.withColumn("_hour", F.explode(F.expr(f"sequence(gap_start, gap_end, {gaps.HOUR})")))
        archived = backfill_rows(air_raw, weather_raw).withColumn("_hour", gaps.hour_of("timestamp"))
        # Written once: after the store has changed, its gaps are others.
        found = cut_lineage(hours.join(archived, ["city", "_hour"], "left"), "missing-hours")
        filled = with_partition(found.where("timestamp IS NOT NULL").select(*STORE_NAMES))
        filled.hint("rebalance", PARTITION_COLUMN).write.mode("append").partitionBy(PARTITION_COLUMN).parquet(store_path)
    counts = found.groupBy("city", "gap_start", "gap_end", "hours").agg(
        F.count_distinct(F.when(F.col("timestamp").isNotNull(), F.col("_hour"))).alias("filled_hours")
    )
    return counts.withColumn("open_hours", F.col("hours") - F.col("filled_hours"))


def gap_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the gaps of the folder's store from its archives; returns every gap and what is still open."""
    store = store_copy(spark, data_dir, dedupe=False)
    return fill_gaps(spark, common.archive(spark, data_dir, "air"), common.archive(spark, data_dir, "weather"), store)


def hazard_episodes(spark: SparkSession, data_dir: str, threshold: float = 150.0) -> DataFrame:
    """Each city's runs of readings above the hazard alert's threshold."""
    return episodes.hazard_episodes(common.deduped(spark, data_dir, ["aqi"]), threshold)
