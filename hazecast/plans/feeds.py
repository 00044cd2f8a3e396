"""Judging the feeds: health of the live polls, agreement of live and archive values, weather of a reading's own time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.operators.dedupe import dedupe_keep_last
from hazecast.operators.nearest import nearest_in_time
from hazecast.operators.profile import pearson
from hazecast.operators.quantiles import exact_quantiles
from hazecast.plans import common
from hazecast.plans.ingest import _POLLS_PARSED_SQL, ARCHIVE_SQL, backfill_rows
from hazecast.schemas import STORE_NAMES
from hazecast.session import cut_lineage
from hazecast.sources import live

#: Measures that live polls and archives both deliver.
SHARED_MEASURES = ["aqi", "pm25", "pm10", "co", "no2", "so2", "o3", "temperature", "humidity", "wind_speed"]
WEATHER = ["temperature", "humidity", "pressure", "wind_speed", "weather"]

# The instant of a reading, in epoch seconds.
_EPOCH_SQL = "CASE WHEN json_type(a, '$.data.time.v') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(a, '$.data.time.v') AS DOUBLE) END"

FEED_HEALTH_SQL = f"""
WITH {_POLLS_PARSED_SQL},
polls AS (
  SELECT DISTINCT ingest_seq, city, polled_at, reason, ts, {_EPOCH_SQL} AS reading_epoch FROM parsed
)
SELECT city, CAST(polled_at AS DATE) AS poll_date, count(*) AS polls, count(reason) AS rejected,
  count(DISTINCT ts) FILTER (WHERE reason IS NULL) AS hours_read,
  median((epoch_us(polled_at) / 1e6 - reading_epoch) / 60) FILTER (WHERE reason IS NULL) AS median_age_minutes
FROM polls GROUP BY ALL
"""

SOURCE_AGREEMENT_SQL = f"""
WITH {_POLLS_PARSED_SQL},
{ARCHIVE_SQL},
latest AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY city, "timestamp" ORDER BY ingest_seq DESC) = 1),
both_sources AS (
  {" UNION ALL ".join(f'''SELECT l.city, '{m}' AS measure, l.{m} AS x, b.{m} AS y
  FROM latest l JOIN backfill b ON b.city = l.city AND b."timestamp" = l."timestamp"''' for m in SHARED_MEASURES)}
)
SELECT city, measure, count(*) AS n, avg(x) AS live_mean, avg(y) AS archive_mean, avg(abs(x - y)) AS mean_abs_difference,
  CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
FROM both_sources WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY city, measure
"""

WEATHER_REALIGNMENT_SQL = f"""
WITH {_POLLS_PARSED_SQL},
epochs AS (SELECT DISTINCT ingest_seq, {_EPOCH_SQL} AS instant FROM parsed),
readings AS (
  SELECT p.*, e.instant FROM pairs p JOIN epochs e USING (ingest_seq)
  QUALIFY row_number() OVER (PARTITION BY p.city, p."timestamp" ORDER BY p.ingest_seq DESC) = 1
),
weathers AS (
  SELECT city, epoch_us(observed_at) / 1e6 AS t, temperature, humidity, pressure, wind_speed, weather
  FROM parsed WHERE w IS NOT NULL AND wx_ok AND wx_cond AND observed_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY city, observed_at ORDER BY ingest_seq DESC) = 1
),
nearest AS (
  SELECT r.ingest_seq, w.*, abs(w.t - r.instant) AS gap FROM readings r JOIN weathers w ON w.city = r.city
  WHERE r.instant IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY r.ingest_seq ORDER BY abs(w.t - r.instant), w.t) = 1
)
SELECT r."timestamp", r.pm25, r.pm10, r.co, r.no2, r.so2, r.o3, r.aqi, r.city,
  {", ".join(f"CASE WHEN n.gap IS NULL THEN r.{c} ELSE n.{c} END AS {c}" for c in WEATHER[:4])}, r.wind_deg,
  CASE WHEN n.gap IS NULL THEN r.weather ELSE n.weather END AS weather,
  r.hour, r.day_of_week, r.month, r.ingest_seq, n.gap / 60 AS weather_gap_minutes
FROM readings r LEFT JOIN nearest n USING (ingest_seq)
"""


def _seconds(instant: str) -> F.Column:
    return F.unix_micros(instant) / F.lit(1e6)


def health(polls: DataFrame) -> DataFrame:
    """Per city and UTC day of polling: polls, rejected ones, distinct readings and their median age.

    A reading's age is the time from its own instant to the poll, in minutes.
    Readings without an instant count everywhere but in the median. A poll that landed twice
    counts once.
    """
    parsed = live.parse_polls(polls).select(
        "ingest_seq",
        "city",
        # From the epoch, so the date does not depend on the session's zone.
        F.date_from_unix_date(F.floor(F.unix_seconds("polled_at") / 86_400).cast("int")).alias("poll_date"),
        F.col("reject_reason").isNotNull().alias("bad"),
        F.when(F.col("reject_reason").isNull(), F.col("timestamp")).alias("reading"),
        F.when(F.col("reject_reason").isNull(), (_seconds("polled_at") - F.col("reading_epoch")) / 60).alias("age"),
    )
    # Written once: the counts and the median both read it, and payloads are parsed for it.
    seen = cut_lineage(parsed.distinct(), "poll-health")
    counts = seen.groupBy("city", "poll_date").agg(
        F.count("*").alias("polls"), F.count_if("bad").alias("rejected"), F.count_distinct("reading").alias("hours_read")
    )
    ages = exact_quantiles(seen, ["age"], [0.5], ["city", "poll_date"])
    median = ages.select("city", "poll_date", F.get("quantiles", F.lit(0)).alias("median_age_minutes"))
    return counts.join(median, ["city", "poll_date"], "left")


def agreement(one: DataFrame, other: DataFrame, measures=tuple(SHARED_MEASURES)) -> DataFrame:
    """Per city and measure, how far two sources agree on the same readings.

    Rows must be unique per (city, timestamp) on each side. Only readings that both
    sources have a value for count: ``n`` of them, both means, the mean absolute
    difference and the correlation ``r`` (NULL if one side never changes).
    """
    pairs = one.alias("a").join(other.alias("b"), ["city", "timestamp"])
    values = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"a.{m}").alias("x"), F.col(f"b.{m}").alias("y")) for m in measures])
    long = pairs.select("city", F.inline(values)).where("x IS NOT NULL AND y IS NOT NULL")
    varied = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    return long.groupBy("city", "measure").agg(
        F.count("*").alias("n"),
        F.avg("x").alias("live_mean"),
        F.avg("y").alias("archive_mean"),
        F.avg(F.abs(F.col("x") - F.col("y"))).alias("mean_abs_difference"),
        F.when(varied, pearson("x", "y")).alias("r"),
    )


def realign_weather(polls: DataFrame) -> DataFrame:
    """Live readings, one per city and time, with the weather observed nearest to the reading's own instant.

    The provider repeats old readings, while the weather that comes with a poll is that
    of the poll. ``weather_gap_minutes`` tells how far apart reading and weather are. A
    reading without an instant keeps its poll's weather, with a NULL gap.
    """
    parsed = cut_lineage(live.parse_polls(polls).drop("air_payload", "weather_payload"), "parsed-polls")
    readings = dedupe_keep_last(live.paired_rows(parsed, ("reading_epoch",))).withColumnRenamed("reading_epoch", "_at")
    weather = live.weather_rows(parsed).withColumn("_at", _seconds("observed_at")).drop("observed_at")
    found = nearest_in_time(readings, weather, "_at", "ingest_seq")
    near = F.col("nearest")
    return found.withColumns({c: F.when(near.isNull(), F.col(c)).otherwise(near["row"][c]) for c in WEATHER}).select(
        *STORE_NAMES, (near["gap"] / 60).alias("weather_gap_minutes")
    )


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily health of each city's live feed."""
    return health(common.live_polls(spark, data_dir))


def source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live against archive values of the same city and hour, before both train one model."""
    polled = dedupe_keep_last(live.paired_rows(live.parse_polls(common.live_polls(spark, data_dir))))
    return agreement(polled, backfill_rows(common.archive(spark, data_dir, "air"), common.archive(spark, data_dir, "weather")))


def weather_realignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every live reading with the weather of its own time instead of that of its poll."""
    return realign_weather(common.live_polls(spark, data_dir))
