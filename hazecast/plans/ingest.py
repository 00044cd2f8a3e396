"""Ingest jobs and queries: live polls, archive backfill and the store itself.

Jobs that change the store (backfill, live ingest, upsert) write under a store
path they are given. The query wrappers that take only a data folder first
copy the stored observations into a new store under the session's shared
folder, run the job there, and return the resulting store.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hazecast.functions.calendar import reading_date, with_calendar
from hazecast.operators.dedupe import dedupe_keep_last as keep_last, union_by_name
from hazecast.plans import common
from hazecast.schemas import STORE_NAMES
from hazecast.plans.index import BANDS_SQL
from hazecast.session import cut_lineage, path_exists, scratch_path, table_path
from hazecast.sources import archive as arch
from hazecast.sources import live
from hazecast.sources.store import (
    conform,
    export_sorted,
    merge_partitions,
    read_store,
    replace_dates,
    upsert_store,
    write_store,
    writer_lock,
)

BACKFILL_AS_OF = dt.date(2024, 6, 20)
BACKFILL_DAYS = 90


_STORE_COLUMNS_SQL = ", ".join(f'"{c}"' for c in STORE_NAMES)

DEDUPE_KEEP_LAST_SQL = f"""
SELECT {_STORE_COLUMNS_SQL} FROM observations
QUALIFY row_number() OVER (PARTITION BY city, "timestamp" ORDER BY ingest_seq DESC) = 1
"""

STORE_READ_SQL = f"""
SELECT {_STORE_COLUMNS_SQL} FROM observations
"""

SERIES_FILTER_SQL = """
SELECT "timestamp", city, aqi, pm25, ingest_seq FROM observations WHERE city IN ('Quarrowmede')
"""

BACKFILL_WINDOW_SQL = """
SELECT "timestamp", city, aqi, pm25, ingest_seq FROM observations
WHERE CAST("timestamp" AS DATE) BETWEEN DATE '2024-06-20' - INTERVAL 91 DAY AND DATE '2024-06-20' - INTERVAL 1 DAY
"""

SORTED_EXPORT_SQL = """
SELECT city, "timestamp", ingest_seq, aqi, pm25 FROM observations ORDER BY city, "timestamp", ingest_seq
"""


_POLLS_PARSED_SQL = r"""
raw AS (
  SELECT *,
    CASE WHEN air_payload IS NOT NULL AND json_valid(air_payload) THEN air_payload::JSON END AS a,
    CASE WHEN weather_payload IS NOT NULL AND json_valid(weather_payload) THEN weather_payload::JSON END AS w
  FROM live_polls
),
fields AS (
  SELECT *,
    json_extract_string(a, '$.status') AS status,
    CASE WHEN regexp_full_match(json_extract_string(a, '$.data.time.s'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN TRY_CAST(json_extract_string(a, '$.data.time.s') AS TIMESTAMP) END AS ts,
    TRY_CAST(json_extract_string(a, '$.data.aqi') AS DOUBLE) AS aqi,
    CASE WHEN json_type(a, '$.data.iaqi.pm25') = 'OBJECT' THEN TRY_CAST(json_extract_string(a, '$.data.iaqi.pm25.v') AS DOUBLE) END AS pm25,
    CASE WHEN json_type(a, '$.data.iaqi.pm10') = 'OBJECT' THEN TRY_CAST(json_extract_string(a, '$.data.iaqi.pm10.v') AS DOUBLE) END AS pm10,
    CASE WHEN json_type(a, '$.data.iaqi.o3') = 'OBJECT' THEN TRY_CAST(json_extract_string(a, '$.data.iaqi.o3.v') AS DOUBLE) END AS o3,
    CASE WHEN json_type(a, '$.data.iaqi.no2') = 'OBJECT' THEN TRY_CAST(json_extract_string(a, '$.data.iaqi.no2.v') AS DOUBLE) END AS no2,
    CASE WHEN json_type(a, '$.data.iaqi.so2') = 'OBJECT' THEN TRY_CAST(json_extract_string(a, '$.data.iaqi.so2.v') AS DOUBLE) END AS so2,
    CASE WHEN json_type(a, '$.data.iaqi.co') = 'OBJECT' THEN TRY_CAST(json_extract_string(a, '$.data.iaqi.co.v') AS DOUBLE) END AS co,
    coalesce(json_type(w, '$.main') = 'OBJECT' AND json_type(w, '$.wind') = 'OBJECT', false) AS wx_ok,
    coalesce(json_type(w, '$.weather') = 'ARRAY' AND json_array_length(w, '$.weather') > 0, false) AS wx_cond,
    to_timestamp(TRY_CAST(json_extract_string(w, '$.dt') AS BIGINT)) AS observed_at,
    TRY_CAST(json_extract_string(w, '$.main.temp') AS DOUBLE) AS temperature,
    TRY_CAST(json_extract_string(w, '$.main.humidity') AS DOUBLE) AS humidity,
    TRY_CAST(json_extract_string(w, '$.main.pressure') AS DOUBLE) AS pressure,
    TRY_CAST(json_extract_string(w, '$.wind.speed') AS DOUBLE) AS wind_speed,
    json_extract_string(w, '$.weather[0].main') AS weather
  FROM raw
),
parsed AS (
  SELECT *,
    CASE WHEN air_payload IS NULL THEN 'air_missing'
         WHEN a IS NULL THEN 'air_bad_json'
         WHEN status IS DISTINCT FROM 'ok' THEN 'air_status'
         WHEN ts IS NULL THEN 'air_no_time'
         WHEN weather_payload IS NULL THEN 'weather_missing'
         WHEN w IS NULL THEN 'weather_bad_json'
         WHEN NOT wx_ok THEN 'weather_error'
         WHEN NOT wx_cond THEN 'weather_no_condition' END AS reason
  FROM fields
),
pairs AS (
  SELECT DISTINCT ts AS "timestamp", pm25, pm10, co, no2, so2, o3, aqi, city, temperature, humidity, pressure,
    wind_speed, CAST(NULL AS DOUBLE) AS wind_deg, weather, CAST(hour(ts) AS INTEGER) AS hour,
    CAST(isodow(ts) - 1 AS INTEGER) AS day_of_week, CAST(month(ts) AS INTEGER) AS month, ingest_seq
  FROM parsed WHERE reason IS NULL
)"""

LIVE_AIR_READINGS_SQL = f"""
WITH {_POLLS_PARSED_SQL}
SELECT ingest_seq, city, ts AS "timestamp", aqi, pm25, pm10, o3, no2, so2, co
FROM parsed WHERE a IS NOT NULL AND status = 'ok' AND ts IS NOT NULL
"""

LIVE_WEATHER_READINGS_SQL = f"""
WITH {_POLLS_PARSED_SQL}
SELECT ingest_seq, city, observed_at, temperature, humidity, pressure, wind_speed, weather
FROM parsed WHERE w IS NOT NULL AND wx_ok AND wx_cond
"""

LIVE_POLL_PAIRING_SQL = f"""
WITH {_POLLS_PARSED_SQL}
SELECT * FROM pairs
"""

PAYLOAD_QUARANTINE_SQL = f"""
WITH {_POLLS_PARSED_SQL}
SELECT DISTINCT ingest_seq, city, polled_at, reason FROM parsed WHERE reason IS NOT NULL
"""

UNION_OBSERVATIONS_SQL = f"""
WITH {_POLLS_PARSED_SQL}
SELECT "timestamp", city, aqi, pm25, wind_deg, pressure, weather, ingest_seq FROM observations
UNION ALL
SELECT "timestamp", city, aqi, pm25, wind_deg, pressure, weather, ingest_seq FROM pairs
"""

_STORE_UNION_SQL = f"""
WITH {_POLLS_PARSED_SQL},
u AS (
  SELECT {_STORE_COLUMNS_SQL} FROM observations
  UNION ALL
  SELECT {_STORE_COLUMNS_SQL} FROM pairs
)
SELECT * FROM u
QUALIFY row_number() OVER (PARTITION BY city, "timestamp" ORDER BY ingest_seq DESC) = 1
"""

STORE_UPSERT_SQL = _STORE_UNION_SQL
LIVE_POLL_INGEST_SQL = _STORE_UNION_SQL

_PM25_INDEX_SQL = BANDS_SQL.format(x="pm25")

ARCHIVE_SQL = f"""
air_json AS (
  SELECT ingest_seq, city, payload::JSON AS j FROM archive_air WHERE json_valid(payload)
),
air_usable AS (
  SELECT * FROM air_json
  WHERE json_type(j, '$.hourly') = 'OBJECT' AND json_type(j, '$.hourly.time') = 'ARRAY'
    AND coalesce(json_type(j, '$.hourly.pm2_5') = 'ARRAY' AND json_array_length(j, '$.hourly.pm2_5') = json_array_length(j, '$.hourly.time'), false)
    AND coalesce(json_type(j, '$.hourly.pm10') = 'ARRAY' AND json_array_length(j, '$.hourly.pm10') = json_array_length(j, '$.hourly.time'), false)
    AND coalesce(json_type(j, '$.hourly.carbon_monoxide') = 'ARRAY' AND json_array_length(j, '$.hourly.carbon_monoxide') = json_array_length(j, '$.hourly.time'), false)
    AND coalesce(json_type(j, '$.hourly.nitrogen_dioxide') = 'ARRAY' AND json_array_length(j, '$.hourly.nitrogen_dioxide') = json_array_length(j, '$.hourly.time'), false)
    AND coalesce(json_type(j, '$.hourly.sulphur_dioxide') = 'ARRAY' AND json_array_length(j, '$.hourly.sulphur_dioxide') = json_array_length(j, '$.hourly.time'), false)
    AND coalesce(json_type(j, '$.hourly.ozone') = 'ARRAY' AND json_array_length(j, '$.hourly.ozone') = json_array_length(j, '$.hourly.time'), false)
),
air_rows AS (
  SELECT city, ingest_seq, TRY_CAST(t AS TIMESTAMP) AS "timestamp", pm25, pm10, co, no2, so2, o3,
    CASE WHEN pm25 IS NULL THEN NULL ELSE {_PM25_INDEX_SQL} END AS aqi
  FROM (
    SELECT city, ingest_seq,
      unnest(CAST(json_extract(j, '$.hourly.time') AS VARCHAR[])) AS t,
      unnest(CAST(json_extract(j, '$.hourly.pm2_5') AS DOUBLE[])) AS pm25,
      unnest(CAST(json_extract(j, '$.hourly.pm10') AS DOUBLE[])) AS pm10,
      unnest(CAST(json_extract(j, '$.hourly.carbon_monoxide') AS DOUBLE[])) AS co,
      unnest(CAST(json_extract(j, '$.hourly.nitrogen_dioxide') AS DOUBLE[])) AS no2,
      unnest(CAST(json_extract(j, '$.hourly.sulphur_dioxide') AS DOUBLE[])) AS so2,
      unnest(CAST(json_extract(j, '$.hourly.ozone') AS DOUBLE[])) AS o3
    FROM air_usable
  )
),
wx_json AS (
  SELECT ingest_seq, city, payload::JSON AS j FROM archive_weather WHERE json_valid(payload)
),
wx_usable AS (
  SELECT * FROM wx_json
  WHERE json_type(j, '$.hourly') = 'OBJECT' AND json_type(j, '$.hourly.time') = 'ARRAY'
    AND coalesce(json_type(j, '$.hourly.temperature_2m') = 'ARRAY' AND json_array_length(j, '$.hourly.temperature_2m') = json_array_length(j, '$.hourly.time'), false)
    AND coalesce(json_type(j, '$.hourly.relative_humidity_2m') = 'ARRAY' AND json_array_length(j, '$.hourly.relative_humidity_2m') = json_array_length(j, '$.hourly.time'), false)
    AND coalesce(json_type(j, '$.hourly.wind_speed_10m') = 'ARRAY' AND json_array_length(j, '$.hourly.wind_speed_10m') = json_array_length(j, '$.hourly.time'), false)
    AND coalesce(json_type(j, '$.hourly.wind_direction_10m') = 'ARRAY' AND json_array_length(j, '$.hourly.wind_direction_10m') = json_array_length(j, '$.hourly.time'), false)
),
wx_rows AS (
  SELECT city, ingest_seq, TRY_CAST(t AS TIMESTAMP) AS "timestamp", temperature, humidity,
    CAST(NULL AS DOUBLE) AS pressure, wind_speed, wind_deg, 'Unknown' AS weather
  FROM (
    SELECT city, ingest_seq,
      unnest(CAST(json_extract(j, '$.hourly.time') AS VARCHAR[])) AS t,
      unnest(CAST(json_extract(j, '$.hourly.temperature_2m') AS DOUBLE[])) AS temperature,
      unnest(CAST(json_extract(j, '$.hourly.relative_humidity_2m') AS DOUBLE[])) AS humidity,
      unnest(CAST(json_extract(j, '$.hourly.wind_speed_10m') AS DOUBLE[])) AS wind_speed,
      unnest(CAST(json_extract(j, '$.hourly.wind_direction_10m') AS DOUBLE[])) AS wind_deg
    FROM wx_usable
  )
),
air_last AS (
  SELECT * FROM air_rows QUALIFY row_number() OVER (PARTITION BY city, "timestamp" ORDER BY ingest_seq DESC) = 1
),
wx_last AS (
  SELECT * FROM wx_rows QUALIFY row_number() OVER (PARTITION BY city, "timestamp" ORDER BY ingest_seq DESC) = 1
),
joined AS (
  SELECT a.city, a."timestamp", a.ingest_seq, a.pm25, a.pm10, a.co, a.no2, a.so2, a.o3, a.aqi,
    w.temperature, w.humidity, w.pressure, w.wind_speed, w.wind_deg, w.weather
  FROM air_last a LEFT JOIN wx_last w ON a.city = w.city AND a."timestamp" = w."timestamp"
),
backfill AS (
  SELECT "timestamp", pm25, pm10, co, no2, so2, o3, aqi, city, temperature, humidity, pressure, wind_speed, wind_deg,
    weather, CAST(hour("timestamp") AS INTEGER) AS hour, CAST(isodow("timestamp") - 1 AS INTEGER) AS day_of_week,
    CAST(month("timestamp") AS INTEGER) AS month, ingest_seq
  FROM joined
)"""

ARCHIVE_AIR_ROWS_SQL = f"""
WITH {ARCHIVE_SQL}
SELECT city, ingest_seq, "timestamp", pm25, pm10, co, no2, so2, o3, aqi FROM air_rows
"""

ARCHIVE_WEATHER_ROWS_SQL = f"""
WITH {ARCHIVE_SQL}
SELECT city, ingest_seq, "timestamp", temperature, humidity, pressure, wind_speed, wind_deg, weather FROM wx_rows
"""

ARCHIVE_JOIN_SQL = f"""
WITH {ARCHIVE_SQL}
SELECT * FROM joined
"""

ARCHIVE_BACKFILL_SQL = f"""
WITH {ARCHIVE_SQL}
SELECT * FROM backfill
"""

BACKFILL_REPLACE_DATES_SQL = f"""
WITH {ARCHIVE_SQL}
SELECT * FROM backfill
UNION ALL
SELECT {_STORE_COLUMNS_SQL} FROM observations o
WHERE NOT EXISTS (
  SELECT 1 FROM backfill b WHERE b.city = o.city AND CAST(b."timestamp" AS DATE) = CAST(o."timestamp" AS DATE)
)
"""


# ---------------------------------------------------------------- live polls

def live_air_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed air payload as one reading: time, index and six pollutants."""
    return live.air_readings(common.live_polls(spark, data_dir))


def live_weather_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed weather payload as one reading."""
    return live.weather_readings(common.live_polls(spark, data_dir))


def live_poll_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each usable poll's air and weather readings paired into a store-layout row."""
    return live.pair_polls(common.live_polls(spark, data_dir))


def payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed poll that cannot become an observation, with its first failed check.

    The rejects are written to a quarantine table, raw payloads included, and
    listed from there.
    """
    path = scratch_path(spark, "quarantine")
    rejects = live.quarantine(common.live_polls(spark, data_dir))
    write_quarantine(spark, rejects, path)
    columns = "ingest_seq bigint, city string, polled_at timestamp, reason string"
    if not path_exists(spark, path):
        # Without rejects there is no table yet.
        return spark.createDataFrame([], columns)
    return spark.read.parquet(path).select("ingest_seq", "city", "polled_at", "reason")


def write_quarantine(spark: SparkSession, rejects: DataFrame, path: str) -> None:
    """Merge rejects into the quarantine table, partitioned by landing date, keyed by poll."""
    rows = rejects.withColumn("landed_date", F.to_date("polled_at"))
    merge_partitions(spark, rows, path, ["ingest_seq"], "ingest_seq", "landed_date")


def run_live_ingest(spark: SparkSession, polls: DataFrame, store_path: str, quarantine_path: str) -> dict:
    """The hourly live job over a batch of landed polls.

    Rejected polls go to the quarantine table with their reason and raw
    payloads; usable polls are paired and upserted into the store, where per
    city-hour the row with the largest landing sequence wins whole. Replaying
    the same polls changes neither table.
    """
    # Copies of a poll are identical, and both merges keep one row per key, so
    # copies need no separate pass here.
    parsed = live.rejected_texts_only(live.parse_polls(polls)).persist()
    try:
        write_quarantine(spark, live.rejects(parsed), quarantine_path)
        dates = upsert_store(spark, live.paired_rows(parsed), store_path)
    finally:
        parsed.unpersist()
    return {"dates_rewritten": len(dates)}


def store_copy(spark: SparkSession, data_dir: str, dedupe: bool = True) -> str:
    path = scratch_path(spark, "store")
    rows = common.observations(spark, data_dir)
    write_store(keep_last(rows) if dedupe else rows, path)
    return path


def live_poll_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole live job over the folder's polls; returns the new store."""
    store = store_copy(spark, data_dir)
    run_live_ingest(spark, common.live_polls(spark, data_dir), store, scratch_path(spark, "quarantine"))
    return read_store(spark, store).select(*STORE_NAMES)


def store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the paired live rows into the store, newest landing winning per city-hour."""
    store = store_copy(spark, data_dir)
    upsert_store(spark, live_poll_pairing(spark, data_dir), store)
    return read_store(spark, store).select(*STORE_NAMES)


# ---------------------------------------------------------------- archive backfill

def archive_air_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed archive air responses as hourly pollutant rows with the PM2.5 index."""
    return arch.explode_air(common.archive(spark, data_dir, "air"))


def archive_weather_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed archive weather responses as hourly weather rows."""
    return arch.explode_weather(common.archive(spark, data_dir, "weather"))


def archive_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest air hour per city-hour, left-joined to the newest weather hour of the same city."""
    return arch.join_archive(archive_air_rows(spark, data_dir), archive_weather_rows(spark, data_dir))


def backfill_rows(air_raw: DataFrame, weather_raw: DataFrame, counts: tuple[Observation, Observation] | None = None) -> DataFrame:
    """Store rows made from archive responses: joined hours plus calendar parts, in store layout."""
    air_counts, weather_counts = counts or (None, None)
    joined = arch.join_archive(arch.explode_air(air_raw, counts=air_counts), arch.explode_weather(weather_raw, weather_counts))
    return with_calendar(joined).select(*STORE_NAMES)


def run_backfill(
    spark: SparkSession,
    air_raw: DataFrame,
    weather_raw: DataFrame,
    store_path: str,
    replace: str = "store",
    fmt: str = "parquet",
) -> dict:
    """The backfill job: archive responses become the store.

    ``replace="store"`` writes the rows as the whole new store (partitioned by
    date, Parquet or headed CSV by ``fmt``); ``replace="dates"`` rewrites only the (city, date) slices the
    archives cover and keeps every other stored row. Unusable responses are
    skipped and counted while the rest is loaded.
    """
    counts = Observation("air"), Observation("weather")
    rows = backfill_rows(air_raw, weather_raw, counts)
    if replace == "store":
        with writer_lock(spark, store_path):
            write_store(rows, store_path, fmt=fmt)
    elif replace == "dates":
        # The rows are read several times there, but parsed and counted once.
        replace_dates(spark, cut_lineage(rows, "backfill"), store_path)
    else:
        raise ValueError(f"unknown replace mode: {replace}")
    return {kind: seen.get for kind, seen in zip(("air", "weather"), counts)}


def archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole backfill job over the folder's archives; returns the new store."""
    store = scratch_path(spark, "store")
    run_backfill(spark, common.archive(spark, data_dir, "air"), common.archive(spark, data_dir, "weather"), store)
    return read_store(spark, store).select(*STORE_NAMES)


def backfill_replace_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill that replaces only the (city, date) slices it covers in a copy of the store."""
    store = store_copy(spark, data_dir, dedupe=False)
    run_backfill(
        spark, common.archive(spark, data_dir, "air"), common.archive(spark, data_dir, "weather"), store, replace="dates",
    )
    return read_store(spark, store).select(*STORE_NAMES)


def date_window(as_of: dt.date = BACKFILL_AS_OF, days: int = BACKFILL_DAYS, start: dt.date | None = None, end: dt.date | None = None) -> tuple[dt.date, dt.date]:
    """The backfill window: start..end when both are given, else (as_of - days - 1)..(as_of - 1)."""
    if start is not None and end is not None:
        return start, end
    return as_of - dt.timedelta(days=days + 1), as_of - dt.timedelta(days=1)


def filter_date_range(df: DataFrame, as_of: dt.date = BACKFILL_AS_OF, days: int = BACKFILL_DAYS, start=None, end=None) -> DataFrame:
    """Rows whose local date lies in the backfill window, both ends included."""
    lo, hi = date_window(as_of, days, start, end)
    return df.filter(reading_date("timestamp").between(F.lit(lo.isoformat()).cast("date"), F.lit(hi.isoformat()).cast("date")))


def backfill_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store rows inside the default backfill window (91 dates ending the day before 2024-06-20)."""
    stored = read_store(spark, table_path(data_dir, "observations"), dates=date_window())
    return stored.select("timestamp", "city", "aqi", "pm25", "ingest_seq")


# ---------------------------------------------------------------- store queries

def store_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored observations under the declared schema."""
    return common.observations(spark, data_dir).select(*STORE_NAMES)


def union_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows plus paired live rows, matched by column name, without deduplication."""
    both = union_by_name(common.observations(spark, data_dir), live_poll_pairing(spark, data_dir))
    return conform(both).select("timestamp", "city", "aqi", "pm25", "wind_deg", "pressure", "weather", "ingest_seq")


def dedupe_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per city-hour: the last-landed row, whole."""
    return common.deduped(spark, data_dir).select(*STORE_NAMES)


DEFAULT_CITIES = ("Quarrowmede",)


def filter_series(df: DataFrame, cities) -> DataFrame:
    """Rows of the chosen cities, compared exactly."""
    cities = list(cities)
    if not cities:
        return df.limit(0)
    return df.filter(F.col("city").isin(cities))


def series_filter(spark: SparkSession, data_dir: str, cities=DEFAULT_CITIES) -> DataFrame:
    """Store rows of a chosen list of cities."""
    return filter_series(common.observations(spark, data_dir), cities).select("timestamp", "city", "aqi", "pm25", "ingest_seq")


EXPORT_COLUMNS = ["city", "timestamp", "ingest_seq", "aqi", "pm25"]


def sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store ordered by city, time and landing sequence, written as headed CSV and read back in order."""
    path = scratch_path(spark, "export")
    export_sorted(common.observations(spark, data_dir), path, EXPORT_COLUMNS)
    schema = "city string, timestamp timestamp_ntz, ingest_seq bigint, aqi double, pm25 double"
    back = spark.read.schema(schema).option("header", "true").csv(path)
    return back.orderBy("city", "timestamp", "ingest_seq")
