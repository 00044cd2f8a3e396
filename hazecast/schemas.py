"""Declared schemas of the store and of landed responses."""

from __future__ import annotations

from pyspark.sql import types as T

# Store columns in the archive (backfill) order, plus the landing sequence.
STORE_COLUMNS = [
    ("timestamp", T.TimestampNTZType()),
    ("pm25", T.DoubleType()),
    ("pm10", T.DoubleType()),
    ("co", T.DoubleType()),
    ("no2", T.DoubleType()),
    ("so2", T.DoubleType()),
    ("o3", T.DoubleType()),
    ("aqi", T.DoubleType()),
    ("city", T.StringType()),
    ("temperature", T.DoubleType()),
    ("humidity", T.DoubleType()),
    ("pressure", T.DoubleType()),
    ("wind_speed", T.DoubleType()),
    ("wind_deg", T.DoubleType()),
    ("weather", T.StringType()),
    ("hour", T.IntegerType()),
    ("day_of_week", T.IntegerType()),
    ("month", T.IntegerType()),
    ("ingest_seq", T.LongType()),
]

STORE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in STORE_COLUMNS])
STORE_NAMES = [n for n, _ in STORE_COLUMNS]
DOUBLE_COLUMNS = [n for n, t in STORE_COLUMNS if isinstance(t, T.DoubleType)]

POLLUTANTS = ["pm25", "pm10", "co", "no2", "so2", "o3"]
WEATHER_MEASURES = ["temperature", "humidity", "pressure", "wind_speed", "wind_deg"]

LIVE_POLLS_SCHEMA = T.StructType(
    [
        T.StructField("ingest_seq", T.LongType(), True),
        T.StructField("city", T.StringType(), True),
        T.StructField("polled_at", T.TimestampType(), True),
        T.StructField("air_payload", T.StringType(), True),
        T.StructField("weather_payload", T.StringType(), True),
    ]
)

ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("ingest_seq", T.LongType(), True),
        T.StructField("city", T.StringType(), True),
        T.StructField("start_date", T.DateType(), True),
        T.StructField("end_date", T.DateType(), True),
        T.StructField("requested_at", T.TimestampType(), True),
        T.StructField("payload", T.StringType(), True),
    ]
)

# Archive air response: parallel hourly arrays; the provider's own index is not read.
ARCHIVE_AIR_ARRAYS = ["time", "pm2_5", "pm10", "carbon_monoxide", "nitrogen_dioxide", "sulphur_dioxide", "ozone"]
ARCHIVE_AIR_PAYLOAD = "hourly: struct<time: array<string>, " + ", ".join(f"{n}: array<double>" for n in ARCHIVE_AIR_ARRAYS[1:]) + ">"

# Archive weather response.
ARCHIVE_WEATHER_ARRAYS = ["time", "temperature_2m", "relative_humidity_2m", "wind_speed_10m", "wind_direction_10m"]
ARCHIVE_WEATHER_PAYLOAD = (
    "hourly: struct<time: array<string>, " + ", ".join(f"{n}: array<double>" for n in ARCHIVE_WEATHER_ARRAYS[1:]) + ">"
)

EVALUATION_SCHEMA = T.StructType(
    [
        T.StructField("horizon", T.StringType(), True),
        T.StructField("rmse", T.DoubleType(), True),
        T.StructField("mae", T.DoubleType(), True),
        T.StructField("r2", T.DoubleType(), True),
        T.StructField("model", T.StringType(), True),
    ]
)

IMPORTANCE_SCHEMA = T.StructType(
    [T.StructField("feature", T.StringType(), True), T.StructField("importance", T.DoubleType(), True)]
)
