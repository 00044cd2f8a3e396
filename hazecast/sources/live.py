"""Decoding landed live polls: one row per poll carries the raw air and weather responses.

Each payload is parsed once, under a declared schema; nothing is inferred. Reads
never fail: a missing field, a text ``"-"`` index or a bare number where an
object is expected gives NULL for that field only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.functions.calendar import with_calendar
from hazecast.functions.payload import is_json, parse_object
from hazecast.session import spread

LIVE_POLLUTANTS = ["pm25", "pm10", "o3", "no2", "so2", "co"]
AIR_SCHEMA = (
    "status: string, data: struct<aqi: double, time: struct<s: string, v: double>, iaqi: struct<"
    + ", ".join(f"{name}: struct<v: double>" for name in LIVE_POLLUTANTS)
    + ">>"
)
WEATHER_SCHEMA = (
    "dt: double, main: struct<temp: double, humidity: double, pressure: double>, wind: struct<speed: double>, "
    "weather: array<struct<main: string>>"
)

LOCAL_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

# Rejection reasons, in the order the checks apply.
REJECT_REASONS = [
    "air_missing",
    "air_bad_json",
    "air_status",
    "air_no_time",
    "weather_missing",
    "weather_bad_json",
    "weather_error",
    "weather_no_condition",
]


def _local_time(s: Column) -> Column:
    """A 'YYYY-MM-DD HH:MM:SS' wall-clock string as TIMESTAMP_NTZ; anything else NULL."""
    return F.when(s.rlike(LOCAL_TIME_PATTERN), s.try_cast("timestamp_ntz"))


def parse_polls(raw: DataFrame) -> DataFrame:
    """Parse both payloads of every poll and attach the checks' inputs.

    Adds the air fields, the weather fields, ``timestamp`` (air time as local
    wall clock), ``observed_at`` (weather epoch as an instant) and
    ``reject_reason``: the first failed check, NULL for a usable poll.
    """
    parsed = spread(raw).withColumns(
        {"_air": parse_object(F.col("air_payload"), AIR_SCHEMA), "_wx": parse_object(F.col("weather_payload"), WEATHER_SCHEMA)}
    )
    air, wx = F.col("_air"), F.col("_wx")
    # Conditions that are no objects still count as conditions.
    listed = wx["weather"].isNull() & F.get_json_object("weather_payload", "$.weather[0]").isNotNull()
    cols = {
        "status": air["status"],
        "timestamp": _local_time(air["data"]["time"]["s"]),
        "reading_epoch": air["data"]["time"]["v"],
        "aqi": air["data"]["aqi"],
        **{name: air["data"]["iaqi"][name]["v"] for name in LIVE_POLLUTANTS},
        "observed_at": wx["dt"].try_cast("timestamp"),
        "temperature": wx["main"]["temp"],
        "humidity": wx["main"]["humidity"],
        "pressure": wx["main"]["pressure"],
        "wind_speed": wx["wind"]["speed"],
        "weather": F.get(wx["weather"], F.lit(0))["main"],
        "_wx_ok": wx["main"].isNotNull() & wx["wind"].isNotNull(),
        "_wx_cond": F.coalesce(F.size(wx["weather"]) > 0, F.lit(False)) | F.coalesce(listed, F.lit(False)),
    }
    reason = (
        F.when(F.col("air_payload").isNull(), "air_missing")
        .when(air.isNull() & ~is_json(F.col("air_payload")), "air_bad_json")
        .when(~F.coalesce(F.col("status") == "ok", F.lit(False)), "air_status")
        .when(F.col("timestamp").isNull(), "air_no_time")
        .when(F.col("weather_payload").isNull(), "weather_missing")
        .when(wx.isNull() & ~is_json(F.col("weather_payload")), "weather_bad_json")
        .when(~F.coalesce(F.col("_wx_ok"), F.lit(False)), "weather_error")
        .when(~F.col("_wx_cond"), "weather_no_condition")
    )
    return parsed.withColumns(cols).withColumn("reject_reason", reason).drop("_air", "_wx")


def rejected_texts_only(parsed: DataFrame) -> DataFrame:
    """Parsed polls with the raw payloads of rejected ones only, which take far less memory when kept.

    Fields that neither observations nor rejects hold are left out.
    """
    rejected = F.col("reject_reason").isNotNull()
    texts = parsed.withColumns({c: F.when(rejected, F.col(c)) for c in ("air_payload", "weather_payload")})
    return texts.drop("status", "reading_epoch", "observed_at", "_wx_ok", "_wx_cond")


def keep_where(df: DataFrame, cond: Column) -> DataFrame:
    """Rows of ``df`` where ``cond`` holds, evaluated in the same projection as the row.

    A plain ``filter`` on a parsed field is pushed below the projection that
    parses, which parses every payload again inside the predicate; emitting
    the row through a generator keeps one parse per payload.
    """
    return df.select(F.inline(F.when(cond, F.array(F.struct(*[F.col(c) for c in df.columns])))))


def distinct_polls(raw: DataFrame) -> DataFrame:
    """Landed polls with exact repeats counted once (rows with equal ``ingest_seq`` are copies).

    Copies are identical rows, so a hash ``distinct`` is exact. The decoders
    parse first and remove copies on the small parsed rows instead, so raw
    payloads are never shuffled for this.
    """
    return raw.distinct()


def air_readings(raw: DataFrame) -> DataFrame:
    """One reading per poll whose air payload is valid, 'ok' and carries a local time."""
    p = parse_polls(raw).select(
        "ingest_seq", "city", "timestamp", "aqi", "pm25", "pm10", "o3", "no2", "so2", "co", "status"
    )
    ok = F.coalesce(F.col("status") == "ok", F.lit(False)) & F.col("timestamp").isNotNull()
    return keep_where(p, ok).drop("status")


def weather_readings(raw: DataFrame) -> DataFrame:
    """One reading per poll whose weather payload has main, wind and a non-empty condition list."""
    return weather_rows(parse_polls(raw))


def weather_rows(parsed: DataFrame) -> DataFrame:
    """Weather readings of already parsed polls, whatever their air payload."""
    cols = ["ingest_seq", "city", "observed_at", "temperature", "humidity", "pressure", "wind_speed", "weather"]
    return keep_where(parsed.select(*cols, "_wx_ok", "_wx_cond"), F.col("_wx_ok") & F.col("_wx_cond")).select(*cols)


def pair_polls(raw: DataFrame) -> DataFrame:
    """Pair each usable poll's air and weather readings into a store-layout row (copies once).

    Pairing is by the poll itself, not by time: the air reading gives the time,
    index and pollutants, the weather reading the weather columns; the weather
    time is dropped and ``wind_deg`` is NULL. Calendar parts come from the time.
    """
    return paired_rows(parse_polls(raw)).distinct()


def paired_rows(parsed: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    """Store-layout rows of already parsed, usable polls, with ``more`` of the parsed columns."""
    p = keep_where(parsed, F.col("reject_reason").isNull())
    rows = p.select(
        "timestamp",
        "pm25", "pm10", "co", "no2", "so2", "o3", "aqi",
        "city",
        "temperature", "humidity", "pressure", "wind_speed",
        F.lit(None).cast("double").alias("wind_deg"),
        "weather",
        "ingest_seq",
        *more,
    )
    return with_calendar(rows).select(
        "timestamp", "pm25", "pm10", "co", "no2", "so2", "o3", "aqi", "city",
        "temperature", "humidity", "pressure", "wind_speed", "wind_deg", "weather",
        "hour", "day_of_week", "month", "ingest_seq", *more,
    )


def quarantine(raw: DataFrame, keep_payloads: bool = True) -> DataFrame:
    """Distinct polls that cannot become an observation, with the first reason that rejects them."""
    return rejects(parse_polls(raw), keep_payloads).distinct()


def rejects(parsed: DataFrame, keep_payloads: bool = True) -> DataFrame:
    """Rejected rows of already parsed polls, with their reason (and raw payloads)."""
    p = keep_where(parsed, F.col("reject_reason").isNotNull())
    cols = ["ingest_seq", "city", "polled_at", F.col("reject_reason").alias("reason")]
    if keep_payloads:
        cols += ["air_payload", "weather_payload"]
    return p.select(*cols)
