"""Decoding landed responses: live polls, quarantine reasons, pairing and archives."""

from __future__ import annotations

import datetime as dt
import json

from hazecast.plans.ingest import run_live_ingest
from hazecast.schemas import ARCHIVE_SCHEMA, LIVE_POLLS_SCHEMA
from hazecast.sources import live

# Payloads below are made up for the tests.
GOOD_AIR = {"status": "ok", "data": {"aqi": 76, "iaqi": {"pm25": {"v": 5}, "o3": 7}, "time": {"s": "2024-06-04 17:00:00"}}}
GOOD_WX = {"dt": 1717488618, "main": {"temp": 30.5, "humidity": 40, "pressure": 1001}, "wind": {"speed": 1.5, "deg": 215},
           "weather": [{"main": "Clear"}], "cod": 200}


def _polls(spark, rows):
    at = dt.datetime(2024, 6, 4, 8, 0)
    data = [(seq, city, at, air, wx) for seq, city, air, wx in rows]
    return spark.createDataFrame(data, LIVE_POLLS_SCHEMA)


def _j(obj):
    return json.dumps(obj)


def test_air_reading_fields(spark):
    air = dict(GOOD_AIR, data=dict(GOOD_AIR["data"], aqi="-"))
    df = _polls(spark, [(1, "Quarrowmede", _j(air), _j(GOOD_WX))])
    r = live.air_readings(df).first()
    assert r["timestamp"] == dt.datetime(2024, 6, 4, 17, 0)
    assert r["aqi"] is None
    assert r["pm25"] == 5.0
    assert r["o3"] is None and r["co"] is None


def test_quarantine_reasons_in_order(spark):
    rows = [
        (1, "a", None, _j(GOOD_WX)),
        (2, "b", '{"status": "ok", "data": {"aqi": 1', _j(GOOD_WX)),
        (3, "c", _j({"status": "error", "data": "Invalid key"}), _j(GOOD_WX)),
        (4, "d", _j(dict(GOOD_AIR, data={"aqi": 5, "time": {"s": "2024-06-04T17:00"}})), _j(GOOD_WX)),
        (5, "e", _j(GOOD_AIR), None),
        (6, "f", _j(GOOD_AIR), "{not json"),
        (7, "g", _j(GOOD_AIR), _j({"cod": 401, "message": "bad key"})),
        (8, "h", _j(GOOD_AIR), _j(dict(GOOD_WX, weather=[]))),
        (9, "i", _j(GOOD_AIR), _j(GOOD_WX)),
        (9, "i", _j(GOOD_AIR), _j(GOOD_WX)),
    ]
    got = {r["ingest_seq"]: r["reason"] for r in live.quarantine(_polls(spark, rows)).collect()}
    assert got == {
        1: "air_missing", 2: "air_bad_json", 3: "air_status", 4: "air_no_time",
        5: "weather_missing", 6: "weather_bad_json", 7: "weather_error", 8: "weather_no_condition",
    }
    paired = live.pair_polls(_polls(spark, rows)).collect()
    assert [r["ingest_seq"] for r in paired] == [9]
    p = paired[0]
    assert p["wind_deg"] is None and p["weather"] == "Clear" and p["temperature"] == 30.5
    assert (p["hour"], p["day_of_week"], p["month"]) == (17, 1, 6)


def _archive(spark, rows):
    data = [(seq, city, dt.date(2024, 6, 1), dt.date(2024, 6, 1), dt.datetime(2024, 6, 2), payload) for seq, city, payload in rows]
    return spark.createDataFrame(data, ARCHIVE_SCHEMA)


def _air_payload(times, pm25):
    n = len(times)
    return _j({"hourly": {"time": times, "pm2_5": pm25, "pm10": [1.0] * n, "carbon_monoxide": [2.0] * n,
                          "nitrogen_dioxide": [3.0] * n, "sulphur_dioxide": [4.0] * n, "ozone": [5.0] * n,
                          "european_aqi": [9] * n}})


def _wx_payload(times, temp):
    n = len(times)
    return _j({"hourly": {"time": times, "temperature_2m": temp, "relative_humidity_2m": [50.0] * n,
                          "wind_speed_10m": [3.6] * n, "wind_direction_10m": [90.0] * n}})


def test_ingest_keeps_the_payloads_of_rejected_polls_only(spark, tmp_path, monkeypatch):
    kept, pair = [], live.paired_rows

    def look(parsed):
        kept.extend(parsed.select("ingest_seq", "air_payload", "weather_payload").collect())
        return pair(parsed)

    monkeypatch.setattr(live, "paired_rows", look)
    polls = _polls(spark, [(1, "a", _j(GOOD_AIR), _j(GOOD_WX)), (2, "b", _j(GOOD_AIR), "{not json")])
    run_live_ingest(spark, polls, str(tmp_path / "store"), str(tmp_path / "quarantine"))
    assert sorted(map(tuple, kept)) == [(1, None, None), (2, _j(GOOD_AIR), "{not json")]
    (reject,) = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    assert (reject["air_payload"], reject["weather_payload"]) == (_j(GOOD_AIR), "{not json")
    assert spark.read.parquet(str(tmp_path / "store")).count() == 1


def test_ingest_keeps_no_fields_that_it_does_not_write(spark):
    polls = _polls(spark, [(1, "a", _j(GOOD_AIR), _j(GOOD_WX)), (2, "b", _j(GOOD_AIR), "{not json")])
    parsed = live.parse_polls(polls)
    kept = live.rejected_texts_only(parsed)
    written = {*live.paired_rows(parsed).columns, *live.rejects(parsed).columns, "reject_reason"}
    assert set(kept.columns) <= written
    assert live.paired_rows(kept).collect() == live.paired_rows(parsed).collect()
    assert live.rejects(kept).collect() == live.rejects(parsed).collect()
