"""Nearest rows in time against a plain search, and feed queries on polls made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from hazecast.operators.nearest import nearest_in_time
from hazecast.plans.feeds import agreement, health, realign_weather
from hazecast.schemas import LIVE_POLLS_SCHEMA


def test_nearest_row_equals_a_plain_search(spark):
    draw = random.Random(3)
    # Few distinct times over several days give ties, equal times and days without any row.
    times = [d * 86_400.0 + s for d in (0, 1, 5, 9) for s in (0.0, 10.0, 20.0, 43_200.0, 86_399.5)]
    rows = [(n, draw.choice("abc"), draw.choice([*times, None])) for n in range(120)]
    others = [(draw.choice("ab"), draw.choice([*times, None]), n, f"w{n}") for n in range(25)]
    found = nearest_in_time(
        spark.createDataFrame(rows, "id int, city string, at double"),
        spark.createDataFrame(others, "city string, at double, seq int, word string"),
        "at",
        "seq",
    ).collect()

    def plain(city, at):
        near = [(abs(t - at), t, -seq, word) for c, t, seq, word in others if at is not None and c == city and t is not None]
        return (min(near)[0], min(near)[3]) if near else None

    assert len(found) == len(rows)
    for r in found:
        assert (r["nearest"] and (r["nearest"]["gap"], r["nearest"]["row"]["word"])) == plain(r["city"], r["at"])


POLLED = dt.datetime(2024, 6, 1, 23, 30, tzinfo=dt.timezone.utc)


def _poll(seq, minutes, local, instant, observed, air="ok", city="Aville"):
    """A landed poll, made up for the test."""
    polled = POLLED + dt.timedelta(minutes=minutes)
    air_payload = {"status": air, "data": {"aqi": 10 + seq, "time": {"s": local, "v": instant}, "iaqi": {}}}
    weather = {"dt": observed, "main": {"temp": float(seq)}, "wind": {"speed": 1.0}, "weather": [{"main": "Rain"}]}
    return seq, city, polled, json.dumps(air_payload), json.dumps(weather)


@pytest.fixture
def polls(spark):
    t = int(POLLED.timestamp())
    rows = [
        _poll(1, 0, "2024-06-01 23:00:00", t - 1800, t),
        _poll(2, 10, "2024-06-01 23:00:00", t - 1800, t + 600),
        _poll(3, 20, "2024-06-01 22:00:00", "unknown", t + 1200),
        _poll(4, 25, "2024-06-01 23:00:00", t - 1800, t - 1500, air="error"),
        _poll(5, 40, "2024-06-02 00:00:00", t + 1800, t + 2400),
        _poll(6, 0, "2024-06-01 23:00:00", t, t, air="error", city="Bville"),
    ]
    return spark.createDataFrame([*rows, rows[0]], LIVE_POLLS_SCHEMA)


def test_feed_health_counts_each_poll_once(polls):
    found = {(r["city"], str(r["poll_date"])): tuple(r)[2:] for r in health(polls).collect()}
    assert found == {
        ("Aville", "2024-06-01"): (4, 1, 2, 35.0),
        ("Aville", "2024-06-02"): (1, 0, 1, 10.0),
        ("Bville", "2024-06-01"): (1, 1, 0, None),
    }


def test_late_readings_get_the_weather_of_their_time(polls):
    found = {r["ingest_seq"]: (r["temperature"], r["weather_gap_minutes"]) for r in realign_weather(polls).collect()}
    # The nearest weather may come from a poll whose air payload is bad; without an instant the poll's own stays.
    assert found == {2: (4.0, 5.0), 3: (3.0, None), 5: (3.0, 10.0)}


def test_agreement_needs_both_values(spark):
    schema = "city string, timestamp timestamp_ntz, aqi double, pm25 double"
    hours = [dt.datetime(2024, 6, 1, h) for h in range(3)]
    one = spark.createDataFrame([("a", hours[0], 1.0, 5.0), ("a", hours[1], 3.0, None), ("b", hours[0], 1.0, 1.0)], schema)
    other = spark.createDataFrame([("a", hours[0], 2.0, 5.0), ("a", hours[1], 6.0, 1.0), ("a", hours[2], 9.0, 9.0)], schema)
    found = sorted(map(tuple, agreement(one, other, ("aqi", "pm25")).collect()))
    assert found == [("a", "aqi", 2, 2.0, 4.0, 2.0, pytest.approx(1.0)), ("a", "pm25", 1, 5.0, 5.0, 0.0, None)]
