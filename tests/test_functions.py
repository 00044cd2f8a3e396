"""Literal cases for the index, bands, alerts, calendar and fallback forecast."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hazecast.functions.calendar import hour_of_day, month_of_year, weekday
from hazecast.functions.index import alert_level, category, color, pm25_index, severity


def _values(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x double")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("x"))).collect()]


def test_index_inside_bands(spark):
    got = _values(spark, [0.0, 6.0, 12.0, 12.1, 23.75, 35.4, 35.5, 100.0, 200.0, 500.4], pm25_index)
    want = [0.0, 25.0, 50.0, 51.0, 75.5, 100.0, 101.0, 173.976818, 250.054054, 500.0]
    assert got == pytest.approx(want, abs=1e-6)


def test_index_gaps_cap_and_truncate(spark):
    values = [12.05, -1.0, 600.0, None, 35.45]
    assert _values(spark, values, pm25_index) == [500.0, 500.0, 500.0, None, 500.0]
    truncated = _values(spark, values, lambda c: pm25_index(c, "truncate"))
    assert truncated[0] == pytest.approx(50.0)
    assert truncated[1] is None
    assert truncated[2] == 500.0
    assert truncated[3] is None
    assert truncated[4] == pytest.approx(100.0)


def test_categories_colours_and_null(spark):
    values = [50.0, 50.5, 150.0, 200.0, 300.0, 300.5, None]
    assert _values(spark, values, lambda c: category(c, short=True)) == [
        "Good", "Moderate", "USG", "Unhealthy", "Very Unhealthy", "Hazardous", "Hazardous",
    ]
    assert _values(spark, values, category)[2] == "Unhealthy for Sensitive Groups"
    assert _values(spark, values, color) == ["green", "yellow", "orange", "red", "purple", "maroon", "maroon"]
    assert _values(spark, values, severity) == [1, 2, 3, 4, 5, 6, 6]
    assert _values(spark, values, lambda c: category(c, missing="null"))[-1] is None


def test_alert_levels(spark):
    assert _values(spark, [100.0, 100.5, 150.0, 150.5, None], alert_level) == ["none", "warning", "warning", "hazard", "none"]


def test_calendar_parts(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 5, 0),)], "ts timestamp_ntz")
    row = df.select(hour_of_day("ts"), weekday("ts"), month_of_year("ts")).first()
    assert tuple(row) == (5, 0, 1)
