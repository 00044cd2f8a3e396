"""Tables stored as folders, odd payloads, and values at the edges."""

from __future__ import annotations

import csv
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from hazecast.functions.index import pm25_index
from hazecast.sources import live
from hazecast.sources.store import export_sorted, read_store


@pytest.mark.parametrize("value, expected", [(-0.04, 0.0), (-0.1, None), (-1e30, None), (1e30, 500.0), (12.05, 50.0), (None, None)])
def test_truncated_index_at_the_edges(spark, value, expected):
    row = spark.createDataFrame([(value,)], "x double").select(pm25_index("x", gaps="truncate")).first()
    assert row[0] == (expected if expected is None else pytest.approx(expected))


def test_only_numbers_count_as_numbers_and_trailing_text_is_not_json(spark):
    """Payloads made up for the test."""
    air = '{"status":"ok","data":{"aqi":%s,"time":{"s":"2024-06-01 10:00:00"},"iaqi":{"pm25":{"v":%s}}}}%s'
    payloads = [air % ('"5"', "true", ""), air % ("7", "1.5", ""), air % ("7", "1.5", " x"), air % ("7", "1.5", ',{"a":1}')]
    polls = spark.createDataFrame([(i, "c", p) for i, p in enumerate(payloads)], "ingest_seq long, city string, air_payload string")
    found = live.air_readings(polls.withColumns({"polled_at": F.current_timestamp(), "weather_payload": F.lit("{}")}))
    assert [(r["ingest_seq"], r["aqi"], r["pm25"]) for r in found.orderBy("ingest_seq").collect()] == [(0, None, None), (1, 7.0, 1.5)]


def test_exported_names_keep_their_spaces(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="export-"), "csv")
    rows = spark.createDataFrame([(" a ", 1, 1), ("b", 2, 2)], "city string, timestamp long, ingest_seq long")
    export_sorted(rows, path, rows.columns)
    assert {r["city"] for r in spark.read.option("header", "true").csv(path).collect()} == {" a ", "b"}


def test_exported_files_are_in_order_by_name(spark, odd_dir):
    path = os.path.join(tempfile.mkdtemp(prefix="export-"), "csv")
    rows = read_store(spark, os.path.join(odd_dir, "observations.parquet"))
    columns = ["city", "timestamp", "ingest_seq"]
    with_small_parts = {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "5"}
    before = {name: spark.conf.get(name) for name in with_small_parts}
    try:
        for name, value in with_small_parts.items():
            spark.conf.set(name, value)
        export_sorted(rows, path, columns)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    files = sorted(glob.glob(f"{path}/part-*.csv"))
    written = []
    for file in files:
        with open(file, encoding="utf-8", newline="") as lines:
            written += [(r["city"], r["timestamp"], int(r["ingest_seq"])) for r in csv.DictReader(lines)]
    assert len(files) > 1 and len(written) == rows.count()
    assert written == sorted(written, key=lambda r: (r[0].encode(), *r[1:]))
