"""CSV stores in several layouts become one typed store."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from hazecast.sources.csv_store import import_csv_store, read_csv_store
from hazecast.sources.store import read_store, upsert_store

LIVE = "city,timestamp,aqi,pm25,weather,hour\n"
BACKFILL = "timestamp,pm25,aqi,city,wind_deg,weather,hour\n"


def _store(**files):
    folder = tempfile.mkdtemp(prefix="csv store + 100% ")
    for name, text in files.items():
        with open(os.path.join(folder, f"{name}.csv"), "w", newline="") as file:
            file.write(text)
    return folder


def test_columns_are_bound_by_each_files_header(spark):
    """Rows made up for the test."""
    path = _store(
        live=LIVE + '" Zü, ""rich"" ",2024-06-01 05:00:00,12.5,,"Rain\nor NA",5.0\nNA,2024-06-01 06:00:00,-,0.1,NA,6\n',
        archive=BACKFILL + "2024-06-01 07:00:00,0.30000000000000004,50,timestamp,270,Unknown,7\r\n2024-06-01 08:00:00,nan,,,,,8\r\n",
        empty="",
        headed=LIVE,
    )
    columns = ["city", "timestamp", "aqi", "pm25", "wind_deg", "hour"]
    day = dt.datetime(2024, 6, 1)
    want = [
        ("", day.replace(hour=8), None, None, None, 8),
        (' Zü, "rich" ', day.replace(hour=5), 12.5, None, None, 5),
        ("NA", day.replace(hour=6), None, 0.1, None, 6),
        ("timestamp", day.replace(hour=7), 50.0, 0.30000000000000004, 270.0, 7),
    ]
    store = os.path.join(path, "typed")
    import_csv_store(spark, path, store)
    stored = read_store(spark, store)
    assert sorted((tuple(r) for r in stored.select(*columns).collect()), key=lambda r: r[0]) == want
    assert {r["weather"] for r in stored.collect()} == {"Rain\nor NA", "NA", "Unknown", None}
    # Whatever lands later replaces an imported row.
    later = spark.createDataFrame([("NA", day.replace(hour=6), 7.0, 0)], "city string, timestamp timestamp_ntz, aqi double, ingest_seq long")
    upsert_store(spark, later, store)
    assert [r["aqi"] for r in read_store(spark, store).where("city = 'NA'").collect()] == [7.0]


def test_missing_or_headless_stores_are_errors(spark):
    with pytest.raises(FileNotFoundError):
        read_csv_store(spark, os.path.join(_store(), "absent"))
    with pytest.raises(ValueError):
        read_csv_store(spark, _store(data="1,2,3\n"))
