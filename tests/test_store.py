"""Store reads, upserts and date replacement."""

from __future__ import annotations

import datetime as dt
import json
import os
import shutil
import tempfile
import time

import pytest

from hazecast.plans.ingest import filter_date_range
from hazecast.sources import store as stores
from hazecast.sources.store import read_store, replace_dates, upsert_store, write_store


def _rows(spark, rows):
    return spark.createDataFrame(
        rows, "city string, timestamp timestamp_ntz, aqi double, wind_deg double, ingest_seq bigint"
    )


def _folder():
    return tempfile.mkdtemp(prefix="store-test-")


def test_missing_store_is_an_error(spark):
    with pytest.raises(FileNotFoundError):
        read_store(spark, os.path.join(_folder(), "absent"))


def test_read_binds_by_name_and_nan_is_null(spark):
    path = os.path.join(_folder(), "raw")
    spark.createDataFrame([(1.0, "a", float("nan"))], "pm25 double, city string, aqi double").write.parquet(path)
    r = read_store(spark, path).first()
    assert r["city"] == "a" and r["pm25"] == 1.0 and r["aqi"] is None and r["wind_deg"] is None


def test_upsert_newest_whole_row_wins_and_is_idempotent(spark):
    t = dt.datetime(2024, 6, 1, 5)
    store = os.path.join(_folder(), "store")
    write_store(_rows(spark, [("a", t, 10.0, 90.0, 1), ("a", t + dt.timedelta(days=3), 1.0, 1.0, 2)]), store)
    batch = _rows(spark, [("a", t, 20.0, None, 5), ("b", t, 30.0, None, 6)])
    upsert_store(spark, batch, store)
    first = sorted(read_store(spark, store).collect())
    upsert_store(spark, batch, store)
    assert sorted(read_store(spark, store).collect()) == first
    got = {(r["city"], r["timestamp"]): r for r in first}
    assert got[("a", t)]["aqi"] == 20.0 and got[("a", t)]["wind_deg"] is None
    assert len(first) == 3


def test_upsert_pieces_in_any_order(spark):
    t = dt.datetime(2024, 6, 1, 5)
    pieces = [_rows(spark, [("a", t, 1.0, None, 1)]), _rows(spark, [("a", t, 2.0, None, 3)]), _rows(spark, [("a", t, 3.0, None, 2)])]
    results = []
    for order in ([0, 1, 2], [2, 1, 0], [1, 0, 2]):
        store = os.path.join(_folder(), "store")
        for i in order:
            upsert_store(spark, pieces[i], store)
        results.append([r["aqi"] for r in read_store(spark, store).collect()])
    assert results == [[2.0]] * 3


def test_replace_dates_touches_only_covered_slices(spark):
    d1, d2 = dt.datetime(2024, 6, 1, 1), dt.datetime(2024, 6, 2, 1)
    store = os.path.join(_folder(), "store")
    write_store(_rows(spark, [("a", d1, 1.0, None, 1), ("a", d1, 1.0, None, 1), ("b", d1, 2.0, None, 2), ("a", d2, 3.0, None, 3)]), store)
    other = os.path.join(store, "date=2024-06-02")
    before = {f: open(os.path.join(other, f), "rb").read() for f in os.listdir(other)}
    replace_dates(spark, _rows(spark, [("a", d1.replace(hour=7), 9.0, None, 9)]), store)
    replace_dates(spark, _rows(spark, [("a", d1.replace(hour=7), 9.0, None, 9)]), store)
    after = {f: open(os.path.join(other, f), "rb").read() for f in os.listdir(other)}
    assert before == after
    rows = sorted((r["city"], r["timestamp"], r["aqi"]) for r in read_store(spark, store).collect())
    assert rows == [("a", d1.replace(hour=7), 9.0), ("a", d2, 3.0), ("b", d1, 2.0)]


def test_date_window_default_spans_91_dates(spark):
    days = [dt.datetime(2024, 3, 20, 23), dt.datetime(2024, 3, 21, 0), dt.datetime(2024, 6, 19, 23), dt.datetime(2024, 6, 20, 0)]
    df = _rows(spark, [("a", d, 1.0, None, i) for i, d in enumerate(days)])
    kept = sorted(r["timestamp"] for r in filter_date_range(df).collect())
    assert kept == days[1:3]


def test_killed_writer_loses_and_doubles_nothing(spark, monkeypatch):
    """A writer dies halfway through replacing two dates, with its lock in place; the next one finds every row once."""
    d1, d2 = dt.datetime(2024, 6, 1, 5), dt.datetime(2024, 6, 2, 5)
    store = os.path.join(_folder(), "store")
    write_store(_rows(spark, [("a", d1, 1.0, None, 1), ("b", d1, 2.0, None, 2), ("a", d2, 3.0, None, 3)]), store)

    def die(spark, staged, path, column):
        # The dates' old files are gone, the new ones not yet in place.
        shutil.rmtree(os.path.join(path, "date=2024-06-01"))
        raise SystemExit

    with monkeypatch.context() as patched:
        patched.setattr(stores, "_copy_over", die)
        with pytest.raises(SystemExit):
            upsert_store(spark, _rows(spark, [("a", d1, 10.0, None, 5), ("c", d2, 4.0, None, 6)]), store)
    with open(os.path.join(store + ".lock", "1"), "w") as left:
        json.dump({"owner": "killed", "until": time.time() + 1}, left)
    upsert_store(spark, _rows(spark, [("b", d2, 7.0, None, 7)]), store)
    want = [("a", d1, 10.0), ("a", d2, 3.0), ("b", d1, 2.0), ("b", d2, 7.0), ("c", d2, 4.0)]
    assert sorted((r["city"], r["timestamp"], r["aqi"]) for r in read_store(spark, store).collect()) == want
    # What was finished once is not copied again over later changes.
    upsert_store(spark, _rows(spark, [("a", d1, 11.0, None, 8)]), store)
    assert sorted((r["city"], r["timestamp"], r["aqi"]) for r in read_store(spark, store).collect())[0] == ("a", d1, 11.0)


def test_writer_killed_before_its_change_was_ready_changes_nothing(spark, monkeypatch):
    day = dt.datetime(2024, 6, 1, 5)
    store = os.path.join(_folder(), "store")
    write_store(_rows(spark, [("a", day, 1.0, None, 1)]), store)
    with monkeypatch.context() as patched:
        patched.setattr(stores, "_mark", lambda *_: (_ for _ in ()).throw(SystemExit))
        with pytest.raises(SystemExit):
            upsert_store(spark, _rows(spark, [("a", day, 9.0, None, 5)]), store)
    upsert_store(spark, _rows(spark, [("b", day, 2.0, None, 2)]), store)
    assert sorted((r["city"], r["aqi"]) for r in read_store(spark, store).collect()) == [("a", 1.0), ("b", 2.0)]


def test_a_date_window_reads_only_its_partitions(spark):
    days = [dt.datetime(2024, 6, n, 23) for n in range(1, 9)]
    store = os.path.join(_folder(), "store")
    write_store(_rows(spark, [("a", d, 1.0, None, i) for i, d in enumerate(days)]), store)
    found = read_store(spark, store, dates=(dt.date(2024, 6, 3), dt.date(2024, 6, 4)))
    assert sorted(r["timestamp"] for r in found.collect()) == days[2:4]
    plan = found._jdf.queryExecution().executedPlan()
    assert "PartitionFilters: [isnotnull(date" in plan.toString()
