"""Compaction, gaps and episodes on small stores."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pytest

from hazecast.operators.episodes import hazard_episodes
from hazecast.operators.gaps import missing_hours
from hazecast.plans import common
from hazecast.plans.repair import fill_gaps
from hazecast.sources import store as stores
from hazecast.sources.compaction import compact_store
from hazecast.sources.store import read_store, with_partition, write_store

T0 = dt.datetime(2024, 6, 1)


def _hours(*numbers):
    return [T0 + dt.timedelta(hours=n) for n in numbers]


def _files(store):
    return {os.path.basename(d): len(glob.glob(f"{d}/*.parquet")) for d in glob.glob(f"{store}/date=*")}


def _sorted(df):
    return sorted(map(str, df.collect()))


def test_compaction_keeps_every_row_even_if_stopped(spark, sf_small, monkeypatch):
    rows = read_store(spark, os.path.join(sf_small, "observations.parquet"))
    store = os.path.join(tempfile.mkdtemp(prefix="compact-"), "store")
    for part in rows.randomSplit([1.0, 1.0, 1.0], seed=1):
        with_partition(part).coalesce(1).write.mode("append").partitionBy("date").parquet(store)
    before = _files(store)
    with monkeypatch.context() as patched:
        patched.setattr(stores, "_copy_over", lambda *_: (_ for _ in ()).throw(SystemExit))
        with pytest.raises(SystemExit):
            compact_store(spark, store)
    compact_store(spark, store)
    after = _files(store)
    assert after.keys() == before.keys() and max(before.values()) > 1
    assert all(n == 1 for n in after.values())
    assert _sorted(read_store(spark, store)) == _sorted(rows)
    kept = set(glob.glob(f"{store}/date=*/*.parquet"))
    assert compact_store(spark, store) == 0 and set(glob.glob(f"{store}/date=*/*.parquet")) == kept


def test_gaps_are_whole_missing_hours(spark):
    times = [("a", t) for t in _hours(0, 1, 1, 4, 5, 48)] + [("b", T0), ("c", T0 + dt.timedelta(minutes=59, seconds=59.5)), ("c", T0 + dt.timedelta(hours=1))]
    found = missing_hours(spark.createDataFrame(times, "city string, timestamp timestamp_ntz"))
    assert sorted(map(tuple, found.collect())) == [("a", *_hours(2, 3), 2), ("a", *_hours(6, 47), 42)]


def test_a_second_repair_fills_nothing(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    air, weather = common.archive(spark, folder, "air"), common.archive(spark, folder, "weather")
    rows = common.observations(spark, folder)
    store = os.path.join(tempfile.mkdtemp(prefix="repair-"), "store")
    write_store(rows, store)
    first = fill_gaps(spark, air, weather, store).toPandas()
    assert first.filled_hours.sum() > 0
    filled = read_store(spark, store)
    assert rows.exceptAll(filled).count() == 0 and filled.count() == rows.count() + first.filled_hours.sum()
    second = fill_gaps(spark, air, weather, store).toPandas()
    assert second.filled_hours.sum() == 0 and second.hours.sum() == first.open_hours.sum()


def test_episodes_end_at_low_and_missing_values_only(spark):
    values = [200.0, 151.0, 150.0, None, 180.0, float("nan"), 160.0, 170.0, 170.0]
    times = _hours(0, 1, 2, 3, 4, 5, 6, 30, 31)
    rows = [("a", t, v) for t, v in zip(times, values)] + [("b", T0, 10.0)]
    found = hazard_episodes(spark.createDataFrame(rows, "city string, timestamp timestamp_ntz, aqi double")).collect()
    assert sorted(map(tuple, found)) == [
        ("a", times[0], times[1], 2, 175.5, 200.0, times[0]),
        ("a", times[4], times[4], 1, 180.0, 180.0, times[4]),
        ("a", times[6], times[8], 3, pytest.approx(500 / 3), 170.0, times[7]),
    ]
