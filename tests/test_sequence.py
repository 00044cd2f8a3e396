"""Blocked row windows equal a plain per-series window, whatever the block size."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hazecast.operators.features import sequence_features, serving_features, time_basis_features


def _series(spark, seed=7):
    rng = random.Random(seed)
    rows = []
    start = dt.datetime(2024, 1, 1)
    for city, n in (("Arvé", 300), ("b", 40), ("C c", 1)):
        t = start
        for _ in range(n):
            t += dt.timedelta(hours=rng.choice([1, 1, 1, 2, 5, 30]))
            aqi = None if rng.random() < 0.1 else round(rng.uniform(0, 300), 1)
            rows.append((city, t, aqi))
    return spark.createDataFrame(rows, "city string, timestamp timestamp_ntz, aqi double")


def _plain(df):
    w = Window.partitionBy("city").orderBy("timestamp")
    cols = {f"aqi_lag_{k}h": F.lag("aqi", k).over(w) for k in (1, 6, 24)}
    cols.update({f"aqi_roll_{k}h": F.avg("aqi").over(w.rowsBetween(1 - k, 0)) for k in (6, 24)})
    cols.update({f"aqi_lead_{h}h": F.lead("aqi", h).over(w) for h in (24, 48, 72)})
    return df.withColumns(cols)


@pytest.mark.parametrize("block_rows", [72, 97, 4096])
def test_blocked_equals_plain(spark, block_rows):
    df = _series(spark)
    got = sequence_features(df, horizons=(24, 48, 72), block_rows=block_rows)
    want = _plain(df)
    cols = sorted(c for c in want.columns if c.startswith("aqi_"))
    a = sorted(got.select("city", "timestamp", *cols).collect())
    b = sorted(want.select("city", "timestamp", *cols).collect())
    assert len(a) == len(b) == df.count()
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            assert x == pytest.approx(y) if isinstance(y, float) else x == y


def test_lag_and_roll_literal(spark):
    t0 = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame(
        [("x", t0 + dt.timedelta(hours=i), v) for i, v in enumerate([10.0, 20.0, None, 60.0])],
        "city string, timestamp timestamp_ntz, aqi double",
    )
    rows = sequence_features(df, lags=(1,), windows=(6,)).orderBy("timestamp").collect()
    assert [r["aqi_lag_1h"] for r in rows] == [None, 10.0, 20.0, None]
    assert [r["aqi_roll_6h"] for r in rows] == [10.0, 15.0, 15.0, 30.0]


def test_time_basis_respects_gaps(spark):
    t0 = dt.datetime(2024, 1, 1)
    hours = [0, 1, 3, 6, 30]
    df = spark.createDataFrame(
        [("x", t0 + dt.timedelta(hours=h), float(h)) for h in hours], "city string, timestamp timestamp_ntz, aqi double"
    )
    rows = {r["timestamp"]: r for r in time_basis_features(df, block_hours=24).collect()}
    assert rows[t0 + dt.timedelta(hours=1)]["aqi_lag_1h"] == 0.0
    assert rows[t0 + dt.timedelta(hours=3)]["aqi_lag_1h"] is None
    assert rows[t0 + dt.timedelta(hours=6)]["aqi_lag_6h"] == 0.0
    assert rows[t0 + dt.timedelta(hours=6)]["aqi_roll_6h"] == pytest.approx((1 + 3 + 6) / 3)
    assert rows[t0 + dt.timedelta(hours=30)]["aqi_lag_24h"] == 6.0
    assert rows[t0 + dt.timedelta(hours=30)]["aqi_roll_24h"] == 30.0
    with pytest.raises(ValueError):
        time_basis_features(df, block_hours=2)


def test_serving_appends_current_and_dedupe_option(spark):
    t0 = dt.datetime(2024, 1, 1)
    history = spark.createDataFrame(
        [("x", t0, 10.0), ("x", t0 + dt.timedelta(hours=1), 20.0)], "city string, timestamp timestamp_ntz, aqi double"
    )
    current = spark.createDataFrame(
        [("x", t0 + dt.timedelta(hours=1), 20.0), ("new", t0, 5.0)], "city string, timestamp timestamp_ntz, aqi double"
    )
    rows = {r["city"]: r for r in serving_features(history, current).collect()}
    assert rows["x"]["aqi_lag_1h"] == 20.0
    assert rows["new"]["aqi_lag_1h"] is None
    rows = {r["city"]: r for r in serving_features(history, current, dedupe=True).collect()}
    assert rows["x"]["aqi_lag_1h"] == 10.0
