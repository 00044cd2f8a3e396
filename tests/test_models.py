"""Preparation, metrics, model choice and the three models on a planted signal."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from hazecast.operators import evaluate as ev
from hazecast.operators import prepare as prep


def test_median_fill_and_empty_column(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None), (3.0, None), (4.0, None), (None, None)], "a double, b double")
    med = prep.fit_medians(df, ["a", "b"])
    assert med == {"a": 2.5, "b": 0.0}
    assert [r["a"] for r in prep.impute(df, med).collect()][-1] == 2.5


def test_ordered_split_last_fifth_rounded_up(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [("x", t0 + dt.timedelta(hours=i)) for i in range(72)] + [("y", t0 + dt.timedelta(hours=i)) for i in range(3)]
    df = spark.createDataFrame(rows, "city string, timestamp timestamp_ntz")
    got = prep.ordered_split(df).groupBy("city", "split").count().collect()
    counts = {(r["city"], r["split"]): r["count"] for r in got}
    assert counts[("x", "train")] == 57 and counts[("x", "test")] == 15
    assert counts[("y", "train")] == 2 and counts[("y", "test")] == 1
    last = prep.ordered_split(df).filter("city = 'x' AND split = 'test'").agg(F.min("timestamp")).first()[0]
    assert last == t0 + dt.timedelta(hours=57)


def test_scaler_literal(spark):
    train = spark.createDataFrame([(1.0, 0.0), (3.0, 0.0)], "a double, b double")
    means, scales = prep.fit_scaler(train, ["a", "b"])
    assert (means, scales) == ([2.0, 0.0], [1.0, 1.0])
    row = prep.scale(spark.createDataFrame([(5.0, 1000.0)], "a double, b double"), ["a", "b"], means, scales).first()
    assert row["scaled"] == [3.0, 1000.0]


def test_metrics_literal_and_r2_guards(spark):
    df = spark.createDataFrame(
        [("m", "h", 1.0, 1.0), ("m", "h", 2.0, 2.0), ("m", "h", 3.0, 5.0), ("c", "h", 4.0, 4.0), ("c", "h", 4.0, 4.0), ("k", "h", 4.0, 4.0), ("k", "h", 4.0, 5.0)],
        "model string, horizon string, y double, p double",
    )
    got = {r["model"]: r for r in ev.horizon_metrics(df).collect()}
    assert got["m"]["rmse"] == pytest.approx(1.154701, abs=1e-6)
    assert got["m"]["mae"] == pytest.approx(0.666667, abs=1e-6)
    assert got["m"]["r2"] == pytest.approx(-1.0)
    assert got["c"]["r2"] == 1.0
    assert got["k"]["r2"] == 0.0


def test_best_model_tie_goes_to_training_order(spark):
    df = spark.createDataFrame([("Ridge", 1.0), ("RandomForest", 1.0), ("NeuralNet", 2.0), ("Alpha", 1.0)], "model string, rmse double")
    assert ev.best_model(df).first()["model"] == "RandomForest"


def _planted(spark, n=600, p=5, seed=3):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, p))
    w = np.arange(1, p + 1, dtype=float)
    ys = [x @ w + 0.5 * k + rng.normal(scale=0.1, size=n) for k in range(3)]
    rows = [([float(v) for v in x[i]], float(ys[0][i]), float(ys[1][i]), float(ys[2][i]), i % 5 == 0, i) for i in range(n)]
    df = spark.createDataFrame(rows, "x array<double>, y1 double, y2 double, y3 double, valid boolean, i int")
    return df, x, np.vstack(ys).T


def _r2(pdf, p, y):
    sse = ((pdf[p] - pdf[y]) ** 2).sum()
    sst = ((pdf[y] - pdf[y].mean()) ** 2).sum()
    return 1 - sse / sst


def test_global_split_and_gap(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [("a", t0 + dt.timedelta(hours=i)) for i in range(6)] + [("b", t0 + dt.timedelta(hours=i)) for i in range(4)]
    df = spark.createDataFrame(rows, "city string, timestamp timestamp_ntz")
    got = {(r["city"], r["timestamp"].hour): r["split"] for r in prep.ordered_split(df, scope="global").collect()}
    assert [k for k, v in sorted(got.items()) if v == "test"] == [("b", 2), ("b", 3)]
    gapped = {(r["city"], r["timestamp"].hour): r["split"] for r in prep.ordered_split(df, gap=2).collect()}
    assert [gapped[("a", h)] for h in range(6)] == ["train", "train", "gap", "gap", "test", "test"]


def test_store_round_trips_through_csv(spark):
    import os
    import tempfile

    from hazecast.sources.store import read_store, write_store

    path = os.path.join(tempfile.mkdtemp(prefix="csv-store-"), "store")
    df = spark.createDataFrame([("a", dt.datetime(2024, 1, 1, 3), 12.5, 7)], "city string, timestamp timestamp_ntz, aqi double, ingest_seq bigint")
    write_store(df, path, fmt="csv")
    r = read_store(spark, path, fmt="csv").first()
    assert (r["city"], r["timestamp"], r["aqi"], r["ingest_seq"], r["wind_deg"]) == ("a", dt.datetime(2024, 1, 1, 3), 12.5, 7, None)
