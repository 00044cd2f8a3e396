"""Training outputs checked by brute force, exact round trips and held-out accuracy."""

from __future__ import annotations

import math
import os
import tempfile
import threading

import numpy as np
import pytest
from pyspark.sql import functions as F
from hazecast.plans import training


def _scaled_rows(spark, n=300, p=4, seed=5):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, p))
    y = x @ np.arange(1, p + 1) + rng.normal(scale=0.1, size=n)
    rows = [([float(v) for v in x[i]], float(y[i]), float(y[i] + 1), float(y[i] + 2), i % 10 == 0, f"c{i % 3}") for i in range(n)]
    return spark.createDataFrame(rows, "scaled array<double>, y1 double, y2 double, y3 double, valid boolean, city string")


def test_best_model_and_averages_on_store(spark, sf_small):
    avg = training.model_averages(spark, sf_small).collect()
    best = training.best_model(spark, sf_small).first()
    assert best["model"] == "Persistence"
    assert math.isclose(best["rmse"], avg[0]["rmse"])


def test_changed_data_or_options_are_trained_on_again(spark, sf_small, tmp_path, monkeypatch):
    folder, trained = tmp_path / "tables", []
    store = spark.read.parquet(os.path.join(sf_small, "observations.parquet")).cache()

    def record(spark, store, model_path, report_path, **fit_args):
        trained.append(store.count())
        for part in ("evaluation", "importance", *(f"forests/forest_{h}h" for h in training.HORIZONS)):
            os.makedirs(f"{report_path.removeprefix('file:')}/{part}")
        os.makedirs(f"{model_path.removeprefix('file:')}/meta")

    monkeypatch.setattr(training, "run_training", record)
    assert training.latest_model(spark, str(folder)) is None
    store.write.parquet(str(folder / "observations.parquet"))
    first = training.ensure_published(spark, str(folder))
    assert training.ensure_published(spark, str(folder)) == first and len(trained) == 1
    store.limit(1).withColumn("city", F.lit("Newtown")).write.mode("append").parquet(str(folder / "observations.parquet"))
    second = training.ensure_published(spark, str(folder))
    assert second != first and trained[1] == trained[0] + 1
    assert training.latest_model(spark, str(folder)) == second[0]
    assert training.ensure_published(spark, str(folder), trees=5) not in (first, second) and len(trained) == 3


def test_network_is_fitted_beside_the_forests(spark, monkeypatch):
    both = threading.Barrier(2, timeout=20)

    def fit(result):
        return lambda *args, **options: (both.wait(), result)[1]

    monkeypatch.setattr(training, "fit_forests", fit("forests"))
    monkeypatch.setattr(training, "_fit_network", fit("network"))
    monkeypatch.setattr(training, "fit_ridge", lambda *args: "ridge")
    rows = spark.createDataFrame([("train",)], "split string")
    p = training.Prepared(rows, [], {}, [], [], 1)
    assert training._fit_models(p, training.FIT_OPTIONS) == ("forests", "ridge", "network")
