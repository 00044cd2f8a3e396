"""The training job as it runs, with small forests: what it saves is what forecasts and reports use."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from hazecast.operators.features import FEATURES
from hazecast.plans import training

MODELS = {"RandomForest", "Ridge", "NeuralNet"}


@pytest.fixture
def small_forests(monkeypatch):
    monkeypatch.setattr(training, "FIT_OPTIONS", {"trees": 5, "depth": 4, "seed": 42})


def test_published_model_forecasts_and_explains(spark, sf_small, small_forests):
    evaluation = training.train_and_select(spark, sf_small).collect()
    assert {r["model"] for r in evaluation} == MODELS and len(evaluation) == 9
    chosen = {r["model"] for r in evaluation if r["selected"]}
    mean_error = {m: sum(r["rmse"] for r in evaluation if r["model"] == m) for m in MODELS}
    assert chosen == {min(mean_error, key=mean_error.get)}

    forecasts = training.model_forecast(spark, sf_small).collect()
    assert {r["model"] for r in forecasts} == chosen
    assert all(r["prediction"] is not None for r in forecasts) and len(forecasts) % 3 == 0 and forecasts

    importance = training.forest_importance(spark, sf_small).collect()
    assert {r["feature"] for r in importance} == set(FEATURES)
    assert sum(r["importance"] for r in importance) == pytest.approx(1)
    assert training.top_features(spark, sf_small).collect() == importance[:10]
    assert all(r["trees"] == 5 and r["max_depth"] == 4 for r in training.forest_fit(spark, sf_small).collect())
    assert [r["feature"] for r in training.model_store(spark, sf_small).orderBy("position").collect()] == FEATURES
