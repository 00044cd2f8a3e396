"""Exact quantiles by counting equal NumPy's, pooled and for each group."""

from __future__ import annotations

import numpy as np
import pytest

from hazecast.operators.prepare import fit_medians
from hazecast.operators.profile import summary_stats
from hazecast.operators.quantiles import exact_quantiles


def _found(df):
    return {tuple(r[:-1]): r["quantiles"] for r in df.collect()}


def test_literal_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    assert _found(exact_quantiles(df, ["x"], [0.25, 0.5, 0.75])) == {("x",): [1.75, 2.5, 3.25]}


def test_empty_and_constant_columns(spark):
    df = spark.createDataFrame([(None, 5.0)] * 7, "a double, b double")
    assert _found(exact_quantiles(df, ["a", "b"], [0.5])) == {("b",): [5.0]}
    assert fit_medians(df, ["a", "b"]) == {"a": 0.0, "b": 5.0}


def test_matches_numpy_in_each_group(spark):
    rng = np.random.default_rng(1)
    x = np.concatenate([rng.normal(size=20_000), np.full(3000, 0.25), -rng.exponential(size=7001) * 1e6, [0.0, -0.0]])
    y = np.round(rng.uniform(0, 1e-4, size=x.size), 6)
    group = [None if g == 3 else "abc"[g] for g in np.minimum(rng.integers(0, 9, x.size), 3)]
    df = spark.createDataFrame([(g, float(a), float(b)) for g, a, b in zip(group, x, y)], "g string, x double, y double").repartition(8)
    probs = [0.0, 0.1, 0.5, 0.731, 1.0]
    pooled = _found(exact_quantiles(df, ["x", "y"], probs))
    split = _found(exact_quantiles(df, ["x", "y"], probs, ["g"]))
    assert len(pooled) == 2 and len(split) == 8
    for name, values in (("x", x), ("y", y)):
        assert pooled[(name,)] == pytest.approx([float(np.quantile(values, p)) for p in probs], rel=1e-12, abs=1e-12)
        for g in (None, "a", "b", "c"):
            own = values[[h == g for h in group]]
            assert split[(g, name)] == pytest.approx([float(np.quantile(own, p)) for p in probs], rel=1e-12, abs=1e-12)


def test_summary_of_empty_and_small_columns(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None), (3.0, None), (4.0, None)], "a double, b double")
    rows = {r["measure"]: r for r in summary_stats(df, ["a", "b"]).collect()}
    a, b = rows["a"], rows["b"]
    assert (a["n"], a["q1"], a["median"], a["q3"], a["min"], a["max"]) == (4, 1.75, 2.5, 3.25, 1.0, 4.0)
    assert a["std"] == pytest.approx(1.290994, abs=1e-6)
    assert b["n"] == 0 and all(b[c] is None for c in ("mean", "std", "min", "q1", "median", "q3", "max"))
