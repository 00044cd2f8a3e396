"""Approximate profiles stay within their stated error of the exact answers."""

from __future__ import annotations

import numpy as np
import pytest

from hazecast.plans import profile
from tests.compare import duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_counts_within_five_percent(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = profile.approx_dataset_counts(spark, data_dir).first()
    exact = duck(
        'SELECT count(*) AS r, count(DISTINCT CAST("timestamp" AS DATE)) AS d, count(DISTINCT city) AS c, '
        'count(DISTINCT (city, "timestamp")) AS k FROM observations',
        data_dir,
    ).iloc[0]
    assert got["row_count"] == exact["r"]
    for name, want in (("date_count", exact["d"]), ("city_count", exact["c"]), ("key_count", exact["k"])):
        assert abs(got[name] - want) <= 0.05 * want, (name, got[name], want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quartiles_within_rank_error(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows = {r["measure"]: r for r in profile.approx_summary_stats(spark, data_dir).collect()}
    for measure in ("aqi", "pm25", "pm10", "temperature", "humidity"):
        values = duck(f"SELECT {measure} AS v FROM observations WHERE {measure} IS NOT NULL", data_dir)["v"].to_numpy()
        values.sort()
        n = len(values)
        r = rows[measure]
        assert r["n"] == n
        assert r["mean"] == pytest.approx(values.mean())
        assert (r["min"], r["max"]) == (values[0], values[-1])
        for q, col in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            v = r[col]
            assert v in set(values)
            lo = np.searchsorted(values, v, side="left") + 1
            hi = np.searchsorted(values, v, side="right")
            exact_rank = q * n
            assert lo - 0.01 * n - 1 <= exact_rank <= hi + 0.01 * n + 1, (measure, col)
        distinct = len(np.unique(values))
        assert abs(r["distinct_values"] - distinct) <= 0.05 * distinct
