"""Properties: series are independent, features never see later rows, serving agrees with the table."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hazecast.operators.features import feature_table, serving_features

COLS = ["aqi_lag_1h", "aqi_lag_6h", "aqi_lag_24h", "aqi_roll_6h", "aqi_roll_24h"]
T0 = dt.datetime(2024, 1, 1)

values = st.lists(st.one_of(st.none(), st.floats(min_value=0, max_value=500, allow_nan=False)), min_size=1, max_size=60)
steps = st.lists(st.integers(min_value=1, max_value=5), min_size=60, max_size=60)


def _frame(spark, series):
    rows = []
    for city, (vals, gaps) in series.items():
        t = T0
        for v, g in zip(vals, gaps):
            t += dt.timedelta(hours=g)
            rows.append((city, t, v))
    return spark.createDataFrame(rows, "city string, timestamp timestamp_ntz, aqi double")


def _features(df, block_rows=24):
    out = feature_table(df, block_rows=block_rows).select("city", "timestamp", *COLS).collect()
    return {(r["city"], r["timestamp"]): tuple(r[c] for c in COLS) for r in out}


def _same(a, b):
    return all((x is None and y is None) or (x is not None and y is not None and x == pytest.approx(y)) for x, y in zip(a, b))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(a=values, b=values, ga=steps, gb=steps)
def test_series_independent_and_no_future(spark, a, b, ga, gb):
    alone = _features(_frame(spark, {"x": (a, ga)}))
    both = _features(_frame(spark, {"x": (a, ga), "y": (b, gb)}))
    for key, vals in alone.items():
        assert _same(vals, both[key])
    cut = max(1, len(a) // 2)
    early = _features(_frame(spark, {"x": (a[:cut], ga[:cut])}))
    for key, vals in early.items():
        assert _same(vals, alone[key])


def test_serving_agrees_with_feature_table(spark, sf_small):
    from hazecast.operators.dedupe import dedupe_keep_last
    from hazecast.sources.store import read_store

    store = dedupe_keep_last(read_store(spark, f"{sf_small}/observations.parquet"))
    table = {(r["city"], r["timestamp"]): r for r in feature_table(store).collect()}
    latest = {}
    for (city, ts), r in table.items():
        if city not in latest or ts > latest[city]["timestamp"]:
            latest[city] = r
    current = spark.createDataFrame([tuple(r[c] for c in store.columns) for r in latest.values()], store.schema)
    served = serving_features(store, current, dedupe=True).collect()
    assert len(served) == len(latest)
    for r in served:
        want = table[(r["city"], r["timestamp"])]
        assert _same(tuple(r[c] for c in COLS), tuple(want[c] for c in COLS))
