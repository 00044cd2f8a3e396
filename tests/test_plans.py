"""The physical plans keep the properties that matter at scale."""

from __future__ import annotations

import re

from hazecast.plans import dashboard, ingest, profile


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(plan: str) -> list[str]:
    return re.findall(r"FileScan parquet \[([^\]]*)\]", plan)


def test_keep_last_combines_map_side(spark, sf_small):
    plan = _plan(ingest.dedupe_keep_last(spark, sf_small))
    assert "partial_max_by" in plan


def test_tails_limit_before_the_shuffle(spark, sf_small):
    plan = _plan(dashboard.dashboard_snapshot(spark, sf_small))
    assert re.search(r"WindowGroupLimit .*Partial", plan)
    for cols in _scans(plan):
        assert set(c.split("#")[0] for c in cols.split(",")) == {"timestamp", "aqi", "city", "ingest_seq"}


def test_date_window_reaches_the_scan(spark, sf_small):
    plan = _plan(ingest.backfill_window(spark, sf_small))
    assert re.search(r"DataFilters: \[.*timestamp", plan)


def test_pooled_profiles_read_only_their_columns(spark, sf_small):
    plan = _plan(profile.hourly_profile(spark, sf_small))
    for cols in _scans(plan):
        assert set(c.split("#")[0] for c in cols.split(",")) == {"timestamp", "aqi"}
