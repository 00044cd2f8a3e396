"""Payload decoding checked row by row against Python's json module on the dirty test tables."""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pandas as pd
import pytest

from hazecast.sources import live

TIME = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
POLLUTANTS = ["pm25", "pm10", "o3", "no2", "so2", "co"]


def _load(text):
    if text is None:
        return None, False
    try:
        return json.loads(text), True
    except ValueError:
        return None, False


def _number(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        try:
            return float(v)
        except ValueError:
            return None
    return None


def _local_time(s):
    if not isinstance(s, str) or not TIME.match(s):
        return None
    try:
        return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def _get(obj, *path):
    for key in path:
        if not isinstance(obj, dict) or key not in obj:
            return None
        obj = obj[key]
    return obj


def expected_poll(row):
    air, air_ok = _load(row["air_payload"])
    wx, wx_ok = _load(row["weather_payload"])
    ts = _local_time(_get(air, "data", "time", "s"))
    if row["air_payload"] is None:
        reason = "air_missing"
    elif not air_ok:
        reason = "air_bad_json"
    elif _get(air, "status") != "ok":
        reason = "air_status"
    elif ts is None:
        reason = "air_no_time"
    elif row["weather_payload"] is None:
        reason = "weather_missing"
    elif not wx_ok:
        reason = "weather_bad_json"
    elif not isinstance(_get(wx, "main"), dict) or not isinstance(_get(wx, "wind"), dict):
        reason = "weather_error"
    elif not isinstance(_get(wx, "weather"), list) or not wx["weather"]:
        reason = "weather_no_condition"
    else:
        reason = None
    out = {"ingest_seq": row["ingest_seq"], "reason": reason, "timestamp": ts, "aqi": _number(_get(air, "data", "aqi"))}
    for p in POLLUTANTS:
        entry = _get(air, "data", "iaqi", p)
        out[p] = _number(entry.get("v")) if isinstance(entry, dict) else None
    cond = _get(wx, "weather")
    out["weather"] = cond[0].get("main") if isinstance(cond, list) and cond and isinstance(cond[0], dict) else None
    out["temperature"] = _number(_get(wx, "main", "temp"))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_poll_decoding_matches_python(spark, data_root, folder):
    path = os.path.join(data_root, folder, "live_polls.parquet")
    raw = spark.read.parquet(path)
    rows = pd.read_parquet(path).drop_duplicates("ingest_seq").to_dict("records")
    want = {r["ingest_seq"]: expected_poll(r) for r in rows}

    reasons = {r["ingest_seq"]: r["reason"] for r in live.quarantine(raw).collect()}
    assert reasons == {k: v["reason"] for k, v in want.items() if v["reason"] is not None}

    paired = {r["ingest_seq"]: r for r in live.pair_polls(raw).collect()}
    assert set(paired) == {k for k, v in want.items() if v["reason"] is None}
    for seq, got in paired.items():
        exp = want[seq]
        assert got["timestamp"] == exp["timestamp"]
        for c in ["aqi", *POLLUTANTS, "temperature"]:
            assert got[c] == pytest.approx(exp[c]) if exp[c] is not None else got[c] is None, (seq, c)
        assert got["weather"] == exp["weather"]


def expected_archive_rows(row, arrays):
    obj, ok = _load(row["payload"])
    hourly = _get(obj, "hourly")
    if not ok or not isinstance(hourly, dict) or not isinstance(hourly.get("time"), list):
        return []
    n = len(hourly["time"])
    if any(not isinstance(hourly.get(a), list) or len(hourly[a]) != n for a in arrays[1:]):
        return []
    return [(row["ingest_seq"], hourly["time"][i], *[hourly[a][i] for a in arrays[1:]]) for i in range(n)]
