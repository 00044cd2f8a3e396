"""Streams over several landed files, with restarts, equal the batch results."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from hazecast.operators.dedupe import dedupe_keep_last
from hazecast.sources import live
from hazecast.sources.store import read_store, write_store
from hazecast.streaming import ingest


def _land(df, folder, pieces, column):
    """Write ``df`` as several files into ``folder``, split by a hash of ``column``."""
    for i in range(pieces):
        part = df.filter(F.pmod(F.xxhash64(column), F.lit(pieces)) == i)
        part.coalesce(1).write.mode("append").parquet(folder)


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: tuple((v is None, v if v is not None else 0) for v in r))


def _drain(query):
    query.awaitTermination()
    assert query.exception() is None


def test_poll_stream_equals_batch_across_restarts(spark, sf_small):
    work = tempfile.mkdtemp(prefix="stream-test-")
    landing, store, quarantine = (os.path.join(work, n) for n in ("landing", "store", "quarantine"))
    checkpoint = os.path.join(work, "checkpoint")
    polls = spark.read.parquet(os.path.join(sf_small, "live_polls.parquet"))
    observations = read_store(spark, os.path.join(sf_small, "observations.parquet"))
    write_store(dedupe_keep_last(observations), store)
    _land(polls, landing, 3, "city")
    for _ in range(2):
        _drain(ingest.start_poll_ingest(spark, ingest.read_polls(spark, landing, max_files=1), store, quarantine, checkpoint))
    # A replay of already landed polls arrives later.
    _land(polls.limit(50), landing, 1, "city")
    _drain(ingest.start_poll_ingest(spark, ingest.read_polls(spark, landing, max_files=1), store, quarantine, checkpoint))

    expected = dedupe_keep_last(observations.unionByName(live.pair_polls(polls)))
    got = read_store(spark, store)
    cols = [c for c in expected.columns]
    assert _sorted(got.select(*cols).collect()) == _sorted(expected.select(*cols).collect())
    rejected = spark.read.parquet(quarantine).select("ingest_seq", "reason")
    assert _sorted(rejected.collect()) == _sorted(live.quarantine(polls).select("ingest_seq", "reason").collect())
