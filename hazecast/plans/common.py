"""Loading the tables of a data folder for the named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazecast.operators.dedupe import dedupe_keep_last
from hazecast.schemas import ARCHIVE_SCHEMA, LIVE_POLLS_SCHEMA
from hazecast.session import table_path
from hazecast.sources.store import read_store


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored observations of a data folder, under the declared schema."""
    return read_store(spark, table_path(data_dir, "observations"))


def deduped(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Stored observations reduced to the last-landed row per city-hour.

    Naming the needed ``columns`` keeps the scan to those columns: the
    keep-last aggregation carries whole rows, so it cannot prune afterwards.
    """
    obs = observations(spark, data_dir)
    if columns is not None:
        obs = obs.select(*dict.fromkeys(["city", "timestamp", "ingest_seq", *columns]))
    return dedupe_keep_last(obs)


def live_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(LIVE_POLLS_SCHEMA).parquet(table_path(data_dir, "live_polls"))


def archive(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Landed archive responses, ``kind`` 'air' or 'weather'."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(table_path(data_dir, f"archive_{kind}"))
