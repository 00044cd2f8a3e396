"""The observation store: declared-schema reads, date-partitioned writes and merges.

The store is Parquet partitioned by the local ``date`` of ``timestamp``. Writes
group rows by date with a ``rebalance`` hint rather than ``repartition(date)``:
adaptive execution then splits a date that holds a large share of the rows over
several tasks and files instead of one, and merges small ones.

A change rewrites only the date partitions it touches. Their new contents are
first written whole to a folder beside the table and marked as ready, then
copied over the old ones, and only then removed. A writer that is killed before
the mark has changed nothing; after it, the next writer copies the rest. So no
row is lost or doubled, whenever a run stops.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.functions.calendar import reading_date
from hazecast.operators.dedupe import latest_rows
from hazecast.schemas import DOUBLE_COLUMNS, STORE_SCHEMA
from hazecast.session import path_exists
from hazecast.sources.lock import writer_lock

PARTITION_COLUMN = "date"
KEY = ["city", "timestamp"]
ORDER = "ingest_seq"


def conform(df: DataFrame) -> DataFrame:
    """Bring any observation rows into the store layout, matching columns by name.

    Absent columns become typed NULLs, values are cast to the declared types and
    NaN in a double column becomes NULL (NaN would otherwise compare above every
    threshold and raise false alerts).
    """
    present = set(df.columns)
    cols = []
    for field in STORE_SCHEMA.fields:
        if field.name in present:
            c = F.col(field.name).cast(field.dataType)
        else:
            c = F.lit(None).cast(field.dataType)
        if field.name in DOUBLE_COLUMNS:
            c = F.nanvl(c, F.lit(None).cast("double"))
        cols.append(c.alias(field.name))
    return df.select(*cols)


def read_store(spark: SparkSession, path: str, fmt: str = "parquet", dates: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Read stored observations under the declared schema; a missing store is an error.

    Columns are bound by name, never by position, so files in the live layout
    (without ``wind_deg``) read with that column NULL. CSV stores are read with
    a header and the same schema.

    ``dates`` limits the rows to local dates, both ends included. Of a store that is
    partitioned by date, only these partitions are read.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(f"observation store not found: {path}")
    reader = spark.read.schema(STORE_SCHEMA)
    if fmt == "parquet":
        df = reader.parquet(path)
    elif fmt == "csv":
        df = reader.option("header", "true").option("enforceSchema", "false").csv(path)
    else:
        raise ValueError(f"unsupported store format: {fmt}")
    if dates is not None:
        if PARTITION_COLUMN in df.columns:
            df = df.where(F.col(PARTITION_COLUMN).between(*map(F.lit, dates)))
        df = df.where(reading_date("timestamp").between(*map(F.lit, dates)))
    return conform(df)


def with_partition(df: DataFrame) -> DataFrame:
    return df.withColumn(PARTITION_COLUMN, reading_date("timestamp"))


def write_store(df: DataFrame, path: str, mode: str = "overwrite", fmt: str = "parquet") -> None:
    """Write rows as the whole store, partitioned by local date (Parquet, or headed CSV)."""
    writer = with_partition(conform(df)).hint("rebalance", PARTITION_COLUMN).write.mode(mode).partitionBy(PARTITION_COLUMN)
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "csv":
        writer.option("header", "true").csv(path)
    else:
        raise ValueError(f"unsupported store format: {fmt}")


def _file_system(spark: SparkSession, path: str):
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), location


def _mark(spark: SparkSession, folder: str, name: str) -> None:
    fs, file = _file_system(spark, f"{folder}/{name}")
    fs.create(file, True).close()


def _copy_over(spark: SparkSession, staged: str, path: str, partition_column: str) -> None:
    """Replace the partitions of ``path`` that ``staged`` has; doing it again gives the same table.

    Staged files are grouped by partition already, so nothing is shuffled.
    """
    rows = spark.read.option("basePath", staged).parquet(staged)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_column).parquet(path)


def finish_changes(spark: SparkSession, path: str, partition_column: str = PARTITION_COLUMN) -> int:
    """Complete what a killed writer left half done at ``path``; returns how many changes that were.

    Call it while holding the table's lock; every merge does so first.
    """
    fs, changes = _file_system(spark, path.rstrip("/") + ".changes")
    if not fs.exists(changes):
        return 0
    finished = 0
    for status in fs.listStatus(changes):
        staged = status.getPath().toString()
        if path_exists(spark, f"{staged}/_READY") and not path_exists(spark, f"{staged}/_DONE"):
            _copy_over(spark, staged, path, partition_column)
            # The folder is another run's, so it stays, marked.
            _mark(spark, staged, "_DONE")
            finished += 1
    return finished


def replace_partitions(spark: SparkSession, rows: DataFrame, path: str, partition_column: str, check: Callable[[], None]) -> None:
    """Make ``rows`` the whole contents of the partitions they fall into; ``check`` raises if the table's lock was lost.

    ``rows`` may come from the table itself.
    """
    staged = f"{path.rstrip('/')}.changes/{uuid.uuid4().hex[:12]}"
    rows.hint("rebalance", partition_column).write.partitionBy(partition_column).parquet(staged)
    check()
    _mark(spark, staged, "_READY")
    _copy_over(spark, staged, path, partition_column)
    fs, folder = _file_system(spark, staged)
    fs.delete(folder, True)


def merge_partitions(
    spark: SparkSession, updates: DataFrame, path: str, keys: list[str], order: str | list[str], partition_column: str
) -> list:
    """Merge ``updates`` into a partitioned table; per key the largest ``order`` wins.

    Only partitions named by the updates are read, merged and replaced. Returns
    their values. Replaying the same updates gives the same table, because the
    winner of each key depends only on the rows, not on arrival.
    """
    updates = updates.persist()
    try:
        with writer_lock(spark, path) as check:
            finish_changes(spark, path, partition_column)
            touched = [r[0] for r in updates.select(partition_column).distinct().collect()]
            if not touched:
                return []
            if not path_exists(spark, path):
                # A new table: nothing is read from the target, so it is written directly.
                fresh = latest_rows(updates, keys, order).select(*updates.columns)
                fresh.hint("rebalance", partition_column).write.mode("overwrite").partitionBy(partition_column).parquet(path)
                return touched
            existing = spark.read.schema(updates.schema).parquet(path).filter(F.col(partition_column).isin(touched))
            merged = latest_rows(existing.unionByName(updates), keys, order).select(*updates.columns)
            replace_partitions(spark, merged, path, partition_column, check)
            return touched
    finally:
        updates.unpersist()


def upsert_store(spark: SparkSession, batch: DataFrame, path: str) -> list:
    """Merge new observation rows into the store; per city-hour the newest landing wins whole.

    The store is created if absent. Only the dates the batch touches are read
    and rewritten. Returns the rewritten dates.
    """
    return merge_partitions(spark, with_partition(conform(batch)), path, KEY, ORDER, PARTITION_COLUMN)


def replace_dates(spark: SparkSession, rows: DataFrame, path: str) -> list:
    """Replace the (city, date) slices that ``rows`` covers; keep everything else.

    Within each touched date partition, stored rows of cities that ``rows`` does
    not cover on that date are kept as they are (repeats included); the rest are
    replaced by ``rows``. Other partitions are not rewritten.
    """
    new = with_partition(conform(rows))
    with writer_lock(spark, path) as check:
        finish_changes(spark, path)
        touched = [r[0] for r in new.select(PARTITION_COLUMN).distinct().collect()]
        if not touched:
            return []
        if path_exists(spark, path):
            stored = spark.read.schema(new.schema).parquet(path).filter(F.col(PARTITION_COLUMN).isin(touched))
            covered = new.select("city", PARTITION_COLUMN).distinct()
            kept = stored.join(covered, ["city", PARTITION_COLUMN], "left_anti").select(*new.columns)
            replace_partitions(spark, new.unionByName(kept), path, PARTITION_COLUMN, check)
        else:
            new.hint("rebalance", PARTITION_COLUMN).write.mode("overwrite").partitionBy(PARTITION_COLUMN).parquet(path)
    return touched


def export_sorted(df: DataFrame, path: str, columns: list[str]) -> None:
    """Write rows ordered by city, time and landing sequence as headed CSV files.

    A global sort range-partitions the rows, so part files are written in key
    order and each is sorted; reading the files back in name order restores it.
    """
    (
        df.select(*columns)
        .orderBy("city", "timestamp", "ingest_seq")
        .write.mode("overwrite")
        .option("header", "true")
        # Spaces around a city name are part of it.
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
