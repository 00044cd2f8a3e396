"""Rewriting dates of many small files into fewer, as hourly upserts leave them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.sources.lock import writer_lock
from hazecast.sources.store import PARTITION_COLUMN, finish_changes, replace_partitions

#: Files are filled up to about this size; Spark reads a file of this size in one task.
FILE_BYTES = 128 << 20


def plan_compaction(spark: SparkSession, path: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Dates with more files than their size needs: ``date``, ``files``, ``bytes`` and ``wanted`` files.

    Only names and sizes are read, not the files.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path).select(PARTITION_COLUMN, "length")
    sizes = files.groupBy(PARTITION_COLUMN).agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))
    wanted = F.ceil(F.col("bytes") / file_bytes).cast("int")
    return sizes.withColumn("wanted", wanted).where("files > wanted")


def compact_store(spark: SparkSession, path: str, file_bytes: int = FILE_BYTES) -> int:
    """Rewrite fragmented dates into fewer files; returns how many dates that were.

    Rows stay as they are, repeats included, and compact dates are not touched. A
    run that is stopped loses nothing, and the next one goes on.
    """
    with writer_lock(spark, path) as check:
        finish_changes(spark, path)
        plan = {row[PARTITION_COLUMN]: row["wanted"] for row in plan_compaction(spark, path, file_bytes).collect()}
        if plan:
            rows = spark.read.parquet(path).where(F.col(PARTITION_COLUMN).isin(list(plan)))
            replace_partitions(spark, rows, path, PARTITION_COLUMN, check)
    return len(plan)
