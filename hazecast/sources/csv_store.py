"""Taking over stores kept as CSV files, whose columns differ from file to file."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.schemas import DOUBLE_COLUMNS, STORE_NAMES
from hazecast.session import path_exists
from hazecast.sources.lock import writer_lock
from hazecast.sources.store import write_store

#: Landing sequence of imported rows: any row that lands later replaces them.
IMPORTED = -1
_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    # Quoted values may hold line ends, and quotes are doubled in them.
    "multiLine": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def csv_layouts(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files below ``path`` by the columns that their header lines name.

    A header is a line of store columns only. What comes back is one row per file,
    as Spark itself keeps of every file it is about to read.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(path).select("_metadata.file_path", "value")
    names = F.split(F.regexp_replace("value", '["﻿\r]', ""), ",")
    known = F.array(*map(F.lit, STORE_NAMES))
    headers = lines.where(F.size(F.array_except(names, known)) == 0).select("file_path", names.alias("names"))
    found: dict[tuple[str, ...], list[str]] = {}
    for row in headers.distinct().collect():
        # Spark reports locations with their special characters encoded, but reads them plain.
        found.setdefault(tuple(row["names"]), []).append(unquote(row["file_path"]))
    return found


def read_csv_store(spark: SparkSession, path: str) -> DataFrame:
    """All rows of a CSV store, in the columns of the typed store; a missing store is an error.

    Each file's own header says which column is which. Absent columns and empty or
    unreadable numbers are NULL, except that an empty city stays an empty text; a
    timestamp that is none is an error. Rows have the landing sequence ``IMPORTED``.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(f"CSV store not found: {path}")
    layouts = csv_layouts(spark, path)
    if not layouts:
        raise ValueError(f"no CSV file with a header of store columns: {path}")
    parts = [
        spark.read.options(**_OPTIONS).schema(", ".join(f"`{name}` string" for name in names)).csv(files)
        for names, files in sorted(layouts.items())
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    missing = {name: F.lit(None).cast("string") for name in STORE_NAMES if name not in rows.columns}
    numbers = {name: F.col(name).try_cast("double") for name in DOUBLE_COLUMNS}
    # Tables with gaps are often written with whole numbers as decimals.
    parts_of_time = {name: F.col(name).try_cast("double").try_cast("int") for name in ("hour", "day_of_week", "month")}
    return rows.withColumns(missing).withColumns(
        numbers
        | parts_of_time
        | {
            "timestamp": F.col("timestamp").cast("timestamp_ntz"),
            "city": F.coalesce("city", F.lit("")),
            "ingest_seq": F.lit(IMPORTED).cast("long"),
        }
    ).select(*STORE_NAMES)


def import_csv_store(spark: SparkSession, csv_path: str, store_path: str) -> None:
    """Write the rows of a CSV store as the new typed store, partitioned by date."""
    rows = read_csv_store(spark, csv_path)
    with writer_lock(spark, store_path):
        write_store(rows, store_path)
