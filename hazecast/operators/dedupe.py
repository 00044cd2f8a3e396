"""Keep-last deduplication and union by name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_rows(df: DataFrame, keys, order) -> DataFrame:
    """One row per ``keys``: the whole row with the largest ``order``.

    This is an aggregation (``max_by`` over a struct of the row), not a window:
    it combines map-side before the shuffle, so a key repeated millions of times
    never lands in one task as millions of rows.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = [order] if isinstance(order, str) else list(order)
    rest = [c for c in df.columns if c not in keys]
    rank = F.struct(*[F.col(c) for c in order]) if len(order) > 1 else F.col(order[0])
    # The keys come from the grouping, so that Spark knows the result to be partitioned by them.
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in rest]), rank).alias("_row"))
    return latest.select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in df.columns])


def dedupe_keep_last(df: DataFrame, keys=("city", "timestamp"), order: str = "ingest_seq") -> DataFrame:
    """One row per city-hour, the last landed, taken whole (NULLs included)."""
    return latest_rows(df, list(keys), order)


def union_by_name(old: DataFrame, new: DataFrame) -> DataFrame:
    """Append rows by column name; a column one side lacks is NULL on its rows."""
    return old.unionByName(new, allowMissingColumns=True)
