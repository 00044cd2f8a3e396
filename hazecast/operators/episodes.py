"""Hazard episodes: runs of successive readings above a threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.operators.sequence import POS, with_positions


def hazard_episodes(df: DataFrame, threshold: float = 150.0, keys=("city",), time: str = "timestamp", value: str = "aqi") -> DataFrame:
    """One row per longest run of successive readings of a series with ``value`` strictly above ``threshold``.

    Rows must be unique per (keys, time). A reading at or below the threshold, or
    without a value, ends the run; a missing hour does not. Runs still open at the
    end of the series count.

    Within a run, a reading's number in the series and its number among the
    readings above the threshold grow together, so their difference names the
    run. Both numbers come from per-day counts: no task holds a whole series.
    """
    keys = list(keys)
    numbered = with_positions(df.select(*keys, time, value), keys, time).withColumnRenamed(POS, "_place")
    high = numbered.where((F.col(value) > threshold) & ~F.isnan(value))
    runs = with_positions(high, keys, time).withColumn("_run", F.col("_place") - F.col(POS))
    return (
        runs.groupBy(*keys, "_run")
        .agg(
            F.min(time).alias("start_time"),
            F.max(time).alias("end_time"),
            F.count("*").alias("readings"),
            F.avg(value).alias(f"mean_{value}"),
            F.max(value).alias(f"peak_{value}"),
            # The highest value comes first, then the earliest time.
            F.min(F.struct(-F.col(value), F.col(time).alias("at")))["at"].alias("peak_time"),
        )
        .drop("_run")
    )
