"""Hours missing from stored series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR = "INTERVAL 1 HOUR"


def hour_of(time: str) -> Column:
    """The full hour of a wall-clock time, whatever the session's time zone."""
    return F.expr(f"{time} - make_dt_interval(0, 0, minute({time}), extract(SECOND FROM {time}))")


def missing_hours(df: DataFrame, keys=("city",), time: str = "timestamp") -> DataFrame:
    """The longest unbroken runs of hours between a series' first and last without any row: ``gap_start``, ``gap_end``, ``hours``.

    Repeated hours are counted away before the rows meet in a window, so that
    a series' task holds one small row for each hour of its history.
    """
    keys = list(keys)
    present = df.select(*keys, hour_of(time).alias("_hour")).distinct()
    following = F.lead("_hour").over(Window.partitionBy(*keys).orderBy("_hour"))
    gaps = present.withColumn("_next", following).where(f"_next > _hour + {HOUR}")
    return gaps.select(
        *keys,
        F.expr(f"_hour + {HOUR}").alias("gap_start"),
        F.expr(f"_next - {HOUR}").alias("gap_end"),
        F.expr("timestampdiff(HOUR, _hour, _next) - 1").alias("hours"),
    )
