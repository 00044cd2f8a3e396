"""Calendar parts of local wall-clock timestamps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_of_day(ts) -> Column:
    """Hour 0-23."""
    return F.hour(_col(ts)).cast("int")


def weekday(ts) -> Column:
    """Weekday 0-6 with Monday = 0 (``dayofweek`` would give Monday = 2)."""
    return F.weekday(_col(ts)).cast("int")


def month_of_year(ts) -> Column:
    """Month 1-12."""
    return F.month(_col(ts)).cast("int")


def reading_date(ts) -> Column:
    """Calendar date of a wall-clock timestamp, with no zone shift."""
    return F.to_date(_col(ts))


def with_calendar(df: DataFrame, time: str = "timestamp") -> DataFrame:
    """Replace or add ``hour``, ``day_of_week`` and ``month`` computed from ``time``."""
    return df.withColumns(
        {"hour": hour_of_day(time), "day_of_week": weekday(time), "month": month_of_year(time)}
    )


def epoch_micros(name: str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock timestamp column, free of any zone."""
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{name}`)")
