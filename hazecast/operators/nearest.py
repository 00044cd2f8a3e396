"""As-of join by distance: each row gets the row of the same series nearest to it in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazecast.operators.dedupe import latest_rows

DAY_SECONDS = 86_400


def nearest_in_time(rows: DataFrame, others: DataFrame, time: str, order: str, by=("city",), out: str = "nearest") -> DataFrame:
    """Add ``out``: the row of ``others`` with the same ``by`` whose ``time`` is nearest, before or after.

    ``time`` is a number of seconds on both sides. Of two equally distant rows the
    earlier is taken, of several at one time that with the largest ``order``. ``out``
    is a struct of ``gap`` (the distance in seconds, never negative) and ``row``; it is
    NULL for a row without time and for a series without others.

    Neighbours are looked for within each day; the last row before a day and the
    first after it come from a table of one row per series and day. So no task
    holds a whole series.
    """
    by = list(by)
    day = F.floor(F.col(time) / F.lit(DAY_SECONDS)).alias("_day")
    others = latest_rows(others.where(F.col(time).isNotNull()), [*by, time], order)
    found = F.struct(time, *[c for c in others.columns if c not in (*by, time)])
    both = (
        others.select(*by, time, day, found.alias("_other"))
        .unionByName(rows.select(*by, time, day, F.struct(*rows.columns).alias("_row")), allowMissingColumns=True)
    )

    # At equal times the others come first, so a row at the very same time is its neighbour.
    within = Window.partitionBy(*by, "_day").rowsBetween(Window.unboundedPreceding, 0)
    last = F.last("_other", ignorenulls=True)
    placed = both.withColumns({
        "_before": last.over(within.orderBy(F.col(time), F.col("_row").isNotNull())),
        "_after": last.over(within.orderBy(F.col(time).desc(), F.col("_row").isNotNull())),
    }).where("_row IS NOT NULL")

    days = both.where("_day IS NOT NULL").groupBy(*by, "_day").agg(
        F.min("_other").alias("_first"), F.max("_other").alias("_last")
    )
    earlier = Window.partitionBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(
        *by,
        "_day",
        F.last("_last", ignorenulls=True).over(earlier.orderBy("_day")).alias("_day_before"),
        F.last("_first", ignorenulls=True).over(earlier.orderBy(F.col("_day").desc())).alias("_day_after"),
    )

    neighbours = [F.coalesce("_before", "_day_before"), F.coalesce("_after", "_day_after")]
    measured = [F.when(n.isNotNull(), F.struct(F.abs(n[time] - F.col(time)).alias("gap"), n.alias("row"))) for n in neighbours]
    # The smallest gap comes first, then the earlier time.
    nearest = F.array_min(F.array(*measured))
    return placed.join(days, [*by, "_day"], "left").select("_row.*", nearest.alias(out))
