"""Exact quantiles of many groups and columns, found by counting.

Spark's exact ``percentile`` keeps every distinct value of a group in one
buffer. Here values are counted first, and the counts are added up over coarse
ranges of values. That tells which ranges hold the wanted ranks; only their
values are put in order. So no buffer grows with a group, no value list
reaches the driver, and the work is the same at every size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ranges for each e-fold of a value.
RANGES = 100


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float], by: list[str] | tuple = ()) -> DataFrame:
    """Quantiles of each column's non-NULL values with linear interpolation between neighbours.

    One row per group and column that has values: ``by``, ``measure`` (the column's
    name) and ``quantiles``, in the order of ``probs``. For 1, 2, 3, 4 the quartiles
    are 1.75, 2.5 and 3.25.
    """
    group = [*by, "_column"]
    values = F.array(*[F.struct(F.lit(n).alias("_column"), F.col(c).cast("double").alias("_value")) for n, c in enumerate(columns)])
    counted = df.select(*by, F.inline(values)).where("_value IS NOT NULL").groupBy(*group, "_value").agg(F.count("*").alias("_n"))
    # Grows with the value, whatever its scale.
    range_ = F.floor(F.signum("_value") * F.log1p(F.abs("_value")) * RANGES)
    counted = counted.withColumn("_range", range_)

    ordered = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)
    sums = counted.groupBy(*group, "_range").agg(F.sum("_n").alias("_m")).select(
        *group, "_range", "_m", (F.sum("_m").over(ordered) - F.col("_m")).alias("_before"), F.sum("_m").over(Window.partitionBy(*group)).alias("_total")
    )

    def ranks(p: float) -> tuple[Column, Column, Column]:
        """The two neighbours of a quantile, from 1, and how far it lies beyond the lower one."""
        place = (F.col("_total") - 1) * F.lit(float(p))
        lower = F.floor(place) + 1
        return lower, F.least(lower + 1, F.col("_total")), place - F.floor(place)

    def holds(rank: Column, before: Column, count: str) -> Column:
        return (rank > before) & (rank <= before + F.col(count))

    wanted = reduce(Column.__or__, [holds(rank, F.col("_before"), "_m") for p in probs for rank in ranks(p)[:2]])
    inside = counted.alias("c").join(
        sums.where(wanted).alias("s"), [F.col(f"c.{c}").eqNullSafe(F.col(f"s.{c}")) for c in (*group, "_range")]
    ).select("c.*", "_before", "_total")
    within = Window.partitionBy(*group, "_range").orderBy("_value").rowsBetween(Window.unboundedPreceding, 0)
    placed = inside.withColumn("_before", F.col("_before") + F.sum("_n").over(within) - F.col("_n"))

    found = []
    for n, p in enumerate(probs):
        lower, upper, share = ranks(p)
        found += [F.max(F.when(holds(r, F.col("_before"), "_n"), F.col("_value"))).alias(f"_{side}{n}") for side, r in (("low", lower), ("high", upper))]
        found.append(F.max(share).alias(f"_share{n}"))
    quantiles = [F.col(f"_low{n}") + (F.col(f"_high{n}") - F.col(f"_low{n}")) * F.col(f"_share{n}") for n in range(len(probs))]
    names = F.array(*map(F.lit, columns))
    return placed.groupBy(*group).agg(*found).select(*by, F.get(names, F.col("_column")).alias("measure"), F.array(*quantiles).alias("quantiles"))
