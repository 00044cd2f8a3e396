"""Profiles of the store: counts, summaries, seasonal profiles, correlations, category shares.

Every profile is one aggregation pass. Pooled profiles aggregate all cities;
passing ``by=["city"]`` gives one result per series. Statistics are returned
at full precision; ``digits`` rounds half-to-even for display.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.functions.calendar import hour_of_day, month_of_year, reading_date, weekday
from hazecast.functions.index import SHORT_CATEGORIES, category, severity
from hazecast.operators.quantiles import exact_quantiles

SUMMARY_MEASURES = ["aqi", "pm25", "pm10", "temperature", "humidity"]
CORRELATION_MEASURES = ["pm25", "pm10", "o3", "no2", "so2", "co", "temperature", "humidity", "wind_speed"]


def rounded(df: DataFrame, digits: int | None) -> DataFrame:
    """Round every double column half-to-even to ``digits`` places, for display; None keeps full precision."""
    if digits is None:
        return df
    from pyspark.sql.types import DoubleType

    return df.withColumns({f.name: F.bround(f.name, digits) for f in df.schema.fields if isinstance(f.dataType, DoubleType)})


def _stack(df: DataFrame, keep: list[str], blocks: list[tuple[str, list[Column]]], names: list[str]) -> DataFrame:
    """Turn one wide row per group into one row per named block of columns."""
    arr = F.array(*[F.struct(F.lit(label).alias(names[0]), *[c.alias(n) for c, n in zip(cols, names[1:])]) for label, cols in blocks])
    return df.select(*keep, F.inline(arr))


def dataset_counts(df: DataFrame, by=()) -> DataFrame:
    """Rows, distinct local dates and distinct cities."""
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(reading_date("timestamp")).alias("date_count"),
        F.count_distinct("city").alias("city_count"),
    )


def approx_dataset_counts(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows; approximate distinct dates, cities and city-hours (HyperLogLog++).

    ``rsd`` is the relative standard deviation of each estimate; 0.01 keeps
    the error well inside 5%.
    """
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.approx_count_distinct(reading_date("timestamp"), rsd).alias("date_count"),
        F.approx_count_distinct("city", rsd).alias("city_count"),
        F.approx_count_distinct(F.struct("city", "timestamp"), rsd).alias("key_count"),
    )


def summary_stats(df: DataFrame, measures=SUMMARY_MEASURES, by=()) -> DataFrame:
    """Count, mean, sample deviation, minimum, exact quartiles and maximum of each measure.

    One aggregation computes all measures side by side; the wide row is then
    stacked into one row per measure. The quartiles come from counted values
    (``operators.quantiles``), so that no task gathers all values of a group.
    """
    by = list(by)
    aggs = []
    for m in measures:
        x = F.col(m)
        aggs += [
            F.count(x).alias(f"{m}__n"),
            F.avg(x).alias(f"{m}__mean"),
            F.stddev_samp(x).alias(f"{m}__std"),
            F.min(x).alias(f"{m}__min"),
            F.max(x).alias(f"{m}__max"),
        ]
    wide = df.groupBy(*by).agg(*aggs)
    blocks = [(m, [F.col(f"{m}__{part}") for part in ("n", "mean", "std", "min", "max")]) for m in measures]
    stats = _stack(wide, by, blocks, ["measure", "n", "mean", "std", "min", "max"]).alias("s")
    quartiles = exact_quantiles(df, list(measures), [0.25, 0.5, 0.75], by).alias("q")
    same = [F.col(f"s.{c}").eqNullSafe(F.col(f"q.{c}")) for c in (*by, "measure")]
    return stats.join(quartiles, same, "left").select(
        *(f"s.{c}" for c in (*by, "measure", "n", "mean", "std", "min")),
        *(F.get("quantiles", F.lit(n)).alias(name) for n, name in enumerate(("q1", "median", "q3"))),
        "s.max",
    )


def approx_summary_stats(df: DataFrame, measures=SUMMARY_MEASURES, accuracy: int = 10000, rsd: float = 0.01) -> DataFrame:
    """Exact count, mean, minimum and maximum; approximate quartiles and distinct values.

    Quartiles come from ``percentile_approx`` with rank error at most
    ``1 / accuracy`` of the count, and are always actual values; distinct
    counts from HyperLogLog++ with relative standard deviation ``rsd``.
    """
    aggs = []
    blocks = []
    for m in measures:
        x = F.col(m)
        aggs += [
            F.count(x).alias(f"{m}__n"),
            F.avg(x).alias(f"{m}__mean"),
            F.min(x).alias(f"{m}__min"),
            F.max(x).alias(f"{m}__max"),
            F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias(f"{m}__q"),
            F.approx_count_distinct(x, rsd).alias(f"{m}__d"),
        ]
        blocks.append(
            (
                m,
                [
                    F.col(f"{m}__n"), F.col(f"{m}__mean"), F.col(f"{m}__min"), F.col(f"{m}__max"),
                    F.col(f"{m}__q")[0], F.col(f"{m}__q")[1], F.col(f"{m}__q")[2], F.col(f"{m}__d"),
                ],
            )
        )
    wide = df.agg(*aggs)
    return _stack(wide, [], blocks, ["measure", "n", "mean", "min", "max", "q1", "median", "q3", "distinct_values"])


def monthly_profile(df: DataFrame, value: str = "aqi", by=()) -> DataFrame:
    """Mean, maximum, minimum and sample deviation of the index by month of year."""
    return df.groupBy(*by, month_of_year("timestamp").alias("month")).agg(
        F.avg(value).alias("mean"), F.max(value).alias("max"), F.min(value).alias("min"), F.stddev_samp(value).alias("std")
    )


def weekday_profile(df: DataFrame, value: str = "aqi", by=()) -> DataFrame:
    """Mean, maximum and minimum of the index by weekday, Monday = 0."""
    return df.groupBy(*by, weekday("timestamp").alias("day_of_week")).agg(
        F.avg(value).alias("mean"), F.max(value).alias("max"), F.min(value).alias("min")
    )


def hourly_profile(df: DataFrame, value: str = "aqi", by=()) -> DataFrame:
    """Mean, maximum and minimum of the index by hour of day."""
    return df.groupBy(*by, hour_of_day("timestamp").alias("hour")).agg(
        F.avg(value).alias("mean"), F.max(value).alias("max"), F.min(value).alias("min")
    )


def pearson(y: str, x: str) -> Column:
    """Pearson r over rows where both sides are present; NULL for < 2 pairs or a constant side."""
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def target_correlations(df: DataFrame, measures=CORRELATION_MEASURES, target: str = "aqi", by=()) -> DataFrame:
    """Correlation of the index with each measure, ranked strongest positive first (NULL last)."""
    by = list(by)
    available = [m for m in measures if m in df.columns]
    wide = df.groupBy(*by).agg(*[pearson(target, m).alias(m) for m in available])
    long = _stack(wide, by, [(m, [F.col(m)]) for m in available], ["measure", "r"])
    w = Window.partitionBy(*by).orderBy(F.col("r").desc_nulls_last(), F.col("measure"))
    return long.withColumn("rank", F.row_number().over(w))


def category_distribution(df: DataFrame, value: str = "aqi", by=()) -> DataFrame:
    """Count and share of rows in each of the six categories, zeros included, in severity order."""
    by = list(by)
    sev = severity(value)
    aggs = [F.count(F.lit(1)).alias("_total")] + [F.count_if(sev == i).alias(f"_n{i}") for i in range(1, 7)]
    wide = df.groupBy(*by).agg(*aggs)
    arr = F.array(
        *[
            F.struct(F.lit(i).alias("severity"), F.lit(label).alias("category"), F.col(f"_n{i}").alias("n"))
            for i, label in enumerate(SHORT_CATEGORIES, start=1)
        ]
    )
    return wide.select(*by, "_total", F.inline(arr)).select(
        *by, "severity", "category", "n", F.try_divide(F.col("n") * F.lit(100.0), F.col("_total")).alias("pct")
    )


def worst_readings(df: DataFrame, n: int = 10, value: str = "aqi") -> DataFrame:
    """The ``n`` highest-index rows (hours, not days), ties by time, city and landing sequence.

    Plans as a top-k (each task keeps its own best ``n``), never a full sort.
    """
    top = (
        df.filter(F.col(value).isNotNull())
        .select("city", "timestamp", value, "pm25", "ingest_seq")
        .orderBy(F.col(value).desc(), F.col("timestamp"), F.col("city"), F.col("ingest_seq"))
        .limit(n)
    )
    w = Window.orderBy(F.col(value).desc(), F.col("timestamp"), F.col("city"), F.col("ingest_seq"))
    return top.select(
        F.row_number().over(w).alias("rank"),
        "city",
        "timestamp",
        value,
        "pm25",
        category(value, short=True).alias("category"),
    )
