"""Preparing labelled rows for fitting: median imputation, time-ordered split, scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazecast.operators.quantiles import exact_quantiles
from hazecast.operators.sequence import POS, SIZE, with_positions


def fit_medians(df: DataFrame, features: list[str]) -> dict[str, float]:
    """Exact median of each feature's non-NULL values (midpoint for an even count); 0 for an empty column."""
    found = {row["measure"]: row["quantiles"][0] for row in exact_quantiles(df, features, [0.5]).collect()}
    return {c: found.get(c, 0.0) for c in features}


def impute(df: DataFrame, medians: dict[str, float]) -> DataFrame:
    """Fill NULL features with the given medians; other values are unchanged."""
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(v)) for c, v in medians.items()})


def ordered_split(
    df: DataFrame,
    keys=("city",),
    time: str = "timestamp",
    test_fraction_denominator: int = 5,
    scope: str = "series",
    gap: int = 0,
) -> DataFrame:
    """Label rows 'train' or 'test' in time order; the last fifth, rounded up, is 'test'.

    ``scope="series"`` cuts each series separately. ``scope="global"`` makes
    the literal cut of one table sorted by series, then time: the last fifth
    of all rows, which holds out the last series. ``gap`` drops that many
    training rows just before each series' holdout (split 'gap'), so labels
    counted 72 rows ahead do not reach into the holdout.

    Positions and series sizes come from per-day counts (no whole-series
    window, no per-series join), so a long series is never one task.
    """
    keys = list(keys)
    d = test_fraction_denominator
    positioned = with_positions(df, keys, time, with_size=True).withColumnRenamed(SIZE, "_m")
    if scope == "series":
        n_test = F.floor((F.col("_m") + F.lit(d - 1)) / F.lit(d))
        rows = positioned.withColumn("_cut", F.col("_m") - n_test).withColumn("_at", F.col(POS))
    elif scope == "global":
        sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_m"))
        order = Window.orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
        offsets = sizes.withColumn("_before", F.coalesce(F.sum("_m").over(order), F.lit(0)))
        total = F.sum("_m").over(Window.partitionBy(F.lit(1)))
        offsets = offsets.withColumn("_total", total)
        rows = (
            positioned.drop("_m").join(offsets, keys)
            .withColumn("_at", F.col("_before") + F.col(POS))
            .withColumn("_cut", F.col("_total") - F.floor((F.col("_total") + F.lit(d - 1)) / F.lit(d)))
        )
    else:
        raise ValueError(f"unknown scope: {scope}")
    split = (
        F.when(F.col("_at") > F.col("_cut"), "test")
        .when(F.col("_at") > F.col("_cut") - F.lit(gap), "gap")
        .otherwise("train")
    )
    return rows.withColumn("split", split).drop(POS, "_m", "_cut", "_at", "_before", "_total")


def fit_scaler(train: DataFrame, features: list[str]) -> tuple[list[float], list[float]]:
    """Mean and population deviation of each feature over training rows; a zero deviation becomes 1."""
    aggs = []
    for c in features:
        aggs += [F.avg(c).alias(f"{c}__m"), F.stddev_pop(c).alias(f"{c}__s")]
    row = train.agg(*aggs).collect()[0]
    means = [float(row[f"{c}__m"]) if row[f"{c}__m"] is not None else 0.0 for c in features]
    scales = []
    for c in features:
        s = row[f"{c}__s"]
        scales.append(1.0 if s is None or s == 0 else float(s))
    return means, scales


def scale(df: DataFrame, features: list[str], means: list[float], scales: list[float], out: str = "scaled") -> DataFrame:
    """Add ``out``: the features as an array, each standardized as (x - mean) / scale."""
    return df.withColumn(
        out,
        F.array(*[((F.col(c).cast("double") - F.lit(m)) / F.lit(s)) for c, m, s in zip(features, means, scales)]),
    )
