"""Holdout metrics, their per-model averages and the choice of model."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazecast.functions.forecast import heuristic_prediction

# Display label of each horizon.
HORIZON_LABELS = {24: "Day 1 (+24h)", 48: "Day 2 (+48h)", 72: "Day 3 (+72h)"}
# Training order of the models, which breaks ties in the choice.
MODEL_ORDER = ["RandomForest", "Ridge", "NeuralNet"]


def metrics(pred: DataFrame, group: list[str], y: str = "y", p: str = "p") -> DataFrame:
    """RMSE, MAE and R2 per group, in one aggregation.

    R2 is 1 - SSE / SST; 1 when the fit is exact and 0 when the actuals are
    constant but the fit is not.
    """
    e = F.col(y) - F.col(p)
    agg = pred.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(e * e).alias("_mse"),
        F.avg(F.abs(e)).alias("mae"),
        F.sum(e * e).alias("_sse"),
        (F.var_pop(y) * F.count(F.lit(1))).alias("_sst"),
    )
    r2 = (
        F.when(F.col("_sse") == 0, F.lit(1.0))
        .when(F.col("_sst") == 0, F.lit(0.0))
        .otherwise(F.lit(1.0) - F.col("_sse") / F.col("_sst"))
    )
    return agg.select(*group, "n", F.sqrt("_mse").alias("rmse"), "mae", r2.alias("r2"))


def long_predictions(df: DataFrame, model: str, horizons=(24, 48, 72), label=lambda h: f"aqi_lead_{h}h", pred=lambda h: f"pred_{h}h") -> DataFrame:
    """One (model, horizon, y, p) row per row and horizon."""
    arr = F.array(
        *[F.struct(F.lit(HORIZON_LABELS[h]).alias("horizon"), F.col(label(h)).alias("y"), F.col(pred(h)).alias("p")) for h in horizons]
    )
    return df.select(F.lit(model).alias("model"), F.inline(arr))


def horizon_metrics(predictions: DataFrame) -> DataFrame:
    """Holdout RMSE, MAE and R2 per model and horizon from (model, horizon, y, p) rows."""
    return metrics(predictions, ["model", "horizon"]).select("model", "horizon", "rmse", "mae", "r2")


def model_averages(metric_rows: DataFrame) -> DataFrame:
    """Plain mean of each metric over the horizons, per model (not a pooled RMSE)."""
    return metric_rows.groupBy("model").agg(F.avg("rmse").alias("rmse"), F.avg("mae").alias("mae"), F.avg("r2").alias("r2"))


def best_model(averages: DataFrame) -> DataFrame:
    """The model with the lowest mean RMSE; ties go by training order, then name."""
    position = F.array_position(F.array(*[F.lit(m) for m in MODEL_ORDER]), F.col("model"))
    order = F.when(F.coalesce(position, F.lit(0)) > 0, position).otherwise(F.lit(len(MODEL_ORDER) + 1))
    w = Window.orderBy(F.col("rmse").asc_nulls_last(), order, F.col("model"))
    return averages.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).select("model", "rmse")


def heuristic_backtest(labelled: DataFrame, horizons=(24, 48, 72)) -> DataFrame:
    """The fallback forecast scored against what followed, per horizon, over labelled rows."""
    rows = labelled.filter(F.col("aqi").isNotNull())
    arr = F.array(
        *[
            F.struct(
                F.lit(h).alias("horizon_hours"),
                F.col(f"aqi_lead_{h}h").alias("y"),
                heuristic_prediction("aqi", "hour", F.lit(h), F.lit(i)).alias("p"),
            )
            for i, h in enumerate(horizons)
        ]
    )
    long = rows.select(F.inline(arr))
    return metrics(long, ["horizon_hours"]).select("horizon_hours", "n", "rmse", "mae", "r2")
