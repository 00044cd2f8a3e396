"""Training, evaluation and model-backed forecasting.

The training job: labelled feature rows -> gate -> split per city in time
order -> median imputation -> scaling fitted on training rows -> ridge, forest and
network fits -> holdout metrics per horizon -> the model with the lowest mean
RMSE -> bundle and report tables. Intermediate tables are written to the
session's shared folder and read back, cutting their lineage, so a lost
executor costs a re-read of one table, not a recomputation of the whole chain.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.models import bundle as bundles
from hazecast.models.forest import Forest, fit_forests, forest_predictions, importances
from hazecast.models.mlp import fit_mlp, mlp_predictions
from hazecast.models.ridge import fit_ridge, ridge_prediction
from hazecast.operators import evaluate as ev
from hazecast.operators import features as feat
from hazecast.operators import forecast as fc
from hazecast.operators import prepare as prep
from hazecast.plans import common
from hazecast.session import cut_lineage, path_exists, scratch_path, shared_dir
from hazecast.sources import reports

MIN_ROWS = 72
#: How published models are fitted unless a caller says otherwise.
FIT_OPTIONS = {"trees": 100, "depth": 15, "seed": 42}
HORIZONS = list(feat.HORIZONS)
LABELS = list(feat.LABELS)
PRED = [f"pred_{h}h" for h in HORIZONS]


_LABELLED_SQL = """
deduped AS (
  SELECT * FROM observations
  QUALIFY row_number() OVER (PARTITION BY city, "timestamp" ORDER BY ingest_seq DESC) = 1
),
feats AS (
  SELECT *,
    lag(aqi, 24) OVER w AS aqi_lag_24h,
    avg(aqi) OVER (w ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS aqi_roll_24h,
    lead(aqi, 24) OVER w AS aqi_lead_24h,
    lead(aqi, 48) OVER w AS aqi_lead_48h,
    lead(aqi, 72) OVER w AS aqi_lead_72h
  FROM deduped
  WINDOW w AS (PARTITION BY city ORDER BY "timestamp")
),
labelled AS (
  SELECT * FROM feats
  WHERE aqi_lead_24h IS NOT NULL AND aqi_lead_48h IS NOT NULL AND aqi_lead_72h IS NOT NULL
),
split AS (
  SELECT *,
    CASE WHEN row_number() OVER (PARTITION BY city ORDER BY "timestamp")
              > count(*) OVER (PARTITION BY city) - (count(*) OVER (PARTITION BY city) + 4) // 5
         THEN 'test' ELSE 'train' END AS split
  FROM labelled
)"""

MEDIAN_IMPUTE_SQL = f"""
WITH {_LABELLED_SQL},
med AS (
  SELECT quantile_cont(pm25, 0.5) AS m_pm25, quantile_cont(pressure, 0.5) AS m_pressure,
    quantile_cont(wind_deg, 0.5) AS m_wind_deg, quantile_cont(aqi_lag_24h, 0.5) AS m_lag
  FROM labelled
)
SELECT city, "timestamp",
  coalesce(pm25, m_pm25, 0.0) AS pm25,
  coalesce(pressure, m_pressure, 0.0) AS pressure,
  coalesce(wind_deg, m_wind_deg, 0.0) AS wind_deg,
  coalesce(aqi_lag_24h, m_lag, 0.0) AS aqi_lag_24h
FROM labelled CROSS JOIN med
"""

ORDERED_SPLIT_SQL = f"""
WITH {_LABELLED_SQL}
SELECT city, "timestamp", split FROM split
"""

_METRICS_SQL = """
  CAST(count(*) AS BIGINT) AS n,
  sqrt(avg((y - p) * (y - p))) AS rmse,
  avg(abs(y - p)) AS mae,
  CASE WHEN sum((y - p) * (y - p)) = 0 THEN 1.0
       WHEN var_pop(y) = 0 THEN 0.0
       ELSE 1.0 - sum((y - p) * (y - p)) / (var_pop(y) * count(*)) END AS r2"""

HEURISTIC_BACKTEST_SQL = f"""
WITH {_LABELLED_SQL},
h AS (SELECT * FROM (VALUES (0, 24), (1, 48), (2, 72)) AS t(day_index, horizon_hours)),
e AS (
  SELECT h.horizon_hours,
    CASE h.horizon_hours WHEN 24 THEN aqi_lead_24h WHEN 48 THEN aqi_lead_48h ELSE aqi_lead_72h END AS y,
    greatest(0.0, aqi + 5.0 * sin(((hour("timestamp") + h.horizon_hours) % 24) / 24.0 * 2.0 * pi()) + 2.0 * h.day_index) AS p
  FROM labelled CROSS JOIN h
  WHERE aqi IS NOT NULL
)
SELECT CAST(horizon_hours AS INTEGER) AS horizon_hours, {_METRICS_SQL}
FROM e GROUP BY horizon_hours
"""

_PERSISTENCE_SQL = f"""
WITH {_LABELLED_SQL},
med AS (SELECT quantile_cont(aqi_roll_24h, 0.5) AS m FROM labelled),
t AS (SELECT s.*, coalesce(s.aqi_roll_24h, med.m, 0.0) AS p FROM split s CROSS JOIN med WHERE s.split = 'test'),
e AS (
  SELECT 'Day 1 (+24h)' AS horizon, aqi_lead_24h AS y, p FROM t UNION ALL
  SELECT 'Day 2 (+48h)', aqi_lead_48h, p FROM t UNION ALL
  SELECT 'Day 3 (+72h)', aqi_lead_72h, p FROM t
),
m AS (SELECT 'Persistence' AS model, horizon, {_METRICS_SQL} FROM e GROUP BY horizon)"""

HORIZON_METRICS_SQL = f"""{_PERSISTENCE_SQL}
SELECT model, horizon, rmse, mae, r2 FROM m
"""

MODEL_AVERAGES_SQL = f"""{_PERSISTENCE_SQL}
SELECT model, avg(rmse) AS rmse, avg(mae) AS mae, avg(r2) AS r2 FROM m GROUP BY model
"""

BEST_MODEL_SQL = f"""{_PERSISTENCE_SQL},
a AS (SELECT model, avg(rmse) AS rmse FROM m GROUP BY model)
SELECT model, rmse FROM a
ORDER BY rmse, CASE model WHEN 'RandomForest' THEN 1 WHEN 'Ridge' THEN 2 WHEN 'NeuralNet' THEN 3 ELSE 4 END, model
LIMIT 1
"""


class NotEnoughRows(RuntimeError):
    """Raised when fewer labelled rows than the gate requires are available."""


@dataclass
class Prepared:
    rows: DataFrame
    features: list[str]
    medians: dict[str, float]
    means: list[float]
    scales: list[float]
    labelled: int


def _cut(df: DataFrame) -> DataFrame:
    return cut_lineage(df, "training")


def prepare(store: DataFrame, min_rows: int = MIN_ROWS, fit_on: str = "all", scope: str = "series", gap: int = 0) -> Prepared:
    """Labelled rows, imputed, split and scaled; raises ``NotEnoughRows`` below the gate.

    ``fit_on="all"`` takes medians over every labelled row, holdout included;
    ``fit_on="train"`` takes them over training rows only. ``scope`` and
    ``gap`` choose the split (see ``operators.prepare.ordered_split``).
    """
    labelled = _cut(feat.labelled_table(store))
    n = labelled.count()
    if n < min_rows:
        raise NotEnoughRows(f"need {min_rows} labelled rows, got {n}")
    features = feat.feature_columns(labelled)
    split = _cut(prep.ordered_split(labelled, scope=scope, gap=gap))
    fit_rows = split if fit_on == "all" else split.filter(F.col("split") == "train")
    medians = prep.fit_medians(fit_rows, features)
    imputed = prep.impute(split, medians)
    means, scales = prep.fit_scaler(imputed.filter(F.col("split") == "train"), features)
    rows = prep.scale(imputed, features, means, scales)
    return Prepared(rows, features, medians, means, scales, n)


def _prepared(spark: SparkSession, data_dir: str) -> Prepared:
    return prepare(common.deduped(spark, data_dir))


# ---------------------------------------------------------------- preparation queries

def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows with missing features filled by the column median (0 for an empty column)."""
    labelled = feat.labelled_table(common.deduped(spark, data_dir))
    features = feat.feature_columns(labelled)
    medians = prep.fit_medians(labelled, features)
    return prep.impute(labelled, medians).select("city", "timestamp", "pm25", "pressure", "wind_deg", "aqi_lag_24h")


def ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's labelled rows split in time order; the last fifth, rounded up, is the holdout."""
    labelled = feat.labelled_table(common.deduped(spark, data_dir))
    return prep.ordered_split(labelled).select("city", "timestamp", "split")


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed features scaled by training-row mean and population deviation."""
    p = _prepared(spark, data_dir)
    return p.rows.select("city", "timestamp", "split", "scaled")


# ---------------------------------------------------------------- fits

def _train(p: Prepared) -> DataFrame:
    return p.rows.filter(F.col("split") == "train")


def _test(p: Prepared) -> DataFrame:
    return p.rows.filter(F.col("split") == "test")


def ridge_fit(spark: SparkSession, data_dir: str, alpha: float = 1.0) -> DataFrame:
    """Ridge coefficients per horizon on standardized training rows; the intercept is not penalised."""
    p = _prepared(spark, data_dir)
    coef = fit_ridge(_train(p), "scaled", LABELS, alpha)
    rows = []
    for i, h in enumerate(HORIZONS):
        for j, f in enumerate(p.features):
            rows.append((h, f, float(coef[j + 1, i])))
        rows.append((h, "intercept", float(coef[0, i])))
    return spark.createDataFrame(rows, "horizon_hours int, term string, coefficient double")


def _fit_forests(p: Prepared, trees: int, depth: int, seed: int):
    return fit_forests(_train(p), "scaled", LABELS, trees=trees, depth=depth, seed=seed)


def forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published forests (100 trees, depth 15, seed 42, one per horizon) with their holdout error."""
    _, report_path = ensure_published(spark, data_dir)
    info = []
    for h in HORIZONS:
        m = Forest.load(spark, f"{report_path}/forests/forest_{h}h")
        info.append((ev.HORIZON_LABELS[h], h, len(m.trees), m.depth, m.total_nodes))
    trees = spark.createDataFrame(info, "horizon string, horizon_hours int, trees int, max_depth int, total_nodes int")
    holdout = reports.read_evaluation(spark, report_path).filter(F.col("model") == "RandomForest").drop("model")
    return trees.join(holdout, "horizon").select("horizon_hours", "trees", "max_depth", "total_nodes", "rmse", "mae", "r2")


def _validation_flag() -> F.Column:
    return F.pmod(F.xxhash64("city", "timestamp"), F.lit(10)) == 0


def _fit_network(p: Prepared, seed: int = 42):
    train = _train(p).withColumn("_valid", _validation_flag())
    return fit_mlp(train, "scaled", LABELS, "_valid", hidden=(64, 32), max_iter=500, seed=seed)


def mlp_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 64-32 ReLU network with early stopping, summarised with its holdout error per horizon."""
    p = _prepared(spark, data_dir)
    net = _fit_network(p)
    scored = mlp_predictions(_test(p), "scaled", net, PRED)
    metrics = ev.horizon_metrics(ev.long_predictions(scored, "NeuralNet", HORIZONS))
    return metrics.withColumn("validation_mse", F.lit(net["validation_mse"])).withColumn(
        "weights", F.lit(int(len(net["weights"])))
    )


def _importance_frame(spark: SparkSession, features: list[str], models) -> DataFrame:
    imp = importances(models)
    return spark.createDataFrame([(f, float(v)) for f, v in zip(features, imp)], "feature string, importance double")


def forest_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importance of each feature, averaged over the published horizon forests, descending."""
    _, report_path = ensure_published(spark, data_dir)
    return reports.read_importance(spark, report_path).orderBy(F.col("importance").desc(), "feature")


# ---------------------------------------------------------------- evaluation queries

def _persistence(p: Prepared) -> DataFrame:
    test = _test(p).withColumns({o: F.col("aqi_roll_24h") for o in PRED})
    return ev.long_predictions(test, "Persistence", HORIZONS)


def horizon_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout metrics per horizon of the persistence baseline (the imputed 24-reading mean)."""
    return ev.horizon_metrics(_persistence(_prepared(spark, data_dir)))


def model_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-model plain means of the horizon metrics."""
    return ev.model_averages(horizon_metrics(spark, data_dir))


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model with the lowest mean RMSE."""
    return ev.best_model(model_averages(spark, data_dir))


def heuristic_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fallback forecast scored against the following readings, per horizon."""
    labelled = feat.labelled_table(common.deduped(spark, data_dir))
    return ev.heuristic_backtest(labelled, HORIZONS)


# ---------------------------------------------------------------- the training job

@dataclass
class TrainingResult:
    evaluation: DataFrame
    importance: DataFrame
    best: str
    bundle: bundles.Bundle
    forests: list


def _fit_models(p: Prepared, options: dict) -> tuple:
    """Fit the forests, the ridge coefficients and the network.

    The network's many short rounds run beside the other fits, so that cores which one leaves idle work for the other.
    """
    with ThreadPoolExecutor(1) as pool:
        network = pool.submit(inheritable_thread_target(p.rows.sparkSession)(_fit_network), p, options["seed"])
        forests = fit_forests(_train(p), "scaled", LABELS, **options)
        coef = fit_ridge(_train(p), "scaled", LABELS, 1.0)
        return forests, coef, network.result()


def train_models(store: DataFrame, **fit_args) -> TrainingResult:
    """Fit the three models on one prepared set, evaluate on the holdout and pick the best.

    ``fit_args`` replace single ``FIT_OPTIONS``.
    """
    spark = store.sparkSession
    options = FIT_OPTIONS | fit_args
    p = prepare(store)
    forests, coef, net = _fit_models(p, options)
    scored = forest_predictions(_test(p), "scaled", forests, [f"rf_{h}h" for h in HORIZONS])
    scored = scored.withColumns({f"ridge_{h}h": ridge_prediction("scaled", coef, i) for i, h in enumerate(HORIZONS)})
    scored = mlp_predictions(scored, "scaled", net, [f"nn_{h}h" for h in HORIZONS])
    scored = _cut(scored.drop("scaled"))
    long = None
    for name, prefix in (("RandomForest", "rf"), ("Ridge", "ridge"), ("NeuralNet", "nn")):
        part = ev.long_predictions(scored, name, HORIZONS, pred=lambda h, prefix=prefix: f"{prefix}_{h}h")
        long = part if long is None else long.unionByName(part)
    metrics = _cut(ev.horizon_metrics(long))
    best = ev.best_model(ev.model_averages(metrics)).collect()[0]["model"]
    evaluation = metrics.select("horizon", "rmse", "mae", "r2", "model")
    imp = _importance_frame(spark, p.features, forests).orderBy(F.col("importance").desc(), "feature")
    bundle = bundles.Bundle(
        model_name=best,
        features=p.features,
        medians=[p.medians[f] for f in p.features],
        means=p.means,
        scales=p.scales,
        horizons=HORIZONS,
        ridge=coef if best == "Ridge" else None,
        forests=forests if best == "RandomForest" else [],
        network=net if best == "NeuralNet" else None,
    )
    return TrainingResult(evaluation, imp, best, bundle, forests)


def run_training(spark: SparkSession, store: DataFrame, model_path: str, report_path: str, **fit_args) -> TrainingResult:
    """The training job: fit, evaluate, select, then publish the bundle and report tables."""
    result = train_models(store, **fit_args)
    bundles.save(spark, result.bundle, model_path)
    reports.write_reports(result.evaluation, result.importance, report_path)
    for h, model in zip(HORIZONS, result.forests):
        model.save(spark, f"{report_path}/forests/forest_{h}h")
    return result


def _rows_digest(rows: DataFrame) -> str:
    """A digest of all rows and values of a table, whatever their order."""
    names = sorted(rows.columns)
    # Hashing skips nulls, so which values are missing is hashed as well.
    missing = F.array(*[F.col(c).isNull() for c in names])
    hashed = rows.select(F.xxhash64(*names, missing).alias("h"))
    found = hashed.agg(F.count("*"), F.sum(F.col("h").cast("decimal(28,0)")), F.bit_xor("h")).first()
    return hashlib.sha1(f"{names} {tuple(map(str, found))}".encode()).hexdigest()


def _published_dir(spark: SparkSession, data_dir: str) -> str:
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/hazecast/published/{key}"


def published_paths(spark: SparkSession, data_dir: str, store: DataFrame, **fit_args) -> tuple[str, str]:
    """Where a data folder's bundle and reports are published that were trained from the rows of ``store``.

    Other rows or other fit options have other paths, so a model is never taken for that of changed data.
    """
    options = json.dumps(FIT_OPTIONS | fit_args, sort_keys=True)
    version = hashlib.sha1(f"{_rows_digest(store)} {options}".encode()).hexdigest()[:16]
    base = f"{_published_dir(spark, data_dir)}/{version}"
    return f"{base}/model", f"{base}/reports"


def publish(spark: SparkSession, data_dir: str, store: DataFrame, paths: tuple[str, str], **fit_args) -> TrainingResult:
    """Run the training job into ``paths`` and list its bundle as the folder's latest."""
    result = run_training(spark, store, *paths, **fit_args)
    entry = spark.createDataFrame([(paths[0], time.time_ns())], "model_path string, published_at long")
    entry.coalesce(1).write.mode("append").json(f"{_published_dir(spark, data_dir)}/publications")
    return result


def latest_model(spark: SparkSession, data_dir: str) -> str | None:
    """The path of the bundle published last for a data folder, if there is one."""
    listed = f"{_published_dir(spark, data_dir)}/publications"
    if not path_exists(spark, listed):
        return None
    entries = spark.read.schema("model_path string, published_at long").json(listed)
    return entries.agg(F.max_by("model_path", "published_at")).first()[0]


def ensure_published(spark: SparkSession, data_dir: str, **fit_args) -> tuple[str, str]:
    """Publish a bundle trained from the folder's present observations if there is none yet; return its paths."""
    store = common.deduped(spark, data_dir)
    model_path, report_path = published_paths(spark, data_dir, store, **fit_args)
    needed = [f"{model_path}/meta", f"{report_path}/evaluation", f"{report_path}/importance"]
    needed += [f"{report_path}/forests/forest_{h}h" for h in HORIZONS]
    if not all(path_exists(spark, p) for p in needed):
        publish(spark, data_dir, store, (model_path, report_path), **fit_args)
    return model_path, report_path


def train_and_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole training job; returns the holdout evaluation with the chosen model flagged."""
    store = common.deduped(spark, data_dir)
    paths = published_paths(spark, data_dir, store)
    result = publish(spark, data_dir, store, paths)
    return reports.read_evaluation(spark, paths[1]).withColumn("selected", F.col("model") == F.lit(result.best))


def daily_training_run(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2024, 6, 20), days: int = 90) -> DataFrame:
    """Scheduled daily job: backfill the last ``days`` days from the archives into a copy of the
    store, then train, evaluate, select and publish the model for the folder's forecasts; returns the evaluation."""
    from hazecast.plans import ingest

    store_path = scratch_path(spark, "store")
    ingest.write_store(common.observations(spark, data_dir), store_path)
    air = common.archive(spark, data_dir, "air")
    weather = common.archive(spark, data_dir, "weather")
    rows = ingest.backfill_rows(air, weather)
    rows = ingest.filter_date_range(rows, as_of, days)
    ingest.replace_dates(spark, rows, store_path)
    store = ingest.keep_last(ingest.read_store(spark, store_path))
    paths = published_paths(spark, data_dir, store)
    result = publish(spark, data_dir, store, paths)
    return reports.read_evaluation(spark, paths[1]).withColumn("selected", F.col("model") == F.lit(result.best))


def report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published evaluation and importance tables, written as CSV and read back, in one long form."""
    _, report_path = ensure_published(spark, data_dir)
    metrics = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in ("rmse", "mae", "r2")])
    ev_rows = reports.read_evaluation(spark, report_path).select("model", "horizon", F.inline(metrics)).select(
        F.lit("evaluation").alias("table"), F.concat_ws(" | ", "model", "horizon", "metric").alias("item"), "value"
    )
    imp_rows = reports.read_importance(spark, report_path).select(
        F.lit("importance").alias("table"), F.col("feature").alias("item"), F.col("importance").alias("value")
    )
    return ev_rows.unionByName(imp_rows)


def top_features(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most important features from the published importance table."""
    _, report_path = ensure_published(spark, data_dir)
    return reports.read_importance(spark, report_path).orderBy(F.col("importance").desc(), "feature").limit(n)


def model_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the trained bundle, load it back and list what it holds."""
    model_path, _ = ensure_published(spark, data_dir)
    loaded = bundles.load(spark, model_path)
    return spark.createDataFrame(
        bundles.describe(loaded), "model_name string, position int, feature string, median double, mean double, scale double"
    )


# ---------------------------------------------------------------- model-backed forecasts

def score_current(spark: SparkSession, serving: DataFrame, bundle: bundles.Bundle) -> DataFrame:
    """Predict three horizons for each serving row: align (gaps to 0), scale, predict."""
    aligned = feat.align_features(serving, bundle.features)
    means = F.array(*[F.lit(float(m)) for m in bundle.means])
    scales = F.array(*[F.lit(float(v)) for v in bundle.scales])
    centred = F.zip_with(F.col("features"), means, lambda x, m: x - m)
    scaled = aligned.withColumn("scaled", F.zip_with(centred, scales, lambda d, v: d / v))
    predicted = bundle.predict(scaled)
    arr = F.array(
        *[F.struct(F.lit(i).alias("day_index"), F.lit(h).alias("horizon_hours"), F.col(f"pred_{h}h").alias("prediction")) for i, h in enumerate(bundle.horizons)]
    )
    return predicted.select("city", "timestamp", F.inline(arr))


def model_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's current live reading scored by the published bundle for three horizons."""
    from hazecast.plans.features import serving_rows

    model_path, _ = ensure_published(spark, data_dir)
    bundle = bundles.load(spark, model_path)
    return score_current(spark, serving_rows(spark, data_dir), bundle).withColumn("model", F.lit(bundle.model_name))


def forecast_with_fallback(spark: SparkSession, data_dir: str, model_path: str | None = None, as_of=fc.DEFAULT_AS_OF) -> DataFrame:
    """Forecast from each city's current live reading; with calendar, category and colour.

    The bundle published last makes it, or the fallback forecast where there is none.
    """
    from hazecast.plans.features import serving_rows

    path = model_path or latest_model(spark, data_dir)
    bundle = bundles.load(spark, path) if path else None
    current = serving_rows(spark, data_dir)
    if bundle is None:
        predicted, method = fc.heuristic_forecast(current.select("city", "aqi"), as_of), "heuristic"
    else:
        predicted, method = score_current(spark, current, bundle), f"model:{bundle.model_name}"
    return fc.forecast_calendar(predicted, as_of, method=method).select(
        "city", "horizon_hours", "target_time", "day_label", "prediction", "category", "color", "method"
    )
