"""Training jobs and the model queries over a data folder.

``publish_training`` is the whole training job: fit a suite on a feature
table, publish the prediction, metric, importance, full-prediction and
forecast tables, export them with a one-row summary as CSV, save the winning
model and record the run. Only the training queries train. The serving
queries (leaderboard, timeline, forecast ranking, ...) read what the last
run published, as a dashboard does, and train only where none has.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, functions as F

from stratus.ml import models as M
from stratus.ml import prepare as P
from stratus.ml import saved
from stratus.ml import training as T
from stratus.ml.backtest import walk_forward
from stratus.ml.week import week_forecast as forecast_week
from stratus.operators import serving
from stratus.operators.features import build_features
from stratus.operators.pick import first_per_key
from stratus.plans.jobs import fresh_warehouse
from stratus.plans.layers import Layers
from stratus.plans.sqltext import MATRIX_CTE
from stratus.schemas import CLUSTER, TARGET
from stratus.session import cut_lineage, scratch_root
from stratus.sources.sinks import Warehouse, export_csv

PREDICTIONS = "gold_ml_predictions"
METRICS = "gold_ml_metrics"
IMPORTANCE = "gold_ml_feature_importance"
FULL_PREDICTIONS = "gold_ml_full_predictions"
FORECAST = "gold_ml_forecast"
SUMMARY = "ml_summary"
WEEK = "gold_ml_week_forecast"
RUNS = "ml_runs"


@dataclass
class PublishedRun:
    warehouse: Warehouse
    run_id: str
    best: str


def run_store(warehouse: Warehouse) -> Warehouse:
    """Where the runs of every suite under one warehouse folder are recorded."""
    return replace(warehouse, namespace="training")


def publish_training(features: DataFrame, warehouse: Warehouse, suite: str = T.MAIN,
                     export_dir: str | None = None, sizes: T.FitSizes = T.FitSizes(),
                     registry: Warehouse | None = None) -> PublishedRun:
    """The training job: fit, compare, publish, export, save and record.

    The run's record and its winner go to ``registry``, by default beside the
    tables. Any later application that names the same place finds them.

    Fails when the feature table is empty or has no target, when the split
    leaves train or test empty, or when gaps remain after filling. Inputs
    that the feature table lacks are left out.
    """
    # The feature table is read by every check, the fit and the forecast:
    # materialise it once.
    features = cut_lineage(features)
    if features.isEmpty():
        raise ValueError("the feature table is empty")
    if features.where(F.col(TARGET).isNotNull()).isEmpty():
        raise ValueError("no feature row has a next-day target")
    trained = T.train_suite(features, suite, sizes)
    best, prep = trained.best, trained.data.preparation
    winner = saved.SavedModel(best, trained.models[best], prep)
    spark = features.sparkSession
    importance = spark.createDataFrame(T.importances(winner.model, best, prep.inputs, suite),
                                       "feature string, importance double")
    test_preds = T.test_predictions(trained.scored, trained.model_names, best)
    tables = {
        PREDICTIONS: test_preds,
        METRICS: trained.metrics,
        IMPORTANCE: T.rank_importance(importance),
        FULL_PREDICTIONS: T.full_predictions(trained.scored, best),
        FORECAST: winner.forecast(features),
        SUMMARY: T.summary(trained, test_preds),
    }
    for name, df in tables.items():
        warehouse.replace(df, name)
        if export_dir:
            export_csv(warehouse.read(name), f"{export_dir.rstrip('/')}/{name}")
    run_id = uuid.uuid4().hex
    registry = registry or run_store(warehouse)
    model_path = registry.folder(f"models/{suite}/{run_id}")
    saved.save(winner, model_path)
    registry.append(T.run_record(trained, run_id, datetime.now(timezone.utc), model_path), RUNS)
    return PublishedRun(warehouse, run_id, best)


def newest_runs(registry: Warehouse) -> DataFrame:
    """The last recorded run of each suite."""
    return first_per_key(registry.read(RUNS), ["suite"], ["run_at", "run_id"], descending=True)


def last_model(registry: Warehouse, suite: str = T.MAIN) -> saved.SavedModel:
    """The winner that a suite's last recorded run saved, read from storage alone."""
    runs = newest_runs(registry).where(F.col("suite") == suite).first() if registry.exists(RUNS) else None
    if runs is None:
        raise ValueError(f"no {suite} training run was saved in {registry.folder('')}")
    return saved.load(registry.spark, runs["model_path"])


# ---- whole jobs -------------------------------------------------------------

def _data_name(data_dir: str) -> str:
    return hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:12]


def training_warehouse(spark: SparkSession, data_dir: str, suite: str = T.MAIN) -> Warehouse:
    """Where this application publishes the training tables of a data folder, a namespace for each suite."""
    return Warehouse(spark, f"{scratch_root(spark)}/{spark.sparkContext.applicationId}/{_data_name(data_dir)}", suite)


def run_registry(spark: SparkSession, data_dir: str) -> Warehouse:
    """Where every application records its runs over a data folder and saves their winners."""
    return Warehouse(spark, f"{scratch_root(spark)}/training-runs", _data_name(data_dir))


def _train(spark: SparkSession, data_dir: str, suite: str, sizes: T.FitSizes) -> Warehouse:
    wh = training_warehouse(spark, data_dir, suite)
    publish_training(Layers(spark, data_dir).features_history, wh, suite, f"{wh.root}/exports/{suite}", sizes,
                     run_registry(spark, data_dir))
    return wh


def _published(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table that the last main run of a data folder published; trains only where there is none."""
    wh = training_warehouse(spark, data_dir)
    return (wh if wh.exists(name) else _train(spark, data_dir, T.MAIN, T.FitSizes())).read(name)


def train_main(spark: SparkSession, data_dir: str, sizes: T.FitSizes = T.FitSizes()) -> DataFrame:
    """Main-suite training job; returns its metrics table."""
    return _train(spark, data_dir, T.MAIN, sizes).read(METRICS)


def train_variant(spark: SparkSession, data_dir: str, sizes: T.FitSizes = T.FitSizes()) -> DataFrame:
    """Second-suite training job; returns its metrics table."""
    return _train(spark, data_dir, T.VARIANT, sizes).read(METRICS)


def train_partial_inputs(spark: SparkSession, data_dir: str, absent: Sequence[str] = ("avg_pressure_hpa", "avg_uv_index"),
                         sizes: T.FitSizes = T.FitSizes()) -> DataFrame:
    """Main-suite training on a feature table without some inputs; returns those used, with position and importance."""
    wh = fresh_warehouse(spark)
    run = publish_training(Layers(spark, data_dir).features_history.drop(*absent), wh, T.MAIN, f"{wh.root}/exports", sizes)
    inputs = last_model(run_store(run.warehouse)).preparation.inputs
    position = F.array_position(F.lit(inputs), F.col("feature")).cast("int").alias("position")
    return wh.read(IMPORTANCE).select("feature", position, "importance", "rank", "importance_pct")


def record_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The record of every training run over a data folder, of both suites."""
    _published(spark, data_dir, METRICS)
    return run_registry(spark, data_dir).read(RUNS)


def run_comparison(spark: SparkSession, data_dir: str, sizes: T.FitSizes = T.FitSizes()) -> DataFrame:
    """The last run of each suite side by side, one row per model; a suite without a run is trained."""
    for suite in (T.MAIN, T.VARIANT):
        if not training_warehouse(spark, data_dir, suite).exists(METRICS):
            _train(spark, data_dir, suite, sizes)
    runs = T.compare_runs(newest_runs(run_registry(spark, data_dir)))
    return runs.select("suite", "model", "n_features", "train_rows", "test_rows", "split_date", "n_cities",
                       *T.METRIC_COLUMNS, "is_best")


def saved_model_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tomorrow's temperature of every city from its current features, by the model that the last main run saved.

    That run may be another application's. Fails if there was none.
    """
    model = last_model(run_registry(spark, data_dir))
    return model.forecast(cut_lineage(Layers(spark, data_dir).features_history))


def week_forecast(spark: SparkSession, data_dir: str, sizes: T.FitSizes = T.FitSizes()) -> DataFrame:
    """Forecast every city's next seven days, replace the stored table and export it as CSV.

    Uses the winner of the second suite's last run, which is trained if there was none.
    """
    wh = training_warehouse(spark, data_dir, T.VARIANT)
    if not wh.exists(METRICS):
        _train(spark, data_dir, T.VARIANT, sizes)
    model = last_model(run_registry(spark, data_dir), T.VARIANT)
    wh.replace(forecast_week(cut_lineage(Layers(spark, data_dir).features_history), model), WEEK)
    export_csv(wh.read(WEEK), f"{wh.root}/exports/{T.VARIANT}/{WEEK}")
    return wh.read(WEEK)


# ---- published tables and the views over them -------------------------------

def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _published(spark, data_dir, IMPORTANCE)


def full_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _published(spark, data_dir, FULL_PREDICTIONS)


def test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _published(spark, data_dir, PREDICTIONS)


def next_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return _published(spark, data_dir, FORECAST)


def training_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _published(spark, data_dir, SUMMARY)


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.model_leaderboard(_published(spark, data_dir, METRICS))


def prediction_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.prediction_timeline(_published(spark, data_dir, FULL_PREDICTIONS))


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.top_features(_published(spark, data_dir, IMPORTANCE), 15)


def forecast_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.forecast_ranking(_published(spark, data_dir, FORECAST))


def city_predictions(spark: SparkSession, data_dir: str, city: str | None = None) -> DataFrame:
    """One city's test predictions; by default the first city in code-point order."""
    preds = _published(spark, data_dir, PREDICTIONS)
    if city is None:
        city = preds.agg(F.min("city")).first()[0]
    return serving.city_predictions(preds, city)


# ---- building blocks on the fresh daily summaries ----------------------------

def _matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled matrix, materialised once: splits read it several times."""
    return cut_lineage(P.training_matrix(Layers(spark, data_dir).features_fresh))


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled feature rows with the 32 model inputs."""
    return _matrix(spark, data_dir)


TRAINING_MATRIX_SQL = f"WITH {MATRIX_CTE} SELECT * FROM tm"


def encode_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric code of each labelled city."""
    return P.encode_city(_matrix(spark, data_dir))


def main_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.main_split(_matrix(spark, data_dir)).select("city", "date", P.SPLIT)


def fallback_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.fallback_split(_matrix(spark, data_dir)).select("city", "date", P.SPLIT)


def variant_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.variant_split(_matrix(spark, data_dir)).select("city", "date", P.SPLIT)


_CODES = """,
codes AS (SELECT city, CAST(row_number() OVER (ORDER BY city) - 1 AS INTEGER) AS city_encoded
          FROM (SELECT DISTINCT city FROM tm))"""
ENCODE_CITY_SQL = f"WITH {MATRIX_CTE}{_CODES} SELECT * FROM codes"
MAIN_SPLIT_SQL = f"WITH {MATRIX_CTE} SELECT city, date, split FROM tm_split"
FALLBACK_SPLIT_SQL = f"WITH {MATRIX_CTE} SELECT city, date, split FROM tm_fallback"
VARIANT_SPLIT_SQL = f"""WITH {MATRIX_CTE},
vd AS (SELECT date, row_number() OVER (ORDER BY date) - 1 AS i FROM (SELECT DISTINCT date FROM tm)),
vcut AS (SELECT date AS cutoff FROM vd WHERE i = (SELECT CAST(floor(0.8 * count(*)) AS BIGINT) FROM vd))
SELECT city, date, CASE WHEN date <= (SELECT cutoff FROM vcut) THEN 'train' ELSE 'test' END AS split FROM tm"""
_FILL_PARTS = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, {i + 1} AS position, coalesce(avg(CAST({c} AS DOUBLE)), 0.0) AS fill_value FROM tr"
    for i, c in enumerate(P.FILLED_INPUTS))
IMPUTE_MEANS_SQL = f"""WITH {MATRIX_CTE}{_CODES},
tr AS (SELECT s.*, c.city_encoded FROM tm_split s JOIN codes c USING (city) WHERE split = 'train')
SELECT feature, CAST(position AS INTEGER) AS position, fill_value FROM ({_FILL_PARTS})"""
_ERR = "(avg_temp_c - target_next_temp)"
EVALUATE_MODELS_SQL = f"""WITH {MATRIX_CTE},
m AS (SELECT sqrt(avg(CASE WHEN split = 'train' THEN {_ERR} * {_ERR} END)) AS rmse_train,
             sqrt(avg(CASE WHEN split = 'test' THEN {_ERR} * {_ERR} END)) AS rmse_test,
             avg(CASE WHEN split = 'test' THEN abs({_ERR}) END) AS mae_test,
             sum(CASE WHEN split = 'test' THEN {_ERR} * {_ERR} END) AS sse,
             count(CASE WHEN split = 'test' THEN 1 END) AS n_test,
             var_pop(CASE WHEN split = 'test' THEN target_next_temp END) AS var_test
      FROM tm_split)
SELECT 'Persistence' AS model, round_even(rmse_train, 4) AS rmse_train, round_even(rmse_test, 4) AS rmse_test,
       round_even(mae_test, 4) AS mae_test,
       CASE WHEN n_test < 2 THEN NULL WHEN var_test = 0 THEN CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END
            ELSE round_even(1 - sse / (var_test * n_test), 4) END AS r2_test
FROM m"""


def _coded_split(matrix: DataFrame) -> DataFrame:
    return P.main_split(P.with_city_code(matrix, P.encode_city(matrix)))


def impute_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training mean of each of the 33 inputs (0 when it has no value)."""
    split = _coded_split(_matrix(spark, data_dir))
    return P.fill_table(split.where(F.col(P.SPLIT) == P.TRAIN))


def cluster_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest k-means cluster of every labelled row."""
    rows = T.prepare(Layers(spark, data_dir).features_fresh, T.MAIN).rows
    return rows.select("city", "date", F.col(CLUSTER).cast("int"))


def _fit_one(spark: SparkSession, data_dir: str, suite: str, name: str) -> DataFrame:
    data = T.prepare(Layers(spark, data_dir).features_fresh, suite)
    model = T.fit_model(data, name)
    return M.predict(model, data.test, "prediction").select("city", "date", TARGET, "prediction")


def fit_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_one(spark, data_dir, T.MAIN, "LinearRegression")


def fit_cluster_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_one(spark, data_dir, T.MAIN, "KMeans")


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_one(spark, data_dir, T.MAIN, "RandomForest")


def fit_gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_one(spark, data_dir, T.VARIANT, "GradientBoosting")


def fit_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_one(spark, data_dir, T.VARIANT, "Ridge")


def evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suite metrics of the persistence predictor (tomorrow equals today)."""
    split = P.main_split(_matrix(spark, data_dir)).withColumn(T.pred_col("Persistence"), F.col("avg_temp_c"))
    metrics, _ = T.metrics_table(T.evaluate(split, ["Persistence"]))
    return metrics.drop("is_best")


def stage_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the stages training depends on, and gaps left after filling.

    Stops with an error at the first stage that fails.
    """
    layers = Layers(spark, data_dir)
    rows = []

    def check(stage: str, df: DataFrame) -> None:
        n = df.count()
        if n == 0:
            raise ValueError(f"stage {stage} has no rows")
        rows.append((stage, n, True))

    check("silver", layers.silver)
    daily = cut_lineage(layers.daily_fresh)  # later stages start from it, not from the readings
    check("daily", daily)
    matrix = cut_lineage(P.training_matrix(build_features(daily)))
    check("labelled", matrix)
    split = _coded_split(matrix)
    check("train", split.where(F.col(P.SPLIT) == P.TRAIN))
    check("test", split.where(F.col(P.SPLIT) == P.TEST))
    filled = P.apply_fill(split, P.fill_values(split.where(F.col(P.SPLIT) == P.TRAIN)))
    gaps = sum(F.when(F.col(c).isNull(), 1).otherwise(0) for c in P.FILLED_INPUTS)
    n_gaps = filled.agg(F.sum(gaps)).first()[0] or 0
    if n_gaps:
        raise ValueError(f"{n_gaps} gaps remain among model inputs after filling")
    rows.append(("imputed_nulls", n_gaps, n_gaps == 0))
    return spark.createDataFrame(rows, "stage string, rows bigint, ok boolean")


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the next-day forecast in every month, by a model that knew only what came before it."""
    return walk_forward(Layers(spark, data_dir).features_history)
