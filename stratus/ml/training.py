"""Training suites: prepare the matrix, fit the models, score, compare and report.

Two suites exist. The main suite splits by the 80th row percentile of
dates, adds a k-means cluster label as a 34th input, and fits linear
regression, a cluster-mean regressor and a random forest. The variant suite
splits at a distinct-date cutoff and fits a random forest, gradient-boosted
trees and ridge regression on 33 inputs.
"""

from __future__ import annotations

import datetime as dt
import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window, functions as F

from stratus.functions.indices import numpy_round, prediction_errors
from stratus.ml import models as M
from stratus.ml import prepare as P
from stratus.ml.clusters import ClusterModel
from stratus.operators.features import latest_rows
from stratus.schemas import CLUSTER, TARGET
from stratus.session import cut_lineage

MAIN, VARIANT = "main", "variant"
MAIN_MODELS = ["LinearRegression", "KMeans", "RandomForest"]
VARIANT_MODELS = ["RandomForest", "GradientBoosting", "Ridge"]
TREE_MODELS = {"RandomForest", "GradientBoosting"}
RAW, STD = "x_raw", "x_std"
PARTITION_ROWS = 100_000  # with both vectors of inputs, below 100 MB


def pred_col(model_name: str) -> str:
    return f"pred_{model_name.lower()}"


@dataclass(frozen=True)
class FitSizes:
    """How large the models grow and how many k-means starts compete."""

    forest_trees: int = 200
    boosting_rounds: int = 150
    cluster_starts: int = 10


@dataclass
class Preparation:
    """What turns feature rows into model inputs: fitted on the training rows, applied to any."""

    suite: str
    inputs: list[str]
    fills: dict[str, float]
    codes: DataFrame
    scaler: M.Standardizer
    cluster_model: ClusterModel | None = None

    def vectors(self, df: DataFrame) -> DataFrame:
        """Code, fill, cluster and vectorise rows shaped like the feature table."""
        filled = P.apply_fill(P.with_city_code(df, self.codes), self.fills)
        if self.suite == MAIN:
            filled = with_cluster(filled, list(self.fills), self.cluster_model)
        return self.scaler.transform(M.assemble(filled, self.inputs, RAW), STD)


def with_cluster(filled: DataFrame, inputs: list[str], model: ClusterModel | None) -> DataFrame:
    return M.assign_clusters(model, M.assemble(filled, inputs, "_filled"), "_filled", CLUSTER).drop("_filled")


@dataclass
class SuiteData:
    """Labelled rows ready for fitting, the date that splits them and how they were prepared."""

    preparation: Preparation
    rows: DataFrame
    cutoff: dt.date

    @property
    def train(self) -> DataFrame:
        return self.rows.where(F.col(P.SPLIT) == P.TRAIN)

    @property
    def test(self) -> DataFrame:
        return self.rows.where(F.col(P.SPLIT) == P.TEST)


def cluster_k(n_train: int) -> int:
    return min(5, n_train)


def spread(df: DataFrame) -> DataFrame:
    """Checkpoint rows over at least one partition per core, and so many that none holds much more than ``PARTITION_ROWS``."""
    held = cut_lineage(df)
    wanted = max(df.sparkSession.sparkContext.defaultParallelism, -(-held.count() // PARTITION_ROWS))
    partitions = held.select(F.spark_partition_id()).distinct().count()
    return held if partitions >= wanted else cut_lineage(held.repartition(wanted))


def prepare(features: DataFrame, suite: str = MAIN, cluster_starts: int = 10) -> SuiteData:
    """Labelled matrix with city codes, split, training-mean fills and vectors.

    Inputs that the feature table lacks are left out; one that holds only
    NULL stays. The prepared rows are checkpointed: every model and metric
    reads them several times, and the checkpoint keeps the feature windows
    from being recomputed or lost with an executor.
    """
    matrix = cut_lineage(P.training_matrix(features))
    codes = cut_lineage(P.encode_city(matrix))
    coded = P.with_city_code(matrix, codes)
    cutoff = P.main_cutoff(matrix) if suite == MAIN else P.variant_cutoff(matrix)
    split = spread(P.main_split(coded, cutoff) if suite == MAIN else P.variant_split(coded, cutoff))
    train = split.where(F.col(P.SPLIT) == P.TRAIN)
    if train.isEmpty() or split.where(F.col(P.SPLIT) == P.TEST).isEmpty():
        raise ValueError("the split leaves train or test empty")
    inputs = P.filled_inputs(matrix)
    fills = P.fill_values(train, inputs)
    filled = P.apply_fill(split, fills)
    cluster_model = None
    if suite == MAIN:
        points = M.assemble(filled.where(F.col(P.SPLIT) == P.TRAIN), inputs, "_filled")
        k = cluster_k(points.count())
        if k >= 2:
            cluster_model = M.kmeans_best_of(points, "_filled", k, starts=cluster_starts)
        filled = with_cluster(filled, inputs, cluster_model)
        inputs = inputs + [CLUSTER]
    scaler = M.Standardizer.fit(filled.where(F.col(P.SPLIT) == P.TRAIN), inputs)
    rows = cut_lineage(scaler.transform(M.assemble(filled, inputs, RAW), STD)).persist()
    return SuiteData(Preparation(suite, inputs, fills, codes, scaler, cluster_model), rows, cutoff)


def fit_model(data: SuiteData, name: str, sizes: FitSizes = FitSizes()):
    """Fit one named model of a suite on the training rows."""
    train = data.train
    if name == "LinearRegression":
        return M.linear_regression(STD).fit(train)
    if name == "KMeans":
        return M.fit_cluster_mean(train, STD)
    if name == "RandomForest":
        return M.random_forest(RAW, num_trees=sizes.forest_trees).fit(train)
    if name == "GradientBoosting":
        return M.gradient_boosting(RAW, rounds=sizes.boosting_rounds).fit(train)
    if name == "Ridge":
        return M.ridge_regression(train, STD).fit(train)
    raise ValueError(f"unknown model {name}")


def score(models: dict, df: DataFrame) -> DataFrame:
    """Add ``pred_<model>`` for every model by chained transforms (no joins)."""
    out = df
    for name, model in models.items():
        out = M.predict(model, out, pred_col(name))
    return out


def evaluate(scored: DataFrame, model_names: list[str]) -> DataFrame:
    """Train RMSE and test RMSE, MAE and R^2 per model, unrounded, in one pass.

    Predictions are unpivoted to (model, prediction) so one grouped
    aggregate scores every model. R^2 is NULL with a single test row; with
    no spread in the test targets it is 1 for perfect predictions, else 0.
    """
    long = scored.select(P.SPLIT, TARGET, *[F.col(pred_col(m)) for m in model_names]).unpivot(
        [P.SPLIT, TARGET], [pred_col(m) for m in model_names], "pred_name", "pred")
    err = F.col("pred") - F.col(TARGET)
    is_train, is_test = F.col(P.SPLIT) == P.TRAIN, F.col(P.SPLIT) == P.TEST
    agg = long.groupBy("pred_name").agg(
        F.sqrt(F.avg(F.when(is_train, err * err))).alias("rmse_train"),
        F.sqrt(F.avg(F.when(is_test, err * err))).alias("rmse_test"),
        F.avg(F.when(is_test, F.abs(err))).alias("mae_test"),
        F.sum(F.when(is_test, err * err)).alias("sse"),
        F.count(F.when(is_test, 1)).alias("n_test"),
        F.var_pop(F.when(is_test, F.col(TARGET))).alias("var_test"),
    )
    r2 = (F.when(F.col("n_test") < 2, F.lit(None).cast("double"))
          .when(F.col("var_test") == 0, F.when(F.col("sse") == 0, 1.0).otherwise(0.0))
          .otherwise(1 - F.col("sse") / (F.col("var_test") * F.col("n_test"))))
    names = F.create_map(*[x for m in model_names for x in (F.lit(pred_col(m)), F.lit(m))])
    order = F.create_map(*[x for i, m in enumerate(model_names) for x in (F.lit(pred_col(m)), F.lit(i))])
    return agg.select(names[F.col("pred_name")].alias("model"), order[F.col("pred_name")].alias("position"),
                      "rmse_train", "rmse_test", "mae_test", r2.alias("r2_test"))


def metrics_table(raw_metrics: DataFrame) -> tuple[DataFrame, str]:
    """Rounded metrics with ``is_best``: lowest unrounded test RMSE, ties to suite order.

    Returns the table and the winner's name (one row per model reaches the
    driver to pick it).
    """
    rows = raw_metrics.select("model", "position", "rmse_test").collect()
    ranked = sorted(rows, key=lambda r: (float("inf") if r["rmse_test"] is None else r["rmse_test"],
                                         r["position"]))
    best = ranked[0]["model"]
    table = raw_metrics.orderBy("position").select(
        "model", *[numpy_round(F.col(c), 4).alias(c) for c in ("rmse_train", "rmse_test", "mae_test", "r2_test")],
        (F.col("model") == F.lit(best)).alias("is_best"))
    return table, best


def importances(model, name: str, inputs: list[str], suite: str) -> list[tuple[str, float]]:
    """Per-input importance of a fitted model.

    Trees give impurity importances; linear models the absolute
    coefficients on standardised inputs; any other model a uniform share in
    the main suite and 0 in the variant suite. A length mismatch also
    falls back to uniform.
    """
    n = len(inputs)
    values = None
    if name in ("RandomForest", "GradientBoosting"):
        values = list(model.featureImportances.toArray())
    elif name in ("LinearRegression", "Ridge"):
        values = [abs(v) for v in model.coefficients.toArray()]
    if values is None:
        values = [1.0 / n] * n if suite == MAIN else [0.0] * n
    if len(values) != n:
        values = [1.0 / n] * n
    return list(zip(inputs, [float(v) for v in values]))


def rank_importance(imp: DataFrame) -> DataFrame:
    """Rank 1..n by descending importance and each input's percent of the total.

    The windows run over one row per model input.
    """
    total = F.sum("importance").over(Window.partitionBy())
    pct = F.when(total == 0, F.lit(0.0)).otherwise(numpy_round(F.lit(100.0) * F.col("importance") / total, 2))
    rank = F.row_number().over(Window.orderBy(F.desc("importance"), "feature")).cast("int")
    return imp.select("feature", "importance", rank.alias("rank"), pct.alias("importance_pct"))


def test_predictions(scored: DataFrame, model_names: list[str], best: str) -> DataFrame:
    """Every model's test prediction side by side, with the best model's error."""
    test = scored.where(F.col(P.SPLIT) == P.TEST)
    errs = prediction_errors(F.col(pred_col(best)), F.col(TARGET))
    return test.select("city", "country", "date", "avg_temp_c", TARGET,
                       *[F.col(pred_col(m)) for m in model_names],
                       F.col(pred_col(best)).alias("pred_best"), F.lit(best).alias("model_name"),
                       *[c.alias(n) for n, c in errs.items()])


def full_predictions(scored: DataFrame, best: str) -> DataFrame:
    """The best model's rounded prediction for every labelled row, with split and error."""
    predicted = numpy_round(F.col(pred_col(best)), 2)
    return scored.select("city", "country", "date", "avg_temp_c", TARGET,
                         predicted.alias("predicted_temp"), P.SPLIT,
                         numpy_round(predicted - F.col(TARGET), 2).alias("prediction_error"))


def forecast(preparation: Preparation, model, best: str, features: DataFrame) -> DataFrame:
    """Tomorrow's mean temperature per city from its latest feature row.

    Cities without labelled rows get the training mean as their code, like
    any other gap, and still receive a forecast. A reported column that the
    feature table lacks is NULL.
    """
    def reported(name: str, dtype: str) -> Column:
        return (F.col(name) if name in features.columns else F.lit(None)).cast(dtype).alias(name)

    # Filling replaces gaps among the inputs, so the reported values are set aside first.
    shown = F.struct(*[reported(c, "double") for c in ("avg_temp_c", "avg_humidity", "avg_wind_speed_kmh", "comfort_score")],
                     reported("weather_severity", "int"))
    scored = M.predict(model, preparation.vectors(latest_rows(features).withColumn("_shown", shown)), "_forecast")
    return scored.select("city", "country", "date", "_shown.*",
                         numpy_round(F.col("_forecast"), 2).alias("forecast_temp_next_day"),
                         F.date_add("date", 1).alias("forecast_date"), F.lit(best).alias("model_name"))


@dataclass
class TrainedSuite:
    data: SuiteData
    models: dict
    scored: DataFrame
    metrics: DataFrame
    best: str
    params: dict

    @property
    def model_names(self) -> list[str]:
        return list(self.models)


def train_suite(features: DataFrame, suite: str = MAIN, sizes: FitSizes = FitSizes()) -> TrainedSuite:
    """Prepare, fit every model of the suite, score all rows and compare."""
    data = prepare(features, suite, cluster_starts=sizes.cluster_starts)
    names = MAIN_MODELS if suite == MAIN else VARIANT_MODELS
    # Tree learners hold split statistics in memory, so they run one after the
    # other; the light fits run beside them.
    groups = [[n for n in names if n in TREE_MODELS], [n for n in names if n not in TREE_MODELS]]
    with ThreadPoolExecutor(max_workers=len(groups)) as pool:
        fits = pool.map(lambda group: [(n, fit_model(data, n, sizes)) for n in group], groups)
        found = dict(fit for group in fits for fit in group)
    fitted = {n: found[n] for n in names}
    scored = cut_lineage(score(fitted, data.rows))
    metrics, best = metrics_table(evaluate(scored, names))
    counts = scored.agg(
        F.count(F.when(F.col(P.SPLIT) == P.TRAIN, 1)).alias("train_rows"),
        F.count(F.when(F.col(P.SPLIT) == P.TEST, 1)).alias("test_rows"),
        F.countDistinct("city").alias("n_cities")).first().asDict()
    params = asdict(sizes) | counts | {"n_features": len(data.preparation.fills), "split_date": str(data.cutoff),
                                       "seed": M.SEED}
    return TrainedSuite(data, fitted, scored, metrics, best, params)


def summary(trained: TrainedSuite, test_preds: DataFrame) -> DataFrame:
    """One row: winner, its test metrics, sizes and within-1/2 degree shares."""
    sizes = [F.lit(trained.params[c]).cast("bigint").alias(c)
             for c in ("n_features", "train_rows", "test_rows", "n_cities")]
    within = test_preds.agg(numpy_round(F.lit(100.0) * F.avg("within_1deg"), 1).alias("within_1deg_pct"),
                            numpy_round(F.lit(100.0) * F.avg("within_2deg"), 1).alias("within_2deg_pct"))
    best = trained.metrics.where("is_best").select(F.col("model").alias("best_model"), "rmse_test", "mae_test",
                                                   "r2_test", *sizes)
    return best.join(F.broadcast(within))


METRIC_COLUMNS = ["rmse_train", "rmse_test", "mae_test", "r2_test"]


def run_record(trained: TrainedSuite, run_id: str, run_at: dt.datetime, model_path: str) -> DataFrame:
    """One row describing a run: parameters, per-model metrics, winner and model path."""
    metrics = {r["model"]: {k: r[k] for k in METRIC_COLUMNS} for r in trained.metrics.collect()}
    row = (run_id, run_at, trained.data.preparation.suite, json.dumps(trained.params, sort_keys=True),
           json.dumps(metrics, sort_keys=True), trained.best, model_path)
    schema = ("run_id string, run_at timestamp, suite string, params string, metrics string, "
              "best_model string, model_path string")
    return trained.scored.sparkSession.createDataFrame([row], schema)


def compare_runs(runs: DataFrame) -> DataFrame:
    """One row per recorded run and model: the run's sizes and split date, the model's metrics, and who won."""
    params = F.from_json("params", "n_features bigint, train_rows bigint, test_rows bigint, split_date date, n_cities bigint")
    metrics = F.from_json("metrics", f"map<string, struct<{', '.join(f'{c}: double' for c in METRIC_COLUMNS)}>>")
    return (runs.select("run_id", "run_at", "suite", "best_model", params.alias("p"), F.explode(metrics).alias("model", "m"))
            .select("run_id", "run_at", "suite", "model", "p.*", "m.*", (F.col("model") == F.col("best_model")).alias("is_best")))
