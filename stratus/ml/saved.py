"""Saved winners: a fitted model together with everything that scoring new rows needs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession

from stratus.ml import models as M
from stratus.ml import training as T
from stratus.ml.clusters import ClusterModel
from stratus.ml.forest import ForestModel

MODELS = {"LinearRegression": LinearRegressionModel, "Ridge": LinearRegressionModel,
          "RandomForest": ForestModel, "GradientBoosting": ForestModel}


@dataclass
class SavedModel:
    """A winner by name, with the preparation of its inputs."""

    name: str
    model: object
    preparation: T.Preparation

    def forecast(self, features: DataFrame) -> DataFrame:
        """Tomorrow's mean temperature of every city in a feature table."""
        return T.forecast(self.preparation, self.model, self.name, features)


def save(saved: SavedModel, path: str) -> None:
    """Write the model, its inputs with fills and scaling, the city codes and the clusters to a new folder."""
    prep = saved.preparation
    spark = prep.codes.sparkSession
    inputs = [(i, c, prep.fills.get(c), prep.scaler.means[c], prep.scaler.stds[c]) for i, c in enumerate(prep.inputs)]
    spark.createDataFrame(inputs, "position int, feature string, fill_value double, mean double, std double").write.parquet(
        f"{path}/inputs")
    prep.codes.write.parquet(f"{path}/city_codes")
    if prep.cluster_model:
        prep.cluster_model.save(f"{path}/clusters")
    if isinstance(saved.model, M.ClusterMeanModel):
        saved.model.kmeans.save(f"{path}/model")
        means = [*saved.model.cluster_means.items(), (None, saved.model.global_mean)]
        spark.createDataFrame(means, "cluster int, mean_target double").write.parquet(f"{path}/cluster_means")
    else:
        saved.model.save(f"{path}/model")
    about = [(saved.name, prep.suite, prep.cluster_model is not None)]
    spark.createDataFrame(about, "name string, suite string, clustered boolean").write.parquet(f"{path}/about")


def load(spark: SparkSession, path: str) -> SavedModel:
    """Read back what ``save`` wrote; nothing of the run that saved it is needed."""
    about = spark.read.parquet(f"{path}/about").first()
    rows = spark.read.parquet(f"{path}/inputs").orderBy("position").collect()
    inputs = [r.feature for r in rows]
    scaler = M.Standardizer(inputs, {r.feature: r.mean for r in rows}, {r.feature: r.std for r in rows})
    fills = {r.feature: r.fill_value for r in rows if r.fill_value is not None}
    clusters = ClusterModel.load(f"{path}/clusters") if about.clustered else None
    prep = T.Preparation(about.suite, inputs, fills, spark.read.parquet(f"{path}/city_codes"), scaler, clusters)
    if about.name in MODELS:
        return SavedModel(about.name, MODELS[about.name].load(f"{path}/model"), prep)
    means = {r.cluster: r.mean_target for r in spark.read.parquet(f"{path}/cluster_means").collect()}
    overall = means.pop(None)
    return SavedModel(about.name, M.ClusterMeanModel(ClusterModel.load(f"{path}/model"), means, overall, T.STD), prep)
