"""Estimators for next-day temperature: scaling, clustering and the model suites.

Everything fits on distributed DataFrames, trees and clusters with their
own learners and the rest with ``pyspark.ml``; only model parameters (coefficients, centres,
per-cluster means, splits) reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, functions as F

from stratus.ml.boosting import Boosting
from stratus.ml.clusters import ClusterModel, fit_clusters
from stratus.ml.forest import Forest
from stratus.schemas import TARGET

SEED = 42


def assemble(df: DataFrame, inputs: list[str], out: str) -> DataFrame:
    """Pack numeric columns into one vector column (inputs must be filled)."""
    return VectorAssembler(inputCols=inputs, outputCol=out, handleInvalid="error").transform(df)


@dataclass
class Standardizer:
    """Centre on the training mean and divide by the population std.

    A constant column (std 0) becomes 0. Fitted with one aggregate over the
    training rows; applied as plain column arithmetic.
    """

    inputs: list[str]
    means: dict[str, float] = field(default_factory=dict)
    stds: dict[str, float] = field(default_factory=dict)

    @classmethod
    def fit(cls, train: DataFrame, inputs: list[str]) -> "Standardizer":
        aggs = []
        for c in inputs:
            aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
        row = train.agg(*aggs).first()
        means = {c: float(row[f"m_{c}"] or 0.0) for c in inputs}
        stds = {c: float(row[f"s_{c}"] or 0.0) for c in inputs}
        return cls(inputs, means, stds)

    def scaled(self, c: str) -> Column:
        s = self.stds[c]
        if s == 0.0:
            return F.lit(0.0)
        return (F.col(c).cast("double") - F.lit(self.means[c])) / F.lit(s)

    def transform(self, df: DataFrame, out: str) -> DataFrame:
        tmp = [f"_z{i}" for i in range(len(self.inputs))]
        scaled = df.select("*", *[self.scaled(c).alias(t) for c, t in zip(self.inputs, tmp)])
        return assemble(scaled, tmp, out).drop(*tmp)


def kmeans_best_of(train: DataFrame, features: str, k: int, starts: int = 10, seed: int = SEED,
                   max_iter: int = 300) -> ClusterModel:
    """k-means with several seeded starts, keeping the lowest within-cluster cost.

    Centres move until they stop, so each final centre is the mean of the
    training rows assigned to it. One pass over the rows serves all starts;
    ties in cost go to the lower seed.
    """
    return fit_clusters(train, features, k, starts, seed, max_iter)


def assign_clusters(model: ClusterModel | None, df: DataFrame, features: str, out: str) -> DataFrame:
    """Nearest-centre index of each row; a single-cluster model labels all 0."""
    if model is None:
        return df.withColumn(out, F.lit(0))
    return model.transform(df).withColumnRenamed("_cluster", out).withColumn(out, F.col(out).cast("int"))


@dataclass
class ClusterMeanModel:
    """Predicts the mean training target of a row's nearest k-means cluster."""

    kmeans: ClusterModel
    cluster_means: dict[int, float]
    global_mean: float
    features: str

    def transform(self, df: DataFrame, out: str) -> DataFrame:
        pairs = []
        for cluster, mean in self.cluster_means.items():
            pairs += [F.lit(int(cluster)), F.lit(float(mean))]
        lookup = F.create_map(*pairs) if pairs else F.create_map().cast("map<int,double>")
        scored = self.kmeans.transform(df)
        pred = F.coalesce(F.try_element_at(lookup, F.col("_cluster")), F.lit(self.global_mean))
        return scored.withColumn(out, pred).drop("_cluster")


def fit_cluster_mean(train: DataFrame, features: str, label: str = TARGET, seed: int = SEED) -> ClusterMeanModel:
    """k-means with k = min(8, max(2, n // 10)) on standardised inputs.

    A cluster without training rows predicts the mean target of all
    training rows. The per-cluster means are at most k numbers.
    """
    n = train.count()
    k = min(8, max(2, n // 10))
    km = kmeans_best_of(train, features, k, starts=1, seed=seed)
    means = km.transform(train).groupBy("_cluster").agg(F.avg(label).alias("m")).collect()
    global_mean = train.agg(F.avg(label)).first()[0]
    return ClusterMeanModel(km, {r["_cluster"]: r["m"] for r in means}, float(global_mean), features)


def linear_regression(features: str, label: str = TARGET) -> LinearRegression:
    """Least squares with an intercept and no penalty on pre-scaled inputs.

    The normal-equation solver falls back to a quasi-Newton solver started
    at zero when the inputs are collinear, which lands on the smallest
    coefficients among equally good fits.
    """
    return LinearRegression(featuresCol=features, labelCol=label, predictionCol="_pred",
                            regParam=0.0, elasticNetParam=0.0, standardization=False,
                            fitIntercept=True, solver="auto", maxIter=1000, tol=1e-10)


def ridge_regression(train: DataFrame, features: str, alpha: float = 1.0,
                     label: str = TARGET) -> LinearRegression:
    """L2 regression minimising sum((y - c - x.b)^2) + alpha * |b|^2.

    Spark's normal-equation solver minimises (1/2n) * sum of squares plus
    (lambda / sigma_y / 2) * |b|^2, with sigma_y the population std of the
    label, so lambda = alpha * sigma_y / n gives the same optimum.
    """
    row = train.agg(F.count(F.lit(1)).alias("n"), F.stddev_pop(label).alias("s")).first()
    n, sigma = row["n"], float(row["s"] or 0.0)
    reg = alpha * sigma / n if n else 0.0
    return LinearRegression(featuresCol=features, labelCol=label, predictionCol="_pred",
                            regParam=reg, elasticNetParam=0.0, standardization=False,
                            fitIntercept=True, solver="normal")


def random_forest(features: str, label: str = TARGET, num_trees: int = 200, max_depth: int = 10,
                  seed: int = SEED) -> Forest:
    """200 bootstrapped regression trees, depth at most 10, 2 rows a leaf, all inputs per split."""
    return Forest(features, label, num_trees, max_depth, least_rows=2, seed=seed)


def gradient_boosting(features: str, label: str = TARGET, rounds: int = 150, max_depth: int = 5,
                      seed: int = SEED) -> Boosting:
    """Squared-loss boosting: 150 rounds, depth 5, rate 0.1, 80% row samples."""
    return Boosting(features, label, rounds, max_depth, rate=0.1, share=0.8, seed=seed)


def predict(model, df: DataFrame, out: str) -> DataFrame:
    """Score with a fitted Spark model into column ``out``."""
    if isinstance(model, ClusterMeanModel):
        return model.transform(df, out)
    return model.transform(df).withColumnRenamed("_pred", out)
