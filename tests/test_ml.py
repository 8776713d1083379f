"""Splits, imputation and models against closed forms and invariants."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import functions as F, types as Ty

from stratus.ml import clusters
from stratus.ml import models as M
from stratus.ml import prepare as P
from stratus.ml import training as T
from stratus.ml.forest import ForestModel, bin_sums, joint_codes, joint_inputs, with_siblings
from stratus.schemas import MODEL_INPUTS, TARGET
from stratus.session import new_run_folder


def synthetic(spark, n=60, p=4, seed=7):
    """Made-up regression rows: y = 3 + X @ w + noise."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, p))
    y = 3.0 + x @ np.arange(1, p + 1) + rng.normal(scale=0.5, size=n)
    rows = [(Vectors.dense(x[i].tolist()), float(y[i])) for i in range(n)]
    schema = Ty.StructType([Ty.StructField("x", VectorUDT()), Ty.StructField(TARGET, Ty.DoubleType())])
    return spark.createDataFrame(rows, schema), x, y


def test_ridge_matches_closed_form(spark):
    df, x, y = synthetic(spark)
    model = M.ridge_regression(df, "x", alpha=1.0).fit(df)
    xc, yc = x - x.mean(axis=0), y - y.mean()
    b = np.linalg.solve(xc.T @ xc + 1.0 * np.eye(x.shape[1]), xc.T @ yc)
    c = y.mean() - x.mean(axis=0) @ b
    assert np.allclose(model.coefficients.toArray(), b, atol=1e-6)
    assert abs(model.intercept - c) < 1e-6


def test_least_squares_residuals_are_orthogonal_to_inputs(spark):
    df, x, y = synthetic(spark, p=3)
    model = M.linear_regression("x").fit(df)
    pred = np.array([r["_pred"] for r in model.transform(df).select("_pred").collect()])
    resid = y - pred
    assert abs(resid.sum()) < 1e-6 and np.allclose(x.T @ resid, 0, atol=1e-6)


def test_cluster_mean_predicts_train_cluster_means(spark):
    df, _, y = synthetic(spark, n=80)
    model = M.fit_cluster_mean(df, "x")
    preds = {round(r["p"], 9) for r in model.transform(df, "p").select("p").collect()}
    k = min(8, max(2, 80 // 10))
    assert len(preds) <= k
    assert preds <= {round(v, 9) for v in model.cluster_means.values()} | {round(model.global_mean, 9)}


def test_clusters_from_many_starts_cost_no_more_passes_and_are_means_of_their_rows(spark, monkeypatch):
    monkeypatch.setattr(clusters, "FIRST_ROWS", 300)  # so that the other rows have to move the centres
    df, x, _ = synthetic(spark, n=3000, p=3)
    df = df.repartition(6).persist()
    df.count()
    jobs = []
    for starts in (1, 10):
        spark.sparkContext.setJobGroup(f"clusters of {starts}", "")
        model = M.kmeans_best_of(df, "x", 4, starts=starts)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"clusters of {starts}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < jobs[1] < 5 * jobs[0]
    found = [(r.x.toArray(), r._cluster) for r in model.transform(df).collect()]
    nearest = ((x[:, None] - model.centres) ** 2).sum(2).argmin(1)
    assert sorted((tuple(v), c) for v, c in found) == sorted((tuple(v), c) for v, c in zip(x, nearest))
    for c, centre in enumerate(model.clusterCenters()):
        assert np.allclose(x[nearest == c].mean(0), centre)
    path = new_run_folder(spark, "test-clusters")
    model.save(path)
    assert np.array_equal(type(model).load(path).centres, model.centres)


def test_rows_between_centres_count_once():
    counts, sums, _ = clusters.nearest_sums(np.array([[0.0], [4.0]]), np.array([[[-1.0]], [[1.0]], [[1.0]]]))
    assert counts.ravel().tolist() == [1, 1, 0] and sums.ravel().tolist() == [0, 4, 0]


def test_small_forest_predicts_within_target_range(spark):
    df, _, y = synthetic(spark, n=80)
    model = M.random_forest("x", num_trees=5, max_depth=4).fit(df)
    preds = [r["_pred"] for r in model.transform(df).select("_pred").collect()]
    assert min(preds) >= y.min() - 1e-9 and max(preds) <= y.max() + 1e-9


def test_forest_reads_the_rows_as_often_for_many_trees_as_for_few(spark):
    df = synthetic(spark, n=1500, p=60)[0].persist()
    df.count()  # else filling the cache counts as a job of the first forest
    jobs = []
    for trees in (2, 60):
        spark.sparkContext.setJobGroup(f"forest of {trees}", "")
        M.random_forest("x", num_trees=trees, max_depth=6).fit(df)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"forest of {trees}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[0] == jobs[1] > 0


def test_inputs_counted_together_give_the_sums_of_each():
    rng = np.random.default_rng(5)
    widths, n = [32, 2, 7, 32, 12, 3], 5000
    bins = [rng.integers(0, k, n).astype(np.uint8) for k in widths]
    groups = joint_inputs(widths)
    assert sorted(i for g in groups for i in g) == list(range(len(widths)))
    assert len(groups) < len(widths) and all(math.prod(widths[i] for i in g) <= 1024 for g in groups)
    codes = [np.ravel_multi_index([bins[i] for i in g], [widths[i] for i in g]) for g in groups]
    rows = np.flatnonzero(rng.random(n) < 0.6)
    slot, w, wy = rng.integers(0, 3, len(rows)), rng.integers(1, 4, len(rows)).astype(float), rng.normal(size=len(rows))
    counts, sums = bin_sums(codes, groups, widths, rows, slot, 3, w, wy)
    for i, b in enumerate(bins):
        for found, weights in ((counts, w), (sums, wy)):
            expected = np.zeros((3, 32))
            np.add.at(expected, (slot, b[rows]), weights)
            assert np.allclose(found[:, i], expected)


def test_siblings_get_what_their_parents_have_beyond_the_counted_nodes():
    rng = np.random.default_rng(8)
    bins, node, y = rng.integers(0, 32, (3, 4000)).astype(np.uint8), rng.integers(4, 8, 4000), rng.normal(size=4000)
    widths, groups = [32] * 3, joint_inputs([32] * 3)

    def sums(of, nodes):
        rows = np.flatnonzero(np.isin(of, nodes))
        return np.array(nodes), *bin_sums(joint_codes(bins, groups, widths), groups, widths, rows, np.searchsorted(nodes, of[rows]), len(nodes), None, y[rows])

    nodes, counts, totals = with_siblings(*sums(node, [5, 6]), *sums(node // 2, [2, 3]))
    _, expected_counts, expected_totals = sums(node, [4, 5, 6, 7])
    assert nodes.tolist() == [4, 5, 6, 7]
    assert np.array_equal(counts, expected_counts) and np.allclose(totals, expected_totals)


def test_boosted_trees_close_in_on_the_targets_and_survive_storage(spark):
    rows = [(Vectors.dense([float(i % 10), float(i % 7), 1.0]), (5.0 if i % 10 > 3 else -5.0) + (i % 7 == 2)) for i in range(700)]
    df = spark.createDataFrame(rows, Ty.StructType([Ty.StructField("x", VectorUDT()), Ty.StructField(TARGET, Ty.DoubleType())])).repartition(3)
    worst = []
    for rounds in (1, 25):
        model = M.gradient_boosting("x", rounds=rounds, max_depth=3).fit(df)
        worst.append(max(abs(r["_pred"] - r[TARGET]) for r in model.transform(df).collect()))
    mean = sum(y for _, y in rows) / len(rows)
    first = max(abs(y - mean) for _, y in rows)
    assert np.allclose(worst, [first * 0.9, first * 0.9**25])  # each round explains a tenth of what is left
    assert model.featureImportances[2] == 0 and math.isclose(sum(model.featureImportances), 1)
    path = new_run_folder(spark, "test-boosting")
    model.save(path)
    assert ForestModel.load(path).transform(df).collect() == model.transform(df).collect()


def test_spread_rows_fill_more_partitions_as_they_grow(spark, monkeypatch):
    monkeypatch.setattr(T, "PARTITION_ROWS", 100)
    held = T.spread(spark.range(0, 5000, 1, 2).toDF("x"))
    sizes = [r["count"] for r in held.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 5000 and max(sizes) <= 150


def test_forest_learns_steps_and_survives_storage(spark):
    rows = [(Vectors.dense([float(i % 10), float(i % 7)]), 5.0 if i % 10 > 3 else -5.0) for i in range(400)]
    df = spark.createDataFrame(rows, Ty.StructType([Ty.StructField("x", VectorUDT()), Ty.StructField(TARGET, Ty.DoubleType())]))
    model = M.random_forest("x", num_trees=5, max_depth=4).fit(df)
    assert all(abs(r["_pred"] - r[TARGET]) < 1e-9 for r in model.transform(df).collect())
    assert np.allclose(model.featureImportances.toArray(), [1, 0])
    path = new_run_folder(spark, "test-forest")
    model.save(path)
    again = type(model).load(path)
    assert again.transform(df).collect() == model.transform(df).collect()


def matrix(spark, dates_per_city: dict[str, list[dt.date]]):
    rows = []
    for city, dates in dates_per_city.items():
        for i, d in enumerate(dates):
            rec = {c: float(i) for c in MODEL_INPUTS}
            rec.update(city=city, country="X", date=d)
            rec[TARGET] = float(i + 1)
            rows.append(rec)
    cols = ["city", "country", "date", *MODEL_INPUTS, TARGET]
    schema = "city string, country string, date date, " + ", ".join(f"{c} double" for c in MODEL_INPUTS + [TARGET])
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema)


def test_main_split_cutoff_uses_row_quantile(spark):
    days = [dt.date(2025, 1, d) for d in range(1, 11)]
    m = matrix(spark, {"A": days, "B": days[:5]})
    dates = sorted(days + days[:5])
    cutoff = dates[int(np.rint(0.8 * (len(dates) - 1)))]
    got = {(r.city, r.date): r.split for r in P.main_split(m).collect()}
    assert all((s == "train") == (d <= cutoff) for (_, d), s in got.items())


def test_fallback_holds_out_last_cities_when_dates_cannot_split(spark):
    day = dt.date(2025, 1, 1)
    m = matrix(spark, {c: [day] for c in ["A", "B", "C", "D", "E", "F", "G", "H", "I", "J"]})
    got = {r.city: r.split for r in P.main_split(m).collect()}
    assert [c for c, s in sorted(got.items()) if s == "test"] == ["I", "J"]


def test_variant_split_needs_more_than_five_dates(spark):
    days = [dt.date(2025, 1, d) for d in range(1, 6)]
    with pytest.raises(ValueError):
        P.variant_split(matrix(spark, {"A": days}))
    days = [dt.date(2025, 1, d) for d in range(1, 11)]
    got = {r.date: r.split for r in P.variant_split(matrix(spark, {"A": days})).collect()}
    assert [d.day for d, s in sorted(got.items()) if s == "test"] == [10]


def test_fill_values_are_train_means_or_zero(spark):
    days = [dt.date(2025, 1, d) for d in range(1, 11)]
    m = matrix(spark, {"A": days}).withColumn("temp_lag7", F.lit(None).cast("double"))
    split = P.main_split(P.with_city_code(m, P.encode_city(m)))
    fills = P.fill_values(split.where(F.col("split") == "train"))
    assert fills["temp_lag7"] == 0.0
    train_vals = [r.avg_temp_c for r in split.where(F.col("split") == "train").collect()]
    assert math.isclose(fills["avg_temp_c"], sum(train_vals) / len(train_vals))
    assert fills["city_encoded"] == 0.0


def test_metrics_with_one_test_row_leave_r2_null(spark):
    rows = [("train", 1.0, 1.5), ("train", 2.0, 2.0), ("test", 3.0, 2.0)]
    df = spark.createDataFrame(rows, f"split string, {TARGET} double, pred_persistence double")
    metrics, best = T.metrics_table(T.evaluate(df, ["Persistence"]))
    row = metrics.collect()[0]
    assert best == "Persistence" and row.r2_test is None
    assert (row.rmse_test, row.mae_test, row.rmse_train) == (1.0, 1.0, round(math.sqrt(0.125), 4))


def test_best_model_ties_go_to_suite_order(spark):
    rows = [("test", 1.0, 2.0, 0.0), ("test", 3.0, 2.0, 4.0), ("train", 1.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, f"split string, {TARGET} double, pred_a double, pred_b double")
    _, best = T.metrics_table(T.evaluate(df, ["A", "B"]))
    assert best == "A"
    _, best = T.metrics_table(T.evaluate(df, ["B", "A"]))
    assert best == "B"


def test_importance_ranks_and_percentages(spark):
    imp = spark.createDataFrame([("a", 3.0), ("b", 1.0), ("c", 0.0)], "feature string, importance double")
    got = {r.feature: (r.rank, r.importance_pct) for r in T.rank_importance(imp).collect()}
    assert got == {"a": (1, 75.0), "b": (2, 25.0), "c": (3, 0.0)}
    zero = spark.createDataFrame([("a", 0.0), ("b", 0.0)], "feature string, importance double")
    assert {r.importance_pct for r in T.rank_importance(zero).collect()} == {0.0}
