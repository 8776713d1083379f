"""The training jobs end to end, on a small feature table with few trees and rounds."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratus.ml import training as T
from stratus.operators import features, serving
from stratus.plans import training
from stratus.schemas import DAILY_COLUMNS, TARGET
from stratus.session import new_run_folder
from stratus.sources.sinks import Warehouse

SMALL = T.FitSizes(forest_trees=4, boosting_rounds=3, cluster_starts=2)
MODELS = {T.MAIN: T.MAIN_MODELS, T.VARIANT: T.VARIANT_MODELS}


@pytest.fixture(scope="module")
def feature_table(spark):
    """Daily rows made up for this test: three cities of 40 days, and one seen on a single day."""
    rng = np.random.default_rng(3)
    days = [(c, i) for c in ("Aa", "Bb", "Cc") for i in range(40)] + [("Lone", 39)]
    rows = []
    for city, i in days:
        row = {c: float(rng.normal(10, 3)) for c in DAILY_COLUMNS}
        row |= {"city": city, "country": "X", "date": dt.date(2025, 3, 1) + dt.timedelta(i), "sample_count": 4}
        rows.append(tuple(row[c] for c in DAILY_COLUMNS))
    kinds = {"city": "string", "country": "string", "date": "date", "sample_count": "bigint"}
    daily = spark.createDataFrame(rows, ", ".join(f"{c} {kinds.get(c, 'double')}" for c in DAILY_COLUMNS))
    return features.build_features(daily).persist()


@pytest.fixture(scope="module")
def store(spark, feature_table):
    """Both suites, published under one folder."""
    root = new_run_folder(spark, "test-training")
    found = {}
    for suite in MODELS:
        found[suite] = Warehouse(spark, root, suite)
        training.publish_training(feature_table, found[suite], suite, f"{root}/exports/{suite}", SMALL)
    return found


@pytest.mark.parametrize("suite", list(MODELS))
def test_published_tables_agree_with_each_other(spark, store, feature_table, suite):
    wh = store[suite]
    metrics = {r.model: r for r in wh.read(training.METRICS).collect()}
    assert set(metrics) == set(MODELS[suite])
    best = min(metrics.values(), key=lambda r: r.rmse_test)
    assert [r.model for r in metrics.values() if r.is_best] == [best.model]

    labelled = feature_table.where(F.col(TARGET).isNotNull())
    full = wh.read(training.FULL_PREDICTIONS)
    assert full.count() == labelled.count() == 117
    assert full.where(F.abs(F.col("predicted_temp") - F.col(TARGET) - F.col("prediction_error")) > 0.00501).isEmpty()
    assert full.where("split = 'train'").agg(F.max("date")).first()[0] < full.where("split = 'test'").agg(F.min("date")).first()[0]

    tested = wh.read(training.PREDICTIONS)
    assert tested.count() == full.where("split = 'test'").count()
    errors = tested.select(F.sqrt(F.avg((F.col("pred_best") - F.col(TARGET)) ** 2))).first()[0]
    assert errors == pytest.approx(best.rmse_test, abs=1e-4)
    assert tested.where(F.col("pred_best") != F.col(f"pred_{best.model.lower()}")).isEmpty()

    summary = wh.read(training.SUMMARY).collect()
    assert len(summary) == 1
    row = summary[0]
    assert (row.best_model, row.rmse_test, row.n_features, row.n_cities) == (best.model, best.rmse_test, 33, 3)
    assert row.train_rows + row.test_rows == 117 and row.test_rows == tested.count()
    assert 0 <= row.within_1deg_pct <= row.within_2deg_pct <= 100

    ranks = wh.read(training.IMPORTANCE).orderBy("rank").collect()
    assert [r.rank for r in ranks] == list(range(1, (34 if suite == T.MAIN else 33) + 1))
    assert [r.importance for r in ranks] == sorted((r.importance for r in ranks), reverse=True)

    forecast = {r.city: r for r in wh.read(training.FORECAST).collect()}
    assert set(forecast) == {"Aa", "Bb", "Cc", "Lone"}
    assert all(r.forecast_date == r.date + dt.timedelta(1) and r.model_name == best.model for r in forecast.values())
    for name in (training.PREDICTIONS, training.METRICS, training.IMPORTANCE, training.FULL_PREDICTIONS,
                 training.FORECAST, training.SUMMARY):
        assert spark.read.option("header", True).csv(f"{wh.root}/exports/{suite}/{name}").count() == wh.count(name)


def test_views_over_the_published_tables(store):
    wh = store[T.MAIN]
    board = serving.model_leaderboard(wh.read(training.METRICS)).orderBy("rank").collect()
    assert board[0].headline and [r.rmse_test for r in board] == sorted(r.rmse_test for r in board)
    assert serving.top_features(wh.read(training.IMPORTANCE)).count() == 15
    assert serving.prediction_timeline(wh.read(training.FULL_PREDICTIONS)).count() == 117
    hot = serving.forecast_ranking(wh.read(training.FORECAST)).orderBy("rank").collect()
    temps = [r.forecast_temp_next_day for r in hot]
    assert [r.rank for r in hot] == [1 + sum(t > own for t in temps) for own in temps]
    gaps = serving.city_predictions(wh.read(training.PREDICTIONS), "Aa").collect()
    assert gaps and all(r.gap == abs(r.pred_best - r[TARGET]) for r in gaps)


@pytest.mark.parametrize("suite", list(MODELS))
def test_a_saved_model_forecasts_as_the_run_that_saved_it(store, feature_table, suite):
    published = {r.city: r for r in store[suite].read(training.FORECAST).collect()}
    model = training.last_model(training.run_store(store[suite]), suite)
    assert {r.city: r for r in model.forecast(feature_table).collect()} == published
    alone = model.forecast(feature_table.where("city = 'Bb'")).collect()
    assert alone == [published["Bb"]]


def test_another_application_forecasts_without_training(store, feature_table, tmp_path):
    root = store[T.MAIN].root
    feature_table.write.parquet(f"{root}/features")
    code = f"""
from pyspark.sql import SparkSession
from stratus.plans import training
from stratus.sources.sinks import Warehouse
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4").getOrCreate()
registry = training.run_store(Warehouse(spark, {root!r}))
forecast = training.last_model(registry).forecast(spark.read.parquet({root!r} + "/features"))
forecast.write.parquet({root!r} + "/forecast")
"""
    env = os.environ | {"PYTHONPATH": os.pathsep.join(p for p in sys.path if p) + os.pathsep + os.getcwd()}
    subprocess.run([sys.executable, "-c", code], cwd=tmp_path, env=env, check=True, timeout=300)
    found = feature_table.sparkSession.read.parquet(f"{root}/forecast")
    assert sorted(found.collect()) == sorted(store[T.MAIN].read(training.FORECAST).collect())


def test_every_kind_of_model_survives_saving(spark, feature_table):
    data = T.prepare(feature_table, T.MAIN, cluster_starts=2)
    for name in T.MAIN_MODELS + ["GradientBoosting", "Ridge"]:
        winner = training.saved.SavedModel(name, T.fit_model(data, name, SMALL), data.preparation)
        path = new_run_folder(spark, "test-model")
        training.saved.save(winner, path)
        back = training.saved.load(spark, path)
        assert sorted(back.forecast(feature_table).collect()) == sorted(winner.forecast(feature_table).collect())


def test_runs_are_kept_and_compared(store, feature_table):
    before = training.run_store(store[T.MAIN]).read(training.RUNS).collect()
    rows = T.compare_runs(training.newest_runs(training.run_store(store[T.MAIN]))).collect()
    assert {(r.suite, r.model) for r in rows} == {(s, m) for s, names in MODELS.items() for m in names}
    assert {r.train_rows + r.test_rows for r in rows} == {117}
    assert all(r.split_date is not None and r.rmse_test is not None for r in rows)
    assert sorted(r.suite for r in rows if r.is_best) == [T.MAIN, T.VARIANT]
    training.publish_training(feature_table, store[T.MAIN], T.MAIN, sizes=SMALL)
    after = training.run_store(store[T.MAIN]).read(training.RUNS).collect()
    assert len(after) == len(before) + 1 and all(r in after for r in before)


def test_a_missing_input_is_left_out_and_an_empty_one_stays(spark, feature_table):
    wh = Warehouse(spark, new_run_folder(spark, "test-partial"))
    partial = feature_table.drop("avg_humidity", "avg_uv_index").withColumn("avg_pressure_hpa", F.lit(None).cast("double"))
    training.publish_training(partial, wh, T.MAIN, sizes=SMALL)
    used = {r.feature for r in wh.read(training.IMPORTANCE).collect()}
    assert len(used) == 32 and "avg_pressure_hpa" in used and not used & {"avg_humidity", "avg_uv_index"}
    assert {r.avg_humidity for r in wh.read(training.FORECAST).collect()} == {None}


def test_training_without_rows_targets_or_saved_runs_fails_clearly(spark, feature_table):
    wh = Warehouse(spark, new_run_folder(spark, "test-empty"))
    with pytest.raises(ValueError, match="empty"):
        training.publish_training(feature_table.where("false"), wh)
    with pytest.raises(ValueError, match="target"):
        training.publish_training(feature_table.where("city = 'Lone'"), wh)
    with pytest.raises(ValueError, match="no main training run"):
        training.last_model(wh)
