"""Values of views and steps that reference SQL doesn't cover."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratus.functions import indices
from stratus.ml import models as M
from stratus.ml import prepare as P
from stratus.ml import training as T
from stratus.operators import serving
from stratus.plans import refine, training
from stratus.plans.layers import Layers
from stratus.schemas import CLUSTER


def test_stage_checks_count_every_stage_and_stop_at_an_empty_one(spark, sf0001, monkeypatch):
    rows = {r.stage: r for r in training.stage_checks(spark, sf0001).collect()}
    layers = Layers(spark, sf0001)
    assert rows["silver"].rows == layers.silver.count() and rows["daily"].rows == layers.daily_fresh.count()
    assert rows["train"].rows + rows["test"].rows == rows["labelled"].rows > 0
    assert rows["imputed_nulls"].rows == 0 and all(r.ok for r in rows.values())
    monkeypatch.setattr(Layers, "bronze", property(lambda self: self.table("readings").where("false")))
    with pytest.raises(ValueError, match="silver has no rows"):
        training.stage_checks(spark, sf0001)


def test_stage_checks_clean_the_readings_for_silver_and_once_for_all_later_stages(spark, sf0001, monkeypatch):
    cleaned, silver = [], Layers.silver.fget
    monkeypatch.setattr(Layers, "silver", property(lambda self: cleaned.append(1) or silver(self)))
    training.stage_checks(spark, sf0001)
    assert len(cleaned) == 2


def test_pivot_has_a_column_for_each_city_and_null_for_gaps(spark):
    days = [("B", dt.date(2026, 1, 2), 5.0), ("A", dt.date(2026, 1, 1), 1.5), ("A", dt.date(2026, 1, 2), 2.5), ("C", dt.date(2026, 1, 3), 9.0)]
    daily = spark.createDataFrame(days, "city string, date date, avg_temp_c double")
    wide = serving.temperature_pivot(daily, ["B", "A", "Nowhere"])
    assert wide.columns == ["date", "B", "A", "Nowhere"]
    assert [tuple(r) for r in wide.collect()] == [(dt.date(2026, 1, 1), None, 1.5, None), (dt.date(2026, 1, 2), 5.0, 2.5, None)]


def test_recent_ingests_are_the_newest_rows(spark, sf0001):
    top = refine.recent_ingests(spark, sf0001).orderBy("rank").collect()
    newest = Layers(spark, sf0001).bronze.select("ingested_at").orderBy(F.desc("ingested_at")).limit(5).collect()
    assert [r.ingested_at for r in top] == [r.ingested_at for r in newest] and [r.rank for r in top] == [1, 2, 3, 4, 5]


def test_each_row_carries_its_nearest_centre(spark, sf0001):
    data = T.prepare(Layers(spark, sf0001).features_fresh, T.MAIN, cluster_starts=2)
    centres = np.array(data.preparation.cluster_model.clusterCenters())
    inputs = list(data.preparation.fills)
    rows = M.assemble(data.rows.select(*inputs, CLUSTER), inputs, "point").select("point", CLUSTER).collect()
    points = np.array([r.point.toArray() for r in rows])
    distance = ((points[:, None] - centres[None]) ** 2).sum(2)
    chosen = distance[np.arange(len(rows)), [r[CLUSTER] for r in rows]]
    assert len(rows) > 100 and np.allclose(chosen, distance.min(1)) and P.CITY_CODE in inputs


def test_a_broken_reading_has_no_heat_index(spark):
    rows = spark.createDataFrame([(-999.0, 2e9), (7.1, 73.0), (None, 5.0)], "t double, r double")
    assert [x[0] for x in rows.select(indices.heat_index(F.col("t"), F.col("r"))).collect()] == [None, 44.1, None]
