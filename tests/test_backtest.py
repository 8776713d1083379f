"""The walk-forward backtest against a plain fit on the rows of each month."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratus.ml.backtest import walk_forward
from stratus.operators.features import build_features
from stratus.plans.layers import Layers
from stratus.schemas import MODEL_INPUTS, TARGET
from stratus.session import cut_lineage


@pytest.fixture(scope="module")
def daily(spark, sf0001):
    """The daily table with gaps made up for this test: one input is missing for months, one always."""
    rows = Layers(spark, sf0001).daily_history
    return cut_lineage(rows.withColumn("avg_uv_index", F.when(F.col("date") > "2025-06-10", F.col("avg_uv_index"))).withColumn(
        "avg_pressure_hpa", F.lit(None).cast("double")))


def plain_backtest(features):
    frame = features.toPandas().sort_values(["city", "date"])
    frame["next"] = frame.groupby("city")["date"].shift(-1)
    frame = frame.dropna(subset=[TARGET])
    x, y = frame[MODEL_INPUTS].astype(float).to_numpy(), frame[TARGET].to_numpy()
    months = np.array([d.replace(day=1) for d in frame["date"]])
    found = {}
    for month in sorted(set(months)):
        train, test = np.array([d < month for d in frame["next"]]), months == month
        if not train.any():
            continue
        known = ~np.isnan(x[train])
        means = np.where(known, x[train], 0).sum(0) / np.maximum(known.sum(0), 1)
        filled = np.where(np.isnan(x), means, x)
        centre, scale = filled[train].mean(0), filled[train].std(0)
        scaled = np.column_stack([np.ones(len(x)), (filled - centre) / np.where(scale > 1e-9, scale, np.inf)])
        weights = np.linalg.lstsq(scaled[train], y[train], rcond=1e-5)[0]
        error = y[test] - scaled[test] @ weights
        found[month] = (train.sum(), test.sum(), np.sqrt((error**2).mean()), np.sqrt(((y - x[:, 0])[test] ** 2).mean()))
    return found


def test_each_month_is_a_plain_fit_on_what_was_known(daily):
    features = build_features(daily)
    got = {r.month: tuple(r)[1:] for r in walk_forward(features).collect()}
    expected = plain_backtest(features)
    assert got.keys() == expected.keys() and len(got) > 12
    for month, values in expected.items():
        assert got[month] == pytest.approx(values, rel=1e-4, abs=1e-4), month


def test_later_days_never_change_an_earlier_month(daily):
    whole = {r.month: r for r in walk_forward(build_features(daily)).collect()}
    cut = {r.month: r for r in walk_forward(build_features(daily.where("date < '2026-02-01'"))).collect()}
    *earlier, last = sorted(cut)
    assert all(cut[m] == whole[m] for m in earlier[:-1]) and cut[last].train_rows == whole[last].train_rows


def test_no_rows_give_no_months(daily):
    assert walk_forward(build_features(daily.where("false"))).count() == 0
