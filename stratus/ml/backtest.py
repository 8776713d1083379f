"""Walk-forward backtest of the next-day forecast, without refitting on all rows each month.

A least-squares fit needs only sums of products of inputs and target. Every
row adds its products to two months: the one it is dated in, and the first
one before which it and its next day were known. Running totals of the
latter give the fit that was possible at the start of each month, sums of
the former its error in that month. Gaps are filled with the mean known by
then, so products of null marks are summed as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from stratus.operators.features import city_window
from stratus.schemas import MODEL_INPUTS, TARGET
from stratus.session import share_package

RESULT = "month date, train_rows bigint, test_rows bigint, rmse_model double, rmse_persistence double"
#: Directions with less than this share of the inputs' spread are rounding noise.
SMALLEST_SPREAD = 1e-10


def monthly_products(rows: DataFrame, inputs: list[str]) -> DataFrame:
    """Sums of products per month and position in the product matrix: ``known`` from that month on, ``dated`` in it.

    ``rows`` have the months ``known_from`` and ``dated_in``. The matrix is
    that of 1, the target, the inputs with 0 for null, and their null marks.
    """
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict = {}
        for batch in batches:
            frame = batch.to_pandas()
            given = frame[[TARGET, *inputs]].to_numpy(float)
            gaps = np.isnan(given[:, 1:])
            terms = np.column_stack([np.ones(len(frame)), np.nan_to_num(given), gaps])
            for which, column in enumerate(["known_from", "dated_in"]):
                for month, at in frame.groupby(column).indices.items():
                    total = sums.setdefault(month, np.zeros((2, terms.shape[1] ** 2)))
                    total[which] += (terms[at].T @ terms[at]).ravel()
        for month, (known, dated) in sums.items():
            yield pa.record_batch([pa.array([month] * len(known), pa.date32()), pa.array(range(len(known)), pa.int32()), pa.array(known), pa.array(dated)],
                                  names=["month", "position", "known", "dated"])

    parts = rows.select("known_from", "dated_in", TARGET, *inputs).mapInArrow(multiply, "month date, position int, known double, dated double")
    return parts.groupBy("month", "position").agg(F.sum("known").alias("known"), F.sum("dated").alias("dated"))


def fit_and_test(known: np.ndarray, dated: np.ndarray, today: int) -> tuple[float, float]:
    """Test RMSE of the fit to the ``known`` products and of forecasting input number ``today`` itself."""
    n = known[0, 0]
    count = (len(known) - 2) // 2
    present = n - known[0, 2 + count:]
    means = np.divide(known[0, 2:2 + count], present, out=np.zeros(count), where=present > 0)
    fill = np.column_stack([np.eye(2 + count), np.vstack([np.zeros((2, count)), np.diag(means)])])
    train, test = fill @ known @ fill.T, fill @ dated @ fill.T
    centre = train[0, 1:] / n
    spread = train[1:, 1:] - n * np.outer(centre, centre)
    size = np.sqrt(np.maximum(np.diag(spread)[1:], 0))
    used = np.flatnonzero(size > 1e-7 * np.sqrt(np.diag(train)[2:]))
    scaled = spread[1:, 1:][np.ix_(used, used)] / np.outer(size[used], size[used])
    slopes = np.zeros(count)
    slopes[used] = np.linalg.pinv(scaled, rcond=SMALLEST_SPREAD, hermitian=True) @ (spread[0, 1:][used] / size[used]) / size[used]
    error = np.concatenate([[slopes @ centre[1:] - centre[0], 1.0], -slopes])
    same = np.zeros(2 + count)
    same[1], same[2 + today] = 1, -1
    return tuple(float(np.sqrt(max(w @ test @ w, 0) / test[0, 0])) for w in (error, same))


def walk_forward(features: DataFrame) -> DataFrame:
    """One row per month that has rows to test and rows known before it to train on.

    ``features`` is a feature table. The model is least squares with an
    intercept; the yardstick forecasts that tomorrow is like today. Inputs
    that are null everywhere count as 0.
    """
    share_package(features.sparkSession)
    inputs = [c for c in MODEL_INPUTS if c in features.columns]
    next_day = F.greatest(F.lead("date").over(city_window()), "date")
    labelled = features.withColumn("_next", next_day).where(F.col(TARGET).isNotNull())
    rows = labelled.withColumn("known_from", F.add_months(F.trunc("_next", "month"), 1)).withColumn("dated_in", F.trunc("date", "month"))
    so_far = Window.partitionBy("position").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    totals = monthly_products(rows, inputs).withColumn("known", F.sum("known").over(so_far))

    def test_month(products: pd.DataFrame) -> pd.DataFrame:
        width = int(len(products) ** 0.5)
        known, dated = products.sort_values("position")[["known", "dated"]].to_numpy().T.reshape(2, width, width)
        if not known[0, 0] or not dated[0, 0]:
            return pd.DataFrame([], columns=["month", "train_rows", "test_rows", "rmse_model", "rmse_persistence"])
        model, same = fit_and_test(known, dated, inputs.index("avg_temp_c"))
        return pd.DataFrame([(products["month"].iloc[0], int(known[0, 0]), int(dated[0, 0]), round(model, 4), round(same, 4))],
                            columns=["month", "train_rows", "test_rows", "rmse_model", "rmse_persistence"])

    return totals.groupBy("month").applyInPandas(test_month, RESULT)
