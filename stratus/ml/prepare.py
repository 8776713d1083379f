"""Training data: labelled matrix, city codes, train/test splits and imputation.

Split cutoffs and fill values are a handful of scalars computed by Spark
aggregates; only those scalars reach the driver. The only global window runs
over distinct dates.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Window, functions as F

from stratus.operators.joins import join_dimension
from stratus.operators.order import with_position
from stratus.schemas import CITY_CODE, MODEL_INPUTS, TARGET

SPLIT = "split"
TRAIN, TEST = "train", "test"
# Inputs every model sees before the optional cluster label: the 32 feature
# columns, then the city code.
FILLED_INPUTS = MODEL_INPUTS + [CITY_CODE]


def training_matrix(features: DataFrame) -> DataFrame:
    """Labelled feature rows with the 32 model inputs, or those of them that the table has, in model order."""
    return (features.where(F.col(TARGET).isNotNull())
            .select("city", "country", "date", *[c for c in MODEL_INPUTS if c in features.columns], TARGET))


def filled_inputs(matrix: DataFrame) -> list[str]:
    """The inputs a matrix offers to a model: its feature columns in model order, then the city code."""
    return [c for c in FILLED_INPUTS if c in matrix.columns or c == CITY_CODE]


def encode_city(matrix: DataFrame) -> DataFrame:
    """0-based code of each labelled city in code-point order.

    The code is used as a number.
    """
    cities = matrix.select("city").where(F.col("city").isNotNull()).distinct()
    return with_position(cities, ["city"], "_position").select(
        "city", (F.col("_position") - 1).cast("int").alias(CITY_CODE))


def with_city_code(df: DataFrame, codes: DataFrame) -> DataFrame:
    """Attach ``city_encoded``; cities without a code get NULL (filled later)."""
    return join_dimension(df, codes, on="city", how="left")


def _row_quantile_index(n: int, q: float) -> int:
    # NumPy's rint: halves go to the even neighbour, as Python's round does.
    return int(round(q * (n - 1)))


def main_cutoff(matrix: DataFrame, q: float = 0.8) -> dt.date:
    """The date at 0-based index rint(q*(n-1)) of every row's date in ascending order, repeats included."""
    n = matrix.count()
    if n == 0:
        raise ValueError("no labelled rows to split")
    idx = _row_quantile_index(n, q)
    per_date = matrix.groupBy("date").agg(F.count(F.lit(1)).alias("n"))
    running = F.sum("n").over(Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0))
    return per_date.select("date", running.alias("upto")).where(F.col("upto") > idx).agg(F.min("date")).first()[0]


def split_at(matrix: DataFrame, cutoff: dt.date) -> DataFrame:
    """Add ``split``: train up to the cutoff date, test after it."""
    return matrix.withColumn(SPLIT, F.when(F.col("date") <= F.lit(cutoff), TRAIN).otherwise(TEST))


def main_split(matrix: DataFrame, cutoff: dt.date | None = None) -> DataFrame:
    """Train up to ``main_cutoff``; when that leaves no test row, ``fallback_split`` decides instead."""
    labelled = split_at(matrix, cutoff or main_cutoff(matrix))
    return fallback_split(matrix) if labelled.where(F.col(SPLIT) == TEST).isEmpty() else labelled


def fallback_split(matrix: DataFrame, share: float = 0.2) -> DataFrame:
    """Hold out the last max(1, floor(share*n)) rows in (city, date) order.

    This holds out the last cities, not the latest dates. A city with two
    countries on one day orders them by name.
    """
    n = matrix.count()
    held = max(1, math.floor(share * n))
    return (with_position(matrix, ["city", "date", "country"], "_position")
            .select(*matrix.columns, F.when(F.col("_position") > n - held, TEST).otherwise(TRAIN).alias(SPLIT)))


def variant_cutoff(matrix: DataFrame, q: float = 0.8) -> dt.date:
    """The distinct date at 0-based index floor(q*d) of d."""
    dates = matrix.select("date").distinct()
    cutoff = dates.orderBy("date").offset(math.floor(q * dates.count())).limit(1).first()
    if cutoff is None:
        raise ValueError("variant split: no distinct date at the cutoff index")
    return cutoff[0]


def variant_split(matrix: DataFrame, cutoff: dt.date | None = None) -> DataFrame:
    """Train up to ``variant_cutoff``, test after it.

    Fails when either side is empty (five distinct dates or fewer).
    """
    labelled = split_at(matrix, cutoff or variant_cutoff(matrix))
    sides = {r[SPLIT] for r in labelled.select(SPLIT).distinct().collect()}
    if sides != {TRAIN, TEST}:
        raise ValueError(f"variant split leaves only {sorted(sides)} rows; need both train and test")
    return labelled


def fill_values(train: DataFrame, inputs: list[str] = FILLED_INPUTS) -> dict[str, float]:
    """Training-set mean of each input; 0 when it has no value there."""
    row = train.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in inputs]).first()
    return {c: (float(row[c]) if row[c] is not None else 0.0) for c in inputs}


def fill_table(train: DataFrame, inputs: list[str] = FILLED_INPUTS) -> DataFrame:
    """Fill values as rows ``(feature, position, fill_value)``."""
    values = fill_values(train, inputs)
    rows = [(c, i + 1, values[c]) for i, c in enumerate(inputs)]
    return train.sparkSession.createDataFrame(rows, "feature string, position int, fill_value double")


def apply_fill(df: DataFrame, values: dict[str, float]) -> DataFrame:
    """Fill NULL inputs with the training means; filled inputs become doubles."""
    return df.select(*[F.coalesce(F.col(c).cast("double"), F.lit(values[c])).alias(c) if c in values
                       else F.col(c) for c in df.columns])
