"""Model features from a daily table: calendar, lags, rolling windows, indices, target.

Every per-city feature uses one window specification - partitioned by city,
ordered by date - so the whole feature table costs one shuffle and one sort.
A city's daily series is bounded by its number of days, so even the busiest
city's partition stays small. Offsets count rows, not calendar days: a gap
in a city's history is stepped over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from stratus.functions import indices as ix
from stratus.functions.time import calendar_columns
from stratus.operators.pick import first_per_key
from stratus.schemas import (CALENDAR_COLUMNS, DAILY_COLUMNS, FEATURE_COLUMNS, LAG_STEPS,
                             ROLL_SIZES, TARGET)


def city_window():
    # country breaks ties when a dirty daily table has one city under two
    # countries on a day, keeping the order deterministic.
    return Window.partitionBy("city").orderBy("date", "country")


def calendar_features(daily: DataFrame) -> DataFrame:
    """Calendar and cyclic features for every distinct date."""
    cal = calendar_columns(F.col("date"))
    return (daily.select("date").distinct()
            .select("date", *[cal[c].alias(c) for c in CALENDAR_COLUMNS]))


def _lag_columns() -> dict[str, Column]:
    w = city_window()
    cols = {}
    for k in LAG_STEPS:
        cols[f"temp_lag{k}"] = F.lag("avg_temp_c", k).over(w)
    for k in LAG_STEPS:
        cols[f"humidity_lag{k}"] = F.lag("avg_humidity", k).over(w)
    return cols


def _rolling_columns() -> dict[str, Column]:
    cols = {}
    for n in ROLL_SIZES:
        cols[f"temp_roll_mean_{n}d"] = F.avg("avg_temp_c").over(city_window().rowsBetween(-n, -1))
    for n in ROLL_SIZES:
        spread = F.stddev_samp("avg_temp_c").over(city_window().rowsBetween(-n, -1))
        cols[f"temp_roll_std_{n}d"] = F.coalesce(spread, F.lit(0.0))
    for n in ROLL_SIZES:
        cols[f"precip_roll_sum_{n}d"] = F.sum("avg_precipitation_mm").over(city_window().rowsBetween(-n, -1))
    return cols


def _index_columns() -> dict[str, Column]:
    t, r, v, p = (F.col("avg_temp_c"), F.col("avg_humidity"),
                  F.col("avg_wind_speed_kmh"), F.col("avg_precipitation_mm"))
    return {
        "temp_range": ix.temp_range(F.col("max_temp_c"), F.col("min_temp_c")),
        "heat_index": ix.heat_index(t, r),
        "comfort_score": ix.comfort_score(t, r, v),
        "weather_severity": ix.weather_severity(p, v),
    }


def _target_column() -> Column:
    return F.lead("avg_temp_c", 1).over(city_window())


def lag_features(daily: DataFrame) -> DataFrame:
    """Temperatures and humidities of the 1st, 2nd, 3rd and 7th earlier rows."""
    lags = _lag_columns()
    return daily.select("city", "date", *[c.alias(n) for n, c in lags.items()])


def rolling_features(daily: DataFrame) -> DataFrame:
    """Mean, sample spread and precipitation total over the previous 3 and 7 rows.

    The current row is excluded. Means and sums are NULL when the frame
    holds no value; the spread is 0 with fewer than two values.
    """
    roll = _rolling_columns()
    return daily.select("city", "date", *[c.alias(n) for n, c in roll.items()])


def next_day_target(daily: DataFrame) -> DataFrame:
    """The next recorded day's mean temperature; NULL on a city's last row."""
    return daily.select("city", "date", "avg_temp_c", _target_column().alias(TARGET))


def comfort_indices(daily: DataFrame) -> DataFrame:
    """Temperature range, heat index, comfort score and severity with its label."""
    idx = _index_columns()
    return daily.select("city", "date", *[c.alias(n) for n, c in idx.items()],
                        ix.severity_label(idx["weather_severity"]).alias("severity_label"))


def build_features(daily: DataFrame) -> DataFrame:
    """The 44-column feature table, one row per daily row.

    No column except the target reads a later row of its city.
    """
    cal = calendar_columns(F.col("date"))
    derived = {**{c: cal[c] for c in CALENDAR_COLUMNS}, **_lag_columns(), **_rolling_columns(),
               **_index_columns(), TARGET: _target_column()}
    return daily.select(*[F.col(c) for c in DAILY_COLUMNS],
                        *[derived[c].alias(c) for c in FEATURE_COLUMNS if c not in DAILY_COLUMNS])


def latest_features(features: DataFrame) -> DataFrame:
    """Each city's most recent feature row, labelled or not (forecast input)."""
    cols = ["city", "country", "date", "avg_temp_c", "avg_humidity", "avg_wind_speed_kmh",
            "comfort_score", "weather_severity"]
    return latest_rows(features.select(*cols))


def condition_bands(features: DataFrame) -> DataFrame:
    """Temperature, comfort and heat-index bands of each city-day."""
    return features.select(
        "city", "date",
        ix.band(F.col("avg_temp_c"), ix.DAILY_TEMP_BANDS).alias("temp_band"),
        ix.band(F.col("comfort_score"), ix.COMFORT_BANDS).alias("comfort_band"),
        ix.band(F.col("heat_index"), ix.HEAT_INDEX_BANDS).alias("heat_band"),
    )


def latest_rows(features: DataFrame) -> DataFrame:
    """Each city's feature row with the greatest date, every column kept.

    A city under two countries on its last day keeps the greater country.
    """
    order = ["date"] + [c for c in features.columns if c not in ("city", "date")]
    return first_per_key(features, ["city"], order, descending=True)
