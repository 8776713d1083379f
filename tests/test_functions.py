"""Column functions: codes, calendar, indices, bands and rounding."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stratus.functions import indices as ix
from stratus.functions.time import calendar_columns


def one(spark, rows, schema, *cols):
    return spark.createDataFrame(rows, schema).select(*cols).collect()


def test_heat_index_and_comfort_sample_records(spark):
    rows = [(34.6, 46.0, 12.5), (10.0, 74.0, 15.5), (7.1, 73.0, 10.8)]
    got = one(spark, rows, "t double, r double, v double",
              ix.heat_index(F.col("t"), F.col("r")).alias("hi"),
              ix.comfort_score(F.col("t"), F.col("r"), F.col("v")).alias("cs"))
    assert [(r.hi, r.cs) for r in got] == [(38.3, 78.0), (35.2, 62.5), (44.1, 64.0)]


def test_comfort_is_null_when_any_input_is_null_and_stays_in_range(spark):
    rows = [(20.0, None, 10.0), (-999.0, 100.0, 500.0), (22.0, 50.0, 10.0)]
    got = one(spark, rows, "t double, r double, v double",
              ix.comfort_score(F.col("t"), F.col("r"), F.col("v")).alias("cs"))
    assert [r.cs for r in got] == [None, 0.0, 100.0]


def test_comfort_rounds_exact_halves_to_even(spark):
    # Terms 100, 100 and 100 - 3 * 21.95 = 34.15 average to exactly 78.05,
    # which rounds to 78.0; floating-point arithmetic would land on 78.1.
    got = one(spark, [(22.0, 50.0, 31.95)], "t double, r double, v double",
              ix.comfort_score(F.col("t"), F.col("r"), F.col("v")).alias("cs"))
    assert got[0].cs == 78.0


def test_severity_levels_and_labels(spark):
    rows = [(5.0, 50.0), (15.0, 0.0), (20.0, 61.0), (21.0, 61.0), (None, None), (16.0, 10.0)]
    got = one(spark, rows, "p double, v double",
              ix.weather_severity(F.col("p"), F.col("v")).alias("s"),
              ix.severity_label(ix.weather_severity(F.col("p"), F.col("v"))).alias("l"))
    assert [r.s for r in got] == [0, 1, 3, 4, 0, 2]
    assert [r.l for r in got] == ["Normal", "Light", "Severe", "Extreme", "Normal", "Moderate"]


def test_calendar_features(spark):
    rows = [(dt.date(2026, 4, 22),), (dt.date(2027, 1, 1),), (dt.date(2024, 12, 31),), (dt.date(2026, 4, 26),)]
    cal = calendar_columns(F.col("d"))
    got = one(spark, rows, "d date", *[cal[c].alias(c) for c in cal])
    assert (got[0].day_of_week, got[0].day_of_year, got[0].is_weekend) == (2, 112, 0)
    assert got[1].week_of_year == 53
    assert got[2].day_of_year == 366 and got[2].doy_sin > 0
    assert (got[3].day_of_week, got[3].is_weekend) == (6, 1)


def test_bands_are_inclusive_and_null_safe(spark):
    rows = [(17.99,), (18.0,), (35.0,), (None,)]
    got = one(spark, rows, "x double", ix.band(F.col("x"), ix.DAILY_TEMP_BANDS).alias("b"))
    assert [r.b for r in got] == [0, 1, 3, None]


def test_prediction_error_flags_use_the_rounded_error(spark):
    rows = [(11.004, 10.0), (8.0, 10.0), (13.5, 10.0)]
    errs = ix.prediction_errors(F.col("p"), F.col("a"))
    got = one(spark, rows, "p double, a double", *[c.alias(n) for n, c in errs.items()])
    assert (got[0].error, got[0].within_1deg) == (1.0, 1)
    assert (got[1].error, got[1].within_1deg, got[1].within_2deg) == (-2.0, 0, 1)
    assert (got[2].within_2deg, got[2].abs_error) == (0, 3.5)


def test_temp_range_is_exact(spark):
    got = one(spark, [(34.8, 25.2)], "a double, b double", ix.temp_range(F.col("a"), F.col("b")).alias("r"))
    assert got[0].r == 9.6
