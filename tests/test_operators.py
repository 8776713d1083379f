"""Cleaning, rollups and features on small hand-built rows, odd rows included."""

from __future__ import annotations

import datetime as dt

import pandas as pd

from stratus.operators import clean, features, rollup, serving
from stratus.schemas import BRONZE_SCHEMA, DAILY_COLUMNS, DAILY_SCHEMA

UTC = dt.timezone.utc


def bronze_rows(spark, rows):
    """Bronze records from (city, crawled_at text, temperature, ingested_at, humidity) tuples."""
    full = []
    for city, crawled, temp, ingested, hum in rows:
        rec = {n: None for n in BRONZE_SCHEMA.fieldNames()}
        rec.update(city=city, crawled_at=crawled, temperature_c=temp, ingested_at=ingested, humidity=hum,
                   country="XX", source_file="weather_latest1.json", source_seq=1)
        full.append(tuple(rec[n] for n in BRONZE_SCHEMA.fieldNames()))
    return spark.createDataFrame(full, BRONZE_SCHEMA)


def daily_rows(spark, rows):
    full = []
    for r in rows:
        rec = {n: None for n in DAILY_COLUMNS}
        rec.update(r)
        full.append(tuple(rec[n] for n in DAILY_COLUMNS))
    return spark.createDataFrame(full, DAILY_SCHEMA)


T0 = dt.datetime(2026, 1, 1, tzinfo=UTC)


def test_hourly_dedup_keeps_earliest_reading_of_each_clock_hour(spark):
    b = bronze_rows(spark, [
        ("São Paulo", "2026-04-22T07:59:00", 20.0, T0, 50),
        ("São Paulo", "2026-04-22T07:05:00.123456", 21.0, T0, 50),
        ("São Paulo", "2026-04-22T08:00:00", 22.0, T0, 50),
        ("são paulo", "2026-04-22T07:30:00", 23.0, T0, 50),
        ("São Paulo", "2026-04-22T07:05:00.123456", 24.0, T0 + dt.timedelta(days=1), 50),
        (None, "2026-04-22T07:01:00", 1.0, T0, 50),
        ("São Paulo", "2026-04-22T09:00:00", None, T0, 50),
    ])
    silver = clean.build_silver(b).orderBy("city", "crawled_at").collect()
    assert [(r.city, r.hour, r.temperature_c) for r in silver] == [
        ("São Paulo", 7, 21.0), ("São Paulo", 8, 22.0), ("são paulo", 7, 23.0)]
    assert silver[0].date == dt.date(2026, 4, 22)


def test_typed_readings_keep_implausible_values_and_repeats(spark):
    b = bronze_rows(spark, [("A", "2026-01-01T00:00:00", -999.0, T0, 130),
                            ("A", "2026-01-01T00:00:00", -999.0, T0, 130)])
    typed = clean.typed_readings(b).collect()
    assert len(typed) == 2 and typed[0].humidity == 130 and typed[0].temperature_c == -999.0


def test_merge_is_insert_only_and_idempotent(spark):
    old = clean.build_silver(bronze_rows(spark, [("A", "2026-01-01T00:10:00", 1.0, T0, 10)]))
    new = clean.build_silver(bronze_rows(spark, [("A", "2026-01-01T00:10:00", 9.0, T0, 10),
                                                  ("A", "2026-01-01T01:10:00", 2.0, T0, 10)]))
    inserted = clean.merge_new(old, new)
    assert [r.temperature_c for r in inserted.collect()] == [2.0]
    stored = old.unionByName(inserted)
    assert clean.merge_new(stored, new).count() == 0


def test_valid_flags_treat_null_as_invalid(spark):
    b = bronze_rows(spark, [("A", "2026-01-01T00:00:00", 60.0, T0, 100), ("B", "2026-01-01T00:00:00", 61.0, T0, 5),
                            ("C", "2026-01-01T00:00:00", 10.0, T0, None)])
    flags = {r.city: r.is_valid for r in clean.valid_flags(clean.build_silver(b)).collect()}
    assert flags == {"A": True, "B": False, "C": False}


def test_daily_summary_rounds_exact_means_half_away_from_zero(spark):
    b = bronze_rows(spark, [("A", "2026-01-01T00:00:00", 0.1, T0, 1), ("A", "2026-01-01T01:00:00", 0.2, T0, 2),
                            ("A", "2026-01-01T02:00:00", -0.005, T0, None)])
    d = rollup.daily_summary(clean.build_silver(b)).collect()[0]
    # (0.1 + 0.2 - 0.005) / 3 = 0.098333..., humidity mean 1.5 rounds to 1.5.
    assert (d.avg_temp_c, d.max_temp_c, d.min_temp_c, d.avg_humidity, d.sample_count) == (0.1, 0.2, -0.01, 1.5, 3)


def test_accumulate_keeps_fuller_stored_day_and_fresh_wins_ties(spark):
    day = dt.date(2025, 1, 1)
    stored = daily_rows(spark, [dict(city="A", date=day, avg_temp_c=1.0, sample_count=4),
                                dict(city="B", date=day, avg_temp_c=1.0, sample_count=2),
                                dict(city="C", date=day, avg_temp_c=1.0, sample_count=3),
                                dict(city="C", date=day, avg_temp_c=1.0, sample_count=3)])
    fresh = daily_rows(spark, [dict(city="A", date=day, avg_temp_c=2.0, sample_count=2),
                               dict(city="B", date=day, avg_temp_c=2.0, sample_count=2)])
    got = {r.city: (r.avg_temp_c, r.sample_count) for r in rollup.accumulate_daily(stored, fresh).collect()}
    assert got == {"A": (1.0, 4), "B": (2.0, 2), "C": (1.0, 3)}


def test_lags_rolling_and_target_step_over_calendar_gaps(spark):
    days = [dt.date(2025, 1, d) for d in (1, 2, 5, 6)]
    d = daily_rows(spark, [dict(city="A", country="X", date=x, avg_temp_c=t, avg_humidity=h, avg_precipitation_mm=p)
                           for x, t, h, p in zip(days, [10.0, 12.0, None, 16.0], [50.0, 60.0, 70.0, 80.0],
                                                 [None, 1.0, 2.0, 3.0])])
    f = features.build_features(d).orderBy("date").collect()
    assert f[0].temp_lag1 is None and f[0].temp_roll_mean_3d is None and f[0].temp_roll_std_3d == 0.0
    assert f[0].precip_roll_sum_3d is None
    assert f[1].target_next_temp is None and f[2].target_next_temp == 16.0 and f[3].target_next_temp is None
    assert f[2].temp_lag1 == 12.0 and f[2].humidity_lag2 == 50.0
    assert f[3].temp_roll_mean_3d == 11.0 and abs(f[3].temp_roll_std_3d - 2 ** 0.5) < 1e-12
    assert f[2].temp_roll_std_3d == 2 ** 0.5 or abs(f[2].temp_roll_std_3d - 2 ** 0.5) < 1e-12
    assert f[3].precip_roll_sum_3d == 3.0
    assert len(f[0]) == 44


def test_features_read_no_later_row(spark):
    days = [dt.date(2025, 1, d) for d in range(1, 11)]
    base = [dict(city="A", country="X", date=x, avg_temp_c=float(i), avg_humidity=50.0,
                 avg_precipitation_mm=1.0, max_temp_c=1.0, min_temp_c=0.0, avg_wind_speed_kmh=5.0)
            for i, x in enumerate(days)]
    full = features.build_features(daily_rows(spark, base)).toPandas()
    cut = features.build_features(daily_rows(spark, base[:6])).toPandas()
    cols = [c for c in full.columns if c != "target_next_temp"]
    pd.testing.assert_frame_equal(full[cols].head(6).reset_index(drop=True), cut[cols].reset_index(drop=True))


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    from stratus.plans.layers import Layers
    daily = Layers(spark, sf0001).daily_fresh
    a = features.build_features(daily).toPandas().sort_values(["city", "date"], ignore_index=True)
    b = features.build_features(daily.repartition(17, "date")).toPandas().sort_values(["city", "date"],
                                                                                     ignore_index=True)
    pd.testing.assert_frame_equal(a, b)


def test_city_stats_one_day_and_all_null_precipitation(spark):
    d = daily_rows(spark, [dict(city="A", country="X", date=dt.date(2025, 1, 1), avg_temp_c=1.005,
                                max_temp_c=2.0, min_temp_c=0.0)])
    s = rollup.city_stats(d).collect()[0]
    assert s.temp_std is None and s.total_precipitation == 0.0 and s.avg_precipitation is None
    assert s.overall_avg_temp == 1.0 and s.days_tracked == 1


def test_rankings_share_ties_and_put_nulls_last(spark):
    stats = spark.createDataFrame([("A", "X", 10.0), ("B", "X", 12.0), ("C", "X", 10.0), ("D", "X", None)],
                                  "city string, country string, overall_avg_temp double")
    got = {r.city: r.rank for r in serving.climate_ranking(stats).collect()}
    assert got == {"B": 1, "A": 2, "C": 2, "D": 4}


def test_city_history_matches_names_exactly(spark):
    day = dt.date(2025, 1, 1)
    d = daily_rows(spark, [dict(city="L'Ville, \"Nord\"", date=day, sample_count=1),
                           dict(city="l'ville, \"nord\"", date=day, sample_count=1)])
    assert serving.city_history(d, "L'Ville, \"Nord\"").count() == 1
    assert serving.city_history(d, "Nowhere").count() == 0


def test_current_kpis_count_sentinels(spark):
    latest = spark.createDataFrame([("A", -999.0), ("B", 30.0), ("C", 30.0)], "city string, temperature_c double")
    k = serving.current_kpis(latest).collect()[0]
    assert (k.n_cities, k.coldest_city, k.coldest_temp, k.hottest_temp) == (3, "A", -999.0, 30.0)
    assert k.hottest_city in ("B", "C") and abs(k.mean_temp - (-939.0 / 3)) < 1e-9
