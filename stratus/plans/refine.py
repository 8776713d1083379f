"""Queries over the bronze, silver and daily layers of a data folder.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame. The
``*_SQL`` constants state the same results in DuckDB SQL over the raw
tables; the tests compare the two.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, functions as F

from stratus.operators import clean, features, rollup, serving
from stratus.plans import jobs
from stratus.plans.layers import Layers
from stratus.plans.sqltext import (DAILY_COLUMN_LIST, DAILY_CTE, FULLEST_ORDER, HISTORY_CTE, LATEST_ORDER,
                                   SILVER_COLUMN_LIST, SILVER_CTE, TYPED_SELECT, features_cte, half_even_of,
                                   mean_half_even)
from stratus.schemas import TARGET
from stratus.session import cut_lineage
from stratus.sources.sinks import Warehouse

# Rows ingested before this instant form the existing silver table in the
# merge query; later rows are the new batch.
MERGE_SPLIT = datetime(2026, 1, 1, tzinfo=timezone.utc)


def typed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze records typed, with UTC date and hour, without incomplete rows."""
    return Layers(spark, data_dir).typed


TYPED_READINGS_SQL = TYPED_SELECT


def hourly_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver: one reading per city and UTC clock hour (the earliest)."""
    return Layers(spark, data_dir).silver


HOURLY_DEDUP_SQL = f"WITH {SILVER_CTE} SELECT * FROM silver"


def valid_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plausibility flag of every silver row."""
    return clean.valid_flags(Layers(spark, data_dir).silver)


def _replaced(df: DataFrame, table: str, warehouse: Warehouse | None) -> DataFrame:
    """Replace a stored table, by default in a fresh warehouse, and return it as stored."""
    wh = warehouse or jobs.fresh_warehouse(df.sparkSession)
    return wh.read(table, wh.replace(df, table))


def merge_new_readings(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Rows a later batch inserts into the silver table built from an earlier one.

    Existing silver is built from readings ingested before ``MERGE_SPLIT``
    and the new batch from the rest; the result is the new rows whose
    (city, crawled_at) is not stored yet.
    """
    layers = Layers(spark, data_dir)
    split = F.lit(MERGE_SPLIT).cast("timestamp")
    bronze = layers.bronze
    wh = warehouse or jobs.fresh_warehouse(spark)
    jobs.refresh_silver(bronze.where(F.col("ingested_at") < split), wh)
    return jobs.insert_silver(bronze.where(F.col("ingested_at") >= split), wh)


def _silver_of(condition: str) -> str:
    return SILVER_CTE.replace("WHERE city IS NOT NULL", f"WHERE {condition} AND city IS NOT NULL")


MERGE_NEW_READINGS_SQL = (
    "WITH " + _silver_of("ingested_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'").replace("typed AS", "old_typed AS")
    .replace("FROM typed", "FROM old_typed").replace("silver AS", "old_silver AS")
    + ", " + _silver_of("ingested_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00'").replace("typed AS", "new_typed AS")
    .replace("FROM typed", "FROM new_typed").replace("silver AS", "new_silver AS")
    + f"""
SELECT {SILVER_COLUMN_LIST} FROM new_silver n
WHERE NOT EXISTS (SELECT 1 FROM old_silver o WHERE o.city = n.city AND o.crawled_at = n.crawled_at)"""
)


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily means, extremes and reading counts per city, country and UTC day."""
    return Layers(spark, data_dir).daily_fresh


DAILY_SUMMARY_SQL = f"WITH {DAILY_CTE} SELECT * FROM daily"


def keep_fullest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored daily table reduced to its fullest row per city and day."""
    return rollup.keep_fullest_day(Layers(spark, data_dir).day_archive)


KEEP_FULLEST_DAY_SQL = f"""
SELECT {DAILY_COLUMN_LIST} FROM day_archive
QUALIFY row_number() OVER (PARTITION BY city, date ORDER BY sample_count DESC, {FULLEST_ORDER}) = 1"""


def daily_history(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The daily table after fresh summaries were added to the stored one."""
    return _replaced(Layers(spark, data_dir).daily_history, jobs.DAILY_TABLE, warehouse)


DAILY_HISTORY_SQL = f"WITH {HISTORY_CTE} SELECT * FROM history"


def history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of history and date span per city, with the shortest history."""
    return rollup.history_coverage(Layers(spark, data_dir).daily_history)


HISTORY_COVERAGE_SQL = f"""WITH {HISTORY_CTE},
cov AS (SELECT city, count(DISTINCT date) AS n_days, min(date) AS first_date, max(date) AS last_date
        FROM history GROUP BY city)
SELECT *, (SELECT min(n_days) FROM cov) AS min_days FROM cov"""


def latest_snapshot(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The latest-snapshot table: the newest silver row of each city."""
    return _replaced(Layers(spark, data_dir).latest, jobs.LATEST_TABLE, warehouse)


LATEST_SNAPSHOT_SQL = f"""WITH {SILVER_CTE}
SELECT * FROM silver QUALIFY row_number() OVER (PARTITION BY city ORDER BY {LATEST_ORDER}) = 1"""


def city_stats(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The statistics table: whole-history figures per city and country."""
    return _replaced(rollup.city_stats(Layers(spark, data_dir).daily_history), jobs.STATS_TABLE, warehouse)


_std = "stddev_samp(avg_temp_c)"
CITY_STATS_SQL = f"""WITH {HISTORY_CTE}
SELECT city, country, count(*) AS days_tracked,
       {mean_half_even('avg_temp_c', 2)} AS overall_avg_temp,
       max(max_temp_c) AS overall_max_temp, min(min_temp_c) AS overall_min_temp,
       CASE WHEN count(avg_temp_c) < 2 THEN NULL ELSE round_even({_std} * 100, 0) / 100 END AS temp_std,
       {mean_half_even('avg_humidity', 2)} AS avg_humidity,
       {mean_half_even('avg_wind_speed_kmh', 2)} AS avg_wind_speed,
       {mean_half_even('avg_precipitation_mm', 2)} AS avg_precipitation,
       {mean_half_even('avg_uv_index', 2)} AS avg_uv_index,
       {mean_half_even('avg_cloud_pct', 2)} AS avg_cloud_pct,
       coalesce({half_even_of("sum(CAST(round(avg_precipitation_mm * 1000000) AS HUGEINT))", "10000", 2)}, 0.0)
           AS total_precipitation,
       min(date) AS first_recorded, max(date) AS last_recorded
FROM history GROUP BY city, country"""


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts from bronze to labelled feature rows. Each layer is built once, from the one before it."""
    layers = Layers(spark, data_dir)
    silver = cut_lineage(layers.silver)
    daily = cut_lineage(rollup.accumulate_daily(layers.day_archive, rollup.daily_summary(silver)))
    feats = cut_lineage(features.build_features(daily).select("city", TARGET))
    return rollup.layer_counts({"bronze": layers.bronze, "silver": silver, "daily": daily, "features": feats}, features=feats)


LAYER_COUNTS_SQL = f"""WITH {HISTORY_CTE},
labelled AS (SELECT count(*) AS n FROM (
    SELECT lead(avg_temp_c) OVER (PARTITION BY city ORDER BY date) AS t FROM history) WHERE t IS NOT NULL)
SELECT 'bronze' AS layer, (SELECT count(*) FROM readings) AS rows
UNION ALL SELECT 'silver', (SELECT count(*) FROM silver)
UNION ALL SELECT 'daily', (SELECT count(*) FROM history)
UNION ALL SELECT 'features', (SELECT count(*) FROM history)
UNION ALL SELECT 'labelled', (SELECT n FROM labelled)"""


def recent_ingests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most recently ingested bronze records."""
    return serving.recent_ingests(Layers(spark, data_dir).bronze, 5)


# ---- features on the fresh daily summaries ---------------------------------

def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar and cyclic features of every date in the daily table."""
    return features.calendar_features(Layers(spark, data_dir).daily_fresh)


CALENDAR_FEATURES_SQL = f"""WITH {DAILY_CTE}
SELECT date, CAST(month(date) AS INTEGER) AS month, CAST(dayofyear(date) AS INTEGER) AS day_of_year,
       CAST(isodow(date) - 1 AS INTEGER) AS day_of_week, CAST(weekofyear(date) AS INTEGER) AS week_of_year,
       CAST(quarter(date) AS INTEGER) AS quarter,
       CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       sin(2 * pi() * month(date) / 12) AS month_sin, cos(2 * pi() * month(date) / 12) AS month_cos,
       sin(2 * pi() * dayofyear(date) / 365) AS doy_sin, cos(2 * pi() * dayofyear(date) / 365) AS doy_cos
FROM (SELECT DISTINCT date FROM daily)"""


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperatures and humidities of earlier recorded days of each city."""
    return features.lag_features(Layers(spark, data_dir).daily_fresh)


_W = "OVER (PARTITION BY city ORDER BY date, country NULLS FIRST)"
LAG_FEATURES_SQL = f"""WITH {DAILY_CTE}
SELECT city, date,
       lag(avg_temp_c, 1) {_W} AS temp_lag1, lag(avg_temp_c, 2) {_W} AS temp_lag2,
       lag(avg_temp_c, 3) {_W} AS temp_lag3, lag(avg_temp_c, 7) {_W} AS temp_lag7,
       lag(avg_humidity, 1) {_W} AS humidity_lag1, lag(avg_humidity, 2) {_W} AS humidity_lag2,
       lag(avg_humidity, 3) {_W} AS humidity_lag3, lag(avg_humidity, 7) {_W} AS humidity_lag7
FROM daily"""


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling mean, spread and precipitation over the previous 3 and 7 days."""
    return features.rolling_features(Layers(spark, data_dir).daily_fresh)


def _frame(n: int) -> str:
    return f"OVER (PARTITION BY city ORDER BY date, country NULLS FIRST ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)"


ROLLING_FEATURES_SQL = f"""WITH {DAILY_CTE}
SELECT city, date,
       avg(avg_temp_c) {_frame(3)} AS temp_roll_mean_3d, avg(avg_temp_c) {_frame(7)} AS temp_roll_mean_7d,
       coalesce(stddev_samp(avg_temp_c) {_frame(3)}, 0.0) AS temp_roll_std_3d,
       coalesce(stddev_samp(avg_temp_c) {_frame(7)}, 0.0) AS temp_roll_std_7d,
       sum(avg_precipitation_mm) {_frame(3)} AS precip_roll_sum_3d,
       sum(avg_precipitation_mm) {_frame(7)} AS precip_roll_sum_7d
FROM daily"""


def next_day_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city-day labelled with the next recorded day's mean temperature."""
    return features.next_day_target(Layers(spark, data_dir).daily_fresh)


NEXT_DAY_TARGET_SQL = f"""WITH {DAILY_CTE}
SELECT city, date, avg_temp_c, lead(avg_temp_c, 1) {_W} AS target_next_temp FROM daily"""


def comfort_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature range, heat index, comfort score and severity per city-day."""
    return features.comfort_indices(Layers(spark, data_dir).daily_fresh)


_T, _R, _V, _P = "avg_temp_c", "avg_humidity", "avg_wind_speed_kmh", "avg_precipitation_mm"
COMFORT_INDICES_SQL = f"""WITH {DAILY_CTE},
idx AS (
SELECT city, date,
       round_even(CAST(max_temp_c AS DECIMAL(18,6)) - CAST(min_temp_c AS DECIMAL(18,6)), 2) AS temp_range_d,
       -8.78469475556 + 1.61139411 * {_T} + 2.33854883889 * {_R} - 0.14611605 * {_T} * {_R}
         - 0.012308094 * {_T} * {_T} - 0.016424828 * {_R} * {_R} + 0.002211732 * {_T} * {_T} * {_R}
         + 0.00072546 * {_T} * {_R} * {_R} - 0.000003582 * {_T} * {_T} * {_R} * {_R} AS hi,
       CASE WHEN {_T} IS NULL OR {_R} IS NULL OR {_V} IS NULL THEN NULL ELSE
         round_even((greatest(0, least(100, 100 - 4 * abs(CAST({_T} AS DECIMAL(18,6)) - 22)))
          + greatest(0, least(100, 100 - 2 * abs(CAST({_R} AS DECIMAL(18,6)) - 50)))
          + greatest(0, least(100, 100 - 3 * abs(CAST({_V} AS DECIMAL(18,6)) - 10)))) * 10 / 3
          , 0) / 10 END AS comfort,
       CASE WHEN {_P} > 20 AND {_V} > 60 THEN 4 WHEN {_V} > 50 THEN 3 WHEN {_P} > 15 THEN 2
            WHEN {_P} > 5 THEN 1 ELSE 0 END AS sev
FROM daily)
SELECT city, date, CAST(temp_range_d AS DOUBLE) AS temp_range,
       round_even(hi * 10, 0) / 10 AS heat_index, CAST(comfort AS DOUBLE) AS comfort_score,
       CAST(sev AS INTEGER) AS weather_severity,
       ['Normal', 'Light', 'Moderate', 'Severe', 'Extreme'][sev + 1] AS severity_label
FROM idx"""


def feature_table(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The 44-column model feature table over the fresh daily summaries, stored if any row has a target."""
    rows = cut_lineage(Layers(spark, data_dir).features_fresh)
    if rows.where(F.col(TARGET).isNotNull()).isEmpty():
        return rows
    return _replaced(rows, jobs.FEATURES_TABLE, warehouse)


FEATURE_TABLE_SQL = f"WITH {DAILY_CTE}{features_cte('daily')} SELECT * FROM feat"


def condition_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature, comfort and heat-index bands of every city-day."""
    return features.condition_bands(Layers(spark, data_dir).features_fresh)


def _band_sql(col: str, bounds: list[int]) -> str:
    steps = " + ".join(f"CAST({col} >= {b} AS INTEGER)" for b in bounds)
    return f"CASE WHEN {col} IS NULL THEN NULL ELSE CAST({steps} AS INTEGER) END"


CONDITION_BANDS_SQL = f"""WITH {DAILY_CTE}{features_cte('daily')}
SELECT city, date, {_band_sql('avg_temp_c', [18, 28, 35])} AS temp_band,
       {_band_sql('comfort_score', [40, 70])} AS comfort_band,
       {_band_sql('heat_index', [32, 40])} AS heat_band
FROM feat"""


def latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's latest feature row, the forecast input."""
    return features.latest_features(Layers(spark, data_dir).features_fresh)


LATEST_FEATURES_SQL = f"""WITH {DAILY_CTE}
SELECT city, country, date, avg_temp_c, avg_humidity, avg_wind_speed_kmh,
       CASE WHEN {_T} IS NULL OR {_R} IS NULL OR {_V} IS NULL THEN NULL ELSE
         CAST(round_even((greatest(0, least(100, 100 - 4 * abs(CAST({_T} AS DECIMAL(18,6)) - 22)))
          + greatest(0, least(100, 100 - 2 * abs(CAST({_R} AS DECIMAL(18,6)) - 50)))
          + greatest(0, least(100, 100 - 3 * abs(CAST({_V} AS DECIMAL(18,6)) - 10)))) * 10 / 3
          , 0) / 10 AS DOUBLE) END AS comfort_score,
       CAST(CASE WHEN {_P} > 20 AND {_V} > 60 THEN 4 WHEN {_V} > 50 THEN 3 WHEN {_P} > 15 THEN 2
            WHEN {_P} > 5 THEN 1 ELSE 0 END AS INTEGER) AS weather_severity
FROM daily QUALIFY row_number() OVER (PARTITION BY city ORDER BY date DESC, country DESC) = 1"""
