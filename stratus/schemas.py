"""Column layouts shared by every layer of the pipeline."""

from __future__ import annotations

from pyspark.sql import types as T

# The 27 fields of an observation record, in landing-file order, with the
# types bronze stores them in.
RAW_FIELDS: list[tuple[str, T.DataType]] = [
    ("city", T.StringType()),
    ("country", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("timezone", T.StringType()),
    ("temperature_c", T.DoubleType()),
    ("feels_like_c", T.DoubleType()),
    ("humidity", T.LongType()),
    ("pressure_hpa", T.DoubleType()),
    ("precipitation_mm", T.DoubleType()),
    ("rain_mm", T.DoubleType()),
    ("cloud_cover_pct", T.LongType()),
    ("visibility_m", T.DoubleType()),
    ("wind_speed_kmh", T.DoubleType()),
    ("wind_direction_deg", T.LongType()),
    ("wind_gusts_kmh", T.DoubleType()),
    ("uv_index", T.DoubleType()),
    ("weather_code", T.LongType()),
    ("weather_desc", T.StringType()),
    ("temp_max_c", T.DoubleType()),
    ("temp_min_c", T.DoubleType()),
    ("precip_sum_mm", T.DoubleType()),
    ("wind_max_kmh", T.DoubleType()),
    ("uv_index_max", T.DoubleType()),
    ("sunrise", T.StringType()),
    ("sunset", T.StringType()),
    ("crawled_at", T.StringType()),
]
RAW_COLUMNS = [name for name, _ in RAW_FIELDS]
RAW_SCHEMA = T.StructType([T.StructField(n, t) for n, t in RAW_FIELDS])

# Lineage columns bronze adds to each record.
LINEAGE_FIELDS: list[tuple[str, T.DataType]] = [
    ("ingested_at", T.TimestampType()),
    ("source_file", T.StringType()),
    ("source_seq", T.LongType()),
]
BRONZE_SCHEMA = T.StructType([T.StructField(n, t) for n, t in RAW_FIELDS + LINEAGE_FIELDS])

# Silver (typed, clean) observations: fixed types and the UTC date and hour.
SILVER_FIELDS: list[tuple[str, T.DataType]] = [
    ("city", T.StringType()),
    ("country", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("timezone", T.StringType()),
    ("temperature_c", T.DoubleType()),
    ("feels_like_c", T.DoubleType()),
    ("temp_min_c", T.DoubleType()),
    ("temp_max_c", T.DoubleType()),
    ("humidity", T.IntegerType()),
    ("pressure_hpa", T.DoubleType()),
    ("cloud_cover_pct", T.IntegerType()),
    ("visibility_m", T.IntegerType()),
    ("precipitation_mm", T.DoubleType()),
    ("rain_mm", T.DoubleType()),
    ("precip_sum_mm", T.DoubleType()),
    ("wind_speed_kmh", T.DoubleType()),
    ("wind_direction_deg", T.IntegerType()),
    ("wind_gusts_kmh", T.DoubleType()),
    ("wind_max_kmh", T.DoubleType()),
    ("weather_code", T.IntegerType()),
    ("weather_desc", T.StringType()),
    ("uv_index", T.DoubleType()),
    ("uv_index_max", T.DoubleType()),
    ("sunrise", T.StringType()),
    ("sunset", T.StringType()),
    ("crawled_at", T.TimestampType()),
    ("ingested_at", T.TimestampType()),
    ("date", T.DateType()),
    ("hour", T.IntegerType()),
]
SILVER_COLUMNS = [name for name, _ in SILVER_FIELDS]
SILVER_SCHEMA = T.StructType([T.StructField(n, t) for n, t in SILVER_FIELDS])

# Daily summary per city, country and UTC day.
DAILY_FIELDS: list[tuple[str, T.DataType]] = [
    ("city", T.StringType()),
    ("country", T.StringType()),
    ("date", T.DateType()),
    ("avg_temp_c", T.DoubleType()),
    ("max_temp_c", T.DoubleType()),
    ("min_temp_c", T.DoubleType()),
    ("avg_feels_like_c", T.DoubleType()),
    ("avg_humidity", T.DoubleType()),
    ("avg_pressure_hpa", T.DoubleType()),
    ("avg_wind_speed_kmh", T.DoubleType()),
    ("max_wind_speed_kmh", T.DoubleType()),
    ("avg_cloud_pct", T.DoubleType()),
    ("avg_precipitation_mm", T.DoubleType()),
    ("avg_uv_index", T.DoubleType()),
    ("sample_count", T.LongType()),
]
DAILY_COLUMNS = [name for name, _ in DAILY_FIELDS]
DAILY_SCHEMA = T.StructType([T.StructField(n, t) for n, t in DAILY_FIELDS])

CALENDAR_COLUMNS = ["month", "day_of_year", "day_of_week", "week_of_year", "quarter",
                    "is_weekend", "month_sin", "month_cos", "doy_sin", "doy_cos"]
LAG_STEPS = (1, 2, 3, 7)
LAG_COLUMNS = ([f"temp_lag{k}" for k in LAG_STEPS] + [f"humidity_lag{k}" for k in LAG_STEPS])
ROLL_SIZES = (3, 7)
ROLLING_COLUMNS = ([f"temp_roll_mean_{n}d" for n in ROLL_SIZES]
                   + [f"temp_roll_std_{n}d" for n in ROLL_SIZES]
                   + [f"precip_roll_sum_{n}d" for n in ROLL_SIZES])
INDEX_COLUMNS = ["temp_range", "heat_index", "comfort_score", "weather_severity"]
TARGET = "target_next_temp"

# The 44 columns of the model feature table.
FEATURE_COLUMNS = (DAILY_COLUMNS + CALENDAR_COLUMNS + LAG_COLUMNS + ROLLING_COLUMNS
                   + INDEX_COLUMNS + [TARGET])

# The 32 model inputs taken from the feature table, in model order.
MODEL_INPUTS = [
    "avg_temp_c", "avg_feels_like_c", "avg_humidity", "avg_pressure_hpa",
    "avg_wind_speed_kmh", "max_wind_speed_kmh", "avg_cloud_pct", "avg_precipitation_mm",
    "avg_uv_index", "temp_range", "heat_index", "comfort_score", "weather_severity",
    "month_sin", "month_cos", "doy_sin", "doy_cos", "day_of_week", "is_weekend", "quarter",
    "temp_lag1", "temp_lag2", "temp_lag3", "temp_lag7", "humidity_lag1", "humidity_lag3",
    "temp_roll_mean_3d", "temp_roll_mean_7d", "temp_roll_std_3d", "temp_roll_std_7d",
    "precip_roll_sum_3d", "precip_roll_sum_7d",
]
CITY_CODE = "city_encoded"
CLUSTER = "kmeans_cluster"
