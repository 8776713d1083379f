"""Silver to gold: daily summaries, accumulation, snapshots and statistics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, functions as F

from stratus.functions.indices import exact, exact_mean, round_half_even, round_half_up
from stratus.operators.pick import first_per_key
from stratus.schemas import DAILY_COLUMNS, SILVER_COLUMNS, TARGET


def daily_summary(silver: DataFrame) -> DataFrame:
    """One row per city, country and UTC day.

    Means are exact means of the non-null values rounded half away from
    zero: temperature, feels-like, wind and precipitation to 2 places,
    humidity, pressure, cloud and UV to 1. Extremes come from the current
    temperature and wind readings, not the API's daily forecast fields.
    ``sample_count`` counts silver rows. A NULL country is its own group.
    """
    def mean(col: str, places: int):
        return round_half_up(exact_mean(F.col(col)), places)

    def extreme(fn, col: str):
        return round_half_up(fn(exact(F.col(col))), 2)

    return (silver.groupBy("city", "country", "date").agg(
        mean("temperature_c", 2).alias("avg_temp_c"),
        extreme(F.max, "temperature_c").alias("max_temp_c"),
        extreme(F.min, "temperature_c").alias("min_temp_c"),
        mean("feels_like_c", 2).alias("avg_feels_like_c"),
        mean("humidity", 1).alias("avg_humidity"),
        mean("pressure_hpa", 1).alias("avg_pressure_hpa"),
        mean("wind_speed_kmh", 2).alias("avg_wind_speed_kmh"),
        extreme(F.max, "wind_speed_kmh").alias("max_wind_speed_kmh"),
        mean("cloud_cover_pct", 1).alias("avg_cloud_pct"),
        mean("precipitation_mm", 2).alias("avg_precipitation_mm"),
        mean("uv_index", 1).alias("avg_uv_index"),
        F.count(F.lit(1)).alias("sample_count"),
    ).select(*DAILY_COLUMNS))


def _fullest(daily: DataFrame, priority: str | None = None) -> DataFrame:
    """Keep, per (city, date), the row with the greatest sample_count.

    Ties go to the greatest ``priority`` when given, then to a fixed order
    of the remaining columns, so identical repeats collapse to one row.
    Repeated appends of one hot city are cut per partition before the
    shuffle (see ``stratus.operators.pick``).
    """
    keys = ["city", "date"]
    rest = [c for c in DAILY_COLUMNS if c not in keys and c != "sample_count"]
    order = ["sample_count"] + ([priority] if priority else []) + rest
    return first_per_key(daily, keys, order, descending=True).select(*DAILY_COLUMNS)


def keep_fullest_day(daily: DataFrame) -> DataFrame:
    """Reduce a daily table with repeated appends to one row per city and day."""
    return _fullest(daily.select(*DAILY_COLUMNS))


def accumulate_daily(history: DataFrame, fresh: DataFrame) -> DataFrame:
    """Add fresh daily summaries to the stored daily table.

    Per (city, date) the fuller count wins and a fresh row wins a tie, so
    days that have left silver survive and a thinner recount never replaces
    a fuller stored day.
    """
    stored = history.select(*DAILY_COLUMNS).withColumn("_fresh", F.lit(0))
    new = fresh.select(*DAILY_COLUMNS).withColumn("_fresh", F.lit(1))
    return _fullest(stored.unionByName(new), priority="_fresh")


def latest_snapshot(silver: DataFrame) -> DataFrame:
    """The newest silver row of each city, all columns unchanged."""
    order = ["crawled_at", "ingested_at"] + [c for c in SILVER_COLUMNS
                                             if c not in ("city", "crawled_at", "ingested_at")]
    return first_per_key(silver.select(*SILVER_COLUMNS), ["city"], order, descending=True)


def history_coverage(daily: DataFrame) -> DataFrame:
    """Days of history and date span per city, plus the shortest history.

    ``min_days`` is a scalar subquery over the per-city result, so no window
    gathers all cities into one partition.
    """
    per_city = daily.groupBy("city").agg(
        F.countDistinct("date").alias("n_days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    shortest = per_city.select(F.min("n_days")).scalar()
    return per_city.select("city", "n_days", "first_date", "last_date", shortest.alias("min_days"))


def city_stats(daily: DataFrame) -> DataFrame:
    """Summary of each city's whole daily history.

    Means are unweighted over daily rows and skip NULLs; all doubles are
    rounded half to even to 2 places from exact decimal values. The
    standard deviation is the sample one (NULL for a single day); total
    precipitation is 0 when every day lacks it. A NULL country is kept as
    its own group.
    """
    def r2(c):
        return round_half_even(c, 2)

    return daily.groupBy("city", "country").agg(
        F.count(F.lit(1)).alias("days_tracked"),
        r2(exact_mean(F.col("avg_temp_c"))).alias("overall_avg_temp"),
        r2(F.max(exact(F.col("max_temp_c")))).alias("overall_max_temp"),
        r2(F.min(exact(F.col("min_temp_c")))).alias("overall_min_temp"),
        r2(F.stddev_samp(F.col("avg_temp_c")).try_cast("decimal(30,10)")).alias("temp_std"),
        r2(exact_mean(F.col("avg_humidity"))).alias("avg_humidity"),
        r2(exact_mean(F.col("avg_wind_speed_kmh"))).alias("avg_wind_speed"),
        r2(exact_mean(F.col("avg_precipitation_mm"))).alias("avg_precipitation"),
        r2(exact_mean(F.col("avg_uv_index"))).alias("avg_uv_index"),
        r2(exact_mean(F.col("avg_cloud_pct"))).alias("avg_cloud_pct"),
        r2(F.coalesce(F.sum(exact(F.col("avg_precipitation_mm"))), F.lit(0).cast("decimal(34,6)")))
        .alias("total_precipitation"),
        F.min("date").alias("first_recorded"),
        F.max("date").alias("last_recorded"),
    )


def layer_counts(layers: Mapping[str, DataFrame], features: DataFrame | None = None) -> DataFrame:
    """Row count of each named layer, plus labelled feature rows.

    Each count is an aggregate over its own plan; the layers are stacked
    with ``unionByName`` so the result is one small DataFrame.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("layer"), "rows")
             for name, df in layers.items()]
    if features is not None:
        parts.append(features.agg(F.count(F.col(TARGET)).alias("rows"))
                     .select(F.lit("labelled").alias("layer"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
