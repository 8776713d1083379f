"""Dashboard views over the gold and model tables.

Rankings carry an explicit ``rank`` column instead of relying on row order,
so results stay correct after any repartitioning. Cities grow with the data,
so no ranking of them sorts all of them in one task (``stratus.operators.order``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from stratus.functions import indices as ix
from stratus.operators.joins import semi_join_small
from stratus.operators.order import with_position, with_rank


def current_kpis(latest: DataFrame) -> DataFrame:
    """City count, hottest and coldest city with their temperatures, mean temperature.

    Implausible readings such as -999 count like any value.
    """
    hot = F.max(F.struct("temperature_c", "city"))
    cold = F.min(F.struct("temperature_c", "city"))
    return latest.agg(
        F.count(F.lit(1)).alias("n_cities"),
        hot.alias("hot"), cold.alias("cold"),
        F.avg("temperature_c").alias("mean_temp"),
    ).select("n_cities", F.col("hot.city").alias("hottest_city"),
             F.col("hot.temperature_c").alias("hottest_temp"),
             F.col("cold.city").alias("coldest_city"),
             F.col("cold.temperature_c").alias("coldest_temp"), "mean_temp")


def distinct_cities(daily: DataFrame) -> DataFrame:
    """Sorted distinct cities with their 1-based position (code-point order)."""
    cities = daily.select("city").where(F.col("city").isNotNull()).distinct()
    return with_position(cities, ["city"], "position").withColumn("position", F.col("position").cast("int"))


def first_cities(daily: DataFrame, n: int) -> DataFrame:
    """The first ``n`` distinct cities in code-point order (a top-n list)."""
    return daily.select("city").where(F.col("city").isNotNull()).distinct().orderBy("city").limit(n)


def trend_cities(daily: DataFrame, n: int = 5) -> DataFrame:
    """Daily mean temperature of the first ``n`` cities in sorted order."""
    chosen = first_cities(daily, n)
    return semi_join_small(daily, chosen, ["city"], max_rows=n).select("city", "date", "avg_temp_c")


def temperature_pivot(daily: DataFrame, cities: Sequence[str]) -> DataFrame:
    """One row per date, one column per chosen city holding ``avg_temp_c``.

    Gaps are NULL. Only the chosen cities' rows are read and the pivot
    values are given explicitly, so no extra pass discovers them.
    """
    cities = list(cities)
    picked = daily.where(F.col("city").isin(cities))
    return (picked.groupBy("date").pivot("city", cities).agg(F.max("avg_temp_c"))
            .orderBy("date"))


def current_ranking(latest: DataFrame) -> DataFrame:
    """Cities by current temperature, hottest first, with a colour band."""
    return with_rank(latest, "temperature_c").select(
        "city", "country", "temperature_c", "humidity", "weather_desc", "crawled_at", "rank",
        ix.band(F.col("temperature_c"), ix.CURRENT_TEMP_BANDS).alias("temp_band"))


def climate_ranking(stats: DataFrame) -> DataFrame:
    """Cities by long-run mean temperature, warmest first; NULL ranks last."""
    return with_rank(stats, "overall_avg_temp").select("city", "country", "overall_avg_temp", "rank")


def daily_trends(daily: DataFrame) -> DataFrame:
    """Temperature, precipitation and UV series of all cities."""
    return daily.select("city", "date", "avg_temp_c", "avg_precipitation_mm", "avg_uv_index")


def city_history(daily: DataFrame, city: str) -> DataFrame:
    """One city's daily rows, oldest first. The name is matched exactly."""
    return daily.where(F.col("city") == F.lit(city)).orderBy("date")


def recent_ingests(bronze: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most recently ingested bronze records, ranked 1..n."""
    top = bronze.orderBy(F.desc("ingested_at")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("ingested_at"))).cast("int")
    return top.select("city", "temperature_c", "humidity", "crawled_at", "source_file",
                      "source_seq", "ingested_at", rank.alias("rank"))


def forecast_ranking(forecast: DataFrame) -> DataFrame:
    """Cities by tomorrow's forecast, hottest first, with a colour band."""
    return with_rank(forecast, "forecast_temp_next_day").select(
        "city", "forecast_temp_next_day", "forecast_date", "rank",
        ix.band(F.col("forecast_temp_next_day"), ix.DAILY_TEMP_BANDS).alias("band"))


def city_predictions(test_predictions: DataFrame, city: str) -> DataFrame:
    """One city's test predictions against the actual value, with gap and band."""
    rows = test_predictions.where(F.col("city") == F.lit(city))
    return rows.select("city", "date", "target_next_temp", "pred_best",
                       F.abs(F.col("pred_best") - F.col("target_next_temp")).alias("gap"),
                       ix.error_band(F.col("abs_error")).alias("error_band"))


def model_leaderboard(metrics: DataFrame) -> DataFrame:
    """Models by ascending test RMSE; the selected model is the headline."""
    rank = F.rank().over(Window.orderBy(F.asc_nulls_last("rmse_test"))).cast("int")
    return metrics.select("model", "rmse_test", rank.alias("rank"),
                          F.coalesce(F.col("is_best"), F.lit(False)).alias("headline"))


def prediction_timeline(full_predictions: DataFrame) -> DataFrame:
    """All history predictions for the actual-against-predicted chart."""
    return full_predictions.select("city", "date", "avg_temp_c", "target_next_temp",
                                   "predicted_temp", "split")


def top_features(importance: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` most important model inputs."""
    return importance.where(F.col("rank") <= n)
