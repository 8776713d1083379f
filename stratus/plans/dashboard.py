"""Dashboard queries: current conditions, rankings, trends and city pages.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame over
the gold layers of that folder. ``*_SQL`` constants state the same results
in DuckDB SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.operators import rollup, serving
from stratus.plans.layers import Layers
from stratus.plans.refine import CITY_STATS_SQL, LATEST_SNAPSHOT_SQL
from stratus.plans.sqltext import DAILY_CTE, HISTORY_CTE

# Cities a trend chart shows by default.
TREND_CITY_COUNT = 5


def current_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """City count, hottest and coldest city now, and mean current temperature."""
    return serving.current_kpis(Layers(spark, data_dir).latest)


def current_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities by current temperature, hottest first, with a colour band."""
    return serving.current_ranking(Layers(spark, data_dir).latest)


CURRENT_RANKING_SQL = f"""WITH latest AS ({LATEST_SNAPSHOT_SQL})
SELECT city, country, temperature_c, humidity, weather_desc, crawled_at,
       CAST(rank() OVER (ORDER BY temperature_c DESC NULLS LAST) AS INTEGER) AS rank,
       CAST((temperature_c >= 10)::INT + (temperature_c >= 20)::INT + (temperature_c >= 32)::INT
            + (temperature_c >= 38)::INT AS INTEGER) AS temp_band
FROM latest"""


def distinct_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct cities of the daily table with their positions."""
    return serving.distinct_cities(Layers(spark, data_dir).daily_fresh)


DISTINCT_CITIES_SQL = f"""WITH {DAILY_CTE}
SELECT city, CAST(row_number() OVER (ORDER BY city COLLATE C) AS INTEGER) AS position
FROM (SELECT DISTINCT city FROM daily WHERE city IS NOT NULL)"""


def climate_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities by long-run mean temperature, warmest first."""
    return serving.climate_ranking(rollup.city_stats(Layers(spark, data_dir).daily_history))


CLIMATE_RANKING_SQL = f"""WITH stats AS ({CITY_STATS_SQL})
SELECT city, country, overall_avg_temp,
       CAST(rank() OVER (ORDER BY overall_avg_temp DESC NULLS LAST) AS INTEGER) AS rank
FROM stats"""


def daily_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature, precipitation and UV series of all cities."""
    return serving.daily_trends(Layers(spark, data_dir).daily_history)


DAILY_TRENDS_SQL = f"""WITH {HISTORY_CTE}
SELECT city, date, avg_temp_c, avg_precipitation_mm, avg_uv_index FROM history"""


def city_history(spark: SparkSession, data_dir: str, city: str | None = None) -> DataFrame:
    """One city's full daily history, by default the first city of the city list."""
    layers = Layers(spark, data_dir)
    chosen = city if city is not None else layers.first_city
    return serving.city_history(layers.daily_history, chosen)


CITY_HISTORY_SQL = f"""WITH {HISTORY_CTE}
SELECT * FROM history WHERE city = (SELECT min_by(city, city_id) FROM places)"""


def trend_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean temperature of the first five cities in sorted order."""
    return serving.trend_cities(Layers(spark, data_dir).daily_history, TREND_CITY_COUNT)


TREND_CITIES_SQL = f"""WITH {HISTORY_CTE},
chosen AS (SELECT DISTINCT city FROM history ORDER BY city COLLATE C LIMIT {TREND_CITY_COUNT})
SELECT city, date, avg_temp_c FROM history WHERE city IN (SELECT city FROM chosen)"""


def temperature_pivot(spark: SparkSession, data_dir: str,
                      cities: list[str] | None = None) -> DataFrame:
    """Daily mean temperature, one row per date and one column per chosen city.

    By default the chosen cities are the first five in sorted order, the
    trend chart's selection. The list is a top-n, so collecting it is bounded.
    """
    daily = Layers(spark, data_dir).daily_history
    if cities is None:
        cities = [r["city"] for r in serving.first_cities(daily, TREND_CITY_COUNT).collect()]
    return serving.temperature_pivot(daily, cities)


CURRENT_KPIS_SQL = f"""WITH latest AS ({LATEST_SNAPSHOT_SQL})
SELECT count(*) AS n_cities, max({{'t': temperature_c, 'c': city}}).c AS hottest_city,
       max(temperature_c) AS hottest_temp, min({{'t': temperature_c, 'c': city}}).c AS coldest_city,
       min(temperature_c) AS coldest_temp, avg(temperature_c) AS mean_temp
FROM latest"""
