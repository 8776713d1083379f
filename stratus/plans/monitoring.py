"""Quality queries: impossible readings in the daily table, and crawls that were missed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.operators import quality
from stratus.plans import jobs
from stratus.plans.layers import Layers
from stratus.plans.sqltext import DAILY_CTE
from stratus.session import cut_lineage
from stratus.sources.sinks import Warehouse

QUARANTINE_TABLE = "implausible_readings"
CLEAN_DAILY_TABLE = "gold_weather_daily_clean"


def clean_daily_rebuild(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Rebuild the daily table without impossible readings, set these aside, and report every day that changes."""
    layers = Layers(spark, data_dir)
    wh = warehouse or jobs.fresh_warehouse(spark)
    wh.replace(quality.split_implausible(layers.typed)[1], QUARANTINE_TABLE)
    wh.replace(quality.clean_daily(layers.typed), CLEAN_DAILY_TABLE)
    return cut_lineage(quality.daily_changes(layers.daily_fresh, wh.read(CLEAN_DAILY_TABLE), wh.read(QUARANTINE_TABLE)))


_BAD = "(temperature_c NOT BETWEEN -60 AND 60 OR coalesce(humidity NOT BETWEEN 0 AND 100, false))"
_CLEAN_CTE = DAILY_CTE.replace("WHERE city IS NOT NULL", f"WHERE NOT {_BAD} AND city IS NOT NULL")
CLEAN_DAILY_REBUILD_SQL = f"""WITH days AS (
    SELECT city, country, CAST(TRY_CAST(crawled_at AS TIMESTAMP) AS DATE) AS date, count(*) AS implausible_rows
    FROM readings WHERE city IS NOT NULL AND temperature_c IS NOT NULL AND {_BAD} GROUP BY ALL),
d AS (WITH {DAILY_CTE} SELECT * FROM daily),
c AS (WITH {_CLEAN_CTE} SELECT * FROM daily)
SELECT days.*, d.avg_temp_c, d.avg_humidity, d.sample_count, c.avg_temp_c AS clean_avg_temp_c,
       c.avg_humidity AS clean_avg_humidity, c.sample_count AS clean_sample_count
FROM days LEFT JOIN d ON d.city = days.city AND d.country IS NOT DISTINCT FROM days.country AND d.date = days.date
LEFT JOIN c ON c.city = days.city AND c.country IS NOT DISTINCT FROM days.country AND c.date = days.date"""


def crawl_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled crawls that each city missed, and how many of them were outages of the whole collector."""
    layers = Layers(spark, data_dir)
    return quality.crawl_gaps(layers.bronze, layers.places)


CRAWL_GAPS_SQL = """WITH seen AS (
    SELECT DISTINCT city, CAST(floor((epoch(TRY_CAST(crawled_at AS TIMESTAMP)) - 18000) / 21600) AS BIGINT) AS slot
    FROM readings WHERE TRY_CAST(crawled_at AS TIMESTAMP) IS NOT NULL),
slots AS (SELECT unnest(generate_series((SELECT min(slot) FROM seen), (SELECT max(slot) FROM seen))) AS slot),
missed AS (SELECT p.city, s.slot, s.slot NOT IN (SELECT slot FROM seen) AS outage,
                  s.slot - row_number() OVER (PARTITION BY p.city ORDER BY s.slot) AS gap
           FROM places p CROSS JOIN slots s
           WHERE NOT EXISTS (SELECT 1 FROM seen WHERE seen.city = p.city AND seen.slot = s.slot))
SELECT city, to_timestamp(min(slot) * 21600 + 18000) AS gap_start, to_timestamp((max(slot) + 1) * 21600 + 18000) AS gap_end,
       count(*) AS missed_runs, count_if(outage) AS outage_runs
FROM missed GROUP BY city, gap"""


SEVERE_WEATHER_ALERTS_SQL = """WITH m AS (
    SELECT city, TRY_CAST(crawled_at AS TIMESTAMPTZ) AS crawled,
           max(CASE WHEN precipitation_mm > 20 AND wind_speed_kmh > 60 THEN 4 WHEN wind_speed_kmh > 50 THEN 3
                    WHEN precipitation_mm > 15 THEN 2 WHEN precipitation_mm > 5 THEN 1 ELSE 0 END) AS severity
    FROM readings WHERE city IS NOT NULL AND temperature_c IS NOT NULL AND TRY_CAST(crawled_at AS TIMESTAMPTZ) IS NOT NULL
    GROUP BY ALL),
s AS (SELECT *, lead(crawled) OVER w AS following, sum(CASE WHEN severity = 0 THEN 1 ELSE 0 END) OVER w AS series FROM m WINDOW w AS (PARTITION BY city ORDER BY crawled))
SELECT city, min(crawled) AS started_at, max(crawled) AS last_severe_at, arg_max(coalesce(following, 'infinity'), crawled) AS cleared_at,
       count(*) AS moments, CAST(max(severity) AS INTEGER) AS peak_severity,
       ['Normal', 'Light', 'Moderate', 'Severe', 'Extreme'][max(severity) + 1] AS severity_label
FROM s WHERE severity > 0 GROUP BY city, series"""
SEVERE_WEATHER_ALERTS_SQL = f"SELECT * REPLACE (nullif(cleared_at, 'infinity') AS cleared_at) FROM ({SEVERE_WEATHER_ALERTS_SQL})"
