"""Alerts: unbroken series of severe weather in a city."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from stratus.functions.indices import severity_label, weather_severity

MOMENTS = "city string, crawled_at timestamp, severity int, date date"


def severity_moments(typed: DataFrame) -> DataFrame:
    """One row per city and crawl time with the greatest severity read there, so repeated readings change nothing."""
    severity = weather_severity(F.col("precipitation_mm"), F.col("wind_speed_kmh"))
    return typed.where("crawled_at is not null").groupBy("city", "crawled_at").agg(
        F.max(severity).alias("severity"), F.min("date").alias("date"))


def find_alerts(moments: DataFrame) -> DataFrame:
    """Every longest series of a city's consecutive moments with severity above 0.

    ``cleared_at`` is the next moment after the series, NULL while there is none.
    """
    in_city = Window.partitionBy("city").orderBy("crawled_at")
    calm_so_far = F.count_if(F.col("severity") == 0).over(in_city)
    marked = moments.select("city", "crawled_at", "severity", calm_so_far.alias("series"), F.lead("crawled_at").over(in_city).alias("next"))
    alerts = marked.where("severity > 0").groupBy("city", "series").agg(
        F.min("crawled_at").alias("started_at"), F.max("crawled_at").alias("last_severe_at"),
        F.max_by("next", "crawled_at").alias("cleared_at"), F.count(F.lit(1)).alias("moments"), F.max("severity").alias("peak_severity"))
    return alerts.drop("series").withColumn("severity_label", severity_label(F.col("peak_severity")))
