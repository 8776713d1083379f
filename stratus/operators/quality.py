"""Data quality: impossible readings and what they do to the daily table, and missed crawls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from stratus.functions.time import parse_crawl_time
from stratus.operators import clean, rollup
from stratus.session import cut_lineage

# Daily crawls start at 05:00, 11:00, 17:00 and 23:00 UTC.
FIRST_CRAWL_HOUR, CRAWL_HOURS = 5, 6


def implausible(temperature: Column, humidity: Column) -> Column:
    """True for values no weather has: a temperature outside [-60, 60] or a humidity outside [0, 100]. NULL is none."""
    return ~temperature.between(-60, 60) | F.coalesce(~humidity.between(0, 100), F.lit(False))


def split_implausible(typed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Plausible and implausible readings."""
    bad = implausible(F.col("temperature_c"), F.col("humidity"))
    return typed.where(~bad), typed.where(bad)


def clean_daily(typed: DataFrame) -> DataFrame:
    """Daily summaries without implausible readings.

    They go before one reading for each hour is chosen, so a sound reading
    of the same hour takes their place.
    """
    return rollup.daily_summary(clean.hourly_dedup(split_implausible(typed)[0]))


def daily_changes(daily: DataFrame, cleaned: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Each day with implausible readings, as the daily table has it with and without them."""
    keys = ["city", "country", "date"]
    shown = ["avg_temp_c", "avg_humidity", "sample_count"]

    def attach(days: DataFrame, other: DataFrame, prefix: str) -> DataFrame:
        # A missing country is a group of its own, so keys are compared null-safe.
        right = other.select(*[F.col(c).alias(f"_{c}") for c in keys], *[F.col(c).alias(prefix + c) for c in shown])
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys]
        return days.join(right, same, "left").drop(*[f"_{c}" for c in keys])

    days = quarantined.groupBy(*keys).agg(F.count(F.lit(1)).alias("implausible_rows"))
    return attach(attach(days, daily, ""), cleaned, "clean_")


def crawl_slot(crawled_at: Column) -> Column:
    """Number of the scheduled crawl whose slot holds a time; a slot lasts until the next crawl."""
    hours = F.floor(F.unix_seconds(crawled_at) / 3600)
    return F.floor((hours - FIRST_CRAWL_HOUR) / CRAWL_HOURS)


def slot_start(slot: Column) -> Column:
    return F.timestamp_seconds((slot * CRAWL_HOURS + FIRST_CRAWL_HOUR) * 3600)


def crawl_gaps(bronze: DataFrame, places: DataFrame) -> DataFrame:
    """Unbroken series of scheduled crawls in which a city was not read.

    ``outage_runs`` counts those in which no city was. Slots run from the
    first reading to the last. Slots without any reading are never written
    out: positions among the slots that have one tell how many lie in a gap.
    """
    read = cut_lineage(bronze.select("city", crawl_slot(parse_crawl_time(F.col("crawled_at"))).alias("slot")).where("slot is not null").distinct())
    # Four slots a day at most, however many readings.
    slots = read.select("slot").distinct().withColumn("position", F.row_number().over(Window.orderBy("slot")))
    span = slots.agg(F.min("slot").alias("first"), F.max("slot").alias("last"), F.count(F.lit(1)).alias("n")).first()
    if not span.n:
        return places.where("false").select("city", *[F.lit(None).cast(t).alias(c) for c, t in (
            ("gap_start", "timestamp"), ("gap_end", "timestamp"), ("missed_runs", "bigint"), ("outage_runs", "bigint"))])
    before_all = places.select("city", F.lit(span.first - 1).alias("slot"), F.lit(0).alias("position"))
    seen = read.join(places.select("city"), "city", "left_semi").join(slots, "slot").select("city", "slot", "position")
    in_city = Window.partitionBy("city").orderBy("slot")
    following = before_all.union(seen).select(
        "city", "slot", "position", F.lead("slot", 1, span.last + 1).over(in_city).alias("next"),
        F.lead("position", 1, span.n + 1).over(in_city).alias("next_position"))
    missed = F.col("next") - F.col("slot") - 1
    return following.where(missed > 0).select(
        "city", slot_start(F.col("slot") + 1).alias("gap_start"), slot_start(F.col("next")).alias("gap_end"),
        missed.alias("missed_runs"), (missed - (F.col("next_position") - F.col("position") - 1)).alias("outage_runs"))
