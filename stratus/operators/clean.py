"""Bronze to silver: typing, completeness filter, hourly dedup, merge, flags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F, types as T

from stratus.functions.time import parse_crawl_time, utc_date, utc_hour
from stratus.operators.pick import first_per_key
from stratus.schemas import SILVER_COLUMNS, SILVER_FIELDS


def _typed(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.IntegerType):
        # Whole numbers may arrive as bigint, double or text ("24140.0"):
        # going through double accepts all three without failing the job.
        return col.try_cast("double").try_cast("int")
    if isinstance(dtype, T.DoubleType):
        as_double = col.try_cast("double")
        return F.nanvl(as_double, F.lit(None).cast("double"))
    if isinstance(dtype, T.StringType):
        return col.cast("string")
    return col


def typed_readings(bronze: DataFrame) -> DataFrame:
    """Cast bronze records to silver types and keep complete records.

    ``crawled_at`` is parsed from the collector's ISO text as UTC; ``date``
    and ``hour`` are its UTC calendar day and hour. Records without a city
    or a temperature (NaN is none) are dropped; implausible values are kept. Lineage
    columns other than ``ingested_at`` are dropped.
    """
    crawled = parse_crawl_time(F.col("crawled_at").cast("string"))
    cols = []
    for name, dtype in SILVER_FIELDS:
        if name == "crawled_at":
            cols.append(crawled.alias(name))
        elif name == "ingested_at":
            cols.append(F.col(name).cast("timestamp").alias(name))
        elif name == "date":
            cols.append(utc_date(crawled).alias(name))
        elif name == "hour":
            cols.append(utc_hour(crawled).alias(name))
        else:
            cols.append(_typed(F.col(name), dtype).alias(name))
    return bronze.select(*cols).where(F.col("city").isNotNull() & F.col("temperature_c").isNotNull())


def hourly_dedup(typed: DataFrame) -> DataFrame:
    """One reading per city and UTC clock hour: the earliest one.

    The survivor has the earliest ``crawled_at``, then the earliest
    ``ingested_at``; remaining ties are broken by the other columns, so
    identical rows collapse and the choice never depends on partitioning. A
    city that sends many requests per hour is cut to one row per partition
    before the shuffle (see ``stratus.operators.pick``).
    """
    keys = ["city", "date", "hour"]
    order = ["crawled_at", "ingested_at"] + [c for c in SILVER_COLUMNS if c not in keys
                                             and c not in ("crawled_at", "ingested_at")]
    return first_per_key(typed.select(*SILVER_COLUMNS), keys, order)


def build_silver(bronze: DataFrame) -> DataFrame:
    """Typed, complete, hourly-deduplicated observations."""
    return hourly_dedup(typed_readings(bronze))


def valid_flags(silver: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """Flag physically plausible observations without dropping any.

    Valid means temperature in [-60, 60] and humidity in [0, 100], bounds
    included; a NULL in either makes the row invalid.
    """
    valid = (F.col("temperature_c").between(-60, 60) & F.col("humidity").between(0, 100))
    return silver.select(
        "city", "crawled_at", "temperature_c", "humidity",
        F.coalesce(valid, F.lit(False)).alias("is_valid"),
        (processed_at if processed_at is not None else F.current_timestamp()).alias("processed_at"),
    )


def merge_new(existing: DataFrame, new: DataFrame,
              keys: Sequence[str] = ("city", "crawled_at")) -> DataFrame:
    """Rows of ``new`` whose key matches no row of ``existing`` (insert-only).

    Existing rows are never updated. A NULL key never matches, so such rows
    are inserted. When both sides carry ``date`` (derived from
    ``crawled_at``) it joins the keys too: equal crawl times share a date.
    """
    join_keys = list(keys)
    if "crawled_at" in join_keys and "date" in existing.columns and "date" in new.columns:
        join_keys.append("date")
    inserted = new.join(existing.select(*join_keys), on=join_keys, how="left_anti")
    return inserted.select(*new.columns)


def on_dates_of(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """The rows of a date-partitioned table on the dates that ``batch`` touches.

    The distinct dates are looked up first and become a plain filter, so
    only their partitions are read.
    """
    dates = [r["date"] for r in batch.select("date").where(F.col("date").isNotNull()).distinct().collect()]
    return stored.where(F.col("date").isin(dates))
