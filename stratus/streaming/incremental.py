"""Incremental maintenance of bronze, silver, the daily table and weather alerts.

Each stream keeps its progress in a checkpoint folder (shared storage on a
cluster), so a stop and restart resumes where it left off. Writes inside
``foreachBatch`` are idempotent, which makes a replayed micro-batch - after
a failure between writing and committing the offset - harmless:

* bronze writes each micro-batch to its own ``batch_id=<n>`` folder with
  overwrite, so a replay rewrites the same files;
* silver inserts only city-hours it does not hold yet;
* alerts are found again from the stored moments, which a replay leaves as they are;
* the daily table overwrites only the date partitions a batch touches,
  recomputed from everything stored so far.

No watermark is used: late readings are always accepted and revise their
day, as the batch jobs do when they reread bronze.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from stratus.operators import alerts, clean, rollup
from stratus.schemas import BRONZE_SCHEMA, DAILY_COLUMNS, SILVER_COLUMNS
from stratus.session import cut_lineage
from stratus.sources import landing
from stratus.sources.sinks import Warehouse

BRONZE_TABLE = "bronze_weather_raw"
QUARANTINE_TABLE = "landing_quarantine"
SILVER_TABLE = "silver_weather_clean"
DAILY_TABLE = "gold_weather_daily"
MOMENTS_TABLE = "severity_moments"
ALERTS_TABLE = "severe_weather_alerts"
# Fields newer collectors add to each record, with their types.
LATER_FIELDS = [("dew_point_c", "double")]


def landing_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Files arriving in a landing folder as a stream of ``(file_name, content)``."""
    reader = spark.readStream.format("text").option("wholetext", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder).select(F.col("_metadata.file_name").alias("file_name"),
                                      F.col("value").alias("content"))


def bronze_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bronze Parquet files arriving in a folder, as a stream with the bronze schema."""
    reader = spark.readStream.schema(BRONZE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# ---- bronze -------------------------------------------------------------------

def load_landing_batch(files: DataFrame, warehouse: Warehouse, batch_id: int,
                       table: str = BRONZE_TABLE, quarantine: str = QUARANTINE_TABLE) -> None:
    """Load one micro-batch of landing files into bronze, quarantining bad files.

    Only numbered files (``weather_latest<N>.json``) are loaded. Fields
    beyond the 27 widen the table; older rows read NULL in them.
    """
    numbered = landing.numbered_files(files)
    parsed = landing.parse_files(numbered).persist()
    try:
        bad = parsed.where(~F.col("ok")).select("file_name", "source_seq", F.lit(batch_id).alias("batch_id"))
        if not bad.isEmpty():
            bad.write.mode("overwrite").parquet(f"{warehouse.path(quarantine)}/batch_id={batch_id}")
            warehouse.widen(quarantine, bad.schema)
        records = landing.explode_records(parsed, keep=["file_name", "source_seq"])
        extras = landing.extra_fields(records, warehouse.schema(table))
        out = landing.bronze_records(records, extras, datetime.now(timezone.utc))
        out.write.mode("overwrite").parquet(f"{warehouse.path(table)}/batch_id={batch_id}")
        warehouse.widen(table, out.withColumn("batch_id", F.lit(batch_id)).schema)
    finally:
        parsed.unpersist()


def start_bronze_ingest(files: DataFrame, warehouse: Warehouse, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Load every new landing file into bronze exactly once."""
    return _run(files, lambda df, bid: load_landing_batch(df, warehouse, bid), checkpoint, available_now)


# ---- silver -------------------------------------------------------------------

SILVER_KEYS = ["city", "date", "hour"]


def merge_silver_batch(bronze_rows: DataFrame, warehouse: Warehouse, table: str = SILVER_TABLE) -> DataFrame:
    """Insert the batch's new city-hours into silver; returns the batch's typed rows.

    The batch is reduced to one reading per city and hour, then inserted
    only for city-hours silver does not hold yet. Only the partitions of the
    batch's dates are read.
    """
    typed = clean.typed_readings(bronze_rows)
    fresh = clean.hourly_dedup(typed)
    stored = warehouse.find(table, fresh.schema)
    if stored is not None:
        fresh = cut_lineage(fresh)
        stored = clean.on_dates_of(stored, fresh)
        fresh = fresh.join(stored.select(*SILVER_KEYS), on=SILVER_KEYS, how="left_anti")
    warehouse.append(fresh.select(*SILVER_COLUMNS), table, partition_by=["date"])
    return typed


def start_silver(bronze: DataFrame, warehouse: Warehouse, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Keep silver current as bronze grows."""
    return _run(bronze, lambda df, bid: merge_silver_batch(df, warehouse), checkpoint, available_now)


# ---- daily --------------------------------------------------------------------

def seed_daily(stored: DataFrame, warehouse: Warehouse, table: str = DAILY_TABLE) -> None:
    """Start the daily table from a stored one, one fullest row per city-day."""
    warehouse.replace(rollup.keep_fullest_day(stored), table, partition_by=["date"])


def refresh_daily_batch(bronze_rows: DataFrame, warehouse: Warehouse, silver_table: str = SILVER_TABLE,
                        table: str = DAILY_TABLE) -> None:
    """Merge a batch into silver, then recount the (city, date) days it touched.

    Touched days are recounted from all silver rows stored so far and merged
    with the stored rows of those dates (fuller count wins, fresh wins
    ties); only the touched date partitions are rewritten.
    """
    typed = merge_silver_batch(bronze_rows, warehouse, silver_table)
    touched = cut_lineage(typed.select("city", "date").where(F.col("date").isNotNull()).distinct())
    if touched.isEmpty():
        return
    silver = clean.on_dates_of(warehouse.find(silver_table, typed.schema), touched).join(touched, on=["city", "date"], how="left_semi")
    recount = rollup.daily_summary(silver.select(*SILVER_COLUMNS))
    stored = warehouse.find(table, recount.schema)
    if stored is None:
        merged = rollup.keep_fullest_day(recount)
    else:
        merged = rollup.accumulate_daily(clean.on_dates_of(stored, touched).select(*DAILY_COLUMNS), recount)
    staged = cut_lineage(merged)
    (staged.hint("rebalance", "date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date").parquet(warehouse.path(table)))


def start_daily(bronze: DataFrame, warehouse: Warehouse, checkpoint: str,
                available_now: bool = True) -> StreamingQuery:
    """Keep silver and the daily table current as bronze grows."""
    return _run(bronze, lambda df, bid: refresh_daily_batch(df, warehouse), checkpoint, available_now)


# ---- alerts -------------------------------------------------------------------

def refresh_alerts_batch(bronze_rows: DataFrame, warehouse: Warehouse, moments_table: str = MOMENTS_TABLE,
                         table: str = ALERTS_TABLE) -> None:
    """Correct the stored alerts by a batch of readings, late ones included.

    A city's alerts can only change from the last one that started before
    its earliest new moment. From there they are found again; the moments
    before are not read. Moments lie in one partition for each day, and only
    the days of the batch are rewritten.
    """
    new = cut_lineage(alerts.severity_moments(clean.typed_readings(bronze_rows)))
    if new.isEmpty():
        return
    stored = warehouse.find(moments_table, new.schema)
    both = new if stored is None else clean.on_dates_of(stored, new).select(*new.columns).union(new)
    merged = cut_lineage(both.groupBy("city", "crawled_at").agg(F.max("severity").alias("severity"), F.min("date").alias("date")))
    (merged.hint("rebalance", "date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date").parquet(warehouse.path(moments_table)))
    warehouse.widen(moments_table, merged.schema)

    def correct(known: DataFrame | None) -> DataFrame:
        since = new.groupBy("city").agg(F.min("crawled_at").alias("since"))
        if known is not None:
            started = known.join(since, "city").where("started_at <= since").groupBy("city").agg(F.max("started_at").alias("started"))
            since = since.join(started, "city", "left").select("city", F.coalesce("started", "since").alias("since"))
        since = cut_lineage(since)
        first_day = since.agg(F.to_date(F.min("since"))).first()[0]
        recent = warehouse.find(moments_table, new.schema).where(F.col("date") >= F.lit(first_day)).join(since, "city").where("crawled_at >= since")
        found = alerts.find_alerts(recent.select(*new.columns))
        if known is None:
            return found
        kept = known.join(since, "city", "left").where("since is null or started_at < since").select(*known.columns)
        return kept.unionByName(found)

    warehouse.update(table, correct)


def start_alerts(bronze: DataFrame, warehouse: Warehouse, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Raise and clear severe-weather alerts as readings arrive."""
    return _run(bronze, lambda df, bid: refresh_alerts_batch(df, warehouse), checkpoint, available_now)


def bronze_table(warehouse: Warehouse, table: str = BRONZE_TABLE) -> DataFrame:
    """The streamed bronze table: 27 fields, widening fields, then lineage.

    ``dew_point_c``, which newer collectors add, is always present (NULL
    for rows from files without it); other widening fields follow it.
    """
    df = warehouse.read(table)
    fixed = [f.name for f in BRONZE_SCHEMA.fields]
    known_extra = [c for c, _ in LATER_FIELDS]
    extra = [F.col(c) if c in df.columns else F.lit(None).cast(t).alias(c) for c, t in LATER_FIELDS]
    extra += [F.col(c) for c in df.columns if c not in fixed and c not in known_extra and c != "batch_id"]
    return df.select(*fixed[:27], *extra, "ingested_at", "source_file", "source_seq")
