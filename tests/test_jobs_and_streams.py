"""Whole jobs and streams: reruns, exports and restart behaviour."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from stratus.plans.layers import Layers
from stratus.schemas import BRONZE_SCHEMA, SILVER_COLUMNS
from stratus.session import new_run_folder
from stratus.sources.sinks import Warehouse, export_csv
from stratus.streaming import incremental as inc


def test_export_skips_empty_tables(spark):
    empty = spark.createDataFrame([], "a string")
    assert export_csv(empty, "/nonexistent/never-written") == (False, 0)
    assert export_csv(None, "/nonexistent/never-written") == (False, 0)


def test_silver_stream_resumes_without_gaps_or_duplicates(spark, sf0001):
    run = new_run_folder(spark, "test-stream")
    bronze_dir, checkpoint = f"{run}/bronze", f"{run}/checkpoint"
    wh = Warehouse(spark, f"{run}/warehouse")
    readings = Layers(spark, sf0001).bronze.select(*BRONZE_SCHEMA.fieldNames())
    split = readings.select(F.percentile_approx("ingested_at", 0.5)).first()[0]
    for part in (readings.where(F.col("ingested_at") <= split), readings.where(F.col("ingested_at") > split)):
        part.coalesce(2).write.mode("append").parquet(bronze_dir)
        q = inc.start_silver(inc.bronze_stream(spark, bronze_dir, 1), wh, checkpoint)
        q.awaitTermination()
    # A restart with nothing new changes nothing.
    inc.start_silver(inc.bronze_stream(spark, bronze_dir, 1), wh, checkpoint).awaitTermination()
    streamed = wh.read(inc.SILVER_TABLE).select(*SILVER_COLUMNS)
    batch = Layers(spark, sf0001).silver
    keys = ["city", "date", "hour"]
    assert streamed.count() == streamed.select(*keys).distinct().count()
    assert streamed.select(*keys).exceptAll(batch.select(*keys)).count() == 0
    assert batch.select(*keys).exceptAll(streamed.select(*keys)).count() == 0


def test_landing_stream_loads_each_file_once(spark):
    run = new_run_folder(spark, "test-landing")
    folder, checkpoint = f"{run}/landing", f"{run}/checkpoint"
    os.makedirs(folder)
    wh = Warehouse(spark, f"{run}/warehouse")
    record = ('[{"city": "A", "temperature_c": 1.5, "crawled_at": "2026-01-01T00:00:00"}, '
              '{"city": "B", "temperature_c": 2.5, "crawled_at": "2026-01-01T00:00:00", "dew_point_c": 1.0}]')
    contents = {"weather_latest1.json": record, "weather_latest2.json": "[{\"city\": ",
                "notes.json": record}
    for name, text in contents.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    inc.start_bronze_ingest(inc.landing_stream(spark, folder), wh, checkpoint).awaitTermination()
    with open(os.path.join(folder, "weather_latest3.json"), "w", encoding="utf-8") as fh:
        fh.write(record)
    inc.start_bronze_ingest(inc.landing_stream(spark, folder), wh, checkpoint).awaitTermination()
    bronze = inc.bronze_table(wh)
    assert sorted((r.source_file, r.city) for r in bronze.collect()) == [
        ("weather_latest1.json", "A"), ("weather_latest1.json", "B"),
        ("weather_latest3.json", "A"), ("weather_latest3.json", "B")]
    assert {r.dew_point_c for r in bronze.collect()} == {None, 1.0}
    quarantined = wh.read(inc.QUARANTINE_TABLE).collect()
    assert [r.file_name for r in quarantined] == ["weather_latest2.json"]
