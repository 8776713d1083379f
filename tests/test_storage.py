"""Stored tables stay readable, complete and well laid out, whatever arrives and in whatever order."""

from __future__ import annotations

import json
import os
import subprocess
import sys
from concurrent.futures import ThreadPoolExecutor
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from stratus.operators import clean, rollup
from stratus.plans import ingest
from stratus.plans.layers import Layers
from stratus.session import new_run_folder
from stratus.sources.sinks import OutdatedVersion, Warehouse, export_csv
from stratus.streaming import incremental


@pytest.fixture
def warehouse(spark):
    return Warehouse(spark, new_run_folder(spark, "test-storage"))


def landed(spark, seq: int, dew_point) -> object:
    # A record made up for this test, with a field that newer collectors add.
    text = json.dumps([{"city": "Testville", "temperature_c": 1.5, "dew_point_c": dew_point}])
    return spark.createDataFrame([(f"weather_latest{seq}.json", text)], "file_name string, content string")


@pytest.mark.parametrize("order", list(permutations([None, 3, 3.5])))
@pytest.mark.parametrize("stream_first", [False, True])
def test_new_fields_never_make_bronze_unreadable(spark, warehouse, order, stream_first):
    for seq, value in enumerate(order, 1):
        files = landed(spark, seq, value)
        if (seq % 2 == 0) != stream_first:
            incremental.load_landing_batch(files, warehouse, seq)
        else:
            ingest.ingest_latest(files, warehouse)
    rows = warehouse.read(ingest.BRONZE_TABLE).orderBy("source_seq").collect()
    assert [r.dew_point_c for r in rows] == list(order)


def test_broken_readings_neither_stop_a_day_nor_enter_silver(spark, sf0001):
    bronze = Layers(spark, sf0001).bronze.where("temperature_c is not null and city is not null").limit(3)
    for value in (1e19, 1e300):
        rows = clean.typed_readings(bronze.withColumn("temperature_c", F.lit(value)))
        assert rollup.daily_summary(clean.hourly_dedup(rows)).count() > 0
    assert clean.typed_readings(bronze.withColumn("temperature_c", F.lit(float("nan")))).count() == 0


def test_exported_text_keeps_its_spaces(spark, warehouse):
    rows = [(" Lead",), ("trail ",), ('a, "b"',)]
    path = f"{warehouse.root}/spaces"
    assert export_csv(spark.createDataFrame(rows, "city string"), path) == (True, 3)
    back = spark.read.option("header", True).option("escape", '"').csv(path)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_a_failed_replacement_leaves_the_table_as_it_was(spark, warehouse):
    numbers = lambda: sorted(r.id for r in warehouse.read("numbers").collect())
    warehouse.append(spark.range(3), "numbers")
    warehouse.replace(spark.range(4), "numbers")
    failure = F.raise_error(F.lit("made up for this test")).cast("long")
    with pytest.raises(Exception, match="made up for this test"):
        warehouse.replace(spark.range(4).select(F.when(F.col("id") == 3, failure).otherwise(F.col("id")).alias("id")), "numbers")
    assert numbers() == [0, 1, 2, 3]
    before = warehouse.read("numbers")
    warehouse.replace(before.where("id > 1"), "numbers")
    warehouse.append(spark.range(9, 10), "numbers")
    assert numbers() == [2, 3, 9] and before.count() == 4


def test_two_writers_lose_nothing(spark, warehouse):
    numbers = lambda version=None: sorted(r.id for r in warehouse.read("numbers", version).collect())
    warehouse.append(spark.range(2), "numbers", by="stored")
    both_read = warehouse.version("numbers")
    warehouse.replace(warehouse.read("numbers").union(spark.range(10, 12)), "numbers", based_on=both_read, by="a")
    with pytest.raises(OutdatedVersion):
        warehouse.replace(spark.range(1), "numbers", based_on=both_read)
    assert numbers() == [0, 1, 10, 11]
    warehouse.update("numbers", lambda stored: stored.union(spark.range(20, 21)), based_on=both_read, by="b")
    assert numbers() == [0, 1, 10, 11, 20]
    assert [(v.number, v.by) for v in warehouse.versions("numbers")] == [(0, "stored"), (1, "a"), (2, "b")]
    assert [numbers(v) for v in warehouse.versions("numbers")[:2]] == [[0, 1], [0, 1, 10, 11]]
    assert warehouse.remove_outdated("numbers") == [1] and numbers() == [0, 1, 10, 11, 20]
    assert Warehouse(spark, warehouse.root).remove_outdated("numbers") == []


def test_writers_at_the_same_time_all_get_in(spark, warehouse):
    warehouse.append(spark.range(1), "numbers")
    add = lambda n: warehouse.update("numbers", lambda stored: stored.union(spark.range(n, n + 1)))
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(add, range(1, 5)))
    assert sorted(r.id for r in warehouse.read("numbers").collect()) == [0, 1, 2, 3, 4]
    assert warehouse.version("numbers").number == 4


def test_snapshots_are_kept_once_per_refresh(spark, sf0001, warehouse):
    panel = ingest.live_weather_panel(spark, sf0001, warehouse).collect()
    assert sorted(map(str, ingest.live_weather_panel(spark, sf0001, warehouse).collect())) == sorted(map(str, panel))
    assert len({r.city for r in panel}) == len(panel) == warehouse.count(ingest.LIVE_TABLE)
    history = ingest.live_snapshot_history(spark, sf0001, warehouse)
    n = history.count()
    assert n == history.select("city", "refreshed_at").distinct().count() > len(panel)
    assert ingest.live_snapshot_history(spark, sf0001, warehouse).count() == n
    latest = {r.city: r for r in history.orderBy("refreshed_at").collect()}
    assert all(latest[r.city].temp == r.temp and latest[r.city].tmax == r.tmax for r in panel)


def test_runs_account_for_every_payload(spark, sf001):
    layers = Layers(spark, sf001)
    rows = ingest.payload_run_summary(spark, sf001).collect()
    assert sum(r.requested for r in rows) == layers.payloads.count()
    assert sum(r.accepted for r in rows) == ingest.crawl_batch(spark, sf001).count()
    for r in rows:
        assert r.requested == r.accepted + r.http + r.bad_json + r.no_current + r.no_daily + r.no_temperature + r.unknown_city
        assert r.first_crawled_at <= r.last_crawled_at


def test_jobs_run_on_a_plain_session(tmp_path, sf0001):
    code = f"""
from pyspark.sql import SparkSession
from stratus.plans import jobs, training
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4").getOrCreate()
assert not spark.conf.get("spark.checkpoint.dir", None)
assert jobs.silver_transform(spark, {sf0001!r}).count() > 0
assert training.main_split(spark, {sf0001!r}).count() > 0
"""
    env = os.environ | {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": os.pathsep.join(p for p in sys.path if p) + os.pathsep + os.getcwd()}
    subprocess.run([sys.executable, "-c", code], cwd=tmp_path, env=env, check=True, timeout=300)
