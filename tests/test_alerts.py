"""Severe-weather alerts: the same whatever the order of arrival, and equal to what SQL finds at once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from comparing import assert_same_rows, duck_frame
from stratus.plans import monitoring
from stratus.plans.layers import Layers
from stratus.schemas import BRONZE_SCHEMA
from stratus.session import new_run_folder
from stratus.sources.sinks import Warehouse
from stratus.streaming import incremental as inc


@pytest.fixture(scope="module")
def expected(sf0001):
    return duck_frame(sf0001, monitoring.SEVERE_WEATHER_ALERTS_SQL)


@pytest.mark.parametrize("order", ["ingested_at", "hash"])
def test_alerts_do_not_depend_on_the_order_of_arrival(spark, sf0001, expected, order):
    run = new_run_folder(spark, "test-alerts")
    wh = Warehouse(spark, f"{run}/warehouse")
    key = F.unix_seconds("ingested_at") if order == "ingested_at" else F.xxhash64("crawled_at", "city", "source_seq")
    rows = Layers(spark, sf0001).bronze.select(*BRONZE_SCHEMA.fieldNames()).withColumn("key", key)
    bounds = rows.select(F.percentile_approx("key", [0.3, 0.6, 1.0])).first()[0]
    low = None
    for bound in bounds:
        part = rows.where((F.col("key") <= bound) & (F.col("key") > low if low is not None else F.lit(True)))
        part.drop("key").coalesce(1).write.mode("append").parquet(f"{run}/bronze")
        inc.start_alerts(inc.bronze_stream(spark, f"{run}/bronze"), wh, f"{run}/checkpoint").awaitTermination()
        low = bound
    alerts = wh.read(inc.ALERTS_TABLE)
    assert alerts.count() > 10
    assert_same_rows(alerts, expected)
    inc.refresh_alerts_batch(part.drop("key"), wh)  # a replayed batch
    assert_same_rows(wh.read(inc.ALERTS_TABLE), expected)
