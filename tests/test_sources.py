"""Landing files and API payloads: choosing, parsing, rejecting and widening."""

from __future__ import annotations

import json

import pytest

from stratus.plans import ingest
from stratus.session import new_run_folder
from stratus.sources.sinks import Warehouse

PLACES = [(1, "São Paulo", "BR", -23.5, -46.6, "Etc/GMT+3"), (2, "L'Ville, \"Nord\"", "FR", 48.0, 2.0, "Etc/GMT")]


def places(spark):
    return spark.createDataFrame(PLACES, "city_id long, city string, country string, lat double, lon double, "
                                         "timezone string")


def files(spark, rows):
    return spark.createDataFrame(rows, "file_name string, content string")


def record(**kw):
    rec = {"city": "São Paulo", "country": "BR", "temperature_c": 21.5, "humidity": 61,
           "visibility_m": 24140, "crawled_at": "2026-04-22T07:59:30"}
    rec.update(kw)
    return rec


def test_bronze_ingest_appends_newest_file_and_widens(spark):
    wh = Warehouse(spark, new_run_folder(spark, "test-bronze"))
    first = json.dumps([record()])
    second = json.dumps([record(dew_point_c=3.5)])
    ingest.ingest_latest(files(spark, [("weather_latest1.json", first)]), wh).count()
    out = ingest.ingest_latest(files(spark, [("weather_latest1.json", first),
                                             ("weather_latest2.json", second)]), wh)
    assert out.count() == 1 and out.first().source_seq == 2
    table = wh.read(ingest.BRONZE_TABLE)
    assert "dew_point_c" in table.columns
    seen = {r.source_seq: r.dew_point_c for r in table.collect()}
    assert seen == {1: None, 2: 3.5}
    ingest.ingest_latest(files(spark, [("weather_latest2.json", second)]), wh)
    assert wh.read(ingest.BRONZE_TABLE).count() == 3


def test_bronze_ingest_fails_on_unparsable_newest_file(spark):
    wh = Warehouse(spark, new_run_folder(spark, "test-bronze"))
    with pytest.raises(ValueError):
        ingest.ingest_latest(files(spark, [("weather_latest5.json", "[{\"city\": ")]), wh)


def body(current=True, daily=True, **cur):
    obj = {"latitude": 1.0}
    if current:
        c = {"temperature_2m": 20.5, "relative_humidity_2m": 70, "weather_code": 2}
        c.update(cur)
        obj["current"] = {k: v for k, v in c.items() if v != "absent"}
    if daily:
        obj["daily"] = {"temperature_2m_max": [25.0, 26.0], "temperature_2m_min": [], "sunrise": ["2026-04-22T05:39"]}
    return json.dumps(obj)


def payload_rows(spark):
    rows = [
        (1, "São Paulo", "2026-04-22T07:59:30", 200, body()),
        (2, "São Paulo", "2026-04-22T08:59:30", 500, "<html>busy</html>"),
        (3, "São Paulo", "2026-04-22T09:59:30", 200, body()[:40]),
        (4, "São Paulo", "2026-04-22T10:59:30", 200, body(current=False)),
        (5, "São Paulo", "2026-04-22T11:59:30", 200, body(daily=False)),
        (6, "São Paulo", "2026-04-22T12:59:30", 200, body(temperature_2m=None)),
        (7, "Sao Paulo", "2026-04-22T13:59:30", 200, body()),
        (8, "L'Ville, \"Nord\"", "2026-04-22T07:59:30", 200, body(weather_code="absent")),
        (9, "L'Ville, \"Nord\"", "2026-04-22T06:59:30", 200, body(weather_code=None)),
        (10, "São Paulo", "2026-04-22T14:59:30", 0, None),
        (11, "São Paulo", "2026-04-22T15:59:30", 200, '"just text"'),
    ]
    return spark.createDataFrame(rows, "fetch_id long, city string, crawled_at string, status int, body string")


def test_live_panel_uses_newest_payload_per_city(spark):
    got = {r.city: r for r in ingest.live_panel(payload_rows(spark), places(spark)).collect()}
    # São Paulo's newest body is a bare JSON string: valid JSON without
    # current conditions, so every reading is NULL and the code reads 0.
    assert set(got) == {"L'Ville, \"Nord\"", "São Paulo"}
    assert (got["São Paulo"].temp, got["São Paulo"].code) == (None, 0)
    row = got["L'Ville, \"Nord\""]
    assert (row.flag, row.code, row.desc, row.tmax, row.tmin) == ("FR", 0, "☀️ Clear", 25.0, None)


def test_api_forecasts_are_checked_by_days_ahead(spark, sf001):
    rows = ingest.api_forecast_check(spark, sf001).collect()
    assert rows and len({r.days_ahead for r in rows}) == len(rows)
    for r in rows:
        assert r.forecasts > 0 and r.max_mae >= abs(r.max_bias) and r.min_mae >= abs(r.min_bias)
