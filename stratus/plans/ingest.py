"""Ingest queries and the bronze job: payloads, landing files, bronze appends."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, functions as F

from stratus.functions.codes import COLLECTOR_TEXT, LIVE_TEXT
from stratus.operators import clean
from stratus.operators.joins import semi_join_small
from stratus.plans.layers import Layers
from stratus.schemas import BRONZE_SCHEMA, RAW_COLUMNS, RAW_FIELDS
from stratus.session import cut_lineage, new_run_folder
from stratus.sources import landing, payloads
from stratus.sources.sinks import Warehouse

BRONZE_TABLE = "bronze_weather_raw"
LIVE_TABLE = "live_weather_snapshots"
# Cities the live panel shows by default: the first entries of the city list.
LIVE_CITY_COUNT = 9


def crawl_batch(spark: SparkSession, data_dir: str, landing_folder: str | None = None) -> DataFrame:
    """Collector job: accepted API payloads as observation records, landed as one file for each run.

    Rejected payloads never fail a run; ``payload_rejects`` lists them.
    """
    layers = Layers(spark, data_dir)
    records = cut_lineage(payloads.crawl_batch(layers.payloads, layers.places))
    runs = layers.payloads.select("fetch_id").join(layers.table("payload_runs").select("fetch_id", "run_id"), "fetch_id", "left")
    landing.write_runs(records, runs, landing_folder or new_run_folder(spark, "landing"))
    return records


def payload_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads set aside, each with the first reason it fails."""
    layers = Layers(spark, data_dir)
    return payloads.payload_rejects(layers.payloads, layers.places)


def describe_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather codes in successful payloads with both descriptions and counts."""
    return payloads.describe_codes(Layers(spark, data_dir).payloads)


def live_panel(payload_rows: DataFrame, places: DataFrame, cities: list[str] | None = None,
               n_default: int = LIVE_CITY_COUNT) -> DataFrame:
    """Live conditions of the chosen cities (default: first ``n_default`` by city_id)."""
    if cities is None:
        chosen = places.orderBy("city_id").limit(n_default).select("city")
        max_rows = n_default
    else:
        chosen = payload_rows.sparkSession.createDataFrame([(c,) for c in cities], "city string")
        max_rows = len(cities)
    picked = semi_join_small(payload_rows, chosen, ["city"], max_rows=max_rows)
    return payloads.live_conditions(picked, places)


def append_snapshots(rows: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append the snapshots (city, ``refreshed_at``) not stored yet; returns all of ``rows``.

    Snapshots lie in one partition for each day, so a refresh is compared
    with its own day only, however long the history and however late it is.
    """
    rows = cut_lineage(rows)
    dated = rows.withColumn("date", F.to_date("refreshed_at"))
    keys = ["city", "refreshed_at", "date"]
    stored = clean.on_dates_of(warehouse.read(LIVE_TABLE), dated).select(*keys) if warehouse.exists(LIVE_TABLE) else None
    new = dated if stored is None else dated.join(stored, keys, "left_anti")
    warehouse.append(new.select(*dated.columns), LIVE_TABLE, partition_by=["date"])
    return rows


def live_weather_panel(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Current conditions of the default cities; their snapshots are kept with the time of the response."""
    layers = Layers(spark, data_dir)
    panel = live_panel(layers.payloads, layers.places)
    wh = warehouse or Warehouse(spark, new_run_folder(spark, "warehouse"))
    return append_snapshots(panel, wh).drop("refreshed_at")


def live_snapshot_history(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Every refresh of every city's live conditions, one row per city and time."""
    layers = Layers(spark, data_dir)
    wh = warehouse or Warehouse(spark, new_run_folder(spark, "warehouse"))
    append_snapshots(payloads.live_conditions(layers.payloads, layers.places, every_refresh=True), wh)
    return wh.read(LIVE_TABLE).drop("date")


def payload_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads requested, accepted and rejected by reason, per collector run."""
    layers = Layers(spark, data_dir)
    return payloads.run_summary(layers.payloads, layers.places, layers.table("payload_runs"))


def latest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numbered landing file with the highest batch number."""
    return landing.latest_batch(Layers(spark, data_dir).landing_files.select("file_name"))


def read_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of every parsable landing file."""
    return landing.read_landing(Layers(spark, data_dir).landing_files.select("file_name", "content"))


def landing_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing files that do not parse as a JSON array of records."""
    return landing.landing_rejects(Layers(spark, data_dir).landing_files.select("file_name", "content"))


def landing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields of all landing files, those uploaded by hand included, and the kinds of their values."""
    layers = Layers(spark, data_dir)
    columns = ["file_name", "landed_at", "content"]
    return landing.landing_fields(layers.landing_files.select(*columns).unionByName(layers.table("uploaded_files").select(*columns)))


def audit_loads(bronze: DataFrame) -> DataFrame:
    """One row per landing file in bronze: its loads, rows, distinct records, unusable rows, and how late it came.

    Rows are counted per distinct record first, which spreads a file that
    holds much of the table over all tasks.
    """
    source = ["source_file", "source_seq"]
    crawled = F.try_to_timestamp("crawled_at")
    unusable = F.count_if(F.col("city").isNull() | F.col("temperature_c").isNull())
    per_record = bronze.groupBy(*source, *RAW_COLUMNS).agg(
        F.count(F.lit(1)).alias("n"), unusable.alias("bad"), F.min("ingested_at").alias("first_ingested_at"))
    files = per_record.groupBy(*source).agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("records"), F.sum("bad").alias("unusable_rows"),
        F.min(crawled).alias("first_crawled_at"), F.max(crawled).alias("last_crawled_at"),
        F.min("first_ingested_at").alias("first_ingested_at"))
    loads = bronze.groupBy(F.col("source_file").alias("_file"), F.col("source_seq").alias("_seq")).agg(
        F.count_distinct("ingested_at").alias("loads"))
    same_file = F.col("source_file").eqNullSafe(F.col("_file")) & F.col("source_seq").eqNullSafe(F.col("_seq"))
    delay = (F.unix_micros("first_ingested_at") - F.unix_micros("last_crawled_at")) / 1e6
    return files.join(loads, same_file).select(
        *source, "loads", "rows", "records", "unusable_rows",
        "first_crawled_at", "last_crawled_at", "first_ingested_at", delay.alias("delay_seconds"))


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each landing file was loaded, what it repeated and how late it came."""
    return audit_loads(Layers(spark, data_dir).bronze)


def api_forecast_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the weather API's own daily forecasts against observed temperatures, by days ahead.

    Observed values outside [-60, 60] are sentinels and don't count.
    """
    layers = Layers(spark, data_dir)
    observed = layers.daily_history.select("city", "date", "max_temp_c", "min_temp_c").where(
        F.col("max_temp_c").between(-60, 60) & F.col("min_temp_c").between(-60, 60))
    pairs = payloads.daily_forecasts(layers.payloads, layers.places).dropna().join(observed, ["city", "date"])
    errors = {side: F.col(f"forecast_{side}") - F.col(f"{side}_temp_c") for side in ("max", "min")}
    return pairs.groupBy("days_ahead").agg(
        F.count(F.lit(1)).alias("forecasts"),
        *[measure for side, error in errors.items()
          for measure in (F.avg(F.abs(error)).alias(f"{side}_mae"), F.avg(error).alias(f"{side}_bias"))])


INGEST_AUDIT_SQL = f"""WITH r AS (SELECT *, TRY_CAST(crawled_at AS TIMESTAMPTZ) AS crawled FROM readings)
SELECT source_file, source_seq, count(DISTINCT ingested_at) AS loads, count(*) AS "rows",
       count(DISTINCT struct_pack({", ".join(f"{c} := {c}" for c in RAW_COLUMNS)})) AS records,
       count(*) FILTER (city IS NULL OR temperature_c IS NULL) AS unusable_rows,
       min(crawled) AS first_crawled_at, max(crawled) AS last_crawled_at, min(ingested_at) AS first_ingested_at,
       (epoch_us(min(ingested_at)) - epoch_us(max(crawled))) / 1e6 AS delay_seconds
FROM r GROUP BY source_file, source_seq"""


def ingest_latest(files: DataFrame, warehouse: Warehouse, table: str = BRONZE_TABLE,
                  ingested_at: datetime | None = None, load: int | None = None) -> DataFrame:
    """Bronze job: append the records of the newest numbered landing file.

    Fails when no file name follows the numbering or the chosen file does
    not parse. Appends without dedup, so a rerun on an unchanged folder
    appends the same records again, unless both name the same ``load``
    number. Fields beyond the 27 widen the table.
    Returns the appended rows with the 27 fields and the lineage columns.
    """
    ingested_at = ingested_at or datetime.now(timezone.utc)
    chosen = landing.latest_batch(files.select("file_name")).first()
    name, seq = chosen["file_name"], chosen["source_seq"]
    parsed = landing.parse_files(files.where(F.col("file_name") == F.lit(name)))
    if parsed.where(~F.col("ok")).limit(1).count() > 0:
        raise ValueError(f"landing file {name} is not a JSON array of records")
    records = landing.explode_records(parsed)
    extras = landing.extra_fields(records, warehouse.schema(table))
    out = landing.bronze_records(records, extras, ingested_at, name, seq)
    if load is None:
        landing.append_bronze(out, warehouse, table)
    else:
        landing.load_bronze_once(out, warehouse, table, load)
    return out.select(*BRONZE_SCHEMA.fieldNames())


def bronze_ingest(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """The bronze job over the landing files of a data folder."""
    wh = warehouse or Warehouse(spark, new_run_folder(spark, "warehouse"))
    return ingest_latest(Layers(spark, data_dir).landing_files, wh)



def _sql_text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def _describe_sql(code: str, table: dict[int, str], fallback: str) -> str:
    whens = " ".join(f"WHEN {k} THEN {_sql_text(v)}" for k, v in table.items())
    return f"CASE {code} {whens} ELSE {fallback} END"


LATEST_BATCH_SQL = r"""
WITH c AS (SELECT file_name, regexp_extract(file_name, '^weather_latest([0-9]+)\.json$', 1) AS d
           FROM landing_files WHERE regexp_matches(file_name, '^weather_latest[0-9]+\.json$')),
s AS (SELECT file_name, CASE WHEN ltrim(d, '0') = '' THEN '0' ELSE ltrim(d, '0') END AS n FROM c)
SELECT file_name, CAST(n AS BIGINT) AS source_seq FROM s ORDER BY length(n) DESC, n DESC, file_name DESC LIMIT 1"""

# Payloads with their body as JSON when it parses, else NULL.
_PARSED = """p AS (SELECT *, CASE WHEN coalesce(json_valid(body), false) THEN CAST(body AS JSON) END AS j
              FROM payloads)"""

PAYLOAD_REJECTS_SQL = f"""WITH {_PARSED},
r AS (SELECT fetch_id, city, crawled_at, status,
             CASE WHEN status <> 200 THEN 'http'
                  WHEN coalesce(json_type(j), '') <> 'OBJECT' THEN 'bad_json'
                  WHEN coalesce(json_type(j, '$.current'), '') <> 'OBJECT' THEN 'no_current'
                  WHEN coalesce(json_type(j, '$.daily'), '') <> 'OBJECT' THEN 'no_daily'
                  WHEN TRY_CAST(json_extract_string(j, '$.current.temperature_2m') AS DOUBLE) IS NULL
                       THEN 'no_temperature'
                  WHEN city NOT IN (SELECT city FROM places) THEN 'unknown_city'
             END AS reason
      FROM p)
SELECT * FROM r WHERE reason IS NOT NULL"""

DESCRIBE_CODES_SQL = f"""WITH {_PARSED},
c AS (SELECT CASE WHEN json_extract(j, '$.current.weather_code') IS NULL THEN 0
                  WHEN json_type(j, '$.current.weather_code') = 'NULL' THEN NULL
                  ELSE TRY_CAST(TRY_CAST(json_extract_string(j, '$.current.weather_code') AS DOUBLE) AS INTEGER)
             END AS code
      FROM p WHERE status = 200 AND json_type(j, '$.current') = 'OBJECT')
SELECT code, count(*) AS payloads,
       {_describe_sql('code', COLLECTOR_TEXT, "'Code ' || CAST(code AS VARCHAR)")} AS "desc",
       {_describe_sql('code', LIVE_TEXT, "'?'")} AS live_desc
FROM c WHERE code IS NOT NULL GROUP BY code"""


def _current(field: str, dtype: str) -> str:
    return f"(TRY_CAST(json_extract_string(j, '$.current.{field}') AS {dtype}) + 0.0)"


def _daily0(field: str, dtype: str) -> str:
    return f"(TRY_CAST(json_extract_string(j, '$.daily.{field}[0]') AS {dtype}) + 0.0)"


_CODE = """CASE WHEN json_extract(j, '$.current.weather_code') IS NULL THEN 0
             WHEN json_type(j, '$.current.weather_code') = 'NULL' THEN NULL
             ELSE TRY_CAST(TRY_CAST(json_extract_string(j, '$.current.weather_code') AS DOUBLE) AS BIGINT) END"""

CRAWL_BATCH_SQL = f"""WITH {_PARSED},
ok AS (SELECT p.*, {_CODE} AS code FROM p
       WHERE status = 200 AND json_type(j) = 'OBJECT' AND json_type(j, '$.current') = 'OBJECT'
         AND json_type(j, '$.daily') = 'OBJECT' AND {_current('temperature_2m', 'DOUBLE')} IS NOT NULL)
SELECT fetch_id, ok.city, pl.country, pl.lat AS latitude, pl.lon AS longitude, pl.timezone,
       {_current('temperature_2m', 'DOUBLE')} AS temperature_c,
       {_current('apparent_temperature', 'DOUBLE')} AS feels_like_c,
       CAST({_current('relative_humidity_2m', 'DOUBLE')} AS BIGINT) AS humidity,
       {_current('surface_pressure', 'DOUBLE')} AS pressure_hpa,
       {_current('precipitation', 'DOUBLE')} AS precipitation_mm, {_current('rain', 'DOUBLE')} AS rain_mm,
       CAST({_current('cloud_cover', 'DOUBLE')} AS BIGINT) AS cloud_cover_pct,
       {_current('visibility', 'DOUBLE')} AS visibility_m, {_current('wind_speed_10m', 'DOUBLE')} AS wind_speed_kmh,
       CAST({_current('wind_direction_10m', 'DOUBLE')} AS BIGINT) AS wind_direction_deg,
       {_current('wind_gusts_10m', 'DOUBLE')} AS wind_gusts_kmh, {_current('uv_index', 'DOUBLE')} AS uv_index,
       code AS weather_code,
       CASE WHEN code IS NULL THEN 'Code None'
            ELSE {_describe_sql('code', COLLECTOR_TEXT, "'Code ' || CAST(code AS VARCHAR)")} END AS weather_desc,
       {_daily0('temperature_2m_max', 'DOUBLE')} AS temp_max_c, {_daily0('temperature_2m_min', 'DOUBLE')} AS temp_min_c,
       {_daily0('precipitation_sum', 'DOUBLE')} AS precip_sum_mm,
       {_daily0('wind_speed_10m_max', 'DOUBLE')} AS wind_max_kmh, {_daily0('uv_index_max', 'DOUBLE')} AS uv_index_max,
       json_extract_string(j, '$.daily.sunrise[0]') AS sunrise, json_extract_string(j, '$.daily.sunset[0]') AS sunset,
       crawled_at
FROM ok JOIN places pl ON pl.city = ok.city"""


_DUCK_TYPES = {"string": "VARCHAR", "double": "DOUBLE", "bigint": "BIGINT"}


def _record_field_sql(name: str, dtype: str) -> str:
    text = f"json_extract_string(e, '$.{name}')"
    if dtype == "string":
        return f"{text} AS {name}"
    if dtype == "bigint":
        return f"CAST(TRY_CAST({text} AS DOUBLE) AS BIGINT) AS {name}"
    # Adding 0.0 turns a JSON -0.0 into 0.0, as numeric parsing does.
    return f"TRY_CAST({text} AS DOUBLE) + 0.0 AS {name}"


READ_LANDING_SQL = f"""WITH f AS (
    SELECT file_name, CAST(content AS JSON) AS j FROM landing_files
    WHERE coalesce(json_valid(content), false) AND json_type(CAST(content AS JSON)) = 'ARRAY'),
arrays AS (SELECT file_name, from_json(j, '["JSON"]') AS items FROM f),
ok AS (SELECT * FROM arrays
       WHERE coalesce(list_bool_and(list_transform(items, lambda x: json_type(x) = 'OBJECT')), true)),
records AS (SELECT file_name, unnest(items) AS e FROM ok)
SELECT file_name, {", ".join(_record_field_sql(n, t.simpleString()) for n, t in RAW_FIELDS)}
FROM records"""
