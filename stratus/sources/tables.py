"""Reading the stored tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``:
``places`` (city dimension), ``readings`` (bronze), ``payloads`` (raw API
responses), ``landing_files`` (landing folder contents) and ``day_archive``
(the stored daily table).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PLACES = "places"
READINGS = "readings"
PAYLOADS = "payloads"
LANDING_FILES = "landing_files"
DAY_ARCHIVE = "day_archive"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Full scan of a named table; projections and filters prune the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Read a table this library wrote, merging schemas widened by appends."""
    return spark.read.option("mergeSchema", "true").parquet(path)
