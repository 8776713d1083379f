"""The medallion layers of one data folder, built lazily as DataFrames.

``Layers`` names each derived layer once - silver from bronze, fresh daily
summaries from silver, the accumulated daily table from the stored archive
plus fresh days, the feature table from that - so every query and job
composes the same plans instead of re-deriving them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, functions as F

from stratus.operators import clean, features, rollup
from stratus.sources import tables


class Layers:
    """Lazy layers over one data folder.

    The pipeline works in UTC - the collector clock and the daily grain are
    UTC - so the session time zone is pinned to UTC here; parsing the clock
    text in any other zone would move readings across hours and days.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.data_dir, name)

    @property
    def bronze(self) -> DataFrame:
        return self.table(tables.READINGS)

    @property
    def places(self) -> DataFrame:
        return self.table(tables.PLACES)

    @property
    def payloads(self) -> DataFrame:
        return self.table(tables.PAYLOADS)

    @property
    def landing_files(self) -> DataFrame:
        return self.table(tables.LANDING_FILES)

    @property
    def day_archive(self) -> DataFrame:
        return self.table(tables.DAY_ARCHIVE)

    @property
    def typed(self) -> DataFrame:
        return clean.typed_readings(self.bronze)

    @property
    def silver(self) -> DataFrame:
        return clean.hourly_dedup(self.typed)

    @property
    def daily_fresh(self) -> DataFrame:
        """Daily summaries recomputed from silver."""
        return rollup.daily_summary(self.silver)

    @property
    def daily_history(self) -> DataFrame:
        """Stored daily table accumulated with the fresh summaries."""
        return rollup.accumulate_daily(self.day_archive, self.daily_fresh)

    @property
    def features_fresh(self) -> DataFrame:
        """Feature table over the fresh daily summaries."""
        return features.build_features(self.daily_fresh)

    @property
    def features_history(self) -> DataFrame:
        """Feature table over the accumulated daily table (the gold features)."""
        return features.build_features(self.daily_history)

    @property
    def latest(self) -> DataFrame:
        return rollup.latest_snapshot(self.silver)

    @cached_property
    def first_city(self) -> str | None:
        """The city of the places row with the smallest city_id."""
        row = self.places.agg(F.min_by("city", "city_id").alias("city")).first()
        return row["city"] if row else None
