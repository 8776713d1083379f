"""Writing tables and exports under a warehouse folder.

Tables are Parquet datasets at ``<warehouse>/<namespace>/<table>``. Each has
a journal beside it that names its present folder and its columns, so using
a table opens none of its files for their schema. Appends may add columns;
older rows read NULL there. A replacement is written to a folder of its own
and becomes the table when all of it is there: a failure midway leaves the
table as it was, and a table can be rebuilt from its own previous content.
It becomes the next version only if no other writer stored one in the
meantime. Folders of earlier versions stay for readers still at work and for
going back; ``remove_outdated`` removes those of this run, the storage's
retention rules the rest.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stratus.sources.journal import Journal


class OutdatedVersion(RuntimeError):
    """Another writer stored a version of the table first."""


@dataclass(frozen=True)
class Version:
    """One state of a table: its number, the folder of its rows and their columns."""

    number: int
    folder: str
    schema: StructType | None
    entry: int = 0
    by: str | None = None


@dataclass(frozen=True)
class Warehouse:
    """A folder of named Parquet tables, grouped in namespaces."""

    spark: SparkSession
    root: str
    namespace: str = "weather"
    #: Folders that replacements of this run wrote.
    _written: set[str] = field(default_factory=set, compare=False, repr=False)

    def folder(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{self.namespace}/{name}"

    def journal(self, table: str) -> Journal:
        return Journal(self.spark, self.folder(f"{table}.journal"))

    @staticmethod
    def _as_version(table: str, number: int, entry: dict) -> Version:
        schema = StructType.fromJson(entry["schema"]) if entry else None
        return Version(entry.get("version", 0), entry.get("folder", table), schema, number, entry.get("by"))

    def version(self, table: str) -> Version:
        """The table's present version. A table that was never replaced has version 0."""
        return self._as_version(table, *self.journal(table).last())

    def versions(self, table: str) -> list[Version]:
        """Every version, oldest first, each with the columns it has by now."""
        found = (self._as_version(table, n, e) for n, e in enumerate(self.journal(table).entries(), 1))
        return list({v.number: v for v in found}.values())

    def path(self, table: str) -> str:
        """The folder of the table's present content."""
        return self.folder(self.version(table).folder)

    def schema(self, table: str) -> StructType | None:
        """The table's columns, or None if there is no such table."""
        return self.version(table).schema

    def exists(self, table: str) -> bool:
        return self.schema(table) is not None

    def read(self, table: str, version: Version | None = None) -> DataFrame:
        """The table's present content, or that of an earlier ``version``."""
        chosen = version or self.version(table)
        if chosen.schema is None:
            raise ValueError(f"there is no table {table} in {self.folder('')}")
        return self.spark.read.schema(chosen.schema).parquet(self.folder(chosen.folder))

    def find(self, table: str, schema: StructType) -> DataFrame | None:
        """A table of known columns, or None."""
        try:
            return self.spark.read.schema(schema).parquet(self.path(table))
        except AnalysisException:
            return None

    def append(self, df: DataFrame, table: str, partition_by: list[str] | None = None, by: str | None = None) -> None:
        """Append rows; columns new to the table widen it. ``by`` names the writer of a new table."""
        self._write(df, self.path(table), partition_by)
        self.widen(table, df.schema, by)

    def widen(self, table: str, schema: StructType, by: str | None = None) -> None:
        """Note the columns of rows just written to the table's folder."""
        while True:
            now = self.version(table)
            known = now.schema.fieldNames() if now.schema else []
            new = [f for f in schema if f.name not in known]
            if now.schema is not None and not new:
                return
            columns = StructType([*(now.schema or []), *new])
            entry = {"version": now.number, "folder": now.folder, "schema": columns.jsonValue(), "by": now.by or by}
            if self.journal(table).write(now.entry + 1, entry):
                return

    def replace(self, df: DataFrame, table: str, partition_by: list[str] | None = None,
                based_on: Version | None = None, by: str | None = None) -> Version:
        """Replace rows and schema of a table, even when ``df`` reads that table.

        ``based_on`` is the version that ``df`` was made from, by default the
        present one, and ``by`` names the writer. Fails with ``OutdatedVersion`` when another writer
        stored one since, and leaves that one in place.
        """
        base = based_on or self.version(table)
        folder = f"{table}.{base.number + 1}-{uuid.uuid4().hex[:12]}"
        self._written.add(self.folder(folder))
        self._write(df, self.folder(folder), partition_by)
        entry = {"version": base.number + 1, "folder": folder, "schema": df.schema.jsonValue(), "by": by}
        if not self.journal(table).write(base.entry + 1, entry):
            raise OutdatedVersion(f"{table}: another writer stored a version after {base.number}")
        return self._as_version(table, base.entry + 1, entry)

    def update(self, table: str, change: Callable[[DataFrame | None], DataFrame],
               partition_by: list[str] | None = None, by: str | None = None, based_on: Version | None = None) -> Version:
        """Replace a table by ``change`` of its content (None if there is none).

        When another writer stores a version first, the change is applied
        again to that one, so neither is lost.
        """
        base = based_on or self.version(table)
        while True:
            try:
                return self.replace(change(self.read(table, base) if base.schema is not None else None), table, partition_by, base, by)
            except OutdatedVersion:
                base = self.version(table)

    def remove_outdated(self, table: str) -> list[int]:
        """Remove the replaced versions that this run wrote, never the present one; returns their numbers.

        Readers still at work on one of them fail, so remove them when none are left.
        """
        *old, _ = self.versions(table) or [None]
        gone = [v for v in old if self.folder(v.folder) in self._written]
        for version in gone:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder(version.folder))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            self._written.discard(self.folder(version.folder))
        return [v.number for v in gone]

    def _write(self, df: DataFrame, path: str, partition_by: list[str] | None) -> None:
        """Rows of a partition are gathered first, so it gets few files; large ones are split again."""
        if partition_by:
            df.hint("rebalance", *partition_by).write.mode("append").partitionBy(*partition_by).parquet(path)
        else:
            df.write.mode("append").parquet(path)

    def count(self, table: str) -> int:
        return self.read(table).count()


def counted(df: DataFrame) -> tuple[DataFrame, Observation]:
    """``df`` with an observation whose ``rows`` tells, once it was written, how many rows went by."""
    seen = Observation()
    return df.observe(seen, F.count(F.lit(1)).alias("rows")), seen


def export_csv(df: DataFrame | None, path: str) -> tuple[bool, int]:
    """Write ``df`` as UTF-8 CSV with a header, overwriting; skip missing or empty.

    Returns ``(exported, rows)``; rows are counted while they are written.
    Commas, double quotes and non-ASCII text are quoted so a standard CSV
    reader gets the values back; NULL is an empty field and dates are written
    as YYYY-MM-DD. Output is a folder of part files, one per partition, so
    the export itself runs in parallel.
    """
    if df is None or df.isEmpty():
        return False, 0
    rows, seen = counted(df)
    (rows.write.mode("overwrite")
       .option("header", True).option("encoding", "UTF-8")
       .option("quote", '"').option("escape", '"').option("quoteAll", False)
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .option("nullValue", "").option("dateFormat", "yyyy-MM-dd")
       .csv(path))
    return True, seen.get["rows"]
