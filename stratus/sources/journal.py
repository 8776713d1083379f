"""Numbered entries in a folder, each written once: the memory of tables and runs.

An entry is written aside and then renamed to its number. Storage with an
atomic rename (HDFS and the like) lets only one writer take a number, so
whoever loses learns it and can start again from the entry that won.
"""

from __future__ import annotations

import json
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Journal:
    """Entries 1, 2, 3, ... under one folder; an entry is a JSON object."""

    def __init__(self, spark: SparkSession, folder: str):
        self._jvm, self._conf = spark._jvm, spark._jsc.hadoopConfiguration()
        self._gateway = spark.sparkContext._gateway
        self._folder = self._path(folder)
        self._storage = self._folder.getFileSystem(self._conf)

    def _path(self, *parts):
        return self._jvm.org.apache.hadoop.fs.Path(*parts)

    def last_number(self) -> int:
        """The highest number taken, 0 if none."""
        if not self._storage.exists(self._folder):
            return 0
        names = (f.getPath().getName() for f in self._storage.listStatus(self._folder))
        return max((int(n) for n in names if n.isdigit()), default=0)

    def read(self, number: int) -> dict:
        stream = self._storage.open(self._path(self._folder, f"{number:012d}"))
        try:
            return json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def last(self) -> tuple[int, dict]:
        """The newest entry and its number; 0 and an empty entry if there is none."""
        number = self.last_number()
        return number, self.read(number) if number else {}

    def entries(self) -> list[dict]:
        return [self.read(n + 1) for n in range(self.last_number())]

    def write(self, number: int, entry: dict) -> bool:
        """Take ``number`` for ``entry``; False if another writer has it."""
        aside = self._path(self._folder, f"_{uuid.uuid4().hex}")
        stream = self._storage.create(aside, False)
        try:
            stream.write(bytearray(json.dumps(entry), "utf-8"))
        finally:
            stream.close()
        hadoop = self._jvm.org.apache.hadoop.fs
        keep_existing = self._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
        context = hadoop.FileContext.getFileContext(self._storage.getUri(), self._conf)
        try:
            context.rename(aside, self._path(self._folder, f"{number:012d}"), keep_existing)
        except Py4JJavaError as error:
            if "FileAlreadyExists" not in error.java_exception.getClass().getName():
                raise
            self._storage.delete(aside, False)
            return False
        return True

    def add(self, entry: dict) -> int:
        """Write ``entry`` under the next free number, which is returned."""
        number = self.last_number() + 1
        while not self.write(number, entry):
            number += 1
        return number
