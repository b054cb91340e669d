"""Tables that are published together, one commit after the other.

Each commit is a small file below ``_commits`` that names the data folders of
every table.  Data folders are written first, under new names, and count only
once a commit names them, so a job that stops halfway leaves the tables as
they were and can simply run again.  No file is ever overwritten or removed.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class PublishedTables:
    """The tables below ``base`` as of their latest commit.

    ``number`` is that commit's number, -1 before the first; ``facts`` holds
    small values that the job keeps with its tables, such as read positions.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark, self.base = spark, base
        self.number, self.folders, self.facts = -1, {}, {}
        hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._path = lambda *parts: hadoop_path(os.path.join(base, "_commits", *parts))
        self._files = self._path().getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if self._files.exists(self._path()):
            names = [f.getPath().getName() for f in self._files.listStatus(self._path())]
            numbers = [int(name.removesuffix(".json")) for name in names if name.endswith(".json")]
            if numbers:
                self.number = max(numbers)
                text = spark.read.text(self._path(f"{self.number}.json").toString(), wholetext=True).first()[0]
                self.folders, self.facts = json.loads(text)

    def write(self, frame: DataFrame, table: str) -> str:
        """Write a new data folder of ``table``; it belongs to the table once a commit names it."""
        folder = os.path.join(table, uuid.uuid4().hex)
        frame.write.parquet(os.path.join(self.base, folder))
        return folder

    def read(self, table: str, schema: StructType | str) -> DataFrame:
        """All rows of ``table``; none before it is first published."""
        return self.read_folders(self.folders.get(table, []), schema)

    def read_folders(self, folders: list[str], schema: StructType | str) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[os.path.join(self.base, f) for f in folders])

    def publish(self, number: int, added: dict[str, str] | None = None, replaced: dict[str, list[str]] | None = None, facts: dict | None = None) -> None:
        """Commit folders added to their tables, and tables whose folders are replaced, all at once."""
        folders = self.folders | (replaced or {})
        for table, folder in (added or {}).items():
            folders[table] = [*folders.get(table, []), folder]
        text = json.dumps([folders, self.facts | (facts or {})])
        draft, final = self._path(f"{uuid.uuid4().hex}.draft"), self._path(f"{number}.json")
        out = self._files.create(draft)
        out.write(bytearray(text.encode()))
        out.close()
        if self._files.exists(final) or not self._files.rename(draft, final):
            raise RuntimeError(f"commit {number} of {self.base} already exists: do two jobs write there?")
        self.number, (self.folders, self.facts) = number, json.loads(text)
