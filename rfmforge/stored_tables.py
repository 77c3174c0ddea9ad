"""Tables under one folder that change together, all at once or not at all.

Data files are only added. A version file lists the folders that hold each part of each table; a
commit writes its new data first, then makes the next version file appear by one rename. Readers see
the state before or after a commit, never a mix, and a commit that stops halfway changes nothing.
Each table is cut into parts by one column, and a commit reads and writes only the parts it touches.
"""

from __future__ import annotations

import json
import os
import uuid
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rfmforge.files import exists, file_system, remove

NULL_PART = "__HIVE_DEFAULT_PARTITION__"
MOST_FOLDERS = 16   # folders of one part before a commit rewrites them as one


@dataclass
class Change:
    """Rows for one table: added to their parts, or replacing all that these parts hold."""

    rows: DataFrame
    part: str
    replaces: bool = False


class Versions:
    """A small state kept in numbered files under a folder; the highest number counts."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def latest(self) -> tuple[int, dict]:
        """Number and content of the latest version; 0 and nothing before the first."""
        folder = os.path.join(self.root, "versions")
        if not exists(self.spark, folder):
            return 0, {}
        fs, path = file_system(self.spark, folder)
        names = [status.getPath().getName() for status in fs.listStatus(path)]
        version = max(int(name) for name in names if name.isdigit())
        text = self.spark.read.text(os.path.join(folder, str(version)), wholetext=True).first()[0]
        return version, json.loads(text)

    def switch(self, version: int, state: dict) -> None:
        """Make ``state`` the latest version, unless another commit came first."""
        fs, staged = file_system(self.spark, os.path.join(self.root, f"next-{uuid.uuid4().hex}"))
        out = fs.create(staged, False)
        out.write(bytearray(json.dumps(state).encode()))
        out.close()
        _, target = file_system(self.spark, os.path.join(self.root, "versions", str(version)))
        fs.mkdirs(target.getParent())
        if fs.exists(target) or not fs.rename(staged, target):
            raise RuntimeError(f"version {version} of {self.root} was committed by another writer")


class StoredTables:
    """The tables under ``root``. One process may commit at a time; any number may read.

    Data that a commit replaces is deleted once the commit after it is done, so that readers can
    finish, and only if this object wrote it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.versions = Versions(spark, root)
        self.made: set[str] = set()

    def state(self) -> dict:
        """Schema and folders of every table in the latest version."""
        return self.versions.latest()[1]

    def read(self, table: str, like: DataFrame, parts: list | None = None) -> DataFrame:
        """Rows of ``table`` (of some parts); none, with the columns of ``like``, if it is new."""
        if parts is not None:
            parts = [NULL_PART if part is None else str(part) for part in parts]
        return self._rows(self.state().get(table), like, parts)

    def _rows(self, table: dict | None, like: DataFrame, parts: list[str] | None) -> DataFrame:
        schema = T.StructType.fromJson(table["schema"]) if table else like.schema
        folders = [os.path.join(self.root, folder)
                   for part, held in (table["parts"] if table else {}).items()
                   if parts is None or part in parts for folder in held]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def _write(self, rows: DataFrame, part: str) -> dict[str, str]:
        """Write rows into a new folder; returns the folder of each part, relative to the root."""
        name = os.path.join("data", uuid.uuid4().hex)
        (rows.withColumn("_part", F.col(part).cast("string")).write.partitionBy("_part")
         .parquet(os.path.join(self.root, name)))
        fs, path = file_system(self.spark, os.path.join(self.root, name))
        found = [status.getPath().getName() for status in fs.listStatus(path)]
        return {unquote(f.removeprefix("_part=")): os.path.join(name, f)
                for f in found if f.startswith("_part=")}

    def commit(self, changes: dict[str, Change]) -> None:
        """Apply all ``changes`` (by table) as the next version."""
        version, before = self.versions.latest()
        after = dict(before)
        for name, change in changes.items():
            old = before.get(name)
            parts = dict(old["parts"]) if old else {}
            crowded = [] if change.replaces else [
                part for part, held in parts.items() if len(held) >= MOST_FOLDERS]
            rows = change.rows
            if crowded:
                rows = rows.unionByName(self._rows(old, rows, crowded))
            for part, folder in self._write(rows, change.part).items():
                kept = [] if change.replaces or part in crowded else parts.get(part, [])
                parts[part] = [*kept, folder]
                self.made.add(folder)
            after[name] = {"schema": json.loads(change.rows.schema.json()), "parts": parts}
        self.versions.switch(version + 1, after)
        self._forget(before, after)

    def _forget(self, *states: dict) -> None:
        used = {folder for state in states for table in state.values()
                for held in table["parts"].values() for folder in held}
        for folder in self.made - used:
            remove(self.spark, os.path.join(self.root, folder))
        self.made &= used
