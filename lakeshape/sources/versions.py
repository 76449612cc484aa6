"""Tables that are replaced together, with the version before readable until the new one is complete.

Every version lies in a folder of its own, and an empty marker file names the
version that counts. Writing the marker is one step of the file system, so
readers find all tables of one complete version, never a mixture or a part,
wherever a run stops. Versions without a marker are leftovers of such runs;
nobody reads them.

    <root>/versions/<version>/<table>/part-*.parquet
    <root>/published/<number>-<version>

Runs that write to the same root must not overlap. A classic (not Spark Connect)
session is needed, whose file system writes the markers.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Merged(NamedTuple):
    """What a merge did: rows that were new, rows that took the place of others, rows in the table afterwards."""

    inserted: int
    updated: int
    rows: int


class VersionedTables:
    """The tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")
        self._paths = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._files = self._paths(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._written: list[str] = []

    def _names(self, folder: str) -> list[str]:
        path = self._paths(f"{self.root}/{folder}")
        return sorted(entry.getPath().getName() for entry in self._files.listStatus(path)) if self._files.exists(path) else []

    def current(self) -> str | None:
        """The folder of the version that counts; None before the first one."""
        published = self._names("published")
        return f"{self.root}/versions/{published[-1].split('-', 1)[1]}" if published else None

    def names(self) -> list[str]:
        """The current version's tables."""
        current = self.current()
        return self._names(current.removeprefix(f"{self.root}/")) if current else []

    def read(self, name: str) -> DataFrame:
        """A table of the current version. The result stays with that version when a new one is published."""
        return self.spark.read.parquet(f"{self.current()}/{name}")

    def publish(self, tables: Mapping[str, DataFrame]) -> dict[str, str]:
        """Write all tables as a new version, then let it count; returns their folders.

        The new version has these tables only. If one fails, the version before
        still counts and what was written of the new one is removed.
        """
        version = uuid.uuid4().hex
        folder = f"{self.root}/versions/{version}"
        self._written.append(folder)
        try:
            for name, table in tables.items():
                table.write.parquet(f"{folder}/{name}")
        except Exception:
            self._remove(folder)
            raise
        published = self._names("published")
        number = int(published[-1].split("-", 1)[0]) + 1 if published else 1
        marker = self._paths(f"{self.root}/published/{number:012d}-{version}")
        if not self._files.createNewFile(marker):
            raise OSError(f"{marker.toString()} could not be written; the tables before it still count")
        return {name: f"{folder}/{name}" for name in tables}

    def merge(self, name: str, changes: DataFrame, key: str) -> Merged:
        """Insert the rows of ``changes`` whose ``key`` is new and replace those with a known one, in one new version.

        For the first merge the table need not exist. Of several changes to one key
        the greatest row counts, column by column; null is a key like any other.
        Other tables of this root are carried over. A merge rewrites the table, so
        collect small deliveries into larger ones.
        """
        others = [c for c in changes.columns if c != key]
        latest = changes.groupBy(key).agg(F.max(F.struct(*others)).alias("row")).select(key, "row.*").select(changes.columns)
        before, merged = 0, latest
        if name in self.names():
            stored = self.read(name)
            before = stored.count()
            changed = latest.select(F.col(key).alias("changed"))
            merged = stored.join(changed, stored[key].eqNullSafe(changed["changed"]), "left_anti").unionByName(latest)
        tables = {other: self.read(other) for other in self.names()} | {name: merged}
        self.publish(tables)
        rows = self.read(name).count()
        return Merged(rows - before, changes.select(key).distinct().count() - (rows - before), rows)

    def remove_replaced(self) -> list[str]:
        """Remove the versions that this object wrote and that count no more; returns their folders.

        Readers that still use them fail. Versions of other runs stay.
        """
        current = self.current()
        replaced = [folder for folder in self._written if folder != current]
        for folder in replaced:
            self._remove(folder)
        return replaced

    def _remove(self, folder: str) -> None:
        self._files.delete(self._paths(folder), True)
        self._written.remove(folder)
