"""Stored tables that are replaced by one small write.

Data is written in full into a folder of its own before one more row of a log makes it
current. So readers see the old state or the new one, never a half-written mix, a job that
stops on the way changes nothing, and a new state may be computed from the one it replaces.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F


class CommitLog:
    """A short list of commits in order, each of some text fields; appending one is atomic."""

    def __init__(self, spark: SparkSession, path: str, *fields: str):
        self.spark, self.path, self.fields = spark, path, fields

    def entries(self) -> list[Row]:
        """All commits, oldest first, with their ``version`` from 1. One row per commit reaches the driver."""
        try:
            log = self.spark.read.schema(", ".join(["version bigint", *(f"{f} string" for f in self.fields)])).parquet(self.path)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return sorted(log.collect())

    def last(self) -> Row | None:
        entries = self.entries()
        return entries[-1] if entries else None

    def append(self, **values: str) -> None:
        last = self.last()
        version = F.lit(last.version + 1 if last else 1).cast("bigint").alias("version")
        row = self.spark.range(1).select(version, *[F.lit(values[f]).cast("string").alias(f) for f in self.fields])
        row.coalesce(1).write.mode("append").parquet(self.path)


class VersionedTable:
    """One table, replaced as a whole."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = CommitLog(spark, f"{self.root}/log", "folder")

    def read(self) -> DataFrame | None:
        """The current version, or None before the first."""
        current = self.log.last()
        return self.spark.read.parquet(f"{self.root}/{current.folder}") if current else None

    def replace(self, df: DataFrame) -> DataFrame:
        """Stores ``df`` as the next version and returns it as read back."""
        folder = f"version-{uuid.uuid4().hex}"
        self.spark.conf.set("spark.sql.parquet.datetimeRebaseModeInWrite", "CORRECTED")
        df.write.parquet(f"{self.root}/{folder}")
        self.log.append(folder=folder)
        return self.read()


class ReleaseStore:
    """Several tables that belong to one release and are published together.

    A release is prepared first: all its tables are written into a folder that no reader
    looks at. Publishing it is one commit for all of them. Earlier releases stay, so that
    publishing one of them again is a way back.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.prepared = CommitLog(spark, f"{self.root}/prepared", "release", "folder")
        self.published = CommitLog(spark, f"{self.root}/published", "release", "folder")

    def prepare(self, release: str, write: Callable[[str], Iterable[str]]) -> None:
        """Stores a release, or replaces it if it was prepared before; readers see no change.

        ``write`` gets a new folder, writes each table below it and returns their paths
        within it. If it fails, the release counts as not prepared.
        """
        folder = f"release-{uuid.uuid4().hex}"
        tables = sorted(write(f"{self.root}/{folder}"))
        listed = self.spark.range(1).select(F.explode(F.array(*map(F.lit, tables))).alias("path"))
        listed.coalesce(1).write.parquet(f"{self.root}/{folder}/contents")
        self.prepared.append(release=release, folder=folder)

    def publish(self, release: str) -> None:
        """Makes a prepared release the current one. Publishing the current one again does nothing."""
        ready = [entry.folder for entry in self.prepared.entries() if entry.release == release]
        if not ready:
            raise ValueError(f"release {release} is not prepared")
        current = self.published.last()
        if current is None or current.folder != ready[-1]:
            self.published.append(release=release, folder=ready[-1])

    def current(self) -> tuple[str, dict[str, DataFrame]]:
        """The published release and all its tables by name, of that release throughout."""
        entry = self.published.last()
        if entry is None:
            raise LookupError("no release is published")
        folder = f"{self.root}/{entry.folder}"
        paths = [r.path for r in self.spark.read.schema("path string").parquet(f"{folder}/contents").collect()]
        return entry.release, {path.rsplit("/", 1)[-1]: self.spark.read.parquet(f"{folder}/{path}") for path in paths}
