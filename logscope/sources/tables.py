"""File-based tables with idempotent writes, so a restarted job does not duplicate rows.

Every write is a *load*: Spark writes it to its own folder, then a marker file in ``_loads`` commits it.
Readers see only committed loads, and a load whose name is already committed is skipped. No data is ever
overwritten, moved or deleted, so this is as safe on an object store as on HDFS.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from logscope.schemas import LONG, build_schema
from logscope.session import session_setting
from logscope.sources import files

_LOADS_PER_BATCH = 1000


class Load(NamedTuple):
    """A single write to a table. ``attempt`` distinguishes it from the orphaned output of an interrupted write."""

    sequence: int
    attempt: str
    name: str

    @property
    def tag(self) -> str:
        return f"{self.sequence:09d}_{self.attempt}_{self.name}"

    @classmethod
    def from_tag(cls, tag: str) -> Load:
        sequence, attempt, name = tag.split("_", 2)
        return cls(int(sequence), attempt, name)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return spark.range(0).select().to(schema).limit(0)


class AppendTable:
    """An append-only Parquet table."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def loads(self) -> list[Load]:
        """Return the committed loads, oldest first."""
        return [
            Load.from_tag(tag)
            for tag in files.list_names(self.spark, f"{self.path}/_loads")
        ]

    def append(self, df: DataFrame, name: str | None = None) -> Load:
        """Append ``df`` as a single load, unless a load with this ``name`` is already committed.

        Columns are matched to the table schema by name. Extra columns are dropped and missing ones are set to null.
        """
        return self._store(df, name)

    def read(self, loads: Sequence[Load] | None = None) -> DataFrame:
        """Read the given loads, or all committed loads by default. Later writes do not affect the result."""
        folders = [
            self._folder(load) for load in (self.loads() if loads is None else loads)
        ]
        return (
            self._read(folders) if folders else empty_dataframe(self.spark, self.schema)
        )

    def stream_loads(self) -> DataFrame:
        """Stream the ``tag`` of each load as it is committed."""
        marker_dir = f"{self.path}/_loads"
        files.make_folder(self.spark, marker_dir)
        markers = self.spark.readStream.option(
            "maxFilesPerTrigger", _LOADS_PER_BATCH
        ).text(marker_dir, wholetext=True)
        return markers.select(col("_metadata.file_name").alias("tag"))

    def obsolete_folders(self) -> list[str]:
        """List folders that are no longer read, such as the orphaned output of interrupted writes.

        The table never deletes them. Remove them with the storage system's own tools while no job is writing.
        """
        in_use = {self._folder(load) for load in self._in_use(self.loads())}
        names = (
            name
            for name in files.list_names(self.spark, self.path)
            if name.startswith("load=")
        )
        return sorted({f"{self.path}/{name}" for name in names} - in_use)

    def _in_use(self, loads: Sequence[Load]) -> Sequence[Load]:
        return loads

    def _store(
        self, df: DataFrame, name: str | None, commit_metadata: str = ""
    ) -> Load:
        if name is not None and not re.fullmatch(r"[A-Za-z0-9._-]+", name):
            raise ValueError(
                f"A load name may hold only letters, digits, '.', '_' and '-': {name!r}"
            )
        loads = self.loads()
        for load in loads:
            if load.name == name:
                return load
        load = Load(
            loads[-1].sequence + 1 if loads else 1, uuid.uuid4().hex[:12], name or ""
        )
        # Spark's default timestamp encoding has no statistics, which prevents time filters from skipping row groups.
        with session_setting(
            df.sparkSession, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
        ):
            self._write(df, load)
        # The commit marker must not be empty, or the file stream source would skip it.
        files.create_text_file(self.spark, self._marker(load), f"{commit_metadata}\n")
        return load

    def _note(self, load: Load) -> str:
        return files.read_text_file(self.spark, self._marker(load))

    def _marker(self, load: Load) -> str:
        return f"{self.path}/_loads/{load.tag}"

    def _folder(self, load: Load) -> str:
        return f"{self.path}/load={load.tag}"

    def _write(self, df: DataFrame, load: Load) -> None:
        df.to(self.schema).write.parquet(self._folder(load))

    def _read(self, folders: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*folders)


class JsonLinesTable(AppendTable):
    """An append-only JSON Lines table for downstream systems. Each record includes every schema field."""

    def stream_lines(self) -> DataFrame:
        """Stream the raw lines in a single ``value`` column.

        Delivery is at-least-once: a write that is interrupted just before its commit and then retried appears twice.
        """
        files.make_folder(self.spark, self.path)
        return self.spark.readStream.option("recursiveFileLookup", "true").text(
            self.path
        )

    def _write(self, df: DataFrame, load: Load) -> None:
        df.to(self.schema).write.json(self._folder(load), ignoreNullFields=False)

    def _read(self, folders: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).json(list(folders))


class KeyedTable(AppendTable):
    """A merge-on-read table with one current row per key.

    An update appends the full row with a higher ``revision``, so its cost scales with the changed rows rather than
    the table size. Once enough loads accumulate, their current rows are compacted into a snapshot that supersedes
    them. An older snapshot is compacted again only when as many loads have followed it as it covers, so each row is
    rewritten a logarithmic number of times. Concurrent writes are safe unless they update the same key.
    """

    _SNAPSHOT = "snapshot"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        max_loads: int = 32,
    ):
        super().__init__(spark, path, build_schema(schema, revision=LONG))
        self.key = list(key)
        self.max_loads = max_loads

    def current(
        self,
        among: DataFrame | None = None,
        *,
        where: Column | None = None,
        with_revision: bool = False,
    ) -> DataFrame:
        """Return the latest row for each key, optionally restricted to the keys in ``among``.

        ``where`` is pushed down to the scan for data skipping. If it matches a row, it must also match all later
        revisions of that key, as any predicate on the key columns does.
        """
        latest_df = self._latest(self._needed(self.loads()), among, where)
        return latest_df if with_revision else latest_df.drop("revision")

    def keys(self) -> DataFrame:
        """Return the stored keys, possibly with duplicates. Cheaper than :meth:`current` for existence checks."""
        return self.read(self._needed(self.loads())).select(*self.key)

    def insert_absent(self, df: DataFrame, name: str | None = None) -> DataFrame:
        """Insert rows whose key does not exist yet and return them as stored. ``df`` must be unique by key.

        Inserted rows get the lowest revision, so an insert cannot supersede a concurrent update.
        """
        new_df = df.join(self.keys(), self.key, "left_anti")
        load = self.append(new_df.withColumn("revision", lit(0)), name)
        self._snapshot_if_due()
        return self.read([load]).drop("revision")

    def upsert(self, df: DataFrame, name: str | None = None) -> None:
        """Insert or update the rows of ``df``, which must be unique by key."""
        self.append(df.withColumn("revision", lit(len(self.loads()) + 1)), name)
        self._snapshot_if_due()

    def _latest(
        self,
        loads: Sequence[Load],
        among: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        df = self.read(loads) if where is None else self.read(loads).filter(where)
        if among is not None:
            df = df.join(among.select(*self.key), self.key, "left_semi")
        if len(loads) <= 1:
            return df
        revision_window = Window.partitionBy(*self.key).orderBy(desc("revision"))
        return (
            df.withColumn("age", row_number().over(revision_window))
            .filter("age = 1")
            .drop("age")
        )

    def _needed(self, loads: Sequence[Load]) -> list[Load]:
        """Return ``loads`` excluding those superseded by the latest snapshot, as listed in its commit marker."""
        snapshots = [load for load in loads if load.name.startswith(self._SNAPSHOT)]
        superseded_tags = set(self._note(snapshots[-1]).split()) if snapshots else set()
        return [load for load in loads if load.tag not in superseded_tags]

    def _in_use(self, loads: Sequence[Load]) -> Sequence[Load]:
        """Return the loads to retain. Superseded ones stay until the next snapshot for in-flight reads and batches."""
        latest_snapshot = [
            load for load in loads if load.name.startswith(self._SNAPSHOT)
        ][-1:]
        return (
            self._needed([load for load in loads if load not in latest_snapshot])
            + latest_snapshot
        )

    def _snapshot_if_due(self) -> None:
        loads = self.loads()
        active_loads = self._needed(loads)
        if len(active_loads) <= self.max_loads:
            return
        latest_seq = loads[-1].sequence
        retained = []
        prev_seq = 0
        for load in active_loads:
            if (
                not load.name.startswith(self._SNAPSHOT)
                or load.sequence - prev_seq <= latest_seq - load.sequence
            ):
                break
            retained.append(load)
            prev_seq = load.sequence
        superseded_tags = "\n".join(load.tag for load in loads if load not in retained)
        # A key's timestamp column, if any, comes last. Sorting by it first enables data skipping on time filters.
        sort_cols = self.key[::-1]
        df = (
            self._latest(active_loads[len(retained) :])
            .repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
        )
        self._store(df, f"{self._SNAPSHOT}.{latest_seq}", superseded_tags)
