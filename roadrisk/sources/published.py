"""Versioned outputs with atomic commits.

Overwriting a directory leaves it unreadable if the job fails midway. Instead, data is written to a
new directory and then made visible by a small, numbered commit marker. Previous versions are
retained for in-flight readers. Each location supports one writer at a time.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from roadrisk.errors import MissingInputError
from roadrisk.files import HadoopFileSystem
from roadrisk.runtime import CONCURRENT_WRITERS_CONF, session_settings, union_all
from roadrisk.sources import formats


@dataclass(frozen=True)
class BatchId:
    """Identifies a batch of changes for replay detection. Streams increment ``sequence``."""

    source: str
    sequence: int = 0


@dataclass(frozen=True)
class _CommitMarker:
    """Version metadata: data directories, schema and the last applied batch from each source."""

    version: int = 0
    folders: list[str] = field(default_factory=list)
    schema: dict[str, Any] | None = None
    applied: dict[str, int] = field(default_factory=dict)


class VersionedLocation:
    """A location whose readers always see the latest committed version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._files = HadoopFileSystem(spark, path)

    def exists(self) -> bool:
        return self._has_version(1)

    def version(self) -> int:
        """Return the latest version number, using exponential search to avoid a large listing."""
        upper_bound = 1
        while self._has_version(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, key=lambda n: not self._has_version(n)
        )

    def has_applied(self, batch_id: BatchId) -> bool:
        return self._latest().applied.get(batch_id.source, -1) >= batch_id.sequence

    def publish(
        self,
        write_fn: Callable[[str], Any],
        schema: StructType | None = None,
        batch_id: BatchId | None = None,
    ) -> None:
        """Call ``write_fn`` with a new directory path, then commit it as the current version."""
        self._staged(write_fn, schema, batch_id)()

    def current_folder(self) -> str:
        return f"{self.path}/{self._current().folders[-1]}"

    def _staged(
        self,
        write_fn: Callable[[str], Any],
        schema: StructType | None,
        batch_id: BatchId | None,
    ) -> Callable[[], None]:
        base_marker = self._latest()
        return partial(
            self._commit, base_marker, [self._new_folder(write_fn)], schema, batch_id
        )

    def _new_folder(self, write_fn: Callable[[str], Any]) -> str:
        folder = f"data-{uuid.uuid4().hex}"
        write_fn(f"{self.path}/{folder}")
        return folder

    def _commit(
        self,
        base_marker: _CommitMarker,
        folders: list[str],
        schema: StructType | None,
        batch_id: BatchId | None,
    ) -> None:
        """Commit the version after ``base_marker``. Fails if a concurrent writer already has."""
        applied = base_marker.applied | (
            {batch_id.source: batch_id.sequence} if batch_id else {}
        )
        schema_json = None if schema is None else schema.jsonValue()
        marker = _CommitMarker(base_marker.version + 1, folders, schema_json, applied)
        self._files.write_marker(self._marker_path(marker.version), asdict(marker))

    def _latest(self) -> _CommitMarker:
        if version := self.version():
            return _CommitMarker(**self._files.read_marker(self._marker_path(version)))
        return _CommitMarker()

    def _current(self) -> _CommitMarker:
        marker = self._latest()
        if not marker.version:
            raise MissingInputError(f"Nothing has been published at {self.path}")
        return marker

    def _has_version(self, version: int) -> bool:
        return self._files.exists(self._marker_path(version))

    def _marker_path(self, version: int) -> str:
        return f"{self.path}/_versions/{version:010d}.json"


class StoredTable(VersionedLocation):
    """A Parquet table, CSV export or JSON report that is fully replaced on each write."""

    WITHHELD = "is_withheld"

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        super().__init__(spark, path)
        self.file_format = file_format

    def replace(self, df: DataFrame, batch_id: BatchId | None = None) -> DataFrame:
        """Publish ``df`` and read back the committed version."""
        self.stage(df, batch_id)()
        return self.read()

    def stage(
        self, df: DataFrame, batch_id: BatchId | None = None
    ) -> Callable[[], None]:
        """Write ``df`` without exposing it to readers and return a callback that commits it."""
        return self._staged(
            formats.create_writer(df, self.file_format).save, df.schema, batch_id
        )

    def stage_withholding(self, df: DataFrame) -> tuple[Callable[[], None], DataFrame]:
        """Stage rows where ``is_withheld`` is false; return the commit callback and withheld rows.

        Both sets are written in a single pass. Withheld rows are deleted on application exit.
        """
        empty_df = df.drop(self.WITHHELD).limit(0)

        def write_partitions(target_path: str) -> None:
            temp_path = f"{target_path}-withheld"
            with session_settings(self.spark, CONCURRENT_WRITERS_CONF):
                formats.create_writer(df, self.file_format).partitionBy(
                    self.WITHHELD
                ).save(temp_path)
            self._files.discard_on_exit(temp_path)
            if self._files.exists(
                partition_path := f"{temp_path}/{self.WITHHELD}=false"
            ):
                self._files.move(partition_path, target_path)
            else:
                formats.create_writer(empty_df, self.file_format).save(target_path)

        base_marker = self._latest()
        folder = self._new_folder(write_partitions)
        commit = partial(self._commit, base_marker, [folder], empty_df.schema, None)
        return commit, self._withheld(folder, empty_df.schema)

    def read(self) -> DataFrame:
        marker = self._current()
        path = f"{self.path}/{marker.folders[-1]}"
        schema = StructType.fromJson(marker.schema)
        return formats.create_reader(self.spark, self.file_format).load(
            path, schema=schema
        )

    def read_withheld(self) -> DataFrame:
        """Read the rows that this application withheld when it staged the current version."""
        marker = self._current()
        return self._withheld(marker.folders[-1], StructType.fromJson(marker.schema))

    def _withheld(self, folder: str, schema: StructType) -> DataFrame:
        reader = formats.create_reader(self.spark, self.file_format)
        return reader.load(f"{self.path}/{folder}-withheld", schema=schema).drop(
            self.WITHHELD
        )


class KeyedTable(VersionedLocation):
    """A merge-on-read Parquet table with one row per key that supports upserts and deletes.

    Each upsert writes only the changed rows as a delta part, which overrides older rows on read.
    """

    DELETED = "is_deleted"
    MAX_PARTS = 16

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]):
        super().__init__(spark, path)
        self.key = list(key)

    def upsert(
        self,
        changes_df: DataFrame,
        batch_id: BatchId,
        before_commit: Callable[[DataFrame], Any] | None = None,
    ) -> None:
        """Upsert ``changes_df`` (one row per key) unless this batch has already been applied.

        Rows where ``is_deleted`` is true delete their key. ``before_commit`` is called with the
        written changes before they become visible to readers.
        """
        if self.has_applied(batch_id):
            return
        if self.DELETED not in changes_df.columns:
            changes_df = changes_df.withColumn(self.DELETED, lit(False))
        base_marker = self._latest()
        parts = [*base_marker.folders, self._new_folder(changes_df.write.parquet)]
        if before_commit:
            before_commit(self._read_parts(parts[-1:], changes_df.schema))
        if len(parts) > self.MAX_PARTS:
            parts = self._folded(parts, changes_df.schema)
        self._commit(base_marker, parts, changes_df.schema, batch_id)

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to those whose key is in ``keys``."""
        marker = self._current()
        latest_df = self._newest(
            marker.folders, StructType.fromJson(marker.schema), keys
        )
        return latest_df.filter(f"NOT {self.DELETED}").drop(self.DELETED)

    def deleted_keys(self) -> DataFrame:
        marker = self._current()
        latest_df = self._newest(marker.folders, StructType.fromJson(marker.schema))
        return latest_df.filter(self.DELETED).select(*self.key)

    def _newest(
        self, parts: list[str], schema: StructType, keys: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row per key. The base part holds most rows, so it is only filtered."""

        def read_filtered(selected_parts: list[str]) -> DataFrame:
            df = self._read_parts(selected_parts, schema)
            return df if keys is None else df.join(keys, self.key, "left_semi")

        df = read_filtered(parts[:1])
        if len(parts) > 1:
            deltas_df = read_filtered(parts[1:])
            if len(parts) > 2:
                last_part = F.max("_part").over(Window.partitionBy(*self.key))
                deltas_df = (
                    deltas_df.withColumn("_last", last_part)
                    .filter("_part = _last")
                    .drop("_last")
                )
            all_deltas_df = self._read_parts(parts[1:], schema)
            df = df.join(all_deltas_df, self.key, "left_anti").unionByName(deltas_df)
        return df.select(*schema.names)

    def _folded(self, parts: list[str], schema: StructType) -> list[str]:
        """Compact the deltas, including the base part only once they reach half its size."""
        base_size, *delta_sizes = (
            self._files.size(f"{self.path}/{part}") for part in parts
        )
        retained_parts = parts[:1] if 2 * sum(delta_sizes) < base_size else []
        return [
            *retained_parts,
            self._new_folder(
                self._newest(parts[len(retained_parts) :], schema).write.parquet
            ),
        ]

    def _read_parts(self, parts: list[str], schema: StructType) -> DataFrame:
        reader = self.spark.read.schema(schema)
        return union_all(
            reader.parquet(f"{self.path}/{part}").withColumn("_part", lit(index))
            for index, part in enumerate(parts)
        )
