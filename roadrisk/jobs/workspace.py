"""Storage layout for the data and models shared between stages."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from roadrisk.operators.curation import RawTables
from roadrisk.runtime import new_temp_path
from roadrisk.schema import CURATED_TABLE, DATASETS
from roadrisk.sources.published import VersionedLocation, StoredTable
from roadrisk.sources.snapshots import FileSnapshotStore


@dataclass(frozen=True)
class Workspace:
    """A root directory on storage accessible to every executor."""

    spark: SparkSession
    root: str

    @classmethod
    def new(cls, spark: SparkSession, label: str) -> Workspace:
        """Create an empty workspace under the session's shared directory."""
        return cls(spark, new_temp_path(spark, label))

    @property
    def snapshots(self) -> FileSnapshotStore:
        return FileSnapshotStore(self.spark, f"{self.root}/snapshots")

    def table(self, name: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.root}/tables/{name}")

    def raw(self, dataset: str) -> StoredTable:
        return self.table(f"{dataset}_raw")

    def raw_tables(self) -> RawTables:
        return RawTables(*(self.raw(dataset).read() for dataset in DATASETS))

    @property
    def curated(self) -> StoredTable:
        return self.table(CURATED_TABLE)

    @property
    def quarantine(self) -> StoredTable:
        return self.table("rejected_crashes")

    @property
    def scores(self) -> StoredTable:
        return self.table("scores")

    @property
    def curated_export(self) -> StoredTable:
        return StoredTable(self.spark, f"{self.root}/exports/{CURATED_TABLE}", "csv")

    def report(self, name: str, file_format: str = "csv") -> StoredTable:
        return StoredTable(self.spark, f"{self.root}/reports/{name}", file_format)

    @property
    def model(self) -> VersionedLocation:
        """Location of the model, model card and metrics, which are always replaced together."""
        return VersionedLocation(self.spark, f"{self.root}/model")

    @property
    def linear_model(self) -> VersionedLocation:
        """Location of the linear model, stored as a table of feature slots with its threshold."""
        return VersionedLocation(self.spark, f"{self.root}/linear_model")
