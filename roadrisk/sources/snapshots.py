"""Immutable raw CSV snapshots, read as strings and selected by modification time."""

from __future__ import annotations

import csv
import io
import logging
import re
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime, timezone
from functools import cached_property, partial
from urllib.parse import quote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    from_csv,
    inline,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
)
from pyspark.sql.types import StringType, StructField, StructType

from roadrisk.errors import AlreadyPublishedError
from roadrisk.files import FileEntry, HadoopFileSystem
from roadrisk.functions.sql import quote_identifier
from roadrisk.operators.cleaning import normalize_headers
from roadrisk.runtime import (
    broadcast_if_small,
    collect_with_row_limit,
    run_in_parallel,
    create_small_df,
    spread,
)
from roadrisk.sources import formats

log = logging.getLogger(__name__)

MAX_SNAPSHOTS = 100_000

_COMMIT_MARKER = "_COMPLETE.json"
_SNAPSHOT_NAME_PATTERN = re.compile(
    r"(?P<dataset>.+)_(?:raw_\d{8}_\d{6}.*|(?P<sample>sample))(?:\.csv)?"
)

# A record extends to the next unquoted line break.
_CSV_RECORD_PATTERN = r'(?:"[^"]*+"|[^"\r\n]++|\r(?!\n))++'


@dataclass(frozen=True)
class Snapshot:
    """A catalog entry. Fields from ``run_id`` onward are set only for snapshots this module wrote.

    If ``row_cap`` is set, the snapshot was truncated to that many rows and is only for trial runs.
    """

    name: str
    dataset: str
    modified_at: datetime
    is_complete: bool
    is_sample: bool
    run_id: int | None = None
    row_count: int | None = None
    columns: Sequence[str] | None = None
    row_cap: int | None = None


def snapshot_name(dataset: str, taken_at: datetime, run_id: int | None = None) -> str:
    """Build a snapshot name from the dataset, a UTC timestamp and an optional ingest run ID."""
    name = f"{quote(dataset, safe='')}_raw_{taken_at.astimezone(timezone.utc):%Y%m%d_%H%M%S}"
    return name if run_id is None else f"{name}_run{run_id:019d}"


class SnapshotStore(ABC):
    """Base class for snapshot storage backends."""

    spark: SparkSession

    @abstractmethod
    def catalog(self) -> list[Snapshot]:
        """List all snapshots, including incomplete ones."""

    @abstractmethod
    def read(self, snapshot: Snapshot) -> DataFrame:
        """Read a snapshot as string columns with its original header. Empty fields become ''."""

    def complete(self) -> list[Snapshot]:
        """List complete snapshots in ascending order of modification time, then name."""
        completed = (snapshot for snapshot in self.catalog() if snapshot.is_complete)
        return sorted(
            completed, key=lambda snapshot: (snapshot.modified_at, snapshot.name)
        )

    def history(self, dataset: str) -> list[Snapshot]:
        """List a dataset's complete snapshots, oldest first, excluding samples."""
        return [s for s in self.complete() if s.dataset == dataset and not s.is_sample]

    def latest(self) -> dict[str, Snapshot]:
        """Return each dataset's latest complete snapshot, falling back to its latest sample."""
        samples_first = sorted(
            self.complete(), key=lambda snapshot: not snapshot.is_sample
        )
        latest_by_dataset = {snapshot.dataset: snapshot for snapshot in samples_first}
        for dataset in sorted(
            {s.dataset for s in self.catalog()} - latest_by_dataset.keys()
        ):
            log.warning(
                "Dataset %s has neither a complete snapshot nor a sample", dataset
            )
        return latest_by_dataset

    def read_each(self, snapshots: Iterable[Snapshot]) -> list[DataFrame]:
        """Read each snapshot as string columns with trimmed, lowercase names."""
        dfs = run_in_parallel(self.spark, *(partial(self.read, s) for s in snapshots))
        return [normalize_headers(df) for df in dfs]


def _cell_schema(num_columns: int) -> str:
    return ", ".join(f"c{i} string" for i in range(num_columns))


def _apply_header(df: DataFrame, header: Sequence[str]) -> DataFrame:
    fill_exprs = (f"coalesce(c{i}, '')" for i in range(len(header)))
    return df.selectExpr(*fill_exprs).toDF(*header)


def create_csv_writer(
    df: DataFrame,
    exprs: Sequence[str],
    header: Sequence[str],
    partition_by: Sequence[str] = (),
) -> DataFrameWriter:
    """Create a CSV writer for SQL ``exprs``, named by ``header`` and optionally partitioned."""
    if len(exprs) < 2:
        # A single null field would produce a blank line, which readers skip; '' is written as "".
        single_expr = exprs[0] if exprs else "NULL"
        exprs = [f"coalesce({single_expr}, '')"]
        header = header or [""]
    output_df = df.selectExpr(*exprs, *partition_by).toDF(*header, *partition_by)
    return formats.create_writer(output_df, "csv").partitionBy(*partition_by)


class TableSnapshotStore(SnapshotStore):
    """Snapshot store backed by an index table and a table with one ``csv_text`` row per file."""

    def __init__(self, index: DataFrame, files: DataFrame):
        self.spark = index.sparkSession
        self._index = index
        self._files = files

    @cached_property
    def _catalog(self) -> list[Snapshot]:
        index_df = self._index.select(
            "snapshot_name", "dataset", "modified_at", "is_complete", "is_sample"
        )
        return [
            Snapshot(*row)
            for row in collect_with_row_limit(index_df, MAX_SNAPSHOTS, "snapshots")
        ]

    def catalog(self) -> list[Snapshot]:
        return self._catalog

    def read(self, snapshot: Snapshot) -> DataFrame:
        files = self._files.filter(col("snapshot_name") == snapshot.name)
        first_row = files.select(
            regexp_extract("csv_text", _CSV_RECORD_PATTERN, 0)
        ).first()
        header = next(
            csv.reader(
                io.StringIO(first_row[0].lstrip("\N{BOM}") if first_row else "")
            ),
            [],
        )
        if not header:
            return files.select().filter("false")
        lines = regexp_extract_all("csv_text", lit(_CSV_RECORD_PATTERN), 0)
        records = spread(files, "file_id").select(posexplode(lines)).filter("pos > 0")
        fields = from_csv(
            "col", _cell_schema(len(header)), formats.QUOTE_ESCAPE_OPTIONS
        )
        return _apply_header(records.select(inline(array(fields))), header)


@dataclass(frozen=True)
class StagedSnapshot:
    """CSV files written to a staging path but not yet committed as a snapshot."""

    path: str
    name: str
    dataset: str
    columns: Sequence[str]
    row_count: int
    run_id: int | None = None
    max_rows: int | None = None


class FileSnapshotStore(SnapshotStore):
    """Snapshot store backed by CSV directories, each complete once it has a commit marker.

    Manually added single files, such as ``crashes_sample.csv``, are treated as complete.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._files = HadoopFileSystem(spark, root)

    def catalog(self) -> list[Snapshot]:
        matches = (
            (entry, _SNAPSHOT_NAME_PATTERN.fullmatch(entry.name))
            for entry in self._files.entries(self.root)
        )
        return [self._describe(entry, match) for entry, match in matches if match]

    def _describe(self, entry: FileEntry, match: re.Match) -> Snapshot:
        marker_path = f"{self.root}/{entry.name}/{_COMMIT_MARKER}"
        is_sample = bool(match["sample"])
        if entry.is_folder and self._files.exists(marker_path):
            metadata = self._files.read_marker(marker_path)
            metadata["modified_at"] = datetime.fromisoformat(metadata["modified_at"])
            return Snapshot(
                entry.name, is_complete=True, is_sample=is_sample, **metadata
            )
        is_complete = not entry.is_folder and entry.name.endswith(".csv")
        return Snapshot(
            entry.name, match["dataset"], entry.modified_at, is_complete, is_sample
        )

    def read(self, snapshot: Snapshot) -> DataFrame:
        header = self._header(snapshot)
        return _apply_header(self._cells([snapshot], header), header)

    def scan(self, snapshots: Sequence[Snapshot], columns: Sequence[str]) -> DataFrame:
        """Read ``columns`` from multiple snapshot directories, adding ``dataset`` and ``run_id``.

        Columns missing from a snapshot are null. Snapshots with the same header share one scan.
        """
        by_header: dict[tuple[str, ...], list[Snapshot]] = {}
        for snapshot in snapshots:
            by_header.setdefault(tuple(self._header(snapshot)), []).append(snapshot)
        name_expr = "url_decode(element_at(split(file.file_path, '/'), -2)) AS name"
        records = create_small_df(
            self.spark, [], ", ".join(f"{c} string" for c in ("name", *columns))
        )
        for header, group in by_header.items():
            exprs = (
                f"c{header.index(c)}" if c in header else "string(NULL)"
                for c in columns
            )
            records = records.union(
                self._cells(group, header).selectExpr(name_expr, *exprs)
            )
        metadata_df = create_small_df(
            self.spark,
            map(asdict, snapshots),
            "name string, dataset string, run_id bigint",
        )
        joined_df = records.join(broadcast_if_small(metadata_df), "name")
        return joined_df.select("dataset", "run_id", *columns)

    def _header(self, snapshot: Snapshot) -> Sequence[str]:
        if snapshot.columns is not None:
            return snapshot.columns
        reader = formats.create_reader(self.spark, "csv").option("header", "false")
        return [
            name or ""
            for name in reader.load(f"{self.root}/{snapshot.name}").first() or ()
        ]

    def _cells(self, snapshots: Sequence[Snapshot], header: Sequence[str]) -> DataFrame:
        """Read ``file`` metadata and columns named by position, as headers may have duplicates."""
        aliases = [f"c{i}" for i in range(max(len(header), 1))]
        # Spark logs a warning for every file whose header differs from the schema.
        names = (
            header
            if len({name.lower() for name in header if name}) == len(aliases)
            else aliases
        )
        schema = StructType([StructField(name, StringType()) for name in names])
        paths = [f"{self.root}/{snapshot.name}" for snapshot in snapshots]
        records = formats.create_reader(self.spark, "csv").load(paths, schema=schema)
        return records.select("*", records.metadataColumn("_metadata")).toDF(
            *aliases, "file"
        )

    def write(
        self,
        df: DataFrame,
        dataset: str,
        taken_at: datetime | None = None,
        max_rows: int | None = None,
    ) -> Snapshot:
        """Write ``df`` as a snapshot with sorted columns. The caller must apply ``max_rows``."""
        name = snapshot_name(dataset, taken_at or datetime.now(timezone.utc))
        if self._files.exists(f"{self.root}/{name}"):
            raise AlreadyPublishedError(
                f"The snapshot {name} exists and is never overwritten"
            )
        columns = sorted(df.columns)
        path = self.draft_path()
        writer = create_csv_writer(
            df, [quote_identifier(column) for column in columns], columns
        )
        _, row_count = run_in_parallel(self.spark, partial(writer.save, path), df.count)
        return self.commit(
            StagedSnapshot(path, name, dataset, columns, row_count, max_rows=max_rows)
        )

    def draft_path(self) -> str:
        """Return a unique staging path that is not visible to readers."""
        return f"{self.root}/drafts/{uuid.uuid4().hex}"

    def commit(self, staged: StagedSnapshot) -> Snapshot:
        """Move staged files to their final path, which must not exist, then write the marker."""
        self._files.move(staged.path, f"{self.root}/{staged.name}")
        now = datetime.now(timezone.utc)
        metadata = {
            key: getattr(staged, key)
            for key in ("dataset", "run_id", "row_count", "columns")
        }
        metadata["row_cap"] = (
            staged.max_rows if staged.row_count >= (staged.max_rows or 0) else None
        )
        marker_path = f"{self.root}/{staged.name}/{_COMMIT_MARKER}"
        self._files.write_marker(
            marker_path, {**metadata, "modified_at": now.isoformat()}
        )
        return Snapshot(
            staged.name, modified_at=now, is_complete=True, is_sample=False, **metadata
        )
