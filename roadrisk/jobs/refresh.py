"""Refresh: incrementally merge new batches into stored tables instead of rebuilding them."""

from __future__ import annotations

import uuid
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from roadrisk.files import HadoopFileSystem
from roadrisk.operators import changes
from roadrisk.operators.curation import (
    CONFLICT_REASON,
    HAS_CONFLICT,
    IS_VALID,
    RawTables,
    get_rejected_reports,
)
from roadrisk.operators.rollup import child_counts
from roadrisk.operators.tallies import CURATED_ROW, fold, report_tallies
from roadrisk.runtime import broadcast_if_small, materialize, union_all
from roadrisk.schema import COUNT_COLUMNS, KEY, START_DATE, VALUE_COLUMNS
from roadrisk.sources.published import BatchId, KeyedTable


class IncrementalCuratedTable:
    """Incrementally updated curated crash table that matches a full rebuild in any batch order.

    The stored table holds aggregate state for every id seen, curated or not. A merge never rereads
    the raw history: it writes only the ids in its batch and commits them atomically.
    """

    def __init__(self, spark: SparkSession, path: str, start_date: str = START_DATE):
        self._spark = spark
        self._table = KeyedTable(spark, f"{path}/ledger", [KEY])
        self._quarantine = f"{path}/rejected"
        self._start_date = start_date

    def curated(self) -> DataFrame:
        return self._table.read().filter(IS_VALID).selectExpr(*CURATED_ROW)

    def rejected(self) -> DataFrame:
        """Return all crash rows rejected so far, each with its ``reject_reason``."""
        return self._spark.read.parquet(f"{self._quarantine}/delivery-*")

    def last_changes(self) -> DataFrame:
        """Return the change type of each crash that was curated before or after the last merge."""
        change_expr = f"""IF(merge_no = {self._table.version()}, change_type,
            IF({IS_VALID}, 'unchanged', NULL)) AS change_type"""
        count_exprs = (
            f"IF({IS_VALID}, {name}, NULL) AS {name}" for name in COUNT_COLUMNS
        )
        return (
            self._table.read()
            .selectExpr(KEY, change_expr, *count_exprs)
            .filter("change_type IS NOT NULL")
        )

    def merge(self, batch: RawTables, batch_id: BatchId) -> None:
        """Insert, update and delete the crashes affected by ``batch``. Replays are no-ops."""
        if self._table.has_applied(batch_id):
            return
        existing_df = None
        if self._table.exists():
            keys_df = union_all(
                table.select(KEY) for table in batch.by_dataset().values()
            )
            existing_df = materialize(
                self._table.read(keys=materialize(keys_df.distinct()))
            )
        write_quarantine = partial(
            self._set_aside, batch.crashes, existing_df, batch_id
        )
        self._table.upsert(
            self._merged(batch, existing_df), batch_id, before_commit=write_quarantine
        )

    def _merged(self, batch: RawTables, existing_df: DataFrame | None) -> DataFrame:
        """Aggregate a batch with the existing state, returning an updated state row per id."""
        aggregate_dfs = [
            report_tallies(batch.crashes, self._start_date).selectExpr(
                "*", "false AS was_curated"
            ),
            child_counts(batch.vehicles, batch.people).selectExpr(
                "*", "true AS gained_children"
            ),
        ]
        if existing_df is not None:
            aggregate_dfs.append(
                existing_df.selectExpr("*", f"{IS_VALID} AS was_curated")
            )
        merged_df = fold(
            union_all(aggregate_dfs),
            expr("count_if(was_curated) > 0 AS was_curated"),
            expr("count_if(gained_children) > 0 AS gained_children"),
        )
        return merged_df.selectExpr(
            "* EXCEPT (was_curated, gained_children)",
            f"""CASE
                WHEN NOT {IS_VALID} THEN IF(was_curated, 'deleted', NULL)
                WHEN NOT was_curated THEN 'inserted'
                WHEN gained_children THEN 'updated'
                ELSE 'unchanged' END AS change_type""",
            f"{self._table.version() + 1} AS merge_no",
        )

    def _set_aside(
        self,
        crashes_df: DataFrame,
        existing_df: DataFrame | None,
        batch_id: BatchId,
        merged_df: DataFrame,
    ) -> None:
        """Quarantine the batch's rejected rows and any curated crashes that they conflict with."""
        fs = HadoopFileSystem(self._spark, self._quarantine)
        encoded_source = quote(batch_id.source, safe="")
        target_path = (
            f"{self._quarantine}/delivery-{encoded_source}-{batch_id.sequence}"
        )
        if fs.exists(target_path):
            return
        conflicts_df = merged_df.filter(HAS_CONFLICT).select(KEY)
        rejected_dfs = [
            get_rejected_reports(crashes_df, self._start_date, conflicts_df)
        ]
        if existing_df is not None:
            invalidated_df = existing_df.filter(IS_VALID).join(
                broadcast_if_small(conflicts_df), KEY, "left_semi"
            )
            cast_exprs = (f"string(report.{name}) AS {name}" for name in VALUE_COLUMNS)
            rejected_dfs.append(
                invalidated_df.selectExpr(
                    KEY, *cast_exprs, f"'{CONFLICT_REASON}' AS reject_reason"
                )
            )
        staging_path = f"{self._quarantine}/draft-{uuid.uuid4().hex}"
        union_all(rejected_dfs).write.parquet(staging_path)
        fs.move(staging_path, target_path)


def upsert_snapshot(
    table: KeyedTable, snapshot_name: str, snapshot_df: DataFrame
) -> None:
    """Upsert a snapshot into the table of each crash's latest version. No rows are deleted."""
    batch_id = BatchId(snapshot_name)
    if not table.has_applied(batch_id):
        existing_df = table.read() if table.exists() else None
        current_df = changes.get_consistent_records(snapshot_df)
        table.upsert(
            changes.with_history(current_df, snapshot_name, existing_df), batch_id
        )
