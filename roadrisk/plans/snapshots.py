"""Plans that read, diff and upsert the archived CSV snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadrisk.functions.sql import literal
from roadrisk.jobs.prepare import prepare, replace_raw_tables
from roadrisk.jobs.refresh import upsert_snapshot
from roadrisk.jobs.workspace import Workspace
from roadrisk.operators import changes
from roadrisk.operators.cleaning import add_missing_columns
from roadrisk.operators.profile import text_profile
from roadrisk.runtime import new_temp_path, create_small_df
from roadrisk.schema import KEY, START_DATE, TIME
from roadrisk.sources.published import KeyedTable
from roadrisk.sources.snapshots import TableSnapshotStore
from roadrisk.sources.tables import read_tables


def _load_snapshot_tables(spark: SparkSession, data_dir: str) -> TableSnapshotStore:
    return TableSnapshotStore(
        *read_tables(spark, data_dir, "snapshot_index", "snapshot_files")
    )


def _empty_records(spark: SparkSession) -> DataFrame:
    return changes.get_consistent_records(create_small_df(spark, [], f"{KEY} string"))


def latest_snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw ID, date and note values from each dataset's latest complete snapshot."""
    snapshot_store = _load_snapshot_tables(spark, data_dir)
    latest = snapshot_store.latest().values()
    columns = (KEY, TIME, "report_note")
    schema = ", ".join(
        f"{name} string" for name in ("dataset", "snapshot_name", *columns)
    )
    records = create_small_df(spark, [], schema)
    for snapshot, df in zip(latest, snapshot_store.read_each(latest)):
        lineage_exprs = literal(snapshot.dataset), literal(snapshot.name)
        records = records.union(
            add_missing_columns(df, columns).selectExpr(*lineage_exprs, *columns)
        )
    return records


def raw_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the raw tables with the latest snapshots and profile each stored column."""
    snapshot_store = _load_snapshot_tables(spark, data_dir)
    latest = snapshot_store.latest()
    raw_dfs = {
        name: df
        for name, df in zip(latest, snapshot_store.read_each(latest.values()))
        if df.columns
    }
    profiles = create_small_df(
        spark,
        [],
        "table_name string, column_name string, row_count bigint, null_count bigint, "
        "distinct_count bigint, char_count bigint",
    )
    for dataset, table in replace_raw_tables(
        raw_dfs, Workspace.new(spark, "load")
    ).items():
        profiles = profiles.union(
            text_profile(table).selectExpr(literal(f"{dataset}_raw"), "*")
        )
    return profiles


def prepare_job(
    spark: SparkSession, data_dir: str, start_date: str = START_DATE
) -> DataFrame:
    """Build the raw and curated tables, the export and the reports from the latest snapshots."""
    return prepare(
        _load_snapshot_tables(spark, data_dir),
        Workspace.new(spark, "prepare"),
        start_date,
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crashes added, removed or changed between the two latest crash snapshots."""
    snapshot_store = _load_snapshot_tables(spark, data_dir)
    latest_dfs = map(
        changes.get_consistent_records,
        snapshot_store.read_each(snapshot_store.history("crashes")[-2:]),
    )
    empty_df = _empty_records(spark)
    *_, old_df, new_df = empty_df, empty_df, *latest_dfs
    return changes.diff_snapshots(old_df, new_df)


def snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the snapshots in order and return the latest version of each crash.

    The last snapshot is submitted twice to simulate a job retry; the table applies it only once.
    """
    snapshot_store = _load_snapshot_tables(spark, data_dir)
    history = snapshot_store.history("crashes")
    if not history:
        return changes.with_history(_empty_records(spark), "", known=None)
    table = KeyedTable(spark, new_temp_path(spark, "crash-history"), [KEY])
    batches = list(zip(history, snapshot_store.read_each(history)))
    for snapshot, records in [*batches, batches[-1]]:
        upsert_snapshot(table, snapshot.name, records)
    return table.read()
