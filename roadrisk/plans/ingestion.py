"""Ingestion plans that turn recorded paginated API responses into records and snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from roadrisk.jobs.ingest import Ingest, trial_snapshots
from roadrisk.jobs.workspace import Workspace
from roadrisk.operators.cleaning import lenient_cast
from roadrisk.schema import KEY, START_DATE, TIME
from roadrisk.sources import pages
from roadrisk.sources.pages import PULL, PullRequest, Pulls
from roadrisk.sources.tables import read_crashes, read_raw_tables, read_table

RECORDED_PAGE_SIZE = 20
QUICK_TEST_ROWS = 5000


def _read_saved_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return Pulls(read_table(spark, data_dir, "api_pages"), RECORDED_PAGE_SIZE).pages()


def ingest_job(
    spark: SparkSession,
    data_dir: str,
    start_date: str | None = None,
    page_size: int = RECORDED_PAGE_SIZE,
    max_rows: int | None = None,
) -> DataFrame:
    """Save each complete pull as a CSV snapshot and return the manifest of all pulls.

    The recorded requests already had a start date; a later ``start_date`` filters them further.
    """
    snapshot_store = Workspace.new(spark, "ingest").snapshots
    request = PullRequest(start_date, page_size, max_rows)
    return Ingest(
        read_table(spark, data_dir, "api_pages"), snapshot_store, request
    ).run()


def ingest_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery by committing half of an ingest and then rerunning it twice.

    Returns record counts per pull and crash ID, which must match an uninterrupted run.
    """
    responses = read_table(spark, data_dir, "api_pages")
    snapshot_store = Workspace.new(spark, "ingest").snapshots
    request = PullRequest(page_size=RECORDED_PAGE_SIZE)

    drafts = Ingest(responses, snapshot_store, request).write_drafts()
    for draft in drafts[: len(drafts) // 2]:
        snapshot_store.commit(draft)
    for _ in range(2):
        Ingest(responses, snapshot_store, request).run()

    saved_df = snapshot_store.scan(snapshot_store.complete(), [KEY]).fillna("", [KEY])
    return saved_df.groupBy(*PULL, KEY).agg(expr("count(*) AS record_count"))


def quick_test_ingest(
    spark: SparkSession, data_dir: str, max_rows: int = QUICK_TEST_ROWS
) -> DataFrame:
    """Snapshot the earliest rows of each dataset and return the saved IDs and timestamps."""
    snapshot_store = Workspace.new(spark, "trial").snapshots
    snapshots = trial_snapshots(
        read_raw_tables(spark, data_dir), snapshot_store, START_DATE, max_rows
    )
    return lenient_cast(
        snapshot_store.scan(snapshots, [KEY, TIME]).select("dataset", KEY, TIME)
    )


def snapshot_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw crashes to a snapshot and read them back. Nulls become empty strings."""
    crashes = read_crashes(spark, data_dir)
    snapshot_store = Workspace.new(spark, "snapshot").snapshots
    return snapshot_store.read(snapshot_store.write(crashes, "crashes")).select(
        *crashes.columns
    )


def paged_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position, ID, date and key count of each record in the complete pulls."""
    return pages.explode_records(_read_saved_pages(spark, data_dir)).selectExpr(
        *PULL,
        "record_no",
        "page_id",
        f"record['{KEY}'] AS {KEY}",
        f"record['{TIME}'] AS {TIME}",
        "size(record) AS key_count",
    )


def records_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one string value per record and column, using each pull's first-page schema."""
    return pages.record_cells(_read_saved_pages(spark, data_dir))


def page_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List source fields, flagging those dropped on ingest because the first page lacks them."""
    return pages.key_drift(_read_saved_pages(spark, data_dir))


def page_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records duplicated across pages by paginating on a non-unique date."""
    return pages.overlapping_records(_read_saved_pages(spark, data_dir))
