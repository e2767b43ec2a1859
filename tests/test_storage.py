"""Tests for atomic, non-destructive writes to published tables, snapshots and the database."""

from __future__ import annotations

import csv
import io
import os
import random
from datetime import datetime, timezone
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from roadrisk.errors import AlreadyPublishedError, MissingInputError
from roadrisk.runtime import create_small_df
from roadrisk.sources.database import Database
from roadrisk.sources.published import BatchId, KeyedTable, StoredTable
from roadrisk.sources.snapshots import FileSnapshotStore, TableSnapshotStore
from tests.support import collect_sorted_rows

NOON = datetime(2026, 1, 2, 12, tzinfo=timezone.utc)


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_values_round_trip_in_each_file_format(spark, tmp_path, file_format):
    rows = [
        (' a,"b"\\\n ', 0.1 + 0.2, datetime(2021, 3, 28, 2, 30, 0, 123456)),
        (None, None, None),
    ]
    df = create_small_df(spark, rows, "text string, number double, time timestamp_ntz")
    assert (
        collect_sorted_rows(StoredTable(spark, str(tmp_path), file_format).replace(df))
        == rows[::-1]
    )


def test_failed_write_preserves_previous_table_version(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    with pytest.raises(MissingInputError):
        table.read()
    first_version_df = table.replace(spark.range(2))
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.replace(
            spark.range(100).selectExpr("IF(id = 99, raise_error('disk'), id) AS id")
        )
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]
    table.replace(spark.range(7, 8))
    assert collect_sorted_rows(table.read()) == [(7,)]
    assert collect_sorted_rows(first_version_df) == [(0,), (1,)]


def test_upserts_and_deletes_match_reference_dict_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "MAX_PARTS", 3)
    table, rng, expected = KeyedTable(spark, str(tmp_path), ["k"]), random.Random(6), {}
    for batch_index, batch_size in enumerate([3000, 5, 5, 5, 5, 3000, 5, 5]):
        keys = rng.sample(range(max(batch_size, 8)), batch_size)
        changes = [(key, rng.random(), rng.random() < 0.3) for key in keys]
        df = create_small_df(spark, changes, "k int, v double, is_deleted boolean")
        table.upsert(df, BatchId("feed", batch_index))
        table.upsert(
            df.selectExpr("k", "-1D AS v"), BatchId("feed", rng.randint(0, batch_index))
        )
        expected |= {
            key: None if is_deleted else value for key, value, is_deleted in changes
        }
        assert collect_sorted_rows(table.read()) == sorted(
            (k, v) for k, v in expected.items() if v is not None
        )


def test_snapshot_is_immutable_csv_with_sorted_columns(spark, tmp_path):
    store = FileSnapshotStore(spark, str(tmp_path))
    df = create_small_df(spark, [('x"y', " 1")], "b string, a string")
    snapshot = store.write(df, "crashes", NOON)
    assert (snapshot.name, snapshot.row_count) == ("crashes_raw_20260102_120000", 1)
    (part_file,) = (tmp_path / snapshot.name).glob("*.csv")
    assert part_file.read_text() == 'a,b\n 1,"x""y"\n'
    with pytest.raises(AlreadyPublishedError):
        store.write(create_small_df(spark, [("2",)], "a string"), "crashes", NOON)
    assert collect_sorted_rows(store.read(snapshot)) == [(" 1", 'x"y')]


def test_special_characters_round_trip_in_file_and_table_snapshots(spark, tmp_path):
    # Generate random values from characters that can break CSV parsing.
    rng, alphabet = random.Random(8), '"",\\\n\r \t#a\0\N{BOM}\N{LINE SEPARATOR}é'
    values = ["".join(rng.choices(alphabet, k=rng.randrange(6))) for _ in range(9000)]
    rows = sorted(zip(values[::3], values[1::3], values[2::3]))
    store = FileSnapshotStore(spark, str(tmp_path))
    snapshot = store.write(
        create_small_df(spark, rows, "a string, b string, c string"), "notes"
    )
    assert collect_sorted_rows(store.read(snapshot)) == rows

    csv.writer(csv_buffer := io.StringIO()).writerows(["abc", *rows])
    schema = "file_id bigint, snapshot_name string, csv_text string"
    files_df = create_small_df(
        spark, [(1, snapshot.name, csv_buffer.getvalue())], schema
    )
    assert (
        collect_sorted_rows(
            TableSnapshotStore(files_df.select(), files_df).read(snapshot)
        )
        == rows
    )


def test_single_column_snapshot_preserves_empty_rows(spark, tmp_path):
    store = FileSnapshotStore(spark, str(tmp_path))
    snapshot = store.write(
        create_small_df(spark, [(None,), ("",), (" ",)], "a string"), "notes"
    )
    assert collect_sorted_rows(store.read(snapshot)) == [("",), ("",), (" ",)]


def test_latest_snapshot_uses_modification_time_and_skips_partial_output(
    spark, tmp_path, caplog
):
    def write_csv(name: str, mtime: int) -> None:
        path = Path(tmp_path, name)
        path.parent.mkdir(exist_ok=True)
        path.write_text(f' Name \r\n"{name}"\r\n')
        os.utime(path, (mtime, mtime))

    write_csv("crashes_raw_20260101_000000.csv", 100)
    write_csv("crashes_raw_20240101_000000.csv", 200)
    write_csv("crashes_raw_20270101_000000/part-0.csv", 300)
    write_csv("crashes_sample.csv", 400)
    write_csv("people_sample.csv", 100)
    write_csv("vehicles_raw_20270101_000000/part-0.csv", 100)
    store = FileSnapshotStore(spark, str(tmp_path))
    latest_snapshots = store.latest()
    contents = [df.first()["name"] for df in store.read_each(latest_snapshots.values())]
    assert dict(zip(latest_snapshots, contents)) == {
        "crashes": "crashes_raw_20240101_000000.csv",
        "people": "people_sample.csv",
    }
    assert "vehicles has neither" in caplog.text


@pytest.mark.parametrize("bad_rows", [[("b", "1"), ("b", "2")], [(None, "1")]])
def test_primary_key_violation_preserves_existing_database_table(spark, bad_rows):
    database = Database.from_session(spark)
    schema = "id string, note string"
    for rows in ([("z", "gone")], [("a", None), ("3", "kept")]):
        database.replace(
            "notes", create_small_df(spark, rows, schema), primary_key="id"
        )
    with pytest.raises((PySparkException, Py4JJavaError)):
        database.replace(
            "notes", create_small_df(spark, bad_rows, schema), primary_key="id"
        )
    assert collect_sorted_rows(database.read("notes", "id")) == [
        ("3", "kept"),
        ("a", None),
    ]


def test_load_is_rerun_when_task_retry_duplicates_rows(spark, monkeypatch):
    original_load = Database._load
    duplicate_flags = iter([True, False])

    def load_with_duplicates(self, name, df, key):
        return original_load(
            self, name, df.union(df) if next(duplicate_flags) else df, key
        )

    monkeypatch.setattr(Database, "_load", load_with_duplicates)
    database = Database.from_session(spark)
    assert database.replace("doubled", spark.range(3)) == 3
    assert collect_sorted_rows(database.read("doubled")) == [(0,), (1,), (2,)]
    with pytest.raises(MissingInputError):
        database.read("never_made")
