"""Test helpers for building small inputs, computing reference results and comparing rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from roadrisk.operators.curation import RawTables
from roadrisk.runtime import create_small_df
from roadrisk.schema import KEY, TIME
from roadrisk.sources.tables import SCHEMAS


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{files}'")
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_order
    )


def _order(row: Sequence) -> tuple:
    """Return a sort key with non-float values first, so rounding errors cannot reorder keyed rows."""
    non_float_key = [
        (v is not None, v) for v in (None if isinstance(c, float) else c for c in row)
    ]
    return non_float_key, [
        float(f"{c:.8g}") if isinstance(c, float) else -math.inf for c in row
    ]


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b and isinstance(a, float) == isinstance(b, float)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    actual, expected = (
        sorted(map(tuple, rows), key=_order) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    columns, rows = run_sql(sql, data_dir)
    assert df.columns == columns, f"{df.columns} != {columns}"
    assert_same_rows(df.collect(), rows)


def report(
    key: str | None, date: str | None = "2022-03-04T05:06:07", **fields: str | None
) -> dict:
    """Build a raw crash row. Unspecified columns are treated as missing."""
    return {KEY: key, TIME: date, **fields}


def make_raw_tables(
    spark: SparkSession,
    crashes: Iterable[dict] = (),
    vehicles: Iterable[tuple] = (),
    people: Iterable[tuple] = (),
) -> RawTables:
    """Build raw tables from `report` rows and (crash ID, flag) pairs."""
    return RawTables(
        create_small_df(spark, crashes, SCHEMAS["crashes_raw"]),
        create_small_df(spark, vehicles, f"{KEY} string, towed_i string"),
        create_small_df(spark, people, f"{KEY} string, person_type string"),
    )


def pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC AUC by comparing every positive example with every negative example."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return float((np.sign(score_diffs).mean() + 1) / 2)


def brute_force_average_precision(
    labels: Sequence[int], scores: Sequence[float]
) -> float:
    """Compute average precision using each positive example's score as a threshold."""
    labels, scores = np.asarray(labels), np.asarray(scores)
    return float(
        np.mean(
            [labels[scores >= threshold].mean() for threshold in scores[labels == 1]]
        )
    )


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a copy of ``df`` and an accumulator counting the rows read across all scans of it."""
    spark = df.sparkSession
    rows_read = spark.sparkContext.accumulator(0)
    rdd = spark.sparkContext.parallelize(df.collect(), 1).map(
        lambda row: rows_read.add(1) or row
    )
    return spark.createDataFrame(rdd, df.schema), rows_read


def get_physical_plan(df: DataFrame) -> str:
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")
