from __future__ import annotations

import random
from datetime import datetime, timedelta
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest

from roadrisk.operators import ordering, split
from roadrisk.operators.quantiles import exact_quantiles, numeric_ranges
from roadrisk.runtime import session_settings, create_small_df
from roadrisk.schema import KEY, TIME
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Disable AQE coalescing so small shuffles span multiple partitions, as large ones do."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def stormy(spark):
    """Return 1,009 crashes; the latest third share a timestamp spanning both split boundaries."""
    start = datetime(2021, 1, 1)
    rows = [(start + timedelta(hours=min(n, 670)), f"{n:04d}") for n in range(1009)]
    shuffled_rows = random.Random(1).sample(rows, len(rows))
    return create_small_df(
        spark, shuffled_rows, f"{TIME} timestamp_ntz, {KEY} string"
    ).repartition(5)


def test_row_numbers_are_consecutive(stormy):
    numbered_df, row_count = ordering.number_rows(stormy, [TIME, KEY])
    assert row_count == 1009
    assert collect_sorted_rows(numbered_df, KEY, "row_no") == [
        (f"{n:04d}", n) for n in range(1009)
    ]


@pytest.mark.parametrize("top_k_limit", [ordering.TOP_K_LIMIT, 10])
def test_time_split_uses_row_position(stormy, monkeypatch, top_k_limit):
    monkeypatch.setattr(ordering, "TOP_K_LIMIT", top_k_limit)
    split_names = ["train"] * 807 + ["validation"] * 101 + ["test"] * 101
    expected = [(f"{n:04d}", name) for n, name in enumerate(split_names)]
    splits = split.split_by_time(stormy)
    assert splits.sizes == {"train": 807, "validation": 101, "test": 101}
    assert collect_sorted_rows(splits.labelled, KEY, "split") == expected
    assert collect_sorted_rows(splits.validation, KEY) == [
        (key,) for key, _ in expected[807:908]
    ]
    timeline = ordering.Timeline(stormy, TIME, KEY)
    assert collect_sorted_rows(
        timeline.rows_between(0, 807), KEY
    ) == collect_sorted_rows(splits.train, KEY)
    assert collect_sorted_rows(
        timeline.rows_between(908, 5000), KEY
    ) == collect_sorted_rows(splits.test, KEY)
    assert f"PushedFilters: [Or(LessThan({TIME}" in get_physical_plan(splits.train)


def test_duplicate_timestamps_do_not_skew_partitions(stormy):
    numbered_df, row_count = ordering.number_rows(stormy, [TIME, KEY])
    partition_sizes = [
        pq.read_metadata(urlparse(path).path).num_rows
        for path in numbered_df.inputFiles()
    ]
    assert max(partition_sizes) < row_count / 5


def test_range_boundaries_balance_skewed_values(spark):
    skewed_df = spark.range(90_000).selectExpr(
        "IF(id % 3 = 0, 0.5 + id * 1e-14, id / 9e4) AS x"
    )
    boundaries = ordering.sample_range_boundaries(skewed_df, "x")
    range_sizes = np.bincount(np.searchsorted(boundaries, skewed_df.toPandas().x))
    assert range_sizes.max() < 90_000 / 16


def test_split_boundaries():
    assert split.split_boundaries(1000) == (800, 900)
    assert split.split_boundaries(573_521) == (458_816, 458_816 + 57_352)


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("edges", [None, [], [-50.0, 3.0, 900.0]])
def test_running_totals_are_independent_of_range_boundaries(spark, descending, edges):
    rng = random.Random(2)
    rows = [
        (g, float(v), rng.randrange(5))
        for g in ("a", "b", None)
        for v in range(-20, 40)
    ]
    counts_df = create_small_df(spark, rows, "g string, v double, n bigint")
    sign = -1 if descending else 1
    expected = [
        (
            *row,
            sum(n for g, v, n in rows if g == row[0] and sign * v <= sign * row[1]),
            sum(n for g, _, n in rows if g == row[0]),
        )
        for row in rows
    ]
    totals_df = ordering.with_running_totals(
        counts_df, "v", ["n"], ["g"], descending, edges
    )
    assert_same_rows(totals_df.collect(), expected)


def test_quantiles_match_numpy(spark):
    values = (
        np.random.default_rng(3).lognormal(size=999).round(2).tolist() + [1.0] * 500
    )
    probabilities = {"low": 0, "p01": 0.01, "p37": 0.37, "p99": 0.99, "high": 1}
    df = create_small_df(
        spark, [(value,) for value in [*values, None, float("nan")]], "x double"
    )
    expected = (
        "x",
        len(values),
        *np.quantile(values, list(probabilities.values())).tolist(),
    )
    assert_same_rows(exact_quantiles(df, ["x"], probabilities).collect(), [expected])


def test_numeric_ranges_interpolate_and_use_defaults_for_null_columns(spark):
    df = create_small_df(
        spark, [(x, None) for x in (1, 2, 3, 10, None)], "x double, gaps double"
    )
    assert_same_rows(
        numeric_ranges(df, ["x", "gaps"]).collect(),
        [("x", 4, 1.03, 2.5, 9.79), ("gaps", 0, 0.0, 0.0, 1.0)],
    )
