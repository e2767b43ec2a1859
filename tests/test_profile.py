from __future__ import annotations

import math
from datetime import date, datetime

import numpy as np
import pytest
from roadrisk.operators import profile
from roadrisk.operators.frequencies import rate_by_category
from roadrisk.runtime import create_small_df
from roadrisk.schema import LABEL, TIME
from tests.support import report, collect_sorted_rows


@pytest.mark.parametrize("values", [[0, 63, 70], [30, 30], list(range(-7, 71))])
def test_histogram_matches_numpy(spark, values):
    histogram_df = profile.histogram(
        create_small_df(spark, [(v,) for v in [*values, None]], "x double"), "x"
    )
    counts, edges = np.histogram(values, bins=30)
    assert collect_sorted_rows(histogram_df) == list(
        zip(range(30), edges, edges[1:], counts)
    )


def test_monthly_rate_includes_months_without_crashes(spark):
    rows = [(datetime(2021, 1, 31, 23), 1), (datetime(2021, 3, 2), 0)]
    crashes_df = create_small_df(spark, rows, f"{TIME} timestamp_ntz, {LABEL} int")
    assert collect_sorted_rows(profile.monthly_rate(crashes_df)) == [
        (date(2021, 1, 31), 1, 1, 1.0),
        (date(2021, 2, 28), 0, 0, None),
        (date(2021, 3, 31), 1, 0, 0.0),
    ]


def test_null_categories_count_toward_rank_but_not_rate(spark):
    rows = [(None, 1), ("UNKNOWN", 0), ("CLEAR", 1)]
    crashes_df = create_small_df(spark, rows, f"sky string, {LABEL} int")
    assert collect_sorted_rows(rate_by_category(crashes_df, "sky", count=1)) == [
        ("UNKNOWN", 1, 2, 1, 0.0)
    ]


def test_unknown_rate_includes_nulls_only_when_enabled(spark):
    crashes_df = create_small_df(
        spark, [(None, 1), ("UNKNOWN", 0)], f"weather string, {LABEL} int"
    )
    for nulls_in_rate, expected in ((False, (1, 0.0)), (True, (2, 0.5))):
        rates_df = rate_by_category(crashes_df, "weather", nulls_in_rate=nulls_in_rate)
        assert collect_sorted_rows(rates_df, "rated_count", "severe_rate") == [expected]
