"""Test analyses on a small synthetic dataset against hand-computed values and types."""

from __future__ import annotations

import json
import math
from datetime import date, datetime

import pytest

from roadrisk.plans import (
    exploration,
    preparation,
    scoring,
    snapshots,
)
from roadrisk.schema import KEY
from tests.odd_tables import write_tables
from tests.support import assert_same_rows, report

SPEED = "posted_speed_limit"
WEATHER = "weather_condition"
SPEED_SLOT = f"num__{SPEED}"
CLEAR_SLOT = f"cat__{WEATHER}_CLEAR"
RAIN_SLOT = f"cat__{WEATHER}_RAIN"
NIGHT = datetime(2026, 1, 1, 23, 59)
MIDNIGHT = datetime(2026, 1, 2)
NOON = datetime(2026, 1, 2, 12)
JANUARY = date(2022, 1, 31)
FEBRUARY = date(2022, 2, 28)
SEVERE = (0, 10, 11, 12)


def rows_to_dicts(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


def crashes() -> list[dict]:
    """Build 20 valid crash reports, plus duplicate and invalid records.

    The first ten have speed limit 30 and clear weather; the next ten have limit 40 and rain.
    The last four valid crashes are held out.
    """
    valid_reports = [
        report(
            f"c{n:02d}",
            f"2022-{1 + n // 16:02d}-{1 + n % 16:02d}",
            posted_speed_limit="30" if n < 10 else "40",
            weather_condition="CLEAR" if n < 10 else "RAIN",
            alignment="CURVE" if n == 16 else None,
            road_defect={0: "UNKNOWN", 1: "UNKNOWN", 2: "unknown"}.get(n),
            injuries_fatal="1" if n in SEVERE else "0",
        )
        for n in range(20)
    ]
    invalid_reports = [
        report("x"),
        report("x", num_units="2"),
        report("NULL"),
        report("c01", "2020-01-01"),
    ]
    return [*valid_reports, valid_reports[0], *invalid_reports]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory, small_dir) -> str:
    """Write the test tables and return their directory.

    The stored model's log-odds are -1.5 + (speed - 30) / 5, plus 0.5 in rain.
    """
    first_page = json.dumps([{KEY: f"r{n}", "n": None} for n in range(20)])
    tables = {
        "crashes_raw": crashes(),
        "vehicles_raw": [{KEY: key} for key in ("c00", "c00", "c01", "x", None)],
        "people_raw": [{KEY: key} for key in ("c00", "C00")],
        "model_slots": rows_to_dicts(
            "slot_no slot_name feature category fill center spread coefficient importance",
            (0, SPEED_SLOT, SPEED, "", 30, 30, 10, 2, 0),
            (1, CLEAR_SLOT, WEATHER, "CLEAR", 1, 0, 1, 0, 0),
            (2, RAIN_SLOT, WEATHER, "RAIN", 0, 0, 1, 0.5, 0),
        ),
        "model_trees": rows_to_dicts(
            "tree_no node_no is_leaf slot_name amount",
            *[(0, 0, False, SPEED_SLOT, 1), (0, 1, True, "", -1), (0, 2, True, "", 2)],
            *[
                (1, 0, False, CLEAR_SLOT, 0.5),
                (1, 1, True, "", 0.25),
                (1, 2, True, "", -0.5),
            ],
        ),
        "scoring_requests": rows_to_dicts(
            f"request_id requested_at {SPEED} {WEATHER}",
            *[(1, NIGHT, 40, "RAIN")] * 9,
            (2, MIDNIGHT, math.nan, None),
            (3, NOON, 10, "rain"),
        ),
        "candidate_scores": rows_to_dicts(
            "candidate_id label probability",
            *[
                (1, 1, 0.9),
                (1, 0, 0.7),
                (1, 1, 0.5),
                (1, 0, 0.5),
                (1, 0, 0.2),
                (1, 1, None),
            ],
            (2, 0, 0.3),
        ),
        "api_pages": rows_to_dicts(
            "page_id run_id dataset page_offset http_status body",
            (1, 1, "crashes", 0, 200, first_page),
            (2, 1, "crashes", 20, 500, "[]"),
            (3, 1, "crashes", 20, 200, f'[{{"{KEY}": "r19", "n": 1.50, "late": "x"}}]'),
        ),
        "snapshot_index": rows_to_dicts(
            "snapshot_name dataset modified_at is_complete is_sample",
            ("old", "crashes", NIGHT, True, False),
            ("new", "crashes", NOON, True, False),
        ),
        "snapshot_files": rows_to_dicts(
            "file_id snapshot_name csv_text",
            (1, "old", f"{KEY},num_units\r\na,1\r\nb,1\r\nc,NULL\r\n"),
            (
                2,
                "new",
                f" {KEY.upper()},num_units,alignment\r\nb,1.0,CURVE\r\nc,,\r\nd,2,\r\n",
            ),
        ),
    }
    return write_tables(tables, tmp_path_factory.mktemp("worked"), small_dir)


def sigmoid(log_odds: float) -> float:
    return 1 / (1 + math.exp(-log_odds))


def expected_what_if_row(speed_limit: int, *counts: int) -> tuple:
    clear_log_odds = -1.5 + (speed_limit - 30) / 5
    return (
        speed_limit,
        (sigmoid(clear_log_odds) + sigmoid(clear_log_odds + 0.5)) / 2,
        *counts,
    )


def get_column_types(df) -> list[str]:
    return [dtype for _, dtype in df.dtypes]


def test_conform_inputs_imputes_missing_and_out_of_range_values(spark, data_dir):
    result = scoring.conform_inputs(spark, data_dir)
    assert get_column_types(result) == [
        "bigint",
        *["double"] * 9,
        *["string"] * 13,
        *["int"] * 3,
    ]
    assert_same_rows(
        result.select("request_id", SPEED, WEATHER, *result.columns[-3:]).collect(),
        [
            (1, 40.0, "RAIN", 20, 0, 0),
            (2, 30.0, "CLEAR", 22, 0, 0),
            (3, 30.0, "rain", 20, 1, 1),
        ],
    )


def test_split_drift(spark, data_dir):
    result = preparation.split_drift(spark, data_dir)
    assert get_column_types(result) == [
        "string",
        "string",
        "double",
        "double",
        "double",
    ]
    drift = {row[:2]: row[2:] for row in result.collect()}
    assert len(drift) == 44
    assert drift[SPEED, "validation"] == drift[WEATHER, "test"] == (10 / 16, 0, 0)
    assert drift["alignment", "validation"] == (0.5, 1, 0.5)
    assert drift["alignment", "test"] == (0, 1, 1)


def test_missing_category_rates(spark, data_dir):
    result = exploration.missing_category_rates(spark, data_dir)
    assert get_column_types(result) == ["string", *["bigint"] * 3, *["double"] * 4]
    rates = {row[0]: row[1:] for row in result.collect()}
    assert rates["road_defect"] == (17, 2, 1, 3 / 17, 0.5, 0, 4 / 19)
    assert rates[WEATHER] == (0, 0, 20, None, None, 0.2, None)
