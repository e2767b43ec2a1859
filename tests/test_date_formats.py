from __future__ import annotations

from datetime import datetime

import pytest

from roadrisk.functions.text import parse_date
from roadrisk.runtime import create_small_df
from tests.support import get_physical_plan

MONTH_FIRST_FORMAT = "MM/dd/yyyy hh:mm:ss a"


def parse_date_cells(spark, values, date_format):
    df = create_small_df(spark, zip(values), "cell string")
    return df.selectExpr(f"{parse_date('cell', [date_format])} AS moment")


def test_plan_has_one_regex_match_per_accepted_format(spark):
    plan = get_physical_plan(
        parse_date_cells(spark, ["01/05/2021 03:00:00 PM"], MONTH_FIRST_FORMAT)
    )
    assert plan.count("RLIKE") + plan.count("regexp_") == 2


@pytest.mark.parametrize(
    ("date_format", "cell"),
    [
        (MONTH_FIRST_FORMAT, "01/05/2021 03:04:06 PM"),
        ("yyyyMMddHHmmss", "20210105150406"),
        ("  dd.MM.yyyy  HH:mm:ss ", "  05.01.2021  15:04:06 "),
        ("\ta hh:mm:ss dd-MM-yyyy", "\tPM 03:04:06 05-01-2021"),
        ("yyyy年MM月dd日\U0001f552HHmmss", "2021年01月05日\U0001f552150406"),
    ],
)
def test_date_parsing_requires_exact_format_match(spark, date_format, cell):
    # The malformed dates are synthetic test data.
    malformed_dates = [
        cell.strip()[1:],
        f"\n{cell}",
        f"{cell}\n",
        cell.replace("2021", "0000"),
    ]
    invalid_values = [None, "", " ", "nan", cell.replace("05", "32"), *malformed_dates]
    rows = parse_date_cells(
        spark, [cell, f"  {cell} ", *invalid_values], date_format
    ).collect()
    timestamps = [row.moment for row in rows]
    assert timestamps == [datetime(2021, 1, 5, 15, 4, 6)] * 2 + [None] * len(
        invalid_values
    )
