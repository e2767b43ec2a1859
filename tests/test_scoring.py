from __future__ import annotations

import pytest
from roadrisk.ml.contributions import Contributions, top_factors, slot_contributions
from roadrisk.ml.slots import Slot, SlotLayout
from roadrisk.ml.stored import StoredModel
from roadrisk.ml.verdict import with_prediction
from roadrisk.plans import inputs
from roadrisk.runtime import create_small_df
from roadrisk.sources.tables import read_table
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(
    ("slot_name", "shown"),
    [
        (
            "cat__traffic_control_device_BOARD/BEACON",
            "Traffic Control Device Board/Beacon",
        ),
        ("cat__cause_WARDEN'S 2ND VÍA", "Cause Warden'S 2Nd Vía"),
        ("num__num_units", "Num Units"),
    ],
)
def test_display_names(slot_name, shown):
    assert Slot(slot_name, "feature", None, 0.0).display_name == shown


def test_top_factors_rank_by_magnitude_and_exclude_negligible_contributions(spark):
    layout = SlotLayout(tuple(Slot(name, name, None, 0.0) for name in "abcde"))
    contributions = Contributions(layout, [0.5, 3.0, 9.0, 1e-10, -1.0])
    df = create_small_df(
        spark, [(2, -1, 0, 1, 1)], "a double, b double, c double, d double, e double"
    )
    factors_df = top_factors(contributions.attach(df), [], contributions)
    assert collect_sorted_rows(
        factors_df, "rank_no", "slot_name", "impact_score", "direction"
    ) == [
        (1, "b", -3.0, "Risk Down"),
        (2, "e", -1.0, "Risk Down"),
        (3, "a", 1.0, "Risk Up"),
    ]


@pytest.mark.parametrize("levels", [3, 3000], ids=["few categories", "many categories"])
def test_category_lookup(spark, levels):
    layout = SlotLayout(
        tuple(Slot(f"s{n}", "road", f"r{n}", float(n == 1)) for n in range(levels))
    )
    contributions = Contributions(layout, [float(n) for n in range(levels)])
    df = create_small_df(
        spark, [(1, "r2"), (2, None), (3, "R2")], "id int, road string"
    )
    assert collect_sorted_rows(slot_contributions(df, "id", contributions)) == [
        (1, "s2", 1, 2),
        (2, "s1", 1, 1),
    ]


def test_extreme_inputs_saturate_probability(spark):
    layout = SlotLayout(tuple(Slot(name, name, None, 0.0, spread=0.5) for name in "xy"))
    contributions = Contributions(layout, [1.0, 0.0])
    df = create_small_df(spark, [(1e308, 1e308), (-1e308, 1e308)], "x double, y double")
    assert collect_sorted_rows(
        StoredModel(contributions, contributions).score(df), "probability"
    ) == [(0.0,), (1.0,)]


def test_opposite_sign_overflows_saturate_toward_larger_contribution(spark):
    slots = tuple(
        Slot(f"num__{name}", name, None, fill=0.0, spread=0.5) for name in "xy"
    )
    contributions = Contributions(SlotLayout(slots), [3.0, -2.0])
    extreme_values = (
        "(1, 1.7e308, 1.7e308), (2, 1e308, 1.7e308), (3, double('inf'), double('inf'))"
    )
    scored_df = StoredModel(contributions, contributions).score(
        spark.sql(f"VALUES {extreme_values} AS t(id, x, y)")
    )
    assert collect_sorted_rows(
        scored_df, "id", "probability", "risk_band", "predicted"
    ) == [
        (1, 1, "High", 1),
        (2, 0, "Low", 0),
        (3, 1, "High", 1),
    ]


def test_nan_probability_yields_null_risk_band_and_prediction(spark):
    scored_df = with_prediction(spark.sql("SELECT double('nan') AS probability"), 0.5)
    assert collect_sorted_rows(scored_df, "risk_band", "predicted") == [(None, None)]
