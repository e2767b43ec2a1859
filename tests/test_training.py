"""Validate logistic fits against the exact optimum and tree fits by held-out accuracy."""

from __future__ import annotations

import weakref

import numpy as np
import pandas as pd
import pytest

from roadrisk.errors import DataQualityError
from roadrisk.ml.classifiers import FULL_GRID, Boosted, Forest, Logistic, TrainingSet
from roadrisk.ml.preprocess import SlotEncoder, fit_layout
from roadrisk.operators.evaluation import THRESHOLDS
from roadrisk.operators.split import split_by_time
from roadrisk.plans import inputs
from roadrisk.runtime import create_small_df
from roadrisk.schema import FEATURES, KEY, LABEL, FeatureSpec
from tests.exact_logistic import ExactLogistic, split_crashes


@pytest.fixture(scope="module", params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def crashes(data_dir):
    return split_crashes(data_dir)


@pytest.fixture(scope="module")
def exact(crashes):
    return ExactLogistic(crashes[crashes.split == "train"])


@pytest.fixture(scope="module")
def small_split(spark, small_dir):
    return inputs.split(spark, small_dir, *FEATURES.columns)


@pytest.fixture(scope="module")
def small_set(small_split):
    return TrainingSet.of(small_split.train)


def align_by_crash_id(df, expected):
    """Convert ``df`` to pandas in ``expected`` order, asserting that crash IDs and labels match."""
    actual = df.toPandas().set_index(KEY)
    assert sorted(actual.index) == sorted(expected.index)
    assert (actual.loc[expected.index, LABEL] == expected[LABEL]).all()
    return actual.loc[expected.index]


def test_encoder_imputes_scales_and_one_hot_encodes(spark):
    schema = "x double, flat double, gaps double, kind string, blank string"
    features = FeatureSpec(("x", "flat", "gaps"), ("kind", "blank"))
    train_rows = [(x, 0.1, None, kind, None) for x, kind in zip([1, 2, 3, 10], "bbaa")]
    layout = fit_layout(create_small_df(spark, train_rows, schema), features)
    test_df = create_small_df(
        spark, [(None, 1.1, 2, None, "new"), (4, None, None, "z", None)], schema
    )
    vectors = [
        row.features.toArray()
        for row in SlotEncoder(layout).transform(test_df).collect()
    ]
    names = [slot.slot_name for slot in layout.slots]
    assert names == ["num__x", "num__flat", "num__gaps", "cat__kind_a", "cat__kind_b"]
    np.testing.assert_allclose(
        vectors, [[(2.5 - 4) / 12.5**0.5, 1, 2, 1, 0], [0, 0, 0, 0, 0]]
    )


def test_full_grid_contains_expected_candidates():
    names = [candidate.name for candidate in FULL_GRID]
    assert (
        names
        == ["logistic_regression"] * 3 + ["random_forest"] * 6 + ["boosted_trees"] * 8
    )
    assert FULL_GRID[7] == Forest(depth=None, min_leaf=1, trees=200)
    assert FULL_GRID[15] == Boosted(rate=0.08, depth=6, trees=220)


def test_training_requires_both_classes(small_split):
    with pytest.raises(DataQualityError, match="severe and other"):
        TrainingSet.of(small_split.train.where(f"{LABEL} = 0"))
