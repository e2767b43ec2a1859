"""Tests for the logistic regression Newton solver on synthetic crash data."""

import numpy as np
import pytest

from roadrisk.ml import newton
from roadrisk.ml.classifiers import Logistic
from roadrisk.schema import LABEL


@pytest.mark.parametrize("joint_slots", [512, 0])
def test_solver_converges_in_few_iterations(
    made_up_crashes, made_up_set, monkeypatch, joint_slots
):
    monkeypatch.setattr(newton, "_JOINT_SLOTS", joint_slots)
    weights, iterations = Logistic(c=2).solve(made_up_set)

    pdf = made_up_crashes.toPandas()
    scaled_x = (pdf.x - pdf.x.mean()) / pdf.x.std(ddof=0)
    labels = pdf[LABEL].to_numpy()
    features = np.array(
        [np.ones(len(pdf)), scaled_x, *(pdf.kind == kind for kind in "01234")]
    )
    residuals = 1 / (1 + np.exp(-weights @ features)) - labels
    gradient = (
        features @ (residuals * len(pdf) / np.bincount(labels)[labels])
        + np.r_[0, weights[1:]]
    )
    assert iterations <= 8 and np.abs(gradient).max() < 0.05
