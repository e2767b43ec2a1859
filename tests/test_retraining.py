"""Tests for retraining a model and promoting it over the published model."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest

from roadrisk.errors import MissingInputError
from roadrisk.jobs.promote import (
    publish_model,
    load_published_model,
    retrain_and_promote,
)
from roadrisk.ml.contributions import Contributions
from roadrisk.plans import inputs
from roadrisk.schema import FEATURES, KEY
from tests.exact_logistic import ExactLogistic, split_crashes


def mean_absolute_score_error(scores, train_pdf, eval_pdf) -> float:
    return np.abs(
        scores.to_numpy() - ExactLogistic(train_pdf).probabilities(eval_pdf)
    ).mean()


def test_challenger_is_promoted_only_if_it_outperforms_live_model(
    spark, workspace, small_dir
):
    splits = inputs.split(spark, small_dir, *FEATURES.columns)
    crashes_pdf = split_crashes(small_dir)
    with pytest.raises(MissingInputError):
        retrain_and_promote(splits, workspace)

    stored_model = inputs.stored_model(spark, small_dir)
    zero_contributions = Contributions(
        stored_model.linear.layout, [0.0] * len(stored_model.linear.layout)
    )
    publish_model(
        workspace, replace(stored_model, linear=zero_contributions, intercept=-9.0)
    )
    first_run_pdf = (
        retrain_and_promote(splits, workspace).toPandas().set_index(KEY).sort_index()
    )
    assert (
        first_run_pdf.promoted.all()
        and len(first_run_pdf) == (crashes_pdf.split != "train").sum()
    )
    refit_pdf = crashes_pdf.query("split != 'test'")
    assert (
        mean_absolute_score_error(
            first_run_pdf.live_probability,
            refit_pdf,
            crashes_pdf.loc[first_run_pdf.index],
        )
        < 5e-4
    )
    selected_row = (
        workspace.report("promotion", "json").read().where("selected").first()
    )
    assert (selected_row.model, selected_row.threshold) == (
        "new",
        load_published_model(workspace).threshold,
    )

    # The live model's refit included the validation set, so no challenger can beat it on that set.
    second_run_pdf = (
        retrain_and_promote(splits, workspace).toPandas().set_index(KEY).sort_index()
    )
    assert not second_run_pdf.promoted.any() and workspace.linear_model.version() == 2
    assert (second_run_pdf.live_probability == first_run_pdf.live_probability).all()
