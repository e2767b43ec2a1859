"""Promote: retrain, and replace the published linear model only if the new one outperforms it."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from roadrisk.jobs.workspace import Workspace
from roadrisk.ml.classifiers import Logistic, TrainingSet
from roadrisk.ml.contributions import Contributions
from roadrisk.ml.model import RiskModel
from roadrisk.ml.stored import StoredModel
from roadrisk.operators.evaluation import evaluate, select_best
from roadrisk.operators.split import TRAIN, VALIDATION, TimeSplit
from roadrisk.runtime import checkpoint, materialize
from roadrisk.schema import KEY, LABEL

log = logging.getLogger(__name__)


def load_published_model(workspace: Workspace) -> StoredModel:
    """Load the live linear model, raising an error if none has been published."""
    return StoredModel.read(workspace.spark, workspace.linear_model.current_folder())


def publish_model(workspace: Workspace, model: StoredModel) -> None:
    """Publish a model and its threshold atomically."""
    workspace.linear_model.publish(partial(model.save, workspace.spark))


def _with_score(
    df: DataFrame, model: StoredModel | RiskModel, output_col: str
) -> DataFrame:
    return model.score(df).select(*df.columns, col("probability").alias(output_col))


def retrain_and_promote(
    split: TimeSplit, workspace: Workspace, classifier: Logistic = Logistic()
) -> DataFrame:
    """Train a challenger and promote it if it beats the published model on the validation set.

    Each model is evaluated at its own best threshold, and ties go to the published model. A winning
    challenger is refitted on train plus validation before publishing. The comparison is saved as
    the ``promotion`` report. Returns the held-out crashes with scores from both models and from the
    model that is live afterwards.
    """
    holdout_df = split.labelled.filter(col("split") != TRAIN)
    scored_df = _with_score(
        holdout_df, load_published_model(workspace), "stored_probability"
    )
    challenger = RiskModel.fit(classifier, TrainingSet.of(split.train))
    scored_df = materialize(_with_score(scored_df, challenger, "new_probability"))

    validation_df = scored_df.filter(col("split") == VALIDATION).selectExpr(
        f"{LABEL} AS label",
        "stack(2, 0, stored_probability, 1, new_probability) AS (model_no, probability)",
    )
    metrics_df = checkpoint(evaluate(validation_df, ["model_no"]))
    best = select_best(metrics_df, "model_no").first()
    report_df = metrics_df.selectExpr(
        "IF(model_no = 0, 'stored', 'new') AS model",
        f"model_no = {best.model_no} AS selected",
        "* EXCEPT (model_no)",
    )
    commit_report = workspace.report("promotion", "json").stage(report_df)
    if promoted := best.model_no == 1:
        refit = RiskModel.fit(classifier, TrainingSet.of(split.refit))
        zero_importances = Contributions(refit.layout, [0.0] * len(refit.layout))
        model_params = refit.classifier.intercept, best.threshold
        publish_model(
            workspace, StoredModel(refit.contributions, zero_importances, *model_params)
        )
    commit_report()
    log.info("The new model was %s", "promoted" if promoted else "not promoted")

    live_model = load_published_model(workspace)
    return _with_score(scored_df, live_model, "live_probability").select(
        KEY,
        "split",
        LABEL,
        "stored_probability",
        "new_probability",
        lit(promoted).alias("promoted"),
        "live_probability",
        lit(live_model.threshold).alias("live_threshold"),
    )
