"""Plans that score requests and crashes with the stored model and explain the predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from roadrisk.jobs.score import REQUEST_ID, distinct_requests, score_with_stored
from roadrisk.jobs.workspace import Workspace
from roadrisk.ml import reports
from roadrisk.ml.card import ModelCard
from roadrisk.ml.contributions import top_factors, slot_contributions
from roadrisk.ml.stored import StoredTrees
from roadrisk.ml.verdict import with_prediction
from roadrisk.operators import estimates
from roadrisk.plans import inputs
from roadrisk.schema import FEATURES, KEY
from roadrisk.sources.tables import read_table

SPEED_LIMITS = (10, 15, 20, 25, 30, 35, 40)


def _load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_requests(read_table(spark, data_dir, "scoring_requests"))


def _load_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.labelled(spark, data_dir, *FEATURES.columns)


def score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each request's probability, risk band, prediction and top five factors."""
    requests = read_table(spark, data_dir, "scoring_requests")
    model = inputs.stored_model(spark, data_dir)
    return score_with_stored(requests, model, Workspace.new(spark, "score"))


def batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the probability, risk band and prediction for each curated crash."""
    scored_df = inputs.stored_model(spark, data_dir).score(
        _load_crashes(spark, data_dir)
    )
    table = Workspace.new(spark, "score").scores
    return table.replace(scored_df.select(KEY, "probability", "risk_band", "predicted"))


def tree_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request with the stored boosted trees."""
    model = inputs.stored_model(spark, data_dir)
    trees = StoredTrees.load(
        read_table(spark, data_dir, "model_trees"), model.linear.layout
    )
    scored_df = trees.score(_load_requests(spark, data_dir), REQUEST_ID)
    return with_prediction(scored_df, model.threshold).drop("threshold")


def linear_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log-odds contribution of each active feature slot for each request."""
    linear_weights = inputs.stored_model(spark, data_dir).linear
    return slot_contributions(
        _load_requests(spark, data_dir), REQUEST_ID, linear_weights
    )


def top_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's top five factors from the linear model, with display names."""
    linear_weights = inputs.stored_model(spark, data_dir).linear
    factors = top_factors(
        linear_weights.attach(_load_requests(spark, data_dir)),
        [REQUEST_ID],
        linear_weights,
    )
    return factors.drop("contribution")


def importance_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's top five factors, weighted by tree feature importance.

    Importances are unsigned, so the results are only indicative.
    """
    importances = inputs.stored_model(spark, data_dir).importance
    factors = top_factors(
        importances.attach(_load_requests(spark, data_dir)), [REQUEST_ID], importances
    )
    return factors.drop("contribution", "display_name")


def conform_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing request values and clamp numeric features to their training ranges."""
    card = ModelCard.profile(inputs.split(spark, data_dir, *FEATURES.columns).refit)
    return card.conform(
        _load_requests(spark, data_dir).selectExpr(REQUEST_ID, *FEATURES.columns)
    )


def approx_numeric_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the range and median of each numeric feature in the scoring requests."""
    return estimates.numeric_ranges(_load_requests(spark, data_dir), FEATURES.numeric)


def monthly_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the stored model's severe crash predictions by month."""
    return reports.monthly_backtest(
        _load_crashes(spark, data_dir), inputs.stored_model(spark, data_dir)
    )


def contributor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the top contributing factors in each risk band."""
    model = inputs.stored_model(spark, data_dir)
    return reports.contributor_summary(_load_crashes(spark, data_dir), model)


def speed_limit_what_if(
    spark: SparkSession, data_dir: str, limits: Sequence[int] = SPEED_LIMITS
) -> DataFrame:
    """Rescore all crashes at each speed limit and summarize the change in predicted risk."""
    model = inputs.stored_model(spark, data_dir)
    scenarios = reports.what_if(
        _load_crashes(spark, data_dir), model, "posted_speed_limit", limits
    )
    return scenarios.withColumnRenamed("setting", "speed_limit")


def riskiest_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-risk crashes of each month for follow-up."""
    model = inputs.stored_model(spark, data_dir)
    return reports.riskiest_per_month(_load_crashes(spark, data_dir), model)
