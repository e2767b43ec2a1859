"""Reports on a stored model's predictions for historical crashes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from roadrisk.functions.scores import risk_band, sigmoid
from roadrisk.functions.sql import literal
from roadrisk.ml.contributions import top_factors
from roadrisk.ml.stored import StoredModel
from roadrisk.operators.evaluation import OUTCOMES, confusion_metrics
from roadrisk.operators.ordering import top_per_group
from roadrisk.operators.profile import MONTH_END
from roadrisk.schema import KEY, LABEL


def monthly_backtest(crashes_df: DataFrame, model: StoredModel) -> DataFrame:
    """Compute monthly classification metrics for severe crashes at the model's threshold."""
    scored_df = model.score(crashes_df).selectExpr(
        MONTH_END, f"{LABEL} AS label", "probability"
    )
    return confusion_metrics(scored_df, ["month_end"], model.threshold).select(
        "month_end",
        *OUTCOMES,
        "mean_probability",
        "precision_severe",
        "recall_severe",
        "f2",
    )


def contributor_summary(crashes_df: DataFrame, model: StoredModel) -> DataFrame:
    """Aggregate top-factor counts and mean absolute contribution by risk band and slot."""
    factors_df = top_factors(model.score(crashes_df), ["risk_band"], model.linear)
    return factors_df.groupBy("risk_band", "slot_name").agg(
        expr("count(*) AS crash_count"),
        expr("count_if(rank_no = 1) AS first_count"),
        expr("count_if(contribution > 0) AS up_count"),
        expr("avg(abs(contribution)) AS mean_abs_contribution"),
    )


def what_if(
    crashes_df: DataFrame, model: StoredModel, feature: str, values: Sequence[float]
) -> DataFrame:
    """Compute mean risk and band counts with a numeric feature fixed at each of ``values``.

    The other features are scored once, and all scenarios are aggregated in a single pass.
    """
    contributions = model.linear

    def build_probability_sql(value_sql: str) -> str:
        return sigmoid(f"others + {contributions.of_number(feature, value_sql)}")

    scored_df = (
        contributions.attach(crashes_df)
        .selectExpr(
            feature,
            f"{literal(model.intercept)} + {contributions.total(without=feature)} others",
        )
        .selectExpr(
            f"{build_probability_sql(feature)} AS own",
            *(
                f"{build_probability_sql(literal(float(value)))} AS p{i}"
                for i, value in enumerate(values)
            ),
        )
    )
    banded_df = scored_df.selectExpr(
        "*", *(f"{risk_band(p)} AS {p}_band" for p in scored_df.columns)
    )
    aggregates_sql = ", ".join(
        f"""struct(
            {literal(value)} AS setting, avg(p{i}) AS mean_probability,
            count_if(p{i}_band = 'Low') AS low_count,
            count_if(p{i}_band = 'Medium') AS medium_count,
            count_if(p{i}_band = 'High') AS high_count,
            count_if(p{i}_band <> own_band) AS changed_count)"""
        for i, value in enumerate(values)
    )
    return banded_df.selectExpr(f"inline(array({aggregates_sql}))")


def riskiest_per_month(
    crashes_df: DataFrame, model: StoredModel, top_n: int = 10
) -> DataFrame:
    """Return each month's highest-scoring crashes with their top contributing slot and label.

    Scores are rounded to six decimal places so that ties break on id, not floating-point noise.
    """
    contributions = model.linear
    scored_df = model.score(crashes_df).selectExpr(
        *crashes_df.columns, MONTH_END, "bround(probability, 6) AS probability"
    )
    top_crashes_df = top_per_group(
        scored_df, ["month_end"], [desc("probability"), KEY], top_n
    )
    top_slot_sql = contributions.slot_name(f"get({contributions.leading(1)}, 0).place")
    return contributions.attach(top_crashes_df).selectExpr(
        "month_end", "rank_no", KEY, "probability", f"{top_slot_sql} AS top_slot", LABEL
    )
