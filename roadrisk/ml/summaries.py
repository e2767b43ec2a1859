"""Summary tables for training sets and fitted models."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from roadrisk.ml.classifiers import ClassBalance, Logistic, TrainingSet
from roadrisk.ml.model import RiskModel
from roadrisk.runtime import run_in_parallel, create_small_df
from roadrisk.schema import FEATURES, LABEL, FeatureSpec


def class_weight_table(
    spark: SparkSession, fit_sets: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the count, balanced weight and boosting weight of each class present in each set."""
    balances = run_in_parallel(
        spark, *(partial(ClassBalance.of, df) for df in fit_sets.values())
    )
    rows = [
        (
            name,
            label,
            count,
            balance.balanced_weight(label),
            balance.boosting_weight(label),
        )
        for name, balance in zip(fit_sets, balances)
        for label in (0, 1)
        if (count := balance.count(label))
    ]
    schema = f"""fit_set string, {LABEL} int, crash_count bigint,
        balanced_weight double, boosting_weight double"""
    return create_small_df(spark, rows, schema)


def coefficient_table(data: TrainingSet, classifiers: Sequence[Logistic]) -> DataFrame:
    """Fit each logistic model and return its coefficients by slot. Slot -1 is the intercept."""
    spark = data.vectors.sparkSession
    with data.persisted():
        fits = run_in_parallel(
            spark, *(partial(classifier.solve, data) for classifier in classifiers)
        )
    names = ["intercept", *(slot.slot_name for slot in data.layout.slots)]
    rows = []
    for classifier, (weights, iterations) in zip(classifiers, fits):
        for slot_no, (name, weight) in enumerate(zip(names, weights.tolist()), -1):
            rows.append(
                (classifier.c, slot_no, name, weight, math.exp(weight), iterations)
            )
    schema = """c_value double, slot_no int, slot_name string,
        coefficient double, odds_ratio double, iterations int"""
    return create_small_df(spark, rows, schema)


def importance_table(
    spark: SparkSession, model: RiskModel, features: FeatureSpec = FEATURES
) -> DataFrame:
    """Rank a tree model's features by importance, summed over each feature's slots."""
    importances: dict[str, list[float]] = {name: [] for name in features.columns}
    for slot, importance in zip(
        model.layout.slots, model.classifier.featureImportances.toArray()
    ):
        importances[slot.feature].append(float(importance))
    ranked = sorted(importances.items(), key=lambda item: (-sum(item[1]), item[0]))
    rows = [
        (name, len(values), sum(values), rank)
        for rank, (name, values) in enumerate(ranked, 1)
    ]
    schema = "feature string, slot_count int, importance double, rank_no int"
    return create_small_df(spark, rows, schema)
