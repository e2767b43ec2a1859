"""Feature preparation plans, one for each step from curated crashes to model inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from roadrisk.ml import preprocess
from roadrisk.ml.card import ModelCard
from roadrisk.ml.slots import SlotLayout
from roadrisk.ml.summaries import class_weight_table
from roadrisk.operators import drift, frequencies, quantiles, split
from roadrisk.plans import inputs
from roadrisk.runtime import materialize_bucketed, new_temp_path
from roadrisk.schema import FEATURES, KEY, LABEL, TIME, FeatureSpec


def training_frame(
    spark: SparkSession, data_dir: str, features: FeatureSpec = FEATURES
) -> DataFrame:
    """Return labelled crashes with chronological row numbers and only the allowed features.

    Only IDs and timestamps are sorted. The features stay partitioned by ID from curation, and
    the row numbers are joined back on that key, which is unique and non-null after curation.
    """
    crashes = split.select_modelling_columns(inputs.curated(spark, data_dir), features)
    bucketed_df = materialize_bucketed(crashes, KEY)
    row_numbers = split.with_row_number_and_split(bucketed_df.select(KEY, TIME))
    numbered_df = bucketed_df.join(row_numbers.select(KEY, "row_no").hint("merge"), KEY)
    return numbered_df.selectExpr(KEY, "row_no", TIME, LABEL, *features.columns)


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crash's chronological row number and split assignment."""
    return split.with_row_number_and_split(
        inputs.labelled(spark, data_dir).select(KEY, TIME)
    )


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, severe crash rate and date range of each split."""
    return split.split_summary(inputs.split(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weights that correct class imbalance in the initial fit and the refit."""
    splits = inputs.split(spark, data_dir)
    return class_weight_table(spark, {"train": splits.train, "refit": splits.refit})


def impute_and_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit imputation and scaling on the training set and summarize their effect on each split."""
    splits = inputs.split(spark, data_dir, *FEATURES.numeric)
    layout = SlotLayout(
        tuple(preprocess.fit_numeric_slots(splits.train, FEATURES.numeric))
    )
    has_training_rows = lit(splits.sizes[split.TRAIN] > 0)
    return preprocess.summarize_scaling(
        splits.labelled.filter(has_training_rows), layout, by="split"
    )


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each crash's missing categorical values with the training set mode."""
    splits = inputs.split(spark, data_dir, *FEATURES.categorical)
    imputed_df = preprocess.impute_modes(
        splits.labelled, splits.train, FEATURES.categorical
    )
    return imputed_df.selectExpr(KEY, "split", *FEATURES.categorical, "filled_count")


def one_hot_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature vector slots and the number of training crashes that use each."""
    return preprocess.build_slot_table(
        inputs.split(spark, data_dir, *FEATURES.categorical).train
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crash's model inputs: scaled numeric features and active one-hot slots."""
    splits = inputs.split(spark, data_dir, *FEATURES.columns)
    return preprocess.assemble(
        splits.labelled.select(KEY, "split", *FEATURES.columns), splits.train
    )


def unseen_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories in the validation and test sets that are absent from the training set."""
    columns = FEATURES.categorical
    return drift.unseen_levels(inputs.split(spark, data_dir, *columns), columns)


def split_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift from the training set to the validation and test sets."""
    return drift.split_drift(inputs.split(spark, data_dir, *FEATURES.columns))


def category_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 most frequent values of each categorical feature, excluding the test set."""
    columns = FEATURES.categorical
    return frequencies.category_options(
        inputs.split(spark, data_dir, *columns).refit, columns
    )


def numeric_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typical range and default of each numeric feature, excluding the test set."""
    columns = FEATURES.numeric
    return quantiles.numeric_ranges(
        inputs.split(spark, data_dir, *columns).refit, columns
    )


def model_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the model card, and return its ranges, options and risk band thresholds."""
    card = ModelCard.profile(inputs.split(spark, data_dir, *FEATURES.columns).refit)
    path = new_temp_path(spark, "card")
    card.save(spark, path)
    return ModelCard.load(spark, path).feature_table(spark)
