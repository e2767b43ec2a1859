"""Exploratory analysis of the crashes: data profiles, severe rates and statistical tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadrisk.jobs import explore
from roadrisk.jobs.workspace import Workspace
from roadrisk.operators import association, estimates, frequencies, profile
from roadrisk.operators.cleaning import with_label
from roadrisk.operators.curation import curate
from roadrisk.operators.rollup import attach_rollup
from roadrisk.plans import inputs
from roadrisk.runtime import materialize
from roadrisk.schema import FEATURES, VEHICLES
from roadrisk.sources.tables import (
    read_crashes,
    read_raw_tables,
    read_table,
    read_tables,
)

CONDITIONS = (
    "weather_condition",
    "lighting_condition",
    "roadway_surface_cond",
    "first_crash_type",
)


def explore_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all exploratory analysis tables and return the summary statistics."""
    raw_tables = read_raw_tables(spark, data_dir)
    return explore.explore(
        raw_tables, curate(raw_tables), Workspace.new(spark, "explore")
    )


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crash count, severe rate, mean speed limit and mean vehicle count."""
    crashes = inputs.labelled(spark, data_dir, "posted_speed_limit")
    vehicles = read_table(spark, data_dir, "vehicles_raw")
    return profile.feature_summary(attach_rollup(crashes, vehicles, VEHICLES))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev and quartiles for the numeric features and total injuries."""
    columns = explore.DESCRIBED_COLUMNS
    crashes = profile.fill_injuries(inputs.curated(spark, data_dir)).select(*columns)
    return profile.describe(materialize(crashes), columns)


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 columns with the most nulls, after filling null injury counts with zero."""
    crashes = with_label(inputs.curated(spark, data_dir))
    return profile.missing_profile(profile.fill_injuries(crashes))


def speed_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crashes in 30 equal-width bins of the posted speed limit."""
    column = "posted_speed_limit"
    return profile.histogram(inputs.labelled(spark, data_dir, column), column)


def hour_and_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crashes by reported hour and by label to show the daily pattern and class balance."""
    return explore.hour_and_label_counts(inputs.labelled(spark, data_dir, "crash_hour"))


def keep_top_categories(
    spark: SparkSession,
    data_dir: str,
    column: str = "weather_condition",
    count: int = 10,
) -> DataFrame:
    """Filter labelled crashes to a column's top categories for charts, treating null as unknown."""
    crashes = frequencies.fill_unknown(
        inputs.labelled(spark, data_dir, column), [column]
    )
    return frequencies.keep_top_categories(materialize(crashes), column, count)


def weather_severe_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the severe rate for the ten most frequent weather conditions."""
    column = "weather_condition"
    return frequencies.rate_by_category(
        inputs.labelled(spark, data_dir, column), column
    )


def missing_category_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare severe rates for the null, unknown and known values of each categorical feature."""
    columns = FEATURES.categorical
    return frequencies.missing_category_rates(
        inputs.labelled(spark, data_dir, *columns), columns
    )


def monthly_severe_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly severe rate, including months with no crashes."""
    return profile.monthly_rate(inputs.labelled(spark, data_dir))


def contingency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observed and expected label counts for the eight most frequent lighting conditions."""
    column = "lighting_condition"
    contingency_df = association.contingency(
        inputs.labelled(spark, data_dir, column), [column]
    )
    return contingency_df.drop("feature").withColumnRenamed("category", column)


def chi_square_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of independence between each categorical feature and the label."""
    crashes = inputs.labelled(spark, data_dir, *FEATURES.categorical)
    return association.chi_square(
        association.contingency(crashes, FEATURES.categorical)
    )


def high_risk_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank combinations of weather, lighting, surface, crash type and speed limit by severe rate."""
    crashes = inputs.labelled(spark, data_dir, *CONDITIONS, "posted_speed_limit")
    return profile.riskiest_conditions(crashes, CONDITIONS, ["posted_speed_limit"])


def approx_category_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories that occur in about 1% or more of the raw crashes, before curation."""
    return estimates.frequent_categories(
        read_crashes(spark, data_dir), FEATURES.categorical
    )


def approx_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct crash ids per year in each raw table to compare coverage across datasets."""
    table_names = ("crashes_raw", "vehicles_raw", "people_raw")
    return estimates.crashes_per_year(
        dict(zip(table_names, read_tables(spark, data_dir, *table_names)))
    )
