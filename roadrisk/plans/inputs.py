"""Input loaders shared by multiple plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadrisk.ml.stored import StoredModel
from roadrisk.operators.cleaning import with_label
from roadrisk.operators.curation import curate, get_valid_crashes
from roadrisk.operators.split import TimeSplit, split_by_time
from roadrisk.schema import COUNT_COLUMNS, KEY, LABEL, TIME
from roadrisk.sources.tables import read_crashes, read_raw_tables, read_table


def curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curated crashes with all 28 columns."""
    return curate(read_raw_tables(spark, data_dir))


def labelled(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return the ID, timestamp, label and ``columns`` of the curated crashes.

    Child tables are read only if a count column is requested.
    """
    if set(columns) & set(COUNT_COLUMNS):
        crashes = curated(spark, data_dir)
    else:
        crashes = get_valid_crashes(read_crashes(spark, data_dir))
    return with_label(crashes).selectExpr(KEY, TIME, LABEL, *columns)


def split(spark: SparkSession, data_dir: str, *columns: str) -> TimeSplit:
    """Split the `labelled` crashes chronologically into train, validation and test sets."""
    return split_by_time(labelled(spark, data_dir, *columns))


def stored_model(spark: SparkSession, data_dir: str) -> StoredModel:
    return StoredModel.load(read_table(spark, data_dir, "model_slots"))
