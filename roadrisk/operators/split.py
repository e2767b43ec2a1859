"""Chronological split into train (earliest 80%), validation (next 10%) and test (the rest)."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when

from roadrisk.functions.sql import literal
from roadrisk.functions.text import timestamp_literal
from roadrisk.operators.cleaning import require_columns, with_label
from roadrisk.operators.ordering import Order, Timeline, number_rows
from roadrisk.runtime import run_in_parallel, materialize
from roadrisk.schema import FEATURES, KEY, LABEL, TIME, FeatureSpec

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
TRAIN_PERCENT = 80
VALIDATION_PERCENT = 10


@dataclass(frozen=True)
class TimeSplit:
    """Materialized crashes and two boundary predicates. Each split is a pushed-down filter."""

    crashes: DataFrame
    sizes: dict[str, int]
    before_validation: str
    before_test: str

    @property
    def labelled(self) -> DataFrame:
        """All crashes, with the split name in a ``split`` column."""
        return _with_split(self.crashes, self.before_validation, self.before_test)

    @property
    def train(self) -> DataFrame:
        return self.crashes.filter(self.before_validation)

    @property
    def validation(self) -> DataFrame:
        return self.crashes.filter(
            f"NOT {self.before_validation} AND {self.before_test}"
        )

    @property
    def test(self) -> DataFrame:
        return self.crashes.filter(f"NOT {self.before_test}")

    @property
    def refit(self) -> DataFrame:
        """The train and validation splits combined."""
        return self.crashes.filter(self.before_test)


def split_boundaries(total: int) -> tuple[int, int]:
    """Return the row numbers at which the validation and test splits begin."""
    return (
        total * TRAIN_PERCENT // 100,
        total * (TRAIN_PERCENT + VALIDATION_PERCENT) // 100,
    )


def _with_split(
    crashes: DataFrame, before_validation: str, before_test: str
) -> DataFrame:
    split_name = when(expr(before_validation), TRAIN).when(
        expr(before_test), VALIDATION
    )
    return crashes.withColumn("split", split_name.otherwise(TEST))


def select_modelling_columns(
    curated_df: DataFrame, features: FeatureSpec = FEATURES
) -> DataFrame:
    """Select the id, timestamp, label and allowed features, dropping the injury columns."""
    require_columns(curated_df, (KEY, TIME, *features.columns), "the curated crashes")
    return with_label(curated_df).selectExpr(KEY, TIME, LABEL, *features.columns)


def _split_sizes(total: int) -> dict[str, int]:
    validation_start, test_start = split_boundaries(total)
    return {
        TRAIN: validation_start,
        VALIDATION: test_start - validation_start,
        TEST: total - test_start,
    }


def split_in_order(crashes: DataFrame, order: Order) -> TimeSplit:
    """Add ``row_no`` in ``order`` and split on it."""
    numbered_df, total = number_rows(crashes, order)
    return TimeSplit(
        numbered_df,
        _split_sizes(total),
        *(f"row_no < {bound}" for bound in split_boundaries(total)),
    )


def with_row_number_and_split(crashes: DataFrame) -> DataFrame:
    """Add ``row_no``, ordered by timestamp and then id, and the corresponding ``split``."""
    return split_in_order(crashes, [TIME, KEY]).labelled


def split_by_time(crashes: DataFrame, is_materialized: bool = False) -> TimeSplit:
    """Compute the same split as `with_row_number_and_split` without a full sort or shuffle.

    Only the two boundary rows are looked up. Select the columns you need first: the input is
    written once for reuse unless ``is_materialized`` is set.
    """
    materialized_df = crashes if is_materialized else materialize(crashes)
    timeline = Timeline(materialized_df.select(TIME, KEY), TIME, KEY)

    def build_before_predicate(position: int) -> str:
        if position == 0:
            return "false"
        timestamp, key = timeline.rows_between(position, position + 1).first()
        boundary_ts = timestamp_literal(timestamp.isoformat())
        return f"({TIME} < {boundary_ts} OR {TIME} = {boundary_ts} AND {KEY} < {literal(key)})"

    tasks = (
        partial(build_before_predicate, position)
        for position in split_boundaries(timeline.size)
    )
    return TimeSplit(
        materialized_df,
        _split_sizes(timeline.size),
        *run_in_parallel(crashes.sparkSession, *tasks),
    )


def split_summary(split: TimeSplit) -> DataFrame:
    """Return the size, severe rate and date range of each non-empty split."""
    return split.labelled.groupBy("split").agg(
        expr("count(*) AS crash_count"),
        expr(f"sum({LABEL}) AS severe_count"),
        expr(f"avg({LABEL}) AS severe_rate"),
        expr(f"min({TIME}) AS first_date"),
        expr(f"max({TIME}) AS last_date"),
    )
