"""Globally ordered row numbers and running totals that avoid a single-partition window."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Sequence
from datetime import date
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id, rand

from roadrisk.functions.sql import constant_array
from roadrisk.functions.text import timestamp_literal
from roadrisk.runtime import collect_with_row_limit, materialize

Order = Sequence[str | Column]

# Spark merges a top-k in one task, so only use it on inputs with at most this many rows.
TOP_K_LIMIT = 100_000

# Number of low bits monotonically_increasing_id uses for the row offset within a partition.
_ROW_OFFSET_BITS = 33

# Minimum rows per running-total range, and the sample size per range for estimating boundaries.
_ROWS_PER_RANGE = 200
_RANGES_PER_PARTITION = 4
_MAX_RANGES = 65_536


def number_rows(
    df: DataFrame, order: Order, name: str = "row_no"
) -> tuple[DataFrame, int]:
    """Add consecutive zero-based row numbers in ``order``. Return the DataFrame and its row count.

    Range partitioning on the full sort key stays balanced even if the leading column is skewed.
    The sorted rows are materialized because recomputing the sort could pick different boundaries.
    """
    sorted_df = materialize(
        df.orderBy(*order).withColumn("_id", monotonically_increasing_id())
    )
    partition_id = f"CAST(shiftright(_id, {_ROW_OFFSET_BITS}) AS INT)"
    sizes = dict(sorted_df.groupBy(expr(partition_id)).count().collect())
    offsets = list(
        accumulate((sizes.get(p, 0) for p in range(max(sizes, default=0))), initial=0)
    )
    row_number = f"{constant_array(offsets, 'bigint')}[{partition_id}] + (_id & {2**_ROW_OFFSET_BITS - 1})"
    return sorted_df.withColumn(name, expr(row_number)).drop("_id"), sum(sizes.values())


def _slice_rows(
    df: DataFrame, size: int, order: Order, start: int, stop: int
) -> DataFrame:
    """Return the rows at sorted positions ``[start, stop)`` of a DataFrame with ``size`` rows."""
    if size <= TOP_K_LIMIT:
        return df.orderBy(*order).offset(start).limit(stop - start)
    # Salt the sort key so that a large group of tied rows can be split across partitions.
    numbered_df, _ = number_rows(
        df.withColumn("_salt", rand(0)), [*order, "_salt"], "_row_no"
    )
    return numbered_df.filter(f"_row_no >= {start} AND _row_no < {stop}").drop(
        "_salt", "_row_no"
    )


class Timeline:
    """Looks up rows by chronological position, using daily counts to sort only the relevant days."""

    def __init__(self, df: DataFrame, time_column: str, tiebreaker: str | Column):
        self._df = df
        self._time = time_column
        self._order = [time_column, tiebreaker]
        daily_counts_df = df.groupBy(col(time_column).cast("date")).count()
        daily_counts = sorted(
            collect_with_row_limit(daily_counts_df, date.max.toordinal(), "days")
        )
        self._days = [day for day, _ in daily_counts]
        self._starts = list(accumulate((count for _, count in daily_counts), initial=0))
        self.size = self._starts[-1]

    def rows_between(self, start: int, stop: int) -> DataFrame:
        stop = min(stop, self.size)
        if start >= stop:
            return self._df.filter("false")
        first_idx, last_idx = (
            bisect_right(self._starts, position) - 1 for position in (start, stop - 1)
        )
        start_ts = f"{self._days[first_idx]} 00:00:00"
        end_ts = f"{self._days[last_idx]} 23:59:59.999999"
        days_df = self._df.filter(
            f"{self._time} BETWEEN {timestamp_literal(start_ts)} AND {timestamp_literal(end_ts)}"
        )
        offset = self._starts[first_idx]
        size = self._starts[last_idx + 1] - offset
        return _slice_rows(days_df, size, self._order, start - offset, stop - offset)


def top_per_group(
    df: DataFrame, by: Sequence[str], order: Order, count: int
) -> DataFrame:
    """Return the top ``count`` rows of each group, with a one-based ``rank_no``.

    Spark applies the limit in each partition before the shuffle, so large groups do not cause skew.
    """
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("rank_no", rank).filter(f"rank_no <= {count}")


def sample_range_boundaries(df: DataFrame, value: str) -> list[float]:
    """Estimate boundaries that split a numeric column into similarly sized ranges, several per task.

    Like Spark's range partitioner, this uses a sample whose size is bounded regardless of table size.
    """
    row_count = df.count()
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_ranges = min(
        row_count // _ROWS_PER_RANGE,
        _RANGES_PER_PARTITION * num_partitions,
        _MAX_RANGES,
    )
    if num_ranges < 2:
        return []
    sample_df = df.select(value).sample(
        num_ranges * _ROWS_PER_RANGE / row_count, seed=0
    )
    quantiles = constant_array((i / num_ranges for i in range(1, num_ranges)), "double")
    edges = sample_df.selectExpr(
        f"percentile_approx({value}, {quantiles}, {4 * num_ranges})"
    ).first()[0]
    return sorted({edge for edge in edges if math.isfinite(edge)})


def with_running_totals(
    df: DataFrame,
    value: str,
    count_columns: Sequence[str],
    by: Sequence[str] = (),
    descending: bool = False,
    edges: Sequence[float] | None = None,
) -> DataFrame:
    """Add ``<count>_so_far``, an inclusive running sum ordered by ``value``, and ``<count>_total``.

    ``df`` must have one row per group and non-null value. Sums are computed within value ranges and
    offset by the total of the preceding ranges, so no task has to process a whole group. The range
    ``edges`` affect only load balancing, never the result.
    """
    if edges is None:
        edges = sample_range_boundaries(df, value)
    splits = [-math.inf, *(edges or [0.0]), math.inf]
    bucketed_df = Bucketizer(
        splits=splits, inputCol=value, outputCol="_range"
    ).transform(df)
    direction = "DESC" if descending else "ASC"
    keys = [*by, "_range"]

    partition_clause = f"PARTITION BY {', '.join(by)}" if by else ""
    range_totals_df = bucketed_df.groupBy(*keys).agg(
        *(expr(f"sum({c}) AS {c}") for c in count_columns)
    )
    offsets_df = range_totals_df.selectExpr(
        f"struct({', '.join(keys)}) AS _key",
        *(
            f"sum({c}) OVER ({partition_clause} ORDER BY _range {direction}) - {c} AS _{c}"
            for c in count_columns
        ),
        *(f"sum({c}) OVER ({partition_clause}) AS {c}_total" for c in count_columns),
    )
    window_clause = f"OVER (PARTITION BY _key ORDER BY {value} {direction} ROWS UNBOUNDED PRECEDING)"
    return (
        bucketed_df.selectExpr("*", f"struct({', '.join(keys)}) AS _key")
        .join(offsets_df, "_key")
        .selectExpr(
            *df.columns,
            *(f"_{c} + sum({c}) {window_clause} AS {c}_so_far" for c in count_columns),
            *(f"{c}_total" for c in count_columns),
        )
    )
