"""Descriptive statistics of labelled crashes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, try_divide

from roadrisk.functions.sql import literal, quote_identifier
from roadrisk.operators.frequencies import fill_unknown
from roadrisk.operators.ordering import with_running_totals
from roadrisk.operators.quantiles import exact_quantiles
from roadrisk.runtime import broadcast_if_small, checkpoint, create_small_df
from roadrisk.schema import INJURY_COLUMNS, LABEL, TIME

MONTH_END = f"last_day(CAST({TIME} AS DATE)) AS month_end"

_HISTOGRAM_SCHEMA = (
    "bin_no int, lower_edge double, upper_edge double, crash_count bigint"
)


def fill_injuries(df: DataFrame) -> DataFrame:
    """Fill null injury counts with zero."""
    return df.fillna(0.0, subset=list(INJURY_COLUMNS))


def feature_summary(df: DataFrame) -> DataFrame:
    """Return the crash count, severe rate, mean speed limit and mean vehicle count."""
    return df.selectExpr(
        "count(*) AS rows_total",
        f"avg({LABEL}) AS severe_rate",
        "avg(posted_speed_limit) AS avg_speed_limit",
        "avg(vehicle_count) AS avg_vehicle_count",
    )


def compute_column_stats(
    df: DataFrame, columns: Sequence[str], **statistics: str
) -> DataFrame:
    """Compute one row per ``column_name`` in a single pass. ``{c}`` is the column placeholder."""

    def build_stats_struct(column: str) -> str:
        fields = (
            f"{sql.format(c=quote_identifier(column))} AS {name}"
            for name, sql in statistics.items()
        )
        return f"struct({literal(column)} AS column_name, {', '.join(fields)})"

    return df.selectExpr(
        f"inline(array({', '.join(map(build_stats_struct, columns))}))"
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles. Scans ``df`` twice."""
    quantiles = {"min_value": 0, "p25": 0.25, "p50": 0.5, "p75": 0.75, "max_value": 1}
    quartiles_df = exact_quantiles(df, columns, quantiles).withColumnRenamed(
        "feature", "column_name"
    )
    moments_df = compute_column_stats(
        df, columns, mean="avg({c})", std="stddev_samp({c})"
    )
    return quartiles_df.join(moments_df, "column_name").select(
        "column_name", "value_count", "mean", "std", *quantiles
    )


def missing_profile(df: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` columns with the most nulls, breaking ties by name."""
    non_null_counts = (
        f"struct(count({quote_identifier(c)}) AS filled, {literal(c)} AS name)"
        for c in df.columns
    )
    most_missing = f"slice(sort_array(array({', '.join(non_null_counts)})), 1, {top_n})"
    return (
        df.selectExpr("count(*) AS total", f"{most_missing} AS emptiest")
        .selectExpr("total", "posexplode(emptiest) AS (place, entry)")
        .selectExpr(
            "entry.name AS column_name",
            "place + 1 AS rank_no",
            "total - entry.filled AS null_count",
            "try_divide(100D * (total - entry.filled), total) AS missing_pct",
        )
    )


def text_profile(df: DataFrame) -> DataFrame:
    """Count the rows, nulls, distinct values and characters in each column of an all-string table."""
    stack_args = ", ".join(
        f"{literal(name)}, {quote_identifier(name)}" for name in df.columns
    )
    unpivoted_df = df.selectExpr(
        f"stack({len(df.columns)}, {stack_args}) AS (column_name, cell)", "1 AS n"
    )
    placeholders_df = create_small_df(
        df.sparkSession,
        ({"column_name": name, "n": 0} for name in df.columns),
        "column_name string, cell string, n int",
    )
    counts_df = (
        unpivoted_df.union(placeholders_df)
        .groupBy("column_name", "cell")
        .agg(expr("sum(n) AS n"))
    )
    return counts_df.groupBy("column_name").agg(
        expr("sum(n) AS row_count"),
        expr("sum(IF(cell IS NULL, n, 0)) AS null_count"),
        expr("count(cell) AS distinct_count"),
        expr("coalesce(sum(n * length(cell)), 0) AS char_count"),
    )


def histogram(df: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """Count values in equal-width bins between the column's min and max, including empty bins.

    Values are compared directly with the bin edges, since dividing by the width puts some boundary
    values in the wrong bin. The last bin is closed, and a constant column's range is padded by 0.5
    on each side.
    """
    counts_df = checkpoint(df.groupBy(col(column).alias("value")).count())
    low, high = counts_df.selectExpr("min(value)", "max(value)").first()
    if low is None:
        return create_small_df(df.sparkSession, [], _HISTOGRAM_SCHEMA)
    if low == high:
        low, high = low - 0.5, high + 0.5
    edges = [literal(low + i * ((high - low) / bins)) for i in range(bins)] + [
        literal(float(high))
    ]

    def build_bin_struct(bin_no: int) -> str:
        lower, upper = edges[bin_no], edges[bin_no + 1]
        in_bin = (
            f"value >= {lower} AND value {'<=' if bin_no == bins - 1 else '<'} {upper}"
        )
        return (
            f"struct({bin_no} AS bin_no, {lower} AS lower_edge, {upper} AS upper_edge, "
            f"sum(IF({in_bin}, count, 0)) AS crash_count)"
        )

    return counts_df.selectExpr(
        f"inline(array({', '.join(map(build_bin_struct, range(bins)))}))"
    )


def monthly_rate(df: DataFrame) -> DataFrame:
    """Compute the severe rate for every calendar month from the first crash to the last.

    Missing months are filled in after aggregation, when there are at most twelve rows per year.
    """
    monthly_totals_df = df.groupBy(expr(MONTH_END)).agg(
        expr(f"struct(count(*) AS crashes, sum({LABEL}) AS severe) AS totals")
    )
    month_range_df = monthly_totals_df.selectExpr(
        "sequence(trunc(min(month_end), 'month'), max(month_end), INTERVAL 1 MONTH) AS starts",
        "map_from_entries(collect_list(struct(month_end, totals))) AS seen",
    )
    all_months_df = month_range_df.selectExpr(
        "inline(transform(starts, s -> struct(last_day(s) month_end, seen[last_day(s)] totals)))"
    )
    return all_months_df.selectExpr(
        "month_end",
        "coalesce(totals.crashes, 0) AS crash_count",
        "coalesce(totals.severe, 0) AS severe_count",
        "totals.severe / totals.crashes AS severe_rate",
    )


def riskiest_conditions(
    df: DataFrame,
    categorical_columns: Sequence[str],
    numeric_columns: Sequence[str],
    min_crashes: int = 10,
) -> DataFrame:
    """Rank combinations of conditions by severe rate; equal rates share a rank.

    ``lift`` is the ratio to the overall severe rate. Combinations with fewer than ``min_crashes``
    crashes or a missing numeric value are dropped; a missing category is treated as unknown.
    """
    group_keys = [*categorical_columns, *numeric_columns]
    combinations_df = checkpoint(
        fill_unknown(df, categorical_columns)
        .groupBy(*group_keys)
        .agg(expr("count(*) AS crash_count"), expr(f"sum({LABEL}) AS severe_count"))
    )
    overall_rate = combinations_df.selectExpr(
        "sum(severe_count) / sum(crash_count)"
    ).scalar()
    rates_df = (
        combinations_df.filter(f"crash_count >= {min_crashes}")
        .dropna(subset=list(numeric_columns))
        .selectExpr("*", "severe_count / crash_count AS severe_rate")
    )
    rate_counts_df = rates_df.groupBy("severe_rate").agg(expr("count(*) AS n"))
    ranks_df = with_running_totals(
        rate_counts_df, "severe_rate", ["n"], descending=True
    )
    return rates_df.join(broadcast_if_small(ranks_df), "severe_rate").select(
        *group_keys,
        "crash_count",
        "severe_count",
        "severe_rate",
        try_divide("severe_rate", overall_rate).alias("lift"),
        expr("n_so_far - n + 1 AS rank_no"),
    )
