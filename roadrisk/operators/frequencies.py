"""Compute value frequencies for multiple columns in a single pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, desc, expr, lit

from roadrisk.functions.sql import literal, quote_identifier
from roadrisk.operators.ordering import top_per_group
from roadrisk.schema import LABEL, UNKNOWN

OPTION_COUNT = 25


def melt(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    names: tuple[str, str] = ("feature", "category"),
) -> DataFrame:
    """Unpivot ``columns`` to long format. ``names`` sets the variable and value column names."""
    return df.unpivot(list(keep), list(columns), *names)


def value_counts(
    df: DataFrame,
    columns: Sequence[str],
    names: tuple[str, str] = ("feature", "category"),
    weight: str | None = None,
) -> DataFrame:
    """Return the ``crash_count`` of each non-null value in ``columns``, which must share a type.

    The optional ``weight`` column holds the number of crashes each row represents.
    """
    non_null_df = melt(df, columns, [weight] if weight else [], names).filter(
        f"{names[1]} IS NOT NULL"
    )
    count_expr = F.sum(weight) if weight else F.count("*")
    return non_null_df.groupBy(*names).agg(count_expr.alias("crash_count"))


def fill_unknown(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls with `UNKNOWN`, merging them with values reported as unknown."""
    return df.fillna(UNKNOWN, subset=list(columns))


def most_frequent(counts_df: DataFrame, count: int) -> DataFrame:
    """Return each feature's top ``count`` values with ``rank_no``, breaking ties by code point."""
    return top_per_group(
        counts_df, ["feature"], [desc("crash_count"), "category"], count
    )


def category_options(
    df: DataFrame,
    columns: Sequence[str],
    count: int = OPTION_COUNT,
    weight: str | None = None,
) -> DataFrame:
    """Return the most frequent values of each categorical column, counting nulls as unknown."""
    counts_df = value_counts(fill_unknown(df, columns), columns, weight=weight)
    return most_frequent(counts_df, count).select(
        "feature", "category", "rank_no", "crash_count"
    )


def keep_top_categories(df: DataFrame, column: str, count: int) -> DataFrame:
    """Filter to rows with one of the column's ``count`` most frequent non-null values."""
    top_categories_df = most_frequent(value_counts(df, [column]), count)
    lookup_df = broadcast(top_categories_df.select(col("category").alias(column)))
    return df.join(lookup_df, column, "left_semi").select(*df.columns)


def rate_by_category(
    df: DataFrame, column: str, count: int = 10, nulls_in_rate: bool = False
) -> DataFrame:
    """Compute the severe rate for each of the most frequent values of ``column``.

    Nulls count toward the unknown category's rank, but toward its rate only with ``nulls_in_rate``.
    """
    if nulls_in_rate:
        df = fill_unknown(df, [column])
    melted_df = melt(df, [column], keep=[LABEL], names=("feature", "reported"))
    category = coalesce("reported", lit(UNKNOWN)).alias("category")
    counts_df = melted_df.groupBy("feature", category).agg(
        expr("count(*) AS crash_count"),
        expr("count(reported) AS rated_count"),
        expr(f"avg({LABEL}) FILTER (WHERE reported IS NOT NULL) AS severe_rate"),
    )
    return most_frequent(counts_df, count).select(
        col("category").alias(column),
        "rank_no",
        "crash_count",
        "rated_count",
        "severe_rate",
    )


def missing_category_rates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count and severe rate of each column's null, unknown and known values.

    ``merged_rate`` combines null and unknown values, as a model or report that fills nulls would.
    """

    def build_stats_expr(name: str) -> str:
        conditions = {
            "null": "IS NULL",
            "unknown": f"= '{UNKNOWN}'",
            "known": f"<> '{UNKNOWN}'",
        }
        filters = {
            group: f"{quote_identifier(name)} {cond}"
            for group, cond in conditions.items()
        }
        counts = [
            f"count_if({cond}) AS {group}_count" for group, cond in filters.items()
        ]
        filters["merged"] = f"{filters['null']} OR {filters['unknown']}"
        rates = [
            f"avg(IF({cond}, {LABEL}, NULL)) {group}_rate"
            for group, cond in filters.items()
        ]
        return f"struct({literal(name)} AS feature, {', '.join(counts + rates)})"

    stats_df = df.selectExpr(
        f"array({', '.join(map(build_stats_expr, columns))}) AS figures"
    )
    return stats_df.selectExpr("inline(figures)")
