"""Clean, cast and label raw string data."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from roadrisk.errors import DataQualityError
from roadrisk.functions import text
from roadrisk.functions.sql import quote_identifier
from roadrisk.schema import LABEL, NUMBER_COLUMNS, SEVERE_RULE, TIME


def require_columns(
    df: DataFrame, columns: Iterable[str], description: str
) -> DataFrame:
    """Return ``df`` unchanged, or raise `DataQualityError` listing all missing columns."""
    existing = set(df.columns)
    missing = [name for name in columns if name not in existing]
    if missing:
        raise DataQualityError(
            f"Columns missing from {description}: {', '.join(missing)}"
        )
    return df


def add_missing_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add any missing ``columns`` as null string columns."""
    existing = set(df.columns)
    return df.selectExpr(
        "*",
        *(f"string(NULL) {quote_identifier(c)}" for c in columns if c not in existing),
    )


def normalize_column_names(header: Iterable[str]) -> list[str]:
    """Trim and lowercase column names. Duplicates get a numeric suffix so no column is lost."""
    seen: Counter[str] = Counter()
    names = []
    for raw_name in header:
        name = raw_name.strip().lower() or "unnamed"
        seen[name] += 1
        names.append(name if seen[name] == 1 else f"{name}__{seen[name]}")
    return names


def normalize_headers(df: DataFrame) -> DataFrame:
    return df.toDF(*normalize_column_names(df.columns))


def normalize_missing(df: DataFrame) -> DataFrame:
    """Replace missing-value tokens with nulls in an all-string DataFrame."""
    return lenient_cast(df, dates=(), numbers=())


def lenient_cast(
    df: DataFrame,
    dates: Sequence[str] = (TIME,),
    numbers: Sequence[str] = NUMBER_COLUMNS,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Cast an all-string DataFrame. Missing and malformed values become null instead of raising."""
    parse_date = partial(text.parse_date, formats=date_formats)
    parsers = dict.fromkeys(dates, parse_date) | dict.fromkeys(
        numbers, text.parse_number
    )
    return df.selectExpr(
        *(
            f"{parsers.get(c, text.null_if_missing)(quote_identifier(c))} AS {quote_identifier(c)}"
            for c in df.columns
        )
    )


def filter_by_start_date(
    raw_df: DataFrame, start_date: str, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Return the raw rows with a valid date on or after ``start_date``."""
    return raw_df.filter(
        f"{text.parse_date(TIME, date_formats)} >= {text.timestamp_literal(start_date)}"
    )


def with_label(df: DataFrame) -> DataFrame:
    """Add the 0/1 label. Null injury counts are treated as zero, so the label is never null."""
    return df.withColumn(LABEL, expr(f"IF({SEVERE_RULE}, 1, 0)"))
