"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "?!",
    "One",
    "ÉCOLE École école straße 😀 中文\x00nul",
    "x" * 3000,
    "again " * 700,
]


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str, parts: int = 2
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    data = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(data).coalesce(parts)


def make_corpus(
    spark: SparkSession, texts: Iterable[str | None], parts: int = 2
) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return table(spark, enumerate(texts), "doc_id bigint, text string", parts)


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with the operators' own column names, plus a dotted name."""
    return docs.selectExpr("*", *(f"'mine' AS `{name}`" for name in (*names, "a.b")))


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row.doc_id)


def random_words(rng: random.Random, length: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(length)]


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
