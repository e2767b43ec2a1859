"""Schemas and readers for the input tables, stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from roadrisk.errors import MissingInputError
from roadrisk.files import HadoopFileSystem
from roadrisk.operators.cleaning import normalize_headers
from roadrisk.operators.curation import RawTables
from roadrisk.runtime import run_in_parallel, spread
from roadrisk.schema import (
    FEATURES,
    KEY,
    PEOPLE,
    SOURCE_COLUMNS,
    TIME,
    VEHICLES,
    get_curated_type,
)
from roadrisk.sources import formats


def _text_schema(*columns: str) -> str:
    return ", ".join(f"{name} string" for name in columns)


SCHEMAS = {
    "crashes_raw": _text_schema(
        *SOURCE_COLUMNS, "street_name", "report_note", "published_on"
    ),
    "vehicles_raw": _text_schema(KEY, TIME, VEHICLES.flag_column),
    "people_raw": _text_schema(KEY, TIME, PEOPLE.flag_column),
    "api_pages": (
        "page_id bigint, run_id bigint, dataset string, page_offset bigint, "
        "fetched_at timestamp_ntz, http_status int, body string"
    ),
    "scoring_requests": ", ".join(
        ["request_id bigint", "requested_at timestamp_ntz"]
        + [f"{name} {get_curated_type(name)}" for name in FEATURES.columns]
    ),
    "candidate_scores": "case_id bigint, candidate_id bigint, label int, probability double",
}


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    if not HadoopFileSystem(spark, path).exists(path):
        raise MissingInputError(f"There is no table at {path}")
    return spark.read.parquet(path)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or directory with headers as string columns with trimmed, lowercase names."""
    if not HadoopFileSystem(spark, path).exists(path):
        raise MissingInputError(f"There is no CSV at {path}")
    return normalize_headers(formats.create_reader(spark, "csv").load(path))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return run_in_parallel(
        spark, *(partial(read_table, spark, data_dir, name) for name in names)
    )


def read_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw crashes, partitioned for the string validation that dominates curation cost."""
    return spread(read_table(spark, data_dir, "crashes_raw"), "_metadata.row_index")


def read_raw_tables(spark: SparkSession, data_dir: str) -> RawTables:
    load_crashes = partial(read_crashes, spark, data_dir)
    load_vehicles = partial(read_table, spark, data_dir, "vehicles_raw")
    load_people = partial(read_table, spark, data_dir, "people_raw")
    return RawTables(*run_in_parallel(spark, load_crashes, load_vehicles, load_people))
