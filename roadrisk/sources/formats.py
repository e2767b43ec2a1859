"""File format options for lossless write/read round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession

# Without charToEscapeQuoteEscaping, NUL would act as an escape character and be dropped on read.
QUOTE_ESCAPE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

_FORMAT_OPTIONS = {
    "parquet": {},
    # Spark's defaults would escape quotes with a backslash, trim whitespace and end a record at a
    # quoted newline. Multiline CSV files are not splittable, so records per file are capped.
    "csv": {
        "header": "true",
        "encoding": "UTF-8",
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "maxRecordsPerFile": "500000",
        **QUOTE_ESCAPE_OPTIONS,
        **_TIMESTAMP_OPTIONS,
    },
    "json": {"ignoreNullFields": "false", "mode": "FAILFAST", **_TIMESTAMP_OPTIONS},
}


def create_writer(df: DataFrame, file_format: str) -> DataFrameWriter:
    """Create a writer that fails if the output path already exists."""
    return (
        df.write.format(file_format)
        .mode("errorifexists")
        .options(**_FORMAT_OPTIONS[file_format])
    )


def create_reader(spark: SparkSession, file_format: str) -> DataFrameReader:
    return spark.read.format(file_format).options(**_FORMAT_OPTIONS[file_format])
