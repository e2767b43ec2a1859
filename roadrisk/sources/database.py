"""Publish tables to a relational database over JDBC and read them back."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import pairwise
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from roadrisk.errors import DataQualityError, MissingInputError, RoadRiskError
from roadrisk.runtime import is_local_mode, get_shared_dir

log = logging.getLogger(__name__)

URL_SETTING = "spark.roadrisk.jdbc.url"

# Crash IDs are hex, so these bounds split the key index evenly. Non-hex keys are still covered.
_KEY_PARTITION_BOUNDS = "2468ace"
_MAX_LOAD_ATTEMPTS = 3

# Derby ignores trailing spaces in string comparisons, so its primary key includes the key length.
_KEY_LENGTH = "roadrisk_key_length"


@dataclass(frozen=True)
class Database:
    """A database that supports transactional DDL, such as PostgreSQL or Derby."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_session(cls, spark: SparkSession) -> Database:
        """Return the database configured by ``spark.roadrisk.jdbc.url``.

        If unset, local mode falls back to an embedded database visible only to this process.
        """
        url = spark.conf.get(URL_SETTING, None)
        if url:
            return cls(spark, url)
        shared_uri = urlparse(get_shared_dir(spark))
        if not is_local_mode(spark) or shared_uri.scheme not in ("", "file"):
            raise RoadRiskError(
                f"Set {URL_SETTING} to a database that every executor can reach"
            )
        log.warning(
            "%s is not set; using an embedded database inside this process", URL_SETTING
        )
        null_stream_method = "java.io.OutputStream.nullOutputStream"
        spark._jvm.System.setProperty("derby.stream.error.method", null_stream_method)
        path = f"{shared_uri.path}/roadrisk/database-{spark.sparkContext.applicationId}"
        return cls(spark, f"jdbc:derby:{path};create=true")

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def replace(self, table: str, df: DataFrame, primary_key: str | None = None) -> int:
        """Atomically replace ``table`` with ``df`` and return its row count.

        Executors load a staging table in parallel. A single transaction then adds the primary key
        and swaps the tables, so any failure, including a duplicate or null key, leaves the
        existing table intact.
        """
        if not table.isidentifier():
            raise ValueError(f"Not a plain table name: {table!r}")
        expected_count = df.count()
        for _ in range(_MAX_LOAD_ATTEMPTS):
            staging_table = f"{table}_{uuid.uuid4().hex[:12]}"
            try:
                # If an executor is lost just after committing, the retried task inserts duplicates.
                if self._load(staging_table, df, primary_key) == expected_count:
                    self._swap(staging_table, table, primary_key)
                    return expected_count
            finally:
                with self._transaction() as statement:
                    _drop_table_if_exists(statement, staging_table)
        raise DataQualityError(
            f"No load of {table} came to the expected {expected_count} rows"
        )

    def read(self, table: str, primary_key: str | None = None) -> DataFrame:
        """Read a table, in parallel key ranges if its string ``primary_key`` is given."""
        with self._transaction() as statement:
            if not _table_exists(statement, table):
                raise MissingInputError(f"The database has no table {table}")
        predicates = None
        if primary_key:
            key = f'"{primary_key}"'
            predicates = [
                f"{key} < '{_KEY_PARTITION_BOUNDS[0]}'",
                f"{key} >= '{_KEY_PARTITION_BOUNDS[-1]}' OR {key} IS NULL",
            ]
            predicates += [
                f"{key} >= '{lower}' AND {key} < '{upper}'"
                for lower, upper in pairwise(_KEY_PARTITION_BOUNDS)
            ]
        properties = {
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            **self.properties,
        }
        df = self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=properties
        )
        return df.drop(_KEY_LENGTH)

    def _load(self, table: str, df: DataFrame, primary_key: str | None) -> int:
        options = {
            "numPartitions": str(self.connections),
            "batchsize": "2000",
            **self.properties,
        }
        if primary_key and self._is_derby:
            options["createTableColumnTypes"] = f"{primary_key} VARCHAR(32672)"
            df = df.selectExpr(
                "*", f"coalesce(length({primary_key}), 0) AS {_KEY_LENGTH}"
            )
        df.write.jdbc(self.url, table, mode="errorifexists", properties=options)
        with self._transaction() as statement:
            result_set = statement.executeQuery(f"SELECT COUNT(*) FROM {table}")
            result_set.next()
            return result_set.getLong(1)

    def _swap(self, staging_table: str, table: str, primary_key: str | None) -> None:
        rename_sql = (
            "RENAME TABLE {} TO {}" if self._is_derby else "ALTER TABLE {} RENAME TO {}"
        )
        with self._transaction() as statement:
            if primary_key:
                statement.execute(
                    f'ALTER TABLE {staging_table} ALTER COLUMN "{primary_key}" SET NOT NULL'
                )
                length_sql = f', "{_KEY_LENGTH}"' if self._is_derby else ""
                statement.execute(
                    f'ALTER TABLE {staging_table} ADD PRIMARY KEY ("{primary_key}"{length_sql})'
                )
            _drop_table_if_exists(statement, table)
            statement.execute(rename_sql.format(staging_table, table))

    @contextmanager
    def _transaction(self) -> Iterator[Any]:
        """Yield a JDBC statement, committing on success and rolling back on error."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.properties))
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def _table_exists(statement: Any, table: str) -> bool:
    connection = statement.getConnection()
    metadata = connection.getMetaData()
    normalized_name = (
        table.upper() if metadata.storesUpperCaseIdentifiers() else table.lower()
    )
    result_set = metadata.getTables(None, connection.getSchema(), normalized_name, None)
    try:
        while result_set.next():
            if result_set.getString("TABLE_NAME") == normalized_name:
                return True
        return False
    finally:
        result_set.close()


def _drop_table_if_exists(statement: Any, table: str) -> None:
    if _table_exists(statement, table):
        statement.execute(f"DROP TABLE {table}")
