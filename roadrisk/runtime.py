"""Spark session utilities: temporary storage, checkpoints, bounded collects and parallel jobs."""

from __future__ import annotations

import io
import json
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import lru_cache, partial, reduce
from pathlib import Path
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    from_json,
    inline,
    lit,
    octet_length,
    to_json,
    transform,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from roadrisk.errors import RoadRiskError, TooLargeError
from roadrisk.files import HadoopFileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BROADCAST_BYTES = 24 << 20
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# The JVM does not JIT-compile larger methods, and casting many string columns would generate one.
CODEGEN_METHOD_LIMIT_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}
# Tasks that write to fewer partitions or buckets than this skip the sort before writing.
CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def build_session(app_name: str = "roadrisk") -> SparkSession:
    """Build the CLI's SparkSession. Master, memory and partitions come from spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which is shared by all executors and survives their loss.

    It must be configured on a cluster. Local mode falls back to a temporary directory that is
    deleted on application exit.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local_mode(spark):
            raise RoadRiskError(
                f"Set {CHECKPOINT_SETTING} to a folder on shared storage"
            )
        shared_dir = tempfile.mkdtemp(prefix="roadrisk-")
        HadoopFileSystem(spark, shared_dir).discard_on_exit(shared_dir)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/roadrisk/{label}-{uuid.uuid4().hex}"


@lru_cache(maxsize=1)
def ship_library(spark: SparkSession) -> None:
    """Make this package importable on the executors, whether or not it is installed there."""
    package_dir = Path(__file__).parent
    if not package_dir.is_dir():
        return  # The package was already submitted as an archive.
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zf:
        for source in package_dir.rglob("*.py"):
            zf.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = f"{new_temp_path(spark, 'library')}.zip"
    fs = HadoopFileSystem(spark, path)
    fs.write_bytes(path, archive.getvalue())
    fs.discard_on_exit(path)
    spark.sparkContext.addPyFile(path)


def materialize(
    df: DataFrame, options: Mapping[str, str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Materialize ``df`` as Parquet files on shared storage, deleted on application exit.

    Downstream reads get column pruning, survive executor loss, and give the optimizer accurate
    size statistics for join planning. Filters on the ``by`` columns use partition pruning.
    """
    return _stored_at(new_temp_path(df.sparkSession, "scratch"), df, options, by)


def materialize_bucketed(df: DataFrame, key: str) -> DataFrame:
    """Materialize ``df`` bucketed by ``key``, so joins on that key shuffle only the other side.

    Each shuffle partition becomes one bucket, and data already partitioned by ``key`` is not
    reshuffled. Bucketing requires a catalog table, which is registered only during this call.
    """
    spark = df.sparkSession
    path = new_temp_path(spark, "scratch")
    table_name = f"roadrisk_scratch_{uuid.uuid4().hex}"
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = df.repartition(num_buckets, key).write.bucketBy(num_buckets, key)
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    try:
        with session_settings(spark, no_coalesce_conf | CONCURRENT_WRITERS_CONF):
            writer.saveAsTable(table_name, "parquet", path=path)
        HadoopFileSystem(spark, path).discard_on_exit(path)
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Yield a variant of `materialize` whose files are deleted when the context exits."""
    temp_dir = new_temp_path(spark, "scratch")

    def materialize_temp(
        df: DataFrame, options: Mapping[str, str] | None = None
    ) -> DataFrame:
        return _stored_at(f"{temp_dir}/{uuid.uuid4().hex}", df, options)

    try:
        yield materialize_temp
    finally:
        HadoopFileSystem(spark, temp_dir).discard(temp_dir)


def _stored_at(
    path: str, df: DataFrame, options: Mapping[str, str] | None, by: Sequence[str] = ()
) -> DataFrame:
    spark = df.sparkSession
    df.write.options(**(options or {})).parquet(path, partitionBy=list(by) or None)
    HadoopFileSystem(spark, path).discard_on_exit(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` to a reliable checkpoint, which is cheaper than Parquet for narrow aggregates."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def estimate_row_bytes(df: DataFrame) -> Column:
    """Return an upper-bound estimate of each row's in-memory size in bytes."""

    def variable_bytes(value: Column, dtype: DataType) -> Column | None:
        if isinstance(dtype, (StringType, BinaryType)):
            return octet_length(value).cast("long")
        if isinstance(dtype, StructType):
            return total_bytes([(value[field.name], field.dataType) for field in dtype])
        if isinstance(dtype, ArrayType):
            sizes = transform(
                value, lambda item: total_bytes([(item, dtype.elementType)])
            )
            return aggregate(sizes, lit(0).cast("long"), lambda acc, size: acc + size)
        return octet_length(to_json(value)) * 8 if isinstance(dtype, MapType) else None

    def total_bytes(fields: list[tuple[Column, DataType]]) -> Column:
        variable_sizes = [
            size for field in fields if (size := variable_bytes(*field)) is not None
        ]
        fixed_size = lit(16 * len(fields)).cast("long")
        return sum((coalesce(size, lit(0)) for size in variable_sizes), fixed_size)

    return total_bytes(
        [(df[index], field.dataType) for index, field in enumerate(df.schema)]
    )


def broadcast_if_small(df: DataFrame, limit: int | None = None) -> DataFrame:
    """Materialize the narrow side of a join and broadcast it if it fits in ``limit`` bytes.

    Broadcasting avoids shuffling the other side on a potentially skewed join key. Above the limit
    the shuffle still happens, but Spark can split skewed partitions because the materialized side
    has no partitioning to preserve.
    """
    observation = Observation()
    stored_df = materialize(
        df.observe(observation, F.sum(estimate_row_bytes(df)).alias("bytes"))
    )
    can_broadcast = (observation.get["bytes"] or 0) <= (
        BROADCAST_BYTES if limit is None else limit
    )
    return broadcast(stored_df) if can_broadcast else stored_df


def collect_with_row_limit(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``df``, raising `TooLargeError` instead of truncating if it exceeds ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise TooLargeError(f"More than {limit:,} {description}")
    return rows


def collect_with_byte_limit(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``df``, raising `TooLargeError` above ``limit`` bytes. Evaluates ``df`` twice."""
    if (df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0) > limit:
        raise TooLargeError(f"More than {limit:,} bytes of {description}")
    return df.collect()


def spread(df: DataFrame, id_column: str) -> DataFrame:
    """Repartition a scan that would leave most cores idle during expensive per-row work.

    Large inputs already have enough partitions and are not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if 2 * df.rdd.getNumPartitions() >= cores
        else df.repartition(cores, id_column)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def create_small_df(
    spark: SparkSession, rows: Iterable[Mapping | Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from mappings or tuples without starting Python workers."""
    row_type = StructType.fromDDL(schema)
    mappings = [
        row if isinstance(row, Mapping) else dict(zip(row_type.names, row))
        for row in rows
    ]
    rows_json = json.dumps(mappings, default=lambda value: value.isoformat())
    records = from_json(lit(rows_json), ArrayType(row_type), {"mode": "FAILFAST"})
    return spark.range(0, 1, 1, 1).select(inline(records))


def run_in_parallel(
    spark: SparkSession, *actions: Callable[[], Any], max_workers: int = 8
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply Spark SQL settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
