from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrame, SparkSession

from roadrisk.jobs.workspace import Workspace
from roadrisk.ml.classifiers import TrainingSet
from roadrisk.schema import KEY, LABEL, FeatureSpec
from tests.odd_tables import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, small_dir) -> str:
    return write_tables(
        make_edge_case_tables(), tmp_path_factory.mktemp("odd"), small_dir
    )


@pytest.fixture(scope="session")
def trainable_odd_dir(tmp_path_factory, small_dir) -> str:
    """Data directory with enough edge-case rows to run a model search."""
    return write_tables(
        make_edge_case_tables(1500), tmp_path_factory.mktemp("trainable"), small_dir
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, small_dir) -> str:
    """Data directory with a stored model and all other tables empty."""
    model_tables = ("model_slots", "model_trees")
    tables = {
        name: rows if name in model_tables else []
        for name, rows in make_edge_case_tables().items()
    }
    return write_tables(tables, tmp_path_factory.mktemp("empty"), small_dir)


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture(scope="session")
def made_up_crashes(spark) -> DataFrame:
    return spark.range(6000).selectExpr(
        f"string(id) AS {KEY}",
        "double(pmod(hash(id), 24)) AS x",
        "string(pmod(hash(id, 1), 5)) AS kind",
        f"int(pmod(hash(id, 2), 100) < x + 3 * int(kind)) AS {LABEL}",
    )


@pytest.fixture(scope="session")
def made_up_set(made_up_crashes) -> TrainingSet:
    return TrainingSet.of(made_up_crashes, FeatureSpec(("x",), ("kind",)))
