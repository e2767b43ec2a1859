"""Tests for building block-based training sets from synthetic crash data."""

import numpy as np
import pytest
from pyspark.sql.functions import udf
from roadrisk.ml.classifiers import TrainingSet
from roadrisk.schema import KEY, LABEL, FeatureSpec


@pytest.fixture(scope="module")
def gappy(spark):
    return spark.range(0, 700, 1, 2).selectExpr(
        f"string(id) AS {KEY}",
        f"int(id % 7 < 2) AS {LABEL}",
        "IF(id % 9 = 0, NULL, 1e6 + id * id / 7) AS x",
        "double(NULL) AS gaps",
        "IF(id % 11 = 0, NULL, string(id % 300)) AS kind",
        "string(NULL) AS blank",
    )


def test_features_are_read_once(spark, gappy):
    read_count = spark.sparkContext.accumulator(0)

    @udf("double")
    def count_reads(x):
        read_count.add(1)
        return x

    TrainingSet.of(
        gappy.withColumn("x", count_reads("x")), FeatureSpec(("x",), ("kind",))
    )
    assert read_count.value == 700
