"""Five-stage pipeline from raw documents to token ids.

Each stage processes the full output of the previous stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadrisk.llm.decontamination import drop_contaminated
from roadrisk.llm.near_duplicates import drop_near_duplicates
from roadrisk.llm.piece_encoding import encode
from roadrisk.llm.queries import load_piece_model, fit_toxicity_model
from roadrisk.llm.secret_scan import (
    build_training_samples,
    redact_secrets,
    train_secret_model,
)
from roadrisk.llm.toxicity import drop_toxic
from roadrisk.runtime import materialize
from roadrisk.sources.tables import read_table


def filter_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, fit_toxicity_model(spark, sf_dir))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a phrase from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact detected secrets, leaving the rest of each document intact."""
    return redact_secrets(docs, train_secret_model(build_training_samples(docs)))


def tokenize_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and verify that the token ids decode to the original text."""
    return encode(docs, load_piece_model())


STAGES = [
    ("toxicity", filter_toxic_documents),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate_documents),
    ("secret_scan", mask_secrets),
    ("sentencepiece", tokenize_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
