"""Predefined corpus jobs. Each takes a Spark session and the input table directory."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    sha2,
    size,
    transform,
)

from roadrisk.errors import MissingInputError
from roadrisk.llm import chat, piece_encoding, secret_scan, toxicity
from roadrisk.llm.batches import ID, TEXT, map_rows
from roadrisk.llm.decontamination import find_contamination
from roadrisk.llm.language_model import NgramModel
from roadrisk.llm.licenses import scan_licenses
from roadrisk.llm.near_duplicates import cluster_near_duplicates
from roadrisk.llm.passages import find_passages
from roadrisk.llm.piece_model import PieceModel
from roadrisk.llm.top_k import quantize, top_k
from roadrisk.sources.tables import read_table

PIECE_MODEL_FILE = "piece_bpe_32k.model"

# DuckDB SQL for `language_model_scores` (excluding its last column) and `nearest_vectors`.
_ID_CHECKSUM_SQL = """xor(4294967295, list_reduce(
    [4294967295] || [ascii(digit) FOR digit IN string_split(doc_id::VARCHAR, '')],
    lambda crc, byte: list_reduce(
        [xor(crc, byte)] || range(8), lambda c, step: xor(c >> 1, (c & 1) * 3988292384))))"""
WORD_SCORES_SQL = rf"""
WITH tokens AS (
    SELECT doc_id, {_ID_CHECKSUM_SQL} % 7 = 2 AS held_out, unnest(list_append(
        regexp_extract_all(
            translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'),
            '[^\x20\x09-\x0D]+'),
        ' ')) AS token
    FROM documents
), counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY ALL
"""
NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, d.vec_id, list_inner_product(q.v, d.v)::BIGINT AS score
    FROM vectors q JOIN vectors d ON q.vec_id % 50 = 0 AND q.vec_id <> d.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 5
"""


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select(ID, TEXT)


def _in_fold(n_folds: int, fold: int) -> Column:
    return crc32(col(ID).cast("string")) % n_folds == fold


def _digest(strings: Column) -> Column:
    return sha2(array_join(strings, ","), 256)


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load the SentencePiece model at ``path``, defaulting to the one in TOKENIZER_DIR."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise MissingInputError(
            "Give the path of a SentencePiece model, or set TOKENIZER_DIR"
        )
    return PieceModel.load(
        path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit a toxicity model on two thirds of ``labels``, holding out the rest."""
    labels = read_table(spark, data_dir, "labels").filter(~_in_fold(3, 1))
    return toxicity.train_toxicity(_read_documents(spark, data_dir), labels)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's primary licence, if any, and all its licence passages."""
    return scan_licenses(_read_documents(spark, data_dir))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's match counts by kind, a digest of regex matches, and all ``spans``.

    Spans are formatted as comma-separated ``kind:start:end``. Spans of kind ``random`` come from
    the Markov models and are excluded from the digest. Assignment spans cover the full match.
    """

    def format_spans(*kinds: str) -> Column:
        spans = F.filter("secrets", lambda span: span.kind.isin(*kinds))
        return transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )

    docs = _read_documents(spark, data_dir)
    model = secret_scan.train_secret_model(secret_scan.build_training_samples(docs))
    *counts, n_random = (
        size(format_spans(k)).cast("long").alias(f"n_{k}") for k in secret_scan.KINDS
    )
    return secret_scan.scan_secrets(docs, model, with_names=True).select(
        ID,
        *counts,
        _digest(format_spans(*secret_scan.PATTERN_KINDS)).alias("base_sha256"),
        array_join(format_spans(*secret_scan.KINDS), ",").alias("spans"),
        n_random,
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word count, words in ``benchmark`` 10-grams, and matched items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(_read_documents(spark, data_dir), benchmark).select(
        ID,
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _digest(col("item_ids")).alias("items_sha256"),
        expr("n_hit > 0").alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out."""
    scored = toxicity.score_toxicity(
        _read_documents(spark, data_dir), fit_toxicity_model(spark, data_dir)
    )
    return scored.select(
        ID,
        _in_fold(3, 1).alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        size("clauses").alias("n_clauses"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on six of seven folds."""
    docs = _read_documents(spark, data_dir).withColumn("held_out", _in_fold(7, 2))
    model = NgramModel.fit(docs.filter("NOT held_out"))
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    scored = model.score(docs, keep=(ID, "held_out"))
    return scored.select(
        ID, "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours in ``embeddings`` by inner product for every fiftieth id."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"))
    return top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to its text."""
    return piece_encoding.encode(_read_documents(spark, data_dir), load_piece_model())


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passages of 50 or more words duplicated from earlier documents, with their sources."""
    return find_passages(_read_documents(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the minimum id in its near-duplicate cluster."""
    return cluster_near_duplicates(_read_documents(spark, data_dir))


def _audit_conversations(parts: Iterator[dict]) -> Iterator[tuple]:
    for conv_id, conv_parts in groupby(parts, itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for part in conv_parts:
            for role, text in chat.parse_turns(part[TEXT]):
                turns_hash.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            for span in part["loss_spans"]:
                loss_text = chat.unescape(part[TEXT][span["start"] : span["end"]])
                loss_hash.update(loss_text.encode())
                loss_chars += len(loss_text)
            formatted_chars += len(part[TEXT])
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars


def chat_audit(records: DataFrame) -> DataFrame:
    """Format chat records, then hash the turns and loss text parsed back from the output.

    Partial SHA-256 hashes cannot be merged, so each conversation streams through one task in order.
    """
    parts = chat.format_conversations(chat.normalize_turns(records)).repartition(
        "conv_id"
    )
    return map_rows(
        parts.sortWithinPartitions("conv_id", asc_nulls_last("section"), "part"),
        _audit_conversations,
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
        "loss_sha256 string, formatted_chars bigint",
    )
