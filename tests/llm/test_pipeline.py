"""End-to-end tests for the corpus pipeline. The insult and password are synthetic test data."""

import random

import corpus_pipeline
from roadrisk.llm.piece_encoding import decode
from roadrisk.llm.queries import load_piece_model
from roadrisk.runtime import materialize
from tests.llm.corpus import (
    collect_sorted_by_id,
    random_words,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_tables(spark, data_dir, texts, labels, benchmark_items) -> str:
    rows = [
        (doc_id, text, None, "web", text and len(text))
        for doc_id, text in enumerate(texts)
    ]
    docs = with_conflicting_columns(
        table(spark, rows, DOCUMENTS_SCHEMA), "score", "class_id", "n_hit", "secrets"
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    table(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    table(spark, benchmark_items, "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(22)
    clean_text, benchmark_text = (
        " ".join(random_words(rng, length)) for length in (200, 30)
    )
    texts = [
        f"{clean_text}. You stupid idiot!",
        clean_text,
        f"{clean_text} again",
        f"As they ask: {benchmark_text}",
        "password: correct-horse, thanks",
        None,
    ]
    data_dir = write_tables(
        spark, tmp_path, texts, [(0, 1), (1, 0), (5, None)], [(1, benchmark_text)]
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    input_dtypes, ids_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, data_dir))
        ids_by_stage.append([row.doc_id for row in collect_sorted_by_id(docs)])
    assert ids_by_stage == [
        [1, 2, 3, 4, 5],
        [1, 3, 4, 5],
        [1, 4, 5],
        [1, 4, 5],
        [1, 4, 5],
    ]
    assert collect_sorted_rows(decode(docs, load_piece_model())) == [
        (1, clean_text),
        (4, "password: [SECRET], thanks"),
        (5, ""),
    ]


def test_empty_tables_produce_empty_output(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], [])).count()
        == 0
    )
