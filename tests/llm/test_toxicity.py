"""Tests for toxicity scoring and filtering. The abusive sentences are synthetic test data."""

import random

import pytest

from roadrisk.llm.queries import toxicity_scores
from roadrisk.llm.toxicity import THRESHOLD, drop_toxic, score_toxicity, train_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    random_words,
    table,
    with_conflicting_columns,
)
from tests.support import pairwise_auc, get_physical_plan

LABELS_SCHEMA = "doc_id bigint, toxic int"
SENTENCES = {
    "You are an idiot.": ("insult targeted", 2.0),
    "You are not an idiot.": ("insult targeted negated", 0.2),
    "You aren’t stupid": ("insult targeted negated", 0.2),
    "They said, you are an idiot.": ("insult targeted reported", 0.3),
    "The word “moron” is old.": ("insult reported", 0.15),
    "They said so. Not now, you stupid moron!": ("insult targeted", 4.0),
    "I will kill you": ("threat targeted", 3.0),
    "I will never hurt you": ("threat targeted negated", 0.3),
    "Smoking can kill you": ("threat idle targeted", 0.9),
}


@pytest.fixture(scope="module")
def untrained(spark):
    return train_toxicity(make_corpus(spark, []), table(spark, [], LABELS_SCHEMA))


def test_grammar_scores_clauses_rather_than_individual_words(spark, untrained):
    texts = [*SENTENCES, "I will kill the process if you ask"]
    *rows, benign_row = collect_sorted_by_id(
        score_toxicity(make_corpus(spark, texts), untrained)
    )
    actual = [[(c.pattern, round(c.evidence, 6)) for c in row.clauses] for row in rows]
    assert actual == [[clause] for clause in SENTENCES.values()]
    assert [row.score >= THRESHOLD for row in rows] == [
        evidence > 1 for _, evidence in SENTENCES.values()
    ]
    assert (
        texts[5][rows[5].clauses[0].start : rows[5].clauses[0].end]
        == "you stupid moron"
    )
    assert benign_row.clauses == []


def test_edge_cases_score_equally_and_only_toxic_rows_are_dropped(spark, untrained):
    long_text = "Fine words. " * 200_000 + "You stupid idiot"
    docs = with_conflicting_columns(
        make_corpus(spark, [*EDGE_CASE_TEXTS, long_text]), "score", "clauses"
    )
    scored = score_toxicity(docs, untrained, keep=docs.columns)
    assert len({row.score for row in collect_sorted_by_id(scored)[:-1]}) == 1
    assert "Exchange" not in get_physical_plan(scored)
    assert (
        collect_sorted_by_id(drop_toxic(docs.union(docs), untrained))
        == collect_sorted_by_id(docs.union(docs))[:-2]
    )
    assert drop_toxic(make_corpus(spark, []), untrained).count() == 0


def test_model_learns_new_insults_but_not_cooccurring_words(spark):
    rng = random.Random(7)
    insults = ["grobnik", "snarfle", "blorvex", "blorvan", "blorvu"]

    def make_text(is_toxic: bool) -> str:
        words = random_words(rng, 60, 900) + rng.choices(insults, k=3 * is_toxic)
        return " ".join(rng.sample(words, len(words)))

    texts = [make_text(doc_id % 5 == 0) for doc_id in range(500)]
    texts += ["grobnik snarfle innocent bystander remarks"] * 100 + [None, ""]
    labels = [
        (doc_id, int(doc_id % 5 == 0 or 500 <= doc_id < 600)) for doc_id in range(602)
    ]
    labels = table(spark, [*labels, (0, None), (None, 1), (9999, 1)], LABELS_SCHEMA)
    model = train_toxicity(
        with_conflicting_columns(make_corpus(spark, texts), "toxic", "fold"), labels
    )
    unseen_texts = [
        make_text(True),
        make_text(False),
        "blorvish blorvest blorvy",
        "innocent bystander remarks",
    ]
    scores = [
        row.score
        for row in collect_sorted_by_id(
            score_toxicity(make_corpus(spark, unseen_texts), model)
        )
    ]
    assert [score >= THRESHOLD for score in scores] == [True, False, True, False]


def test_predicts_held_out_labels_without_leakage(spark, medium_dir, tmp_path):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    scores = toxicity_scores(spark, medium_dir)
    held_out = scores.where("held_out").join(labels, "doc_id").toPandas()
    assert pairwise_auc(held_out.toxic, held_out.score) > 0.9
    assert (held_out.toxic == held_out.predicted).mean() > 0.95

    flipped_label_expr = "if(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic) AS toxic"
    labels.selectExpr("doc_id", flipped_label_expr).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted_by_id(
        toxicity_scores(spark, str(tmp_path))
    ) == collect_sorted_by_id(scores)
