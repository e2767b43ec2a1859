import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from roadrisk.llm.arrays import mix64
from roadrisk.llm.frequency_filter import FilterConfig
from roadrisk.llm.language_model import NgramModel, NgramConfig, _serve_lookup_requests
from roadrisk.llm.queries import WORD_SCORES_SQL, language_model_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_sorted_by_id,
    make_corpus,
    random_words,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql

END_TOKEN = None


def tokenize(text: str | None) -> list:
    return [*re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text)), END_TOKEN]


def ngrams_ending_at(tokens: list, pos: int, order: int) -> list[tuple]:
    history = (
        (END_TOKEN, *tokens[: pos + 1])[-order:]
        if pos < order
        else tokens[pos + 1 - order : pos + 1]
    )
    return [tuple(history[-size:]) for size in range(1, len(history) + 1)]


def brute_force_scores(train_texts, texts, config):
    """Yield reference scores from exact n-gram counts, using the filter's quantization."""
    exact_counts = Counter(
        ngram
        for tokens in map(tokenize, train_texts)
        for pos in range(len(tokens))
        for ngram in ngrams_ending_at(tokens, pos, config.order)
    )
    quantized = config.shape.counts(
        config.shape.levels(np.array(list(exact_counts.values())))
    )
    counts = Counter(dict(zip(exact_counts, quantized)))
    denominator = 1 + sum(
        count + 1 for ngram, count in exact_counts.items() if len(ngram) == 1
    )
    for tokens in map(tokenize, texts):
        score = 0.0
        for pos in range(len(tokens)):
            unigram, *higher_order_ngrams = ngrams_ending_at(tokens, pos, config.order)
            probability = (counts[unigram] + 1) / denominator
            for ngram in higher_order_ngrams:
                weight = config.novelty * max(counts[ngram[:-1]], 1) ** config.growth
                probability = (counts[ngram] + weight * probability) / (
                    counts[ngram[:-1]] + weight
                )
            score += math.log10(probability)
        yield score


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    return EDGE_CASE_TEXTS + [
        " ".join(random_words(rng, rng.randrange(80), 30 + n)) for n in range(100)
    ]


def test_filter_never_underestimates_and_rarely_overestimates():
    config = FilterConfig()
    keys = mix64(np.arange(200_000, dtype=np.uint64))
    counts = np.append(100_000 // np.arange(1, 100_001), np.zeros(100_000, int))
    bit_array = config.build(keys[counts > 0], counts[counts > 0])
    error = config.read(bit_array, np.array([0, len(bit_array)]), keys) - config.levels(
        counts
    )
    assert error.min() == 0 and (error > 0).mean() < 0.015
    assert np.allclose(config.counts(config.levels(counts)), counts, rtol=0.25)


@pytest.mark.parametrize("order", [2, 3])
def test_scores_match_brute_force(spark, texts, order):
    config = NgramConfig(
        order, shape=FilterConfig(bits_per_insertion=2048), shard_bytes=9000
    )
    model = NgramModel.fit(make_corpus(spark, texts[:70]), config)
    scores = [
        row.score
        for row in collect_sorted_by_id(model.score(make_corpus(spark, texts)))
    ]
    assert scores == pytest.approx(list(brute_force_scores(texts[:70], texts, config)))


def test_sharded_scoring_matches_broadcast_scoring(spark, texts):
    model = NgramModel.fit(
        make_corpus(spark, texts[:12]), NgramConfig(3, shard_bytes=150)
    )
    assert model.shards.count() < model.n_shards
    docs = with_conflicting_columns(
        make_corpus(spark, texts), "block", "score", "shard"
    )
    docs = docs.union(docs)
    sharded_scores = model.score(docs, docs.columns, broadcast_bytes=0)
    assert collect_sorted_by_id(sharded_scores) == collect_sorted_by_id(
        model.score(docs, docs.columns)
    )


def test_shard_batches_lookups_into_one_filter_read(monkeypatch):
    config = FilterConfig(bits_per_insertion=2048)
    keys = mix64(np.arange(500, dtype=np.uint64))
    counts = np.arange(1, 501)
    original_read = FilterConfig.read
    read_calls = []
    base_row = {
        "shard": 0,
        "block": None,
        "size": 0,
        "keys": None,
        "words": b"",
        "word_counts": b"",
    }
    rows = [{**base_row, "filter": config.build(keys, counts).tobytes()}]
    rows += [
        {**base_row, "block": n, "size": 2, "keys": key.tobytes()}
        for n, key in enumerate(keys)
    ]
    monkeypatch.setattr(
        FilterConfig, "read", lambda *args: read_calls.append(1) or original_read(*args)
    )
    (response,) = _serve_lookup_requests(
        config, iter([pa.RecordBatch.from_pylist(rows)])
    )
    _, blocks, _, levels, _ = response
    assert len(read_calls) == 1 and blocks.to_pylist() == list(range(500))
    assert levels.to_pylist() == [
        n.tobytes() for n in config.levels(counts).astype(np.int16)
    ]


def test_word_order_affects_score_but_not_base_score(spark):
    model = NgramModel.fit(make_corpus(spark, ["the cat sat on the mat"] * 50))
    ordered, shuffled = collect_sorted_by_id(
        model.score(make_corpus(spark, ["the cat sat on", "sat the on cat"]))
    )
    assert ordered.score > shuffled.score + 1
    assert ordered.base_score == pytest.approx(shuffled.base_score)


def test_empty_tables(spark):
    model = NgramModel.fit(make_corpus(spark, []))
    assert model.score(make_corpus(spark, ["a b"])).collect() == [(0, 3, 0, 0.0, 0.0)]
    assert model.score(make_corpus(spark, [])).count() == 0


def test_counts_and_base_scores_match_sql(spark, medium_dir):
    scores = language_model_scores(spark, medium_dir)
    assert_matches_sql(scores.drop("score"), WORD_SCORES_SQL, medium_dir)
