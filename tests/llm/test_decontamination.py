import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadrisk.llm.arrays import concat_ranges
from roadrisk.llm.decontamination import (
    SearchConfig,
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from roadrisk.llm.fm_index import FMIndex, suffix_array
from roadrisk.llm.queries import contamination_report
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    random_words,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import get_physical_plan

ITEMS_SCHEMA = "item_id bigint, text string"
SYMBOLS = st.integers(0, 2)


def brute_force_contamination(texts, items, window=10):
    """Yield each text's word count, matched word count and matched item IDs by exhaustive search."""
    ids_by_ngram = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            ids_by_ngram.setdefault(tuple(words[start : start + window]), set()).add(
                str(item_id)
            )
    sizes = {len(ngram) for ngram in ids_by_ngram}
    for words in map(split_words, texts):
        matched_positions, matched_ids = set(), set()
        for size in sizes:
            for start in range(len(words) - size + 1):
                if ids := ids_by_ngram.get(tuple(words[start : start + size])):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= ids
        yield len(words), len(matched_positions), sorted(matched_ids)


@settings(deadline=None, database=None)
@given(st.lists(SYMBOLS, max_size=150), st.lists(SYMBOLS, min_size=1, max_size=4))
def test_fm_index_matches_linear_scan(symbols, phrase):
    symbols = [*symbols, 3]
    assert suffix_array(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    index = FMIndex(np.array(symbols))
    row_ranges = index.search(np.array(phrase), np.array([0]), np.array([len(phrase)]))
    expected = [
        pos for pos in range(len(symbols)) if symbols[pos : pos + len(phrase)] == phrase
    ]
    assert sorted(index.locate(concat_ranges(*row_ranges))) == expected


@pytest.mark.parametrize(
    "search", [SearchConfig(4), SearchConfig(4, shard_bytes=3000, benchmark_bytes=4000)]
)
def test_contamination_matches_brute_force_regardless_of_sharding(spark, search):
    rng = random.Random(5)
    texts = [
        ", ".join(random_words(rng, rng.randrange(60), 6)) for _ in range(80)
    ] + EDGE_CASE_TEXTS
    items = [
        (i % 25, " ".join(random_words(rng, rng.randrange(3, 9), 6))) for i in range(30)
    ]
    items += enumerate(EDGE_CASE_TEXTS, 100)
    result_df = find_contamination(
        make_corpus(spark, texts), table(spark, items * 2, ITEMS_SCHEMA), search
    )
    rows = collect_sorted_by_id(result_df)
    assert [row[1:4] for row in rows] == list(
        brute_force_contamination(texts, items, 4)
    )
    assert all(
        sum(end - start for start, end in row.spans) == row.n_hit for row in rows
    )
    assert "Exchange" not in get_physical_plan(result_df)


def test_matches_do_not_cross_document_boundaries(spark):
    docs = make_corpus(spark, ["x a b", "c d y"], parts=1)
    result_df = find_contamination(docs, table(spark, [(1, "b c")], ITEMS_SCHEMA))
    assert [row.n_hit for row in result_df.collect()] == [0, 0]


def test_drops_contaminated_documents_and_removes_spans(spark):
    long_text = " ".join(random_words(random.Random(6), 400_000))
    texts = [
        "Keep: THE answer is 42! Rest",
        f"{long_text} the answer is 42",
        *EDGE_CASE_TEXTS,
    ]
    benchmark = table(spark, [(None, "The answer is 42.")], ITEMS_SCHEMA)
    docs = with_conflicting_columns(make_corpus(spark, texts), "n_hit", "rest", "spans")
    clean_df = drop_contaminated(docs.union(docs), benchmark)
    assert (
        clean_df.columns == docs.columns
        and collect_sorted_by_id(clean_df) == collect_sorted_by_id(docs.union(docs))[4:]
    )
    cleaned_texts = [
        row.text
        for row in collect_sorted_by_id(remove_contaminated_spans(docs, benchmark))
    ]
    assert cleaned_texts == [
        "Keep: Rest",
        f"{long_text} ",
        *(text or "" for text in EDGE_CASE_TEXTS),
    ]


def test_empty_tables(spark):
    assert (
        find_contamination(
            make_corpus(spark, []), table(spark, [(1, "a")], ITEMS_SCHEMA)
        ).count()
        == 0
    )
    assert find_contamination(
        make_corpus(spark, ["a"]), table(spark, [], ITEMS_SCHEMA)
    ).collect() == [(0, 1, 0, [], [])]


def test_contamination_report_matches_brute_force_on_sample_data(spark, medium_dir):
    texts = [
        row.text
        for row in collect_sorted_by_id(
            spark.read.parquet(f"{medium_dir}/documents.parquet")
        )
    ]
    items = spark.read.parquet(f"{medium_dir}/benchmark.parquet").collect()
    expected = [
        (
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for n_words, n_hit, ids in brute_force_contamination(texts, items)
    ]
    assert [
        row[1:] for row in collect_sorted_by_id(contamination_report(spark, medium_dir))
    ] == expected
    assert any(row[-1] for row in expected)
