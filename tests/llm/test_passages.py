import random
from itertools import pairwise, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadrisk import runtime
from roadrisk.llm import passages as operator
from roadrisk.llm import stretches
from roadrisk.llm.chaining import chain_anchors, align_global
from roadrisk.llm.passages import find_passages, remove_passages
from roadrisk.llm.queries import repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    random_words,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_rows


def find_repeated_words(
    texts: list[str | None], window_size: int = 50
) -> set[tuple[int, int]]:
    """Return every (doc ID, word position) in a window that appears verbatim in an earlier document."""
    first_doc_by_hash, repeated = {}, set()
    for doc_id, words in enumerate(map(split_words, texts)):
        for start in range(len(words) - window_size + 1):
            if (
                first_doc_by_hash.setdefault(
                    hash(tuple(words[start : start + window_size])), doc_id
                )
                < doc_id
            ):
                repeated.update(
                    (doc_id, pos) for pos in range(start, start + window_size)
                )
    return repeated


def edit_distance(left: list[str], right: list[str]) -> int:
    row = range(len(right) + 1)
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_word != right_word),
                )
            )
    return row[-1]


def assert_sound_and_complete(rows: list, texts: list[str | None]) -> None:
    covered = {(row[0], pos) for row in rows for pos in range(row[1], row[2])}
    assert not find_repeated_words(texts) - covered
    for doc_id, start, end, source_id, source_start, source_end, edits in rows:
        doc_words = split_words(texts[doc_id])[start:end]
        source_words = split_words(texts[source_id])[source_start:source_end]
        assert (
            source_id < doc_id
            and len(doc_words) >= 50
            and edits <= 0.2 * max(len(doc_words), len(source_words))
        )
        assert (
            doc_words == source_words
            or len(doc_words) > 400
            or edit_distance(doc_words, source_words) <= edits
        )


@settings(deadline=None, database=None)
@given(
    st.sets(st.tuples(st.integers(0, 30), st.integers(0, 30)), min_size=1, max_size=25)
)
def test_first_chain_has_optimal_score(anchors):
    best_scores = {}
    for x, y in sorted(anchors):
        predecessor_scores = (
            s - (x - a + y - b) / 4
            for (a, b), s in best_scores.items()
            if a < x and b < y
        )
        best_scores[x, y] = 3 + max([0, *predecessor_scores])
    chains = chain_anchors(list(anchors), reward=3, gap_cost=0.25)
    assert 3 * len(chains[0]) - (sum(chains[0][-1]) - sum(chains[0][0])) / 4 == max(
        best_scores.values()
    )
    assert sorted(anchor for chain in chains for anchor in chain) == sorted(anchors)
    assert all(
        a < x and b < y for chain in chains for (a, b), (x, y) in pairwise(chain)
    )


@settings(deadline=None, database=None)
@given(*[st.lists(st.integers(0, 3), min_size=1, max_size=80)] * 2)
def test_global_alignment_matches_edit_distance(text, source):
    spans = 0, len(text), 0, len(source)
    assert align_global(text, source, spans).edits == edit_distance(text, source)


def test_removes_fuzzy_passage_and_keeps_short_passage(spark):
    rng = random.Random(16)
    passage = random_words(rng, 200)
    prefix = random_words(rng, 90_000)
    suffix = random_words(rng, 30)
    edited = [*passage[:40], "swapped", *passage[41:90], *passage[92:150]]
    edited += [*"abcdefgh", *passage[150:]]
    texts = [
        random_words(rng, 7) + passage,
        prefix + edited + suffix,
        random_words(rng, 60) + passage[:49],
    ]
    docs = with_conflicting_columns(
        make_corpus(spark, [*map(" ".join, texts), *EDGE_CASE_TEXTS]), "wanted", "spans"
    )
    passages = find_passages(docs.union(docs))
    assert collect_sorted_rows(passages) == [(1, 90_000, 90_206, 0, 7, 207, 11)]
    expected = [" ".join(texts[0]), " ".join(prefix + suffix), " ".join(texts[2])]
    assert [row.text for row in collect_sorted_by_id(remove_passages(docs, passages))][
        :3
    ] == expected


def test_finds_passage_when_all_seeds_first_occur_in_fragments(spark):
    passage, other_passage = (
        random_words(random.Random(seed), 80) for seed in (17, 23)
    )
    fragments, other_fragments = (
        [p[pos : pos + 40] for pos in range(0, 41, 10)]
        for p in (passage, other_passage)
    )
    texts = [
        *fragments,
        passage,
        ["new", *passage],
        [*sum(other_fragments, []), *other_passage],
        other_passage,
    ]
    passages = find_passages(make_corpus(spark, map(" ".join, texts)))
    assert collect_sorted_rows(passages) == [
        (6, 1, 81, 5, 0, 80, 0),
        (8, 0, 80, 7, 200, 280, 0),
    ]


def test_finds_edited_passage_when_all_seeds_first_occur_in_fragments(spark):
    passage = random_words(random.Random(17), 80)
    fragments = [passage[pos : pos + 40] for pos in range(0, 41, 10)]
    same_ends = [
        passage[:20] + random_words(random.Random(seed), 40) + passage[60:]
        for seed in range(3)
    ]
    texts = [*fragments, *same_ends, passage, [*passage[:40], "swapped", *passage[41:]]]
    passages = find_passages(make_corpus(spark, map(" ".join, texts)))
    assert collect_sorted_rows(passages) == [(9, 0, 80, 8, 0, 80, 1)]


def test_finds_passages_regardless_of_edit_spacing(spark):
    rng, texts, expected_ids, between_seeds = random.Random(26), [], set(), set()
    for size, step, trial in product((50, 60, 200), (5, 6, 7, 8, 10, 20), range(20)):
        passage = random_words(rng, size)
        edited, evenly_spaced = list(passage), range(step - 2, size - 1, step)
        edit_positions = (
            evenly_spaced if trial < 5 else rng.sample(range(1, size - 1), size // step)
        )
        for pos in sorted(edit_positions, reverse=True):
            replacements = ["swapped"], ["added", passage[pos]], []
            edited[pos : pos + 1] = (
                replacements[0] if trial < 10 else rng.choice(replacements)
            )
        texts += [
            " ".join(random_words(rng, 30) + words + random_words(rng, 30))
            for words in (passage, edited)
        ]
        if len(edited) >= 50 and 5 * edit_distance(edited, passage) <= max(
            len(edited), size
        ):
            expected_ids.add(len(texts) - 1)
            if edited[:4] == passage[:4] and edited[-4:] == passage[-4:] and size < 100:
                between_seeds.update(
                    (len(texts) - 1, 30 + offset) for offset in range(len(edited))
                )
    rows = find_passages(make_corpus(spark, texts)).collect()
    missed_ids = expected_ids - {row.doc_id for row in rows}
    assert not missed_ids, f"{len(missed_ids)} of {len(expected_ids)} missed"
    assert between_seeds <= {
        (row[0], offset) for row in rows for offset in range(row[1], row[2])
    }
    assert_sound_and_complete(rows, texts)


@pytest.mark.parametrize("vocabulary", [4, 5000])
def test_covers_all_exact_repeats_in_overlapping_excerpts(spark, vocabulary):
    rng = random.Random(18)
    pool = random_words(rng, 1500, vocabulary)
    texts = []
    for _ in range(150):
        starts = rng.choices(range(1400), k=3)
        excerpts = (
            pool[pos : pos + rng.randrange(10, 90)] + random_words(rng, pos % 3)
            for pos in starts
        )
        texts.append(" ".join(word for excerpt in excerpts for word in excerpt))
    texts += EDGE_CASE_TEXTS * 2
    assert_sound_and_complete(find_passages(make_corpus(spark, texts)).collect(), texts)


def test_covers_all_exact_repeats_in_periodic_text(spark):
    rng, texts = random.Random(25), []
    for group_id in range(60):
        pool = []
        while len(pool) < 500:
            pool += random_words(rng, rng.randrange(1, 12), 3 + group_id) * rng.choice(
                [1, 1, 1, 2, 5, 30]
            )
        for _ in range(8):
            excerpts = (
                pool[pos : pos + rng.randrange(5, 110)]
                for pos in rng.sample(range(450), 3)
            )
            texts.append(
                " ".join(
                    f"{group_id}{word}" for excerpt in excerpts for word in excerpt
                )
            )
    assert_sound_and_complete(find_passages(make_corpus(spark, texts)).collect(), texts)


def test_finds_passage_across_runs_of_unequal_length(spark):
    texts = ["of " * 28 + "one " + "the " * 900, "of " * 700 + "other " + "the " * 30]
    rows = find_passages(make_corpus(spark, texts)).collect()
    assert set(range(672, 731)) <= {
        pos for row in rows for pos in range(row[1], row[2])
    }
    assert_sound_and_complete(rows, texts)


def test_segments_unique_to_one_document_are_not_materialized(spark, monkeypatch):
    rng = random.Random(27)
    real_stored_at = runtime._stored_at
    row_counts = []
    phrases = [random_words(rng, 4) for _ in range(400)]
    passage = random_words(rng, 60)
    texts = [
        sum((p + random_words(rng, 1) for p in rng.sample(phrases, 60)), [])
        for _ in range(25)
    ]
    texts += [
        passage,
        ["swapped" if pos % 8 == 7 else word for pos, word in enumerate(passage)],
    ]

    def spy(*args):
        df = real_stored_at(*args)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(runtime, "_stored_at", spy)
    monkeypatch.setattr(stretches, "_BUCKET_STRETCHES", 100)
    passages = find_passages(make_corpus(spark, map(" ".join, texts)))
    assert collect_sorted_rows(passages) == [(26, 0, 60, 25, 0, 60, 7)]
    assert max(row_counts) < sum(map(len, texts))


def test_candidate_pairs_grow_subquadratically_for_repetitive_texts(spark, monkeypatch):
    line = random_words(random.Random(28), 30)
    real_verified = operator._verified
    pair_counts = []
    edited = ["swapped" if pos % 6 == 5 else word for pos, word in enumerate(line)]

    def spy(docs, pairs, rules):
        pair_counts.append(pairs.count())
        return real_verified(docs, pairs, rules)

    def count_candidate_pairs(repeats: int) -> int:
        pair_counts.clear()
        texts = [" ".join(words * repeats) for words in (line, edited)]
        rows = find_passages(make_corpus(spark, texts)).collect()
        assert_sound_and_complete(rows, texts)
        assert {pos for row in rows for pos in range(row[1], row[2])} == set(
            range(30 * repeats - 1)
        )
        return sum(pair_counts)

    monkeypatch.setattr(operator, "_verified", spy)
    assert count_candidate_pairs(60) < 2.5 * count_candidate_pairs(30)


@pytest.mark.parametrize("is_crowded", [False, True])
def test_near_duplicates_shuffle_only_requested_segments(
    spark, monkeypatch, is_crowded
):
    original = random_words(random.Random(29), 300)
    shuffled_count = spark.sparkContext.accumulator(0)
    near_duplicates = [
        [*original[:pos], f"swapped{pos}", *original[pos + 1 :]]
        for pos in range(60, 240, 2)
    ]
    excerpt = [
        "swapped" if pos % 6 == 5 else word
        for pos, word in enumerate(original[100:159])
    ]
    real_shared_in = stretches._shared_in

    def spy(bucket):
        shuffled_count.add(
            sum(map(len, bucket["stretches"].to_pylist()))
            // stretches._SEGMENT_DTYPE.itemsize
        )
        return real_shared_in(bucket)

    monkeypatch.setattr(stretches, "_shared_in", spy)
    if is_crowded:
        monkeypatch.setattr(stretches, "BROADCAST_BYTES", 8)
        monkeypatch.setattr(stretches, "_FILTER_TEXT_BYTES", 1)
        monkeypatch.setattr(stretches, "_MOST_FILTERS", 3)
        monkeypatch.setattr(stretches, "_BUCKET_STRETCHES", 500)
    passages = find_passages(
        make_corpus(spark, map(" ".join, [original, *near_duplicates, excerpt]))
    )
    full_matches = [(doc_id, 0, 300, 0, 0, 300, 1) for doc_id in range(1, 91)]
    assert collect_sorted_rows(passages) == [*full_matches, (91, 0, 59, 0, 100, 159, 9)]
    assert 0 < shuffled_count.value < sum(map(len, near_duplicates))


def test_near_duplicates_resolved_by_first_document_emit_no_segments(
    spark, monkeypatch
):
    original = random_words(random.Random(30), 120)
    real_stored_at = runtime._stored_at
    row_counts = []
    near_duplicates = [
        [*original[:pos], f"swapped{pos}", *original[pos + 1 :]]
        for pos in range(10, 110)
    ]
    excerpt = [
        "swapped" if pos % 6 == 5 else word for pos, word in enumerate(original[:119])
    ]

    def spy(*args):
        df = real_stored_at(*args)
        if "novel" in df.columns:
            row_counts.append(df.filter("doc_id BETWEEN 1 AND 100").count())
        return df

    monkeypatch.setattr(runtime, "_stored_at", spy)
    passages = find_passages(
        make_corpus(spark, map(" ".join, [original, *near_duplicates, excerpt]))
    )
    full_matches = [(doc_id, 0, 120, 0, 0, 120, 1) for doc_id in range(1, 101)]
    assert collect_sorted_rows(passages) == [
        *full_matches,
        (101, 0, 119, 0, 0, 119, 19),
    ]
    assert row_counts and sum(row_counts) == 0


@pytest.mark.parametrize("is_repetitive", [False, True])
def test_shared_header_and_footer_do_not_trigger_all_pairs_comparison(
    spark, monkeypatch, is_repetitive
):
    rng = random.Random(31)
    real_verified = operator._verified
    pair_counts = []
    header, footer = (
        (["of"] * 15, ["the"] * 15)
        if is_repetitive
        else (random_words(rng, 15), random_words(rng, 15))
    )
    bodies = [
        [f"only{n}"] * 40 if is_repetitive else random_words(rng, 40) for n in range(60)
    ]
    body = random_words(rng, 40)
    bodies += [
        body,
        ["swapped" if pos % 4 == 3 else word for pos, word in enumerate(body)],
    ]

    def spy(docs, pairs, rules):
        pair_counts.append(pairs.select("doc_id", "source").distinct().count())
        return real_verified(docs, pairs, rules)

    monkeypatch.setattr(operator, "_verified", spy)
    passages = find_passages(
        make_corpus(spark, [" ".join(header + body + footer) for body in bodies])
    )
    assert collect_sorted_rows(passages) == [(61, 0, 70, 60, 0, 70, 10)]
    assert sum(pair_counts) < 2 * len(bodies)


def test_finds_later_source_at_minimum_identity_threshold(spark):
    rng = random.Random(32)
    header = random_words(rng, 15)
    footer = random_words(rng, 15)
    body = random_words(rng, 40)
    edited = [
        f"swapped{pos}" if pos % 3 == 0 else word for pos, word in enumerate(body)
    ]
    texts = [
        " ".join(header + words + footer)
        for words in (random_words(rng, 40), body, edited)
    ]
    assert collect_sorted_rows(find_passages(make_corpus(spark, texts))) == [
        (2, 0, 70, 1, 0, 70, 14)
    ]


def test_empty_corpus_has_no_passages(spark):
    assert find_passages(make_corpus(spark, [])).count() == 0


def test_sample_document_passages_are_sound_and_complete(spark, medium_dir):
    texts = [
        row.text
        for row in collect_sorted_by_id(
            spark.read.parquet(f"{medium_dir}/documents.parquet")
        )
    ]
    assert_sound_and_complete(repeated_passages(spark, medium_dir).collect(), texts)
