import random
from collections import Counter
from itertools import combinations

import pytest

from roadrisk.llm import hidden_links
from roadrisk.llm.components import connected_components
from roadrisk.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from roadrisk.llm.probminhash import Shingles, probability_jaccard, compute_signatures
from roadrisk.llm.scratch import ScratchStore
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    random_words,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_rows


def count_shingles(text: str, size: int = 5) -> Counter:
    words = split_words(text)
    return Counter(
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, 1))
    )


def exact_probability_jaccard(x: Counter, y: Counter) -> float:
    weights = Counter((x[j], y[j]) for j in x | y)
    return sum(
        count / sum(n * max(xj / xi, yj / yi) for (xj, yj), n in weights.items())
        for (xi, yi), count in weights.items()
        if xi and yi
    )


def brute_force_classes(texts: list[str]) -> list[int]:
    shingle_counts, class_ids = list(map(count_shingles, texts)), list(
        range(len(texts))
    )
    for a, b in combinations(range(len(texts)), 2):
        if (
            class_ids[a] != class_ids[b]
            and exact_probability_jaccard(shingle_counts[a], shingle_counts[b])
            >= 0.8 - 1e-9
        ):
            min_id, max_id = sorted((class_ids[a], class_ids[b]))
            class_ids = [
                min_id if class_id == max_id else class_id for class_id in class_ids
            ]
    return class_ids


@pytest.mark.parametrize("seed", range(4))
def test_signatures_estimate_probability_jaccard(seed):
    rng = random.Random(seed)
    texts = [
        " ".join(random_words(rng, 30, 25) + random_words(rng, 2, 25) * 9)
        for _ in range(2)
    ]
    shingles = Shingles.of([text.encode() for text in texts], 1)
    expected = exact_probability_jaccard(*(count_shingles(text, 1) for text in texts))
    assert probability_jaccard(shingles[0], shingles[1]) == pytest.approx(expected)
    first, second = compute_signatures(shingles, 4096)
    assert (first == second).mean() == pytest.approx(expected, abs=0.03)


def test_signature_is_independent_of_other_texts_in_block():
    other_texts = [
        " ".join(random_words(random.Random(n), 3000)).encode() for n in range(30)
    ]
    single, batched = (
        compute_signatures(Shingles.of([b"a b c d e f g", *x], 5), 160)
        for x in ([], other_texts)
    )
    assert (single[0] == batched[0]).all()


def test_clusters_match_brute_force_near_threshold(spark, monkeypatch):
    monkeypatch.setattr(hidden_links, "BLOCK_BYTES", 100_000)
    rng = random.Random(19)
    boilerplate = random_words(rng, 60)
    variants = [random_words(rng, length) for length in (49, 60, 120)] + [
        random_words(rng, 9) * 8
    ]
    for _ in range(220):
        words = list(rng.choice(variants))
        for _ in range(rng.choice([0, 1, 1, 1, 2])):
            words[rng.randrange(len(words))] = f"typo{rng.randrange(3)}"
        variants.append(words)
    variants += [
        boilerplate + random_words(rng, rng.randrange(4, 30)) for _ in range(60)
    ]
    texts = [" ".join(words) for words in rng.sample(variants, len(variants))]
    actual = [
        row.class_id
        for row in collect_sorted_by_id(
            cluster_near_duplicates(make_corpus(spark, texts))
        )
    ]
    assert actual == brute_force_classes(texts)


def test_keeps_one_row_per_cluster_with_edge_cases_and_duplicates(spark):
    long_text = " ".join(random_words(random.Random(20), 300_000))
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        "ONE!",
        "?!",
        f"{long_text} and more",
        "again " * 9,
    ]
    rows = [*enumerate(texts), (4, "One"), (None, "One")]
    docs = table(spark, rows, "doc_id bigint, text string")
    docs = with_conflicting_columns(
        docs.select("text", "doc_id"), "class_id", "digest", "count"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated, "doc_id") == [
        (None,),
        (0,),
        *((n,) for n in range(2, len(EDGE_CASE_TEXTS) + 1)),
    ]


def test_empty_corpus_has_no_clusters(spark):
    assert cluster_near_duplicates(make_corpus(spark, [])).count() == 0


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(21).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 400)),
        (7, 7),
        (900, 900),
    ]
    roots = connected_components(
        table(spark, edges * 2, "a bigint, b bigint"), ScratchStore(files=2)
    )
    assert collect_sorted_rows(roots) == [
        *((node, 0) for node in range(1, 60)),
        *((node, 100) for node in (*range(101, 400), 500)),
    ]
