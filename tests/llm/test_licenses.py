import random
from collections import Counter
from itertools import pairwise

import pytest

from roadrisk.llm.license_templates import TEMPLATES, Template
from roadrisk.llm.licenses import scan_licenses
from roadrisk.llm.queries import license_scan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    random_words,
    with_conflicting_columns,
    split_words,
)
from tests.support import get_physical_plan

MIT = TEMPLATES[0].text


def dice(left: str, right: str) -> float:
    a, b = (Counter(pairwise(split_words(text))) for text in (left, right))
    return 2 * (a & b).total() / (a.total() + b.total())


def test_each_template_matches_itself(spark):
    rows = collect_sorted_by_id(
        scan_licenses(make_corpus(spark, [template.text for template in TEMPLATES]))
    )
    assert [(row.license_id, row.dice) for row in rows] == [
        (t.license_id, 1.0) for t in TEMPLATES
    ]


def test_detects_licenses_in_long_and_formatted_texts(spark):
    filler = " ".join(random_words(random.Random(1), 200_000))
    header = "\n".join(
        f" * {line}" for line in f"Copyright 2020 Some One\n\n{MIT}".splitlines()
    )
    texts = [
        f"/*\n{header}\n */\nint main() {{}}\n{filler}",
        f"{filler} é. RELEASED under the “MIT” Licence. More follows.",
        "Some text\nAll rights reserved.\nThis work is licensed under CC BY-NC-SA 4.0.",
        "They studied at MIT under the guidance of a licensed teacher.",
    ]
    code, notice, multi_license, no_license = collect_sorted_by_id(
        scan_licenses(make_corpus(spark, texts))
    )
    assert (code.license_id, code.dice, len(code.matches)) == ("MIT", 1.0, 1)
    (match,) = notice.matches
    assert texts[1][match.start : match.end] == "RELEASED under the “MIT” Licence"
    assert [m.license_id for m in multi_license.matches] == [
        "CC-BY-NC-SA-4.0",
        TEMPLATES[7].license_id,
    ]
    assert (no_license.license_id, no_license.dice, no_license.matches) == (
        None,
        None,
        [],
    )


def test_length_filter_has_no_false_negatives(spark):
    rng = random.Random(2)
    template_words = [random_words(rng, rng.randrange(4, 60), 40) for _ in range(30)]
    templates = [Template(f"L{i}", " ".join(w)) for i, w in enumerate(template_words)]
    variants = (
        w[rng.randrange(4) :] + random_words(rng, rng.randrange(25), 40)
        for w in template_words * 5
    )
    texts = [" ".join(words) for words in variants]
    for text, row in zip(
        texts, collect_sorted_by_id(scan_licenses(make_corpus(spark, texts), templates))
    ):
        assert (
            row.matches
            or max(dice(text, template.text) for template in templates) < 0.8
        )
        for match in row.matches:
            best_score = max(
                dice(text[match.start : match.end], t.text) for t in templates
            )
            assert match.dice == pytest.approx(best_score) and best_score >= 0.8


def test_edge_case_rows_match_no_license_and_require_no_shuffle(spark):
    docs = with_conflicting_columns(make_corpus(spark, EDGE_CASE_TEXTS), "dice")
    result_df = scan_licenses(docs.union(docs), keep=docs.columns)
    assert [(row.license_id, row.dice, row["a.b"]) for row in result_df.collect()] == [
        (None, None, "mine")
    ] * (2 * len(EDGE_CASE_TEXTS))
    assert "Exchange" not in get_physical_plan(result_df)
    assert scan_licenses(make_corpus(spark, [])).count() == 0


def test_flags_only_sample_documents_with_license_notices(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").collect()
    license_phrases = ("icensed under", "Released under", "All rights reserved")
    expected = {
        doc.doc_id
        for doc in docs
        if any(phrase in doc.text for phrase in license_phrases)
    }
    rows = license_scan(spark, medium_dir).collect()
    assert {row.doc_id for row in rows if row.matches} == expected
