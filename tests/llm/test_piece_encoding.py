import os
import random
import struct

import pytest
from sentencepiece import SentencePieceProcessor

from roadrisk.llm.piece_encoding import decode, encode
from roadrisk.llm.piece_lattice import max_plus_product
from roadrisk.llm.piece_model import PieceModel
from roadrisk.llm.queries import PIECE_MODEL_FILE, load_piece_model, piece_ids
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    table,
    with_conflicting_columns,
)

TINY_CHUNKS = {"giant_bytes": 20, "chunk_chars": 17}


@pytest.fixture(scope="module")
def model():
    return load_piece_model()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )


def make_unigram_model(scores: dict[str, float]) -> bytes:
    """Serialize a unigram model with the given pieces and scores and no normalization rules."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    pieces = [encode_field(1, b"<unk>") + b"\x18\x02"]
    pieces += [
        encode_field(1, p.encode()) + b"\x15" + struct.pack("<f", s)
        for p, s in scores.items()
    ]
    settings = encode_field(2, b"\x18\x01") + encode_field(
        3, encode_field(1, b"identity") + b"\x20\x00"
    )
    return b"".join(encode_field(1, piece) for piece in pieces) + settings


@pytest.mark.parametrize("sizes", [{}, TINY_CHUNKS])
def test_token_ids_match_sentencepiece_and_round_trip(spark, model, library, sizes):
    rng = random.Random(11)
    fragments = [
        *"aeinst  \n\r=-.😀é中𐍈",
        "the",
        "    ",
        "ing",
        "<s>",
        "<0x41>",
        "=====",
        "\U0010ffff",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        *(" " * size for size in range(15, 70, 9)),
        "internationalization" * 9,
    ]
    encoded = encode(
        with_conflicting_columns(make_corpus(spark, texts), "row", "ids"),
        model,
        **sizes,
    ).cache()
    expected = [
        (len(ids), ids, True) for ids in library.encode([text or "" for text in texts])
    ]
    assert [row[1:] for row in collect_sorted_by_id(encoded)] == expected
    assert [row.text for row in collect_sorted_by_id(decode(encoded, model))] == [
        text or "" for text in texts
    ]


def test_encodes_large_and_duplicate_documents(spark, model, library):
    rng = random.Random(12)
    texts = [
        " ".join(rng.choices(["road", "Straße", "crash,", "naïve\n"], k=60_000)),
        "a" * 70_001,
    ]
    docs = make_corpus(spark, texts)
    actual = [row.ids for row in collect_sorted_by_id(encode(docs.union(docs), model))]
    assert actual == [ids for ids in library.encode(texts) for _ in range(2)]


@pytest.mark.parametrize("sizes", [{}, TINY_CHUNKS])
def test_unigram_segmentation_has_optimal_score(spark, sizes):
    rng = random.Random(13)
    pieces = [
        "a",
        "b",
        "▁",
        "▁a",
        *("".join(rng.choices("ab", k=2 + n % 4)) for n in range(30)),
    ]
    scores = {piece: -rng.randrange(64, 640) / 64 for piece in pieces}
    serialized = make_unigram_model(scores)
    reference = SentencePieceProcessor(model_proto=serialized)
    texts = [
        "".join(rng.choices("ab ", [20, 20, 1], k=rng.randrange(200)))
        for _ in range(60)
    ]
    encoded = encode(make_corpus(spark, texts), PieceModel(serialized), **sizes)
    for text, row in zip(texts, collect_sorted_by_id(encoded)):
        actual_score, expected_score = (
            sum(map(reference.get_score, ids))
            for ids in (row.ids, reference.encode(text))
        )
        assert row.round_trip and actual_score == expected_score


def test_max_plus_product_is_associative():
    rng = random.Random(14)
    a, b, c = (
        {(rng.randrange(4), rng.randrange(4)): -n for n in range(9)} for _ in range(3)
    )
    assert (
        max_plus_product(max_plus_product(a, b), c)
        == max_plus_product(a, max_plus_product(b, c))
        != {}
    )


def test_flags_lossy_encoding_and_replaces_invalid_ids(spark, model, library):
    assert not encode(make_corpus(spark, ["a▁b"]), model).first().round_trip
    ids = [
        None,
        [],
        [1, *library.encode("hi"), 2],
        [None, 99_999],
        [library.piece_to_id("<0xFF>")],
    ]
    decoded = decode(
        table(spark, enumerate(ids), "doc_id bigint, ids array<int>"), model
    )
    assert [row.text for row in collect_sorted_by_id(decoded)] == [
        "",
        "",
        "hi",
        "��",
        "�",
    ]
    assert encode(make_corpus(spark, []), model).count() == 0


def test_sample_document_token_ids_match_sentencepiece(spark, medium_dir, library):
    texts = [
        row.text
        for row in collect_sorted_by_id(
            spark.read.parquet(f"{medium_dir}/documents.parquet")
        )
    ]
    assert [
        row.ids for row in collect_sorted_by_id(piece_ids(spark, medium_dir))
    ] == library.encode(texts)
