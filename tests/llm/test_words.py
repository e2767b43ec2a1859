import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from roadrisk.llm.arrays import merge_spans, parent_indices, slice_by_size
from roadrisk.llm.words import Words, hash_spans, remove_word_spans
from tests.llm.corpus import ascii_lower, split_words

TEXTS = st.lists(st.text("aaaaaaaaB1é😀 _\n\x00", max_size=60), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_counts_hashes_and_offsets_match_regex_tokenizer(texts):
    words = Words.of([text.encode() for text in texts])
    expected = [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len({*zip(expected, words.hashes)}) == len({*expected}) == len({*words.hashes})
    )
    text_indices = parent_indices(words.bounds)
    spans = zip(
        text_indices,
        *(
            words.char_offsets(text_indices, offsets)
            for offsets in (words.starts, words.ends)
        )
    )
    assert [
        ascii_lower(texts[index][start:end]) for index, start, end in spans
    ] == expected


def test_span_hash_depends_on_word_order_but_not_position():
    hashes = Words.of([b"a b c x a b c b a c"]).hashes
    first, repeated, reordered = hash_spans(hashes, np.array([0, 4, 7]), 3)
    assert first == repeated != reordered


def test_merges_overlapping_but_not_adjacent_spans():
    starts, ends = merge_spans(np.array([8, 0, 2, 5]), np.array([9, 5, 3, 7]))
    assert list(zip(starts, ends)) == [(0, 5), (5, 7), (8, 9)]


def test_slice_by_size_keeps_oversized_items():
    assert list(slice_by_size([3, 3, 50, 1], 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 4),
    ]
    assert list(slice_by_size([], 5)) == []


def test_remove_word_spans_preserves_remaining_text():
    assert (
        remove_word_spans("Ä b, c d. E f".encode(), [(2, 4), (1, 3), (5, 6)])
        == "Ä E ".encode()
    )
