"""Batch word tokenization and 64-bit hashing of words and n-grams."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from roadrisk.llm.arrays import GOLDEN_RATIO_64, sizes_to_offsets, mix64, concat_ranges


def _byte_class(pattern: bytes) -> bytes:
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


LETTERS_AND_DIGITS = _byte_class(rb"[0-9a-z\x80-\xff]")
NOT_WHITE_SPACE = _byte_class(rb"[^\x20\x09-\x0d]")

# Maps each ASCII character to the Unicode punctuation it replaces.
_ASCII_PUNCTUATION_MAP = {'"': "“”„«»", "'": "‘’", "-": "–—", ".": "…", " ": " ¡¿©®•"}
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass
class Words:
    """A tokenized batch of texts, with ASCII letters lowercased.

    ``data`` holds the texts, each followed by a newline. Word ``i`` is ``data[starts[i]:ends[i]]``.
    Text ``t`` starts at byte offset ``text_starts[t]`` and word index ``bounds[t]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    text_starts: np.ndarray
    _as_written: bytes

    @classmethod
    def of(
        cls,
        texts: Sequence[bytes],
        alphabet: bytes = LETTERS_AND_DIGITS,
        plain_marks: bool = False,
    ) -> Words:
        """Tokenize ``texts``, treating each run of bytes in ``alphabet`` as a word."""
        lowercased = b"\n".join([b"", *texts, b" " * 8]).lower()
        data = _normalize_punctuation(lowercased) if plain_marks else lowercased
        is_word_byte = np.frombuffer(data.translate(alphabet), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = boundaries[0::2] + 1
        ends = boundaries[1::2] + 1
        text_starts = 1 + sizes_to_offsets([len(text) + 1 for text in texts])
        return cls(
            data,
            starts,
            ends,
            starts.searchsorted(text_starts),
            text_starts,
            lowercased,
        )

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def heads(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return up to the first eight bytes of each span of ``data``, packed into a uint64."""
        uint64_windows = np.ndarray(
            (len(self.data) - 7,), "<u8", self.data, strides=(1,)
        )
        return uint64_windows[starts] & LOW_BYTE_MASKS.take(sizes, mode="clip")

    @cached_property
    def hashes(self) -> np.ndarray:
        sizes = self.ends - self.starts
        word_hashes = (
            mix64(self.heads(self.starts, sizes))
            + sizes.view(np.uint64) * GOLDEN_RATIO_64
        )
        long_words = np.flatnonzero(sizes > 8)
        if len(long_words):
            extra_chunks = (sizes[long_words] - 1) // 8
            word_indices = np.repeat(long_words, extra_chunks)
            offsets = 8 * concat_ranges(np.ones_like(extra_chunks), extra_chunks)
            chunk_hashes = mix64(
                self.heads(
                    self.starts[word_indices] + offsets, sizes[word_indices] - offsets
                )
            )
            word_hashes[long_words] += np.add.reduceat(
                mix64(chunk_hashes + offsets.view(np.uint64)),
                sizes_to_offsets(extra_chunks)[:-1],
            )
        return word_hashes

    def window_starts(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start of every ``size``-word window within a text, and per-text offsets."""
        counts = np.maximum(self.counts - size + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), sizes_to_offsets(counts)

    def char_offsets(
        self, text_indices: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Convert byte ``positions`` in ``data`` to code point offsets within their texts."""
        starts = self.text_starts[text_indices]
        continuations = self._continuation_bytes
        return (
            positions
            - starts
            - (
                continuations.searchsorted(positions)
                - continuations.searchsorted(starts)
            )
        )

    @cached_property
    def _continuation_bytes(self) -> np.ndarray:
        return np.flatnonzero(np.frombuffer(self._as_written, np.uint8) & 0xC0 == 0x80)


def _normalize_punctuation(data: bytes) -> bytes:
    for replacement, marks in _ASCII_PUNCTUATION_MAP.items():
        for mark in map(str.encode, marks):
            if mark[:1] in data:
                data = data.replace(mark, replacement.encode().ljust(len(mark)))
    return data


def hash_words(text: str) -> np.ndarray:
    return Words.of([text.encode()]).hashes


def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    bases = GOLDEN_RATIO_64, pow(GOLDEN_RATIO_64, -1, 1 << 64)
    return tuple(np.full(count, base, np.uint64).cumprod() for base in bases)


_POWER_CACHE_SIZE = 1 << 18
_CACHED_POWERS = _powers(_POWER_CACHE_SIZE)


def hash_spans(
    values: np.ndarray, starts: np.ndarray, sizes: np.ndarray | int
) -> np.ndarray:
    """Hash each span ``values[start:start + size]`` in constant time using prefix sums."""
    powers, inverse_powers = (
        _CACHED_POWERS if len(values) < _POWER_CACHE_SIZE else _powers(len(values) + 1)
    )
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[: len(values)], out=prefix_sums[1:])
    return mix64(
        (prefix_sums[starts + sizes] - prefix_sums[starts]) * inverse_powers[starts]
    )


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Compute each sliding window's polynomial hash by recursively combining half-size windows."""
    if size == 1:
        return hashes
    half = size // 2
    half_hashes = hash_windows(hashes, half)
    combined = (
        half_hashes[:-half] * np.uint64(pow(GOLDEN_RATIO_64, half, 1 << 64))
        + half_hashes[half:]
    )
    return (
        combined[:-1] * GOLDEN_RATIO_64 + hashes[size - 1 :] if size % 2 else combined
    )


def remove_word_spans(text: bytes, spans: Iterable[tuple[int, int]]) -> bytes:
    """Remove half-open word index ranges from ``text``, along with their trailing separators."""
    offsets = [*(Words.of([text]).starts - 1).tolist(), len(text)]
    segments, cursor = [], 0
    for start_word, end_word in sorted(spans):
        start, stop = (
            offsets[min(index, len(offsets) - 1)] for index in (start_word, end_word)
        )
        segments.append(text[cursor:start])
        cursor = max(cursor, stop)
    return b"".join([*segments, text[cursor:]])
