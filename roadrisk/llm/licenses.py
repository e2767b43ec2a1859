"""Detect licenses by matching normalised text to templates with word-bigram Dice similarity.

Normalisation folds case, strips punctuation and comment markers, and unifies spellings. A license
is rarely a whole document, so candidate passages include the full text, each paragraph, line and
sentence, and each span of closely spaced template bigrams. Dice is computed over multisets, so it
can reach ``t`` only for templates between ``t / (2 - t)`` and ``(2 - t) / t`` times the passage's
length. All other templates are pruned.

The scan runs in a single pass without a shuffle. Every input row produces a result, including
duplicates. Null or empty texts match no license.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from roadrisk.errors import TooLargeError
from roadrisk.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    distinct,
    parent_indices_at,
)
from roadrisk.llm.batches import ID, annotate
from roadrisk.llm.license_templates import TEMPLATES, Template
from roadrisk.llm.words import Words, hash_words

MAX_TEMPLATE_BYTES = 16 << 20
FINDINGS_SCHEMA = (
    "license_id string, dice double, "
    "matches array<struct<license_id: string, dice: double, start: int, end: int>>"
)

# Map British spellings to their American equivalents.
_SPELLING_VARIANTS = {
    "authorised": "authorized",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "organisation": "organization",
    "sublicence": "sublicense",
}
_SPELLING_HASH_PAIRS = list(
    zip(
        hash_words(" ".join(_SPELLING_VARIANTS)),
        hash_words(" ".join(_SPELLING_VARIANTS.values())),
    )
)
# Extract spans twice: contiguous, and allowing gaps wide enough for a substituted name.
_SPAN_GAPS = 1, 8
_EPSILON = 1e-9


def _hash_bigrams(words: Words) -> np.ndarray:
    """Hash the bigram starting at each word, after normalising spelling variants."""
    hashes = words.hashes.copy()
    for variant, canonical in _SPELLING_HASH_PAIRS:
        hashes[hashes == variant] = canonical
    return hashes * GOLDEN_RATIO_64 + np.roll(hashes, -1)


def _find_candidate_passages(
    words: Words, hits: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the start and exclusive end word indices for each type of passage.

    ``hits`` holds the positions of bigrams that occur in a template.
    """
    data = np.frombuffer(words.data, np.uint8)
    newlines = np.flatnonzero(data == ord("\n"))
    terminators = np.flatnonzero(
        (data == ord(".")) | (data == ord("!")) | (data == ord("?"))
    )
    line_starts = words.starts.searchsorted(newlines)
    sentence_starts = words.starts.searchsorted(
        terminators[data[terminators + 1] == ord(" ")]
    )
    paragraph_starts = line_starts[1:][np.diff(line_starts) == 0]
    for starts in (
        [],
        [paragraph_starts],
        [line_starts],
        [line_starts, sentence_starts],
    ):
        boundaries = distinct(np.concatenate([words.bounds, *starts]))
        yield boundaries[:-1], boundaries[1:]
    is_new_text = np.diff(parent_indices_at(words.bounds, hits), prepend=-1) > 0
    for max_gap in _SPAN_GAPS:
        is_span_start = is_new_text | (np.diff(hits, prepend=0) > max_gap)
        yield hits[is_span_start], hits[np.roll(is_span_start, -1)] + 2


class _TemplateMatcher:
    """Match passages against templates stored as multisets of bigram IDs, in ascending size order."""

    def __init__(self, templates: Sequence[Template], threshold: float):
        words = Words.of(
            [template.text.encode() for template in templates], plain_marks=True
        )
        starts, offsets = words.window_starts(2)
        bigram_ids, bigrams = pd.factorize(_hash_bigrams(words)[starts])
        order = np.argsort(np.diff(offsets), kind="stable")
        self.threshold = threshold
        self.least_ratio = threshold / (2 - threshold) - _EPSILON
        self.bigrams = pd.Index(bigrams)
        self.sizes = np.diff(offsets)[order]
        self.names = [templates[t].license_id for t in order]
        self.bags = [
            Counter(bigram_ids[offsets[t] : offsets[t + 1]].tolist()) for t in order
        ]

    def candidates(self, size: int) -> range:
        """Return indices of templates that pass the length filter for a ``size``-bigram passage."""
        return range(
            *self.sizes.searchsorted([size * self.least_ratio, size / self.least_ratio])
        )

    def best(self, bigram_ids: np.ndarray) -> tuple[float, int, str] | None:
        """Return the best match as (Dice score, shared bigram count, license ID).

        Ties are broken by ascending license ID. Return None if no template meets the threshold.
        """
        counts = Counter(bigram_ids[bigram_ids >= 0].tolist())
        matches = []
        for t in self.candidates(len(bigram_ids)):
            template = self.bags[t]
            overlap = sum(
                min(counts[key], template[key])
                for key in counts.keys() & template.keys()
            )
            dice = 2 * overlap / (len(bigram_ids) + int(self.sizes[t]))
            if dice >= self.threshold - _EPSILON:
                matches.append((dice, overlap, self.names[t]))
        return min(matches, key=lambda match: (-match[0], match[2]), default=None)

    def scan(self, texts: list[bytes]) -> list[list]:
        words = Words.of(texts, plain_marks=True)
        bigram_ids = self.bigrams.get_indexer(_hash_bigrams(words))
        bigram_ids[words.bounds[1:][words.counts > 0] - 1] = -1
        cumulative_hits = sizes_to_offsets(bigram_ids >= 0)
        candidate_spans = set()
        for starts, ends in _find_candidate_passages(
            words, np.flatnonzero(bigram_ids >= 0)
        ):
            sizes = ends - 1 - starts
            n_hits = cumulative_hits[ends - 1] - cumulative_hits[starts]
            is_candidate = (sizes > 0) & (n_hits >= self.least_ratio * sizes)
            candidate_spans.update(
                zip(starts[is_candidate].tolist(), ends[is_candidate].tolist())
            )

        scored_spans = []
        for start, end in candidate_spans:
            if best_match := self.best(bigram_ids[start : end - 1]):
                dice, overlap, license_id = best_match
                scored_spans.append((-overlap * dice, start, end, license_id, dice))
        matches = [[] for _ in texts]
        is_matched = np.zeros(len(words), bool)
        for _, start, end, license_id, dice in sorted(scored_spans):
            if not is_matched[start:end].any():
                is_matched[start:end] = True
                text_idx = parent_indices_at(words.bounds, start)
                span = np.array([words.starts[start], words.ends[end - 1]])
                matches[text_idx].append(
                    (license_id, dice, *words.char_offsets(text_idx, span).tolist())
                )
        top_matches = [
            doc_matches[0] if doc_matches else (None, None) for doc_matches in matches
        ]
        return [
            [match[0] for match in top_matches],
            [match[1] for match in top_matches],
            matches,
        ]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    threshold: float = 0.8,
    keep: Sequence[str] = (ID,),
) -> DataFrame:
    """Return the ``keep`` columns, the top match's ``license_id`` and ``dice``, and all ``matches``.

    Matches do not overlap, and their spans are end-exclusive code point offsets. They are ranked by
    shared bigram count times Dice score, then by position. Templates are broadcast, so their total
    size is limited to ``MAX_TEMPLATE_BYTES``, several times the size of the full SPDX list.
    """
    if sum(len(template.text.encode()) for template in templates) > MAX_TEMPLATE_BYTES:
        raise TooLargeError(
            f"More than {MAX_TEMPLATE_BYTES:,} bytes of licence templates"
        )
    matcher = docs.sparkSession.sparkContext.broadcast(
        _TemplateMatcher(templates, threshold)
    )
    return annotate(
        docs, lambda texts: matcher.value.scan(texts), FINDINGS_SCHEMA, keep
    )
