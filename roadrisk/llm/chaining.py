"""Seed-and-extend text alignment: chain seed matches, then align words along each chain."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import pairwise, product
from operator import add
from typing import NamedTuple

# A seed match, as (word position in the text, word position in the source).
Anchor = tuple[int, int]
_NO_PREDECESSOR = (float("-inf"), -1)
_STRIDE = 12
# Repetitive texts compare the same few span pairs many times, so edit distances are cached.
_PAIR_CACHE_SIZE = 256


class Alignment(NamedTuple):
    """Half-open word spans in a text and its source, with the number of word edits between them."""

    first: int
    end: int
    source_first: int
    source_end: int
    edits: int

    @property
    def identity(self) -> float:
        return 1 - self.edits / max(
            self.end - self.first, self.source_end - self.source_first, 1
        )


class _MaxFenwickTree:
    """A Fenwick tree for prefix-maximum queries over (value, item) pairs."""

    def __init__(self, size: int):
        self._tree = [_NO_PREDECESSOR] * (size + 1)

    def offer(self, index: int, entry: tuple[float, int]) -> None:
        tree, index = self._tree, index + 1
        while index < len(tree) and entry > tree[index]:
            tree[index] = entry
            index += index & -index

    def best_before(self, index: int) -> tuple[float, int]:
        tree, best = self._tree, _NO_PREDECESSOR
        while index:
            if tree[index] > best:
                best = tree[index]
            index &= index - 1
        return best


def chain_anchors(
    anchors: Sequence[Anchor], reward: float, gap_cost: float
) -> list[list[Anchor]]:
    """Partition anchors into colinear chains, with the highest-scoring chain first.

    A chain scores ``reward`` per anchor, minus ``gap_cost`` per word advanced in either text. The
    gap cost separates into per-anchor terms, so the best predecessor is a prefix maximum.
    """
    if len(anchors) == 1:
        return [list(anchors)]
    anchors = sorted(anchors, key=lambda anchor: (anchor[0], -anchor[1]))
    rank = {
        pos: i
        for i, pos in enumerate(sorted({source_pos for _, source_pos in anchors}))
    }
    tree = _MaxFenwickTree(len(rank))
    scores = []
    predecessors = []
    for index, (text_pos, source_pos) in enumerate(anchors):
        position_cost = gap_cost * (text_pos + source_pos)
        prefix_max, predecessor = tree.best_before(rank[source_pos])
        scores.append(reward + max(prefix_max - position_cost, 0))
        predecessors.append(predecessor if prefix_max > position_cost else -1)
        tree.offer(rank[source_pos], (scores[-1] + position_cost, index))

    chains, used = [], [False] * len(anchors)
    for index in sorted(range(len(anchors)), key=scores.__getitem__, reverse=True):
        chain = []
        while index >= 0 and not used[index]:
            used[index] = True
            chain.append(anchors[index])
            index = predecessors[index]
        if chain:
            chains.append(chain[::-1])
    return chains


def _common_prefix_length(
    text: Sequence[int], source: Sequence[int], i: int, j: int
) -> int:
    """Return the length of the common prefix of ``text[i:]`` and ``source[j:]``."""
    start = i
    while (
        len(chunk := text[i : i + _STRIDE]) == _STRIDE
        and chunk == source[j : j + _STRIDE]
    ):
        i, j = i + _STRIDE, j + _STRIDE
    for word, source_word in zip(chunk, source[j : j + _STRIDE]):
        if word != source_word:
            break
        i += 1
    return i - start


def _extend_xdrop(
    text: Sequence[int], source: Sequence[int], i: int, j: int, penalty: float
) -> tuple[int, ...]:
    """Run greedy X-drop extension from ``(i, j)`` and return (text length, source length, edits).

    The score is the length minus ``penalty`` per edit. Each iteration allows one more edit and
    keeps the diagonals within two edits of the best score so far. Edits are attempted only if the
    words just after the exact match share a bigram.
    """
    prefix_len = _common_prefix_length(text, source, i, j)
    next_bigrams = set(pairwise(text[i + prefix_len : i + prefix_len + _STRIDE]))
    if next_bigrams.isdisjoint(
        pairwise(source[j + prefix_len : j + prefix_len + _STRIDE])
    ):
        return prefix_len, prefix_len, 0
    max_x, max_y = len(text) - i, len(source) - j
    wavefront = {0: prefix_len}
    edits = 0
    best = (0, 0, 0)
    best_score = 0.0
    while wavefront:
        next_wavefront = {}
        for diag, x in wavefront.items():
            y = x - diag
            if x > max_x or y > max_y:
                continue
            if x < max_x and y < max_y and text[i + x] == source[j + y]:
                x += _common_prefix_length(text, source, i + x, j + y)
                y = x - diag
            score = (x + y) / 2 - penalty * edits
            if score > best_score:
                best, best_score = (x, y, edits), score
            if score >= best_score - 2 * penalty:
                for next_diag, next_x in (
                    (diag, x + 1),
                    (diag + 1, x + 1),
                    (diag - 1, x),
                ):
                    if next_wavefront.get(next_diag, -1) < next_x:
                        next_wavefront[next_diag] = next_x
        wavefront, edits = next_wavefront, edits + 1
    return best


def align(
    text: Sequence[int],
    source: Sequence[int],
    chain: Iterable[Anchor],
    min_identity: float,
    max_gap: int,
) -> Iterator[Alignment]:
    """Yield local alignments along a chain with an identity of at least ``min_identity``.

    Each uncovered anchor is extended in both directions. Adjacent alignments are merged across up
    to ``max_gap`` words, all counted as edits, if the result still meets ``min_identity``. In
    periodic text, a covered anchor's exact match can extend beyond the current alignment, in which
    case it is also yielded.
    """
    penalty = 1 / max(1 - min_identity, 1e-9)
    current = None
    reversed_texts = (text[::-1], source[::-1])
    checked_until = {}
    for pos, source_pos in chain:
        if pos < checked_until.get(pos - source_pos, 0):
            continue
        reversed_pos = len(text) - pos, len(source) - source_pos
        if current and pos < current.end:
            left = _common_prefix_length(*reversed_texts, *reversed_pos)
            right = _common_prefix_length(text, source, pos, source_pos)
            checked_until[pos - source_pos] = pos + right
            if pos - left < current.first or pos + right > current.end:
                yield Alignment(
                    pos - left, pos + right, source_pos - left, source_pos + right, 0
                )
            continue
        left, source_left, left_edits = _extend_xdrop(
            *reversed_texts, *reversed_pos, penalty
        )
        right, source_right, right_edits = _extend_xdrop(
            text, source, pos, source_pos, penalty
        )
        edits = left_edits + right_edits
        block = Alignment(
            pos - left,
            pos + right,
            source_pos - source_left,
            source_pos + source_right,
            edits,
        )
        if current:
            gaps = block.first - current.end, block.source_first - current.source_end
            gap_edits = max(gaps) - min(*gaps, 0)
            edits += current.edits + gap_edits
            merged = current._replace(
                end=block.end, source_end=block.source_end, edits=edits
            )
            is_adjacent = (
                block.first > current.first and max(gap_edits, -min(gaps)) <= max_gap
            )
            if is_adjacent and merged.identity >= min_identity:
                block = merged
            else:
                yield current
        current = block
    if current:
        yield current


def _myers_bit_vectors(
    text: Sequence[int], source: Sequence[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield Myers' bit vectors for each word of ``text``: the matching positions in ``source``,
    and the positions where the prefix edit distance increases (VP) and decreases (VN).
    """
    match_masks: dict[int, int] = {}
    for pos, word in enumerate(source):
        match_masks[word] = match_masks.get(word, 0) | 1 << pos
    full_mask = (1 << len(source)) - 1
    vp, vn = full_mask, 0
    for word in text:
        match_mask = match_masks.get(word, 0)
        d0 = ((match_mask & vp) + vp) ^ vp | match_mask | vn
        hp = (vn | ~(d0 | vp)) << 1 | 1
        vp = ((vp & d0) << 1 | ~(d0 | hp)) & full_mask
        vn = hp & d0 & full_mask
        yield match_mask, vp, vn


@lru_cache(maxsize=_PAIR_CACHE_SIZE)
def _edit_distance(text: tuple[int, ...], source: tuple[int, ...]) -> int:
    [(_, vp, vn)] = deque(_myers_bit_vectors(text, source), 1)
    return len(text) + vp.bit_count() - vn.bit_count()


def align_global(
    text: Sequence[int], source: Sequence[int], spans: Sequence[int]
) -> Alignment:
    """Return the optimal global alignment of a ``text`` span with a ``source`` span."""
    start, end, source_start, source_end = spans
    text_words = tuple(text[start:end])
    source_words = tuple(source[source_start:source_end])
    return Alignment(
        *spans,
        0 if text_words == source_words else _edit_distance(text_words, source_words),
    )


def _extension_endpoints(
    text: Sequence[int], source: Sequence[int], max_edits: float
) -> list[tuple[int, ...]]:
    """Return (text length, source length, edits) for each extension ending in a word match."""
    endpoints = [(0, 0, 0)]
    for x, (match_mask, vp, vn) in enumerate(_myers_bit_vectors(text, source), 1):
        while y := match_mask.bit_length():
            prefix_mask = (1 << y) - 1
            edits = x + (vp & prefix_mask).bit_count() - (vn & prefix_mask).bit_count()
            if edits <= max_edits:
                endpoints.append((x, y, edits))
            match_mask &= prefix_mask >> 1
    return endpoints


def _extension_limits(
    text: Sequence[int], source: Sequence[int], max_misses: int
) -> list[int]:
    """Return the longest prefix lengths allowing 0 to ``max_misses`` words not in ``source``."""
    source_words = set(source)
    miss_positions = [pos for pos, word in enumerate(text) if word not in source_words]
    return (miss_positions + [len(text)] * (max_misses + 1))[: max_misses + 1]


def extend_alignment(
    text: Sequence[int],
    source: Sequence[int],
    core: Alignment,
    length_range: range,
    min_identity: float,
) -> Iterator[Alignment]:
    """Yield extensions of ``core`` with a word count in ``length_range`` and matching end words."""
    start, end, source_start, source_end, edits = core
    edit_budget = length_range.stop * (1 - min_identity) - edits
    left_flanks, right_flanks = [], []
    for words, low, high in (text, start, end), (source, source_start, source_end):
        max_extension = max(length_range.stop - (high - low), 0)
        left_flanks.append(words[max(low - max_extension, 0) : low][::-1])
        right_flanks.append(words[high : high + max_extension])
    # A word missing from the source costs an edit in any alignment, which prunes most cores.
    left_limits, right_limits = (
        _extension_limits(*flanks, int(length_range.stop * (1 - min_identity)))
        for flanks in (left_flanks, right_flanks)
    )
    if (
        end - start + max(map(add, left_limits, reversed(right_limits)))
        < length_range.start
    ):
        return
    for left, right in product(
        _extension_endpoints(*left_flanks, edit_budget),
        _extension_endpoints(*right_flanks, edit_budget),
    ):
        if left[0] + end - start + right[0] in length_range:
            spans = (
                start - left[0],
                end + right[0],
                source_start - left[1],
                source_end + right[1],
            )
            extended = Alignment(*spans, left[2] + edits + right[2])
            if extended.identity >= min_identity:
                yield extended


def merge_overlaps(
    text: Sequence[int],
    source: Sequence[int],
    alignments: list[Alignment],
    min_identity: float,
) -> Iterator[Alignment]:
    """Merge sorted alignments that overlap in both texts, if the result meets ``min_identity``."""
    groups: list[list[Alignment]] = []
    for prev, current in pairwise([None, *alignments]):
        overlaps_source = (
            prev and prev.source_first <= current.source_first <= prev.source_end
        )
        if overlaps_source and current.first <= prev.end:
            groups[-1].append(current)
        else:
            groups.append([current])
    for group in groups:
        spans = (
            group[0].first,
            group[-1].end,
            group[0].source_first,
            group[-1].source_end,
        )
        merged = align_global(text, source, spans)
        yield from [merged] if merged.identity >= min_identity else group
