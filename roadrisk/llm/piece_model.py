"""Load a SentencePiece model as the arcs and weights of a segmentation lattice.

In a unigram model, an arc's weight is its piece's log probability. A BPE model has no such weights,
but its output is the only segmentation in which every adjacent pair is unchanged when encoded in
isolation. Giving all other pairs a weight of minus infinity makes that segmentation the best path.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from roadrisk.errors import RoadRiskError
from roadrisk.llm.arrays import sizes_to_offsets, distinct

SPACE_MARK = "▁"
CODE_BITS = 21
# Field and enum numbers of the SentencePiece model format.
_PIECES, _TRAINER, _PIECE_TYPE, _MODEL_TYPE = 1, 2, 3, 3
_NORMAL, _USER_DEFINED, _UNUSED = 1, 4, 5
_UNIGRAM, _BPE = 1, 2
_UNKNOWN_PENALTY = 10.0
_CACHE_SLOTS = 2_097_143


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield protobuf (field number, value) pairs; the processor does not expose the model type."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        start = offset
        while message[offset] & 0x80:
            offset += 1
        offset += 1
        return sum(
            (byte & 0x7F) << 7 * i for i, byte in enumerate(message[start:offset])
        )

    while offset < len(message):
        field, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            offset += size
            yield field, message[offset - size : offset]


class _Merges:
    """BPE merge history per piece: each merge's score and the first and last parts before it."""

    def __init__(self, pieces: dict[str, int], scores: list[float]):
        self._size = len(scores)
        histories = [[(-np.inf, token, token)] for token in range(self._size)]
        merge_scores = {}
        self.reachable = {}
        for piece, token in pieces.items():
            for split in range(1, len(piece)):
                if piece[:split] in pieces and piece[split:] in pieces:
                    merge_scores[
                        pieces[piece[:split]] * self._size + pieces[piece[split:]]
                    ] = scores[token]
            parts, history = list(piece), []
            while candidates := [
                (scores[pieces[a + b]], -i)
                for i, (a, b) in enumerate(pairwise(parts))
                if a + b in pieces
            ]:
                score, neg_index = max(candidates)
                history.append((score, pieces[parts[0]], pieces[parts[-1]]))
                parts[-neg_index] += parts.pop(1 - neg_index)
            if len(parts) == 1:
                self.reachable[piece] = token
                histories[token] = history + histories[token]
        self._story_starts = sizes_to_offsets([len(history) for history in histories])
        steps = zip(*(step for history in histories for step in history))
        self._next_score, self._first_part, self._last_part = map(np.array, steps)
        self._joins = pd.Index(np.array(list(merge_scores), np.int64))
        self._join_scores = np.array([*merge_scores.values(), -np.inf])

    @cached_property
    def _verdicts(self) -> np.ndarray:
        """Direct-mapped cache for ``stay_apart``, with entries packed as ``2 * pair + result``."""
        return np.full(_CACHE_SLOTS, -1)

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE leaves each pair of pieces unmerged."""
        pairs = left.astype(np.int64) * self._size + right
        entries = self._verdicts[pairs % _CACHE_SLOTS]
        cache_misses = np.flatnonzero(entries >> 1 != pairs)
        if len(cache_misses):
            new_pairs = distinct(pairs[cache_misses])
            new_entries = 2 * new_pairs + self._replay(
                *np.divmod(new_pairs, self._size)
            )
            self._verdicts[new_pairs % _CACHE_SLOTS] = new_entries
            entries[cache_misses] = new_entries[
                new_pairs.searchsorted(pairs[cache_misses])
            ]
        return entries & 1 == 1

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay merges by score, leftmost first, and flag pairs with no cross-boundary merge."""
        unmerged = np.ones(len(left), bool)
        active_pairs = np.arange(len(left))
        left = self._story_starts[left]
        right = self._story_starts[right]
        while len(active_pairs):
            left_score = self._next_score[left]
            right_score = self._next_score[right]
            boundary_pairs = (
                self._last_part[left] * self._size + self._first_part[right]
            )
            cross_score = self._join_scores[self._joins.get_indexer(boundary_pairs)]
            merged = (cross_score > left_score) & (cross_score >= right_score)
            unmerged[active_pairs[merged]] = False
            pending = ~merged & (np.maximum(left_score, right_score) > -np.inf)
            left = (left + (left_score >= right_score))[pending]
            right = (right + (left_score < right_score))[pending]
            active_pairs = active_pairs[pending]
        return unmerged


class PieceModel:
    """A SentencePiece vocabulary stored in a trie, with space markers replaced by plain spaces.

    An out-of-vocabulary character gets its own ``unknown`` arc. It is encoded as UTF-8 bytes if
    the model supports byte fallback, and as a single unknown id otherwise.
    """

    def __init__(self, serialized: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=serialized)
        fields = list(_parse_protobuf_fields(serialized))
        types = [
            dict(_parse_protobuf_fields(f)).get(_PIECE_TYPE, _NORMAL)
            for n, f in fields
            if n == _PIECES
        ]
        model_type = dict(_parse_protobuf_fields(dict(fields).get(_TRAINER, b""))).get(
            _MODEL_TYPE, _UNIGRAM
        )
        tokens = range(len(types))
        piece_texts = [
            processor.id_to_piece(token).replace(SPACE_MARK, " ") for token in tokens
        ]
        scores = [processor.get_score(token) for token in tokens]
        self.pieces = {
            piece_texts[token]: token for token in tokens if types[token] == _NORMAL
        }
        is_bpe = model_type == _BPE and set("".join(self.pieces)) <= self.pieces.keys()
        if not (is_bpe or model_type == _UNIGRAM) or {_USER_DEFINED, _UNUSED} & set(
            types
        ):
            raise RoadRiskError(
                "Only unigram and BPE models of ordinary pieces are supported"
            )

        self.unknown = processor.unk_id()
        scores[self.unknown] = (
            min(scores[t] for t in self.pieces.values()) - _UNKNOWN_PENALTY
        )
        self._scores = np.array(scores)
        self._merges = _Merges(self.pieces, scores) if is_bpe else None
        if self._merges:
            self.pieces = self._merges.reachable
        self.lengths = np.array(
            [len(p) if t == _NORMAL else 1 for p, t in zip(piece_texts, types)]
        )
        self.longest = int(self.lengths.max())
        self.prefix = self.normalize(b"a").removesuffix(b"a")

        byte_values = {
            t: int(piece_texts[t][3:5], 16) for t in tokens if processor.is_byte(t)
        }
        self.byte_tokens = np.array(sorted(byte_values, key=byte_values.get), np.int32)
        surfaces = [
            p.encode() if t == _NORMAL else b"" for p, t in zip(piece_texts, types)
        ]
        surfaces[self.unknown] = "�".encode()
        for token, value in byte_values.items():
            surfaces[token] = bytes([value])
        self.surfaces = pa.array(surfaces, pa.large_binary())
        self._build_trie()

    @classmethod
    def load(cls, path: str | Path) -> PieceModel:
        """Load a model file on the driver; executors receive it by broadcast."""
        return cls(Path(path).read_bytes())

    def _build_trie(self) -> None:
        """Build the trie: edge ``i`` leads to node ``i + 1``, with id ``edge_tokens[i]`` or -1."""
        nodes, tokens = {}, []
        self.inner_byte_pairs = np.zeros(1 << 16, bool)
        for piece, token in self.pieces.items():
            node = 0
            for character in piece:
                node = nodes.setdefault(
                    node << CODE_BITS | ord(character), len(nodes) + 1
                )
            tokens.append((node - 1, token))
            self.inner_byte_pairs[[a | b << 8 for a, b in pairwise(piece.encode())]] = (
                True
            )
        # Never split inside a multi-byte character, even if it is out of vocabulary.
        self.inner_byte_pairs[0x80 << 8 : 0xC0 << 8] = True
        self.edges = pd.Index(np.array(list(nodes), np.int64))
        self.edge_tokens = np.full(len(nodes) + 1, -1, np.int32)
        edge, token = zip(*tokens)
        self.edge_tokens[list(edge)] = token

    def normalize(self, text: bytes) -> bytes:
        return (
            self._processor.normalize(text).replace(SPACE_MARK.encode(), b" ")
            if text
            else b""
        )

    def weights(self, prev_tokens: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the weight of each arc, given the previous token."""
        if self._merges is None:
            return self._scores[tokens]
        return np.where(self._merges.stay_apart(prev_tokens, tokens), -1.0, -np.inf)
