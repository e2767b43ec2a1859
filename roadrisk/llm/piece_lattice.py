"""Batched Viterbi decoding of segmentation lattices, and max-plus scans across text chunks."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadrisk.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    concat_ranges,
    slice_by_size,
)
from roadrisk.llm.piece_model import CODE_BITS, PieceModel

_LATTICE_CHARS = 1 << 16
# Separator: a Unicode noncharacter that appears in no piece, so no arc can span it.
_BARRIER = "\U0010ffff"

# A sparse max-plus matrix: the best score from an entry state to an exit state.
Matrix = dict[tuple[int, int], float]


class _Lattice:
    """Vectorised Viterbi forward pass over short texts. Node ``starts[t] + i`` precedes character
    ``i`` of text ``t``; ``best`` holds its best path score and ``last`` that path's final token.
    """

    def __init__(
        self, model: PieceModel, texts: Sequence[str], prev_tokens: Sequence[int] | int
    ):
        self.model = model
        joined = _BARRIER.join([*texts, ""]).encode("utf-32-le")
        self.codes = np.frombuffer(joined, "<u4").astype(np.int64)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.starts = sizes_to_offsets(sizes + 1)[:-1]
        self.ends = self.starts + sizes
        self.best = np.full(len(self.codes), -np.inf)
        self.last = np.full(len(self.codes), model.unknown, np.int32)
        self.best[self.starts], self.last[self.starts] = 0.0, prev_tokens

        sources, targets, tokens = self._arcs(concat_ranges(self.starts, sizes))
        positions = concat_ranges(np.zeros_like(sizes), sizes + 1)
        positions = positions.astype(np.min_scalar_type(sizes.max(initial=0)))[targets]
        order = np.argsort(positions, kind="stable")
        sources = sources[order]
        targets = targets[order]
        tokens = tokens[order]
        for start, end in pairwise(
            sizes_to_offsets(np.bincount(positions)[1:]).tolist()
        ):
            source = sources[start:end]
            target = targets[start:end]
            token = tokens[start:end]
            scores = self.best[source] + model.weights(self.last[source], token)
            np.maximum.at(self.best, target, scores)
            # Arcs are ordered by length, so on a tie the longest arc is written last.
            best_arcs = np.flatnonzero(scores == self.best[target])
            self.last[target[best_arcs]] = token[best_arcs]

    def _arcs(self, sources: np.ndarray) -> Iterable[np.ndarray]:
        """Return arc sources, targets and tokens by traversing the trie from every position."""
        model = self.model
        nodes = np.zeros_like(sources)
        arcs = []
        for depth in range(model.longest):
            edges = model.edges.get_indexer(
                nodes << CODE_BITS | self.codes[sources + depth]
            )
            tokens = model.edge_tokens[edges]
            if depth == 0:
                tokens[tokens < 0] = model.unknown
            matched = np.flatnonzero(tokens >= 0)
            active = np.flatnonzero(edges >= 0)
            arcs.append(
                (sources[matched], sources[matched] + (depth + 1), tokens[matched])
            )
            sources = sources[active]
            nodes = edges[active] + 1
        return map(np.concatenate, zip(*arcs))

    def backtrace(self) -> pa.ListArray:
        """Return the token ids on each text's best path."""
        model = self.model
        on_path = np.zeros(len(self.codes), bool)
        nodes, starts = self.ends, self.starts
        while len(nodes):
            nodes, starts = nodes[nodes > starts], starts[nodes > starts]
            on_path[nodes] = True
            nodes = nodes - model.lengths[self.last[nodes]]
        nodes = np.flatnonzero(on_path)
        tokens = self.last[nodes]
        if len(model.byte_tokens):
            is_unknown = tokens == model.unknown
            widths = np.ones_like(nodes)
            codes = self.codes[nodes[is_unknown] - 1]
            widths[is_unknown] += np.searchsorted(
                [0x80, 0x800, 0x10000], codes, "right"
            )
            utf8_bytes = codes.astype("<u4").tobytes().decode("utf-32-le").encode()
            nodes = np.repeat(nodes, widths)
            tokens = np.repeat(tokens, widths)
            tokens[tokens == model.unknown] = model.byte_tokens[
                np.frombuffer(utf8_bytes, np.uint8)
            ]
        return to_list_array(
            np.append(nodes.searchsorted(self.starts), len(nodes)), tokens
        )


def _split_point_mask(model: PieceModel, data: bytes) -> np.ndarray:
    """Return a mask of the byte offsets that no piece can span, including both ends."""
    is_split = np.ones(len(data) + 1, bool)
    if len(data) > 1:
        pairs = np.ndarray((len(data) - 1,), "<u2", data, strides=(1,))
        is_split[1:-1] = ~model.inner_byte_pairs[pairs]
    return is_split


def best_paths(model: PieceModel, texts: Sequence[bytes]) -> pa.ListArray:
    """Encode normalised texts as token ids.

    All paths pass through the offsets that no piece can span, so the lattice splits there into
    independent segments, mostly words. Segments are deduplicated so that each is encoded once.
    """
    data = b"".join(texts)
    text_offsets = sizes_to_offsets([len(text) for text in texts])
    is_split = _split_point_mask(model, data)
    is_split[text_offsets] = True
    splits = np.flatnonzero(is_split)
    buffers = [None, pa.py_buffer(splits), pa.py_buffer(data)]
    segments = pa.Array.from_buffers(
        pa.large_string(), len(splits) - 1, buffers
    ).dictionary_encode()
    unique_segments = segments.dictionary
    encoded = [
        _Lattice(
            model, unique_segments[batch].to_numpy(zero_copy_only=False), model.unknown
        ).backtrace()
        for batch in slice_by_size(
            pc.binary_length(unique_segments).to_numpy(), _LATTICE_CHARS
        )
    ]
    paths = (
        pa.chunked_array(encoded, pa.list_(pa.int32()))
        .combine_chunks()
        .take(segments.indices)
    )
    return to_list_array(
        paths.offsets.to_numpy()[splits.searchsorted(text_offsets)], paths.values
    )


def decode_ids(model: PieceModel, ids: pa.ListArray) -> list[bytes]:
    """Decode lists of token ids to bytes. Out-of-range ids are treated as unknown."""
    tokens = ids.flatten().fill_null(-1).to_numpy()
    tokens = np.where(
        (tokens >= 0) & (tokens < len(model.surfaces)), tokens, model.unknown
    )
    offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
    pieces = to_list_array(offsets, model.surfaces.take(tokens))
    texts = pc.binary_join(pieces, pa.scalar(b"", pa.large_binary())).to_pylist()
    return [text.removeprefix(model.prefix) for text in texts]


def overhang(model: PieceModel, state: int) -> int:
    """Return how many characters a state's token extends past the chunk boundary. A boundary
    state packs this count together with the token covering the last character before the boundary.
    """
    return state % model.longest


def _entry_states(model: PieceModel, before: str, after: str) -> list[tuple[int, int]]:
    states = [
        (model.pieces[piece], n_after)
        for n_before in range(1, len(before) + 1)
        for n_after in range(min(len(after), model.longest - n_before) + 1)
        if (piece := before[-n_before:] + after[:n_after]) in model.pieces
    ]
    return states if before[-1:] in model.pieces else [*states, (model.unknown, 0)]


def _trim_chunk_interior(model: PieceModel, body: str) -> str:
    """Drop the text between the outermost split points; it adds the same score to every path."""
    data = body.encode()
    splits = np.flatnonzero(_split_point_mask(model, data))[1:-1]
    return (
        f"{data[: splits[0]].decode()}{_BARRIER}{data[splits[-1] :].decode()}"
        if len(splits)
        else body
    )


def transfer_matrices(
    model: PieceModel, chunks: Sequence[tuple[str, str, str]]
) -> list[Matrix]:
    """Compute each (before, body, after) chunk's transfer matrix, up to an additive constant."""
    chunks = [
        (before, _trim_chunk_interior(model, body), after)
        for before, body, after in chunks
    ]
    matrices: dict[tuple, Matrix] = {chunk: {} for chunk in chunks}
    entries = [
        (chunk, token, entry_overhang)
        for chunk in matrices
        for token, entry_overhang in _entry_states(model, chunk[0], chunk[1] + chunk[2])
    ]
    for batch in slice_by_size(
        [len(chunk[1]) + model.longest for chunk, _, _ in entries], _LATTICE_CHARS
    ):
        texts = [
            (body + after)[entry_overhang:]
            for (_, body, after), _, entry_overhang in entries[batch]
        ]
        lattice = _Lattice(model, texts, [token for _, token, _ in entries[batch]])
        for (chunk, token, entry_overhang), end in zip(
            entries[batch], lattice.ends.tolist()
        ):
            for exit_overhang, node in enumerate(range(end - len(chunk[2]), end + 1)):
                last_token = int(lattice.last[node])
                score = float(lattice.best[node])
                if score > -np.inf and model.lengths[last_token] > exit_overhang:
                    states = (
                        token * model.longest + entry_overhang,
                        last_token * model.longest + exit_overhang,
                    )
                    matrices[chunk][states] = score
    return [matrices[chunk] for chunk in chunks]


def max_plus_product(left: Matrix, right: Matrix) -> Matrix:
    """Return the max-plus product of two matrices. The operation is associative."""
    right_rows = defaultdict(list)
    for (middle, end), score in right.items():
        right_rows[middle].append((end, score))
    product: Matrix = {}
    for (start, middle), left_score in left.items():
        for end, right_score in right_rows[middle]:
            product[start, end] = max(
                left_score + right_score, product.get((start, end), -np.inf)
            )
    return product


def find_boundary_states(matrices: Sequence[Matrix]) -> list[tuple[int, int]]:
    """Return each chunk's entry and exit state on the best path through all chunks.

    Uses a tree scan: the up-sweep multiplies adjacent matrices until one remains, and the
    down-sweep recovers the state connecting the two halves of each product.
    """
    if len(matrices) == 1:
        return [max(sorted(matrices[0]), key=matrices[0].get)]
    pairs = list(zip(matrices[0::2], matrices[1::2]))
    parent_states = find_boundary_states(
        [max_plus_product(*pair) for pair in pairs] + list(matrices[2 * len(pairs) :])
    )
    states = []
    for (left, right), (start, end) in zip(pairs, parent_states):
        candidates = sorted(
            state for entry, state in left if entry == start and (state, end) in right
        )
        middle = candidates[
            np.argmax([left[start, state] + right[state, end] for state in candidates])
        ]
        states += [(start, middle), (middle, end)]
    return states + parent_states[len(pairs) :]
