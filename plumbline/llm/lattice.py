"""Vectorized forward and backward algorithms for summing over all segmentations of texts into vocabulary pieces."""

from collections.abc import Iterable, Sequence

import numpy as np

from plumbline.llm.ranges import find_run_starts

# This many piece probabilities can be multiplied without underflowing a double.
_STEPS_PER_MATRIX = 16
# Approximate number of matrix entries per chunk when streaming a long segment.
_SLAB_CELLS = 1 << 20


class PieceTrie:
    """Trie for matching vocabulary pieces in bytes. Every single byte is also a piece, so any text can be segmented."""

    def __init__(self, pieces: Iterable[bytes]):
        self.pieces = sorted({*pieces, *(bytes([byte]) for byte in range(256))})
        prefixes = {
            piece[:end] for piece in self.pieces for end in range(len(piece) + 1)
        }
        nodes = {
            prefix: node
            for node, prefix in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))
        }
        # This node order keeps the (parent, byte) transition keys sorted, and transition n leads to node n + 1.
        # A final sentinel keeps binary searches in bounds.
        self._steps = np.array(
            [nodes[prefix[:-1]] << 8 | prefix[-1] for prefix in nodes if prefix]
            + [len(nodes) << 8]
        )
        self._piece_of = np.full(len(nodes), -1, np.int32)
        self._piece_of[[nodes[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )

    def matches(self, data: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start, end and piece id of each match in ``data`` that ends at or before ``limits[start]``."""
        results = []
        starts = np.arange(len(data), dtype=np.int32)
        nodes, length = data.astype(np.int64) + 1, 1
        while len(starts):
            piece_ids = self._piece_of[nodes]
            match_starts = starts[piece_ids >= 0]
            results.append(
                (match_starts, match_starts + length, piece_ids[piece_ids >= 0])
            )
            in_bounds = starts + length < limits[starts]
            starts = starts[in_bounds]
            transition_keys = nodes[in_bounds] << 8 | data[starts + length]
            indices = np.searchsorted(self._steps, transition_keys)
            has_child = self._steps[indices] == transition_keys
            starts = starts[has_child]
            nodes = indices[has_child] + 1
            length = length + 1
        return tuple(map(np.concatenate, zip(*results)))


class Lattice:
    """Segmentation lattice for one or more non-empty segments. Nodes are byte boundaries and edges are pieces."""

    def __init__(self, trie: PieceTrie, segments: Sequence[bytes]):
        lengths = np.array([len(segment) for segment in segments])
        ends = np.cumsum(lengths)
        segment_ids = np.repeat(np.arange(len(segments), dtype=np.int32), lengths)
        starts, stops, self.pieces = trie.matches(
            np.frombuffer(b"".join(segments), np.uint8), ends[segment_ids]
        )
        self.segments = segment_ids[starts]
        self._tails, self._heads = starts + self.segments, stops + self.segments
        self._lasts = ends + np.arange(len(segments))
        self._firsts = self._lasts - lengths

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each segment's log-likelihood under each model, given one row per piece and one column per model."""
        return self._sweep(
            self._firsts, self._tails, self._heads, log_probabilities, self.pieces
        )[self._lasts]

    def edge_shares(self, edge_log_probabilities: np.ndarray) -> np.ndarray:
        """Return each edge's posterior: the fraction of its segment's probability on paths through that edge."""
        log_weights = edge_log_probabilities[:, None]
        weight_rows = np.arange(len(self.pieces))
        forward = self._sweep(
            self._firsts, self._tails, self._heads, log_weights, weight_rows
        )[:, 0]
        backward = self._sweep(
            self._lasts, self._heads, self._tails, log_weights, weight_rows
        )[:, 0]
        log_joint = (
            forward[self._tails] + edge_log_probabilities + backward[self._heads]
        )
        return np.exp(log_joint - forward[self._lasts][self.segments])

    def _sweep(
        self,
        origins: np.ndarray,
        tails: np.ndarray,
        heads: np.ndarray,
        log_weights: np.ndarray,
        weight_rows: np.ndarray,
    ) -> np.ndarray:
        """Return, for each node, the log of the total weight of all paths from its segment's origin.

        ``weight_rows`` maps edges to rows of ``log_weights``. Nodes at the same distance from their origins are
        processed together.
        """
        n_nodes = self._lasts[-1] + 1
        distances = np.abs(heads - origins[self.segments])
        order = np.argsort(distances * n_nodes + heads, kind="stable")
        tails = tails[order]
        heads = heads[order]
        weight_rows = weight_rows[order]
        node_starts = find_run_starts(heads)
        node_offsets = [
            *find_run_starts(distances[order[node_starts]]).tolist(),
            len(node_starts),
        ]
        edge_offsets = [*node_starts[node_offsets[:-1]].tolist(), len(heads)]
        log_totals = np.zeros((n_nodes, log_weights.shape[1]))
        for node_start, node_stop, edge_start, edge_stop in zip(
            node_offsets, node_offsets[1:], edge_offsets, edge_offsets[1:]
        ):
            incoming = log_totals.take(
                tails[edge_start:edge_stop], axis=0
            ) + log_weights.take(weight_rows[edge_start:edge_stop], axis=0)
            first_edges = node_starts[node_start:node_stop]
            log_totals[heads[first_edges]] = np.logaddexp.reduceat(
                incoming, first_edges - edge_start
            )
        return log_totals


def streaming_log_likelihoods(
    trie: PieceTrie, segment: bytes, log_probabilities: np.ndarray
) -> np.ndarray:
    """Compute ``Lattice.log_likelihoods`` for one segment, using memory independent of the segment's length.

    The forward algorithm only needs a sliding window of forward probabilities as wide as the longest piece, and each
    block of bytes maps that window linearly to the next. The transfer matrices of many blocks are computed in one
    vectorized pass and then multiplied.
    """
    data = np.frombuffer(segment, np.uint8)
    overlap = max(map(len, trie.pieces)) - 1

    def find_edges(offset: int, chunk_size: int) -> tuple[np.ndarray, ...]:
        """Return the last byte position (relative to ``offset``), length and id of each piece ending in a chunk."""
        lookback = min(offset, overlap)
        chunk = data[offset - lookback : offset + chunk_size]
        starts, ends, piece_ids = trie.matches(chunk, np.full(len(chunk), len(chunk)))
        return (
            (ends - lookback - 1)[ends > lookback],
            (ends - starts)[ends > lookback],
            piece_ids[ends > lookback],
        )

    window_size = max(
        find_edges(offset, 1 << 16)[1].max() for offset in range(0, len(data), 1 << 16)
    )
    n_models = log_probabilities.shape[1]
    chunk_size = _STEPS_PER_MATRIX * max(
        1, _SLAB_CELLS // (n_models * window_size * (window_size + _STEPS_PER_MATRIX))
    )
    forward = np.zeros((n_models, window_size, 1))
    log_scales = np.zeros(n_models)
    forward[:, -1] = 1
    for offset in range(0, len(data), chunk_size):
        last_positions, lengths, piece_ids = find_edges(offset, chunk_size)
        n_bytes = min(chunk_size, len(data) - offset)
        weights = np.zeros(
            (n_bytes + -n_bytes % _STEPS_PER_MATRIX, n_models, window_size)
        )
        weights[last_positions, :, window_size - lengths] = np.exp(
            log_probabilities[piece_ids].astype(float)
        )
        # Padding nodes past the end of the data copy the previous node's forward probability.
        weights[n_bytes:, :, -1] = 1
        matrix, log_scale = _scaled_matrix_product(
            _transfer_matrices(
                weights.reshape(-1, _STEPS_PER_MATRIX, n_models, 1, window_size)
            )
        )
        forward = matrix @ forward
        log_scales += log_scale + np.log(forward[:, -1, 0])
        forward /= forward[:, -1:].copy()
    return log_scales


def _transfer_matrices(weights: np.ndarray) -> np.ndarray:
    """Return, per block and model, the matrix that advances the window of forward probabilities across the block."""
    n_blocks, n_steps, n_models, _, window_size = weights.shape
    coefficients = np.empty((n_blocks, n_models, window_size + n_steps, window_size))
    coefficients[:, :, :window_size] = np.eye(window_size)
    for step in range(n_steps):
        coefficients[:, :, window_size + step] = (
            weights[:, step] @ coefficients[:, :, step : window_size + step]
        )[:, :, 0]
    return coefficients[:, :, n_steps:]


def _scaled_matrix_product(matrices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compose the matrices in order and return, per model, the rescaled product and the log of its scale factor."""
    log_scale = 0
    while True:
        scales = matrices.max(axis=(2, 3), keepdims=True)
        matrices = matrices / scales
        log_scale = log_scale + np.log(scales).sum(axis=0).ravel()
        if len(matrices) == 1:
            return matrices[0], log_scale
        n_paired = len(matrices) // 2 * 2
        matrices = np.concatenate(
            [matrices[1:n_paired:2] @ matrices[:n_paired:2], matrices[n_paired:]]
        )
