"""Text segmentation at boundaries that no token spans, so that each distinct segment is processed only once."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class Segments(NamedTuple):
    """Dictionary-encoded segments of a batch of texts, in text order."""

    distinct: list[bytes]
    codes: np.ndarray  # index into ``distinct`` for each occurrence
    owners: np.ndarray  # index of the source text for each occurrence
    n_texts: int

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Return the sum for each text, given one value per distinct segment."""
        return np.bincount(self.owners, values[self.codes], self.n_texts).astype(
            values.dtype
        )


def cut(
    texts: Sequence[bytes], find_boundaries: Callable[[np.ndarray], np.ndarray]
) -> Segments:
    """Split texts into segments. ``find_boundaries`` returns a segment-start flag for every byte except the first."""
    data = b"".join(texts)
    text_ends = np.cumsum([len(text) for text in texts], dtype=np.int64)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = find_boundaries(np.frombuffer(data, np.uint8))
    is_boundary[text_ends] = True
    offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ).dictionary_encode()
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(offsets, text_ends), prepend=0)
    )
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
    return Segments(distinct, encoded.indices.to_numpy(), text_indices, len(texts))
