"""Index arithmetic on NumPy arrays."""

import numpy as np


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each pair of start and length."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.diff(sorted_values, prepend=sorted_values[:1] - 1))


def coverage_mask(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Return a boolean mask of ``size`` positions, true where any range ``[start, start + length)`` covers them."""
    start_counts = np.bincount(np.clip(starts, 0, size), minlength=size + 1)
    end_counts = np.bincount(np.clip(starts + length, 0, size), minlength=size + 1)
    return np.cumsum(start_counts - end_counts)[:size] > 0
