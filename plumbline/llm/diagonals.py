"""Find periodic runs (tandem repeats) in an integer sequence, using seed-and-extend along diagonals.

A run of period ``q`` matches itself shifted by ``q`` over all but ``q`` of its items. That overlap is a match on
diagonal ``q`` of the sequence's self-alignment, and is at least ``RunCriteria.overlap(q)`` long. Every run therefore
contains two occurrences of an n-gram of that size, ``q`` apart. These *seeds* are extended along their diagonal, and
the covered extent of each diagonal is tracked so that later seeds of the same run are skipped.

Pairing all occurrences of the shortest n-gram would be quadratic for a text that repeats a single word. Instead,
periods are processed in bands. Each band uses the longest n-gram guaranteed by its smallest period, and includes no
period longer than that n-gram. An n-gram that spans a full period cannot recur less than one period later, so only
consecutive occurrences need to be paired. Their distance is also the smallest period of the run they extend to.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class PeriodicRun(NamedTuple):
    start: int
    length: int
    period: int


@dataclass(frozen=True)
class RunCriteria:
    """Thresholds for a run: at least ``min_length`` items and at least ``min_repeats`` full periods."""

    min_length: int = 6
    min_repeats: int = 4

    def __post_init__(self) -> None:
        if self.min_repeats < 2:
            raise ValueError("a run needs at least two periods")

    def overlap(self, period: int) -> int:
        """Return the minimum self-overlap, in items, of a run with this period or any longer one."""
        return min(
            self._shortest(q) - q
            for q in range(period, max(period, self.min_length) + 1)
        )

    def admits(self, run: PeriodicRun) -> bool:
        return run.length >= self._shortest(run.period)

    def _shortest(self, period: int) -> int:
        return max(self.min_length, self.min_repeats * period)


class _RepeatedNgramIndex:
    """The positions of all n-grams of length ``size`` that occur more than once, sorted by n-gram and then position.

    N-grams get exact ids rather than hashes: each id is derived from those of the two shorter n-grams that cover it.
    """

    def __init__(self, items: np.ndarray):
        self.size, self._total = 1, len(items)
        self._keep_repeated(np.arange(len(items)), items)

    def _keep_repeated(self, places: np.ndarray, keys: np.ndarray) -> None:
        order = np.argsort(keys, kind="stable")
        places, keys = places[order], keys[order]
        is_first = np.diff(keys, prepend=-1) != 0
        is_repeated = ~(is_first & np.roll(is_first, -1))
        self.places, self._names = places[is_repeated], np.cumsum(is_first)[is_repeated]

    def grow_to(self, size: int) -> None:
        while self.size < size:
            step = min(self.size, size - self.size)
            ngram_ids = np.zeros(self._total + step, np.int32)
            ngram_ids[self.places] = self._names
            suffix_ids = ngram_ids[self.places + step]
            self._keep_repeated(
                self.places[suffix_ids > 0],
                (self._names << 32 | suffix_ids)[suffix_ids > 0],
            )
            self.size += step

    def neighbours(self, min_lag: int) -> Iterator[tuple[int, int]]:
        """Return sorted (position, lag) pairs for n-grams that next occur ``min_lag`` to ``size`` positions later."""
        lags = np.diff(self.places)
        seed_indices = np.flatnonzero(
            (np.diff(self._names) == 0) & (lags >= min_lag) & (lags <= self.size)
        )
        seed_indices = seed_indices[np.argsort(self.places[seed_indices])]
        return zip(
            memoryview(self.places[seed_indices]), memoryview(lags[seed_indices])
        )


def find_runs(
    items: np.ndarray, shape: RunCriteria = RunCriteria()
) -> list[PeriodicRun]:
    """Return all maximal runs in non-negative ``items``, each with its smallest period, sorted by start and period."""
    ngram_index = _RepeatedNgramIndex(items)
    runs = []
    min_period = 1
    match_end_by_lag: dict[int, int] = {}
    while len(ngram_index.places):
        ngram_index.grow_to(shape.overlap(min_period))
        for position, lag in ngram_index.neighbours(min_period):
            if position >= match_end_by_lag.get(lag, 0):
                # Seeds are sorted, so a run's first seed is at its start and only needs extending to the right.
                match_end_by_lag[lag] = _first_mismatch(
                    items, position + ngram_index.size, lag
                )
                runs.append(
                    PeriodicRun(position, match_end_by_lag[lag] + lag - position, lag)
                )
        min_period = ngram_index.size + 1
    return sorted(filter(shape.admits, runs), key=lambda run: (run.start, run.period))


def _first_mismatch(items: np.ndarray, place: int, lag: int) -> int:
    """Return the first index ``i >= place`` where ``items[i + lag]`` differs from ``items[i]`` or is out of bounds."""
    stride, limit = 64, len(items) - lag
    while place < limit:
        stop = min(place + stride, limit)
        mismatches = items[place:stop] != items[place + lag : stop + lag]
        if mismatches[offset := int(mismatches.argmax())]:
            return place + offset
        place, stride = stop, 4 * stride
    return limit
