"""Top-k retrieval for one query: term-at-a-time for short posting lists, document-at-a-time for long ones.

Short lists are cheap to sum into one accumulator per document. The sums are then treated as a single posting list,
whose upper bound is their true maximum rather than the sum of per-list maxima. The merged list and the long lists are
traversed with MaxScore (Turtle and Flood, 1995): lists whose combined upper bounds are below the threshold are
non-essential. They generate no candidates and are only probed for candidates from the essential lists.
"""

import heapq
from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np

_END_OF_POSTINGS = np.iinfo(np.int32).max


class Postings(NamedTuple):
    """A term's posting list: document IDs in ascending order and the term's score contribution to each."""

    documents: np.ndarray
    gains: np.ndarray


class _PostingsCursor:
    """A forward-only cursor over a posting list. ``bound`` is the list's maximum score contribution."""

    __slots__ = ("bound", "document", "_documents", "_gains", "_place")

    def __init__(self, postings: Postings):
        self._documents = memoryview(np.append(postings.documents, _END_OF_POSTINGS))
        self._gains = memoryview(postings.gains)
        self.bound, self.document, self._place = (
            int(postings.gains.max()),
            self._documents[0],
            0,
        )

    def take(self, doc_id: int) -> int:
        """Advance past ``doc_id`` and return its score contribution, or 0 if it is not in the list."""
        if self.document > doc_id:
            return 0
        doc_ids = self._documents
        position = self._place
        gain = 0
        if self.document < doc_id:
            position = bisect_left(
                doc_ids,
                doc_id,
                position + 1,
                min(position + doc_id - self.document, len(self._gains)),
            )
        if doc_ids[position] == doc_id:
            gain = self._gains[position]
            position = position + 1
        self.document, self._place = doc_ids[position], position
        return gain

    def pass_over_gains_below(self, min_gain: int) -> None:
        gains = self._gains
        position = self._place
        size = len(self._gains)
        while position < size and gains[position] < min_gain:
            position += 1
        self.document, self._place = self._documents[position], position


def merge_postings(posting_lists: Sequence[Postings]) -> Postings:
    """Merge posting lists into one, summing the score contributions per document."""
    doc_ids = np.unique(
        np.concatenate([postings.documents for postings in posting_lists])
    )
    scores = np.zeros(len(doc_ids), np.int64)
    for postings in posting_lists:
        scores[np.searchsorted(doc_ids, postings.documents)] += postings.gains
    return Postings(doc_ids, scores)


def top_k_documents(
    posting_lists: Sequence[Postings], k: int, max_short_length: int, threshold: int = 1
) -> list[tuple[int, int]]:
    """Return the top ``k`` (document ID, score) pairs scoring at least ``threshold``. The lower ID wins ties.

    The result is exact for any ``max_short_length``, the cutoff between short and long lists. Lists must be non-empty.
    """
    traversal_lists = [
        postings
        for postings in posting_lists
        if len(postings.documents) > max_short_length
    ]
    if short_lists := [
        postings
        for postings in posting_lists
        if len(postings.documents) <= max_short_length
    ]:
        traversal_lists.append(merge_postings(short_lists))
        if len(partial_scores := traversal_lists[-1].gains) >= k:
            threshold = max(threshold, int(np.partition(partial_scores, -k)[-k]))
    cursors = sorted(
        map(_PostingsCursor, traversal_lists), key=lambda cursor: cursor.bound
    )
    cumulative_bounds = list(accumulate(cursor.bound for cursor in cursors))
    heap: list[tuple[int, int]] = []
    n_non_essential = None
    while cumulative_bounds and threshold <= cumulative_bounds[-1]:
        if n_non_essential is None or threshold > cumulative_bounds[n_non_essential]:
            n_non_essential = bisect_left(cumulative_bounds, threshold)
            non_essential, essential = (
                list(zip(cursors, cumulative_bounds))[:n_non_essential][::-1],
                cursors[n_non_essential:],
            )
        if non_essential and len(essential) == 1:
            essential[0].pass_over_gains_below(
                threshold - cumulative_bounds[n_non_essential - 1]
            )
        doc_id = min([cursor.document for cursor in essential])
        if doc_id == _END_OF_POSTINGS:
            break
        score = sum([cursor.take(doc_id) for cursor in essential])
        for cursor, remaining_bound in non_essential:
            if score + remaining_bound < threshold:
                break
            score += cursor.take(doc_id)
        if score >= threshold:
            (heapq.heappush if len(heap) < k else heapq.heapreplace)(
                heap, (score, -doc_id)
            )
            if len(heap) == k:
                # Later documents have higher IDs and lose ties, so they need a strictly higher score.
                threshold = max(threshold, heap[0][0] + 1)
    return [(-negated_id, score) for score, negated_id in sorted(heap, reverse=True)]
