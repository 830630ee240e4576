"""Byte-pair encoding (BPE) token counting without materializing the tokens."""

from array import array
from collections import defaultdict
from functools import partial
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from plumbline.llm.frames import map_text_batches, valid_utf8_text, text_or_empty
from plumbline.llm.vocabulary import SPACE_MARK, PieceVocabulary

# Entry count and segment size limits for the per-task token count cache. Uncached segments are merged again.
REMEMBERED_SEGMENTS = 1 << 19
MAX_CACHED_SEGMENT_BYTES = 64
# Segments with more characters than this use the memory-efficient merge implementation.
LONG_SEGMENT_THRESHOLD = 4096


def count_merges(text: str, ranks: dict[str, float]) -> int:
    """Count the BPE merges that turn the characters of ``text`` into pieces: lowest rank first, leftmost on ties.

    Symbols form a doubly linked list indexed by start offset. The heap holds adjacent pairs that form a vocabulary
    piece; an entry becomes stale once either of its symbols takes part in another merge.
    """
    size = len(text)
    get_rank = ranks.get
    next_pos = list(range(1, size + 2))
    prev_pos = list(range(-1, size))
    heap = [
        (rank, i, i + 1, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(text[i : i + 2])) is not None
    ]
    heapify(heap)
    n_merges = 0
    while heap:
        _, left, right, end = heappop(heap)
        if next_pos[left] != right or next_pos[right] != end:
            continue
        next_pos[left], next_pos[right], prev_pos[end] = end, -1, left
        n_merges += 1
        if left and (rank := get_rank(text[prev_pos[left] : end])) is not None:
            heappush(heap, (rank, prev_pos[left], left, end))
        if end < size and (rank := get_rank(text[left : next_pos[end]])) is not None:
            heappush(heap, (rank, left, end, next_pos[end]))
    return n_merges


def count_merges_compactly(text: str, ranks: dict[str, float]) -> int:
    """Count merges like ``count_merges``, using about 20 bytes per character instead of 250. Slower on short texts.

    The heap holds only pairs at or below the current rank; higher-ranked pairs are deferred to a compact array per
    rank. A pair is stale if the symbols at its position no longer form a piece of that rank.
    """
    size = len(text)
    get_rank = ranks.get
    next_pos = array("i", range(1, size + 2))
    prev_pos = array("i", range(-1, size))
    pending: dict[float, array] = defaultdict(partial(array, "i"))
    for left in range(size - 1):
        if (rank := get_rank(text[left : left + 2])) is not None:
            pending[rank].append(left)
    pending_ranks, n_merges = sorted(pending), 0
    while pending_ranks:
        current_rank = heappop(pending_ranks)
        positions = pending.pop(current_rank)
        if len(positions) > 1:
            np.frombuffer(positions, np.intc).sort()
        for position in positions:
            heap = [(current_rank, position)]
            while heap:
                rank, left = heappop(heap)
                right = next_pos[left]
                if (
                    right >= size
                    or get_rank(text[left : (end := next_pos[right])]) != rank
                ):
                    continue
                next_pos[left], next_pos[right], prev_pos[end] = end, size, left
                n_merges += 1
                for start, stop in ((prev_pos[left], end), (left, next_pos[end])):
                    if (
                        start < 0
                        or stop > size
                        or (rank := get_rank(text[start:stop])) is None
                    ):
                        continue
                    if rank <= current_rank:
                        heappush(heap, (rank, start))
                        continue
                    if rank not in pending:
                        heappush(pending_ranks, rank)
                    pending[rank].append(start)
    return n_merges


class TokenCounter:
    """Counts the tokens that a SentencePiece BPE model with byte fallback and no user-defined symbols would emit."""

    def __init__(self, model_file: str):
        self._model = SentencePieceProcessor(model_file=model_file)
        if not self._model.is_byte(self._model.piece_to_id("<0x00>")):
            raise ValueError(f"{model_file} has no byte fallback")
        self._vocabulary = PieceVocabulary(self._model)
        self._ranks = {
            piece.decode(): rank for piece, rank in self._vocabulary.ranks.items()
        }
        self._remembered: dict[bytes, int] = {}

    def count(self, texts: list[str]) -> np.ndarray:
        """Return the token count of each text. The SentencePiece model is only used for normalization."""
        normalized = [
            self._model.normalize(text).replace(SPACE_MARK, " ").encode()
            for text in texts
        ]
        segments = self._vocabulary.segments(normalized)
        if len(self._remembered) > REMEMBERED_SEGMENTS:
            self._remembered.clear()
        get_cached = self._remembered.get
        return segments.totals(
            np.array(
                [get_cached(s) or self._count_segment(s) for s in segments.distinct],
                np.int64,
            )
        )

    def _count_segment(self, segment: bytes) -> int:
        text, ranks = segment.decode(), self._ranks
        # Out-of-vocabulary characters fall back to one symbol per byte, and these symbols never merge.
        n_symbols = sum(
            1 if character in ranks else len(character.encode()) for character in text
        )
        n_tokens = n_symbols - (
            count_merges_compactly
            if len(text) > LONG_SEGMENT_THRESHOLD
            else count_merges
        )(text, ranks)
        if len(segment) <= MAX_CACHED_SEGMENT_BYTES:
            self._remembered[segment] = n_tokens
        return n_tokens


def count_tokens(documents: DataFrame, model_file: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row of ``documents``, in one pass without a shuffle.

    No BOS or EOS token is added, and special token names are treated as plain text. Null or empty text has zero bytes
    and zero tokens, and long texts are never truncated. Duplicate rows and rows with null IDs are counted normally.
    Columns other than ``doc_id`` and ``text`` are ignored. Empty input returns no rows.
    """
    counter = TokenCounter(model_file)

    def count_batch(batch: pa.RecordBatch) -> list:
        return [
            batch["doc_id"],
            batch["n_bytes"],
            counter.count(batch["text"].to_pylist()),
        ]

    texts = documents.select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        valid_utf8_text(),
    )
    return map_text_batches(
        texts, count_batch, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )
