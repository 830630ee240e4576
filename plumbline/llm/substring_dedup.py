"""Exact substring deduplication using difference-cover anchors.

A difference cover is a set of remainders modulo a period such that any two positions can be shifted onto the cover by
a common offset smaller than the period. An anchor is a sequence of ``window - period + 1`` words that starts on the
cover. Two identical windows therefore contain an identical anchor at the same offset, regardless of where they start,
so only anchors need to be compared across the corpus: 5 of every 21 positions by default. Each duplicate anchor is
then extended to the candidate windows that contain it, and those are compared in full.

Both stages count hashes and report the *unique* ones. This avoids skew: partial aggregation reduces a passage shared
by a billion documents to one counter per task, and its hash is never used as a join key.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest, xxh3_128_digest

from plumbline.llm.frames import (
    arrow_schema,
    map_text_batches,
    row_key,
    store,
    text_bytes,
)
from plumbline.llm.ranges import coverage_mask

_ROW_KEY_COLUMNS = ["key_id", "key_hash"]
_ANCHORS_SCHEMA = "key_id bigint, key_hash bigint, place bigint, hash bigint"
_WINDOWS_SCHEMA = f"{_ANCHORS_SCHEMA}, more_hash bigint"
_DEDUP_RESULT_SCHEMA = "kept_text binary, n_words bigint, n_removed bigint, removed_spans array<struct<start:bigint, end:bigint>>"


@dataclass(frozen=True)
class DifferenceCover:
    """A set of remainders whose pairwise differences cover every remainder modulo the period."""

    period: int
    remainders: tuple[int, ...]

    def __post_init__(self):
        if (
            len(
                {
                    (a - b) % self.period
                    for a in self.remainders
                    for b in self.remainders
                }
            )
            != self.period
        ):
            raise ValueError(
                f"{self.remainders} is no difference cover of {self.period}"
            )

    def positions(self, size: int) -> np.ndarray:
        """Return the positions below ``size`` that lie on the cover."""
        positions = np.add.outer(
            np.arange(0, size, self.period), self.remainders
        ).ravel()
        return positions[positions < size]


# Perfect difference sets, which are the minimal covers for their periods.
DIFFERENCE_COVERS = (
    DifferenceCover(1, (0,)),
    DifferenceCover(3, (0, 1)),
    DifferenceCover(7, (0, 1, 3)),
    DifferenceCover(13, (0, 1, 3, 9)),
    DifferenceCover(21, (0, 1, 4, 14, 16)),
    DifferenceCover(31, (0, 1, 3, 8, 12, 18)),
    DifferenceCover(57, (0, 1, 3, 13, 32, 36, 43, 52)),
)


def select_difference_cover(window: int) -> DifferenceCover:
    """Return the sparsest cover whose anchors span at least a third of the window, to limit chance matches."""
    return [
        cover
        for cover in DIFFERENCE_COVERS
        if 3 * (window - cover.period + 1) >= window
    ][-1]


def remove_repeated_passages(
    documents: DataFrame, window: int, cover: DifferenceCover | None = None
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once, within or across documents.

    All occurrences are removed, including the first. Returns one row per row of ``documents``:

    * ``document``: the input row as a struct, to avoid column name collisions;
    * ``kept_text``: the text without the removed words and their trailing whitespace, otherwise unchanged;
    * ``n_words``, ``n_removed`` and ``removed_spans``: spans are zero-based, half-open ranges of word indices.

    Null text is treated as empty, and texts shorter than the window are unchanged. Duplicate rows count as copies of
    each other. IDs may be null or non-unique. Windows are compared by 128-bit hash. A long text is processed by a
    single task, with working arrays tens of times its size. Empty input returns no rows.
    """
    if window < 1:
        raise ValueError("the window needs at least one word")
    processor = _AnchorProcessor(window, cover or select_difference_cover(window))
    texts = documents.select(*row_key(), text_bytes())
    anchors = map_text_batches(texts, processor.anchors, _ANCHORS_SCHEMA)
    unique_anchors = _unique_position_masks(anchors, ["hash"], "lone_anchors")
    windows = map_text_batches(
        texts.join(unique_anchors, _ROW_KEY_COLUMNS, "left"),
        processor.extensions,
        _WINDOWS_SCHEMA,
    )
    unique_windows = _unique_position_masks(
        windows, ["hash", "more_hash"], "lone_windows"
    )

    result_type = pa.struct(arrow_schema(_DEDUP_RESULT_SCHEMA))

    @F.arrow_udf(_DEDUP_RESULT_SCHEMA)
    def deduplicate_text(
        text: pa.Array, anchor_masks: pa.Array, window_masks: pa.Array
    ) -> pa.Array:
        rows = zip(text, anchor_masks, window_masks)
        return pa.array(
            [processor.cut(*(value.as_py() for value in row)) for row in rows],
            result_type,
        )

    # Carry the text only inside the struct so that it is not shuffled twice.
    keyed_documents = documents.select(*row_key(), F.struct("*").alias("document"))
    with_masks = keyed_documents.join(unique_anchors, _ROW_KEY_COLUMNS, "left").join(
        unique_windows, _ROW_KEY_COLUMNS, "left"
    )
    text = F.coalesce("document.text", F.lit("")).cast("binary")
    result = with_masks.select(
        "document", deduplicate_text(text, "lone_anchors", "lone_windows").alias("cut")
    )
    return result.select("document", "cut.*").withColumn(
        "kept_text", F.col("kept_text").cast("string")
    )


def _unique_position_masks(
    hashes: DataFrame, hash_cols: list[str], output_col: str
) -> DataFrame:
    """Return per-document bitmasks of the positions whose hash occurs exactly once."""
    location_aggs = [
        F.min(column).alias(column) for column in (*_ROW_KEY_COLUMNS, "place")
    ]
    unique_hashes = (
        hashes.groupBy(*hash_cols)
        .agg(F.count("*").alias("occurrences"), *location_aggs)
        .filter("occurrences = 1")
    )
    blocks = unique_hashes.groupBy(
        *_ROW_KEY_COLUMNS, F.shiftright("place", 6).alias("block")
    )
    masks = blocks.agg(F.bit_or(F.expr("shiftleft(1L, int(place & 63))")).alias("mask"))
    return store(
        masks.groupBy(*_ROW_KEY_COLUMNS).agg(
            F.flatten(F.collect_list(F.array("block", "mask"))).alias(output_col)
        )
    )


def _decode_position_masks(masks: list[int] | None) -> np.ndarray:
    """Decode one document's bitmasks from ``_unique_position_masks`` into positions."""
    blocks, bits = np.array(masks or [], "<i8").reshape(-1, 2).T
    set_bits = np.flatnonzero(
        np.unpackbits(bits.copy().view(np.uint8), bitorder="little")
    )
    return blocks[set_bits >> 6] << 6 | set_bits & 63


def _word_offsets(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start (inclusive) and end (exclusive) byte offsets of each word."""
    data = np.frombuffer(b" %b " % text, np.uint8)
    is_space = (data == 0x20) | (data - 0x09 <= 0x0D - 0x09)
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    return boundaries[::2], boundaries[1::2]


class _AnchorProcessor:
    """Per-document steps: select anchors, extend them to candidate windows, and remove duplicate spans."""

    def __init__(self, window: int, cover: DifferenceCover):
        if cover.period > window:
            raise ValueError("the cover's period must not exceed the window")
        self.window, self.cover = window, cover
        self.anchor_words = window - cover.period + 1

    def anchors(self, batch: pa.RecordBatch) -> list:
        """Emit one row per anchor, with its per-document index as ``place``. A collision only costs an extension."""
        positions, digests = [], []
        for text in batch["text"].to_pylist():
            words = text.split()
            starts = self._anchor_starts(len(words))
            positions.append(np.arange(len(starts)))
            digests.append(
                self._digests(words, starts, self.anchor_words, xxh3_64_digest)
            )
        return [
            *self._origins(batch, positions),
            np.frombuffer(b"".join(digests), np.int64),
        ]

    def extensions(self, batch: pa.RecordBatch) -> list:
        """Emit one row per window containing a duplicate anchor, with the index of its first word as ``place``."""
        positions, digests = [], []
        for text, unique_anchor_masks in zip(
            batch["text"].to_pylist(), batch["lone_anchors"].to_pylist()
        ):
            words = text.split()
            positions.append(
                np.flatnonzero(self._suspects(len(words), unique_anchor_masks))
            )
            digests.append(
                self._digests(words, positions[-1], self.window, xxh3_128_digest)
            )
        return [
            *self._origins(batch, positions),
            *np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T,
        ]

    def cut(
        self,
        text: bytes,
        unique_anchor_masks: list[int] | None,
        unique_window_masks: list[int] | None,
    ) -> tuple:
        """Return the deduplicated text, total word count, removed word count and removed spans."""
        starts, _ = _word_offsets(text)
        n_words = len(starts)
        is_duplicate = self._suspects(n_words, unique_anchor_masks)
        if not is_duplicate.any():
            return text, n_words, 0, []
        is_duplicate[_decode_position_masks(unique_window_masks)] = False
        is_removed = coverage_mask(np.flatnonzero(is_duplicate), self.window, n_words)
        span_bounds = np.flatnonzero(np.diff(is_removed, prepend=False, append=False))
        byte_offsets = [
            0,
            *np.append(starts, len(text))[span_bounds].tolist(),
            len(text),
        ]
        kept_text = b"".join(
            [
                text[start:end]
                for start, end in zip(byte_offsets[::2], byte_offsets[1::2])
            ]
        )
        return (
            kept_text,
            n_words,
            int(is_removed.sum()),
            list(zip(span_bounds[::2].tolist(), span_bounds[1::2].tolist())),
        )

    def _anchor_starts(self, n_words: int) -> np.ndarray:
        return self.cover.positions(
            n_words - self.anchor_words + 1 if n_words >= self.window else 0
        )

    def _suspects(
        self, n_words: int, unique_anchor_masks: list[int] | None
    ) -> np.ndarray:
        """Return a boolean mask of the document's candidate windows: those containing a duplicate anchor."""
        duplicate_starts = np.delete(
            self._anchor_starts(n_words), _decode_position_masks(unique_anchor_masks)
        )
        n_windows = max(0, n_words - self.window + 1)
        if not len(duplicate_starts):
            return np.zeros(n_windows, bool)
        return coverage_mask(
            duplicate_starts - self.cover.period + 1, self.cover.period, n_windows
        )

    @staticmethod
    def _digests(
        words: list[bytes], start_indices: np.ndarray, length: int, hash_fn
    ) -> bytes:
        if not len(start_indices):
            return b""
        normalized = b" ".join(words)
        starts, ends = _word_offsets(normalized)
        spans = zip(
            starts[start_indices].tolist(), ends[start_indices + length - 1].tolist()
        )
        return b"".join([hash_fn(normalized[start:end]) for start, end in spans])

    @staticmethod
    def _origins(
        batch: pa.RecordBatch, positions: list[np.ndarray]
    ) -> list[np.ndarray]:
        counts = [len(doc_positions) for doc_positions in positions]
        return [
            *(
                np.repeat(batch[column].to_numpy(), counts)
                for column in _ROW_KEY_COLUMNS
            ),
            np.concatenate(positions),
        ]
