"""Document tokenization and chunking into pieces that fit in training sequences."""

import json
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from plumbline.llm.frames import map_text_batches, valid_utf8_text
from plumbline.llm.ranges import concatenated_ranges
from plumbline.llm.segments import cut

# Entry count and segment size limits for the per-task token ID cache. Uncached segments are encoded again.
REMEMBERED_SEGMENTS = 400_000
MAX_CACHED_SEGMENT_BYTES = 64

_TOKEN_ID_DTYPE = np.dtype("<u4")
_ENCODE_BATCH_SIZE = 512
# Byte-level tokens never span the boundary between a letter and one of these delimiters.
_DELIMITERS_AFTER_LETTERS = b" \t\n\r.,;:!?"


def tokenize_pieces(
    documents: DataFrame, tokenizer_file: str, max_length: int, eos_id: int
) -> DataFrame:
    """Tokenize each full ``text`` without adding special tokens, append ``eos_id``, and split it into pieces.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset), ``length`` and ``ids`` (little-endian uint32
    token IDs). Every piece of a document except the first has exactly ``max_length`` tokens. Null or empty text yields
    one piece containing only ``eos_id``. Duplicate rows and rows with null IDs each produce their own pieces. Columns
    other than ``doc_id`` and ``text`` are ignored.
    """
    encoder = CachingEncoder(tokenizer_file)

    def tokenize_batch(batch: pa.RecordBatch) -> list:
        ids, token_counts = encoder.encode(
            batch["text"].cast(pa.large_binary()).to_pylist()
        )
        ids = np.insert(ids, np.cumsum(token_counts), eos_id)
        token_counts = token_counts + 1
        n_pieces = -(-token_counts // max_length)
        row_indices = np.repeat(np.arange(len(token_counts)), n_pieces)
        piece_indices = concatenated_ranges(np.zeros_like(token_counts), n_pieces)
        ends = (
            token_counts[row_indices]
            - (n_pieces[row_indices] - 1 - piece_indices) * max_length
        )
        lengths = np.minimum(ends, max_length)
        offsets = np.append(0, np.cumsum(lengths)) * _TOKEN_ID_DTYPE.itemsize
        packed_ids = pa.Array.from_buffers(
            pa.large_binary(),
            len(row_indices),
            [None, pa.py_buffer(offsets), pa.py_buffer(ids)],
        )
        doc_ids = batch["doc_id"].take(row_indices)
        return [
            doc_ids,
            piece_indices.astype(np.int32),
            ends - lengths,
            lengths,
            packed_ids.cast(pa.binary()),
        ]

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_text_batches(
        documents.select("doc_id", valid_utf8_text()), tokenize_batch, schema
    )


class CachingEncoder:
    """Encodes text with a ``tokenizers`` file, caching IDs per word if tokens provably never span word boundaries."""

    def __init__(self, tokenizer_file: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(self._tokenizer.to_str())
        self._token_bytes = (
            _token_bytes(config) if _can_split_at_word_boundaries(config) else None
        )
        self._remembered: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the token count of each text."""
        # Each task has a single core, and every tokenizer thread would allocate its own cache and heap.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if self._token_bytes is None:
            ids_per_text = [self._ids([text]) for text in texts]
            return np.concatenate(ids_per_text), np.array(
                [len(ids) for ids in ids_per_text]
            )
        segments = cut(texts, _find_word_boundaries)
        encoded = self._encode_segments(segments.distinct)
        token_counts = (
            np.fromiter(map(len, encoded), np.int64, len(encoded))
            // _TOKEN_ID_DTYPE.itemsize
        )
        indices = concatenated_ranges(
            (np.cumsum(token_counts) - token_counts)[segments.codes],
            token_counts[segments.codes],
        )
        return np.frombuffer(b"".join(encoded), _TOKEN_ID_DTYPE)[
            indices
        ], segments.totals(token_counts)

    def _encode_segments(self, segments: list[bytes]) -> list[bytes]:
        cache = self._remembered
        if len(cache) > REMEMBERED_SEGMENTS:
            cache.clear()
        uncached = [segment for segment in segments if segment not in cache]
        for start in range(0, len(uncached), _ENCODE_BATCH_SIZE):
            words = uncached[start : start + _ENCODE_BATCH_SIZE]
            ids = self._ids(words)
            # Tokenization is lossless, so cumulative byte lengths align tokens with their words.
            last_token_indices = np.searchsorted(
                np.cumsum(self._token_bytes[ids]), np.cumsum(list(map(len, words)))
            )
            data, ends = (
                ids.tobytes(),
                ((last_token_indices + 1) * _TOKEN_ID_DTYPE.itemsize).tolist(),
            )
            cache.update(
                zip(words, [data[begin:end] for begin, end in zip([0, *ends], ends)])
            )
        encoded = [cache[segment] for segment in segments]
        for segment in uncached:
            if len(segment) > MAX_CACHED_SEGMENT_BYTES:
                del cache[segment]
        return encoded

    def _ids(self, segments: list[bytes]) -> np.ndarray:
        """Encode each segment independently and return the concatenated token IDs."""
        words = [segment.decode() for segment in segments]
        [encoding] = self._tokenizer.encode_batch_fast(
            [words], is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, _TOKEN_ID_DTYPE)


def _token_bytes(config: dict) -> np.ndarray:
    """Return the byte length of each token of a byte-level tokenizer, indexed by token ID."""
    lengths = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    lengths |= {
        token["id"]: len(token["content"].encode()) for token in config["added_tokens"]
    }
    return np.array([lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)])


def _can_split_at_word_boundaries(config: dict) -> bool:
    """Check whether the tokenizer is lossless, uses the byte-level regex and has no added token spanning a boundary."""
    byte_level_config = {
        "type": "ByteLevel",
        "use_regex": True,
        "add_prefix_space": False,
    }
    model = config["model"]
    added_tokens = config["added_tokens"]
    return (
        config["normalizer"] is None
        and byte_level_config.items() <= (config["pre_tokenizer"] or {}).items()
        and model["type"] == "BPE"
        and not (model["continuing_subword_prefix"] or model["end_of_word_suffix"])
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and all(
            set(_DELIMITERS_AFTER_LETTERS).isdisjoint(token["content"].encode())
            for token in added_tokens
        )
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Mark a boundary at whitespace following a visible character and at punctuation following an ASCII letter."""
    left, right = data[:-1], data[1:]
    is_visible = (left > 0x20) & (left < 0x7F)
    # No character from U+00C0 to U+07FF is whitespace.
    is_visible[1:] |= (left[:-1] >= 0xC3) & (left[:-1] <= 0xDF)
    is_letter = (left | 0x20) - ord("a") < 26
    is_delimiter = np.isin(np.arange(256), list(_DELIMITERS_AFTER_LETTERS)).take(right)
    return is_delimiter & (is_letter | is_visible & (right <= 0x20))
