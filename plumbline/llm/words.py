"""Word tokenization, as Spark column expressions or dictionary-encoded arrays."""

from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# A term is a run of ASCII letters, digits and non-ASCII characters.
_SEPARATORS = bytes(byte for byte in range(0x80) if not chr(byte).isalnum())
_TERM_BYTES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS)).lower()

# Separators for a regex character class. Java uses a lookup table for single characters but tests ranges one by one.
SEPARATOR_CHARS = "".join(rf"\x{byte:02X}" for byte in _SEPARATORS)
TERM_PATTERN = f"[^{SEPARATOR_CHARS}]+"


class EncodedWords(NamedTuple):
    """The dictionary-encoded words of a batch of texts, in order of occurrence."""

    distinct: pa.Array
    codes: np.ndarray  # per occurrence, its index in ``distinct``
    owners: np.ndarray  # per occurrence, the index of its source text
    counts: np.ndarray  # word count per text


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def split_terms(text: Column) -> Column:
    """Split text into terms. Null input yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TERM_PATTERN), 0)


def terms(text: Column) -> Column:
    """Split text into terms with ASCII letters lowercased."""
    return split_terms(ascii_lower(text))


def encode_terms(texts: pa.Array) -> EncodedWords:
    """Tokenize non-null texts the same way as ``terms`` and dictionary-encode the result."""
    normalized = [
        text.translate(_TERM_BYTES)
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    return encode_words(pa.array(normalized, pa.large_binary()))


def encode_words(texts: pa.Array) -> EncodedWords:
    """Split non-null texts on ASCII whitespace and dictionary-encode the words, comparing them as bytes."""
    tokens = pc.ascii_split_whitespace(
        texts.cast(pa.large_binary()).view(pa.large_string())
    )
    is_word = pc.greater(pc.binary_length(tokens.values), 0)
    encoded = tokens.values.filter(is_word).dictionary_encode()
    text_idx = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    return EncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        text_idx,
        np.bincount(text_idx, minlength=len(texts)),
    )
