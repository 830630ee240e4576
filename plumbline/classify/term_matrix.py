"""Sparse document-term matrix operations that executors run on one Arrow batch of term lists."""

import sys

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def count_terms(
    term_lists: pa.ListArray, vocabulary: pd.Index
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text indices, term indices and counts of in-vocabulary terms, sorted by text and term."""
    encoded = term_lists.flatten().dictionary_encode()
    term_indices = vocabulary.get_indexer(encoded.dictionary.to_pylist())[
        encoded.indices.to_numpy()
    ]
    text_indices = np.repeat(
        np.arange(len(term_lists)), term_lists.value_lengths().to_numpy()
    )
    num_columns = max(len(vocabulary), 1)
    flat_indices, counts = np.unique(
        (text_indices * num_columns + term_indices)[term_indices >= 0],
        return_counts=True,
    )
    return flat_indices // num_columns, flat_indices % num_columns, counts


def l2_normalize(text_indices: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Scale each text's weights to unit L2 norm. All-zero vectors are left unchanged."""
    norms = np.sqrt(np.bincount(text_indices, weights * weights))[text_indices]
    return weights / np.where(norms > 0, norms, 1)


def occurrences(
    term_lists: pa.ListArray, idf_lookup: tuple[pd.Index, np.ndarray] | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, term index and IDF of every term occurrence.

    ``idf_lookup`` holds all terms and their IDF. If it is None, the lists must hold ``term_no`` and ``idf`` structs.
    """
    text_indices = np.repeat(
        np.arange(len(term_lists)), term_lists.value_lengths().to_numpy()
    )
    terms = term_lists.flatten()
    if idf_lookup is None:
        return (
            text_indices,
            terms.field("term_no").to_numpy(),
            terms.field("idf").to_numpy(),
        )
    (vocabulary, idf), encoded = idf_lookup, terms.dictionary_encode()
    term_indices = vocabulary.get_indexer(encoded.dictionary.to_pylist())[
        encoded.indices.to_numpy()
    ]
    return text_indices, term_indices, idf[term_indices]


def build_split_vectors(
    num_texts: int,
    text_indices: np.ndarray,
    term_indices: np.ndarray,
    idf: np.ndarray,
    num_weak_terms: int,
) -> tuple[pa.ListArray, pa.ListArray]:
    """Build each text's L2-normalized sparse vector from its term occurrences, returning sorted indices and values.

    Each of the first ``num_weak_terms`` terms is split evenly across two features. Every other term maps to one.
    """
    is_weak = term_indices < num_weak_terms
    packed_keys = text_indices << 32 | term_indices + np.minimum(
        term_indices, num_weak_terms
    )
    weights = np.where(is_weak, idf / np.sqrt(2), idf)
    unique_keys, inverse_indices = np.unique(
        np.append(packed_keys, packed_keys[is_weak] + 1), return_inverse=True
    )
    row_indices = unique_keys >> 32
    feature_indices = (unique_keys & 0xFFFFFFFF).astype(np.int32)
    values = l2_normalize(
        row_indices, np.bincount(inverse_indices, np.append(weights, weights[is_weak]))
    )
    offsets = pa.array(
        np.searchsorted(row_indices, np.arange(num_texts + 1)), pa.int32()
    )
    return pa.ListArray.from_arrays(offsets, feature_indices), pa.ListArray.from_arrays(
        offsets, values
    )


def best_labels(
    num_texts: int,
    text_indices: np.ndarray,
    term_indices: np.ndarray,
    counts: np.ndarray,
    classifier: dict,
) -> pa.Array:
    """Return the label with the highest linear score for each text, or nulls if the classifier has no labels."""
    if not classifier["labels"]:
        return pa.nulls(num_texts, pa.string())
    local_indices = classifier["places"][term_indices]
    weights = l2_normalize(text_indices, counts * classifier["idf"][local_indices])
    scores = [
        np.bincount(text_indices, weights * coefficients[local_indices], num_texts)
        + intercept
        for coefficients, intercept in zip(
            classifier["coefficients"], classifier["intercepts"]
        )
    ]
    return pa.array(classifier["labels"], pa.string()).take(np.argmax(scores, axis=0))
