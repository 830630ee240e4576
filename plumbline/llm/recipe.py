"""Operator configuration shared by the predefined queries and the corpus pipeline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.llm.frames import store, resolve_tokenizer_path
from plumbline.llm.language_id import LanguageIdentifier, train_language_identifier
from plumbline.llm.mixing import (
    CorpusMixer,
    compute_capped_targets,
    assign_round_robin_weights,
)
from plumbline.llm.packing import pack_pieces
from plumbline.llm.token_pieces import tokenize_pieces

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"

TOKEN_LIMIT = 4096
PASSAGE_WORDS = 35
# On random vectors of 3 to 64 dimensions, this factor keeps recall above 0.93.
NEIGHBOURS, PRUNING_FACTOR = 10, 2.0
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_PASSES = 2
MIN_LANGUAGE_SCORE = 0.65
SEQUENCE_TOKENS, END_ID = 2048, 0
SEARCH_TOP_K = 50


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null IDs match no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def is_language_model_holdout() -> Column:
    return in_fold(0, 10)


def is_language_id_holdout() -> Column:
    return in_fold(1, 3)


def build_language_identifier(documents: DataFrame) -> LanguageIdentifier:
    """Train a language identifier on the two thirds of the documents outside the holdout set."""
    return train_language_identifier(
        documents.filter(~is_language_id_holdout()),
        resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE),
    )


def source_targets(mixer: CorpusMixer) -> DataFrame:
    """Return each ``source`` with its ``source_size`` and its ``target`` size in the mix."""
    return store(
        compute_capped_targets(
            assign_round_robin_weights(mixer.source_sizes(), SOURCE_WEIGHTS),
            MIX_SHARE,
            MAX_PASSES,
        )
    )


def packing_manifest(documents: DataFrame) -> DataFrame:
    """Return the packed position of each document piece, with its token IDs replaced by a checksum."""
    pieces = tokenize_pieces(
        documents, resolve_tokenizer_path(BYTE_TOKENIZER_FILE), SEQUENCE_TOKENS, END_ID
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )
