"""Language identification with unigram models over a fixed vocabulary of subword pieces.

Each language has a probability distribution over the pieces. A text's likelihood is marginalised over all its
segmentations, so no single tokenisation is favoured. The probabilities are trained by expectation-maximisation (EM) on
the same likelihood (Kudo, 2018), with the vocabulary fixed. Text is lowercased and segments with no letter are ignored.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from plumbline.functions.arrays import string_array_literal
from plumbline.llm.frames import (
    map_text_batches,
    batch_slices,
    store,
    valid_utf8_text,
    text_or_empty,
)
from plumbline.llm.lattice import Lattice, PieceTrie, streaming_log_likelihoods
from plumbline.llm.ranges import find_run_starts
from plumbline.llm.segments import Segments
from plumbline.llm.vocabulary import PieceVocabulary
from plumbline.sources.tables import ensure_parallelism

UNDETERMINED = "und"
DOCUMENTS_PER_LANGUAGE = 10_000
LANGUAGES_PER_BLOCK = 64
# Maximum segment length for which a lattice is built.
LATTICE_BYTES = 4096
# Probability mass spread uniformly over the pieces, so that an unseen piece has the same penalty in every language.
UNIFORM_SMOOTHING_WEIGHT = 0.01
# Prior odds that a text is in an unknown language, which is modelled as a uniform distribution over the pieces.
UNKNOWN_ODDS = 0.001

_LETTER_PATTERN = r"\p{L}"
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
# Approximate size of each lattice batch, measured as bytes times languages.
_LATTICE_CELLS = 1 << 19
# State accumulated across language blocks: the best language, its posterior (``share``), and the text's log-probability
# summed over the languages scored so far (``of_all``) and under the unknown-language model (``of_none``).
_EVIDENCE_TYPE = "struct<language:string,share:double,of_all:double,of_none:double>"


def has_letter() -> Column:
    """Return whether ``text`` contains a letter, which is required to identify its language."""
    return text_or_empty().rlike(_LETTER_PATTERN)


class LatticeBuilder:
    """Builds segmentation lattices for texts from a vocabulary's pieces."""

    def __init__(self, model_file: str):
        self._vocabulary = PieceVocabulary(
            SentencePieceProcessor(model_file=model_file)
        )
        self._trie = PieceTrie(self._vocabulary.ranks)
        self.n_pieces = len(self._trie.pieces)

    def segments(self, texts: pa.Array) -> Segments:
        """Lowercase and segment the texts, keeping only the segments that contain a letter."""
        lowercased = pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist()
        segments = self._vocabulary.segments(
            [b" " + text.translate(_WHITESPACE_TO_SPACE) for text in lowercased]
        )
        letter_mask = pc.match_substring_regex(
            pa.array(segments.distinct, pa.large_string()), _LETTER_PATTERN
        )
        letter_mask = letter_mask.to_numpy(zero_copy_only=False)
        keep = letter_mask[segments.codes]
        distinct = [
            segments.distinct[code] for code in np.flatnonzero(letter_mask).tolist()
        ]
        return Segments(
            distinct,
            (np.cumsum(letter_mask) - 1)[segments.codes[keep]],
            segments.owners[keep],
            segments.n_texts,
        )

    def lattices(
        self, segments: list[bytes], models: int
    ) -> Iterator[tuple[slice, Lattice]]:
        """Split the segments into consecutive batches and yield each batch's slice and lattice."""
        cumulative_cells = (
            np.cumsum([len(segment) for segment in segments], dtype=np.int64) * models
        )
        starts = find_run_starts(cumulative_cells // _LATTICE_CELLS).tolist()
        for batch_slice in map(slice, starts, [*starts[1:], len(segments)]):
            yield batch_slice, Lattice(self._trie, segments[batch_slice])

    def log_likelihoods(
        self, segments: list[bytes], log_probabilities: np.ndarray
    ) -> np.ndarray:
        """Compute a (segments, models) log-likelihood matrix from a (pieces, models) log-probability matrix."""
        scores = np.empty((len(segments), log_probabilities.shape[1]))
        is_long = (
            np.fromiter(map(len, segments), np.int64, len(segments)) > LATTICE_BYTES
        )
        short_ids = np.flatnonzero(~is_long)
        for batch_slice, lattice in self.lattices(
            [segments[i] for i in short_ids.tolist()], log_probabilities.shape[1]
        ):
            scores[short_ids[batch_slice]] = lattice.log_likelihoods(log_probabilities)
        for i in np.flatnonzero(is_long):
            scores[i] = streaming_log_likelihoods(
                self._trie, segments[i], log_probabilities
            )
        return scores


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained language identification model. ``log_probabilities`` has shape (pieces, languages)."""

    reader: LatticeBuilder
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, documents: DataFrame) -> DataFrame:
        """Predict each row's language from its full ``text`` only, in a single pass without a shuffle.

        Returns ``document`` (the input row as a struct, to avoid column name collisions), ``lang_pred``, ``score`` (the
        posterior probability of that language among the trained ones) and ``known`` (the probability that the text is
        in any trained language, which is low for gibberish and unseen languages). Ties resolve to the first language in
        code point order. A text that is null or has no letter gets ``und`` with both probabilities 0, as does every
        text if the model has no languages. Duplicate rows get the same result, and an empty input returns no rows. A
        long text needs roughly ten times its size in memory, even if it is one unbroken segment.

        Each task holds the models for one block of languages, so multiple blocks take one pass each.
        """
        df = documents.select(
            F.struct("*").alias("document"),
            F.lit(None).cast(_EVIDENCE_TYPE).alias("evidence"),
        )
        for block_start in range(0, len(self.languages), LANGUAGES_PER_BLOCK):
            block = slice(block_start, block_start + LANGUAGES_PER_BLOCK)
            block_params = (
                self.languages[block],
                self.log_priors[block],
                self.log_probabilities[:, block],
            )
            df = LanguageIdentifier(self.reader, *block_params)._with_evidence(
                store(df) if block_start else df
            )
        evidence = F.col("evidence")
        log_prior = np.logaddexp.reduce(self.log_priors, initial=-np.inf)
        unknown_odds = F.exp(
            evidence["of_none"]
            - evidence["of_all"]
            + float(np.log(UNKNOWN_ODDS) + log_prior)
        )
        return df.select(
            "document",
            F.coalesce(evidence["language"], F.lit(UNDETERMINED)).alias("lang_pred"),
            F.coalesce(evidence["share"], F.lit(0.0)).alias("score"),
            F.coalesce(1 / (1 + unknown_odds), F.lit(0.0)).alias("known"),
        )

    def _with_evidence(self, df: DataFrame) -> DataFrame:
        @F.arrow_udf(_EVIDENCE_TYPE)
        def identify(texts: pa.Array, prev_evidence: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    self._identify(texts[rows], prev_evidence[rows])
                    for rows in batch_slices(texts)
                ]
            )

        text = F.make_valid_utf8(F.coalesce("document.text", F.lit("")))
        return df.withColumn("evidence", identify(text, "evidence"))

    def _identify(
        self, texts: pa.Array, prev_evidence: pa.StructArray
    ) -> pa.StructArray:
        """Update each text's ``_EVIDENCE_TYPE`` struct with this block's languages. Texts with no letter get null."""
        has_letters, log_likelihoods = self._log_likelihoods(texts)
        prev_language, prev_posterior, prev_log_marginal, _ = prev_evidence.flatten()
        log_joint = np.column_stack(
            [
                prev_log_marginal.fill_null(-np.inf),
                log_likelihoods[:, :-1] + self.log_priors,
            ]
        )
        posteriors = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))
        posteriors /= posteriors.sum(axis=1, keepdims=True)
        posteriors[:, 0] *= prev_posterior.fill_null(0).to_numpy()
        # Use a tolerance so that floating-point error cannot break a tie with an earlier block.
        best_index = np.where(
            posteriors[:, 0] > posteriors.max(axis=1) * (1 - 1e-9),
            0,
            posteriors.argmax(axis=1),
        )
        best_language = pc.coalesce(
            pa.array([None, *self.languages]).take(best_index), prev_language
        )
        columns = [
            best_language,
            posteriors.max(axis=1),
            np.logaddexp.reduce(log_joint, axis=1),
            log_likelihoods[:, -1],
        ]
        return pa.StructArray.from_arrays(
            columns, prev_evidence.type.names, mask=pa.array(~has_letters)
        )

    def _log_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a has-letter mask and each text's log-likelihoods: one column per language, then one for unknown."""
        uniform = np.full(
            (self.reader.n_pieces, 1), -np.log(self.reader.n_pieces), np.float32
        )
        segments = self.reader.segments(texts)
        segment_scores = self.reader.log_likelihoods(
            segments.distinct, np.hstack([self.log_probabilities, uniform])
        )
        has_letters = np.bincount(segments.owners, minlength=len(texts)) > 0
        return has_letters, np.stack(
            [segments.totals(column) for column in segment_scores.T], axis=1
        )


def train_language_identifier(
    labelled_df: DataFrame,
    model_file: str,
    iterations: int = 3,
    documents_per_language: int | None = DOCUMENTS_PER_LANGUAGE,
) -> LanguageIdentifier:
    """Train on the ``text`` and ``lang`` columns of ``labelled_df``, using a SentencePiece model file's vocabulary.

    Rows with a null language or no letter are dropped, and duplicate rows are all counted. Languages with more than
    ``documents_per_language`` rows are downsampled to about that many by text hash; None disables sampling. Long
    segments are split into chunks of ``LATTICE_BYTES``. Languages are trained in blocks, so any number is supported.
    The model takes 4 bytes per piece per language on the driver.
    """
    examples = labelled_df.select("lang", valid_utf8_text()).filter(
        F.col("lang").isNotNull() & has_letter()
    )
    doc_counts = dict(sorted(examples.groupBy("lang").count().collect()))
    builder = LatticeBuilder(model_file)
    languages = list(doc_counts)
    log_probabilities = np.full(
        (builder.n_pieces, len(languages)), -np.log(builder.n_pieces), np.float32
    )
    if languages:
        examples = examples.withColumn(
            "language",
            F.array_position(string_array_literal(languages), F.col("lang")) - 1,
        )
        fractions = F.lit(
            [
                min(1.0, (documents_per_language or n_docs) / n_docs)
                for n_docs in doc_counts.values()
            ]
        )
        sampled = examples.filter(
            F.shiftrightunsigned(F.xxhash64("text"), 11)
            < fractions[F.col("language")] * 2.0**53
        )
        counts = _count_segments(
            sampled.select("language", "text"), builder, len(languages)
        )
    for block_start, _ in product(
        range(0, len(languages), LANGUAGES_PER_BLOCK), range(iterations)
    ):
        block = log_probabilities[:, block_start : block_start + LANGUAGES_PER_BLOCK]
        reindexed = counts.withColumn("language", F.col("language") - block_start)
        block[:] = _run_em_step(
            reindexed.filter(F.col("language").between(0, block.shape[1] - 1)),
            builder,
            block.copy(),
        )
    return LanguageIdentifier(
        builder, languages, np.log(list(doc_counts.values())), log_probabilities
    )


def _count_segments(
    examples: DataFrame, builder: LatticeBuilder, n_languages: int
) -> DataFrame:
    """Count the occurrences of each segment (as ``text``) per language. Every EM iteration reuses this table."""

    def count_batch(batch: pa.RecordBatch) -> list:
        segments = builder.segments(batch["text"])
        keys = (
            segments.codes.astype(np.int64) * n_languages
            + batch["language"].to_numpy()[segments.owners]
        )
        keys, occurrences = np.unique(keys, return_counts=True)
        return [
            keys % n_languages,
            pa.array(segments.distinct, pa.binary()).take(keys // n_languages),
            occurrences,
        ]

    counts = map_text_batches(
        examples, count_batch, "language bigint, text binary, occurrences bigint"
    )
    return ensure_parallelism(
        store(
            counts.groupBy("language", "text").agg(
                F.sum("occurrences").alias("occurrences")
            )
        )
    )


def _run_em_step(
    counts: DataFrame, builder: LatticeBuilder, log_probabilities: np.ndarray
) -> np.ndarray:
    """Run one EM step and return smoothed log-probabilities estimated from the pieces' expected counts."""

    def e_step(batch: pa.RecordBatch) -> list:
        segments = batch["text"].to_pylist()
        starts = [
            (row, pos)
            for row, segment in enumerate(segments)
            for pos in range(0, len(segment), LATTICE_BYTES)
        ]
        chunks = [segments[row][pos : pos + LATTICE_BYTES] for row, pos in starts]
        row_ids = [row for row, _ in starts]
        languages = batch["language"].to_numpy()[row_ids]
        occurrences = batch["occurrences"].to_numpy()[row_ids]
        expected_counts = np.zeros(log_probabilities.size)
        for batch_slice, lattice in builder.lattices(chunks, models=2):
            flat_indices = (
                lattice.pieces * log_probabilities.shape[1]
                + languages[batch_slice][lattice.segments]
            )
            edge_posteriors = lattice.edge_shares(log_probabilities.take(flat_indices))
            np.add.at(
                expected_counts,
                flat_indices,
                edge_posteriors * occurrences[batch_slice][lattice.segments],
            )
        return [np.flatnonzero(expected_counts), expected_counts[expected_counts != 0]]

    totals = (
        map_text_batches(counts, e_step, "cell bigint, uses double")
        .groupBy("cell")
        .agg(F.sum("uses"))
        .toArrow()
    )
    expected_counts = np.zeros(log_probabilities.shape)
    expected_counts.put(totals[0].to_numpy(), totals[1].to_numpy())
    probs = expected_counts / np.maximum(
        expected_counts.sum(axis=0), np.finfo(float).tiny
    )
    return np.log(
        (1 - UNIFORM_SMOOTHING_WEIGHT) * probs
        + UNIFORM_SMOOTHING_WEIGHT / builder.n_pieces
    ).astype(np.float32)
