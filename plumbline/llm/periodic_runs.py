"""Detect and collapse consecutively repeated word sequences, as found in spam and looping model output."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.llm.diagonals import PeriodicRun, RunCriteria, find_runs
from plumbline.llm.frames import arrow_schema, batch_slices
from plumbline.llm.words import encode_words

_RUNS_SCHEMA = "n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, n_dropped bigint, kept binary"
_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])


def collapse_periodic_runs(
    documents: DataFrame, criteria: RunCriteria = RunCriteria()
) -> DataFrame:
    """Find every periodic run of words in each ``text`` and keep only its first period. Requires no shuffle.

    Words are split on ASCII whitespace and compared without normalisation. A run is a maximal span, long enough to meet
    ``criteria``, in which words one period apart are equal. Periods may have any length, and runs may overlap or be
    nested. The result has one row per row of ``documents``:

    * ``document``: the input row as a struct, which avoids name collisions with the output columns;
    * ``n_words`` and ``runs``: each run's 0-based ``start``, ``length`` and smallest ``period``, sorted by start and period;
    * ``n_dropped``: the number of words that fall in a run after its first period;
    * ``collapsed_text``: the text with those words and their preceding whitespace removed, otherwise unchanged.

    A null text has no words and stays null. Rows are processed independently, so ids may be null or duplicated,
    duplicate rows get the same result, and empty input yields no rows. A text of n words takes O(n log^2 n) time in the
    worst case and about 100 bytes per word.
    """
    result_type = pa.struct(arrow_schema(_RUNS_SCHEMA))

    @F.arrow_udf(_RUNS_SCHEMA)
    def collapse_runs_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                result
                for batch_slice in batch_slices(texts)
                for result in _detect_and_collapse_runs(texts[batch_slice], criteria)
            ],
            result_type,
        )

    text = F.col("document.text")
    wrapped = documents.select(F.struct("*").alias("document"))
    with_runs = wrapped.withColumn(
        "found", collapse_runs_udf(F.coalesce(text, F.lit("")).cast("binary"))
    ).select("document", "found.*")
    return with_runs.withColumn(
        "collapsed_text", F.coalesce(F.col("kept").cast("string"), text)
    ).drop("kept")


def _detect_and_collapse_runs(texts: pa.Array, criteria: RunCriteria) -> list[tuple]:
    """Return the ``_RUNS_SCHEMA`` fields for each text. ``kept`` is null if no words are dropped."""
    words = encode_words(texts)
    text_offsets = np.cumsum(words.counts) - words.counts
    runs_by_text: list[list[PeriodicRun]] = [[] for _ in range(len(texts))]
    # Give each text a disjoint range of word codes so that no seed match or run crosses a text boundary.
    for run in find_runs(words.owners * len(words.distinct) + words.codes, criteria):
        text_index = words.owners[run.start]
        runs_by_text[text_index].append(
            run._replace(start=run.start - int(text_offsets[text_index]))
        )
    return [
        (
            n_words,
            runs,
            *(_collapse_runs(text.as_py(), n_words, runs) if runs else (0, None)),
        )
        for text, n_words, runs in zip(texts, words.counts.tolist(), runs_by_text)
    ]


def _collapse_runs(
    text: bytes, n_words: int, runs: list[PeriodicRun]
) -> tuple[int, bytes]:
    """Drop all but the first period of each run, returning the number of dropped words and the remaining text."""
    keep_mask = np.ones(n_words + 1, bool)
    for start, length, period in runs:
        keep_mask[start + period : start + length] = False
    text_bytes = np.frombuffer(text, np.uint8)
    is_space = np.append(_IS_SPACE[text_bytes], True)
    word_ends = np.flatnonzero(~is_space[:-1] & is_space[1:]) + 1
    # Each word's segment includes its preceding whitespace. Trailing whitespace forms one extra segment.
    segment_lengths = np.diff(word_ends, prepend=0, append=len(text))
    return (
        int((~keep_mask).sum()),
        text_bytes[np.repeat(keep_mask, segment_lengths)].tobytes(),
    )
