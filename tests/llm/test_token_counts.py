import random
import tracemalloc

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from plumbline.llm import queries, token_counts
from plumbline.llm.frames import resolve_tokenizer_path
from plumbline.llm.recipe import SENTENCEPIECE_MODEL_FILE
from plumbline.llm.token_counts import (
    TokenCounter,
    count_merges,
    count_merges_compactly,
    count_tokens,
)
from tests.llm.corpus import sort_rows, generate_text
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )


@pytest.fixture(scope="module")
def counter() -> TokenCounter:
    return TokenCounter(resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE))


def test_token_counts_match_sentencepiece(spark, corpus, library):
    expected = []
    for row in corpus.rows:
        n_tokens = len(library.encode(row["text"] or ""))
        expected.append(
            (
                row["doc_id"],
                len((row["text"] or "").encode()),
                n_tokens,
                n_tokens > 4096,
            )
        )
    assert collect_sorted_rows(queries.token_counts(spark, corpus.folder)) == sort_rows(
        expected
    )


def test_merges_lowest_rank_first_and_breaks_ties_by_leftmost_position():
    assert count_merges("abcd", {"ab": 1, "cd": 2, "bc": 3}) == 2
    assert count_merges("abcd", {"ab": 2, "cd": 3, "bc": 1}) == 1
    assert count_merges("aaab", {"aa": 1, "ab": 2}) == 2
    assert count_merges("aaaa", {"aa": 1, "aaaa": 2}) == 3
    assert count_merges("", {}) == count_merges("a", {}) == 0


@settings(max_examples=1000)
@given(
    st.text("ab", max_size=30),
    st.dictionaries(st.text("ab", min_size=2, max_size=4), st.integers(0, 4)),
)
def test_compact_merging_matches_count_merges_including_tied_ranks(text, ranks):
    assert count_merges_compactly(text, ranks) == count_merges(text, ranks)


@settings(max_examples=300)
@given(
    st.lists(st.text() | st.text("ab the▁ \t\r\n.;)}=-é梦🙂", max_size=60), max_size=5)
)
def test_counts_match_sentencepiece_for_arbitrary_text(counter, library, texts):
    assert counter.count(texts).tolist() == [
        len(library.encode(text)) for text in texts
    ]


def test_counts_match_sentencepiece_for_every_vocabulary_piece(counter, library):
    texts = [
        library.id_to_piece(piece_id) for piece_id in range(library.get_piece_size())
    ]
    assert counter.count(texts).tolist() == [
        len(ids) for ids in library.encode(texts, num_threads=1)
    ]


def test_peak_memory_is_bounded_for_long_text_without_whitespace(counter, library):
    text = "".join(random.Random(0).choices("acgt", k=200_000))
    tracemalloc.start()
    counts, (_, peak_bytes) = counter.count([text]), tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert counts.tolist() == [len(library.encode(text))] and peak_bytes < 30 * len(
        text
    )


def test_cache_eviction_does_not_change_counts(counter, library, monkeypatch):
    monkeypatch.setattr(token_counts, "REMEMBERED_SEGMENTS", 5)
    for seed in range(3):
        assert counter.count([generate_text(200, seed)]).tolist() == [
            len(library.encode(generate_text(200, seed)))
        ]


def test_invalid_utf8_bytes_count_as_replacement_characters(spark, library):
    # The text intentionally contains invalid UTF-8.
    invalid_utf8_df = spark.range(1).select(
        F.col("id").alias("doc_id"), F.lit(b"a \xff b").cast("string").alias("text")
    )
    assert collect_sorted_rows(
        count_tokens(invalid_utf8_df, resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE))
    ) == [(0, 5, len(library.encode("a � b")))]
