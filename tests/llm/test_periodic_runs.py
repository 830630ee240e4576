import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plumbline.llm import diagonals, queries
from plumbline.llm.diagonals import RunCriteria, find_runs
from plumbline.llm.periodic_runs import collapse_periodic_runs
from tests.llm.corpus import (
    sort_rows,
    generate_text,
    sha256,
    make_texts_df,
    split_on_whitespace,
)
from tests.support import get_physical_plan, collect_sorted_rows


def brute_force_runs(items: list, criteria: RunCriteria = RunCriteria()) -> list[tuple]:
    """Find runs by checking every period at every position. A span matching several periods keeps the smallest."""
    codes = np.unique(np.array(items, object), return_inverse=True)[1].astype(np.int32)
    period_by_span = {}
    for period in range(1, len(items) // criteria.min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(codes[period:] == codes[:-period], prepend=False, append=False)
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        is_run = lengths >= max(criteria.min_length, criteria.min_repeats * period)
        for span in zip(starts[is_run].tolist(), lengths[is_run].tolist()):
            period_by_span.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def brute_force_report(doc_id: int | None, words: list[str]) -> tuple:
    runs = brute_force_runs(words)
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    longest_run = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    return (
        doc_id,
        len(runs),
        *(
            (*longest_run, 1000 * longest_run[1] // longest_run[2])
            if runs
            else [None] * 4
        ),
        sha256(
            "".join(f"{start},{length},{period}\n" for start, length, period in runs)
        ),
        sha256(
            " ".join(
                word for pos, word in enumerate(words) if pos not in dropped_positions
            )
        ),
    )


def fibonacci_word(length: int) -> list[int]:
    previous, current = [0], [0, 1]
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


def repeated(pieces: list[list[int]], times: int, more: int) -> list[int]:
    pattern = sum(pieces, [])
    return (pattern * times + pattern[:more])[:900]


NESTED_REPEATS = st.recursive(
    st.lists(st.integers(0, 2), max_size=5),
    lambda inner: st.builds(
        repeated, st.lists(inner, max_size=3), st.integers(1, 6), st.integers(0, 9)
    ),
    max_leaves=8,
)


@settings(max_examples=1000)
@given(
    items=NESTED_REPEATS,
    shape=st.just(RunCriteria())
    | st.builds(RunCriteria, st.integers(1, 15), st.integers(2, 5)),
)
def test_runs_match_brute_force(items, shape):
    assert find_runs(np.array(items, np.int64), shape) == brute_force_runs(items, shape)


@pytest.mark.parametrize("period", [1, 2, 5, 6, 18, 19, 57, 58, 174, 175, 526])
def test_detects_run_at_min_length_even_without_a_unique_short_ngram(period):
    pattern = [*fibonacci_word(period - 1), 1]
    min_length = max(6, 4 * period)
    for length in (min_length - 1, min_length):
        items = [7, *(pattern * 6)[:length], 8]
        assert find_runs(np.array(items)) == brute_force_runs(items)
    assert any(run.length == min_length for run in find_runs(np.array(items)))


def test_run_is_extended_once_regardless_of_seed_count(monkeypatch):
    extension_calls = []
    original_first_mismatch = diagonals._first_mismatch
    monkeypatch.setattr(
        diagonals,
        "_first_mismatch",
        lambda *args: extension_calls.append(args[1:])
        or original_first_mismatch(*args),
    )
    items = np.concatenate([np.zeros(300_000, np.int64), np.arange(300_000) % 1000 + 1])
    assert find_runs(items) == [(0, 300_000, 1), (300_000, 300_000, 1000)]
    assert len(extension_calls) == 2


def test_report_matches_brute_force(spark, corpus):
    report_df = queries.periodic_run_report(
        spark.read.parquet(f"{corpus.folder}/documents.parquet")
    )
    expected = [
        brute_force_report(row["doc_id"], split_on_whitespace(row["text"]))
        for row in corpus.rows
    ]
    assert collect_sorted_rows(report_df) == sort_rows(expected)
    assert {dtype for _, dtype in report_df.dtypes[:6]} == {"bigint"}


def test_report_handles_ties_nested_runs_and_document_boundaries():
    texts = [
        "a " * 8 + "b c " * 4,
        ("x " * 6 + "y ") * 4,
        "a a a",
        "a a a",
        "a A a a a a a",
    ]
    texts.append((generate_text(3000, 1) + " ") * 5)
    expected = [
        brute_force_report(n, split_on_whitespace(text)) for n, text in enumerate(texts)
    ]
    assert (
        collect_sorted_rows(
            queries.periodic_run_report(make_texts_df(texts).coalesce(1))
        )
        == expected
    )
    assert [row[1:5] for row in expected[:3]] == [
        (2, 0, 8, 1),
        (5, 0, 28, 7),
        (0, None, None, None),
    ]


def test_collapse_preserves_whitespace_outside_runs():
    texts = ["\tso  é\né é é é é é\r\nends ", "ha " * 9, " plain  text ", "", None]
    collapsed_df = collapse_periodic_runs(make_texts_df(texts))
    assert collect_sorted_rows(
        collapsed_df, "document.doc_id", "n_words", "n_dropped", "collapsed_text"
    ) == [
        (0, 9, 6, "\tso  é\r\nends "),
        (1, 9, 8, "ha "),
        (2, 2, 0, " plain  text "),
        (3, 0, 0, ""),
        (4, 0, 0, None),
    ]
    assert (
        "Exchange" not in get_physical_plan(collapsed_df)
        and get_physical_plan(collapsed_df).count("find(") == 1
    )


def test_run_criteria_require_at_least_two_repeats():
    with pytest.raises(ValueError, match="two periods"):
        RunCriteria(min_repeats=1)
