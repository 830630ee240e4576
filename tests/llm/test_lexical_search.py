import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plumbline.llm import queries, top_documents
from plumbline.llm.lexical_search import Bm25, LexicalIndex
from plumbline.llm.top_documents import Postings
from tests.llm.corpus import ITEMS_SCHEMA, sort_rows, terms_of, make_texts_df
from tests.support import make_df, collect_sorted_rows, scoped_setting


def brute_force_bm25_top_k(
    items: list[tuple], documents: list[tuple], k: int, k1: int = 20, b: int = 50
) -> list[tuple]:
    doc_term_counts = [
        (doc_id, counts)
        for doc_id, text in documents
        if (counts := Counter(terms_of(text)))
    ]
    n_docs = len(doc_term_counts)
    total_terms = sum(counts.total() for _, counts in doc_term_counts)
    doc_freqs = Counter(term for _, counts in doc_term_counts for term in counts)
    idf = {
        term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq + 1)))
        for term, doc_freq in doc_freqs.items()
    }
    query_terms, rows = defaultdict(set), []
    for item_id, text in items:
        query_terms[item_id].update(terms_of(text))
    for item_id, terms in query_terms.items():
        doc_scores = []
        for doc_id, counts in doc_term_counts:
            length_norm = k1 * (100 - b + b * counts.total() * n_docs // total_terms)
            term_scores = [
                idf[t] * (10**9 * counts[t] // (1000 * counts[t] + length_norm))
                for t in terms & counts.keys()
            ]
            doc_scores.append((doc_id, sum(term_scores)))
        top_k = sorted(
            doc_scores, key=lambda pair: (-pair[1], pair[0] is None, pair[0])
        )[:k]
        rows += [
            (item_id, rank, doc_id, score)
            for rank, (doc_id, score) in enumerate(top_k, 1)
            if score > 0
        ]
    return sort_rows(rows)


def test_benchmark_matches_equal_brute_force(spark, corpus):
    expected = brute_force_bm25_top_k(
        corpus.items, [(row["doc_id"], row["text"]) for row in corpus.rows], 50
    )
    matches_df = queries.benchmark_matches(spark, corpus.folder)
    assert collect_sorted_rows(matches_df) == expected and bool(expected) == bool(
        corpus.rows
    )
    assert matches_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]


def test_breaks_ties_by_doc_id_across_shards_and_query_blocks(spark):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices("abcdefgh", weights=range(1, 9), k=rng.randint(0, 3)))
        for _ in range(400)
    ]
    documents = [
        *zip(rng.sample(range(-50, 900), 400), texts),
        (None, "a"),
        (None, "z"),
        (7, "z"),
        (7, "z"),
    ]
    items = [(n, " ".join(rng.sample("abcdefghy", 3))) for n in range(6)] + [
        (None, "z z")
    ]
    with scoped_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "20"):
        index = LexicalIndex.build(
            make_df("doc_id bigint, text string", documents), shard_bytes=1200
        )
    assert index.shards.count() > 8
    matches_df = LexicalIndex(index.shards.coalesce(2)).search(
        make_df(ITEMS_SCHEMA, items), 5, Bm25(12, 75), block_bytes=200
    )
    assert collect_sorted_rows(matches_df) == brute_force_bm25_top_k(
        items, documents, 5, 12, 75
    )


def test_persisted_index_can_be_extended_with_shards_from_another_index(
    spark, tmp_path
):
    texts = ["old news", "more old news", "", "new words", "news"]
    items = [(1, "News, words")]
    LexicalIndex.build(
        make_texts_df(texts).filter("doc_id < 3"), str(tmp_path / "first")
    )
    LexicalIndex.build(
        make_texts_df(texts).filter("doc_id >= 3"), str(tmp_path / "second")
    )
    index = LexicalIndex(spark.read.parquet(f"{tmp_path}/*"))
    assert (index.n_documents, index.n_terms) == (4, 8)
    assert collect_sorted_rows(
        index.search(make_df(ITEMS_SCHEMA, items), 3)
    ) == brute_force_bm25_top_k(items, list(enumerate(texts)), 3)


@pytest.mark.parametrize(
    "items", [[], [(1, None), (2, "unheard")], [(1, "everywhere")]]
)
def test_queries_without_positive_scores_return_no_rows(items):
    assert (
        collect_sorted_rows(
            LexicalIndex.build(make_texts_df(["everywhere"] * 600)).search(
                make_df(ITEMS_SCHEMA, items), 3
            )
        )
        == []
    )


def postings(gains: dict[int, int]) -> Postings:
    return Postings(
        np.array(sorted(gains), np.int32),
        np.array([gains[doc_id] for doc_id in sorted(gains)]),
    )


@settings(max_examples=1000)
@given(
    lists=st.lists(
        st.dictionaries(st.integers(0, 30), st.integers(0, 6), min_size=1, max_size=30),
        max_size=6,
    ),
    k=st.integers(1, 6),
    longest_short=st.integers(0, 12),
    threshold=st.integers(1, 9),
)
def test_top_k_with_pruning_matches_exhaustive_scoring(
    lists, k, longest_short, threshold
):
    scores = sum(map(Counter, lists), Counter())
    expected = sorted(
        (pair for pair in scores.items() if pair[1] >= threshold),
        key=lambda pair: (-pair[1], pair[0]),
    )
    assert (
        top_documents.top_k_documents(
            list(map(postings, lists)), k, longest_short, threshold
        )
        == expected[:k]
    )


def test_long_postings_lists_are_not_fully_scanned(monkeypatch):
    rng = random.Random(0)
    take_calls = []
    original_take = top_documents._PostingsCursor.take
    monkeypatch.setattr(
        top_documents._PostingsCursor,
        "take",
        lambda cursor, target: take_calls.append(target)
        or original_take(cursor, target),
    )
    common_postings = [{n: rng.randint(1, 9) for n in range(20_000)} for _ in range(5)]
    rare_postings = [
        {n: rng.randint(100, 900) for n in rng.sample(range(20_000), 200)}
        for _ in range(5)
    ]
    top_k = top_documents.top_k_documents(
        list(map(postings, common_postings + rare_postings)), 10, 500
    )
    assert [score for _, score in top_k] == [
        score
        for _, score in sum(
            map(Counter, common_postings + rare_postings), Counter()
        ).most_common(10)
    ]
    assert len(take_calls) < 200
