import random
from collections import defaultdict

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from plumbline.llm import decontamination, queries
from plumbline.llm.decontamination import BenchmarkIndex
from tests.llm.corpus import ITEMS_SCHEMA, sort_rows, sha256, terms_of, make_texts_df
from tests.support import make_df, get_physical_plan, collect_sorted_rows


def brute_force_matches(
    items: list[tuple], texts: list[str | None], size: int = 10
) -> list[tuple[set, list]]:
    """Return the matched word positions and matching benchmark item IDs for each text."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = terms_of(text)
        for start in range(max(len(words) - size + 1, 1) if words else 0):
            item_ids_by_ngram[tuple(words[start : start + size])].add(item_id)
    ngram_lengths = set(map(len, item_ids_by_ngram))
    results = []
    for words in map(terms_of, texts):
        matched_positions, matched_ids = set(), set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        results.append((matched_positions, sorted(map(str, matched_ids - {None}))))
    return results


def assert_matches_brute_force(
    items: list[tuple], texts: list[str], size: int, **options
) -> None:
    matches_df = BenchmarkIndex(make_df(ITEMS_SCHEMA, items), size, **options).find_in(
        make_texts_df(texts)
    )
    rows = collect_sorted_rows(matches_df, "document.doc_id", "spans", "item_ids")
    actual = [
        ({position for span in spans for position in range(*span)}, ids)
        for _, spans, ids in rows
    ]
    assert actual == brute_force_matches(items, texts, size)
    assert all(
        earlier.end < later.start
        for _, spans, _ in rows
        for earlier, later in zip(spans, spans[1:])
    )


def make_random_case(seed: int) -> tuple[list[tuple], list[str]]:
    rng = random.Random(seed)
    items = [(n, " ".join(rng.choices("abcd", k=rng.randint(3, 9)))) for n in range(12)]
    return items, [
        " ".join(rng.choices("abcdA", k=length))
        for length in (*range(12), 255, 256, 257, 260, 1500)
    ]


def test_contamination_report_matches_brute_force(spark, corpus):
    texts = [row["text"] for row in corpus.rows]
    expected = [
        (
            row["doc_id"],
            len(terms_of(row["text"])),
            len(positions),
            len(ids),
            sha256(",".join(ids)),
            bool(positions),
        )
        for row, (positions, ids) in zip(
            corpus.rows, brute_force_matches(corpus.items, texts)
        )
    ]
    assert collect_sorted_rows(
        queries.contamination_report(spark, corpus.folder)
    ) == sort_rows(expected)
    assert {row[-1] for row in expected} == ({False, True} if texts else set())


def test_finds_overlapping_and_nested_ngrams_across_chunk_boundaries():
    assert_matches_brute_force(*make_random_case(1), size=6)


def test_benchmark_split_across_broadcasts_matches_brute_force():
    items, texts = make_random_case(2)
    assert (
        len(BenchmarkIndex(make_df(ITEMS_SCHEMA, items), 5, block_bytes=900)._blocks)
        > 2
    )
    assert_matches_brute_force(items, texts, 5, block_bytes=900)


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        decontamination, "_hash", lambda word_hashes: F.xxhash64(word_hashes) % 2
    )
    assert_matches_brute_force(*make_random_case(3), size=5)


def test_matching_is_case_insensitive_for_ascii_only():
    assert_matches_brute_force(
        [(1, "École Straße")], ["ÉCOLE STRAßE", "école straße", "École STRASSE"], 2
    )


def test_removes_contaminated_spans_or_documents_and_preserves_other_data():
    benchmark = BenchmarkIndex(
        make_df(
            ITEMS_SCHEMA, [(1, "What is the capital of Peru?"), (2, "Lima, surely")]
        ),
        4,
    )
    texts = [
        "  «Quiz»: WHAT is the\tcapital of Peru?\nLima surely. Next,  é",
        "- lima surely",
    ]
    texts += ["is the capital", "", None]
    documents = make_texts_df(texts).withColumn("pieces", F.lit("own"))
    expected_texts = ["  «Quiz»: Next,  é", "- ", *texts[2:]]
    assert collect_sorted_rows(benchmark.remove_spans(documents)) == [
        (n, text, "own") for n, text in enumerate(expected_texts)
    ]
    assert (
        collect_sorted_rows(benchmark.remove_documents(documents))
        == collect_sorted_rows(documents)[2:]
    )
    assert collect_sorted_rows(
        benchmark.remove_documents(documents, 0.8), "doc_id"
    ) == [(0,), (2,), (3,), (4,)]


@pytest.mark.parametrize("items", [[], [(1, None), (2, "?!")]])
def test_benchmark_without_words_matches_nothing(items):
    assert_matches_brute_force(items, ["some words", "", None], 3)


def test_plans_have_no_python_udfs_and_scan_shuffles_only_matches(
    spark, awkward_dir, monkeypatch
):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        return original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    queries.contamination_report(spark, awkward_dir)
    assert not any(
        name in plan for plan in plans for name in ("Python", "Arrow", "Pandas")
    )
    [scan_plan] = [plan for plan in plans if "word_hashes" in plan]
    assert (
        "BroadcastHashJoin" in scan_plan
        and scan_plan.count("Exchange hashpartitioning") == 1
    )
