import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from plumbline.llm import fingerprints
from plumbline.llm.fingerprints import (
    estimate_containment,
    distinct_shingles,
    merge,
    merge_sketches_by,
    estimate_jaccard,
    sketch,
)
from tests.llm.corpus import (
    sort_rows,
    generate_text,
    make_texts_df,
    split_on_whitespace,
)
from tests.support import evaluate_column_function, make_df, collect_sorted_rows

PAIR_SCHEMA = "left string, right string"


def shingle_hashes(text: str | None) -> set[int]:
    """Hash each shingle as Spark hashes an array, seeding each element's hash with that of the preceding elements."""
    word_hashes = [
        xxh64_intdigest(word.encode(), 42) for word in split_on_whitespace(text)
    ]
    hashes = set()
    for start in range(max(len(word_hashes) - 4, 1) if word_hashes else 0):
        shingle_hash = 42
        for word_hash in word_hashes[start : start + 5]:
            shingle_hash = xxh64_intdigest(
                word_hash.to_bytes(8, "little"), shingle_hash
            )
        hashes.add(shingle_hash - (shingle_hash >> 63 << 64))
    return hashes


def make_number_sequence(start: int, stop: int) -> str:
    return " ".join(map(str, range(start, stop)))


def test_sketch_contains_smallest_hashes_of_full_text(spark, corpus):
    documents = spark.read.parquet(f"{corpus.folder}/documents.parquet")
    expected = [
        (row["doc_id"], sorted(shingle_hashes(row["text"]))[:64]) for row in corpus.rows
    ]
    assert collect_sorted_rows(
        fingerprints.fingerprint_documents(documents), "doc_id", "sketch"
    ) == sort_rows(expected)


def test_sketch_is_independent_of_chunk_size():
    texts = [generate_text(n, n) for n in (4, 5, 6, 11, 12, 500)]
    assert evaluate_column_function(
        lambda text: sketch(text, part_shingles=7), texts
    ) == evaluate_column_function(sketch, texts)


def test_merged_sketches_equal_full_text_sketch():
    [full_sketch] = evaluate_column_function(sketch, [make_number_sequence(0, 900)])
    halves = [(make_number_sequence(0, 504), make_number_sequence(500, 900))]
    assert evaluate_column_function(
        lambda left, right: merge(sketch(left), sketch(right)), halves, PAIR_SCHEMA
    ) == [full_sketch]
    chunks = [
        ("book", make_number_sequence(start, min(start + 14, 900)))
        for start in range(0, 900, 10)
    ]
    chunks += [(None, None), (None, "")]
    sketches_df = make_df("hash string, text string", chunks).select(
        "hash", sketch(F.col("text")).alias("sketch")
    )
    assert collect_sorted_rows(merge_sketches_by(sketches_df, ["hash"])) == [
        (None, []),
        ("book", full_sketch),
    ]


def estimate_similarities(pairs: list[tuple]) -> list[list]:
    def compute_metrics(left, right):
        left, right = sketch(left), sketch(right)
        return F.array(
            estimate_jaccard(left, right),
            estimate_containment(left, right),
            distinct_shingles(left),
        )

    return evaluate_column_function(compute_metrics, pairs, PAIR_SCHEMA)


def test_estimates_are_exact_for_small_sets():
    pairs = [
        (make_number_sequence(0, 14), make_number_sequence(5, 24)),
        ("a b", " a\nb "),
        (None, ""),
        ("", "a"),
        ("a", ""),
    ]
    pairs.append(("x " * 500, "x " * 5))
    assert estimate_similarities(pairs) == [
        [0.25, 0.5, 10],
        [1, 1, 1],
        [1, 1, 0],
        [0, 1, 0],
        [0, 0, 1],
        [1, 1, 1],
    ]


def test_estimates_are_unbiased_for_large_sets():
    pairs = [
        (
            make_number_sequence(start, start + 1004),
            make_number_sequence(start + 500, start + 2004),
        )
        for start in range(0, 300_000, 3000)
    ]
    assert np.mean(estimate_similarities(pairs), axis=0) == pytest.approx(
        [0.25, 0.5, 1000], rel=0.05
    )


def test_plan_has_no_python_udfs():
    plan = (
        fingerprints.fingerprint_documents(make_texts_df(["a"]).repartition(1))
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert not any(name in plan.toString() for name in ("Python", "Pandas", "Arrow"))
