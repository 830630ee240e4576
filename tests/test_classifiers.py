"""Tests for training, persisting and applying classifiers on small inputs."""

import random
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from plumbline.classify import evaluation, features, scoring, training
from plumbline.classify.features import GENERAL, Name, build_training_sets
from plumbline.classify.scoring import Classifiers
from plumbline.classify.store import classifier_table
from plumbline.classify.training import (
    TrainingSummary,
    fit_classifiers,
    plan_fit_batches,
)
from plumbline.operators.joins import Lookup
from plumbline.sinks.lake import Lake
from tests.ideal_classifier import ReferenceClassifier
from tests.support import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
    scoped_setting,
)

CATEGORY, TYPE, CLASS = (Name(feature, GENERAL) for feature in features.FEATURE_LABELS)
TEXTS = [
    "NEW home",
    "fix, fix the roof!",
    "raze",
    "unheard of",
    "",
    None,
    "été " * 500 + "shop",
]


def generate_synthetic_examples() -> list[tuple]:
    """Generate noisy examples with three categories, a single type and two classes."""
    rng = random.Random(0)
    verbs = {
        "New": ["new", "erect"],
        "Repair": ["fix", "roof"],
        "Demolition": ["raze", "été"],
    }
    rows = []
    for _ in range(150):
        category = rng.choice(list(verbs))
        is_home = rng.random() < 0.7
        words = [
            *rng.choices(verbs[category], k=2),
            "home" if is_home else "shop",
            f"lot{rng.randrange(60)}",
        ]
        label = category if rng.random() < 0.9 else rng.choice([*verbs, None])
        rows.append(
            (
                " ".join(words),
                label,
                "House",
                "Residential" if is_home else "Commercial",
            )
        )
    rows += [rows[0]] * 60 + [
        ("", "New", "House", "Residential"),
        ("a ½", "Repair", None, None),
        (None, "Unused", "Shed", "Public"),
    ]
    return [(n, "Alder", *row) for n, row in enumerate(rows)]


EXAMPLES = generate_synthetic_examples()
REFERENCE_CLASSIFIERS = {
    CATEGORY: ReferenceClassifier([(e[2], e[3]) for e in EXAMPLES]),
    CLASS: ReferenceClassifier([(e[2], e[5]) for e in EXAMPLES]),
}


def fit(lake):
    return fit_classifiers(
        lake,
        make_df("labeled_permits", EXAMPLES),
        build_training_sets(subsets=[GENERAL]),
    )


def texts():
    return make_df("n int, text string", list(enumerate(TEXTS)))


@pytest.fixture(scope="module")
def fitted(spark, tmp_path_factory) -> Lake:
    lake = Lake(spark, str(tmp_path_factory.mktemp("classifiers")))
    fit(lake)
    return lake


def assert_at_optimum(lake, references=REFERENCE_CLASSIFIERS) -> None:
    for name, reference in references.items():
        rows_by_term = {
            row.term: row
            for row in classifier_table(lake).read_where(**name._asdict()).collect()
        }
        assert rows_by_term[
            None
        ].labels == reference.labels and rows_by_term.keys() == {None, *reference.terms}
        assert [rows_by_term[term].idf for term in reference.terms] == pytest.approx(
            reference.idf
        )
        stored_coefficients = np.array(
            [rows_by_term[term].coefficients for term in (*reference.terms, None)]
        )
        assert np.diff(stored_coefficients) == pytest.approx(
            np.diff(reference.coefficients), abs=0.01
        )


def test_multinomial_and_binomial_fits_converge_to_optimum(fitted):
    assert_at_optimum(fitted)


def test_fits_over_memory_budget_converge_sequentially_and_read_input_once(
    spark, lake, caplog
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    labeled_df = make_df("labeled_permits", EXAMPLES)
    training_sets = build_training_sets(subsets=[GENERAL])
    summaries = fit_classifiers(
        lake,
        labeled_df.mapInArrow(count_rows, labeled_df.schema),
        training_sets,
        solver_bytes=1,
    )
    assert_at_optimum(lake)
    assert rows_read.value == len(EXAMPLES)
    assert summaries[CLASS].training_rows == sum(
        e[2] is not None and e[5] is not None for e in EXAMPLES
    )
    assert caplog.text.count("is fitted alone") == 2


def test_fit_batches_respect_memory_budget_and_include_every_classifier():
    summaries = {
        Name(str(terms), GENERAL): TrainingSummary(9, terms, ["a", "b"])
        for terms in (100, 900, 400, 5000, 600, 0)
    }
    batches = plan_fit_batches(
        summaries, TrainingSummary(9, 1010, ["a", "b"]).solver_bytes
    )
    assert [[name.feature for name in batch] for batch in batches] == [
        ["5000"],
        ["900", "100", "0"],
        ["600", "400"],
    ]


def test_fit_over_many_partitions_converges_to_same_optimum(spark, lake):
    with scoped_setting(spark, "spark.sql.files.maxRecordsPerFile", "40"):
        fit(lake)
    assert_at_optimum(lake)


def test_single_classifier_vectors_are_partitioned_by_term_occurrences(
    lake, monkeypatch
):
    def spy_coefficients(vectors_df, summary):
        file_counts.append(len(vectors_df.inputFiles()))
        return original_coefficients(vectors_df, summary)

    file_counts = []
    original_coefficients = training._coefficients
    monkeypatch.setattr(training, "_coefficients", spy_coefficients)
    monkeypatch.setattr(training, "_OCCURRENCES_PER_TASK", 200)
    fit_classifiers(
        lake,
        make_df("labeled_permits", EXAMPLES),
        build_training_sets(["Category"], [GENERAL]),
    )
    assert file_counts == [3]
    assert_at_optimum(lake, {CATEGORY: REFERENCE_CLASSIFIERS[CATEGORY]})


def test_texts_in_single_large_split_are_counted_in_parallel(spark, lake, monkeypatch):
    def spy_distinct_examples(examples_df):
        task_counts.append(
            examples_df.select(F.spark_partition_id()).distinct().count()
        )
        return original_distinct_examples(examples_df)

    task_counts = []
    original_distinct_examples = features.distinct_examples
    monkeypatch.setattr(features, "distinct_examples", spy_distinct_examples)
    # Single digits do not count as terms, so these texts are large but the vocabulary has only two terms.
    digits = (
        "regexp_replace(concat(sha2(string(id), 512), sha2(string(-id), 512)), '', ' ')"
    )
    labeled_df = spark.range(0, 15_000, 1, 1).selectExpr(
        f"concat('job', id % 2, {digits}) AS description_processed",
        "string(id % 2) AS label_category",
    )
    summary = fit_classifiers(
        lake, labeled_df, build_training_sets(["Category"], [GENERAL])
    )[CATEGORY]
    assert task_counts[0] >= 3 and (summary.training_rows, summary.terms) == (15_000, 2)


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 0])
def test_terms_are_exploded_only_when_vocabulary_exceeds_broadcast_limit(
    lake, monkeypatch, max_broadcast_bytes
):
    def spy_vectors(*args):
        vector_dfs.append(original_vectors(*args))
        return vector_dfs[-1]

    vector_dfs = []
    original_vectors = training._vectors
    monkeypatch.setattr(training, "_vectors", spy_vectors)
    monkeypatch.setattr(
        training, "Lookup", partial(Lookup, max_broadcast_bytes=max_broadcast_bytes)
    )
    fit(lake)
    assert ("Generate" in get_physical_plan(vector_dfs[0])) == (
        max_broadcast_bytes == 0
    )
    assert_at_optimum(lake)


def test_solver_task_count_scales_with_term_occurrences(lake, monkeypatch):
    def spy_coefficients(vectors_df, summary):
        task_counts.append(vectors_df.rdd.getNumPartitions())
        return original_coefficients(vectors_df, summary)

    task_counts = []
    original_coefficients = training._coefficients
    training_sets = build_training_sets(["Category"], [GENERAL])
    monkeypatch.setattr(training, "_coefficients", spy_coefficients)
    monkeypatch.setattr(training, "_OCCURRENCES_PER_TASK", 100)
    fit_classifiers(lake, make_df("labeled_permits", EXAMPLES), training_sets)
    assert task_counts == [1]
    monkeypatch.setattr(training, "_OCCURRENCES_PER_SOLVER_TASK", 300)
    fit_classifiers(lake, make_df("labeled_permits", EXAMPLES), training_sets)
    assert task_counts == [1, 2]
    assert_at_optimum(lake, {CATEGORY: REFERENCE_CLASSIFIERS[CATEGORY]})


@pytest.mark.parametrize("faint_terms", [5, 6])
def test_single_occurrence_terms_in_long_text_do_not_slow_convergence(
    lake, caplog, faint_terms
):
    long_text = "new home " * 5000 + " ".join(f"faint{n}" for n in range(faint_terms))
    examples = [*EXAMPLES, (len(EXAMPLES), "Alder", long_text, "Repair", None, None)]
    with caplog.at_level("INFO", "plumbline.classify.training"):
        fit_classifiers(
            lake,
            make_df("labeled_permits", examples),
            build_training_sets(["Category"], [GENERAL]),
        )
    [(_, iterations, _)] = [
        record.args for record in caplog.records if "iterations" in record.msg
    ]
    assert iterations < 100
    assert_at_optimum(
        lake, {CATEGORY: ReferenceClassifier([(e[2], e[3]) for e in examples])}
    )


def test_mix_of_rare_and_common_terms_converges_quickly_with_sparse_vectors(
    lake, caplog, monkeypatch
):
    def spy_coefficients(vectors_df, summary):
        nonzero_counts.extend(
            len(row.features.indices)
            for row in vectors_df.filter("copies >= 1").collect()
        )
        return original_coefficients(vectors_df, summary)

    nonzero_counts = []
    original_coefficients = training._coefficients
    rng = random.Random(1)
    monkeypatch.setattr(training, "_coefficients", spy_coefficients)
    # Synthetic data: the verb determines the category, except that 10% of examples get a random label.
    verbs = {"New": "erect", "Repair": "fix", "Demolition": "raze"}
    examples = []
    for n in range(3000):
        category = rng.choice(list(verbs))
        noun = rng.choice(["home", "shop", "barn"])
        label = category if rng.random() < 0.9 else rng.choice(list(verbs))
        examples.append(
            (n, None, f"{verbs[category]} {noun} lot{rng.randrange(600)}", label)
        )
    with caplog.at_level("INFO", "plumbline.classify.training"):
        fit_classifiers(
            lake,
            make_df("labeled_permits", examples),
            build_training_sets(["Category"], [GENERAL]),
        )
    [(_, iterations, _)] = [
        record.args for record in caplog.records if "iterations" in record.msg
    ]
    assert (set(nonzero_counts), iterations < 30) == ({4}, True), iterations
    assert_at_optimum(
        lake, {CATEGORY: ReferenceClassifier([example[2:] for example in examples])}
    )


def test_padding_rows_for_large_vocabulary_are_distributed_across_solver_tasks(
    lake, monkeypatch
):
    def spy_coefficients(vectors_df, summary):
        padding_df = vectors_df.withColumn("task", F.spark_partition_id()).filter(
            "copies < 1"
        )
        rows_per_task.extend(
            row["count"] for row in padding_df.groupBy("task").count().collect()
        )
        return original_coefficients(vectors_df, summary)

    rows_per_task = []
    original_coefficients = training._coefficients
    monkeypatch.setattr(training, "_coefficients", spy_coefficients)
    monkeypatch.setattr(training, "_OCCURRENCES_PER_SOLVER_TASK", 100)
    summaries = fit_classifiers(
        lake,
        make_df("labeled_permits", EXAMPLES),
        build_training_sets(["Category"], [GENERAL]),
    )
    assert (
        sum(rows_per_task) == 2 * summaries[CATEGORY].faint_terms > 100
        and max(rows_per_task) <= 50
    )
    assert_at_optimum(lake, {CATEGORY: REFERENCE_CLASSIFIERS[CATEGORY]})


def test_block_size_scales_with_vocabulary_up_to_limit(lake, monkeypatch):
    def spy_regression(**kwargs):
        block_sizes_mb.append(kwargs.get("maxBlockSizeInMB"))
        return original_regression(**kwargs)

    block_sizes_mb = []
    original_regression = training.LogisticRegression
    monkeypatch.setattr(training, "LogisticRegression", spy_regression)
    examples = [
        (n, None, " ".join(f"job{n}_{term}" for term in range(2000)), f"kind {n}")
        for n in range(2)
    ]
    fit_classifiers(
        lake,
        make_df("labeled_permits", examples),
        build_training_sets(["Category"], [GENERAL]),
    )
    assert block_sizes_mb == [3] and [
        training._block_megabytes(TrainingSummary(terms=terms)) for terms in (1, 10**7)
    ] == [1, 16]


def test_learns_hundreds_of_labels(lake):
    examples_df = make_df(
        "labeled_permits", [(n, None, f"job{n}", f"kind {n}") for n in range(300)]
    )
    fit_classifiers(lake, examples_df, build_training_sets(["Category"], [GENERAL]))
    scored_df = scoring.score(lake, CATEGORY, examples_df, "description_processed")
    assert scored_df.filter("predicted = label_category").count() == 300


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 0])
def test_stored_classifier_predictions_match_reference_with_and_without_broadcast(
    fitted, max_broadcast_bytes
):
    output_columns = {CATEGORY: "category", TYPE: "type", CLASS: "use"}
    predictions_df = Classifiers(fitted, output_columns, max_broadcast_bytes).predict(
        texts(), "text", output_columns
    )
    null_predictions = [None] * len(TEXTS)
    expected = zip(
        range(len(TEXTS)),
        TEXTS,
        REFERENCE_CLASSIFIERS[CATEGORY].predict(TEXTS),
        null_predictions,
        REFERENCE_CLASSIFIERS[CLASS].predict(TEXTS),
    )
    assert collect_sorted_rows(predictions_df) == list(expected)


def test_missing_classifier_raises(fitted, lake):
    for model_lake in (fitted, lake):
        with pytest.raises(FileNotFoundError):
            scoring.score(model_lake, Name("Type", "Chicago"), texts(), "text")


def test_save_failure_fails_the_job(spark, tmp_path):
    (tmp_path / "classifiers").write_text("a file where a folder is needed")
    with pytest.raises(Exception, match="classifiers"):
        fit(Lake(spark, str(tmp_path)))


def test_subset_requires_subset_column():
    assert list(build_training_sets(["Type"], [GENERAL], subset_column=None)) == [TYPE]
    with pytest.raises(ValueError, match="Chicago"):
        build_training_sets(subset_column=None)


def test_tfidf_weights_match_with_and_without_broadcast():
    vocabulary = features.build_vocabulary(
        features.examples(
            make_df("labeled_permits", EXAMPLES),
            build_training_sets(["Category"], [GENERAL]),
        )
    )
    broadcast_df, joined_df = (
        scoring.tfidf_vectors(texts(), ["n"], "text", vocabulary, limit)
        for limit in (1 << 20, 0)
    )
    assert joined_df.count() == 7
    assert_same_rows(broadcast_df.toArrow(), joined_df.toArrow())


def test_precision_and_recall():
    predictions_df = make_df(
        "feature string, actual string, predicted string",
        [("f", *pair) for pair in ("aa", "aa", "ab", "ca")],
    )
    assert collect_sorted_rows(evaluation.accuracy(predictions_df, "feature")) == [
        ("f", 4, 0.5)
    ]
    assert collect_sorted_rows(
        evaluation.label_metrics(predictions_df), "label", "precision", "recall"
    ) == [
        ("a", 2 / 3, 2 / 3),
        ("b", 0, None),
        ("c", None, 0),
    ]
