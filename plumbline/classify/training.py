"""Text classifier training.

Texts are read and tokenized once. Vocabularies and feature vectors are then built for all classifiers together, in
tasks of bounded size. Spark ML logistic regressions are fitted on the materialized vectors, with as many running
concurrently as driver memory allows.

Spark ML scales each feature by its standard deviation during optimization. This gives a rare term a far steeper penalty
than a common one (a million times steeper if it occurs once in a long text), so the solver converges slowly. To improve
conditioning, each weak (low-presence) term is split evenly across two features, and two padding rows with near-zero
weight, in which the two halves have opposite signs, raise their standard deviation. The halves get equal coefficients,
so they cancel in the padding rows' scores, while real texts get the same scores and penalty as with the unsplit term.
The optimum is unchanged. The number of iterations needed to converge still grows with the number of examples.
"""

import hashlib
import logging
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plumbline.classify import features, term_matrix
from plumbline.classify.features import (
    CLASSIFIER_KEY_COLUMNS,
    TRAINING_TEXT_COLUMN,
    Name,
    TrainingSets,
)
from plumbline.classify.store import STORED_COLUMNS, classifier_table, fit_history_table
from plumbline.functions.arrays import string_array_literal
from plumbline.functions.digests import content_digest
from plumbline.operators.joins import Lookup
from plumbline.operators.ordering import with_row_number
from plumbline.scratch import WRITE_OPTIONS, materialize, new_scratch_path
from plumbline.session import run_concurrently
from plumbline.sinks.lake import Lake
from plumbline.sources.tables import session_for_scans

log = logging.getLogger(__name__)

MAX_ITERATIONS = 2000
TOLERANCE = 1e-6

# The solver keeps a history of ten steps and ten gradients, plus about ten working copies of the coefficients.
_SOLVER_MEMORY_FACTOR = 30
_TERMS_PER_BLOCK_MEGABYTE = 1500
_MAX_BLOCK_MEGABYTES = 16
_TERM_BUCKETS = 256
# Term occurrences vectorized per task. The task's output files are the smallest splits that a fit can read.
_OCCURRENCES_PER_TASK = 500_000
# Bytes of stored text deduplicated per task. Hash aggregation for all classifiers takes about 60 times as much memory.
_TEXT_BYTES_PER_TASK = 1 << 20
# Minimum term occurrences per solver task, to amortize launching tasks in each of the solver's hundreds of iterations.
_OCCURRENCES_PER_SOLVER_TASK = 1_000_000
# A term is weak if its presence fits in this many bits. Its padding's weighted sum of squares is about that threshold.
_WEAK_TERM_BITS = 25
_PADDING_SUM_OF_SQUARES = 32
# Total weight of all padding rows in a fit. A real example has weight 1.
_PADDING_WEIGHT = 1e-6
_INTERCEPT_INDEX = -1
_EXAMPLE_COLUMNS = ["classifier", "label", "copies"]
_VECTORS_SCHEMA = (
    StructType()
    .add("label", "double")
    .add("copies", "double")
    .add("features", VectorUDT())
)


@dataclass
class TrainingSummary:
    """Summary statistics of one classifier's training set."""

    training_rows: int = 0
    terms: int = 0
    labels: list[str] = field(default_factory=list)
    digest: int = 0
    occurrences: int = field(default=0, repr=False)
    faint_terms: int = field(default=0, repr=False)

    @property
    def can_be_fitted(self) -> bool:
        return len(self.labels) > 1 and self.terms > 0

    @property
    def width(self) -> int:
        """The number of features: two per weak term (``faint_terms``), followed by one per remaining term."""
        return self.terms + self.faint_terms

    @property
    def solver_bytes(self) -> int:
        """The estimated driver heap usage of the fit, in bytes."""
        return (
            8 * _SOLVER_MEMORY_FACTOR * (self.width + 1) * len(self.labels)
            if self.can_be_fitted
            else 0
        )


def fit_classifiers(
    lake: Lake,
    labelled_df: DataFrame,
    training_sets: TrainingSets,
    text: str = TRAINING_TEXT_COLUMN,
    solver_bytes: int | None = None,
) -> dict[Name, TrainingSummary]:
    """Fit and store a logistic regression for each training set, overwriting any classifier with the same name.

    Each term has one coefficient per label. Spark ML keeps that matrix on the driver, but never the training rows.
    Concurrent fits use at most ``solver_bytes`` of driver memory (half the heap by default); a fit that exceeds this
    runs alone and logs a warning. The budget only affects scheduling, never the fitted models.
    """
    spark = labelled_df.sparkSession
    training = materialize(_distinct_examples(labelled_df, training_sets, text))
    term_stats_df, summaries = run_concurrently(
        spark,
        lambda: materialize(features.term_statistics(training)),
        lambda: _summarize_training_sets(training, training_sets),
    )
    vocab_sizes_df = term_stats_df.groupBy(*CLASSIFIER_KEY_COLUMNS).agg(
        F.count("*"), F.count_if(F.col("presence") < 1 << _WEAK_TERM_BITS)
    )
    known_terms, vocab_sizes = run_concurrently(
        spark, lambda: Lookup(_index_terms(term_stats_df)), vocab_sizes_df.collect
    )
    for feature, subset, num_terms, num_weak_terms in vocab_sizes:
        summaries[feature, subset].terms, summaries[feature, subset].faint_terms = (
            num_terms,
            num_weak_terms,
        )

    folder = new_scratch_path(spark, "vectors")
    tasks = math.ceil(
        (sum(summary.occurrences for summary in summaries.values()) or 1)
        / _OCCURRENCES_PER_TASK
    )
    vectors = _vectors(training, known_terms, summaries, tasks)
    vectors.write.options(**WRITE_OPTIONS).partitionBy("classifier").parquet(folder)
    budget = solver_bytes or spark._jvm.java.lang.Runtime.getRuntime().maxMemory() // 2
    fit_id, coefficients_df = run_concurrently(
        spark,
        partial(_record_fit, lake, summaries),
        partial(_fit_in_batches, spark, folder, summaries, budget),
    )

    term_rows_df = known_terms.rows.join(
        coefficients_df, [*CLASSIFIER_KEY_COLUMNS, "term_no"]
    )
    intercept_rows_df = coefficients_df.where(F.col("term_no") == _INTERCEPT_INDEX)
    classifiers_df = term_rows_df.unionByName(
        intercept_rows_df, allowMissingColumns=True
    )
    classifier_table(lake).write(
        classifiers_df.withColumn("fit_id", F.lit(fit_id)).select(*STORED_COLUMNS)
    )
    return summaries


def summary_table(
    spark: SparkSession, summaries: Mapping[Name, TrainingSummary]
) -> DataFrame:
    """Return one row per classifier with its counts of ``training_rows``, ``labels`` and ``terms``."""
    records = [
        {
            **name._asdict(),
            "training_rows": summary.training_rows,
            "labels": len(summary.labels),
            "terms": summary.terms,
        }
        for name, summary in summaries.items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records))


def plan_fit_batches(
    summaries: Mapping[Name, TrainingSummary], budget: int
) -> list[list[Name]]:
    """Group classifiers into batches within a solver memory ``budget`` in bytes, using first-fit decreasing."""
    batches: list[list[Name]] = []
    sizes = {name: summary.solver_bytes for name, summary in summaries.items()}
    for name in sorted(sizes, key=sizes.get, reverse=True):
        if sizes[name] > budget:
            log.warning(
                "%s/%s needs about %d MB of the driver's heap, and is fitted alone",
                *name,
                sizes[name] >> 20,
            )
        if candidate_batches := [
            batch
            for batch in batches
            if sum(map(sizes.get, batch)) + sizes[name] <= budget
        ]:
            candidate_batches[0].append(name)
        else:
            batches.append([name])
    return batches


def _fit_in_batches(
    spark: SparkSession,
    folder: str,
    summaries: Mapping[Name, TrainingSummary],
    budget: int,
) -> DataFrame:
    """Run ``_fit_classifier`` for all classifiers, moving each batch's results off the driver before the next batch."""
    fit_functions = {
        name: partial(
            _fit_classifier, spark, f"{folder}/classifier={index}", name, summary
        )
        for index, (name, summary) in enumerate(summaries.items())
    }

    def fit_batch(batch: list[Name]) -> DataFrame:
        return spark.createDataFrame(
            pa.concat_tables(run_concurrently(spark, *map(fit_functions.get, batch)))
        )

    *earlier_batches, last_batch = plan_fit_batches(summaries, budget)
    return reduce(
        DataFrame.union,
        [
            *(materialize(fit_batch(batch)) for batch in earlier_batches),
            fit_batch(last_batch),
        ],
    )


def _record_fit(lake: Lake, summaries: Mapping[Name, TrainingSummary]) -> str:
    """Record a fit in the history table and return its id: a never-reused sequence number and a training data hash."""
    history = fit_history_table(lake)
    fit_id = f"fit-{history.version() + 1}-{hashlib.sha256(repr(summaries).encode()).hexdigest()[:16]}"
    history.merge(
        summary_table(lake.spark, summaries)
        .coalesce(1)
        .withColumn("fit_id", F.lit(fit_id))
    )
    return fit_id


def _distinct_examples(
    labelled_df: DataFrame, training_sets: TrainingSets, text: str
) -> DataFrame:
    """Deduplicate the examples in a session with a bounded split size, so more input means more tasks, not larger ones.

    The texts are first rewritten with small Parquet row groups, because a task cannot read less than one row group.
    """
    label_columns = {name: f"label_{index}" for index, name in enumerate(training_sets)}
    texts_df = labelled_df.select(
        F.col(text).alias("text"),
        *[training_sets[name].alias(column) for name, column in label_columns.items()],
    )
    folder = new_scratch_path(labelled_df.sparkSession, "texts")
    write_options = {"parquet.block.size": _TEXT_BYTES_PER_TASK}
    texts_df = materialize(
        texts_df.dropna("all", subset=list(label_columns.values())),
        folder,
        **write_options,
    )
    # Input splits are determined by the configuration of the session that created the scan.
    scan_session = session_for_scans(
        texts_df.sparkSession, [texts_df], _TEXT_BYTES_PER_TASK
    )
    stored_df = scan_session.read.schema(texts_df.schema).parquet(folder)
    stored_sets = {name: F.col(column) for name, column in label_columns.items()}
    return features.distinct_examples(features.examples(stored_df, stored_sets, "text"))


def _summarize_training_sets(
    training: DataFrame, training_sets: TrainingSets
) -> dict[Name, TrainingSummary]:
    summaries = {name: TrainingSummary() for name in training_sets}
    label_stats_df = training.groupBy(*CLASSIFIER_KEY_COLUMNS, "label").agg(
        F.sum("copies"),
        content_digest("terms", "label", "copies"),
        F.sum(F.size("terms")),
    )
    for feature, subset, label, num_rows, digest, occurrences in sorted(
        label_stats_df.collect()
    ):
        summaries[feature, subset].labels.append(label)
        summaries[feature, subset].training_rows += num_rows
        summaries[feature, subset].digest ^= digest
        summaries[feature, subset].occurrences += occurrences
    return summaries


def _index_terms(terms: DataFrame) -> DataFrame:
    """Assign each classifier's terms a ``term_no`` in ascending order of presence, to within a factor of two."""
    # The coarse bucket is the bit length of the presence, so a classifier has at most 64 * _TERM_BUCKETS buckets.
    bucket = F.length(F.bin("presence")) * _TERM_BUCKETS + F.pmod(
        F.xxhash64("term"), F.lit(_TERM_BUCKETS)
    )
    indexed_df = with_row_number(
        terms, CLASSIFIER_KEY_COLUMNS, ["term"], [bucket], "term_no"
    )
    return indexed_df.select(
        *CLASSIFIER_KEY_COLUMNS, "term", "idf", F.col("term_no").cast("int")
    )


def _lookup_by_classifier(values: Mapping[Name, Column]) -> Column:
    index = F.array_position(
        string_array_literal(map("/".join, values)),
        F.concat_ws("/", *CLASSIFIER_KEY_COLUMNS),
    )
    return F.element_at(F.array(*values.values()), index.cast("int"))


def _vectors(
    training: DataFrame,
    known_terms: Lookup,
    summaries: dict[Name, TrainingSummary],
    tasks: int,
) -> DataFrame:
    """Build the L2-normalized TF-IDF vector of each distinct example, with ``copies`` as its sample weight.

    Small vocabularies are broadcast and larger ones are joined to the terms, with the same result. Vectors use the
    struct layout of Spark ML's sparse vectors, so they can be read back as vectors without a UDF.
    """
    classifier_id = _lookup_by_classifier(
        {name: F.lit(index) for index, name in enumerate(summaries)}
    ).alias("classifier")
    labels = _lookup_by_classifier(
        {
            name: string_array_literal(summary.labels)
            for name, summary in summaries.items()
        }
    )
    label_index = (
        (F.array_position(labels, F.col("label")) - 1).cast("double").alias("label")
    )
    examples_df = training.select(
        classifier_id, label_index, F.col("copies").cast("double"), "terms"
    )
    vocabulary_df, broadcast = (
        known_terms.rows.select(classifier_id, "term", "term_no", "idf"),
        None,
    )
    if known_terms.is_small:
        broadcast = training.sparkSession.sparkContext.broadcast(
            _collect_vocabularies(vocabulary_df, len(summaries))
        )
        examples_df = examples_df.repartition(tasks, "terms")
    else:
        examples_df = _with_term_indices(examples_df, vocabulary_df, tasks)
    weak_term_counts = [summary.faint_terms for summary in summaries.values()]

    def vectorize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for classifier in batch["classifier"].unique().to_pylist():
                classifier_rows = batch.filter(
                    pc.equal(batch["classifier"], classifier)
                )
                occurrences = term_matrix.occurrences(
                    classifier_rows["terms"], broadcast and broadcast.value[classifier]
                )
                indices, values = term_matrix.build_split_vectors(
                    len(classifier_rows), *occurrences, weak_term_counts[classifier]
                )
                yield classifier_rows.drop_columns("terms").append_column(
                    "indices", indices
                ).append_column("values", values)

    schema = "classifier int, label double, copies double, indices array<int>, values array<double>"
    size = F.get(F.lit([summary.width for summary in summaries.values()]), "classifier")
    vector = _sparse_vector(size, F.col("indices"), F.col("values"))
    return examples_df.mapInArrow(vectorize_batches, schema).select(
        *_EXAMPLE_COLUMNS, vector
    )


def _sparse_vector(size: Column, indices: Column, values: Column) -> Column:
    fields = {
        "type": F.lit(0).cast("tinyint"),
        "size": size,
        "indices": indices,
        "values": values,
    }
    return F.struct(*[column.alias(name) for name, column in fields.items()]).alias(
        "features"
    )


def _build_padding_rows(spark: SparkSession, summary: TrainingSummary) -> DataFrame:
    """Build two padding rows per weak term, setting its two features to (+v, -v) in one and (-v, +v) in the other."""
    num_rows = 2 * summary.faint_terms
    weight = _PADDING_WEIGHT / max(num_rows, 1)
    first_index = F.expr("id - id % 2")
    value = F.expr("1 - id % 2 * 2") * math.sqrt(_PADDING_SUM_OF_SQUARES / weight / 4)
    vector = _sparse_vector(
        F.lit(summary.width),
        F.array(first_index, first_index + 1),
        F.array(value, -value),
    )
    row = F.struct(F.lit(0.0).alias("label"), F.lit(weight).alias("copies"), vector)
    # Every iteration waits for its slowest task. A row has two nonzero entries, so it costs as much as two occurrences.
    ids_df = spark.range(
        0, num_rows, 1, max(math.ceil(2 * num_rows / _OCCURRENCES_PER_SOLVER_TASK), 1)
    )
    # A struct cannot be cast to a vector, so round-trip it through JSON.
    return ids_df.select(
        F.inline(F.array(F.from_json(F.to_json(row), _VECTORS_SCHEMA)))
    )


def _collect_vocabularies(
    vocabulary_df: DataFrame, classifiers: int
) -> list[tuple[pd.Index, np.ndarray]]:
    """Collect each classifier's terms and IDF values to the driver, ordered by ``term_no``."""
    table = vocabulary_df.toArrow().sort_by("term_no")
    vocabularies = (
        table.filter(pc.field("classifier") == index) for index in range(classifiers)
    )
    return [
        (
            pd.Index(vocabulary["term"].to_pylist(), dtype=object),
            vocabulary["idf"].to_numpy(),
        )
        for vocabulary in vocabularies
    ]


def _with_term_indices(
    examples_df: DataFrame, vocabulary_df: DataFrame, tasks: int
) -> DataFrame:
    """Replace each element of ``terms`` with a struct of its ``term_no`` and ``idf``."""
    key_columns = [*_EXAMPLE_COLUMNS, "text_id"]
    return (
        examples_df.withColumn(
            "text_id", F.unhex(F.sha2(F.array_join("terms", " "), 224))
        )
        .select(*key_columns, F.explode_outer("terms").alias("term"))
        .join(vocabulary_df, ["classifier", "term"], "left")
        .repartition(tasks, *key_columns)
        .groupBy(*key_columns)
        .agg(
            F.collect_list(
                F.when(F.col("term").isNotNull(), F.struct("term_no", "idf"))
            ).alias("terms")
        )
        .drop("text_id")
    )


def _block_megabytes(summary: TrainingSummary) -> int:
    """Return the solver's block size in MB. In every iteration it zeroes and adds a full gradient for each block."""
    return min(
        math.ceil(summary.terms / _TERMS_PER_BLOCK_MEGABYTE), _MAX_BLOCK_MEGABYTES
    )


def _coefficients(vectors: DataFrame, summary: TrainingSummary) -> np.ndarray:
    """Fit the model and return a matrix with one column per label: the intercept, then one coefficient per term.

    The objective is the total log loss plus an L2 penalty of half the sum of the squared coefficients.
    """
    is_binomial = len(summary.labels) == 2
    model = LogisticRegression(
        family="binomial" if is_binomial else "multinomial",
        weightCol="copies",
        regParam=1 / summary.training_rows,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
        maxBlockSizeInMB=_block_megabytes(summary),
    ).fit(vectors)
    iterations = model.summary.totalIterations
    level = logging.INFO if iterations < MAX_ITERATIONS else logging.WARNING
    log.log(
        level,
        "a fit to %d rows took %d of %d iterations",
        summary.training_rows,
        iterations,
        MAX_ITERATIONS,
    )
    split_coefs, unsplit_coefs = np.split(
        model.coefficientMatrix.toArray().T, [2 * summary.faint_terms]
    )
    coefficients = np.vstack(
        [
            model.interceptVector.toArray(),
            (split_coefs[::2] + split_coefs[1::2]) / np.sqrt(2),
            unsplit_coefs,
        ]
    )
    # A binomial model only has coefficients for the second label, so prepend a column of zeros for the first.
    return (
        np.hstack([np.zeros_like(coefficients), coefficients])
        if is_binomial
        else coefficients
    )


def _fit_classifier(
    spark: SparkSession, path: str, name: Name, summary: TrainingSummary
) -> pa.Table:
    """Fit one classifier and return a row of coefficients per term, plus one row with the intercepts and labels."""
    labels, coefficients = [], np.zeros((1, 0))
    if summary.can_be_fitted:
        tasks = math.ceil(summary.occurrences / _OCCURRENCES_PER_SOLVER_TASK)
        vectors = (
            spark.read.schema(_VECTORS_SCHEMA)
            .parquet(path)
            .union(_build_padding_rows(spark, summary))
            .coalesce(tasks)
        )
        labels = summary.labels
        coefficients = _coefficients(vectors, summary)
    else:
        log.warning("%s/%s is not fitted: it needs two labels and a term", *name)

    num_rows = len(coefficients)
    offsets = np.arange(num_rows + 1, dtype=np.int32) * len(labels)
    return pa.table(
        {
            "feature": pa.repeat(name.feature, num_rows),
            "subset": pa.repeat(name.subset, num_rows),
            "term_no": np.arange(num_rows, dtype=np.int32) + _INTERCEPT_INDEX,
            "coefficients": pa.ListArray.from_arrays(offsets, coefficients.ravel()),
            "labels": pa.array(
                [labels] + [None] * (num_rows - 1), pa.list_(pa.string())
            ),
        }
    )
