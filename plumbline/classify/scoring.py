"""Text scoring with stored classifiers and vocabularies.

The size of the classifiers or vocabulary is estimated first. Small ones are broadcast, so texts are scored
without a shuffle. Larger ones are joined to the texts' terms. Both strategies give the same result.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plumbline.classify import term_matrix
from plumbline.classify.features import (
    CLASSIFIER_KEY_COLUMNS,
    Name,
    compute_tfidf_weights,
    extract_terms,
)
from plumbline.classify.store import classifier_table
from plumbline.functions.arrays import string_array_literal
from plumbline.operators.joins import MAX_BROADCAST_BYTES, Lookup, join_lookup
from plumbline.sinks.lake import Lake

_BYTES_PER_NUMBER = 8


class Classifiers:
    """Stored classifiers, loaded once and reused across batches. Raises ``FileNotFoundError`` if any is missing.

    ``fit_id`` identifies the fit that produced them. If they were refitted separately, it joins all their ids with "+".
    """

    def __init__(
        self,
        lake: Lake,
        names: Iterable[Name],
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ):
        self.names = [Name(*name) for name in names]
        table = classifier_table(lake)
        stored_df = table.read().where(
            F.concat_ws("/", *CLASSIFIER_KEY_COLUMNS).isin(
                ["/".join(name) for name in self.names]
            )
        )
        intercepts = F.when(F.col("term").isNull(), F.col("coefficients"))
        metadata_df = stored_df.groupBy(*CLASSIFIER_KEY_COLUMNS).agg(
            F.max("labels").alias("labels"),
            F.max(intercepts).alias("intercepts"),
            F.max("fit_id").alias("fit_id"),
            F.count("term").alias("terms"),
            F.sum(F.coalesce(F.octet_length("term"), F.lit(0))).alias("term_bytes"),
        )
        self._heads = {
            Name(row.feature, row.subset): row for row in metadata_df.collect()
        }
        if missing := [
            "/".join(name) for name in self.names if name not in self._heads
        ]:
            raise FileNotFoundError(
                f"{table.path} has no classifier {', '.join(missing)}"
            )
        self.fit_id = "+".join(sorted({row.fit_id for row in self._heads.values()}))
        self._table = table
        self._term_rows = stored_df.dropna(subset="term")
        can_broadcast = self._size_in_memory() <= max_broadcast_bytes
        self._broadcast = (
            lake.spark.sparkContext.broadcast(self._as_arrays())
            if can_broadcast
            else None
        )

    def are_replaced(self) -> bool:
        """Return whether the classifier table has been written to since these classifiers were loaded."""
        return set(self._table.read().inputFiles()) != set(self._term_rows.inputFiles())

    def predict(
        self, df: DataFrame, text_column: str, output_columns: Mapping[Name, str]
    ) -> DataFrame:
        """Add a column for each classifier in ``output_columns`` with its most probable label for ``text_column``.

        A classifier with too little training data to be fitted predicts null.
        """
        if self._broadcast is None:
            return self._predict_by_join(df, text_column, output_columns)
        broadcast = self._broadcast
        classifier_keys = [tuple(name) for name in output_columns]
        fields = [f"label_{index}" for index in range(len(classifier_keys))]

        @F.arrow_udf(", ".join(f"{field} string" for field in fields))
        def best_labels(term_lists: pa.Array) -> pa.Array:
            vocabulary, classifiers = broadcast.value
            term_counts = term_matrix.count_terms(term_lists, vocabulary)
            labels = [
                term_matrix.best_labels(
                    len(term_lists), *term_counts, classifiers[name]
                )
                for name in classifier_keys
            ]
            return pa.StructArray.from_arrays(labels, fields)

        scored_df = df.withColumn(
            "best_labels", best_labels(extract_terms(df, text_column))
        )
        predictions = {
            column: F.col("best_labels")[field]
            for column, field in zip(output_columns.values(), fields)
        }
        return scored_df.withColumns(predictions).drop("best_labels")

    def _size_in_memory(self) -> int:
        """Return an upper bound on the size in bytes of the ``_as_arrays`` result."""
        metadata = self._heads.values()
        return sum(
            row.term_bytes
            + row.terms * (len(row.labels) + 1 + len(metadata)) * _BYTES_PER_NUMBER
            for row in metadata
        )

    def _as_arrays(self) -> tuple[pd.Index, dict]:
        """Collect a shared vocabulary and per-classifier arrays, where ``places`` maps each term to its array index.

        Index 0 holds zeros and is used for terms outside the classifier's own vocabulary.
        """
        table = self._term_rows.drop("labels", "fit_id").toArrow()
        vocabulary = pd.Index(sorted(table["term"].unique().to_pylist()), dtype=object)
        classifiers = {}
        for name, metadata in self._heads.items():
            term_rows = table.filter(
                (pc.field("feature") == name.feature)
                & (pc.field("subset") == name.subset)
            )
            coefficients = (
                pc.list_flatten(term_rows["coefficients"])
                .to_numpy()
                .reshape(len(term_rows), len(metadata.labels))
            )
            classifiers[tuple(name)] = {
                "labels": metadata.labels,
                "intercepts": metadata.intercepts,
                "places": pd.Index(
                    term_rows["term"].to_pylist(), dtype=object
                ).get_indexer(vocabulary)
                + 1,
                "idf": np.insert(term_rows["idf"].to_numpy(), 0, 0),
                "coefficients": np.insert(coefficients, 0, 0, axis=0).T.copy(),
            }
        return vocabulary, classifiers

    def _predict_by_join(
        self, df: DataFrame, text_column: str, output_columns: Mapping[Name, str]
    ) -> DataFrame:
        keyed_df = df.withColumn(
            "text_id", F.sha2(F.array_join(extract_terms(df, text_column), " "), 256)
        )
        texts_df = keyed_df.select(
            "text_id", extract_terms(df, text_column).alias("terms")
        ).distinct()
        weights_df = compute_tfidf_weights(
            texts_df, ["text_id"], "terms", self._term_rows, per=CLASSIFIER_KEY_COLUMNS
        )
        predictions = []
        for name, column in output_columns.items():
            metadata = self._heads[name]
            matches_classifier = (F.col("feature") == name.feature) & (
                F.col("subset") == name.subset
            )
            scores = F.array(
                *[
                    F.sum(
                        F.when(
                            matches_classifier,
                            F.col("weight") * F.get("coefficients", index),
                        ).otherwise(0)
                    )
                    + intercept
                    for index, intercept in enumerate(metadata.intercepts)
                ]
            ).cast("array<double>")
            best_index = (F.array_position(scores, F.array_max(scores)) - 1).cast("int")
            predictions.append(
                F.get(string_array_literal(metadata.labels), best_index).alias(column)
            )
        scored_df = join_lookup(
            keyed_df.drop(*output_columns.values()),
            weights_df.groupBy("text_id").agg(*predictions),
            ["text_id"],
        )
        return scored_df.drop("text_id")


def score(
    lake: Lake,
    name: Name,
    df: DataFrame,
    text_column: str,
    output_column: str = "predicted",
) -> DataFrame:
    """Add ``output_column`` with a single stored classifier's prediction for ``text_column``."""
    return Classifiers(lake, [name]).predict(df, text_column, {name: output_column})


def tfidf_vectors(
    texts_df: DataFrame,
    key_columns: Sequence[str],
    text_column: str,
    vocabulary_df: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return one row per text and in-vocabulary term, with its ``occurrences`` and L2-normalized TF-IDF ``weight``."""
    idf_lookup = Lookup(vocabulary_df.select("term", "idf"), max_broadcast_bytes)
    if not idf_lookup.is_small:
        weights_df = compute_tfidf_weights(
            texts_df, key_columns, text_column, idf_lookup.rows
        ).dropna(subset="weight")
        return weights_df.select(*key_columns, "term", "occurrences", "weight")

    table = idf_lookup.rows.toArrow().sort_by("term").combine_chunks()
    broadcast = texts_df.sparkSession.sparkContext.broadcast(
        (pd.Index(table["term"].to_pylist(), dtype=object), table)
    )

    def vectorize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vocabulary, idf_table = broadcast.value
        terms = idf_table["term"].combine_chunks()
        idf = idf_table["idf"].to_numpy()
        for batch in batches:
            text_indices, term_indices, counts = term_matrix.count_terms(
                batch["terms"], vocabulary
            )
            yield (
                batch.drop_columns("terms")
                .take(text_indices)
                .append_column("term", terms.take(term_indices))
                .append_column("occurrences", pa.array(counts, pa.int32()))
                .append_column(
                    "weight",
                    pa.array(
                        term_matrix.l2_normalize(
                            text_indices, counts * idf[term_indices]
                        )
                    ),
                )
            )

    schema = (
        StructType(list(texts_df.select(*key_columns).schema))
        .add("term", "string")
        .add("occurrences", "integer")
    )
    return texts_df.select(
        *key_columns, extract_terms(texts_df, text_column).alias("terms")
    ).mapInArrow(vectorize_batches, schema.add("weight", "double"))
