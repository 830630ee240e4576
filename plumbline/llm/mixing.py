"""Sample a corpus to per-source target sizes, where a document may belong to several sources.

Documents with the same set of sources form a *pool*. A minimum-cost flow allocates each pool's words to its sources.
The pool's documents are treated as a stream ordered by a seeded hash (``lot``) and repeated as often as needed, from
which each source takes a consecutive range. Only the cutoffs between ranges are computed. Each document derives its
copy count from them, so the texts are never shuffled and no source is sorted in a single task.

A pool's few *large* documents are excluded from the stream and sampled first, so no cutoff falls in a very long text.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumbline.llm.bulky_documents import allocate_samples
from plumbline.llm.components import connected_components
from plumbline.llm.frames import WORD_PATTERN, arrow_schema, store, text_or_empty
from plumbline.llm.min_cost_flow import route
from plumbline.llm.repeats import DuplicateHashes
from plumbline.operators.joins import join_lookup, join_null_safe
from plumbline.operators.ordering import with_ordered_row_number

# A document is large if it exceeds 1/N of its pool's size, so every pool has fewer than N large documents.
LARGE_DOCUMENT_DIVISOR = 256

_ALLOCATIONS_SCHEMA = (
    "pool array<string>, pool_size bigint, source string, up_to bigint"
)
_CUTOFFS_SCHEMA = (
    "pool array<string>, up_to bigint, source string, "
    "passes int, into_pass bigint, bulky array<struct<lot:bigint, copies:int>>"
)


def assign_round_robin_weights(
    sources: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Add ``weight`` to a table with one row per ``source``, cycling ``weights`` in code point order, nulls last."""
    numbered = with_ordered_row_number(
        sources.drop("weight"), [], [F.asc_nulls_last("source")], "weight"
    )
    return numbered.withColumn(
        "weight",
        F.lit([float(weight) for weight in weights])[F.col("weight") % len(weights)],
    )


def compute_capped_targets(
    sources: DataFrame, total_share: float, max_passes: int
) -> DataFrame:
    """Add ``target`` to a table with one row per source, each with a ``source_size`` and a positive ``weight``.

    A budget of ``total_share`` times the total size is split by weight. Each target is capped at ``max_passes`` times
    its source's size, and the excess is redistributed among the other sources. Only aggregates are collected to the
    driver, so this scales to many sources.
    """
    sources = store(sources)
    cap = F.col("source_size") * max_passes
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = cap <= words_per_weight * weight
        remaining_budget = total_share * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            remaining_budget / F.sum(F.when(~is_capped, weight))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", F.least(cap.cast("double"), words_per_weight * weight)
            )
        words_per_weight = next_words_per_weight


class CorpusMixer:
    """Computes the sizes of ``documents`` once and samples mixes from them.

    ``sources`` is an array column of each document's sources, defaulting to its single ``source``. Null is a valid
    source, but a document with a null or empty array is never sampled. ``size`` is the document's size, defaulting to
    its word count (0 for a null text). Documents of size 0 are never sampled.

    Documents are sampled whole, so a source can miss its target by half a document at each cutoff. That is a large
    document only when there are too few others to compensate. The same ``seed`` gives the same mix regardless of input
    partitioning. Ids may be null or duplicated. Rows with the same id, text, sources and size are sampled individually,
    but which of them are selected is unspecified. Other columns are passed through, whatever their names. Empty input
    yields no rows.
    """

    def __init__(
        self,
        documents: DataFrame,
        sources: Column | None = None,
        size: Column | None = None,
        seed: int = 0,
    ):
        sources = F.array("source") if sources is None else sources
        has_size = (
            text_or_empty().rlike(WORD_PATTERN)
            if size is None
            else size.cast("bigint") > 0
        )
        sample_hash = F.xxhash64(
            F.lit(seed), "doc_id", "text", *([] if size is None else [size])
        )
        size = (
            F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
            if size is None
            else size
        )
        self._described = documents.select(
            F.struct("*").alias("document"),
            "doc_id",
            F.sort_array(F.array_distinct(sources.cast("array<string>"))).alias("pool"),
            F.greatest(size.cast("bigint"), F.lit(0)).alias("size"),
            has_size.alias("has_size"),
            sample_hash.alias("lot"),
        )
        metadata = store(self._described.drop("document"))
        self._repeats = DuplicateHashes(metadata, ["pool"])
        self._inventory = self._repeats.with_own_lots(metadata)
        self._pools = store(
            self._inventory.groupBy("pool").agg(F.sum("size").alias("pool_size"))
        )

    def source_sizes(self) -> DataFrame:
        """Return each ``source`` with its ``source_size``. A document counts towards each of its sources."""
        pool_sources = self._pools.select(
            F.explode("pool").alias("source"), "pool_size"
        )
        return pool_sources.groupBy("source").agg(
            F.sum("pool_size").alias("source_size")
        )

    def allot(self, targets: DataFrame, max_passes: int) -> DataFrame:
        """Return each document's ``doc_id``, ``pool``, ``size`` and ``drawn_for`` (the source of each sampled copy).

        ``targets`` has one ``target`` per ``source``; sources missing from it get nothing. No document is sampled more
        than ``max_passes`` times. If the targets exceed that limit, as much as possible is sampled.
        """
        return self._drawn(self._inventory, targets, max_passes).select(
            "doc_id", "pool", "size", "drawn_for"
        )

    def mix(self, targets: DataFrame, max_passes: int) -> DataFrame:
        """Return the input rows, each repeated as many times as ``allot`` samples it."""
        sampled = self._drawn(
            self._repeats.with_own_lots(self._described), targets, max_passes
        )
        return sampled.select("document", F.explode("drawn_for")).select("document.*")

    def _drawn(self, df: DataFrame, targets: DataFrame, max_passes: int) -> DataFrame:
        metadata = join_lookup(self._inventory, self._pools, ["pool"])
        is_large = F.col("size") * LARGE_DOCUMENT_DIVISOR > F.col("pool_size")
        cutoffs = _compute_cutoffs(
            self._shares(targets, max_passes), metadata.filter(is_large)
        )
        thresholds = _compute_hash_thresholds(
            cutoffs, metadata.filter(~is_large), self._inventory.count()
        )

        def count_copies_before(threshold: Column) -> Column:
            in_last_pass = F.coalesce(
                F.col("lot") <= threshold["last_lot"], F.lit(False)
            )
            large_doc_copies = F.try_element_at(
                F.map_from_entries(threshold["bulky"]), F.col("lot")
            )
            return F.coalesce(
                large_doc_copies,
                threshold["passes"] + in_last_pass.cast("int"),
                F.lit(0),
            )

        def repeat_source(threshold: Column, index: Column) -> Column:
            return F.array_repeat(
                threshold["source"],
                count_copies_before(threshold)
                - count_copies_before(F.get("marks", index - 1)),
            )

        sampled_sources = F.when(
            F.col("has_size"), F.flatten(F.transform("marks", repeat_source))
        )
        return join_lookup(df, thresholds, ["pool"], "left").withColumn(
            "drawn_for", F.coalesce(sampled_sources, F.array())
        )

    def _shares(self, targets: DataFrame, max_passes: int) -> DataFrame:
        """Allocate each pool's words to its sources as consecutive ranges, each ending at the running total ``up_to``.

        Sources compete only if they share documents, directly or transitively. Each connected component (``family``) is
        an independent flow problem whose size depends on its pools' source lists, not on their document counts.
        """
        pool_sources = self._pools.withColumn("source", F.explode("pool"))
        pool_sources = pool_sources.withColumns(
            {"node": F.xxhash64("source"), "first_node": F.xxhash64(F.col("pool")[0])}
        )
        roots = connected_components(
            pool_sources.selectExpr("node AS a", "first_node AS b")
        )
        pool_sources = pool_sources.join(roots, "node", "left").withColumn(
            "family", F.coalesce("root", "node")
        )
        quotas = targets.select(
            "source", F.round("target").cast("bigint").alias("quota")
        )
        output_schema = arrow_schema(_ALLOCATIONS_SCHEMA)

        def solve_component(component: pa.Table) -> pa.Table:
            rows = sorted(component.to_pylist(), key=repr)
            pool_sizes = {tuple(row["pool"]): row["pool_size"] for row in rows}
            flows = route(
                pool_sizes,
                {row["source"]: max(row["quota"] or 0, 0) for row in rows},
                max_passes,
            )
            running_totals, allocations = Counter(), []
            for (pool, source), n_words in flows.items():
                if n_words:
                    running_totals[pool] += n_words
                    allocations.append(
                        {
                            "pool": pool,
                            "pool_size": pool_sizes[pool],
                            "source": source,
                            "up_to": running_totals[pool],
                        }
                    )
            return pa.Table.from_pylist(allocations, output_schema)

        flow_inputs = join_null_safe(pool_sources, quotas, ["source"], "left")
        flow_inputs = flow_inputs.select(
            "family", "pool", "pool_size", "source", "quota"
        )
        return flow_inputs.groupBy("family").applyInArrow(
            solve_component, _ALLOCATIONS_SCHEMA
        )


def _compute_cutoffs(allocations: DataFrame, large_docs: DataFrame) -> DataFrame:
    """Return where each allocation ends: copies of each large document, plus full passes and offset in the stream."""
    output_schema = arrow_schema(_CUTOFFS_SCHEMA)

    def iter_pool_cutoffs(pool: dict) -> Iterator[dict]:
        large_doc_sizes = Counter()
        for document in pool["bulky"] or []:
            large_doc_sizes[document["lot"]] += document["size"]
        stream_size = pool["pool_size"] - large_doc_sizes.total()
        samples = allocate_samples(
            large_doc_sizes,
            stream_size,
            [allocation["up_to"] for allocation in pool["shares"]],
        )
        for allocation, (copies, cutoff) in zip(pool["shares"], samples):
            passes, offset = divmod(cutoff, stream_size or 1)
            yield allocation | {
                "pool": pool["pool"],
                "passes": passes,
                "into_pass": offset,
                "bulky": [*copies.items()],
            }

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [
                    cutoff
                    for pool in batch.to_pylist()
                    for cutoff in iter_pool_cutoffs(pool)
                ],
                output_schema,
            )

    sorted_allocations = F.sort_array(
        F.collect_list(F.struct("up_to", "source"))
    ).alias("shares")
    large_docs_by_pool = large_docs.groupBy("pool").agg(
        F.collect_list(F.struct("lot", "size")).alias("bulky")
    )
    pools = (
        allocations.groupBy("pool", "pool_size")
        .agg(sorted_allocations)
        .join(large_docs_by_pool, "pool", "left")
    )
    return store(pools.mapInArrow(process_batches, _CUTOFFS_SCHEMA))


def _compute_hash_thresholds(
    cutoffs: DataFrame, regular_docs: DataFrame, n_documents: int
) -> DataFrame:
    """Return each pool's sorted cutoffs, each with the highest hash sampled in the final partial pass (``last_lot``).

    Hashes are split into about sqrt(``n_documents``) range buckets. Cumulative bucket sizes locate the bucket that
    contains each cutoff, and only that bucket is sorted. A document falls before a cutoff if its midpoint does.
    """
    bucket_bits = max(1, math.isqrt(n_documents).bit_length())
    bucketed_docs = regular_docs.select(
        "pool", "lot", "size", F.shiftright("lot", 64 - bucket_bits).alias("range")
    )
    buckets = bucketed_docs.groupBy("pool", "range").agg(
        F.sum("size").alias("range_size")
    )
    bucket_start = F.sum("range_size").over(
        Window.partitionBy("pool").orderBy("range")
    ) - F.col("range_size")
    cutoff_buckets = buckets.withColumn("range_start", bucket_start).join(
        cutoffs, "pool"
    )
    cutoff_buckets = cutoff_buckets.withColumn(
        "into_range", F.col("into_pass") - F.col("range_start")
    )
    cutoff_buckets = cutoff_buckets.filter("into_range BETWEEN 0 AND range_size - 1")

    cutoff_keys = ["pool", "up_to"]
    candidates = join_lookup(
        bucketed_docs,
        cutoff_buckets.select(*cutoff_keys, "into_range", "range"),
        ["pool", "range"],
    )
    candidates = candidates.groupBy(*cutoff_keys, "into_range", "lot").agg(
        F.sum("size").alias("size")
    )
    midpoint = (
        F.sum("size").over(Window.partitionBy(*cutoff_keys).orderBy("lot"))
        - F.col("size") / 2
    )
    hash_before_cutoff = F.when(F.col("middle") < F.col("into_range"), F.col("lot"))
    max_hash = F.coalesce(
        F.max(hash_before_cutoff), F.try_subtract(F.min("lot"), F.lit(1))
    )
    max_hashes = (
        candidates.withColumn("middle", midpoint)
        .groupBy(*cutoff_keys)
        .agg(max_hash.alias("last_lot"))
    )
    thresholds = F.sort_array(
        F.collect_list(F.struct("up_to", "source", "passes", "last_lot", "bulky"))
    )
    return (
        cutoffs.join(max_hashes, cutoff_keys, "left")
        .groupBy("pool")
        .agg(thresholds.alias("marks"))
    )
