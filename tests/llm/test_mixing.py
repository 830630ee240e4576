import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from plumbline.llm import queries
from plumbline.llm.bulky_documents import allocate_samples
from plumbline.llm.min_cost_flow import STEPS_PER_PASS, FlowNetwork, route
from plumbline.llm.mixing import (
    CorpusMixer,
    compute_capped_targets,
    assign_round_robin_weights,
)
from tests.llm.corpus import sort_rows, split_on_whitespace
from tests.support import make_df, collect_sorted_rows

TARGETS_SCHEMA = "source string, target double"


def redistributed_targets(sizes: dict) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (5, 2, 1)[n % 3] for n, source in enumerate(sources)
    }, {}
    while weights:
        rate = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_targets = {
            source: 2 * sizes[source]
            for source in weights
            if rate * weights[source] > 2 * sizes[source]
        }
        targets |= capped_targets or {
            source: rate * weight for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    return targets


def test_each_source_is_within_half_a_document_of_its_target(spark, corpus):
    sizes = Counter()
    max_doc_sizes = Counter()
    source_by_doc = {}
    for row in corpus.rows:
        size = len(split_on_whitespace(row["text"]))
        sizes[row["source"]] += size
        max_doc_sizes[row["source"]] = max(max_doc_sizes[row["source"]], size)
        source_by_doc[row["doc_id"], size] = row["source"]
    targets = redistributed_targets(sizes)
    sampled_words = Counter()
    mixed_rows = collect_sorted_rows(queries.source_mix(spark, corpus.folder))
    assert [row[:2] for row in mixed_rows] == sort_rows(
        (row["doc_id"], len(split_on_whitespace(row["text"]))) for row in corpus.rows
    )
    for doc_id, size, source_size, target, n_words in mixed_rows:
        source = source_by_doc[doc_id, size]
        assert (source_size, target) == (sizes[source], pytest.approx(targets[source]))
        assert n_words in (0, size, 2 * size)
        sampled_words[source] += n_words
    assert all(
        abs(sampled_words[source] - targets[source]) <= max_doc_sizes[source] / 2 + 1
        for source in sizes
    )


@pytest.mark.parametrize("scale", [1, 30], ids=["all bulky", "none bulky"])
def test_overlapping_sources_share_documents_without_unnecessary_duplicates(scale):
    overlapping_memberships = [["a"], ["b", "a", "b"], ["b", None]] * 100 * scale
    memberships = overlapping_memberships + [["c"]] * 10 * scale + [["d"], [], None]
    rows = [(n, "w " * 10, tags) for n, tags in enumerate(memberships)]
    documents_df = make_df("doc_id bigint, text string, tags array<string>", rows)
    target_words = {"a": 1800.0, "b": 700.0, None: 500.0, "c": 9999.0, "absent": 50.0}
    targets_df = make_df(
        TARGETS_SCHEMA,
        [(source, n_words * scale) for source, n_words in target_words.items()],
    )
    allocations = (
        CorpusMixer(documents_df, F.col("tags"))
        .allot(targets_df, max_passes=3)
        .collect()
    )
    sample_counts = Counter(source for row in allocations for source in row.drawn_for)
    assert sample_counts == {
        "a": 180 * scale,
        "b": 70 * scale,
        None: 50 * scale,
        "c": 30 * scale,
    }
    assert all(
        set(row.drawn_for) <= set(memberships[row.doc_id] or []) for row in allocations
    )
    assert [len(row.drawn_for) for row in sorted(allocations)] == [1] * 300 * scale + [
        3
    ] * 10 * scale + [0] * 3


def test_short_documents_compensate_for_a_very_long_document(spark):
    documents_df = spark.range(12 * 1001).selectExpr(
        "id AS doc_id",
        "repeat('w ', if(id < 12, 1500, 2)) AS text",
        "string(id % 12) AS source",
    )
    target_words = {str(n): 300.0 + 600 * n for n in range(12)}
    mixed_df = CorpusMixer(documents_df).mix(
        make_df(TARGETS_SCHEMA, target_words.items()), max_passes=2
    )
    assert (
        dict(mixed_df.groupBy("source").agg(F.sum(F.length("text") / 2)).collect())
        == target_words
    )


def test_sampling_cutoff_can_fall_between_duplicate_rows():
    rows = [(7, "w " * 10, "a")] * 1000 + [
        (None, "w " * 10, source) for source in "bc" * 5
    ]
    mixer = CorpusMixer(make_df("doc_id bigint, text string, source string", rows))
    targets_df = make_df(TARGETS_SCHEMA, [("a", 14_500.0), ("b", 30.0), ("c", 70.0)])
    sample_counts = Counter(
        source
        for row in mixer.allot(targets_df, 2).collect()
        for source in row.drawn_for
    )
    assert (
        sample_counts
        == Counter(row.source for row in mixer.mix(targets_df, 2).collect())
        == {"a": 1450, "b": 3, "c": 7}
    )


def test_thousands_of_membership_patterns_need_few_shortest_path_searches(monkeypatch):
    rng = random.Random(0)
    search_calls = []
    original_distances = FlowNetwork._distances
    monkeypatch.setattr(
        FlowNetwork,
        "_distances",
        lambda *args: search_calls.append(1) or original_distances(*args),
    )
    pools = {
        tuple(n for n in range(12) if bitmask >> n & 1): rng.randint(1, 999)
        for bitmask in range(1, 4096)
    }
    quotas = {source: sum(pools.values()) * (source + 1) // 52 for source in range(12)}
    flow_by_source = Counter()
    for (_, source), flow in route(pools, quotas, max_passes=2).items():
        flow_by_source[source] += flow
    assert flow_by_source == quotas and len(search_calls) < 100


def test_computes_weights_and_targets_for_many_sources():
    rng = random.Random(0)
    sizes = {
        source: int(rng.paretovariate(2) * 100)
        for source in [None, "é", *map(str, range(20_000))]
    }
    sources_df = make_df("source string, source_size bigint", sizes.items())
    targets_df = compute_capped_targets(
        assign_round_robin_weights(sources_df, (5, 2, 1)), total_share=1.5, max_passes=2
    )
    assert dict(targets_df.select("source", "target").collect()) == pytest.approx(
        redistributed_targets(sizes)
    )


def test_large_and_small_document_samples_sum_to_each_total_within_tolerance():
    rng = random.Random(0)
    for _ in range(3000):
        large_doc_sizes = {
            key: rng.randint(1, 60)
            for key in rng.sample(range(-50, 50), rng.randint(1, 6))
        }
        small_docs_total = rng.choice([0, 3, 30, 200])
        pool_size = sum(large_doc_sizes.values()) + small_docs_total
        totals = sorted({rng.randint(1, 3 * pool_size) for _ in range(4)})
        prev_copies, prev_cutoff = Counter(), 0
        for total, (copies, cutoff) in zip(
            totals, allocate_samples(large_doc_sizes, small_docs_total, totals)
        ):
            min_passes, max_passes = total // pool_size, -(-total // pool_size)
            assert all(
                max(min_passes, prev_copies[key]) <= copies[key] <= max_passes
                for key in large_doc_sizes
            )
            assert (
                max(min_passes * small_docs_total, prev_cutoff)
                <= cutoff
                <= max_passes * small_docs_total
            )
            abs_error = abs(
                cutoff
                + sum(copies[key] * large_doc_sizes[key] for key in large_doc_sizes)
                - total
            )
            slack = small_docs_total if total == totals[0] else 0
            assert abs_error <= max(0, max(large_doc_sizes.values()) - slack) / 2
            prev_copies, prev_cutoff = copies, cutoff


def test_mix_of_skewed_sources_depends_on_seed_not_partitioning(spark):
    documents_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "'a b' AS text", "if(id % 3 = 0, 'x', 'hot') AS source"
    )
    targets_df = make_df(TARGETS_SCHEMA, [("hot", 10_000.0), ("x", 30_000.0)])
    baseline = collect_sorted_rows(CorpusMixer(documents_df).mix(targets_df, 2))
    assert Counter(source for _, _, source in baseline) == {"hot": 5000, "x": 15_000}
    assert (
        collect_sorted_rows(CorpusMixer(documents_df.repartition(3)).mix(targets_df, 2))
        == baseline
    )
    assert (
        collect_sorted_rows(CorpusMixer(documents_df, seed=1).mix(targets_df, 2))
        != baseline
    )


@pytest.mark.parametrize("seed", range(25))
def test_routing_matches_brute_force_min_cost_max_flow(seed):
    rng = random.Random(seed)
    pools = {members: rng.randint(0, 4) for members in [("a",), ("a", "b"), ("b", "c")]}
    quotas = {source: rng.randint(0, 5) for source in "abc"}
    edges = [(members, source) for members in pools for source in members]

    def score_routing(flows: tuple) -> tuple:
        flow_by_pool = {
            members: sum(flow for flow, edge in zip(flows, edges) if edge[0] == members)
            for members in pools
        }
        flow_by_source = {
            source: sum(flow for flow, edge in zip(flows, edges) if edge[1] == source)
            for source in quotas
        }
        if any(flow_by_pool[pool] > 2 * pools[pool] for pool in pools) or any(
            flow_by_source[s] > quotas[s] for s in quotas
        ):
            return (-1,)
        unit_costs = [
            -(-unit * STEPS_PER_PASS // pools[pool])
            for pool in pools
            for unit in range(1, flow_by_pool[pool] + 1)
        ]
        return sum(flows), -sum(unit_costs)

    routing = route(pools, quotas, max_passes=2)
    all_routings = product(*(range(quotas[source] + 1) for _, source in edges))
    assert score_routing(tuple(routing[edge] for edge in edges)) == max(
        map(score_routing, all_routings)
    )
