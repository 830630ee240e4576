import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from plumbline.llm import queries
from plumbline.llm.bk_forest import BKForest
from plumbline.llm.components import connected_components
from plumbline.llm.simhash import (
    MAX_BROADCAST_BYTES,
    drop_near_duplicates,
    find_fingerprint_edges,
    build_key_masks,
)
from tests.llm.corpus import ascii_lower, sort_rows, generate_text, split_on_whitespace
from tests.support import make_df, collect_sorted_rows


def reference_simhash(text: str | None) -> int:
    words = split_on_whitespace(ascii_lower(text))
    shingles = (
        [" ".join(words[pos : pos + 3]) for pos in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if (hashes >> bit & 1).sum() > len(hashes) / 2
    )


def brute_force_clusters(fingerprints: list[int], radius: int) -> dict[int, set[int]]:
    """Map each fingerprint to its cluster by checking the Hamming distance of every pair."""
    clusters = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for left, right in combinations(list(clusters), 2):
        if ((left ^ right) % 2**64).bit_count() <= radius and clusters[
            left
        ] is not clusters[right]:
            clusters[left] |= clusters[right]
            clusters.update(dict.fromkeys(clusters[right], clusters[left]))
    return clusters


def generate_near_duplicate_fingerprints(seed: int, count: int) -> list[int]:
    """Generate distinct signed fingerprints, mostly by flipping a few bits of a previously generated one."""
    rng, fingerprints = random.Random(seed), [0]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice((1, 2, 3, 3, 4, 30)))
        )
        fingerprints.append(
            rng.choice(fingerprints[: rng.choice((1, count))]) ^ flip_mask
        )
    return sorted(
        {fingerprint - (fingerprint >> 63 << 64) for fingerprint in fingerprints}
    )


def test_fingerprints_and_clusters_match_brute_force(spark, corpus):
    doc_fingerprints = [
        (row["doc_id"], reference_simhash(row["text"])) for row in corpus.rows
    ]
    clusters = brute_force_clusters(
        [fingerprint for _, fingerprint in doc_fingerprints], 3
    )
    expected = []
    for doc_id, fingerprint in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, other_fingerprint in doc_fingerprints
            if other_fingerprint in clusters[fingerprint] and other_id is not None
        ]
        expected.append((doc_id, f"{fingerprint:016x}", min(member_ids, default=None)))
    assert collect_sorted_rows(
        queries.simhash_groups(spark, corpus.folder)
    ) == sort_rows(expected)


@pytest.mark.parametrize("max_broadcast_bytes", [MAX_BROADCAST_BYTES, 0])
def test_skewed_shards_preserve_connectivity_with_and_without_broadcast(
    max_broadcast_bytes,
):
    fingerprints = generate_near_duplicate_fingerprints(0, 1200)
    edges_df = find_fingerprint_edges(
        make_df("fingerprint bigint", [(fingerprint,) for fingerprint in fingerprints]),
        3,
        40,
        max_broadcast_bytes,
    )
    expected = [
        (fingerprint, min(cluster))
        for fingerprint, cluster in brute_force_clusters(fingerprints, 3).items()
        if fingerprint != min(cluster)
    ]
    assert collect_sorted_rows(connected_components(edges_df)) == expected


def test_bk_forest_finds_exactly_the_same_key_fingerprints_within_radius():
    fingerprints = np.array(generate_near_duplicate_fingerprints(1, 700))
    keys = np.arange(len(fingerprints)) % 3
    forest = BKForest.build(keys[keys < 2], fingerprints[keys < 2])
    matches = forest.search(keys, fingerprints, 4)
    matched_pairs = [
        pair
        for probes, nodes in matches
        for pair in zip(fingerprints[probes], forest.prints[nodes])
    ]
    entries = list(zip(keys.tolist(), fingerprints.tolist()))
    candidate_pairs = [
        (a, b) for key, a in entries for other_key, b in entries if key == other_key < 2
    ]
    assert sorted(matched_pairs) == [
        (a, b) for a, b in candidate_pairs if ((a ^ b) % 2**64).bit_count() <= 4
    ]


@pytest.mark.parametrize("n_prints, n_keys", [(10, 4), (10**8, 10), (10**11, 20)])
def test_flipping_any_three_bits_leaves_at_least_one_key_unchanged(n_prints, n_keys):
    masks = build_key_masks(n_prints, 3)
    assert len(masks) == n_keys
    assert all(
        any(not mask & sum(bits) for mask in masks)
        for bits in combinations([1 << n for n in range(64)], 3)
    )


@pytest.mark.parametrize("n_prints", [10_000, 300_000])
def test_average_tree_size_is_bounded_regardless_of_fingerprint_count(n_prints):
    fingerprints = np.random.default_rng(0).integers(-(2**63), 2**63, n_prints)
    assert all(
        32 <= n_prints / len(np.unique(fingerprints & mask)) <= 64
        for mask in build_key_masks(n_prints, 3)
    )


def test_long_chain_and_star_graph_each_form_one_component():
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(1000, 4000)),
        (7000, 7000),
    ]
    expected = [(node, 0) for node in range(1, 200)] + [
        (node, 1000) for node in [*range(1001, 4000), 5000]
    ]
    assert (
        collect_sorted_rows(connected_components(make_df("a bigint, b bigint", edges)))
        == expected
    )


def test_drop_near_duplicates_keeps_one_row_per_cluster():
    text = generate_text(2000, 1)
    other_text = generate_text(50, 2)
    null_id_text = generate_text(50, 3)
    rows = [
        (5, text, "x"),
        (5, text, "x"),
        (6, text.upper() + " end", "y"),
        (None, text, "z"),
        (5, other_text, "w"),
    ]
    rows += [
        (None, null_id_text, "v"),
        (None, null_id_text, "v"),
        (9, None, "n"),
        (8, " ", "e"),
    ]
    deduplicated_df = drop_near_duplicates(
        make_df("doc_id bigint, text string, root string", rows)
    )
    assert collect_sorted_rows(deduplicated_df) == sort_rows(
        [(5, text, "x"), (5, other_text, "w"), (None, null_id_text, "v"), (8, " ", "e")]
    )
