"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) indexed in BK-trees.

If fingerprints are split into blocks of bits, two within Hamming distance ``r`` differ in at most ``r`` blocks
(Manku et al., 2007). Each combination of potentially matching blocks gives a fingerprint one *blocking key*, and each
key has its own tree, so a probe searches only the trees for its keys without missing a match. Keys are
hash-partitioned into shards of bounded size.
"""

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from plumbline.llm.bk_forest import BKForest
from plumbline.llm.components import connected_components
from plumbline.llm.frames import (
    arrow_schema,
    map_text_batches,
    row_key,
    store,
    text_bytes,
)
from plumbline.operators.joins import Lookup, join_lookup

HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
# Shards with more entries than this are split into parts of roughly this size or smaller.
SHARD_ENTRIES = 8192
# Trees are broadcast up to this total size. Above it, they are joined to their probes with a shuffle.
MAX_BROADCAST_BYTES = 16 << 20

_ROW_KEY_COLUMNS = ["key_id", "key_hash"]
_SHINGLE_BATCH_SIZE = 1 << 15
_MEAN_TREE_NODES = 64
_SHARDS_SCHEMA = (
    "shard bigint, part bigint, parts bigint, "
    "keys binary, edges binary, prints binary, probe_keys binary, probes binary"
)


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: the bits set in more than half of the XXH64 hashes of the text's shingles."""
    words = text.lower().split()
    n_shingles = max(len(words) - shingle_words + 1, 1) if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, n_shingles, _SHINGLE_BATCH_SIZE):
        batch = words[start : start + _SHINGLE_BATCH_SIZE + shingle_words - 1]
        shingles = map(
            b" ".join,
            zip(*(batch[shift:] for shift in range(min(shingle_words, len(batch))))),
        )
        digests = np.frombuffer(
            b"".join([xxh64_digest(shingle, HASH_SEED) for shingle in shingles]),
            np.uint8,
        )
        bit_counts += (
            np.unpackbits(digests).reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (signed) and ``component_id`` for each row of ``documents``.

    Shingles are word n-grams with A-Z lowercased, including duplicates; a text shorter than ``shingle_words`` is a
    single shingle. Null text and text without words have fingerprint 0. Fingerprints within Hamming distance
    ``max_distance`` are connected, and ``component_id`` is the smallest ID in the connected component; it is null only
    if all IDs in the component are null. Duplicate rows are preserved. Columns other than ``doc_id`` and ``text`` are
    ignored. A long text needs about 10x its size in memory. Empty input returns no rows.
    """
    fingerprints = _compute_fingerprints(documents, shingle_words)
    clusters = _cluster_fingerprints(fingerprints, max_distance)
    component_ids = store(
        clusters.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    assignments = store(
        clusters.join(component_ids, "root").select("fingerprint", "component_id")
    )
    return fingerprints.join(assignments, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per ``near_duplicate_groups`` group, preserving all columns regardless of their names.

    The row with the smallest ID is kept, with nulls sorted last. Ties are broken by content hash.
    """
    fingerprints = _compute_fingerprints(documents, shingle_words)
    members = fingerprints.join(
        _cluster_fingerprints(fingerprints, max_distance), "fingerprint"
    )
    min_key = F.min(
        F.struct(F.col("doc_id").isNull().alias("nameless"), *_ROW_KEY_COLUMNS)
    ).alias("first")
    retained_keys = (
        members.groupBy("root")
        .agg(min_key)
        .select(*[f"first.{column}" for column in _ROW_KEY_COLUMNS])
    )
    keyed_documents = documents.select(*row_key(), F.struct("*").alias("document"))
    # Each task shuffles only one copy of a duplicate row, and the join needs no second shuffle.
    row_number = F.row_number().over(
        Window.partitionBy(*_ROW_KEY_COLUMNS).orderBy(
            F.xxhash64(F.col("document").cast("string"))
        )
    )
    return (
        keyed_documents.withColumn("repeat", row_number)
        .filter("repeat = 1")
        .join(store(retained_keys), _ROW_KEY_COLUMNS)
        .select("document.*")
    )


def find_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int,
    max_shard_entries: int = SHARD_ENTRIES,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect all distinct ``fingerprint`` values within ``max_distance`` bits.

    Oversized shards are split into parts, and each part probes its own trees and those of later parts. Each search
    returns a spanning forest of its matches instead of all matching pairs.
    """
    n_fingerprints = fingerprints.count()
    masks = build_key_masks(n_fingerprints, max_distance)
    keys = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(F.lit(mask)))
        for mask in masks
    ]
    entries = fingerprints.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
    parallelism = fingerprints.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        math.ceil(2 * n_fingerprints * len(masks) / max_shard_entries), parallelism
    )
    entries = entries.withColumn("shard", F.pmod("key", F.lit(n_shards)))
    oversized_shards = (
        entries.groupBy("shard")
        .agg(F.ceil(F.count("*") / max_shard_entries).alias("parts"))
        .filter("parts > 1")
    )
    entries = join_lookup(entries, oversized_shards, ["shard"], "left").fillna(
        1, "parts"
    )
    entries = entries.withColumn("part", F.pmod(F.xxhash64("fingerprint"), "parts"))
    shard_schema = arrow_schema(_SHARDS_SCHEMA)
    edge_schema = arrow_schema("a bigint, b bigint")

    def build_shard(group_key: tuple, group: pa.Table) -> pa.Table:
        columns = group["key"].to_numpy(), group["fingerprint"].to_numpy()
        serialized = [
            [array.tobytes()] for array in (*BKForest.build(*columns), *columns)
        ]
        return pa.table(
            [[value.as_py()] for value in group_key] + serialized, schema=shard_schema
        )

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                *forest_arrays, probe_keys, probes = (
                    np.frombuffer(value.as_py(), np.int64) for value in row
                )
                edges = BKForest(*forest_arrays).spanning_links(
                    probe_keys, probes, max_distance
                )
                yield pa.record_batch(list(edges), schema=edge_schema)

    shards = store(
        entries.groupBy("shard", "part", "parts").applyInArrow(
            build_shard, _SHARDS_SCHEMA
        )
    )
    trees = Lookup(
        shards.select("shard", "part", *BKForest._fields), max_broadcast_bytes
    )
    exploded_probes = shards.selectExpr(
        "shard", "explode(sequence(part, parts - 1)) AS part", "probe_keys", "probes"
    )
    search_inputs = exploded_probes.join(trees.join_side, ["shard", "part"]).select(
        *BKForest._fields, "probe_keys", "probes"
    )
    return search_inputs.mapInArrow(search_shards, "a bigint, b bigint")


def build_key_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Build signed bitmasks such that any two fingerprints within ``max_distance`` match under at least one.

    Each mask keeps only enough bits from its blocks to reduce the trees to tens of nodes. Larger inputs therefore
    use more and longer keys, without changing which matches are found.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("the distance must be from 0 to 63")
    key_bits = math.ceil(math.log2(max(n_fingerprints / _MEAN_TREE_NODES, 2)))
    blocks_per_key = next(
        (n for n in (1, 2) if 64 * n / (max_distance + n) >= key_bits), 3
    )
    n_blocks = max_distance + blocks_per_key
    candidate_bits = [
        [1 << bit for bit in range(64) if bit % n_blocks in blocks]
        for blocks in combinations(range(n_blocks), blocks_per_key)
    ]
    return [(sum(bits[:key_bits]) + 2**63) % 2**64 - 2**63 for bits in candidate_bits]


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_batch(batch: pa.RecordBatch) -> list:
        return [
            *batch.columns[:-1],
            [simhash(text, shingle_words) for text in batch["text"].to_pylist()],
        ]

    texts = documents.select("doc_id", *row_key(), text_bytes())
    return store(
        map_text_batches(
            texts,
            fingerprint_batch,
            "doc_id bigint, key_id bigint, key_hash bigint, fingerprint bigint",
        )
    )


def _cluster_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its smallest ID (``first_id``) and its component's ``root``."""
    distinct = store(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots = connected_components(
        find_fingerprint_edges(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    return store(
        distinct.join(roots, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
    )
