"""Euclidean nearest-neighbour search using one vantage-point tree per shard.

Top-level vantage points partition the vectors into cells. Each cell is one shard, or several if it is oversized. Rows
are assigned to those shards by a hash of the whole row, so a hot id or vector cannot cause skew. A query first searches
one shard of its home cell (the cell that contains it). The distance found there excludes other cells by the triangle
inequality and prunes the trees of the remaining ones.

The trees are materialised once and never reshuffled. Each scan over them handles a bounded number of blocks of nearby
queries, so the space a search needs grows with the number of vectors plus queries, not with their product.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plumbline.llm.frames import arrow_schema, store
from plumbline.llm.vantage_cells import SINGLE_CELL, Cells
from plumbline.llm.vantage_tree import VantageTree
from plumbline.operators.joins import Lookup, join_lookup

# Mean size, in vector components, of a shard (4 MB), a query block (1 MB) and the queries in one scan (16 MB).
SHARD_COMPONENTS = 1 << 19
BLOCK_COMPONENTS = 1 << 17
SCAN_COMPONENTS = 1 << 21
# Approximate size, in components (32 MB), of the deterministic sample collected to the driver to fit the cells.
SAMPLE_COMPONENTS = 1 << 22

# Minimum number of sampled vectors per cell, which limits the vantage points shipped to each task to about 2 MB.
_SAMPLES_PER_CELL = 16
# Parquet buffers 100 rows regardless of their size, and these rows are megabytes each.
_GROUPS_PER_FILE = 8

_GROUP_KEY_COLUMNS = ["dimensions", "cell", "group_no"]
_TREE_SCHEMA = "ids binary, points binary, vantages binary, shells binary"
_BLOCK_SCHEMA = "query_ids binary, homes binary, queries binary"
_VISIT_SCHEMA = "dimensions int, block string, cell bigint"
_HITS_SCHEMA = "block string, place bigint, query_id bigint, vec_id bigint, score double, is_kth boolean"


class VectorIndex:
    """A reusable index over ``vectors`` (columns ``vec_id`` and ``embedding``), materialised as ``shards``.

    Rows with a null id are dropped, as are vectors that are null, empty or all zeros or have a null or non-finite
    component. Identical rows are deduplicated; different vectors with the same id are all kept. Other columns are
    ignored. The same rules apply to queries. An index built from an empty table returns no results.

    Sampling only determines the cell boundaries; every vector is indexed.
    """

    def __init__(
        self,
        vectors: DataFrame,
        shard_components: int = SHARD_COMPONENTS,
        sample_components: int = SAMPLE_COMPONENTS,
    ):
        vectors, total_components = _filter_valid_vectors(vectors)
        self.cells = _fit_cells(
            vectors, min(1.0, sample_components / total_components), shard_components
        )
        self.shards = _pack_vectors(
            self._placed(vectors), 1, shard_components, _pack_tree, _TREE_SCHEMA
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        approx_factor: float = 1.0,
        block_components: int = BLOCK_COMPONENTS,
        scan_components: int = SCAN_COMPONENTS,
    ) -> DataFrame:
        """Find the ``k`` nearest neighbours of each query among the vectors of the same dimension.

        Returns ``query_id``, ``rank`` (1-based; ties go to the smaller id), ``vec_id`` and ``score``, the distance in
        double precision. The search is exact when ``approx_factor`` is 1. Larger values prune more, and each returned
        distance is at most ``approx_factor`` times the true distance at that rank. A query never matches its own id,
        and gets all candidates if there are fewer than ``k``.
        """
        if k < 1 or approx_factor < 1:
            raise ValueError("k and factor must be at least 1")
        queries, total_components = _filter_valid_vectors(queries)
        n_cells = sum(len(cells.cuts) for cells in self.cells.values())
        cells_per_block = max(1, n_cells * block_components // total_components)
        packed = _pack_vectors(
            self._placed(queries),
            cells_per_block,
            block_components,
            _pack_block,
            _BLOCK_SCHEMA,
        )
        blocks = packed.withColumn("block", F.concat_ws("/", *_GROUP_KEY_COLUMNS)).drop(
            "cell", "group_no"
        )
        n_scans = math.ceil(total_components / scan_components)
        scans = (
            blocks.filter(F.pmod(F.xxhash64("block"), F.lit(n_scans)) == n)
            for n in range(n_scans)
        )
        return reduce(
            DataFrame.union, [self._scan(scan, k, approx_factor) for scan in scans]
        )

    def _placed(self, vectors: DataFrame) -> DataFrame:
        """Add a ``home`` column with the cell that contains each vector."""
        cells = self.cells

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                home_cells = np.zeros(len(batch), np.int64)
                for row_indices, points in _group_by_dimension(batch):
                    home_cells[row_indices] = cells.get(
                        points.shape[1], SINGLE_CELL
                    ).homes(points)
                yield batch.append_column("home", pa.array(home_cells))

        return vectors.mapInArrow(
            assign_cells, StructType(list(vectors.schema)).add("home", "long")
        )

    def _scan(self, blocks: DataFrame, k: int, approx_factor: float) -> DataFrame:
        home_hits = store(
            _join_and_search(
                self.shards.filter("group_no = 0"),
                blocks,
                partial(_HomeSearch, self.cells, k, approx_factor),
            )
        )
        radii = (
            home_hits.filter("is_kth")
            .groupBy("block")
            .agg(F.collect_list(F.struct("place", "score")).alias("radii"))
        )
        cross_shard_hits = _join_and_search(
            self.shards,
            blocks.join(radii, "block", "left"),
            partial(_CrossShardSearch, self.cells, k, approx_factor),
        )
        rank = F.row_number().over(
            Window.partitionBy("block", "place").orderBy("score", "vec_id")
        )
        top_k = (
            home_hits.union(cross_shard_hits)
            .withColumn("rank", rank)
            .filter(F.col("rank") <= k)
        )
        return store(top_k.select("query_id", "rank", "vec_id", "score"))


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, approx_factor: float = 1.0
) -> DataFrame:
    """Build a ``VectorIndex`` and search it once."""
    return VectorIndex(vectors).search(queries, k, approx_factor)


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours present in ``retrieved``, or 1 if ``exact`` is empty."""
    join_keys = ["query_id", "vec_id"]
    hits = exact.select(join_keys).join(
        retrieved.select(join_keys).distinct().withColumn("hit", F.lit(1)),
        join_keys,
        "left",
    )
    n_hits, n_expected = hits.agg(F.count("hit"), F.count("*")).first()
    return n_hits / n_expected if n_expected else 1.0


def _filter_valid_vectors(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialise the distinct valid vectors, without widening floats, and count their components (at least 1)."""
    element_type = (
        "float"
        if df.schema["embedding"].dataType.simpleString() == "array<float>"
        else "double"
    )
    vectors = df.select(
        F.col("vec_id").cast("bigint"),
        F.col("embedding").cast(f"array<{element_type}>"),
    )
    # Spark orders NaN above infinity. A null component makes the predicate null, which also drops the row.
    is_finite = F.forall("embedding", lambda component: F.abs(component) < float("inf"))
    valid_vectors = vectors.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda c: c != 0)
    ).distinct()
    keyed = valid_vectors.withColumns(
        {
            "dimensions": F.size("embedding"),
            "row_hash": F.xxhash64("vec_id", "embedding"),
        }
    )
    stored = store(keyed)
    return stored, stored.agg(F.sum("dimensions")).first()[0] or 1


def _group_by_dimension(
    vectors: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each distinct dimension, yield the matching row indices and their vectors as a float64 matrix."""
    dimensions = vectors["dimensions"].to_numpy()
    for dim in np.unique(dimensions):
        row_indices = np.flatnonzero(dimensions == dim)
        yield row_indices, pc.list_flatten(
            vectors["embedding"].take(row_indices)
        ).to_numpy().astype(float).reshape(-1, dim)


def _fit_cells(
    vectors: DataFrame, sample_fraction: float, shard_components: int
) -> dict[int, Cells]:
    """Fit cells for each dimension in a sample of ``vectors``: one per shard, or as many as the sample size allows."""
    is_sampled = F.pmod(F.xxhash64("row_hash"), F.lit(1 << 52)) < sample_fraction * (
        1 << 52
    )
    cells_by_dimension = {}
    for _, sample in _group_by_dimension(
        vectors.filter(is_sampled).toArrow().sort_by("row_hash")
    ):
        target_cells = math.ceil(sample.size / sample_fraction / shard_components)
        max_cells = len(sample) // _SAMPLES_PER_CELL
        cells_by_dimension[sample.shape[1]] = Cells.fit(
            sample, min((target_cells - 1).bit_length(), (max_cells // 2).bit_length())
        )
    return cells_by_dimension


def _pack_vectors(
    vectors: DataFrame,
    n_cells: int,
    group_components: int,
    pack_fn: Callable[..., tuple],
    schema: str,
) -> DataFrame:
    """Pack and materialise every ``n_cells`` adjacent cells as one or more rows of about ``group_components`` each."""
    schema = f"dimensions int, cell bigint, group_no bigint, {schema}"
    output_schema = arrow_schema(schema)

    def pack_group(key: tuple, group: pa.Table) -> pa.Table:
        group = group.sort_by("row_hash")
        [(_, points)] = _group_by_dimension(group)
        arrays = pack_fn(group["vec_id"].to_numpy(), group["home"].to_numpy(), points)
        return pa.table(
            [[value.as_py()] for value in key]
            + [[array.tobytes()] for array in arrays],
            schema=output_schema,
        )

    with_cell = vectors.withColumn("cell", F.col("home") - F.col("home") % n_cells)
    group_counts = with_cell.groupBy("dimensions", "cell").agg(
        F.ceil(F.sum("dimensions") / group_components).alias("n_groups")
    )
    salted = join_lookup(with_cell, group_counts, ["dimensions", "cell"]).withColumn(
        "group_no", F.pmod("row_hash", "n_groups")
    )
    return store(
        salted.groupBy(*_GROUP_KEY_COLUMNS).applyInArrow(pack_group, schema),
        maxRecordsPerFile=_GROUPS_PER_FILE,
    )


def _pack_tree(ids: np.ndarray, _: np.ndarray, points: np.ndarray) -> tuple:
    return VantageTree.build(ids, points)


def _pack_block(ids: np.ndarray, homes: np.ndarray, points: np.ndarray) -> tuple:
    return ids, homes, points


def _join_and_search(
    shards: DataFrame, blocks: DataFrame, make_search: Callable[[dict], "_HomeSearch"]
) -> DataFrame:
    """Join each query block to the shards of only the cells it needs to visit, and search those shards."""
    blocks = Lookup(blocks)
    visits = _map_packed_rows(
        blocks.rows, lambda block: make_search(block).visits(), _VISIT_SCHEMA
    )
    pairs = join_lookup(shards, visits, ["dimensions", "cell"]).join(
        blocks.join_side, ["dimensions", "block"]
    )
    return _map_packed_rows(
        pairs, lambda pair: make_search(pair).finds(pair), _HITS_SCHEMA
    )


def _map_packed_rows(
    packed: DataFrame, map_fn: Callable[[dict], Sequence], schema: str
) -> DataFrame:
    """Apply ``map_fn`` to each packed row of thousands of vectors. It must return the columns of ``schema``."""
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                yield pa.record_batch(
                    map_fn(batch.slice(row_index, 1).to_pylist()[0]),
                    schema=output_schema,
                )

    return packed.mapInArrow(process_batches, schema)


class _HomeSearch:
    """First search phase for a query block: each query searches the first shard of its home cell."""

    def __init__(
        self, cells: Mapping[int, Cells], k: int, approx_factor: float, block: dict
    ):
        self._name = block["block"]
        self._dimensions = block["dimensions"]
        self._k = k
        self._factor = approx_factor
        self._cells = cells.get(self._dimensions, SINGLE_CELL)
        self._ids, self._homes = (
            np.frombuffer(block[name], np.int64) for name in ("query_ids", "homes")
        )
        self._queries = np.frombuffer(block["queries"]).reshape(-1, self._dimensions)
        self._radii = np.full(len(self._ids), np.inf)
        for kth_hit in block.get("radii") or ():
            self._radii[kth_hit["place"]] = kth_hit["score"]

    def visits(self) -> list[list]:
        """Return ``_VISIT_SCHEMA`` columns with one row per cell that at least one query must search."""
        cells = self._wanted_cells()
        return [[self._dimensions] * len(cells), [self._name] * len(cells), cells]

    def finds(self, shard: dict) -> list:
        """Return ``_HITS_SCHEMA`` columns with the top-k hits in ``shard`` for each query that must search it."""
        points, vantage_points = (
            np.frombuffer(shard[name]).reshape(-1, self._dimensions)
            for name in ("points", "vantages")
        )
        shells = np.frombuffer(shard["shells"]).reshape(-1, 2)
        tree = VantageTree(
            np.frombuffer(shard["ids"], np.int64), points, vantage_points, shells
        )
        query_indices = np.flatnonzero(self._is_asking(shard))
        nearest = tree.search(
            self._ids[query_indices],
            self._queries[query_indices],
            self._k,
            self._factor,
            self._radii[query_indices],
        )
        rows, ranks = np.nonzero(np.isfinite(nearest.distances))
        hit_columns = [
            nearest.ids[rows, ranks],
            nearest.distances[rows, ranks],
            ranks == self._k - 1,
        ]
        return [
            pa.repeat(self._name, len(rows)),
            query_indices[rows],
            self._ids[query_indices[rows]],
            *hit_columns,
        ]

    def _wanted_cells(self) -> list[int]:
        return np.unique(self._homes).tolist()

    def _is_asking(self, shard: dict) -> np.ndarray:
        return (self._homes == shard["cell"]) & (shard["group_no"] == 0)


class _CrossShardSearch(_HomeSearch):
    """Second search phase: each query searches the other shards that could improve its ``k``-th nearest distance."""

    def _wanted_cells(self) -> list[int]:
        return list(self._cells.in_reach(self._queries, self._radii / self._factor))

    def _is_asking(self, shard: dict) -> np.ndarray:
        is_within_radius = self._cells.is_in_reach(
            shard["cell"], self._queries, self._radii / self._factor
        )
        return is_within_radius & ~super()._is_asking(shard)
