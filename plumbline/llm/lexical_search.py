"""Batch BM25 retrieval (Robertson and Zaragoza, 2009) using integer arithmetic.

The inverted index is partitioned by document, not by term. Each task indexes the texts it reads into shards of bounded
size, so texts and postings are never shuffled and a term that occurs in every document doesn't become a hot key.
Corpus statistics used for scoring are aggregated over all shards. Each shard is then searched with
``top_k_documents``, and only each task's top hits are shuffled for the final ranking.
"""

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumbline.llm.frames import (
    arrow_schema,
    split_into_blocks,
    batch_slices,
    store,
    valid_utf8_text,
)
from plumbline.llm.top_documents import Postings, top_k_documents
from plumbline.llm.words import encode_terms, terms
from plumbline.operators.joins import join_lookup

SHARD_BYTES = 16 << 20
# Size limit for the queries served by one index scan, including their terms and top-k scores.
QUERY_BLOCK_BYTES = 16 << 20
# A posting list is short if it contains at most this fraction of a shard's documents.
SHORT_LIST_FRACTION = 0.25

_BYTES_PER_DOCUMENT = 32
_BYTES_PER_NUMBER = 8
_POSTINGS_CACHE_SIZE = 4096
_SHARD_SCHEMA = (
    "doc_ids array<bigint>, lengths array<int>, terms array<string>, frequencies array<int>, "
    "documents binary, occurrences binary"
)
_HITS_SCHEMA = "query_no bigint, doc_id bigint, score bigint"
_HIT_ARROW_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("query_no", "doc_id", "score")]
)


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25: ``k1`` is scaled by 10, ``b`` by 100, IDF weights by 1000 and scores by 10**9."""

    k1: int = 20
    b: int = 50

    def damping(
        self, doc_lengths: np.ndarray, n_documents: int, n_terms: int
    ) -> np.ndarray:
        """Return each document's length norm: the term frequency (times 1000) at which a term earns half its weight."""
        # Use Python integers, because document length times document count can overflow 64 bits.
        relative_lengths = doc_lengths.astype(object) * self.b * n_documents // n_terms
        return self.k1 * (100 - self.b + relative_lengths.astype(np.int64))

    @staticmethod
    def gains(
        weight: int, term_freqs: np.ndarray, length_norms: np.ndarray
    ) -> np.ndarray:
        term_freqs = term_freqs.astype(np.int64)
        return weight * (10**9 * term_freqs // (1000 * term_freqs + length_norms))


class LexicalIndex:
    """An inverted index with one row per shard. ``shards`` can be saved, reloaded and unioned with other shards.

    Within a shard, documents are numbered in ``doc_ids`` order. The posting lists for ``terms`` are concatenated in
    ``documents`` and ``occurrences``, and ``frequencies`` holds the length of each list.
    """

    def __init__(self, shards: DataFrame):
        self.shards = shards
        doc_lengths = shards.select(F.explode("lengths").alias("length"))
        self.n_documents, self.n_terms = doc_lengths.agg(
            F.count("*"), F.coalesce(F.sum("length"), F.lit(0))
        ).first()

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        output_dir: str | None = None,
        shard_bytes: int = SHARD_BYTES,
    ) -> "LexicalIndex":
        """Index the ``terms`` of each ``text`` by ``doc_id``, writing to a new ``output_dir`` or the shared directory.

        Every row is a document, including duplicate rows and null ids. Null texts and texts with no terms are skipped
        and excluded from all statistics. A text larger than a shard is indexed without splitting and needs roughly 10
        times its size in memory. Other columns are ignored, and empty input produces an index that matches nothing.
        """
        output_schema = arrow_schema(_SHARD_SCHEMA)

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunks in _group_into_shards(batches, shard_bytes):
                yield pa.record_batch(
                    _build_inverted_index(chunks), schema=output_schema
                )

        shards = documents.select(
            F.col("doc_id").cast("bigint"), valid_utf8_text()
        ).mapInArrow(index_partition, _SHARD_SCHEMA)
        # The Parquet writer buffers 100 rows regardless of their size, and these rows are megabytes each.
        return cls(store(shards, output_dir, maxRecordsPerFile=1))

    def search(
        self,
        queries: DataFrame,
        k: int,
        scorer: Bm25 = Bm25(),
        short_list_fraction: float = SHORT_LIST_FRACTION,
        block_bytes: int = QUERY_BLOCK_BYTES,
    ) -> DataFrame:
        """Return ``rank``, ``doc_id`` and ``score`` of the top ``k`` documents for each ``item_id``'s ``text``.

        Results are exact. Query terms are deduplicated, and only documents with a positive score are returned. Ties are
        broken by ascending id, nulls last. Rows with the same ``item_id`` (including null) are merged into one query
        with all their terms. A query with no indexed terms returns no rows, and other columns are ignored. There is no
        limit on the number of queries: the index is scanned once per query block.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        weighted_queries = self._weighted(queries)
        searcher = _Searcher(
            k, scorer, short_list_fraction, self.n_documents, self.n_terms
        )
        hits = reduce(
            DataFrame.union,
            [
                self._scan(block, searcher)
                for block in _blocks(weighted_queries, k, block_bytes)
            ],
        )
        ranked = join_lookup(
            hits, weighted_queries.select("query_no", "item_id"), ["query_no"]
        )
        return ranked.select("item_id", "rank", "doc_id", "score")

    def _weighted(self, queries: DataFrame) -> DataFrame:
        """Return each query's ``query_no`` and ``terms`` with positive IDF ``weight``, dropping queries with none."""
        text = F.make_valid_utf8("text")
        query_terms = store(
            queries.select(
                "item_id", F.explode(F.array_distinct(terms(text))).alias("term")
            )
        )
        doc_freqs = self.shards.select(
            F.inline(F.arrays_zip("terms", "frequencies"))
        ).toDF("term", "frequency")
        idf = F.floor(
            1000 * F.ln((2 * self.n_documents + 2) / (2 * F.sum("frequency") + 1))
        ).alias("weight")
        weights = (
            join_lookup(doc_freqs, query_terms.select("term").distinct(), ["term"])
            .groupBy("term")
            .agg(idf)
        )
        by_query = join_lookup(
            query_terms, weights.filter("weight > 0"), ["term"]
        ).groupBy("item_id")
        weighted_queries = by_query.agg(
            F.collect_set(F.struct("term", "weight")).alias("terms")
        )
        return store(
            weighted_queries.withColumn("query_no", F.monotonically_increasing_id())
        )

    def _scan(self, block: DataFrame, searcher: "_Searcher") -> DataFrame:
        broadcast_queries = self.shards.sparkSession.sparkContext.broadcast(
            block.select("query_no", "terms").toArrow()
        )
        hits = self.shards.mapInArrow(
            lambda batches: searcher.search(batches, broadcast_queries.value),
            _HITS_SCHEMA,
        )
        rank = F.row_number().over(
            Window.partitionBy("query_no").orderBy(
                F.desc("score"), F.asc_nulls_last("doc_id")
            )
        )
        top_hits = store(
            hits.withColumn("rank", rank).filter(F.col("rank") <= searcher.k)
        )
        broadcast_queries.destroy()
        return top_hits


def _blocks(weighted_queries: DataFrame, k: int, block_bytes: int) -> list[DataFrame]:
    """Split queries into blocks of at most ``block_bytes``. Only a single-query block may exceed the limit."""
    query_bytes = (
        F.octet_length(F.array_join("terms.term", " "))
        + (F.size("terms") + k) * _BYTES_PER_NUMBER
    )
    return split_into_blocks(
        weighted_queries, F.xxhash64("query_no"), query_bytes, block_bytes
    )


def _group_into_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[list["_Counted"]]:
    """Count terms in consecutive chunks of texts, yielding a shard each time the texts reach ``shard_bytes``."""
    chunks, size = [], 0
    for batch in batches:
        for row_slice in batch_slices(batch["text"]):
            rows = batch[row_slice]
            chunks.append(_Counted(rows))
            size += rows["text"].nbytes + len(rows) * _BYTES_PER_DOCUMENT
            if size >= shard_bytes:
                yield chunks
                chunks, size = [], 0
    if chunks:
        yield chunks


class _Counted:
    """Per-document term frequencies for a chunk of texts."""

    def __init__(self, rows: pa.RecordBatch):
        encoded = encode_terms(rows["text"])
        term_doc_keys, term_freqs = np.unique(
            encoded.codes * np.int64(len(rows)) + encoded.owners, return_counts=True
        )
        term_ids, self.texts = np.divmod(term_doc_keys, len(rows))
        self.terms = pa.DictionaryArray.from_arrays(
            term_ids.astype(np.int32), encoded.distinct
        )
        self.doc_ids = rows["doc_id"].to_pylist()
        self.lengths = encoded.counts
        self.occurrences = term_freqs.astype("<i4")


def _build_inverted_index(chunks: list[_Counted]) -> list[pa.Array]:
    """Build one shard's inverted index as a single row of ``_SHARD_SCHEMA``."""
    doc_ids = pa.array(
        [doc_id for chunk in chunks for doc_id in chunk.doc_ids], pa.int64()
    )
    doc_lengths = np.concatenate([chunk.lengths for chunk in chunks])
    doc_order = pc.array_sort_indices(doc_ids, null_placement="at_end").to_numpy()
    doc_order = doc_order[doc_lengths[doc_order] > 0]
    local_ids = np.zeros(len(doc_lengths), "<i4")
    local_ids[doc_order] = np.arange(len(doc_order))

    offsets = np.cumsum([0, *(len(chunk.lengths) for chunk in chunks)])
    posting_docs = np.concatenate(
        [local_ids[offset + chunk.texts] for offset, chunk in zip(offsets, chunks)]
    )
    posting_terms = (
        pa.chunked_array([chunk.terms for chunk in chunks])
        .unify_dictionaries()
        .combine_chunks()
    )
    term_ids = posting_terms.indices.to_numpy()
    posting_order = np.argsort(term_ids.astype(np.int64) << 32 | posting_docs)
    term_freqs = np.concatenate([chunk.occurrences for chunk in chunks])
    list_columns = [
        doc_ids.take(doc_order),
        pa.array(doc_lengths[doc_order], pa.int32()),
        posting_terms.dictionary.cast(pa.string()),
        pa.array(np.bincount(term_ids), pa.int32()),
    ]
    postings = [
        pa.array([array[posting_order].tobytes()])
        for array in (posting_docs, term_freqs)
    ]
    return [
        *(
            pa.ListArray.from_arrays([0, len(values)], values)
            for values in list_columns
        ),
        *postings,
    ]


@dataclass(frozen=True)
class _Searcher:
    """Searches the shards in one partition."""

    k: int
    ranking: Bm25
    short_list_share: float
    n_documents: int
    n_terms: int

    def search(
        self, batches: Iterator[pa.RecordBatch], queries: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        """Yield each shard's top hits per query, pruning those below the k-th best score from earlier shards."""
        query_terms = queries["terms"].combine_chunks()
        vocabulary = pc.struct_field(query_terms.flatten(), "term").dictionary_encode()
        weights = np.zeros(len(vocabulary.dictionary), np.int64)
        weights[vocabulary.indices] = pc.struct_field(query_terms.flatten(), "weight")
        term_ids_by_query = np.split(
            vocabulary.indices.to_numpy(), np.cumsum(query_terms.value_lengths())[:-1]
        )
        top_scores: list[list[int]] = [[] for _ in range(len(queries))]

        for shard in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            doc_ids, hits = shard["doc_ids"].flatten().to_pylist(), []
            get_postings = self._lists_in(shard, vocabulary.dictionary, weights)
            for query_no, term_ids, scores in zip(
                queries["query_no"].to_pylist(), term_ids_by_query, top_scores
            ):
                posting_lists = [
                    postings
                    for term_id in term_ids.tolist()
                    if (postings := get_postings(term_id))
                ]
                # The threshold is inclusive, because a tied score can still win with a smaller doc_id.
                threshold = scores[-1] if len(scores) == self.k else 1
                top_hits = top_k_documents(
                    posting_lists,
                    self.k,
                    int(self.short_list_share * len(doc_ids)),
                    threshold,
                )
                scores[:] = heapq.nlargest(
                    self.k, [*scores, *(score for _, score in top_hits)]
                )
                hits += [
                    (query_no, doc_ids[local_id], score) for local_id, score in top_hits
                ]
            yield pa.RecordBatch.from_struct_array(pa.array(hits, _HIT_ARROW_TYPE))

    def _lists_in(
        self, shard: pa.RecordBatch, vocabulary: pa.Array, weights: np.ndarray
    ) -> Callable:
        """Return a cached lookup from a term's index in ``vocabulary`` to its postings in the shard, or None."""
        shard_indices = pc.index_in(vocabulary, shard["terms"].flatten()).to_pylist()
        offsets = np.cumsum(np.append(0, shard["frequencies"].flatten()))
        posting_docs, term_freqs = (
            np.frombuffer(shard[name][0].as_py(), "<i4")
            for name in ("documents", "occurrences")
        )
        length_norms = self.ranking.damping(
            shard["lengths"].flatten().to_numpy(), self.n_documents, self.n_terms
        )

        @lru_cache(_POSTINGS_CACHE_SIZE)
        def get_postings(term_id: int) -> Postings | None:
            if (index := shard_indices[term_id]) is None:
                return None
            span = slice(offsets[index], offsets[index + 1])
            term_scores = self.ranking.gains(
                weights[term_id], term_freqs[span], length_norms[posting_docs[span]]
            )
            return Postings(posting_docs[span], term_scores)

        return get_postings
