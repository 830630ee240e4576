"""Detect and remove benchmark contamination in a corpus, using only built-in Spark SQL functions.

The benchmark's word n-grams (*windows*) are broadcast, keyed by hash. Every window of every document is hashed and
matched with a broadcast join, then compared word for word to rule out hash collisions. Only hits are shuffled.

A benchmark that is too large for a single broadcast is split into blocks, at the cost of one corpus scan per block.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.llm.frames import split_into_blocks, row_key, store
from plumbline.llm.words import (
    SEPARATOR_CHARS,
    TERM_PATTERN,
    ascii_lower,
    terms,
    split_terms,
)
from plumbline.operators.joins import MAX_BROADCAST_BYTES, join_lookup

WINDOW_WORDS = 10

# Texts are scanned in chunks of this many windows, so the size of the joined rows doesn't grow with text length.
_WINDOWS_PER_CHUNK = 256
_BYTES_PER_ENTRY = 64
_ROW_KEY_COLUMNS = ["key_id", "key_hash"]
_WINDOW_KEY_COLUMNS = ["hash", "variant"]
_SPANS_TYPE = "array<struct<start:int,end:int>>"


class BenchmarkIndex:
    """An n-gram index of benchmark items, which need ``item_id`` and ``text`` columns. Other columns are ignored.

    Texts are tokenised with ``terms``, which ignores punctuation and ASCII case. An item with fewer than
    ``window_words`` words yields a single window, and one with no words or a null text yields none. Rows that share an
    id are treated as one item. Rows with a null id are still matched, but are not reported in ``item_ids``.
    """

    def __init__(
        self,
        items: DataFrame,
        window_words: int = WINDOW_WORDS,
        block_bytes: int = MAX_BROADCAST_BYTES,
    ):
        if window_words < 1:
            raise ValueError("a window needs at least one word")
        self._window_words = window_words
        tokenized = items.select(
            F.col("item_id").cast("string"), terms(F.col("text")).alias("words")
        )
        length = F.least(F.size("words"), F.lit(window_words))
        starts = F.sequence(F.lit(0), F.size("words") - length)
        ngrams = F.transform(starts, lambda start: F.slice("words", start + 1, length))
        windows = tokenized.filter(F.size("words") > 0).select(
            "item_id", F.explode(ngrams).alias("words")
        )
        self._windows = store(
            windows.select(
                "item_id",
                F.size("words").alias("length"),
                _hash(_word_hashes()).alias("hash"),
                F.array_join("words", " ").alias("window"),
            )
        )
        # Distinct windows can collide on a hash, so keep them all as its ``variants``.
        self._hashes = store(
            self._windows.groupBy("hash").agg(
                F.sort_array(F.collect_set("window")).alias("variants")
            )
        )
        self._lengths = self._windows.agg(F.collect_set("length")).first()[0]
        entry_bytes = F.octet_length(F.array_join("variants", " ")) + _BYTES_PER_ENTRY
        self._blocks = split_into_blocks(
            self._hashes, F.col("hash"), entry_bytes, block_bytes
        )

    def find_in(self, documents: DataFrame) -> DataFrame:
        """Find benchmark matches in ``documents``, which need ``doc_id`` and ``text``. Return one row per input row:

        * ``document``: the input row as a struct, to avoid column name collisions;
        * ``n_words`` and ``n_hit``: the word count, and the number of words covered by a matching window;
        * ``spans``: the matched words as sorted, zero-based, half-open ranges of word positions;
        * ``item_ids``: the distinct ids of the matching benchmark items, as sorted strings.

        A null or empty text has no words. Ids may be null or duplicated, and duplicate rows get the same result. Texts
        are never truncated and need roughly ten times their size in memory. An empty input returns no rows, and an
        empty benchmark produces no hits.
        """
        hits = reduce(
            DataFrame.union,
            [store(self._hits(documents, block)) for block in self._blocks],
        )
        span_bounds = hits.groupBy(*_ROW_KEY_COLUMNS).agg(
            F.sort_array(F.flatten(F.collect_list("spans.start"))).alias("starts"),
            F.sort_array(F.flatten(F.collect_list("spans.end"))).alias("ends"),
        )
        matches = span_bounds.select(*_ROW_KEY_COLUMNS, _merge_spans()).join(
            self._items_of(hits), _ROW_KEY_COLUMNS
        )
        n_words = F.size(split_terms(F.col("text"))).cast("bigint")
        keyed_docs = documents.select(
            *row_key(), F.struct("*").alias("document"), n_words.alias("n_words")
        )
        spans = F.coalesce("spans", F.array().cast(_SPANS_TYPE))
        return join_lookup(keyed_docs, matches, _ROW_KEY_COLUMNS, "left").select(
            "document",
            "n_words",
            F.aggregate(
                spans,
                F.lit(0).cast("bigint"),
                lambda n, span: n + span["end"] - span["start"],
            ).alias("n_hit"),
            spans.alias("spans"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        )

    def remove_spans(self, documents: DataFrame) -> DataFrame:
        """Remove the matched words from each ``text``, preserving all rows and columns.

        Each word is removed with its trailing punctuation and whitespace. All else is unchanged, including null texts.
        """
        # Piece 0 is the prefix before the first word, and piece n + 1 is word n.
        piece_pattern = f"{TERM_PATTERN}[{SEPARATOR_CHARS}]*"
        text = F.col("document.text")
        has_hits = F.size("spans") > 0
        prefix = F.regexp_extract(text, rf"\A[{SEPARATOR_CHARS}]*", 0)
        pieces = F.when(
            has_hits,
            F.array_prepend(
                F.regexp_extract_all(text, F.lit(piece_pattern), 0), prefix
            ),
        )
        gap_starts = F.array_prepend(F.col("spans.end"), -1)
        gap_ends = F.array_append(F.col("spans.start"), F.size("pieces") - 1)
        clean_pieces = F.zip_with(
            gap_starts,
            gap_ends,
            lambda start, end: F.slice("pieces", start + 2, end - start),
        )
        clean_text = F.when(
            has_hits, F.array_join(F.flatten(clean_pieces), "")
        ).otherwise(text)
        matches = self.find_in(documents).withColumn("pieces", pieces)
        return matches.select(
            F.col("document").withField("text", clean_text).alias("document")
        ).select("document.*")

    def remove_documents(
        self, documents: DataFrame, max_hit_fraction: float = 0
    ) -> DataFrame:
        """Drop documents whose fraction of matched words exceeds ``max_hit_fraction``, preserving all columns."""
        matches = self.find_in(documents)
        return matches.filter(
            F.col("n_hit") <= max_hit_fraction * F.col("n_words")
        ).select("document.*")

    def _hits(self, documents: DataFrame, block: DataFrame) -> DataFrame:
        """Return the matched ``spans`` and ``windows`` for each distinct document with a hit in ``block``."""
        tokenized = documents.select(
            *row_key(), split_terms(F.col("text")).alias("words")
        )
        chunk_starts = F.sequence(F.lit(0), F.size("words"), F.lit(_WINDOWS_PER_CHUNK))

        def build_chunk(chunk_start: Column) -> Column:
            words = F.slice(
                "words", chunk_start + 1, _WINDOWS_PER_CHUNK + self._window_words - 1
            )
            return F.struct(chunk_start.alias("first"), words.alias("words"))

        chunks = tokenized.select(
            *_ROW_KEY_COLUMNS, F.inline(F.transform(chunk_starts, build_chunk))
        )
        offset, length = F.col("place"), F.col("length")
        max_offset = F.least(F.size("words") - length, F.lit(_WINDOWS_PER_CHUNK - 1))
        windows = (
            chunks.withColumn("word_hashes", _word_hashes())
            .withColumn("length", F.explode(F.lit(self._lengths).cast("array<int>")))
            .withColumn(
                "place",
                F.explode(F.when(max_offset >= 0, F.sequence(F.lit(0), max_offset))),
            )
            .withColumn("hash", _hash(F.slice("word_hashes", offset + 1, length)))
        )
        variant = F.array_position(
            "variants",
            ascii_lower(F.array_join(F.slice("words", offset + 1, length), " ")),
        )
        verified = (
            windows.join(F.broadcast(block), "hash")
            .withColumn("variant", variant)
            .filter("variant > 0")
        )
        start = F.col("first") + offset
        hits_by_document = verified.groupBy(*_ROW_KEY_COLUMNS).agg(
            F.collect_set(
                F.struct(start.alias("start"), (start + length).alias("end"))
            ).alias("places"),
            F.collect_set(F.struct(*_WINDOW_KEY_COLUMNS)).alias("windows"),
        )
        bounds = {
            "starts": F.sort_array("places.start"),
            "ends": F.sort_array("places.end"),
        }
        return hits_by_document.withColumns(bounds).select(
            *_ROW_KEY_COLUMNS, _merge_spans(), "windows"
        )

    def _items_of(self, hits: DataFrame) -> DataFrame:
        variant = F.array_position("variants", F.col("window")).alias("variant")
        item_lookup = (
            self._windows.join(self._hashes, "hash")
            .select("hash", variant, "item_id")
            .distinct()
        )
        item_hits = join_lookup(
            hits.select(*_ROW_KEY_COLUMNS, F.inline("windows")),
            item_lookup,
            _WINDOW_KEY_COLUMNS,
        )
        return item_hits.groupBy(*_ROW_KEY_COLUMNS).agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids")
        )


def _word_hashes() -> Column:
    # Unicode case folding is much cheaper than ASCII-only folding. Verification removes the extra false positives.
    return F.transform("words", lambda word: F.xxhash64(F.upper(word)))


def _hash(word_hashes: Column) -> Column:
    return F.xxhash64(word_hashes)


def _merge_spans() -> Column:
    """Merge overlapping or adjacent intervals, given independently sorted ``starts`` and ``ends`` arrays."""
    merged_starts = F.filter(
        "starts", lambda start, index: (index == 0) | (start > F.get("ends", index - 1))
    )
    merged_ends = F.filter(
        "ends",
        lambda end, index: F.coalesce(F.get("starts", index + 1) > end, F.lit(True)),
    )
    return F.arrays_zip(merged_starts, merged_ends).cast(_SPANS_TYPE).alias("spans")
