"""Score texts with a log-bilinear language model trained on the corpus.

The vocabulary grows with the corpus, so the network predicts a word's *class*: each frequent word has a dedicated
class, and the others are hashed into shared classes by suffix. Within a class, a word's probability is proportional to
its smoothed exact training count, and each shared class reserves one pseudo-count for unseen words. The probabilities
of all words therefore sum to one.

Word counts stay in a DataFrame. A bounded vocabulary of the most frequent words is shipped to the tasks; counts for
out-of-vocabulary (OOV) words are looked up with a join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.llm.frames import (
    BATCH_BYTES,
    arrow_schema,
    map_text_batches,
    shuffle_partitions,
    store,
    text_bytes,
    text_or_empty,
)
from plumbline.llm.log_bilinear import LEARNING_RATE, LogBilinear, Trainer
from plumbline.llm.repeats import DuplicateHashes

SMOOTHING = 0.1
NUM_DEDICATED_CLASSES = 256
NUM_SHARED_CLASSES = 256
# Limits on the word count and word length of the task-side vocabulary. Results don't depend on the vocabulary size.
MAX_VOCAB_WORDS = 1 << 18
MAX_VOCAB_WORD_BYTES = 64
# Approximate number of tokens each model replica is trained on before the replicas are averaged.
TOKENS_PER_GROUP = 1 << 20

# End-of-text token. Words are never empty, so it can't collide with one.
END_TOKEN = b""
END_CLASS = 0

_PARTIAL_SCORES_SCHEMA = "doc_id bigint, n_tokens bigint, n_known bigint, count_score double, class_score double, unlisted array<binary>"


class Tokens(NamedTuple):
    """Dictionary-encoded, ASCII-lowercased tokens for a batch of texts. Each text ends with ``END_TOKEN``."""

    distinct: pa.BinaryArray
    codes: np.ndarray  # each token's index in ``distinct``
    owners: np.ndarray  # index of the text each token belongs to

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        # Splitting a text with a trailing space and no leading space yields one final empty token, i.e. END_TOKEN.
        padded = pc.binary_join_element_wise(
            pc.ascii_lower(texts.cast(pa.string())), " ", ""
        )
        token_lists = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))
        encoded = token_lists.flatten().cast(pa.binary()).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            token_lists.value_parent_indices().to_numpy(),
        )


def suffix_classes(words: pa.BinaryArray) -> np.ndarray:
    """Assign each word to a shared class by hashing its last three bytes."""
    suffixes = pc.binary_slice(
        pc.binary_join_element_wise(b"\0\0\0", words, b"\0", b""), -4, 1 << 31
    )
    suffix_keys = np.frombuffer(suffixes.buffers()[2], "<u4", len(words))
    return (suffix_keys * np.uint32(2654435761) >> 16).astype(
        np.int32
    ) * NUM_SHARED_CLASSES >> 16


@dataclass(frozen=True)
class WordClasses:
    """Task-side vocabulary and class counts. ``words`` starts with ``END_TOKEN``, then descends by frequency."""

    words: pa.BinaryArray
    counts: np.ndarray
    masses: np.ndarray  # smoothed count per class

    @property
    def unigram(self) -> np.ndarray:
        return self.masses / self.masses.sum()

    def places(self, tokens: Tokens) -> np.ndarray:
        """Return the vocabulary index of each distinct token, or -1 if it is out of vocabulary."""
        if len(self.words) < len(tokens.distinct):
            return pc.index_in(tokens.distinct, self.words).fill_null(-1).to_numpy()
        # Arrow builds a hash table from the second argument on every call, so pass the shorter array there.
        vocab_indices = np.full(len(tokens.distinct) + 1, -1, np.int32)
        vocab_indices[
            pc.index_in(self.words, tokens.distinct).fill_null(-1).to_numpy()
        ] = np.arange(len(self.words))
        return vocab_indices[:-1]

    def examples(
        self, tokens: Tokens, vocab_indices: np.ndarray, context_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's context classes and target class, padding the start of each text with ``END_CLASS``."""
        n_dedicated = len(self.masses) - NUM_SHARED_CLASSES
        classes = np.where(
            (vocab_indices >= 0) & (vocab_indices < n_dedicated),
            vocab_indices,
            n_dedicated + suffix_classes(tokens.distinct),
        )
        targets = classes.astype(np.min_scalar_type(len(self.masses)))[tokens.codes]
        contexts = np.full((len(targets), context_size), END_CLASS, targets.dtype)
        for lag in range(1, context_size + 1):
            same_text = tokens.owners[lag:] == tokens.owners[:-lag]
            contexts[lag:, lag - 1] = np.where(same_text, targets[:-lag], END_CLASS)
        return contexts, targets


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model. ``counts`` holds the ``occurrences`` of every ``word`` in the training data."""

    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    classes: WordClasses
    network: LogBilinear

    def score(self, documents: DataFrame) -> DataFrame:
        """Score each row of ``documents``, including duplicate rows and null ids.

        Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``score`` (the text's log10
        probability under the model) and ``base_score`` (the same under a smoothed unigram model). A null or empty text
        consists of ``END_TOKEN`` alone. Columns other than ``doc_id`` and ``text`` are ignored. A long text needs
        roughly 20 times its size in memory. Empty input returns no rows.
        """
        classes, network = self.classes, self.network
        texts = documents.select("doc_id", text_or_empty().alias("text"))
        partial_scores = map_text_batches(
            texts,
            lambda rows: _compute_partial_scores(rows, classes, network),
            _PARTIAL_SCORES_SCHEMA,
        )
        partial_scores = store(
            partial_scores.withColumn("row_no", F.monotonically_increasing_id())
        )

        # Tasks scored every OOV word as unseen. Correct the scores for words that appear in the full counts table.
        oov_counts = partial_scores.select(
            "row_no", F.explode("unlisted").alias("word")
        ).join(self.counts, "word")
        gain = F.log10(F.col("occurrences") / SMOOTHING + 1)
        corrections = oov_counts.groupBy("row_no").agg(
            F.count("*").alias("n_joined"), F.sum(gain).alias("gain")
        )
        count_score = F.col("count_score") + F.coalesce("gain", F.lit(0.0))
        log_total = math.log10(
            self.train_tokens + SMOOTHING * (self.distinct_tokens + 1)
        )
        return partial_scores.join(corrections, "row_no", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.coalesce("n_joined", F.lit(0))).alias("n_known"),
            (count_score - F.col("n_tokens") * log_total).alias("base_score"),
            (count_score + F.col("class_score")).alias("score"),
        )


def train_language_model(
    documents: DataFrame,
    context_size: int = 4,
    dimensions: int = 16,
    n_shards: int = 3,
    epochs: int = 1,
    seed: int = 0,
    max_vocab_words: int = MAX_VOCAB_WORDS,
    n_dedicated_classes: int = NUM_DEDICATED_CLASSES,
    tokens_per_group: int = TOKENS_PER_GROUP,
) -> LanguageModel:
    """Count every token in the ``text`` column of ``documents`` and train the network on all of them.

    Each epoch splits the rows into ``n_shards`` shards, and each shard into groups, by a seeded hash of ``doc_id`` and
    ``text``. Each group trains a replica of the current model, and the replicas are averaged. The result therefore
    depends on the rows and the ``seed``, but not on partitioning or core count. The ``n_dedicated_classes`` most
    frequent words each get their own class.

    Null texts are treated as empty, and duplicate rows are counted every time. With empty input, no word is known and
    all classes are equally likely.
    """
    texts = documents.select(text_or_empty().alias("text"))
    batch_counts = map_text_batches(
        texts, _count_words, "word binary, ending int, occurrences bigint"
    )
    aggregations = [
        F.min("ending").alias("ending"),
        F.sum("occurrences").alias("occurrences"),
    ]
    counts = store(batch_counts.groupBy("word").agg(*aggregations))

    token_counts, word_counts = np.zeros((2, NUM_SHARED_CLASSES), np.int64)
    for suffix_class, occurrences, n_distinct in (
        counts.groupBy("ending").agg(F.sum("occurrences"), F.count("*")).collect()
    ):
        token_counts[suffix_class], word_counts[suffix_class] = occurrences, n_distinct
    vocab = _most_frequent_words(counts, max(max_vocab_words, n_dedicated_classes))
    classes = _build_word_classes(
        vocab, n_dedicated_classes, token_counts + SMOOTHING * (word_counts + 1)
    )

    network = LogBilinear.untrained(classes.unigram, context_size, dimensions, seed)
    rows = documents.select(
        F.xxhash64(F.lit(seed), "doc_id", text_or_empty()).alias("lot"), text_bytes()
    )
    rows = DuplicateHashes(rows).with_own_lots(rows)
    n_groups = int(token_counts.sum()) // (n_shards * tokens_per_group) + 1
    n_partitions = min(n_groups, shuffle_partitions(documents.sparkSession))
    for step in range(epochs * n_shards):
        bucketed = rows.withColumn(
            "group",
            F.pmod(
                F.xxhash64("lot", F.lit(step // n_shards)), F.lit(n_shards * n_groups)
            ),
        )
        # Groups are similar in size, so assign them to partitions round-robin rather than by hash.
        shard = bucketed.filter(F.col("group") % n_shards == step % n_shards)
        shard = shard.repartitionById(
            n_partitions, F.expr(f"int(group div {n_shards} % {n_partitions})")
        )
        network = _train_shard(
            shard, classes, network, LEARNING_RATE / math.sqrt(step + 1), [seed, step]
        )
    return LanguageModel(
        counts.drop("ending"),
        int(token_counts.sum()),
        int(word_counts.sum()),
        classes,
        network,
    )


def _count_words(rows: pa.RecordBatch) -> list:
    tokens = Tokens.of(rows["text"])
    return [tokens.distinct, suffix_classes(tokens.distinct), np.bincount(tokens.codes)]


def _most_frequent_words(counts: DataFrame, max_words: int) -> pa.Table:
    """Return ``END_TOKEN`` followed by up to ``max_words`` short words, most frequent first."""
    short_words = counts.filter(F.length("word").between(1, MAX_VOCAB_WORD_BYTES))
    # Derive a minimum count from a log2 histogram (at most 64 rows) so that only the top candidates are sorted.
    min_count, n_candidates = 0, 0
    for bit_length, n_words in sorted(
        short_words.groupBy(F.length(F.bin("occurrences"))).count().collect(),
        reverse=True,
    ):
        if n_candidates < max_words:
            min_count = 1 << bit_length - 1
            n_candidates = n_candidates + n_words
    top_words = (
        short_words.filter(F.col("occurrences") >= min_count)
        .orderBy(F.desc("occurrences"), "word")
        .limit(max_words)
    )
    end_count = (
        counts.filter(F.col("word") == F.lit(END_TOKEN))
        .agg(F.coalesce(F.sum("occurrences"), F.lit(0)))
        .first()[0]
    )
    vocab = top_words.select("word", "occurrences").toArrow()
    return pa.concat_tables(
        [pa.table([[END_TOKEN], [end_count]], schema=vocab.schema), vocab]
    )


def _build_word_classes(
    vocab: pa.Table, n_dedicated_classes: int, suffix_masses: np.ndarray
) -> WordClasses:
    """Give the top vocabulary words dedicated classes and subtract their mass from their suffix classes."""
    words = vocab["word"].combine_chunks().cast(pa.binary())
    counts = vocab["occurrences"].to_numpy()
    dedicated_counts = counts[:n_dedicated_classes]
    moved_masses = np.bincount(
        suffix_classes(words[:n_dedicated_classes]),
        dedicated_counts + SMOOTHING * (dedicated_counts > 0),
        NUM_SHARED_CLASSES,
    )
    return WordClasses(
        words,
        counts,
        np.concatenate([dedicated_counts + SMOOTHING, suffix_masses - moved_masses]),
    )


def _train_shard(
    texts: DataFrame,
    classes: WordClasses,
    network: LogBilinear,
    learning_rate: float,
    seed: list[int],
) -> LogBilinear:
    """Train one replica per ``group`` on its rows in ``lot`` order, and return their token-weighted average.

    All rows of a group must be in the same partition.
    """
    schema = "examples bigint, weights array<float>"
    output_schema = arrow_schema(schema)
    n_dedicated = len(classes.masses) - NUM_SHARED_CLASSES
    classes = WordClasses(
        pa.concat_arrays([classes.words[:n_dedicated]]),
        classes.counts[:n_dedicated],
        classes.masses,
    )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["group"].to_pylist(), batch["text"].to_pylist())
        )
        for group, group_rows in groupby(rows, itemgetter(0)):
            trainer = Trainer(network, classes.unigram, learning_rate, [*seed, group])
            for text_batch in _rebatch_texts(map(itemgetter(1), group_rows)):
                tokens = Tokens.of(text_batch)
                trainer.learn(
                    *classes.examples(tokens, classes.places(tokens), network.context)
                )
            yield pa.record_batch(
                [[trainer.examples], [trainer.model.weights]], schema=output_schema
            )

    sorted_texts = texts.sortWithinPartitions("group", "lot").select("group", "text")
    weights = sorted_texts.mapInArrow(train_partition, schema).select(
        "examples", F.posexplode("weights").alias("place", "weight")
    )
    # Decimal sums are exact, so the result doesn't depend on aggregation order.
    weighted_sum = F.sum(
        F.col("weight").cast("decimal(15,9)") * F.col("examples")
    ).cast("double")
    averaged = (
        weights.groupBy("place")
        .agg((weighted_sum / F.sum("examples")).alias("weight"))
        .toArrow()
        .sort_by("place")
    )
    return (
        network.with_weights(averaged["weight"].to_numpy())
        if averaged.num_rows
        else network
    )


def _rebatch_texts(texts: Iterator[bytes]) -> Iterator[pa.Array]:
    """Regroup texts into batches of about ``BATCH_BYTES``, independent of Spark's batch boundaries."""
    batch, size = [], 0
    for text in texts:
        if size >= BATCH_BYTES:
            yield pa.array(batch, pa.binary()).view(pa.string())
            batch, size = [], 0
        batch.append(text)
        size += len(text) + 1
    yield pa.array(batch, pa.binary()).view(pa.string())


def _compute_partial_scores(
    rows: pa.RecordBatch, classes: WordClasses, network: LogBilinear
) -> list:
    """Score texts using only the task-side vocabulary, and list the OOV words whose counts must be joined in."""
    tokens = Tokens.of(rows["text"])
    vocab_indices = classes.places(tokens)
    counts = np.where(vocab_indices >= 0, classes.counts[vocab_indices], 0)
    contexts, targets = classes.examples(tokens, vocab_indices, network.context)
    class_scores = (
        network.log_probabilities(contexts, targets) - np.log(classes.masses)[targets]
    ) / math.log(10)
    oov_positions = np.flatnonzero((vocab_indices < 0)[tokens.codes])
    oov_offsets = np.searchsorted(
        tokens.owners[oov_positions], np.arange(len(rows) + 1)
    ).astype(np.int32)
    return [
        rows["doc_id"],
        np.bincount(tokens.owners),
        np.bincount(tokens.owners, (counts > 0)[tokens.codes]).astype(np.int64),
        np.bincount(tokens.owners, np.log10(counts + SMOOTHING)[tokens.codes]),
        np.bincount(tokens.owners, class_scores),
        pa.ListArray.from_arrays(
            oov_offsets, tokens.distinct.take(tokens.codes[oov_positions])
        ),
    ]
