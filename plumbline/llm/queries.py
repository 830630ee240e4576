"""Predefined queries over the full ``documents``, ``embeddings`` and ``benchmark`` tables in an input directory.

Each query scans the text eagerly and materializes its narrow result, so reusing the result does not trigger a rescan.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.llm import recipe
from plumbline.llm.decontamination import BenchmarkIndex
from plumbline.llm.frames import (
    corpus_query,
    read_corpus_table,
    store,
    resolve_tokenizer_path,
)
from plumbline.llm.language_model import train_language_model
from plumbline.llm.lexical_search import LexicalIndex
from plumbline.llm.licenses import scan_licenses
from plumbline.llm.mixing import CorpusMixer
from plumbline.llm.neighbours import nearest_neighbours
from plumbline.llm.periodic_runs import collapse_periodic_runs
from plumbline.llm.simhash import near_duplicate_groups
from plumbline.llm.substring_dedup import remove_repeated_passages
from plumbline.llm.token_counts import count_tokens
from plumbline.operators.joins import join_lookup
from plumbline.sources.tables import table_path

# Notice phrases for the four most common licenses, which the report counts separately.
BASE_NOTICES = ("gnu general public license", "apache license", "cc by", "mit license")


def _hash_normalized_text(text_col: str, alias: str) -> Column:
    """Return the SHA-256 of the whitespace-normalized text. Null text is hashed as an empty string."""
    # The pattern skips single spaces to avoid a replacement at nearly every word.
    normalized = F.trim(
        F.regexp_replace(
            text_col, r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " "
        )
    )
    return F.sha2(F.coalesce(normalized, F.lit("")), 256).alias(alias)


@corpus_query
def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    counts = count_tokens(
        read_corpus_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(recipe.SENTENCEPIECE_MODEL_FILE),
    )
    return store(counts).withColumn(
        "over_limit", F.col("n_tokens") > recipe.TOKEN_LIMIT
    )


@corpus_query
def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's number of words in duplicated passages and a hash of the remaining text."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), recipe.PASSAGE_WORDS
    )
    return store(
        deduplicated.select(
            "document.doc_id",
            "n_words",
            "n_removed",
            _hash_normalized_text("kept_text", "kept_sha256"),
        )
    )


@corpus_query
def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 90% of the corpus, and a unigram baseline."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_holdout = recipe.is_language_model_holdout()
    model = train_language_model(documents.filter(~is_holdout))
    train_tokens = F.lit(model.train_tokens).cast("bigint").alias("train_tokens")
    return model.score(documents).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


@corpus_query
def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 10 nearest neighbours of each one whose ID is divisible by 100."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % 100 == 0)
    return nearest_neighbours(
        embeddings, queries, recipe.NEIGHBOURS, recipe.PRUNING_FACTOR
    )


@corpus_query
def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses detected in each document and whether permissive terms alone would satisfy them."""
    scanned = store(scan_licenses(read_corpus_table(spark, data_dir, "documents")))
    scanned = scanned.withColumn(
        "base", F.filter("notices", lambda notice: notice["phrase"].isin(*BASE_NOTICES))
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("base.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
        "expression",
        "permitted",
    )


@corpus_query
def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document in a weighted source mix, including repeats."""
    mixer = CorpusMixer(read_corpus_table(spark, data_dir, "documents"))
    targets = recipe.source_targets(mixer)
    pool_targets = targets.select(
        F.array("source").alias("pool"), "source_size", "target"
    )
    allocations = join_lookup(
        mixer.allot(targets, recipe.MAX_PASSES), pool_targets, ["pool"]
    )
    sampled_words = F.col("size") * F.size("drawn_for")
    return allocations.select(
        "doc_id", "size", "source_size", "target", sampled_words.alias("taken")
    )


@corpus_query
def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text, with a third of the labels held out from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    predictions = (
        recipe.build_language_identifier(documents)
        .predict(documents)
        .select("document.doc_id", "lang_pred", "score")
    )
    return store(predictions).select(
        "doc_id",
        recipe.is_language_id_holdout().alias("held_out"),
        "lang_pred",
        "score",
    )


@corpus_query
def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every document piece after packing into 2,048-token training sequences."""
    return recipe.packing_manifest(read_corpus_table(spark, data_dir, "documents"))


@corpus_query
def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest document ID in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


@corpus_query
def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's number of words that overlap the benchmark and a hash of the matching item IDs."""
    benchmark = BenchmarkIndex(spark.read.parquet(table_path(data_dir, "benchmark")))
    matches = benchmark.find_in(read_corpus_table(spark, data_dir, "documents"))
    report = matches.select(
        "document.doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
    return store(report)


@corpus_query
def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 matching documents for each benchmark item, as candidates for paraphrased copies."""
    index = LexicalIndex.build(read_corpus_table(spark, data_dir, "documents"))
    return index.search(
        spark.read.parquet(table_path(data_dir, "benchmark")), recipe.SEARCH_TOP_K
    )


def periodic_run_report(documents: DataFrame) -> DataFrame:
    """Report each document's run count and longest run, with hashes of all runs and of the collapsed text."""
    runs = F.col("runs")
    # Runs are sorted by start and period, so ties in length are broken in that order.
    longest_run = F.get(
        runs,
        (F.array_position(runs["length"], F.array_max(runs["length"])) - 1).cast("int"),
    )
    run_lines = F.transform(
        runs,
        lambda run: F.format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    report = (
        collapse_periodic_runs(documents)
        .withColumn("longest", longest_run)
        .select(
            "document.doc_id",
            F.size(runs).cast("bigint").alias("n_runs"),
            "longest.*",
            F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
            F.sha2(F.array_join(run_lines, ""), 256).alias("runs_sha256"),
            _hash_normalized_text("collapsed_text", "collapsed_sha256"),
        )
    )
    return store(report)
