"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the input directory. All stages but the last
preserve their input columns, and every stage accepts an empty DataFrame. Stages run in a separate session with small
batch sizes, so the caller's configuration is not modified.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.llm import recipe
from plumbline.llm.frames import in_corpus_session, materialize_and_clean_up
from plumbline.llm.language_id import has_letter
from plumbline.llm.mixing import CorpusMixer
from plumbline.llm.simhash import drop_near_duplicates
from plumbline.llm.substring_dedup import remove_repeated_passages
from plumbline.operators.projection import with_pushdown_barrier
from plumbline.session import rebind_to_session
from plumbline.sources.tables import ensure_parallelism, table_path


def _prepare_stage_input(docs: DataFrame) -> DataFrame:
    return ensure_parallelism(in_corpus_session(docs))


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is not confidently identified as a corpus language.

    Documents without a ``lang`` are scored like any other. If no document has one, all texts with a letter are kept.
    """
    docs = _prepare_stage_input(docs)
    identifier = recipe.build_language_identifier(docs)
    if not identifier.languages:
        return docs.filter(has_letter())
    is_confident = F.col("score") * F.col("known") >= recipe.MIN_LANGUAGE_SCORE
    return identifier.predict(docs).filter(is_confident).select("document.*")


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each group of exact or near duplicates."""
    return drop_near_duplicates(_prepare_stage_input(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages, and drop documents that have no words left as a result.

    ``n_chars`` is recomputed for modified texts. All other documents, including null and empty ones, are unchanged.
    """
    deduped_df = remove_repeated_passages(
        _prepare_stage_input(docs), recipe.PASSAGE_WORDS
    )
    deduped_df = with_pushdown_barrier(deduped_df, "n_words", "n_removed").filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    updated_doc = F.col("document").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        updated_doc = updated_doc.withField(
            "n_chars", F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        )
    document = F.when(F.col("n_removed") > 0, updated_doc).otherwise(F.col("document"))
    return deduped_df.select(document.alias("document")).select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Each document appears zero, one or two times, with its original id.

    A null source is treated as a separate source, and texts without words are dropped. Seeded hashes break ties.
    """
    mixer = CorpusMixer(_prepare_stage_input(docs))
    return mixer.mix(recipe.source_targets(mixer), recipe.MAX_PASSES)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of every row, including repeated rows, into training sequences.

    A null or empty text yields only its end token. Long texts are split, and equal-length chunks are ordered by hash.
    """
    return recipe.packing_manifest(_prepare_stage_input(docs))


STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet for the next to read.

    A stage's intermediate tables are deleted as soon as its output is written.
    """
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = materialize_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
    return rebind_to_session(spark, docs)
