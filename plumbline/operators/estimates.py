"""Approximate aggregations using bounded-size sketches, which each task builds before the shuffle."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions.cells import to_number
from plumbline.operators.projection import with_pushdown_barrier

STATE_MONTH_KEY = ["state", "permit_month"]

# 2**14 registers give a standard error of 0.8% in at most 16 kB per state and month.
_REGISTER_BITS = 14

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def permit_id_summaries(modelled_df: DataFrame, *within: str) -> DataFrame:
    """Return the ``records`` count and a HyperLogLog ``sketch`` of permit ids per state and month."""
    permit_id = F.nullif(F.col("pmt_id"), F.lit(""))
    return modelled_df.groupBy(*within, *STATE_MONTH_KEY).agg(
        F.count("*").alias("records"),
        F.hll_sketch_agg(permit_id, _REGISTER_BITS).alias("sketch"),
    )


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Merge record counts and sketches into one summary per state and month."""
    return summaries.groupBy(*STATE_MONTH_KEY).agg(
        F.sum("records").alias("records"), F.hll_union_agg("sketch").alias("sketch")
    )


def distinct_permits(summaries: DataFrame) -> DataFrame:
    """Roll up record counts and approximate distinct permit counts to each ``level``: month, state and total."""

    def aggregate_level(level: str, *keys: str) -> DataFrame:
        merged_df = summaries.groupBy(*keys).agg(
            F.coalesce(F.sum("records"), F.lit(0)).alias("records"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_permits"),
        )
        return merged_df.select(F.lit(level).alias("level"), "*")

    return (
        aggregate_level("month", *STATE_MONTH_KEY)
        .unionByName(aggregate_level("state", "state"), allowMissingColumns=True)
        .unionByName(aggregate_level("total"), allowMissingColumns=True)
    )


def estimate_value_quantiles(modelled_df: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of positive, finite permit values per state and unit group."""
    group_cols = ["state", "unit_group"]
    value = F.col("value")
    values_df = with_pushdown_barrier(
        modelled_df.select(*group_cols, to_number(F.col("pmt_value")).alias("value")),
        "value",
    )
    summary_df = (
        values_df.filter((value > 0) & (value < math.inf))
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("valued_permits"),
            F.percentile_approx(
                value, list(_QUANTILES.values()), _QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
    )
    quantile_cols = [
        F.get("quantiles", index).alias(name) for index, name in enumerate(_QUANTILES)
    ]
    return summary_df.select(*group_cols, "valued_permits", *quantile_cols)


def estimate_frequent_words(
    texts_df: DataFrame, group_col: str, words_col: str, min_share: float = 0.01
) -> DataFrame:
    """Return the words that make up at least ``min_share`` of a group's words, with estimated ``occurrences``.

    A frequent-items sketch that tracks n words has an error below 3.5 / n of the total. It is sized to keep
    the error under a tenth of ``min_share``, and words within that tolerance are also returned.
    """
    tolerance = min_share / 10
    top_k = math.ceil(1 / (min_share - 2 * tolerance))
    max_tracked = math.ceil(3.5 / tolerance)
    # A plain explode would make Spark evaluate the words expression twice, to filter out texts with no words.
    top_words_df = (
        texts_df.select(group_col, F.explode_outer(words_col).alias("word"))
        .dropna(subset="word")
        .groupBy(group_col)
        .agg(
            F.count("*").alias("total_words"),
            F.call_function(
                "approx_top_k", F.col("word"), F.lit(top_k), F.lit(max_tracked)
            ).alias("top"),
        )
    )
    word_counts_df = top_words_df.select(
        group_col, F.inline("top").alias("word", "occurrences"), "total_words"
    )
    return word_counts_df.filter(
        F.col("occurrences") >= (min_share - tolerance) * F.col("total_words")
    )
