"""Per-group contingency tables and independence tests for two label columns.

``count_pairs`` aggregates the input once. Everything else operates on its output, which has one row per observed
label pair, so the cost does not depend on group size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumbline.operators.joins import join_null_safe

SIGNIFICANCE_LEVEL = 0.05
EPSILON = 1e-9


def count_pairs(
    df: DataFrame, group_col: str, first_col: str, second_col: str
) -> DataFrame:
    """Count each label pair per group as ``observed``, excluding rows where either label is null."""
    labelled = df.filter(F.col(first_col).isNotNull() & F.col(second_col).isNotNull())
    return labelled.groupBy(group_col, first_col, second_col).agg(
        F.count("*").alias("observed")
    )


def build_contingency_table(
    counts: DataFrame, group_col: str, first_col: str, second_col: str
) -> DataFrame:
    """Build each group's full table, including empty cells, with the ``expected`` counts under independence."""
    first_totals = counts.groupBy(group_col, first_col).agg(
        F.sum("observed").cast("double").alias("first_total")
    )
    second_totals = counts.groupBy(group_col, second_col).agg(
        F.sum("observed").alias("second_total")
    )
    total = F.sum("first_total").over(Window.partitionBy(group_col))
    cells = join_null_safe(
        first_totals.withColumn("total", total), second_totals, [group_col]
    )
    return join_null_safe(
        cells, counts, [group_col, first_col, second_col], "left"
    ).select(
        group_col,
        first_col,
        second_col,
        F.coalesce("observed", F.lit(0)).alias("observed"),
        (F.col("first_total") * F.col("second_total") / F.col("total")).alias(
            "expected"
        ),
    )


def chi_square_p_value(statistic: Column, dof: Column) -> Column:
    """Compute the upper-tail chi-square p-value using the Commons Math gamma function bundled with Spark."""
    gamma_class = F.lit("org.apache.commons.math3.special.Gamma")
    return F.reflect(
        gamma_class, F.lit("regularizedGammaQ"), dof / 2, statistic / 2
    ).cast("double")


def independence_test(
    counts: DataFrame, group_col: str, first_col: str, second_col: str
) -> DataFrame:
    """Run Pearson's chi-square test per group, with Yates' correction for 2x2 tables.

    Returns ``total``, ``agreement`` (the share of matching labels), ``first_labels``, ``second_labels``,
    ``dof``, ``chi2``, ``p_value`` and ``significant``. Empty cells are never materialized: each contributes its
    expected count to the statistic, and these sum to the total minus the expected counts of the non-empty cells.
    """
    observed = F.col("observed")
    expected = F.col("expected")
    total = F.col("total")

    def total_by(*label_cols: str) -> Column:
        return (
            F.sum(observed)
            .over(Window.partitionBy(group_col, *label_cols))
            .cast("double")
        )

    def count_labels(label_total: Column) -> Column:
        """Count distinct labels without the shuffles of a distinct count, since each label's shares sum to one."""
        return F.rint(F.sum(observed / label_total)).cast("bigint")

    cells = counts.withColumn("total", total_by()).withColumns(
        {"first_total": total_by(first_col), "second_total": total_by(second_col)}
    )
    first_total = F.col("first_total")
    second_total = F.col("second_total")
    deviation = F.abs(observed - expected)
    # In a 2x2 table all cells have the same absolute deviation, and any one cell determines all four marginal totals.
    marginal_product = (
        first_total * (total - first_total) * second_total * (total - second_total)
    )
    yates_chi2 = F.try_divide(
        F.pow(F.greatest(deviation - 0.5, F.lit(0)), 2) * F.pow(total, 3),
        marginal_product,
    )
    group_stats = (
        cells.withColumn("expected", first_total * second_total / total)
        .groupBy(group_col)
        .agg(
            F.sum(observed).alias("total"),
            F.sum(
                F.when(F.col(first_col) == F.col(second_col), observed).otherwise(0)
            ).alias("equal"),
            count_labels(first_total).alias("first_labels"),
            count_labels(second_total).alias("second_labels"),
            F.count("*").alias("filled_cells"),
            F.sum(deviation * deviation / expected).alias("from_filled"),
            F.sum(observed - expected).alias("from_empty"),
            F.max(yates_chi2).alias("corrected"),
        )
    )
    first_labels = F.col("first_labels")
    second_labels = F.col("second_labels")
    dof = F.col("dof")
    has_empty_cells = F.col("filled_cells") < first_labels * second_labels
    uncorrected_chi2 = F.col("from_filled") + F.when(
        has_empty_cells, F.col("from_empty")
    ).otherwise(0)
    statistic = (
        F.when(dof == 0, 0.0)
        .when(dof == 1, F.col("corrected"))
        .otherwise(uncorrected_chi2)
    )
    results = (
        group_stats.withColumn("dof", (first_labels - 1) * (second_labels - 1))
        .withColumn("chi2", _clamp_to_zero(statistic))
        .withColumn(
            "p_value",
            F.when(dof == 0, 1.0).otherwise(
                _clamp_to_zero(chi_square_p_value(F.col("chi2"), dof))
            ),
        )
    )
    return results.select(
        group_col,
        total,
        (F.col("equal") / total).alias("agreement"),
        first_labels,
        second_labels,
        dof,
        "chi2",
        "p_value",
        (F.col("p_value") < SIGNIFICANCE_LEVEL).alias("significant"),
    )


def _clamp_to_zero(value: Column) -> Column:
    return F.when(value < EPSILON, 0.0).otherwise(value)
