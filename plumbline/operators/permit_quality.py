"""Data quality checks for the stored weekly files: previews, column profiles and date validation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumbline.errors import fail_if_any
from plumbline.functions.cells import detect_date_format, is_blank
from plumbline.schemas import PERMIT_RAW_COLUMNS

PREVIEW_ROWS = 5


def preview_files(permits_df: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first records of each file with their ``row_no``. Each task applies the limit before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy("source_file").orderBy("record_id")
    )
    preview_df = permits_df.withColumn("row_no", row_number).filter(
        F.col("row_no") <= num_rows
    )
    return preview_df.withColumn("row_no", (F.col("row_no") - 1).cast("bigint"))


def profile_columns(
    df: DataFrame,
    group_col: str = "source_file",
    columns: Sequence[str] = PERMIT_RAW_COLUMNS,
) -> DataFrame:
    """Compute row, null, empty and exact distinct counts and the maximum length per group and string column.

    Aggregating by value first distributes a large file across all tasks.
    """
    cell = F.col("cell")

    def count_cells_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    value_counts_df = (
        df.unpivot(group_col, list(columns), "column_name", "cell")
        .groupBy(group_col, "column_name", cell)
        .count()
    )
    return value_counts_df.groupBy(group_col, "column_name").agg(
        F.sum("count").alias("records"),
        count_cells_where(cell.isNull()).alias("null_cells"),
        count_cells_where(cell == "").alias("empty_cells"),
        F.count(cell).alias("distinct_values"),
        F.max(F.length(cell)).alias("max_length"),
    )


def validate_dates(permits_df: DataFrame, strict: bool = False) -> DataFrame:
    """Count, per file, the dates that are unparseable or differ in format from the file's first valid date.

    With ``strict``, raise an error if any file has such dates. Records are first aggregated to one row per file
    and date category (at most six per file), so each file's format is detected without a second pass.
    """
    raw_date = F.col("pmt_date")
    kind = F.col("kind")
    first_id = F.col("first_id")
    category = F.when(raw_date.isNull() | is_blank(raw_date), "blank").otherwise(
        F.coalesce(detect_date_format(raw_date), F.lit("bad"))
    )
    category_counts_df = permits_df.groupBy("source_file", category.alias("kind")).agg(
        F.count("*").alias("records"), F.min("record_id").alias("first_id")
    )
    is_valid_date = ~kind.isin("blank", "bad")
    expected_format = F.min_by(kind, F.when(is_valid_date, first_id)).over(
        Window.partitionBy("source_file")
    )
    is_format_mismatch = is_valid_date & (kind != F.col("file_form"))
    first_invalid_id = F.min(F.when(is_format_mismatch | (kind == "bad"), first_id))

    def count_records_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("records")).otherwise(0))

    report_df = (
        category_counts_df.withColumn("file_form", expected_format)
        .groupBy("source_file")
        .agg(
            F.sum("records").alias("records"),
            count_records_where(kind == "blank").alias("blank_dates"),
            count_records_where(kind == "bad").alias("bad_dates"),
            F.max("file_form").alias("file_form"),
            count_records_where(is_format_mismatch).alias("other_form_dates"),
            first_invalid_id.alias("first_problem_id"),
            first_invalid_id.isNull().alias("accepted"),
        )
    )
    if strict:
        fail_if_any(
            report_df.filter(~F.col("accepted")).select("source_file"),
            "unreadable or mixed dates",
        )
    return report_df
