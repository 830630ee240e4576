"""Validation errors raised in strict mode."""

from pyspark.sql import DataFrame

MAX_NAMES_IN_MESSAGE = 100


class ValidationError(ValueError):
    """Raised when a strict check finds invalid rows. ``offenders`` holds all of them."""

    def __init__(self, message: str, invalid_df: DataFrame):
        super().__init__(message)
        self.offenders = invalid_df


def fail_if_any(invalid_df: DataFrame, message: str) -> None:
    """Raise a ``ValidationError`` listing up to ``MAX_NAMES_IN_MESSAGE`` rows if ``invalid_df`` is not empty."""
    sample_rows = invalid_df.orderBy(*invalid_df.columns).take(MAX_NAMES_IN_MESSAGE)
    if not sample_rows:
        return
    omitted_count = (
        invalid_df.count() - len(sample_rows)
        if len(sample_rows) == MAX_NAMES_IN_MESSAGE
        else 0
    )
    details = "; ".join(" ".join(map(str, row)) for row in sample_rows)
    raise ValidationError(
        f"{message}: {details}"
        + (f"; and {omitted_count} more" if omitted_count else ""),
        invalid_df,
    )
