"""An optimizer barrier that prevents expensive columns from being recomputed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Return the same rows, blocking predicate pushdown on ``columns`` so later filters and joins don't recompute them.

    Catalyst pushes a filter below a projection by inlining the projected expression once per reference.
    It cannot push a filter on a generator's output, and this generator yields exactly one row per input row.
    Filters on other columns are still pushed down to the scan.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.select(*passthrough_cols, F.inline(F.array(F.struct(*columns)))).select(
        *df.columns
    )
