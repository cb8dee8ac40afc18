"""One-pass exact row counts with approximate distinct report numbers.

``approx_count_distinct`` is a HyperLogLog++ sketch: each map task builds a
fixed-size sketch and only sketches cross the shuffle, so the cost does not
grow with the number of distinct values or with a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation asked of the sketch; 1% keeps estimates well inside 5%.
DEFAULT_RSD = 0.01


def rows_and_distinct(
    df: DataFrame, key: str = "DR_NO", by: Sequence[str] = (), rsd: float = DEFAULT_RSD
) -> DataFrame:
    """``n_rows`` (exact) and ``n_reports_approx`` (estimated distinct ``key``), per group of ``by``."""
    aggs = [
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(key, rsd).cast("double").alias("n_reports_approx"),
    ]
    if by:
        return df.groupBy(*by).agg(*aggs)
    return df.agg(*aggs)
