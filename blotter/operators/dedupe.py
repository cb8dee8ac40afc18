"""Deduplication of re-sent and corrected report rows.

Both operators aggregate rather than rank: the hash (or sort) aggregate
combines rows on the map side before the shuffle, so a report number with a
huge number of copies costs one row per map task, not one task full of copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.projection import quoted


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column (null equal to null) kept once."""
    return df.dropDuplicates()


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Per key, the row with the greatest ``order_by``; all columns kept in order.

    Rows tied on key and ``order_by`` must be copies of each other (then any
    of them is the answer). Rows whose ``order_by`` is null are never chosen
    over rows that have one.
    """
    cols = df.columns
    others = [c for c in cols if c not in keys]
    picked = df.groupBy(*[quoted(k) for k in keys]).agg(
        F.max_by(F.struct(*[quoted(c) for c in others]), quoted(order_by)).alias("__row")
    )
    return picked.select(*[quoted(k) for k in keys], "__row.*").select(*[quoted(c) for c in cols])


def earliest_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Per key, the row with the smallest ``order_by``; all columns kept in order."""
    cols = df.columns
    others = [c for c in cols if c not in keys]
    picked = df.groupBy(*[quoted(k) for k in keys]).agg(
        F.min_by(F.struct(*[quoted(c) for c in others]), quoted(order_by)).alias("__row")
    )
    return picked.select(*[quoted(k) for k in keys], "__row.*").select(*[quoted(c) for c in cols])
