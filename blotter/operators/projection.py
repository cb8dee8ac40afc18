"""Column projection with Spark's case-insensitive name matching."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.errors import ColumnNotFoundError

# The columns the report load keeps, in output order.
REPORT_COLUMNS = ("DR_NO", "AREA", "Mocodes")


def quoted(name: str) -> Column:
    """A column reference that takes dots and spaces in ``name`` literally."""
    return F.col("`" + name.replace("`", "``") + "`")


def resolve_column(columns: Sequence[str], requested: str) -> str:
    """The input column ``requested`` names: an exact match, else the one equal ignoring case."""
    if requested in columns:
        return requested
    matches = [c for c in columns if c.lower() == requested.lower()]
    if not matches:
        raise ColumnNotFoundError(f"column {requested!r} not found among {list(columns)}")
    if len(matches) > 1:
        raise ColumnNotFoundError(f"column {requested!r} is ambiguous: {matches}")
    return matches[0]


def project(df: DataFrame, columns: Sequence[str] = REPORT_COLUMNS) -> DataFrame:
    """Keep ``columns`` in the given order, named exactly as requested.

    Rows, repeats, nulls and types are unchanged. A missing column raises
    ``ColumnNotFoundError`` while the plan is built, before any job runs.
    """
    source = df.columns
    return df.select(*[quoted(resolve_column(source, c)).alias(c) for c in columns])
