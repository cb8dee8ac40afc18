"""Checks on the three kept report columns, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One or more four-digit codes separated by single commas: no spaces, no trailing comma.
MOCODES_PATTERN = r"^[0-9]{4}(,[0-9]{4})*\z"


def report_reason(area: Column, mocodes: Column) -> Column:
    """Why a report row fails the checks, or null when it passes.

    ``area_missing``: AREA is null or blank. ``mocodes_format``: Mocodes is
    present but not a clean list of four-digit codes. Repeated codes and the
    case or padding of AREA are allowed.
    """
    blank_area = area.isNull() | (F.trim(area) == F.lit(""))
    bad_codes = mocodes.isNotNull() & ~mocodes.rlike(MOCODES_PATTERN)
    return (
        F.when(blank_area, F.lit("area_missing"))
        .when(bad_codes, F.lit("mocodes_format"))
        .otherwise(F.lit(None).cast("string"))
    )


def with_validation(df: DataFrame, area: str = "AREA", mocodes: str = "Mocodes") -> DataFrame:
    """``df`` plus ``valid`` and ``reason`` columns."""
    reason = report_reason(F.col(area), F.col(mocodes))
    return df.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull()).select(
        *df.columns, "valid", "reason"
    )


def split_valid(df: DataFrame, table: str, quarantine: str, area: str = "AREA", mocodes: str = "Mocodes"):
    """Write the rows that pass the checks to ``table`` and the others, with ``reason``, to ``quarantine``.

    Returns the two write results. Each write reads the input once; the
    checks are column expressions, so nothing else is scanned.
    """
    from blotter.sinks.tables import write_table

    checked = with_validation(df, area, mocodes)
    good = write_table(checked.where(F.col("valid")).drop("valid", "reason"), table)
    bad = write_table(checked.where(~F.col("valid")).drop("valid"), quarantine)
    return good, bad
