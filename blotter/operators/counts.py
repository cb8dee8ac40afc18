"""Row counts, observed while a job runs instead of by rescanning."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def row_count(df: DataFrame, name: str = "n_rows") -> DataFrame:
    """One row holding ``COUNT(*)`` of ``df`` (repeats and all-null rows count)."""
    return df.agg(F.count(F.lit(1)).alias(name))


class RowCounter:
    """Counts the rows flowing through a plan during whichever action runs it.

    ``attach`` returns the DataFrame with the count observed; ``value`` is
    the count after that action finished, or ``0`` when no action ran it
    (for example a write that was skipped).
    """

    def __init__(self, name: str):
        self.name = name
        # Spark tells apart observations of one frame that run at the same time by their names only.
        self._observation = Observation(f"{name}-{uuid.uuid4().hex}")
        self._attached = False
        self._ran = False

    def attach(self, df: DataFrame) -> DataFrame:
        self._attached = True
        return df.observe(self._observation, F.count(F.lit(1)).alias("n"))

    def mark_ran(self) -> None:
        self._ran = True

    @property
    def value(self) -> int:
        if not (self._attached and self._ran):
            return 0
        return int(self._observation.get["n"])
