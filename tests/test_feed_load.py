"""Loads that take delivered files into a table one at a time."""

from __future__ import annotations

import os

import pytest
from blotter.sinks.tables import read_table, replace_each_partition
from tests.support import spark_rows


def test_the_table_widens_with_the_first_file_that_adds_a_column(spark, workdir):
    rows = spark.createDataFrame([(1, 5, None), (2, 6, 7), (3, 8, None)], "file_id bigint, a int, b int")
    seen = []
    replace_each_partition(
        rows, f"{workdir}/t", "file_id", [3, 2, 1], columns=lambda f: ["file_id", "a", "b"][: 3 if f == 2 else 2],
        replaced=lambda f: seen.append((f, read_table(spark, f"{workdir}/t").columns, read_table(spark, f"{workdir}/t").count())),
    )
    assert seen == [(3, ["file_id", "a"], 1), (2, ["file_id", "a", "b"], 2), (1, ["file_id", "a", "b"], 3)]
    assert spark_rows(read_table(spark, f"{workdir}/t")) == spark_rows(rows)
