"""Projection, deduplication, validation and request resolution on small built rows."""

from __future__ import annotations

import datetime as dt

import pytest

from blotter.errors import ColumnNotFoundError
from blotter.functions.validation import with_validation
from blotter.operators.approx import rows_and_distinct
from blotter.operators.dedupe import distinct_rows, earliest_per_key, latest_per_key
from blotter.operators.projection import project


def test_project_matches_case_insensitively_and_keeps_spelling(spark):
    df = spark.createDataFrame([(1, "West", 7, "0100")], "DR_NO bigint, AREA string, area_code int, Mocodes string")
    out = project(df, ["dr_no", "area", "MOCODES"])
    assert out.columns == ["dr_no", "area", "MOCODES"]
    assert out.first() == (1, "West", "0100")


def test_project_missing_column_raises(spark):
    df = spark.createDataFrame([(1,)], "DR_NO bigint")
    with pytest.raises(ColumnNotFoundError):
        project(df, ["DR_NO", "AREA"])


def test_project_keeps_dotted_names(spark):
    df = spark.createDataFrame([(1, 2)], "`a.b` int, c int")
    assert project(df, ["a.b"]).first() == (1,)


def test_distinct_and_latest(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [(1, "a", t), (1, "a", t), (1, "b", t + dt.timedelta(days=1)), (2, None, t), (2, None, t)]
    df = spark.createDataFrame(rows, "DR_NO bigint, AREA string, loaded_at timestamp_ntz")
    assert distinct_rows(df).count() == 3
    latest = sorted(tuple(r) for r in latest_per_key(df, ["DR_NO"], "loaded_at").collect())
    assert latest == [(1, "b", t + dt.timedelta(days=1)), (2, None, t)]
    earliest = sorted(tuple(r) for r in earliest_per_key(df, ["DR_NO"], "loaded_at").collect())
    assert earliest == [(1, "a", t), (2, None, t)]


def test_validation_reasons(spark):
    rows = [
        (1, "West", "0100,0124"), (2, "  ", "0100"), (3, None, None), (4, "West", "0100, 0124"),
        (5, "West", "0100,"), (6, "west ", "0100,0100"), (7, "West", "100"), (8, "West", None),
    ]
    df = with_validation(spark.createDataFrame(rows, "DR_NO bigint, AREA string, Mocodes string"))
    got = {r.DR_NO: (r.valid, r.reason) for r in df.collect()}
    assert got == {
        1: (True, None), 2: (False, "area_missing"), 3: (False, "area_missing"), 4: (False, "mocodes_format"),
        5: (False, "mocodes_format"), 6: (True, None), 7: (False, "mocodes_format"), 8: (True, None),
    }


def test_approximate_distinct_is_close(spark):
    df = spark.range(20000).selectExpr("id % 5000 AS DR_NO", "CAST(id % 3 AS INT) AS area_code")
    row = rows_and_distinct(df).first()
    assert row.n_rows == 20000 and abs(row.n_reports_approx - 5000) / 5000 < 0.05
    by_area = {r.area_code: r for r in rows_and_distinct(df, by=["area_code"]).collect()}
    assert sum(r.n_rows for r in by_area.values()) == 20000


REQUEST_SCHEMA = (
    "request_id bigint, environment string, base_dir string, input_path string, output_path string, "
    "storage_account string, storage_container string, mode string, partition_by array<string>, "
    "csv_options array<struct<key:string,value:string>>, write_options array<struct<key:string,value:string>>"
)
