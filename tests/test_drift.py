"""The column profile by load month: against SQL, and on odd values."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from blotter.plans.drift import LOAD_DRIFT_SQL, column_profile, load_drift_profile
from tests.support import assert_same_rows


def test_profile_matches_sql(spark, medium_dir):
    assert_same_rows(load_drift_profile(spark, medium_dir), LOAD_DRIFT_SQL, medium_dir)


def test_odd_values(spark):
    rows = [("a", " \t", 0.0), ("a", None, -0.0), ("a", "x", math.nan), ("b", "x", math.nan), ("b", "", None), ("b", "X", 1.5)]
    df = spark.createDataFrame(rows, "month string, text string, number double")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in column_profile(df, F.col("month")).collect()}
    assert found["a", "text"] == (3, 1, 1, 2, 1, 2) and found["b", "text"] == (3, 0, 1, 3, 1, 2)
    assert found["a", "number"] == (3, 0, None, 2, 2, 3) and found["b", "number"] == (3, 1, None, 2, 1, 1)
    assert column_profile(df.limit(0), F.col("month")).isEmpty()


def test_null_months_and_tables_without_text(spark):
    df = spark.createDataFrame([(None, 1), (None, None), ("a", 1), ("a", 1)], "month string, number int")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in column_profile(df, F.col("month")).collect()}
    assert found[None, "number"] == (2, 1, None, 1, 1, 0) and found["a", "number"] == (2, 0, None, 1, 2, 2)
    numbers = column_profile(df.select("number"), F.lit("all"))
    assert [tuple(r) for r in numbers.collect()] == [("all", "number", 4, 1, None, 1, 3, 3)]


def test_counted_values_carry_no_other_text(spark, small_dir):
    plan = load_drift_profile(spark, small_dir)._jdf.queryExecution().optimizedPlan()
    while plan.children().apply(0).nodeName() != "Generate":
        plan = plan.children().apply(0)
    kinds = [plan.output().apply(i).dataType().simpleString() for i in range(plan.output().size())]
    assert sorted(kinds) == ["date", "int", "string"]


def test_months_are_compared_as_text(spark, workdir):
    rows = spark.sql("SELECT 'x' AS text, timestamp_ntz '2024-01-31 23:59:59' AS loaded_at UNION ALL SELECT 'x', timestamp_ntz '+10000-02-01 00:00:00'")
    rows.write.parquet(f"{workdir}/incident_reports.parquet")
    profile = load_drift_profile(spark, workdir).where("column_name = 'text'")
    assert {r.load_month: r.n_unseen for r in profile.collect()} == {"2024-01": 0, "+10000-02": 1}
