"""The table writer: save modes, schema rules, staging, selective replacement."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from blotter.errors import SchemaMismatchError, TableExistsError, UnsupportedOptionError
from blotter.sinks import tables
from blotter.sinks.tables import data_folder, read_table, table_exists, write_table

SCHEMA = "DR_NO bigint, AREA string, Mocodes string"
# Small made-up report rows, with a repeat, nulls, padding and case variants.
ROWS = [
    (1, "West", "0100,0124"),
    (1, "West", "0100,0124"),
    (2, " West ", None),
    (3, None, "0344"),
    (4, "WEST", "0416,0416"),
    (5, "East", ""),
]


@pytest.fixture()
def rows(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def _bag(df):
    return sorted(tuple(r) for r in df.collect())


def test_overwrite_replaces_and_reruns_are_idempotent(spark, rows, workdir):
    path = os.path.join(workdir, "t")
    write_table(rows.where("DR_NO % 2 = 0"), path)
    write_table(rows.where("DR_NO % 2 = 1"), path)
    write_table(rows.where("DR_NO % 2 = 1"), path)
    assert _bag(read_table(spark, path)) == _bag(rows.where("DR_NO % 2 = 1"))


def test_append_keeps_duplicates(spark, rows, workdir):
    path = os.path.join(workdir, "t")
    write_table(rows, path)
    result = write_table(rows, path, mode="Append")
    assert result.rows_written == len(ROWS)
    assert read_table(spark, path).count() == 2 * len(ROWS)


def test_ignore_and_error_modes(spark, rows, workdir):
    path = os.path.join(workdir, "t")
    write_table(rows.limit(2), path)
    skipped = write_table(rows, path, mode="ignore")
    assert skipped.skipped and skipped.rows_written == 0
    with pytest.raises(TableExistsError):
        write_table(rows, path, mode="error")
    assert read_table(spark, path).count() == 2


def test_empty_directory_is_not_a_table(spark, rows, workdir):
    path = os.path.join(workdir, "t")
    os.makedirs(path)
    assert not table_exists(spark, path)
    assert not write_table(rows, path, mode="ignore").skipped
    assert read_table(spark, path).count() == len(ROWS)


def test_schema_check_rejects_extra_and_retyped_columns(spark, rows, workdir):
    path = os.path.join(workdir, "t")
    write_table(rows, path)
    with pytest.raises(SchemaMismatchError):
        write_table(rows.withColumn("crm_cd", F.lit(1)), path, mode="append")
    with pytest.raises(SchemaMismatchError):
        write_table(rows.withColumn("DR_NO", F.col("DR_NO").cast("string")), path, mode="append")
    write_table(rows.select("DR_NO", "AREA"), path, mode="append")
    back = read_table(spark, path)
    assert back.columns == ["DR_NO", "AREA", "Mocodes"]
    assert back.where("Mocodes IS NULL").count() == 1 + len(ROWS)


def test_merge_schema_widens(spark, rows, workdir):
    path = os.path.join(workdir, "t")
    write_table(rows.select("DR_NO", "AREA"), path)
    write_table(rows, path, mode="append", options={"mergeSchema": "true"})
    back = read_table(spark, path)
    assert back.columns == ["DR_NO", "AREA", "Mocodes"]
    assert back.where("Mocodes IS NOT NULL").count() == 5


def test_overwrite_schema_replaces_columns_and_partitioning(spark, rows, workdir):
    path = os.path.join(workdir, "t")
    write_table(rows, path, partition_by=["AREA"])
    write_table(rows.select("DR_NO"), path, options={"overwriteSchema": "true"})
    assert read_table(spark, path).columns == ["DR_NO"]


def test_partitioned_read_back_keeps_order_types_and_text(spark, workdir):
    path = os.path.join(workdir, "t")
    df = spark.createDataFrame([(1, "0153", " Ashgrove  "), (2, "0153", "ASHGROVE"), (3, None, None)],
                               "DR_NO bigint, dist string, AREA string")
    write_table(df, path, partition_by=["dist", "AREA"])
    back = read_table(spark, path)
    assert back.columns == ["DR_NO", "dist", "AREA"]
    assert dict(back.dtypes)["dist"] == "string"
    assert _bag(back) == _bag(df)


def test_partition_filter_prunes_directories(spark, rows, workdir):
    path = os.path.join(workdir, "t")
    write_table(rows, path, partition_by=["AREA"])
    filtered = read_table(spark, path).where(F.col("AREA") == "West")
    plan = filtered._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "West" in plan
    assert filtered.count() == 2


def test_projection_reaches_the_scan(spark, rows, workdir):
    path = os.path.join(workdir, "t")
    write_table(rows, path)
    plan = read_table(spark, path).select("DR_NO")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<DR_NO:bigint>" in plan


def test_empty_partitioned_table_keeps_schema(spark, rows, workdir):
    path = os.path.join(workdir, "t")
    write_table(rows.where("DR_NO < 0"), path, partition_by=["AREA"])
    back = read_table(spark, path)
    assert back.columns == ["DR_NO", "AREA", "Mocodes"] and back.count() == 0
    assert write_table(rows, path, mode="ignore").skipped


def test_failing_overwrite_keeps_previous_table(spark, rows, workdir):
    path = os.path.join(workdir, "t")
    write_table(rows, path)
    # A made-up failure on one row, raised while the new rows are computed.
    bad = rows.withColumn(
        "DR_NO", F.when(F.col("DR_NO") == 5, F.raise_error(F.lit("boom")).cast("bigint")).otherwise(F.col("DR_NO"))
    )
    with pytest.raises(Exception):
        write_table(bad, path)
    assert _bag(read_table(spark, path)) == _bag(rows)


def test_overwrite_from_the_same_table(spark, rows, workdir):
    path = os.path.join(workdir, "t")
    write_table(rows, path)
    write_table(read_table(spark, path).dropDuplicates(), path)
    assert _bag(read_table(spark, path)) == sorted(set(_bag(rows)))


def test_replace_where_checks_rows_and_keeps_the_rest(spark, rows, workdir):
    path = os.path.join(workdir, "t")
    write_table(rows, path)
    with pytest.raises(Exception):
        write_table(rows.where("DR_NO IN (1, 3)"), path, options={"replaceWhere": "DR_NO = 1"})
    assert _bag(read_table(spark, path)) == _bag(rows)
    write_table(rows.where("DR_NO = 1").limit(1), path, options={"replaceWhere": "DR_NO = 1"})
    expected = [r for r in _bag(rows) if r[0] != 1] + [(1, "West", "0100,0124")]
    assert _bag(read_table(spark, path)) == sorted(expected)


def test_replace_where_on_partitions_rewrites_only_those(spark, rows, workdir):
    path = os.path.join(workdir, "t")
    data = rows.withColumn("m", F.when(F.col("DR_NO") <= 2, "2020-01").otherwise("2020-02"))
    write_table(data, path, partition_by=["m"])
    untouched = os.path.join(data_folder(spark, path), "m=2020-02")
    other = [os.path.join(untouched, f) for f in os.listdir(untouched)]
    before = {f: os.stat(f).st_mtime_ns for f in other}
    write_table(data.where("m = '2020-01'"), path, options={"replaceWhere": "m = '2020-01'"})
    assert {f: os.stat(f).st_mtime_ns for f in other if os.path.exists(f)} == before
    assert _bag(read_table(spark, path)) == _bag(data)


def test_dynamic_partition_overwrite(spark, rows, workdir):
    path = os.path.join(workdir, "t")
    data = rows.withColumn("p", (F.col("DR_NO") % 2).cast("int"))
    write_table(data, path, partition_by=["p"])
    write_table(data.where("DR_NO = 1"), path, options={"partitionOverwriteMode": "dynamic"})
    assert _bag(read_table(spark, path)) == sorted(
        [r for r in _bag(data) if r[3] == 0] + [(1, "West", "0100,0124", 1)] * 2
    )


def test_table_only_options_are_refused(spark, rows, workdir):
    path = os.path.join(workdir, "t")
    write_table(rows, path)
    with pytest.raises(UnsupportedOptionError):
        write_table(rows.limit(1), path, options={"txnAppId": "nightly"})
    assert read_table(spark, path).count() == len(ROWS)


def test_unknown_options_and_empty_partition_values_are_refused(spark, rows, workdir):
    path = os.path.join(workdir, "t")
    with pytest.raises(UnsupportedOptionError):
        write_table(rows, path, options={"clusterBy": "AREA"})
    with pytest.raises(Exception, match="empty string"):
        write_table(rows.withColumn("p", F.lit("")), path, partition_by=["p"])
    assert not table_exists(spark, path)


@pytest.mark.parametrize("step", ["write_to", "save_info", "createDataFrame"])
@pytest.mark.parametrize("options", [{}, {"overwriteSchema": "true"}, {"replaceWhere": "DR_NO = 1"}])
def test_an_overwrite_that_fails_leaves_a_whole_table(spark, rows, workdir, monkeypatch, step, options):
    path = os.path.join(workdir, "t")
    write_table(rows, path)
    old, new = _bag(rows), _bag(rows.where("DR_NO = 1"))

    def fail(*args, **kwargs):
        raise OSError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(type(spark) if step == "createDataFrame" else tables._Writer, step, fail)
        with pytest.raises(OSError):
            write_table(rows.where("DR_NO = 1"), path, options=options)
    expected = old if step != "createDataFrame" or "replaceWhere" in options else new
    assert _bag(read_table(spark, path)) == expected


def test_records_per_file_cap(spark, workdir):
    path = os.path.join(workdir, "t")
    write_table(spark.range(25).coalesce(1), path, options={"maxRecordsPerFile": 10})
    files = [f for f in os.listdir(data_folder(spark, path)) if f.endswith(".parquet")]
    assert len(files) == 3
