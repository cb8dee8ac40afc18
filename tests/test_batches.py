"""Repeated batch loads and the request runner on small built rows."""

from __future__ import annotations

import datetime as dt
import os

from blotter.plans.batches import insert_new, refresh_partitions, replace_batches, with_batch_bucket
from blotter.sinks.tables import data_folder, read_table

SCHEMA = "DR_NO bigint, AREA string, source_file string, loaded_at timestamp_ntz"
T = dt.datetime(2024, 1, 31, 23)
# Made-up report rows from three delivered files; c.csv repeats a row of a.csv.
ROWS = [
    (1, "West", "a.csv", T), (1, "West", "a.csv", T), (2, "East", "a.csv", T),
    (3, None, "b.csv", T + dt.timedelta(days=1)),
    (1, "WEST", "c.csv", T + dt.timedelta(days=40)),
]


def _bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_reloading_a_batch_replaces_it(spark, workdir):
    table = os.path.join(workdir, "t")
    rows = with_batch_bucket(spark.createDataFrame(ROWS, SCHEMA), "source_file").drop("loaded_at")
    replace_batches(spark, table, rows.where("source_file <> 'b.csv'"), "source_file")
    replace_batches(spark, table, rows.where("source_file = 'b.csv'"), "source_file")
    replace_batches(spark, table, rows, "source_file")
    replace_batches(spark, table, rows.where("source_file = 'a.csv' AND DR_NO = 2"), "source_file")
    got = _bag(read_table(spark, table).select("DR_NO", "AREA", "source_file"))
    assert got == sorted([(2, "East", "a.csv"), (3, None, "b.csv"), (1, "WEST", "c.csv")], key=repr)


def test_insert_only_keeps_the_first_version(spark, workdir):
    table = os.path.join(workdir, "t")
    rows = spark.createDataFrame(ROWS, SCHEMA)
    assert insert_new(spark, table, rows.where("loaded_at < '2024-02-15'"), "DR_NO", "loaded_at") == 3
    assert insert_new(spark, table, rows, "DR_NO", "loaded_at") == 0
    got = {r.DR_NO: r.source_file for r in read_table(spark, table).collect()}
    assert got == {1: "a.csv", 2: "a.csv", 3: "b.csv"}


def test_a_batch_reloaded_in_a_later_month_replaces_itself(spark, workdir):
    table = os.path.join(workdir, "t")
    for months in (0, 3):
        later = [(*row[:3], row[3] + dt.timedelta(days=30 * months)) for row in ROWS[:3]]
        replace_batches(spark, table, with_batch_bucket(spark.createDataFrame(later, SCHEMA), "source_file"), "source_file")
    assert read_table(spark, table).count() == 3


def test_refresh_keeps_earlier_rows_without_a_partition_value(spark, workdir):
    table = os.path.join(workdir, "t")
    rows = spark.createDataFrame([(1, None), (2, "a"), (3, None)], "DR_NO long, m string")
    for n in (1, 2, 3):
        refresh_partitions(spark, table, rows.where(f"DR_NO = {n}"), "m")
    assert _bag(read_table(spark, table)) == _bag(rows)


def test_refresh_rewrites_only_touched_partitions(spark, workdir):
    table = os.path.join(workdir, "t")
    rows = spark.createDataFrame(ROWS, SCHEMA).selectExpr("DR_NO", "AREA", "date_format(loaded_at, 'yyyy-MM') AS m")
    refresh_partitions(spark, table, rows.where("DR_NO = 2"), "m")
    untouched = os.path.join(data_folder(spark, table), "m=2024-01")
    before = sorted(os.listdir(untouched))
    refresh_partitions(spark, table, rows.where("m = '2024-03'"), "m")
    assert sorted(os.listdir(untouched)) == before
    refresh_partitions(spark, table, rows.where("DR_NO <> 2 AND m <> '2024-03'"), "m")
    assert _bag(read_table(spark, table)) == _bag(rows)


REQUEST_SCHEMA = (
    "request_id bigint, environment string, base_dir string, input_path string, output_path string, "
    "storage_account string, storage_container string, mode string, partition_by array<string>, "
    "csv_options array<struct<key:string,value:string>>, write_options array<struct<key:string,value:string>>, "
    "requested_at timestamp_ntz"
)
