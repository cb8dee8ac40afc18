"""Streaming ingest and merge on small built inputs, with a stop and a restart."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from blotter.operators.merge import merged_view
from blotter.sinks.tables import read_table
from blotter.streaming.updates_merge import start_merged_table, start_update_merge
from tests.test_merge import BASE_SCHEMA, UPDATE_SCHEMA, _made_up_updates, replay

SCHEMA = "DR_NO bigint, AREA string, Mocodes string, source_file string, extra int"


def _land(folder, name, rows):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write("DR_NO,AREA,Mocodes,source_file,extra\n")
        for r in rows:
            fh.write(",".join("" if v is None else (f'"{v}"' if "," in str(v) else str(v)) for v in r) + "\n")


def test_stream_merge_equals_replay(spark, workdir):
    base, updates = _made_up_updates(7)
    reports = spark.createDataFrame(base, BASE_SCHEMA).withColumn("loaded_at", F.lit("2024-01-01").cast("timestamp_ntz"))
    table, checkpoint = os.path.join(workdir, "merged"), os.path.join(workdir, "ck")
    landing = os.path.join(workdir, "updates")
    start_merged_table(reports, table, rows_per_bucket=1)
    by_arrival = sorted(updates, key=lambda u: u[7])
    for i, start in enumerate(range(0, len(by_arrival), 30)):
        spark.createDataFrame(by_arrival[start:start + 30], UPDATE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        start_update_merge(spark, landing, UPDATE_SCHEMA, table, checkpoint).awaitTermination()
    got = sorted(tuple(r) for r in merged_view(read_table(spark, table)).collect())
    assert got == replay(base, updates)
