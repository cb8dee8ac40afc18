"""Case-update merges against a report-by-report replay of the updates."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from blotter.operators.merge import apply_updates, as_current, merged_view
from blotter.plans.merged_table import buckets_for, merge_batch, read_merged, start_merged_table
from blotter.sinks.tables import read_table

BASE_SCHEMA = "DR_NO bigint, status string, crm_cd int, weapon_cd int"
UPDATE_SCHEMA = (
    "update_id bigint, DR_NO bigint, op string, status string, crm_cd int, weapon_cd int, "
    "updated_at timestamp_ntz, received_at timestamp_ntz"
)


def _made_up_updates(seed: int, n_reports: int = 12, n_updates: int = 80):
    """Random made-up updates: shared timestamps, re-sends, deletes, unknown reports."""
    rnd = random.Random(seed)
    t0 = dt.datetime(2024, 1, 1)
    updates = []
    for uid in range(1, n_updates + 1):
        dr = rnd.randint(1, n_reports + 3)
        op = "D" if rnd.random() < 0.08 else "U"
        row = (
            uid, dr, op,
            None if op == "D" or rnd.random() < 0.5 else rnd.choice(["IC", "AO", "AA", "JA"]),
            None if op == "D" or rnd.random() < 0.6 else rnd.randint(100, 999),
            None if op == "D" or rnd.random() < 0.7 else rnd.randint(100, 500),
            t0 + dt.timedelta(hours=rnd.randint(0, 30)),
            t0 + dt.timedelta(hours=rnd.randint(0, 3000)),
        )
        updates.append(row)
        if rnd.random() < 0.15:
            updates.append(row)
    base = [(dr, "IC", 100 + dr, None) for dr in range(1, n_reports + 1)]
    return base, updates


def replay(base, updates):
    table = {r[0]: {"status": r[1], "crm_cd": r[2], "weapon_cd": r[3], "last": None} for r in base}
    removed = set()
    unique = {u[0]: u for u in updates}.values()
    for u in sorted(unique, key=lambda u: (u[6], u[0])):
        uid, dr, op, status, crm, weapon, at, _ = u
        if dr not in table or dr in removed:
            continue
        if op == "D":
            removed.add(dr)
            continue
        row = table[dr]
        for name, value in (("status", status), ("crm_cd", crm), ("weapon_cd", weapon)):
            if value is not None:
                row[name] = value
        row["last"] = (uid, at)
    return sorted(
        (dr, r["status"], r["crm_cd"], r["weapon_cd"], *(r["last"] or (None, None)))
        for dr, r in table.items() if dr not in removed
    )


def _merged(df):
    return sorted(tuple(r) for r in merged_view(df).collect())


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_one_merge_equals_replay(spark, seed):
    base, updates = _made_up_updates(seed)
    current = as_current(spark.createDataFrame(base, BASE_SCHEMA))
    merged = apply_updates(current, spark.createDataFrame(updates, UPDATE_SCHEMA))
    assert _merged(merged) == replay(base, updates)


@pytest.mark.parametrize("seed", [4, 5])
def test_merging_in_arrival_batches_and_again_changes_nothing(spark, seed):
    base, updates = _made_up_updates(seed)
    by_arrival = sorted(updates, key=lambda u: u[7])
    current = as_current(spark.createDataFrame(base, BASE_SCHEMA))
    for start in range(0, len(by_arrival), 17):
        current = apply_updates(current, spark.createDataFrame(by_arrival[start:start + 17], UPDATE_SCHEMA))
        current = spark.createDataFrame(current.collect(), current.schema)
    assert _merged(current) == replay(base, updates)
    again = apply_updates(current, spark.createDataFrame(updates, UPDATE_SCHEMA))
    assert _merged(again) == replay(base, updates)


def test_bucket_count_follows_the_reports_and_stays_with_the_table(spark, workdir):
    assert [buckets_for(n, 100) for n in (0, 1600, 1601, 3200, 10**6)] == [16, 16, 32, 32, 16384]
    base, updates = _made_up_updates(3, n_reports=40)
    reports = spark.createDataFrame(base, BASE_SCHEMA).withColumn("loaded_at", F.lit("2024-01-01").cast("timestamp_ntz"))
    table = f"{workdir}/merged"
    start_merged_table(reports, table, rows_per_bucket=1)
    assert {r["bucket"] // 64 for r in read_table(spark, table).select("bucket").distinct().collect()} == {1}
    for part in (updates[:30], updates[20:]):
        merge_batch(spark, table, spark.createDataFrame(part, UPDATE_SCHEMA))
    assert sorted(tuple(r) for r in read_merged(spark, table).collect()) == replay(base, updates)
