"""Repeated loads of report batches: idempotent reloads, insert-only loads,
partition refreshes, month-by-month backfills and the case-update merge.

Each library function takes one *run*: a DataFrame holding one or more
batches. A run rewrites only the partitions its batches touch, so the work
of a run grows with the batches in it, not with the table. The jobs at the
bottom replay the report history as a short sequence of runs (the earlier
half of the load days, then the later half, then everything again), which
exercises both adding to a table and re-applying batches it already holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter import storage, tables
from blotter.operators.counts import RowCounter
from blotter.operators.merge import insert_new_keys
from blotter.plans.layouts import occurrence_month
from blotter.plans.merged_table import merge_batch, read_merged, start_merged_table
from blotter.sinks.tables import read_table, rows_in_partitions, table_exists, write_table

# First and last month of the backfill, and the months it runs a second time.
BACKFILL_FIRST = "2020-01"
BACKFILL_LAST = "2024-12"
BACKFILL_RERUN = ("2023-03", "2023-04", "2023-05")


# Partitions over which batches are spread.
BATCH_BUCKETS = 32


def with_batch_bucket(rows: DataFrame, batch_key: str, buckets: int = BATCH_BUCKETS) -> DataFrame:
    """Add ``batch_bucket``, the partition of each batch: a hash of its key, so that a reload finds its earlier rows."""
    return rows.withColumn("batch_bucket", F.pmod(F.xxhash64(batch_key), F.lit(buckets)).cast("int"))


def replace_batches(spark: SparkSession, table: str, run: DataFrame, batch_key: str,
                    partition_col: str = "batch_bucket") -> int:
    """Load a run of batches so that each batch replaces its own earlier rows.

    Every batch lies in one ``partition_col`` partition. The run rewrites the
    partitions it touches: their rows of other batches are kept, the rows
    of the run's batches are replaced. Other partitions are not read.
    """
    if not table_exists(spark, table):
        return write_table(run, table, partition_by=[partition_col], rebalance=True).rows_written
    touched = run.select(partition_col, batch_key).distinct()
    kept = (
        rows_in_partitions(read_table(spark, table), touched, partition_col)
        .join(touched.select(F.col(batch_key).alias("_batch")), F.col(batch_key).eqNullSafe(F.col("_batch")), "left_anti")
    )
    counter = RowCounter("batch_rows")
    write_table(
        kept.unionByName(counter.attach(run)), table, mode="overwrite",
        options={"partitionOverwriteMode": "dynamic"}, rebalance=True,
    )
    counter.mark_ran()
    return counter.value


def insert_new(spark: SparkSession, table: str, run: DataFrame, key: str, order_by: str) -> int:
    """Insert-only merge of a run: rows for keys the table lacks, the earliest per key."""
    existing = read_table(spark, table).select(key) if table_exists(spark, table) else None
    return write_table(insert_new_keys(existing, run, key, order_by), table, mode="append").rows_written


def refresh_partitions(spark: SparkSession, table: str, run: DataFrame, partition_col: str) -> int:
    """Append a run by rewriting only the partitions it touches: their old rows plus the run's rows."""
    if not table_exists(spark, table):
        return write_table(run, table, partition_by=[partition_col], rebalance=True).rows_written
    touched = run.select(partition_col).distinct()
    old = rows_in_partitions(read_table(spark, table), touched, partition_col)
    counter = RowCounter("run_rows")
    write_table(old.unionByName(counter.attach(run)), table, mode="overwrite",
                options={"partitionOverwriteMode": "dynamic"}, rebalance=True)
    counter.mark_ran()
    return counter.value


def replace_month(spark: SparkSession, table: str, rows: DataFrame, month: str,
                  month_col: str = "occ_month") -> int:
    """Replace the table's rows of one month with ``rows`` of that month (selective replacement)."""
    month_rows = rows.where(F.col(month_col) == F.lit(month))
    predicate = f"{month_col} = '{month}'"
    if not table_exists(spark, table):
        return write_table(month_rows, table, partition_by=[month_col]).rows_written
    return write_table(month_rows, table, mode="overwrite", options={"replaceWhere": predicate}).rows_written


def month_range(first: str, last: str) -> list[str]:
    y, m = int(first[:4]), int(first[5:7])
    out = []
    while f"{y:04d}-{m:02d}" <= last:
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def _halves_by_load_day(reports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows loaded on the earlier and on the later half of the load days (by calendar day)."""
    day = F.to_date("loaded_at")
    bounds = reports.agg(F.min(day).alias("lo"), F.max(day).alias("hi")).first()
    if bounds.lo is None:
        return reports, reports.limit(0)
    middle = bounds.lo + (bounds.hi - bounds.lo) / 2
    return reports.where(day <= F.lit(middle)), reports.where(day > F.lit(middle))


def daily_load_idempotent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches keyed by source file, loaded in two runs and then reloaded; nothing doubles."""
    out = storage.scratch_dir(spark, "batch-reload")
    rows = tables.incident_reports(spark, tables_dir).select("DR_NO", "AREA", "Mocodes", "source_file")
    rows = with_batch_bucket(rows, "source_file")
    early_files = _halves_by_load_day(tables.incident_reports(spark, tables_dir))[0].select("source_file").distinct()
    first = rows.join(early_files, "source_file", "left_semi")
    later = rows.join(early_files, "source_file", "left_anti")
    for run in (first, later, rows):
        replace_batches(spark, out, run, "source_file")
    return read_table(spark, out).select("DR_NO", "AREA", "Mocodes", "source_file")


def incremental_insert_new_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily batches inserted in order, each adding only report numbers not yet in the table."""
    out = storage.scratch_dir(spark, "insert-only")
    rows = tables.incident_reports(spark, tables_dir).select("DR_NO", "AREA", "Mocodes", "status", "loaded_at")
    early, late = _halves_by_load_day(rows)
    insert_new(spark, out, early, "DR_NO", "loaded_at")
    insert_new(spark, out, late, "DR_NO", "loaded_at")
    again = insert_new(spark, out, rows, "DR_NO", "loaded_at")
    if again != 0:
        raise AssertionError(f"reprocessing loaded batches inserted {again} rows")
    return read_table(spark, out)


def late_rows_partition_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily batches written into occurrence-month partitions, rewriting only the months each run touches."""
    out = storage.scratch_dir(spark, "month-refresh")
    rows = tables.incident_reports(spark, tables_dir).select(
        "DR_NO", "AREA", "Mocodes", occurrence_month().alias("occ_month"), "loaded_at"
    )
    for run in _halves_by_load_day(rows):
        refresh_partitions(spark, out, run.drop("loaded_at"), "occ_month")
    return read_table(spark, out)


def monthly_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table rebuilt one occurrence month at a time, then three months run again."""
    out = storage.scratch_dir(spark, "backfill")
    rows = tables.incident_reports(spark, tables_dir).select(
        "DR_NO", "AREA", "Mocodes", occurrence_month().alias("occ_month")
    )
    # The source is written once by month, so each replacement reads only its
    # own month's partition instead of scanning the whole report table again.
    source = storage.scratch_dir(spark, "backfill-source")
    write_table(rows, source, partition_by=["occ_month"], rebalance=True)
    by_month = read_table(spark, source)
    for month in [*month_range(BACKFILL_FIRST, BACKFILL_LAST), *BACKFILL_RERUN]:
        replace_month(spark, out, by_month, month)
    return read_table(spark, out)


def case_updates_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case updates merged into the latest report versions; merging them again changes nothing."""
    out = storage.scratch_dir(spark, "case-merge")
    start_merged_table(tables.incident_reports(spark, tables_dir), out)
    updates = tables.case_updates(spark, tables_dir)
    merge_batch(spark, out, updates)
    merge_batch(spark, out, updates)
    return read_merged(spark, out)


# DuckDB SQL stating what the jobs above return (input tables as views).
_R = "SELECT DR_NO, AREA, Mocodes"
DAILY_RELOAD_SQL = f"{_R}, source_file FROM incident_reports"
FIRST_VERSION_PER_REPORT_SQL = """
SELECT DISTINCT r.DR_NO, r.AREA, r.Mocodes, r.status, r.loaded_at
FROM incident_reports r
JOIN (SELECT DR_NO, min(loaded_at) AS first FROM incident_reports GROUP BY DR_NO) f
  ON r.DR_NO = f.DR_NO AND r.loaded_at = f.first
"""
ROWS_BY_OCCURRENCE_MONTH_SQL = (
    f"{_R}, substr(date_occ, 7, 4) || '-' || substr(date_occ, 1, 2) AS occ_month FROM incident_reports"
)
MERGED_CASE_UPDATES_SQL = """
WITH base AS (
  SELECT DISTINCT r.DR_NO, r.status, r.crm_cd, r.weapon_cd
  FROM incident_reports r
  JOIN (SELECT DR_NO, max(loaded_at) AS latest FROM incident_reports GROUP BY DR_NO) l
    ON r.DR_NO = l.DR_NO AND r.loaded_at = l.latest
),
u AS (SELECT DISTINCT * FROM case_updates WHERE DR_NO IN (SELECT DR_NO FROM base)),
deleted AS (SELECT DISTINCT DR_NO FROM u WHERE op = 'D'),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY DR_NO ORDER BY updated_at DESC, update_id DESC) AS rn_last,
    CASE WHEN op = 'U' AND status IS NOT NULL THEN row_number() OVER (
      PARTITION BY DR_NO, (op = 'U' AND status IS NOT NULL) ORDER BY updated_at DESC, update_id DESC) END AS rn_status,
    CASE WHEN op = 'U' AND crm_cd IS NOT NULL THEN row_number() OVER (
      PARTITION BY DR_NO, (op = 'U' AND crm_cd IS NOT NULL) ORDER BY updated_at DESC, update_id DESC) END AS rn_crm,
    CASE WHEN op = 'U' AND weapon_cd IS NOT NULL THEN row_number() OVER (
      PARTITION BY DR_NO, (op = 'U' AND weapon_cd IS NOT NULL) ORDER BY updated_at DESC, update_id DESC) END AS rn_weapon
  FROM u
)
SELECT b.DR_NO,
       coalesce((SELECT status FROM ranked x WHERE x.DR_NO = b.DR_NO AND rn_status = 1), b.status) AS status,
       coalesce((SELECT crm_cd FROM ranked x WHERE x.DR_NO = b.DR_NO AND rn_crm = 1), b.crm_cd) AS crm_cd,
       coalesce((SELECT weapon_cd FROM ranked x WHERE x.DR_NO = b.DR_NO AND rn_weapon = 1), b.weapon_cd) AS weapon_cd,
       (SELECT update_id FROM ranked x WHERE x.DR_NO = b.DR_NO AND rn_last = 1) AS last_update_id,
       (SELECT updated_at FROM ranked x WHERE x.DR_NO = b.DR_NO AND rn_last = 1) AS last_updated_at
FROM base b
WHERE b.DR_NO NOT IN (SELECT DR_NO FROM deleted)
"""
