"""Jobs that write the report table in a partitioned layout and read it back.

Each writes below a fresh folder under the session's shared checkpoint
folder and returns the table read back lazily, so the folder outlives the
call.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter import storage, tables
from blotter.operators.counts import RowCounter
from blotter.operators.projection import REPORT_COLUMNS, project
from blotter.sinks.tables import read_table, write_table

# Cap on rows per data file of the one-off history load.
HISTORY_ROWS_PER_FILE = 100_000


def occurrence_year(date_text: str = "date_occ"):
    """Calendar year of an ``MM/dd/yyyy ...`` date text, as an int."""
    return F.substring(F.col(date_text), 7, 4).cast("int")


def occurrence_month(date_text: str = "date_occ"):
    """``yyyy-MM`` of an ``MM/dd/yyyy ...`` date text."""
    return F.concat(F.substring(F.col(date_text), 7, 4), F.lit("-"), F.substring(F.col(date_text), 1, 2))


def write_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report table partitioned by AREA then status, read back in written order."""
    out = storage.scratch_dir(spark, "by-area-status")
    df = project(tables.incident_reports(spark, tables_dir), ["DR_NO", "AREA", "status", "Mocodes"])
    write_table(df, out, partition_by=["AREA", "status"], rebalance=True)
    return read_table(spark, out)


def read_back_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partitioned by reporting district; read back, the district stays text with its leading zero."""
    out = storage.scratch_dir(spark, "by-district")
    df = project(tables.incident_reports(spark, tables_dir), ["DR_NO", "rpt_dist_no", "AREA", "Mocodes"])
    write_table(df, out, partition_by=["rpt_dist_no"], rebalance=True)
    return read_table(spark, out)


def read_partition_filter(spark: SparkSession, tables_dir: str, area: str = "Ashgrove") -> DataFrame:
    """Partitioned by AREA; read back only the partition whose value is exactly ``area``."""
    out = storage.scratch_dir(spark, "by-area")
    write_table(project(tables.incident_reports(spark, tables_dir), REPORT_COLUMNS), out,
                partition_by=["AREA"], rebalance=True)
    return read_table(spark, out).where(F.col("AREA") == F.lit(area))


def rows_per_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partitioned by AREA; the rows stored under each AREA value (null is one value)."""
    out = storage.scratch_dir(spark, "by-area-counts")
    write_table(project(tables.incident_reports(spark, tables_dir), REPORT_COLUMNS), out,
                partition_by=["AREA"], rebalance=True)
    return read_table(spark, out).groupBy("AREA").agg(F.count(F.lit(1)).alias("n_rows"))


@dataclass(frozen=True)
class HistoryLoad:
    table: DataFrame
    rows_read: int
    rows_written: int


def load_history(spark: SparkSession, reports: DataFrame, out: str,
                 rows_per_file: int = HISTORY_ROWS_PER_FILE) -> HistoryLoad:
    """One-off load of the full history, partitioned by area and occurrence year.

    Rows are rebalanced per partition value before the write, and no file
    holds more than ``rows_per_file`` rows, so a heavily populated area is
    spread over many tasks and files.
    """
    read = RowCounter("rows_read")
    df = read.attach(reports).select(
        "DR_NO", "AREA", "Mocodes", "area_code", occurrence_year().alias("occ_year")
    )
    result = write_table(df, out, partition_by=["area_code", "occ_year"],
                         options={"maxRecordsPerFile": rows_per_file}, rebalance=True)
    read.mark_ran()
    return HistoryLoad(read_table(spark, out), read.value, result.rows_written)


def bulk_history_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full report history written once by area and occurrence year, read back."""
    out = storage.scratch_dir(spark, "history")
    return load_history(spark, tables.incident_reports(spark, tables_dir), out).table


# DuckDB SQL stating what the jobs above return (input tables as views).
PARTITIONED_BY_AREA_STATUS_SQL = "SELECT DR_NO, AREA, status, Mocodes FROM incident_reports"
PARTITIONED_BY_DISTRICT_SQL = "SELECT DR_NO, rpt_dist_no, AREA, Mocodes FROM incident_reports"
ONE_AREA_PARTITION_SQL = "SELECT DR_NO, AREA, Mocodes FROM incident_reports WHERE AREA = 'Ashgrove'"
ROWS_PER_AREA_SQL = "SELECT AREA, count(*) AS n_rows FROM incident_reports GROUP BY AREA"
HISTORY_BY_AREA_YEAR_SQL = (
    "SELECT DR_NO, AREA, Mocodes, area_code, CAST(substr(date_occ, 7, 4) AS INTEGER) AS occ_year "
    "FROM incident_reports"
)
