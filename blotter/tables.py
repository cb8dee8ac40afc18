"""Names and readers of the input tables the jobs work on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def incident_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "incident_reports")


def case_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "case_updates")


def feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "feed_lines")


def delivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "delivered_files")


def load_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "load_requests")
