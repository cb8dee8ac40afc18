"""Whole-table jobs against the SQL stating their results, on the sf0.01 tables."""

from __future__ import annotations

import pytest

from blotter.plans import batches, layouts, reports
from tests.support import assert_same_rows

CASES = [
    (reports.project_columns, reports.PROJECT_COLUMNS_SQL),
    (reports.project_custom_columns, reports.PROJECT_CUSTOM_COLUMNS_SQL),
    (reports.report_dedupe_exact, reports.DISTINCT_REPORT_ROWS_SQL),
    (reports.report_latest_version, reports.LATEST_REPORT_VERSION_SQL),
    (reports.projected_columns_validate, reports.VALIDATED_REPORT_COLUMNS_SQL),
    (reports.resolve_load_locations, reports.RESOLVED_LOAD_LOCATIONS_SQL),
    (reports.mocodes_code_usage, reports.MOCODE_USAGE_SQL),
    (reports.report_area_conformance, reports.AREA_CONFORMANCE_SQL),
    (reports.late_load_report, reports.LATE_LOADS_BY_MONTH_SQL),
    (layouts.write_partitioned, layouts.PARTITIONED_BY_AREA_STATUS_SQL),
    (layouts.read_partition_filter, layouts.ONE_AREA_PARTITION_SQL),
    (layouts.rows_per_partition, layouts.ROWS_PER_AREA_SQL),
    (layouts.bulk_history_load, layouts.HISTORY_BY_AREA_YEAR_SQL),
    (batches.case_updates_merge, batches.MERGED_CASE_UPDATES_SQL),
    (batches.incremental_insert_new_reports, batches.FIRST_VERSION_PER_REPORT_SQL),
    (batches.late_rows_partition_refresh, batches.ROWS_BY_OCCURRENCE_MONTH_SQL),
    (batches.daily_load_idempotent, batches.DAILY_RELOAD_SQL),
    (batches.monthly_backfill, batches.ROWS_BY_OCCURRENCE_MONTH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, medium_dir, job, sql):
    assert_same_rows(job(spark, medium_dir), sql, medium_dir)


def test_history_files_respect_the_cap(spark, medium_dir, tmp_path):
    from blotter import tables

    load = layouts.load_history(spark, tables.incident_reports(spark, medium_dir), str(tmp_path / "h"), rows_per_file=500)
    assert load.rows_read == load.rows_written == load.table.count()
    per_file = load.table.groupBy(__import__("pyspark.sql.functions", fromlist=["input_file_name"]).input_file_name()).count()
    assert max(r["count"] for r in per_file.collect()) <= 500
