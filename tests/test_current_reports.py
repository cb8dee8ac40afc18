"""The current report table and its derived tables: against SQL, and against plain loops where SQL would be long."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from blotter import tables
from blotter.operators.dedupe import latest_per_key
from blotter.plans import batches, current_reports
from blotter.sinks.tables import compact_table, files_by_partition, read_table, write_table
from tests.support import assert_same_rows, spark_rows

CASES = [
    (current_reports.reports_current_view, current_reports.CURRENT_VIEW_SQL),
    (current_reports.faulty_load_rollback, current_reports.ROLLED_BACK_SQL),
    (current_reports.report_changes_since, current_reports.CHANGES_SINCE_SQL),
    (current_reports.compact_report_table, current_reports.COMPACTED_SQL),
    (current_reports.monthly_crime_summary, current_reports.MONTHLY_SUMMARY_SQL),
    (current_reports.area_mo_signature, current_reports.AREA_SIGNATURE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, medium_dir, job, sql):
    assert_same_rows(job(spark, medium_dir), sql, medium_dir)


def test_state_history_matches_step_by_step(spark, small_dir):
    latest, updates = {}, defaultdict(dict)
    for row in tables.incident_reports(spark, small_dir).collect():
        if row.DR_NO not in latest or latest[row.DR_NO].loaded_at < row.loaded_at:
            latest[row.DR_NO] = row
    for row in tables.case_updates(spark, small_dir).collect():
        updates[row.DR_NO][row.update_id] = row
    expected = set()
    for number, report in latest.items():
        state, since, alive = [report.status, report.crm_cd, report.weapon_cd], None, True
        changes = sorted(updates[number].values(), key=lambda u: (u.updated_at, u.update_id))
        for moment in sorted({u.updated_at for u in changes}):
            now = [u for u in changes if u.updated_at == moment]
            new = list(state)
            for u in now:
                new = [old if value is None else value for old, value in zip(new, (u.status, u.crm_cd, u.weapon_cd))]
            removed = any(u.op == "D" for u in now)
            if removed or new != state:
                expected.add((number, *state, since, moment))
                state, since = new, moment
            if removed:
                alive = False
                break
        if alive:
            expected.add((number, *state, since, None))
    history = current_reports.report_state_history(spark, small_dir)
    assert {tuple(row) for row in history.collect()} == expected
    holding = history.where("valid_to is null").select("DR_NO", "status", "crm_cd", "weapon_cd")
    merged = batches.case_updates_merge(spark, small_dir).select("DR_NO", "status", "crm_cd", "weapon_cd")
    assert spark_rows(holding) == spark_rows(merged)


def test_numberless_records_are_quarantined(spark, workdir):
    now = dt.datetime(2024, 5, 1)
    reports = spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in zip(current_reports.REFRESHED_COLUMNS, (
        "bigint", "string", "int", "int", "string", "int", "string", "string", "int", "string", "timestamp_ntz"))))
    header = "DR_NO,reported,occurred,time_occ,AREA,area_code,crm_cd,Mocodes,vict_age,status,location"
    lines = [header, "7,01/02/2024,01/01/2024,5,Elm,1,510,,30,IC,1 ELM ST", "NA,01/02/2024,01/01/2024,5,Elm,1,510,,30,IC,2 ELM ST", "8,short"]
    lines = spark.createDataFrame([(1, i + 1, line) for i, line in enumerate(lines)], "file_id bigint, line_no int, line string")
    files = spark.createDataFrame([(1, "a.csv", now, ",", 1, 3)],
                                  "file_id bigint, file_name string, received_at timestamp_ntz, delimiter string, header_version int, declared_rows int")
    updates = spark.createDataFrame([(1, 7, "U", "AA", None, 3, now, now)],
                                    "update_id bigint, DR_NO bigint, op string, status string, crm_cd int, weapon_cd int, updated_at timestamp_ntz, received_at timestamp_ntz")
    done = current_reports.refresh_reports(spark, reports, lines, files, updates, workdir)
    assert [tuple(r) for r in read_table(spark, done.reports).select("DR_NO", "status", "weapon_cd").collect()] == [(7, "AA", 3)]
    reasons = {r.line_no: r.reason for r in read_table(spark, done.quarantine).collect()}
    assert reasons == {3: current_reports.REASON_NO_NUMBER, 4: "field_count"}


def test_compaction_makes_the_fewest_files_and_keeps_readers_whole(spark, workdir):
    rows = spark.range(1000).select("id", F.when(F.col("id") < 900, "hot").alias("part"))
    for _ in range(3):
        write_table(rows.repartition(4), workdir, mode="append", partition_by=["part"])
    reader, expected = read_table(spark, workdir), spark_rows(rows.union(rows).union(rows))
    assert compact_table(spark, workdir, rows_per_file=300)
    assert spark_rows(reader) == expected == spark_rows(read_table(spark, workdir))
    sizes = sorted((r["part"] or "", r["_rows"]) for r in files_by_partition(spark, workdir).collect())
    assert sizes == [("", 300)] + [("hot", 300)] * 9
    assert not compact_table(spark, workdir, rows_per_file=300)
    write_table(rows, workdir)
    assert spark_rows(read_table(spark, workdir)) == spark_rows(rows)


def test_rollback_restores_sound_versions_once(spark, workdir):
    day = lambda month: dt.datetime(2024, month, 1)
    rows = [(1, "A", day(1)), (1, "B", day(8)), (2, "C", day(8)), (3, "D", day(2)), (4, "E", day(3)), (4, "F", day(8)), (4, "G", day(9))]
    reports = spark.createDataFrame([(n, area, None, "IC", 1, None, at) for n, area, at in rows], "DR_NO long, AREA string, Mocodes string, status string, crm_cd int, weapon_cd int, loaded_at timestamp_ntz")
    updates = spark.createDataFrame([(1, 1, "U", "AA", None, None, day(4), day(4))], "update_id long, DR_NO long, op string, status string, crm_cd int, weapon_cd int, updated_at timestamp_ntz, received_at timestamp_ntz")
    table, period = f"{workdir}/reports", ("2024-08-01", "2024-09-01")
    write_table(current_reports.merged_reports(latest_per_key(reports, ["DR_NO"], "loaded_at"), updates).select(*reports.columns), table)
    assert current_reports.roll_back_loads(spark, table, reports, updates, *period)
    expected = [(1, "A", "AA"), (3, "D", "IC"), (4, "G", "IC")]
    assert sorted((r["DR_NO"], r["AREA"], r["status"]) for r in read_table(spark, table).collect()) == expected
    assert not current_reports.roll_back_loads(spark, table, reports, updates, *period)
