"""Jobs over the whole report table that need no staging.

Each takes the folder holding the input tables and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter import storage, tables
from blotter.functions.requests import resolve_locations, resolve_settings
from blotter.functions.validation import split_valid
from blotter.operators.approx import rows_and_distinct
from blotter.operators.dedupe import distinct_rows, latest_per_key
from blotter.operators.projection import REPORT_COLUMNS, project
from blotter.sinks.tables import read_table

# A caller's column list, matched case-insensitively and returned in the caller's spelling.
CUSTOM_COLUMNS = ("dr_no", "area", "MOCODES", "Crm_Cd")
# Base folder for local runs that give none.
DEFAULT_WORKDIR = "/srv/default"


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DR_NO, AREA, Mocodes of every report row."""
    return project(tables.incident_reports(spark, tables_dir), REPORT_COLUMNS)


def project_custom_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A caller-given column list, matched ignoring case, named as the caller spelled it."""
    return project(tables.incident_reports(spark, tables_dir), CUSTOM_COLUMNS)


def report_dedupe_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows with exact re-sends removed."""
    return distinct_rows(tables.incident_reports(spark, tables_dir))


def report_latest_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest loaded version of each report number."""
    return latest_per_key(tables.incident_reports(spark, tables_dir), ["DR_NO"], "loaded_at")


def approx_distinct_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact rows and approximate distinct report numbers of the whole table."""
    return rows_and_distinct(tables.incident_reports(spark, tables_dir))


def approx_distinct_reports_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact rows and approximate distinct report numbers per area code."""
    return rows_and_distinct(tables.incident_reports(spark, tables_dir), by=["area_code"])


def projected_columns_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three kept columns checked before writing: valid rows go to the table, the rest to quarantine.

    Returns both, read back: every input row once, with ``valid`` and the failing ``reason``.
    """
    out = storage.scratch_dir(spark, "validated")
    rows = project(tables.incident_reports(spark, tables_dir), REPORT_COLUMNS)
    split_valid(rows, f"{out}/reports", f"{out}/quarantine")
    good = read_table(spark, f"{out}/reports").select(
        *REPORT_COLUMNS, F.lit(True).alias("valid"), F.lit(None).cast("string").alias("reason")
    )
    bad = read_table(spark, f"{out}/quarantine").select(*REPORT_COLUMNS, F.lit(False).alias("valid"), "reason")
    return good.unionByName(bad)


def resolve_load_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each requested run's remote flag, input and output locations, or its error."""
    return resolve_locations(tables.load_requests(spark, tables_dir), DEFAULT_WORKDIR)


def resolve_write_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each requested run's normalised mode, partition columns and options, or its error."""
    return resolve_settings(tables.load_requests(spark, tables_dir))


def mocodes_code_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each modus-operandi code appears in Mocodes, and whether the code table knows it.

    Codes are split on commas, trimmed and zero-padded to four digits when
    they are all digits; empty pieces (a trailing comma) are skipped and
    repeats within one list count each time. The stored Mocodes text is not
    changed: this is a quality report before a load. The code table has a
    fixed size, so it is broadcast.
    """
    reports = tables.incident_reports(spark, tables_dir).where(F.col("Mocodes").isNotNull())
    pieces = reports.select(F.explode(F.split(F.col("Mocodes"), ",", -1)).alias("piece"))
    codes = pieces.select(F.trim("piece").alias("raw")).where(F.col("raw") != "")
    code = F.when(F.col("raw").rlike("^[0-9]{1,4}$"), F.lpad("raw", 4, "0")).otherwise(F.col("raw"))
    usage = codes.groupBy(code.alias("mo_code")).agg(F.count(F.lit(1)).alias("n_uses"))
    known = tables.read_input(spark, tables_dir, "mo_codes").select("mo_code", F.lit(True).alias("known"))
    return usage.join(F.broadcast(known), "mo_code", "left").select(
        "mo_code", "n_uses", F.coalesce(F.col("known"), F.lit(False)).alias("known")
    )


# Days after its report date beyond which a row counts as loaded late.
LATE_LOAD_DAYS = 90


def report_area_conformance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report row: whether AREA, trimmed and case-folded, is the canonical name of its area code.

    The stored AREA text is not changed; the area table has a fixed size,
    so it is broadcast.
    """
    areas = tables.read_input(spark, tables_dir, "areas").select("area_code", "area_name")
    rows = tables.incident_reports(spark, tables_dir).select("DR_NO", "loaded_at", "area_code", "AREA")
    joined = rows.join(F.broadcast(areas), "area_code", "left")
    conforms = F.coalesce(F.lower(F.trim(F.col("AREA"))) == F.lower(F.col("area_name")), F.lit(False))
    return joined.select("DR_NO", "loaded_at", "area_code", "AREA", "area_name", conforms.alias("conforms"))


def late_load_report(spark: SparkSession, tables_dir: str, days: int = LATE_LOAD_DAYS) -> DataFrame:
    """Per load month: rows loaded, and rows loaded more than ``days`` days after their report date."""
    rows = tables.incident_reports(spark, tables_dir)
    reported = F.try_to_date(F.substring("date_rptd", 1, 10), "MM/dd/yyyy")
    late = F.datediff(F.to_date("loaded_at"), reported) > F.lit(days)
    return rows.groupBy(F.date_format("loaded_at", "yyyy-MM").alias("load_month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(late, F.lit(1))).alias("n_late"),
    )


# DuckDB SQL stating what each job returns (input tables as views).

PROJECT_COLUMNS_SQL = "SELECT DR_NO, AREA, Mocodes FROM incident_reports"

PROJECT_CUSTOM_COLUMNS_SQL = (
    "SELECT DR_NO AS dr_no, AREA AS area, Mocodes AS MOCODES, crm_cd AS Crm_Cd FROM incident_reports"
)

DISTINCT_REPORT_ROWS_SQL = "SELECT DISTINCT * FROM incident_reports"

LATEST_REPORT_VERSION_SQL = """
SELECT DISTINCT r.*
FROM incident_reports r
JOIN (SELECT DR_NO, max(loaded_at) AS latest FROM incident_reports GROUP BY DR_NO) l
  ON r.DR_NO = l.DR_NO AND r.loaded_at = l.latest
"""

VALIDATED_REPORT_COLUMNS_SQL = """
SELECT DR_NO, AREA, Mocodes, reason IS NULL AS valid, reason
FROM (
  SELECT DR_NO, AREA, Mocodes,
         CASE WHEN AREA IS NULL OR trim(AREA) = '' THEN 'area_missing'
              WHEN Mocodes IS NOT NULL AND NOT regexp_full_match(Mocodes, '[0-9]{4}(,[0-9]{4})*')
                THEN 'mocodes_format'
         END AS reason
  FROM incident_reports
)
"""

RESOLVED_LOAD_LOCATIONS_SQL = """
WITH r AS (
  SELECT *, coalesce(environment, 'dev') <> 'dev' AS is_remote,
         'abfss://' || storage_container || '@' || storage_account || '.dfs.core.windows.net' AS root,
         storage_account IS NULL OR storage_container IS NULL AS storage_missing
  FROM load_requests
)
SELECT request_id, is_remote,
       CASE WHEN NOT is_remote THEN coalesce(input_path, coalesce(base_dir, '/srv/default') || '/data/input')
            WHEN storage_missing THEN NULL
            ELSE coalesce(input_path, root || '/raw/') END AS input_uri,
       CASE WHEN NOT is_remote THEN coalesce(output_path, coalesce(base_dir, '/srv/default') || '/data/output')
            WHEN storage_missing THEN NULL
            ELSE coalesce(output_path, root || '/output') END AS output_uri,
       CASE WHEN is_remote AND storage_missing THEN 'missing storage configuration' END AS error
FROM r
"""

MOCODE_USAGE_SQL = """
WITH pieces AS (
  SELECT trim(unnest(string_split(Mocodes, ','))) AS raw FROM incident_reports WHERE Mocodes IS NOT NULL
),
codes AS (
  SELECT CASE WHEN regexp_full_match(raw, '[0-9]{1,4}') THEN lpad(raw, 4, '0') ELSE raw END AS mo_code
  FROM pieces WHERE raw <> ''
)
SELECT c.mo_code, count(*) AS n_uses, bool_or(m.mo_code IS NOT NULL) AS known
FROM codes c LEFT JOIN mo_codes m ON c.mo_code = m.mo_code
GROUP BY c.mo_code
"""

AREA_CONFORMANCE_SQL = """
SELECT r.DR_NO, r.loaded_at, r.area_code, r.AREA, a.area_name,
       coalesce(lower(trim(r.AREA)) = lower(a.area_name), false) AS conforms
FROM incident_reports r LEFT JOIN areas a ON r.area_code = a.area_code
"""

LATE_LOADS_BY_MONTH_SQL = """
SELECT strftime(loaded_at, '%Y-%m') AS load_month, count(*) AS n_rows,
       count(*) FILTER (WHERE date_diff('day', CAST(strptime(substr(date_rptd, 1, 10), '%m/%d/%Y') AS DATE),
                                        CAST(loaded_at AS DATE)) > 90) AS n_late
FROM incident_reports
GROUP BY 1
"""
