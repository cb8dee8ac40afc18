"""The current report table and the tables that readers get from it.

A current report is the latest loaded version of a report number with its
case updates merged; removed reports are gone. Every job writes its table
with ``write_table``, which switches to the new rows at once, so a stopped
run leaves the previous table readable, and returns it read back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter import storage, tables
from blotter.operators.dedupe import latest_per_key
from blotter.operators.merge import CHANGE, DELETE, UPDATABLE_FIELDS, apply_updates, as_current
from blotter.plans.batches import MERGED_CASE_UPDATES_SQL
from blotter.plans.feed_load import stage_records
from blotter.plans.layouts import occurrence_month
from blotter.sinks.tables import compact_table, files_by_partition, read_table, write_table
from blotter.sources.feed import ParsedFeed, parse_feed

REFRESHED_COLUMNS = ("DR_NO", "AREA", "area_code", "crm_cd", "Mocodes", "vict_age", "status", "location", "weapon_cd",
                     "source_file", "loaded_at")
PUBLISHED_COLUMNS = ("DR_NO", "AREA", "Mocodes", "status", "crm_cd", "weapon_cd")
# What the last publication held: rows loaded and updates received before this time.
LAST_PUBLISHED = "2024-07-01 00:00:00"
REASON_NO_NUMBER = "report_number_missing"
# A load period whose rows turned out to be faulty: from the first moment to just before the second.
FAULTY_LOADS = ("2024-07-01 00:00:00", "2025-01-01 00:00:00")


def merged_reports(latest: DataFrame, updates: DataFrame) -> DataFrame:
    """``latest`` (one row for each ``DR_NO``) with case updates merged, without removed reports.

    Adds ``last_updated_at``, and ``loaded_status`` and ``loaded_crm_cd``, the values before the merge.
    """
    start = latest.withColumns({"loaded_status": F.col("status"), "loaded_crm_cd": F.col("crm_cd")})
    keep = [c for c in start.columns if c not in ("DR_NO", *UPDATABLE_FIELDS)]
    merged = apply_updates(as_current(start, keep=keep), updates).where(~F.col("deleted"))
    return merged.select("DR_NO", *UPDATABLE_FIELDS, *keep, F.col("last_v.updated_at").alias("last_updated_at"))


def current_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = latest_per_key(tables.incident_reports(spark, tables_dir), ["DR_NO"], "loaded_at")
    return merged_reports(latest, tables.case_updates(spark, tables_dir))


def _written(spark: SparkSession, rows: DataFrame, label: str) -> DataFrame:
    out = storage.scratch_dir(spark, label)
    write_table(rows, out)
    return read_table(spark, out)


def reports_current_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current reports with all columns, and the area's canonical name beside the typed one.

    A description follows its code: ``crm_cd_desc`` is looked up again where an
    update changed the crime code, and ``status_desc`` is null where one changed the status.
    """
    areas = tables.read_input(spark, tables_dir, "areas").select("area_code", "area_name")
    codes = tables.read_input(spark, tables_dir, "crime_codes").select("crm_cd", F.col("crm_cd_desc").alias("new_desc"))
    rows = current_reports(spark, tables_dir).join(areas, "area_code", "left").join(codes, "crm_cd", "left")
    same_crime = F.col("crm_cd").eqNullSafe(F.col("loaded_crm_cd"))
    same_status = F.col("status").eqNullSafe(F.col("loaded_status"))
    rows = rows.withColumns({
        "crm_cd_desc": F.when(same_crime, F.col("crm_cd_desc")).otherwise(F.col("new_desc")),
        "status_desc": F.when(same_status, F.col("status_desc")),
    })
    columns = tables.incident_reports(spark, tables_dir).columns
    columns.insert(columns.index("AREA") + 1, "area_name")
    return _written(spark, rows.select(*columns, "last_updated_at"), "current-view")


def roll_back_loads(spark: SparkSession, table: str, reports: DataFrame, updates: DataFrame, since: str, until: str) -> bool:
    """Take the versions loaded from ``since`` to before ``until`` out of the current report ``table``.

    Their reports return to the newest other version in ``reports``, with their case
    updates merged again; those without one are dropped. Only these reports are built anew.
    The table switches to its new rows at once, so a stopped rollback leaves the old ones.
    Returns whether there was anything to take out.
    """
    faulty = (F.col("loaded_at") >= F.lit(since).cast("timestamp_ntz")) & (F.col("loaded_at") < F.lit(until).cast("timestamp_ntz"))
    current = read_table(spark, table)
    hit = current.where(faulty).select("DR_NO")
    if hit.isEmpty():
        return False
    sound = latest_per_key(reports.where(~faulty).join(hit, "DR_NO", "left_semi"), ["DR_NO"], "loaded_at")
    restored = merged_reports(sound, updates.join(hit, "DR_NO", "left_semi")).select(*current.columns)
    write_table(current.where(~faulty).unionByName(restored), table, mode="overwrite")
    return True


def faulty_load_rollback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current report table after the rows of a faulty load period were taken back out of it."""
    table = storage.scratch_dir(spark, "rolled-back")
    write_table(current_reports(spark, tables_dir).select(*PUBLISHED_COLUMNS, "loaded_at"), table)
    roll_back_loads(spark, table, tables.incident_reports(spark, tables_dir), tables.case_updates(spark, tables_dir), *FAULTY_LOADS)
    return read_table(spark, table)


@dataclass(frozen=True)
class NightlyTables:
    reports: str
    quarantine: str


def refresh_reports(spark: SparkSession, reports: DataFrame, lines: DataFrame, files: DataFrame, updates: DataFrame, out: str) -> NightlyTables:
    """Bring delivered files and case updates into the current report table below ``out``.

    A delivered record is a version of its report, loaded when its file arrived.
    At equal times it beats a row of ``reports``, then the greater file id and
    line number win. Malformed records and those without a report number go to
    the quarantine table with their file, line and reason.
    """
    parsed = parse_feed(lines, files)
    staging = storage.scratch_dir(spark, "nightly-records")
    staged = ParsedFeed(parsed.cleaned, parsed.header_table, stage_records(parsed, staging))
    numberless = staged.records.where(F.col("reason").isNull() & F.col("DR_NO").isNull())
    numberless = numberless.select("file_id", "line_no", "n_fields", F.lit(REASON_NO_NUMBER).alias("reason"), "raw")
    write_table(staged.quarantine.unionByName(numberless), f"{out}/quarantine")

    def version(delivered: bool, file_id, line_no):
        return F.struct("loaded_at", F.lit(delivered).alias("delivered"), file_id.cast("bigint").alias("file_id"), line_no.cast("int").alias("line_no"))

    arrivals = files.select("file_id", F.col("file_name").alias("source_file"), F.col("received_at").alias("loaded_at"))
    delivered = staged.good.where(F.col("DR_NO").isNotNull()).join(arrivals, "file_id")
    delivered = delivered.select(*REFRESHED_COLUMNS, version(True, F.col("file_id"), F.col("line_no")).alias("version"))
    loaded = reports.select(*REFRESHED_COLUMNS, version(False, F.lit(None), F.lit(None)).alias("version"))
    latest = latest_per_key(loaded.unionByName(delivered), ["DR_NO"], "version")
    write_table(merged_reports(latest, updates).select(*REFRESHED_COLUMNS), f"{out}/reports")
    storage.remove_own(spark, staging)
    return NightlyTables(f"{out}/reports", f"{out}/quarantine")


def nightly_report_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nightly job over all deliveries and updates; returns the current report table."""
    done = refresh_reports(
        spark, tables.incident_reports(spark, tables_dir), tables.feed_lines(spark, tables_dir),
        tables.delivered_files(spark, tables_dir), tables.case_updates(spark, tables_dir), storage.scratch_dir(spark, "nightly"),
    )
    return read_table(spark, done.reports)


def changed_rows(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """What turns ``old`` into ``new``: per differing ``key``, the ``change`` (insert, update, delete) and the new values."""
    fields = [c for c in new.columns if c != key]
    was, now = old.select(key, F.struct(*fields).alias("was")), new.select(key, F.struct(*fields).alias("now"))
    change = F.when(F.col("was").isNull(), "insert").when(F.col("now").isNull(), "delete").otherwise("update")
    differing = was.join(now, key, "full").where(~F.col("was").eqNullSafe(F.col("now")))
    return differing.select(key, change.alias("change"), "now.*")


def report_changes_since(spark: SparkSession, tables_dir: str, published: str = LAST_PUBLISHED) -> DataFrame:
    """What changed in the published report table since it was built from what had arrived before ``published``."""
    reports = tables.incident_reports(spark, tables_dir).select(*PUBLISHED_COLUMNS, "loaded_at")
    updates = tables.case_updates(spark, tables_dir)
    until = F.lit(published).cast("timestamp_ntz")

    def table(rows: DataFrame, changes: DataFrame) -> DataFrame:
        return merged_reports(latest_per_key(rows, ["DR_NO"], "loaded_at"), changes).select(*PUBLISHED_COLUMNS)

    old = table(reports.where(F.col("loaded_at") < until), updates.where(F.col("received_at") < until))
    return _written(spark, changed_rows(old, table(reports, updates), "DR_NO"), "changes")


def state_history(latest: DataFrame, updates: DataFrame) -> DataFrame:
    """Every state (``UPDATABLE_FIELDS``) of each report in ``latest``, from ``valid_from`` until ``valid_to``.

    The first state has no start, one that still holds has no end. Updates of
    one moment count as one step, and those after a removal not at all. Steps
    are aggregated first; only a report's distinct moments are then sorted.
    """
    def latest_set(name: str):
        return F.max_by(name, F.when((F.col("op") == CHANGE) & F.col(name).isNotNull(), F.col("update_id"))).alias(name)

    steps = updates.groupBy("DR_NO", F.col("updated_at").alias("valid_from")).agg(
        *[latest_set(name) for name in UPDATABLE_FIELDS], F.max(F.col("op") == DELETE).alias("gone"), F.lit(False).alias("known")
    )
    start = latest.select("DR_NO", F.lit(None).cast("timestamp_ntz").alias("valid_from"), *UPDATABLE_FIELDS,
                          F.lit(False).alias("gone"), F.lit(True).alias("known"))
    by_time = Window.partitionBy("DR_NO").orderBy(F.col("valid_from").asc_nulls_first())
    so_far = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = start.unionByName(steps).select(
        "DR_NO", "valid_from", *[F.last(name, ignorenulls=True).over(so_far).alias(name) for name in UPDATABLE_FIELDS],
        F.max("gone").over(so_far).alias("gone"), F.max("known").over(so_far).alias("known"),
    ).where("known")
    state = F.struct(*UPDATABLE_FIELDS, "gone")
    changed = states.withColumn("new", ~state.eqNullSafe(F.lag(state).over(by_time))).where("new")
    spans = changed.withColumn("valid_to", F.lead("valid_from").over(by_time)).where(~F.col("gone"))
    return spans.select("DR_NO", *UPDATABLE_FIELDS, "valid_from", "valid_to")


def report_state_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status, crime code and weapon code of every report over time."""
    reports = tables.incident_reports(spark, tables_dir).select("DR_NO", *UPDATABLE_FIELDS, "loaded_at")
    history = state_history(latest_per_key(reports, ["DR_NO"], "loaded_at"), tables.case_updates(spark, tables_dir))
    return _written(spark, history, "state-history")


def compact_report_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report table appended month by month, then compacted: rows, reports and files of each area."""
    out, source = storage.scratch_dir(spark, "appended"), storage.scratch_dir(spark, "by-load-month")
    month = F.date_format("loaded_at", "yyyy-MM").alias("load_month")
    rows = tables.incident_reports(spark, tables_dir).select("DR_NO", "AREA", "Mocodes", "area_code", month)
    write_table(rows, source, partition_by=["load_month"], rebalance=True)
    by_month = read_table(spark, source)
    for (value,) in by_month.select("load_month").distinct().orderBy("load_month").collect():
        write_table(by_month.where(F.col("load_month") == value).drop("load_month"), out, mode="append", partition_by=["area_code"])

    def files(name: str) -> DataFrame:
        return files_by_partition(spark, out).groupBy("area_code").agg(F.count(F.lit(1)).alias(name))

    before = _written(spark, files("files_before"), "files-before")
    compact_table(spark, out)
    counts = read_table(spark, out).groupBy("area_code").agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("DR_NO").alias("n_reports"))
    return counts.join(before, "area_code").join(files("files_after"), "area_code")


def monthly_crime_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current reports by area, month of occurrence and crime category, beside the same month a year earlier."""
    categories = tables.read_input(spark, tables_dir, "crime_codes").select("crm_cd", "category")
    areas = tables.read_input(spark, tables_dir, "areas").select("area_code", "area_name", "bureau")
    reports = current_reports(spark, tables_dir).select("area_code", occurrence_month().alias("occ_month"), "crm_cd")
    counts = reports.join(categories, "crm_cd", "left").groupBy("area_code", "occ_month", "category").agg(F.count(F.lit(1)).alias("n"))
    counts = _written(spark, counts, "monthly-counts")
    year_later = F.concat((F.substring("occ_month", 1, 4).cast("int") + 1).cast("string"), F.substring("occ_month", 5, 3))
    none = F.lit(0).cast("bigint")
    both = F.array(
        F.struct(F.col("occ_month"), F.col("n").alias("n_reports"), none.alias("n_year_ago")),
        F.struct(year_later.alias("occ_month"), none.alias("n_reports"), F.col("n").alias("n_year_ago")),
    )
    rows = counts.select("area_code", "category", F.inline(both)).groupBy("area_code", "occ_month", "category")
    rows = rows.agg(F.sum("n_reports").alias("n_reports"), F.sum("n_year_ago").alias("n_year_ago"))
    rows = rows.where(F.col("occ_month") <= counts.agg(F.max("occ_month")).scalar()).join(areas, "area_code", "left")
    columns = ("area_code", "area_name", "bureau", "occ_month", "category", "n_reports", "n_year_ago")
    return _written(spark, rows.select(*columns), "monthly-summary")


def area_mo_signature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much more often an area's reports carry a modus-operandi code than those of all areas.

    Codes are trimmed and filled with zeros to four digits, and count once for each report's latest version.
    """
    reports = tables.incident_reports(spark, tables_dir).select("DR_NO", "area_code", "Mocodes", "loaded_at")
    given = F.filter(F.transform(F.split(F.coalesce("Mocodes", F.lit("")), ","), lambda code: F.trim(code)), lambda code: code != "")
    codes = F.array_distinct(F.transform(given, lambda code: F.when(F.length(code) < 4, F.lpad(code, 4, "0")).otherwise(code)))
    # The empty code stands for every report, so that one aggregation counts them too.
    coded = latest_per_key(reports, ["DR_NO"], "loaded_at").select("area_code", F.explode(F.array_append(codes, "")).alias("mo_code"))
    counts = _written(spark, coded.groupBy("area_code", "mo_code").agg(F.count(F.lit(1)).alias("n_reports")), "mo-code-counts")
    in_area = counts.where("mo_code = ''").select("area_code", F.col("n_reports").alias("in_area"))
    with_code = counts.groupBy("mo_code").agg(F.sum("n_reports").alias("with_code"))
    total = in_area.agg(F.sum("in_area")).scalar()
    names = tables.read_input(spark, tables_dir, "mo_codes").select("mo_code", "description")
    rows = counts.where("mo_code <> ''").join(in_area, "area_code").join(with_code, "mo_code").join(names, "mo_code", "left")
    rows = rows.withColumns({"area_share": F.col("n_reports") / F.col("in_area"), "all_share": F.col("with_code") / total})
    return rows.select("area_code", "mo_code", "description", "n_reports", "area_share", "all_share", (F.col("area_share") / F.col("all_share")).alias("lift"))


# DuckDB SQL stating what the jobs above return (input tables as views).
_LATEST = """(SELECT DISTINCT r.* FROM incident_reports r
  JOIN (SELECT DR_NO, max(loaded_at) AS loaded_at FROM incident_reports GROUP BY DR_NO) l USING (DR_NO, loaded_at))"""
CURRENT_VIEW_SQL = f"""
WITH m AS ({MERGED_CASE_UPDATES_SQL})
SELECT r.DR_NO, r.date_rptd, r.date_occ, r.time_occ, r.area_code, r.AREA, a.area_name,
       r.* EXCLUDE (DR_NO, date_rptd, date_occ, time_occ, area_code, AREA) REPLACE (
         m.status AS status, m.crm_cd AS crm_cd, m.weapon_cd AS weapon_cd,
         CASE WHEN m.crm_cd IS DISTINCT FROM r.crm_cd THEN c.crm_cd_desc ELSE r.crm_cd_desc END AS crm_cd_desc,
         CASE WHEN m.status IS DISTINCT FROM r.status THEN NULL ELSE r.status_desc END AS status_desc),
       m.last_updated_at
FROM {_LATEST} r JOIN m USING (DR_NO) LEFT JOIN areas a USING (area_code) LEFT JOIN crime_codes c ON c.crm_cd = m.crm_cd
"""
_PUBLISHED = f"""
SELECT DR_NO, r.AREA, r.Mocodes, m.status, m.crm_cd, m.weapon_cd
FROM {_LATEST} r JOIN ({MERGED_CASE_UPDATES_SQL}) m USING (DR_NO)"""
ROLLED_BACK_SQL = f"""
WITH sound AS (SELECT * FROM all_reports WHERE loaded_at < '{FAULTY_LOADS[0]}' OR loaded_at >= '{FAULTY_LOADS[1]}')
{_PUBLISHED.replace("m.weapon_cd", "m.weapon_cd, r.loaded_at")}""".replace("incident_reports", "sound").replace("all_reports", "incident_reports")
_PUBLISHED_BEFORE = _PUBLISHED.replace("incident_reports", "old_reports").replace("case_updates", "old_updates")
CHANGES_SINCE_SQL = f"""
WITH old_reports AS (SELECT * FROM incident_reports WHERE loaded_at < '{LAST_PUBLISHED}'),
old_updates AS (SELECT * FROM case_updates WHERE received_at < '{LAST_PUBLISHED}'),
old AS ({_PUBLISHED_BEFORE}), new AS ({_PUBLISHED}),
differing AS (SELECT DR_NO FROM ((FROM old EXCEPT FROM new) UNION (FROM new EXCEPT FROM old)))
SELECT DISTINCT d.DR_NO, CASE WHEN o.DR_NO IS NULL THEN 'insert' WHEN n.DR_NO IS NULL THEN 'delete' ELSE 'update' END AS change,
       n.AREA, n.Mocodes, n.status, n.crm_cd, n.weapon_cd
FROM differing d LEFT JOIN old o ON o.DR_NO = d.DR_NO LEFT JOIN new n ON n.DR_NO = d.DR_NO
"""
COMPACTED_SQL = """
SELECT area_code, count(*) AS n_rows, count(DISTINCT DR_NO) AS n_reports,
       count(DISTINCT strftime(loaded_at, '%Y-%m')) AS files_before, CAST(ceil(count(*) / 1000000) AS BIGINT) AS files_after
FROM incident_reports GROUP BY area_code
"""
MONTHLY_SUMMARY_SQL = f"""
WITH r AS (
  SELECT r.area_code, substr(r.date_occ, 7, 4) || '-' || substr(r.date_occ, 1, 2) AS occ_month, c.category
  FROM {_LATEST} r JOIN ({MERGED_CASE_UPDATES_SQL}) m USING (DR_NO) LEFT JOIN crime_codes c ON c.crm_cd = m.crm_cd
),
n AS (SELECT area_code, occ_month, category, count(*) AS n FROM r GROUP BY ALL),
cells AS (
  SELECT area_code, occ_month, category FROM n
  UNION SELECT area_code, strftime(strptime(occ_month, '%Y-%m') + INTERVAL 1 YEAR, '%Y-%m'), category FROM n
)
SELECT k.area_code, a.area_name, a.bureau, k.occ_month, k.category, coalesce(x.n, 0) AS n_reports, coalesce(y.n, 0) AS n_year_ago
FROM cells k LEFT JOIN areas a ON a.area_code = k.area_code
LEFT JOIN n x ON x.area_code = k.area_code AND x.occ_month = k.occ_month AND x.category IS NOT DISTINCT FROM k.category
LEFT JOIN n y ON y.area_code = k.area_code AND y.category IS NOT DISTINCT FROM k.category
  AND y.occ_month = strftime(strptime(k.occ_month, '%Y-%m') - INTERVAL 1 YEAR, '%Y-%m')
WHERE k.occ_month <= (SELECT max(occ_month) FROM r)
"""
AREA_SIGNATURE_SQL = f"""
WITH r AS {_LATEST},
pieces AS (SELECT DR_NO, area_code, trim(unnest(string_split(Mocodes, ','))) AS code FROM r),
codes AS (
  SELECT DISTINCT DR_NO, area_code, CASE WHEN length(code) < 4 THEN lpad(code, 4, '0') ELSE code END AS mo_code
  FROM pieces WHERE code <> ''
),
n AS (SELECT area_code, mo_code, count(*) AS n_reports FROM codes GROUP BY ALL),
shares AS (
  SELECT *, n_reports / (SELECT count(*) FROM r WHERE r.area_code = n.area_code) AS area_share,
         (SELECT count(*) FROM codes c WHERE c.mo_code = n.mo_code) / (SELECT count(*) FROM r) AS all_share
  FROM n
)
SELECT s.area_code, s.mo_code, m.description, s.n_reports, s.area_share, s.all_share, s.area_share / s.all_share AS lift
FROM shares s LEFT JOIN mo_codes m ON m.mo_code = s.mo_code
"""
