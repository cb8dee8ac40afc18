"""How the columns of the report table change from one load month to the next."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter import tables


def _as_text(column: str, kind: str) -> Column:
    value = F.col(f"`{column}`")
    if kind in ("double", "float"):
        value = value + F.lit(0.0).cast(kind)  # -0.0 becomes 0.0
    return value.cast("string")


def column_profile(rows: DataFrame, period: Column, name: Callable[[Column], Column] = lambda month: month) -> DataFrame:
    """One row for each ``load_month``, as ``name`` calls the ``period``, and column of ``rows``.

    ``n_blank`` counts text without anything but white space (null for other types),
    ``n_distinct`` the different values, ``n_top`` the rows with the most frequent one and
    ``n_unseen`` those with a value that no earlier month has; nulls are no values.
    Equal values are counted together first, so that no column's rows meet in one task.
    Tasks hold all different values meanwhile, so each has its column's number and its period, not their names.
    """
    kinds = dict(rows.dtypes)
    cells = [F.struct(F.lit(nth).alias("nth"), _as_text(c, kind).alias("value")) for nth, (c, kind) in enumerate(kinds.items())]
    counts = rows.select(period.alias("load_month"), F.inline(F.array(*cells))).groupBy("load_month", "nth", "value").agg(F.count(F.lit(1)).alias("n"))
    first = F.min("load_month").over(Window.partitionBy("value", "nth"))
    known, n = F.col("value").isNotNull(), F.col("n")
    is_text = F.col("nth").isin([nth for nth, kind in enumerate(kinds.values()) if kind == "string"])
    total = lambda condition: F.coalesce(F.sum(F.when(condition, n)), F.lit(0))
    return (
        counts.withColumn("load_month", name(F.col("load_month")))
        .withColumn("first", first)
        .groupBy("load_month", "nth")
        .agg(
            F.array(*map(F.lit, kinds))[F.col("nth")].alias("column_name"),
            F.sum(n).alias("n_rows"),
            total(~known).alias("n_null"),
            F.when(is_text, total(is_text & F.col("value").rlike(r"^\s*$"))).alias("n_blank"),
            F.count("value").alias("n_distinct"),
            F.coalesce(F.max(F.when(known, n)), F.lit(0)).alias("n_top"),
            total(known & (F.col("first") == F.col("load_month"))).alias("n_unseen"),
        )
        .drop("nth")
    )


def load_drift_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every column of the report table by load month, so that a load that broke or emptied one stands out."""
    return column_profile(tables.incident_reports(spark, tables_dir), F.trunc("loaded_at", "month"), lambda month: F.date_format(month, "yyyy-MM"))


#: DuckDB SQL stating what the job above returns (input tables as views).
LOAD_DRIFT_SQL = r"""
WITH cells AS (
  UNPIVOT (SELECT strftime(loaded_at, '%Y-%m') AS load_month, COLUMNS(*)::VARCHAR FROM incident_reports)
  ON COLUMNS(* EXCLUDE load_month) INTO NAME column_name VALUE value
),
months AS (SELECT strftime(loaded_at, '%Y-%m') AS load_month, count(*) AS n_rows FROM incident_reports GROUP BY 1),
names AS (SELECT column_name, data_type = 'VARCHAR' AS is_text FROM duckdb_columns() WHERE table_name = 'incident_reports'),
counts AS (SELECT load_month, column_name, value, count(*) AS n FROM cells GROUP BY ALL),
seen AS (SELECT *, min(load_month) OVER (PARTITION BY column_name, value) = load_month AS is_new FROM counts)
SELECT m.load_month, c.column_name, m.n_rows, m.n_rows - coalesce(sum(n), 0)::BIGINT AS n_null,
       CASE WHEN c.is_text THEN coalesce(sum(n) FILTER (regexp_full_match(value, '\s*')), 0)::BIGINT END AS n_blank,
       count(value) AS n_distinct, coalesce(max(n), 0) AS n_top, coalesce(sum(n) FILTER (is_new), 0)::BIGINT AS n_unseen
FROM months m CROSS JOIN names c LEFT JOIN seen s ON s.load_month = m.load_month AND s.column_name = c.column_name
GROUP BY m.load_month, c.column_name, m.n_rows, c.is_text
"""
