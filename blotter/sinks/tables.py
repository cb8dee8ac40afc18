"""Tables addressed by path: Parquet directories with table rules, or Delta.

A plain Parquet directory lacks what a table format gives a load job, so the
writer adds it:

- **Existence by contents.** A table exists when it holds a visible data file
  or its schema record; an empty directory does not count, so an ``ignore``
  write goes ahead and an ``errorifexists`` write does not fail there.
- **Schema record.** ``_blotter_table.json`` (skipped by Spark's scans, as
  every name starting with ``_`` is) keeps the column order, the column types
  and the partition columns. Reads use it, so partition values such as
  ``"0153"`` stay strings and an empty partitioned table still has a schema.
- **Schema rules.** Appends and overwrites must fit the table: an unknown
  column or a changed type raises, and a missing column is filled with typed
  nulls. ``mergeSchema`` adds new columns; ``overwriteSchema`` lets an
  overwrite replace the schema and partitioning.
- **Failure safety.** Rows lie in a data folder under the table, which the
  schema record names. An overwrite writes its rows to a new data folder and
  then switches the record to it; only after that are the old folder's rows
  dropped. So a failure at any step leaves the old table or the new one
  whole, also if the plan reads the table it replaces. Appends rely on
  Spark's commit protocol: files become visible at job commit, so a failed
  append adds nothing. Dynamic partition overwrites rely on Spark's own
  partition staging, which swaps the touched partitions in at job commit.
  A plain Parquet directory can be read, appended to and replaced as well;
  its own files then stay where they are, unread.
- **Selective replacement.** ``replaceWhere`` keeps the old rows outside the
  predicate and adds the new rows, each of which must match it; a row that
  fails the check stops the job, before the table is touched, and raises
  ``ReplaceWhereViolation``.
- Options that a Parquet table cannot honour raise ``UnsupportedOptionError``
  rather than being ignored. So does an empty string in a partition column
  (as an error of the job): directory names would turn it into null.

``format="delta"`` hands everything to the Delta connector (which must be on
the classpath) and skips these emulations. One writer per table is assumed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter import storage
from blotter.errors import (
    ReplaceWhereViolation,
    SchemaMismatchError,
    TableExistsError,
    UnsupportedOptionError,
)
from blotter.operators.counts import RowCounter
from blotter.operators.projection import quoted

METADATA_FILE = "_blotter_table.json"

# Save modes as users type them, mapped to Spark's names.
SAVE_MODES = {
    "overwrite": "overwrite",
    "append": "append",
    "ignore": "ignore",
    "error": "errorifexists",
    "errorifexists": "errorifexists",
}

# Options that Spark's Parquet writer honours, besides those of Parquet itself (``parquet.*``).
PARQUET_OPTIONS = ("compression", "maxRecordsPerFile", "partitionOverwriteMode", "datetimeRebaseMode", "int96RebaseMode")

# Options the Parquet table writer interprets itself instead of passing to Spark.
_TABLE_RULE_OPTIONS = ("replaceWhere", "mergeSchema", "overwriteSchema")

TABLE_FORMATS = ("parquet", "delta")


@dataclass(frozen=True)
class WriteResult:
    """What one write did: rows stored, and whether it was skipped."""

    path: str
    mode: str
    rows_written: int
    skipped: bool = False


@dataclass(frozen=True)
class TableInfo:
    """The schema record of a table: columns in order, types and partitioning."""

    schema: T.StructType
    partition_by: tuple[str, ...]
    #: The data folder under the table; empty for a plain Parquet directory.
    folder: str = ""
    #: The data folder before a compaction, kept for readers that started on it until the next new folder.
    retired: str = ""

    def to_json(self) -> str:
        return json.dumps(
            {"format": "parquet", "schema": json.loads(self.schema.json()), "partition_by": list(self.partition_by),
             "folder": self.folder, "retired": self.retired}
        )

    @staticmethod
    def from_json(text: str) -> TableInfo:
        doc = json.loads(text)
        schema = T.StructType.fromJson(doc["schema"])
        return TableInfo(schema=schema, partition_by=tuple(doc.get("partition_by") or ()), folder=doc.get("folder") or "", retired=doc.get("retired") or "")


def normalize_mode(mode: str | None) -> str:
    """Spark's name for a save mode typed in any case; ``None`` means overwrite."""
    if mode is None:
        return "overwrite"
    key = str(mode).strip().lower()
    if key not in SAVE_MODES:
        raise ValueError(f"unknown save mode: {mode!r}")
    return SAVE_MODES[key]


def _pick(options: Mapping[str, str], key: str) -> str | None:
    for k, v in options.items():
        if k.lower() == key.lower():
            return v
    return None


def _truthy(value: str | None) -> bool:
    return value is not None and value.strip().lower() == "true"


def _metadata_path(path: str) -> str:
    return f"{path.rstrip('/')}/{METADATA_FILE}"


def _partition_columns_from_layout(spark: SparkSession, path: str) -> tuple[str, ...]:
    files = storage.data_files(spark, path, limit=1)
    if not files:
        return ()
    fs, jpath = storage.hadoop_path(spark, path)
    root = fs.makeQualified(jpath).toString()
    parts = storage.relative_parts(root, files[0])
    return tuple(p.split("=", 1)[0] for p in parts[:-1] if "=" in p)


def table_info(spark: SparkSession, path: str, format: str = "parquet") -> TableInfo | None:
    """The table's schema record, or ``None`` when no table exists at ``path``."""
    if format == "delta":
        if not storage.exists(spark, f"{path.rstrip('/')}/_delta_log"):
            return None
        df = spark.read.format("delta").load(path)
        return TableInfo(schema=df.schema, partition_by=())
    text = storage.read_text(spark, _metadata_path(path))
    if text is not None:
        return TableInfo.from_json(text)
    if not storage.data_files(spark, path, limit=1):
        return None
    df = spark.read.format(format).load(path)
    return TableInfo(schema=df.schema, partition_by=_partition_columns_from_layout(spark, path))


def data_folder(spark: SparkSession, path: str) -> str:
    """Where the rows of the Parquet table at ``path`` lie now."""
    info = table_info(spark, path)
    return _folder_path(path, info.folder if info else "")


def _folder_path(path: str, folder: str) -> str:
    return f"{path.rstrip('/')}/{folder}".rstrip("/")


def table_exists(spark: SparkSession, path: str, format: str = "parquet") -> bool:
    """Whether ``path`` holds a table, judged by contents rather than the directory."""
    return table_info(spark, path, format) is not None


def read_table(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """Read a table with its recorded column order, types and partition columns.

    Filters on partition columns prune directories (``PartitionFilters`` in
    the plan); other filters and the column selection reach the Parquet scan.
    """
    if format == "delta":
        return spark.read.format("delta").load(path)
    info = table_info(spark, path, format)
    if info is None:
        raise FileNotFoundError(f"no table at {path}")
    rows = _folder_path(path, info.folder)
    df = spark.read.schema(info.schema).option("basePath", rows).format(format).load(rows)
    return df.select(*[quoted(f.name) for f in info.schema.fields])


def rows_in_partitions(rows: DataFrame, touched: DataFrame, column: str) -> DataFrame:
    """The rows of a table in the partitions that ``touched`` names in ``column``, a null one too.

    The values are few, one for each directory that a run writes; as literals they
    prune the scan to those directories.
    """
    values = [r[0] for r in touched.select(column).distinct().collect()]
    named = F.col(column).isin([v for v in values if v is not None])
    return rows.where(named | F.col(column).isNull() if None in values else named)


def _same_type(a: T.DataType, b: T.DataType) -> bool:
    return a.simpleString() == b.simpleString()


def _conform(df: DataFrame, table: T.StructType, merge_schema: bool) -> tuple[DataFrame, T.StructType]:
    """Fit ``df`` to the table schema: table order and spelling, typed nulls for missing columns."""
    by_lower = {f.name.lower(): f for f in table.fields}
    incoming = {f.name.lower(): f for f in df.schema.fields}
    added: list[T.StructField] = []
    for f in df.schema.fields:
        target = by_lower.get(f.name.lower())
        if target is None:
            if not merge_schema:
                raise SchemaMismatchError(f"column {f.name!r} is not in the table schema")
            added.append(T.StructField(f.name, f.dataType, True))
        elif not _same_type(target.dataType, f.dataType):
            raise SchemaMismatchError(
                f"column {f.name!r} has type {f.dataType.simpleString()}, "
                f"the table has {target.dataType.simpleString()}"
            )
    out_fields = list(table.fields) + added
    exprs = []
    for f in out_fields:
        src = incoming.get(f.name.lower())
        if src is None:
            exprs.append(F.lit(None).cast(f.dataType).alias(f.name))
        else:
            exprs.append(quoted(src.name).alias(f.name))
    return df.select(*exprs), T.StructType(out_fields)


def _partition_only(spark: SparkSession, predicate: str, schema: T.StructType, parts: Sequence[str]) -> bool:
    """Whether ``predicate`` refers to partition columns only."""
    if not parts:
        return False
    fields = [f for f in schema.fields if f.name.lower() in {p.lower() for p in parts}]
    try:
        spark.createDataFrame([], T.StructType(fields)).where(F.expr(predicate)).schema
    except Exception:
        return False
    return True


def _check_replace_rows(df: DataFrame, predicate: str) -> DataFrame:
    """Fail the job on the first new row that does not match ``predicate`` (null counts as failing).

    The check is a filter condition rather than a column, so the optimizer
    cannot prune it; it runs inside the write job and costs no extra scan.
    """
    ok = F.coalesce(F.expr(predicate), F.lit(False))
    message = F.lit(f"REPLACE_WHERE_VIOLATION: a new row does not match {predicate}")
    return df.where(F.when(ok, F.lit(True)).otherwise(F.raise_error(message).cast("boolean")))


class _Writer:
    def __init__(self, df: DataFrame, path: str, mode: str, partition_by: Sequence[str], options: Mapping[str, str]):
        self.df = df
        self.spark = df.sparkSession
        self.path = path.rstrip("/")
        self.mode = mode
        self.partition_by = list(partition_by)
        self.options = dict(options)

    def spark_options(self) -> dict[str, str]:
        return {k: v for k, v in self.options.items() if k not in _TABLE_RULE_OPTIONS and k.lower() not in
                {o.lower() for o in _TABLE_RULE_OPTIONS}}

    def _writer(self, df: DataFrame, mode: str, parts: Sequence[str], dynamic: bool | None = None):
        w = df.write.format("parquet").mode(mode).options(**self.spark_options())
        if dynamic is not None:
            w = w.option("partitionOverwriteMode", "dynamic" if dynamic else "static")
        if parts:
            w = w.partitionBy(*parts)
        return w

    def write_to(self, folder: str, df: DataFrame, mode: str, parts: Sequence[str], dynamic: bool | None = None) -> int:
        text = [f.name for f in df.schema.fields if f.name in parts and isinstance(f.dataType, T.StringType)]
        for name in text:
            message = F.lit(f"partition column {name} holds an empty string, which a directory name cannot keep")
            df = df.where(F.when(quoted(name) == "", F.raise_error(message).cast("boolean")).otherwise(F.lit(True)))
        counter = RowCounter("rows_written")
        try:
            self._writer(counter.attach(df), mode, parts, dynamic=dynamic).save(_folder_path(self.path, folder))
        except Exception as error:
            if "REPLACE_WHERE_VIOLATION" in str(error):
                raise ReplaceWhereViolation("a new row does not match replaceWhere") from error
            raise
        counter.mark_ran()
        return counter.value

    def write_new(self, df: DataFrame, schema: T.StructType, parts: Sequence[str], old: TableInfo | None, keep_old: bool = False) -> int:
        """Write ``df`` to a new data folder, make it the table's, and then drop the rows of the old one.

        ``keep_old`` leaves that to the next call.
        """
        folder = f"_rows-{uuid.uuid4().hex[:16]}"
        try:
            rows = self.write_to(folder, df, "overwrite", parts, dynamic=False)
        except Exception:
            storage.remove_own(self.spark, _folder_path(self.path, folder))
            raise
        self.save_info(schema, parts, folder, retired=old.folder if old and keep_old else "")
        for unused in filter(None, (old.retired, "" if keep_old else old.folder) if old else ()):
            nothing = self.spark.createDataFrame([], old.schema)
            nothing.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(_folder_path(self.path, unused))
        return rows

    def save_info(self, schema: T.StructType, parts: Sequence[str], folder: str, retired: str) -> None:
        info = TableInfo(schema=schema, partition_by=tuple(parts), folder=folder, retired=retired)
        storage.mkdirs(self.spark, self.path)
        storage.replace_text(self.spark, _metadata_path(self.path), info.to_json())


def _validate_options(options: Mapping[str, Any]) -> dict[str, str]:
    opts = {str(k): ("true" if v is True else "false" if v is False else str(v)) for k, v in (options or {}).items()}
    for key in opts:
        known = {o.lower() for o in (*PARQUET_OPTIONS, *_TABLE_RULE_OPTIONS)}
        if key.lower() not in known and not key.lower().startswith("parquet."):
            raise UnsupportedOptionError(f"a Parquet table cannot honour the writer option {key!r}")
    return opts


def _check_partitions(df_cols: Sequence[str], parts: Sequence[str]) -> list[str]:
    lower = {c.lower(): c for c in df_cols}
    out = []
    for p in parts:
        if p.lower() not in lower:
            raise SchemaMismatchError(f"partition column {p!r} is not among the columns {list(df_cols)}")
        out.append(lower[p.lower()])
    return out


def _rebalanced(df: DataFrame, parts: Sequence[str], wanted: bool) -> DataFrame:
    return df.hint("rebalance", *parts) if wanted and parts else df


def write_table(
    df: DataFrame,
    path: str,
    *,
    mode: str | None = "overwrite",
    partition_by: Sequence[str] | None = None,
    options: Mapping[str, Any] | None = None,
    format: str = "parquet",
    rebalance: bool = False,
) -> WriteResult:
    """Write ``df`` as the table at ``path`` and report the rows stored.

    ``mode`` is overwrite (default), append, ignore or error/errorifexists, in
    any case. ``partition_by`` is an ordered list of columns; ``None`` or an
    empty list means none (or, on append, the table's own partitioning).
    ``options`` go to Spark's writer, except ``replaceWhere``, ``mergeSchema``
    and ``overwriteSchema``, which the Parquet table applies itself.

    ``rebalance=True`` asks adaptive execution to spread the rows of each
    partition value over tasks of even size before a partitioned write, so
    a value holding a large share of the rows is split across many tasks
    (and files) instead of landing in one, and small values share tasks.
    """
    if format not in TABLE_FORMATS:
        raise ValueError(f"unknown table format {format!r}; choose one of {TABLE_FORMATS}")
    spark_mode = normalize_mode(mode)
    parts = list(partition_by or [])
    if format == "delta":
        return _write_delta(df, path, spark_mode, parts, options or {})

    opts = _validate_options(options or {})
    replace_where = _pick(opts, "replaceWhere")
    merge_schema = _truthy(_pick(opts, "mergeSchema"))
    overwrite_schema = _truthy(_pick(opts, "overwriteSchema"))
    dynamic = (_pick(opts, "partitionOverwriteMode") or "static").strip().lower() == "dynamic"
    if replace_where is not None and spark_mode != "overwrite":
        raise ValueError("replaceWhere needs overwrite mode")

    spark = df.sparkSession
    writer = _Writer(df, path, spark_mode, parts, opts)
    existing = table_info(spark, path)

    if replace_where is not None:
        df = _check_replace_rows(df, replace_where)

    if existing is None:
        parts = _check_partitions(df.columns, parts)
        rows = writer.write_new(_rebalanced(df, parts, rebalance), df.schema, parts, None)
        return WriteResult(path, spark_mode, rows)

    if spark_mode == "ignore":
        return WriteResult(path, spark_mode, 0, skipped=True)
    if spark_mode == "errorifexists":
        raise TableExistsError(f"a table already exists at {path}")

    if spark_mode == "overwrite" and overwrite_schema:
        parts = _check_partitions(df.columns, parts)
        schema = df.schema
    else:
        if parts and [p.lower() for p in parts] != [p.lower() for p in existing.partition_by]:
            raise SchemaMismatchError(
                f"partitioning {parts} differs from the table's {list(existing.partition_by)}"
            )
        parts = list(existing.partition_by)
        df, schema = _conform(df, existing.schema, merge_schema)

    df = _rebalanced(df, parts, rebalance)
    if spark_mode == "append":
        rows = writer.write_to(existing.folder, df, "append", parts)
        if schema != existing.schema:
            writer.save_info(schema, parts, existing.folder, existing.retired)
        return WriteResult(path, spark_mode, rows)

    if replace_where is not None and _partition_only(spark, replace_where, schema, parts):
        # A predicate on partition columns selects whole partitions. When every
        # existing partition it selects receives new rows, replacing those
        # partitions (dynamic overwrite) is the whole replacement: no other
        # partition is read or rewritten.
        selected = read_table(spark, path).where(F.expr(replace_where)).select(*parts).distinct()
        incoming = df.select(*parts).distinct()
        condition = [selected[p].eqNullSafe(incoming[p]) for p in parts]
        if selected.join(incoming, condition, "left_anti").limit(1).count() == 0:
            rows = writer.write_to(existing.folder, df, "overwrite", parts, dynamic=True)
            if schema != existing.schema:
                writer.save_info(schema, parts, existing.folder, existing.retired)
            return WriteResult(path, spark_mode, rows)

    if replace_where is not None:
        kept = read_table(spark, path).where(~F.coalesce(F.expr(replace_where), F.lit(False)))
        kept, _ = _conform(kept, schema, merge_schema=False)
        counter = RowCounter("rows_replacing")
        combined = kept.unionByName(counter.attach(df))
        writer.write_new(combined, schema, parts, existing)
        counter.mark_ran()
        return WriteResult(path, spark_mode, counter.value)

    if dynamic and parts:
        # Spark's dynamic partition overwrite already writes into a staging
        # folder of its own and swaps the touched partitions in at job commit,
        # so a failed job or a plan reading those partitions is safe as is.
        rows = writer.write_to(existing.folder, df, "overwrite", parts, dynamic=True)
        if schema != existing.schema:
            writer.save_info(schema, parts, existing.folder, existing.retired)
    else:
        rows = writer.write_new(df, schema, parts, existing)
    return WriteResult(path, spark_mode, rows)


def replace_each_partition(
    df: DataFrame,
    path: str,
    column: str,
    values: Sequence[int],
    *,
    columns: Callable[[int], Sequence[str]] | None = None,
    replaced: Callable[[int], None] = lambda value: None,
) -> None:
    """Load the rows of ``df`` into a Parquet table partitioned by the whole numbers of ``column``, one value at a time.

    One job writes all rows to a folder beside the table's. Then the partition of each
    of ``values`` is moved into the table, in their order, and ``replaced`` is called with
    it. So many values cost one job, and a stop leaves whole partitions. A partition
    that the table holds already is overwritten by a job of its own. ``columns`` tells
    which columns a value brings; the table's schema widens with the first that adds one.
    """
    if not values:
        return
    spark = df.sparkSession
    brought = columns or (lambda value: df.columns)
    if not table_exists(spark, path):
        write_table(df.select(*[quoted(c) for c in brought(values[0])]).where(F.lit(False)), path, partition_by=[column])
    info = table_info(spark, path)
    if info.partition_by != (column,):
        raise SchemaMismatchError(f"the table is partitioned by {list(info.partition_by)}, not by {column!r}")
    df, widest = _conform(df, info.schema, merge_schema=True)
    writer = _Writer(df, path, "overwrite", [column], {})
    incoming, rows = (_folder_path(writer.path, folder) for folder in (f"_incoming-{uuid.uuid4().hex[:16]}", info.folder))
    try:
        writer.write_to(incoming.rsplit("/", 1)[1], df, "overwrite", [column], dynamic=False)
        written, held = (set(storage.child_names(spark, folder)) for folder in (incoming, rows))
        known = {f.name for f in info.schema.fields}
        for value in values:
            if not known.issuperset(brought(value)):
                known.update(brought(value))
                writer.save_info(T.StructType([f for f in widest.fields if f.name in known]), [column], info.folder, info.retired)
            name = f"{column}={value}"
            if name in written and name in held:
                again = spark.read.schema(widest).option("basePath", incoming).parquet(f"{incoming}/{name}")
                again = again.select(*[quoted(f.name) for f in widest.fields if f.name in known])
                write_table(again, path, partition_by=[column], options={"partitionOverwriteMode": "dynamic"})
            elif name in written:
                storage.move(spark, f"{incoming}/{name}", f"{rows}/{name}")
            written.discard(name)
            replaced(value)
    finally:
        storage.remove_own(spark, incoming)


def files_by_partition(spark: SparkSession, path: str) -> DataFrame:
    """For each data file that holds rows of the Parquet table: its partition values, ``_file`` and ``_rows``."""
    rows = read_table(spark, path)
    parts = [quoted(p) for p in table_info(spark, path).partition_by]
    return rows.groupBy(*parts, F.col("_metadata.file_path").alias("_file")).agg(F.count(F.lit(1)).alias("_rows"))


def compact_table(spark: SparkSession, path: str, rows_per_file: int = 1_000_000) -> bool:
    """Rewrite a Parquet table so that each partition has the fewest files of at most ``rows_per_file`` rows.

    Returns whether it had to; a table that is compact already is left as it is.
    Each row's place among its partition's rows decides its file, so a large
    partition is written by many tasks. The table switches to the new files at
    once. The old ones stay, for readers that started on them, until the next
    overwrite or compaction.
    """
    info = table_info(spark, path)
    parts = [quoted(p) for p in info.partition_by]
    files = files_by_partition(spark, path)
    fewest = F.ceil(F.sum("_rows") / rows_per_file)
    if files.groupBy(*parts).agg((F.count(F.lit(1)) > fewest).alias("many"), (F.max("_rows") > rows_per_file).alias("large")).where("many or large").isEmpty():
        return False
    earlier = Window.partitionBy(*parts).orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    before = files.select("_file", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    rows = read_table(spark, path).select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_nth"))
    rows = rows.join(before, "_file").withColumn("_chunk", F.floor((F.col("_before") + F.col("_nth")) / rows_per_file))
    rows = rows.repartition(*parts, "_chunk").select(*[quoted(f.name) for f in info.schema.fields])
    writer = _Writer(rows, path, "overwrite", info.partition_by, {"maxRecordsPerFile": str(rows_per_file)})
    writer.write_new(rows, info.schema, info.partition_by, info, keep_old=True)
    return True


def _write_delta(df: DataFrame, path: str, mode: str, parts: list[str], options: Mapping[str, Any]) -> WriteResult:
    spark = df.sparkSession
    if mode == "ignore" and table_exists(spark, path, "delta"):
        return WriteResult(path, mode, 0, skipped=True)
    counter = RowCounter("rows_written")
    w = counter.attach(df).write.format("delta").mode(mode)
    if parts:
        w = w.partitionBy(*parts)
    for k, v in options.items():
        w = w.option(k, v)
    w.save(path)
    counter.mark_ran()
    return WriteResult(path, mode, counter.value)
