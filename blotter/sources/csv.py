"""CSV scans with the load job's defaults.

The defaults are a header line and inferred column types. A caller's options
are laid over them key by key (option names are case-insensitive in Spark,
so ``inferschema`` replaces ``inferSchema``). A declared schema replaces
inference, so the input is scanned once instead of twice.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from blotter import storage
from blotter.errors import InputNotFoundError, NoSchemaError

# The reader options every load starts from.
DEFAULT_CSV_OPTIONS = {"header": "true", "inferSchema": "true"}

# Parse modes in which a malformed row must be seen even when few columns are kept.
_STRICT_MODES = {"DROPMALFORMED", "FAILFAST"}


def option_text(value: Any) -> str:
    if isinstance(value, bool):
        return "true" if value else "false"
    return str(value)


def merge_options(base: Mapping[str, Any], overrides: Mapping[str, Any] | None) -> dict[str, str]:
    """Overlay ``overrides`` on ``base``, matching keys case-insensitively.

    The override keeps its own spelling; untouched base keys stay.
    """
    merged = {k: option_text(v) for k, v in base.items()}
    for key, value in (overrides or {}).items():
        for existing in [k for k in merged if k.lower() == key.lower()]:
            del merged[existing]
        merged[key] = option_text(value)
    return merged


def _get(options: Mapping[str, str], key: str) -> str | None:
    for k, v in options.items():
        if k.lower() == key.lower():
            return v
    return None


@contextmanager
def small_files(spark: SparkSession) -> Iterator[None]:
    """Within this block Spark lists and reads many small files in few tasks.

    By default it starts a listing task for each folder or file, and reads 32 small files in a task.
    """
    tasks, open_cost = "spark.sql.sources.parallelPartitionDiscovery.parallelism", "spark.sql.files.openCostInBytes"
    before = {name: spark.conf.get(name) for name in (tasks, open_cost)}
    within = {tasks: str(min(int(before[tasks]), spark.sparkContext.defaultParallelism)), open_cost: str(64 << 10)}
    # A setting that a block around this one, or in another thread, has changed is restored there.
    changed = [name for name in before if before[name] != within[name]]
    for name in changed:
        spark.conf.set(name, within[name])
    try:
        yield
    finally:
        for name in changed:
            spark.conf.set(name, before[name])


def read_csv(
    spark: SparkSession,
    path: str | Iterable[str],
    *,
    schema: StructType | str | None = None,
    options: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Read CSV at ``path`` (a file, a directory, a glob, or a list of them).

    Raises ``InputNotFoundError`` before any job runs when a non-glob path is
    missing, and ``NoSchemaError`` when nothing can be inferred (for example
    an empty directory).

    In ``DROPMALFORMED`` and ``FAILFAST`` modes column pruning is turned off
    unless the caller sets it: with pruning, a scan that keeps one column
    never looks at the other fields and lets ragged rows through.
    """
    paths = [path] if isinstance(path, str) else list(path)
    opts = merge_options(DEFAULT_CSV_OPTIONS, options)
    if schema is not None:
        opts = {k: v for k, v in opts.items() if k.lower() != "inferschema"}
    mode = (_get(opts, "mode") or "PERMISSIVE").upper()
    if mode in _STRICT_MODES and _get(opts, "columnPruning") is None:
        opts["columnPruning"] = "false"

    for p in paths:
        if not storage.is_glob(p) and not storage.exists(spark, p):
            raise InputNotFoundError(f"input path does not exist: {p}")

    reader = spark.read.options(**opts)
    if schema is not None:
        reader = reader.schema(schema)
    try:
        with small_files(spark):
            return reader.csv(paths if len(paths) > 1 else paths[0])
    except AnalysisException as exc:
        condition = exc.getCondition() or ""
        if condition == "PATH_NOT_FOUND":
            raise InputNotFoundError(str(exc)) from exc
        if condition == "UNABLE_TO_INFER_SCHEMA":
            raise NoSchemaError(str(exc)) from exc
        raise
