"""Merges of change records into the current report table.

Case updates carry ``op`` (``U`` change, ``D`` delete), the new values
(null leaves a field as it is), ``updated_at`` at the source, and an
``update_id``. Applying them in ``(updated_at, update_id)`` order is the
same as taking, per report and per field, the value of the latest update
that sets it; a delete removes the report whatever its position, because
later updates of a deleted report are ignored.

So the merge is an aggregation (per report: latest setter of each field,
latest update, any delete), which Spark combines on the map side, followed
by one join with the current table. Maxima are idempotent, so a re-sent
update applied twice changes nothing and no separate de-duplication pass is
needed. The merged table keeps, per field, the version of the update that
set it; a later merge of late-arriving older updates therefore never
overrides a newer value, and merging the same updates again changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fields a case update can change.
UPDATABLE_FIELDS = ("status", "crm_cd", "weapon_cd")
CHANGE = "U"
DELETE = "D"
MERGED_COLUMNS = ("DR_NO", "status", "crm_cd", "weapon_cd", "last_update_id", "last_updated_at")


def _version() -> Column:
    return F.struct(F.col("updated_at").alias("updated_at"), F.col("update_id").alias("update_id"))


def summarize_updates(updates: DataFrame, fields: Sequence[str] = UPDATABLE_FIELDS) -> DataFrame:
    """Per report: ``deleted``, each field's latest set value and its version, and the latest update."""
    aggs = [F.max(F.col("op") == F.lit(DELETE)).alias("deleted"), F.max(_version()).alias("u_last")]
    for name in fields:
        sets = (F.col("op") == F.lit(CHANGE)) & F.col(name).isNotNull()
        version = F.when(sets, _version())
        aggs.append(F.max_by(F.col(name), version).alias(f"u_{name}"))
        aggs.append(F.max(version).alias(f"u_{name}_v"))
    return updates.groupBy("DR_NO").agg(*aggs)


def as_current(base: DataFrame, fields: Sequence[str] = UPDATABLE_FIELDS, keep: Sequence[str] = ()) -> DataFrame:
    """A report table as the start of a merge: no field set by an update yet. Columns in ``keep`` come along."""
    version_type = "struct<updated_at:timestamp_ntz,update_id:bigint>"
    return base.select(
        "DR_NO",
        *fields,
        *[F.lit(None).cast(version_type).alias(f"{n}_v") for n in fields],
        F.lit(None).cast(version_type).alias("last_v"),
        F.lit(False).alias("deleted"),
        *keep,
    )


def apply_updates(current: DataFrame, updates: DataFrame, fields: Sequence[str] = UPDATABLE_FIELDS) -> DataFrame:
    """Merge ``updates`` into ``current`` (as made by ``as_current`` or a previous merge).

    Updates naming a report that is not in ``current`` are ignored. A
    deleted report stays in the merged table as a tombstone (``deleted``),
    so later updates of it keep being ignored; ``merged_view`` hides it.
    Extra columns of ``current`` (such as a bucket) are kept.
    """
    summary = summarize_updates(updates, fields)
    j = current.join(summary.withColumnRenamed("deleted", "u_deleted"), "DR_NO", "left")
    extra = [c for c in current.columns if c not in {"DR_NO", "deleted", "last_v", *fields, *[f"{n}_v" for n in fields]}]
    out = [F.col("DR_NO")]
    for name in fields:
        newer = F.col(f"u_{name}_v").isNotNull() & (
            F.col(f"{name}_v").isNull() | (F.col(f"u_{name}_v") > F.col(f"{name}_v"))
        )
        out.append(F.when(newer, F.col(f"u_{name}")).otherwise(F.col(name)).alias(name))
    for name in fields:
        out.append(F.greatest(F.col(f"{name}_v"), F.col(f"u_{name}_v")).alias(f"{name}_v"))
    out.append(F.greatest(F.col("last_v"), F.col("u_last")).alias("last_v"))
    gone = F.col("deleted") | F.coalesce(F.col("u_deleted"), F.lit(False))
    out.append(gone.alias("deleted"))
    return j.select(*out, *extra)


def merged_view(current: DataFrame) -> DataFrame:
    """The merged table as users read it: values plus the last applied update."""
    return current.where(~F.col("deleted")).select(
        "DR_NO", "status", "crm_cd", "weapon_cd",
        F.col("last_v.update_id").alias("last_update_id"),
        F.col("last_v.updated_at").alias("last_updated_at"),
    )


def insert_new_keys(existing_keys: DataFrame | None, batch: DataFrame, key: str, order_by: str) -> DataFrame:
    """Insert-only merge: per ``key`` of ``batch`` not in ``existing_keys``, its row with the smallest ``order_by``."""
    from blotter.operators.dedupe import earliest_per_key

    first = earliest_per_key(batch, [key], order_by)
    if existing_keys is None:
        return first
    return first.join(existing_keys.select(key), key, "left_anti")
