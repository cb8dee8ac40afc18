"""The merged report table: latest report versions with case updates applied.

The table is partitioned by a hash bucket of ``DR_NO``. A merge reads and
rewrites only the buckets its updates touch (dynamic partition overwrite,
which Spark stages itself), so a small batch of updates costs a small part
of the table, and no merge needs a second copy of the rows. Deleted reports
stay as tombstones, so a bucket never has to be emptied.

There are as many buckets as the reports need at the start; merges add none.
Bucket numbers run from that count, a power of two, to just below twice as
much, so that any of them tells the count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.dedupe import latest_per_key
from blotter.operators.merge import apply_updates, as_current, merged_view
from blotter.sinks.tables import read_table, rows_in_partitions, write_table

#: Reports that a bucket holds at most, on average, and the least number of buckets.
ROWS_PER_BUCKET = 500_000
LEAST_BUCKETS = 16


def buckets_for(n_reports: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """The number of buckets for a table: a power of two."""
    needed = max(LEAST_BUCKETS, -(-n_reports // rows_per_bucket))
    return 1 << (needed - 1).bit_length()


def bucket_of(key: Column, buckets: int) -> Column:
    return (F.pmod(F.xxhash64(key), F.lit(buckets)) + buckets).cast("int")


def start_merged_table(reports: DataFrame, table: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> None:
    """The latest version of each report, bucketed, ready to take updates."""
    buckets = buckets_for(reports.count(), rows_per_bucket)
    base = as_current(latest_per_key(reports, ["DR_NO"], "loaded_at"))
    write_table(base.withColumn("bucket", bucket_of(F.col("DR_NO"), buckets)), table,
                partition_by=["bucket"], rebalance=True)


def merge_batch(spark: SparkSession, table: str, updates: DataFrame) -> None:
    """Merge a batch of updates, rewriting only the buckets it touches."""
    merged = read_table(spark, table)
    known = merged.select("bucket").first()
    if known is None:  # no reports that an update could change
        return
    buckets = 1 << (known["bucket"].bit_length() - 1)
    touched = updates.select(bucket_of(F.col("DR_NO"), buckets).alias("bucket")).distinct()
    current = rows_in_partitions(merged, touched, "bucket")
    write_table(apply_updates(current, updates), table, mode="overwrite",
                options={"partitionOverwriteMode": "dynamic"})


def read_merged(spark: SparkSession, table: str) -> DataFrame:
    """The merged reports as readers see them: values plus the last applied update."""
    return merged_view(read_table(spark, table))
