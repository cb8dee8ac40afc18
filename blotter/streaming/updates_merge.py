"""Continuous merge of case updates into the merged report table.

Updates are read as a stream and merged micro-batch by micro-batch with the
same idempotent merge as the batch job (per field, the latest setter wins,
by ``(updated_at, update_id)``, whatever the arrival order; a re-sent update
changes nothing; a delete is kept as a tombstone). Replaying a micro-batch
after a failure therefore gives the same table, and the checkpoint records
which input files were processed.

The merged table is partitioned by a hash bucket of ``DR_NO``. A
micro-batch reads and rewrites only the buckets its updates touch (dynamic
partition overwrite), so its cost follows the updates it carries rather
than the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from blotter.plans.merged_table import merge_batch, start_merged_table

__all__ = ["start_merged_table", "start_update_merge"]


def start_update_merge(
    spark: SparkSession,
    updates_dir: str,
    schema: StructType | str,
    table: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start merging the Parquet update files landing in ``updates_dir`` into ``table``."""
    # Files that kept an old timestamp are merged too.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(updates_dir)

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        merge_batch(batch.sparkSession, table, batch)

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()
