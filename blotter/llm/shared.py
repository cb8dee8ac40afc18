"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.storage import scratch_dir

#: The white space that separates words and is stripped from lines: space, tab, LF, VT, FF, CR.
SPACES = " \t\n\x0b\x0c\r"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back.

    Cuts lineage: the rows survive a lost executor and are not computed again
    by every later step.
    """
    path = f"{scratch_dir(df.sparkSession, label)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_codes(text: Column, pattern: str) -> Column:
    """The 32-bit hashes of all matches of ``pattern`` in ``text``, in order (null text: none)."""
    return F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), F.lit(0)), lambda w: F.hash(w))


def hash_filter(hashes: DataFrame, size: int = 1 << 26) -> Broadcast:
    """A filter, for ``in_filter`` on any executor, that lets every 64-bit value of the one column of ``hashes`` pass.

    It has ``size`` bits (a power of two; 8 MB by default) whatever it is made from:
    with more hashes, more others pass too.
    """
    slice_bits = min(size, 1 << 19)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, marks = None, None
        row = lambda: pa.RecordBatch.from_pydict({"slice": [now], "bits": [np.packbits(marks, bitorder="little").tobytes()]})
        for batch in batches:
            slices, bits = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for part in np.unique(slices):
                if part != now:
                    if now is not None:
                        yield row()
                    now, marks = int(part), np.zeros(slice_bits, bool)
                marks[bits[slices == part]] = True
        if now is not None:
            yield row()

    bits = hashes.toDF("h").select(F.pmod("h", F.lit(size)).alias("bit")).distinct()
    bits = bits.select(F.expr(f"bit div {slice_bits}").alias("slice"), (F.col("bit") % slice_bits).alias("bit"))
    filter_ = np.zeros(size // 8, np.uint8)
    for row in bits.repartition("slice").sortWithinPartitions("slice").mapInArrow(pack, "slice long, bits binary").toLocalIterator():
        filter_[row["slice"] * slice_bits // 8 :][: len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
    return hashes.sparkSession.sparkContext.broadcast(filter_)


def in_filter(filter_: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which ``hashes`` may be in the filter; of others, few are let through."""
    bit = hashes.view(np.uint64) % np.uint64(len(filter_) * 8)
    return (filter_[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 > 0


def small_batches(batches: Iterator[pa.RecordBatch], column: int, most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold at most ``most`` list elements in ``column``, or a single row."""
    for batch in batches:
        ends = batch.column(column).offsets.to_numpy()[1:]
        row = 0
        while row < len(batch):
            before = ends[row - 1] if row else batch.column(column).offsets[0].as_py()
            until = max(row + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(row, until - row)
            row = until
