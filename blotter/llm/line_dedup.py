"""Removal of lines that recur across documents.

Two Bloom filters find the suspects: one holds every line seen once, the other
every line seen again. Each task fills its own pair, and pairs merge without
the lines: a line in both tasks' first filters is a repeat. Only lines in the
merged second filter are shuffled, to be counted exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.llm.shared import SPACES, stored

#: Bytes of a filter that are merged as one row.
SLICE = 1 << 16
#: Bounds on a filter's bits. Beyond the upper one (128 MB) more lines become suspects; the result stays exact.
MIN_BITS, MAX_BITS = 1 << 20, 1 << 30


def _line_keys(text: pa.Array, min_chars: int) -> tuple[pa.ListArray, np.ndarray, np.ndarray, np.ndarray]:
    """The lines of each text; then row, line number among all lines and 128-bit key of each line long enough."""
    lines = pc.split_pattern(pc.fill_null(text, ""), "\n")
    keys = pc.ascii_lower(pc.utf8_trim(lines.flatten(), characters=SPACES))
    at = np.flatnonzero(pc.greater_equal(pc.utf8_length(keys), min_chars).to_numpy(zero_copy_only=False))
    rows = pc.list_parent_indices(lines).to_numpy()[at]
    digests = b"".join(xxhash.xxh3_128_digest(k) for k in keys.take(pa.array(at)).to_pylist())
    return lines, rows, at, np.frombuffer(digests, "<i8").reshape(-1, 2)


def _bits(keys: np.ndarray, bits: int) -> np.ndarray:
    """Three bit positions for each key."""
    a, b = keys[:, 0].view(np.uint64), keys[:, 1].view(np.uint64) | np.uint64(1)
    return np.stack([(a + np.uint64(i) * b) % np.uint64(bits) for i in range(3)], axis=1)


def _add(filter_: np.ndarray, at: np.ndarray) -> None:
    np.bitwise_or.at(filter_, (at >> np.uint64(3)).ravel(), (1 << (at & np.uint64(7)).ravel()).astype(np.uint8))


def _has(filter_: np.ndarray, at: np.ndarray) -> np.ndarray:
    return ((filter_[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1).all(axis=1)


def _seen_again(docs: DataFrame, min_chars: int) -> np.ndarray:
    """The merged filter of lines that were seen twice or more."""
    n_lines = docs.agg(F.sum(F.size(F.split(F.coalesce("text", F.lit("")), "\n", -1)))).first()[0] or 1
    bits = min(MAX_BITS, max(MIN_BITS, 1 << math.ceil(math.log2(16 * n_lines))))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, again = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            _, _, _, keys = _line_keys(batch.column(0), min_chars)
            if len(keys):
                keys, counts = np.unique(keys, axis=0, return_counts=True)
                at = _bits(keys, bits)
                _add(again, at[(counts > 1) | _has(once, at)])
                _add(once, at)
        for i in range(0, len(once), SLICE):
            if once[i : i + SLICE].any():
                yield pa.RecordBatch.from_pydict({"slice": [i // SLICE], "once": [once[i : i + SLICE].tobytes()], "again": [again[i : i + SLICE].tobytes()]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, once, again = None, None, None
        out = lambda: pa.RecordBatch.from_pydict({"slice": [last], "again": [again.tobytes()]})
        for batch in batches:
            for row in batch.to_pylist():
                one, two = np.frombuffer(row["once"], np.uint8), np.frombuffer(row["again"], np.uint8)
                if row["slice"] != last:
                    if last is not None:
                        yield out()
                    last, once, again = row["slice"], one, two
                else:
                    once, again = once | one, again | two | (once & one)
        if last is not None:
            yield out()

    slices = docs.select("text").mapInArrow(fill, "slice long, once binary, again binary")
    merged = slices.repartition("slice").sortWithinPartitions("slice").mapInArrow(merge, "slice long, again binary")
    whole = np.zeros(bits // 8, np.uint8)
    for row in merged.toLocalIterator():
        whole[row["slice"] * SLICE :][: len(row["again"])] = np.frombuffer(row["again"], np.uint8)
    return whole


def drop_repeated_lines(docs: DataFrame, min_docs: int = 5, min_chars: int = 40) -> DataFrame:
    """``docs`` with the lines removed that ``min_docs`` or more documents hold.

    Lines are compared without white space at their ends and with A-Z in lower
    case; shorter keys than ``min_chars`` code points stay. The document with the
    largest ``doc_id`` keeps a repeated line, every time it occurs there. Needs
    ``doc_id`` and ``text``; other columns pass through. Adds ``n_lines`` (before
    removal) and ``n_dropped``, in place of columns of those names.

    A null or empty text is one empty line and comes back empty. Rows with equal
    ``doc_id`` count as one document; a row without one doesn't count, but loses
    lines that others repeat.
    """
    spark = docs.sparkSession
    again = spark.sparkContext.broadcast(_seen_again(docs, min_chars))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filter_ = again.value
        for batch in batches:
            _, rows, _, keys = _line_keys(batch.column(1), min_chars)
            hit = _has(filter_, _bits(keys, len(filter_) * 8)) if len(keys) else np.zeros(0, bool)
            if hit.any():
                found = np.unique(np.column_stack([rows[hit], keys[hit]]), axis=0)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(found[:, 0])), pa.array(found[:, 1]), pa.array(found[:, 2])], ["doc_id", "a", "b"])

    id_type = docs.schema["doc_id"].dataType
    key = [T.StructField("a", T.LongType()), T.StructField("b", T.LongType())]
    found = stored(docs.select("doc_id", "text").mapInArrow(suspects, T.StructType([T.StructField("doc_id", id_type), *key])), "repeated-lines")
    repeated = found.groupBy("a", "b").agg(F.count_distinct("doc_id").alias("n"), F.max("doc_id").alias("keeper")).where(F.col("n") >= min_docs)
    repeated = stored(repeated, "repeated-keys")  # a join of two stored tables can split a very common line
    drops = (
        found.join(repeated, ["a", "b"])
        .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy(F.col("doc_id").alias("_of"))
        .agg(F.collect_set(F.struct("a", "b")).alias("_drops"))
    )
    kept = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    schema = T.StructType([*(docs.schema[c] for c in kept), T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])
    schema["text"].nullable = True

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            drops, i = batch.column(len(kept)), kept.index("text")
            lines, rows, at, keys = _line_keys(batch.column(i), min_chars)
            pairs = drops.flatten()
            gone = np.zeros(len(lines.flatten()), bool)
            if len(pairs):
                of = pc.list_parent_indices(drops).to_numpy()
                unwanted = set(zip(of.tolist(), pairs.field(0).to_pylist(), pairs.field(1).to_pylist(), strict=True))
                gone[at] = [x in unwanted for x in zip(rows.tolist(), keys[:, 0].tolist(), keys[:, 1].tolist(), strict=True)]
            starts = lines.offsets.to_numpy()
            total = np.concatenate([[0], np.cumsum(gone)])
            n_dropped = total[starts[1:]] - total[starts[:-1]]
            stay = np.concatenate([[0], np.cumsum(~gone)])[starts]
            text = pc.binary_join(pa.ListArray.from_arrays(pa.array(stay, pa.int32()), lines.flatten().filter(pa.array(~gone))), "\n")
            columns = [text if k == i else batch.column(k) for k in range(len(kept))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(np.diff(starts).astype("i8")), pa.array(n_dropped.astype("i8"))], schema.names)

    joined = docs.join(drops, docs["doc_id"].eqNullSafe(drops["_of"]), "left").select(*(docs[c] for c in kept), "_drops")
    return joined.mapInArrow(remove, schema)
