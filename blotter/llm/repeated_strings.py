"""Removes every byte that lies in a long string found more than once in the corpus.

Only strings around shared anchors can repeat: of the short pieces in each window,
the one with the smallest hash is its anchor, and equal windows have equal anchors.
Strings around anchors seen twice are gathered from all shards of the corpus and
merged as Burrows-Wheeler transforms are: one interleave of them all is refined
symbol by symbol, from the right, each pass a stable distribution by the byte before.
So the suffixes at every place get sorted without comparing them anew. Neighbours in
the interleave then show the common prefixes: as long as a window, they are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.llm.shared import hash_filter, in_filter, stored

#: Bytes of a string that must not repeat, of an anchor, and places of an anchor in a string.
LENGTH, ANCHOR = 200, 40
PLACES = LENGTH - ANCHOR + 1
#: Bytes of a text that are hashed at a time; an anchor's place takes the last 24 bits of its key.
PIECE = 1 << 23
#: Strings merged at a time, unless more share an anchor.
ROWS = 20_000


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    base = 0x9E3779B97F4A7C15
    up, down = (np.full(n, x, np.uint64) for x in (base, pow(base, -1, 1 << 64)))
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def _anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that share an anchor: first and last window, the anchor's place and its hash."""
    up, down = (x[: len(data)] for x in _powers(1 << max(12, int(len(data) - 1).bit_length())))
    total = np.concatenate([[np.uint64(0)], np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up)])
    hashes = (total[ANCHOR:] - total[:-ANCHOR]) * down[: len(data) - ANCHOR + 1]
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    least = (hashes & ~np.uint64(0xFFFFFF)) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while 2 * width <= PLACES:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < PLACES:
        least = np.minimum(least[: width - PLACES], least[PLACES - width :])
    place = (least & np.uint64(0xFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    last = np.append(first[1:], len(place)) - 1
    return first, last, place[first], hashes[place[first]].view(np.int64)


def _pieces(text: str | None) -> Iterator[tuple[int, bytes]]:
    data = (text or "").encode()
    for at in range(0, max(1, len(data) - LENGTH + 1), PIECE):
        piece = data[at : at + PIECE + LENGTH - 1]
        if len(piece) >= LENGTH:
            yield at, piece


def repeated_windows(strings: list[bytes], before: np.ndarray) -> np.ndarray:
    """For strings with ``before`` bytes ahead of their anchors, which windows another string has too.

    Row ``i``, column ``j``: the window that starts ``PLACES - 1 - j`` bytes before the
    anchor of string ``i``. False where a string has no such window.
    """
    n, width = len(strings), PLACES - 1 + LENGTH
    first = PLACES - 1 - before
    table = np.zeros((n, width), np.uint8)
    sizes = np.fromiter(map(len, strings), np.int64, n)
    rows = np.repeat(np.arange(n), sizes)
    columns = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(first, sizes)
    table[rows, columns] = np.frombuffer(b"".join(strings), np.uint8)
    last = first + sizes - LENGTH
    by_column = np.ascontiguousarray(table.T)
    found = np.zeros((n, PLACES), bool)
    interleave = np.arange(n)
    for column in range(width - 1, -1, -1):
        interleave = interleave[np.argsort(by_column[column][interleave], kind="stable")]
        if column < PLACES:
            own = interleave[(first[interleave] <= column) & (column <= last[interleave])]
            windows = table[own, column : column + LENGTH]
            same = (windows[1:] == windows[:-1]).all(axis=1)
            found[own, column] = np.append(same, False) | np.append(False, same)
    return found


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The repeated windows of distinct strings that come sorted by anchor, as runs counted from a string's first."""

    def merged(rows: pa.Table) -> pa.RecordBatch:
        before, strings = rows["before"].to_numpy(), rows["string"].to_pylist()
        found = repeated_windows(strings, before)
        first = PLACES - 1 - before
        for i in np.flatnonzero(rows["n"].to_numpy() > 1):
            found[i, first[i] : first[i] + len(strings[i]) - LENGTH + 1] = True
        edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        row, start = np.nonzero(edges == 1)
        end = np.nonzero(edges == -1)[1]
        of = pa.array(row)
        return pa.RecordBatch.from_arrays(
            [rows["x"].combine_chunks().take(of), rows["y"].combine_chunks().take(of), pa.array(start - first[row]), pa.array(end - first[row])], ["x", "y", "start", "end"]
        )

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(map(len, waiting)) >= ROWS:
            table = pa.Table.from_batches(waiting)
            anchors = table["anchor"].to_numpy()
            whole = int(np.searchsorted(anchors, anchors[-1]))
            if whole:
                yield merged(table.slice(0, whole))
                waiting = table.slice(whole).to_batches()
    if waiting:
        yield merged(pa.Table.from_batches(waiting))


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """``docs`` with what is left of each text without strings of ``LENGTH`` bytes that also start elsewhere.

    Every occurrence goes, the first too, and strings are judged on the texts as they
    came; they never cross texts. Needs ``doc_id`` and ``text``; other columns pass
    through. Adds, in place of columns of those names: ``kept`` (the bytes left; cuts
    may fall inside a character), ``n_bytes`` (before), ``n_removed`` and ``n_spans``
    (unbroken stretches removed).

    Null and empty texts have no bytes. Each row is a text of its own, so repeated
    rows remove each other's strings.
    """

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_anchors(np.frombuffer(piece, np.uint8))[3] for text in batch.column(0).to_pylist() for _, piece in _pieces(text)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found))], ["anchor"])

    seen = docs.select("text").mapInArrow(anchors, "anchor long").groupBy("anchor").count().where("count > 1").select("anchor")
    filter_ = hash_filter(seen, 1 << 28)

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places, hashes, before, parts, digests = [], [], [], [], [], []
            for row, text in enumerate(batch.column(2).to_pylist()):
                for at, piece in _pieces(text):
                    first, last, place, anchor = _anchors(np.frombuffer(piece, np.uint8))
                    hit = in_filter(filter_.value, anchor)
                    own = [piece[i : j + LENGTH] for i, j in zip(first[hit].tolist(), last[hit].tolist(), strict=True)]
                    parts += own
                    digests += [xxhash.xxh3_128_digest(s, seed=b) for s, b in zip(own, (place - first)[hit].tolist(), strict=True)]
                    rows.append(np.full(len(own), row))
                    places.append(first[hit] + at)
                    hashes.append(anchor[hit])
                    before.append((place - first)[hit])
            if parts:
                of, digest = pa.array(np.concatenate(rows)), np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
                columns = [pa.array(np.concatenate(x)) for x in (places, hashes, before)]
                keys = [pa.array(np.ascontiguousarray(digest[:, i])) for i in range(2)]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(of), batch.column(1).take(of), *columns, *keys, pa.array(parts, pa.binary())], names)

    names = ["doc_id", "hash", "place", "anchor", "before", "x", "y", "string"]
    fields = [docs.schema["doc_id"], T.StructField("hash", T.LongType()), *(T.StructField(k, T.LongType()) for k in names[2:7]), T.StructField("string", T.BinaryType())]
    around = stored(docs.select("doc_id", F.xxhash64("text").alias("hash"), "text").mapInArrow(strings, T.StructType(fields)), "anchored-strings")
    distinct = around.groupBy("x", "y").agg(F.count("*").alias("n"), *(F.first(c).alias(c) for c in ("anchor", "before", "string")))
    runs = distinct.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_merge, "x long, y long, start long, end long")
    runs = stored(runs, "repeated-runs")
    spans = around.select("doc_id", "hash", "place", "x", "y").join(runs, ["x", "y"])
    spans = spans.groupBy(F.col("doc_id").alias("_of"), F.col("hash").alias("_hash")).agg(
        F.collect_list(F.struct((F.col("place") + F.col("start")).alias("start"), (F.col("place") + F.col("end") - 1 + LENGTH).alias("end"))).alias("_spans")
    )

    new = ["kept", "n_bytes", "n_removed", "n_spans"]
    kept = [c for c in docs.columns if c not in new]
    schema = T.StructType([*(docs.schema[c] for c in kept), T.StructField("kept", T.BinaryType()), *(T.StructField(c, T.LongType()) for c in new[1:])])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column(kept.index("text")).to_pylist(), batch.column(len(kept)).to_pylist(), strict=True):
                data, left, at, n_spans = (text or "").encode(), [], 0, 0
                end = -1
                for span in sorted((s["start"], s["end"]) for s in spans or ()):
                    if span[0] > end:
                        n_spans += 1
                        left.append(data[at : span[0]])
                    end = at = max(end, span[1])
                left = b"".join([*left, data[at:]])
                out.append((left, len(data), len(data) - len(left), n_spans))
            columns = [pa.array([o[i] for o in out], t) for i, t in enumerate((pa.binary(), pa.int64(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], *columns], schema.names)

    same = docs["doc_id"].eqNullSafe(spans["_of"]) & (F.xxhash64(docs["text"]) == spans["_hash"])
    return docs.join(spans, same, "left").select(*(docs[c] for c in kept), "_spans").mapInArrow(remove, schema)
