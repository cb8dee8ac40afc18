"""Finds benchmark items in a corpus, also with other numbers, names and units.

Texts become templates: numbers, capitalised names and units of measure turn into
typed slots. Windows of template words are joined by hash, also with names as plain
words, so that a copy in other case is found. Windows without a word match by their
values. A benchmark item counts as leaked if one passage of a document holds most of
its windows, or a long part of it, and fills its slots consistently: one value of the
item always becomes the same value in the passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.shared import hash_filter, in_filter, small_batches, stored

#: A number with its separators, or a word.
TOKEN = r"\p{N}+(?:[.,]\p{N}+)*+|[\p{L}\p{M}]+"
#: Units that form a slot when they follow a number.
UNITS = ("mm cm m km in ft yd mi mg g kg t lb oz ml l gal s sec seconds min minutes h hours days weeks months years "
         "meters metres kilometers miles feet inches grams kilograms pounds liters litres percent dollars euros cents").split()
_WORD, _NUMBER, _NAME, _UNIT = range(4)
_WINDOW_COLUMNS = "id {}, place int, window long, own long, worded boolean, slots array<long>"
#: Words by which a passage may fall behind or run ahead of the item, where it has other words or names of two.
DRIFT = 8


def _codes(text: Column) -> Column:
    """For each token the hash of its lower-case form, times four, plus its kind."""

    def code(token: Column) -> Column:
        first, second = F.ascii(token), F.ascii(F.substring(token, 2, 1))
        capital = ((first <= 90) | ((first >= 192) & (F.lower(token) != token))) & (second >= 97)
        return F.shiftleft(F.hash(F.lower(token)).cast("long"), 2) + F.when(first < 65, _NUMBER).when(capital, _NAME).otherwise(_WORD)

    return F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN), F.lit(0)), code)


def _hashes(template: np.ndarray, width: int) -> np.ndarray:
    template = template * np.int64(0x2545F4914F6CDD1D)
    n = max(0, len(template) - width + 1)
    window = np.zeros(n, np.int64)
    for i in range(width):
        window = (window ^ (window >> np.int64(29))) * np.int64(0x369DEA0F31A53F85) + template[i : i + n]
    return window ^ (window >> np.int64(32))


def _rows(batch: pa.RecordBatch, width: int, units: np.ndarray, filter_: np.ndarray | None) -> pa.RecordBatch:
    """The windows of all texts with their slot values (0 for a word); those with names a second time, with names as words.

    ``own`` is the hash of the first form in both, and ``worded`` says if that has a word. In
    a window without one, all slots count as words.
    """
    codes = batch.column(1)
    starts = codes.offsets.to_numpy() - codes.offsets[0].as_py()
    flat = codes.flatten().to_numpy()
    kind, value = flat & 3, flat >> 2
    sizes = np.diff(starts)
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(flat)) - np.repeat(starts[:-1], sizes)
    after = np.flatnonzero((kind[:-1] == _NUMBER) & (place[1:] > 0)) + 1
    kind[after[np.isin(value[after], units) & (kind[after] != _NUMBER)]] = _UNIT
    n = max(0, len(flat) - width + 1)
    whole = place[:n] + width <= sizes[row[:n]]
    as_words = _hashes(value, width)
    own, worded, found = None, None, []
    for is_word in (kind == _WORD, (kind == _WORD) | (kind == _NAME)):
        words = np.append(0, np.cumsum(is_word))
        some = words[width : width + n] > words[:n]
        window = np.where(some, _hashes(np.where(is_word, value, kind), width), as_words)
        keep = whole if own is None else whole & (window != own)
        own, worded = (window, some) if own is None else (own, worded)
        at = np.flatnonzero(keep if filter_ is None else keep & in_filter(filter_, window))
        found.append((at, window[at], np.where(is_word, 0, value)[at[:, None] + np.arange(width)] * some[at, None]))
    at, window, values = (np.concatenate(x) for x in zip(*found, strict=True))
    slots = pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1, dtype=np.int32) * width), pa.array(values.ravel()))
    columns = [batch.column(0).take(pa.array(row[at])), pa.array(place[at].astype(np.int32)), pa.array(window), pa.array(own[at]), pa.array(worded[at]), slots]
    return pa.RecordBatch.from_arrays(columns, ["id", "place", "window", "own", "worded", "slots"])


def find_leaks(docs: DataFrame, benchmark: DataFrame, width: int = 5, coverage: float = 0.8, consistency: float = 0.8, passage: int = 20) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds.

    Needs ``doc_id`` and ``text``, and ``item_id`` and ``text`` of ``benchmark``.
    Returns ``doc_id``, ``item_id``, ``coverage`` (share of the item's distinct
    template windows of ``width`` words found in one passage, in whatever case) and ``consistency``
    (share of the item's slot values that stay one value along it), for pairs with a
    passage that has at least the given ones; of several, those of the fullest. An unbroken
    run of ``passage`` words is enough whatever its share of the item.

    Windows without a word don't count, unless they are most of an item: a row of
    numbers is found with the same numbers only.

    Null and empty texts, and items of fewer than ``width`` words, match nothing.
    Rows with equal ids count as one text.
    """
    spark = docs.sparkSession
    units = np.array(spark.range(1).select(F.array(*(F.hash(F.lit(u)).cast("long") for u in UNITS))).first()[0])
    of = lambda df, key: _WINDOW_COLUMNS.format(df.schema[key].dataType.simpleString())

    def item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            yield _rows(batch, width, units, None)

    items = benchmark.select("item_id", _codes(F.col("text")).alias("codes")).mapInArrow(item_windows, of(benchmark, "item_id"))
    mostly_words = F.avg(F.col("worded").cast("int")).over(Window.partitionBy("id")) >= 0.5
    items = items.withColumn("_mostly", mostly_words).where("worded or not _mostly").drop("worded", "_mostly")
    items = stored(items.withColumnsRenamed({"id": "item_id", "place": "item_place", "slots": "item_slots"}), "benchmark-windows")
    sizes = items.groupBy("item_id").agg(F.count_distinct("own").alias("n_windows"))

    shared = hash_filter(items.select("window"))

    def doc_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            yield _rows(batch, width, units, shared.value)

    found = docs.select("doc_id", _codes(F.col("text")).alias("codes")).mapInArrow(doc_windows, of(docs, "doc_id")).drop("own", "worded").withColumnRenamed("id", "doc_id")
    hits = found.join(items, "window").withColumn("shift", F.col("place") - F.col("item_place"))
    hits = stored(hits, "benchmark-hits")

    # Along a passage, the place in the document less that in the item stays about the same.
    pair = ["doc_id", "item_id"]
    in_order = Window.partitionBy(*pair).orderBy("shift")
    shifts = hits.select(*pair, "shift").distinct().withColumn("apart", (F.col("shift") - F.lag("shift").over(in_order) > DRIFT).cast("int"))
    shifts = shifts.withColumn("part", F.sum(F.coalesce("apart", F.lit(0))).over(in_order)).drop("apart")

    def with_columns_of(left: DataFrame, right: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
        right = right.withColumnsRenamed({c: f"_{c}" for c in on})
        return left.join(right, [left[c].eqNullSafe(right[f"_{c}"]) for c in on], how).drop(*(f"_{c}" for c in on))

    hits = with_columns_of(hits, shifts, [*pair, "shift"])
    passages = hits.groupBy(*pair, "part").agg(F.count_distinct("own").alias("n")).join(sizes, "item_id").withColumn("coverage", F.col("n") / F.col("n_windows"))

    steps = hits.select(*pair, "part", "shift", "item_place").distinct()
    rank = F.row_number().over(Window.partitionBy(*pair, "part", "shift").orderBy("item_place"))
    runs = steps.withColumn("run", F.col("item_place") - rank).groupBy(*pair, "part", "shift", "run").count()
    longest = runs.groupBy(*pair, "part").agg((F.max("count") + width - 1).alias("longest"))

    slots = F.explode(F.filter(F.arrays_zip("item_slots", "slots"), lambda x: x["item_slots"] != 0)).alias("slot")
    filled = hits.select(*pair, "part", "shift", slots).groupBy(*pair, "part", "shift", "slot.item_slots")
    filled = filled.agg((F.min("slot.slots") == F.max("slot.slots")).cast("int").alias("same"))
    filled = filled.groupBy(*pair, "part").agg(F.avg("same").alias("consistency"))

    passages = with_columns_of(with_columns_of(passages, longest, [*pair, "part"]), filled, [*pair, "part"], "left")
    passages = passages.withColumn("consistency", F.coalesce("consistency", F.lit(1.0)))
    leaks = passages.where(((F.col("coverage") >= coverage) | (F.col("longest") >= passage)) & (F.col("consistency") >= consistency))
    return leaks.groupBy(*pair).agg(F.max(F.struct("coverage", "consistency")).alias("best")).select(*pair, "best.*")
