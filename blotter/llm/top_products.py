"""Exact search for the vectors with the largest inner products, by length buckets.

Vectors are sorted by falling length and dealt to blocks of buckets. A query
enters with the score that its last wanted partner must reach, so that whole
blocks of short vectors are left out. Within a bucket that score stands for a
least cosine: if it is high, the query's largest coordinate narrows the bucket
down to few vectors, else length alone does. What is left is verified by its
product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.shared import stored
from blotter.llm.vectors import matrix

#: Vectors of a bucket, and of a block at most; a block is searched by one task.
BUCKET, BLOCK = 1 << 12, 1 << 16
#: Queries that meet a bucket at once.
QUERIES = 1 << 9
#: From this cosine on, a bucket is narrowed down by a coordinate.
NARROW = 0.9
#: Rounding errors of lengths must not exclude a vector.
SLACK = 1 + 1e-9


class Bucket:
    """Vectors by falling length, with their ids."""

    def __init__(self, ids: np.ndarray, x: np.ndarray):
        self.ids, self.x = ids, x
        self.lengths = np.sqrt((x * x).sum(1))
        self._by_coordinate: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def near(self, query: np.ndarray, length: float, cosine: float) -> np.ndarray:
        """The places of all vectors whose angle to ``query`` may be small enough, judged by one coordinate."""
        at = int(np.abs(query).argmax())
        if at not in self._by_coordinate:
            share = self.x[:, at] / np.maximum(self.lengths, 1e-300)
            order = np.argsort(share)
            self._by_coordinate[at] = share[order], order
        share, order = self._by_coordinate[at]
        angle, apart = np.arccos(np.clip(query[at] / length, -1, 1)), np.arccos(min(cosine, 1))
        low, high = np.cos(min(angle + apart, np.pi)), np.cos(max(angle - apart, 0))
        return order[np.searchsorted(share, low - 1e-7) : np.searchsorted(share, high + 1e-7, side="right")]


def best_partners(queries: np.ndarray, own: np.ndarray, least: np.ndarray, last: np.ndarray, buckets: list[Bucket], count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query up to ``count`` vectors of other ids with the largest products: query's place, id and score.

    Only partners that score over ``least``, or as much with an id up to ``last``, are found.
    """
    lengths = np.sqrt((queries * queries).sum(1))
    least, last = least.copy(), last.copy()
    found = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    for bucket in buckets:
        reach = lengths * bucket.lengths[0] * SLACK
        cosine = np.divide(least, reach, out=np.full(len(least), -1.0), where=reach > 0)
        narrow = np.flatnonzero((reach >= least) & (cosine >= NARROW))
        rest = np.flatnonzero((reach >= least) & (cosine < NARROW))
        hits = [found]
        if len(rest):
            shortest = np.divide(least[rest], lengths[rest] * SLACK, out=np.zeros(len(rest)), where=lengths[rest] > 0).min()
            until = np.searchsorted(-bucket.lengths, -shortest, side="right")
            scores = queries[rest] @ bucket.x[:until].T
            i, j = np.nonzero(scores >= least[rest, None])
            hits.append((rest[i], bucket.ids[j], scores[i, j]))
        for i in narrow:
            j = bucket.near(queries[i], lengths[i], cosine[i])
            hits.append((np.full(len(j), i), bucket.ids[j], bucket.x[j] @ queries[i]))
        i, ids, scores = (np.concatenate(column) for column in zip(*hits))
        keep = (ids != own[i]) & ((scores > least[i]) | ((scores == least[i]) & (ids <= last[i])))
        i, ids, scores = i[keep], ids[keep], scores[keep]
        order = np.lexsort((ids, -scores, i))
        i, ids, scores = i[order], ids[order], scores[order]
        nth = np.arange(len(i)) - np.searchsorted(i, i)
        found = i[nth < count], ids[nth < count], scores[nth < count]
        full = nth == count - 1
        least[i[full]], last[i[full]] = scores[full], ids[full]
    return found


def top_products(vectors: DataFrame, is_query: Column, count: int = 5) -> DataFrame:
    """For each row for which ``is_query`` holds, the ``count`` other rows with the largest inner products (all, if fewer).

    ``vectors`` has ``vec_id`` and ``x``, arrays of whole numbers; shorter ones go on with
    zeros. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; of equal scores the
    smaller ``vec_id`` comes first. Scores are exact up to 2^53; beyond they are rounded.

    Rows that share the query's ``vec_id`` aren't its partners. Repeated rows are
    partners, and queries, as often as they occur. Rows without ``vec_id`` are left out.
    """
    spark = vectors.sparkSession
    length = F.sqrt(F.aggregate("x", F.lit(0.0), lambda total, c: total + c.cast("double") * c))
    rows = vectors.where("vec_id is not null").select("vec_id", "x", length.alias("length"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    n, width = rows.agg(F.count("*"), F.max(F.size("x"))).first()
    n_blocks = max(1, -(-n // BLOCK), min(spark.sparkContext.defaultParallelism, -(-n // BUCKET)))
    blocks = rows.repartitionByRange(n_blocks, F.desc("length"), F.xxhash64("vec_id")).withColumn("block", F.spark_partition_id())
    blocks = stored(blocks, "length-blocks")
    most = dict(blocks.groupBy("block").agg(F.max("length")).collect())
    n_blocks = max(most, default=0) + 1
    longest = np.zeros(n_blocks)
    longest[list(most)] = list(most.values())
    longest = np.maximum.accumulate(longest[::-1])[::-1]  # an empty block counts as the next one

    def bucket(batch: pa.RecordBatch | pa.Table) -> Bucket:
        x = pa.concat_arrays(batch["x"].chunks) if isinstance(batch, pa.Table) else batch["x"]
        return Bucket(batch["vec_id"].to_numpy(), matrix(x, width).astype(float))

    # One bucket of the longest vectors gives each query a score that its last partner reaches at least.
    first = blocks.orderBy(F.desc("length")).limit(BUCKET).select("vec_id", "x").toArrow()
    first = spark.sparkContext.broadcast(first)

    def in_parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        return (batch.slice(start, QUERIES) for start in range(0, len(batch), QUERIES))

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = None
        for part in (p for batch in batches for p in in_parts(batch)):
            buckets = buckets or [bucket(first.value)]
            asked = bucket(part)
            least, last = np.full(len(part), -np.inf), np.full(len(part), np.iinfo(np.int64).max)
            i, ids, scores = best_partners(asked.x, asked.ids, least, last, buckets, count)
            full = np.arange(len(i)) - np.searchsorted(i, i) == count - 1
            least[i[full]], last[i[full]] = scores[full], ids[full]
            reach = (asked.lengths[:, None] * longest * SLACK >= least[:, None]).sum(1)
            columns = [*(part[c] for c in ("row", "vec_id", "x")), *(pa.array(c) for c in (least, last, reach))]
            yield pa.RecordBatch.from_arrays(columns, ["row", "vec_id", "x", "least", "last", "reach"])

    queries = blocks.where("asks").select(F.monotonically_increasing_id().alias("row"), "vec_id", "x")
    queries = queries.mapInArrow(start, "row long, vec_id long, x array<long>, least double, last long, reach long")
    queries = queries.select("row", "vec_id", "x", "least", "last", F.explode(F.sequence(F.lit(0), F.col("reach").cast("int") - 1)).alias("block")).where("reach > 0")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, buckets = [], []
        for batch in batches:
            n_vectors = batch["row"].null_count
            if n_vectors:
                held.append(batch.slice(0, n_vectors))
            if n_vectors == len(batch):
                continue
            if held:
                whole = pa.Table.from_batches(held)
                buckets, held = [bucket(whole.slice(at, BUCKET)) for at in range(0, len(whole), BUCKET)], []
            for part in in_parts(batch.slice(n_vectors)):
                asked = bucket(part)
                i, ids, scores = best_partners(asked.x, asked.ids, part["least"].to_numpy(), part["last"].to_numpy(), buckets, count)
                scores = np.clip(scores, -(2.0**63), 2.0**63 - 1024).astype(np.int64)
                yield pa.RecordBatch.from_pydict({"row": part["row"].take(pa.array(i)), "query_id": asked.ids[i], "vec_id": ids, "score": scores})

    # Each block's vectors come first, by falling length, then the queries that reach it.
    everything = blocks.select("block", "vec_id", "x", "length").unionByName(queries, allowMissingColumns=True)
    dealt = everything.repartitionById(n_blocks, "block").sortWithinPartitions(F.asc_nulls_first("row"), F.desc("length"))
    found = dealt.mapInArrow(search, "row long, query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
