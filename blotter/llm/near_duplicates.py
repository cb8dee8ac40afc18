"""Near-duplicate documents by order min-hashing.

A sketch keeps, for each of several hash functions, the two shingles of a text
with the smallest hashes, in the order in which the text has them; a repeated
shingle is told apart by its occurrence number. Texts agree in a sketch if they
share these shingles and their order, so sketches follow edit similarity. Texts
that share one are aligned word by word with one of them, their leader. They then
meet again by what they have that the leader lacks, so that a passage which many
texts share doesn't hide those that are close. Links between texts form groups.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.shared import hash_filter, in_filter, small_batches, stored, word_codes

WORD = r"[\p{L}\p{M}\p{N}]+"


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    return x ^ (x >> np.uint64(29))


def _shingles(codes: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The occurrence-labelled shingles of all texts that hold a word, and where each text's begin.

    A text shorter than a shingle has one: all its words.
    """
    a = codes.astype(np.int64).view(np.uint64)
    sizes = np.diff(starts)
    ends = np.repeat(starts[1:], sizes)
    at = np.arange(len(a))
    shingle = np.zeros(len(a), np.uint64)
    for i in range(width):
        inside = at + i < ends
        shingle = _mix(shingle + np.where(inside, a[np.minimum(at + i, len(a) - 1)], np.uint64(i + 1)))
    place = at - np.repeat(starts[:-1], sizes)
    keep = (place == 0) | (at + width <= ends)
    shingle, text = shingle[keep], np.repeat(np.arange(len(sizes)), sizes)[keep]
    same = shingle ^ _mix(text.astype(np.uint64) + np.uint64(1))
    order = np.argsort(same, kind="stable")
    ranked = same[order]
    first = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
    nth = np.empty(len(order), np.uint64)
    nth[order] = np.arange(len(order)) - np.repeat(first, np.diff(np.append(first, len(order))))
    return _mix(shingle + nth), np.flatnonzero(np.append(True, text[1:] != text[:-1]))


def sketch(codes: np.ndarray, starts: np.ndarray, width: int, n_sketches: int) -> np.ndarray:
    """``n_sketches`` order min-hashes for each text that holds a word."""
    shingles, begins = _shingles(codes, starts, width)
    sizes = np.diff(np.append(begins, len(shingles)))
    out = np.empty((len(begins), n_sketches), np.uint64)
    top = np.uint64(2**64 - 1)
    for k in range(n_sketches):
        h = _mix(shingles ^ np.uint64(0x9E3779B97F4A7C15 * (k + 1) % 2**64))
        least = np.minimum.reduceat(h, begins)
        is_least = h == np.repeat(least, sizes)
        where = np.flatnonzero(is_least)
        h[where] = top
        second = np.minimum.reduceat(h, begins)
        text = np.searchsorted(begins, where, side="right") - 1
        where = where[np.append(True, text[1:] != text[:-1])]
        next_at = np.flatnonzero((h == np.repeat(second, sizes)) & (h != top))
        of = np.searchsorted(begins, next_at, side="right") - 1
        place = np.full(len(begins), len(h))
        place[of[::-1]] = next_at[::-1]
        a, b = np.where(place < where, second, least), np.where(place < where, least, second)
        out[:, k] = _mix(_mix(a + np.uint64(k)) + b)
    return out


def sketch_differences(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], before: list[bytes | None], width: int, n_sketches: int) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """What each text of ``a`` (codes and starts) has that its partner in ``b`` lacks.

    Returns for each text a bit for each of its shingles, set if the partner lacks it and
    the bits of ``before`` have it; the places of texts with such shingles; and their
    ``n_sketches`` min-hashes.
    """

    def labelled(codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        text = np.flatnonzero(np.diff(starts))
        shingles, begins = _shingles(codes, starts, width)
        return shingles, np.repeat(text, np.diff(np.append(begins, len(shingles))))

    (own, text), (other, partner) = labelled(*a), labelled(*b)
    pair = lambda shingles, at: shingles ^ _mix(at.astype(np.uint64) + np.uint64(1))
    lacking = ~np.isin(pair(own, text), pair(other, partner))
    ends = np.searchsorted(text, np.arange(len(before)), side="right")
    for start, end, bits in zip(np.append(0, ends), ends, before):
        if bits is not None:
            lacking[start:end] &= np.unpackbits(np.frombuffer(bits, np.uint8), count=end - start).astype(bool)
    bits = [np.packbits(lacking[start:end]).tobytes() for start, end in zip(np.append(0, ends), ends)]

    own, text = own[lacking], text[lacking]
    begins = np.flatnonzero(np.append(True, text[1:] != text[:-1])[: len(text)])
    keys = np.empty((len(begins), n_sketches), np.uint64)
    for k in range(n_sketches if len(begins) else 0):
        keys[:, k] = np.minimum.reduceat(_mix(own ^ np.uint64(0xD1B54A32D192ED03 * (k + 1) % 2**64)), begins)
    return bits, text[begins], keys


def aligned(a: np.ndarray, b: np.ndarray, least: float) -> bool:
    """Whether an alignment pairs equal words for at least the share ``least`` of the longer text.

    The longest common subsequence is found in a band around the diagonal: no
    alignment that good leaves it. The bits of one number stand for a row of the table.
    """
    if len(a) < len(b):
        a, b = b, a
    wanted = least * len(a)
    if len(b) < wanted:
        return False
    if np.array_equal(a, b):
        return True
    a, b = a.tolist(), b.tolist()
    if sum((Counter(a) & Counter(b)).values()) < wanted:
        return False
    where: dict[int, int] = {}
    for j, word in enumerate(b):
        where[word] = where.get(word, 0) | 1 << j
    reach = len(a) - int(wanted) + 1
    full, band = (1 << len(b)) - 1, (1 << (2 * reach + 1)) - 1
    row = full
    for i, word in enumerate(a):
        match = where.get(word)
        if match:
            match &= band << (i - reach) if i >= reach else band >> (reach - i)
            hit = row & match
            row = ((row + hit) | (row - hit)) & full
    return len(b) - row.bit_count() >= wanted


def components(links: DataFrame, roots: DataFrame | None = None) -> DataFrame:
    """``node`` and its ``root``, the smallest node that ``links`` (``a``, ``b``) lead to.

    ``roots`` is what an earlier call returned; the links that it was given count too.

    In each round every node points to its smallest neighbour, and pointers are followed to
    their ends. Only links between different ends are kept, as links of these ends, so that
    a large group is soon down to a few. What a round finds is written to the shared folder.
    """
    ends = roots
    while True:
        if ends is not None:
            links = links.join(ends.toDF("a", "a_end"), "a", "left").join(ends.toDF("b", "b_end"), "b", "left")
            links = links.select(F.coalesce("a_end", "a").alias("a"), F.coalesce("b_end", "b").alias("b")).where("a <> b")
        links = stored(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
        if roots is not None and links.isEmpty():
            return roots
        both = links.union(links.select("b", "a"))
        ends = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("root")), "roots")
        while True:
            further = ends.select(F.col("node").alias("root"), F.col("root").alias("end"))
            step = stored(ends.join(further, "root").select("node", "root", "end"), "roots")
            ends = step.select("node", F.col("end").alias("root"))
            if step.where("root <> end").isEmpty():
                break
        if roots is None:
            roots = ends
        else:
            # Nodes that had no link before are only among the new ends.
            merged = roots.join(ends.toDF("root", "end"), "root", "full")
            roots = stored(merged.select(F.coalesce("node", "root").alias("node"), F.coalesce("end", "root").alias("root")), "roots")


def _words_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``_id`` and coded ``words`` of the documents with the given ``ids`` (one column)."""
    ids = stored(ids.toDF("_id"), "candidate-ids")
    filter_ = hash_filter(ids.select(F.xxhash64("_id")))

    @F.arrow_udf("boolean")
    def may_need(hashes: pa.Array) -> pa.Array:
        return pa.array(in_filter(filter_.value, hashes.to_numpy()))

    some = docs.select(F.col("doc_id").alias("_id"), "text").where(may_need(F.xxhash64("_id")))
    some = some.join(ids, "_id", "left_semi").groupBy("_id").agg(F.min("text").alias("text"))
    return stored(some.select("_id", word_codes(F.lower("text"), WORD).alias("words")), "candidate-words")


def still_apart(judged: DataFrame, roots: DataFrame) -> DataFrame:
    """The texts of ``judged`` in those of their ``buckets`` that may join different groups.

    Of the texts that met a leader ``b``, most may be in one group by now. A bucket with
    texts of different groups holds one outside it, so those within take only such buckets.
    """
    met = judged.join(roots.toDF("a", "root"), "a", "left").withColumn("group", F.coalesce("root", "a")).drop("root")
    sizes = met.groupBy("b", "group").agg(F.count("*").alias("size")).groupBy("b")
    largest = sizes.agg(F.max(F.struct("size", "group"))["group"].alias("largest"))
    met = stored(met.join(largest, "b").withColumn("outside", F.col("group") != F.col("largest")).drop("largest"), "met-leaders")
    filter_ = hash_filter(met.where("outside").select(F.explode("buckets")))

    @F.arrow_udf("array<long>")
    def shared(buckets: pa.Array) -> pa.Array:
        hashes = buckets.flatten().to_numpy()
        may = in_filter(filter_.value, hashes)
        ends = np.append(0, np.cumsum(may))[buckets.offsets.to_numpy() - buckets.offsets[0].as_py()]
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(hashes[may]))

    members = met.select("a", F.col("b").alias("via"), (~F.col("similar")).alias("loose"), "group", F.explode(shared("buckets")).alias("bucket"))
    members = stored(members, "bucket-members")
    filter_.unpersist()
    return members


def near_duplicate_groups(docs: DataFrame, width: int = 5, similarity: float = 0.8, n_sketches: int = 12) -> DataFrame:
    """``doc_id`` and ``group_id`` for every row: the smallest ``doc_id`` of its near-duplicates.

    Documents are near-duplicates if their words align to at least ``similarity``
    of the longer text; groups join all that such links connect. ``width`` is the
    number of words in a shingle. With 12 sketches, two texts that share 0.8 of
    their shingles miss each other in all of them about once in 100,000 pairs.

    In each bucket of texts with an equal sketch, all meet one leader. Then they meet in
    new buckets by what they have besides its shingles and those of leaders before it,
    as long as a bucket holds a text unlike its leader, texts of different groups and new pairs.

    Equal texts form a group whatever their length, null and empty ones together.
    Texts without a word otherwise group with equal texts only. A row without a
    ``doc_id`` has no group; rows that share one have the same.
    """

    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 3):
            codes = batch.column(3)
            starts = codes.offsets.to_numpy() - codes.offsets[0].as_py()
            has = np.diff(starts) > 0
            keys = np.zeros((len(codes), n_sketches), np.int64)
            if has.any():
                keys[has] = sketch(codes.flatten().to_numpy(), starts, width, n_sketches).view(np.int64)
            offsets = np.concatenate([[0], np.cumsum(has * n_sketches)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[has].ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), batch.column(2), lists], ["doc_id", "x", "y", "keys"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    text = F.coalesce("text", F.lit(""))
    hashed = docs.select("doc_id", F.xxhash64(text).alias("x"), F.xxhash64(F.lit(1), text).alias("y"), word_codes(F.lower(text), WORD).alias("codes"))
    rows = stored(hashed.mapInArrow(sketches, f"doc_id {kind}, x long, y long, keys array<long>"), "sketches")
    texts = stored(rows.groupBy("x", "y").agg(F.min("doc_id").alias("first"), F.first("keys").alias("keys")).where("first is not null"), "distinct-texts")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Aligns pairs, and sketches what each first text has that neither the second nor earlier leaders have."""
        for batch in small_batches(small_batches(batches, 3), 4):
            (a, i), (b, j) = sides = [(c.flatten().to_numpy(), c.offsets.to_numpy() - c.offsets[0].as_py()) for c in (batch.column(3), batch.column(4))]
            similar = [aligned(a[i[k] : i[k + 1]], b[j[k] : j[k + 1]], similarity) for k in range(len(batch))]
            own, differing, found = sketch_differences(*sides, batch.column(2).to_pylist(), width, n_sketches)
            sizes = np.zeros(len(batch), np.int32)
            sizes[differing] = n_sketches
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), pa.array(found.view(np.int64).ravel()))
            columns = [batch.column(0), batch.column(1), pa.array(similar, pa.bool_()), pa.array(own, pa.binary()), lists]
            yield pa.RecordBatch.from_arrays(columns, ["a", "b", "similar", "own", "keys"])

    # All buckets rank their texts alike, so that most texts of a large group meet the same few leaders.
    none = F.lit(None)
    hashes = lambda keys, *of: F.transform(keys, lambda key, nth: F.xxhash64(*of, nth, key))
    members = texts.select(F.col("first").alias("a"), none.cast(kind).alias("via"), F.lit(True).alias("loose"), F.col("first").alias("group"), F.explode(hashes("keys")).alias("bucket"))
    words = judged = tested = roots = None
    while True:
        # Only a text that isn't linked to the bucket's last leader can lead it.
        rank = F.when(F.col("loose"), F.struct(F.xxhash64("a"), F.col("a").alias("b")))
        leaders = members.groupBy("bucket").agg(F.min(rank).alias("leader"), F.min("group").alias("least"), F.max("group").alias("most"))
        leaders = leaders.where("least <> most and leader is not null").select("bucket", "leader")
        pairs = members.join(leaders, "bucket").select("a", "leader.b", "via").where("a <> b").groupBy("a", "b").agg(F.min("via").alias("via"))
        pairs = stored(pairs, "candidates")
        if words is None:
            words = _words_of(docs, pairs.select("a").union(pairs.select("b")).distinct())
            pairs = pairs.withColumn("own", none.cast("binary"))
        elif pairs.join(tested, ["a", "b"], "left_anti").isEmpty():
            break
        else:
            pairs = pairs.join(judged.select("a", F.col("b").alias("via"), "own"), ["a", "via"])
        side = lambda name: words.select(F.col("_id").alias(name), F.col("words").alias(f"{name}_words"))
        both = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "own", "a_words", "b_words")
        judged = stored(both.mapInArrow(judge, f"a {kind}, b {kind}, similar boolean, own binary, keys array<long>"), "judged-pairs")
        tested = judged.select("a", "b") if tested is None else tested.union(judged.select("a", "b"))
        roots = components(judged.where("similar").select("a", "b"), roots)
        members = still_apart(judged.withColumn("buckets", hashes("keys", "b")).drop("own", "keys"), roots)
    groups = texts.join(roots, texts["first"] == roots["node"], "left").select("x", "y", F.coalesce("root", "first").alias("group_id"))
    grouped = rows.join(groups, ["x", "y"]).where("doc_id is not null").select("doc_id", "group_id")
    return grouped.union(rows.where("doc_id is null").select("doc_id", F.col("doc_id").alias("group_id")))
