"""A trie of all conversations: which openings they share, and how many words sharing saves.

Equal conversations are merged first. The rest are dealt in sorted order to
shards, each of which packs a double-array trie: turns get dense ids, and the
child of node ``s`` by turn ``t`` lies at ``BASE[s] + t``, where ``CHECK`` names
``s``. Walking every conversation through the arrays sums up its nodes. In sorted
order, only openings at a shard's edges occur in other shards too; their sums
are merged across the cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.mixing import word_count
from blotter.llm.shared import stored

#: Turns that one trie holds, unless a single conversation has more.
TRIE_TURNS = 1 << 20
#: Ids that one text lists for a sequence of turns; they lie in one range of this length.
ID_RANGE = 1 << 16
TURNS = "array<struct<x:long,y:long,words:long>>"


def code_turns(rows: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` of ``rows`` (``conv_id``, ``turn``, ``role``, ``text``), with its ``turns`` in order.

    A turn is coded as two hashes of role and text, and the words of the text; null
    roles and texts count as empty. Null turns come first; rows of equal ``turn`` are
    ordered by role, then text, and repeated rows stay. Rows without a ``conv_id``
    are left out. Other columns play no part.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    nth = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", role, text))
    turn = F.struct(F.xxhash64(role, text).alias("x"), F.xxhash64(F.lit(1), role, text).alias("y"), word_count(text).alias("words"))
    turns = rows.where("conv_id is not null").select("conv_id", F.struct(nth.alias("nth"), turn.alias("turn")).alias("turn"))
    return turns.groupBy("conv_id").agg(F.transform(F.sort_array(F.collect_list("turn")), lambda t: t["turn"]).alias("turns"))


class DoubleArray:
    """A trie over dense ids, grown level by level; node 0 is the root."""

    def __init__(self, n_ids: int):
        self.n_ids = n_ids
        self.base, self.check = np.zeros(1, np.int64), np.zeros(1, np.int64)
        self.low = 1

    def _grow(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, len(self.check) * 3 // 2) - len(self.check)
            self.base = np.append(self.base, np.zeros(more, np.int64))
            self.check = np.append(self.check, np.full(more, -1))

    def _free(self, n: int) -> tuple[np.ndarray, int]:
        """The first ``n`` free cells, and the next one."""
        width = 2 * n + 64
        while True:
            self._grow(self.low + width)
            cells = self.low + np.flatnonzero(self.check[self.low : self.low + width] < 0)
            if len(cells) > n:
                return cells[:n], int(cells[n])
            width *= 2

    def _fit(self, ids: np.ndarray, window: int = 1 << 10) -> int:
        """The first free cell for the lowest id that leaves all others a free cell too."""
        apart, at = ids - ids[0], self.low
        while True:
            self._grow(at + window + int(apart[-1]))
            free = self.check[at : at + window] < 0
            for step in apart[1:]:
                free &= self.check[at + step : at + step + window] < 0
                if not free.any():
                    break
            if free.any():
                return at + int(free.argmax())
            at += window

    def add_level(self, parents: np.ndarray, ids: np.ndarray) -> None:
        """Gives each of ``parents`` its children: different pairs, sorted by parent, then id."""
        first = np.flatnonzero(np.append(True, parents[1:] != parents[:-1]))
        sizes = np.diff(np.append(first, len(parents)))
        for i in np.flatnonzero(sizes > 1):
            children = ids[first[i] : first[i] + sizes[i]]
            self.base[parents[first[i]]] = self._fit(children) - children[0]
            self.check[self.base[parents[first[i]]] + children] = parents[first[i]]
        single = first[sizes == 1]
        cells, self.low = self._free(len(single))
        self.base[parents[single]] = cells - ids[single]
        self.check[cells] = parents[single]

    def step(self, nodes: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """The children of ``nodes`` by ``ids``."""
        to = self.base[nodes] + ids
        if not np.array_equal(self.check[to], nodes):
            raise KeyError("no such child")
        return to


def _opening_keys(codes: np.ndarray, depth: int) -> list[bytes]:
    """A key for each opening of up to ``depth`` turns, the empty one included."""
    state, keys = hashlib.blake2b(digest_size=16), []
    for code in [b"", *(row.tobytes() for row in codes[:depth])]:
        state.update(code)
        keys.append(state.digest())
    return keys


def trie_nodes(shard: pa.Table, before: int, after: int, extended: bool) -> pa.Table:
    """The nodes of one shard's different conversations, in sorted order, as parts of the whole trie's.

    The first conversation shares ``before`` turns with the one before the shard, the
    last ``after`` turns with the next one, which continues it if ``extended``. Nodes
    that other shards have too get a ``key``, their children a ``parent_key``.
    """
    turns = pa.concat_arrays(shard["turns"].chunks)
    n_convs, conv_id, digest = shard["n"].to_numpy(), shard["conv_id"].to_numpy(), shard["digest"].to_pylist()
    starts = turns.offsets.to_numpy().astype(np.int64) - turns.offsets[0].as_py()
    x, y, words = (c.to_numpy(zero_copy_only=False) for c in turns.flatten().flatten())
    sizes = np.diff(starts)

    order = np.lexsort((y, x))
    new = np.append(True, (x[order][1:] != x[order][:-1]) | (y[order][1:] != y[order][:-1]))[: len(x)]
    ids = np.empty(len(x), np.int64)
    ids[order] = np.cumsum(new) - 1
    trie = DoubleArray(int(new.sum()))

    # Walk all conversations down the trie at once, a level at a time; of each level keep its nodes and their sums.
    alive, node = np.arange(len(sizes)), np.zeros(len(sizes), np.int64)
    levels, depth = [], 0
    while True:
        cells, place = np.unique(node, return_inverse=True)
        level = {"cell": cells, "n_convs": np.bincount(place, n_convs[alive], len(cells)).astype(np.int64), "conv_id": np.full(len(cells), np.iinfo(np.int64).max)}
        np.minimum.at(level["conv_id"], place, conv_id[alive])
        level["words"] = np.zeros(len(cells), np.int64)
        if depth:
            level["words"][place] = words[starts[alive] + depth - 1]
        level["ends"] = np.full(len(cells), -1)
        ending = sizes[alive] == depth
        level["ends"][place[ending]] = alive[ending]
        level["first"], level["last"] = (int(place[i]) if alive[i] == end else -1 for i, end in ((0, 0), (-1, len(sizes) - 1)))
        levels.append(level)
        alive, node = alive[~ending], node[~ending]
        if not len(alive):
            break
        id_ = ids[starts[alive] + depth]
        pairs = np.unique(node * trie.n_ids + id_)
        trie.add_level(pairs // trie.n_ids, pairs % trie.n_ids)
        node, depth = trie.step(node, id_), depth + 1

    # Sum up subtrees from below. What an earlier shard has counted isn't new here.
    for depth in range(len(levels) - 1, -1, -1):
        level = levels[depth]
        size = len(level["cell"])
        level |= {"n_children": np.zeros(size, np.int64), "n_leaves": np.zeros(size, np.int64), "saved_tokens": level["n_convs"] * level["words"]}
        level["new"] = np.ones(size, bool)
        if depth <= before:
            level["new"][level["first"]] = False
        level["saved_tokens"] -= level["words"] * level["new"]
        childless = np.ones(size, bool)
        if depth + 1 < len(levels):
            below = levels[depth + 1]
            below["parent"] = np.searchsorted(level["cell"], trie.check[below["cell"]])
            childless[below["parent"]] = False
            np.add.at(level["n_children"], below["parent"], below["new"])
            np.add.at(level["n_leaves"], below["parent"], below["n_leaves"])
            np.add.at(level["saved_tokens"], below["parent"], below["saved_tokens"])
        if extended and depth == sizes[-1]:
            childless[level["last"]] = False
        level["n_leaves"] += childless

    for level in levels:
        level["key"] = np.full(len(level["cell"]), None, object)
    for i, side, shared in ((0, "first", before), (len(sizes) - 1, "last", after)):
        codes = np.stack([x, y], axis=1)[starts[i] : starts[i + 1]]
        for level, key in zip(levels, _opening_keys(codes, shared)):
            level["key"][level[side]] = key

    parts = []
    for depth, level in enumerate(levels):
        root = {"key": np.array([None]), "conv_id": np.array([None])}
        above, parent = (levels[depth - 1], level["parent"]) if depth else (root, np.zeros(1, np.int64))
        part = {
            "key": pa.array(level["key"], pa.binary()),
            "parent_key": pa.array(above["key"][parent], pa.binary()),
            "parent_conv_id": pa.array(above["conv_id"][parent], pa.int64()),
            "depth": pa.array(np.full(len(parent), depth)),
            "ends_sha256": pa.array([digest[i] if i >= 0 else None for i in level["ends"]], pa.string()),
        }
        parts.append(pa.RecordBatch.from_pydict(part | {name: pa.array(level[name]) for name in ("conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")}))
    return pa.Table.from_batches(parts)


def _in_common(a: pa.Array, b: pa.Array) -> tuple[int, bool]:
    """How many turns the conversations ``a`` and ``b`` share at their start, and whether ``b`` continues ``a``."""
    a, b = a.to_pylist()[0], b.to_pylist()[0]
    n = next((i for i, (s, t) in enumerate(zip(a, b)) if s != t), min(len(a), len(b)))
    return n, n == len(a)


def _merge_equal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each sequence of turns, whose rows follow one another, with the hash of all its ids."""
    names = ["turns", "n", "conv_id", "digest"]
    batch_of = lambda runs: pa.RecordBatch.from_arrays([pa.concat_arrays([r[2] for r in runs]), *(pa.array(c) for c in zip(*((r[3], r[4], r[5].hexdigest()) for r in runs)))], names)
    run = None
    for batch in batches:
        done, turns = [], batch.column("turns")
        for i, (x, y, n, conv_id, ids) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("x", "y", "n", "conv_id", "ids")))):
            if run and run[:2] == [x, y]:
                run[3] += n
                run[5].update(f",{ids}".encode())
            else:
                if run:
                    done.append(run)
                run = [x, y, turns.slice(i, 1), n, conv_id, hashlib.sha256(ids.encode())]
        if done:
            yield batch_of(done)
    if run:
        yield batch_of([run])


def prefix_nodes(conversations: DataFrame) -> DataFrame:
    """One row for each node of the trie of ``conversations`` (``conv_id``, different in all rows, and ``turns`` as ``code_turns`` gives them).

    A node stands for an opening: the first ``depth`` turns, from none at the root. Its
    ``conv_id`` is the smallest of the ``n_convs`` conversations that start with it,
    ``parent_conv_id`` its parent's (null for the root), ``n_children`` and ``n_leaves``
    count child nodes and the childless nodes below it or itself. ``saved_tokens`` is
    what storing openings once saves in its subtree: for each node, the words of its
    last turn times its conversations but one. ``ends_sha256`` is the hash of the ids of
    the conversations that end there, in rising order, joined by commas.

    Conversations without turns end at the root. No conversations have no nodes.
    """
    equal = conversations.groupBy("turns", F.expr(f"conv_id div {ID_RANGE}").alias("range"))
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    equal = equal.agg(F.count("*").alias("n"), F.min("conv_id").alias("conv_id"), ids.alias("ids"))
    equal = equal.withColumns({"x": F.xxhash64("turns"), "y": F.xxhash64(F.lit(1), "turns")})
    different = equal.repartitionByRange("turns").sortWithinPartitions("turns", "range").mapInArrow(_merge_equal, f"turns {TURNS}, n long, conv_id long, digest string")
    different = stored(different.withColumn("shard", F.spark_partition_id()), "conversations")

    # One small row for each shard: what its edges have in common with its neighbours.
    shards = Window.orderBy("shard")
    common = lambda a, b: F.array_position(F.zip_with(a, b, lambda s, t: s.eqNullSafe(t)), False) - 1
    edges = different.groupBy("shard").agg(F.min("turns").alias("first"), F.max("turns").alias("last"))
    edges = edges.select("shard", common(F.lag("last").over(shards), F.col("first")).alias("before"), common(F.col("last"), F.lead("first").over(shards)).alias("after"), F.size("last").alias("size"))
    edges = {r["shard"]: (-1 if r["before"] is None else r["before"], -1 if r["after"] is None else r["after"], r["after"] == r["size"]) for r in edges.collect()}

    def tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, before = [], 0, None
        for batch in batches:
            if before is None:
                before, *last = edges[batch.column("shard")[0].as_py()]
            turns = len(batch.column("turns").flatten())
            if held and size + turns > TRIE_TURNS:
                after, extended = _in_common(held[-1].column("turns").slice(len(held[-1]) - 1), batch.column("turns").slice(0, 1))
                yield from trie_nodes(pa.Table.from_batches(held), before, after, extended).to_batches()
                held, size, before = [], 0, after
            held.append(batch)
            size += turns
        if held:
            yield from trie_nodes(pa.Table.from_batches(held), before, *last).to_batches()

    sums = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    schema = "key binary, parent_key binary, parent_conv_id long, depth long, ends_sha256 string, conv_id long, " + ", ".join(f"{c} long" for c in sums)
    dealt = different.repartitionById(max(edges, default=0) + 1, "shard").sortWithinPartitions("turns")
    parts = stored(dealt.mapInArrow(tries, schema), "trie-nodes")

    at_edges = parts.where("key is not null").groupBy("key", "depth").agg(
        F.min("parent_key").alias("parent_key"), F.min("parent_conv_id").alias("parent_conv_id"), F.min("conv_id").alias("conv_id"), F.max("ends_sha256").alias("ends_sha256"), *(F.sum(c).alias(c) for c in sums)
    )
    at_edges = stored(at_edges, "shared-nodes")
    nodes = parts.where("key is null").unionByName(at_edges)
    above = at_edges.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_above"))
    below_edges = nodes.where("parent_key is not null").join(above, "parent_key").withColumn("parent_conv_id", F.col("_above")).drop("_above")
    nodes = nodes.where("parent_key is null").unionByName(below_edges)
    nothing = F.sha2(F.lit(""), 256)
    return nodes.select("conv_id", "depth", "parent_conv_id", *sums, F.coalesce("ends_sha256", nothing).alias("ends_sha256"))
