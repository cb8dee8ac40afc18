"""Mixing sources to target weights by subset-sum budget fitting.

Documents are counted by source and exact length. What a source's target leaves
after whole passes over its documents is a word budget, filled by lengths alone:
an even share of every length first, then a bounded knapsack over what is left
of each length. Only then are documents chosen, the right number of each length,
in seeded order.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.shared import SPACES, stored

#: Words of a budget that the knapsack fits exactly; the even share covers the rest.
KNAPSACK_WORDS = 1 << 18
#: Parts into which documents of one source and length are split to find the last chosen one.
PARTS = 1024


def word_count(text: Column) -> Column:
    """Runs of anything but white space (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Adds ``target`` to rows of ``source`` and ``source_size``, one for each source.

    Sources in code-point order, null last, get the weights in turn. They share
    ``share`` times all words by weight, but none gets over ``most`` times its own
    size; what is over goes to the others by weight.
    """
    everything = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.row_number().over(everything) - 1) % len(weights) + 1)
    by_room = Window.orderBy(F.col("_room") / F.col("_weight"), F.col("source").asc_nulls_last())
    whole = Window.partitionBy(F.lit(0))
    full_before = F.sum("_room").over(by_room) - F.col("_room")
    weight_left = F.sum("_weight").over(whole) - F.sum("_weight").over(by_room) + F.col("_weight")
    level = (F.sum("source_size").over(whole) * share - full_before) / weight_left
    # With sources by room for each unit of weight, the first that doesn't fill up sets the level for all after it.
    return (
        totals.withColumn("_weight", weight)
        .withColumn("_room", F.col("source_size") * float(most))
        .withColumn("_level", level)
        .withColumn("_level", F.max(F.when(F.col("_level") * F.col("_weight") <= F.col("_room"), F.col("_level"))).over(whole))
        .withColumn("target", F.least("_room", F.coalesce(F.col("_level") * F.col("_weight"), F.col("_room"))))
        .drop("_weight", "_room", "_level")
    )


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each size to take so that their sizes add up to ``budget`` or closely below."""
    taken = np.zeros(len(sizes), np.int64)
    total = int((sizes * counts).sum())
    if budget >= total:
        return counts.copy()
    spare = max(0, budget - KNAPSACK_WORDS // 2)
    if spare:
        taken = (counts.astype(object) * spare // total).astype(np.int64)
    rest = budget - int((sizes * taken).sum())
    for i in np.argsort(-sizes):  # until the rest fits the knapsack
        if rest <= KNAPSACK_WORDS:
            break
        n = min(int(counts[i] - taken[i]), (rest - KNAPSACK_WORDS // 2) // int(sizes[i]))
        if n > 0:
            taken[i] += n
            rest -= n * int(sizes[i])
    reach = np.zeros(rest + 1, bool)
    reach[0] = True
    by, step = np.full(rest + 1, -1, np.int32), []
    for i in np.argsort(-sizes):
        left, n = int(counts[i] - taken[i]), 1
        while left > 0 and not reach[rest]:
            n = min(n, left)
            size = int(sizes[i]) * n
            if size > rest:
                break
            new = np.flatnonzero(reach[:-size] & ~reach[size:]) + size
            by[new], reach[new] = len(step), True
            step.append((i, n, size))
            left, n = left - n, 2 * n
    at = int(np.flatnonzero(reach)[-1])
    while at:
        i, n, size = step[by[at]]
        taken[i] += n
        at -= size
    return taken


def mix_to_targets(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: int = 2, seed: int = 17) -> DataFrame:
    """``docs`` with how often the mix takes each of them.

    Needs ``doc_id``, ``text`` and ``source``; other columns pass through. Adds, in
    place of columns of those names: ``size`` (words), ``source_size`` and
    ``target`` (words of the document's source: all, and wanted), ``copies`` (0 to
    ``most``) and ``taken`` (``copies`` times ``size``). ``source_targets`` says how
    the targets arise.

    Reruns agree: documents of equal source and length are chosen by a hash of
    ``seed`` and ``doc_id``; rows that share both are taken together. Texts that
    are null or hold no word have size 0 and are never taken. A null source is a
    source of its own.
    """
    new = ["size", "source_size", "target", "copies", "taken"]
    docs = docs.drop(*new)
    order = F.xxhash64(F.lit(seed), F.col("doc_id").cast("string"))
    rows = stored(docs.select("source", word_count(F.col("text")).alias("size"), order.alias("_order")), "mix")
    rows = rows.withColumn("_part", F.pmod("_order", F.lit(PARTS)))
    parts = rows.groupBy("source", "size", "_part").count()
    targets = stored(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most), "mix-targets")

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        passes = min(most, int(group["target"].iloc[0] // group["source_size"].iloc[0]))
        budget = round(group["target"].iloc[0]) - passes * int(group["source_size"].iloc[0]) if passes < most else 0
        group = group.sort_values("size")
        group["_more"] = fit_budget(group["size"].to_numpy(), group["count"].to_numpy(), max(0, budget))
        return group.assign(_passes=passes)[["source", "size", "_passes", "_more"]]

    lengths = rows.where("size > 0").groupBy("source", "size").count()
    chosen = (
        lengths.join(targets, lengths["source"].eqNullSafe(targets["source"]))
        .select(lengths["source"], "size", "count", "source_size", "target")
        .groupBy("source")
        .applyInPandas(fit, "source string, size long, _passes int, _more long")
    )
    chosen = stored(chosen, "mix-lengths")

    def with_lengths(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        right = right.select(F.col("source").alias("_source"), F.col("size").alias("_size"), *(c for c in right.columns if c not in ("source", "size")))
        return left.join(right, left["source"].eqNullSafe(right["_source"]) & (left["size"] == right["_size"]), how).drop("_source", "_size")

    # The last chosen document of each length lies in the part where the running count reaches the wanted number.
    running = F.sum("count").over(Window.partitionBy("source", "size").orderBy("_part"))
    last = with_lengths(parts.withColumn("_before", running - F.col("count")), chosen.where("_more > 0"), "inner")
    last = last.where("_before < _more and _more <= _before + count").select("source", "size", F.col("_part").alias("_last"), (F.col("_more") - F.col("_before")).alias("_nth"))
    nth = F.row_number().over(Window.partitionBy("source", "size").orderBy("_order"))
    cuts = with_lengths(rows, last, "inner").where("_part = _last").withColumn("_n", nth).where("_n = _nth").select("source", "size", "_last", F.col("_order").alias("_cut"))
    plan = stored(with_lengths(chosen.select("source", "size", "_passes"), cuts, "left"), "mix-plan")

    sized = docs.withColumn("size", word_count(F.col("text"))).withColumn("_order", order).withColumn("_part", F.pmod("_order", F.lit(PARTS)))
    picked = (F.col("_part") < F.col("_last")) | ((F.col("_part") == F.col("_last")) & (F.col("_order") <= F.col("_cut")))
    out = with_lengths(sized, plan, "left").withColumn("copies", F.coalesce(F.col("_passes") + F.coalesce(picked.cast("int"), F.lit(0)), F.lit(0)))
    totals = targets.withColumnRenamed("source", "_of")
    out = out.join(totals, out["source"].eqNullSafe(totals["_of"]))
    return out.withColumn("taken", F.col("copies") * F.col("size")).select(*docs.columns, *new)
