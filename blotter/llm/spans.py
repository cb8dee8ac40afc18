"""Places of pattern matches in text, as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def matches(text: Column, pattern: str) -> Column:
    """All matches of ``pattern``, leftmost first and without overlap, as ``start``, ``end``, ``value`` in code points.

    ``pattern`` must not match the empty string. A null text has none.
    """
    text = F.coalesce(text, F.lit(""))
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.when(text.rlike(pattern), F.arrays_zip(found.alias("value"), F.split(text, pattern, -1).alias("before")))
    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("spans"))

    def add(so_far: Column, part: Column) -> Column:
        begin = so_far["end"] + F.length(part["before"])
        end = begin + F.length(part["value"])
        span = F.struct(begin.alias("start"), end.alias("end"), part["value"].alias("value"))
        return F.struct(end.alias("end"), F.concat(so_far["spans"], F.array(span)).alias("spans"))

    # The text after the last match comes as a part without a value.
    whole = F.filter(parts, lambda p: p["value"].isNotNull())
    return F.coalesce(F.aggregate(whole, start, add, lambda x: x["spans"]), F.array().cast("array<struct<start:int,end:int,value:string>>"))


def labelled(spans: Column, kind: str, keep: Callable[[Column], Column]) -> Column:
    """The spans whose value passes ``keep``, with their ``kind``."""
    return F.transform(F.filter(spans, lambda s: keep(s["value"])), lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas in the given order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def in_order(spans: Column, kinds: tuple[str, ...], by_start: bool) -> Column:
    """Spans sorted by start and then kind as listed, or by kind first."""
    rank = lambda s: F.array_position(F.lit(list(kinds)), s["kind"]).cast("int")
    keys = lambda s: [s["start"].alias("start"), rank(s).alias("rank")]
    keyed = F.transform(spans, lambda s: F.struct(*keys(s)[:: 1 if by_start else -1], s["end"].alias("end"), s["kind"].alias("kind")))
    return F.transform(F.array_sort(keyed), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
