"""Fingerprints of documents that stay close when the text changes little (SimHash).

The terms of a text are its pairs of neighbouring words. Each term's hash votes on
128 signed bits, for or against, with the term's weight: rare, long words count for
more. Documents with similar terms agree in most bits.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.shared import stored

BITS = 128
WORD = r"[\p{L}\p{M}\p{N}]+"
#: The largest weight, and terms whose votes fit one counter of 7 bits: an eighth would be the sign of the number that holds it.
MAX_WEIGHT, CHUNK = 3, 42
_ONES = 0x0101010101010101


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` worked out once."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _terms(words: Column) -> Column:
    """Two hashes and a weight for each pair of neighbours; a lone word is a term by itself."""

    def term(a: Column, b: Column) -> Column:
        weight = F.least(F.lit(MAX_WEIGHT), 1 + F.floor((F.length(a) + F.length(b)) / 8)).cast("long")
        return F.struct(F.xxhash64(a, b).alias("x"), F.xxhash64(b, a, F.lit(1)).alias("y"), weight.alias("weight"))

    following = F.when(F.size(words) == 1, F.array(F.lit(""))).otherwise(F.slice(words, 2, F.size(words)))
    pairs = F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(1))), following, term)
    return F.when(F.size(words) > 0, pairs).otherwise(F.array().cast("array<struct<x:bigint,y:bigint,weight:bigint>>"))


def _votes(terms: Column) -> Column:
    """Counters of votes for each bit, eight to a number: number ``i`` has bits ``i``, ``i + 8`` and so on of a hash."""

    def add(so_far: Column, term: Column) -> Column:
        vote = lambda i: F.shiftright(term["x" if i < 8 else "y"], i % 8).bitwiseAND(F.lit(_ONES)) * term["weight"]
        return F.struct(*((so_far[f"c{i}"] + vote(i)).alias(f"c{i}") for i in range(16)))

    nothing = F.struct(*(F.lit(0).cast("long").alias(f"c{i}") for i in range(16)))
    return F.aggregate(terms, nothing, add, lambda c: F.array(*(c[f"c{i}"] for i in range(16))))


def fingerprint(text: Column) -> Column:
    """The fingerprint as a list of two numbers. Texts without a word, and null, have zeros."""

    def signed(terms: Column) -> Column:
        chunks = F.transform(F.sequence(F.lit(1), F.greatest(F.size(terms), F.lit(1)), F.lit(CHUNK)), lambda i: _votes(F.slice(terms, i, F.lit(CHUNK))))
        half = F.aggregate(terms, F.lit(0).cast("long"), lambda n, t: n + t["weight"]) / 2

        def bits(chunks: Column, half: Column, side: int) -> Column:
            def bit(so_far: Column, i: Column) -> Column:
                count = F.aggregate(chunks, F.lit(0).cast("long"), lambda n, c: n + F.call_function("shiftright", F.get(c, i % 8 + 8 * side), (F.floor(i / 8) * 8).cast("int")).bitwiseAND(F.lit(255)))
                return so_far.bitwiseOR(F.when(count > half, F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long")))

            return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), bit)

        both = F.struct(chunks.alias("chunks"), half.alias("half"))
        return _let(both, lambda b: F.array(bits(b["chunks"], b["half"], 0), bits(b["chunks"], b["half"], 1)))

    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))
    return _let(words, lambda w: _let(_terms(w), signed))


def distance(a: Column, b: Column) -> Column:
    """How many bits differ."""
    return F.bit_count(F.get(a, F.lit(0)).bitwiseXOR(F.get(b, F.lit(0)))) + F.bit_count(F.get(a, F.lit(1)).bitwiseXOR(F.get(b, F.lit(1))))


def likeness(a: Column, b: Column) -> Column:
    """The cosine of the angle between two texts' weighted terms, as their fingerprints tell it; 0 to 1."""
    return F.greatest(F.lit(0.0), F.cos(distance(a, b) * F.lit(3.141592653589793 / BITS)))


def as_text(fingerprint_: Column) -> Column:
    """32 hexadecimal digits."""
    return F.lower(F.concat(*(F.lpad(F.hex(F.get(fingerprint_, F.lit(i))), 16, "0") for i in range(2))))


def with_next(docs: DataFrame, columns: list[str], range_rows: int = 2000) -> DataFrame:
    """Each row with ``columns`` of the next one by ``doc_id``, as ``next_`` columns; the first follows the last.

    Rows are dealt out by ranges of ``doc_id``, of about ``range_rows`` each, and the first of each range is also
    sent to the range before, so no task sees them all. A row without a ``doc_id``
    is followed by the first that has one; rows that share one follow each other.
    """
    n_ranges = min(4096, 1 + docs.count() // range_rows)
    shares = [i / n_ranges for i in range(n_ranges)]
    found = docs.agg(F.percentile_approx("doc_id", shares, 100 * n_ranges), F.min("doc_id")).first()
    starts = sorted({*(found[0] or []), *([] if found[1] is None else [found[1]])})
    if not starts:
        return docs.withColumns({f"next_{c}": F.col(c) for c in columns})
    at = F.size(F.filter(F.lit(starts), lambda s: s <= F.col("doc_id")))
    ranges = docs.withColumn("_range", F.when(F.col("doc_id").isNull(), 0).otherwise(at))
    is_start = F.coalesce(F.array_contains(F.lit(starts), F.col("doc_id")), F.lit(False))
    before = F.when(~is_start, F.array().cast("array<int>")).when(F.col("_range") == 1, F.array(F.lit(0), F.lit(len(starts)))).otherwise(F.array(F.col("_range") - 1))
    own = F.struct(F.col("_range").alias("range"), F.lit(False).alias("guest"))
    places = F.concat(F.array(own), F.transform(before, lambda r: F.struct(r.alias("range"), F.lit(True).alias("guest"))))
    placed = ranges.withColumn("_place", F.explode(places))
    order = Window.partitionBy("_place.range").orderBy("_place.guest", "doc_id", F.xxhash64(*columns))
    led = placed.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
    return led.where(~F.col("_place.guest")).drop("_range", "_place")


def within_radius(queries: DataFrame, fingerprints: DataFrame, radius: int = 3, n_blocks: int = 6) -> DataFrame:
    """Pairs of a row of ``queries`` and one of ``fingerprints`` that differ in at most ``radius`` bits.

    Both have ``doc_id`` and ``fingerprint``. Returns ``doc_id``, ``other_id`` and
    ``distance``, without pairs of a row and itself. Fingerprints are cut into
    ``n_blocks`` blocks, of which so few can differ that some choice of the others is
    equal: a table for each choice, keyed by its blocks, finds every pair. Equal
    fingerprints are searched for once. Null fingerprints match nothing.
    """
    if not 0 <= radius < n_blocks:
        raise ValueError("radius must be below n_blocks")
    edges = [BITS * i // n_blocks for i in range(n_blocks + 1)]
    bits = lambda of: F.concat(*(F.lpad(F.bin(F.get(of, F.lit(i))), 64, "0") for i in range(2)))

    def tables(rows: DataFrame, name: str) -> DataFrame:
        distinct = rows.where(F.col("fingerprint").isNotNull()).select(F.col("fingerprint").alias(name)).distinct().withColumn("_bits", bits(F.col(name)))
        blocks = [F.substring("_bits", a + 1, b - a) for a, b in zip(edges, edges[1:], strict=False)]
        keys = [F.struct(F.lit(n).alias("n"), F.concat(*(blocks[i] for i in choice)).alias("key")) for n, choice in enumerate(combinations(range(n_blocks), n_blocks - radius))]
        return distinct.select(name, F.explode(F.array(*keys)).alias("_k")).select(name, "_k.*")

    near = tables(queries, "a").join(tables(fingerprints, "b"), ["n", "key"]).where(distance(F.col("a"), F.col("b")) <= radius).select("a", "b").distinct()
    near = stored(near, "near-fingerprints")
    left = queries.select("doc_id", F.col("fingerprint").alias("a"))
    right = fingerprints.select(F.col("doc_id").alias("other_id"), F.col("fingerprint").alias("b"))
    pairs = left.join(near, "a").join(right, "b").where("doc_id <> other_id")
    return pairs.select("doc_id", "other_id", distance(F.col("a"), F.col("b")).alias("distance"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of texts and of edited ones, whose second half is the next document's beginning.

    Returns ``doc_id``, ``n_chars``, ``edited`` (the text: the last half of the code
    points, rounded down, replaced by as many of the next document by ``doc_id``, or
    all it has), ``fingerprint``, ``edited_fingerprint`` and ``next_fingerprint``.
    Null texts count as empty; ``with_next`` says what follows what.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(texts.withColumn("fingerprint", fingerprint(F.col("text"))), ["text", "fingerprint"])
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    rows = rows.select("doc_id", F.length("text").cast("long").alias("n_chars"), edited.alias("edited"), "fingerprint", "next_fingerprint")
    return rows.withColumn("edited_fingerprint", fingerprint(F.col("edited")))
