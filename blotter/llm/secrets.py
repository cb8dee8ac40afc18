"""Finds secrets in text: by known shapes, and by the entropy of long strings.

A window slides over each candidate string. Counts of its characters are updated
as one enters and one leaves, and so is the sum that gives Shannon's entropy. Each
character class has its own bar. Strings of known harmless shapes are let go.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.spans import in_order, labelled, matches

KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)"""
ACCESS = r"AKIA[A-Z0-9]{12,}+"
HEX = r"(?<![0-9a-f])[0-9a-f]{32,}+"
#: Candidates: long unbroken strings with a digit and a letter.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]{20,}+"
#: Characters in a window, and the entropy in bits from which a window of a class is suspicious.
WINDOW = 20
CLASSES = {r"^[0-9a-f]+$|^[0-9A-F]+$": 3.0, r"^[0-9a-z_=-]+$|^[0-9A-Z_=-]+$": 3.5, r"": 3.7}
#: Harmless shapes: UUIDs, dates and times with a label, dashed or slashed plain words, and stand-ins.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^[A-Za-z]*[-_]?(19|20)[0-9]{2}[-_/]?[0-9]{2}[-_/]?[0-9]{2}[-_T0-9]*$",
    r"^[/_=+-]*([A-Za-z]+|[0-9]{1,4})([/_=+-]+([A-Za-z]+|[0-9]{1,4}))*[/_=+-]*$",
    r"(?i)example|placeholder|x{6,}|0{8,}|1234567",
)
_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/_=-"


def suspicious_part(value: Column) -> Column:
    """``first`` and ``last``: where the first and the last window over the bar end in ``value``, null if none is."""
    places = F.transform(F.split(value, ""), lambda c: F.position(c, F.lit(_ALPHABET)) - 1)
    leaving = F.concat(F.array_repeat(F.lit(-1), WINDOW), F.slice(places, 1, F.length(value) - WINDOW))
    bar = F.lit(None).cast("double")
    for shape, bits in reversed(CLASSES.items()):
        bar = F.when(value.rlike(shape), bits).otherwise(bar)
    # A window's entropy is log2(WINDOW) - sum(n * log2(n)) / WINDOW over the counts n of its characters.
    term = lambda n: F.when(n > 0, n * F.log2(n.cast("double"))).otherwise(0.0)

    def slide(state: Column, step: Column) -> Column:
        entering, leaving = step["entering"], step["leaving"]
        n_in, n_out = F.get(state["counts"], entering), F.get(state["counts"], leaving)
        changed = F.when(entering == leaving, 0.0).otherwise(
            term(n_in + 1) - term(n_in) + F.when(leaving >= 0, term(n_out - 1) - term(n_out)).otherwise(0.0)
        )
        counts = F.transform(state["counts"], lambda n, k: n + (k == entering).cast("int") - (k == leaving).cast("int"))
        ended = state["i"] - 1
        over = (ended >= WINDOW - 1) & (math.log2(WINDOW) - state["total"] / WINDOW >= state["bar"])
        return F.struct(
            (state["i"] + 1).alias("i"),
            counts.alias("counts"),
            (state["total"] + changed).alias("total"),
            state["bar"].alias("bar"),
            F.coalesce(state["first"], F.when(over, ended)).alias("first"),
            F.when(over, ended).otherwise(state["last"]).alias("last"),
        )

    nothing = F.lit(None).cast("int")
    start = F.struct(
        F.lit(0).alias("i"), F.array_repeat(F.lit(0), len(_ALPHABET)).alias("counts"), F.lit(0.0).alias("total"), bar.alias("bar"), nothing.alias("first"), nothing.alias("last")
    )
    # Each step judges the window before it, so one step more is made after the last character.
    after = F.array(F.struct(F.lit(-1).alias("entering"), F.lit(-1).alias("leaving")))
    steps = F.concat(F.arrays_zip(places.alias("entering"), leaving.alias("leaving")), after)
    return F.aggregate(steps, start, slide, lambda end: F.struct(end["first"].alias("first"), end["last"].alias("last")))


def _by_entropy(text: Column) -> Column:
    def harmless(value: Column) -> Column:
        found = F.lit(False)
        for shape in ALLOWED:
            found = found | value.rlike(shape)
        return found

    long_ones = F.filter(matches(text, CANDIDATE), lambda s: ~harmless(s["value"]))
    parts = F.transform(long_ones, lambda s: F.struct(s["start"].alias("start"), suspicious_part(s["value"]).alias("part")))
    found = F.filter(parts, lambda s: s["part"]["first"].isNotNull())
    return F.transform(
        found,
        lambda s: F.struct(F.lit("entropy").alias("kind"), (s["start"] + s["part"]["first"] - (WINDOW - 1)).alias("start"), (s["start"] + s["part"]["last"] + 1).alias("end")),
    )


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with two lists of ``kind``, ``start`` and ``end`` (code points, end exclusive).

    ``shaped`` has the strings of known shape: values assigned to a name like
    ``password`` (``assign``), access key ids (``access``) and long hexadecimal
    strings (``hex``). ``secrets`` has these and what only its entropy gives away
    (``entropy``): the part of a long string in suspicious windows, unless it
    overlaps one of known shape. Both are sorted by start, then kind.

    Needs ``text``; other columns pass through, columns of the new names are
    replaced. Null and empty texts have none.
    """
    text = F.col("text")
    value = lambda v: F.length(F.regexp_extract(v, ASSIGN, 1)) >= 8
    shaped = F.concat(labelled(matches(text, ASSIGN), "assign", value), labelled(matches(text, ACCESS), "access", lambda v: F.lit(True)), labelled(matches(text, HEX), "hex", lambda v: F.lit(True)))
    found = docs.withColumn("shaped", in_order(shaped, KINDS, by_start=True)).withColumn("secrets", _by_entropy(text))
    new = F.filter("secrets", lambda s: ~F.exists("shaped", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))
    return found.withColumn("secrets", in_order(F.concat("shaped", new), KINDS, by_start=True))
