"""Finds personal data in text: by exact formats, and by boosted trees over looser candidates.

Generous patterns propose spans that may overlap. Gradient-boosted trees judge each
by its format and the text before it. They learn from the exact formats and from
formats known to be wrong, such as dates, versions and failed check digits, but don't
see the marks that decide those (a plus sign, a check digit, an at sign), so that
they also know a phone number without its plus or an address with its signs spelt out.
On candidates kept from training, each kind gets the lowest threshold above which
enough are right; candidates that are neither right nor wrong are added from there on.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.shared import stored
from blotter.llm.spans import in_order, labelled, matches

KINDS = ("email", "ip", "card", "phone")
_MAILBOX = "[A-Za-z0-9._%+-]"
# A look-behind or the end of the last match keeps long runs from being tried at each of their characters.
EMAIL = rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Generous patterns for each kind; much of what they match is none, from which the trees learn.
CANDIDATES = {
    "email": rf"(?<!{_MAILBOX}){_MAILBOX}++\x20?(?:@|[\[(]at[\])])\x20?[A-Za-z0-9-]++(?:\x20?(?:\.|[\[(]dot[\])])\x20?[A-Za-z0-9-]++)*+",
    "ip": r"(?<![0-9.])[0-9]{1,3}(?:(?:\.|\[\.\]|\x20\.\x20)[0-9]{1,3}){1,5}(?![0-9])",
    "card": r"(?<![0-9])[0-9](?:[\x20./-]?[0-9]){7,19}+(?![0-9])",
    "phone": r"(?<![0-9])[(+]?[0-9](?:[\x20()./-]{0,2}[0-9]){3,14}+(?![0-9])",
}
_FEATURES = ["length", "digits", "marks", "groups", "longest", "variety", "after_word", "after_hint", *(f"as_{k}" for k in KINDS)]
_HINT = r"(?i)(mail|write|contact|tel|phone|call|fax|mobile|card|visa|pay|account|ip|host|server|address)\W*$"


def valid_ip(value: Column) -> Column:
    return ~F.exists(F.split(value, r"\."), lambda part: ~part.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"))


def valid_card(value: Column) -> Column:
    """Whether the digits' Luhn sum, in which every second one from the right counts double, ends in 0."""
    digits = F.lpad(F.regexp_replace(value, "[^0-9]", ""), 19, "0")
    doubled = F.translate(digits, "0123456789", "0246813579")
    return sum((F.substring(digits if i % 2 else doubled, i, 1).cast("int") for i in range(1, 20)), F.lit(0)) % 10 == 0


def _n_digits(value: Column) -> Column:
    return F.length(F.regexp_replace(value, "[^0-9]", ""))


def exact_spans(text: Column) -> Column:
    """Spans of the exact formats, by kind as listed and then by start."""
    found = F.concat(
        labelled(matches(text, EMAIL), "email", lambda v: F.lit(True)),
        labelled(matches(text, IP), "ip", valid_ip),
        labelled(matches(text, CARD), "card", valid_card),
        labelled(matches(text, PHONE), "phone", lambda v: _n_digits(v).between(9, 15)),
    )
    return in_order(found, KINDS, by_start=False)


def _candidates(text: Column) -> Column:
    before = lambda start: F.substring(text, F.greatest(start - 19, F.lit(1)), F.least(start, F.lit(20)))

    def of(kind: str, pattern: str) -> Column:
        span = lambda s: F.struct(F.lit(kind).alias("kind"), *(s[k].alias(k) for k in ("start", "end", "value")), before(s["start"]).alias("before"))
        return F.transform(matches(text, pattern), span)

    return F.concat(*(of(kind, pattern) for kind, pattern in CANDIDATES.items()))


def _plain(value: Column) -> Column:
    """``value`` with signs that were spelt out or bracketed put back."""
    for pattern, sign in ((r"\x20?[\[(]at[\])]\x20?|\x20?@\x20?", "@"), (r"\x20?[\[(]dot[\])]\x20?|\[\.\]|\x20\.\x20", ".")):
        value = F.regexp_replace(value, pattern, sign)
    return value


def known_wrong(kind: Column, value: Column) -> Column:
    """Whether the format of a candidate that isn't exact shows that it is no personal data."""
    n, date = _n_digits(value), value.rlike(r"^[0-9]{1,4}([./-])[0-9]{1,2}\1[0-9]{1,4}$")
    numbers = ~value.rlike("[0-9][^0-9]+[0-9]") | value.rlike(r"(^|[^0-9])[0-9]([^0-9]+[0-9])*[^0-9]+[0-9]([^0-9]|$)")
    return (
        F.when(kind == "email", ~_plain(value).rlike(f"^{EMAIL}$") | value.rlike(r"^[^\x20]+@[^\x20.]+$"))
        .when(kind == "ip", value.rlike("^[0-9.]+$") | ~_plain(value).rlike(r"^[0-9]+(\.[0-9]+){3}$") | ~valid_ip(_plain(value)))
        .when(kind == "card", ~n.between(13, 19) | ~valid_card(value))
        .otherwise(~n.between(9, 15) | date | numbers | value.rlike(r"^[0-9]+(\.[0-9]+)+$"))
    )


def _with_features(candidates: DataFrame) -> DataFrame:
    value, before = _plain(F.col("value")), F.col("before")
    runs = F.regexp_extract_all(value, F.lit("[0-9]+"), F.lit(0))
    columns = {
        "length": F.length(value),
        "digits": _n_digits(value),
        "marks": F.length(F.regexp_replace(value, "[A-Za-z0-9]", "")) - F.length(F.regexp_replace(value, r"[^+@]", "")),
        "groups": F.size(runs),
        "longest": F.coalesce(F.array_max(F.transform(runs, lambda r: F.length(r))), F.lit(0)),
        "variety": F.size(F.array_distinct(F.split(F.regexp_replace(value, "[+@]", ""), ""))),
        "after_word": before.rlike(r"\p{L}\W*$").cast("int"),
        "after_hint": before.rlike(_HINT).cast("int"),
        **{f"as_{k}": (F.col("kind") == k).cast("int") for k in KINDS},
    }
    return VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(candidates.withColumns({k: v.cast("double") for k, v in columns.items()})).drop(*_FEATURES)


def _judged(candidates: DataFrame, precision: float) -> DataFrame:
    """The candidates that the trees take for personal data, exact ones left out."""
    none = candidates.where("false").select("row", "kind", "start", "end")
    part = F.pmod(F.xxhash64("value", "before"), F.lit(3)).alias("part")
    known = stored(_with_features(candidates.where("label is not null")).select("kind", "label", "features", part), "pii-known")
    learnt = known.where("part <> 0")
    if learnt.select("label").distinct().count() < 2:
        return none
    model = GBTClassifier(labelCol="label", featuresCol="features", maxIter=20, maxDepth=4, seed=1).fit(learnt.select("features", "label"))
    chance = F.floor(F.element_at(vector_to_array("probability"), 2) * 100).alias("chance")
    tested = model.transform(known.where("part = 0")).groupBy("kind", chance).agg(F.sum("label").alias("right"), F.count("*").alias("n"))
    bars: dict[str, int] = {}
    for kind in KINDS:
        right = n = 0
        for row in sorted((r for r in tested.collect() if r["kind"] == kind), key=lambda r: -r["chance"]):
            right, n = right + row["right"], n + row["n"]
            if right >= precision * n:
                bars[kind] = row["chance"]
    if not bars:
        return none
    bar = F.lit(None).cast("int")
    for kind, least in bars.items():
        bar = F.when(F.col("kind") == kind, least).otherwise(bar)
    return model.transform(_with_features(candidates.where("label is null"))).where(chance >= bar).select("row", "kind", "start", "end")


def find_personal_data(docs: DataFrame, precision: float = 0.9) -> DataFrame:
    """``doc_id`` with two lists of ``kind``, ``start`` and ``end`` (code points, end exclusive), for each row of ``docs``.

    ``exact`` has e-mail addresses, IP addresses, card numbers with a right check
    digit, and phone numbers with a country code. ``found`` has these and what the
    trees add: candidates that overlap no exact span, longest first where they
    overlap each other. Both are sorted by kind (email, ip, card, phone), then start.

    The trees learn from all candidates that are exact or known to be wrong, but for a
    third of them, which set thresholds at which ``precision`` of that third are exact. If there are none to learn from, nothing is added. Null and empty texts have no spans.
    """
    text = F.col("text")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", exact_spans(text).alias("exact"), _candidates(text).alias("candidates"))
    rows = stored(rows, "pii-candidates")
    each = rows.where(F.size("candidates") > 0).select("row", "exact", F.explode("candidates").alias("c")).select("row", "exact", "c.*")
    touching = F.filter("exact", lambda s: (s["start"] < F.col("end")) & (F.col("start") < s["end"]))
    each = each.withColumn("touching", touching)
    same = F.exists("touching", lambda s: (s["kind"] == F.col("kind")))
    each = each.where(same | (F.size("touching") == 0)).drop("exact")
    each = each.withColumn("label", F.when(same, 1).when(known_wrong(F.col("kind"), F.col("value")), 0)).drop("touching")

    added = _judged(each, precision).groupBy("row").agg(F.collect_set(F.struct("kind", "start", "end")).alias("added"))
    size = lambda s: F.struct((s["start"] - s["end"]).alias("size"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))
    apart = F.aggregate(
        F.array_sort(F.transform("added", size)),
        F.array().cast("array<struct<kind:string,start:int,end:int>>"),
        lambda kept, s: F.when(F.exists(kept, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])), kept).otherwise(
            F.concat(kept, F.array(F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))))
        ),
    )
    out = rows.select("row", "doc_id", "exact").join(added, "row", "left")
    return out.select("doc_id", "exact", in_order(F.concat("exact", F.coalesce(apart, F.array())), KINDS, by_start=False).alias("found"))
