"""The main text of web pages, with what a site repeats taken out.

The pages of one host are merged into a site style tree: its nodes are the labelled
parts of pages. A part that is laid out alike and says the same on page after page
has low entropy and so little importance; it is cut from every page. What tags and
labels give away as menus, adverts and the like goes as well, also where a host has
too few pages to compare.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.llm.shared import stored

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|template|noscript|textarea|title|svg|iframe|select|object)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<rest>(?:[^>"']++|"[^"]*+"|'[^']*+')*+>|[^>]*+(?:>|\Z))|<[!?][^>]*+(?:>|\Z)""",
    re.S | re.I,
)
_LABEL = re.compile(r"""\b(class|id|role|hidden|aria-hidden|style)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>"']+))?""", re.I)
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_BLOCK = set(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: What an opening tag ends, if it is still open, and where the search for it stops.
_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"})}
_ASIDE_TAGS = set("nav footer aside form button dialog menu head".split())
_ASIDE_ROLES = set("navigation banner contentinfo complementary search dialog alertdialog form menu menubar toolbar".split())
_ASIDE_LABELS = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|adsense|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|login|menu|modal|nav|navbar|navigation|"
    r"newsletter|notices?|pager|pagination|popup|promo|promotion|related|replies|respond|search|share|sharing|sidebar|signup|social|sponsor|sponsored|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.I,
)
_HEADER_LABELS = re.compile(r"(?:^|[\s_-])(?:header|masthead)(?:$|[\s_-])", re.I)
#: Parts of labels that say what an element has, lacks or is about, not what it is.
_ABOUT = re.compile(r"(?<![^\s_-])(?:has|no|with|without|category|tag)[_-]\S*", re.I)
#: Readers' words can be longer than the article.
_COMMENT_LABELS = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|replies|respond)(?:$|[\s_-])", re.I)


class _Label(NamedTuple):
    """A label that speaks for setting its element aside, by the element's place in the page."""

    at: int
    comments: bool


class Block(NamedTuple):
    text: str
    #: The labelled part of the page that holds the block, and the tag it is set in.
    part: str
    tag: str
    #: 2 inside an article, 1 inside the main element, 0 elsewhere.
    main: int
    #: Where the outermost article around it starts, or -1.
    article: int
    labels: tuple[_Label, ...]


class _Element(NamedTuple):
    tag: str
    part: str
    main: int
    article: int
    labels: tuple[_Label, ...]
    aside: bool


def _element(tag: str, rest: str, at: int, above: _Element) -> _Element:
    labels = {k.lower(): (v or "").strip("\"'") for k, v in _LABEL.findall(rest)} if len(rest) > 1 else {}
    main = max(above.main, 2 if tag == "article" else tag == "main")
    name = " ".join(filter(None, (labels.get("class"), labels.get("id"))))
    aside = above.aside or tag in _ASIDE_TAGS or labels.get("role", "").lower() in _ASIDE_ROLES or (tag == "header" and not main)
    article = at if tag == "article" and above.article < 0 else above.article
    marks = above.labels
    if name and not aside and tag not in ("html", "body", "main", "article"):
        says = _ABOUT.sub("", name)
        if _ASIDE_LABELS.search(says) or (not main and _HEADER_LABELS.search(says)):
            marks = (*marks, _Label(at, bool(_COMMENT_LABELS.search(says))))
    hidden = "hidden" in labels or labels.get("aria-hidden", "").lower() == "true" or re.search(r"display\s*:\s*none", labels.get("style", ""), re.I)
    labelled = name or tag in ("article", "main", "nav", "footer", "header", "aside", "form", "section")
    return _Element(tag, f"{above.part}/{tag}.{name}" if labelled else above.part, main, article, marks, aside or bool(hidden))


def blocks(page: str) -> Iterator[tuple[Block, bool]]:
    """The blocks of text of a page in order, and whether tags, roles or hiding set each aside."""
    top = _Element("", "", 0, -1, (), False)
    stack, parts, at = [top], [], 0

    def flush() -> Iterator[tuple[Block, bool]]:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            e = stack[-1]
            yield Block(text, e.part, e.tag, e.main, e.article, e.labels), e.aside

    def close(tags: set[str], until: set[str]) -> None:
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in tags:
                del stack[i:]
                return
            if stack[i].tag in until:
                return

    for token in _TOKEN.finditer(page):
        parts.append(page[at : token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag in _BLOCK:
            yield from flush()
        elif tag == "br":
            parts.append(" ")
        if token["end"]:
            if any(e.tag == tag for e in stack):
                if tag not in _BLOCK and (stack[-1].aside or stack[-1].labels):
                    yield from flush()
                close({tag}, set())
        elif tag not in _VOID:
            if tag == "body":
                del stack[1:]
            elif tag in _BLOCK:
                close({"p"}, {"table", "div", "article", "section", "td", "li", "blockquote"})
                close(*_ENDS.get(tag, (set(), {""})))
            element = _element(tag, token["rest"], token.start(), stack[-1])
            if tag in _BLOCK or element.aside and not stack[-1].aside or element.labels != stack[-1].labels:
                if tag not in _BLOCK:
                    yield from flush()
                stack.append(element)
    parts.append(page[at:])
    yield from flush()


def _size(found: list[Block]) -> int:
    return sum(len(b.text) for b in found)


def _without_labelled(found: list[Block]) -> list[Block]:
    """The blocks that no label sets aside.

    A label doesn't count on an element that holds most of the text (comments: nearly
    all), or an article longer than all that would be left.
    """
    held, articles = Counter(), Counter()
    for b in found:
        held.update(dict.fromkeys(b.labels, len(b.text)))
        if b.article >= 0:
            articles[b.article] += len(b.text)
    total = _size(found)
    void = {label for label, n in held.items() if n > total * (0.9 if label.comments else 0.5)}
    left = [b for b in found if void.issuperset(b.labels)]
    for article, n in articles.most_common(1):
        if n > _size(left):
            void |= {label for b in found if b.article == article for label in b.labels if label.at < article and not label.comments}
            left = [b for b in found if void.issuperset(b.labels)]
    return left


def _with_headings(found: list[Block], level: int) -> list[Block]:
    """The blocks at ``level`` or further in, and headings before them: in the main element all, elsewhere those next to them."""
    kept, leads = [], False
    for b in reversed(found):
        if b.main >= level or leads and re.fullmatch("h[1-6]", b.tag):
            kept.append(b)
            leads = True
        elif b.main == 0:
            leads = False
    return kept[::-1]


def main_text(page: str, unimportant: set[int]) -> str:
    """The blocks of the article, or else of the main element or the page, without unimportant parts; joined by empty lines.

    The article or main element counts if it holds at least half of the text. The
    headings that lead to it stay. ``unimportant`` has checksums of parts. If these
    hold all the text there is, it stays; so does a part with three quarters
    of the text outside lists, as hosts also repeat articles.
    """
    kept = _without_labelled([b for b, aside in blocks(page) if not aside])
    sizes = Counter()
    for b in kept:
        sizes[b.part] += len(b.text) * (b.tag != "li")
    most = {part for part, n in sizes.items() if 4 * n > 3 * sizes.total()}
    kept = [b for b in kept if b.part in most or crc32(b.part.encode()) not in unimportant] or kept
    level = next(i for i in (2, 1, 0) if 2 * _size([b for b in kept if b.main >= i]) >= _size(kept))
    return "\n\n".join(b.text for b in _with_headings(kept, level))


def unimportant_parts(pages: DataFrame, least: float = 0.4, min_pages: int = 8) -> DataFrame:
    """``host`` and ``parts``: checksums of the parts that matter little on the host's pages.

    A part's importance mixes the entropy of its layouts over pages with how far its
    blocks of text are its pages' own; the more layouts it has, the more they count.
    Equal pages count once. Parts on fewer than ``min_pages`` pages, and an article as a whole, aren't judged.
    """

    def observe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = []
            for page in batch.column(2).to_pylist():
                layouts: dict[str, list[str]] = {}
                texts = []
                for block, _ in blocks(page or ""):
                    if block.part and not re.search(r"/(article|main)\.[^/]*$", block.part):
                        layouts.setdefault(block.part, []).append(block.tag)
                        texts.append({"part": crc32(block.part.encode()), "is_layout": False, "value": crc32(block.text.encode())})
                seen.append(texts + [{"part": crc32(part.encode()), "is_layout": True, "value": crc32(" ".join(tags).encode())} for part, tags in layouts.items()])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(seen, kind)], ["host", "page", "seen"])

    kind = pa.list_(pa.struct([("part", pa.int64()), ("is_layout", pa.bool_()), ("value", pa.int64())]))
    seen = pages.select("host", F.xxhash64("html").alias("page"), "html").mapInArrow(observe, "host string, page long, seen array<struct<part:long,is_layout:boolean,value:long>>")
    different = seen.groupBy("host", "page").agg(F.any_value("seen").alias("seen")).select("host", F.inline("seen"))
    counts = different.groupBy("host", "part", "is_layout", "value").agg(F.count("*").cast("double").alias("n"))
    layout, n = F.col("is_layout"), F.col("n")
    parts = counts.groupBy("host", "part").agg(
        F.sum(F.when(layout, n)).alias("pages"),
        F.count_if(layout).alias("layouts"),
        F.sum(F.when(layout, n * F.ln(n))).alias("layout_sum"),
        F.sum(F.when(~layout, n * F.ln(n))).alias("text_sum"),
        F.sum(F.when(~layout, n)).alias("texts"),
    )
    parts = parts.where(F.col("pages") >= min_pages)
    by_layout = 1 - F.col("layout_sum") / F.col("pages") / F.ln("pages")
    by_text = F.greatest(F.lit(0.0), 1 - F.col("text_sum") / F.col("texts") / F.ln("pages"))
    weight = F.pow(F.lit(0.9), F.col("layouts"))
    low = parts.where((1 - weight) * by_layout + weight * by_text < least)
    return low.groupBy("host").agg(F.collect_set("part").alias("parts"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, its main text, and ``n_chars``, that text's code points.

    Needs ``url`` and ``html``; other columns pass through, columns of the new names
    are replaced. White space within a block becomes one space, and blocks are
    joined by an empty line. A null or empty page has an empty text. Pages without a
    proper URL count as one host.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    pages = pages.drop("text", "n_chars")
    low = stored(unimportant_parts(pages.select(host.alias("host"), "html")), "unimportant-parts").toDF("_host", "_parts")

    @F.arrow_udf(T.StringType())
    def text(html_: pa.Array, parts: pa.Array) -> pa.Array:
        return pa.array([main_text(h or "", set(p or ())) for h, p in zip(html_.to_pylist(), parts.to_pylist(), strict=True)], pa.string())

    joined = pages.join(low, host == F.col("_host"), "left")
    return joined.withColumn("text", text("html", "_parts")).withColumn("n_chars", F.length("text").cast("long")).drop("_host", "_parts")
