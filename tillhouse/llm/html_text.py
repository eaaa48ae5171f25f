"""The main text of web pages, found by text-to-tag-path ratios.

A page is a list of text blocks, each under the path of tags from the root. Main
text has much text and punctuation per block of its path, and few links; menus and
notices have little. The ratios of each path are smoothed over its neighbours on the
page, fused into one score and held against a threshold. The element that contains
all chosen blocks is the article, and all its blocks belong to the text, short
headings and paragraphs too.

Elements that say what they are (``nav``, ``footer``, class ``cookie-notice``, ...)
are left out beforehand, unless only a name says so and they hold most of the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>""", re.S)
ATTRIBUTE = re.compile(r"""([\w:-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Their content is no text of the page.
RAW = set("script style template noscript textarea iframe svg object canvas select title annotation".split())
#: Tags within running text; all others begin and end blocks.
INLINE = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr "
    "math semantics mrow mi mo mn ms mtext mspace mstyle mfrac msqrt mroot msub msup msubsup munder mover munderover".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: An opened block closes an open one of these, as their end tags may be left out.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
BESIDE_TEXT = set("head nav footer aside form button dialog menu".split())
BESIDE_NAMES = set(
    "ad ads advert adverts advertisement sponsor sponsored promo banner nav navbar navigation menu breadcrumb "
    "breadcrumbs pagination pager header masthead footer sidebar aside widget cookie cookies consent gdpr notice "
    "notices alert popup modal overlay newsletter subscribe subscription signup login search share sharing social "
    "related recommended comment comments reply replies disqus respond form copyright contentinfo complementary".split()
)
#: What elements are for, as the other words of such a name: "ad-box", "share-links".
PLAIN_NAMES = set(
    "a area bar block bottom box btn button buttons container content group inner item items left link links list main "
    "module outer panel right row section site slot text title top unit wrap wrapper".split()
)
WHOLE = {"html", "body", "main", "article"}
HEADING = set("h1 h2 h3 h4 h5 h6".split())
#: Elements known by tag or hidden are left out; those known by name only if they are a lesser part of the text.
SURE, NAMED = 2, 1
#: A path is content if its score is at least this part of the best path's.
THRESHOLD = 0.2


class Block(NamedTuple):
    """One block of text; ``path`` names its elements and ``elements`` numbers them."""

    path: tuple[str, ...]
    elements: tuple[int, ...]
    text: str
    linked: int


def _beside(tag: str, attributes: str, inside: list[str]) -> int:
    """SURE or NAMED if the element is not of the article as far as its tag and attributes tell, else 0."""
    if tag in BESIDE_TEXT or (tag == "header" and "article" not in inside and "main" not in inside):
        return SURE
    if tag in WHOLE or not attributes.strip():
        return 0
    found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)}
    if "hidden" in found or re.search(r"display\s*:\s*none", found.get("style", "")):
        return SURE
    if tag in HEADING or tag in INLINE:
        return 0
    # The ids of an article's sections often repeat their headings.
    keys = ("class", "role") if tag == "section" and ("article" in inside or "main" in inside) else ("class", "id", "role")
    return NAMED * any(map(_names_other, " ".join(found.get(k, "") for k in keys).split()))


def _names_other(name: str) -> bool:
    """Whether a whole class name says that an element is not of the article: ``ad-box``, but not ``has-sidebar``."""
    words = {word.lower() for word in NAME.findall(name)}
    return not words.isdisjoint(BESIDE_NAMES) and words <= BESIDE_NAMES | PLAIN_NAMES


def _without_named(found: list[Block], named: set[int]) -> list[Block]:
    """Leaves out the ``named`` elements, but none with over half of the text (that of articles, if there are any)."""
    if not named:
        return found
    counted = [b for b in found if "article" in b.path or "main" in b.path] or found
    held: dict[int, int] = {}
    for block in counted:
        for element in named.intersection(block.elements):
            held[element] = held.get(element, 0) + len(block.text)
    half = sum(len(b.text) for b in counted) / 2
    dropped = {element for element in named if held.get(element, 0) <= half}
    return [b for b in found if dropped.isdisjoint(b.elements)]


def blocks(html: str) -> list[Block]:
    """The page's blocks of text outside elements that are known not to be the article."""
    found: list[Block] = []
    stack: list[tuple[str, int, int]] = []  # tag, number of the element, whether it is beside the text
    named: set[int] = set()
    parts: list[str] = []
    linked, in_link, number, at = 0, False, 0, 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text and not any(beside == SURE for _, _, beside in stack):
            named.update(n for _, n, beside in stack if beside)
            found.append(Block(tuple(t for t, _, _ in stack), tuple(n for _, n, _ in stack), text, linked))
        parts.clear()
        linked = 0

    def leave(tags: set[str], within: int = 0) -> None:
        for i in range(len(stack) - 1, within - 1, -1):
            if stack[i][0] in tags:
                del stack[i:]
                return

    while match := TAG.search(html, at):
        parts.append(html[at : match.start()])
        linked += in_link * (match.start() - at)
        at = match.end()
        ending, tag, attributes = match[1], (match[2] or "").lower(), match[3]
        if not tag:
            continue
        if tag == "a":
            in_link = not ending
        if tag in RAW and not ending:
            if not attributes.endswith("/"):
                end = re.compile(f"</{tag}[^>]*>", re.I).search(html, at)
                at = end.end() if end else len(html)
        elif tag == "br":
            parts.append(" ")
        elif tag in INLINE:
            if not ending and stack and tag not in VOID and (beside := _beside(tag, attributes, [t for t, _, _ in stack])):
                close_block()
                stack.append((tag, number := number + 1, beside))
            elif ending and stack and stack[-1][0] == tag:
                close_block()
                stack.pop()
        else:
            close_block()
            if ending:
                leave({tag})
            elif tag not in VOID:
                if stack and stack[-1][0] == "p":
                    stack.pop()
                if tag in CLOSED_BY:
                    lists = [i for i, s in enumerate(stack) if s[0] in ("ul", "ol", "dl", "table")]
                    leave(CLOSED_BY[tag], lists[-1] if lists else 0)
                beside = _beside(tag, attributes, [t for t, _, _ in stack])
                stack.append((tag, number := number + 1, beside))
    parts.append(html[at:])
    close_block()
    return _without_named(found, named)


def path_scores(page: list[Block]) -> dict[tuple[str, ...], float]:
    """The fused score of each tag path: text and punctuation per block, smoothed, without links."""
    length: dict[tuple[str, ...], list[float]] = {}
    for block in page:
        sums = length.setdefault(block.path, [0, 0, 0, 0])
        marks = sum(map(block.text.count, ".,;:!?。，！？"))
        for i, x in enumerate((1, len(block.text), marks, min(block.linked, len(block.text)))):
            sums[i] += x
    ratios = [(text / n, marks / n, 1 - links / text) for n, text, marks, links in length.values()]

    def smooth(values: list[float]) -> list[float]:
        padded = [values[0], *values, values[-1]]
        return [(a + 2 * b + c) / 4 for a, b, c in zip(padded, padded[1:], padded[2:], strict=False)]

    if not ratios:
        return {}
    texts, marks, own = (list(x) for x in zip(*ratios, strict=True))
    fused = [t * (1 + m) * o for t, m, o in zip(smooth(texts), smooth(marks), own, strict=True)]
    return {
        path: score * (4 if "article" in path or "main" in path else 1)
        for path, score in zip(length, fused, strict=True)
    }


def main_text(html: str | None) -> str:
    """The article's blocks, joined by blank lines; empty if there is none.

    Character references are decoded, and white space within a block is one space.
    """
    page = blocks(html or "")
    scores = path_scores(page)
    least = THRESHOLD * max(scores.values(), default=0)
    chosen = [b for b in page if scores[b.path] >= least]
    if not chosen:
        return ""
    # The innermost element that holds all chosen blocks adds its short ones. If that is the
    # whole page, only those between chosen blocks and a heading before them are added.
    shared = set(chosen[0].elements[:-1]).intersection(*(b.elements for b in chosen))
    root = max(shared, default=None)
    at = [i for i, b in enumerate(page) if scores[b.path] >= least]
    first, last = at[0], at[-1]
    if root is not None and chosen[0].path[chosen[0].elements.index(root)] not in ("html", "body"):
        return "\n\n".join(b.text for b in page if root in b.elements)
    return _from_heading(page, first, last)


def _from_heading(page: list[Block], first: int, last: int) -> str:
    """The blocks from ``first`` to ``last``, and those from a heading shortly before them.

    Up to two other blocks beside the heading may follow it, such as a byline.
    """
    beside = page[first].elements[:-1]
    for i in range(first - 1, -1, -1):
        if HEADING & set(page[i].path):
            first = i
        elif first - i > 2 or page[i].elements[:-1] != beside or 2 * page[i].linked > len(page[i].text):
            break
    return "\n\n".join(b.text for b in page[first : last + 1])


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page.

    ``pages`` has page_id, url and html; other columns are ignored. A page that is NULL,
    empty or has no article gets the empty text.
    """

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column("html")]
            sizes = pa.array(map(len, texts), pa.int64())
            yield pa.record_batch(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), sizes],
                ["page_id", "url", "text", "n_chars"],
            )

    pages = pages.select(F.col("page_id").cast("long"), "url", "html")
    return pages.mapInArrow(of, "page_id long, url string, text string, n_chars long")


def html_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(spark.read.parquet(f"{folder}/pages.parquet"))
