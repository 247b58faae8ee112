"""The main text of web pages by line-block distribution.

Markup is stripped to lines, one for each block. Summed over a sliding window of lines, text lengths rise
steeply where the article begins and fall where it ends, as menus, notices and footers count as empty. The
lines between the surge and the dive are the article, with the short ones beside them in the same element.
Where a page marks its article, the marks tell where it begins and ends.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from sanitas.llm.common import read

WINDOW = 3
#: Characters a window holds at least within an article, on pages that don't mark it.
SURGE = 86

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?>[^>"']++|"[^"]*+"|'[^']*+')*+)>""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)

INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark picture q rp rt ruby s samp "
    "small source span strike strong sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style textarea title noscript template iframe svg math object video audio canvas".split())
BOILERPLATE = set("head nav footer aside button select dialog menu".split())
#: Blocks of running text; what they lie in tells what belongs together.
PROSE = set("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre".split())
ARTICLE = set("article main".split())
ARTICLE_NAMES = set("article main articlebody".split())
BOILERPLATE_NAMES = set(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion nav navigation navbar menu menubar "
    "breadcrumb breadcrumbs header masthead footer sidebar aside complementary contentinfo search comment comments disqus respond "
    "replies cookie cookies consent notice notices notification alert popup modal overlay newsletter subscribe signup login share "
    "sharing social related recommended pagination pager toolbar widget".split()
)
#: Often longer than the article, so their length doesn't make them one.
REPLIES = set("comment comments disqus respond replies".split())
#: Wrappers within so many others, as on pages that never close them, count as part of these.
NESTED = 100


class State(NamedTuple):
    """What holds inside an element."""

    inside: bool = False  # in an article element
    junk: bool = False  # boilerplate for certain
    wrappers: tuple[int, ...] = ()  # forms and elements named like boilerplate around it, which may hold the whole page
    outside: int = 0  # how many of these lie around the article element
    place: int = 0  # the nearest element that isn't running text
    title: bool = False


class Line(NamedTuple):
    text: str
    inside: bool
    junk: bool
    place: int
    title: bool


def _names(attributes: str) -> set[str]:
    return {part for m in NAMES.findall(attributes) for part in re.split(r"[\s_\-]+", m.strip("\"'").lower())}


def _settled(lines: list[tuple[str, State]], replies: set[int]) -> list[Line]:
    """Decide which wrappers are boilerplate: not those around the page's only article or most of its text."""
    marked = any(x.inside and not x.junk and not x.wrappers for _, x in lines)
    freed: set[int] = set()
    if not marked:
        freed = {w for _, x in lines if x.inside and not x.junk and len(x.wrappers) == x.outside for w in x.wrappers}
    if not marked and not freed:
        held: Counter[int] = Counter()
        for text, x in lines:
            if not x.junk:
                held.update(dict.fromkeys(x.wrappers, len(text)))
        total = sum(len(text) for text, x in lines if not x.junk)
        freed = {w for w, n in held.items() if n >= SURGE and 2 * n > total and w not in replies}
    return [Line(text, x.inside, x.junk or not freed.issuperset(x.wrappers), x.place, x.title) for text, x in lines]


def lines_of(page: str) -> list[Line]:
    """The page's blocks in order."""
    lines: list[tuple[str, State]] = []
    open_: list[tuple[str, State]] = []
    held: list[str] = []
    replies: set[int] = set()
    now = State()
    at = 0

    def close_line() -> None:
        if text := " ".join(html.unescape("".join(held)).split()):
            lines.append((text, now))
        held.clear()

    while at < len(page):
        m = TAG.search(page, at)
        held.append(page[at : m.start() if m else len(page)])
        if not m:
            break
        at = m.end()
        if not m[2]:
            continue
        tag, attributes = m[2].lower(), m[3] or ""
        if m[1]:
            depth = next((i for i in range(len(open_) - 1, -1, -1) if open_[i][0] == tag), None)
            if tag not in INLINE or depth is not None and open_[depth][1] != now:
                close_line()
            if depth is not None:
                del open_[depth:]
                now = open_[-1][1] if open_ else State()
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        names = _names(attributes) if attributes else set()
        is_article = tag in ARTICLE or bool(names & ARTICLE_NAMES)
        is_junk = tag in BOILERPLATE or tag == "header" and not now.inside or bool(attributes and HIDDEN.search(attributes))
        is_wrapper = tag == "form" or tag not in ARTICLE | {"body", "html"} and not is_article and bool(names & BOILERPLATE_NAMES)
        if tag not in INLINE or is_junk or is_wrapper:
            close_line()
        if tag in VOID or attributes.endswith("/") and tag in INLINE:
            continue
        if tag == "p":  # a paragraph ends where the next begins
            while open_ and open_[-1][0] in INLINE | {"p"} and any(t == "p" for t, _ in open_):
                open_.pop()
            now = open_[-1][1] if open_ else State()
        if is_wrapper and names & REPLIES:
            replies.add(at)
        now = State(
            now.inside or is_article, now.junk or is_junk, now.wrappers + (at,) * (is_wrapper and len(now.wrappers) < NESTED),
            len(now.wrappers) if is_article and not now.inside else now.outside,
            now.place if tag in INLINE | PROSE else at, now.title or tag == "h1",
        )
        open_.append((tag, now))
    close_line()
    return _settled(lines, replies)


def main_text(page: str | None) -> str:
    """The article's blocks, one a line; empty if there is none."""
    lines = lines_of(page or "")
    if any(x.inside and not x.junk for x in lines):
        return "\n".join(x.text for x in lines if x.inside and not x.junk)
    lengths = [0 if x.junk else len(x.text) for x in lines]
    ahead = [sum(lengths[i : i + WINDOW]) for i in range(len(lengths))]
    behind = [sum(lengths[max(0, i + 1 - WINDOW) : i + 1]) for i in range(len(lengths))]
    least = min(SURGE, max(ahead, default=0))
    if not least:
        return ""
    # The line that lifts the sums over the threshold, and the one after which they fall below it for good.
    first, last = sorted((next(i for i, n in enumerate(behind) if n >= least), max(i for i, n in enumerate(ahead) if n >= least)))
    places = {x.place for x in lines[first : last + 1] if not x.junk}
    belongs = [x.junk or x.place in places for x in lines]
    titles = [i for i in range(first) if lines[i].title and not lines[i].junk]
    while first and belongs[first - 1]:
        first -= 1
    while last + 1 < len(lines) and belongs[last + 1]:
        last += 1
    return "\n".join(x.text for x in lines[min([first, *titles[-1:]]) : last + 1] if not x.junk)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """`page_id, url, text`: one row per page. White space inside a block becomes one space.

    A null or empty page, or one without an article, gives an empty text. Repeated rows each give a row.
    Other columns are not read.
    """

    @F.pandas_udf("string")
    def extract(texts: pd.Series) -> pd.Series:
        return texts.map(main_text, na_action=None)

    return pages.select("page_id", "url", extract("html").alias("text"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of all `pages` with its length."""
    return extract_main_text(read(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))
