"""Main text of web pages by the distribution of text over line blocks.

Markup is stripped to lines, one per block element. Text lengths are summed over a
sliding window of lines: the sum surges where the article begins and dives where it
ends. All lines between the first surge and the last dive are kept, and all of an article
or main element. Menus, notices and the like are known by their elements and names; they
are left out wherever they stand, and the lines around them count as neighbours.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructType

WINDOW = 3

#: Elements whose content is never article text.
_DROPPED = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[|<(script|style|noscript|template|svg|math|iframe|object|select|textarea|title|button)\b"
                      r"(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)", re.I | re.S)
_TAG = re.compile(r"<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_HIDDEN = re.compile(r"\shidden(?=[\s=/]|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)

_CONTAINERS = frozenset("div section main article nav header footer aside form ul ol dl table blockquote figure details dialog body".split())
_BLOCKS = _CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th pre hr address figcaption caption summary fieldset legend head html".split())
_ARTICLE = frozenset(("article", "main"))
_OUTSIDE = frozenset("nav footer aside form dialog".split())
#: How sure an excluded container is: a form may wrap a whole page, a name may belong to its layout.
_FORM, _NAMED, _SURE = 1, 2, 3
#: The surest exclusion that these elements end, as they say where the content is.
_RESETS = {"article": _FORM, "main": _NAMED}
#: Words that may stand beside those below in a compound name, as in "site-footer"; "has-sidebar" names a layout.
_PLACES = frozenset("""site page main global top bottom left right primary secondary bar box block wrap wrapper container inner outer list section area
    links posts articles stories items item body form unit slot buttons icons""".split())
#: Words in a class, id or role that mark something other than the article.
_OUTSIDE_NAMES = frozenset("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu menubar
    breadcrumb breadcrumbs header masthead topbar footer contentinfo sidebar aside complementary cookie cookies consent gdpr notice notices alert popup
    modal overlay newsletter subscribe subscription signup login search comment comments disqus reply replies respond share sharing social related
    recommended recommendations pagination pager widget toolbar copyright""".split())


def _lines(html: str) -> list[tuple[str, int, bool]]:
    """Text lines without known surroundings: text, characters outside links, and whether an article or main element holds it."""
    lines: list[tuple[str, int, bool]] = []
    parts: list[str] = []
    opened: list[tuple[str, int]] = []
    linked, in_link, outside, at = 0, False, 0, 0

    def end_line() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text and not outside:
            lines.append((text, max(0, len(text) - linked), any(x in _ARTICLE for x, _ in opened)))
        parts.clear()
        linked = 0

    def add(raw: str) -> None:
        nonlocal linked
        text = unescape(raw)
        parts.append(text)
        if in_link:
            linked += len(text)

    html = _DROPPED.sub(" ", html)
    for tag in _TAG.finditer(html):
        add(html[at: tag.start()])
        at = tag.end()
        closing, name, rest = tag[1], (tag[2] or "").lower(), tag[3] or ""
        if name == "a":
            in_link = not closing
        elif name == "br":
            parts.append(" ")
        if name not in _BLOCKS:
            continue
        end_line()
        in_link = False
        if name not in _CONTAINERS or rest.endswith("/"):
            continue
        if closing:
            places = [i for i, (x, _) in enumerate(opened) if x == name]
            if places:
                outside = opened[places[-1]][1]
                del opened[places[-1]:]
            continue
        opened.append((name, outside))
        if name in _ARTICLE or name == "body":
            if outside <= _RESETS.get(name, 0):
                outside = 0
            continue
        in_article = any(x == "article" for x, _ in opened)
        known = _OUTSIDE_NAMES - {"header"} if in_article else _OUTSIDE_NAMES  # an article's header is its own headline block
        names = [set(re.findall("[a-z]{2,}", x)) for x in " ".join("".join(m) for m in _NAMES.findall(rest)).lower().split()]
        if name == "form":
            outside = max(outside, _FORM)
        elif name in _OUTSIDE or name == "header" and not in_article:
            outside = _SURE
        if _HIDDEN.search(rest):
            outside = _SURE
        elif any(x & known and x <= known | _PLACES for x in names):
            outside = max(outside, _NAMED)
    add(html[at:])
    end_line()
    return lines


def main_text(html: str) -> str:
    """The article of one page, one line per block.

    The surge threshold is a share of the page's own largest window, so short articles count too.
    """
    lines = _lines(html)
    weights = [w for _, w, _ in lines] + [0] * WINDOW
    sums = [sum(weights[i: i + WINDOW]) for i in range(len(lines))]
    surge = min(80, max(sums, default=0) / 5)
    found, inside = [], False
    for i, ahead in enumerate(sums):
        if not inside:
            inside = ahead >= surge and weights[i] > 0
        elif not ahead:
            inside = False
        if inside:
            found.append(i)
    return "\n".join(text for i, (text, _, marked) in enumerate(lines) if marked or found and found[0] <= i <= found[-1])


def extract_text(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with the main text of every page; a null or empty page, or one without article, gives ''.

    Character references are decoded and white space inside a block becomes one space. A
    column named like the result is replaced.
    """
    pages = pages.drop(into) if into != html else pages
    at = pages.columns.index(html)
    schema = StructType([*pages.schema.fields]).add(into, StringType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py() or "") for x in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], schema.names)

    return pages.mapInArrow(run, schema)
