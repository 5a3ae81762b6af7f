"""The main text of web pages, from a flat list of their text blocks.

A page is cut into blocks at its block-level tags. Each block is described by
its number of words and share of linked words, those of the blocks before and
after it, and where it stands: in an article, in a part marked as a menu,
footer, advert or the like, or in one whose name only hints at such things. A
decision tree, trained on the small labelled table below, tells which blocks
belong to the main text. Words and links decide where no mark does: on pages
without an article element, and in parts with a hint, such as a section named
"related-work", which may be a chapter or a list of links.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled blocks. Columns: words, share of linked words, the same of the block before and after, whether the part it
#: stands in isn't content (2 marked so, 1 a hint, 0 neither), where the article is (1 around it, 0 the page has none, -1 elsewhere), main text or not.
BLOCKS = np.array([
    # words, links, before, links, after, links, aside, article, main
    (9, 0.0, 6, 1.0, 80, 0.0, 0, 1, 1), (80, 0.0, 9, 0.0, 45, 0.1, 0, 1, 1), (2, 0.0, 45, 0.0, 60, 0.0, 0, 1, 1), (1, 0.0, 1, 0.0, 1, 0.0, 0, 1, 1),
    (6, 1.0, 70, 0.0, 50, 0.0, 0, 1, 1), (30, 0.6, 20, 0.0, 8, 1.0, 0, 1, 1), (4, 0.0, 0, 0.0, 0, 0.0, 0, 1, 1), (120, 0.0, 1, 1.0, 12, 0.0, 0, 1, 1),
    (3, 1.0, 3, 1.0, 3, 1.0, 2, 1, 0), (25, 0.0, 90, 0.0, 60, 0.0, 2, 1, 0), (60, 0.0, 40, 0.0, 40, 0.0, 2, 1, 0), (2, 0.0, 70, 0.0, 0, 0.0, 2, 1, 0),
    (1, 1.0, 1, 1.0, 1, 1.0, 2, -1, 0), (12, 0.0, 1, 1.0, 9, 0.0, 2, -1, 0), (40, 0.0, 12, 0.0, 30, 0.0, 2, -1, 0), (7, 0.1, 80, 0.0, 0, 0.0, 2, -1, 0),
    (1, 1.0, 1, 1.0, 1, 1.0, 0, -1, 0), (9, 0.0, 3, 1.0, 10, 0.0, 0, -1, 0), (35, 0.0, 60, 0.0, 8, 0.0, 0, -1, 0), (70, 0.0, 6, 0.0, 90, 0.0, 0, -1, 0),
    (1, 1.0, 0, 0.0, 1, 1.0, 2, 0, 0), (30, 0.0, 80, 0.0, 4, 1.0, 2, 0, 0), (90, 0.0, 60, 0.0, 50, 0.0, 2, 0, 0), (5, 0.0, 2, 1.0, 70, 0.0, 2, 0, 0),
    (90, 0.0, 7, 0.0, 60, 0.0, 0, 0, 1), (45, 0.1, 90, 0.0, 70, 0.0, 0, 0, 1), (28, 0.0, 5, 1.0, 40, 0.0, 0, 0, 1), (18, 0.0, 60, 0.0, 2, 1.0, 0, 0, 1),
    (7, 0.0, 3, 1.0, 60, 0.0, 0, 0, 1), (4, 0.0, 50, 0.0, 80, 0.0, 0, 0, 1), (8, 0.0, 70, 0.0, 30, 0.0, 0, 0, 1), (25, 0.2, 30, 0.0, 25, 0.0, 0, 0, 1),
    (30, 0.0, 3, 1.0, 0, 0.0, 0, 0, 1), (60, 0.0, 0, 0.0, 0, 0.0, 0, 0, 1), (15, 0.0, 0, 0.0, 0, 0.0, 0, 0, 1), (22, 0.0, 2, 1.0, 3, 1.0, 0, 0, 1),
    (100, 0.1, 10, 0.0, 2, 1.0, 0, 0, 1), (40, 0.0, 100, 0.0, 3, 0.0, 0, 0, 1), (16, 0.0, 20, 0.0, 10, 0.0, 0, 0, 1), (13, 0.0, 9, 0.0, 14, 0.0, 0, 0, 1),
    (24, 0.3, 4, 0.0, 6, 0.0, 0, 0, 1), (65, 0.2, 2, 1.0, 2, 1.0, 0, 0, 1), (5, 0.0, 18, 0.0, 22, 0.0, 0, 0, 1), (3, 0.0, 8, 1.0, 35, 0.0, 0, 0, 1),
    (40, 0.6, 80, 0.0, 60, 0.0, 0, 0, 0), (10, 0.8, 30, 0.0, 40, 0.0, 0, 0, 0), (3, 1.0, 80, 0.0, 70, 0.0, 0, 0, 0), (60, 0.9, 0, 0.0, 0, 0.0, 0, 0, 0),
    (3, 0.0, 0, 0.0, 2, 1.0, 0, 0, 0), (8, 0.0, 5, 1.0, 6, 1.0, 0, 0, 0), (7, 0.0, 40, 0.0, 2, 1.0, 0, 0, 0), (2, 0.0, 6, 0.0, 3, 0.0, 0, 0, 0),
    (2, 1.0, 2, 1.0, 2, 1.0, 0, 0, 0), (14, 0.9, 6, 1.0, 12, 0.9, 0, 0, 0), (35, 0.8, 4, 1.0, 60, 0.0, 0, 0, 0), (20, 1.0, 40, 0.0, 3, 1.0, 0, 0, 0),
    (4, 0.0, 2, 1.0, 3, 1.0, 0, 0, 0), (6, 0.0, 50, 0.0, 0, 0.0, 0, 0, 0), (5, 0.5, 3, 1.0, 4, 0.0, 0, 0, 0), (3, 0.0, 4, 1.0, 5, 0.0, 0, 0, 0),
    (60, 0.0, 50, 0.0, 40, 0.0, 1, 1, 1), (25, 0.1, 3, 0.0, 60, 0.0, 1, 1, 1), (14, 0.0, 80, 0.0, 30, 0.0, 1, 1, 1), (3, 0.0, 60, 0.0, 70, 0.0, 1, 1, 1),
    (4, 1.0, 60, 0.0, 5, 1.0, 1, 1, 0), (9, 0.9, 4, 1.0, 7, 1.0, 1, 1, 0), (2, 0.0, 70, 0.0, 6, 1.0, 1, 1, 0), (30, 0.8, 2, 0.0, 12, 0.9, 1, 1, 0),
    (70, 0.0, 40, 0.0, 60, 0.0, 1, 0, 1), (35, 0.1, 60, 0.0, 4, 0.0, 1, 0, 1), (6, 1.0, 30, 0.0, 8, 1.0, 1, 0, 0), (3, 0.0, 60, 0.0, 5, 1.0, 1, 0, 0),
    (5, 1.0, 5, 1.0, 4, 1.0, 1, -1, 0), (40, 0.0, 3, 1.0, 9, 0.0, 1, -1, 0), (12, 0.0, 2, 0.0, 5, 1.0, 1, -1, 0), (20, 0.7, 6, 1.0, 30, 0.0, 1, -1, 0),
    (2, 0.0, 80, 0.0, 0, 0.0, 0, 1, 1), (3, 0.0, 40, 0.0, 2, 1.0, 0, 1, 1), (1, 0.0, 3, 1.0, 60, 0.0, 0, 1, 1), (4, 1.0, 60, 0.0, 60, 0.0, 0, 1, 1),
    (2, 1.0, 2, 1.0, 3, 1.0, 0, 1, 1), (9, 0.9, 5, 0.0, 3, 1.0, 0, 1, 1), (12, 0.0, 2, 1.0, 3, 0.0, 0, 1, 1), (5, 0.0, 6, 0.0, 4, 0.0, 0, 1, 1),
    (6, 0.0, 4, 1.0, 3, 1.0, 0, 1, 1), (3, 0.5, 9, 0.0, 50, 0.0, 0, 1, 1), (7, 0.0, 0, 0.0, 3, 1.0, 0, 1, 1), (1, 1.0, 90, 0.0, 0, 0.0, 0, 1, 1),
    (50, 0.0, 70, 0.0, 80, 0.0, 2, 1, 0), (80, 0.1, 50, 0.0, 30, 0.0, 2, 1, 0), (14, 0.0, 60, 0.0, 60, 0.0, 2, 1, 0), (35, 0.0, 3, 0.0, 7, 0.0, 2, 1, 0),
    (45, 0.0, 60, 0.0, 50, 0.0, 2, 0, 0), (70, 0.0, 20, 0.0, 35, 0.0, 2, 0, 0), (16, 0.0, 90, 0.0, 80, 0.0, 2, 0, 0), (25, 0.1, 4, 0.0, 40, 0.0, 2, 0, 0),
    (90, 0.0, 70, 0.0, 60, 0.0, 2, -1, 0), (55, 0.0, 60, 0.0, 90, 0.0, 0, -1, 0), (17, 0.0, 70, 0.0, 60, 0.0, 0, -1, 0), (80, 0.0, 90, 0.0, 70, 0.0, 1, -1, 0),
    (4, 0.0, 9, 0.0, 8, 0.0, 0, 1, 1), (7, 0.0, 12, 0.0, 10, 0.0, 0, 1, 1), (2, 0.0, 50, 0.0, 12, 1.0, 0, 1, 1), (5, 0.0, 3, 0.0, 6, 0.0, 0, 1, 1),
    (8, 0.0, 20, 0.0, 9, 1.0, 0, 1, 1), (6, 0.0, 70, 0.0, 13, 0.0, 0, 1, 1), (3, 0.0, 7, 0.0, 11, 0.0, 0, 1, 1), (1, 0.0, 30, 0.0, 7, 0.0, 0, 1, 1),
    (4, 1.0, 4, 1.0, 0, 0.0, 1, 1, 0), (6, 1.0, 5, 1.0, 30, 0.0, 1, 1, 0), (3, 1.0, 3, 1.0, 0, 0.0, 1, 0, 0), (40, 0.0, 60, 0.0, 5, 1.0, 1, 1, 1),
    (2, 0.0, 3, 0.0, 25, 0.0, 1, 1, 1), (4, 0.0, 40, 0.0, 18, 0.0, 1, 0, 1),
])

#: Elements that hold no markup and whose text is never shown; without an end tag they reach to the end of the page.
_RAW = {"script", "style", "title", "textarea", "iframe", "xmp", "noembed", "noframes"}
#: Elements with markup inside that isn't shown as text; without an end tag they are taken as empty.
_SILENT = {"noscript", "template", "svg", "math", "object", "canvas", "audio", "video"}
#: Elements without content, which have no end tag.
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that run on within a line of text.
_INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark", "q", "ruby", "rb", "rp", "rt",
           "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "input", "nobr"}
#: Elements that end an open one of the same kind, unless one of ``_HOLDERS`` lies between.
_SELF_ENDING = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
_HOLDERS = {"ul", "ol", "dl", "table", "div", "section", "article", "main", "aside", "nav", "header", "footer", "form", "blockquote", "body", "figure", "select"}
#: Elements that aren't main text, whatever they hold.
_ASIDE_TAGS = {"nav", "aside", "footer", "form", "menu", "dialog", "button", "select", "datalist", "fieldset"}
#: Words in a class, id or role that say so too.
_ASIDE_WORDS = {"nav", "navbar", "navigation", "menu", "masthead", "header", "banner", "footer", "contentinfo", "sidebar", "aside", "complementary", "ad", "ads", "adsense", "advert",
                "adverts", "advertisement", "advertising", "sponsor", "sponsored", "cookie", "cookies", "consent", "gdpr", "notice", "form", "comment", "comments", "disqus", "copyright"}
#: Words there that only hint at it.
_HINT_WORDS = {"breadcrumb", "breadcrumbs", "widget", "promo", "promotion", "notification", "alert", "popup", "modal", "overlay", "newsletter", "subscribe", "subscription", "signup", "login",
               "search", "social", "share", "sharing", "related", "recommended", "respond", "replies", "reply", "discussion", "pagination", "pager", "toolbar", "skip"}
_CONTENT_WORDS = {"article", "post", "entry", "content", "story", "has", "no", "with"}

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*)>", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_CUT_TAG = re.compile(r"<[a-zA-Z/!?]")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def extract_main_text(pages: DataFrame, key: str = "page_id", html: str = "html") -> DataFrame:
    """``(<key>, text)``, one row per row of ``pages``.

    Main blocks in page order, joined by single spaces, with character
    references decoded and white space inside a block turned into single
    spaces. Empty for null or empty pages and pages without main text. Markup
    that is cut off or wrongly nested is read as far as it goes. Other columns
    aren't read.
    """
    kind = pages.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py() or "") for page in batch.column(1)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), texts], ["id", "text"])

    return pages.select(F.col(key).alias("id"), F.col(html).alias("html")).mapInArrow(run, f"id {kind}, text string").withColumnRenamed("id", key)


def main_text(html: str) -> str:
    """The main text of one page."""
    blocks = text_blocks(html)
    has_article = any(b[3] for b in blocks)
    sizes = [(0, 0.0), *((b[1], b[2] / b[1]) for b in blocks), (0, 0.0)]
    choose = _tree()
    kept = []
    for k, (text, _, _, in_article, aside) in enumerate(blocks):
        place = 1 if in_article else -1 if has_article else 0
        if _decide(choose, (*sizes[k + 1], *sizes[k], *sizes[k + 2], aside, place)):
            kept.append(text)
    return " ".join(kept)


def text_blocks(html: str) -> list[tuple[str, int, int, bool, int]]:
    """Text, words, linked words, whether in an article, and whether in a part that isn't content (2 marked, 1 a hint), of each block."""
    blocks: list[tuple[str, int, int, bool, int]] = []
    open_tags: list[tuple[str, bool, int]] = []  # tag, in an article, in a part that isn't content
    parts: list[str] = []
    linked: list[str] = []
    links = 0
    at = 0

    def close_block() -> None:
        text = "".join(parts).split()
        if text:
            _, article, aside = open_tags[-1] if open_tags else ("", False, 0)
            blocks.append((" ".join(text), len(text), min(len(text), len("".join(linked).split())), article, aside))
        parts.clear()
        linked.clear()

    def add(text: str) -> None:
        if text:
            parts.append(unescape(text) if "&" in text else text)
            if links:
                linked.append(parts[-1] + " ")

    while found := _MARKUP.search(html, at):
        add(html[at : found.start()])
        at = found.end()
        if not found[2]:
            continue
        tag, attributes = found[2].lower(), found[3]
        if tag == "a":
            links = 0 if found[1] else 1
        if found[1]:
            if tag not in _INLINE:
                close_block()
            _end(open_tags, tag, ())
            continue
        if tag in _RAW or tag in _SILENT:
            if not attributes.endswith("/"):
                at = _silent_end(html, tag, at)
            continue
        if tag == "br":
            add(" ")
        if tag not in _INLINE:
            close_block()
            _end(open_tags, "p", _HOLDERS)
            if tag in _SELF_ENDING:
                _end(open_tags, tag, _HOLDERS)
        if tag not in _VOID:
            aside_here = _is_aside(tag, attributes, open_tags)
            if tag in _INLINE and parts:
                aside_here = 0  # a marked word within a line stays in its line
            if tag == "main" or tag == "article" and aside_here < 2:
                # Menus and page headers hold no articles: their end tag is missing.
                while open_tags and open_tags[-1][2] == 2 and any(t in ("nav", "header", "footer") for t, _, _ in open_tags):
                    open_tags.pop()
            _, article, aside = open_tags[-1] if open_tags else ("", False, 0)
            open_tags.append((tag, article or tag in ("article", "main"), max(aside, aside_here)))
    if not _CUT_TAG.match(html, at):
        add(html[at:])
    close_block()
    return blocks


def _silent_end(html: str, tag: str, at: int) -> int:
    """Where an element ends whose start tag ends at ``at``."""
    depth = 1
    for found in re.compile(rf"<(/?){tag}\b[^>]*>", re.I).finditer(html, at):
        if found[1]:
            depth -= 1
        elif tag in _SILENT and not found[0].endswith("/>"):
            depth += 1
        if not depth:
            return found.end()
    return len(html) if tag in _RAW else at


def _end(open_tags: list[tuple[str, bool, int]], tag: str, limits) -> None:
    """Take the innermost open ``tag`` off the stack, with all inside it, unless a limit comes first."""
    for k in range(len(open_tags) - 1, -1, -1):
        if open_tags[k][0] == tag:
            del open_tags[k:]
            return
        if open_tags[k][0] in limits:
            return


def _is_aside(tag: str, attributes: str, open_tags: list[tuple[str, bool, int]]) -> int:
    """Whether an element isn't content: 2 if its tag or a name says so, 1 if a name hints at it."""
    in_article = bool(open_tags) and open_tags[-1][1]
    if tag in _ASIDE_TAGS or tag == "header" and not in_article:
        return 2
    if not attributes or tag in ("html", "body", "main"):
        return 0
    found = 0
    for names in _NAMES.findall(attributes):
        for name in names.strip("\"'").split():
            words = {w.lower() for w in _NAME_WORD.findall(name)}
            marks = words & _ASIDE_WORDS
            if marks and not (words & _CONTENT_WORDS and not words & {"comment", "comments", "nav", "footer", "ad", "ads"}) and not (in_article and marks == {"header"}):
                return 2
            if words & _HINT_WORDS:
                found = 1
    return found


@cache
def _tree():
    return _grow(BLOCKS)


def _grow(rows: np.ndarray):
    """A leaf (bool), or (column, limit, tree up to the limit, tree above it): the split that leaves the least mixed parts."""
    share = rows[:, -1].mean()
    if share in (0.0, 1.0):
        return bool(share)
    best = None
    for column in range(rows.shape[1] - 1):
        values = np.unique(rows[:, column])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, column] <= limit
            mixed = sum(p.sum() * (q := rows[p, -1].mean()) * (1 - q) for p in (low, ~low))
            if best is None or mixed < best[0] - 1e-12:
                best = (mixed, column, float(limit), low)
    if best is None:
        return bool(share >= 0.5)
    _, column, limit, low = best
    return column, limit, _grow(rows[low]), _grow(rows[~low])


def _decide(tree, block: tuple) -> bool:
    while not isinstance(tree, bool):
        column, limit, low, high = tree
        tree = low if block[column] <= limit else high
    return tree
