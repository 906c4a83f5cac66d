"""The main text of web pages, by the distribution of text over their lines.

The markup is stripped, each block element becoming a line. Text lengths without links
are summed over a sliding window of lines: the sum surges where the article begins and
dives where it ends. Parts that say by their tag, class or id that they aren't article
text (menus, adverts, comments and the like) are left out first. Where a page has
``article`` or ``main`` elements, the windows tell which of them hold its text; these are
taken whole.
"""

from __future__ import annotations

import html
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Lines in a window, and the text outside links that it must hold to be article text.
WINDOW, SURGE = 3, 80

# A tag that is never closed ends where the next one begins.
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/<>]*)((?:"[^"]*"|'[^']*'|[^'"<>])*+)>|<[A-Za-z!?/][^<>]*+>?""", re.S)
_NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements whose content is no text.
RAW = {"script", "style", "template", "noscript", "textarea", "title", "svg", "iframe", "select", "object"}
#: Elements that end a line.
BLOCKS = {"address", "article", "aside", "blockquote", "body", "dd", "details", "div", "dl", "dt", "fieldset",
          "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hr",
          "html", "legend", "li", "main", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "tfoot",
          "thead", "tr", "ul"}
#: Elements that stand around the article.
ASIDE = {"aside", "button", "dialog", "footer", "form", "head", "header", "menu", "nav"}
#: The main words of classes, ids and roles with the same meaning. The main word of a name is its last, as in "reader-comments".
ASIDE_NAMES = {
    "ad", "ads", "advert", "advertisement", "advertising", "adverts", "alert", "alerts", "banner", "breadcrumb", "breadcrumbs",
    "comment", "comments", "consent", "cookie", "cookies", "disqus", "footer", "gdpr", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices",
    "popup", "promo", "promotion", "related", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe"}
#: Words for a part of a page, which don't change what the word before them says, as in "share-buttons".
PART_NAMES = {"area", "articles", "bar", "block", "body", "bottom", "box", "buttons", "container", "content", "form", "global", "icons",
              "inner", "items", "left", "links", "list", "main", "media", "page", "posts", "primary", "right", "secondary",
              "section", "signup", "site", "slot", "stories", "thread", "top", "unit", "widget", "wrap", "wrapper"}
#: Words that make a name tell what stands beside an element, as in "has-sidebar".
STATE_NAMES = {"has", "hide", "is", "no", "not", "show", "with", "without"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements whose end tag may be left out, and those of the same kind that end them; any block ends a paragraph.
ENDED_BY = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "p": BLOCKS}
#: Elements that hold parts of a page together.
CONTAINERS = {"article", "div", "main", "section", "td"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


def _main_word(name: str) -> str:
    """The word that says what an element with this class, id or role is; empty if the name tells something else."""
    words = [w.lower() for w in _WORDS.findall(name) if len(w) > 1]
    while len(words) > 1 and words[-1] in PART_NAMES:
        words.pop()
    return words[-1] if words and not STATE_NAMES & set(words) else ""


def _is_aside(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in ("html", "body", "main", "article"):
        return False
    if tag in ASIDE and not (tag == "header" and in_article):
        return True
    for m in _NAMES.finditer(attributes):
        if tag in HEADINGS and m[1].lower() == "id":
            continue  # the anchor of a section, named by its title
        if any(_main_word(name) in ASIDE_NAMES for name in (m[2] or m[3] or m[4] or "").split()):
            return True
    return False


class Line(NamedTuple):
    """A line of a page."""

    text: str
    own: int  # characters outside links
    article: int  # container number of the innermost article or main element, 0 outside
    heading: bool
    container: int  # number of the innermost container, 0 for the page


def _end_omitted(tag: str, closing: bool, opened: list[str], kinds: list[str]) -> None:
    """Close elements without an end tag that end where ``tag`` begins, or where it ends around them."""
    last = len(opened)
    if closing:
        if tag not in ENDED_BY and tag not in HEADINGS and "aside" in kinds and opened[kinds.index("aside")] in ENDED_BY:
            last = kinds.index("aside")
    elif any(x in opened for x in ENDED_BY):
        for k in range(len(opened) - 1, -1, -1):
            if tag in ENDED_BY.get(opened[k], ()):
                last = k
                if opened[k] != "p" or tag not in ("li", "dd", "dt"):
                    break
            elif opened[k] in BLOCKS - {"address", "div", "p"} or opened[k] == "button":
                break
    del opened[last:], kinds[last:]


def page_lines(page: str, with_asides: bool = False) -> tuple[list[Line], list[int]]:
    """Lines of a page, and for each container the last one that was opened inside it.

    Text of asides is left out unless it is asked for.
    """
    lines: list[Line] = []
    inside, around = [0], [("", 0)]
    heading = False
    parts: list[str] = []
    linked = position = 0
    opened: list[str] = []  # open elements that are an article, an aside or a link
    kinds: list[str] = []

    def end_line() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            article = next((n for kind, n in reversed(around) if kind in ("article", "main")), 0) if "article" in kinds else 0
            lines.append(Line(text, max(0, len(text) - linked), article, heading, around[-1][1]))
        parts.clear()
        linked = 0

    while True:
        m = _MARKUP.search(page, position)
        text = page[position:m.start() if m else len(page)]
        if text and "aside" not in kinds:
            parts.append(text)
            linked += len(text) if "link" in kinds else 0
        if not m:
            end_line()
            for _, number in around:
                inside[number] = len(inside) - 1
            return lines, inside
        position = m.end()
        tag = (m[2] or "").lower()
        if not tag:
            continue
        if tag in BLOCKS:
            end_line()
            heading = tag in HEADINGS and not m[1]
            if not m[1] or tag not in opened:
                _end_omitted(tag, bool(m[1]), opened, kinds)
        elif tag in ("br", "td", "th"):
            parts.append(" ")
        if tag in CONTAINERS and not m[1]:
            around.append((tag, len(inside)))
            inside.append(len(inside))
        elif tag in CONTAINERS and (around[-1][0] == tag or tag in ("article", "main") and any(kind == tag for kind, _ in around)):
            while around[-1][0] != tag:
                inside[around.pop()[1]] = len(inside) - 1
            inside[around.pop()[1]] = len(inside) - 1
        if m[1]:
            if tag in opened:
                last = len(opened) - 1 - opened[::-1].index(tag)
                del opened[last:], kinds[last:]
        elif tag in RAW:
            closing = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, position)
            position = closing.end() if closing else len(page)
        elif tag not in VOID:
            if tag == "a" and tag in opened:  # links don't nest
                last = opened.index(tag)
                del opened[last:], kinds[last:]
            kind = ("aside" if not with_asides and _is_aside(tag, m[3], "article" in kinds) else "article" if tag in ("article", "main")
                    else "link" if tag == "a" else "")
            if kind == "article" and "article" not in kinds:
                opened.clear(), kinds.clear()  # an aside before it was never closed
            if kind or "aside" in kinds or tag in opened:
                opened.append(tag), kinds.append(kind)


def main_text(page: str | None) -> str:
    """The article of a page: one line per block, white space made single spaces."""
    lines, inside = page_lines(page or "")
    marked = [line for line in lines if line.article]
    lines = marked or lines
    sums = [sum(line.own for line in lines[i:i + WINDOW]) for i in range(len(lines))]
    full = [i for i, total in enumerate(sums) if total >= SURGE]
    if not full and marked:
        full = [sums.index(max(sums))]  # a short article
    if not full:
        return ""
    surge = next((i for i in range(full[0], len(lines)) if lines[i].own), full[0])
    dive = max((i for i in range(full[-1], min(full[-1] + WINDOW, len(lines))) if lines[i].own), default=surge)

    def within(line: Line, container: int) -> bool:
        """Whether a line stands in a container or deeper, if that isn't the whole page."""
        return 0 < container <= line.container <= inside[container]

    def together(line: Line, other: Line) -> bool:
        """Whether a line belongs to the text that another one is part of: it stands around the same article, or in the same container."""
        return within(other, line.article) if marked else line.container == other.container or within(line, other.container)

    first = max(range(surge, min(surge + WINDOW, len(lines))), key=lambda i: lines[i].own)
    last = max(range(max(dive - WINDOW + 1, 0), dive + 1), key=lambda i: lines[i].own)
    if marked:
        surge = next(i for i, line in enumerate(lines) if within(line, lines[first].article))
        dive = max(i for i, line in enumerate(lines) if within(line, lines[last].article))
    before = surge - 1
    while before >= 0 and (lines[before].own or lines[before].heading) and (not marked or together(lines[before], lines[first])):
        if lines[before].heading or (surge == before + 1 and together(lines[before], lines[first])):
            surge = before  # what stands between a heading and the text belongs to them
        before -= 1
    while dive + 1 < len(lines) and lines[dive + 1].own and together(lines[dive + 1], lines[last]):
        dive += 1
    return "\n".join(line.text for line in lines[surge:dive + 1])


def visible_text(page: str | None) -> str:
    """All text of a page, menus and notices included: one line per block."""
    return "\n".join(line.text for line in page_lines(page or "", with_asides=True)[0])


def _apply(extract: Callable[[str | None], str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array((extract(page.as_py()) for page in batch.column(2)), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["id", "url", "text"])
    return run


def _texts_of(pages: DataFrame, extract: Callable[[str | None], str], id_column: str, url_column: str,
              html_column: str) -> DataFrame:
    kind = pages.schema[id_column].dataType.simpleString()
    return (pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"))
            .mapInArrow(_apply(extract), f"id {kind}, url string, text string")
            .withColumnsRenamed({"id": id_column, "url": url_column}))


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                      html_column: str = "html") -> DataFrame:
    """The id, URL and main ``text`` of every page, one row per input row.

    If the page has ``article`` or ``main`` elements, only these are looked at.
    A page that is null or has no article text gives an empty text. Repeated rows and
    null ids or URLs are kept; other columns are ignored. Pages are read whole.
    """
    return _texts_of(pages, main_text, id_column, url_column, html_column)


def extract_visible_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                         html_column: str = "html") -> DataFrame:
    """The id, URL and all ``text`` of every page, as :func:`extract_main_text` returns them."""
    return _texts_of(pages, visible_text, id_column, url_column, html_column)
