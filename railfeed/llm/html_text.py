"""Visible text of web pages, laid out as a reader sees it.

A small tree builder applies the usual implied end tags, then the tree is laid
out: hidden elements are left out, blocks start lines and keep their spacing,
list items are marked and indented, and table cells line up in columns.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railfeed.llm.common import corpus_table

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"([^\s/>=]+)(?:\s*=\s*(?:\"([^\"]*)\"?|'([^']*)'?|([^\s>]+)))?")
# Declarations in a style attribute that hide the element.
_HIDING = re.compile(
    r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)\s*(?:!\s*important\s*)?(?:;|$)", re.I
)
_NUMBER = re.compile(r"\s*(\d+)")
_SPACE = re.compile(r"[ \t\n\r\f]+")

# Elements without content, with text that is not markup, and never shown.
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
_UNSEEN = frozenset("head script style template noscript title iframe object noembed noframes datalist".split())
# Blocks that start a line, and those that also stand apart by an empty line.
_BLOCKS = frozenset(
    "address article aside body center dd details dialog div dt fieldset figcaption footer form header hgroup html li"
    " legend main nav option section summary tbody tfoot thead tr".split()
)
_APART = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 hr menu ol p pre table ul".split())
_PARAGRAPH_ENDS = (_BLOCKS | _APART) - frozenset("body html option tr tbody tfoot thead".split())
# A start tag closes these open elements, if none of the barriers is in between.
_CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
    "tr": ({"tr"}, {"table"}),
    **dict.fromkeys(("tbody", "thead", "tfoot"), ({"tbody", "thead", "tfoot"}, {"table"})),
    "body": ({"head"}, set()),
}
# Layout ends where it would only add white space: characters, characters and levels.
_WIDEST_CELL, _LAST_EDGE, _DEEPEST_INDENT = 60, 200, 20
_PARAGRAPH = ({"p"}, {"table", "td", "th", "button"})


def attribute_values(markup: str) -> dict[str, str]:
    """Attributes of a start tag by lower-case name; the first of a name counts, one without a value is empty."""
    found = _ATTRIBUTE.findall(markup)
    return {name.lower(): unescape(double or single or bare) for name, double, single, bare in reversed(found)}


class Element:
    __slots__ = ("attributes", "children", "tag")

    def __init__(self, tag: str, attributes: str = "") -> None:
        self.tag, self.attributes, self.children = tag, attribute_values(attributes), []

    def hidden(self) -> bool:
        return "hidden" in self.attributes or bool(_HIDING.search(self.attributes.get("style", "")))

    def number(self, name: str, most: int) -> int:
        found = _NUMBER.match(self.attributes.get(name, ""))
        return min(max(int(found[1][:9]), 1), most) if found else 1


def parse(html: str) -> Element:
    """The page's element tree; missing end tags are implied, stray ones ignored."""
    root = Element("html")
    path, at = [root], 0
    places = defaultdict(list)  # where in the path each tag is open

    def last(tags: set) -> int:
        return max((places[t][-1] for t in tags if places[t]), default=0)

    def close(tags: set, barriers: set) -> None:
        if (k := last(tags)) > last(barriers):
            for element in path[k:]:
                places[element.tag].pop()
            del path[k:]

    while found := _MARKUP.search(html, at):
        if found.start() > at:
            path[-1].children.append(unescape(html[at:found.start()]))
        at = found.end()
        slash, tag, attributes = found[1] or found[4], (found[2] or found[5] or "").lower(), found[3] or found[6] or ""
        if not tag:
            continue
        if slash:
            close({tag}, {"table", "td", "th"} - {tag} if tag not in ("table", "tr", "tbody", "thead", "tfoot") else {"table"} - {tag})
            continue
        if tag in _CLOSES:
            close(*_CLOSES[tag])
        elif tag in _PARAGRAPH_ENDS:
            close(*_PARAGRAPH)
        element = Element(tag, attributes)
        path[-1].children.append(element)
        if tag in _RAW:
            end = re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.I).search(html, at)
            element.children.append(unescape(html[at:end.start() if end else len(html)]))
            at = end.end() if end else len(html)
        elif tag not in _VOID:
            places[tag].append(len(path))
            path.append(element)
    if at < len(html):
        path[-1].children.append(unescape(html[at:]))
    return root


class _Flow:
    """Lines under construction."""

    def __init__(self) -> None:
        self.lines, self.line, self.apart = [], [], False

    def text(self, text: str) -> None:
        text = _SPACE.sub(" ", text)
        if text[:1] == " " and (not self.line or self.line[-1][-1] == " "):
            text = text[1:]
        if text:
            self.line.append(text)

    def end_line(self) -> None:
        if self.line:
            self.add(["".join(self.line).rstrip(" ")])
            self.line = []

    def space(self) -> None:
        self.end_line()
        self.apart = bool(self.lines)

    def add(self, lines: list[str]) -> None:
        if self.apart:
            self.lines.append("")
            self.apart = False
        self.lines += lines

    def done(self) -> list[str]:
        self.end_line()
        return self.lines


def _aligned(rows: list[list[tuple[list[str], int, int]]]) -> list[str]:
    """Lines of a table whose cells start at their column's edge.

    Cells too long to line up, and all beyond the last edge a reader can
    follow, come two spaces after the one before, so padding stays small.
    """
    grid, taken, widths = [], {}, {}
    for row in rows:
        column, placed = 0, []
        for lines, colspan, rowspan in row:
            while taken.get(column, 0) > 0:
                column += 1
            placed.append((column, lines))
            if colspan == 1:
                widths[column] = max([widths.get(column, 0), *(len(x) for x in lines if len(x) <= _WIDEST_CELL)])
            for k in range(column, column + colspan):
                taken[k] = rowspan
            column += colspan
        taken = {k: n - 1 for k, n in taken.items() if n > 1}
        grid.append(placed)
    edges, edge = {}, 0
    for column in range(max([c for row in grid for c, _ in row], default=-1) + 1):
        edges[column] = min(edge, _LAST_EDGE)
        edge += widths.get(column, 0) + 2 if widths.get(column) else 0
    out = []
    for row in grid:
        for k in range(max([len(lines) for _, lines in row], default=0)):
            line = ""
            for column, lines in row:
                if k < len(lines) and lines[k]:
                    line = (line + "  " if line else "").ljust(edges[column]) + lines[k]
            out.append(line)
    return out


def render(root: Element) -> str:
    """Lay out the tree.  Works through a list of steps, so depth doesn't matter."""
    flows, tables, counters = [_Flow()], [], []
    steps: list = [root]
    while steps:
        step = steps.pop()
        if isinstance(step, str):
            if counters and counters[-1] == "pre":
                first, *rest = step.split("\n")
                flows[-1].line += [first] if first else []
                for line in rest:
                    flows[-1].add(["".join(flows[-1].line)])
                    flows[-1].line = [line] if line else []
            else:
                flows[-1].text(step)
            continue
        if isinstance(step, tuple):
            _leave(step[0], flows, tables, counters)
            continue
        tag = step.tag
        if tag in _UNSEEN or (step.attributes and step.hidden()):
            continue
        if tag == "br":
            if flows[-1].line:
                flows[-1].end_line()
            else:
                flows[-1].add([""])
            continue
        if tag in ("td", "th") and tables:
            flows.append(_Flow())
        elif tag in ("li", "dd", "blockquote"):
            flows[-1].space() if tag == "blockquote" else flows[-1].end_line()
            flows.append(_Flow())
        elif tag in _APART and not (tag in ("ul", "ol", "menu") and counters):
            flows[-1].space()
        elif tag in _BLOCKS or tag in _APART:
            flows[-1].end_line()
        if tag == "table":
            tables.append([])
        elif tag == "tr" and tables:
            tables[-1].append([])
        elif tag in ("ul", "ol", "menu"):
            counters.append(step.number("start", 10**9) if tag == "ol" else 0)
        elif tag == "pre":
            counters.append("pre")
        steps.append((step,))
        steps += reversed(step.children)
    return "\n".join(flows[0].done()).strip("\n")


def _leave(element: Element, flows: list, tables: list, counters: list) -> None:
    tag = element.tag
    if tag in ("td", "th") and tables:
        lines = flows.pop().done()
        if not tables[-1]:
            tables[-1].append([])
        tables[-1][-1].append((lines, element.number("colspan", 1000), element.number("rowspan", 65534)))
    elif tag in ("li", "dd", "blockquote"):
        lines, mark = flows.pop().done(), "  "
        if tag == "li":
            mark = "- "
            if counters and isinstance(counters[-1], int) and counters[-1]:
                mark, counters[-1] = f"{counters[-1]}. ", counters[-1] + 1
        if lines and len(flows) <= _DEEPEST_INDENT:
            flows[-1].add([(mark if k == 0 else " " * len(mark)) + x if x else x for k, x in enumerate(lines)])
        elif lines:
            flows[-1].add(lines)
        flows[-1].apart = flows[-1].apart or tag == "blockquote"
    elif tag == "table":
        flows[-1].end_line()
        flows[-1].add(lines) if (lines := _aligned(tables.pop())) else None
        flows[-1].space()
    elif tag in ("ul", "ol", "menu", "pre"):
        counters.pop()
        flows[-1].end_line() if counters else flows[-1].space()
    elif tag in _APART:
        flows[-1].space()
    elif tag in _BLOCKS:
        flows[-1].end_line()


def extract_text(pages: DataFrame, html: str = "html", out: str = "text") -> DataFrame:
    """``pages`` with column ``html`` replaced by the visible text ``out``.

    A null page has a null text; a page that shows nothing has an empty one.
    Every row is treated by itself, so repeated rows stay.  A column already
    called ``out`` is replaced.
    """
    @F.pandas_udf("string")
    def visible(column: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for html in column:
            yield html.map(lambda x: None if x is None else render(parse(x)))

    return pages.withColumn(out, visible(F.col(html))).drop(*{html} - {out})


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every web page."""
    return extract_text(corpus_table(spark, folder, "pages").select("page_id", "url", "html"))
