"""Visible text of web pages, laid out roughly as a browser would show it."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from html.parser import HTMLParser
from itertools import zip_longest

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relaytide.llm.text import fresh

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("head script style template noscript title iframe object audio video canvas svg select datalist".split())
HEAD_CONTENT = frozenset("head title base basefont bgsound link meta style script noscript noframes template".split())
HIDING_STYLE = re.compile(r"(?i)display\s*:\s*none|visibility\s*:\s*hidden")
SPACED = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre figure table ul ol dl hr".split())
BLOCKS = SPACED | frozenset("address article aside body dd details div dt fieldset footer form header html legend li main nav section summary tr caption tbody thead tfoot".split())
TABLE_PARTS = frozenset("table tr tbody thead tfoot".split())
# A start tag ends an open element of these kinds, unless one of the second kinds lies between.
IMPLIED_END = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr"}, {"table"}),
    **dict.fromkeys(("tbody", "thead", "tfoot"), ({"tbody", "thead", "tfoot", "tr"}, {"table"})),
    **dict.fromkeys(BLOCKS - {"html", "body", "li", "dt", "dd", "tr", "tbody", "thead", "tfoot"}, ({"p"}, {"td", "th", "li", "div", "table"})),
}

# Bounds on layout, not on text: items and cells nested deeper are laid out as plain blocks, longer cells get no padding.
DEEPEST_LAYOUT, WIDEST_PADDING = 32, 60


class Node:
    """An element with its children: nodes and strings."""

    __slots__ = ("tag", "hidden", "start", "children")

    def __init__(self, tag: str, attributes: dict[str, str | None] | None = None):
        attributes = attributes or {}
        self.tag = tag
        self.hidden = tag in HIDDEN or "hidden" in attributes or bool(HIDING_STYLE.search(attributes.get("style") or ""))
        start = (attributes.get("start") or "").strip()
        self.start = int(start) if re.fullmatch("-?[0-9]{1,9}", start) else 1
        self.children: list[Node | str] = []


class TreeBuilder(HTMLParser):
    """Builds the element tree, adding the end tags that HTML lets authors leave out."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Node("html")]
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # of each tag's open elements, so that none is searched for

    def parse_marked_section(self, i, report=1):
        """``<![`` starts a comment that ends with the next ``>``, as in browsers."""
        return self.parse_bogus_comment(i, 0)

    def last(self, tags: Iterable[str]) -> int:
        """The place of the innermost open element of these tags; 0, the root, without any."""
        return max((self.places[tag][-1] for tag in tags if self.places.get(tag)), default=0)

    def close_from(self, place: int) -> None:
        """Ends the open element at ``place`` and all within it; the root stays open."""
        while len(self.open) > max(place, 1):
            self.places[self.open.pop().tag].pop()

    def end_head(self) -> None:
        """Ends a head left open once something comes that can't stand in it."""
        if self.open[-1].tag == "head":
            self.close_from(self.places["head"][0])

    def handle_starttag(self, tag, attrs):
        if tag not in HEAD_CONTENT:
            self.end_head()
        ends, fences = IMPLIED_END.get(tag, ((), ()))
        ended = self.last(ends)
        if ended > self.last(fences):
            self.close_from(ended)
        if tag == "body":  # an unclosed head ends where the body starts
            self.close_from(1)
        node = Node(tag, dict(attrs))
        self.open[-1].children.append(node)
        if tag not in VOID:
            self.places[tag].append(len(self.open))
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        ended = self.last([tag])
        if ended and (tag in TABLE_PARTS or ended >= self.last(("table", "td", "th"))):
            self.close_from(ended)

    def handle_data(self, data):
        if data.strip(" \t\n\f\r"):
            self.end_head()
        self.open[-1].children.append(data)


class Flow:
    """Text under way: collapses white space, and keeps the largest gap asked for between blocks."""

    def __init__(self):
        self.parts: list[str] = []
        self.gap, self.blank = 0, False

    def write(self, text: str, keep: bool = False) -> None:
        if not keep:
            self.blank |= text[:1].isspace()
            after = text[-1:].isspace()
            text = " ".join(text.split())
        if text:
            self.parts.append("\n" * self.gap if self.gap and self.parts else " " if self.blank and self.parts and not self.gap else "")
            self.parts.append(text)
            self.gap, self.blank = 0, not keep and after

    def break_line(self, lines: int) -> None:
        self.gap = max(self.gap, lines)

    def text(self) -> str:
        return "".join(self.parts)


def _table(rows: list[list[str]]) -> str:
    """Cells in columns of equal width; a cell of several lines takes as many lines of its row.

    Columns are padded up to 60 characters. A row whose lines would be mostly empty has its cells one below the other.
    """
    cells = [[cell.split("\n") for cell in row] for row in rows]
    widths: list[int] = []
    for row in cells:
        widths += [0] * (len(row) - len(widths))
        for at, cell in enumerate(row):
            widths[at] = max(widths[at], min(WIDEST_PADDING, max(map(len, cell))))
    lines: list[str] = []
    for row, text in zip(cells, rows):
        if max(map(len, row)) * len(row) > 64 + sum(map(len, text)):
            lines += filter(None, text)
        else:
            lines += ("  ".join(part.ljust(width) for part, width in zip(line, widths)).rstrip() for line in zip_longest(*row, fillvalue=""))
    return "\n".join(lines)


def render(page: str | None) -> str:
    """All visible text of a page: paragraphs parted by blank lines, list items marked, table cells aligned."""
    builder = TreeBuilder()
    # Python refuses to read very long numbers; character references of that length name no character anyway.
    page = re.sub("&#0+(?=[0-9])", "&#", page or "")
    builder.feed(re.sub("&#([0-9]{9})[0-9]+", r"&#\1", page))
    builder.close()
    flows, tables, lists = [Flow()], [], []
    # An explicit stack, since pages nest deeper than Python's calls may; a tuple closes its element.
    todo: list = [builder.open[0]]
    pre = 0
    while todo:
        item = todo.pop()
        flow = flows[-1]
        if isinstance(item, str):
            flow.write(item, keep=pre > 0)
            continue
        leaving = isinstance(item, tuple)
        node, framed = item if leaving else (item, len(flows) <= DEEPEST_LAYOUT)
        tag = node.tag
        if not leaving and node.hidden:
            continue
        if tag == "br":
            flow.break_line(flow.gap + 1)
            continue
        if tag in BLOCKS and not (tag == "tr" and tables):
            flow.break_line(2 if tag in SPACED and not (lists and tag in ("ul", "ol", "p")) else 1)
        if not leaving:
            todo.append((node, framed))
            todo.extend(reversed(node.children))
        step = -1 if leaving else 1
        if tag == "pre":
            pre += step
        elif tag in ("ul", "ol"):
            lists.pop() if leaving else lists.append(node.start if tag == "ol" else None)
        elif framed and (tag == "li" or tag in ("td", "th") and tables or tag == "table"):
            if not leaving:
                flows.append(Flow())
                if tag == "table":
                    tables.append([])
                continue
            text = flows.pop().text()
            if tag == "li":
                mark = "- "
                if lists and lists[-1] is not None:
                    mark, lists[-1] = f"{lists[-1]}. ", lists[-1] + 1
                flows[-1].write(mark + text.replace("\n", "\n" + " " * len(mark)), keep=True)
            elif tag == "table":
                rows = [row for row in tables.pop() if row]
                flows[-1].write("\n".join(filter(None, (text, _table(rows) if rows else ""))), keep=True)
            else:
                if not tables[-1]:
                    tables[-1].append([])
                tables[-1][-1].append(text)
            if tag in BLOCKS:
                flows[-1].break_line(2 if tag == "table" else 1)
        elif tag == "tr" and tables and not leaving:
            tables[-1].append([])
        elif tag in ("td", "th"):
            flow.blank = True
    return flows[0].text()


def extract_text(pages: DataFrame, html: str = "html") -> tuple[DataFrame, str]:
    """``pages`` with a column of visible text (see :func:`render`), and that column's name.

    Null and empty pages have an empty text; broken markup is read as far as it makes sense.
    """
    name = fresh(pages, "text")

    def rendered(column: pd.Series) -> pd.Series:
        return column.map(render, na_action=None)
    return pages.withColumn(name, F.pandas_udf(rendered, "string")(F.col(html))), name
