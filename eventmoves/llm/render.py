"""The visible text of web pages, laid out as a reader sees it.

A page is parsed into a tree, with the end tags that HTML lets authors leave out, and
the tree is rendered: hidden elements are skipped, white space collapses, blocks start
on their own lines (paragraphs, headings, lists and tables after an empty one), list items get a
mark and an indent, and the cells of a table are padded to columns.

Null pages and pages without visible text give empty text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmoves.sources.tables import read_table

#: A comment, the start of a tag or declaration, or text.
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(?:[!?]|(/?)([a-zA-Z][^\s/>]*))|[^<]+|<""", re.S)
ATTRIBUTES = re.compile(r"""(?:[^>"']|"[^"]*"|'[^']*')*+>""")
#: Attributes without one of these words hide nothing.
HINT = re.compile("hidden|none", re.I)
HIDDEN_NAME = re.compile(r"(?:^|\s)hidden(?=[\s=/]|$)", re.I)
HIDDEN_VALUE = re.compile(r"""display\s*:\s*none|visibility\s*:\s*hidden|aria-hidden\s*=\s*["']?true|type\s*=\s*["']?hidden""", re.I)
QUOTED = re.compile(r"""=\s*(?:"[^"]*"|'[^']*')""")
SPACES = re.compile(r"[ \t\n\r\f]+")

VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is text up to their end tag.
RAW = set("script style textarea title xmp iframe noembed noframes".split())
#: Of these, the ones whose entities are still decoded.
DECODED = {"textarea", "title"}
UNSEEN = set("head script style template noscript iframe noembed noframes title datalist object video audio canvas svg select".split())
#: Blocks set off by an empty line, and other blocks.
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote".split())
BLOCKS = SPACED | set("html body address article aside center details dialog dd div dt fieldset figcaption figure footer form header hgroup hr legend li main menu nav section summary tr caption thead tbody tfoot".split())
#: For a start tag: the open elements that it ends, and those that it can't reach past.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "thead": ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"}),
    "option": ({"option"}, {"select"}),
    "body": ({"head"}, set()),
}
TABLE_PARTS = set("table thead tbody tfoot tr td th".split())
#: What stands by itself in a list or table.
PARTS = BLOCKS | TABLE_PARTS
#: A block start also ends an open paragraph, unless one of these lies between.
KEEPS_PARAGRAPH = {"table", "td", "th", "button", "object"}
#: Longer cells stand whole, but other rows aren't padded to their width.
WIDEST = 30
#: Elements nested deeper are put beside each other, which bounds the recursion.
DEPTH = 200


class Node:
    __slots__ = ("tag", "hidden", "children")

    def __init__(self, tag: str, hidden: bool = False):
        self.tag, self.hidden, self.children = tag, hidden, []


def _close_implied(stack: list[Node], ended: set[str], barrier: set[str]) -> None:
    """Ends the outermost of the given elements that is open inside the barrier."""
    cut = len(stack)
    for i in range(len(stack) - 1, 0, -1):
        if stack[i].tag in barrier:
            break
        if stack[i].tag in ended:
            cut = i
    del stack[cut:]


def _close(stack: list[Node], tag: str) -> None:
    """Ends the innermost open element of this tag; what is inside a cell can't end what is outside."""
    for i in range(len(stack) - 1, 0, -1):
        if stack[i].tag == tag:
            del stack[i:]
            return
        if stack[i].tag in ("td", "th") and tag not in TABLE_PARTS:
            return


def _is_hidden(tag: str, attributes: str) -> bool:
    if tag in UNSEEN:
        return True
    if not HINT.search(attributes):
        return False
    names = QUOTED.sub("=", attributes)
    return bool(HIDDEN_NAME.search(names) or HIDDEN_VALUE.search(attributes))


def build_tree(page: str) -> Node:
    """The page's elements and texts, with implied end tags.

    A tag ends at the first ``>`` outside quotes.  Once a quote never closes, quotes no
    longer count, and a tag that never ends is the last thing on the page.
    """
    root = Node("html")
    stack, at, quotes = [root], 0, True
    while found := TOKEN.match(page, at):
        at = found.end()
        if found[0].startswith("<!--"):
            continue
        if found[2] is None and found[0] not in ("<!", "<?"):
            stack[-1].children.append(html.unescape(found[0]) if "&" in found[0] else found[0])
            continue
        ended = ATTRIBUTES.match(page, at) if quotes and found[2] else None
        quotes = quotes and (ended is not None or not found[2])
        end = ended.end() - 1 if ended else page.find(">", at)
        if end < 0:
            break
        attributes, at = page[at:end], end + 1
        if found[2] is None:
            continue
        tag = found[2].lower()
        if found[1]:
            _close(stack, tag)
            continue
        if tag in IMPLIED:
            _close_implied(stack, *IMPLIED[tag])
        if tag in BLOCKS:
            _close_implied(stack, {"p"}, KEEPS_PARAGRAPH)
        node = Node(tag, _is_hidden(tag, attributes))
        stack[-1].children.append(node)
        if tag in RAW:
            closing = re.compile(rf"</{tag}(?=[\s/>])", re.I).search(page, at)
            text = page[at : closing.start() if closing else len(page)]
            node.children.append(html.unescape(text) if tag in DECODED else text)
            at = page.find(">", closing.end()) + 1 if closing else 0
            if not at:
                break
        elif tag not in VOID and len(stack) < DEPTH:
            stack.append(node)
    return root


class Layout:
    """Lines of text, to which inline text and blocks are added."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.gap = False

    def add_text(self, text: str) -> None:
        text = SPACES.sub(" ", text)
        if text[:1] == " " and (not self.line or self.line[-1][-1] == " "):
            text = text[1:]
        if text:
            self.line.append(text)

    def end_line(self) -> None:
        line = "".join(self.line).strip(" ")
        self.line = []
        if line:
            self.add_lines([line])

    def add_lines(self, lines: list[str]) -> None:
        if lines:
            if self.gap and self.lines:
                self.lines.append("")
            self.lines += lines
            self.gap = False


def _lines(node: Node) -> list[str]:
    out = Layout()
    _render(node, out)
    out.end_line()
    return out.lines


def _plain_text(node: Node) -> str:
    return "".join(c if isinstance(c, str) else "\n" if c.tag == "br" else "" if c.hidden else _plain_text(c) for c in node.children)


def _parts(node: Node) -> list[Node]:
    """The visible blocks and cells in a list or table; text and inline elements between two of them are one part."""
    parts, joined = [], None
    for child in node.children:
        if isinstance(child, Node) and child.tag in PARTS:
            joined = None
            if not child.hidden:
                parts.append(child)
        elif joined:
            joined.children.append(child)
        else:
            joined = Node("span")
            joined.children.append(child)
            parts.append(joined)
    return parts


def _table_lines(table: Node) -> list[str]:
    """Text outside the cells, the caption, then rows of cells, each column as wide as its widest cell of at most ``WIDEST`` characters."""
    rows, others, captions, waiting = [], [], [], _parts(table)[::-1]
    while waiting:
        child = waiting.pop()
        if child.tag in ("thead", "tbody", "tfoot"):
            waiting += _parts(child)[::-1]
        elif child.tag == "tr":
            parts = _parts(child)
            rows.append([" ".join(filter(None, _lines(c))) for c in parts if c.tag != "span"])
            others += [x for c in parts if c.tag == "span" for x in _lines(c)]
        elif child.tag == "caption":
            captions += _lines(child)
        else:
            others += _lines(child)
    widths: list[int] = []
    for row in rows:
        widths += [0] * (len(row) - len(widths))
        widths[: len(row)] = [max(w, len(c)) if len(c) <= WIDEST else w for w, c in zip(widths, row)]
    lines = ["  ".join(c.ljust(w) for c, w in zip(row, widths)).rstrip() for row in rows]
    return others + captions + [x for x in lines if x]


def _list_lines(node: Node) -> list[str]:
    """Items with a dash or number, later lines indented below the first; other text on lines of its own."""
    lines, number = [], 0
    for child in _parts(node):
        own = [x for x in _lines(child) if x]
        if child.tag == "li":
            number += 1
            mark = f"{number}. " if node.tag == "ol" else "- "
            own = [(" " * len(mark) if i else mark) + x for i, x in enumerate(own)]
        lines += own
    return lines


def _render(node: Node, out: Layout) -> None:
    for child in node.children:
        if isinstance(child, str):
            out.add_text(child)
        elif child.hidden:
            continue
        elif child.tag == "br":
            out.end_line()
        elif child.tag not in BLOCKS:
            _render(child, out)
        else:
            out.end_line()
            out.gap |= child.tag in SPACED
            if child.tag == "table":
                out.add_lines(_table_lines(child))
            elif child.tag in ("ul", "ol", "menu"):
                out.add_lines(_list_lines(child))
            elif child.tag == "pre":
                text = _plain_text(child).strip("\n")
                out.add_lines(text.split("\n") if text.strip() else [])
            else:
                _render(child, out)
                out.end_line()
            out.gap |= child.tag in SPACED


def visible_text(page: str | None) -> str:
    """The text that a reader of the page sees."""
    return "\n".join(_lines(build_tree(page or "")))


def _visible_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for pages in batches:
        yield pages.map(visible_text).astype(object)


def render_pages(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``page_id, text`` for each row."""
    render = F.pandas_udf(_visible_texts, "string")
    return pages.select(F.col(id_col).alias("page_id"), render(F.col(html_col).cast("string")).alias("text"))


def rendered_pages_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every web page."""
    return render_pages(read_table(spark, data_dir, "pages"))
