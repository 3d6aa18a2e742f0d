"""The visible text of web pages, laid out as a browser shows it.

A tokenizer that reads every page once, however malformed, feeds a small tree
builder that adds the tags which authors may leave out.  A walk over the tree skips
what is hidden and writes the rest: blank lines around paragraphs, bullets and
numbers of lists, and table cells in aligned columns.  Each page is handled alone
inside an Arrow task.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HEAD = set("base link meta title style script noscript template".split())
HIDDEN = set("head script style template noscript title iframe noembed noframes object svg canvas audio video datalist".split())
SPACED = set("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure hr fieldset".split())
BLOCKS = SPACED | set("html body address article aside details dialog dd div dt figcaption footer form header hgroup legend li main "
                      "menu nav search section summary option optgroup caption".split())
#: An open element of the second set ends when one of the first set starts, up to an element of the third.
ENDED_BY = (
    (BLOCKS - {"html", "body", "li", "dt", "dd", "option", "optgroup", "caption", "legend", "summary"}, {"p"}, {"table", "td", "th", "button"}),
    ({"li"}, {"li"}, {"ul", "ol", "menu"}),
    ({"dt", "dd"}, {"dt", "dd"}, {"dl"}),
    ({"option", "optgroup"}, {"option"}, {"select"}),
    ({"td", "th"}, {"td", "th"}, {"tr", "table"}),
    ({"tr"}, {"tr"}, {"table"}),
    ({"thead", "tbody", "tfoot"}, {"thead", "tbody", "tfoot", "caption"}, {"table"}),
)
#: Elements whose content holds no tags; character references count in the second set only.
RAW, TEXT_ONLY = set("script style xmp iframe noembed noframes".split()), {"title", "textarea"}
#: Elements nested deeper stand beside their parent, as in browsers.
DEEPEST_ELEMENT = 512


@dataclass(frozen=True)
class Layout:
    """Limits of the layout.  Text beyond them is kept, only plainer."""

    #: Longer cells run over instead of widening their column.
    widest_column: int = 60
    #: Tables nested deeper are written as plain text.
    deepest_table: int = 20
    #: Columns that one cell can span.
    most_spanned: int = 50
    #: Spaces before an item of a nested list, besides those of its own mark.
    deepest_indent: int = 200


class Node:
    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: dict[str, str | None]):
        self.tag, self.attributes = tag, attributes
        self.children: list[Node | str] = []

    def hidden(self) -> bool:
        style = re.sub(r"\s", "", self.attributes.get("style") or "").lower()
        return (self.tag in HIDDEN or "hidden" in self.attributes or "display:none" in style or "visibility:hidden" in style
                or self.tag == "dialog" and "open" not in self.attributes)


_NAME = re.compile(r"[^\s/>]*")
_BETWEEN = re.compile(r"[\s/]*")
_ATTRIBUTE = re.compile(r"=?[^\s/>=]*")
_EQUALS = re.compile(r"\s*=\s*")
_VALUE = re.compile(r"[^\s>]*")


class TreeBuilder:
    def __init__(self) -> None:
        self.root = Node("html", {})
        self.open = [self.root]

    def read(self, html: str) -> None:
        """Build the tree of a page.  As in browsers, a tag, quoted value or comment that never ends hides what follows it."""
        at, size = 0, len(html)
        while at < size:
            tag = html.find("<", at)
            if tag != at:
                self.handle_data(unescape(html[at:tag] if tag > 0 else html[at:]))
                if tag < 0:
                    return
            after = html[tag + 1:tag + 2]
            if after.isascii() and after.isalpha():
                at = self._start(html, tag + 1)
            elif after == "/" and html[tag + 2:tag + 3].isascii() and html[tag + 2:tag + 3].isalpha():
                name = _NAME.match(html, tag + 2)
                at = self._attributes(html, name.end(), {})
                if at <= size:
                    self.handle_endtag(name[0].lower())
            elif html.startswith("<!--", tag):
                # "<!-->" and "<!--->" are whole comments, so the end may share dashes with the beginning.
                end = html.find("-->", tag + 2)
                at = end + 3 if end >= 0 else size
            elif after and after in "!?/":
                at = html.find(">", tag) + 1 or size
            else:
                self.handle_data("<")
                at = tag + 1

    def _start(self, html: str, at: int) -> int:
        """Read a start tag, and the content of elements without tags; returns where reading goes on."""
        name, attributes = _NAME.match(html, at), {}
        at = self._attributes(html, name.end(), attributes)
        if at > len(html):
            return at
        tag = name[0].lower()
        self.handle_starttag(tag, list(attributes.items()))
        if tag in RAW or tag in TEXT_ONLY:
            end = re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE).search(html, at)
            end = end.start() if end else len(html)
            self.handle_data(unescape(html[at:end]) if tag in TEXT_ONLY else html[at:end])
            return end
        return at

    @staticmethod
    def _attributes(html: str, at: int, found: dict[str, str | None]) -> int:
        """Read attributes up to the tag's end, of repeated ones the first; returns what follows, or more than the page's length."""
        while True:
            at = _BETWEEN.match(html, at).end()
            if at >= len(html):
                return at + 1
            if html[at] == ">":
                return at + 1
            name = _ATTRIBUTE.match(html, at)
            at, value = name.end(), None
            if equals := _EQUALS.match(html, at):
                at = equals.end()
                if html[at:at + 1] in ("'", '"'):
                    end = html.find(html[at], at + 1)
                    if end < 0:
                        return len(html) + 1
                    value, at = html[at + 1:end], end + 1
                else:
                    plain = _VALUE.match(html, at)
                    value, at = plain[0], plain.end()
            found.setdefault(name[0].lower(), value if value is None else unescape(value))

    def _end(self, tags: set[str], limits: set[str]) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                del self.open[i:]
                return
            if self.open[i].tag in limits:
                return

    def _leave_head(self) -> None:
        if len(self.open) > 1 and self.open[-1].tag == "head":
            self.open.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "html":
            return
        if tag not in HEAD:
            self._leave_head()
        for starting, ending, limits in ENDED_BY:
            if tag in starting:
                self._end(ending, limits)
        if tag in ("td", "th") and self.open[-1].tag in ("table", "thead", "tbody", "tfoot"):
            self.handle_starttag("tr", [])
        node = Node(tag, dict(attrs))
        self.open[-1].children.append(node)
        if tag not in VOID and len(self.open) < DEEPEST_ELEMENT:
            self.open.append(node)

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self.handle_starttag("br", [])
        elif tag not in ("html", "body"):
            cells = {"tr", "thead", "tbody", "tfoot"}
            self._end({tag}, set() if tag == "table" else {"table"} if tag in cells else {"table", "td", "th"})

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip():
            self._leave_head()
        self.open[-1].children.append(data)


class Page:
    """Text in lines; asked-for blank lines appear only between content."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.breaks, self.space, self.indent, self.mark = 0, False, "", ""

    def new_line(self, breaks: int = 1) -> None:
        self.breaks, self.space = max(self.breaks, breaks), False

    def write(self, text: str) -> None:
        if self.breaks or not self.parts:
            self.parts.append("\n" * self.breaks * bool(self.parts) + self.indent[:len(self.indent) - len(self.mark)] + self.mark)
            self.mark = ""
        elif self.space:
            self.parts.append(" ")
        self.breaks, self.space = 0, False
        self.parts.append(text)

    def flow(self, text: str) -> None:
        words = text.split()
        if text[:1].isspace():
            self.space = self.space or not self.breaks
        if words:
            self.write(" ".join(words))
            self.space = text[-1].isspace()


def _number(text: str | None, default: int) -> int:
    return int(text) if re.fullmatch(r"-?[0-9]{1,9}", text or "") else default


def _table(table: Node, page: Page, layout: Layout, depth: int) -> None:
    """Rows of cells in columns as wide as their text, up to a limit that long cells may exceed."""
    rows: list[list[str]] = []
    waiting: list = list(reversed(table.children))
    while waiting:
        node = waiting.pop()
        if isinstance(node, str) or node.hidden():
            if isinstance(node, str) and node.strip():
                page.new_line()
                page.flow(node)
            continue
        if node.tag == "tr":
            cells: list[str] = []
            for cell in node.children:
                text = render(cell, layout, depth + 1)
                if not isinstance(cell, str) and cell.tag in ("td", "th") and not cell.hidden():
                    cells += [text] + [""] * min(_number(cell.attributes.get("colspan"), 1) - 1, layout.most_spanned)
                elif text:
                    cells.append(text)
            rows.append(cells)
        elif node.tag in ("thead", "tbody", "tfoot"):
            waiting.extend(reversed(node.children))
        else:
            page.new_line()
            if text := render(node, layout, depth + 1):
                page.write(text)
    widths: list[int] = []
    for cells in rows:
        for i, text in enumerate(cells):
            if i == len(widths):
                widths.append(0)
            if len(text) <= layout.widest_column:
                widths[i] = max(widths[i], len(text))
    for cells in rows:
        line = " | ".join(text.ljust(width) for text, width in zip(cells, widths)).rstrip(" |")
        if line:
            page.new_line()
            page.write(line)


def render(root: Node | str, layout: Layout, depth: int = 0) -> str:
    """The visible text of a tree; inside a table cell (`depth` over 0) on one line."""
    page = Page()
    # Steps still to take: a node with its list state, or a function that ends an element.
    waiting: list = [(root, None, False)]
    while waiting:
        step = waiting.pop()
        if callable(step):
            step()
            continue
        node, counter, kept = step
        if isinstance(node, str):
            if kept:
                for i, line in enumerate(node.split("\n")):
                    if i:
                        page.breaks = page.breaks + 1 if page.parts else 0
                    if line:
                        page.write(line)
            else:
                page.flow(node)
            continue
        if node.hidden():
            continue
        if node.tag == "br":
            page.breaks, page.space = page.breaks + 1, False
            continue
        gap = 2 if node.tag in SPACED and not (node.tag in ("ul", "ol") and counter is not None) else 1
        block = node.tag in BLOCKS
        if block:
            page.new_line(gap)
            waiting.append(lambda gap=gap: page.new_line(gap))
        if node.tag == "table" and depth < layout.deepest_table:
            _table(node, page, layout, depth)
            continue
        if node.tag in ("td", "th"):
            page.space = True
        if node.tag in ("ul", "ol", "menu"):
            counter = [_number(node.attributes.get("start"), 1) if node.tag == "ol" else None]
        elif node.tag == "li":
            counter = counter or [None]
            old, page.mark = page.indent, "- "
            if counter[0] is not None:
                page.mark, counter[0] = f"{counter[0]}. ", counter[0] + 1
            page.indent = old[:layout.deepest_indent] + " " * len(page.mark)

            def close(old: str = old) -> None:
                page.indent, page.mark = old, ""
            waiting.append(close)
        children = node.children
        if node.tag == "details" and "open" not in node.attributes:
            children = [c for c in children if isinstance(c, Node) and c.tag == "summary"][:1]
        waiting.extend((child, counter, kept or node.tag in ("pre", "textarea")) for child in reversed(children))
    text = "".join(page.parts)
    return " ".join(text.split()) if depth else text.strip("\n")


def visible_text(html: str | None, layout: Layout = Layout()) -> str:
    """The visible text of one page; NULL and empty pages have none."""
    builder = TreeBuilder()
    builder.read(html or "")
    return render(builder.root, layout)


def page_text(html: Column | str, layout: Layout = Layout()) -> Column:
    """The visible text of each page, without hidden elements, scripts and the document's head."""
    @F.arrow_udf(T.StringType())
    def text(pages: pa.Array) -> pa.Array:
        return pa.array([visible_text(page, layout) for page in pages.to_pylist()], pa.string())
    return text(html)
