"""A small element tree over the standard library's ``html.parser``.

Only what the page extractors need: elements with their tag, classes and
children, text content, and a forgiving builder that closes unclosed table
cells and ignores stray end tags.  It runs inside Spark tasks, one page at a
time.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)


class Element:
    __slots__ = ("tag", "classes", "children", "parent")

    def __init__(self, tag: str, classes: tuple[str, ...] = (), parent: "Element | None" = None):
        self.tag = tag
        self.classes = classes
        self.children: list = []
        self.parent = parent

    def text(self) -> str:
        parts: list[str] = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(parts)

    def iter(self):
        """Descendant elements in document order (self excluded)."""
        stack = list(reversed([c for c in self.children if isinstance(c, Element)]))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if isinstance(c, Element)]))

    def find(self, tag: str | None = None, classes: tuple[str, ...] = ()) -> "Element | None":
        for el in self.iter():
            if (tag is None or el.tag == tag) and all(c in el.classes for c in classes):
                return el
        return None

    def find_all(self, tag: str | None = None, classes: tuple[str, ...] = ()) -> list["Element"]:
        return [
            el for el in self.iter()
            if (tag is None or el.tag == tag) and all(c in el.classes for c in classes)
        ]

    def rows(self) -> list[list["Element"]]:
        """Cells of each row of this table, skipping nested tables."""
        out = []
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if not isinstance(node, Element) or node.tag == "table":
                continue
            if node.tag == "tr":
                out.append([c for c in node.children if isinstance(c, Element) and c.tag in ("td", "th")])
            else:
                stack.extend(reversed(node.children))
        return out


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document")
        self.current = self.root

    def _close_to(self, tags: set[str], stop: set[str]) -> None:
        node = self.current
        while node is not self.root and node.tag not in stop:
            if node.tag in tags:
                self.current = node.parent
                return
            node = node.parent

    def handle_starttag(self, tag, attrs):
        if tag in ("td", "th"):
            self._close_to({"td", "th"}, {"tr", "table"})
        elif tag == "tr":
            self._close_to({"td", "th"}, {"tr", "table"})
            self._close_to({"tr"}, {"table"})
        classes = ()
        for name, value in attrs:
            if name == "class" and value:
                classes = tuple(value.split())
        el = Element(tag, classes, self.current)
        self.current.children.append(el)
        if tag not in VOID_TAGS:
            self.current = el

    def handle_startendtag(self, tag, attrs):
        classes = ()
        for name, value in attrs:
            if name == "class" and value:
                classes = tuple(value.split())
        self.current.children.append(Element(tag, classes, self.current))

    def handle_endtag(self, tag):
        node = self.current
        while node is not self.root:
            if node.tag == tag:
                self.current = node.parent
                return
            node = node.parent

    def handle_data(self, data):
        self.current.children.append(data)


def parse(html: str | None) -> Element:
    builder = _Builder()
    if html:
        builder.feed(html)
        builder.close()
    return builder.root


def cell_text(el: Element | None) -> str | None:
    """Text with tags removed, references decoded and outer blanks trimmed."""
    return None if el is None else el.text().strip()
