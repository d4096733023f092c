"""A small element tree for stored forum pages, built with the standard
library's ``html.parser`` (tolerant of unclosed tags; entities in text and
attribute values are decoded).  It is a per-page helper that runs inside
Spark tasks; the extraction rules themselves live in
:mod:`forumlens.operators.extract`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from html.parser import HTMLParser

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict[str, str], parent: Node | None):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Node | str] = []
        self.parent = parent

    # -- attributes ---------------------------------------------------------
    def cls(self) -> str | None:
        return self.attrs.get("class")

    def class_is(self, value: str) -> bool:
        return self.attrs.get("class") == value

    def has_classes(self, *names: str) -> bool:
        tokens = (self.attrs.get("class") or "").split()
        return all(n in tokens for n in names)

    # -- navigation ---------------------------------------------------------
    def elements(self) -> Iterator[Node]:
        for c in self.children:
            if isinstance(c, Node):
                yield c

    def descendants(self) -> Iterator[Node]:
        """Descendant elements in document order."""
        stack = list(reversed(list(self.elements())))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed(list(node.elements())))

    def find_all(self, pred: Callable[[Node], bool]) -> Iterator[Node]:
        return (n for n in self.descendants() if pred(n))

    def find(self, pred: Callable[[Node], bool]) -> Node | None:
        return next(self.find_all(pred), None)

    def path(self, *steps: str) -> Iterator[Node]:
        """Elements reached by child steps of tag names, in document order."""
        current = [self]
        for step in steps:
            current = [c for n in current for c in n.elements() if c.tag == step]
        return iter(current)

    # -- text ---------------------------------------------------------------
    def direct_texts(self) -> list[str]:
        return [c for c in self.children if isinstance(c, str)]

    def first_text(self) -> str | None:
        texts = self.direct_texts()
        return texts[0] if texts else None

    def leading_text(self) -> str | None:
        """The text before the first child element, if any."""
        if self.children and isinstance(self.children[0], str):
            return self.children[0]
        return None

    def all_texts(self) -> Iterator[str]:
        for c in self.children:
            if isinstance(c, str):
                yield c
            else:
                yield from c.all_texts()


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {}, None)
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        merged: dict[str, str] = {}
        for k, v in attrs:
            merged.setdefault(k, "" if v is None else v)
        node = Node(tag, merged, self.stack[-1])
        self.stack[-1].children.append(node)
        if tag not in VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        merged: dict[str, str] = {}
        for k, v in attrs:
            merged.setdefault(k, "" if v is None else v)
        self.stack[-1].children.append(Node(tag, merged, self.stack[-1]))

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        parent = self.stack[-1]
        if parent.children and isinstance(parent.children[-1], str):
            parent.children[-1] += data
        else:
            parent.children.append(data)


def parse_html(html: str) -> Node:
    """The element tree of a page."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root
