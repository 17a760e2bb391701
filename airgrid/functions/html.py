"""A minimal HTML element tree for per-page extraction inside Spark tasks.

Built on the standard library's ``html.parser``: script and style contents
and comments are dropped, character references are decoded, void elements
never take children and unclosed tags are closed at the end of their parent
or of the page.  Matching is by explicit element paths, written out for the
few page shapes the library reads; there is no selector language.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
    "source", "track", "wbr",
}
SELF_CLOSING = {"p", "li", "td", "tr"}  # ends where the next of its kind begins
HIDDEN = {"script", "style"}


class Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict[str, str], parent: Element | None):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Element | str] = []
        self.parent = parent

    @property
    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def has_classes(self, *names: str) -> bool:
        cls = self.classes
        return all(n in cls for n in names)

    def elements(self) -> list[Element]:
        return [c for c in self.children if isinstance(c, Element)]

    def iter(self):
        """All descendant elements in document order."""
        stack = list(reversed(self.elements()))
        while stack:
            el = stack.pop()
            yield el
            stack.extend(reversed(el.elements()))

    def text(self) -> str:
        parts: list[str] = []
        stack: list[Element | str] = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(parts)

    def ancestors(self):
        node = self.parent
        while node is not None:
            yield node
            node = node.parent


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#root", {}, None)
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        if tag in SELF_CLOSING and self.stack[-1].tag == tag:
            self.stack.pop()
        el = Element(tag, {k: (v or "") for k, v in attrs}, self.stack[-1])
        self.stack[-1].children.append(el)
        if tag not in VOID:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        el = Element(tag, {k: (v or "") for k, v in attrs}, self.stack[-1])
        self.stack[-1].children.append(el)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        if self.stack[-1].tag not in HIDDEN:
            self.stack[-1].children.append(data)


def parse(html: str) -> Element:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def first(elements, pred):
    for el in elements:
        if pred(el):
            return el
    return None


def matches_path(el: Element, path) -> bool:
    """True when ``el`` ends the path.

    ``path`` lists (predicate, link) pairs from the outermost step to the
    element itself; ``link`` says how a step relates to the step before it:
    ``"child"`` for a direct child, ``"descendant"`` for any depth.  The
    first step's link is ignored.
    """
    if not path[-1][0](el):
        return False
    if len(path) == 1:
        return True
    # One pass down from the root: which steps the element above ended, and which any element above did.
    above, any_above = [False] * len(path), [False] * len(path)
    for node in [*reversed(list(el.ancestors())), el]:
        here = [
            (i == 0 or (above[i - 1] if link == "child" else any_above[i - 1])) and pred(node)
            for i, (pred, link) in enumerate(path)
        ]
        above, any_above = here, [a or b for a, b in zip(any_above, here, strict=True)]
    return above[-1]


def tag(name: str, *classes: str, **attrs: str):
    def pred(el: Element) -> bool:
        if name != "*" and el.tag != name:
            return False
        if classes and not el.has_classes(*classes):
            return False
        return all(el.attrs.get(k) == v for k, v in attrs.items())

    return pred


def first_child_element(pred):
    """Predicate: ``pred`` holds and the element is its parent's first child element."""

    def check(el: Element) -> bool:
        if not pred(el) or el.parent is None:
            return False
        kids = el.parent.elements()
        return bool(kids) and kids[0] is el

    return check


def class_contains(name: str, fragment: str):
    def pred(el: Element) -> bool:
        return el.tag == name and fragment in (el.attrs.get("class") or "")

    return pred
