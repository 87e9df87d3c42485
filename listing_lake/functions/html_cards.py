"""Flatten captured HTML pages into listing cards.

This is the one Python step of the library. Spark has no tolerant HTML parser
(``xpath`` needs well-formed XML), so each page is parsed with the standard
library's ``html.parser`` inside an Arrow UDF. The parser knows nothing about
prices or rooms: it only turns every ``<article>`` into flat arrays so that all
field rules can run as native Spark expressions.

A card is::

    nodes:   visible text nodes in document order, stripped, empty ones dropped,
             each with 1-based spans (start, len) into ``nodes`` for
             its parent element (p_*), that element's next sibling element (s_*)
             and the grandparent's next sibling element (u_*); a span is NULL
             when the element lies outside the card.
    anchors: the ``<a href>`` elements in document order, the first one that has
             visible text with that text.

The text of an element is ``array_join(slice(nodes.text, start, len), '')``,
so the output stays linear in the size of the card.

Parsing rules for untidy markup: entities are decoded, comments split text,
script and style bodies are not visible text, void elements close themselves,
an end tag closes the inner elements still open, stray end tags are ignored and
the end of input closes everything.

The same pass also returns the raw bodies of the first ``__NEXT_DATA__`` script
and the first JSON-LD script, which the page's room lookup reads.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

# Elements that never have content (HTML void elements).
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
# Elements whose body is raw text, never visible.
RAW_TEXT_ELEMENTS = frozenset(["script", "style"])

NODE_TYPE = T.StructType(
    [
        T.StructField("text", T.StringType()),
        T.StructField("p_start", T.IntegerType()),
        T.StructField("p_len", T.IntegerType()),
        T.StructField("s_start", T.IntegerType()),
        T.StructField("s_len", T.IntegerType()),
        T.StructField("u_start", T.IntegerType()),
        T.StructField("u_len", T.IntegerType()),
    ]
)
ANCHOR_TYPE = T.StructType(
    [T.StructField("href", T.StringType()), T.StructField("text", T.StringType())]
)
CARD_TYPE = T.StructType(
    [
        T.StructField("nodes", T.ArrayType(NODE_TYPE)),
        T.StructField("anchors", T.ArrayType(ANCHOR_TYPE)),
    ]
)
PAGE_TYPE = T.StructType(
    [
        T.StructField("cards", T.ArrayType(CARD_TYPE)),
        T.StructField("next_data", T.StringType()),
        T.StructField("ld_json", T.StringType()),
    ]
)
PAGE_ARROW_TYPE = to_arrow_type(PAGE_TYPE)


class _Element:
    __slots__ = ("tag", "attrs", "parent", "children")

    def __init__(self, tag, attrs, parent):
        self.tag = tag
        self.attrs = attrs
        self.parent = parent
        self.children = []


class _Text:
    __slots__ = ("text", "parent")

    def __init__(self, text, parent):
        self.text = text
        self.parent = parent


class _TreeBuilder(HTMLParser):
    """Builds a forgiving element tree with the rules in the module docstring."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Element("#root", {}, None)
        self.stack = [self.root]
        self.elements = [self.root]
        self.articles = []
        self.pending = []
        self.raw_bodies = {}  # id(element) -> raw text of a script or style

    def _flush(self):
        if self.pending:
            parent = self.stack[-1]
            text = "".join(self.pending)
            self.pending = []
            if parent.tag in RAW_TEXT_ELEMENTS:
                self.raw_bodies[id(parent)] = self.raw_bodies.get(id(parent), "") + text
            else:
                parent.children.append(_Text(text, parent))

    def _open(self, tag, attrs, push):
        self._flush()
        attr_map = {}
        for name, value in attrs:
            attr_map[name] = "" if value is None else value
        parent = self.stack[-1]
        element = _Element(tag, attr_map, parent)
        parent.children.append(element)
        self.elements.append(element)
        if tag == "article":
            self.articles.append(element)
        if push:
            self.stack.append(element)
        return element

    def handle_starttag(self, tag, attrs):
        self._open(tag, attrs, tag not in VOID_ELEMENTS)

    def handle_startendtag(self, tag, attrs):
        self._open(tag, attrs, False)

    def handle_endtag(self, tag):
        self._flush()
        for depth in range(len(self.stack) - 1, 0, -1):
            if self.stack[depth].tag == tag:
                del self.stack[depth:]
                return

    def handle_data(self, data):
        self.pending.append(data)

    def handle_comment(self, data):
        self._flush()

    def handle_decl(self, decl):
        self._flush()

    def handle_pi(self, data):
        self._flush()

    def unknown_decl(self, data):
        self._flush()
        if data.upper().startswith("CDATA["):
            parent = self.stack[-1]
            parent.children.append(_Text(data[len("CDATA["):], parent))

    def close(self):
        super().close()
        self._flush()


def _sibling_elements(parent):
    """By the id of each child element of ``parent``: the element that follows it."""
    elements = [child for child in parent.children if isinstance(child, _Element)]
    return {id(a): b for a, b in zip(elements, elements[1:])}


def _flatten_card(article):
    """One card: visible nodes with element spans, and its links."""
    nodes = []  # (text, parent element)
    spans = {}  # id(element) -> [start, len], 1-based start
    anchors = []  # [href, first node, end], where nodes count from 0

    def enter(element):
        """What is left to visit: the element, its first node, its anchor and its children."""
        anchor = None
        if element.tag == "a" and "href" in element.attrs:
            anchor = [element.attrs["href"], len(nodes), len(nodes)]
            anchors.append(anchor)
        children = [] if element.tag in RAW_TEXT_ELEMENTS else element.children
        return element, len(nodes) + 1, anchor, iter(children)

    # Unclosed tags nest as deep as a page is long, so the open elements are kept in a list.
    opened = [enter(article)]
    while opened:
        element, start, anchor, children = opened[-1]
        child = next(children, None)
        if child is None:
            opened.pop()
            spans[id(element)] = (start, len(nodes) + 1 - start)
            if anchor is not None:
                anchor[2] = len(nodes)
        elif not isinstance(child, _Text):
            opened.append(enter(child))
        elif text := child.text.strip():
            nodes.append((text, element))

    def span_of(element):
        if element is None:
            return (None, None)
        return spans.get(id(element), (None, None))

    siblings = {}  # looked up once for each parent

    def next_element(element):
        parent = element.parent
        if parent is None:
            return None
        if id(parent) not in siblings:
            siblings[id(parent)] = _sibling_elements(parent)
        return siblings[id(parent)].get(id(element))

    out_nodes = []
    for text, parent in nodes:
        p_start, p_len = spans[id(parent)]
        if parent is article:
            sibling = uncle = None
        else:
            sibling = next_element(parent)
            grand = parent.parent
            uncle = None if grand is article else next_element(grand)
        s_start, s_len = span_of(sibling)
        u_start, u_len = span_of(uncle)
        out_nodes.append(
            {
                "text": text,
                "p_start": p_start,
                "p_len": p_len,
                "s_start": s_start,
                "s_len": s_len,
                "u_start": u_start,
                "u_len": u_len,
            }
        )
    # Links left open hold each other's text, so only that of the first one with any is joined.
    titled = next((k for k, (_, start, end) in enumerate(anchors) if start < end), None)
    return {
        "nodes": out_nodes,
        "anchors": [
            {"href": href, "text": "".join(t for t, _ in nodes[start:end]) if k == titled else ""}
            for k, (href, start, end) in enumerate(anchors)
        ],
    }


def _first_script_body(builder, predicate):
    """Raw body of the first script element satisfying predicate, '' -> None."""
    stack = [builder.root]
    while stack:
        element = stack.pop()
        if element.tag == "script" and predicate(element.attrs):
            body = builder.raw_bodies.get(id(element), "")
            return body or None
        for child in reversed(element.children):
            if isinstance(child, _Element):
                stack.append(child)
    return None


def _is_next_data(attrs):
    return attrs.get("id") == "__NEXT_DATA__"


def _is_ld_json(attrs):
    return attrs.get("type", "").lower() == "application/ld+json"


def parse_page(html):
    """Parse one page into its cards and embedded script bodies (a dict)."""
    if html is None:
        return {"cards": None, "next_data": None, "ld_json": None}
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    page = {
        "cards": [_flatten_card(article) for article in builder.articles],
        "next_data": _first_script_body(builder, _is_next_data),
        "ld_json": _first_script_body(builder, _is_ld_json),
    }
    # Parents and children refer to each other, so the tree would stay until the next full garbage collection.
    for element in builder.elements:
        element.children.clear()
    return page


# Ship this module's code with the UDF itself, so Python workers need not be
# able to import the package (no addPyFile or install on every executor).
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.arrow_udf(PAGE_TYPE)
def parse_page_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Hands over each page once it is parsed, as its cards take many times the size of its text."""
    for batch in batches:
        for html in batch:
            yield pa.array([parse_page(html.as_py())], PAGE_ARROW_TYPE)


def page_parse(html_col):
    """Column of PAGE_TYPE for a column of HTML text.

    Marked non-deterministic so that Catalyst evaluates it once per row even
    when several fields and filters read its result.
    """
    return parse_page_udf.asNondeterministic()(html_col)
