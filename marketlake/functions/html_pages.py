"""Reading fetched market pages inside Spark tasks.

Spark's ``xpath`` needs well-formed XML and fails on ordinary HTML, and regular expressions
cannot follow nested elements, so each page is read once by the standard library's
``html.parser`` into a small element tree. Unclosed cells are closed the way browsers do: a new
cell closes the open one, a new row closes the open row. Entities are decoded in text and in
attribute values. ``read_page`` returns one plain record per page; the jobs then explode and
filter those records with DataFrame expressions.

``parse_pages`` is the Arrow batch function behind ``DataFrame.mapInArrow``: pages stay in
their Spark partitions and only the page reader runs in Python.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql.types import (ArrayType, BooleanType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)

# Elements that never have content.
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
         "source", "track", "wbr"}
# An open element of the key closes when an element of one of these tags starts, unless a
# boundary element lies between them.
_CLOSED_BY = {
    "td": {"td", "th", "tr", "tbody", "thead", "tfoot"},
    "th": {"td", "th", "tr", "tbody", "thead", "tfoot"},
    "tr": {"tr", "tbody", "thead", "tfoot"},
    "thead": {"tbody", "tfoot"},
    "tbody": {"tbody", "tfoot"},
    "li": {"li"},
    "option": {"option"},
}
_BOUNDARY = {"table"}

CODE_IN_HREF = re.compile(r"code=([0-9]+)")
SECTOR_IN_HREF = re.compile(r"no=([0-9]+)")
POSITIVE_INT = re.compile(r"[0-9]+")


class Element:
    # No link to the parent: a page's tree has no cycles, so its memory is free as soon as the page is read.
    __slots__ = ("tag", "attrs", "classes", "children")

    def __init__(self, tag: str, attrs: dict[str, str | None]):
        self.tag = tag
        self.attrs = attrs
        self.classes = set((attrs.get("class") or "").split())
        self.children: list[Element | str] = []

    def iter(self) -> Iterator["Element"]:
        """Descendant elements in document order (self excluded)."""
        stack = [c for c in reversed(self.children) if isinstance(c, Element)]
        while stack:  # pages may nest deeper than Python calls can
            element = stack.pop()
            yield element
            stack.extend(c for c in reversed(element.children) if isinstance(c, Element))

    def find_all(self, tag: str, cls: str | None = None) -> list["Element"]:
        return [e for e in self.iter() if e.tag == tag and (cls is None or cls in e.classes)]

    def find(self, tag: str, cls: str | None = None) -> "Element | None":
        for e in self.iter():
            if e.tag == tag and (cls is None or cls in e.classes):
                return e
        return None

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


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {})
        self.open: list[Element] = [self.root]

    def _close_implied(self, tag: str) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            current = self.open[i].tag
            if current in _BOUNDARY:
                return
            if tag in _CLOSED_BY.get(current, ()):
                del self.open[i:]
                return

    def handle_starttag(self, tag, attrs):
        self._close_implied(tag)
        element = Element(tag, dict(attrs))
        self.open[-1].children.append(element)
        if tag not in _VOID:
            self.open.append(element)

    def handle_startendtag(self, tag, attrs):
        self._close_implied(tag)
        self.open[-1].children.append(Element(tag, dict(attrs)))

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return

    def handle_data(self, data):
        self.open[-1].children.append(data)


def build_tree(html: str) -> Element:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def _pager_last(root: Element) -> int:
    for td in root.find_all("td", "pgRR"):
        for child in td.children:
            if isinstance(child, Element) and child.tag == "a":
                tail = (child.attrs.get("href") or "").rsplit("=", 1)[-1] \
                    if "=" in (child.attrs.get("href") or "") else ""
                # A number beyond the page column's range is no page number.
                if POSITIVE_INT.fullmatch(tail) and len(tail) < 10 and int(tail) > 0:
                    return int(tail)
                return 1
    return 1


def _raw(elements: list[Element]) -> list[dict]:
    """Elements as they stand on the page: their classes, link target and trimmed text."""
    return [{"classes": sorted(e.classes), "href": e.attrs.get("href"), "text": e.text().strip()} for e in elements]


def _listing(root: Element) -> dict:
    """The listing table's headers and table rows, unjudged, and the values of the option box."""
    box, table = root.find("div", "subcnt_sise_item_top"), root.find("div", "box_type_l")
    inside = {part: {id(e): e for group in (table.find_all(part) if table else []) for e in group.iter()}.values()
              for part in ("thead", "tbody")}
    return {"has_field_box": box is not None, "has_table": table is not None,
            "field_ids": [i.attrs.get("value") for i in box.find_all("input")] if box else [],
            "headers": [e.text().strip() for e in inside["thead"] if e.tag == "th"],
            "lines": [{"cells": _raw(e.find_all("td")), "links": _raw(e.find_all("a"))}
                      for e in inside["tbody"] if e.tag == "tr"]}


def _sector_index(root: Element) -> list[dict]:
    entries = []
    for a in root.find_all("a"):
        href = a.attrs.get("href") or ""
        if "sise_group_detail" not in href:
            continue
        match = SECTOR_IN_HREF.search(href)
        if match is None:
            continue
        entries.append({"pos": len(entries) + 1, "sector_id": match.group(1),
                        "sector_name": a.text().strip()})
    return entries


def _sector_members(root: Element) -> list[dict]:
    members = []
    for a in root.find_all("a", "name_area"):
        match = CODE_IN_HREF.search(a.attrs.get("href") or "")
        if match is None:
            continue
        members.append({"pos": len(members) + 1, "stock_code": match.group(1),
                        "stock_name": a.text().strip()})
    return members


def read_page(page_kind: str | None, html: str | None) -> dict:
    """Everything the jobs extract from one page, by page kind. Never raises: a page that
    cannot be read is returned with ``error`` set and no content."""
    record: dict = {"error": None, "pager_last": None, "listing": None, "index": [], "members": []}
    try:
        root = build_tree(html or "")
        if page_kind == "listing":
            record["pager_last"] = _pager_last(root)
            record["listing"] = _listing(root)
        elif page_kind == "sector_index":
            record["index"] = _sector_index(root)
        elif page_kind == "sector_detail":
            record["members"] = _sector_members(root)
    except Exception as exc:  # a malformed page is reported, not fatal
        record.update({"error": f"{type(exc).__name__}: {exc}", "pager_last": None,
                       "listing": None, "index": [], "members": []})
    return record


RAW_ELEMENT = StructType([StructField("classes", ArrayType(StringType())), StructField("href", StringType()),
                          StructField("text", StringType())])
TABLE_LINE = StructType([StructField("cells", ArrayType(RAW_ELEMENT)), StructField("links", ArrayType(RAW_ELEMENT))])
LISTING = StructType([
    StructField("has_table", BooleanType()), StructField("has_field_box", BooleanType()),
    StructField("field_ids", ArrayType(StringType())), StructField("headers", ArrayType(StringType())),
    StructField("lines", ArrayType(TABLE_LINE))])
INDEX_ENTRY = StructType([StructField("pos", IntegerType()), StructField("sector_id", StringType()),
                          StructField("sector_name", StringType())])
MEMBER = StructType([StructField("pos", IntegerType()), StructField("stock_code", StringType()),
                     StructField("stock_name", StringType())])
# Records of about so many characters of html are handed on together.
HTML_AT_ONCE = 500_000
# Page columns carried through parsing unchanged.
PAGE_COLUMNS = ("page_id", "page_kind", "market_code", "sector_id", "page_no", "fetched_at")
PARSED_PAGE = StructType([
    StructField("page_id", LongType()), StructField("page_kind", StringType()),
    StructField("market_code", StringType()), StructField("sector_id", StringType()),
    StructField("page_no", IntegerType()), StructField("fetched_at", TimestampNTZType()),
    StructField("error", StringType()),
    StructField("pager_last", IntegerType()), StructField("listing", LISTING),
    StructField("index", ArrayType(INDEX_ENTRY)), StructField("members", ArrayType(MEMBER))])


def _arrow_type(dtype):
    if isinstance(dtype, StructType):
        return pa.struct([pa.field(f.name, _arrow_type(f.dataType)) for f in dtype.fields])
    if isinstance(dtype, ArrayType):
        return pa.list_(_arrow_type(dtype.elementType))
    return {LongType: pa.int64(), IntegerType: pa.int32(), StringType: pa.string(),
            BooleanType: pa.bool_(), TimestampNTZType: pa.timestamp("us")}[type(dtype)]


_ARROW_PARSED = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in PARSED_PAGE.fields])


def parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``mapInArrow`` body: page batches (``PAGE_COLUMNS`` plus ``html``) to ``PARSED_PAGE``.

    Pages are taken from a batch one at a time, and their records leave after ``HTML_AT_ONCE`` characters of html,
    so memory does not grow with the number of pages in a batch.
    """
    for batch in batches:
        rows, held = [], 0
        for i in range(batch.num_rows):
            page = {name: batch.column(name)[i].as_py() for name in (*PAGE_COLUMNS, "html")}
            html = page.pop("html")
            rows.append({**read_page(page["page_kind"], html), **page})
            held += len(html or "")
            if held >= HTML_AT_ONCE or i + 1 == batch.num_rows:
                yield pa.RecordBatch.from_pylist(rows, schema=_ARROW_PARSED)
                rows, held = [], 0


# The page reader is the only library code that runs in Python workers. Shipping this module by
# value with the task lets executors run it without the package being installed on them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
