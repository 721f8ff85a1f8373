"""Finding the article-body anchors of one XHTML page.

This is the one piece of per-row Python in the library: a streaming XML
parse of a single page, run inside an Arrow-batched UDF so that Spark
partitions the pages and the parser sees one page at a time. Everything
after it (decoding, filtering, deduplication, merging) is built-in Spark.

Rules:

* the page must be well-formed XML, else the whole page is rejected
  (``None``); no external entity or DTD is loaded, so an undeclared entity
  such as ``&nbsp;`` is an error only when the page has no external DOCTYPE;
* the container is a ``div`` (tag name in any case) whose attribute named
  exactly ``id`` has the value ``bodyContent`` in any case; ``tag`` and
  ``container_id`` make both configurable, and ``container_id=None`` accepts
  any element with that tag;
* every ``a`` element (any case) at any depth inside the container that has
  an attribute named exactly ``href`` contributes that value, undecoded, in
  document order with repeats;
* once the container closes, anchors stop counting until another container
  opens.

``strict=False`` swaps the XML parser for the lenient HTML tokenizer of the
standard library, for real-world pages that are not XHTML; then no page is
rejected.
"""

from __future__ import annotations

import html.parser
import xml.parsers.expat
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


class _BodyAnchors:
    """Tracks nesting depth inside the container while a parser walks the
    page; depth 0 means outside."""

    def __init__(self, tag: str, container_id: str | None) -> None:
        self.tag = tag.lower()
        self.container_id = None if container_id is None else container_id.lower()
        self.depth = 0
        self.hrefs: list[str] = []

    def _opens_container(self, name: str, attrs: dict) -> bool:
        if name.lower() != self.tag:
            return False
        if self.container_id is None:
            return True
        value = attrs.get("id")
        return value is not None and value.lower() == self.container_id

    def start(self, name: str, attrs: dict) -> None:
        if self.depth == 0:
            if self._opens_container(name, attrs):
                self.depth = 1
            return
        self.depth += 1
        if name.lower() == "a":
            href = attrs.get("href")
            if href is not None:
                self.hrefs.append(href)

    def end(self, _name: str) -> None:
        if self.depth > 0:
            self.depth -= 1


def xml_body_hrefs(page: str, tag: str = "div", container_id: str | None = "bodyContent") -> list[str] | None:
    """Body hrefs of a well-formed page, or None when it is not well-formed."""
    state = _BodyAnchors(tag, container_id)
    parser = xml.parsers.expat.ParserCreate(encoding="UTF-8")
    parser.StartElementHandler = state.start
    parser.EndElementHandler = state.end
    try:
        parser.Parse(page.encode("utf-8", "surrogatepass"), True)
    except (xml.parsers.expat.ExpatError, ValueError, UnicodeEncodeError):
        return None
    return state.hrefs


class _LenientParser(html.parser.HTMLParser):
    def __init__(self, state: _BodyAnchors) -> None:
        super().__init__(convert_charrefs=True)
        self.state = state

    def handle_starttag(self, tag, attrs):
        self.state.start(tag, dict((k, v if v is not None else "") for k, v in attrs))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        self.state.end(tag)

    def handle_endtag(self, tag):
        self.state.end(tag)


def lenient_body_hrefs(page: str, tag: str = "div", container_id: str | None = "bodyContent") -> list[str]:
    """Body hrefs of any HTML page, tolerating malformed markup.

    The HTML tokenizer lower-cases tag and attribute names, so attribute
    lookup is case-insensitive here."""
    state = _BodyAnchors(tag, container_id)
    parser = _LenientParser(state)
    parser.feed(page)
    parser.close()
    return state.hrefs


def batch_hrefs(pages: pa.Array, read: Callable[[str], list[str] | None]) -> pa.Array:
    """What ``read`` finds in each page of an Arrow batch. Pages become Python
    text one at a time, so the batch isn't held twice."""
    return pa.array([read(p.as_py()) if p.is_valid else None for p in pages], pa.list_(pa.string()))


def body_hrefs(c: str | Column, tag: str = "div", container_id: str | None = "bodyContent",
               strict: bool = True) -> Column:
    """``array<string>`` column of body hrefs per page; null for a page that
    fails the strict parse. Marked non-deterministic so that Catalyst does
    not copy the call into a following filter and parse each page twice."""
    c = F.col(c) if isinstance(c, str) else c

    read = xml_body_hrefs if strict else lenient_body_hrefs

    @F.arrow_udf(T.ArrayType(T.StringType()))
    def _hrefs(pages: pa.Array) -> pa.Array:
        return batch_hrefs(pages, lambda page: read(page, tag, container_id))

    return _hrefs.asNondeterministic()(c)
