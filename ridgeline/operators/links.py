"""From a wiki HTML dump to a link graph.

The dump holds one page per line, ``name:html``. The job, in plan order:

1. split each line at its first colon (:func:`split_dump_lines`);
2. drop names that are empty or contain ``~`` (namespaced pages) before any
   parsing, since parsing is the expensive step (:func:`filter_pages`);
3. parse each page once and collect the raw hrefs of the anchors in its
   article body, dropping pages that are not well-formed XML
   (:func:`extract_anchors`, the library's one Python UDF, Arrow-batched);
4. decode and filter the hrefs into article names with built-in array
   functions (:func:`resolve_links`);
5. merge the lines of a repeated page into one row with its distinct
   targets (:func:`build_link_graph`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.functions.html import body_hrefs

# An article link: starts with '.', has a '/', and ends with '<stem>.html'
# where the stem (after the last '/') is non-empty and has no '~'.
ARTICLE_HREF = r"(?s)^\..*/([^/~]+)\.html\z"


def split_dump_lines(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """``page, html`` (plus the other columns of ``lines``) from dump
    lines, split at the first colon; lines without one are dropped."""
    line = F.col(text_col)
    pos = F.instr(line, ":")
    others = [F.col(c) for c in lines.columns if c != text_col]
    return lines.filter(pos > 0).select(
        *others,
        F.substring(line, F.lit(1), pos - F.lit(1)).alias("page"),
        F.substring(line, pos + F.lit(1), F.lit(1 << 30)).alias("html"),
    )


def filter_pages(pages: DataFrame) -> DataFrame:
    """Pages with a non-empty name that contains no ``~``."""
    return pages.filter((F.col("page") != F.lit("")) & ~F.col("page").contains("~"))


def extract_anchors(pages: DataFrame, tag: str = "div", container_id: str | None = "bodyContent",
                    strict: bool = True) -> DataFrame:
    """Add ``hrefs``: the raw href of every anchor inside the article body,
    in document order with repeats. With ``strict`` (default) a page that is
    not well-formed XML is dropped whole; with ``strict=False`` pages are
    read leniently as HTML and none is dropped."""
    parsed = pages.withColumn("hrefs", body_hrefs("html", tag, container_id, strict))
    return parsed.filter(F.col("hrefs").isNotNull()) if strict else parsed


def decode_href(h: Column) -> Column:
    """URL-decode an href (``+`` is a space); the raw text when a ``%`` is
    not followed by two hex digits."""
    undecodable = h.rlike("%(?![0-9A-Fa-f]{2})")  # the decoder itself would take a sign for a digit
    return F.when(undecodable, h).otherwise(F.coalesce(F.try_url_decode(h), h))


def article_name(h: Column) -> Column:
    """The article a decoded href points to, or ``''`` when it is not an
    article link."""
    return F.regexp_extract(h, ARTICLE_HREF, 1)


def resolve_links(anchors: DataFrame) -> DataFrame:
    """Replace ``hrefs`` by ``links``: the distinct article names, in
    code-point order."""
    names = F.transform("hrefs", lambda h: article_name(decode_href(h)))
    links = F.array_sort(F.array_distinct(F.filter(names, lambda n: n != F.lit(""))))
    return anchors.withColumn("links", links).drop("hrefs")


def page_links(pages: DataFrame, tag: str = "div", container_id: str | None = "bodyContent") -> DataFrame:
    """Per kept line: its distinct article targets (steps 2-4)."""
    return resolve_links(extract_anchors(filter_pages(pages), tag, container_id))


def merge_links(per_line: DataFrame) -> DataFrame:
    """One row per page: the distinct targets of all its lines.

    Merged on link rows, not on arrays: ``(page, target)`` pairs are
    deduplicated with a map-side distinct before the shuffle, so a page
    that appears on many lines costs its distinct targets once, and only
    the final list of each page is gathered."""
    pairs = per_line.select("page", F.explode_outer("links").alias("target")).distinct()
    return pairs.groupBy("page").agg(F.array_sort(F.collect_list("target")).alias("links"))


def build_link_graph(pages: DataFrame, tag: str = "div", container_id: str | None = "bodyContent") -> DataFrame:
    """Adjacency ``page, links`` of a split dump (steps 2-5). Keeps
    self-links, pages without links and links to pages not in the dump."""
    return merge_links(page_links(pages, tag, container_id))


def repeated_page_names(kept: DataFrame, lines: DataFrame) -> DataFrame:
    """Names found on two or more kept lines: ``page, lines,
    distinct_html``.

    ``kept`` holds ``line_id, page`` of the kept lines and ``lines`` the
    ``line_id, html`` of all split lines. Repeats are found from names
    alone; only the html of repeated names' lines is fetched back by line
    id and compared, so neither the parse nor the bulk of the html is
    repeated."""
    repeats = kept.groupBy("page").agg(F.count("*").alias("lines")).filter(F.col("lines") >= 2)
    repeated_lines = kept.join(repeats.select("page"), "page", "left_semi")
    html = lines.select("line_id", "html").join(repeated_lines, "line_id")
    distinct = html.groupBy("page").agg(F.count_distinct("html").alias("distinct_html"))
    return repeats.join(distinct, "page").select("page", "lines", "distinct_html")
