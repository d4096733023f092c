"""Extraction of posts, topics and links from stored web pages.

Stored pages are a table ``(page_id, url, http_status, html)``.  Each profile
is a rule set for one page layout; a page is parsed once per profile inside a
Spark task (``mapInArrow``, Arrow batches in and out), and everything after
that (validation, JSON encoding, joins, crawling) is ordinary DataFrame work.

Profiles
--------
``thread``  techforum thread pages: article ``data-content`` starting ``post``;
            author at ``div/div/section/div/h4/a``; content = direct texts of
            the ``bbWrapper`` div at ``div/div/div/div/div/article/div`` joined
            with a space, newlines and tabs deleted.
``members`` techforum thread pages with join dates: article class starting
            ``message message--post``; author of the first ``h4/a`` (styled
            name in a ``span`` as fallback); first non-empty ``dl//dd`` text.
``raw``     the early layout rules: article class exactly
            ``message message--post js-post js-inlineModContainer  ``; title of
            the first ``div/h1``; content texts of ``bbWrapper`` concatenated.
``board_topics`` / ``board_posts``  parents-board listing and thread pages.
``links``   thread links of both layouts; ``next`` the next-page link;
``crawl``   both kinds of link in one pass.
``post_authors``  posts of thread pages of either layout, as authors only:
            the ``board_posts`` rules on parents-board topic urls, the
            ``thread`` rules elsewhere, in one pass.

Pages whose html is null or lacks ``</html>`` (cut off) give no items and
appear in the error output, as do pages the parser cannot read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from urllib.parse import urljoin

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlens.functions.html import Node, parse_html
from forumlens.operators.crawl import BOARD_THREAD_PAGE
from forumlens.session import checkpoint_root

RAW_POST_CLASS = "message message--post js-post js-inlineModContainer  "
MEMBER_POST_CLASS_PREFIX = "message message--post"
NEXT_LINK_CLASS = "pageNav-jump pageNav-jump--next"
AUTHOR_PLACEHOLDER = "Null"

ITEM_FIELDS = {
    "thread": ["topic", "author", "content"],
    "members": ["topic", "author", "joined_date"],
    "raw": ["topic", "author", "content"],
    "board_topics": ["topic", "url"],
    "board_posts": ["author", "content"],
    "links": ["src_url", "dst_url"],
    "next": ["src_url", "dst_url"],
    "crawl": ["src_url", "dst_url"],
    "post_authors": ["author"],
}


def readable_pages(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(pages to parse, error rows) split on null or cut-off html."""
    ok = F.col("html").isNotNull() & F.col("html").contains("</html>")
    good = pages.where(ok)
    bad = pages.where(~ok | F.col("html").isNull()).select(
        "page_id", "url", "http_status",
        F.when(F.col("html").isNull(), F.lit("no html")).otherwise(F.lit("cut off")).alias("error"),
    )
    return good, bad


# -- shared field rules -----------------------------------------------------

def _title(doc: Node) -> str | None:
    h1 = doc.find(lambda n: n.tag == "h1" and n.class_is("p-title-value"))
    return h1.first_text() if h1 is not None else None


def _author(text: str | None) -> str | None:
    if text is None or text == "" or text == AUTHOR_PLACEHOLDER:
        return None
    return text


def _h4_author(post: Node) -> str | None:
    # First a that is a child of an h4 inside the post, else that a's first span.
    a = post.find(lambda n: n.tag == "a" and n.parent is not None and n.parent.tag == "h4")
    if a is None:
        return None
    text = a.first_text()
    if text is None or text == "":
        span = next((c for c in a.elements() if c.tag == "span"), None)
        text = span.first_text() if span is not None else None
    return _author(text)


# -- profiles ----------------------------------------------------------------

def _thread_posts(doc: Node, url: str) -> Iterator[tuple]:
    topic = _title(doc)
    posts = doc.find_all(lambda n: n.tag == "article" and (n.attrs.get("data-content") or "").startswith("post"))
    for post in posts:
        a = next(post.path("div", "div", "section", "div", "h4", "a"), None)
        author = _author(a.first_text()) if a is not None else None
        wrappers = [d for d in post.path("div", "div", "div", "div", "div", "article", "div") if d.class_is("bbWrapper")]
        texts = [t for d in wrappers for t in d.direct_texts()]
        content = " ".join(texts).replace("\n", "").replace("\t", "")
        yield topic, author, content


def _member_posts(doc: Node, url: str) -> Iterator[tuple]:
    topic = _title(doc)
    posts = doc.find_all(lambda n: n.tag == "article" and (n.cls() or "").startswith(MEMBER_POST_CLASS_PREFIX))
    for post in posts:
        joined = None
        for dd in post.find_all(lambda n: n.tag == "dd" and _inside(n, "dl", post)):
            joined = next((t for t in dd.all_texts() if t != ""), None)
            if joined is not None:
                break
        yield topic, _h4_author(post), joined


def _inside(node: Node, tag: str, stop: Node) -> bool:
    p = node.parent
    while p is not None and p is not stop:
        if p.tag == tag:
            return True
        p = p.parent
    return False


def _raw_posts(doc: Node, url: str) -> Iterator[tuple]:
    h1 = doc.find(lambda n: n.tag == "h1" and n.parent is not None and n.parent.tag == "div")
    topic = h1.first_text() if h1 is not None else None
    for post in doc.find_all(lambda n: n.tag == "article" and n.cls() == RAW_POST_CLASS):
        texts = [t for d in post.find_all(lambda n: n.tag == "div" and n.class_is("bbWrapper")) for t in d.direct_texts()]
        yield topic, _h4_author(post), "".join(texts)


def _board_anchors(doc: Node) -> Iterator[Node]:
    for ul in doc.find_all(lambda n: n.tag == "ul" and n.has_classes("topiclist", "topics")):
        yield from ul.path("li", "dl", "dt", "div", "a")


def _board_topics(doc: Node, url: str) -> Iterator[tuple]:
    for a in _board_anchors(doc):
        text = "".join(a.direct_texts())
        href = a.attrs.get("href")
        yield (text if text != "" else None), (urljoin(url, href) if href is not None else None)


def _board_posts(doc: Node, url: str) -> Iterator[tuple]:
    def is_post(n: Node) -> bool:
        p = n.parent
        return (
            n.tag == "div" and n.has_classes("inner") and p is not None and p.tag == "div"
            and p.parent is not None and p.parent.tag == "div" and p.parent.has_classes("page-body-inner")
        )

    for post in doc.find_all(is_post):
        author = None
        p = post.find(lambda n: n.tag == "p" and n.has_classes("author"))
        if p is not None:
            a = next(p.path("span", "strong", "a"), None)
            if a is not None:
                text = "".join(a.direct_texts())
                author = text if text != "" else None
        content = None
        body = post.find(lambda n: n.tag == "div" and n.has_classes("postbody"))
        if body is not None:
            div = body.find(lambda n: n.tag == "div" and n.has_classes("content"))
            if div is not None:
                content = div.leading_text()
        yield author, content


def _links(doc: Node, url: str) -> Iterator[tuple]:
    for node in doc.descendants():
        if node.tag == "div" and node.class_is("structItem-title"):
            a = next((c for c in node.elements() if c.tag == "a" and "href" in c.attrs), None)
            if a is not None:
                yield url, urljoin(url, a.attrs["href"])
        elif node.tag == "ul" and node.has_classes("topiclist", "topics"):
            for a in node.path("li", "dl", "dt", "div", "a"):
                if "href" in a.attrs:
                    yield url, urljoin(url, a.attrs["href"])


def _next_link(doc: Node, url: str) -> Iterator[tuple]:
    a = doc.find(lambda n: n.tag == "a" and n.class_is(NEXT_LINK_CLASS) and "href" in n.attrs)
    if a is None:
        a = doc.find(lambda n: n.tag == "a" and "href" in n.attrs and _in_next_li(n))
    if a is not None:
        yield url, urljoin(url, a.attrs["href"])


def _in_next_li(node: Node) -> bool:
    p = node.parent
    while p is not None:
        if p.tag == "li" and p.has_classes("arrow", "next"):
            return True
        p = p.parent
    return False


def _crawl_links(doc: Node, url: str) -> Iterator[tuple]:
    yield from _links(doc, url)
    yield from _next_link(doc, url)


_BOARD_THREAD = re.compile(BOARD_THREAD_PAGE)


def _post_authors(doc: Node, url: str) -> Iterator[tuple]:
    if _BOARD_THREAD.match(url):
        for author, _ in _board_posts(doc, url):
            yield (author,)
    else:
        for _, author, _ in _thread_posts(doc, url):
            yield (author,)


PROFILES: dict[str, Callable[[Node, str], Iterator[tuple]]] = {
    "post_authors": _post_authors,
    "crawl": _crawl_links,
    "thread": _thread_posts,
    "members": _member_posts,
    "raw": _raw_posts,
    "board_topics": _board_topics,
    "board_posts": _board_posts,
    "links": _links,
    "next": _next_link,
}


def _output_schema(profile: str) -> pa.Schema:
    fields = [pa.field("page_id", pa.int64()), pa.field("position", pa.int32())]
    fields += [pa.field(f, pa.string()) for f in ITEM_FIELDS[profile]]
    fields.append(pa.field("error", pa.string()))
    return pa.schema(fields)


def _ddl(profile: str) -> str:
    cols = ["page_id bigint", "position int"] + [f"{f} string" for f in ITEM_FIELDS[profile]] + ["error string"]
    return ", ".join(cols)


# Output rows per Arrow batch, so a batch of long pages never becomes one
# huge output batch.
OUTPUT_BATCH_ROWS = 4096


def _extractor(profile: str):
    rule = PROFILES[profile]
    schema = _output_schema(profile)
    names = schema.names
    fields = names[2:-1]

    def run(batches):
        cols: dict[str, list] = {n: [] for n in names}

        def add(page_id, position, values, error):
            cols["page_id"].append(page_id)
            cols["position"].append(position)
            for f, v in zip(fields, values):
                cols[f].append(v)
            cols["error"].append(error)

        for batch in batches:
            ids = batch.column("page_id").to_pylist()
            urls = batch.column("url").to_pylist()
            htmls = batch.column("html").to_pylist()
            for page_id, url, html in zip(ids, urls, htmls):
                try:
                    items = list(rule(parse_html(html), url or ""))
                except Exception as exc:  # an unreadable page becomes an error row
                    add(page_id, None, [None] * len(fields), f"parse error: {type(exc).__name__}")
                    continue
                for pos, item in enumerate(items, start=1):
                    add(page_id, pos, item, None)
                if len(cols["page_id"]) >= OUTPUT_BATCH_ROWS:
                    yield pa.RecordBatch.from_pydict(cols, schema=schema)
                    cols = {n: [] for n in names}
        if cols["page_id"]:
            yield pa.RecordBatch.from_pydict(cols, schema=schema)

    return run


def extract(pages: DataFrame, profile: str, partitions: int | None = None,
            materialize: bool = True) -> tuple[DataFrame, DataFrame]:
    """(items, errors) of one profile over a table of stored pages.

    ``items`` has page_id, position and the profile's fields; ``errors`` has
    page_id, url, http_status and error for pages that gave no items because
    they were missing, cut off or unreadable.

    Parsing is CPU-bound Python, so pages are first spread over
    ``partitions`` tasks (default: the shuffle partition count) - a page
    table stored in few large files would otherwise be parsed by a handful
    of tasks.  With ``materialize`` the parsed rows are checkpointed once,
    so items and errors never parse a page twice.
    """
    spark = pages.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    good, bad = readable_pages(pages.select("page_id", "url", "http_status", "html"))
    spread = good.select("page_id", "url", "html").repartition(n, "page_id")
    out = spread.mapInArrow(_extractor(profile), _ddl(profile))
    if materialize:
        checkpoint_root(spark)
        out = out.checkpoint(eager=True)
    items = out.where(F.col("error").isNull()).drop("error")
    parse_errors = out.where(F.col("error").isNotNull()).select("page_id", "error").join(
        pages.select("page_id", "url", "http_status"), "page_id"
    ).select("page_id", "url", "http_status", "error")
    return items, bad.unionByName(parse_errors)
