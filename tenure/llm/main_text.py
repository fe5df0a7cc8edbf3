"""Main text of web pages, found by what the pages of a host have in common.

Each page is read into blocks of text, each with the path of containers around
it: tag and class names, without numbers. Menus, headers and footers of the
site, sidebars, notices, adverts, forms, scripts and reader comments are left
out by tag and class name, but a class name does not leave out a container
beside which the page has hardly any text. A page votes, with the characters of
its best container, for that container's path; Spark sums the votes per host,
and every page of the host is read again with the path that won. A page where
that path holds clearly less than its own best container uses its own.

Defined cases: null and empty pages, and pages with nothing but menus and the
like by tag, have an empty text. A page without containers is all text. Unclosed comments, scripts and tags reach to the end of the page. Pages
with a null url form one host. Repeated rows give repeated results. Other
columns are ignored.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenure.llm.shingles import blocks as parts
from tenure.llm.tables import read, stored
from tenure.session import ship_package

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<skip>script|style|title|noscript|template|svg|iframe|textarea|select|button|object)\b[^>]*>.*?(?:</(?P=skip)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<more>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)(?:>|\Z)"""
    r"|<[a-z/!?][^>]*+(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_CLASS = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
_NAME = re.compile(r"[a-z]+")

#: Tags that hold other blocks and so make up a path.
CONTAINERS = frozenset("body div section article main td th aside nav header footer form menu dialog".split())
#: Tags inside a line of text; every other tag ends a block.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Containers that never belong to the article, by tag and by a word of their class, id or role.
OUTSIDE_TAGS = frozenset("aside nav footer form menu dialog".split())
OUTSIDE_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer masthead menu modal nav navbar navigation newsletter notice popup promo promoted related replies "
    "respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)

#: Share of a text that counts as nearly all of it.
NEARLY_ALL = 0.9

Block = tuple[tuple[str, ...], str]


def page_blocks(page: str) -> list[Block]:
    """Container path and text of each block of the page that may belong to its article."""
    found: list[tuple[Block, tuple[int, ...]]] = []
    # tag, path name, whether the tag is outside, and the places of the containers around with an outside name
    stack: list[tuple[str, str, bool, tuple[int, ...]]] = []
    text: list[str] = []
    place = 0

    def close() -> None:
        line = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if line and not (stack and stack[-1][2]):
            found.append(((tuple(entry[1] for entry in stack), line), stack[-1][3] if stack else ()))

    for markup in _MARKUP.finditer(page):
        text.append(page[place : markup.start()])
        place = markup.end()
        tag = (markup["tag"] or "").lower()
        if not tag or tag in INLINE:
            continue
        if tag == "br":
            text.append(" ")
            continue
        close()
        if tag not in CONTAINERS and not (tag in ("ul", "ol", "p", "table") and _CLASS.search(markup["more"])):
            if not markup["end"] or all(tag != entry[0] for entry in stack):
                continue
        if markup["end"]:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
            continue
        names = _NAME.findall(" ".join(x.strip("\"'") for x in _CLASS.findall(markup["more"])).lower())
        outside = tag in OUTSIDE_TAGS or (
            tag == "header" and all(entry[0] not in ("article", "main") for entry in stack)
        )
        named = stack[-1][3] if stack else ()
        if tag != "body" and not OUTSIDE_NAMES.isdisjoint(names):
            named += (place,)
        stack.append((tag, ".".join([tag, *dict.fromkeys(names)]), outside or bool(stack and stack[-1][2]), named))
    text.append(page[place:])
    close()
    return _without_named(found)


def _without_named(found: list[tuple[Block, tuple[int, ...]]]) -> list[Block]:
    """The blocks outside containers with an outside name, unless such a container holds nearly all text."""
    while True:
        free = sum(len(line) for (_, line), named in found if not named)
        size: Counter[int] = Counter()
        for (_, line), named in found:
            if named:
                size[named[0]] += len(line)
        largest = max(size, key=size.__getitem__, default=None)
        if largest is None or size[largest] < NEARLY_ALL * (size[largest] + free):
            return [block for block, named in found if not named]
        found = [(block, named[1:] if named[:1] == (largest,) else named) for block, named in found]


def best_container(found: list[Block]) -> tuple[str, int]:
    """The innermost container with nearly all of the page's article, and its number of characters.

    The article is the text in article and main elements, which are not divided
    further, or all text of a page without them. The empty path is the page.
    """
    size: Counter[tuple[str, ...]] = Counter()
    held: Counter[tuple[str, ...]] = Counter()
    article = [[name.split(".")[0] in ("article", "main") for name in path] for path, _ in found]
    any_article = any(map(any, article))
    for (path, line), named in zip(found, article):
        last = len(path) - named[::-1].index(True) if any(named) else len(path)
        for depth in range(len(path) + 1):
            size[path[:depth]] += len(line)
            if depth <= last and (any(named) or not any_article):
                held[path[:depth]] += len(line)
    if any_article:
        held = Counter({
            p: n for p, n in held.items()
            if not p or p[-1].split(".")[0] in ("article", "main")
            or all(name.split(".")[0] not in ("article", "main") for name in p)
        })
    likely = [p for p in held if held[p] >= NEARLY_ALL * held[()]]
    if not likely:
        return "", 0
    best = max(likely, key=lambda p: (len(p), size[p], p))
    return "/".join(best), size[best]


def container_text(found: list[Block], container: str) -> str:
    """Blocks inside the container, joined by an empty line."""
    want = tuple(container.split("/")) if container else ()
    return "\n\n".join(line for path, line in found if path[: len(want)] == want)


def page_text(page: str, container: str | None) -> str:
    """Text of the host's container, or of the page's own where they differ clearly.

    The host's may hold a little less than the page's own container. It may hold
    more only on pages without an article element, whose own container can miss a
    part of the article.
    """
    found = page_blocks(page)
    own = container_text(found, best_container(found)[0])
    text = "" if container is None else container_text(found, container)
    marked = any(name.split(".")[0] in ("article", "main") for path, _ in found for name in path)
    most = len(own) if marked else len(own) / NEARLY_ALL
    return text if NEARLY_ALL * len(own) <= len(text) <= most else own


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        votes: Counter[tuple[str | None, str]] = Counter()
        for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
            container, size = best_container(page_blocks(page or ""))
            if size:
                votes[host, container] += 1
        rows = [(host, container, n) for (host, container), n in votes.items()]
        yield pa.RecordBatch.from_pylist(
            [dict(zip(("host", "container", "votes"), r)) for r in rows],
            pa.schema([("host", pa.string()), ("container", pa.string()), ("votes", pa.int64())]),
        )


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in parts(batch, "html"):
            pages = zip(part.column("html").to_pylist(), part.column("container").to_pylist())
            texts = [page_text(page or "", container) for page, container in pages]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("url"), pa.array(texts, pa.string())], ["id", "url", "text"]
            )


def extract_main_text(
    pages: DataFrame, id: str = "page_id", url: str = "url", page: str = "html"
) -> DataFrame:
    """``id``, ``url`` and ``text`` of every page."""
    ship_package(pages.sparkSession)
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^(?:[a-zA-Z][\w+.-]*:)?//([^/?#]*)", 1))
    hosted = pages.select(F.col(id).alias("id"), F.col(url).alias("url"), F.col(page).alias("html"), host.alias("host"))
    votes = hosted.select("host", "html").mapInArrow(_vote, "host string, container string, votes long")
    won = stored(
        votes.groupBy("host", "container").agg(F.sum("votes").alias("votes"))
        .groupBy("host").agg(F.max_by("container", F.struct("votes", "container")).alias("container")),
        "containers",
    )
    kind = pages.schema[id].dataType.simpleString()
    return (
        hosted.join(won, "host", "left").select("id", "url", "html", "container")
        .mapInArrow(_extract, f"id {kind}, url string, text string").withColumnRenamed("id", id)
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length."""
    texts = extract_main_text(read(spark, folder, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
