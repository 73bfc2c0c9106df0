"""Main text of web pages, from their markup and from what the pages of a host repeat.

Markup settles most blocks: text inside an ``article`` or ``main`` element is
kept, and containers of menus, adverts, forms and the like are dropped. The rest
is settled by what recurs on the host: whole blocks, and outside articles also
runs of ``RUN`` words or more within a block. They are boilerplate if they stand
on ``LEAST_PAGES`` different pages and on ``PAGE_SHARE`` of all. Phrases that
recur within sentences stay. Articles lose a block only if it recurs in half of
the host's articles, and none if the repeats are most of the text.

Pages count as different if their longest blocks are. Versions of a page that
differ in a date or an advert are thus one page, and each keeps its text. A
page's longest block goes only as a whole.

Repeats are found as in a suffix array of the host's pages: suffixes with the
same leading words stand together. Spark deals them by host and leading words, so
no host has to fit in a task. A repeat longer than ``RUN`` words is a chain of
such groups, and everything it covers goes.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windowtally.llm.tables import stored
from windowtally.llm.words import RunHashes, slices, split_words, window_hashes
from windowtally.plans.common import read_table

#: Words that a run within a block has at least to count as boilerplate.
RUN = 30
#: Different pages of a host, and their share, on which boilerplate stands at least.
LEAST_PAGES = 3
PAGE_SHARE = 0.1
#: The same for whole blocks inside articles, and the words that these have at least.
ARTICLE_PAGES = 5
ARTICLE_SHARE = 0.5
ARTICLE_WORDS = 8

ARTICLES = {"article", "main"}
DROPPED = {"nav", "footer", "aside", "form", "head", "noscript", "template", "svg", "iframe", "button", "select",
           "object", "dialog", "menu", "audio", "video", "canvas", "datalist"}
BLOCKS = {"address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt",
          "fieldset", "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "html",
          "li", "main", "ol", "p", "pre", "section", "summary", "table", "tbody", "tfoot", "thead", "tr", "ul"}
SPACES = {"br", "td", "th", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements whose end tag may be left out, with what they may hold open when the next one starts.
ITEMS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}}

#: Words in a class or id that name boilerplate.
BOILERPLATE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertisements", "advertising", "adsbygoogle", "sponsor",
    "sponsored", "promo", "promos", "banner", "banners", "cookie", "cookies", "consent", "notice", "notices", "popup",
    "popups", "modal", "modals", "newsletter", "newsletters", "subscribe", "menu", "menus", "nav", "navbar",
    "navigation", "breadcrumb", "breadcrumbs", "sidebar", "sidebars", "footer", "footers", "comment", "comments",
    "disqus", "replies", "respond", "share", "sharing", "sharedaddy", "social", "related", "widget", "widgets",
    "search", "searchform",
}
#: Words that may stand beside them in the name of a container; others, as in "related-work", name content.
CONTAINER_WORDS = {
    "area", "articles", "bar", "block", "bottom", "box", "button", "buttons", "container", "content", "form", "group",
    "icons", "inner", "left", "links", "list", "main", "media", "outer", "page", "panel", "post", "posts", "primary",
    "products", "reader", "right", "secondary", "section", "signup", "site", "slot", "stories", "thread", "top", "unit",
    "user", "wrap", "wrapper",
}
#: Words that, alone in an id inside an article, are more likely made from a section's title.
TITLE_WORDS = {"banner", "banners", "consent", "cookie", "cookies", "menu", "menus", "modal", "modals", "navigation",
               "notice", "notices", "related", "search", "sharing", "social", "widget", "widgets"}
BOILERPLATE_ROLES = {"alert", "alertdialog", "banner", "complementary", "contentinfo", "dialog", "menu", "menubar",
                     "navigation", "search"}
NAME_PARTS = re.compile(r"[a-z]+")
CAPITAL_INSIDE = re.compile(r"(?<=[a-z])(?=[A-Z])")
#: Classes that speak of what a page has beside the element, such as "has-sidebar".
LAYOUT_CLASS = re.compile(r"(?:has|with|without|no|is|not)[-_]|[^:]*:", re.I)
NOT_SHOWN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)

ATTRIBUTE = re.compile(r"""([^\s=/>][^\s=/>]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")
#: The inside of a tag. Quotes only count after an equals sign, as in ``<a title=it's>`` they are plain characters.
_INSIDE = r"""(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+"""
PIECES = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<raw>script|style|textarea|title)(?![\w:-]){_INSIDE}(?:>.*?(?:</(?P=raw)\s*>|\Z)|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<rest>{_INSIDE})(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)|(?P<text>[^<]+|<)",
    re.S | re.I)

OUTSIDE, ARTICLE, BOILERPLATE = range(3)


def _names_boilerplate(name: str, strict: bool) -> bool:
    """Whether a class or id names boilerplate; if ``strict``, every word of it has to fit."""
    if LAYOUT_CLASS.match(name):
        return False
    parts = set(NAME_PARTS.findall(CAPITAL_INSIDE.sub("-", name).lower()))
    return not parts.isdisjoint(BOILERPLATE_WORDS) and (not strict or parts <= BOILERPLATE_WORDS | CONTAINER_WORDS)


def _marked_boilerplate(tag: str, rest: str, where: int) -> bool:
    """Whether an element's attributes hide it or mark it as boilerplate; ``rest`` is its tag from the name on."""
    if not rest or rest.isspace():
        return False
    given: dict[str, str] = {}
    for name, *values in ATTRIBUTE.findall(rest):
        given.setdefault(name.lower(), html.unescape("".join(values)))
    if ("hidden" in given or given.get("aria-hidden", "").strip().lower() == "true"
            or NOT_SHOWN.search(given.get("style", "")) or given.get("role", "").strip().lower() in BOILERPLATE_ROLES):
        return True
    strict = where == ARTICLE or tag in ARTICLES or tag in HEADINGS
    if any(_names_boilerplate(name, strict) for name in given.get("class", "").split()):
        return True
    own_id = given.get("id", "").strip()
    return tag not in HEADINGS and not (strict and own_id.lower() in TITLE_WORDS) and _names_boilerplate(own_id, strict)


def page_blocks(page: str | None) -> list[tuple[int, str]]:
    """Text blocks in page order, each with where it stands: outside, in an article or in boilerplate."""
    blocks: list[tuple[int, str]] = []
    open_elements: list[tuple[str, int]] = []
    where, words = OUTSIDE, []

    def close():
        if text := " ".join(html.unescape("".join(words)).split()):
            blocks.append((where, text))
        words.clear()

    def innermost(tags: set[str], past: set[str]) -> int | None:
        """Place of the innermost open element of ``tags``, looking past inline elements and those in ``past``."""
        for i in range(len(open_elements) - 1, -1, -1):
            name = open_elements[i][0]
            if name in tags:
                return i
            if (name in BLOCKS or name in DROPPED) and name not in past:
                return None
        return None

    for piece in PIECES.finditer(page or ""):
        if text := piece["text"]:
            words.append(text)
            continue
        tag = (piece["tag"] or "").lower()
        is_block = tag in BLOCKS or tag in DROPPED
        if tag in SPACES:
            words.append(" ")
        elif is_block:
            close()
        if not tag:
            continue
        if piece["end"]:
            ended = innermost({tag}, BLOCKS | DROPPED if is_block else set())
        elif tag in ITEMS:
            ended = innermost(ITEMS[tag], {"p", "div", "address"})
            ended = innermost({"p"}, set()) if ended is None else ended
        else:
            ended = innermost({"p"}, set()) if is_block else None
        if ended is not None:
            before = open_elements[ended][1]
            if before != where:
                close()
            where = before
            del open_elements[ended:]
        if piece["end"] or tag in VOID:
            continue
        inside, rest = where, piece["rest"]
        if rest.endswith("/") and not is_block:
            continue
        if where != BOILERPLATE:
            if tag in DROPPED or tag == "header" and where == OUTSIDE or (
                    tag not in ("html", "body") and _marked_boilerplate(tag, rest, where)
                    and not any(name in ("pre", "code") for name, _ in open_elements)):
                inside = BOILERPLATE
            elif tag in ARTICLES:
                inside = ARTICLE
        if inside != where:
            close()
        open_elements.append((tag, where))
        where = inside
    close()
    return blocks


def _parsed_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html"):
        pages = [page_blocks(page) for page in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(name) for name in ("page_id", "url", "page", "host", "content")),
             pa.array([[text for _, text in blocks] for blocks in pages], pa.list_(pa.string())),
             pa.array([[where for where, _ in blocks] for blocks in pages], pa.list_(pa.int32())),
             pa.array([sum(len(text) for _, text in blocks) for blocks in pages], pa.int64())],
            ["page_id", "url", "page", "host", "content", "blocks", "places", "size"])


def _passage_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Suffixes of the host's array by their leading words: at each block, and at each word with ``RUN`` words ahead.

    Each row has the passage's hash, its first word and length on the page, a hash of
    the page's longest block, whether it stands in an article, and whether the page's
    text would hold it. Articles give whole blocks only, and never their longest.
    """
    for batch in slices(batches, size="size"):
        pages, hosts = batch.column("blocks").to_pylist(), batch.column("host").to_numpy()
        places = batch.column("places").to_pylist()
        blocks = [block for page in pages for block in page]
        place = np.array([where for page in places for where in page], np.int32)
        owner = np.repeat(np.arange(len(pages)), [len(page) for page in pages])
        bodies = [max((text for text, where in zip(page, of_page) if where != BOILERPLATE), key=len, default="")
                  for page, of_page in zip(pages, places)]
        with_article = np.array([ARTICLE in page for page in places], bool)

        words = split_words(blocks)
        starts, lengths = words.first[:-1], np.diff(words.first)
        is_body = np.array([block == bodies[page] for block, page in zip(blocks, owner)], bool)
        inside = place == ARTICLE
        whole = np.flatnonzero(~inside | (~is_body & (lengths >= ARTICLE_WORDS)))
        runs = np.where(is_body | inside, 0, np.maximum(lengths - RUN + 1, 0))
        within = np.repeat(starts, runs) + np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)

        block = np.concatenate([whole, np.repeat(np.arange(len(blocks)), runs)])
        page = owner[block]
        keys = np.concatenate([RunHashes(words.hashes).of(starts[whole], starts[whole] + lengths[whole]),
                               window_hashes(words.hashes, RUN)[within]])
        page_starts = words.first[np.searchsorted(owner, np.arange(len(pages)))]
        body_words = split_words(bodies)
        body = RunHashes(body_words.hashes).of(body_words.first[:-1], body_words.first[1:]).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("page").take(pa.array(page)), pa.array(hosts[page]), pa.array(inside[block]),
             pa.array(keys.view(np.int64)), pa.array(body[page]),
             pa.array((np.concatenate([starts[whole], within]) - page_starts[page]).astype(np.int32)),
             pa.array(np.concatenate([lengths[whole], np.full(len(within), RUN)]).astype(np.int32)),
             pa.array(inside[block] | ((place[block] == OUTSIDE) & ~with_article[page]))],
            ["page", "host", "inside", "passage", "body", "start", "length", "kept"])


def _own_text(blocks: list[str], places: list[int], shared: list[dict] | None) -> str:
    """The page's article, or else its text outside boilerplate, without the words that ``shared`` runs cover."""
    place = ARTICLE if ARTICLE in places else OUTSIDE
    text = [block for block, where in zip(blocks, places) if where == place]
    if not shared:
        return "\n\n".join(text)
    covered = {run["start"] + i for run in shared for i in range(run["length"])}
    at, kept = 0, []
    for block, where in zip(blocks, places):
        words = block.encode("utf-8").split()
        if where == place:
            kept.append(b" ".join(word for i, word in enumerate(words, at) if i not in covered).decode("utf-8"))
        at += len(words)
    own = "\n\n".join(block for block in kept if block)
    # Pages that share most of an article are versions of it.
    return "\n\n".join(text) if place == ARTICLE and 2 * len(own) < sum(map(len, text)) else own


def _text_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, size="size"):
        texts = [_own_text(*page) for page in zip(*(batch.column(name).to_pylist() for name in ("blocks", "places", "shared")))]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                         ["page_id", "url", "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text``: the main text of every page, blocks parted by an empty line.

    Character references are decoded and white space within a block becomes one
    space. Null, empty and textless pages give an empty text, and an empty table
    gives no rows. Pages that repeat each other exactly count as one page when a
    host's repeats are sought, and pages without a host form a host of their own.
    Pages are read whole, however long. Other columns are left out.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    page_id = pages.schema["page_id"].dataType.simpleString()
    parsed = stored(
        pages.select("page_id", "url", "html", F.xxhash64("html").alias("content"),
                     F.xxhash64("page_id", "url", "html").alias("page"), F.xxhash64(host).alias("host"))
        .mapInArrow(_parsed_rows, f"page_id {page_id}, url string, page long, host long, content long, "
                                  "blocks array<string>, places array<int>, size long"), "page-blocks")
    passages = parsed.select("page", "host", "blocks", "places", "size").mapInArrow(
        _passage_rows, "page long, host long, inside boolean, passage long, body long, start int, length int, kept boolean")
    sizes = parsed.groupBy("host").agg(F.count_distinct("content").alias("all_pages"))
    least = F.when(F.col("inside"), ARTICLE_PAGES).otherwise(LEAST_PAGES)
    share = F.when(F.col("inside"), ARTICLE_SHARE).otherwise(PAGE_SHARE)
    shared = (passages.groupBy("host", "inside", "passage").agg(F.count_distinct("body").alias("on_pages"))
              .where(F.col("on_pages") >= least).join(sizes, "host")
              .where(F.col("on_pages") >= F.col("all_pages") * share).select("host", "inside", "passage"))
    # Stored, so that Spark knows the size and shuffles the texts only if many pages lose something.
    covered = stored(passages.where("kept").join(shared, ["host", "inside", "passage"])
                     .groupBy("page").agg(F.collect_set(F.struct("start", "length")).alias("shared")), "page-repeats")
    return (parsed.join(covered, "page", "left").select("page_id", "url", "blocks", "places", "shared", "size")
            .mapInArrow(_text_rows, f"page_id {page_id}, url string, text string"))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page with its length."""
    return extract_main_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
