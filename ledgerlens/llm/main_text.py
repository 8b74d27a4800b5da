"""Main text of web pages: a minimum cut between content and boilerplate.

A page is read into blocks of text. A classifier on each block's markup and shape says
how much it would cost to call the block content or boilerplate. Neighbouring blocks
pay for different labels, the more the closer they stand in the document tree. The
minimum cut of that graph is the cheapest labelling of the whole page."""

from __future__ import annotations

import html
import math
import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.tables import table_path

#: Pages whose markup teaches the classifier, those with the smallest hashed ids.
FIT_PAGES = 2_000
#: Blocks' worth of trust in the assumed share of content, beside what the pages show.
PRIOR_BLOCKS = 20
#: Capacities: of a region's own markup, of a text outside the page's marked content, of
#: the edge between neighbours, and of what must never be content.
MARKED, OUTSIDE, NEAR, NEVER = 60, 30, 12, 1 << 40
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[/!?a-zA-Z][^>]*+(?:>|\Z)", re.DOTALL)
_ATTRIBUTE = re.compile(r"([^\s=\"'/>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# elements whose text has no markup in it, elements without an end, and elements inside a line
_RAW = set("script style title textarea xmp iframe noembed noframes".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q rp rt "
              "ruby s samp small span strike strong sub sup time tt u var wbr".split())
# an element of these ends an open one of the same kind, unless a holder stands between them
_NO_NESTING = set("p li dt dd tr td th option".split())
_HOLDERS = ("", "ul", "ol", "dl", "menu", "table", "select", "div", "section", "article", "aside", "blockquote")
_BOILERPLATE_TAGS = set("head nav footer aside form menu dialog button select datalist template noscript svg math "
                        "object canvas audio video fieldset".split())
_BOILERPLATE_ROLES = set("navigation banner contentinfo complementary search form dialog alert alertdialog menu "
                         "menubar toolbar tablist".split())
# words in class names and ids
_BOILERPLATE_WORDS = set(
    "ad ads adsense advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar "
    "navigation menu submenu breadcrumb breadcrumbs pagination pager toolbar topbar masthead footer sidebar aside "
    "widget widgets related recommended recommendations trending share sharing social comment comments disqus "
    "respond replies cookie cookies consent gdpr notice notices alert popup modal overlay newsletter subscribe "
    "subscription signup login search copyright hidden".split())
_CONTENT_WORDS = set("article post entry story content main".split())
_WRAPPER_WORDS = set("wrapper wrap container page site layout outer inner area column row grid".split())
_NEGATIONS = set("no not has have with without".split())
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NEUTRAL, _CONTENT, _BOILERPLATE = range(3)
_COLUMNS = "page_id long, url string, text string, n_chars long"


def _own_region(name: str, attributes: str, inherited: int) -> int:
    """What an element's tag and attributes say about its text, given its parent's region."""
    if inherited == _BOILERPLATE or name in _BOILERPLATE_TAGS:
        return _BOILERPLATE
    found = {key.lower(): a or b or c for key, a, b, c in _ATTRIBUTE.findall(attributes)} if attributes else {}
    role = found.get("role", "").lower()
    if (role in _BOILERPLATE_ROLES or "hidden" in found or found.get("aria-hidden", "").lower() == "true"
            or _HIDDEN_STYLE.search(found.get("style", ""))):
        return _BOILERPLATE
    words: list[str] = []
    if name not in ("html", "body"):
        for word in _WORD.findall(f"{found.get('class', '')} {found.get('id', '')}"):
            words.append("" if words and words[-1] in _NEGATIONS else word.lower())
    if not _BOILERPLATE_WORDS.isdisjoint(words):
        return _BOILERPLATE
    if name in ("article", "main") or role in ("main", "article") or "articlebody" in found.get("itemprop", "").lower():
        return _CONTENT
    if inherited == _NEUTRAL:
        if name == "header" or "header" in words:
            return _BOILERPLATE
        if not _CONTENT_WORDS.isdisjoint(words) and _WRAPPER_WORDS.isdisjoint(words):
            return _CONTENT
    return inherited


@dataclass
class Block:
    """Text between two block-level tags. distance: steps in the document tree from the
    block before it. parent: number of the element it stands in."""
    region: int
    parent: int
    distance: int
    pieces: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


def page_blocks(page: str) -> list[Block]:
    """Blocks of text of a page in page order, with character references decoded and
    white space collapsed. Scripts, styles and comments are no text."""
    blocks: list[Block] = []
    stack: list[tuple[str, int, int]] = [("", _NEUTRAL, 0)]
    open_names: Counter[str] = Counter()
    elements, lowest, fresh, position = 0, 1, True, 0

    def text(piece: str) -> None:
        nonlocal lowest, fresh
        if fresh or not blocks or blocks[-1].region != stack[-1][1]:
            if not piece or piece.isspace():
                return
            holder = next(entry for entry in reversed(stack) if entry[0] not in _INLINE)
            blocks.append(Block(stack[-1][1], holder[2], len(stack) - lowest))
            lowest, fresh = len(stack), False
        blocks[-1].pieces.append(piece)
        if open_names["a"]:
            blocks[-1].linked += len(piece)

    def close(name: str) -> None:
        nonlocal lowest
        while open_names[name]:
            closed = stack.pop()[0]
            open_names[closed] -= 1
            if closed == name:
                break
        lowest = min(lowest, len(stack))

    while found := _MARKUP.search(page, position):
        text(page[position:found.start()])
        position = found.end()
        name = (found["name"] or "").lower()
        if not name:
            continue
        if name not in _INLINE:
            fresh = True
        elif name == "br" and not fresh:
            text(" ")
        if found["end"]:
            close(name)
        elif name in _RAW:
            end = re.compile(rf"</{name}[\s/>]", re.IGNORECASE).search(page, position)
            position = end.start() if end else len(page)
        elif name not in _VOID:
            if name in _NO_NESTING and open_names[name] and next(
                    entry[0] for entry in reversed(stack) if entry[0] in (name, *_HOLDERS)) == name:
                close(name)
            elements += 1
            stack.append((name, _own_region(name, found["attributes"], stack[-1][1]), elements))
            open_names[name] += 1
    text(page[position:])
    for block in blocks:
        block.text = " ".join(html.unescape("".join(block.pieces)).split())
    return [block for block in blocks if block.text]


def shape(block: Block) -> tuple[int, int, bool]:
    """Size, share of linked text and sentence end, in a few classes each."""
    n_words = len(block.text.split(" ", 41))
    size = sum(n_words > limit for limit in (2, 6, 15, 40))
    links = 0 if not block.linked else 1 if 2 * block.linked < len(block.text) else 2
    return size, links, block.text[-1] in ".!?…:;。！？\"”»"


def assumed_share(size: int, links: int, sentence: bool) -> float:
    """Share of content among blocks of a shape, as assumed before any page is seen."""
    return 1 / (1 + math.exp(-(0.2 + 0.5 * size - 1.5 * links + 0.5 * sentence)))


def minimum_cut(costs: list[int], edges: list[tuple[int, int, int]]) -> list[bool]:
    """Label nodes True or False at the least total cost: |cost| for a node with a
    positive cost that is False or a negative one that is True, and an edge's capacity
    if its ends differ. Among equally cheap labellings, the one with most True.

    Finds the maximum flow along shortest paths, level by level."""
    source, sink = len(costs), len(costs) + 1
    links: list[list[int]] = [[] for _ in range(sink + 1)]
    heads: list[int] = []
    rest: list[int] = []

    def connect(a: int, b: int, forth: int, back: int) -> None:
        for start, end, capacity in ((a, b, forth), (b, a, back)):
            links[start].append(len(heads))
            heads.append(end)
            rest.append(capacity)

    for node, cost in enumerate(costs):
        if cost:
            connect(*((source, node) if cost > 0 else (node, sink)), abs(cost), 0)
    for a, b, capacity in edges:
        connect(a, b, capacity, capacity)

    def levels() -> dict[int, int]:
        """Distance to the sink of every node that can still send to it."""
        found, queue = {sink: 0}, deque([sink])
        while queue:
            node = queue.popleft()
            for link in links[node]:
                if heads[link] not in found and rest[link ^ 1]:
                    found[heads[link]] = found[node] + 1
                    queue.append(heads[link])
        return found

    while source in (level := levels()):
        upcoming, path, node = [iter(found) for found in links], [], source
        while True:
            if node == sink:
                flow = min(rest[link] for link in path)
                for link in path:
                    rest[link] -= flow
                    rest[link ^ 1] += flow
                full = next(i for i, link in enumerate(path) if not rest[link])
                node = heads[path[full] ^ 1]
                del path[full:]
            link = next((link for link in upcoming[node]
                         if rest[link] and level.get(heads[link], -1) == level[node] - 1), None)
            if link is not None:
                path.append(link)
                node = heads[link]
            elif path:
                node = heads[path.pop() ^ 1]
            else:
                break
    return [node not in level for node in range(len(costs))]


def main_text(page: str, weights: dict[tuple[int, int, bool], int]) -> str:
    """The blocks that the page's minimum cut calls content, joined by spaces."""
    blocks = page_blocks(page)
    outside = OUTSIDE if any(block.region == _CONTENT for block in blocks) else 0
    costs = [-NEVER if block.region == _BOILERPLATE else
             weights[shape(block)] + (MARKED if block.region == _CONTENT else -outside) for block in blocks]
    edges, last_in = [], {}
    for i, block in enumerate(blocks):
        if i:
            edges.append((i - 1, i, NEAR // (1 + block.distance)))
        sibling = last_in.get(block.parent)
        if sibling is not None and sibling != i - 1:
            edges.append((sibling, i, NEAR // 2))
        last_in[block.parent] = i
    return " ".join(block.text for block, kept in zip(blocks, minimum_cut(costs, edges)) if kept)


def fit_shapes(pages: DataFrame, fit_pages: int = FIT_PAGES) -> dict[tuple[int, int, bool], int]:
    """Ten times the log odds that a block of each shape is content.

    Learns from at most `fit_pages` pages: their own markup says which blocks are
    content (an article, say) and which are not (a menu, say). Only counts per shape
    reach the driver."""
    sample = (pages.where("page_id is not null").select(F.col("page_id").alias("fit_id"))
              .orderBy(F.xxhash64("fit_id"), "fit_id").limit(fit_pages))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[tuple] = Counter()
        for batch in batches:
            for page in batch.column(0):
                found.update((*shape(block), block.region == _CONTENT) for block in page_blocks(page.as_py() or "")
                             if block.region != _NEUTRAL)
        rows = [(*key, n) for key, n in found.items()]
        yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows], pa.schema(
            list(zip(names, (pa.int32(), pa.int32(), pa.bool_(), pa.bool_(), pa.int64())))))

    names = ["size", "links", "sentence", "content", "n"]
    counts = {(row.size, row.links, row.sentence, row.content): row.total for row in (
        pages.join(F.broadcast(sample.distinct()), F.col("page_id") == F.col("fit_id")).select("html")
        .mapInArrow(count, "size int, links int, sentence boolean, content boolean, n long")
        .groupBy("size", "links", "sentence", "content").agg(F.sum("n").alias("total")).collect())}
    weights = {}
    for key in ((size, links, sentence) for size in range(5) for links in range(3) for sentence in (False, True)):
        share = assumed_share(*key)
        weights[key] = round(10 * math.log((counts.get((*key, True), 0) + PRIOR_BLOCKS * share)
                                           / (counts.get((*key, False), 0) + PRIOR_BLOCKS * (1 - share))))
    return weights


def extract_main_text(pages: DataFrame, weights: dict[tuple[int, int, bool], int]) -> DataFrame:
    """Main text of every row of `pages` (page_id, url, html), and its length in code
    points. Null and empty pages, and pages without content, have an empty text; rows
    are taken as they come, repeated ones and null ids included. Other columns are
    ignored."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "", weights) for page in batch.column(2)]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                                   pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(extract, _COLUMNS)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page of the crawl."""
    pages = spark.read.parquet(table_path(base_dir, "pages"))
    return extract_main_text(pages, fit_shapes(pages))
