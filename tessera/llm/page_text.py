"""Main text of web pages, by comparing the pages of a host with each other.

Pages of one host come from the same template.  One page of each host serves as its
pattern: every other page's tree of blocks is laid over it by simple tree matching,
which finds the largest ordered match of two trees.  A block of the pattern whose
text most unlike pages repeat belongs to the template; where texts vary is a slot.
The main text is what fills the slots of the article, without parts that their
markup names as something else (menus, adverts, forms, comments and the like).

Counts of repeated blocks are summed over all pages of a host before they are judged.
Pages are never gathered by host, so a host may hold any share of them.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import new_path
from tessera.tables import load

TEMPLATE_SHARE = 0.8     # share of unlike pages that repeat a block of the template
LEAST_PAGES = 5          # unlike pages needed to judge a template
COPY_SHARE = 0.5         # a page that has more of the pattern's text than this is a copy and tells nothing
MOST_DEPTH = 200         # blocks nested deeper count as neighbours

BLOCKS = frozenset("""address article aside blockquote body button caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav object ol p pre section
    select summary svg table tbody tfoot thead tr ul video audio canvas""".split())
# Elements that never hold main text, and words in a class, id or role that say the same.
OTHER_TAGS = frozenset("aside audio button canvas dialog footer form head menu nav object select svg video".split())
OTHER_WORDS = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies disqus footer gdpr login menu modal nav navbar navigation newsletter
    notice notices pager pagination popup promo promoted promotion recommended related replies search share sharing sidebar
    signup social sponsor sponsored subscribe toolbar widget""".split())
PAGE_HEAD = frozenset("header masthead topbar".split())    # not main text either, unless part of the article
WITHIN_TEXT = frozenset("button canvas object select svg video audio".split())     # leaving these out does not end a block
CLOSED_BY = {"li": {"li", "p"}, "dd": {"dd", "dt", "p"}, "dt": {"dd", "dt", "p"}, "tr": {"tr", "p"}}

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|iframe|noscript|template)\b(?:=\s*\"[^\"]*+(?:\"|\Z)|=\s*'[^']*+(?:'|\Z)|[^>=]++|=)*+(?:>.*?(?:</(?P=raw)\s*>|\Z)|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<named>(?:=\s*\"[^\"]*+(?:\"|\Z)|=\s*'[^']*+(?:'|\Z)|[^>=]++|=)*+)(?:>|\Z)"
    r"|<[!?/].*?(?:>|\Z)", re.S | re.I)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)


class Block:
    """A block element: its own text and its child blocks, in page order."""

    __slots__ = ("tag", "words", "items", "linked", "place", "shape", "size", "children")

    def __init__(self, tag: str, words: frozenset[str] = frozenset()):
        self.tag, self.words, self.items, self.linked = tag, words, [], 0

    def texts(self) -> list[str]:
        """Runs of own text between child blocks, white space reduced to single spaces."""
        runs, open_run = [], []
        for item in [*self.items, None]:
            if isinstance(item, str):
                open_run.append(item)
            elif item is None or item.tag not in WITHIN_TEXT:
                runs.append(" ".join("".join(open_run).split()))
                open_run = []
        return [run for run in runs if run]


@lru_cache(10_000)
def _words(named: str) -> frozenset[str]:
    found = " ".join(_NAMES.findall(named))
    return frozenset(re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", found).lower()))


def parse(html: str) -> list[Block]:
    """The page's blocks in page order, the page itself first; tags left open end where a browser would end them."""
    stack, at, link = [Block("page")], 0, False
    blocks = [stack[0]]
    for found in _MARKUP.finditer(html):
        if found.start() > at:
            text = unescape(html[at:found.start()])
            stack[-1].items.append(text)
            stack[-1].linked += len(text.strip()) if link else 0
        at = found.end()
        tag = (found["tag"] or "").lower()
        if tag in BLOCKS:
            if found["end"]:
                last = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), None)
                if last:
                    del stack[last:]
                continue
            while stack[-1].tag in (CLOSED_BY.get(tag) or {"p"}) and tag not in WITHIN_TEXT:
                stack.pop()
            block = Block(tag, _words(found["named"]) if found["named"] else frozenset())
            stack[-1].items.append(block)
            blocks.append(block)
            if tag != "hr" and len(stack) < MOST_DEPTH:
                stack.append(block)
        elif tag == "a":
            link = not found["end"]
        elif tag in ("br", "td", "th"):
            stack[-1].items.append(" ")
    if at < len(html):
        stack[-1].items.append(unescape(html[at:]))
    for place in range(len(blocks) - 1, -1, -1):
        block = blocks[place]
        block.place, block.children = place, [x for x in block.items if not isinstance(x, str)]
        block.size = 1 + sum(x.size for x in block.children)
        block.shape = hash((block.tag, block.words, *(x.shape for x in block.children)))
    return blocks


def best_order(x: list[int], y: list[int], gain: np.ndarray) -> tuple[int, list[tuple[int, int]]]:
    """Largest total gain of pairs that keep the order of both lists, and the places of these pairs.

    ``gain`` has a row for each value in ``x`` and a column for each in ``y``.  The table of
    best totals is filled from its end.  Of long lists only some of its rows are kept, and
    those between them are worked out again on the way back.
    """
    y = np.array(y)
    step = 64 + math.isqrt(len(x))

    def fill(start: int, below: np.ndarray) -> np.ndarray:
        rows = np.zeros((min(step, len(x) - start) + 1, len(y) + 1), np.int64)
        rows[-1] = below
        for i in range(len(rows) - 2, -1, -1):
            best = np.maximum(rows[i + 1, :-1], gain[x[start + i]][y] + rows[i + 1, 1:])
            rows[i, :-1] = np.maximum.accumulate(best[::-1])[::-1]
        return rows

    starts = range(0, len(x), step)
    below = {starts[-1]: np.zeros(len(y) + 1, np.int64)}
    for start in reversed(starts):
        rows = fill(start, below[start])
        below[start - step] = rows[0].copy()
    total, pairs, j = int(rows[0, 0]), [], 0
    for start in starts:
        rows, i = rows if start == 0 else fill(start, below[start]), 0
        while i < len(rows) - 1 and j < len(y):
            own = gain[x[start + i], y[j]]
            if own and rows[i, j] == own + rows[i + 1, j + 1]:
                pairs.append((start + i, j))
                i, j = i + 1, j + 1
            elif rows[i, j] == rows[i + 1, j]:
                i += 1
            else:
                j += 1
    return total, pairs


def match(a: Block, b: Block, chosen: dict[tuple[int, int], tuple[int, list]]) -> int:
    """Size of the largest ordered match of two trees with like roots.

    It depends on the shapes of the two alone, so ``chosen`` gets the places of the matched
    children once for each pair of shapes.  Equal subtrees at both ends of the lists of
    children belong to some largest match, so only what lies between them is compared.
    """
    key = (a.shape, b.shape)
    if key in chosen:
        return chosen[key][0]
    x, y = a.children, b.children
    least = min(len(x), len(y))
    head = next((i for i in range(least) if x[i].shape != y[i].shape), least)
    tail = next((i for i in range(least - head) if x[-1 - i].shape != y[-1 - i].shape), least - head)
    pairs = [*((i, i) for i in range(head)), *((len(x) - i, len(y) - i) for i in range(tail, 0, -1))]
    total = 1 + sum(x[i].size for i, _ in pairs)
    x, y = x[head:len(x) - tail], y[head:len(y) - tail]
    if x and y:
        kinds = [{p.shape: p for p in side} for side in (x, y)]
        gain = np.array([[match(p, q, chosen) if p.tag == q.tag and p.words == q.words else 0 for q in kinds[1].values()] for p in kinds[0].values()])
        number = [{shape: i for i, shape in enumerate(k)} for k in kinds]
        more, between = best_order([number[0][p.shape] for p in x], [number[1][q.shape] for q in y], gain)
        total += more
        pairs += [(head + i, head + j) for i, j in between]
    chosen[key] = (total, pairs)
    return total


def same_blocks(pattern: list[Block], page: list[Block]) -> list[tuple[Block, Block]]:
    """Matched blocks of the two pages that have the same own text."""
    chosen: dict[tuple[int, int], tuple[int, list]] = {}
    match(pattern[0], page[0], chosen)
    open_pairs, found = [(pattern[0], page[0])], []
    while open_pairs:
        a, b = open_pairs.pop()
        own = a.texts()
        if own and own == b.texts():
            found.append((a, b))
        if a.shape == b.shape:
            open_pairs += zip(a.children, b.children)
        else:
            open_pairs += ((a.children[i], b.children[j]) for i, j in chosen[a.shape, b.shape][1])
    return found


def _other(block: Block, in_article: bool) -> bool:
    """Whether the markup says that the block is not main text."""
    if block.tag in OTHER_TAGS or block.words & OTHER_WORDS:
        return True
    return not in_article and (block.tag == "header" or bool(block.words & PAGE_HEAD))


def main_text(page: list[Block], template: frozenset[int] = frozenset()) -> str:
    """The article's blocks joined by empty lines, without the blocks at the places in ``template``.

    The article is what ``article`` elements hold, or else ``main``, or else the whole
    page without blocks that consist of links.
    """
    length = [0] * len(page)
    for block in reversed(page):
        length[block.place] = sum(len(x) if isinstance(x, str) else length[x.place] for x in block.items)

    def articles(tag: str) -> list[Block]:
        found, waiting = [], [page[0]]
        while waiting:
            block = waiting.pop()
            if block.tag == tag or tag == "main" and "main" in block.words:
                found.append(block)
            else:      # a class may speak of a part, as in "with-sidebar", so blocks with most of the text stay
                waiting += [x for x in reversed(block.children) if not _other(x, False) or 2 * length[x.place] > length[0]]
        return found

    parts = articles("article") or articles("main")
    found: list[str] = []

    def collect(block: Block) -> None:
        run: list[str] = []
        plain = block.place not in template and (parts or not block.linked or block.linked < sum(len(x.strip()) for x in block.items if isinstance(x, str)))
        for item in [*block.items, None]:
            if isinstance(item, str):
                run.append(item if plain else "")
                continue
            left_out = item is not None and _other(item, bool(parts)) and (parts or 2 * length[item.place] <= length[0] or item.tag in OTHER_TAGS)
            if item is None or item.tag not in WITHIN_TEXT:
                text = " ".join("".join(run).split())
                run = []
                if text:
                    found.append(text)
            if item is not None and not left_out:
                collect(item)

    for part in parts or [page[0]]:
        collect(part)
    return "\n\n".join(found)


@lru_cache(64)
def _pattern(html: str) -> list[Block]:
    return parse(html)


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per host, how many unlike pages repeat each block of its pattern; place -1 counts these pages."""
    for batch in batches:
        counts: Counter[tuple[str, int]] = Counter()
        for host, html, other in zip(*(batch.column(c).to_pylist() for c in ("host", "html", "pattern"))):
            pattern = _pattern(other)
            same = same_blocks(pattern, parse(html))
            size = lambda blocks: sum(len(text) for block in blocks for text in block.texts())
            if size(a for a, _ in same) <= COPY_SHARE * size(pattern):
                counts[host, -1] += 1
                counts.update((host, a.place) for a, _ in same)
        yield pa.RecordBatch.from_pydict({"host": pa.array([h for h, _ in counts], pa.string()), "place": pa.array([p for _, p in counts], pa.int32()),
                                          "n": pa.array(list(counts.values()), pa.int64())})


def learn_templates(pages: DataFrame) -> DataFrame:
    """(host, pattern, template) of each host: the page it is judged by, and the places of its template blocks."""
    spark = pages.sparkSession
    pages = pages.where("host is not null and html <> ''").select("host", "html", F.xxhash64("url", "page_id").alias("key"))
    path = new_path(spark, "page_keys")       # written, so that its true size decides how it is joined
    pages.groupBy("host").agg(F.min("key").alias("key")).write.parquet(path)
    chosen = spark.read.parquet(path)
    path = new_path(spark, "page_patterns")
    pages.join(chosen, ["host", "key"]).groupBy("host").agg(F.min("html").alias("pattern")).write.parquet(path)
    patterns = spark.read.parquet(path)
    repeats = (pages.select("host", "html").join(patterns, "host").mapInArrow(_repeats, "host string, place int, n long")
               .groupBy("host", "place").agg(F.sum("n").alias("n")).groupBy("host")
               .agg(F.max(F.when(F.col("place") < 0, F.col("n"))).alias("pages"), F.collect_list(F.struct("place", "n")).alias("blocks")))
    constant = F.filter("blocks", lambda b: (b["place"] >= 0) & (b["n"] >= TEMPLATE_SHARE * F.col("pages")) & (F.col("pages") >= LEAST_PAGES))
    path = new_path(spark, "page_templates")
    patterns.join(repeats.select("host", F.transform(constant, lambda b: b["place"]).alias("template")), "host").write.parquet(path)
    return spark.read.parquet(path)


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every row of ``pages`` (page_id, url, html).

    A null or empty page has the text ''.  Pages without a valid url belong to no host;
    of these, as of hosts with few unlike pages, only markup tells what is main text.
    Repeated rows are extracted each.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), F.lower(F.try_parse_url("url", F.lit("HOST"))).alias("host"))
    templates = learn_templates(pages).where(F.size("template") > 0)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, other, places in zip(*(batch.column(c).to_pylist() for c in ("html", "pattern", "template"))):
                page, template = parse(html), frozenset()
                if other is not None:
                    known = set(places)
                    template = frozenset(b.place for a, b in same_blocks(_pattern(other), page) if a.place in known)
                texts.append(main_text(page, template))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kind = dict(pages.dtypes)["page_id"]
    return pages.join(templates, "host", "left").select("page_id", "url", "html", "pattern", "template").mapInArrow(
        extract, f"page_id {kind}, url string, text string")


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page, with its length."""
    return extract_text(load(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
