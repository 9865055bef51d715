"""Main text of web pages by minimum-cut labelling of their text blocks.

A page is read into text blocks in page order. A linear classifier gives each block
a weight for being article text, from the elements around it, its links and its
length. The weights become capacities to two terminals, and blocks that follow each
other or share a parent element are joined by smoothness edges. The minimum cut of
this graph is the labelling with the lowest total cost: plain cues decide a block,
and unclear blocks go with their neighbours.
"""

from __future__ import annotations

import html as html_module
import re
from collections import deque
from dataclasses import dataclass, field, replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Elements that begin and end a block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements without an end tag.
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is never text of the page.
SILENT_TAGS = "script style noscript template textarea title select button iframe svg object canvas audio video".split()
# Elements that end an open element of their own kind.
SELF_CLOSING = frozenset("p li dt dd td th tr option".split())

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_TAGS = HEADINGS | frozenset("p pre blockquote li".split())
ARTICLE_TAGS = frozenset("article main".split())
ARTICLE_NAMES = frozenset(
    "article articlebody body-text content entry entry-content main main-content post post-content story text".split()
)
OTHER_TAGS = frozenset("nav footer aside form menu dialog".split())
OTHER_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu navigation search".split())
# Words at the start or end of a class or id that mark menus, page heads and feet,
# side columns, notices, adverts, forms and reader comments.
OTHER_NAMES = frozenset(
    "ad ads advert adverts advertisement advertisements adsense banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies copyright disclaimer disqus footer form gdpr login masthead menu modal nav navbar navigation "
    "newsletter notice notices notification overlay pager pagination paywall popup promo promotion recommended related "
    "replies respond search share sharing sidebar social sponsor sponsored subscribe tags toolbar topbar widget".split()
)
HEAD_NAMES = frozenset(["header", "head"])

# Weights of the classifier, in favour of article text, and the smoothness of
# blocks that follow each other and of blocks with one parent.
IN_ARTICLE, IN_OTHER, TEXT_ELEMENT, LINK_SHARE = 40, -160, 10, -60
WORD, MOST_WORDS, PLAIN_BLOCK = 1, 40, -5
FOLLOWS, SAME_PARENT = 10, 10

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<({'|'.join(SILENT_TAGS)})(?=[\s/>])(?:\"[^\"]*\"|'[^']*'|[^'\">])*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([a-z-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_QUOTED = re.compile(r"\"[^\"]*\"|'[^']*'")
# The attribute, with or without a value, but not a value or part of another name.
_HIDDEN = re.compile(r"(?:^|\s)hidden(?![^\s=/])", re.IGNORECASE)


@dataclass
class Element:
    """An open element: what it and the elements around it say about their text."""

    tag: str
    number: int
    article: bool = False
    other: bool = False
    head: bool = False
    link: bool = False
    # Numbers of the elements whose name alone marks them as other text, or as a head.
    named_other: frozenset[int] = frozenset()
    named_head: frozenset[int] = frozenset()
    # The innermost article element: its number, and those of the named elements around it.
    core: tuple[int, frozenset[int]] | None = None


@dataclass
class Block:
    """A run of text that no block element interrupts."""

    element: Element
    parent: int
    pieces: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


def _opened(tag: str, attributes: str, number: int, around: Element) -> Element:
    """The element that a start tag opens inside ``around``."""
    element = Element(tag, number, around.article, around.other, around.head, around.link or tag == "a")
    element.named_other, element.named_head, element.core = around.named_other, around.named_head, around.core
    inherited, element.article = element.article, False
    names = set()
    if attributes and "=" in attributes:
        for name, *values in _ATTRIBUTE.findall(attributes):
            value = "".join(values).lower()
            if name.lower() in ("class", "id", "itemprop"):
                names.update(value.replace("_", "-").split())
            elif name.lower() == "role":
                element.other |= value in OTHER_ROLES
                element.article |= value == "main"
            elif name.lower() == "aria-hidden":
                element.other |= value == "true"
            elif name.lower() == "style":
                element.other |= "display:none" in value.replace(" ", "")
    if "hidden" in attributes.lower():
        element.other |= bool(_HIDDEN.search(_QUOTED.sub('""', attributes)))
    element.other |= tag in OTHER_TAGS
    element.head |= tag == "header"
    element.article |= tag in ARTICLE_TAGS or bool(names & ARTICLE_NAMES)
    if tag not in ("html", "body") and not names & ARTICLE_NAMES:
        ends = {part for n in names if not n.startswith(("has-", "with-", "no-", "is-")) for part in (n.split("-")[0], n.split("-")[-1])}
        if ends & OTHER_NAMES:
            element.named_other |= {number}
        if ends & HEAD_NAMES:
            element.named_head |= {number}
    if element.article:
        element.core = number, element.named_other | element.named_head
    element.article |= inherited
    return element


def _mark_named(blocks: list[Block]) -> None:
    """Marks the blocks in elements named like other text, unless these enclose the page's article.

    Comments and teasers can be article elements too. The page's own is the one in the
    fewest named elements, of those with at least a quarter of the longest one's text.
    """
    sizes: dict[tuple[int, frozenset[int]], int] = {}
    for block in blocks:
        e = block.element
        if e.core and not e.other and e.named_other | e.named_head == e.core[1]:
            sizes[e.core] = sizes.get(e.core, 0) + max(0, len(block.text) - block.linked)
    enough = max(sizes.values(), default=0) / 4
    around = min(((len(c[1]), -size, c[0], c[1]) for c, size in sizes.items() if size >= enough), default=[frozenset()])[-1]
    for block in blocks:
        block.element.other |= bool(block.element.named_other - around)
        block.element.head |= bool(block.element.named_head - around)


def text_blocks(page: str) -> list[Block]:
    """The blocks of visible text of an HTML page, in page order, with markup of any quality."""
    stack, blocks, at, opened = [Element("", 0)], [], 0, 0
    block: Block | None = None

    def add(text: str) -> None:
        nonlocal block
        if text.isspace() and block is None or not text:
            return
        top = stack[-1]
        if block is None:
            holder = next((e for e in reversed(stack) if e.tag in BLOCK_TAGS), stack[0])
            parents = [e.number for e in stack if e.tag in BLOCK_TAGS and e is not holder]
            block = Block(replace(top, tag=holder.tag, number=holder.number), parents[-1] if parents else 0)
            blocks.append(block)
        text = html_module.unescape(text) if "&" in text else text
        block.pieces.append(text)
        block.linked += len(text) if top.link else 0

    for markup in _MARKUP.finditer(page):
        add(page[at : markup.start()])
        at = markup.end()
        tag = (markup[3] or "").lower()
        if not tag:
            if markup[1] and markup[1].lower() in BLOCK_TAGS:
                block = None
            continue
        if tag == "br":
            add(" ")
            continue
        if tag in BLOCK_TAGS:
            block = None
        if markup[2] or tag in SELF_CLOSING:
            # End the element, and all that were left open in it. A paragraph or
            # list item without an end tag ends only within its own container.
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
                if not markup[2] and stack[depth].tag in BLOCK_TAGS:
                    break
        if not markup[2] and tag not in VOID_TAGS and not markup[4].endswith("/"):
            opened += 1
            stack.append(_opened(tag, markup[4], opened, stack[-1]))
    add(page[at:])
    for b in blocks:
        b.text = " ".join("".join(b.pieces).split())
    blocks = [b for b in blocks if b.text]
    _mark_named(blocks)
    return blocks


def article_weight(block: Block) -> int:
    """The classifier: above 0 speaks for article text, below 0 against it."""
    element, words = block.element, block.text.count(" ") + 1
    heading = element.tag in HEADINGS
    weight = WORD * min(words, MOST_WORDS) + PLAIN_BLOCK
    weight += TEXT_ELEMENT if element.tag in TEXT_TAGS else 0
    weight += IN_ARTICLE if element.article else 0
    weight += LINK_SHARE * min(block.linked, len(block.text)) // len(block.text)
    # The title often stands in a head of the article; other heads are none of it.
    if element.other or element.head and not (element.article and heading):
        weight += IN_OTHER
    return weight


def minimum_cut(weights: list[int], edges: list[tuple[int, int, int]]) -> list[bool]:
    """The cheapest two-way labelling: True for nodes on the side of positive weights.

    A node against its weight costs the weight, an edge ``(a, b, capacity)`` between
    different labels its capacity. Found as a maximum flow from the terminal of the
    positive nodes to that of the negative ones, by blocking flows.
    """
    around = [0] * len(weights)
    for a, b, capacity in edges:
        around[a] += capacity
        around[b] += capacity
    # A node whose weight exceeds all its edges keeps its side. It then pulls its
    # neighbours like a terminal, which leaves a small graph of unclear nodes.
    clear = [abs(w) > c for w, c in zip(weights, around)]
    if all(clear):
        return [w > 0 for w in weights]
    pull, graph = list(weights), [[] for _ in range(len(weights) + 2)]

    def join(a: int, b: int, there: int, back: int) -> None:
        graph[a].append([b, there, len(graph[b])])
        graph[b].append([a, back, len(graph[a]) - 1])

    for a, b, capacity in edges:
        if clear[a] and not clear[b]:
            pull[b] += capacity if weights[a] > 0 else -capacity
        elif clear[b] and not clear[a]:
            pull[a] += capacity if weights[b] > 0 else -capacity
        elif not clear[a]:
            join(a, b, capacity, capacity)
    source, sink = len(weights), len(weights) + 1
    for node, weight in enumerate(pull):
        if not clear[node] and weight:
            join(source, node, weight, 0) if weight > 0 else join(node, sink, -weight, 0)

    while True:
        level, queue = {source: 0}, deque([source])
        while queue:
            node = queue.popleft()
            for to, room, _ in graph[node]:
                if room and to not in level:
                    level[to] = level[node] + 1
                    queue.append(to)
        if sink not in level:
            return [w > 0 if c else node in level for node, (w, c) in enumerate(zip(weights, clear))]
        tried, path = [0] * len(graph), []
        while True:
            node = path[-1][0] if path else source
            if node == sink:
                flow = min(edge[1] for edge in path)
                for edge in path:
                    edge[1] -= flow
                    graph[edge[0]][edge[2]][1] += flow
                path.clear()
                continue
            while tried[node] < len(graph[node]):
                edge = graph[node][tried[node]]
                if edge[1] and level.get(edge[0]) == level[node] + 1:
                    path.append(edge)
                    break
                tried[node] += 1
            else:
                if not path:
                    break
                path.pop()
                tried[path[-1][0] if path else source] += 1


def main_text(page: str) -> str:
    """The article text of one HTML page, a line per block; empty if it has none."""
    blocks = text_blocks(page)
    edges, last_child = [], {}
    for i, block in enumerate(blocks):
        if i:
            edges.append((i - 1, i, FOLLOWS))
        if block.parent in last_child:
            edges.append((last_child[block.parent], i, SAME_PARENT))
        last_child[block.parent] = i
    labels = minimum_cut([article_weight(b) for b in blocks], edges)
    return "\n".join(b.text for b, chosen in zip(blocks, labels) if chosen)


def extract_main_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """The article text of every page, without menus, page heads and feet, notices, adverts and the like.

    Returns ``key``, ``url`` and ``text``, one row for each row of ``pages``. Character
    references are decoded, white space within a block becomes one space, and blocks
    are joined by line breaks in page order. A null page, and one without article
    text, gives an empty text. Other columns are neither read nor returned.
    """

    def run(batches):
        for batch in batches:
            texts = [main_text(page.as_py() or "") for page in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("url"), pa.array(texts, pa.string())], ["key", "url", "text"]
            )

    schema = T.StructType(
        [
            T.StructField("key", pages.schema[key].dataType),
            T.StructField("url", pages.schema[url].dataType),
            T.StructField("text", T.StringType()),
        ]
    )
    rows = pages.select(pages[key].alias("key"), pages[url].alias("url"), pages[html].cast("string").alias("html"))
    return rows.mapInArrow(run, schema).withColumnsRenamed({"key": key, "url": url})
