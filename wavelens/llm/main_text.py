"""The main text of web pages, cut from menus, adverts and other boilerplate."""

from __future__ import annotations

import re
from collections import deque
from dataclasses import dataclass
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead title tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = frozenset("button datalist head iframe noscript object option script select style svg template "
                   "textarea title video audio canvas".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs byline comment comments "
    "consent cookie cookies copyright disclaimer disqus discussion footer gdpr header legal login masthead menu "
    "modal nav navbar navigation newsletter notice notification overlay pager pagination popup promo "
    "promoted promotion related recommended replies reply respond rail search share sharing sidebar "
    "sidenav signup skip social sponsor sponsored subscribe tags teaser toolbar topbar widget".split())
# Names that no amount of text speaks against.
FIRM_WORDS = frozenset("ad ads advert advertisement adverts comment comments consent cookie cookies disqus gdpr replies "
                       "reply respond".split())
# Names that sections of an article's own text have too.
SECTION_WORDS = frozenset("copyright disclaimer discussion legal notice recommended related search social".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Words of running text in a region from which on they can outweigh its name.
PROSE = 50
CONTENT_WORDS = frozenset("article articlebody content entry main post story text".split())
# Elements that end where another of their kind begins, unless that lies in a list or table of its own.
ENDED_BY = {
    "li": (("li",), ("ul", "ol", "menu", "dir", "table")),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl", "table"))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("tr", "table"))),
    "tr": (("tr",), ("table",)),
    **dict.fromkeys(("thead", "tbody", "tfoot"), (("thead", "tbody", "tfoot"), ("table",))),
}
NAME = re.compile("[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Block:
    """A run of text with nothing but inline markup inside."""

    text: str
    linked: float  # share of its characters inside links
    parent: int
    container: int  # the article, menu or other region it lies in
    region: int  # 1 in an article, -1 in boilerplate by its name, -2 by its tag or in an article, 0 in neither
    heading: bool


class BlockReader(HTMLParser):
    """Splits a page into blocks, forgiving unclosed and misplaced tags."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, int, int, int]] = [("", 0, 0, 0)]  # tag, number, container, region
        self.places: dict[str, list[int]] = {tag: [] for tag in BLOCKS}  # where each tag is open
        self.numbers = 0
        self.firm: set[int] = set()  # containers whose name always holds
        self.unseen: list[str] = []
        self.in_link = False
        self.parts: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            tag, number, container, region = self.open[-1]
            if tag in ("p", "li", "h1", "h2", "h3", "h4", "h5", "h6") and len(self.open) > 1:
                number = self.open[-2][1]
            self.blocks.append(Block(text, min(1.0, self.linked / len(text)), number, container, region,
                                     tag[:1] == "h" and tag[1:].isdigit()))
        self.parts, self.linked = [], 0

    def last(self, tags: tuple[str, ...]) -> int:
        """Place of the innermost open element with one of the tags, 0 if there is none."""
        return max(self.places[tag][-1] if self.places[tag] else 0 for tag in tags)

    def leave(self, at: int) -> None:
        """Ends the open element at a place and all inside it."""
        while len(self.open) > at:
            self.places[self.open.pop()[0]].pop()

    def region_of(self, tag: str, attrs: list[tuple[str, str | None]]) -> tuple[int, int]:
        """Region and container of a new element: those around it, unless it begins an article or boilerplate."""
        _, _, container, outer = self.open[-1]
        if tag == "main":
            return 1, container if outer > 0 else self.numbers
        if outer < -1 or tag in ("html", "body"):
            return outer, container
        if tag in BOILERPLATE_TAGS:
            return -2, self.numbers
        words = set()
        for name, value in attrs:
            if name in ("class", "id", "role", "itemprop", "aria-label") and value:
                words.update(w.lower() for w in NAME.findall(value))
        marked = words & BOILERPLATE_WORDS
        if outer > 0:
            # The title block of an article is part of it.
            marked -= {"header", "text", "tags"}
            if tag == "article" or tag in HEADINGS or not (marked or tag == "form"):
                return 1, container
            return (-2 if marked - SECTION_WORDS else 0), self.numbers
        if tag == "article" and (outer == 0 or not marked):
            return 1, self.numbers
        if marked or tag in ("header", "form"):
            if container in self.firm:
                return outer, container
            if marked & FIRM_WORDS:
                self.firm.add(self.numbers)
            return -1, self.numbers
        if outer == 0 and words & CONTENT_WORDS:
            return 1, self.numbers
        return outer, container

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in UNSEEN:
            self.parts.append(" ")
            self.unseen.append(tag)
        if self.unseen:
            if tag == "body":  # the head was never closed
                self.unseen.clear()
            else:
                return
        if tag == "a":
            self.in_link = True
        elif tag == "br":
            self.parts.append(" ")
        if tag not in BLOCKS:
            return
        self.end_block()
        if tag in VOID:
            return
        if self.open[-1][0] == "p":
            self.leave(len(self.open) - 1)
        if tag in ENDED_BY:
            ended, around = ENDED_BY[tag]
            at = self.last(ended)
            if at > self.last(around):
                self.leave(at)
        self.numbers += 1
        region, container = self.region_of(tag, attrs)
        self.places[tag].append(len(self.open))
        self.open.append((tag, self.numbers, container, region))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            self.handle_starttag(tag, attrs)
        elif tag not in UNSEEN or tag in ("script", "style"):
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.unseen:
            if tag in self.unseen:
                del self.unseen[self.unseen.index(tag):]
            return
        if tag == "a":
            self.in_link = False
        if tag in BLOCKS:
            self.end_block()
            self.in_link = False
            if self.places[tag]:
                self.leave(self.places[tag][-1])

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.parts.append(data)
            if self.in_link:
                self.linked += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Only CDATA is a section; what else begins with ``<![`` is a comment up to the next ``>``."""
        if self.rawdata.startswith("<![CDATA[", i):
            return super().parse_marked_section(i, report)
        return self.parse_bogus_comment(i)

    def read(self, html: str) -> list[Block]:
        # A tag that the page never ends is no text; searching for its end would start at every "<".
        end = html.rfind(">") + 1
        self.feed(html[:end] + OPEN_TAG.split(html[end:], maxsplit=1)[0])
        self.close()
        self.end_block()
        return self.blocks


OPEN_TAG = re.compile("<[A-Za-z/!?]")


def outweighed(blocks: list[Block], firm: set[int]) -> set[int]:
    """Containers with a boilerplate name that hold most of the page's running text.

    One word in the name of a wrapper, or a form around the whole page, says little against that.
    Where an article has running text, all names hold.
    """
    prose: dict[tuple[int, int], int] = {}
    for block in blocks:
        words = block.text.count(" ") + 1
        if block.region > -2 and block.container not in firm and words >= 10 and block.linked <= 0.5:
            key = block.region, block.container
            prose[key] = prose.get(key, 0) + words
    if sum(n for (region, _), n in prose.items() if region > 0) >= PROSE:
        return set()
    total = sum(prose.values())
    return {container for (region, container), n in prose.items() if region == -1 and n >= PROSE and 2 * n > total}


def label_costs(block: Block) -> tuple[int, int]:
    """What it costs to call a block boilerplate, and to call it content."""
    words = block.text.count(" ") + 1
    content, boilerplate = 0, 0
    if block.region > 0:
        content += 12
    elif block.region < 0:
        boilerplate += 40
    if block.linked > 0.5:
        boilerplate += 6
    elif words >= 10 or block.heading:
        content += 4
    elif block.text[-1] in ".!?:;\"'»”…" and words > 2:
        content += 2
    else:
        boilerplate += 2
    return content, boilerplate


def smoothness(blocks: list[Block]) -> list[tuple[int, int, int]]:
    """Edges between neighbours on the page, stronger under one parent, and between a block and the
    last one of its parent before an interruption; none across regions."""
    edges, last = [], {}
    for i, block in enumerate(blocks):
        if i and blocks[i - 1].container == block.container:
            edges.append((i - 1, i, 3 if blocks[i - 1].parent == block.parent else 1))
        before = last.get((block.container, block.parent))
        if before is not None and before < i - 1:
            edges.append((before, i, 2))
        last[block.container, block.parent] = i
    return edges


def source_side(costs: list[tuple[int, int]], edges: list[tuple[int, int, int]]) -> list[bool]:
    """Nodes on the source's side of a minimum cut.

    A node's costs are its capacities from the source and to the sink; what can flow straight
    through is taken off first.  Then shortest augmenting paths, found level by level, carry what is
    left at some nodes to others until none is left.
    """
    left = [a - b for a, b in costs]
    links: list[list[int]] = [[] for _ in costs]
    to, room = [], []
    for a, b, capacity in edges:
        for x, y in ((a, b), (b, a)):
            links[x].append(len(to))
            to.append(y)
            room.append(capacity)
    while True:
        level = [0 if x > 0 else -1 for x in left]
        queue = deque(i for i, x in enumerate(left) if x > 0)
        ends = False
        while queue:
            i = queue.popleft()
            for e in links[i]:
                if room[e] and level[to[e]] < 0:
                    level[to[e]] = level[i] + 1
                    ends |= left[to[e]] < 0
                    queue.append(to[e])
        if not ends:
            return [x >= 0 for x in level]
        tried = [0] * len(costs)
        for start in [i for i, x in enumerate(left) if x > 0]:
            path: list[int] = []
            while left[start] > 0:
                at = to[path[-1]] if path else start
                if left[at] < 0:
                    flow = min(left[start], -left[at], min(room[e] for e in path))
                    for e in path:
                        room[e] -= flow
                        room[e ^ 1] += flow
                    left[start] -= flow
                    left[at] += flow
                    path = []
                elif tried[at] < len(links[at]):
                    e = links[at][tried[at]]
                    if room[e] and level[to[e]] == level[at] + 1:
                        path.append(e)
                    else:
                        tried[at] += 1
                elif path:
                    tried[to[path.pop() ^ 1]] += 1
                else:
                    break


def main_text(html: str | None) -> str:
    """The page's content blocks in order, joined by one space; empty if there are none."""
    if not html:
        return ""
    reader = BlockReader()
    blocks = reader.read(html)
    neutral = outweighed(blocks, reader.firm)
    for block in blocks:
        if block.container in neutral:
            block.region = 0
    kept = source_side([label_costs(b) for b in blocks], smoothness(blocks))
    return " ".join(b.text for b, content in zip(blocks, kept, strict=True) if content)


def extracted(html: Column) -> Column:
    """``main_text`` of a column of pages; a null page has an empty text."""
    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in pages], dtype=object)

    return extract(html)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return (spark.read.parquet(f"{data_dir}/pages.parquet")
            .select("page_id", "url", extracted(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("bigint")))
