"""The main text of web pages, cut out of the page by a minimum cut.

A page becomes a list of text blocks inside nested containers. A linear
classifier scores each block by what it says and by the containers around it;
scores are the capacities to the source (main text) and to the sink
(boilerplate). Neighbouring blocks, and blocks and the containers that hold
them, are tied by smoothness edges. The minimum cut labels all blocks at once,
so a short line between paragraphs stays, and one between menus goes.
"""

from __future__ import annotations

import re
from collections import deque
from dataclasses import dataclass
from html import unescape

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.llm.texts import replace_texts

_MARKUP = re.compile(
    r"""<!--(?:.*?-->|.*)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+>|[^>]*+(?:>|\Z))""",
    re.DOTALL,
)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++))""", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+|[A-Z][a-z]*")

#: Elements whose content is no text of the page.
SILENT = frozenset("script style title noscript template iframe object svg canvas audio video select textarea button".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that begin a new block.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " head header hgroup hr html legend li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
#: Elements that end an open one of the same kind, unless another list or table lies between.
_SIBLINGS = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr"}
_SIBLINGS = {tag: frozenset(names.split()) for tag, names in _SIBLINGS.items()}
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

#: Evidence of containers, by element: above zero for main text, below for boilerplate.
TAG_SCORES = {"article": 4, "main": 3, "nav": -9, "menu": -9, "footer": -9, "aside": -9, "form": -9, "dialog": -9, "header": -7}
#: The same, by the words of their classes, ids and roles.
NAME_SCORES = {
    **dict.fromkeys("article content entry post story main".split(), 2),
    **dict.fromkeys(
        "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie"
        " cookies disclaimer disqus footer gdpr login masthead menu menus modal nav navbar navigation newsletter notice notices pagination popup"
        " promo promoted promotion recommended related replies reply respond search share sharing sidebar signup social sponsor sponsored"
        " subscribe subscription tags toolbar widget widgets".split(),
        -9,
    ),
    **dict.fromkeys("alert header overlay warning".split(), -7),
}
_STOCK = re.compile(r"cookie|all rights reserved|privacy policy|terms of (?:use|service)|subscribe|sign up|log in|©|advertisement", re.IGNORECASE)


@dataclass(frozen=True)
class Weights:
    """The classifier's weights for a block's own text, and the capacities of smoothness edges."""

    bias: float = -1.0
    per_word: float = 0.1
    most_words: int = 30
    sentence: float = 1.0
    heading: float = 0.5
    links: float = -4.0
    stock_phrase: float = -2.0
    neighbour: float = 1.5
    container: float = 1.0


@dataclass
class Container:
    """An open element: its tag, the container around it, and the evidence of all of them."""

    tag: str
    around: int
    score: float


@dataclass
class Block:
    text: str
    tag: str
    container: int
    linked: int


def _evidence(tag: str, attributes: str) -> float:
    """What an element's tag and names say; the strongest sign of boilerplate counts, else the strongest of main text."""
    signs = [TAG_SCORES.get(tag, 0)]
    if "=" in attributes:
        for names in _NAMES.findall(attributes):
            signs += (NAME_SCORES.get(word.lower(), 0) for word in _WORD.findall("".join(names)))
    return min(signs) if min(signs) < 0 else max(signs)


class Page:
    """The text blocks of a page, in order, and the containers they lie in."""

    def __init__(self, html: str) -> None:
        self.containers = [Container("", 0, 0.0)]
        self.blocks: list[Block] = []
        self._open, self._counts = [0], {"": 1}
        self._parts: list[str] = []
        self._linked, self._in_link = 0, False
        self._read(html)

    def _read(self, html: str) -> None:
        at = 0
        while found := _MARKUP.search(html, at):
            self._add(html[at : found.start()])
            at, (closing, tag, attributes) = found.end(), found.groups()
            if tag is None:
                continue
            tag = tag.lower()
            if tag in SILENT and not closing:
                end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])", re.IGNORECASE).search(html, at)
                at = end.start() if end else len(html)
            elif tag == "a":
                self._in_link = not closing
            elif tag in ("br", "td", "th"):
                self._parts.append(" ")
            elif tag in BLOCKS:
                self._end_block()
                self._close(tag) if closing else self._begin(tag, attributes)
        self._add(html[at:])
        self._end_block()

    def _add(self, text: str) -> None:
        if text:
            text = unescape(text) if "&" in text else text
            self._parts.append(text)
            if self._in_link:
                self._linked += len(text)

    def _end_block(self) -> None:
        text = " ".join("".join(self._parts).split()) if self._parts else ""
        if text:
            self.blocks.append(Block(text, self.containers[self._open[-1]].tag, self._open[-1], self._linked))
        self._parts, self._linked = [], 0

    def _begin(self, tag: str, attributes: str) -> None:
        top = self.containers[self._open[-1]].tag
        if top == "p" or top in _HEADINGS and tag in _HEADINGS or top in _SIBLINGS.get(tag, ()):
            self._pop()
        if tag not in VOID:
            around = self._open[-1]
            self.containers.append(Container(tag, around, self.containers[around].score + _evidence(tag, attributes)))
            self._open.append(len(self.containers) - 1)
            self._counts[tag] = self._counts.get(tag, 0) + 1

    def _pop(self) -> str:
        tag = self.containers[self._open.pop()].tag
        self._counts[tag] -= 1
        return tag

    def _close(self, tag: str) -> None:
        if self._counts.get(tag):
            while self._pop() != tag:
                pass


def score(block: Block, around: float, weights: Weights) -> float:
    """Above zero if the block looks like main text."""
    words = block.text.count(" ") + 1
    value = weights.bias + around + weights.per_word * min(words, weights.most_words)
    value += weights.links * min(1.0, block.linked / len(block.text))
    if block.tag in _HEADINGS:
        value += weights.heading
    if block.text[-1] in ".!?…:;\"'”»)":
        value += weights.sentence
    if words < 40 and _STOCK.search(block.text):
        value += weights.stock_phrase
    return value


def minimum_cut(costs: list[int], edges: list[tuple[int, int, int]]) -> list[bool]:
    """Which nodes a minimum cut leaves with the source.

    A node above zero in ``costs`` is tied to the source with that capacity, one
    below to the sink. ``edges`` are (node, node, capacity), open both ways.
    Nodes that could lie on either side go to the sink's.

    A node whose own tie outweighs all its edges is on that side in every
    minimum cut. Its edges then count as ties of its neighbours, which may
    settle those; maximum flow decides the rest.
    """
    costs, weight, near = list(costs), [0] * len(costs), [[] for _ in costs]
    for a, b, c in edges:
        near[a].append((b, c))
        near[b].append((a, c))
        weight[a] += c
        weight[b] += c
    sides: list[bool | None] = [None] * len(costs)
    ready = [i for i, c in enumerate(costs) if abs(c) > weight[i]]
    while ready:
        a = ready.pop()
        if sides[a] is None:
            sides[a] = costs[a] > 0
            for b, c in near[a]:
                if sides[b] is None:
                    costs[b] += c if sides[a] else -c
                    weight[b] -= c
                    if abs(costs[b]) > weight[b]:
                        ready.append(b)
    left = [i for i, side in enumerate(sides) if side is None]
    if left:
        place = {node: i for i, node in enumerate(left)}
        inner = [(place[a], place[b], c) for a, b, c in edges if a in place and b in place]
        for node, side in zip(left, source_side([costs[i] for i in left], inner), strict=True):
            sides[node] = side
    return sides


def source_side(costs: list[int], edges: list[tuple[int, int, int]]) -> list[bool]:
    """The nodes that the source still reaches after maximum flow.

    Flow is pushed along shortest paths, all of one length at a time.
    """
    source, sink = len(costs), len(costs) + 1
    ends, room, out = [], [], [[] for _ in range(len(costs) + 2)]
    both = [(source, i, c, 0) if c > 0 else (i, sink, -c, 0) for i, c in enumerate(costs) if c]
    for a, b, there, back in both + [(a, b, c, c) for a, b, c in edges]:
        out[a].append(len(ends))
        out[b].append(len(ends) + 1)
        ends += (b, a)
        room += (there, back)
    while True:
        level = [-1] * len(out)
        level[source], queue = 0, deque([source])
        while queue:
            a = queue.popleft()
            for e in out[a]:
                if room[e] and level[ends[e]] < 0:
                    level[ends[e]] = level[a] + 1
                    queue.append(ends[e])
        if level[sink] < 0:
            return [place >= 0 for place in level[: len(costs)]]
        tried, path, a = [0] * len(out), [], source
        while True:
            if a == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                full = next(i for i, e in enumerate(path) if not room[e])
                a = ends[path[full] ^ 1]
                del path[full:]
            while tried[a] < len(out[a]):
                e = out[a][tried[a]]
                if room[e] and level[ends[e]] == level[a] + 1:
                    path.append(e)
                    a = ends[e]
                    break
                tried[a] += 1
            else:
                if a == source:
                    break
                a = ends[path.pop() ^ 1]
                tried[a] += 1


def main_blocks(page: Page, weights: Weights = Weights()) -> list[str]:
    """The texts of the blocks that the minimum cut leaves with the main text."""
    blocks, count = page.blocks, len(page.blocks)
    costs = [round(100 * score(b, page.containers[b.container].score, weights)) for b in blocks] + [0] * len(page.containers)
    near, holds = round(100 * weights.neighbour), round(100 * weights.container)
    around = [page.containers[b.container].around for b in blocks]
    edges = [(i - 1, i, near if around[i - 1] == around[i] else near // 3) for i in range(1, count)]
    edges += [(i, count + b.container, holds) for i, b in enumerate(blocks)]
    edges += [(count + i, count + c.around, holds // 2) for i, c in enumerate(page.containers) if i]
    stays = minimum_cut(costs, edges)
    return [b.text for b, kept in zip(blocks, stays) if kept]


def extract(pages: DataFrame, weights: Weights = Weights(), html: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with the main text of column ``html`` in column ``text`` instead.

    Blocks stand on lines of their own, with character references decoded and
    white space inside them made one space. Null and empty pages, and pages
    without main text, get an empty text. All other columns, and repeated rows,
    stay as they are; an earlier column ``text`` is replaced.
    """

    def main(pages: list[str]) -> list[str]:
        return ["\n".join(main_blocks(Page(page), weights)) for page in pages]

    rows = pages.withColumn(text, F.col(html))
    return replace_texts(rows if html == text else rows.drop(html), lambda: main, text)
