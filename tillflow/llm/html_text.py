"""Main text of web pages by a minimum cut between content and boilerplate.

A page is read as blocks of text, each with the elements around it. A small classifier
gives every block a cost for being called content and one for being called boilerplate;
these are its capacities to the two terminals. Neighbouring blocks are tied by an edge, and
so are neighbours under one parent, the stronger the closer they lie in the page's tree.
The maximum flow finds the cheapest labelling: a short sentence between paragraphs goes
with them, a teaser between menus goes with those.

An element whose name or class says that it stands beside the article makes its blocks
costly to call content, but only as far as there is text outside it that could be the
article: a form or a "has-sidebar" around the whole page says nothing about its blocks.

Defined results: a null or empty page has the empty text; broken markup never fails
(unclosed elements end with their parent, an unclosed comment or script with the page);
repeated rows give the same text, each on its own.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA = "page_id long, url string, text string"

_RAW = "script|style|template|noscript|textarea|svg|title|select|iframe"
#: Comments, elements whose content isn't markup, and tags with their attributes. A quote
#: begins a value only right behind its "=".
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|(?P<comment>\Z))|<(?P<raw>{_RAW})\b(?:[^>]*/>|.*?(?:</(?P=raw)\s*>|(?P<open>\Z)))"
    r"|<(?P<end>/?)(?P<name>[a-z][a-z0-9-]*)(?P<attributes>(?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)>|<[!?][^>]*>",
    re.I | re.S,
)
#: What opens behind the last ">" and so never ends.
_UNENDED = re.compile(rf"<(?:!--|(?:{_RAW})\b).*|<(?:/?[a-z][^<]*)?\Z", re.I | re.S)
_INLINE = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that usually hold something else than the article, and those that hold the article.
_ASIDE = frozenset("nav footer aside form button menu dialog header".split())
_MAIN = frozenset("article main".split())
#: Elements around everything, whose class describes the page.
_PAGE = frozenset("html body".split())
#: Words in class, id and role attributes that tell the same.
_ASIDE_NAME = re.compile(
    r"(?:^|[\s_\"'=-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|nav\w*|newsletter|"
    r"notice|pagination|popup|promo\w*|related|reply|replies|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|teaser|toolbar|widget)"
    r"(?:$|[\s_\"'-])", re.I)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)

#: Costs in the cut.
_ASIDE_COST, _MAIN_COST, _LINK_COST, _LENGTH_COST, _TIE = 12.0, 4.0, 4.0, 3.0, 1.0
#: Less than this is no capacity.
_NOTHING = 1e-9
#: Characters from which a block is as likely as can be to belong to an article.
_LONG_BLOCK = 120
#: Share of the text that has to stand outside an element for its name to count in full.
_OUTSIDE = 0.25


class Block:
    """Text between two block elements.

    ``depth`` counts the elements around it, ``shared`` those that are also around the block
    before; ``parent`` is the element around its own. ``aside`` is the innermost element
    around it that is named as set aside, 0 without one."""

    __slots__ = ("parts", "linked", "depth", "shared", "parent", "aside", "main")

    def __init__(self, depth: int, shared: int, parent: int, aside: int, main: bool):
        self.parts: list[str] = []
        self.linked = 0
        self.depth, self.shared, self.parent, self.aside, self.main = depth, shared, parent, aside, main


def blocks_of(page: str) -> tuple[list[tuple[str, Block]], dict[int, int]]:
    """The page's non-empty blocks in order, with white space already settled, and for each
    element named as set aside the next such element around it."""
    # Open elements: name, number, the innermost one named as set aside, whether one holds the article.
    stack: list[tuple[str, int, int, bool]] = [("", 0, 0, False)]
    opened: Counter[str] = Counter()
    blocks, asides, links, at, number = [Block(1, 0, -1, 0, False)], {0: -1}, 0, 0, 0
    ended = page.rfind(">") + 1
    for tag in _MARKUP.finditer(page, 0, ended):
        if tag.start() > at:
            text = page[at : tag.start()]
            blocks[-1].parts.append(text)
            if links:
                blocks[-1].linked += len(text)
        at = tag.end()
        if tag["comment"] is not None or tag["open"] is not None:
            at = ended = len(page)
            break
        if tag["name"] is None:
            continue
        name = tag["name"].lower()
        if name == "a":
            links = 0 if tag["end"] else 1
        if name in _INLINE:
            continue
        if name == "br":
            blocks[-1].parts.append(" ")
            continue
        links, shared = 0, len(stack)
        if tag["end"]:
            while opened[name]:
                closed = stack.pop()[0]
                opened[closed] -= 1
                if closed == name:
                    break
            shared = len(stack)
        elif name not in _VOID and not tag["attributes"].endswith("/"):
            if name in ("p", "li") and stack[-1][0] == name:
                opened[stack.pop()[0]] -= 1  # these end where the next begins
                shared = len(stack)
            number += 1
            _, _, aside, main = stack[-1]
            named = " ".join(_NAMED.findall(tag["attributes"])) if tag["attributes"] else ""
            if name not in _PAGE and ((name in _ASIDE and not (name == "header" and main)) or (named and _ASIDE_NAME.search(named))):
                asides[number] = aside
                aside = number
            stack.append((name, number, aside, main or name in _MAIN))
            opened[name] += 1
        parent = stack[-2][1] if len(stack) > 1 else -1
        blocks.append(Block(len(stack), shared, parent, stack[-1][2], stack[-1][3]))
    blocks[-1].parts.append(_UNENDED.sub("", page[at:]))
    filled, shared = [], len(stack) + number
    for block in blocks:
        shared = min(shared, block.shared)
        text = " ".join(html.unescape("".join(block.parts)).split())
        if text:
            block.shared, shared = shared, block.depth
            filled.append((text, block))
    return filled, asides


def aside_strengths(blocks: list[tuple[str, Block]], asides: dict[int, int]) -> dict[int, float]:
    """How much the names of the elements around a block tell, from 0 to 1, by ``Block.aside``.

    An element is compared with the text outside it that no other such element holds. It
    loses strength where little of that is left, if it has most of the text around it.
    """
    own = dict.fromkeys(asides, 0.0)  # unlinked text, long blocks above all
    for text, block in blocks:
        own[block.aside] += max(0, len(text) - block.linked) * min(1.0, max(0.25, len(text) / _LONG_BLOCK))
    held = dict(own)
    for element in sorted(asides, reverse=True)[:-1]:  # inner elements have higher numbers
        held[asides[element]] += held[element]
    strengths, outside = {0: 0.0}, {0: 0.0}
    for element in sorted(asides)[1:]:
        around = asides[element]
        outside[element] = outside[around] + own[around]
        strength = 1.0
        if 2 * held[element] > held[around]:
            strength = min(1.0, outside[element] / (outside[element] + held[element]) / _OUTSIDE)
        strengths[element] = max(strengths[around], strength)
    return strengths


def terminal_costs(text: str, block: Block, aside: float) -> tuple[float, float]:
    """What it costs to call the block boilerplate, and what to call it content."""
    linked = min(1.0, block.linked / len(text))
    content = _LENGTH_COST * min(1.0, len(text) / _LONG_BLOCK) * (1 - linked) + _MAIN_COST * block.main
    return content, 0.5 + _ASIDE_COST * aside + _LINK_COST * linked


def minimum_cut(costs: list[tuple[float, float]], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay on the source's side of the minimum cut.

    What flows through a node alone is settled first; then it has capacity left to one
    terminal only, and flow runs along ties from nodes of one kind to nodes of the other.
    Each round finds how far every node is from a source and fills all shortest ways at once.
    """
    spare = [a - b for a, b in costs]  # above 0: from the source, below: to the sink
    arcs: list[list[int]] = [[] for _ in costs]  # arc k runs back along k ^ 1
    to, room = [], []
    for i, j, capacity in ties:
        arcs[i].append(len(to))
        arcs[j].append(len(to) + 1)
        to += (j, i)
        room += (capacity, capacity)
    while True:
        queue = [i for i, x in enumerate(spare) if x > _NOTHING]
        level = [-1] * len(costs)
        for i in queue:
            level[i] = 0
        sources, ends = len(queue), False
        for i in queue:
            ends = ends or spare[i] < -_NOTHING
            for k in arcs[i]:
                if room[k] > _NOTHING and level[to[k]] < 0:
                    level[to[k]] = level[i] + 1
                    queue.append(to[k])
        if not ends:
            return [x >= 0 for x in level]
        untried = [iter(a) for a in arcs]
        for source in queue[:sources]:
            _fill(source, spare, to, room, level, untried)


def _fill(source: int, spare: list[float], to: list[int], room: list[float], level: list[int], untried: list) -> None:
    """Send what the source has along ways on which every step leads one level further."""
    way: list[int] = []
    at = source
    while spare[source] > _NOTHING:
        if spare[at] < -_NOTHING:
            flow = min(spare[source], -spare[at], *(room[k] for k in way))
            spare[source] -= flow
            spare[at] += flow
            for k in way:
                room[k] -= flow
                room[k ^ 1] += flow
            full = next((n for n, k in enumerate(way) if room[k] <= _NOTHING), None)
            if full is not None:  # go on from where the way is blocked now
                at = to[way[full] ^ 1]
                del way[full:]
                continue
        step = next((k for k in untried[at] if room[k] > _NOTHING and level[to[k]] == level[at] + 1), None)
        if step is not None:
            way.append(step)
            at = to[step]
        elif way:
            at = to[way.pop() ^ 1]
        else:
            return


def main_text(page: str | None) -> str:
    """The blocks of a page that the cut calls content, joined by blanks."""
    blocks, asides = blocks_of(page or "")
    ties, last = [], {}
    for i, (_, block) in enumerate(blocks):
        if i:
            ties.append((i - 1, i, _TIE / (1 + block.depth + blocks[i - 1][1].depth - 2 * block.shared)))
        if block.parent in last:
            ties.append((last[block.parent], i, _TIE))
        last[block.parent] = i
    strengths = aside_strengths(blocks, asides)
    content = minimum_cut([terminal_costs(text, block, strengths[block.aside]) for text, block in blocks], ties)
    return " ".join(text for (text, _), kept in zip(blocks, content) if kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` for every page."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch["html"]]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html").mapInArrow(run, SCHEMA)
