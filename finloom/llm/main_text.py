"""Main text of web pages by minimum cut.

A page is a row of text blocks. What stands against calling a block content, or boilerplate, becomes its capacity
to either terminal; blocks that follow one another or share a container are joined by edges. The minimum cut is
the labelling that contradicts the evidence and separates neighbours the least.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Elements whose content is never text of the page, to its end if they are left open.
HIDDEN = "script|style|title|noscript|template|textarea|iframe"
# Those whose content is none where they are closed; one left open hides nothing.
PARTS = "select|button|svg|object|canvas"
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg(?:\s[^>]*)?/>|<(?P<hidden>{HIDDEN})(?=[\s/>])[^>]*>.*?(?:</(?P=hidden)\s*>|\Z)|"
    rf"<(?P<part>{PARTS})(?=[\s/>])[^>]*>(?:[^<]+|<(?!/?(?P=part)[\s/>]))*+</(?P=part)\s*>|"
    r"<(?P<closing>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>[^>]*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)|[^<]+|<", re.S | re.I)
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark meta link q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr p li dt dd tr td th option".split())
BOILERPLATE = frozenset("nav header footer aside form menu dialog fieldset".split())
CONTENT = frozenset("article main".split())
UNMARKED = CONTENT | {"html", "body"}  # their classes tell about the page, not about their text
# Words in a class, id or role that mark boilerplate.
MARKS = re.compile(
    r"(?:^|[^a-z])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|header|login|menu|modal|nav\w*|newsletter|notice|pager|"
    r"pagination|popup|promo\w*|related|repl(?:y|ies)|search|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[^a-z])")
# Those that also count on a single paragraph, list item or table cell, where others may name a part of the article.
ADVERT_MARKS = re.compile(r"(?:^|[^a-z])(?:ads?|advert\w*|consent|cookies?|newsletter|promo\w*|sponsor\w*)(?:$|[^a-z])")
# Containers whose articles are not those of the page.
OTHERS = frozenset("nav footer aside".split())
OTHERS_MARKS = re.compile(r"(?:^|[^a-z])(?:comments?|disqus|related|repl(?:y|ies))(?:$|[^a-z])")
NEVER = -1000.0
NAMED = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

FOLLOWS, SHARES = 1.0, 0.5


def names_in(attributes: str) -> str:
    return " ".join(NAMED.findall(attributes)).lower() if attributes else ""


def blocks_of(html: str) -> list[tuple[str, float, int]]:
    """Text, evidence (above 0: content) and container number of every block of a page, in order."""
    found: list[tuple[str, float, int]] = []
    pieces: list[str] = []
    linked = 0
    in_link = False
    heading = False
    stack: list[tuple[str, int, float]] = [("", 0, 0.0)]  # name, number, evidence
    containers = 0
    advert = ("", 0)  # the paragraph, item or cell that is marked as one, and its depth

    def close() -> None:
        nonlocal linked, heading
        raw = "".join(pieces)
        text = " ".join((unescape(raw) if "&" in raw else raw).split())
        if text:
            evidence = stack[-1][2] - 20 * bool(advert[0])
            words = text.count(" ") + 1
            evidence += min(words, 20) / 5 - 1 + heading - 4 * (linked / max(len(raw), 1))
            found.append((text, evidence, stack[-1][1]))
        pieces.clear()
        linked, heading = 0, False

    for token in TOKEN.finditer(html):
        name = token["name"]
        if name is None:
            piece = token[0]
            if piece[0] != "<" or piece == "<":
                pieces.append(piece)
                if in_link:
                    linked += len(piece)
            continue
        name, closing = name.lower(), bool(token["closing"])
        if name == "a":
            in_link = not closing
        if name in INLINE:
            continue
        close()
        if advert[0] in ("p", name) or len(stack) < advert[1]:
            advert = ("", 0)
        if name in VOID:
            if not closing and ADVERT_MARKS.search(names_in(token["rest"])):
                advert = (name, len(stack))
            continue
        if name[0] == "h" and name[1:].isdigit():
            heading = not closing
        elif closing:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] == name:
                    del stack[k:]
                    in_link = False
                    break
        else:
            evidence = stack[-1][2]
            named = names_in(token["rest"])
            if name in OTHERS or named and name not in UNMARKED and OTHERS_MARKS.search(named):
                evidence = NEVER
            elif evidence == NEVER:
                pass
            elif name in BOILERPLATE or named and name not in UNMARKED and MARKS.search(named):
                evidence = min(evidence, 0.0) - 20
            elif name in CONTENT:
                evidence = max(evidence, 0.0) + 6
            containers += 1
            stack.append((name, containers, evidence))
    close()
    return found


def cut(evidence: list[float], edges: list[dict[int, float]]) -> list[bool]:
    """Minimum cut: True for nodes on the side of the content.

    A node whose evidence outweighs all its edges is settled at once, which adds to the evidence of its
    neighbours; augmenting paths decide what is left.
    """
    net, side = evidence[:], [None] * len(evidence)
    weight = [sum(near.values()) for near in edges]
    todo = deque(range(len(net)))
    while todo:
        k = todo.popleft()
        if side[k] is None and abs(net[k]) >= weight[k]:
            side[k] = net[k] > 0
            for other, w in edges[k].items():
                if side[other] is None:
                    net[other] += w if side[k] else -w
                    weight[other] -= w
                    todo.append(other)
    core = [k for k, s in enumerate(side) if s is None]
    room = {k: {o: w for o, w in edges[k].items() if side[o] is None} for k in core}
    while True:
        came = {k: k for k in core if net[k] > 1e-9}
        queue, end = deque(came), None
        while queue and end is None:
            k = queue.popleft()
            for other, w in room[k].items():
                if w > 1e-9 and other not in came:
                    came[other] = k
                    if net[other] < -1e-9:
                        end = other
                        break
                    queue.append(other)
        if end is None:
            break
        path, k = [], end
        while came[k] != k:
            path.append((came[k], k))
            k = came[k]
        flow = min(net[k], -net[end], *(room[a][b] for a, b in path))
        net[k] -= flow
        net[end] += flow
        for a, b in path:
            room[a][b] -= flow
            room[b][a] += flow
    for k in core:
        side[k] = k in came
    return side


def main_text(html: str) -> str:
    """Content blocks of a page, joined by single spaces."""
    blocks = blocks_of(html)
    edges: list[dict[int, float]] = [{} for _ in blocks]
    last: dict[int, int] = {}
    for k, (_, _, container) in enumerate(blocks):
        for other, w in ((k - 1, FOLLOWS), (last.get(container, -1), SHARES)):
            if other >= 0:
                edges[k][other] = edges[other][k] = edges[k].get(other, 0.0) + w
        last[container] = k
    return " ".join(text for (text, _, _), content in zip(blocks, cut([b[1] for b in blocks], edges), strict=True) if content)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            texts = [main_text(html.as_py() or "") for html in part.column(1)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string())], names=["page", "text"])


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """All columns of ``pages`` but the html, as a struct ``page``, and the page's main ``text``.

    Character references are decoded, white space within a block becomes one space, and blocks are joined by one.
    The text of a page without content, or of null html, is empty. Unclosed and truncated markup is read as browsers do.
    """
    rest = F.struct(*(F.col(f"`{name}`") for name in pages.columns if name != html_col))
    pages = pages.select(rest.alias("page"), F.col(html_col).alias("html"))
    return pages.mapInArrow(_extract, StructType().add("page", pages.schema["page"].dataType).add("text", "string"))
