"""Main text of web pages: blocks labelled by a minimum cut between content and boilerplate."""

from __future__ import annotations

import html
import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Comments, elements whose content isn't text of the page, tags, and other declarations. Quoted
#: values may hold a '>'; a quote that never closes ends with the tag.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|template|noscript|svg|iframe|object|canvas|select|button)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?>[^>\"']+|\"[^\"<>]*\"|'[^'<>]*'|[\"'])*+)(?:>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)", re.S | re.I)
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Class, id and role values, by their words.
_NAMED = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORDS = re.compile(r"[a-z]+")
_ASIDE_TAGS = frozenset("nav footer aside form menu dialog".split())
_ASIDE_WORDS = frozenset("""ad ads advert advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu breadcrumb breadcrumbs
    sidebar aside footer header masthead cookie cookies consent notice gdpr popup modal overlay newsletter subscribe subscription signup login share sharing
    social related recommended comment comments disqus reply replies pagination pager copyright legal widget toolbar search contentinfo complementary""".split())
_MAIN_WORDS = frozenset("article content entry main post story".split())

#: Evidence for content (above 0) and boilerplate. No feature outweighs the others together.
ANY, ASIDE_TAG, ASIDE_NAME, IN_MAIN, OUTSIDE_MAIN, PROSE_TAG, LONG_TEXT, LINKS = -1.0, -4.0, -3.0, 2.0, -2.0, 2.0, 1.5, -3.0
#: What a change of label costs between one block and the next, over the steps between them in the
#: page's tree, and between a block and the one before it under the same parent.
ADJACENT, SIBLINGS = 1.0, 0.5
LONG_CHARS = 200


@dataclass(slots=True)
class Block:
    text: str
    link_chars: int
    tag: str
    parent: int
    #: Steps through the page's tree from the block before.
    steps: int
    #: Evidence of the elements around it: 0, or the cost of an aside tag or name.
    aside: float
    main: bool


def blocks(page: str) -> list[Block]:
    """The page's text by block elements, in order, with white space and references resolved."""
    found: list[Block] = []
    # Open elements: tag, number, evidence for boilerplate, whether main text.
    stack, opened, number = [("", 0, 0.0, False)], Counter(), 0
    # Depth of the last block, and the least depth since.
    depth, least = 1, 1
    parts: list[str] = []
    link_chars, in_link = 0, 0

    def flush() -> None:
        nonlocal link_chars, depth, least
        text = "".join(parts)
        if "&" in text:
            text = html.unescape(text)
        if text := " ".join(text.split()):
            tag, own, aside, main = stack[-1]
            parent = stack[-2][1] if len(stack) > 1 else own
            found.append(Block(text, link_chars, tag, parent, depth + len(stack) - 2 * least, aside, main))
            depth = least = len(stack)
        parts.clear()
        link_chars = 0

    def text(piece: str) -> None:
        nonlocal link_chars
        parts.append(piece)
        if in_link:
            link_chars += len(piece)

    at = 0
    for m in _MARKUP.finditer(page):
        if m.start() > at:
            text(page[at:m.start()])
        at = m.end()
        tag = m["tag"]
        if not tag:
            continue
        tag = tag.lower()
        if tag in _INLINE:
            if tag == "a":
                in_link = 0 if m["close"] else 1
            elif tag == "br":
                parts.append(" ")
            continue
        flush()
        if m["close"]:
            if opened[tag]:
                while stack[-1][0] != tag:
                    opened[stack.pop()[0]] -= 1
                stack.pop()
                opened[tag] -= 1
                least = min(least, len(stack))
            continue
        if tag in _VOID:
            continue
        if opened["p"] and stack[-1][0] == "p" or tag == "li" and stack[-1][0] == "li":
            opened[stack.pop()[0]] -= 1
            least = min(least, len(stack))
        _, _, aside, main = stack[-1]
        words = {w for v in _NAMED.findall(m["attributes"]) for w in _WORDS.findall("".join(v).lower())} if m["attributes"] else ()
        if tag in _ASIDE_TAGS or tag == "header" and not main:
            aside, main = ASIDE_TAG, False
        elif words and tag not in ("html", "body") and not _ASIDE_WORDS.isdisjoint(words):
            aside, main = min(aside, ASIDE_NAME), False
        elif tag in ("article", "main"):
            # A wrapper named for its sidebar or banner may hold the article too.
            aside, main = (aside, False) if aside == ASIDE_TAG else (0.0, True)
        elif not aside and words and not _MAIN_WORDS.isdisjoint(words):
            main = True
        number += 1
        stack.append((tag, number, aside, main))
        opened[tag] += 1
    text(page[at:])
    flush()
    return found


def evidence(block: Block, has_main: bool) -> float:
    """A linear classifier's score of one block alone: above 0 for content."""
    score = ANY + block.aside
    if has_main:
        score += IN_MAIN if block.main else OUTSIDE_MAIN
    if block.tag in ("p", "blockquote", "pre", "h1", "h2", "h3", "h4", "h5", "h6"):
        score += PROSE_TAG
    return score + LONG_TEXT * min(1.0, len(block.text) / LONG_CHARS) + LINKS * min(1.0, block.link_chars / len(block.text))


def source_side(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Nodes on the source's side of a minimum cut.

    A node with a positive score hangs on the source with that capacity, others on the sink;
    edges carry their capacity both ways. Flow is pushed along shortest paths. A search that
    doesn't reach the sink settles all nodes it saw, as no later path can leave them.
    """
    left = list(scores)
    room: list[dict[int, float]] = [{} for _ in scores]
    for a, b, capacity in edges:
        room[a][b] = room[a].get(b, 0.0) + capacity
        room[b][a] = room[b].get(a, 0.0) + capacity
    settled = [False] * len(scores)
    for start in range(len(scores)):
        while left[start] > 1e-9 and not settled[start]:
            came, queue, end = {start: -1}, deque([start]), -1
            while queue and end < 0:
                a = queue.popleft()
                for b, capacity in room[a].items():
                    if capacity > 1e-9 and b not in came and not settled[b]:
                        came[b] = a
                        if left[b] < -1e-9:
                            end = b
                            break
                        queue.append(b)
            if end < 0:
                for a in came:
                    settled[a] = True
                break
            path, b = [], end
            while came[b] >= 0:
                path.append((came[b], b))
                b = came[b]
            flow = min(left[start], -left[end], *(room[a][b] for a, b in path))
            left[start] -= flow
            left[end] += flow
            for a, b in path:
                room[a][b] -= flow
                room[b][a] += flow
    return settled


def main_text(page: str | None) -> str:
    """The article of a page: its content blocks, one to a line. Empty for null and pages without any."""
    found = blocks(page or "")
    has_main = any(b.main for b in found)
    edges, last = [], {}
    for i, block in enumerate(found):
        if i:
            edges.append((i - 1, i, ADJACENT / max(1, block.steps)))
        if block.parent in last:
            edges.append((last[block.parent], i, SIBLINGS))
        last[block.parent] = i
    content = source_side([evidence(b, has_main) for b in found], edges)
    return "\n".join(b.text for b, keep in zip(found, content) if keep)


def extract_main_text(pages: DataFrame, column: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of each page's whole ``html``, in place of that column.

    Left out are menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
    reader comments. Null and empty pages have an empty text; repeated rows stay, each with its
    own. A column ``text`` of ``pages`` is replaced.
    """
    pages = pages.drop("text")
    at = pages.columns.index(column)

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(p) for p in batch.column(at).to_pylist()], pa.string())
            yield batch.set_column(at, "text", texts)

    schema = pages.withColumnRenamed(column, "text").schema
    schema["text"].nullable = True
    return pages.mapInArrow(extracted, schema)


def page_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of the whole ``pages`` table."""
    pages = spark.read.parquet(f"{base_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
