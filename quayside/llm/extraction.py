"""Main text of web pages by the text that each tag path carries.

Every piece of text hangs on a path of tags from the root. Paths of an article carry long,
punctuated text; paths of menus and notices carry short pieces. Ratios of text to pieces are
smoothed along the page and fused over paths that share a parent. Those above a threshold tell which
elements hold the article, and their blocks and those between them are the page's text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

# A comment, a raw-text element as a whole, or one tag; quantifiers are possessive, so a broken tag costs one look.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe|object)\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>|<[!?/][^>]*+>", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
PUNCTUATION = re.compile(r"[.,;:!?。,、;:!?؟،]")

SMOOTHING = np.array([1, 2, 4, 2, 1]) / 10

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
LEFT_OUT_TAGS = frozenset("head nav footer aside form button select option menu dialog input header".split())
# Words in an element's class, id or role that mark it as something beside the article.
LEFT_OUT_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary contentinfo consent cookie cookies copyright disqus footer form header "
    "menu menubar modal nav navbar navigation newsletter notice notices pager pagination popup promo promoted promotion related replies reply responses search share sharing "
    "sidebar social sponsor sponsored subscribe subscription toolbar widget widgets".split())
ARTICLES = frozenset(("article", "main"))
WHOLE_PAGE = frozenset(("", "html", "body"))
HOLDERS = frozenset("article main section div td body html".split())
CLOSES_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
SAME_ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}


@dataclass(eq=False)
class Element:
    tag: str
    parent: Element | None = None
    left_out: bool = False
    path: str = ""


@dataclass
class Block:
    """Text between two block borders, and the element that it hangs on."""

    element: Element
    parts: list[str] = field(default_factory=list)

    def text(self) -> str:
        return " ".join(html.unescape("".join(self.parts)).split())


def parse_blocks(page: str) -> list[Block]:
    """The blocks of a page in order, without those in elements that never hold an article."""
    root = Element("", path="")
    stack = [root]
    blocks = [Block(root)]

    def border() -> None:
        holder = next(e for e in reversed(stack) if e.tag not in INLINE)
        if blocks[-1].parts:
            blocks.append(Block(holder))
        else:
            blocks[-1].element = holder

    def close(depth: int) -> None:
        inline = all(e.tag in INLINE for e in stack[depth:])
        del stack[depth:]
        if not inline:
            border()

    at = 0
    for mark in MARKUP.finditer(page):
        if mark.start() > at and not stack[-1].left_out:
            blocks[-1].parts.append(page[at : mark.start()])
        at = mark.end()
        tag = (mark[3] or "").lower()
        if not tag:
            continue
        if mark[2]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if depth:
                close(depth)
            continue
        if tag in VOID:
            if tag == "hr":
                border()
            elif tag == "br" and not stack[-1].left_out:
                blocks[-1].parts.append(" ")
            continue
        ends = ("p",) if tag in CLOSES_PARAGRAPH else SAME_ENDS.get(tag, ())
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in ends:
                close(i)
                break
            if stack[i].tag not in INLINE and stack[i].tag != "p":
                break
        above = stack[-1]
        names = {word for found in NAMES.findall(mark[4]) for word in re.split(r"[^a-z0-9]+", "".join(found).lower())} if mark[4] else set()
        in_article = any(e.tag in ARTICLES for e in stack)
        left_out = above.left_out or (tag in LEFT_OUT_TAGS and not (tag == "header" and in_article)) or (tag not in ARTICLES and tag not in ("body", "html") and bool(names & LEFT_OUT_NAMES))
        stack.append(Element(tag, above, left_out, f"{above.path}/{tag}"))
        if tag not in INLINE:
            border()
    if at < len(page) and not stack[-1].left_out:
        blocks[-1].parts.append(page[at:])
    return [b for b in blocks if b.parts]


def path_scores(paths: list[str], texts: list[str]) -> np.ndarray:
    """Each block's score: text and punctuation per block of its path, fused with its sibling paths and smoothed along the page."""
    sums: dict[str, list[int]] = {}
    parents = [path.rpartition("/")[0] for path in paths]
    for path, parent, text in zip(paths, parents, texts):
        marks = len(PUNCTUATION.findall(text))
        for key in (path, f"{parent}/*"):
            total = sums.setdefault(key, [0, 0, 0])
            total[0] += 1
            total[1] += len(text)
            total[2] += marks
    ratio = {key: length / n * (1 + marks / n) for key, (n, length, marks) in sums.items()}
    best = [max(ratio[path], ratio[f"{parent}/*"]) for path, parent in zip(paths, parents)]
    return np.convolve(best, SMOOTHING, "full")[2:-2]


def main_text(page: str | None) -> str:
    """The article's blocks in page order, one a line; empty for a null, empty or textless page.

    Blocks that score at least the page's mean less one deviation are kept, with the whole text of
    the elements that hold them, short blocks and headings too, and all that stands between them.
    The page itself counts as such an element only if it holds the most text.
    """
    blocks = [(b, text) for b in parse_blocks(page or "") if (text := b.text())]
    if not blocks:
        return ""
    scores = path_scores([b.element.path for b, _ in blocks], [text for _, text in blocks])
    chosen = scores >= scores.mean() - scores.std()
    votes: dict[Element, int] = {}
    for (block, text), good in zip(blocks, chosen):
        if good:
            above = list(ancestors(block.element))
            holder = next((e for e in reversed(above) if e.tag in ARTICLES), None) or next((e for e in above if e.tag in HOLDERS), above[-1])
            votes[holder] = votes.get(holder, 0) + len(text)
    best = max(votes, key=votes.get)
    if best.tag not in ARTICLES:  # sections of one article lie side by side: go up while that gains much text
        for wider in ancestors(best):
            if sum(n for e, n in votes.items() if wider in ancestors(e)) > 1.5 * votes[best]:
                best = wider
                break
    holders = {best, *(e for e in votes if e.tag not in WHOLE_PAGE)}
    kept = [i for i, (block, _) in enumerate(blocks) if chosen[i] or not holders.isdisjoint(ancestors(block.element))]
    return "\n".join(text for _, text in blocks[kept[0] : kept[-1] + 1])


def ancestors(element: Element | None) -> Iterator[Element]:
    """An element and those around it, innermost first."""
    while element is not None:
        yield element
        element = element.parent


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of each row of ``pages``; other columns are ignored.

    Character references are decoded, white space inside a block becomes one space, and blocks
    are joined by a line feed. A page without an article gives an empty text.
    """
    @F.pandas_udf("string")
    def text(pages_: pd.Series) -> pd.Series:
        return pages_.map(main_text)

    return pages.select("page_id", "url", text(F.coalesce(F.col("html").cast("string"), F.lit(""))).alias("text"))
