"""Main text of web pages by two passes over their blocks.

A page is cut into blocks of text, each with its markup. Parts that their markup names
as navigation, header, footer, side bar, notice, advert, form or comments are left out.
The first pass then judges each other block by its own length, its share of stop words
and its share of text in links. Short blocks and doubtful ones stay open. In the second
pass they take the verdict of the nearest decided blocks around them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.llm.words import slices

#: Frequent words of English, French, German and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he in is it not of on or that the they this to was were which with you
    au aux avec ce dans de des du elle en est et il la le les mais ne nous ou par pas pour que qui se sont sur un une vous
    als auch auf aus bei das dem den der die ein eine einen er es für hat ich im ist mit nicht sich sie sind und von wie wird zu
    al como con del el ella eran esta fue las lo los más no o para pero por se ser su sus una y
    """.split())

#: Elements whose content is no text, those read as plain characters, and those without an end tag.
_HIDDEN = frozenset("head script style noscript template svg math iframe object select textarea button".split())
_RAW = frozenset("script style textarea title iframe noscript".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("""a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span
    strike strong sub sup time tt u var wbr""".split())
#: Elements, and words in a class, an id or a role, that name what surrounds an article.
_AROUND = frozenset("nav footer aside form menu dialog".split())
_NAMED_AROUND = re.compile(r"""(?<![a-z])(?:ads?|adverts?|advertisements?|advertising|sponsor(?:ed)?|promo|banner|cookies?
    |consent|gdpr|notices?|alert|newsletter|subscribe|sidebar|side-?nav|nav|navbar|navigation|menu|breadcrumbs?|footer
    |masthead|site-?header|page-?header|top-?bar|comments?|commentlist|disqus|respond|replies|share|sharing|social|related
    |popup|modal|overlay|widget|login|signup|search|pagination|pager|skip-?link)(?![a-z])""", re.VERBOSE)
#: Names that tell of such a part without being one.
_LAYOUT = re.compile(r"(?:has|with|without|no)[-_][\w-]+|\w+[-_](?:open|closed|enabled|disabled|count)")
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_TAG = re.compile(r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>"']|"[^"]*"|'[^']*')*+)>|<[!?/][^<>]*>?""", re.DOTALL)
_WORD = re.compile(r"[^\W\d_]+")


class Block(NamedTuple):
    """Text between two marks of block markup, its characters in links and whether an article holds it."""

    text: str
    linked: int
    inside: bool


class Element(NamedTuple):
    """An open element; ``around``: its text is left out, ``fixed``: not just for being in a form."""

    name: str
    around: bool
    fixed: bool
    inside: bool


def blocks_of(html: str) -> list[Block]:
    """The blocks of a page without the parts that their markup names as surroundings."""
    found, text, linked, at = [], [], 0, 0
    stack = [Element("", False, False, False)]
    opened = Counter()

    def close(name: str) -> None:
        while opened[name]:
            last = stack.pop()
            opened[last.name] -= 1
            if last.name == name:
                break

    def end_block() -> None:
        nonlocal linked
        joined = " ".join("".join(text).split())
        if joined:
            found.append(Block(joined, linked, stack[-1].inside))
        text.clear()
        linked = 0

    def say(characters: str) -> None:
        nonlocal linked
        if characters and not stack[-1].around:
            text.append(unescape(characters))
            linked += len("".join(text[-1].split())) if opened["a"] else 0

    while mark := _TAG.search(html, at):
        say(html[at:mark.start()])
        at = mark.end()
        if mark[2] is None:
            continue
        name = mark[2].lower()
        if name == "br":
            say(" ")
        if name not in _INLINE and name != "br":
            end_block()
        if mark[1]:
            close(name)
        elif name not in _VOID:
            if name in ("a", "li", "option", "tr", "td", "th") and stack[-1].name == name:
                close(name)  # these do not nest
            elif name not in _INLINE:
                close("p")
            above = stack[-1]
            inside = above.inside or name in ("article", "main")
            names = _LAYOUT.sub("", " ".join("".join(n) for n in _NAMES.findall(mark[3])).lower()) if mark[3] else ""
            fixed = above.fixed or (name in _HIDDEN or (name in _AROUND and name != "form") or (name == "header" and not inside)
                                    or (name not in ("html", "body", "main") and bool(_NAMED_AROUND.search(names))))
            # a form around an article is the whole page's
            around = fixed or name == "form" or (above.around and name not in ("article", "main"))
            stack.append(Element(name, around, fixed, inside))
            opened[name] += 1
            if name in _RAW:
                end = re.compile(f"</{name}(?=[\\s/>])", re.IGNORECASE).search(html, at)
                at = end.start() if end else len(html)
    say(html[at:])
    end_block()
    return found


def verdict(block: Block, short: int = 70, stop_share: float = 0.2, link_share: float = 0.5) -> bool | None:
    """Whether a block belongs to the main text, by itself; None leaves it open."""
    if block.linked > link_share * len(block.text):
        return False
    words = _WORD.findall(block.text.lower())
    if len(block.text) < short or sum(w in STOP_WORDS for w in words) < stop_share * len(words):
        return None
    return True


def main_text(html: str) -> str:
    """The main text, a line per block; empty if there is none."""
    blocks = blocks_of(html)
    verdicts = [verdict(b) for b in blocks]
    good = [(len(b.text), b.inside) for b, v in zip(blocks, verdicts) if v]
    edge = None
    if any(b.inside for b in blocks) and 2 * sum(n for n, inside in good if inside) >= sum(n for n, _ in good):
        verdicts = [v for b, v in zip(blocks, verdicts) if b.inside]
        blocks = [b for b in blocks if b.inside]
        edge = True  # an article begins and ends with its own text
    before, after = [], []
    for near, order in ((before, verdicts), (after, verdicts[::-1])):
        last = edge
        for v in order:
            last = last if v is None else v
            near.append(last)
    kept = [b.text for b, *near in zip(blocks, before, after[::-1]) if True in near or near == [None, None]]
    return "\n".join(kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of ``html``, in place of ``html``.

    Character references are decoded and white space within a block becomes one space; the
    blocks are joined in page order by line feeds. Nothing else is left out, so a block of
    the main text is whole however long it is. A null or empty page has an empty text. A column ``text``
    that ``pages`` already has is replaced; all others stay.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = pa.array([main_text(h or "") for h in batch.column("html").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], names=[*batch.schema.names[:-1], "text"])

    others = [c for c in pages.columns if c not in ("html", "text")]
    kinds = T.StructType([*(pages.schema[c] for c in others), T.StructField("text", T.StringType())])
    return pages.select(*[F.col(f"`{c}`") for c in others], "html").mapInArrow(extract, kinds)
