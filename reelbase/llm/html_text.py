"""Main text of web pages by the text ratios of tag paths.

A page is read as a tree of elements and a sequence of text blocks. Text length
outside of links, and punctuation, are averaged over all blocks of the same
root-to-leaf tag path, where a tag counts with its class: running text has many
characters and sentence marks per block, menus and imprints have few. Both
ratios are smoothed over neighbouring blocks in page order and multiplied.
What the page's author says weighs in: the paths of a page's one article or main
element count for more, those of elements named after comments, notices or
advertising for less. As all paths below an element share its weight, a form or an oddly
named element around the whole page does no harm.

Paths that reach a share of the best one are content. The element that holds most of it is
the article, along with its title. Its blocks are kept in page order, short ones too. Left out are
parts named as something else and, where the article is found by its text alone, parts without
content and lists of links.

Elements that never hold an article's text (menus, headers, footers, scripts and
the like) are passed over by tag. NULL and empty pages, and pages with such
elements only, give an empty text. Character references are decoded; white space
inside a block becomes one space. Repeated rows are extracted one by one. The
time grows in proportion to the page, however deep its elements nest.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbase.llm.common import map_rows
from reelbase.sources.tables import load

KEEP_SHARE = 0.25  # of the best path's score
HOLD_SHARE = 0.75  # of the content that an element must hold to be the article
ARTICLE_WEIGHT = 1e6  # even a short article outweighs a long notice
NAMED_WEIGHT, PARTLY_NAMED_WEIGHT = 1e-3, 0.1

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([A-Za-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
_ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_SPACES = re.compile(r"\s+")
_MARKS = re.compile(r"[.,;:!?。，！？…]")
_NAME_PARTS = re.compile(r"[a-z]+")
_HEADING = re.compile(r"h[1-6]")

# Elements without an end tag.
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is not markup.
_RAW = set("script style textarea title noscript template iframe xmp".split())
# Elements inside a line of text; all others begin a new block.
_INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span "
              "strike strong sub sup time tt u var wbr".split())
# Elements that are never article text.
_OUTSIDE_TAGS = set("head nav header footer aside button select dialog menu svg object canvas".split()) | _RAW
# Elements that lay out a page; the others are parts of its text.
_LAYOUT_TAGS = set("html body main article section div center form fieldset table tbody tr td".split())
# Words in a class, id or role that mark such an element.
_OUTSIDE_NAMES = set("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
                     "complementary contentinfo cookie cookies consent disqus footer form header menu modal nav "
                     "navbar navigation newsletter notice notices popup promo promoted related search share sharing "
                     "sidebar signup social sponsor sponsored subscribe toolbar widget".split())
# An open element of the key ends when one of its values begins.
_ENDED_BY = {"p": set("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header "
                      "hr main nav ol p pre section table ul".split()),
             "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
             "th": {"td", "th", "tr"}, "option": {"option"}}
_ENDS = {tag: {t for t, by in _ENDED_BY.items() if tag in by} for tag in set().union(*_ENDED_BY.values())}
_SCOPES = set("ul ol dl table select article section div main body".split())


class Element(NamedTuple):
    tag: str
    parent: int
    path: int  # number of its tag path
    weight: float


class Block(NamedTuple):
    element: int
    text: str
    linked: int  # characters inside links


def _name_weight(tag: str, names: Iterable[tuple[str, ...]], inside_article: bool) -> float:
    """How much an element's names, or being a form, speak against article text: 1 not at all.

    Inside an article, parts of names say nothing (``related-work`` is a chapter), nor do the ids of headings.
    """
    if tag in ("html", "body", "article", "main"):
        return 1
    weight = PARTLY_NAMED_WEIGHT if tag == "form" else 1
    for kind, *values in names:
        if inside_article and kind.lower() == "id" and _HEADING.fullmatch(tag):
            continue
        for name in "".join(values).lower().split():
            words = set(_NAME_PARTS.findall(name))
            known = words & _OUTSIDE_NAMES - ({"header"} if inside_article else set())
            if known and known == words:
                return NAMED_WEIGHT
            if known and not inside_article:
                weight = PARTLY_NAMED_WEIGHT
    return weight


class _Open(NamedTuple):
    tag: str
    element: int  # itself, or the element around it if it is part of a line
    outside: bool
    in_article: bool
    in_link: bool


class _Reader:
    """Builds a page's elements and blocks while its markup is read."""

    def __init__(self):
        self.elements, self.blocks = [Element("", -1, 0, 1)], []
        self.paths: dict[tuple[int, str], int] = {}
        self.stack, self.open_tags = [_Open("", 0, False, False, False)], Counter()
        self.parts, self.linked, self.where = [], 0, None

    def close_block(self) -> None:
        text = _SPACES.sub(" ", html.unescape("".join(self.parts))).strip()
        if text and self.where is not None:
            self.blocks.append(Block(self.where, text, min(self.linked, len(text))))
        self.parts, self.linked, self.where = [], 0, None

    def add(self, text: str) -> None:
        here = self.stack[-1]
        if text and not here.outside:
            if self.where is None and not text.isspace():
                self.where = here.element
            self.parts.append(text)
            self.linked += len(text) if here.in_link else 0

    def pop(self, to: int) -> None:
        if any(e.tag not in _INLINE for e in self.stack[to:]):
            self.close_block()
        for ended in self.stack[to:]:
            self.open_tags[ended.tag] -= 1
        del self.stack[to:]

    def end(self, tag: str) -> None:
        if self.open_tags[tag] > 0:
            self.pop(next(i for i in reversed(range(len(self.stack))) if self.stack[i].tag == tag))

    def end_before(self, tag: str) -> None:
        """Ends the open element that cannot hold ``tag``, such as a paragraph before the next."""
        if not any(self.open_tags[t] > 0 for t in _ENDS.get(tag, ())):
            return
        for i in reversed(range(len(self.stack))):
            if self.stack[i].tag in _ENDS[tag]:
                return self.pop(i)
            if self.stack[i].tag in _SCOPES:
                return None

    def begin(self, tag: str, attributes: str) -> None:
        around = self.stack[-1]
        outside = around.outside or tag in _OUTSIDE_TAGS and not (tag == "header" and around.in_article)
        names = _ATTRIBUTE.findall(attributes) if attributes else ()
        weight = 1 if outside else _name_weight(tag, names, around.in_article)
        number = around.element
        if tag in _INLINE:
            outside = outside or weight < 1  # part of a line
        else:
            number = len(self.elements)
            label = " ".join([tag, *("".join(v) for kind, *v in names if kind.lower() == "class")])
            path = self.paths.setdefault((self.elements[around.element].path, label), len(self.paths) + 1)
            self.elements.append(Element(tag, around.element, path, weight))
        self.stack.append(_Open(tag, number, outside, around.in_article or tag in ("article", "main"),
                                around.in_link or tag == "a"))
        self.open_tags[tag] += 1


def read_page(page: str) -> tuple[list[Element], list[Block]]:
    """The page's elements, parents first, and its text blocks outside of menus and the like."""
    reader, at = _Reader(), 0
    while match := _MARKUP.search(page, at):
        reader.add(page[at:match.start()])
        at = match.end()
        if not match[2]:
            continue
        tag = match[2].lower()
        if match[1]:
            reader.end(tag)
            continue
        reader.end_before(tag)
        if tag not in _INLINE:
            reader.close_block()
        if tag == "br":
            reader.add(" ")
        elif tag in _RAW:
            end = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in _VOID and not (match[3].endswith("/") and tag in ("svg", "path")):
            reader.begin(tag, match[3])
    reader.add(page[at:])
    reader.close_block()
    return reader.elements, reader.blocks


def path_ratios(elements: list[Element], blocks: list[Block]) -> dict[int, float]:
    """Fused ratio of text length and punctuation of each tag path that holds text."""
    size, marks, count = defaultdict(int), defaultdict(int), Counter()
    paths = [elements[b.element].path for b in blocks]
    for path, block in zip(paths, blocks):
        size[path] += len(block.text) - block.linked
        marks[path] += len(_MARKS.findall(block.text)) if 2 * block.linked <= len(block.text) else 0
        count[path] += 1
    ratios = [(size[p] / count[p], 1 + marks[p] / count[p]) for p in paths]
    fused: dict[int, float] = defaultdict(float)
    for i, path in enumerate(paths):
        near = [(ratios[j], 2 if j == i else 1) for j in (i - 1, i, i + 1) if 0 <= j < len(ratios)]
        weight = sum(w for _, w in near)
        fused[path] += sum(r[0] * w for r, w in near) * sum(r[1] * w for r, w in near) / weight**2 / count[path]
    return fused


def _weights(elements: list[Element], blocks: list[Block]) -> tuple[list[float], set[int]]:
    """Weight of each element, and those that the page itself calls its article: a single article, else main elements."""
    around = [0]  # the outermost article around each element
    for number, element in enumerate(elements[1:], 1):
        around.append(around[element.parent] or (number if element.tag == "article" else 0))
    own = {around[b.element] for b in blocks} - {0}
    if len(own) != 1:
        own = {n for n, e in enumerate(elements) if e.tag == "main"}
    weights = [1.0]
    for number, element in enumerate(elements[1:], 1):
        weight = weights[element.parent] * element.weight * (ARTICLE_WEIGHT if number in own else 1)
        weights.append(min(max(weight, 1e-200), 1e200))
    return weights, own


def _title(elements: list[Element], blocks: list[Block], first: int) -> int | None:
    """The block of the nearest main heading before block ``first``, with no menu between them."""
    for i in reversed(range(first)):
        if 2 * blocks[i].linked > len(blocks[i].text):
            return None
        if elements[blocks[i].element].tag == "h1":
            return i
    return None


def _sums(elements: list[Element], values: dict[int, int]) -> list[int]:
    """Sum of ``values`` over each element and all inside it."""
    sums = [values.get(n, 0) for n in range(len(elements))]
    for number in reversed(range(1, len(elements))):
        sums[elements[number].parent] += sums[number]
    return sums


def _article_path(elements: list[Element], held: list[int], titled: list[int], own: set[int]) -> int:
    """The tag path of the innermost elements that hold most of the content, and the title."""
    total, titles, inside, layout = Counter(), Counter(), defaultdict(set), {0}
    own_paths = {elements[n].path for n in own}
    for number, element in enumerate(elements):
        total[element.path] += held[number]
        titles[element.path] += titled[number]
        if number and held[number]:
            inside[elements[element.parent].path].add(element.path)
            if element.tag in _LAYOUT_TAGS:
                layout.add(element.path)
    here = 0
    while inside[here] and here not in own_paths:
        inner = max(inside[here], key=lambda p: (total[p], -p))
        if (total[inner] < HOLD_SHARE * total[here] or titles[inner] < titles[here]
                or inner not in layout or not inside[inner] and inner not in own_paths):
            break
        here = inner
    return here


def content(page: str, keep_share: float = KEEP_SHARE) -> str:
    """The article's blocks, joined by an empty line. A ``keep_share`` of 0 takes all paths for content."""
    elements, blocks = read_page(page)
    if not blocks:
        return ""
    ratios, (weights, own) = path_ratios(elements, blocks), _weights(elements, blocks)
    scores = [ratios[elements[b.element].path] * weights[b.element] for b in blocks]
    least = keep_share * max(scores)
    chosen = [score >= least for score in scores]
    held: Counter[int] = Counter()
    for block, is_content in zip(blocks, chosen):
        held[block.element] += len(block.text) if is_content else 0
    title = None if own else _title(elements, blocks, chosen.index(True))
    held, titled = _sums(elements, held), _sums(elements, {} if title is None else {blocks[title].element: 1})
    article = _article_path(elements, held, titled, own)

    kept, named = [], []  # whether an element belongs to the article; whether the page calls it that
    for number, element in enumerate(elements):
        named.append(number in own or number > 0 and named[element.parent])
        full = held[number] > 0 or titled[number] > 0
        if element.path == article:
            kept.append(full)
        else:
            plain = element.weight == 1 and (named[number] or element.tag not in _LAYOUT_TAGS)
            kept.append(number > 0 and kept[element.parent] and (full or plain))
    return "\n\n".join(b.text for b, is_content in zip(blocks, chosen) if kept[b.element]
                       and (is_content or named[b.element] or 2 * b.linked <= len(b.text)))


def extract_pages(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with the column ``html_col`` replaced by the page's main text."""
    rows = pages.select(F.struct("*").alias("row"), F.col(html_col).cast("string").alias("html"))
    others = [c for c in pages.columns if c != html_col]
    kept = rows.select(F.struct(*[F.col("row")[c].alias(c) for c in others]).alias("row"), "html") if others else \
        rows.select(F.struct(F.lit(0).alias("none")).alias("row"), "html")
    row_type = kept.schema["row"].dataType.simpleString()

    def make():
        return lambda c: {"row": c["row"], "text": [content(page or "") for page in c["html"].to_pylist()]}

    out = map_rows(kept, make, f"row {row_type}, text string")
    return out.select(*[F.col("text").alias(c) if c == html_col else F.col("row")[c].alias(c) for c in pages.columns])


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every stored page."""
    pages = load(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_pages(pages).select("page_id", "url", F.col("html").alias("text"),
                                       F.char_length("html").cast("long").alias("n_chars"))
