"""The main text of web pages by the ratios of their tag paths.

A page is cut into blocks of text, each at a path of tags from the root.  All blocks at one
path are judged together: by the text and punctuation they hold on average, less what is
link text.  The two ratios are smoothed over the page's order and fused, and paths above a
share of the best one hold the content.  Their neighbours in the same element,
such as headings and short lines, belong to it.

Elements that never hold a page's own text are left out from the start: what is not shown,
navigation, footers, sidebars, forms, and those named as an advert, notice or comment.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField, StructType

SHARE = 0.1  # of the best path's score that makes a path content
FAVOURED = 8.0  # how much more a path inside an article or main element counts
PUNCTUATION = re.compile(r"[.,;:!?、。，！？،।]")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
HIDDEN = frozenset("script style template noscript title object svg math canvas audio video iframe select datalist".split())
ASIDE = frozenset("nav footer aside menu dialog".split())
FRAME = frozenset("header form".split())  # may also stand around an article, or head one
OWN_TEXT = frozenset("article main".split())
# Elements that end when another one of their group starts beside them, and what keeps them apart.
ENDED_BY = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
    "option": ({"option"}, {"select"}),
}
# Words in an element's class, id or role that tell what it is for.
COMMENT_WORDS = frozenset("comment comments disqus replies respond".split())
OTHER_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner menu nav navbar navigation breadcrumb breadcrumbs"
    " sidebar complementary footer contentinfo header masthead cookie cookies consent notice alert popup modal newsletter"
    " subscribe signup share sharing social related recommended widget toolbar search".split()
)


class _Element:
    """An open element.  ``left_out`` is 0 for text that counts, 1 for what an article inside
    may undo, and 2 for what nothing undoes."""

    __slots__ = ("tag", "path", "number", "left_out", "favoured")

    def __init__(self, tag: str, path: str, number: int, left_out: int, favoured: bool) -> None:
        self.tag, self.path, self.number, self.left_out, self.favoured = tag, path, number, left_out, favoured


def _purpose(tag: str, attributes: list[tuple[str, str | None]], inside: bool) -> int:
    """Whether an element is left out (see ``_Element``); ``inside`` an article, headers stay."""
    if tag in HIDDEN or tag in ASIDE:
        return 2
    words: set[str] = set()
    for name, value in attributes:
        if name == "hidden" or (name == "aria-hidden" and value == "true"):
            return 2
        if name in ("class", "id", "role") and value:
            words.update(re.split(r"[^a-z0-9]+", value.lower()))
    if words & COMMENT_WORDS and tag not in ("html", "body", "main"):
        return 2
    if tag in OWN_TEXT or tag in ("html", "body"):
        return 0
    if inside:
        return int(tag == "form" or bool(words & OTHER_WORDS - {"header", "banner"}))
    return int(tag in FRAME or bool(words & OTHER_WORDS))


class _Blocks(HTMLParser):
    """Collects a page's blocks: text, link text length, path, and the elements around each."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [_Element("", "", 0, 0, False)]
        self.elements = 0
        self.links = 0
        self.pieces: list[str] = []
        self.linked = 0
        self.blocks: list[tuple[str, int, str, tuple[int, ...], bool]] = []

    def end_block(self) -> None:
        if not self.pieces:
            return
        text = " ".join("".join(self.pieces).split())
        top = self.open[-1]
        if text and not top.left_out:
            around = tuple(e.number for e in self.open if e.tag not in ("", "html", "body"))
            self.blocks.append((text, min(self.linked, len(text)), top.path, around, top.favoured))
        self.pieces, self.linked = [], 0

    def close_from(self, place: int) -> None:
        self.end_block()
        del self.open[place:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            self.links += tag == "a"
            if tag == "br":
                self.pieces.append(" ")
            return
        self.end_block()
        if self.open[-1].tag == "p":
            self.open.pop()
        ended, kept_by = ENDED_BY.get(tag, ((), ()))
        for place in range(len(self.open) - 1, 0, -1):
            if self.open[place].tag in kept_by or not ended:
                break
            if self.open[place].tag in ended:
                del self.open[place:]
                break
        if tag in VOID:
            return
        above = self.open[-1]
        own = _purpose(tag, attrs, above.favoured)
        starts_own = tag in OWN_TEXT and not own
        left_out = max(own, above.left_out if above.left_out == 2 or not starts_own else 0)
        self.elements += 1
        self.open.append(_Element(tag, f"{above.path}/{tag}", self.elements, left_out, above.favoured or starts_own))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.links -= tag == "a" and self.links > 0
            return
        for place in range(len(self.open) - 1, 0, -1):
            if self.open[place].tag == tag:
                self.close_from(place)
                self.links = 0
                return

    def handle_data(self, data: str) -> None:
        if not self.open[-1].left_out:
            self.pieces.append(data)
            self.linked += len(data) if self.links else 0


def _smooth(values: np.ndarray) -> np.ndarray:
    """Each value with some of its neighbours in page order, as a bell curve weighs them."""
    weights = np.exp(-0.5 * np.arange(-2, 3) ** 2)
    inside = np.convolve(np.ones(len(values)), weights)[2:-2]
    return np.convolve(values, weights)[2:-2] / inside


def main_text(html: str) -> str:
    """The main text of one page, a line for each block."""
    page = _Blocks()
    page.feed(html)
    page.close()
    page.end_block()
    blocks = page.blocks
    if not blocks:
        return ""
    totals: dict[tuple[str, bool], list[float]] = defaultdict(lambda: [0.0, 0.0, 0.0])
    for text, linked, path, _, favoured in blocks:
        total = totals[path, favoured]
        total[0] += 1
        total[1] += len(text) - linked
        total[2] += len(PUNCTUATION.findall(text)) * (len(text) - linked) / len(text)
    ratios = np.array([totals[path, favoured] for _, _, path, _, favoured in blocks])
    length, marks = ratios[:, 1] / ratios[:, 0], ratios[:, 2] / ratios[:, 0]
    score = np.sqrt(length * _smooth(length)) * (1 + _smooth(marks))
    score *= np.where([b[4] for b in blocks], FAVOURED, 1.0)
    best: dict[tuple[str, bool], float] = defaultdict(float)
    for (_, _, path, _, favoured), value in zip(blocks, score):
        best[path, favoured] = max(value, best[path, favoured])
    least = SHARE * max(best.values())
    chosen = [best[path, favoured] >= least for _, _, path, _, favoured in blocks]
    # The element that holds a chosen block holds its neighbours too.
    holders = {b[3][-2] if len(b[3]) > 1 else 0 for b, c in zip(blocks, chosen) if c}
    beside = lambda around: (len(around) < 2 and 0 in holders) or not holders.isdisjoint(around)
    return "\n".join(b[0] for b, c in zip(blocks, chosen) if c or beside(b[3]))


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Adds ``text``, the main text of the page in column ``html``, and ``n_chars``, its length
    in code points, in place of that column.

    Character references are decoded, white space within a block becomes one space, and
    blocks are joined by line feeds.  A page that is null, empty or without text of its own
    gives an empty text.  Other columns are kept, but for those named ``text`` or ``n_chars``.
    """
    others = [f for f in pages.schema.fields if f.name not in (html, "text", "n_chars")]
    schema = StructType([*others, StructField("text", StringType()), StructField("n_chars", LongType())])
    names = [f.name for f in others]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "") for page in batch.column(html)]
            columns = [batch.column(n) for n in names] + [pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*names, "text", "n_chars"])

    return pages.select(*names, html).mapInArrow(extract, schema)
