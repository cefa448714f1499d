"""Main text of web pages by text density.

The page streams through the standard library's HTML parser, which cuts it
into lines at block elements and counts the tags of each.  An article or main
element is taken whole.  On pages without one, running text is told by its many
characters per tag, where menus and link lists have few: the ratios are smoothed
with a Gaussian over neighbouring lines of a region (a section, division or
table cell), and the smallest region around all lines above the threshold is
taken whole, so short lines stay with the long ones.
Menus, page headers, footers, side bars, notices, adverts, forms, scripts and
comments are left out by what their elements say they are.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import tidemark._shipping as _shipping

#: Elements that end a line.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold main text.
DROPPED = frozenset("head script style noscript template nav aside footer form button select textarea iframe object svg canvas audio video dialog menu".split())
ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar".split())
#: Words in a class or id that say the same.
LABELS = frozenset(
    "ad advert advertisement advertising banner breadcrumb comment consent cookie disqus footer gdpr masthead menu modal nav navbar navigation "
    "newsletter notice overlay pagination pager popup promo promoted related share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that may stand before and after them.  With any other word ("has-sidebar", "related-work") a name means something else.
BEFORE = frozenset("article bottom entry global guest main page post primary reader secondary site top user visitor".split())
AFTER = frozenset(
    "area article bar block body bottom box btn button center column container form group holder icon inner item left link list main message outer panel "
    "post primary right row secondary section signup slot story text title toggle top unit wrap wrapper".split()
)
REGIONS = frozenset("article main section div td body".split())
WIDTH = 1.0

#: Elements that keep what is in them from closing a paragraph or list item around them.
APART = frozenset("button caption html marquee object table td template th noscript select iframe svg canvas audio video textarea".split())
LISTS = APART | frozenset("article aside blockquote details dl fieldset figure footer form header main menu nav ol section ul".split())
CELLS = frozenset("caption td th".split())
TABLE = frozenset("table template".split())
#: Elements whose end tag may be left out: what their start tag closes, and what it does not reach beyond.
IMPLIED = {
    "p": (frozenset(["p"]), APART),
    "li": (frozenset(["li"]), LISTS),
    **dict.fromkeys(("dt", "dd"), (frozenset(["dt", "dd"]), LISTS)),
    **dict.fromkeys(("td", "th"), (CELLS, TABLE)),
    "tr": (CELLS | {"tr"}, TABLE),
    **dict.fromkeys(("thead", "tbody", "tfoot"), (CELLS | {"tr", "thead", "tbody", "tfoot"}, TABLE)),
    "option": (frozenset(["option"]), frozenset(["select", "datalist"])),
}
#: Blocks that may stand in a paragraph's place only, so they close it.
ENDS_P = BLOCKS - frozenset("body caption html legend option tbody td tfoot th thead tr".split())
IN_HEAD = frozenset("base link meta noscript script style template title".split())

#: How an element is left out: not at all, by its name (its class or id), or by its kind.
SHOWN, NAMED, KIND = range(3)


def labelled(names: str) -> bool:
    """Whether a class or id says that an element holds no main text."""
    for name in names.lower().split():
        words = [w if w in LABELS else w.removesuffix("s") for w in re.split("[_-]+", name) if w and not w.isdigit()]
        first = next((i for i, w in enumerate(words) if w in LABELS), None)
        if first is not None and BEFORE.issuperset(words[:first]) and (LABELS | AFTER).issuperset(words[first:]):
            return True
    return False


class Element(NamedTuple):
    tag: str
    left_out: int
    #: Place of the outermost element around this one that is left out.
    root: int
    region: int


class PageLines(HTMLParser):
    """Collects ``(text, tags, region)`` for every line of a page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int]] = []
        self.open: list[Element] = []
        #: Places of the open elements by tag, so no search walks through a deep page.
        self.places: dict[str, list[int]] = defaultdict(list)
        self.articles: set[int] = set()
        #: Articles inside elements that are left out by name.
        self.doubtful: set[int] = set()
        self.parents = [0]
        self.parts: list[str] = []
        self.tags = self.region = 0

    def _state(self) -> Element:
        return self.open[-1] if self.open else Element("", SHOWN, -1, 0)

    def _innermost(self, tags: Iterable[str]) -> int:
        return max((self.places[t][-1] for t in tags if self.places.get(t)), default=-1)

    def _close(self, place: int) -> None:
        for element in self.open[place:]:
            self.places[element.tag].pop()
        del self.open[place:]

    def _close_implied(self, tag: str) -> None:
        if self._state().tag == "head" and tag not in IN_HEAD:
            self._close(len(self.open) - 1)
        if tag in IMPLIED:
            closes, apart = IMPLIED[tag]
            limit = self._innermost(apart - closes)
            if found := [self.places[t][-1] for t in closes if self.places.get(t) and self.places[t][-1] > limit]:
                self._close(min(found))
        if tag in ENDS_P and tag != "p" and self.places.get("p"):
            place = self.places["p"][-1]
            # A list in a share button, say, leaves the paragraph around the button open.
            if place > self._innermost(APART) and (not self._state().left_out or place >= self._state().root):
                self._close(place)

    def end_line(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self.lines.append((text, self.tags, self.region))
        self.parts, self.tags = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._close_implied(tag)
        _, around, root, region = self._state()
        within = region in self.articles or region in self.doubtful
        left_out = around
        if around != KIND:
            named = dict(attrs)
            names = f"{named.get('class') or ''} {named.get('id') or ''}"
            if tag in DROPPED or tag == "header" and not within or (named.get("role") or "").lower() in ROLES:
                left_out = KIND
            elif tag in ("article", "main"):
                comment = tag == "article" and any(n.startswith("comment") and labelled(n) for n in names.lower().split())
                left_out = KIND if comment else SHOWN
            elif tag not in ("html", "body") and labelled(names):
                left_out = NAMED
        if tag in BLOCKS and not (around and left_out):
            self.end_line()
        if not around:
            self.tags += 1
            if tag == "br":
                self.parts.append(" ")
        if tag in VOID:
            return
        doubtful = tag == "article" and around == NAMED and not left_out and region not in self.doubtful
        if tag in REGIONS and not within or doubtful:
            self.parents.append(region)
            region = len(self.parents) - 1
            if doubtful:
                self.doubtful.add(region)
            elif tag in ("article", "main") and not left_out:
                self.articles.add(region)
        self.places[tag].append(len(self.open))
        self.open.append(Element(tag, left_out, (root if around else len(self.open)) if left_out else -1, region))

    def handle_endtag(self, tag: str) -> None:
        before = self._state().left_out
        place = self._innermost([tag])
        if tag in IMPLIED and place < self._innermost(IMPLIED[tag][1] - IMPLIED[tag][0]):
            place = -1
        if place >= 0:
            self._close(place)
        if tag in BLOCKS and not (before and self._state().left_out):
            self.end_line()
        if not before:
            self.tags += 1

    def handle_data(self, data: str) -> None:
        if self._state().tag == "head" and data.strip():
            self._close(len(self.open) - 1)
        if not self._state().left_out:
            if not self.parts:
                self.region = self._state().region
            self.parts.append(data)


def smoothed(ratios: np.ndarray, width: float = WIDTH) -> np.ndarray:
    reach = int(3 * width)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / width) ** 2)
    padded = np.pad(ratios, reach, mode="edge")
    return np.convolve(padded, kernel / kernel.sum(), mode="valid")


def article_lines(page: PageLines) -> list[str]:
    """The lines of all articles; none if the page has no article.

    An article inside an element that is named like a side bar or a list of
    related pages is a teaser, unless it is longer than all else.
    """
    sizes: dict[int, int] = defaultdict(int)
    for text, _, region in page.lines:
        sizes[region] += len(text)
    sure = {r for r in page.articles if r in sizes}
    most = sum(n for r, n in sizes.items() if (r in sure if sure else r not in page.doubtful))
    sure |= {r for r in page.doubtful if sizes.get(r, 0) > most}
    return [text for text, _, region in page.lines if region in sure]


def container(lines: list[tuple[str, int, int]], parents: list[int]) -> set[int]:
    """The smallest region around all dense lines, with the regions inside it."""
    regions = np.array([region for *_, region in lines])
    ratios = np.array([len(text) / max(1, tags) for text, tags, _ in lines])
    order = np.argsort(regions, kind="stable")
    parts = np.split(ratios[order], np.flatnonzero(np.diff(regions[order])) + 1)
    density = np.empty(len(lines))
    density[order] = np.concatenate([smoothed(part) for part in parts])
    dense = regions[density >= min(density.std(), density.max())]
    # Regions are numbered as they open, so the first and the last one span all.
    top, other = int(dense.min()), int(dense.max())
    while top != other:
        top, other = min(top, other), parents[max(top, other)]
    held = np.bincount(regions, minlength=len(parents))
    for region in range(len(parents) - 1, 0, -1):
        held[parents[region]] += held[region]
    while top and held[top] == 1:  # a paragraph's own division
        top = parents[top]
    inside = {top}
    for region in range(top + 1, len(parents)):
        if parents[region] in inside:
            inside.add(region)
    return inside


def main_text(html: str | None) -> str:
    """Main text of one page, one line per block; empty if there is none."""
    page = PageLines()
    page.feed(html or "")
    page.close()
    page.end_line()
    if found := article_lines(page):
        return "\n".join(found)
    lines = [x for x in page.lines if x[2] not in page.doubtful]
    if not lines:
        return ""
    inside = container(lines, page.parents)
    return "\n".join(text for text, _, region in lines if region in inside)


def with_main_text(pages: DataFrame, html: str = "html", out: str = "text") -> DataFrame:
    """Add the main text of every page; a null page has an empty one."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(x) for x in batch], dtype=object)

    return pages.withColumn(out, extract(F.col(html)))
