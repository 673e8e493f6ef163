"""The main text of web pages by the distribution of text over their lines.

Markup is stripped so that every block element leaves one line.  A line counts
with the length of its text outside links.  Menus, page headers and footers,
sidebars, notices, adverts, forms, scripts and reader comments leave empty
lines.  The text lengths of ``WINDOW`` lines in a row are then summed: the main
text starts where the sums surge to ``SURGE`` characters and ends where they
dive below that again, and everything between the two points is kept.  Pages
that mark their article say more than lengths do: there each line of the
article counts as a surge, however short, and text beside the article counts
as empty.

White space inside a block becomes one space, blocks are joined by one line
feed.  Null and empty pages, and pages without main text, give an empty text.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Lines summed at once, and the sum from which they are main text.
WINDOW, SURGE = 3, 80

#: Elements that end a line where they begin and end.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "frameset h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre search section summary table tbody "
    "td tfoot th thead title tr ul".split()
)
#: Elements whose end tags are rarely left out, so that what they hold can be told.
HOLDERS = frozenset(
    "a article aside audio blockquote button canvas details dialog div dl fieldset figure footer form header iframe main menu nav "
    "noscript object ol script section select span style svg table template textarea title ul video".split()
)
#: Elements that never hold main text.
FURNITURE = frozenset("aside audio button canvas dialog footer iframe menu nav noscript object script select style svg template textarea title video".split())
#: Words that name such parts in classes, ids and roles.
NAMES = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies copyright disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices pagination popup "
    "promo promoted promotion related replies respond search share sharing sidebar signup skip social sponsor sponsored subscribe "
    "teaser toolbar widget widgets".split()
)
#: Names of page headers, which inside an article hold its title.
HEADERS = frozenset(["header", "banner", "masthead"])
#: Class names that only tell what else the page has, such as ``with-sidebar``.
ABOUT = re.compile(r"^(?:has|with|without|no|hide|show)[-_]")
NAME_PARTS = re.compile(r"[a-z]+|[A-Z]+(?![a-z])|[A-Z][a-z]*")

#: What a line belongs to; of the last three, the highest that a page has is its main text.
NOTHING, FORM, BESIDE, MAIN, ARTICLE = range(5)


class PageLines(HTMLParser):
    """Collects the lines of a page as (text, characters outside links, part)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int]] = []
        self.pieces: list[str] = []
        self.linked = 0
        self.part = BESIDE
        self.open: list[tuple[str, int]] = []
        self.counts: Counter[str] = Counter()

    def end_line(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text or self.part <= FORM:
            shown = self.part > FORM
            self.lines.append((text if shown else "", max(len(text) - self.linked, 0) if shown else 0, self.part))
        self.pieces, self.linked = [], 0

    def part_of(self, tag: str, attrs: list[tuple[str, str | None]]) -> int:
        """The part that an element's content belongs to."""
        if self.part == NOTHING or tag in FURNITURE:
            return NOTHING
        given = dict(attrs)
        names = {
            part.lower()
            for key in ("class", "id", "role")
            for name in (given.get(key) or "").split()
            if not ABOUT.match(name)
            for part in NAME_PARTS.findall(name)
        }
        if tag == "header":
            names.add(tag)
        if names & (NAMES - HEADERS) or (self.part < MAIN and names & HEADERS) or "hidden" in given:
            return NOTHING
        if tag == "article":
            return ARTICLE
        if tag == "main" or "main" in (given.get("role") or "").split():
            return max(MAIN, self.part)
        return FORM if tag == "form" else self.part

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
        elif tag == "br":
            self.pieces.append(" ")
        if tag in HOLDERS:
            part = self.part_of(tag, attrs)
            if part != self.part and tag not in BLOCKS:
                self.pieces.append(" ")
            self.open.append((tag, self.part))
            self.counts[tag] += 1
            self.part = part

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in ("svg", "canvas"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        while self.counts[tag]:
            name, self.part = self.open.pop()
            self.counts[name] -= 1
            if name == tag:
                break

    def handle_data(self, data: str) -> None:
        if self.part > FORM:
            self.pieces.append(data)
            if self.counts["a"]:
                self.linked += len(data.strip())


def main_text(html: str | None) -> str:
    """The main text of one page."""
    page = PageLines()
    page.feed(html or "")
    page.close()
    page.end_line()
    best = max((part for text, _, part in page.lines if text), default=NOTHING)
    if best == NOTHING:
        return ""
    texts = [text if part == best else "" for text, _, part in page.lines]
    sizes = [0 if not text else size if best == BESIDE else max(size, SURGE) for text, (_, size, _) in zip(texts, page.lines, strict=True)]
    return "\n".join(text for text, kept in zip(texts, between_surge_and_dive(sizes), strict=True) if kept and text)


def between_surge_and_dive(sizes: list[int]) -> list[bool]:
    """Which lines stand in a window of at least ``SURGE`` characters, or the fullest one if none has as many.

    Lines without text of their own do not begin or end such a stretch.
    """
    sums = [sum(sizes[i : i + WINDOW]) for i in range(len(sizes))]
    least = max(1, min(SURGE, max(sums, default=0)))
    kept = [False] * len(sizes)
    i = 0
    while i < len(sizes):
        if sums[i] < least:
            i += 1
            continue
        surge = i
        while i < len(sizes) and sums[i] >= least:
            i += 1
        dive = min(i - 1 + WINDOW, len(sizes))
        while not sizes[surge]:
            surge += 1
        while not sizes[dive - 1]:
            dive -= 1
        kept[surge:dive] = [True] * (dive - surge)
    return kept


@F.pandas_udf(StringType())
def main_text_of(pages: pd.Series) -> pd.Series:
    """The main text of every page of a column of HTML."""
    return pages.map(main_text)
