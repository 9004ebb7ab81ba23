"""Extract the main text of web pages from their text-to-tag ratios.

A page streams through the standard library's parser. Each block element makes a line, with
its characters outside links and the tags inside it. Ratios of the two are smoothed with a
Gaussian and parted into content and rest at a threshold. Elements whose purpose is stated
by tag, role or class (menus, adverts, comments and the like) count as having no text, but a
class or id doesn't hide the article or most of the text.

Articles that the page states, or else the element that holds most of the content lines, are
kept whole. Beside them only lines of links, the headings of such lines, and teasers of other
articles go.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
#: Elements without article text, by tag, by role, and by words in class and id.
HIDDEN = frozenset(
    "head script style noscript template svg math iframe object canvas audio video map nav footer aside form button "
    "select textarea dialog menu".split()
)
HIDDEN_ROLES = frozenset(
    "navigation banner contentinfo complementary search dialog alertdialog alert menu menubar toolbar form".split()
)
HIDDEN_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu "
    "menubar breadcrumb breadcrumbs sidebar aside footer masthead topbar toolbar cookie cookies consent gdpr notice notices "
    "popup modal overlay newsletter subscribe subscription signup login share sharing social related recommended "
    "comment comments commentlist disqus reply replies respond pagination pager widget skip".split()
)
TEASER_WORDS = frozenset("teaser teasers related recommended promo promotion sponsor sponsored ad ads advert".split())
COMMENT_WORDS = frozenset("comment comments commentlist disqus reply replies respond".split())
#: Classes such as has-sidebar, comments-open and tag-promotion tell of layout, state or topic, not of what the element is.
STATE = re.compile(r"(^|[-_])(has|no|with|without)[-_]|^(category|tag)[-_]|[-_](open|closed|enabled|disabled)$")
#: A tag that may stay open ends when one of its row begins inside the same parent.
ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
CLOSE_P = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr "
    "main menu nav ol p pre section table ul".split()
)
ARTICLE = frozenset(("article", "main"))
HEADINGS = {f"h{n}": n for n in range(1, 7)}
SPREAD = 1.0


class Lines(HTMLParser):
    """Block lines of a page: text, characters outside links, tags, and the elements around them."""

    def __init__(self, shown: frozenset[int] = frozenset()):
        """`shown` has the numbers of named elements that hide nothing."""
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool]] = []  # tag, number of the element, hidden
        self.shown = shown
        #: Elements that class or id names as hidden, the page itself first: the one around, whether of
        #: comments, characters in it but not in a further one, and those of them in an article.
        self.named: list[list[int]] = [[0, False, 0, 0]]
        self.within: list[tuple[int, bool]] = []  # for each open element: the named one around, hidden by purpose
        self.holders: set[int] = set()  # named elements right around an article
        self.articles = 0
        self.parents: list[int] = [-1]
        self.tags: list[str] = ["#page"]
        self.teasers: set[int] = set()  # articles that class or id names so
        self.lines: list[tuple[str, int, int, int]] = []
        self.text: list[str] = []
        self.plain, self.marks, self.links = 0, 0, 0

    def element(self) -> int:
        return next((n for tag, n, _ in reversed(self.open) if tag not in INLINE), 0)

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append((text, self.plain, self.marks, self.element()))
        self.text, self.plain, self.marks = [], 0, 0

    def hides(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        """Whether tag, role or attributes state a purpose other than article text."""
        if tag in HIDDEN or tag == "header" and not any(t in ARTICLE for t, _, _ in self.open):
            return True
        if tag in ARTICLE or tag in ("html", "body"):
            return False
        return any(k in ("hidden", "aria-hidden") and v != "false" or k == "role" and v in HIDDEN_ROLES for k, v in attrs)

    def enter(self, tag: str, attrs: list[tuple[str, str | None]], hidden: bool) -> bool:
        """Note an element that opens; whether its text is hidden."""
        around, purpose = self.within[-1] if self.within else (0, False)
        purpose = purpose or self.hides(tag, attrs)
        names = [x for k, v in attrs if k in ("class", "id") for x in (v or "").lower().split() if not STATE.search(x)]
        words = {w for x in names for w in re.split(r"[^a-z]+", x)}
        comments = any("comment" in x for x in names) if tag in ARTICLE else bool(COMMENT_WORDS & words)
        if tag not in ("html", "body") and (comments or tag not in ARTICLE and HIDDEN_WORDS & words):
            self.named.append([around, comments, 0, 0])
            around = len(self.named) - 1
            hidden = hidden or around not in self.shown
        if tag in ARTICLE:
            if TEASER_WORDS & words:
                self.teasers.add(len(self.parents) - 1)
            self.articles += 1
            self.holders.add(around)
        self.within.append((around, purpose))
        return hidden or purpose

    def leave(self, depth: int) -> None:
        """Close all elements from `depth` on."""
        if any(t not in INLINE for t, _, _ in self.open[depth:]):
            self.end_line()
        self.links -= sum(t == "a" for t, _, _ in self.open[depth:])
        self.articles -= sum(t in ARTICLE for t, _, _ in self.open[depth:])
        del self.open[depth:], self.within[depth:]

    def handle_starttag(self, tag, attrs):
        hidden = bool(self.open) and self.open[-1][2]
        self.marks += 1
        if tag in INLINE:
            if tag in ("br", "img"):
                self.text.append(" ")
        else:
            ends = ENDS.get(tag, set()) | ({"p"} if tag in CLOSE_P else set())
            for depth in range(len(self.open) - 1, -1, -1):
                if self.open[depth][0] in ends:
                    self.leave(depth)
                    hidden = bool(self.open) and self.open[-1][2]
                    break
                if self.open[depth][0] not in INLINE:
                    break
            self.end_line()
        if tag in VOID:
            return
        number = 0
        if tag not in INLINE:
            number = len(self.parents)
            self.parents.append(self.element())
            self.tags.append(tag)
        self.links += tag == "a"
        self.open.append((tag, number, self.enter(tag, attrs, hidden)))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        self.marks += 1
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                self.leave(depth)
                break
            if tag in INLINE and self.open[depth][0] not in INLINE:
                break

    def handle_data(self, data):
        around, purpose = self.within[-1] if self.within else (0, False)
        size = len(data.strip())
        if not purpose:
            self.named[around][2] += size
            self.named[around][3] += size if self.articles else 0
        if self.open and self.open[-1][2]:
            return
        self.text.append(data)
        if not self.links:
            self.plain += size


def wrappers(page: Lines) -> frozenset[int]:
    """Named elements around the articles or most of the text; their names must not hide it.

    Articles in a named element are teasers if others lie in fewer such elements. Comments
    count only where a page has next to nothing else.
    """
    around, comments, size, stated = (list(x) for x in zip(*page.named))
    depth = [0] * len(around)
    for n in range(1, len(around)):  # an element comes after the one around it
        comments[n] = comments[n] or comments[around[n]]
        depth[n] = depth[around[n]] + 1
    free = [n for n in range(len(around)) if not comments[n]]
    if 10 * sum(size[n] for n in free) < sum(size) and not any(stated[n] for n in free):
        free = list(range(len(around)))
    trusted = stated[0] or 2 * sum(stated[n] for n in free) >= sum(size[n] for n in free)
    held = [0] * len(around)
    for n in free:
        held[n] = (stated if trusted else size)[n]
    for n in range(len(around) - 1, 0, -1):
        held[around[n]] += held[n]
    shown = {n for n in range(1, len(around)) if 2 * held[n] > held[0]}
    holders = [n for n in page.holders if trusted and held[n]]
    for n in holders:
        if depth[n] == min(depth[h] for h in holders):
            while n:
                shown.add(n)
                n = around[n]
    return frozenset(shown)


def parsed(html: str, shown: frozenset[int] = frozenset()) -> Lines:
    page = Lines(shown)
    page.feed(html)
    page.close()
    page.end_line()
    return page


def content_lines(plain: np.ndarray, marks: np.ndarray, spread: float = SPREAD) -> np.ndarray:
    """Whether each line's smoothed text-to-tag ratio reaches the threshold.

    The threshold is half the mean ratio of the upper one of two clusters, which begin at the
    least and the largest ratio.
    """
    ratio = plain / np.maximum(1, marks)
    reach = np.arange(-3, 4)
    weight = np.exp(-(reach**2) / (2 * spread**2))
    smooth = np.convolve(np.pad(ratio, 3, mode="edge"), weight / weight.sum(), "valid")
    low, high = smooth.min(), smooth.max()
    for _ in range(20):
        upper = smooth >= (low + high) / 2
        means = smooth[~upper].mean() if (~upper).any() else low, smooth[upper].mean()
        if means == (low, high):
            break
        low, high = means
    return smooth >= high / 2


def within(page: Lines, chosen: set[int]) -> np.ndarray:
    """For each element whether it is, or lies in, one of `chosen`."""
    inside = np.zeros(len(page.parents), bool)
    inside[list(chosen)] = True
    for n in range(1, len(inside)):  # an element's number is above its parent's
        inside[n] |= inside[page.parents[n]]
    return inside


def teasers(page: Lines, size: np.ndarray) -> set[int]:
    """Articles that only point to others: named so, or headed by a link and far shorter than one that isn't."""
    articles = [n for n, tag in enumerate(page.tags) if tag == "article"]
    first: dict[int, bool] = {}  # whether an article's first heading is a link
    for _, plain, _, n in page.lines:
        if page.tags[n] in HEADINGS:
            while n > 0 and page.tags[n] != "article":
                n = page.parents[n]
            first.setdefault(n, not plain)
    full = max((size[n] for n in articles if n not in page.teasers and not first.get(n)), default=0)
    found = {n for n in articles if n in page.teasers or first.get(n) and 2 * size[n] < full}
    # On a page of nothing but teasers they are the text.
    return found if full or 2 * sum(size[n] for n in found) < size[0] else set()


def region(page: Lines, held: np.ndarray, dropped: set[int]) -> set[int]:
    """The stated articles, and if they hold less than half the content, the element that holds most of it."""
    chosen = {n for n, tag in enumerate(page.tags) if tag == "article" and n not in dropped}
    inside = within(page, chosen)
    outer = [n for n in chosen if not inside[page.parents[n]]]
    if chosen and 2 * sum(held[n] for n in outer) >= held[0]:
        return chosen
    best = max((n for n, tag in enumerate(page.tags) if tag == "main"), key=lambda n: held[n], default=0)
    if not best or 2 * held[best] < held[0]:
        best = 0
        while True:  # down while one element holds nearly all the content
            inner = [n for n in range(best + 1, len(held)) if page.parents[n] == best and held[n] > 0.9 * held[0]]
            if not inner or not held[0] or page.tags[inner[0]] in ("p", "table", "ul", "ol", "dl", "blockquote"):
                break
            best = inner[0]
    return chosen | {best}


def kept_lines(page: Lines, inside: np.ndarray, dropped: np.ndarray) -> list[str]:
    """Lines inside the region, and those beside it that aren't links or the headings of nothing but links."""
    kept = []
    under: list[bool | None] = [None] * 7  # by rank of a heading: whether lines below it are kept; None without lines
    for text, plain, _, n in reversed(page.lines):
        rank = HEADINGS.get(page.tags[n], 7)
        keep = inside[n] or 2 * plain >= len(text)
        if rank < 7 and not inside[n]:
            keep = under[rank] is not False if keep else bool(under[rank])
        keep = bool(keep and not dropped[n])
        under = [bool(u) or keep if r < rank else None for r, u in enumerate(under)]
        if keep:
            kept.append(text)
    return kept[::-1]


def main_text(html: str | None) -> str:
    """The article's blocks in page order, joined by two line feeds; empty for a null or textless page."""
    page = parsed(html or "")
    if len(page.named) > 1 and (shown := wrappers(page)):
        page = parsed(html, shown)
    lines = page.lines
    if not lines:
        return ""
    plain, marks = np.array([x[1] for x in lines]), np.array([x[2] for x in lines])
    held, size = np.zeros(len(page.parents)), np.zeros(len(page.parents))
    for total, weight in ((held, np.where(content_lines(plain, marks), plain, 0)), (size, plain)):
        np.add.at(total, [x[3] for x in lines], weight)
        for n in range(len(total) - 1, 0, -1):  # an element's number is above its parent's
            total[page.parents[n]] += total[n]
    dropped = teasers(page, size)
    return "\n\n".join(kept_lines(page, within(page, region(page, held, dropped)), within(page, dropped)))


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url and text of every row of `pages` (page_id, url, html)."""

    def extract(batches):
        for batch in batches:
            html = batch.pop("html")
            yield batch.assign(text=[main_text(x if isinstance(x, str) else None) for x in html])

    kinds = dict(pages.dtypes)
    schema = f"page_id {kinds['page_id']}, url {kinds['url']}, text string"
    return pages.select("page_id", "url", "html").mapInPandas(extract, schema)
