"""Main text of web pages, by scoring the containers of their text.

Each block of text gives points for its length and commas, less its share of
link text, to the elements around it: all to the parent, less to those further
up.  The container with most points is the article; neighbours with text of
their own are parts of it.  Menus, footers, adverts and the like are left out first,
unless what looks like one holds the page's text.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set("""
    address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hr html li main nav ol option p pre section summary table tbody td tfoot th thead title tr ul
""".split())
#: Elements that are never part of an article's text.
LEFT_OUT = set("""
    aside audio button canvas dialog fieldset footer form head header iframe input label math menu nav noscript object
    script select style svg template textarea title video
""".split())
#: Words in an element's class, id or role that mark it as no part of the article.
LEFT_OUT_NAMES = set("""
    ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent contentinfo
    cookie cookies disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice notices outbrain
    popup promo promotion related replies search share sharing sidebar signup skip social sponsor sponsored subscribe
    taboola toolbar widget
""".split())
#: Elements that a new one of the same set closes.
CLOSES = {
    **{t: {"p"} for t in BLOCKS - {"br", "html", "body", "caption", "td", "th", "tr", "tbody", "thead", "tfoot", "option"}},
    "li": {"p", "li"}, "dt": {"p", "dt", "dd"}, "dd": {"p", "dt", "dd"}, "option": {"option"},
    "tr": {"p", "td", "th", "tr"}, "td": {"p", "td", "th"}, "th": {"p", "td", "th"},
}
#: An element of these keeps what lies outside it open.
FENCES = {"table", "ul", "ol", "dl", "div", "section", "article", "body", "html", "blockquote", "main", "select"}
ARTICLES = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

_NAME = re.compile(r"[a-z]+", re.I)
_SENTENCE = re.compile(r"""[.!?…]["'”’»)]*(?:\s|$)|[。！？]""")
_CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")


def _is_left_out(tag: str, attributes: list[tuple[str, str | None]]) -> bool:
    if tag in LEFT_OUT:
        return True
    if tag in ("html", "body", "main"):
        return False
    for name, value in attributes:
        # An article's class often lists what its page has ("has-sidebar"), so only whole names count.
        if tag == "article" and name in ("class", "id", "role"):
            if value and not LEFT_OUT_NAMES.isdisjoint(value.lower().split()):
                return True
            continue
        if name in ("class", "id", "role") and value and not LEFT_OUT_NAMES.isdisjoint(_NAME.findall(_CAMEL.sub(" ", value).lower())):
            return True
        if name == "hidden" or name == "aria-hidden" and value == "true":
            return True
    return False


class _Page(HTMLParser):
    """Elements (parent, tag, class) and the text blocks inside them, in page order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.tag, self.look, self.out = [-1], ["html"], [""], [False]
        #: Blocks that only their name, or being a form, marks as no part of the article.
        self.doubtful: set[int] = set()
        self.open = [0]
        self.blocks: list[tuple[int, str, int]] = []
        self.text: list[str] = []
        self.links, self.linked = 0, 0
        self.feed(html)
        self.close()
        self._end_block()
        self._settle_doubts()

    def _settle_doubts(self) -> None:
        """Leave doubtful elements out, but for those with nearly all the text that is left, largest first."""
        within: list[list[int]] = []
        for i in range(len(self.tag)):
            above = within[self.parent[i]] if i else []
            within.append([*above, i] if i in self.doubtful else above)
        while self.doubtful:
            kept, held, linked, said = 0, dict.fromkeys(self.doubtful, 0), dict.fromkeys(self.doubtful, 0), dict.fromkeys(self.doubtful, 0)
            for at, text, links in self.blocks:
                doubts = [i for i in within[at] if i in self.doubtful]
                kept += 0 if doubts else len(text)
                for i in doubts[:1]:
                    held[i] += len(text)
                    linked[i] += links
                    said[i] += bool(_SENTENCE.search(text))
            # A wrapper may have the article in another wrapper; notices and menus say little or are links.
            largest = max(held, key=lambda i: (held[i], -i))
            if held[largest] <= 4 * kept or linked[largest] > held[largest] / 2 or said[largest] < 3:
                break
            self.doubtful.discard(largest)
        self.blocks = [b for b in self.blocks if self.doubtful.isdisjoint(within[b[0]])]

    def _end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((self.open[-1], text, min(self.linked, len(text))))
        self.text, self.linked = [], 0

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            for i in range(len(self.open) - 1, 0, -1):
                name = self.tag[self.open[i]]
                if name in CLOSES.get(tag, ()):
                    self._close(i)
                elif name in FENCES:
                    break
            self._end_block()
        if tag in VOID:
            return
        at = self.open[-1]
        self.parent.append(at)
        self.tag.append(tag)
        self.look.append(dict(attrs).get("class") or "")
        left_out = _is_left_out(tag, attrs)
        if left_out and (tag == "form" or tag in BLOCKS - LEFT_OUT) and not any(name == "hidden" or name == "aria-hidden" for name, _ in attrs):
            self.doubtful.add(len(self.tag) - 1)
            left_out = False
        self.out.append(self.out[at] or left_out)
        self.open.append(len(self.tag) - 1)
        self.links += tag == "a"

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, 0, -1):
            if self.tag[self.open[i]] == tag:
                self._close(i)
                return

    def _close(self, i: int) -> None:
        if any(self.tag[k] in BLOCKS for k in self.open[i:]):
            self._end_block()
        self.links -= sum(self.tag[k] == "a" for k in self.open[i:])
        del self.open[i:]

    def handle_data(self, data):
        if not self.out[self.open[-1]]:
            self.text.append(data)
            if self.links > 0:
                self.linked += len(data.strip())


def _with_neighbours(page: _Page, best: int, letters: list[int], linked: list[int]) -> set[int]:
    """``best`` and the elements beside it that are text of the article too.

    A neighbour counts by its own text: few links, and a paragraph or at least
    one sentence.  A heading belongs to what follows it, and an <article> is a
    text of its own.
    """
    own_texts = set()
    for i, tag in enumerate(page.tag):
        while tag in ARTICLES and i >= 0:
            own_texts.add(i)
            i = page.parent[i]
    said: dict[int, list[str]] = {}
    beside = [i for i in range(len(page.tag)) if page.parent[i] == page.parent[best] and page.tag[i] in BLOCKS and letters[i]]
    top = dict.fromkeys(beside)
    for at, text, _ in page.blocks:
        while at >= 0 and at not in top:
            at = page.parent[at]
        said.setdefault(at, []).append(text)
    kept, follows = {best}, False
    for i in reversed(beside):
        if i != best and page.tag[i] in HEADINGS:
            good = follows
        else:
            good = i == best or i not in own_texts and linked[i] <= letters[i] / 4 and (page.tag[i] == "p" or any(map(_SENTENCE.search, said.get(i, ()))))
        if good:
            kept.add(i)
        follows = good
    return kept


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, joined by one space.

    White space inside a block becomes one space and character references are
    decoded.  A null or empty page, or one without an article, gives "".
    """
    page = _Page(html or "")
    n = len(page.tag)
    points, letters, linked = [0.0] * n, [0] * n, [0] * n
    for at, text, links in page.blocks:
        if page.tag[at] in BLOCKS - FENCES and at:
            letters[at] += len(text)
            linked[at] += links
        worth = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - links / len(text))
        if page.tag[at] in BLOCKS - FENCES and at:
            at = page.parent[at]
        share = 1.0
        while at >= 0:
            points[at] += worth * share
            letters[at] += len(text)
            linked[at] += links
            share /= 2
            at = page.parent[at]
    for i in range(n):
        points[i] *= 1 - linked[i] / max(1, letters[i])
    if not any(letters):
        return ""
    best = max(range(n), key=lambda i: (points[i], -i))
    # A part of an <article> stands for the whole.
    article = best
    while article >= 0 and page.tag[article] not in ARTICLES:
        article = page.parent[article]
    if article >= 0:
        best = article
        kept = {i for i in range(n) if page.parent[i] == page.parent[best] and (page.tag[i], page.look[i]) == (page.tag[best], page.look[best]) and points[i] > 0}
        # A headline and lead may stand right before the article.
        for i in reversed([i for i in range(best) if page.parent[i] == page.parent[best] and page.tag[i] in BLOCKS and letters[i]]):
            if page.tag[i] not in HEADINGS | {"p"} or linked[i] > letters[i] / 4:
                break
            kept.add(i)
    else:
        while page.parent[best] >= 0 and letters[page.parent[best]] == letters[best]:
            best = page.parent[best]
        kept = _with_neighbours(page, best, letters, linked)
    inside = [False] * n
    for i in range(n):
        inside[i] = i in kept or page.parent[i] >= 0 and inside[page.parent[i]]
    around = -1 if article >= 0 else page.parent[best]
    loose = lambda at, text, links: at == around and links <= len(text) / 4 and _SENTENCE.search(text)
    return " ".join(text for at, text, links in page.blocks if inside[at] or loose(at, text, links))


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with ``text`` in place of the HTML.

    Null, empty and broken pages give the text that can be read, "" if none;
    repeated rows stay; an empty table gives an empty result; a column named
    ``text`` is replaced.
    """

    @F.pandas_udf("string")
    def extract(rows: pd.Series) -> pd.Series:
        return pd.Series([main_text(h) for h in rows], dtype=object)

    return pages.select(*[F.col(f"`{c}`") for c in pages.columns if c not in (html, "text")], extract(F.col(f"`{html}`")).alias("text"))
