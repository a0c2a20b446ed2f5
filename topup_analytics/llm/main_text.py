"""Main text of web pages by text-to-tag ratio.

The standard library's parser streams a page's events. Text between block tags
forms a line; a line's ratio is its text length over the tags in it. Ratios are
smoothed along the page with a Gaussian, and neighbouring lines above a
threshold cluster into content regions. Elements that never hold an article
(menus, forms, comments and so on) are skipped; those that only have a name like
an advert or a sidebar are too, unless they hold most of the page's text. Elements that a page marks
as articles are its regions instead, unless the clusters hold a longer text outside
them: then the marks are on something else, such as teasers.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Width of the smoothing, in lines.
SIGMA = 1.5
#: Share of the page's mean ratio that a smoothed line must reach.
THRESHOLD = 0.5
#: Characters for each tag below which a line is a list of links, whatever stands beside it.
LINKS = 4

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer form h1 h2 "
    "h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that hold no text of an article.
SKIPPED = frozenset(
    "aside button canvas dialog footer form head header iframe menu nav noscript object script select style svg "
    "template textarea title".split()
)
#: Open elements that a new one ends, and those within which they may stay open.
ENDED_BY = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}


def _named(words: str) -> re.Pattern:
    return re.compile(rf"(?:^|[_-])(?:{words})(?:$|[_-]|\d)", re.IGNORECASE)


#: Words in a class, id or role of an element that hardly holds an article.
DOUBTFUL_NAMES = _named(
    "ads?|adverts?|advertisement|advertising|banner|breadcrumbs?|consent|contentinfo|cookies?|footer|header|masthead|"
    "menu|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|promoted|related|search|share|sharing|"
    "sidebar|social|sponsor|sponsored|subscribe|toolbar|widget"
)
#: Words that mark readers' comments, which may be longer than the article.
COMMENT_NAMES = _named("comments?|disqus|replies|responses")
#: Beginnings of names that tell what stands beside the text, such as ``with-sidebar``.
LAYOUT_NAMES = ("with-", "without-", "has-", "no-")
ARTICLES = frozenset(["article", "main"])


class Lines(HTMLParser):
    """The lines of a page: text, number of tags, and the number of the marked article it is in, or 0."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, bool, int]] = []
        self.names: Counter[str] = Counter()
        self.skipping = self.inside = self.articles = self.tags = 0
        # Elements with doubtful names: the one around each, and the one that the parser is in; 0 is the page.
        self.around, self.doubtful = [0], 0
        self.parts: list[tuple[int, str]] = []
        self.lines: list[tuple[list[tuple[int, str]], int, int]] = []

    def end_line(self) -> None:
        if self.parts:
            self.lines.append((self.parts, self.tags, self.articles if self.inside else 0))
        self.parts, self.tags = [], 0

    def end_element(self, tag: str) -> None:
        """End the innermost open ``tag`` and all that is open in it."""
        name = None
        while name != tag:
            name, skipped, article, self.doubtful = self.open.pop()
            self.names[name] -= 1
            self.skipping -= skipped
            self.inside -= article

    def end_before(self, tag: str) -> None:
        """End the elements that can't hold ``tag``, although the page doesn't end them."""
        if tag in BLOCKS and self.names["p"]:
            self.end_element("p")
        ended, within = ENDED_BY.get(tag, ((), ()))
        if any(self.names[name] for name in ended):
            for name, *_ in reversed(self.open):
                if name in within:
                    break
                if name in ended:
                    self.end_element(name)
                    break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
        self.end_before(tag)
        self.tags += 1
        if tag in VOID:
            if tag == "br":
                self.handle_data(" ")
            return
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).split()
        names = [name for name in names if not name.lower().startswith(LAYOUT_NAMES)]
        skipped = tag in SKIPPED and not (tag == "header" and self.inside and not self.skipping)
        if tag not in ("html", "body", *ARTICLES):
            skipped = skipped or any(map(COMMENT_NAMES.search, names))
        if tag == "article" and re.search(r"comment|reply", " ".join(names), re.IGNORECASE):
            skipped = True
        article = tag in ARTICLES and not skipped and not self.skipping
        self.open.append((tag, skipped, article, self.doubtful))
        self.names[tag] += 1
        if tag not in ("html", "body", *ARTICLES) and any(map(DOUBTFUL_NAMES.search, names)):
            self.around.append(self.doubtful)
            self.doubtful = len(self.around) - 1
        self.skipping += skipped
        self.articles += article and not self.inside
        self.inside += article

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        if self.names[tag]:
            self.end_element(tag)

    def handle_data(self, data: str) -> None:
        if not self.skipping:
            self.parts.append((self.doubtful, data))

    def kept(self) -> list[tuple[str, int, int]]:
        """The lines without the text of doubtful elements.

        Such an element stays if it holds most of the page's text, and some of the marked articles' if there are any.
        """
        size = np.zeros((len(self.around), 2), np.int64)
        for parts, _, article in self.lines:
            for element, text in parts:
                size[element] += len("".join(text.split())) * np.array([1, article > 0])
        for element in range(len(size) - 1, 0, -1):
            size[self.around[element]] += size[element]
        likely = (2 * size[:, 0] > size[0, 0]) & ((size[:, 1] > 0) | (size[0, 1] == 0))
        keep = [True]
        for element in range(1, len(size)):
            keep.append(keep[self.around[element]] and bool(likely[element]))
        joined = (
            (" ".join("".join(text for element, text in parts if keep[element]).split()), tags, article)
            for parts, tags, article in self.lines
        )
        return [line for line in joined if line[0]]


def content_lines(lines: list[tuple[str, int, int]]) -> list[str]:
    """The lines of the page's content regions, in page order."""
    if not lines:
        return []
    ratio = np.array([len(text) / max(tags, 1) for text, tags, _ in lines], float)
    reach = np.arange(-int(3 * SIGMA), int(3 * SIGMA) + 1)
    weight = np.exp(-(reach**2) / (2 * SIGMA**2))
    smooth = np.convolve(ratio, weight)[len(reach) // 2 :][: len(ratio)]
    smooth /= np.convolve(np.ones_like(ratio), weight)[len(reach) // 2 :][: len(ratio)]
    chosen = (smooth >= THRESHOLD * ratio.mean()) & (ratio >= LINKS)
    sizes = Counter()
    for (text, _, article), dense in zip(lines, chosen.tolist(), strict=True):
        sizes[article] += len(text) if article or dense else 0
    outside = sizes.pop(0, 0)
    if sizes and max(sizes.values()) >= outside:
        return [text for text, _, article in lines if article]
    return [lines[i][0] for i in np.flatnonzero(chosen)]


def main_text(html: str | None) -> str:
    """The main text of one page, its blocks joined by an empty line; empty if there is none."""
    parser = Lines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    return "\n\n".join(content_lines(parser.kept()))


def with_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of the whole ``html``, and its length ``n_chars``.

    Null and empty pages have an empty text. Repeated rows and extra columns pass
    through, but for columns named ``text`` and ``n_chars``, which are replaced.
    """

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(html) for html in batch], dtype=object)

    return pages.withColumn("text", extract("html")).withColumn("n_chars", F.length("text").cast("long"))
