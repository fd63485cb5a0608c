"""Main text of web pages by smoothed text-to-tag ratios.

Parser events split a page into lines, one per block element. A line's ratio is
its text length over its number of tags. Gaussian smoothing lets short lines
share in the ratio of their neighbours, and two clusters of smoothed ratios tell
content from boilerplate. The content lines then select regions: where most of
their text lies in article elements, those articles are the main text, short
lines included; otherwise it reaches from the first content line to the last, and on
to other text that shares a container with content lines, but not to mere links.

Menus, footers, forms, comments and the like are left out by their element or by
the names in their class, id and role, wherever they stand.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import map_batches

BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold main text.
SKIPPED = frozenset("""aside button canvas datalist dialog footer form head iframe menu nav noscript object
    script select style svg template textarea title""".split())
#: Words that mark boilerplate where a class, id or role consists of them.
LABELS = frozenset("""ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    consent cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice popup promo
    related replies reply share sharing sidebar social sponsored subscribe toolbar widget""".split())
#: Words that may stand beside them in such a name.
PARTS = frozenset("""area bar block box container content group inner item items links list main outer page panel
    post section site slot top bottom left right widget wrap wrapper""".split())
#: Elements closed by the next of their kind, if nothing closed them before.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Blocks that group other blocks; all others stand in the group around them.
CONTAINERS = frozenset("dialog div fieldset nav aside header footer form menu td th".split())
WORD = re.compile(r"[a-z]+")
LETTER = re.compile(r"\w")
TAG_START = re.compile(r"<[a-zA-Z/!?]")


#: What holds for text outside all elements, as kept for open ones.
OUTSIDE = ("", False, 0, (0, 0), False)


def marks_boilerplate(names: str) -> bool:
    """Whether any of the blank-separated ``names`` says so as a whole.

    ``cookie-notice`` and ``comments-list`` do; ``no-sidebar`` and ``has-comments`` tell
    of the page around the text.
    """
    return any(not LABELS.isdisjoint(words) and words <= LABELS | PARTS
               for words in (set(WORD.findall(name)) for name in names.lower().split()))


class PageLines(HTMLParser):
    """Lines of a page: [text parts, tags, number of the enclosing article or 0, skipped, groups, own text].

    The groups are the numbers of the container that the line is in and of the one
    that it is a part of: text right inside a container is a part of the next outer
    one. A line has text of its own if it is a heading or has words outside links.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int, tuple[int, int], bool]] = []  # tag, skipped, article, groups, link
        self.blocks: list[int] = []  # where block elements stand in it
        self.held: Counter[str] = Counter()  # how many of each tag it holds
        self.articles = self.containers = 0
        self.lines: list[list] = [[[], 0, 0, False, (0, 0), False]]

    def _close(self, depth: int) -> None:
        """End all open elements from ``depth`` on."""
        while len(self.open) > depth:
            self.held[self.open.pop()[0]] -= 1
        while self.blocks and self.blocks[-1] >= depth:
            self.blocks.pop()

    def _line(self) -> None:
        _, skipped, article, groups, _ = self.open[-1] if self.open else OUTSIDE
        last = self.lines[-1]
        if last[0] or last[2:4] != [article, skipped]:
            self.lines.append([[], 0, article, skipped, groups, False])
        else:
            last[4:] = groups, False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCKS:
            ended = SIBLINGS.get(tag, set()) | {"p"}
            if self.open and self.open[-1][0] not in ended and tag not in SIBLINGS:
                # Inline elements left open inside a paragraph end with it.
                if self.blocks and self.open[self.blocks[-1]][0] == "p":
                    self._close(self.blocks[-1])
            while self.open and self.open[-1][0] in ended:
                self._close(len(self.open) - 1)
        _, skipped, article, groups, link = self.open[-1] if self.open else OUTSIDE
        if tag not in VOID:
            if tag in ("article", "main") and not article and not skipped:
                self.articles += 1
                article = self.articles
            names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
            hidden = any(k == "hidden" for k, _ in attrs)
            skipped = (skipped or hidden or tag in SKIPPED or tag == "header" and not article
                       or tag not in ("html", "body", "main") and marks_boilerplate(names))
            if tag in CONTAINERS:
                self.containers += 1
                groups = self.containers, groups[0]
            elif tag in BLOCKS:
                groups = groups[0], groups[0]
            keys = {k for k, _ in attrs}
            # An anchor that only names a place in the page is no link.
            link = tag not in BLOCKS and (link or tag == "a" and ("href" in keys or keys.isdisjoint(("id", "name"))))
            if tag in BLOCKS:
                self.blocks.append(len(self.open))
            self.held[tag] += 1
            self.open.append((tag, skipped, article, groups, link))
        if tag in BLOCKS:
            self._line()
            self.lines[-1][5] = tag in HEADINGS
        elif tag == "br":
            self.lines[-1][0].append(" ")
        self.lines[-1][1] += 1

    def handle_endtag(self, tag: str) -> None:
        if self.held[tag]:
            while self.open[-1][0] != tag:
                self._close(len(self.open) - 1)
            self._close(len(self.open) - 1)
        if tag in BLOCKS:
            self._line()

    def handle_data(self, data: str) -> None:
        _, skipped, _, _, link = self.open[-1] if self.open else OUTSIDE
        if not skipped:
            line = self.lines[-1]
            line[0].append(data)
            line[5] = line[5] or not link and LETTER.search(data) is not None


def smoothed(ratios: np.ndarray, sigma: float = 1.5) -> np.ndarray:
    """Gaussian smoothing; near the ends, only the lines that exist have weight."""
    reach = int(3 * sigma)
    kernel = np.exp(-np.arange(-reach, reach + 1) ** 2 / (2 * sigma ** 2))
    total, weight = (np.convolve(x, kernel)[reach:reach + len(ratios)] for x in (ratios, np.ones(len(ratios))))
    return total / weight


def split_ratio(values: np.ndarray) -> float:
    """The value halfway between the means of two clusters; below all values if they are alike."""
    if np.ptp(values) < 1e-6:
        return values.min() - 1
    cut = values.mean()
    for _ in range(50):
        low, high = values[values <= cut], values[values > cut]
        new = (low.mean() + high.mean()) / 2
        if new == cut:
            break
        cut = new
    return cut


def main_text(html: str | None) -> str:
    """The page's main text: blocks in page order with an empty line between them."""
    html = html or ""
    last = html.rfind("<")
    if last >= 0 and TAG_START.match(html, last) and ">" not in html[last:]:
        html = html[:last]  # a tag that the end of the page cuts off
    parser = PageLines()
    parser.feed(html)
    parser.close()
    lines = [(" ".join("".join(parts).split()), tags, article, groups, own)
             for parts, tags, article, skipped, groups, own in parser.lines if not skipped]
    lines = [x for x in lines if x[0]]
    if not lines:
        return ""
    sizes = np.array([len(x[0]) for x in lines], float)
    ratios = smoothed(sizes / np.array([max(x[1], 1) for x in lines]))
    content = ratios > split_ratio(ratios)
    articles = np.array([x[2] for x in lines])
    if 2 * sizes[content & (articles > 0)].sum() >= sizes[content].sum():
        chosen = articles > 0
    else:
        groups, own = np.array([x[3] for x in lines]), np.array([x[4] for x in lines])
        inner, outer = groups[content & own].T
        beside = own & (np.isin(groups[:, 0], inner) | np.isin(groups[:, 1], outer))
        # Short lines between content lines belong to the same region.
        found, reached = np.flatnonzero(content), np.flatnonzero(content | beside)
        chosen = np.zeros(len(lines), bool)
        chosen[reached[0]:reached[-1] + 1] = own[reached[0]:reached[-1] + 1]
        chosen[found[0]:found[-1] + 1] = True
    return "\n\n".join(x[0] for x, c in zip(lines, chosen) if c)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text, n_chars of every row of ``pages`` (page_id, url, html).

    Null and empty pages, and pages without main text, have an empty text.
    Repeated rows stay, and other columns are ignored.
    """
    def run(batch: pa.RecordBatch) -> dict:
        texts = [main_text(h) for h in batch["html"].to_pylist()]
        return {"page_id": batch["page_id"], "url": batch["url"], "text": pa.array(texts, pa.string()),
                "n_chars": pa.array(map(len, texts), pa.int64())}

    return map_batches(pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                                    F.col("html").cast("string")), run,
                       "page_id long, url string, text string, n_chars long")
