"""Main-text extraction with a tree-structured graphical model over the page's elements.

Every block element of a page is a node that is either content or not. Its tag, class
names, text length and share of links say how likely each is by itself; potentials
between parent and child say how likely they are together. Messages passed up to the
root and back down (sum-product) give each node's exact marginal probability of being
content. The weights are fitted to labelled pages by gradient ascent on the likelihood,
for which the same message passing gives the expected counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from crowdpulse.llm.labelled_pages import labelled_pages
from crowdpulse.session import ship_package

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td "
    "tfoot th thead tr ul".split()
)
SKIPPED = frozenset("audio button canvas datalist iframe noscript object script select style svg template textarea title video".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An opening tag ends open elements of these kinds, up to the nearest element of the scope.
HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
CLOSES = {
    "li": ({"li", "p"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd", "p"}, {"dl"}), "dd": ({"dt", "dd", "p"}, {"dl"}),
    "tr": ({"tr", "td", "th", "p"}, {"table"}), "td": ({"td", "th", "p"}, {"table", "tr"}), "th": ({"td", "th", "p"}, {"table", "tr"}),
}
CLOSES_PARAGRAPH = ({"p"}, {"td", "th", "caption", "table", "button"})
NAMES = {
    "advert": "ad ads advert adverts advertisement sponsor sponsored promo promotion banner",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager",
    "foot": "footer copyright colophon",
    "side": "sidebar side widget related recommended trending popular complementary",
    "comment": "comment comments reply replies respond disqus discussion",
    "notice": "cookie cookies consent notice alert popup modal gdpr dialog",
    "social": "share social newsletter subscribe signup login search",
    "head": "header masthead top",
    "main": "content article post entry story main text body",
}
KIND = {word: kind for kind, words in NAMES.items() for word in words.split()}
TAGS = "nav header footer aside form article main section div p li ul ol td table pre blockquote heading other".split()
FEATURES = [f"tag {t}" for t in TAGS] + [f"name {n}" for n in NAMES] + [
    "empty", "up to 40 characters", "up to 200 characters", "longer", "mostly links", "some links", "ends a sentence", "copyright sign", "always",
]
COLUMN = {name: i for i, name in enumerate(FEATURES)}


class Page(HTMLParser):
    """The block elements of a page in document order, and its text as blocks that belong to them.

    ``parent``, ``features`` and ``label`` have one entry for each element; ``blocks`` has
    ``(element, text, characters inside links)``. Labels are read from ``data-main`` if the page
    is ``labelled``; any other page may use that attribute as it likes.
    """

    def __init__(self, html: str, labelled: bool = False):
        super().__init__(convert_charrefs=True)
        self.parent, self.traits, self.label = [-1], [("other", set())], [0]
        self.blocks: list[tuple[int, str, int]] = []
        self.open: list[tuple[str, int]] = [("", 0)]  # open tags with the element that their text belongs to
        self.labelled = labelled
        self.skipping: str | None = None
        self.skipped: list[str] = []  # open tags inside the element that is skipped
        self.in_head = False
        self.links = self.linked = 0
        self.pieces: list[str] = []
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        if self.pieces:
            text = " ".join("".join(self.pieces).split())
            if text:
                self.blocks.append((self.open[-1][1], text, self.linked))
            self.pieces.clear()
        self.linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.in_head and tag == "body":
            self.skipping = None  # nothing opened in the head reaches into the body
        if self.skipping:
            if tag not in VOID:
                self.skipped.append(tag)
            return
        if tag == "head":  # what it may hold has no text or is skipped by itself; anything else ends it, with or without an end tag
            self.in_head = len(self.open) <= 2
            return
        if tag in SKIPPED:
            self.skipping, self.skipped = tag, []
            return
        self.in_head &= tag in VOID
        if tag == "br" or tag == "img":
            self.pieces.append(" ")
            return
        if tag == "a":
            self.links += 1
        if tag not in BLOCKS:
            if tag not in VOID:
                self.open.append((tag, self.open[-1][1]))
            return
        self.end_block()
        ends, scope = CLOSES.get(tag, CLOSES_PARAGRAPH)
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] in scope:
                break
            if self.open[i][0] in ends:
                self.pop_to(i)
        if tag == "hr":
            return
        attributes = dict(attrs)
        names = " ".join(filter(None, (attributes.get("class"), attributes.get("id"), attributes.get("role"))))
        words = re.sub(r"(?<=[a-z])(?=[A-Z])|[^a-zA-Z]+", " ", names).lower().split()
        inherited = self.label[self.open[-1][1]]
        self.parent.append(self.open[-1][1])
        self.traits.append(("heading" if tag in HEADINGS else tag if tag in TAGS else "other", {KIND[w] for w in words if w in KIND}))
        self.label.append(int(attributes.get("data-main") or inherited) if self.labelled else 0)
        self.open.append((tag, len(self.parent) - 1))

    def pop_to(self, i: int) -> None:
        self.links -= sum(tag == "a" for tag, _ in self.open[i:])
        del self.open[i:]

    def handle_endtag(self, tag: str) -> None:
        if self.in_head and tag == "head":
            self.in_head, self.skipping = False, None
            return
        if self.skipping:
            if tag in self.skipped:
                while self.skipped.pop() != tag:
                    pass
                return
            if tag != self.skipping and all(tag != outer for outer, _ in self.open):
                return
            unclosed, self.skipping = tag != self.skipping, None
            if not unclosed:
                return  # otherwise an element around it ends here, and it with that
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                if tag in BLOCKS:
                    self.end_block()
                self.pop_to(i)
                return

    def handle_data(self, data: str) -> None:
        if not self.skipping:
            self.pieces.append(data)
            if self.links > 0:
                self.linked += len(data)

    def active(self) -> list[list[int]]:
        """Numbers of the features that each element has."""
        chars, linked = [0] * len(self.parent), [0] * len(self.parent)
        last: dict[int, str] = {}
        for node, text, links in self.blocks:
            chars[node] += len(text)
            linked[node] += links
            last[node] = text
        found = []
        for i, (tag, kinds) in enumerate(self.traits):
            n = chars[i]
            on = [COLUMN[f"tag {tag}"], COLUMN["always"], *(COLUMN[f"name {k}"] for k in kinds)]
            on.append(COLUMN["empty" if not n else "up to 40 characters" if n <= 40 else "up to 200 characters" if n <= 200 else "longer"])
            if linked[i]:
                on.append(COLUMN["mostly links" if 2 * linked[i] > n else "some links"])
            if n:
                if last[i][-1] in ".!?…。":
                    on.append(COLUMN["ends a sentence"])
                if "©" in last[i]:
                    on.append(COLUMN["copyright sign"])
            found.append(on)
        return found


def marginals(parent: list[int], odds: list[float], pair: np.ndarray) -> tuple[list[float], np.ndarray]:
    """Each node's probability of being content, and expected counts of (parent, child) states.

    ``odds`` are content to other for each node by itself; ``pair`` holds the potentials of
    parent state (row) and child state (column). Parents come before their children.
    """
    (p00, p01), (p10, p11) = pair.tolist()
    n = len(parent)
    up0, up1 = [1.0] * n, list(odds)  # evidence from a node and all below it
    to0, to1 = [1.0] * n, [1.0] * n
    for i in range(n - 1, 0, -1):
        a, b = up0[i], up1[i]
        scale = a + b
        a, b = a / scale, b / scale
        up0[i], up1[i] = a, b
        to0[i], to1[i] = p00 * a + p01 * b, p10 * a + p11 * b
        up = parent[i]
        a, b = up0[up] * to0[i], up1[up] * to1[i]
        up0[up], up1[up] = a / (a + b), b / (a + b)
    content, counts = [0.0] * n, np.zeros((2, 2))
    content[0] = up1[0] / (up0[0] + up1[0])
    c00 = c01 = c10 = c11 = 0.0
    for i in range(1, n):
        above = content[parent[i]]
        from0, from1 = (1 - above) / to0[i], above / to1[i]  # the parent without what this node told it
        j00, j01 = from0 * p00 * up0[i], from0 * p01 * up1[i]
        j10, j11 = from1 * p10 * up0[i], from1 * p11 * up1[i]
        content[i] = j01 + j11
        c00, c01, c10, c11 = c00 + j00, c01 + j01, c10 + j10, c11 + j11
    counts[:] = (c00, c01), (c10, c11)
    return content, counts


class Model:
    """Feature weights and parent-child potentials."""

    def __init__(self) -> None:
        self.weights = np.zeros(len(FEATURES))
        self.pair = np.zeros((2, 2))

    def content(self, page: Page) -> tuple[list[float], np.ndarray]:
        weights = self.weights.tolist()
        odds = np.exp(np.clip([sum([weights[k] for k in on]) for on in page.active()], -30, 30)).tolist()
        return marginals(page.parent, odds, np.exp(self.pair))

    def fit(self, pages: Iterable[str], steps: int = 300, rate: float = 1.0, decay: float = 0.0002) -> Model:
        """Raise the likelihood of the labels by gradient ascent with a step size for each weight."""
        trees = [Page(html, labelled=True) for html in pages]
        size = sum(len(t.parent) for t in trees)
        rows = [np.concatenate([np.full(len(on), i) for i, on in enumerate(t.active())]) for t in trees]
        cols = [np.concatenate(t.active()).astype(int) for t in trees]
        seen = np.zeros((2, 2))
        for t in trees:
            np.add.at(seen, ([t.label[p] for p in t.parent[1:]], t.label[1:]), 1)
        squares = np.full(len(FEATURES) + 4, 1e-6)
        for _ in range(steps):
            slope, expected = np.zeros(len(FEATURES)), np.zeros((2, 2))
            for t, i, k in zip(trees, rows, cols, strict=True):
                content, counts = self.content(t)
                np.add.at(slope, k, (np.array(t.label) - content)[i])
                expected += counts
            whole = np.concatenate([slope, (seen - expected).ravel()]) / size
            whole -= decay * np.concatenate([self.weights, self.pair.ravel()])
            squares += whole**2
            move = rate * whole / np.sqrt(squares)
            self.weights += move[:-4]
            self.pair += move[-4:].reshape(2, 2)
        return self

    def extract(self, html: str | None) -> str:
        """Text blocks of content elements in page order, joined by blank lines."""
        page = Page(html or "")
        content, _ = self.content(page)
        return "\n\n".join(text for node, text, _ in page.blocks if content[node] > 0.5)


def extract_main_text(pages: DataFrame, model: Model | None = None, html_col: str = "html", out_col: str = "text") -> DataFrame:
    """``pages`` without ``html_col`` and with the main text as ``out_col``, which replaces a column of that name.

    By default the model is fitted to the shipped labelled layouts. A null or empty page,
    or one without main text, gives an empty text. All other columns stay as they are;
    repeated rows give repeated results.
    """
    ship_package(pages.sparkSession)
    model = model or Model().fit(labelled_pages())
    kept = [c for c in pages.columns if c not in (html_col, out_col)]
    schema = pages.select(*(f"`{c}`" for c in kept)).schema.add(out_col, "string")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([model.extract(h.as_py()) for h in batch[html_col]], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), texts], names=[*kept, out_col])

    return pages.mapInArrow(work, schema)
