"""Extract the main text of web pages as a maximum-scoring subsequence.

A page is read as a sequence of tags and runs of words.  Words score by the
element that they stand in, tags cost something, and one linear scan finds the
contiguous part with the highest sum.  Both kinds of weights are log-odds,
learned from pages that mark their own content with ``<article>`` or ``<main>``.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import log

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.sources.tables import read_table

#: Expected number of pages that the weights are learned from.
TRAINING_PAGES = 2_000

#: Elements that hold content where a page marks it.
CONTENT = frozenset({"article", "main"})
#: Elements that never hold content of their own.
BOILERPLATE = frozenset(
    {"aside", "button", "dialog", "footer", "form", "head", "iframe", "menu", "nav", "noscript", "object", "select", "svg", "title"}
)
#: Class names and ids that mark an element as something beside the content.
BOILERPLATE_NAMES = frozenset(
    {
        "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
        "cookie", "cookies", "disqus", "footer", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup",
        "promo", "related", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget",
    }
)
#: What may stand beside such a word in a longer name, as in ``comment-list``; ``share-price`` is no mark.
LAYOUT_NAMES = frozenset(
    "area bar block bottom box container content form global group header inner item left links list main outer page "
    "panel primary reader right row secondary section site slot top unit user wrap wrapper".split()
)
#: Elements that do not end a block of text.
INLINE = frozenset(
    {
        "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
        "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
    }
)
#: Elements without an end or around the whole page; they are not followed as surroundings.
_UNFOLLOWED = frozenset({"area", "base", "body", "br", "col", "embed", "hr", "html", "img", "input", "link", "meta", "param", "source", "track", "wbr"})
#: Elements that often stay open: they are followed only where their names mark them, or within one that is.
_LOOSE = INLINE | {"dd", "dt", "h1", "h2", "h3", "h4", "h5", "h6", "li", "option", "p", "tbody", "td", "tfoot", "th", "thead", "tr"}
_CELLS = frozenset({"td", "th"})
_ROWS = _CELLS | {"tr"}
#: The loose elements that the start of another one ends; a paragraph ends with any that is not inline.
_ENDS = {
    "li": frozenset({"li"}), "dt": frozenset({"dt", "dd"}), "dd": frozenset({"dt", "dd"}), "option": frozenset({"option"}),
    "td": _CELLS, "th": _CELLS, "tr": _ROWS, "tbody": _ROWS, "thead": _ROWS, "tfoot": _ROWS,
}

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|textarea)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)(?:>|\Z)|<(/?)([a-z][^\s/>]*)([^>]*)(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)


@dataclass(slots=True, eq=False)
class Element:
    """An open element: its name with its marks, and what the elements around it say.

    ``marked``: the page marks what stands here as its content.  ``beside``: what stands
    here is no content, by the names of the elements alone."""

    name: str
    outer: Element | None = None
    marked: bool = False
    beside: bool = False
    weight: float | None = None


PAGE = Element("")


@dataclass(slots=True)
class Piece:
    """A tag or a run of text, with the innermost element around it."""

    tag: str = ""
    text: str = ""
    around: Element = PAGE


@dataclass
class Weights:
    """Log-odds of being content, for a word in an element and for a tag."""

    words: dict[str, float] = field(default_factory=dict)
    tags: dict[str, float] = field(default_factory=dict)

    def of_word(self, around: Element) -> float:
        """Decided by a mark around it, else by the innermost element with a known weight.
        What stands beside the content never joins it.  Within marked content it costs
        nothing, however long it is, so that the text before and after it stays together."""
        if around.marked:
            return 0.0 if around.beside else 1.0
        if around.beside:
            return -0.1
        passed = []
        while around.outer is not None and around.weight is None:
            passed.append(around)
            if around.name in self.words:
                around.weight = self.words[around.name]
                break
            around = around.outer
        weight = 1.0 if around.weight is None else around.weight
        for element in passed:
            element.weight = weight
        return weight

    def of_tag(self, tag: str, around: Element) -> float:
        return 0.0 if around.marked else self.tags.get(tag, -0.5)


def marks_boilerplate(name: str) -> bool:
    """Whether a class name or id stands for something beside the content."""
    words = set(re.split(r"[-_]+", name))
    return bool(words & BOILERPLATE_NAMES) and words <= BOILERPLATE_NAMES | LAYOUT_NAMES


class _Surroundings:
    """The open elements while a page is read."""

    def __init__(self) -> None:
        self.open: list[tuple[str, Element]] = []
        self._count: Counter = Counter()

    @property
    def innermost(self) -> Element:
        return self.open[-1][1] if self.open else PAGE

    def _cut(self, at: int) -> None:
        for name, _ in self.open[at:]:
            self._count[name] -= 1
        del self.open[at:]

    def start(self, name: str, attributes: str) -> None:
        ended = frozenset() if name in INLINE else _ENDS.get(name, frozenset()) | {"p"}
        if any(self._count[e] for e in ended):
            at, last = len(self.open), None
            while at and self.open[at - 1][0] in _LOOSE:
                at -= 1
                if self.open[at][0] in ended:
                    last = at
            if last is not None:
                self._cut(last)
        if name in _UNFOLLOWED:
            return
        marks = {m for names in _NAMES.findall(attributes) for m in "".join(names).lower().split()} if attributes else set()
        named = any(map(marks_boilerplate, marks))
        if name in _LOOSE and not named and not self._count[name]:
            return
        outer = self.innermost
        content = name in CONTENT and not named
        marked = content or outer.marked
        beside = not content and (outer.beside or named or name in BOILERPLATE or (name == "header" and not marked))
        self.open.append((name, Element(".".join([name, *sorted(marks)]), outer, marked, beside)))
        self._count[name] += 1

    def end(self, name: str) -> None:
        if self._count[name]:
            self._cut(next(k for k in reversed(range(len(self.open))) if self.open[k][0] == name))


def parse(page: str) -> Iterator[Piece]:
    """The page's tags and runs of text in order; comments, scripts and styles are left out."""
    around = _Surroundings()
    at = 0
    for found in _TAG.finditer(page):
        if found.start() > at:
            yield Piece(text=html.unescape(page[at : found.start()]), around=around.innermost)
        at = found.end()
        name = (found[3] or found[6] or "").lower()
        if not name:
            continue
        yield Piece(tag=name, around=around.innermost)
        if found[2] or found[5]:
            around.end(name)
        elif not found[0].endswith("/>") or name in _LOOSE:
            around.start(name, found[4] or found[7] or "")
    if at < len(page):
        yield Piece(text=html.unescape(page[at:]), around=around.innermost)


def main_text(page: str, weights: Weights) -> str:
    """The content region's text: white space in a block is one space, and so is the end of a block."""
    pieces = list(parse(page))
    scores = [weights.of_tag(p.tag, p.around) if p.tag else len(p.text.split()) * weights.of_word(p.around) for p in pieces]
    best, region, total, start = 0.0, (0, 0), 0.0, 0
    for k, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, k
        total += score
        if total > best:
            best, region = total, (start, k + 1)
    read = []
    for piece in pieces[slice(*region)]:
        if piece.tag:
            read.append("" if piece.tag in INLINE else " ")
        elif not piece.around.beside:
            read.append(piece.text)
    return " ".join("".join(read).split())


def count_labelled(page: str) -> Counter:
    """How many words each element holds, and how often each tag occurs, inside
    and outside of the content that the page marks; nothing if it marks none.  What
    stands beside the content does not count: a list is no menu because menus are lists."""
    counts: Counter = Counter()
    marked = False
    for piece in parse(page):
        inside = piece.around.marked
        marked |= inside
        if piece.around.beside:
            continue
        if piece.tag:
            counts["tag", piece.tag, inside] += 1
        elif piece.around.outer is not None:
            counts["word", piece.around.name, inside] += len(piece.text.split())
    return counts if marked else Counter()


def learn_weights(pages: DataFrame, key: str = "page_id", page: str = "html") -> Weights:
    """Weights from about TRAINING_PAGES whole pages, which a hash of ``key`` picks."""
    n = pages.count()
    sample = pages.filter(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int((1 << 30) * min(1.0, TRAINING_PAGES / max(n, 1))))

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            total: Counter = Counter()
            for text in frame.page:
                total.update(count_labelled(text))
            yield pd.DataFrame([(*k, n) for k, n in total.items()], columns=["kind", "name", "inside", "n"])

    rows = sample.select(F.coalesce(page, F.lit("")).alias("page"))
    rows = rows.mapInPandas(counted, "kind string, name string, inside boolean, n long").groupBy("kind", "name")
    inside = F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0))
    weights = Weights()
    for kind, name, own, everything in rows.agg(inside, F.sum("n")).collect():  # bounded by the sample
        odds = log((own + 1) / (everything - own + 1))
        if kind == "word":
            weights.words[name] = min(max(odds, -1.0), 1.0)
        else:
            weights.tags[name] = min(max(odds - 1.0, -1.0), -0.1)
    return weights


def extract_pages(pages: DataFrame, weights: Weights, keep: list[str], page: str = "html") -> DataFrame:
    """Columns ``keep`` of every row and the main ``text`` of the whole page.

    Null and empty pages, and those without content, have an empty text.  Tags
    that never close or are cut off at the end are read as a browser would."""
    shipped = pages.sparkSession.sparkContext.broadcast(weights)

    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(p, shipped.value) if p else "" for p in batch], dtype=object)

    return pages.select(*keep, F.pandas_udf(extracted, "string")(F.col(page)).alias("text"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = read_table(spark, source_dir, "pages")
    texts = extract_pages(pages, learn_weights(pages), ["page_id", "url"])
    return texts.withColumn("n_chars", F.length("text").cast("long"))
