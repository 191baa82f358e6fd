"""Main text of web pages: flat text blocks classified by a small decision tree."""

from __future__ import annotations

import csv
import functools
import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import slices

#: Comments, declarations, and tags with their attributes; a quote counts only where a value starts.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)"""
    r"""|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))*+)(?:>|\Z)""", re.S)
#: Elements whose content is no text of the page; the first ones run to the page's end if they are left open.
RAW = frozenset("script style title textarea iframe".split())
UNSEEN = RAW | frozenset("template noscript svg select object canvas math".split())
#: Elements that end an open one of the same kind, which then needs no end tag; every block also ends a paragraph.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Elements inside a line of text; every other element starts a new block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements of running text: they are beside the article only if a whole word of their class says so.
RUNNING = INLINE | HEADINGS | frozenset("p li dt dd td th tr blockquote pre figure figcaption".split())
#: Elements that hold an article, and those that stand beside it.
ARTICLE = frozenset("article main".split())
ASIDE = frozenset("nav header footer aside form menu dialog button fieldset".split())
#: The values of an element's class, id, role and label.
NAMES = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*("[^"]*+"|'[^']*+'|[^\s>]++)""", re.I)
#: Words in these that stand for elements beside the article.
ASIDE_NAMES = re.compile(
    r"""(?<![a-z])(?:ads?|adverts?|advertisements?|advertising|banner|breadcrumbs?|comments?|commentlist|complementary|consent|contentinfo|"""
    r"""cookies?|disqus|footer|gdpr|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promos?|promotion|"""
    r"""recommended|related|replies|respond|search|share|sharing|sidebar|signup|social|sponsor(?:ed)?|subscribe|teasers?|toolbar|widget)(?![a-z])""", re.I)
FEATURES = ("words", "links", "before_words", "before_links", "after_words", "after_links", "heading", "article", "aside")


def names_aside(name: str, attributes: str) -> bool:
    """Whether an element's class, id or role says that it stands beside the article."""
    for m in NAMES.finditer(attributes):
        value = m[1].strip("\"'")
        if any(map(ASIDE_NAMES.fullmatch, value.split())) or name not in RUNNING and ASIDE_NAMES.search(value):
            return True
    return False


@dataclass
class Block:
    """Text between two block boundaries, with its words in all and in links."""

    parts: list[str] = field(default_factory=list)
    heading: bool = False
    article: bool = False
    aside: bool = False
    linked: int = 0
    text: str = ""
    words: int = 0


def text_blocks(page: str) -> list[Block]:
    """The page's text blocks in order; those without text are left out."""
    found, block, stack, at = [], Block(), [], 0
    open_names, unclosed = Counter(), set()
    # of the innermost element: place of the innermost block in the stack, and whether we stand in a link, a heading, an article, beside one
    state = (-1, False, False, False, False)

    def take(stop: int) -> None:
        if stop > at:
            piece = html.unescape(page[at:stop])
            block.parts.append(piece)
            if state[1]:
                block.linked += len(piece.split())
            block.heading, block.article, block.aside = state[2:]

    def close() -> None:
        nonlocal block
        block.text = " ".join("".join(block.parts).split())
        if block.text:
            block.words = block.text.count(" ") + 1
            found.append(block)
        block = Block()

    def leave(place: int) -> None:
        nonlocal state
        state = stack[place][1]
        open_names.subtract(name for name, _ in stack[place:])
        del stack[place:]

    while m := MARKUP.search(page, at):
        take(m.start())
        at = m.end()
        name = (m[2] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            close()
        elif name == "br":
            block.parts.append(" ")
        if m[1]:
            if open_names[name] > 0:
                leave(next(i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name))
            continue
        if name in VOID or m[3].endswith("/"):
            continue
        if name in UNSEEN:
            end = None if name in unclosed else re.compile(rf"</{name}\b[^>]*+(?:>|\Z)", re.I).search(page, at)
            if end:
                at = end.end()
            elif name in RAW:
                return found
            else:
                unclosed.add(name)
            continue
        while name not in INLINE and state[0] >= 0 and (stack[state[0]][0] == "p" or stack[state[0]][0] in ENDS.get(name, ())):
            leave(state[0])
        stack.append((name, state))
        open_names[name] += 1
        inner, link, heading, article, aside = state
        beside = name in ASIDE and not (name == "header" and article) or bool(m[3]) and names_aside(name, m[3])
        if name in ARTICLE and not aside:
            article = True
        state = (inner if name in INLINE else len(stack) - 1, link or name == "a", heading or name in HEADINGS, article,
                 aside or beside and name not in ("html", "body", *ARTICLE))
    take(len(page))
    close()
    return found


def features(blocks: list[Block]) -> np.ndarray:
    """A row for each block: its own words and link density, those of its neighbours, and where it stands."""
    own = np.array([(b.words, min(1.0, b.linked / b.words)) for b in blocks]).reshape(-1, 2)
    around = np.vstack([np.zeros((1, 2)), own, np.zeros((1, 2))])
    place = np.array([(b.heading, b.article, b.aside) for b in blocks], float).reshape(-1, 3)
    if not place[:, 1].any():
        place[:, 1] = 0.5  # no element says where the article is
    return np.hstack([own, around[:-2], around[2:], place])


@dataclass
class Tree:
    """A node of a decision tree: a leaf's label, or the test ``row[column] <= cut``."""

    label: bool
    column: int = -1
    cut: float = 0.0
    low: Tree | None = None
    high: Tree | None = None

    def predict(self, rows: np.ndarray) -> np.ndarray:
        if self.column < 0:
            return np.full(len(rows), self.label)
        low = rows[:, self.column] <= self.cut
        out = np.empty(len(rows), bool)
        out[low], out[~low] = self.low.predict(rows[low]), self.high.predict(rows[~low])
        return out


def grow(rows: np.ndarray, labels: np.ndarray, depth: int = 8) -> Tree:
    """Split where the Gini impurity falls most, down to pure leaves or ``depth``."""
    share = labels.mean()
    leaf = Tree(bool(share >= 0.5))
    if depth == 0 or share in (0, 1):
        return leaf
    best = (share * (1 - share), -1, 0.0)
    for column in range(rows.shape[1]):
        values = np.unique(rows[:, column])
        for cut in (values[:-1] + values[1:]) / 2:
            low = rows[:, column] <= cut
            p, q, w = labels[low].mean(), labels[~low].mean(), low.mean()
            best = min(best, (w * p * (1 - p) + (1 - w) * q * (1 - q), column, cut))
    _, column, cut = best
    if column < 0:
        return leaf
    low = rows[:, column] <= cut
    return Tree(leaf.label, column, cut, grow(rows[low], labels[low], depth - 1), grow(rows[~low], labels[~low], depth - 1))


@functools.lru_cache(maxsize=1)
def standard_tree() -> Tree:
    """The tree trained on the labelled blocks of ``blocks.csv``."""
    with (Path(__file__).parent / "blocks.csv").open(encoding="utf-8") as f:
        table = list(csv.DictReader(f))
    rows = np.array([[float(r[c]) for c in FEATURES] for r in table])
    return grow(rows, np.array([r["text"] == "1" for r in table]))


def main_text(page: str | None, tree: Tree) -> str:
    """The blocks that ``tree`` takes for text, joined by spaces."""
    blocks = text_blocks(page or "")
    if not blocks:
        return ""
    return " ".join(b.text for b, keep in zip(blocks, tree.predict(features(blocks))) if keep)


def extract(pages: DataFrame, html_col: str = "html", text_col: str = "text", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The columns ``keep`` of each page and its main text.

    The whole page is read; markup, scripts, styles, menus, headers, footers,
    sidebars, notices, adverts, forms and reader comments are left out.  Null
    and empty pages, and pages without an article, give an empty text; repeated
    rows are extracted each.  Other columns of ``pages`` are not read.
    """
    rows = pages.select(*keep, F.col(html_col).alias("_html"))
    schema = rows.drop("_html").withColumn(text_col, F.lit("")).schema
    tree = standard_tree()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_html"):
            texts = [main_text(page, tree) for page in batch.column("_html").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], [*keep, text_col])

    return rows.mapInArrow(run, schema)
