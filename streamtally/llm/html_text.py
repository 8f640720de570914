"""Main text of web pages: flat text blocks classified by a small decision tree.

A page becomes a list of text blocks without nesting. What tells an article from menus, notices and
footers is how many words a block has and how many of them are links, the same of the blocks before
and behind it, and whether the closest telling element around it is one for content or for page
furniture. A decision tree learns the rules from the labelled blocks of ``labelled_pages``.

Class names are only a hint, as articles can be about search engines or social policy. They count for containers
beside the main text: those that are no article and hold no article, main part or main headline.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.labelled_pages import PAGES

#: Elements that don't end a block of text.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
#: Elements whose text no reader sees as text.
UNSEEN = frozenset("title script style noscript template svg math iframe object select button textarea".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
CONTENT, HINTED, FURNITURE = 1, -1, -2
_CONTAINERS = {"article": CONTENT, "main": CONTENT, "nav": FURNITURE, "header": FURNITURE, "footer": FURNITURE,
               "aside": FURNITURE, "form": FURNITURE, "menu": FURNITURE, "dialog": FURNITURE}
#: Words in a class, id or role that tell what a container holds.
_FURNITURE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "discussion disclaimer footer header menu modal nav navbar navigation newsletter notice notices popup promo promoted related "
    "replies reply responses search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
_CONTENT_WORDS = frozenset("main article content post story".split())
#: Elements that say where the main text is.
_LANDMARKS = frozenset(("article", "main", "h1"))
DEPTH, LEAST_BLOCKS = 6, 2


class _Blocks(HTMLParser):
    """Collects [text, words in links, kind of container, marked as main text] of each block."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int, bool]] = []
        # Element, kind of container and mark around it; first block, landmarks before it and whether its names hint at furniture.
        self.open: list[tuple[str, int, bool, int, int, bool]] = []
        self.kind, self.marked, self.unseen, self.in_link, self.landmarks = 0, False, 0, 0, 0
        self.hinted: list[tuple[int, int]] = []
        self.parts: list[str] = []
        self.link_words = 0

    def end_block(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                self.blocks.append((text, self.link_words, self.kind, self.marked))
            self.parts, self.link_words = [], 0

    def _names(self, tag: str, attrs: list[tuple[str, str | None]]) -> set[str]:
        """The words in an element's class, id and role."""
        if not attrs or tag in ("html", "body"):
            return set()
        return set(re.split(r"[\s_-]+", " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower()))

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            if tag not in INLINE:
                self.end_block()
            return
        if tag not in INLINE:
            self.end_block()
            names = self._names(tag, attrs)
            hint = bool(names & _FURNITURE_WORDS) and tag not in _LANDMARKS
            self.open.append((tag, self.kind, self.marked, len(self.blocks), self.landmarks, hint))
            kind = _CONTAINERS.get(tag, 0)
            if tag == "header" and self.kind == CONTENT or tag == "h1" and self.kind >= 0 or not kind and not hint and names & _CONTENT_WORDS:
                kind = CONTENT  # a headline of the article, not of the site, or a container named for it
            self.kind = kind or self.kind
            self.marked = any(k == "data-main" for k, _ in attrs)
            self.unseen += tag in UNSEEN
            self.landmarks += tag in _LANDMARKS or "main" in names
        elif tag == "a":
            self.in_link = 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag == "a":
            self.in_link = 0
        if tag in INLINE or tag in VOID:
            return
        self.end_block()
        at = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag), None)
        if at is not None:
            self._close(at)

    def _close(self, at: int) -> None:
        """End the open elements from ``at`` on."""
        for tag, _, _, first, landmarks, hint in self.open[at:]:
            self.unseen -= tag in UNSEEN
            if hint and landmarks == self.landmarks:
                self.hinted.append((first, len(self.blocks)))
        self.kind, self.marked = self.open[at][1:3]
        del self.open[at:]

    def finished(self) -> list[tuple[str, int, int, bool]]:
        """All blocks. On a page without landmarks, the container that has most of the text is the main one, whatever its name."""
        self.end_block()
        if self.open:
            self._close(0)
        words = [b[0].count(" ") + 1 for b in self.blocks]
        for first, end in self.hinted:
            if self.landmarks or 2 * sum(words[first:end]) <= sum(words):
                for k in range(first, end):
                    text, links, kind, marked = self.blocks[k]
                    self.blocks[k] = text, links, min(kind, HINTED), marked
        return self.blocks

    def handle_data(self, data):
        if not self.unseen:
            self.parts.append(data)
            if self.in_link:
                self.link_words += len(data.split())


def blocks_of(html: str) -> list[tuple[str, int, int, bool]]:
    """The text blocks of a page: (text, words in links, kind of container, marked as main text)."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    return parser.finished()


def measures(blocks: list[tuple[str, int, int, bool]]) -> np.ndarray:
    """Container kind, then word count and link density of each block, the one before and the one behind."""
    words = np.array([b[0].count(" ") + 1 for b in blocks], dtype=float)
    links = np.minimum(1, np.array([b[1] for b in blocks]) / words)
    around = np.pad(np.stack((words, links), axis=1), ((1, 1), (0, 0)))
    return np.column_stack(([b[2] for b in blocks], around[1:-1], around[:-2], around[2:]))


def grow_tree(x: np.ndarray, y: np.ndarray, depth: int = DEPTH) -> tuple | float:
    """A tree of (column, threshold, tree up to it, tree above it) with shares of label 1 as leaves."""
    share = float(y.mean())
    best = (len(y) * share * (1 - share) - 1e-9, None, None)
    for column in range(x.shape[1]) if depth and 0 < share < 1 else ():
        values = np.unique(x[:, column])
        for threshold in (values[1:] + values[:-1]) / 2:
            low = x[:, column] <= threshold
            if LEAST_BLOCKS <= low.sum() <= len(y) - LEAST_BLOCKS:
                mixed = sum(len(part) * part.mean() * (1 - part.mean()) for part in (y[low], y[~low]))
                best = min(best, (mixed, column, threshold), key=lambda b: b[0])
    if best[1] is None:
        return share
    low = x[:, best[1]] <= best[2]
    return best[1], float(best[2]), grow_tree(x[low], y[low], depth - 1), grow_tree(x[~low], y[~low], depth - 1)


@cache
def trained_tree() -> tuple | float:
    pages = [blocks_of(page) for page in PAGES]
    return grow_tree(np.vstack([measures(p) for p in pages]), np.array([b[3] for p in pages for b in p], dtype=float))


def main_text(html: str | None) -> str:
    """The blocks of ``html`` that the tree takes for main text, joined by newlines."""
    blocks = blocks_of(html or "")
    if not blocks:
        return ""
    kept = []
    for block, row in zip(blocks, measures(blocks).tolist(), strict=True):
        node = trained_tree()
        while isinstance(node, tuple):
            node = node[2] if row[node[0]] <= node[1] else node[3]
        if node >= 0.5:
            kept.append(block[0])
    return "\n".join(kept)


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", carry: tuple[str, ...] = ()) -> DataFrame:
    """(id, text, n_chars) and the columns named in ``carry`` for every row of ``pages``.

    Character references are decoded, white space within a block becomes one space, and blocks are
    joined by a newline. Null, empty and text-free pages give an empty text. Broken markup is read as far
    as it goes: open elements end with their parent or the page. Ids of any kind pass through, null and
    repeated ones too, one output row per page. An empty table gives an empty table. No shuffle.
    """
    lean = pages.select(F.col(id_col).alias("id"), *(F.col(c).alias(f"carried_{k}") for k, c in enumerate(carry)), F.col(html_col).alias("html"))
    kept = lean.columns[:-1]

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            texts = [main_text(h.as_py()) for h in part.column("html")]
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(texts, pa.string())], names=[*kept, "text"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in lean.schema.fields[:-1])
    found = lean.mapInArrow(run, f"{schema}, text string")
    return found.select("id", *(F.col(f"carried_{k}").alias(c) for k, c in enumerate(carry)), "text", F.char_length("text").cast("long").alias("n_chars"))
