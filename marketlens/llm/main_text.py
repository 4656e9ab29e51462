"""The main text of web pages, found by a decision tree over flat text blocks.

A page is cut into text blocks at its block elements.  Each block is described by its number of
words and its link density, by those of the block before and after it, and by what the enclosing
elements say (an ``article``, or a ``nav`` or a ``div`` with class ``comments``).  A small decision
tree, trained on the labelled blocks below, tells main text from menus, notices and adverts.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Labelled blocks of made-up pages, one page a line, in page order: ``+`` main text or ``-`` other; ``a`` in an
#: article, ``o`` in a menu, advert, form or comment, ``u`` neither; words/words in links; ``h`` for a heading.
LABELLED = """
-o6/6 -o8/0 +a9/0h +a60/2 +a45/0 +a3/0 +a80/5 -o7/0
-o5/5 -o12/1 +a4/0h +a1/0 -o9/1
-o12/12 +a7/0h +a2/0 +a150/12 +a20/20 +a1/0 +a33/0 -o40/0 -o30/2 -o6/4
-o3/3 +a5/0h +a12/0 +a4/0h +a70/1 +a6/6 +a90/4 -a5/5 -a7/7 -a6/6 -a8/8 -o11/3
-o4/4 +a11/0h +a1/1 +a55/3 +a2/0 -a4/4 -a4/4 -a9/9 -o25/0 -o60/1
-o8/8 -o90/0 -o120/2 +a8/0h +a40/0 -o70/0 -o35/0
-o9/9 +a6/0h +a3/0 +a2/0 +a1/0 +a4/0 -o8/2
-u2/2 -u2/2 -u3/3 +u8/0h +u65/3 +u48/0 +u110/6 -u3/3 -u2/2 -u9/1
-u1/1 -u1/1 +u6/0h +u30/0 +u12/0 +u75/2 +u5/0h +u52/4 -u2/0 -u6/6 -u7/7
-u4/3 -u7/7 +u9/0h +u24/1 +u38/2 +u16/0 +u29/0 -u5/5 -u8/8 -u12/10 -u8/2
-u3/3 -u5/5 -u6/6 -u4/4 -u10/9 -u5/0 -u3/3
-o4/4 +u7/0h +u44/0 +u9/0 +u85/3 +u26/26 +u61/2 -o3/0 -o45/0 -o22/1
-o5/5 +u10/0h +u130/9 +u14/0 +u41/1 -u4/0h -u8/8 -u9/9 -u7/7 -o14/2
-u2/2 -u3/3 -u3/0 +u5/0h +u33/1 +u57/2 +u7/0 +u46/0 -u3/0h -u5/5 -u6/6 -u10/0
-o2/2 -o2/2 -o60/0 -u6/3 +u7/0h +u95/1 +u88/7 -u2/1 -o7/7
-u6/6 +u4/0h +u21/0 +u19/1 +u36/0 +u8/0 +u50/0 -u4/4 -u11/2
-u1/1 -u1/1 +u6/0h +u60/0 +u30/0 +u40/2 -u2/2 -u4/0
-u2/2 -u2/2 +u9/0h +u18/0 +u25/1 +u7/0 +u90/4 -u1/1 -u3/3 -u6/0
-u5/5 +u7/0h +u41/0 +u5/0h +u62/3 +u28/0 -u3/3 -u2/2 -u5/0
-u1/1 -u1/1 -u1/1 +u4/0h +u12/1 +u40/0 +u40/0 -u2/2 -u4/0
-u2/2 -u3/3 +u6/0h +u14/2 +u55/3 +u11/1 +u70/0 -u2/2 -u6/1
-o5/5 +a5/0h +a12/1 +a9/2 +a40/0 +a15/3 +a8/1 +a22/6 -o6/1
+a4/0
+a6/0h
+a2/0h +a3/0
+a10/2 +a7/1 +a5/1 +a14/4
-o3/3 +a8/0h +a11/2 +a6/1 +a13/1 +a10/3 +a16/5 -a5/5 -a6/6 -o9/1
-o20/1 -o35/3 +a3/0h +a9/1 +a5/2 +a12/4 +a7/0 -a3/3 -o50/4 -o15/0
-o10/0
-o7/7 -o80/2
"""
FEATURES = ["place", "words", "link_density", "words_before", "link_density_before", "words_after", "link_density_after", "heading"]

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Elements whose content is no text of the page; the first group holds no markup either.
RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())
SILENT = frozenset("audio button canvas datalist math noscript object select svg template video".split())
#: Elements that stay open until their end tag, or that of an element around them, as they may hold blocks.
HOLDERS = frozenset("article aside blockquote center details dialog div dl fieldset figure footer form header main menu nav ol section "
                    "span table td tr ul".split()) | SILENT
OUTSIDE = frozenset("aside dialog footer form menu nav".split())
#: Words in a class, id or role that tell menus, notices, adverts, forms and comments, or the article itself.
OUTSIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies copyright "
    "disqus dialog footer legal login masthead menu modal nav navbar navigation newsletter notice notices overlay pager pagination popup "
    "promo promotion recommended related replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe "
    "subscription toolbar widget".split())
ARTICLE_NAMES = frozenset("article content entry main post story".split())

TAG = re.compile(
    r"<!--.*?(?:--!?>|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^\"'>]++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)(?:>|\Z)", re.S)
NAMED = re.compile(r"(?:^|[\s\"'])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none", re.I)
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def place_of(tag: str, attributes: str, around: int) -> int:
    """Where an element puts its text: 1 in an article, -1 outside, 0 not known."""
    names = {p.lower() for found in NAMED.findall(attributes) for p in NAME_PARTS.findall("".join(found))} if attributes else ()
    if HIDDEN.search(attributes) or OUTSIDE_NAMES.intersection(names) or tag in OUTSIDE:
        return -1
    if tag == "main":
        return 1
    if tag == "article" or ARTICLE_NAMES.intersection(names):
        return around if around == -1 else 1
    if tag == "header" or "header" in names:
        return around or -1
    return around


def text_blocks(page: str) -> list[tuple[str, int, int, int, bool]]:
    """Text, place, words, words in links and whether it is a heading, for each text block in page order."""
    found: list[tuple[str, int, int, int, bool]] = []
    parts: list[str] = []
    links: list[str] = []
    opened: list[tuple[str, int, bool]] = []  # holder, place, silent
    place, own, silent, linked, heading, at = 0, None, False, False, False, 0

    def close_block():
        words = html.unescape("".join(parts)).split()
        if words:
            where = place if own is None else own
            in_links = len(html.unescape(" ".join(links)).split())
            found.append((" ".join(words), where, len(words), min(in_links, len(words)), heading))
        parts.clear()
        links.clear()

    while at < len(page):
        tag = TAG.search(page, at)
        text = page[at:tag.start() if tag else len(page)]
        if text and not silent:
            parts.append(text)
            if linked:
                links.append(text)
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        ends = bool(tag[1])
        if name in BLOCKS:
            close_block()
            own, heading = None, not ends and len(name) == 2 and name[0] == "h" and name[1] in "123456"
            if not ends and name not in HOLDERS and name not in ("body", "html"):
                own = place_of(name, tag[3], place)
        elif name == "br" and not silent:
            parts.append(" ")
        elif name == "a":
            linked = not ends
        if name in RAW and not ends:
            end = re.compile(rf"</{name}(?=[\s/>])", re.I).search(page, at)
            at = end.start() if end else len(page)
        elif name in HOLDERS and not ends and not tag[3].endswith("/"):
            opened.append((name, place, silent))
            # Some systems wrap whole pages in a form; one that spans half of the page says nothing about its text.
            wraps = name == "form" and 2 * (page.find("</form", at) % (len(page) + 1) - at) > len(page)
            place, silent = place if wraps else place_of(name, tag[3], place), silent or name in SILENT
        elif name in HOLDERS and ends:
            depth = next((k for k in range(len(opened) - 1, -1, -1) if opened[k][0] == name), None)
            if depth is not None:
                _, place, silent = opened[depth]
                del opened[depth:]
    close_block()
    return found


def block_features(places, words, linked, headings) -> np.ndarray:
    """One row of FEATURES for each block of a page; before the first and after the last block lie blocks without words."""
    words, density = np.asarray(words, float), np.asarray(linked, float) / np.maximum(words, 1)
    near = np.pad(np.stack([words, density]), ((0, 0), (1, 1)))
    return np.column_stack([places, words, density, *near[:, :-2], *near[:, 2:], headings])


def labelled_blocks(table: str = LABELLED) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of a table written like LABELLED."""
    rows, labels = [], []
    for page in table.split("\n"):
        blocks = re.findall(r"([+-])([aou])(\d+)/(\d+)(h?)", page)
        if blocks:
            sign, place, words, linked, heading = zip(*blocks)
            rows.append(block_features(["uao".index(p) if p != "o" else -1 for p in place], [int(w) for w in words],
                                       [int(k) for k in linked], [bool(h) for h in heading]))
            labels.append(np.array(sign) == "+")
    return np.concatenate(rows), np.concatenate(labels)


def grow_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 6, fewest: int = 2):
    """A tree of (feature, threshold, tree up to it, tree beyond it) whose leaves are the share of positive labels."""
    share = float(labels.mean())
    if depth == 0 or share in (0.0, 1.0):
        return share
    best = None
    for f in range(rows.shape[1]):
        order = np.argsort(rows[:, f], kind="stable")
        value, positive = rows[order, f], np.cumsum(labels[order])
        left = np.arange(1, len(order))
        cut = (value[1:] > value[:-1]) & (left >= fewest) & (len(order) - left >= fewest)
        if cut.any():
            right, a, b = len(order) - left, positive[:-1], positive[-1] - positive[:-1]
            impurity = np.where(cut, a * (left - a) / left + b * (right - b) / right, np.inf)
            k = int(impurity.argmin())
            if best is None or impurity[k] < best[0]:
                best = impurity[k], f, (value[k] + value[k + 1]) / 2
    if best is None:
        return share
    _, feature, threshold = best
    low = rows[:, feature] <= threshold
    return (feature, threshold, grow_tree(rows[low], labels[low], depth - 1, fewest),
            grow_tree(rows[~low], labels[~low], depth - 1, fewest))


def share_of(tree, row) -> float:
    """The leaf that a row of features falls into."""
    while isinstance(tree, tuple):
        feature, threshold, low, high = tree
        tree = low if row[feature] <= threshold else high
    return tree


@lru_cache(maxsize=1)
def default_tree():
    """The tree that the labelled blocks give."""
    return grow_tree(*labelled_blocks())


def extract(page: str | None, tree) -> str:
    """Main text of one page: its chosen blocks in page order, one a line."""
    blocks = text_blocks(page or "")
    if not blocks:
        return ""
    texts, *described = zip(*blocks)
    return "\n".join(t for t, row in zip(texts, block_features(*described)) if share_of(tree, row) >= 0.5)


def main_text(page: str | Column, tree=None) -> Column:
    """The main text of the web page in a string column, for use in ``select`` or ``withColumn``.

    White space within a block counts as one space, character references are decoded, and blocks are
    joined by a newline.  Null and empty pages and pages without main text give an empty text.  Pages are read
    whole, also if they break off.  ``tree`` comes from ``grow_tree``, to use other labelled blocks.
    """
    tree = tree or default_tree()

    @F.pandas_udf("string")
    def read(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for some in pages:
            yield pd.Series([extract(p, tree) for p in some], dtype=object)

    return read(F.col(page) if isinstance(page, str) else page)
