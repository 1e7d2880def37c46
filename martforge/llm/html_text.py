"""Main text of web pages, from flat text blocks and a decision tree.

A page is read as a list of text blocks, one for each stretch between block
tags.  A block is described by its word count and link density, those of the
blocks before and after it, and by how far the names of its surroundings speak
against it.  A small decision tree, trained on the blocks of the example pages,
tells main text from the rest.

Names can mislead: one such as "privacy-law" or "has-sidebar" is about something
else than its telling word, so it leaves the matter to the counts, and elements around nearly all the text of a page say
nothing about it.  Pages may be missing or empty; their text is empty then.
"""

from __future__ import annotations

import html
import re
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from martforge.llm.batches import add_columns
from martforge.llm.html_examples import MAIN, PAGES

# Elements whose content is never text of the page.
HIDDEN = (
    "script|style|title|noscript|template|svg|iframe|object|select|textarea|button|canvas|audio|video|annotation-xml|annotation"
)
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<hidden>{HIDDEN})(?![\w-])(?P<self>[^>]*/>)?(?(self)|.*?(?:</(?P=hidden)\s*>|\Z))"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+)>"""
    r"|<[/!?a-z][^>]*>|(?P<text>[^<]+|<)",
    re.IGNORECASE | re.DOTALL,
)
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre search section summary table "
    "tbody td tfoot th thead tr ul".split()
)
# Elements that surround blocks; the others end with the block.
SURROUNDING = frozenset(
    "article aside center details dialog div dl fieldset figure footer form header main menu nav ol search section "
    "table ul".split()
)
SPACING = frozenset(("br", "hr", "wbr", "img", "input"))
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
REST_TAGS = frozenset("aside dialog footer header menu nav search".split())
MAIN_TAGS = frozenset(("article", "main"))
# Words in classes, ids and roles that name something else than the main text.
REST_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs byline comment commentlist comments "
    "complementary consent contentinfo cookie cookies copyright disclaimer discussion disqus feedback footer gdpr header "
    "login masthead menu modal nav navbar navigation newsletter notice notification overlay pagination pager popup "
    "privacy promo promotion recommended related replies reply respond search share sharing sidebar signup skip social "
    "sponsor sponsored subscribe subscription tags teaser toolbar widget".split()
)
# Words that say where or how something is shown, not what it is.
LAYOUT_WORDS = frozenset(
    "area bar block body bottom box btn col column container count float form global group heading holder inner item items "
    "left link links list main message outer page panel right row section site text title top unit wrap wrapper "
    "article articles button buttons content entry icon icons post posts story stories".split()
)
STATES = frozenset("has is no show with without".split())
MAIN_WORDS = frozenset("article content entry main post story".split())
HREF = re.compile(r"\bhref\s*=", re.IGNORECASE)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

DEPTH, LEAST_BLOCKS = 6, 2
AROUND_ALL = 0.8  # share of a page's text from which on an element around it counts as the page itself


class Block(NamedTuple):
    text: str
    words: int
    link_density: float
    against: float  # how many names around the block speak against main text, doubtful ones in part
    main: bool  # within an article or main element
    heading: bool
    form: bool


def named_as(tag: str, attributes: str, inside_main: bool) -> tuple[float, bool]:
    """How far an element's tag or names speak against main text (0 to 1), and whether they speak for it."""
    names = [
        [w.lower() for w in NAME_WORD.findall(name)]
        for value in (NAMES.findall(attributes) if attributes else ()) for name in value.strip("\"'").split()
    ]
    main = tag in MAIN_TAGS or any(MAIN_WORDS.intersection(words) for words in names)
    if tag in REST_TAGS and not (tag == "header" and inside_main):
        return 1.0, main
    # An article's own header holds its title.
    telling = REST_WORDS - {"header"} if inside_main or main else REST_WORDS
    against = 0.0
    for words in names:
        words = [w for w in words if w not in LAYOUT_WORDS]
        if telling.intersection(words):
            against = max(against, 1.0 if words[-1] in telling and words[0] not in STATES else 0.5)
    return against, main


def read_blocks(page: str) -> list[Block]:
    """The non-empty text blocks of a page, in order, with character references decoded."""
    blocks: list[Block] = []
    around: list[tuple[str, float, bool, bool]] = [("", 0.0, False, False)]  # tag, against, main, form
    parts: list[str] = []
    linked, in_link, own, heading = 0, False, 0.0, False

    def close() -> None:
        nonlocal linked, own, heading
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            _, against, main, form = around[-1]
            blocks.append(Block(text, text.count(" ") + 1, min(1.0, linked / len(text)), against + own, main, heading, form))
        parts.clear()
        linked, own, heading = 0, 0.0, False

    for m in TOKEN.finditer(page):
        if m["text"]:
            parts.append(m["text"])
            linked += in_link and len(m["text"].strip())
            continue
        tag = (m["tag"] or "").lower()
        if tag == "a":
            in_link = not m["end"] and bool(HREF.search(m["attributes"]))
        elif tag in SPACING and tag not in BLOCK_TAGS:
            parts.append(" ")
        if tag not in BLOCK_TAGS:
            continue
        close()
        if m["end"]:
            if any(t == tag for t, *_ in around):
                while around.pop()[0] != tag:
                    pass
            continue
        _, against, main, form = around[-1]
        named, opens_main = named_as(tag, m["attributes"], main)
        if tag not in SURROUNDING:
            own, heading = named, tag in HEADINGS
        elif not m["attributes"].endswith("/"):
            around.append((tag, against + named, main or opens_main, form or tag == "form"))
    close()
    return blocks


def doubts(blocks: list[Block]) -> np.ndarray:
    """How far names speak against each block, leaving out elements that surround nearly all the text of the page."""
    plain = np.array([b.words * (1 - b.link_density) for b in blocks])
    against = np.array([b.against for b in blocks])
    form = np.array([b.form for b in blocks])
    text = plain * (against < max(1.0, against.min() + 0.5))
    if text[form].sum() < AROUND_ALL * text.sum():
        against = against + form
    return np.maximum(against - (against.min() if against.min() >= 1 else 0), 0)


def features(blocks: list[Block]) -> np.ndarray:
    """A row for each block: word count and link density of it and its neighbours, then the names' hints."""
    size = np.array([(0, 0.0), *((b.words, b.link_density) for b in blocks), (0, 0.0)], float)
    hints = np.array([(b.main, b.heading) for b in blocks], float)
    return np.hstack([size[1:-1], size[:-2], size[2:], doubts(blocks)[:, None], hints])


def grow(rows: np.ndarray, main: np.ndarray, depth: int = DEPTH):
    """A decision tree: the share of main text in a leaf, or (feature, threshold, tree up to it, tree above)."""
    share = float(main.mean())
    best = (share * (1 - share) * len(main) - 1e-9, None)
    if depth and 0 < share < 1:
        for feature in range(rows.shape[1]):
            values = np.unique(rows[:, feature])
            for threshold in (values[1:] + values[:-1]) / 2:
                low = rows[:, feature] <= threshold
                if min(low.sum(), (~low).sum()) >= LEAST_BLOCKS:
                    impurity = sum(p.mean() * (1 - p.mean()) * len(p) for p in (main[low], main[~low]))
                    best = min(best, (impurity, (feature, float(threshold))), key=lambda x: x[0])
    if best[1] is None:
        return share
    low = rows[:, best[1][0]] <= best[1][1]
    return (*best[1], grow(rows[low], main[low], depth - 1), grow(rows[~low], main[~low], depth - 1))


def train_tree(pages: list[str]):
    """The tree for example pages, whose main blocks begin with the sign ``MAIN``."""
    read = [read_blocks(page) for page in pages]
    label = np.array([b.text.startswith(MAIN) for blocks in read for b in blocks])
    return grow(np.vstack([features(blocks) for blocks in read if blocks]), label)


def main_text(page: str | None, tree) -> str:
    """The main blocks of a page, one a line; empty for a page without any."""
    blocks = read_blocks(page or "")
    kept = []
    for block, row in zip(blocks, features(blocks).tolist() if blocks else []):
        node = tree
        while isinstance(node, tuple):
            node = node[2] if row[node[0]] <= node[1] else node[3]
        if node >= 0.5:
            kept.append(block.text)
    return "\n".join(kept)


def extract_text(pages: DataFrame, page: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of each page (empty for missing and empty pages)."""
    tree = train_tree(PAGES)

    def start():
        return lambda found: [[main_text(p, tree) for p in found]]

    return add_columns(pages, [page], {"text": "string"}, start)
