"""Main text of web pages: flat text blocks kept or dropped by a decision tree.

A page is cut into blocks of text at its block-level tags. Each block is
described by its own word count and link density, those of its neighbours, and
whether it stands inside page furniture (menus, footers, adverts, comments) or
inside an article element. A small decision tree, fitted on `LABELLED_BLOCKS`,
decides which blocks are main text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelens.llm.tables import read_table

FEATURES = ("words", "link_density", "previous_words", "previous_link_density",
            "next_words", "next_link_density", "in_furniture", "in_article")

# Hand-labelled blocks of typical pages: the features above, then 1 for main text.
LABELLED_BLOCKS = [
    # an article element: title, paragraphs of any length, a linked source
    (9, 0.0, 12, 0.0, 60, 0.0, 0, 1, 1),
    (60, 0.0, 9, 0.0, 45, 0.0, 0, 1, 1),
    (45, 0.1, 60, 0.0, 1, 0.0, 0, 1, 1),
    (1, 0.0, 45, 0.1, 80, 0.05, 0, 1, 1),
    (80, 0.05, 1, 0.0, 3, 0.0, 0, 1, 1),
    (3, 0.0, 80, 0.05, 8, 0.0, 0, 1, 1),
    (2, 0.0, 0, 0.0, 0, 0.0, 0, 1, 1),
    (5, 1.0, 30, 0.0, 25, 0.0, 0, 1, 1),
    (30, 0.3, 1, 1.0, 5, 1.0, 0, 1, 1),
    (12, 0.0, 0, 0.0, 7, 0.1, 0, 1, 1),
    # its short lines and links beside links, as in lists of sources
    (5, 0.0, 3, 1.0, 2, 1.0, 0, 1, 1),
    (7, 0.0, 4, 1.0, 0, 0.0, 0, 1, 1),
    (6, 0.0, 5, 0.0, 3, 1.0, 0, 1, 1),
    (3, 1.0, 2, 1.0, 4, 1.0, 0, 1, 1),
    (4, 1.0, 6, 0.0, 3, 1.0, 0, 1, 1),
    (12, 0.1, 2, 1.0, 5, 0.0, 0, 1, 1),
    (2, 0.0, 7, 0.8, 9, 0.7, 0, 1, 1),
    # furniture inside an article: share bars, adverts, forms, comments
    (4, 1.0, 60, 0.0, 70, 0.0, 1, 1, 0),
    (18, 0.0, 60, 0.0, 50, 0.0, 1, 1, 0),
    (35, 0.0, 40, 0.0, 0, 0.0, 1, 1, 0),
    (1, 0.0, 25, 0.0, 30, 0.0, 1, 1, 0),
    # furniture outside: menus, notices, adverts, sidebars, footers
    (1, 1.0, 0, 0.0, 1, 1.0, 1, 0, 0),
    (1, 1.0, 1, 1.0, 14, 0.0, 1, 0, 0),
    (14, 0.0, 1, 1.0, 9, 0.0, 1, 0, 0),
    (40, 0.0, 3, 1.0, 90, 0.0, 1, 0, 0),
    (12, 0.0, 8, 0.0, 0, 0.0, 1, 0, 0),
    (70, 0.02, 55, 0.0, 0, 0.0, 1, 0, 0),
    # teasers, comments and notices there read like text, short or long
    (8, 0.0, 45, 0.0, 3, 1.0, 1, 0, 0),
    (12, 0.0, 70, 0.0, 0, 0.0, 1, 0, 0),
    (5, 0.0, 30, 0.0, 6, 0.0, 1, 0, 0),
    (4, 0.0, 0, 0.0, 0, 0.0, 1, 0, 0),
    (6, 0.0, 2, 0.0, 30, 0.0, 1, 0, 0),
    (30, 0.0, 50, 0.0, 60, 0.0, 1, 0, 0),
    (45, 0.1, 20, 0.0, 70, 0.0, 1, 0, 0),
    (26, 0.0, 9, 0.0, 33, 0.1, 1, 0, 0),
    (55, 0.0, 2, 1.0, 40, 0.0, 1, 0, 0),
    # pages without an article element: long text with few links is the text
    (50, 0.0, 8, 0.0, 65, 0.0, 0, 0, 1),
    (65, 0.05, 50, 0.0, 40, 0.0, 0, 0, 1),
    (40, 0.1, 65, 0.05, 2, 1.0, 0, 0, 1),
    (120, 0.0, 1, 1.0, 4, 1.0, 0, 0, 1),
    (8, 0.0, 2, 1.0, 50, 0.0, 0, 0, 1),
    (6, 0.0, 70, 0.0, 55, 0.0, 0, 0, 1),
    (25, 0.0, 0, 0.0, 0, 0.0, 0, 0, 1),
    (45, 0.0, 1, 1.0, 2, 1.0, 0, 0, 1),
    (28, 0.05, 2, 1.0, 3, 1.0, 0, 0, 1),
    (4, 0.0, 0, 0.0, 0, 0.0, 0, 0, 1),
    (2, 1.0, 0, 0.0, 3, 1.0, 0, 0, 0),
    (3, 1.0, 2, 1.0, 8, 0.0, 0, 0, 0),
    (2, 1.0, 40, 0.1, 2, 1.0, 0, 0, 0),
    (12, 0.9, 2, 1.0, 4, 0.8, 0, 0, 0),
    (20, 0.7, 60, 0.0, 9, 1.0, 0, 0, 0),
    (4, 1.0, 120, 0.0, 5, 0.0, 0, 0, 0),
    # there, a short text is a heading or a remark beside long text, but belongs
    # to a menu, a login line or a legal notice beside links or other short texts
    (4, 0.0, 3, 1.0, 80, 0.0, 0, 0, 1),
    (9, 0.0, 45, 0.0, 2, 1.0, 0, 0, 1),
    (3, 0.0, 35, 0.0, 42, 0.1, 0, 0, 1),
    (5, 0.0, 2, 1.0, 1, 1.0, 0, 0, 0),
    (7, 0.0, 3, 1.0, 0, 0.0, 0, 0, 0),
    (4, 0.0, 6, 0.8, 9, 0.7, 0, 0, 0),
    (9, 0.0, 4, 1.0, 2, 1.0, 0, 0, 0),
    (2, 0.0, 1, 1.0, 3, 1.0, 0, 0, 0),
    (11, 0.1, 5, 1.0, 3, 1.0, 0, 0, 0),
    (6, 0.0, 0, 0.0, 2, 1.0, 0, 0, 0),
    # and links right before or after long text are still no part of it
    (1, 1.0, 54, 0.0, 2, 1.0, 0, 0, 0),
    (2, 1.0, 30, 0.0, 0, 0.0, 0, 0, 0),
    (1, 1.0, 70, 0.1, 1, 1.0, 0, 0, 0),
    (2, 1.0, 1, 1.0, 60, 0.0, 0, 0, 0),
    (3, 1.0, 48, 0.0, 52, 0.0, 0, 0, 0),
]

# Elements whose content is never text of the page.
SKIPPED = "script|style|noscript|template|iframe|svg|textarea|select|title|object|canvas"
FURNITURE_TAGS = {"nav", "header", "footer", "aside", "form", "button", "menu", "dialog"}
ARTICLE_TAGS = {"article", "main"}
# Words in class, id and role attributes that mark page furniture.
FURNITURE_WORDS = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "complementary", "contentinfo", "cookie", "cookies", "copyright", "disqus",
    "footer", "header", "masthead", "menu", "modal", "nav", "navbar", "navigation",
    "newsletter", "notice", "pagination", "popup", "promo", "related", "respond", "share",
    "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
# These also mark furniture as part of a compound name, such as site-footer or comment-list,
# unless the name only tells what a wrapper has, such as has-sidebar.
COMPOUND_WORDS = {
    "advert", "advertisement", "breadcrumb", "breadcrumbs", "comment", "comments", "cookie",
    "cookies", "footer", "masthead", "navbar", "newsletter", "sidebar",
}
DESCRIBING_WORDS = {"has", "is", "no", "not", "with", "without"}
BLOCK_TAGS = FURNITURE_TAGS | ARTICLE_TAGS | {
    "address", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt",
    "fieldset", "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "head", "hr", "html",
    "legend", "li", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th",
    "thead", "tr", "ul",
}
# An open element of these ends where the next block-level element of its kind starts.
SELF_CLOSING = {"p": BLOCK_TAGS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"},
                "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}}
VOID_TAGS = {"hr"}

MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?:{SKIPPED})\b[^<>]*/>|<(?P<skip>{SKIPPED})\b.*?(?:</(?P=skip)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)"
    r"(?P<attributes>(?:[^>\"']++|\"[^\"]*\"|'[^']*'|[\"'])*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)",
    re.S | re.I)
# Attributes one by one, so that a name within another attribute's value does not count.
ATTRIBUTE = re.compile(r"([^\s=\"'/]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"']+)))?")
UNDISPLAYED = re.compile(r"display\s*:\s*none", re.I)


def _names_furniture(name: str) -> bool:
    """Whether a single class, id or role stands for page furniture."""
    if name in FURNITURE_WORDS:
        return True
    parts = re.split("[-_]+", name)
    return parts[0] not in DESCRIBING_WORDS and not COMPOUND_WORDS.isdisjoint(parts)


def _is_furniture(tag: str, attributes: str) -> bool:
    if tag in ("html", "body"):
        return False
    if tag in FURNITURE_TAGS:
        return True
    for name, *values in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values).lower()
        if name in ("class", "id", "role") and any(map(_names_furniture, value.split())):
            return True
        if name == "hidden" or name == "aria-hidden" and value == "true" \
                or name == "style" and UNDISPLAYED.search(value):
            return True
    return False


def _wrappers(blocks: list[tuple]) -> set[int]:
    """Furniture elements around the longest article or, without articles, most of the text."""
    articles, furniture = Counter(), Counter()
    for _, words, _, inside, article in blocks:
        if article:
            articles[article] += words
        for element in inside:
            furniture[element] += words
    if articles:
        (_, around), _ = articles.most_common(1)[0]
        return set(around)
    total = sum(block[1] for block in blocks)
    return {element for element, words in furniture.items() if 2 * words > total}


def text_blocks(page: str) -> list[tuple[str, int, int, bool, bool]]:
    """Blocks of a page in order: text, words, words in links, in furniture, in an article."""
    blocks, parts, link_words, in_link = [], [], 0, False
    # tag, furniture elements around, and the outermost article with those around it
    open_tags: list[tuple[str, tuple, tuple | None]] = [("", (), None)]

    def end_block():
        nonlocal parts, link_words
        words = "".join(parts).split()
        if words:
            blocks.append((" ".join(words), len(words), link_words, *open_tags[-1][1:]))
        parts, link_words = [], 0

    def add(raw: str):
        nonlocal link_words
        text = html.unescape(raw) if "&" in raw else raw
        parts.append(text)
        if in_link:
            link_words += len(text.split())

    at = 0
    for found in MARKUP.finditer(page):
        if found.start() > at:
            add(page[at:found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if tag == "a":
            in_link = not found["end"]
        elif tag == "br":
            parts.append(" ")
        if tag not in BLOCK_TAGS:
            continue
        end_block()
        if found["end"]:
            for depth in range(len(open_tags) - 1, 0, -1):
                if open_tags[depth][0] == tag:
                    del open_tags[depth:]
                    break
        elif tag not in VOID_TAGS:
            if tag in SELF_CLOSING.get(open_tags[-1][0], ()):
                open_tags.pop()
            _, furniture, article = open_tags[-1]
            if _is_furniture(tag, found["attributes"]):
                furniture = (*furniture, at)
            if tag in ARTICLE_TAGS and not article:
                article = (at, furniture)
            open_tags.append((tag, furniture, article))
    add(page[at:])
    end_block()
    wrappers = _wrappers(blocks)
    return [(text, words, linked, not wrappers.issuperset(furniture), bool(article))
            for text, words, linked, furniture, article in blocks]


def block_features(blocks: list[tuple[str, int, int, bool, bool]]) -> np.ndarray:
    """One row of `FEATURES` per block; missing neighbours count as empty."""
    words = np.array([0, *(b[1] for b in blocks), 0], float)
    density = np.array([0, *(b[2] for b in blocks), 0], float) / np.maximum(words, 1)
    place = np.array([b[3:5] for b in blocks], float).reshape(-1, 2)
    return np.column_stack([words[1:-1], density[1:-1], words[:-2], density[:-2],
                            words[2:], density[2:], place])


def fit_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 8):
    """Binary decision tree by Gini impurity: (feature, cut, low branch, high branch) or a label."""
    share = labels.mean()
    if depth == 0 or share in (0.0, 1.0):
        return int(share >= 0.5)
    best = None
    for feature in reversed(range(rows.shape[1])):  # on a tie, the block's place decides
        values = np.unique(rows[:, feature])
        for cut in (values[:-1] + values[1:]) / 2:
            low = rows[:, feature] <= cut
            impurity = sum(part.sum() * (1 - labels[part].mean()) * labels[part].mean()
                           for part in (low, ~low))
            if best is None or impurity < best[0] - 1e-12:
                best = (impurity, feature, cut, low)
    if best is None:
        return int(share >= 0.5)
    _, feature, cut, low = best
    return (feature, cut, fit_tree(rows[low], labels[low], depth - 1),
            fit_tree(rows[~low], labels[~low], depth - 1))


def classify(tree, rows: np.ndarray) -> np.ndarray:
    """Label of each row, all rows of a branch at once."""
    if not isinstance(tree, tuple):
        return np.full(len(rows), bool(tree))
    feature, cut, low_branch, high_branch = tree
    low = rows[:, feature] <= cut
    out = np.empty(len(rows), bool)
    out[low], out[~low] = classify(low_branch, rows[low]), classify(high_branch, rows[~low])
    return out


def main_text(page: str | None, tree) -> str:
    """The main text of one page; empty for null, empty or textless pages."""
    blocks = text_blocks(page) if page else []
    if not blocks:
        return ""
    keep = classify(tree, block_features(blocks))
    return " ".join(block[0] for block, kept in zip(blocks, keep) if kept)


def extract_main_text(pages: DataFrame, html_column: str = "html",
                      text_column: str = "text") -> DataFrame:
    """Add the main text of each page as `text_column`, replacing a column of that name.

    Null and empty pages give an empty text; repeated pages give repeated rows;
    broken or unclosed markup is read up to the end of the page.
    """
    table = np.array(LABELLED_BLOCKS, float)
    tree = fit_tree(table[:, :-1], table[:, -1])

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(page, tree) for page in batch], dtype=object)

    return pages.withColumn(text_column, extract(F.col(html_column)))


def page_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every row of `pages`, with its length in characters."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
