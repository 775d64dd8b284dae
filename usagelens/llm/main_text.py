"""Main text of web pages by line-block distribution.

Markup is stripped so that each block element leaves one line.  Elements that
never hold the article (menus, forms, scripts, adverts, reader comments and so
on) leave an empty line.  Text lengths are summed over sliding windows of
lines.  Where the sum surges a dense region begins, where it dives to nothing
it ends.  The text of all dense regions is kept, since adverts and lists of
links may part an article.
"""

from __future__ import annotations

import functools
import html
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Lines in a window, and the window length of text at which the article is taken to begin
#: on a page without an <article> or <main> element.
WINDOW_LINES = 3
SURGE_CHARS = 80

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)|</?[a-zA-Z][^>]*(?:>|\Z)",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"([^\s=>\"'/]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)
#: A slash that closes an element at once; one at the end of an unquoted value is part of it.
_CLOSED = re.compile(r"(?:^|[\s\"'])/$")
_NAMES = {"class", "id", "role", "itemprop", "aria-label"}

_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_BLOCKS = set(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody tfoot thead "
    "tr ul".split()
)
_DROPPED = set(
    "nav footer aside form button select textarea input head title noscript template svg iframe object canvas dialog "
    "menu audio video map fieldset".split()
)
#: Words in class, id and role names of elements that hold no article text.
_DROPPED_NAMES = set(
    "ad ads advert advertisement advertising adsbygoogle sponsor sponsored promo promotion banner cookie cookies "
    "consent gdpr notice popup modal overlay newsletter subscribe signup nav navbar navigation menu breadcrumb "
    "breadcrumbs sidebar sidenav widget related recommended recommendations share sharing social comment comments "
    "disqus respond reply replies footer masthead toolbar pagination pager login search contentinfo complementary "
    "dialog alert alertdialog disclaimer skip".split()
)
#: Names that say header: dropped outside an article, but an article's own header holds its title.
_HEADER_NAMES = {"header", "topbar"}
_ARTICLE_NAMES = {"articlebody", "main"}
#: Words that may stand beside these in one name, as in "comments-area". Others change what it says, as in "no-sidebar".
_BESIDE_NAMES = set(
    "area article articles bar block body bottom box button buttons container content desktop email entry form global "
    "google inner item items left link links list main mobile page post posts primary right secondary section site slot "
    "social stories text title top unit wrap wrapper".split()
)
_KNOWN_NAMES = _DROPPED_NAMES | _HEADER_NAMES | _BESIDE_NAMES
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_COMMENT_NAMES = {"comment", "comments", "disqus", "respond"}


@functools.lru_cache(maxsize=10_000)
def _words(name: str) -> frozenset[str]:
    """The words of a name, or none if one of them isn't known."""
    words = frozenset(w for w in re.split(r"[^a-z0-9]+", name) if w and not w.isdigit())
    return words if words <= _KNOWN_NAMES else frozenset()


def _kind(tag: str, attributes: str, in_article: bool, around_article: bool) -> str:
    """"drop", "article" or "" for an element; articles and what is around them are not dropped by name."""
    if tag in _DROPPED or (tag == "header" and not in_article):
        return "drop"
    if attributes:
        names = set()
        found = [(name.lower(), "".join(values).lower()) for name, *values in _ATTRIBUTE.findall(attributes)]
        if any(name == "hidden" or (name == "aria-hidden" and value == "true") or (name == "style" and _NOT_SHOWN.search(value)) for name, value in found):
            return "drop"
        for name, value in found:
            if name not in _NAMES:
                continue
            if name in ("role", "itemprop") and value in _ARTICLE_NAMES:
                return "article"
            if name == "class":
                names.update(*map(_words, value.split()))
            elif tag == "section":  # its id often repeats its heading
                names.update(_words(value) & _COMMENT_NAMES if name in ("id", "aria-label") else _words(value))
            elif tag not in _HEADINGS:
                names.update(_words(value))
        if not around_article and tag not in ("html", "body", "main", "article") and (
            names & _DROPPED_NAMES or (not in_article and names & _HEADER_NAMES)
        ):
            return "drop"
    return "article" if tag in ("article", "main") else ""


def _whole_articles(lines: list[tuple[str, int, int]], outer: list[int]) -> list[tuple[str, int, int]]:
    """``lines`` with an inner article counted as part of the one around it, unless that holds several.

    ``outer`` has the number of the article around each article, or 0.
    """
    filled = {article for line, _, article in lines if line}
    for article in range(len(outer) - 1, 0, -1):
        if article in filled:
            filled.add(outer[article])
    inner = Counter(outer[article] for article in filled)
    whole = [0]
    for article in range(1, len(outer)):
        around = outer[article]
        whole.append(whole[around] if around and inner[around] == 1 else article)
    return [(line, linked, whole[article]) for line, linked, article in lines]


def page_lines(page: str, around: set[int]) -> list[tuple[str, int, int]]:
    """(text, characters inside links, number of the enclosing article or 0) of each line of a page.

    Elements that start at a place in ``around`` are not dropped by name.  The
    places of dropped elements that turn out to hold an article are added to it.
    """
    lines: list[tuple[str, int, int]] = []
    stack: list[tuple[str, str, int, int]] = []  # tag, kind, article number, place
    text: list[str] = []
    outer = [0]  # by article number, the article around it
    linked = in_link = dropping = article = at = 0

    def end_line() -> None:
        nonlocal linked
        line = " ".join(html.unescape("".join(text)).split())
        if line:
            lines.append((line, min(linked, len(line)), article))
        text.clear()
        linked = 0

    def close(depth: int) -> None:
        nonlocal dropping, article
        while len(stack) > depth:
            _, kind, before, _ = stack.pop()
            if kind == "drop":
                dropping -= 1
                if not dropping:
                    lines.append(("", 0, article))
            article = before

    for m in _TAG.finditer(page):
        if not dropping and m.start() > at:
            piece = page[at:m.start()]
            text.append(piece)
            linked += len(piece) * (in_link > 0)
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag in _BLOCKS and not dropping:
            end_line()
        elif tag in ("br", "td", "th") and not dropping:
            text.append(" ")
        if tag == "a" and not dropping:
            in_link = 0 if m[2] else 1
        if m[2]:
            depth = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == tag), None)
            if depth is not None:
                close(depth)
            continue
        if tag in _BLOCKS and stack and stack[-1][0] in ("p", "head"):  # they end here if nothing closed them
            close(len(stack) - 1)
        if tag in _VOID or _CLOSED.search(m[4]):
            continue
        if dropping and (tag in ("article", "main") or "articlebody" in m[4].lower()):
            for *_, place in reversed(stack):
                if place in around:
                    break
                around.add(place)
        kind = "" if dropping else _kind(tag, m[4], article > 0, m.start() in around)
        if kind == "drop":
            dropping += 1
            in_link = 0
        if kind or dropping or tag in _BLOCKS:
            stack.append((tag, kind, article, m.start()))
        if kind == "article" and (tag == "article" or not article):
            outer.append(article)
            article = len(outer) - 1
    if not dropping:
        text.append(page[at:])
        end_line()
    return _whole_articles(lines, outer)


def main_text(page: str | None) -> str:
    """The article of a page: its blocks in page order, joined by an empty line.

    A null page, or one without such text, gives an empty text.  Where a page
    marks articles, the one with the most text is kept from its first to its
    last line; elsewhere lines made of links count as empty.
    """
    if not page:
        return ""
    around: set[int] = set()
    lines = page_lines(page, around)
    if around and sum(len(line) for line, _, article in lines if article) < SURGE_CHARS:
        lines = page_lines(page, around)  # the article itself was inside a dropped element
    sizes: dict[int, int] = {}
    for line, _, article in lines:
        if article and line:
            sizes[article] = sizes.get(article, 0) + len(line)
    if sizes:
        best = max(sizes, key=lambda a: (sizes[a], -a))
        weights = [len(line) if article == best else 0 for line, _, article in lines]
        surge = 1
    else:
        weights = [len(line) if 2 * links < len(line) else 0 for line, links, _ in lines]
        surge = min(SURGE_CHARS, max(weights, default=0)) or 1
    total, window = 0, []
    for k, weight in enumerate(weights):
        total += weight - (weights[k - WINDOW_LINES] if k >= WINDOW_LINES else 0)
        window.append(total)
    regions: list[tuple[int, int]] = []
    start = None
    for k, total in enumerate([*window, 0]):
        if start is None and total >= surge:
            start = max(0, k - WINDOW_LINES + 1)
        elif start is not None and total == 0:
            regions.append((start, k))
            start = None
    if sizes and regions:
        regions = [(regions[0][0], regions[-1][1])]
    kept = (k for start, end in regions for k in range(start, end) if weights[k])
    return "\n\n".join(lines[k][0] for k in kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of each page's main text, one row per row of ``pages``.

    page_id and url stay as they are, null too; a null page has an empty text.
    """

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(page) for page in batch["html"]]
            yield pd.DataFrame({
                "page_id": batch["page_id"], "url": batch["url"], "text": texts, "n_chars": [len(t) for t in texts],
            })

    # Ids travel as text: pandas would turn whole numbers beside nulls into floats.
    columns = pages.select(F.col("page_id").cast("string"), "url", "html")
    texts = columns.mapInPandas(extract, "page_id string, url string, text string, n_chars bigint")
    return texts.withColumn("page_id", F.col("page_id").cast(pages.schema["page_id"].dataType))
