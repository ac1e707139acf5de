"""Main text of web pages by line-block distribution.

Markup is stripped to lines, one per block element.  The text lengths summed over a
sliding window of lines rise sharply where the article begins (surge) and
fall to nothing where it ends (dive); the lines between the two points are the
main text.  After the article has begun, short parts that read like prose belong to it as well, even
if lists of links part them from the rest.  Lines inside page furniture (menus, footers, adverts, forms and so on), and
lines outside the article element of a page that has one with text, have length 0, and
so have lines made of links only unless article text stands on both sides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 3
SURGE_SHARE = 0.2

# Elements whose content is no text of the page, read up to their end tag.
RAW = "script style noscript template textarea title iframe svg math canvas object select".split()
FURNITURE = set("nav footer aside form button dialog menu head".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("""a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small
span strike strong sub sup time tt u var wbr""".split())
ARTICLE = {"article", "main"}
CLOSED_BY_BLOCKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6"}
ITEMS = {"li", "dt", "dd", "tr", "td", "th", "option"}

# Words in class, id or role that name page furniture.
NAMES = set("""ad ads advert adverts advertisement advertising adsense banner breadcrumb breadcrumbs comment comments consent
contentinfo cookie cookies disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice popup promo
promoted related replies respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
# Words that may follow them in such a name, as in share-buttons; share-of-market names something else.
BOXES = set("""area articles bar block bottom box button buttons container content form group icon icons inner item items left link
links list panel posts right section slot stories text title top unit wrap wrapper""".split())
# Names with one of these words tell what an element has beside it, as in has-sidebar.
LAYOUT = {"has", "with", "no", "without"}

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?:svg|math)(?=[\s/>])[^>]*/>"
    rf"|<(?P<raw>{'|'.join(RAW)})(?=[\s/>])[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+)>"""
    r"|</?[a-z][^>]*(?:>|\Z)|<[!?][^>]*(?:>|\Z)", re.I | re.S)
_NAMED = re.compile(r"""(?<![^\s"'])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORDS = re.compile(r"[a-z]+")
_SENTENCE = re.compile(r"""[.!?…。！？][)"'”’»」]*\Z""")


def names_furniture(name: str, in_article: bool) -> bool:
    """Whether one name of an element, such as user-comments, tells of page furniture."""
    words = _WORDS.findall(name)
    if LAYOUT.intersection(words):
        return False
    while len(words) > 1 and words[-1] in BOXES:
        words.pop()
    return bool(words) and words[-1] in NAMES and not (in_article and words[-1] == "header")


def is_furniture(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element holds page furniture; the header of an article is part of it, whatever its class."""
    if name == "header":
        return not in_article
    if name in FURNITURE:
        return True
    if not attributes or name in ("body", "html"):
        return False
    return any(names_furniture(n, in_article) for found in _NAMED.findall(attributes) for n in "".join(found).lower().split())


def page_lines(html: str) -> tuple[list[str], list[int]]:
    """The lines of a page, and the length that each one counts for; furniture leaves one empty line."""
    texts: list[str] = []
    lengths: list[int] = []
    inside: list[bool] = []
    parts: list[str] = []
    linked = 0
    stack: list[str] = []
    skip = article = 0  # depth of the stack at which furniture or the article began
    at = 0

    def close_line() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            texts.append(text)
            lengths.append(max(len(text) - linked, 0))
            inside.append(bool(article))
        parts.clear()
        linked = 0

    def leave(depth: int) -> None:
        nonlocal skip, article
        del stack[depth:]
        if skip > depth:
            skip = 0
        if article > depth:
            article = 0

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        if "a" in stack:
            linked += len(" ".join(unescape(text).split()))

    for tag in _TAG.finditer(html):
        if tag.start() > at and not skip:
            add(html[at:tag.start()])
        at = tag.end()
        name = tag["name"]
        if name is None:
            continue
        name = name.lower()
        if name == "br":
            parts.append(" ")
            continue
        if name not in INLINE and not skip:
            close_line()
        if tag["end"]:
            if name in stack:
                leave(len(stack) - 1 - stack[::-1].index(name))
            continue
        if name in VOID or tag["attributes"].endswith("/") and name not in INLINE:
            continue
        if name not in INLINE and stack:
            while stack and (stack[-1] in CLOSED_BY_BLOCKS or stack[-1] in INLINE and CLOSED_BY_BLOCKS & set(stack)
                             or name in ITEMS and stack[-1] == name):
                leave(len(stack) - 1)
        stack.append(name)
        if skip:
            continue
        if is_furniture(name, tag["attributes"], bool(article)):
            close_line()
            skip = len(stack)
            if lengths and texts[-1]:
                texts.append("")
                lengths.append(0)
                inside.append(bool(article))
        elif name in ARTICLE and not article:
            article = len(stack)
    if not skip:
        add(html[at:])
        close_line()
    if any(t and i for t, i in zip(texts, inside, strict=True)):
        # What stands outside the article is furniture too.
        texts = [t if i else "" for t, i in zip(texts, inside, strict=True)]
        lengths = [len(t) for t in texts]
    return texts, lengths


def main_text(html: str | None) -> str:
    """The article of a page: blocks in page order joined by a line break; empty if there is none."""
    texts, lengths = page_lines(html or "")
    if not any(lengths):
        return ""
    sums = np.convolve(lengths, np.ones(WINDOW, int), "same")[:len(lengths)] if len(lengths) >= WINDOW else np.full(len(lengths), sum(lengths))
    surge = SURGE_SHARE * sums.max()
    edges = np.flatnonzero(np.diff(sums > 0, prepend=False, append=False))
    kept: list[str] = []
    for start, dive in edges.reshape(-1, 2):
        filled = start + np.flatnonzero(lengths[start:dive])
        if sums[start:dive].max() >= surge or kept and any(_SENTENCE.search(texts[i]) for i in filled):
            kept += [t for t in texts[filled[0]:filled[-1] + 1] if t]
    return "\n".join(kept)


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page; null html gives an empty text."""

    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [main_text(html.as_py()) for html in part.column(2)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        run, "page_id long, url string, text string, n_chars long")
