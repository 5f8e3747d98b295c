"""Extract the main text of web pages by composite text density.

A page's elements are read into arrays in document order. Each element's
density is its characters per tag, lowered where links hold many of them. The
container of blocks whose children's densities add up highest is the main text;
the lowest density on its path from the body is the bar that other parts must
pass.
Elements that are menus, adverts, forms and the like by name don't count,
unless they hold the article.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from reelpulse.tables import load_table

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)(?:>|\Z)""", re.S)
WORDS = re.compile(r"[a-z]+")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Their content is text up to their own end tag, and never shown as page text.
RAW = frozenset("script style textarea title noscript iframe template svg math object select xmp noembed".split())
HIDDEN = RAW | frozenset("head nav aside footer button dialog menu audio video canvas map datalist".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Opening the first closes an open one of the others.
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "option": {"option"}, "tbody": {"thead", "tbody"}, "tfoot": {"tbody"}, "body": {"head"},
    **dict.fromkeys(BLOCKS - {"li", "dt", "dd", "tr", "td", "th", "tbody", "tfoot", "body", "thead", "caption", "html"}, {"p"}),
}
#: An implied end tag doesn't reach beyond these.
SCOPES = frozenset("html body table ul ol dl td th article section main div blockquote caption".split())
#: Words in a class, id or role that mark a part of the page beside its article.
BESIDE = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar menu nav navbar navigation "
    "breadcrumb breadcrumbs footer masthead comment comments commentlist reply replies respond disqus discussion cookie cookies consent gdpr notice "
    "alert popup modal overlay newsletter subscribe subscription signup login search share sharing social related recommended "
    "recommendations pagination pager widget toolbar complementary contentinfo dialog".split())


def _hidden(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in HIDDEN or tag == "header" and not in_article:
        return True
    if tag in ("body", "html", "article", "main") or not attributes:
        return False
    return bool(re.search(r"\bhidden\b(?!\s*=\s*[\"']?until)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.sub(r"(?:class|id|href|src|alt|title)\s*=\s*(\"[^\"]*\"|'[^']*'|\S+)", "", attributes, flags=re.I), re.I))


def _beside(tag: str, attributes: str) -> bool:
    """Whether a form, or an element with such a name, may be beside the article."""
    if tag == "form":
        return True
    if tag in ("body", "html", "article", "main") or not attributes:
        return False
    names = re.findall(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", attributes, re.I)
    return any(not BESIDE.isdisjoint(WORDS.findall(name.lower())) for name in names)


class Page:
    """A page's elements in document order, and its texts with their element."""

    def __init__(self, source: str):
        self.parent, self.tag, self.shown, self.link = [-1], [""], [True], [False]
        self.beside = [False]
        self.texts: list[tuple[int, str]] = []  # an empty text starts a block
        self._read(source)
        if any(self.beside):
            self._hide_beside()

    def _read(self, source: str) -> None:
        open_, at = [0], 0
        while True:
            found = MARKUP.search(source, at)
            text = source[at:found.start() if found else len(source)]
            if text and self.shown[open_[-1]]:
                self.texts.append((open_[-1], html.unescape(text)))
            if not found:
                return
            at = found.end()
            tag = (found[2] or "").lower()
            if tag in BLOCKS:
                self.texts.append((open_[-1], ""))
            if not tag:
                continue
            if tag == "br" and self.shown[open_[-1]]:
                self.texts.append((open_[-1], " "))
            if found[1]:
                for i in range(len(open_) - 1, 0, -1):
                    if self.tag[open_[i]] == tag:
                        del open_[i:]
                        break
                continue
            closed = CLOSES.get(tag, ())
            for i in range(len(open_) - 1, 0, -1):
                if self.tag[open_[i]] in closed:
                    del open_[i:]
                    break
                if self.tag[open_[i]] in SCOPES:
                    break
            up, node = open_[-1], len(self.parent)
            in_article = any(self.tag[x] in ("article", "main") for x in open_) if tag == "header" else False
            self.parent.append(up)
            self.tag.append(tag)
            self.shown.append(self.shown[up] and not _hidden(tag, found[3], in_article))
            self.beside.append(self.shown[node] and _beside(tag, found[3]))
            self.link.append(self.link[up] or tag == "a")
            if tag in RAW:
                end = re.compile(rf"</{tag}\b[^>]*>?", re.I).search(source, at)
                at = end.end() if end else len(source)
            elif tag not in VOID:
                open_.append(node)

    def _hide_beside(self) -> None:
        """Hide what is beside the article by name, but nothing that holds it.

        The article is the article or main element inside the fewest elements
        with such names, and the longest of those. If it is shorter than the text
        outside such elements, or there is none, elements with most of the page's
        text stay; where names would still hide nine tenths of it, they don't count.
        """
        n = len(self.parent)
        size, around = [0] * n, [0] * n
        for node, text in self.texts:
            if not self.link[node]:
                size[node] += len(text) - text.count(" ")
        for i in range(1, n):
            around[i] = around[self.parent[i]] + self.beside[i]
        outside = sum(size[i] for i in range(n) if not around[i])
        for i in range(n - 1, 0, -1):
            size[self.parent[i]] += size[i]
        articles = [i for i in range(1, n) if self.shown[i] and size[i] and self.tag[i] in ("article", "main")]
        article = min(articles, key=lambda i: (around[i], -size[i]), default=0)
        least, stays = 0, set()
        if article and (not around[article] or size[article] > outside):
            while article:
                stays.add(article)
                article = self.parent[article]
        else:
            least, stays = size[0] / 10, {i for i in range(1, n) if 2 * size[i] > size[0]}
        shown = self.shown[:]
        for i in range(1, n):
            shown[i] = shown[i] and shown[self.parent[i]] and (not self.beside[i] or i in stays)
        left = sum(len(text) - text.count(" ") for node, text in self.texts if shown[node] and not self.link[node])
        if left > least:
            self.shown = shown

    def main_elements(self) -> list[bool]:
        """For each element, whether it belongs to the main text."""
        n = len(self.parent)
        chars, linked, tags, links = [0] * n, [0] * n, [1] * n, [0] * n
        for node, text in self.texts:
            size = len(text) - text.count(" ") if text and self.shown[node] else 0
            chars[node] += size
            if self.link[node]:
                linked[node] += size
        for i in range(n - 1, 0, -1):
            if self.shown[i]:
                links[i] += self.tag[i] == "a"
                for sums in (chars, linked, tags, links):
                    sums[self.parent[i]] += sums[i]
        density, total, container = [0.0] * n, [0.0] * n, [False] * n
        share = linked[0] / max(chars[0], 1)
        for i in range(n):
            if self.shown[i] and chars[i]:
                base = math.log(chars[i] * linked[i] / max(chars[i] - linked[i], 1) + share * chars[i] + math.e)
                density[i] = chars[i] / tags[i] * math.log(chars[i] / max(linked[i], 1) * tags[i] / max(links[i], 1) + 1e-9) / math.log(max(base, 1.1) + 1)
        for i in range(n - 1, 0, -1):
            container[self.parent[i]] |= container[i] or self.shown[i] and self.tag[i] in BLOCKS
        # a paragraph is not the main text for the inline elements that it holds
        for i in range(1, n):
            if container[self.parent[i]]:
                total[self.parent[i]] += density[i]
        best = list(range(n))
        for i in range(n - 1, 0, -1):
            if total[best[i]] > total[best[self.parent[i]]]:
                best[self.parent[i]] = best[i]
        # an article around the densest part is taken whole, with its headline and short sections
        i = best[0]
        while i > 0 and self.tag[i] != "article":
            i = self.parent[i]
        best[0] = i or best[0]
        bar, i = density[best[0]], best[0]
        while i > 0 and self.tag[i] != "html":
            bar, i = min(bar, density[i]), self.parent[i]
        main, dense = [False] * n, [True] * n
        main[best[0]] = True
        for i in range(1, n):
            dense[i] = dense[self.parent[i]] and (density[i] >= bar or self.tag[i] == "html") and self.shown[i]
            if dense[i]:
                main[best[i]] = True
        for i in range(1, n):
            main[i] = self.shown[i] and (main[i] or main[self.parent[i]])
        return main


def main_text(source: str | None) -> str:
    """The main text of a page, a line for each of its blocks."""
    page = Page(source or "")
    main = page.main_elements()
    blocks, own = [], []
    for node, text in [*page.texts, (0, "")]:
        if text and main[node]:
            own.append(text)
        elif not text and own:
            blocks.append(" ".join("".join(own).split()))
            own = []
    return "\n".join(filter(None, blocks))


def extract_text(pages: DataFrame) -> DataFrame:
    """Extract the main text of every whole page.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are not
    read. Returns a row per page: ``page_id``, ``url`` and ``text``, which is
    empty for a null, empty or textless page. Broken markup is read as browsers
    do: missing end tags are implied, stray ones ignored. Repeated rows are
    extracted each.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 200):
                part = batch.slice(i, 200)
                texts = pa.array([main_text(x.as_py()) for x in part.column(2)], pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), texts], ["page_id", "url", "text"])

    kinds = {c: pages.schema[c].dataType.simpleString() for c in ("page_id", "url")}
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")


def extract_pages(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return extract_text(load_table(spark, tables, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
