"""Main text of web pages by consensus of the pages of a host.

A page is read as blocks of text, each under a path of container tags and classes with
numbers taken out. Every page names the container that looks most like its article, the
pages of a host vote, and each page is then read again under the path that won.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that can hold an article and so make up the paths.
CONTAINERS = frozenset("article body center div main section td".split())
#: Elements that end a block of text where they start and where they end.
BLOCKS = CONTAINERS | frozenset("address blockquote dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup "
                                "hr html li ol p pre summary table tbody tfoot th thead tr ul".split())
#: Elements whose text is never read.
HIDDEN = frozenset("button datalist head iframe noscript object script select style svg template textarea".split())
#: Elements that are no part of an article, unless they turn out to hold it.
FURNITURE = frozenset("aside dialog footer header menu nav".split())
APART = HIDDEN | FURNITURE | {"form"}
#: First or last words of class names, ids and roles that mark the same.
APART_NAMES = re.compile(
    r"(ads?|advert\w*|aside|banner|breadcrumbs?|comments?|commentlist|complementary|consent|contentinfo|cookies?|disqus|"
    r"discussion|footer|gdpr|header|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|notification|"
    r"pagination|popup|promo\w*|related|replies|respond|search|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|"
    r"toolbar|widgets?)")
ARTICLE_NAMES = re.compile(r"(article|body|content|entry|main|page|post|story|text)")
#: Names of containers that hold one article with all its parts, not the layout around it.
WHOLE_NAMES = re.compile(r"(?:^|[.-])(article|entry|post|story)(?=$|[.-])")
#: Those of them that mark what readers wrote.
TALK_NAMES = re.compile(r"(comments?|commentlist|discussion|disqus|replies|respond)")
#: First words of names that tell what the page has besides, as in has-sidebar.
STATES = frozenset(("has", "no", "with", "without"))
NEVER_APART = frozenset(("article", "body", "h1", "h2", "h3", "h4", "h5", "h6", "html", "main"))
#: Elements that end an open cell of their table where they start, with or without an end tag.
ENDS_CELL = frozenset(("tbody", "td", "tfoot", "th", "thead", "tr"))
#: Elements inside more than this many others count as beside each other, as in browsers.
DEEPEST = 512
END = ">"
MOST = 0.7


def _names(attrs: list[tuple[str, str | None]]) -> list[list[str]]:
    """Words of each class name, id and role."""
    values = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
    return [words for name in values.split() if (words := re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower()))]


def _marks(name: list[str], marks: re.Pattern = APART_NAMES) -> bool:
    return name[0] not in STATES and bool(marks.fullmatch(name[0]) or marks.fullmatch(name[-1]))


class _Part:
    """A part of a page marked as standing apart, and what in it speaks for an article."""

    def __init__(self, tag: str, talk: bool) -> None:
        self.tag, self.talk = tag, talk
        self.main = self.named = False
        self.titles = self.articles = self.paragraphs = self.size = 0

    def holds_article(self, outside: int) -> bool:
        """Whether this is a wrapper around the article, with ``outside`` characters of text elsewhere.

        A main element settles it. A title or a single article needs more text than there is
        outside; a form with a paragraph, a box with several or one named like an article needs
        four times as much.
        """
        if self.main or self.tag in FURNITURE:
            return self.main
        if self.titles or self.articles == 1:
            return self.size > outside
        texts = self.named or self.paragraphs > (self.tag != "form")
        return texts and not self.talk and self.size > 4 * outside


class _Page(HTMLParser):
    """Collects (path, text, characters in links) of each block and the marked parts it lies in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[tuple[str, str, int], tuple[_Part, ...]]] = []
        self.open: list[tuple[str, str, tuple[_Part, ...] | None]] = []  # tag, path, marked parts; None if hidden
        self.parts: list[str] = []
        self.linked = self.in_link = 0

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers aren't needed."""
        return j

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            _, path, parts = self.open[-1] if self.open else ("", "", ())
            self.blocks.append(((path, text, self.linked), parts or ()))
        self.parts, self.linked = [], 0

    def end_cell(self) -> None:
        """Close the open cell of the innermost table and all that is in it."""
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in ("td", "th"):
                del self.open[i:]
                return
            if self.open[i][0] == "table":
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS or tag in APART:
            self.flush()
            if tag == "body":
                self.open = []
            elif self.open and self.open[-1][0] == "p":
                self.open.pop()
            if tag in ENDS_CELL:
                self.end_cell()
        self.in_link = 1 if tag == "a" else self.in_link
        if tag in VOID:
            if tag == "br":
                self.parts.append(" ")
            return
        _, path, apart = self.open[-1] if self.open else ("", "", ())
        names = _names(attrs)
        named = tag not in NEVER_APART and any(map(_marks, names))
        if tag in HIDDEN:
            apart = None
        elif apart is not None and (named or tag in APART):
            apart += (_Part(tag, any(_marks(n, TALK_NAMES) for n in names)),)
        for part in apart or ():
            part.main |= tag == "main"
            part.titles += tag == "h1"
            part.articles += tag == "article" and not any(map(_marks, names))
            part.paragraphs += tag in ("p", "td")
            part.named |= tag in CONTAINERS and any(ARTICLE_NAMES.search("-".join(n)) and not _marks(n) for n in names)
        if (tag in CONTAINERS or tag in APART or named or tag == "table") and len(self.open) < DEEPEST:
            if tag in CONTAINERS:
                path += tag + "".join(sorted({"." + "-".join(n) for n in names})) + END
            self.open.append((tag, path, apart))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS or tag in APART:
            self.flush()
        self.in_link = 0 if tag == "a" else self.in_link
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][2] is None):
            self.parts.append(data)
            self.linked += len(data) * self.in_link


def _without_apart(blocks: list[tuple[tuple[str, str, int], tuple[_Part, ...]]]) -> list[tuple[str, str, int]]:
    """The blocks outside parts that stand apart; outer parts are judged before those in them."""
    marked: dict[_Part, None] = {}
    outside = 0
    for (_, text, linked), parts in blocks:
        plain = max(0, len(text) - 2 * linked)
        outside += 0 if parts else plain
        for part in parts:
            marked[part] = None
            part.size += plain
    wrappers: set[_Part] = set()
    for part in marked:
        if part.holds_article(outside):
            wrappers.add(part)
            outside = sum(max(0, len(text) - 2 * linked) for (_, text, linked), parts in blocks if wrappers.issuperset(parts))
    return [block for block, parts in blocks if wrappers.issuperset(parts)]


def page_blocks(html: str | None) -> list[tuple[str, str, int]]:
    """(path, text, characters in links) of each block outside parts that stand apart."""
    page = _Page()
    page.feed(html or "")
    page.close()
    page.flush()
    return _without_apart(page.blocks)


def whole_article(path: str) -> str:
    """The outermost container around ``path`` that is an article by tag or name, else ``path``.

    An article's text often has a container of its own, with the lead and the closing
    paragraphs beside it.
    """
    if path[:-1].rpartition(END)[2].partition(".")[0] in ("article", "main"):
        return path
    end = 0
    while end := path.find(END, end) + 1:
        tag, _, names = path[:end - 1].rpartition(END)[2].partition(".")
        if tag == "article" or tag != "body" and WHOLE_NAMES.search(names):
            return path[:end]
    return path


def likely_article(blocks: list[tuple[str, str, int]]) -> str | None:
    """Path of the container that looks most like the article; None without text.

    What counts is the share of the page's text outside links, full from MOST of it on,
    what the container is called, and how deep it lies. If that is only a part of an
    article, the whole article is named.
    """
    own: dict[str, int] = {}
    for path, text, linked in blocks:
        own[path] = own.get(path, 0) + max(0, len(text) - 2 * linked)
    held: dict[str, int] = {}
    for path, plain in own.items():
        end = 0
        while end := path.find(END, end) + 1:
            held[path[:end]] = held.get(path[:end], 0) + plain
    whole = max(1, sum(own.values()))

    def score(path: str) -> tuple[float, str]:
        own = path[:-1].rpartition(END)[2]
        tag, _, names = own.partition(".")
        called = 1.0 if tag in ("article", "main") else 0.3 if ARTICLE_NAMES.search(names) else 0.0
        return min(1.0, held[path] / whole / MOST) + called * (held[path] > 0) + 0.05 * path.count(END), path

    return whole_article(max(held, key=score)) if held else None


def article_text(blocks: list[tuple[str, str, int]], path: str | None) -> str:
    """Blocks under ``path``, one to a line; if it holds none, those of the page's own best container.

    Text that lies directly in the containers around a part of the page, in no box of its
    own, belongs to it too, unless it is mostly links or the part is an article by its tag.
    """
    if not path or not any(at.startswith(path) for at, _, _ in blocks):
        path = likely_article(blocks) or ""
    exact = path[:-1].rpartition(END)[2].partition(".")[0] in ("article", "main")
    return "\n".join(text for at, text, linked in blocks
                     if at.startswith(path) or not exact and path.startswith(at) and len(text) > 2 * linked)


def host_of(url: Column) -> Column:
    """Lower-case host of a URL; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def _vote(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in pages:
        yield batch.map(lambda html: likely_article(page_blocks(html)))


def _read(html: pd.Series, path: pd.Series) -> pd.Series:
    return pd.Series([article_text(page_blocks(h), p) for h, p in zip(html, path, strict=True)], dtype="object")


def host_paths(pages: DataFrame) -> DataFrame:
    """host and the article path that most of its pages name; the first in order among equals."""
    votes = pages.select(host_of(F.col("url")).alias("host"), F.pandas_udf(_vote, "string")("html").alias("path")).where("path IS NOT NULL")
    counted = votes.groupBy("host", "path").agg(F.count("*").alias("votes"))
    return counted.groupBy("host").agg(F.min_by("path", F.struct(-F.col("votes"), "path")).alias("path"))


def main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text of every page (page_id, url, html; other columns are ignored).

    Null and empty pages give an empty text. Pages without a URL count as one host.
    """
    pages = pages.select("page_id", "url", "html")
    rows = pages.withColumn("host", host_of(F.col("url"))).join(host_paths(pages), "host", "left")
    return rows.select("page_id", "url", F.pandas_udf(_read, "string")("html", "path").alias("text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    rows = main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return rows.withColumn("n_chars", F.length("text").cast("long"))
