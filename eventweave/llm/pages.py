"""Main text of web pages, without the parts that a site repeats on its pages.

Every element outside the article, and every container inside it, is hashed with all it
contains. Spark counts, per host, on how many different pages each hash occurs; subtrees
that recur are the site's template and are deleted. Elements whose name or class says that
they are not article text (menus, forms, comments and the like) go too, which also serves
hosts with few pages. Inside the article only a whole class name says so, not its beginning.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweave.llm.words import batches_by_size, map_with_ids
from eventweave.session import table_path

# A subtree on so many different pages of a host is part of its template.
TEMPLATE_PAGES = 5

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|noscript|template|iframe|xmp)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^>\"'])*+)>"
    r"|<[/!?a-zA-Z][^>]*>",
    re.S | re.I,
)
_CLASS = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_HIDDEN = re.compile(r"\shidden(?=[\s=/]|\Z)|display\s*:\s*none", re.I)
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_DROPPED = frozenset("nav footer aside button select menu dialog svg object audio video canvas head".split())
_DROPPED_CLASSES = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies disqus footer masthead menu modal nav "
    "navbar navigation newsletter notice popup promo related search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
_HEADER_CLASSES = frozenset({"header", "banner"})
_ARTICLE = frozenset({"article", "main"})
# Elements that may be template inside an article; headings and paragraphs may recur there as text.
_CONTAINERS = frozenset("div section header figure details fieldset center table ul ol dl".split())
# Their ids are made from the words of a heading.
_TITLED = frozenset("section h1 h2 h3 h4 h5 h6".split())
# Elements that end when the next one of their kind begins.
_SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_SLICE_CHARS = 8_000_000


class Element:
    """An open element: where it starts, whether its text is left out, and whether it lies in the article or in a form."""

    __slots__ = ("name", "start", "dropped", "article", "form", "number")

    def __init__(self, name: str, start: int, dropped: bool, article: bool, form: bool, number: int):
        self.name, self.start, self.dropped, self.article, self.form, self.number = name, start, dropped, article, form, number


def _is_dropped(name: str, attributes: str, article: bool) -> bool:
    if name in _DROPPED or name == "header" and not article:
        return True
    if not attributes or name in _ARTICLE or name in ("html", "body"):
        return False
    for match in _CLASS.finditer(attributes):
        if name in _TITLED and match[1].lower() == "id":
            continue
        for part in (match[2] or match[3] or match[4] or "").lower().split():
            head = part if article else re.split(r"[-_]", part)[0]
            if head in _DROPPED_CLASSES or head in _HEADER_CLASSES and not article:
                return True
    return bool(_HIDDEN.search(attributes))


def parse(html: str) -> list[tuple[str, list[int]]]:
    """Blocks of main text, each with the hashes of the elements that hold it: all outside the article, containers inside.

    Where the page has an ``article`` or ``main`` element, only text inside such elements
    counts. Text in forms is left out, unless the whole page stands in one or an article begins
    inside it. Unclosed elements end with their parent.
    """
    stack: list[Element] = [Element("", 0, False, False, False, 0)]
    blocks: list[tuple[str, bool, bool, tuple[int, ...]]] = []
    pieces: list[str] = []
    hashes: dict[int, int] = {}
    elements, has_article, at = 0, False, 0

    def end_block() -> None:
        if text := " ".join("".join(pieces).split()):
            blocks.append((text, stack[-1].article, stack[-1].form, tuple(element.number for element in stack)))
        pieces.clear()

    def close(count: int, end: int) -> None:
        for _ in range(count):
            element = stack.pop()
            if (not element.article or element.name in _CONTAINERS) and end > element.start:
                value = xxhash.xxh64_intdigest(html[element.start : end].encode("utf-8", "replace"))
                hashes[element.number] = value - 2**64 if value >= 2**63 else value

    def read(text: str) -> None:
        if text and not stack[-1].dropped:
            pieces.append(unescape(text) if "&" in text else text)

    for match in _TOKEN.finditer(html):
        read(html[at : match.start()])
        at = match.end()
        name = (match["name"] or "").lower()
        if not name:
            continue
        if name in _VOID:
            if name == "hr":
                end_block()
            elif name != "wbr":
                pieces.append(" ")
            continue
        top = stack[-1]
        if match["end"]:
            depth = next((depth for depth, element in enumerate(reversed(stack), 1) if element.name == name), 0) if name not in _INLINE or top.name == name else 0
            if depth:
                if name not in _INLINE:
                    end_block()
                close(depth, match.end())
            elif name not in _INLINE:
                end_block()
            continue
        dropped = _is_dropped(name, match["attributes"], top.article)
        if name in _INLINE and not dropped:
            continue
        if name not in _INLINE:
            end_block()
            while stack[-1].name in _INLINE or stack[-1].name in _SELF_CLOSING.get(name, ()):
                close(1, match.start())
        if match["attributes"].endswith("/") and name in ("svg", "object"):
            continue
        top = stack[-1]
        elements += 1
        has_article = has_article or name in _ARTICLE and not top.dropped
        form = name == "form" or top.form and name not in _ARTICLE
        stack.append(Element(name, match.start(), top.dropped or dropped, top.article or name in _ARTICLE, form, elements))
    read(html[at:])
    end_block()
    close(len(stack) - 1, len(html))
    main = [(text, form, path) for text, article, form, path in blocks if article or not has_article]
    wrapped = all(form for _, form, _ in main)
    return [(text, [hashes[number] for number in path if number in hashes]) for text, form, path in main if wrapped or not form]


def _text_blocks(pages: DataFrame) -> DataFrame:
    """Per page row: page_id, url, host, page, texts (its blocks), holders (hashes of the elements around each) and content (a hash of all its text)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in batches_by_size([len(html) for html in batch.html], _SLICE_CHARS):
                rows = batch.iloc[part]
                parsed = [parse(html) for html in rows.html]
                texts = [[text for text, _ in blocks] for blocks in parsed]
                content = [xxhash.xxh32_intdigest("\n\n".join(blocks).encode("utf-8", "replace")) for blocks in texts]
                yield rows[["page_id", "url", "host", "page"]].assign(texts=texts, holders=[[hashes for _, hashes in blocks] for blocks in parsed], content=content)

    fields = f"url {pages.schema['url'].dataType.simpleString()}"
    return map_with_ids(pages.select("page_id", "url", "host", "page", "html"), run, f"{fields}, host string, page bigint, texts array<string>, holders array<array<bigint>>, content bigint", "page_id")


def extract_text(pages: DataFrame, template_pages: int = TEMPLATE_PAGES) -> DataFrame:
    """Per page row: page_id, url, text and n_chars (code points); ``pages`` needs page_id, url and html.

    A subtree counts once for all pages of a host with the same main text, so copies of one page
    do not make their parts a template. A NULL or empty html has the empty text; pages without a
    URL form one host. Repeated rows each get their result.
    """
    pages = pages.select(
        "page_id",
        "url",
        F.coalesce("html", F.lit("")).alias("html"),
        F.coalesce(F.lower(F.regexp_extract("url", r"^[^:/?#]*://([^/?#]*)", 1)), F.lit("")).alias("host"),
    ).withColumn("page", F.xxhash64("page_id", "url", "html"))
    blocks = _text_blocks(pages)
    found = blocks.select("host", "page", "content", F.explode(F.array_distinct(F.flatten("holders"))).alias("element"))
    template = found.select("host", "element", "content").distinct().groupBy("host", "element").count().where(F.col("count") >= template_pages)
    of_page = found.select("host", "element", "page").distinct().join(template, ["host", "element"]).groupBy("page").agg(F.collect_set("element").alias("template"))
    deleted = F.coalesce("template", F.array().cast("array<bigint>"))
    kept = F.filter("texts", lambda text, at: ~F.arrays_overlap(F.get("holders", at), deleted))
    return blocks.join(of_page, "page", "left").select("page_id", "url", F.array_join(kept, "\n\n").alias("text")).withColumn("n_chars", F.char_length("text").cast("bigint"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every crawled page."""
    return extract_text(spark.read.parquet(table_path(folder, "pages")))
