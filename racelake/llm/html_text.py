"""Extracts the main text of web pages with a style tree for each site.

The element trees of a site's pages are merged: containers with the same path
of names and classes are one node. A node that looks the same on every page,
in structure and in text, is presentation; one that varies is content. Its
importance is the entropy of its variants over the pages, 0 to 1. Branches of
low importance are removed from every page, as are those whose names say that
they are not part of the text. In what a page marks as its article only small branches
can be removed for low importance, since pages can be copies of each other.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racelake.plans.staging import stage

#: Nodes of less importance are removed.
LEAST_IMPORTANCE = 0.2
#: With fewer different pages of a site, nothing is known of its nodes.
LEAST_PAGES = 4

_NAME = r"[a-zA-Z][^\s/>]*"
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?:script|style|noscript|template|textarea|iframe|title|svg|select|button)(?:[^>]*[\s\"'])?/>"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|title)(?=[\s/>])[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<control>svg|select|button)(?=[\s/>])[^>]*>.*?</(?P=control)\s*>"
    rf"|<(?P<close>/?)(?P<name>{_NAME})(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<(?P<close2>/?)(?P<name2>{_NAME})[^>]*>|<[!?][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
_LABEL = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
#: Elements inside a line of text; all others end a block.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q ruby rp rt s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Block elements whose end tags are often left out; they hold text but are no nodes.
_LEAVES = frozenset("p li dt dd h1 h2 h3 h4 h5 h6 tr td th thead tbody tfoot caption hr html link meta base col option param source track embed area".split())
_ARTICLE = frozenset(("article", "main"))
#: Elements, and words of class, id or role, of what is not part of the text.
_ASIDE = frozenset("nav header footer aside form head menu dialog fieldset object audio video canvas".split())
_ASIDE_LABELS = frozenset(
    "ad ads advert adverts advertisement advertising sponsored promo banner menu nav navbar navigation breadcrumb breadcrumbs header masthead footer sidebar"
    " aside complementary contentinfo search cookie cookies consent notice notices alert popup modal overlay newsletter subscribe subscription signup login"
    " share sharing social related comment comments respond disqus pagination pager".split()
)
_COMMENTS = frozenset(("comment", "comments"))
#: Elements that can also be wrapped around a whole page.
_WRAPPERS = frozenset(("form", "fieldset"))
#: A form with so many times the text that is left without it is a wrapper.
_WRAPPER_SHARE = 10
#: Class names that begin so say what a layout has, not what the element is.
_LAYOUT = re.compile(r"(?:has|no|with|without)(?![a-z0-9])")


@dataclass
class _Node:
    path: str
    name: str
    aside: bool
    article: bool
    parent: int
    telling: bool = False
    shape: list[str] = field(default_factory=list)
    text: list[str] = field(default_factory=list)


def _labels(attributes: str) -> list[str]:
    names = [n for m in _LABEL.finditer(attributes) for n in (m[1] or m[2] or m[3] or "").lower().split() if not _LAYOUT.match(n)]
    return [x for n in names for x in re.split(r"[^a-z0-9]+", n) if x]


def _free_wrappers(nodes: list[_Node], blocks: list[tuple[int, str]]) -> None:
    """Take containers around the page's text for what they are, whatever their
    names: those that hold its main element, more text in articles than is left
    without them, or nearly all text under a name that can mean a layout."""
    while any(node.aside for node in nodes):
        shown, articles, total, main = ([0] * len(nodes) for _ in range(4))
        for at, text in blocks:
            shown[at] += len(text)
            total[at] += len(text)
        for at in range(len(nodes) - 1, 0, -1):
            node, above = nodes[at], nodes[at].parent
            total[above] += total[at]
            if node.name in _ARTICLE and not node.aside:
                articles[at], main[at] = shown[at], int(node.name == "main")
            main[above] |= main[at]
            articles[above] += articles[at]
            if not node.aside:
                shown[above] += shown[at]
        hidden, wrappers = [False] * len(nodes), []
        for at, node in enumerate(nodes[1:], 1):
            hidden[at] = hidden[node.parent] or node.aside
            if node.aside and not hidden[node.parent]:
                if main[at] or articles[at] > shown[0] or (not node.telling and total[at] > (_WRAPPER_SHARE if node.name in _WRAPPERS else math.inf if shown[0] else 0) * shown[0]):
                    wrappers.append(at)
        if not wrappers:
            return
        nodes[max(wrappers, key=lambda at: total[at])].aside = False


def parse_page(page: str) -> tuple[list[_Node], list[tuple[int, str]]]:
    """A page's containers and its blocks of text, each with its container."""
    nodes, blocks, stack, line = [_Node("", "body", False, False, -1)], [], [0], []

    def end_block() -> None:
        text = " ".join(html.unescape("".join(line)).split())
        if text:
            blocks.append((stack[-1], text))
            for at in stack:
                nodes[at].text.append(text)
        line.clear()

    last = 0
    for tag in _MARKUP.finditer(page):
        line.append(page[last : tag.start()])
        last = tag.end()
        name = (tag["name"] or tag["name2"] or "").lower()
        # Elements of a page's own making stand in a line, unless named as no text.
        own = "-" in name and not _ASIDE_LABELS.intersection(name.split("-"))
        if not name or name in _INLINE or own:
            if name == "br":
                line.append(" ")
            continue
        end_block()
        if name == "body":
            del stack[1:]
        elif name in _LEAVES:
            nodes[stack[-1]].shape.append(name)
        elif tag["close"] or tag["close2"]:
            at = next((i for i in range(len(stack) - 1, 0, -1) if nodes[stack[i]].name == name), 0)
            if at:
                del stack[at:]
        else:
            labels, above = _labels(tag["attributes"] or "") + (name.split("-") if "-" in name else []), nodes[stack[-1]]
            article = name in _ARTICLE and not _COMMENTS.intersection(labels)
            # A header inside an article holds its title.
            aside = not article and (name in _ASIDE and not (name == "header" and above.article) or bool(_ASIDE_LABELS.intersection(labels)) or name in _ARTICLE)
            above.shape.append(name)
            telling = name in _ASIDE - _WRAPPERS or name in _ARTICLE or bool(_COMMENTS.intersection(labels)) or bool(labels) and _ASIDE_LABELS.issuperset(labels)
            nodes.append(_Node(f"{above.path}/{'.'.join([name, *labels])}", name, aside, above.article or article, stack[-1], telling))
            stack.append(len(nodes) - 1)
    line.append(page[last:])
    end_block()
    _free_wrappers(nodes, blocks)
    for node in nodes[1:]:
        node.aside |= nodes[node.parent].aside
    return nodes, blocks


def _main_text(page: str, unimportant: set[str]) -> str:
    nodes, blocks = parse_page(page)
    for node in nodes[1:]:
        above = nodes[node.parent]
        # Pages can share an article; what only stands in one is a small part of it.
        small = not node.article or above.article and 2 * sum(map(len, node.text)) < sum(map(len, above.text))
        node.aside |= above.aside or (small and node.path in unimportant)
    marked = any(node.article and not node.aside for node in nodes)
    return "\n".join(text for at, text in blocks if not nodes[at].aside and (nodes[at].article or not marked))


def _site(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))


def unimportant_nodes(pages: DataFrame, least_importance: float = LEAST_IMPORTANCE, least_pages: int = LEAST_PAGES) -> DataFrame:
    """Nodes of low importance for each site: site, nodes array<string>.
    pages has site, page_key and html. Equal pages count once."""

    def variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, paths, kinds, hashes = [], [], [], []
            for row, page in enumerate(batch.column("html").to_pylist()):
                for node in parse_page(page)[0][1:]:
                    if not node.aside:
                        for kind, parts in enumerate((node.shape, node.text)):
                            rows.append(row)
                            paths.append(node.path)
                            kinds.append(kind)
                            hashes.append(blake2b("\n".join(parts).encode(), digest_size=8).digest())
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c).take(pa.array(rows, pa.int32())) for c in ("site", "page_key")),
                    pa.array(paths, pa.string()),
                    pa.array(kinds, pa.int32()),
                    pa.array(hashes, pa.binary()),
                ],
                names=["site", "page_key", "path", "kind", "variant"],
            )

    node = ["site", "path", "kind"]
    return (
        pages.mapInArrow(variants, "site string, page_key long, path string, kind int, variant binary")
        .distinct()
        .groupBy(*node, "variant")
        .agg(F.count(F.lit(1)).alias("times"))
        .groupBy(*node)
        .agg(F.sum("times").alias("n"), F.sum(F.col("times") * F.log("times")).alias("spread"))
        .where(F.col("n") >= least_pages)
        .withColumn("importance", (F.log("n") - F.col("spread") / F.col("n")) / F.log("n"))
        .groupBy("site", "path")
        .agg(F.max("importance").alias("importance"))
        .where(F.col("importance") < least_importance)
        .groupBy("site")
        .agg(F.collect_list("path").alias("nodes"))
    )


def extract_main_text(pages: DataFrame, url_column: str = "url", html_column: str = "html", text_column: str = "text") -> DataFrame:
    """Add the main text of each page, without menus, headers, footers,
    sidebars, notices, adverts, forms, scripts, styles and reader comments.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by line feeds in page order. All rows and
    columns stay; a column named as the text is replaced. A NULL or empty page
    has an empty text. Pages without a host in their URL form one site.
    """
    taken = {c.lower() for c in (*pages.columns, text_column)}
    site, page, of, nodes_of = (next(n for n in (f"_{c}{'_' * i}" for i in range(len(taken) + 1)) if n not in taken) for c in ("site", "html", "of", "nodes"))
    keyed = pages.withColumns({site: _site(F.col(url_column)), page: F.coalesce(F.col(html_column), F.lit(""))})
    parts = keyed.select(F.col(site).alias("site"), F.xxhash64(page).alias("page_key"), F.col(page).alias("html"))
    nodes = stage(unimportant_nodes(parts), "unimportant_nodes").select(F.col("site").alias(of), F.col("nodes").alias(nodes_of))

    @F.pandas_udf("string")
    def extract(page: pd.Series, unimportant: pd.Series) -> pd.Series:
        return pd.Series([_main_text(p, set() if u is None else set(u)) for p, u in zip(page, unimportant, strict=True)], dtype=object)

    return keyed.join(nodes, F.col(site) == F.col(of), "left").withColumn(text_column, extract(page, nodes_of)).drop(site, page, of, nodes_of)
