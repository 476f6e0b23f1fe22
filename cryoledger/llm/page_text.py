"""Extracts the main text of web pages with a style tree for each site.

Pages of one site share their template. Their element trees are merged by host: elements with the same
path, tags and classes are one node. A node where every page shows the same content in the same form
belongs to the template, one that differs from page to page holds content. That is measured as the
entropy of the node's texts and of its forms over the site's pages, relative to the most it could be. Texts
that take turns, such as notices, leave a node far below that. Branches of low importance are removed from each page.

Adverts and reader comments change from page to page, too, so a branch is also removed if its tag, class,
id or role names it as something else than content. Names are weak evidence: wrappers of whole pages are
called "has-sidebar" or "site-search". So a branch that holds the article is never removed by its name, and
where a page marks no article, neither is one that holds most of its text.

What crosses the network is a few short hashes for each page, never its text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cryoledger.llm.tables import schema_with, stored
from cryoledger.llm.text_arrays import blocks

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|iframe|svg|textarea|title)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?/][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
# Elements whose text is never part of the page's running text.
_UNREAD = frozenset("head button select dialog menu object canvas audio video".split())
# Elements that mark the main text.
_MARKS = frozenset(("article", "main"))
# Elements beside the main text; a header belongs to it if it stands inside an article.
_BESIDE = frozenset("nav footer aside".split())
# Words in a class, id or role that name something beside the main text.
_BESIDE_NAMES = frozenset(
    """ad ads advert advertisement adverts breadcrumb breadcrumbs comment comments disqus footer gdpr menu nav navbar
    navigation outbrain pagination pager promoted related replies reply sponsor sponsored taboola contentinfo""".split()
)
# Tags and words that name such a thing or a wrapper that also holds one; inside an article those of layout say nothing.
_LAYOUT_NAMES = frozenset("banner header masthead widget toolbar".split())
_WRAPPER_NAMES = _LAYOUT_NAMES | frozenset(
    """consent cookie cookies disclaimer modal newsletter notice notices popup promo search share sharing sidebar skip social
    subscribe complementary alert""".split()
)
_CLOSED_BY = {"li": {"li"}, "p": {"p"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}}
_ENDS_P = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())


@dataclass
class _Branch:
    """An element that is named as something else than content, and the one around it."""

    around: _Branch | None
    wrapper: bool  # whether the name may also stand for a wrapper of the page
    article: bool = False  # whether it holds an article
    size: int = 0

    def line(self) -> Iterator[_Branch]:
        """The branch and all those around it."""
        branch: _Branch | None = self
        while branch:
            yield branch
            branch = branch.around


def page_blocks(html: str) -> list[tuple[tuple[str, ...], str]]:
    """The page's text blocks in order, each with the paths of the elements around it.

    Scripts, comments and branches that are named as something else than content are left out.
    """
    found: list[tuple[tuple[str, ...], str, _Branch | None]] = []
    stack: list[tuple[str, str, bool, _Branch | None]] = []  # tag, path, whether it is read, named branch
    text: list[str] = []
    at, size = 0, 0
    marked = False  # whether an article stands in nothing but wrappers

    def end_block() -> None:
        nonlocal size
        joined = " ".join(unescape("".join(text)).split())
        text.clear()
        if not joined:
            return
        branch = stack[-1][3] if stack else None
        found.append((tuple(path for tag, path, _, _ in stack if tag not in _INLINE), joined, branch))
        size += len(joined)
        for holder in branch.line() if branch else ():
            holder.size += len(joined)

    for token in _TOKEN.finditer(html):
        if not stack or stack[-1][2]:
            text.append(html[at : token.start()])
        at = token.end()
        if not token[3]:
            continue
        tag = token[3].lower()
        if tag not in _INLINE:
            end_block()
        if token[2]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None:
                del stack[depth:]
            continue
        if tag in _EMPTY:
            continue
        for i in range(len(stack) - 1, -1, -1):
            open_tag = stack[i][0]
            if open_tag in _CLOSED_BY.get(tag, ()) or open_tag == "p" and tag in _ENDS_P:
                del stack[i:]
                break
            if open_tag not in _INLINE and open_tag != "p":
                break
        names = " ".join("".join(n) for n in _NAMES.findall(token[4])).lower() if token[4] else ""
        _, path, read, branch = stack[-1] if stack else ("", "", True, None)
        in_article = any(t in _MARKS for t, _, _, _ in stack)
        said = set(re.split(r"[^a-z]+", names)) if names and tag not in ("html", "body") else set()
        beside = tag in _BESIDE or not _BESIDE_NAMES.isdisjoint(said)
        wrapper = tag == "form" or tag == "header" and not in_article
        wrapper = wrapper or not (_WRAPPER_NAMES - _LAYOUT_NAMES if in_article else _WRAPPER_NAMES).isdisjoint(said)
        if tag in _MARKS and "comment" not in names:
            beside = wrapper = False
            holders = list(branch.line()) if branch else []
            marked = marked or all(b.wrapper for b in holders)
            for holder in holders:
                holder.article = True
        if beside or wrapper:
            if tag in _INLINE:
                read = False
            else:
                branch = _Branch(branch, not beside)
        stack.append((tag, f"{path}/{tag}.{names}" if names else f"{path}/{tag}", read and tag not in _UNREAD, branch))
    if not stack or stack[-1][2]:
        text.append(html[at:])
    end_block()

    def kept(branch: _Branch) -> bool:
        if marked:
            return branch.wrapper and branch.article
        return (branch.wrapper or branch.article) and 2 * branch.size > size

    return [(paths, joined) for paths, joined, branch in found if branch is None or all(map(kept, branch.line()))]


def _nodes(pages: DataFrame) -> DataFrame:
    """``(host, node, aspect, value, page)``: hashes of each element's text and form on each page."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signed = lambda s: xxh64_intdigest(s) - (1 << 63)
        for batch in blocks(batches, "html"):
            rows: list[tuple[str, int, int, int, int]] = []
            for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
                held: dict[str, tuple[list[str], list[str]]] = {}
                for paths, text in page_blocks(html or ""):
                    for path in paths:
                        texts, forms = held.setdefault(path, ([], []))
                        texts.append(text)
                        forms.append(paths[-1])
                page = signed("\n".join(t for texts, _ in held.values() for t in texts))
                for path, parts in held.items():
                    rows += [(host, signed(path), aspect, signed("\n".join(part)), page) for aspect, part in enumerate(parts)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], pa.string() if i == 0 else pa.int64()) for i in range(5)],
                ["host", "node", "aspect", "value", "page"],
            )

    return pages.select("host", "html").mapInArrow(run, "host string, node long, aspect long, value long, page long")


def template_nodes(pages: DataFrame, least: float, min_pages: int) -> DataFrame:
    """``(host, nodes)``: the nodes of each site's style tree whose importance is below ``least``.

    Importance is the larger of the entropies of the node's texts and forms, relative to that of a node
    that differs on every page. Pages with equal content count once, and sites with fewer than
    ``min_pages`` different pages have no such nodes.
    """
    values = _nodes(pages).distinct().groupBy("host", "node", "aspect", "value").agg(F.count("*").alias("n"))
    total = F.sum("n")
    entropy = (F.log(total) - F.sum(F.col("n") * F.log("n")) / total) / F.log(total)
    aspects = values.groupBy("host", "node", "aspect").agg(total.alias("pages"), entropy.alias("entropy"))
    nodes = aspects.where(F.col("pages") >= min_pages).groupBy("host", "node").agg(F.max("entropy").alias("importance"))
    return nodes.where(F.col("importance") < least).groupBy("host").agg(F.collect_list("node").alias("template"))


def site(url: Column) -> Column:
    """The host in a URL, in lower case; empty if there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^\s*(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))


def main_text(pages: DataFrame, least: float = 0.5, min_pages: int = 5) -> DataFrame:
    """``pages`` (with ``url`` and ``html``) with ``text``, the page's main text.

    Blocks stand in page order, joined by one blank, with single blanks inside. A page without main
    text, or with null ``html``, has an empty one. Repeated rows are all returned, and an empty table gives
    an empty one. A column ``text`` of ``pages`` is replaced; all others but ``host`` and ``template`` stay.
    """
    pages = pages.drop("text", "host", "template").withColumn("host", site(F.col("url")))
    template = stored(template_nodes(pages, least, min_pages), "site-templates")
    joined = pages.join(template, "host", "left").drop("host")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "html"):
            texts = []
            for html, nodes in zip(batch.column("html").to_pylist(), batch.column("template").to_pylist(), strict=True):
                drop = set(nodes or ())
                found = page_blocks(html or "")
                if drop:
                    found = (b for b in found if drop.isdisjoint(xxh64_intdigest(p) - (1 << 63) for p in b[0]))
                texts.append(" ".join(text for _, text in found))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    return joined.mapInArrow(run, schema_with(joined, "text", "string")).drop("template")
