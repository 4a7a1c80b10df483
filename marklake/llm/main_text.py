"""Main text of web pages, chosen by the text that each tag path carries.

A page is read as blocks of text, each under the path of tags from the root. Elements that
never hold main text (navigation, footers, forms, scripts, adverts, comments and so on, by
tag, role or class name) are left out with all they contain. For the rest, text length and
punctuation are added up per path and divided by the elements on it. An article's paths
hold long, punctuated text; lists of links do not. A path's ratio is smoothed with those of
its neighbours in the same container and fused with those of the containers around it, so
that headings and short paragraphs of an article stand or fall with it. Paths above a
threshold are content. Where a page marks its article, only paths in it compete.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marklake.sources.tables import read_table

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea|title|noscript|template|svg|iframe|xmp)\b(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[/!?a-z][^>]*+>",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"\b(?:class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
HIDDEN = re.compile(r"(?:^|\s)hidden(?=[\s=/]|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.IGNORECASE)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rt rp s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: Opening one of these ends an open paragraph.
CLOSES_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol "
    "p pre section table ul".split()
)
#: Opening one of these ends an open element of the second column, within one of the third.
IMPLIED_ENDS = {
    tag: (frozenset(ended.split()), frozenset(within.split()))
    for tags, ended, within in (
        ("li", "li", "ul ol menu"),
        ("dt dd", "dt dd", "dl"),
        ("td th", "td th", "tr table"),
        ("tr", "tr", "table"),
        ("option", "option", "select datalist"),
    )
    for tag in tags.split()
}
LEFT_OUT_TAGS = frozenset("head nav footer aside form button select dialog menu object canvas audio video".split())
#: Parts of class names, ids and roles that mark an element as something other than main text.
LEFT_OUT_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner navigation nav navbar menu "
    "breadcrumb breadcrumbs sidebar footer masthead comment comments disqus respond replies cookie cookies consent gdpr notice "
    "notices popup modal overlay newsletter subscribe subscription signup login share sharing social related recommended "
    "recommendations widget pagination pager toolbar search complementary contentinfo dialog alert".split()
)
MAIN_TAGS = frozenset(["article", "main"])
PUNCTUATION = re.compile(r"[.,;:!?…。，、！？]")
SPACE = re.compile(r"\s+")


class Block(NamedTuple):
    path: tuple[str, ...]
    text: str


def _names(attributes: str) -> str:
    """Class names, id and roles of a tag, in lower case, with camel case taken apart."""
    names = " ".join("".join(m) for m in NAMES.findall(attributes)) if attributes else ""
    return re.sub(r"(?<=[a-z])(?=[A-Z])", "-", names).lower()


def _left_out(tag: str, attributes: str, stack: list[str]) -> bool:
    if tag in LEFT_OUT_TAGS or tag == "header" and not MAIN_TAGS.intersection(stack):
        return True
    if not attributes or tag in ("html", "body") or tag in MAIN_TAGS:
        return False
    names = re.split(r"[^a-z]+", _names(attributes))
    # A wrapper may be named for what stands beside its content, as in "with-sidebar".
    named = LEFT_OUT_NAMES.intersection(names) and not {"with", "has", "no", "without"}.intersection(names)
    return bool(named or HIDDEN.search(attributes))


def page_blocks(html: str) -> Iterator[Block]:
    """Blocks of text outside left-out elements, in page order, with white space collapsed."""
    stack: list[str] = []
    labels: list[str] = []
    #: Length of the stack at which a left-out element began, or 0.
    skipping = 0
    parts: list[str] = []
    at = 0

    def block() -> Iterator[Block]:
        text = SPACE.sub(" ", unescape("".join(parts))).strip()
        parts.clear()
        if text:
            yield Block(tuple(label for t, label in zip(stack, labels, strict=True) if t not in INLINE), text)

    for token in TOKEN.finditer(html):
        if not skipping:
            parts.append(html[at : token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag in INLINE and tag != "br":
            pass
        elif tag == "br":
            parts.append(" ")
        elif not skipping:
            yield from block()
        if token["close"]:
            if tag in stack:
                depth = len(stack) - 1 - stack[::-1].index(tag)
                # A stray inline end tag does not close the blocks around it.
                if tag not in INLINE or INLINE.issuperset(stack[depth:]):
                    del stack[depth:], labels[depth:]
                    skipping = 0 if depth < skipping else skipping
            continue
        if tag in CLOSES_PARAGRAPH and "p" in stack:
            depth = len(stack) - 1 - stack[::-1].index("p")
            if depth + 1 > skipping and INLINE.issuperset(stack[depth + 1 :]):
                del stack[depth:], labels[depth:]
        if tag in IMPLIED_ENDS:
            ended, within = IMPLIED_ENDS[tag]
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth] in within:
                    break
                if stack[depth] in ended:
                    del stack[depth:], labels[depth:]
                    skipping = 0 if depth < skipping else skipping
                    break
        if tag in VOID or token["attributes"].endswith("/") and tag in INLINE:
            continue
        leave = not skipping and _left_out(tag, token["attributes"], stack)
        stack.append(tag)
        labels.append(f"{tag}.{_names(token['attributes'])}".rstrip("."))
        if leave:
            skipping = len(stack)
    if not skipping:
        parts.append(html[at:])
        yield from block()


def content_paths(blocks: list[Block], threshold: float = 0.1, within: float = 0.01) -> set[tuple[str, ...]]:
    """Paths whose text ratio earns them a place in the main text.

    A path is content if its smoothed ratio, or that of a path beside it, is at least
    ``threshold`` of the page's best. Paths further down in a container of such a path, like
    the items of its lists, need ``within`` of the best for themselves.
    """
    sizes: dict[tuple[str, ...], list[float]] = {}
    for path, text in blocks:
        total = sizes.setdefault(path, [0.0, 0.0])
        total[0] += len(text) * (1 + len(PUNCTUATION.findall(text)))
        total[1] += 1
    ratios = {path: total / count for path, (total, count) in sizes.items()}
    containers: dict[tuple[str, ...], list[tuple[str, ...]]] = {}
    for path in ratios:
        containers.setdefault(path[:-1], []).append(path)
    smooth = {}
    for paths in containers.values():
        for i, path in enumerate(paths):
            near = paths[max(i - 1, 0) : i + 2]
            smooth[path] = max(ratios[path], sum(ratios[p] for p in near) / len(near))
    best = {container: max(smooth[p] for p in paths) for container, paths in containers.items()}
    top = max(best.values(), default=0.0)
    content = set()
    for path, ratio in smooth.items():
        # The page's root and body hold everything, so they say nothing about a path.
        outer = sum(label.split(".")[0] in ("html", "body") for label in path)
        around = [best.get(path[:k], 0.0) for k in range(outer + 1, len(path))]
        beside = around[-1] if around else 0.0
        if max(ratio, beside) >= threshold * top or ratio >= within * top and max(around, default=0.0) >= threshold * top:
            content.add(path)
    return content


def main_text(html: str | None) -> str:
    """The main text of a page, one block a line; empty if there is none."""
    blocks = list(page_blocks(html or ""))
    marked = [b for b in blocks if any(label.split(".")[0] in MAIN_TAGS for label in b.path)]
    content = content_paths(marked or blocks)
    return "\n".join(b.text for b in marked or blocks if b.path in content)


def _extracted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = batch.pop("html").map(main_text).astype(object)
        yield batch.assign(text=texts, n_chars=texts.map(len).astype("int64"))


def extract_main_text(pages: DataFrame, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The columns ``keep`` with ``text``, the main text of each whole page, and ``n_chars``.

    NULL and empty pages, and pages with markup only, have an empty text. Ids may be NULL
    or repeat; other columns are dropped.
    """
    # Ids go through pandas as strings, which keeps NULLs and all digits.
    rows = pages.select(*[F.col(c).cast("string").alias(c) for c in keep], F.col(html_col).alias("html"))
    found = rows.mapInPandas(_extracted, ", ".join(f"`{c}` string" for c in keep) + ", text string, n_chars bigint")
    return found.withColumns({c: F.col(c).cast(pages.schema[c].dataType) for c in keep})


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all ``pages``."""
    return extract_main_text(read_table(spark, folder, "pages"))
