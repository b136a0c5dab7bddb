"""Main text of web pages, found with a wrapper that is inferred per host.

A page becomes a tree of its block elements, in which text is a slot.  Trees of one host are aligned
one after another: elements that both have are merged, elements that only one has become optional,
and runs of equal neighbours become repeated.  The result is a regular expression without unions
that generates all pages of the host.  Its slots carry how much text and link text they held, which
shows where the host keeps its articles.  That part is then read from every page.

Wrappers are merged where the pages are, then in salted groups per host, so a host with a large
part of all pages is no hot spot.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capturelake.llm.texts import column
from capturelake.sources.tables import read_table

#: Elements whose content is never text for readers.
UNSEEN = "script|style|template|noscript|svg|iframe|object|select|textarea|math|canvas|title"
#: Elements inside a line of text; all others begin and end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end when the next of their kind begins.
SELF_ENDING = frozenset("p li dt dd tr td th option".split())
#: Elements and words in class, id or role that mark what surrounds an article.
AROUND_TAGS = frozenset("nav footer aside form button dialog menu head".split())
AROUND_WORDS = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer menu "
                         "nav navbar navigation newsletter notice popup promo related share sharing sidebar social sponsored subscribe widget".split())
ARTICLE_TAGS = ("article", "main")
#: Elements that hold articles whatever their class says, as in <body class="has-sidebar">.
NEVER_AROUND = frozenset(("", "html", "body", *ARTICLE_TAGS))
#: Text that is more than separators and entities.
WORDED = re.compile(r"(?:&#?\w+;|[\W_])*+\w")

TOKEN = re.compile(rf"<!--.*?(?:-->|\Z)|<(?P<unseen>{UNSEEN})\b[^>]*+>.*?(?:</(?P=unseen)\s*>|\Z)"
                   r"|<(?P<end>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9:-]*+)(?P<rest>(?:[^<>\"']|\"[^\"]*+\"|'[^']*+'|[\"'])*+)>|<[!?][^>]*+>|(?P<text>[^<]++|<)",
                   re.S | re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
SALTS = (64, 1)


class Element:
    """A block element: ``parts`` holds its text pieces and elements in page order."""

    __slots__ = ("label", "parts", "around")

    def __init__(self, tag: str, names: str = ""):
        words = re.findall(r"[a-z]+", names.lower())
        self.label = ".".join([tag, *words])
        self.parts: list[str | Element] = []
        self.around = _marks_surroundings(tag, words)


def parse(html: str) -> Element:
    """The tree of a page; tags that are never closed, or closed without being open, do no harm."""
    root = Element("")
    open_, links = [("", root)], 0
    for token in TOKEN.finditer(html):
        tag = token["tag"]
        if token["text"]:
            open_[-1][1].parts.append(("\1" if links else "") + token["text"])
        elif not tag:
            continue
        elif (tag := tag.lower()) in INLINE:
            links = max(0, links + (-1 if token["end"] else 1)) if tag == "a" else links
        elif tag in VOID:
            open_[-1][1].parts.append(" ")
        elif token["end"]:
            for depth in range(len(open_) - 1, 0, -1):
                if open_[depth][0] == tag:
                    del open_[depth:]
                    links = 0
                    break
        else:
            if tag in SELF_ENDING and open_[-1][0] == tag:
                open_.pop()
            element = Element(tag, " ".join("".join(x) for x in NAMES.findall(token["rest"])))
            open_[-1][1].parts.append(element)
            open_.append((tag, element))
    return root


def blocks(element: Element, everything: bool = False, kept: frozenset[str] = frozenset()) -> Iterator[str]:
    """The text of each block below ``element`` in page order, without what surrounds an article.

    Elements with a label in ``kept`` are no surroundings.
    """
    stack, line = [iter(element.parts)], []
    while stack:
        for part in stack[-1]:
            if isinstance(part, str):
                line.append(part.replace("\1", ""))
                continue
            yield " ".join(unescape("".join(line)).split())
            line = []
            if everything or not part.around or part.label in kept:
                stack.append(iter(part.parts))
                break
        else:
            stack.pop()
            yield " ".join(unescape("".join(line)).split())
            line = []


# A wrapper is [label, optional, repeated, characters, characters in links, parts].

def wrapper_of(element: Element, depth: int = 0) -> list:
    """The wrapper of one page: its own tree with repeated neighbours folded."""
    parts, text, links = [], 0, 0
    for part in element.parts:
        if isinstance(part, str):
            size = len(part.strip("\1 \n\t"))
            text, links = text + size, links + (size if part[0] == "\1" or not WORDED.match(part) else 0)
        elif depth < 60:
            parts.append(wrapper_of(part, depth + 1))
    return [element.label, False, False, text, links, fold(parts)]


def fold(parts: list) -> list:
    """Merge neighbouring groups of up to three parts that repeat."""
    out: list = []
    for part in parts:
        out.append(part)
        for size in (1, 2, 3):
            if len(out) >= 2 * size and [p[0] for p in out[-size:]] == [p[0] for p in out[-2 * size:-size]]:
                merged = [merge(a, b) for a, b in zip(out[-2 * size:-size], out[-size:])]
                for m in merged:
                    m[2] = True
                out[-2 * size:] = merged
                break
    return out


def merge(a: list, b: list) -> list:
    """The smallest wrapper here that generates what either of two with the same label does."""
    return [a[0], a[1] or b[1], a[2] or b[2], a[3] + b[3], a[4] + b[4], align(a[5], b[5])]


def align(a: list, b: list) -> list:
    """Merge two sequences along a longest common subsequence of labels; what only one has is optional."""
    if [p[0] for p in a] == [p[0] for p in b]:
        return [merge(x, y) for x, y in zip(a, b)]
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a) - 1, -1, -1):
        for j in range(len(b) - 1, -1, -1):
            best[i][j] = best[i + 1][j + 1] + 1 if a[i][0] == b[j][0] else max(best[i + 1][j], best[i][j + 1])
    out, i, j = [], 0, 0
    while i < len(a) or j < len(b):
        if i < len(a) and j < len(b) and a[i][0] == b[j][0]:
            out.append(merge(a[i], b[j]))
            i, j = i + 1, j + 1
        elif j == len(b) or i < len(a) and best[i + 1][j] >= best[i][j + 1]:
            out.append([a[i][0], True, *a[i][2:]])
            i += 1
        else:
            out.append([b[j][0], True, *b[j][2:]])
            j += 1
    return fold(out)


def expression(wrapper: list) -> str:
    """The wrapper as a regular expression over tags, with # for text."""
    inner = ("#" if wrapper[3] else "") + "".join(map(expression, wrapper[5]))
    body = f"<{wrapper[0]}>{inner}</{wrapper[0].split('.')[0]}>" if wrapper[0] else inner
    return f"({body}){'*' if wrapper[1] and wrapper[2] else '+' if wrapper[2] else '?'}" if wrapper[1] or wrapper[2] else body


def article_path(wrapper: list) -> list[str]:
    """Labels from the top of the page down to the element that holds the host's articles.

    That is the article element with most text outside links.  A host without one keeps its articles
    where, going down, more than one element has text outside links, apart from surroundings.
    """
    kept = text_holders(wrapper)

    def around(w: list) -> bool:
        return _around(w[0]) and w[0] not in kept

    def prose(w: list) -> int:
        return 0 if around(w) else w[3] - w[4] + sum(map(prose, w[5]))

    def named(w: list, path: list[str]) -> Iterator[tuple[int, list[str]]]:
        for part in w[5]:
            if not around(part):
                if part[0].split(".")[0] in ARTICLE_TAGS:
                    yield prose(part), [*path, part[0]]
                yield from named(part, [*path, part[0]])

    found = max(named(wrapper, []), key=lambda x: (x[0], len(x[1])), default=None)
    if found and found[0]:
        return found[1]
    path, here = [], wrapper
    while here[3] == here[4]:
        texts = [part for part in here[5] if prose(part)]
        if len(texts) != 1 or texts[0][2] or texts[0][0].split(".")[0] in ("p", "table", "ul", "ol"):
            break
        here = texts[0]
        path.append(here[0])
    return path


def text_holders(wrapper: list) -> frozenset[str]:
    """Labels that sound like surroundings, of elements that hold most of the host's text outside links."""
    sizes: dict[str, int] = {}

    def size(w: list) -> int:
        total = w[3] - w[4] + sum(map(size, w[5]))
        if _around(w[0]):
            sizes[w[0]] = max(total, sizes.get(w[0], 0))
        return total

    total = size(wrapper)
    return frozenset(label for label, n in sizes.items() if 2 * n > total)


def _marks_surroundings(tag: str, words: list[str]) -> bool:
    return tag not in NEVER_AROUND and (tag in AROUND_TAGS or not AROUND_WORDS.isdisjoint(words))


def _around(label: str) -> bool:
    tag, *words = label.split(".")
    return _marks_surroundings(tag, words)


def main_text(html: str, path: list[str] | None, kept: frozenset[str] = frozenset()) -> str:
    """The text at ``path``; a page that lacks it is read by the wrapper of itself alone."""
    page = parse(html)
    for way in (path, None):
        if way is None:
            own = wrapper_of(page)
            way, kept = article_path(own), text_holders(own)
        found, below_header = [page], False
        for label in way:
            below_header |= any(isinstance(p, Element) and p.label.split(".")[0] == "header" for e in found for p in e.parts)
            found = [p for e in found for p in e.parts if isinstance(p, Element) and p.label == label]
        if found:
            skip_headers = not below_header and (not way or way[-1].split(".")[0] not in ARTICLE_TAGS)
            for e in found:
                _mark_headers(e, skip_headers)
            return " ".join(b for e in found for b in blocks(e, kept=kept) if b)
    return ""


def _mark_headers(element: Element, around: bool) -> None:
    """The first header outside an article belongs to the page, one inside it or further down to the article."""
    if around:
        for part in element.parts:
            if isinstance(part, Element) and part.label.split(".")[0] == "header":
                part.around = True


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper) from ``pages`` (host, html): one wrapper per host, as JSON."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merged: dict[str, list] = {}
            for host, html in zip(batch.column(0).to_pylist(), batch.column(1)):
                wrapper = wrapper_of(parse(html.as_py()))
                merged[host] = merge(merged[host], wrapper) if host in merged else wrapper
            yield pa.RecordBatch.from_arrays([pa.array(merged, pa.string()), pa.array([json.dumps(w) for w in merged.values()], pa.string())], ["host", "wrapper"])

    def together(group: pd.DataFrame) -> pd.DataFrame:
        first, *rest = map(json.loads, sorted(group["wrapper"]))
        for wrapper in rest:
            first = merge(first, wrapper)
        return pd.DataFrame({"host": [group["host"].iloc[0]], "wrapper": [json.dumps(first)]})

    wrappers = pages.select("host", "html").mapInArrow(partial, "host string, wrapper string")
    for salts in SALTS:
        wrappers = wrappers.groupBy("host", F.pmod(F.xxhash64("wrapper"), F.lit(salts)).alias("salt")).applyInPandas(together, "host string, wrapper string")
    return wrappers


def page_texts(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """(page_id, url, text, n_chars): the article of each page, without what surrounds it.

    White space inside a block becomes one space, and one space joins blocks.  A null or empty page
    has an empty text.  Pages without a host in their address share one wrapper.
    """
    rows = pages.select(column(page_id).alias("page_id"), column(url).alias("url"), F.coalesce(column(html).cast("string"), F.lit("")).alias("html"),
                        F.coalesce(F.lower(F.regexp_extract(column(url), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit("")).alias("host"))

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wrappers = [json.loads(w.as_py()) for w in batch.column(1)]
            lists = [pa.array([list(find(w)) for w in wrappers], pa.list_(pa.string())) for find in (article_path, text_holders)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *lists], ["of", "path", "kept"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py(), path.as_py(), frozenset(kept.as_py() or ())) for page, path, kept in zip(*batch.columns[2:5])]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    known = infer_wrappers(rows).mapInArrow(paths, "of string, path array<string>, kept array<string>")
    joined = rows.join(known, F.col("host") == F.col("of"), "left").select("page_id", "url", "html", "path", "kept")
    kind = dict(rows.dtypes)
    return joined.mapInArrow(read, f"page_id {kind['page_id']}, url {kind['url']}, text string").withColumn("n_chars", F.length("text").cast("long"))


def page_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_texts(read_table(spark, tables_dir, "pages"))
