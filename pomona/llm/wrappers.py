"""Main text of web pages by wrappers that are inferred for each host.

Pages of one host come from one template. Their token streams are aligned one
after another into a union-free regular expression: tokens that all pages
share stay, differing strings become text slots, neighbours of one kind become
a repeated group, and what some pages lack becomes optional. The wrapper tells
which elements of a page hold text of its own and which repeat the template.
Of those with text of its own, an article or main element holds the article.
"""

from __future__ import annotations

import html
import json
import re
import zlib
from collections.abc import Generator, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona.llm.frames import read_table, stored

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|iframe|textarea|title)\b.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][\w:-]*)((?:"[^"]*"|'[^']*'|[^'"<>])*+)>"""
    r"|<[a-zA-Z/!?][^<>]*(?:>|\Z)|([^<]+|<)",
    re.DOTALL | re.IGNORECASE,
)
_CLASS = re.compile(r"""\b(?:class|id|role)\s*=\s*["']?([^"'>]*)""", re.IGNORECASE)
# Elements that run on inside a line of text.
INLINE = set("a abbr b bdi bdo cite code del dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track".split())
# Elements that end where one of the tags begins, within the nearest of the last elements.
_CELLS, _ROWS = {"td", "th"}, {"td", "th", "tr", "caption", "colgroup"}
_ITEMS = {"ul", "ol", "menu", "dl", "td", "th", "article", "main", "section", "aside"}
ENDS = {
    **dict.fromkeys(("td", "th"), (_CELLS | {"caption", "colgroup"}, {"table", "tr"})),
    "tr": (_ROWS, {"table", "thead", "tbody", "tfoot"}),
    **dict.fromkeys(("thead", "tbody", "tfoot"), (_ROWS | {"thead", "tbody", "tfoot"}, {"table"})),
    "li": ({"li"}, _ITEMS),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, _ITEMS)),
    "option": ({"option"}, {"select", "datalist", "optgroup"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    **dict.fromkeys(("rt", "rp"), ({"rt", "rp"}, {"ruby"})),
}
# Elements that hold the article, and elements or class names that hold none of it.
MAIN = {"article", "main"}
ASIDE = set("nav header footer aside form button select menu dialog".split())
ASIDE_NAMES = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer header menu nav navigation "
    "newsletter notice popup promo related share sidebar social sponsor subscribe".split()
)
# Words that make a longer class name such a part: after its first word (comment-list), or before its last (site-footer).
PART_ENDS = set("area banner bar block box button buttons container form icons item items link links list message panel posts section slot thread unit widget wrap wrapper".split())
PART_STARTS = set("blog main page post reader site user".split())
# A class name made by a program: with a digit, or with five consonants in a row.
_GENERATED = re.compile(r"\d|[b-df-hj-np-tv-xz]{5}")
#: Pages that share an element's text before it counts as part of the template within an article.
TEMPLATE_PAGES = 10


def _names_aside(name: str) -> bool:
    """Whether a class name tells of a menu, comments or the like; "no-sidebar" and "has-comments" do not."""
    words = re.split("[-_]+", name)
    if len(words) == 1:
        return name in ASIDE_NAMES
    return words[0] in ASIDE_NAMES and words[-1] in PART_ENDS or words[0] in PART_STARTS and words[-1] in ASIDE_NAMES - {"header"}


def text_blocks(page: str) -> Iterator[tuple[tuple[str, ...], str]]:
    """Each block of text in a page with the elements around it, outermost first.

    An article or main element also gives an empty text where it begins.
    """
    path: list[str] = []
    tags: list[str] = []
    held: list[str] = []

    def cut(depth: int) -> None:
        del path[depth:], tags[depth:]

    def block() -> Iterator[tuple[tuple[str, ...], str]]:
        text = " ".join(html.unescape("".join(held)).split())
        held.clear()
        if text:
            yield tuple(path), text

    for m in _TOKEN.finditer(page):
        _, closing, tag, attributes, text = m.groups()
        if text:
            held.append(text)
        elif tag and (tag := tag.lower()) not in INLINE:
            yield from block()
            if tag in VOID:
                continue
            if closing:
                if tag in tags:
                    cut(len(tags) - 1 - tags[::-1].index(tag))
                continue
            if tag in ENDS:
                ended, within = ENDS[tag]
                first = len(tags)
                for i in range(len(tags) - 1, -1, -1):
                    if tags[i] in ended:
                        first = i
                    elif tags[i] in within:
                        break
                cut(first)
            if tags and tags[-1] in ("p", "h1", "h2", "h3", "h4", "dt"):
                cut(len(tags) - 1)  # a paragraph ends where the next block begins
            tags.append(tag)
            names = " ".join(_CLASS.findall(attributes)).lower()
            # Generated names differ from page to page, and would keep like elements apart.
            known = sorted({n for n in names.split() if not _GENERATED.search(n)})
            path.append(".".join([tag, *known]) + "!" * any(map(_names_aside, names.split())))
            if tag in MAIN:
                yield tuple(path), ""
    yield from block()


# A wrapper node is [label, repeated, optional, text, children, pages]; text is
# a constant, or None for a slot. Pages counts those that have the node.


def _unrolled(step: Generator):
    """The result of a recursive function that yields its inner calls, for pages nested to any depth."""
    steps, value = [step], None
    while steps:
        try:
            steps.append(steps[-1].send(value))
            value = None
        except StopIteration as done:
            steps.pop()
            value = done.value
    return value


def page_wrapper(page: str) -> list:
    """The wrapper of one page: its blocks as a tree, with neighbours of one kind as one repeated node."""
    root = ["", False, False, None, [], 1]
    before: tuple[str, ...] = ()
    for path, text in text_blocks(page):
        if not text:
            continue
        node = root
        same = next((i for i, (x, y) in enumerate(zip(path, before, strict=False)) if x != y), min(len(path), len(before)))
        for depth, label in enumerate(path):
            children = node[4]
            if not children or children[-1][0] != label:
                children.append([label, False, False, None, [], 1])
            elif depth >= same or depth == len(path) - 1:
                children[-1][1] = True
            node = children[-1]
        leaf = node[4][-1] if node[4] and node[4][-1][0] == "#" else None
        if leaf:  # several texts of one kind are alike on two pages only if all of them are
            leaf[3] = zlib.crc32(text.encode(errors="replace"), zlib.crc32(str(leaf[3]).encode(errors="replace")))
        else:
            node[4].append(["#", False, False, text, [], 1])
        before = path
    return root


def align(a: list, b: list) -> list:
    """The wrapper of all pages of two wrappers."""
    return _unrolled(_align(a, b))


def _align(a: list, b: list) -> Generator:
    left, right, out, at = a[4], b[4], [], 0
    for child in left:
        match = next((k for k in range(at, len(right)) if right[k][0] == child[0]), None)
        if match is None:
            out.append([*child[:2], True, *child[3:]])
            continue
        out += [[*x[:2], True, *x[3:]] for x in right[at:match]]
        out.append((yield _align(child, right[match])))
        at = match + 1
    out += [[*x[:2], True, *x[3:]] for x in right[at:]]
    joined: list = []
    for child in out:  # optional neighbours of one kind are one repeated group
        if joined and joined[-1][0] == child[0]:
            joined[-1] = yield _align(joined[-1], child)
            joined[-1][1] = True
        else:
            joined.append(child)
    return [a[0], a[1] or b[1], a[2] or b[2], a[3] if a[3] == b[3] else None, joined, a[5] + b[5]]


def expression(node: list) -> str:
    """A wrapper as a regular expression over tags and text slots."""
    return _unrolled(_expression(node))


def _expression(node: list) -> Generator:
    parts = []
    for child in node[4]:
        parts.append((yield _expression(child)))
    inner = "".join(parts)
    body = (node[3] if isinstance(node[3], str) else "#TEXT") if node[0] == "#" else f"<{node[0]}>{inner}</>" if node[0] else inner
    return f"({body})" + ("*" if node[1] and node[2] else "+" if node[1] else "?") if node[1] or node[2] else body


def flat(wrapper: list) -> str:
    """A wrapper as JSON: its nodes in order, each with its number of children in their place."""
    out, left = [], [wrapper]
    while left:
        node = left.pop()
        out.append([*node[:4], len(node[4]), node[5]])
        left += reversed(node[4])
    return json.dumps(out)


def from_flat(text: str) -> list:
    """The wrapper that :func:`flat` has written."""
    ready: list = []
    for node in reversed(json.loads(text)):
        count = node[4]
        node[4] = ready[len(ready) - count :][::-1]
        del ready[len(ready) - count :]
        ready.append(node)
    return ready[0]


def _aside(label: str) -> bool:
    tag = label.rstrip("!").partition(".")[0]
    return tag in ASIDE or label.endswith("!") and tag not in MAIN and tag not in ("html", "body")


@lru_cache(maxsize=10_000)
def _place(path: tuple[str, ...]) -> str:
    """Whether text stands in an article ("main"), in one that may be a comment or the like ("framed"), "outside", or "aside"."""
    at = next((i for i, label in enumerate(path) if label.partition(".")[0].rstrip("!") in MAIN), len(path))
    around = any(map(_aside, path[:at]))
    if any(map(_aside, path[at:])) or around and at == len(path):
        return "aside"
    if at == len(path):
        return "outside"
    # Readers' comments are often articles, too; they stand back where a page has another one.
    return "framed" if around or any(label.endswith("!") for label in path[at:]) else "main"


def article_slots(wrapper: list) -> list[str]:
    """The paths of the elements that hold text of a page's own, outside menus and the like.

    Text that pages share is part of the template; text known from one page
    is not, if it stands in an element. Within an article that differs from page to page, only a named
    element can be part of the template, once TEMPLATE_PAGES pages share its text.
    """
    found, fixed, varied, left = [], [], False, [(wrapper, ())]
    while left:
        node, path = left.pop()
        for child in node[4]:
            if child[0] != "#":
                left.append((child, (*path, child[0])))
                continue
            place, slot = _place(path), child[3] is None
            if place == "outside" and (slot or isinstance(child[3], int) or path and child[5] == 1):
                found.append("/".join(path))
            elif place in ("main", "framed"):
                varied |= slot
                named = "." in path[-1] and path[-1].partition(".")[0] not in MAIN
                (fixed if named and not slot and child[5] >= TEMPLATE_PAGES else found).append("/".join(path))
    return found if varied else found + fixed


def article(page: str, slots: set[str]) -> str:
    """The main text of a page, given the :func:`article_slots` of its host."""
    blocks = [(_place(path), path, text) for path, text in text_blocks(page)]
    if any(place == "main" for place, _, _ in blocks):
        blocks = [b for b in blocks if b[0] == "main" and b[2]]
    else:
        blocks = [b for b in blocks if b[0] in ("framed", "outside") and b[1] and b[2]]
    # Copies of one page share all their text, which is no template then.
    return " ".join(text for _, _, text in [b for b in blocks if "/".join(b[1]) in slots] or blocks)


def _host_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One wrapper for all pages of a host that a task reads."""
    found: dict[str, list] = {}
    for batch in batches:
        for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
            new = page_wrapper(page or "")
            found[host] = align(found[host], new) if host in found else new
    yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(map(flat, found.values()), pa.string())], names=["host", "wrapper"])


def _joined(wrappers: pa.Table) -> pa.Table:
    whole = None
    for wrapper in sorted(wrappers["wrapper"].to_pylist()):
        new = from_flat(wrapper)
        whole = align(whole, new) if whole else new
    return pa.table({"host": wrappers["host"][:1], "wrapper": [flat(whole)], "slots": pa.array([article_slots(whole)], pa.list_(pa.string()))})


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``(host, wrapper, slots)`` from ``(host, html)`` pages.

    Each task aligns its own pages first, so a host of any size sends one
    wrapper a task.
    """
    partial = pages.select("host", "html").mapInArrow(_host_wrappers, "host string, wrapper string")
    return partial.groupBy("host").applyInArrow(_joined, "host string, wrapper string, slots array<string>")


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for page, slots in zip(batch.column("_html").to_pylist(), batch.column("_slots").to_pylist(), strict=True):
            texts.append(article(page or "", set(slots or ())))
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)``: the article of each page of ``(page_id, url, html)``; empty if it has none.

    Pages without a URL or host share one wrapper. Null and empty pages have empty text.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1)), F.lit(""))
    named = pages.select("page_id", "url", "html", host.alias("host"))
    # One row for each host. Where they are few, Spark sends them to the pages; else it splits the pages of a large host.
    slots = stored(infer_wrappers(named).select("host", F.col("slots").alias("_slots")), "wrappers")
    joined = named.join(slots, "host", "left").select("page_id", "url", F.col("html").alias("_html"), "_slots")
    page_type = pages.schema["page_id"].dataType.simpleString()
    return joined.mapInArrow(_extract, f"page_id {page_type}, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return main_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
