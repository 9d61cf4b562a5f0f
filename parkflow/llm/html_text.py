"""The main text of web pages, by what the pages of a host have in common.

Every page votes for the container that holds most of its running text, named by the tags
and classes on the way to it. The votes of all pages of a host settle where that host keeps
its articles, and every page's text is then taken from there.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Set

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkflow.llm.batches import map_columns
from parkflow.llm.components import stored
from parkflow.llm.url_rules import host_of

#: Elements that group blocks; only these and the unwanted ones make up a path.
CONTAINERS = {"html", "body", "main", "article", "section", "div", "table", "tbody", "tr", "td", "center"}
#: Elements that never hold main text.
UNWANTED = {"head", "title", "nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "select", "script", "style",
            "template", "noscript", "svg", "iframe", "object", "textarea"}
#: Words in a class or id that mark such a part in any element, unless it holds most of the page's running text.
UNWANTED_NAMES = {"ad", "ads", "advert", "advertisement", "sponsor", "sponsored", "promo", "banner", "nav", "navbar", "navigation",
                  "menu", "breadcrumb", "breadcrumbs", "header", "masthead", "footer", "sidebar", "widget", "notice", "notices",
                  "cookie", "cookies", "consent", "popup", "modal", "newsletter", "subscribe", "share", "social", "related",
                  "comment", "comments", "reply", "replies", "respond", "disqus"}
#: Elements inside a line of text; all others begin a new block.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Names of parts that often have more text than the article.
DISCUSSIONS = {"comment", "comments", "replies", "disqus"}
#: Elements whose end tag may be left out, by the element that begins next; and how far out they are looked for.
ENDED = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "optgroup": {"option", "optgroup"},
         "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th", "caption"}, "body": {"head"}}
ENDED |= dict.fromkeys(("tbody", "thead", "tfoot"), {"tbody", "thead", "tfoot", "tr", "td", "th", "caption"})
OWNERS = {"ul", "ol", "menu", "dl", "select", "table"}
#: What ends an open paragraph, unless one of the others is between them.
AFTER_P = {"address", "article", "aside", "blockquote", "center", "dd", "details", "dialog", "dir", "div", "dl", "dt", "fieldset",
           "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "li", "main", "menu",
           "nav", "ol", "p", "pre", "search", "section", "summary", "table", "ul"}
P_OWNERS = {"table", "td", "th", "caption", "button", "object"}
#: Characters outside links from which text in another box makes it part of the article; labels and single lines have fewer.
RUNNING_TEXT = 70
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}

#: Comments and declarations, elements whose content is no markup, and tags.
_MARKUP = re.compile(
    r"<!--(?:>|->|.*?(?:--!?>|\Z))|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<raw>script|style|textarea|title|iframe|noscript|template|svg)(?=[\s/>])(?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+>.*?(?:</(?P=raw)(?=[\s/>])[^>]*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)(?:>|\Z)", re.I | re.S)
_NAMES = re.compile(r"""(?<![^\s"'/])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
_CLASS = re.compile(r"""(?<![^\s"'/])class\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)

#: Boxes nested deeper than this count as part of the one around them; the text of a page of open tags would take the square of its length.
DEEPEST = 100

VOTES = "host string, path string, votes long"
TEXTS = "page_id long, url string, text string, n_chars long"


class Open:
    """The elements open at a place of a page, as (tag, path of containers, kind); the first is the page."""

    def __init__(self):
        self.stack, self.counts = [("", "", 0)], Counter()

    def push(self, tag: str, path: str, kind: int) -> None:
        self.stack.append((tag, path, kind))
        self.counts[tag] += 1

    def end(self, tags: set[str], owners: Set[str] = frozenset(), outermost: bool = False) -> None:
        """End the innermost or outermost of these elements, with all inside it, but none around an owner."""
        if not any(self.counts[tag] for tag in tags):
            return
        at = 0
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i][0] in tags:
                at = i
                if not outermost:
                    break
            elif self.stack[i][0] in owners:
                break
        if at:
            self.counts.subtract(tag for tag, *_ in self.stack[at:])
            del self.stack[at:]


def blocks(page: str) -> list[tuple[str, str, bool, int]]:
    """The wanted text of a page as (path of containers, text, whether a new block begins, running text).

    End tags without a beginning are ignored, and missing ones are made up for by the next
    element that cannot be inside or the next end tag further out. Running text is counted in
    characters. Links have none, and a main heading has enough to count as a paragraph.

    Elements named like an unwanted part are told apart by kind: place, tag and names. If one
    kind has more running text than any other and than all elements without such names, it is
    the article's and stays, with what is around it.
    """
    # Kinds of marked elements, each with the one around it; 0 is the page and -1 what never stays.
    kinds: dict[tuple, int] = {(): 0}
    around = [0]
    opened = Open()
    stack = opened.stack
    parts: list[tuple[str, str, bool, int, int]] = []
    last, new, link, heading = 0, True, False, False

    def add(end: int) -> None:
        text = page[last:end]
        size = len(text.strip())
        _, path, kind = stack[-1]
        parts.append((path, text, new, max(size, RUNNING_TEXT) if heading and size else 0 if link else size, kind))

    for found in _MARKUP.finditer(page):
        if found.start() > last and stack[-1][2] >= 0:
            add(found.start())
            new = False
        last = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            new, link, heading = True, False, tag == "h1" and not found["end"]
        elif tag == "a":
            link = not found["end"] and "href" in found["attributes"].lower()
        if found["end"]:
            opened.end({tag})
            continue
        if tag in AFTER_P:
            opened.end({"p"}, P_OWNERS)
        if tag in ENDED:
            opened.end(ENDED[tag], OWNERS, outermost=True)
        if tag in VOID:
            continue
        attributes = found["attributes"]
        names = " ".join("".join(m) for m in _NAMES.findall(attributes)).lower() if "=" in attributes else ""
        marked = bool(names) and tag not in ("html", "body") and not UNWANTED_NAMES.isdisjoint(re.split(r"[^a-z]+", names))
        _, path, kind = stack[-1]
        if kind < 0 or tag in UNWANTED or marked and not DISCUSSIONS.isdisjoint(names.split()):
            kind = -1
        elif marked:
            key = (kind, path, tag, re.sub(r"\d+", "0", names))
            if key not in kinds:
                kinds[key] = len(around)
                around.append(kind)
            kind = kinds[key]
        if tag in CONTAINERS and path.count("/") < DEEPEST:
            classes = " ".join("".join(m) for m in _CLASS.findall(attributes)).lower().split() if names else []
            path += "/" + ".".join([tag, *(re.sub(r"\d+", "0", c) for c in sorted(set(classes)))])
        if tag not in INLINE or kind:
            opened.push(tag, path, kind)
    if last < len(page) and stack[-1][2] >= 0:
        add(len(page))

    sizes = [0] * len(around)
    for *_, size, kind in parts:
        sizes[kind] += size
    kind, wanted = sizes.index(max(sizes)), {0}
    while kind:
        wanted.add(kind)
        kind = around[kind]
    kept, new = [], False
    for path, text, begins, size, kind in parts:
        new |= begins
        if kind in wanted:
            kept.append((path, text, new, size))
            new = False
    return kept


def best_container(page: str) -> str:
    """The path of the container with the most running text.

    A container scores the characters of its own blocks and, for each level further in, half
    as many, so that a box of paragraphs wins over the whole page. The article around the
    winner is taken in its place. Without one, it is the outermost box that adds running text
    from beside the winner, or the next one if it has text of its own such as a heading.
    """
    own: dict[str, int] = defaultdict(int)
    running: dict[str, int] = defaultdict(int)
    for path, text, _, size in blocks(page):
        own[path] += len(text.strip())
        running[path] += size
    scores: dict[str, float] = defaultdict(float)
    for path, size in own.items():
        share = float(size)
        while path and share >= 1:
            scores[path] += share
            path, share = path.rpartition("/")[0], share / 2
    best = max(scores, key=lambda p: (scores[p], p), default="")
    steps = best.split("/")
    tags = [step.partition(".")[0] for step in steps]
    for outer in ("article", "main"):
        if outer in tags:
            return "/".join(steps[:tags.index(outer) + 1])
    parent = best.rpartition("/")[0]
    if len(steps) > 2 and tags[-2] not in ("html", "body") and own.get(parent):
        best = parent
    outer, boxes = best, []
    while outer:
        boxes.append(outer)
        outer = outer.rpartition("/")[0]
    # Running text by the innermost of these boxes that it is in.
    added = dict.fromkeys(boxes, 0)
    for path, size in running.items():
        while path and path not in added:
            path = path.rpartition("/")[0]
        if path:
            added[path] += size
    beside = 0
    for outer in boxes[1:]:
        beside += added[outer]
        if beside >= RUNNING_TEXT:
            best, beside = outer, 0
    return best


def within(path: str, outer: str) -> bool:
    return path == outer or path.startswith(outer + "/")


def text_from(page: str, path: str) -> str | None:
    """The text in all containers at ``path``, its blocks joined by a space; None if there is none."""
    parts = []
    for at, text, new, _ in blocks(page):
        if within(at, path):
            parts += [" ", text] if new else [text]
        elif new:
            parts.append(" ")
    return " ".join(html.unescape("".join(parts)).split()) or None


def extract_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """One row per page with its main text, and the text's length in characters.

    Pages where the host's usual container is missing or empty fall back on their own best
    one. Null and empty pages have an empty text. Pages without a host vote together.
    """
    source = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(page).alias("html"),
                          host_of(F.col(url)).alias("host"))

    def vote(batch: pa.RecordBatch) -> dict:
        votes: dict[tuple[str, str], int] = defaultdict(int)
        for host, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if text and (path := best_container(text)):
                votes[host, path] += 1
        hosts, paths = zip(*votes) if votes else ((), ())
        return {"host": pa.array(hosts, pa.string()), "path": pa.array(paths, pa.string()), "votes": pa.array(votes.values(), pa.int64())}

    votes = map_columns(source.select("host", "html"), vote, VOTES).groupBy("host", "path").agg(F.sum("votes").alias("votes"))
    # Stored, so that Spark knows its size: while it is small, the pages stay where they are.
    usual = stored(votes.groupBy("host").agg(F.max_by("path", F.struct("votes", "path")).alias("path")), "host-paths")

    def extract(batch: pa.RecordBatch) -> dict:
        texts = []
        for text, path in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
            text = text or ""
            texts.append((path and text_from(text, path)) or text_from(text, best_container(text)) or "")
        return {"page_id": batch.column(0), "url": batch.column(1), "text": pa.array(texts, pa.string()),
                "n_chars": pa.array(map(len, texts), pa.int64())}

    return map_columns(source.join(usual, "host", "left").select("page_id", "url", "html", "path"), extract, TEXTS)
