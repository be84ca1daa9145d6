"""Main text of web pages by wrappers inferred for each site.

The tags of a page form a token stream.  Streams of the same host are aligned one
after the other: an element that only some pages have becomes an optional group,
siblings of the same kind become a repeated group, and a text becomes a slot as
soon as another page says something else in its place.  What stays equal is the
site's own, such as a notice on every page.  The result is one expression without
alternatives, the site's wrapper; a page is then read through it, and what fills
the slots of the article is its text.

Aligning pages in another order gives the same wrapper.

Pages of a host are merged in the task that reads them first, so a large site
sends one wrapper per task and not its pages.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from html import unescape
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

BROADCAST_HOSTS = 100_000
"""Hosts up to which the rules (some hundred bytes each) are sent to every task."""
HOSTS_AT_ONCE = 10_000
TAGS_AT_ONCE = 1_000_000
"""Tags of first pages whose wrappers a task holds before it passes them on."""
LENGTH_BITS = 20

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""", re.S)
NAMED = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
RAW = {"script", "style", "template", "textarea", "title", "noscript", "iframe"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark", "q",
          "s", "samp", "small", "span", "strong", "sub", "sup", "time", "u", "var", "wbr"}
VOID = {"area", "base", "col", "embed", "hr", "input", "link", "meta", "param", "source", "track"}
# an element that ends when one of the same kind begins
SIBLINGS = [{"head", "body"}, {"p"}, {"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}, {"option"}]
NEVER_IN_P = {"address", "article", "aside", "blockquote", "div", "dl", "fieldset", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6",
              "header", "hr", "main", "nav", "ol", "p", "pre", "section", "table", "ul"}
CONTENT = {"article", "main"}
NEVER_ASIDE = {"html", "body"} | CONTENT
AROUND_PAGES = {"form", "head"}
"""Asides that on some sites hold the whole page: all of it is one form, or the head has no end."""
ASIDE_TAGS = {"aside", "button", "dialog", "footer", "form", "head", "menu", "nav", "select"} | RAW
ASIDE_NAMES = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "cookie", "cookies",
               "footer", "header", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "share",
               "sidebar", "social", "sponsored", "subscribe"}
TEXT = "#text"


def stream(html: str) -> Iterator[tuple[str, str]]:
    """Events ("open", element), ("close", "") and ("text", raw text) with every element closed.

    An element is its tag with what tells its role, such as ``div.ad``.  Inline
    tags don't show; a line break is white space.
    """
    open_tags: list[str] = []
    place = 0

    def close_to(depth: int) -> Iterator[tuple[str, str]]:
        while len(open_tags) > depth:
            open_tags.pop()
            yield "close", ""

    while place < len(html):
        found = TOKEN.search(html, place)
        if (end := found.start() if found else len(html)) > place:
            yield "text", html[place:end]
        if not found:
            break
        place = found.end()
        closing, tag, rest = found[1], (found[2] or "").lower(), found[3] or ""
        if tag == "br":
            yield "text", " "
        if not tag or tag in INLINE:
            continue
        if closing:
            if tag in open_tags:
                yield from close_to(len(open_tags) - 1 - open_tags[::-1].index(tag))
            continue
        if "p" in open_tags and tag in NEVER_IN_P:
            yield from close_to(len(open_tags) - 1 - open_tags[::-1].index("p"))
        elif open_tags and any(tag in s and open_tags[-1] in s for s in SIBLINGS):
            yield from close_to(len(open_tags) - 1)
        names = {n for m in NAMED.finditer(rest) for n in (m[1] or m[2] or m[3] or "").lower().split()}
        yield "open", ".".join([tag, *sorted(names & ASIDE_NAMES)])
        open_tags.append(tag)
        if tag in RAW:  # its text is no markup
            end = re.compile(f"</{tag}", re.I).search(html, place)
            place = end.start() if end else len(html)
        if tag in VOID:
            yield from close_to(len(open_tags) - 1)
    yield from close_to(0)


# A wrapper element is [name, repeated, optional, parts], its parts sorted by name.  Those of a text are
# [pages, length, first, last]: on how many pages it is, how long all of it is, and the marks of the texts in
# this place, counted from the first one on the page and back from the last one, with None for a slot.


def mark(line: str) -> int:
    """A hash of a text that ends in its length."""
    most = (1 << LENGTH_BITS) - 1
    return xxhash.xxh64_intdigest(line.encode("utf-8", "replace")) & ~most | min(len(line), most)


def aligned(one: list, other: list) -> list:
    """Texts of different pages: those that differ are slots, and so are all that not every page has."""
    n = min(len(one[3]), len(other[3]))
    same = [[a if a == b else None for a, b in zip(x, y)] for x, y in ((one[2], other[2]), (one[3][-n:], other[3][-n:]))]
    return [one[0] + other[0], one[1] + other[1], *same]


def following(one: list, other: list) -> list:
    """Texts of one page, one after the other; ``one`` is extended."""
    one[1] += other[1]
    one[2] += other[2]
    one[3] += other[3]
    return one


def merge(one: list, other: list, texts: Callable[[list, list], list] = aligned) -> list:
    """The least expression of this kind that covers two elements of the same name."""
    return [one[0], one[1] or other[1], one[2] or other[2], (texts if one[0] == TEXT else partial(align, texts=texts))(one[3], other[3])]


def align(one: list, other: list, texts: Callable[[list, list], list] = aligned) -> list:
    """Align the parts of two elements by name; what only one of them has is optional."""
    mine, theirs = {x[0]: x for x in one}, {x[0]: x for x in other}
    out = [merge(x, theirs[x[0]], texts) if x[0] in theirs else [x[0], x[1], True, x[3]] for x in one]
    return sorted(out + [[x[0], x[1], True, x[3]] for x in other if x[0] not in mine], key=itemgetter(0))


def fold(parts: list) -> list:
    """Turn siblings of the same name into one repeated group."""
    groups: dict[str, list] = {}
    for part in parts:
        if part[0] in groups:
            part = merge(groups[part[0]], part, following)
            part[1] = True
        groups[part[0]] = part
    return sorted(groups.values(), key=itemgetter(0))


def page_wrapper(html: str) -> list:
    """The wrapper that fits one page."""
    stack: list = [["", False, False, []]]
    for kind, value in lines(html):
        if kind == "open":
            stack.append([value, False, False, []])
        elif kind == "close":
            stack[-1][3] = fold(stack[-1][3])
            done = stack.pop()
            stack[-1][3].append(done)
        else:
            stack[-1][3].append([TEXT, False, False, [1, len(value), [mark(value)], [mark(value)]]])
    stack[0][3] = fold(stack[0][3])
    return stack[0]


def is_aside(element: str, inside: bool) -> bool:
    """Whether an element is no part of the text around it; a header is one unless it is ``inside`` an article."""
    tag, *names = element.split(".")
    if tag in NEVER_ASIDE:
        return False
    return tag in ASIDE_TAGS or any(n != "header" for n in names) or not inside and "header" in (tag, *names)


def part_of_page(path: str) -> str | None:
    """What text right in the last element of ``path`` can be.

    "inner" is text of an ``article`` or ``main`` element and "outer" text
    elsewhere.  "enclosed" text is in an aside that may hold the article
    itself.  None stands for menus, adverts and the like.
    """
    elements = path.split("/")[1:]
    tags = [e.split(".")[0] for e in elements]
    content = [i for i, tag in enumerate(tags) if tag in CONTENT]
    first, last = (content[0], content[-1]) if content else (len(tags), -1)
    main = max((i for i in content if tags[i] == "main"), default=-1)
    asides = [i for i, e in enumerate(elements) if is_aside(e, i > first)
              and i > main and not (i < last and tags[i] in AROUND_PAGES)]
    if not asides:
        return "inner" if content else "outer"
    return "enclosed" if all(i < last or tags[i] in AROUND_PAGES for i in asides) else None


def content_slots(wrapper: list, pages: int) -> dict[str, list]:
    """Where the article can be, by the wrapper of so many pages.

    For the path of every element with such text: the part of the page that it is,
    and the marks of the site's own texts there by place, counted from 0 on and
    back from -1.  A text is the site's own if it is equal on all pages that have
    the element, and these are two at least and half of the site's.  Where most text is
    equal, the pages are copies of one article and nothing is the site's own.
    """
    found: dict[str, list] = {}
    lengths = Counter()

    def walk(element: list, path: str) -> None:
        for child in element[3]:
            if child[0] != TEXT:
                walk(child, f"{path}/{child[0]}")
            elif part := part_of_page(path):
                on, length, first, last = child[3]
                if on < 2 or 2 * on < pages:
                    first = last = []
                found[path] = [part, {str(i): m for i, m in (*enumerate(first), *enumerate(last, -len(last))) if m is not None}]
                lengths["all"] += length
                lengths["own"] += on * max(sum(m % (1 << LENGTH_BITS) for m in side if m is not None) for side in (first, last))

    walk(wrapper, "")
    copies = 2 * lengths["own"] > lengths["all"]
    return {path: [part, {}] for path, (part, _) in found.items()} if copies else found


def lines(html: str) -> Iterator[tuple[str, str]]:
    """The events of ``stream`` with a text per block, its white space as single blanks; blank ones are left out."""
    parts: list[str] = []
    for kind, value in (*stream(html), ("end", "")):
        if kind == "text":
            parts.append(unescape(value))
            continue
        if line := " ".join("".join(parts).split()):
            yield "text", line
        parts.clear()
        if kind != "end":
            yield kind, value


def main_text(html: str, slots: dict[str, list]) -> str:
    """The article of a page, a line per block.

    The site's own texts are left out before the first slot and after the last; between
    them they are headings and the like.  A page that says nothing else keeps them.
    """
    found, path = [], [""]
    for kind, value in lines(html):
        if kind == "open":
            path.append(f"{path[-1]}/{value}")
        elif kind == "close":
            path.pop()
        elif path[-1] in slots:
            found.append((path[-1], value))
    there, place, texts = Counter(p for p, _ in found), Counter(), []
    for p, line in found:
        part, own = slots[p]
        new = not own or mark(line) not in (own.get(str(place[p])), own.get(str(place[p] - there[p])))
        texts.append((part, line, new))
        place[p] += 1
    parts = article_parts([t for t in texts if t[2]] or texts)
    texts = [t for t in texts if t[0] in parts]
    filled = [i for i, (_, _, new) in enumerate(texts) if new] or [0, len(texts) - 1]
    return "\n".join(line for _, line, _ in texts[filled[0]:filled[-1] + 1])


def article_parts(texts: list[tuple[str, str, bool]]) -> set[str]:
    """The parts of the page that hold the article, by its texts (part, line, whether it fills a slot).

    It is in the inner part if that has any text, else in the outer one.  If asides
    enclose more text than that, the article is taken to be in them.
    """
    size = {part: sum(len(line) for p, line, _ in texts if p == part) for part in ("inner", "outer", "enclosed")}
    return {"inner"} if size["inner"] else {"outer", "enclosed"} if size["enclosed"] > size["outer"] else {"outer"}


def host(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^:/?#]+://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def infer_rules(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """(host, slots): where each host's wrapper can have the article, as JSON.  Pages without a host share one wrapper."""
    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wrappers: dict[str, list] = {}
        count, tags = Counter(), 0

        def emptied() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(list(wrappers), pa.string()), pa.array([count[w] for w in wrappers], pa.int64()),
                                              pa.array([json.dumps(w) for w in wrappers.values()], pa.string())],
                                             ["host", "pages", "wrapper"])
            wrappers.clear()
            count.clear()
            return out

        for batch in batches:
            for site, page in zip(batch.column(0).to_pylist(), batch.column(1)):
                page = page.as_py() or ""
                fitted = page_wrapper(page)
                tags += 0 if site in wrappers else page.count("<")
                wrappers[site] = merge(wrappers[site], fitted) if site in wrappers else fitted
                count[site] += 1
                if len(wrappers) == HOSTS_AT_ONCE or tags > TAGS_AT_ONCE:
                    yield emptied()
                    tags = 0
        yield emptied()

    def joined(group: pa.Table) -> pa.Table:
        first, *rest = (json.loads(w.as_py()) for w in group["wrapper"])
        for wrapper in rest:
            first = merge(first, wrapper)
        slots = content_slots(first, sum(group["pages"].to_pylist()))
        return pa.table({"host": group["host"][:1], "slots": pa.array([json.dumps(slots)], pa.string())})

    return (pages.select(host(F.col(url)).alias("host"), html).mapInArrow(merged, "host string, pages long, wrapper string")
            .groupBy("host").applyInArrow(joined, "host string, slots string"))


def extract_text(pages: DataFrame, rules: DataFrame, url: str = "url", html: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with ``text`` added (or replaced): the article, empty if there is none or the page is null."""
    @arrow_udf("string")
    def read(htmls: pa.Array, slots: pa.Array) -> pa.Array:
        loaded = lru_cache(1000)(json.loads)
        return pa.array([main_text(h.as_py() or "", loaded(s.as_py() or "{}")) for h, s in zip(htmls, slots)], pa.string())

    rules = F.broadcast(rules) if rules.count() <= BROADCAST_HOSTS else rules
    page = F.col("page")
    found = pages.select(F.struct("*").alias("page")).join(rules, host(page[url]) == rules["host"], "left")
    return found.select(*[page[c].alias(c) for c in pages.columns if c != text], read(page[html], F.col("slots")).alias(text))
