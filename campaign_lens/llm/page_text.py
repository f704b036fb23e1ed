"""Main text of web pages, found with wrappers inferred from pages of one host.

A page is read as a stream of block elements and text slots. Streams of the same
host are aligned one after another: elements that repeat side by side fold into a
repeated group, elements that only some pages have become optional, and texts
become slots. The result is one union-free expression per host, its wrapper. For
the slots of each element path it is also known how much text they hold and whether
that text differs between pages. What every page repeats is the host's template;
the rest of the main part, without menus, adverts, forms and comments, is the text.
"""

from __future__ import annotations

import html
import json
import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher
from typing import NamedTuple
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaign_lens.llm.tables import written

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe|title)\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?][^>]*>|[^<]+|<",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
#: Elements that stand inside a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base col embed hr input link meta param source track".split())
#: Opening one of these ends an open paragraph or an open element of its own kind.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
MAIN = frozenset({"article", "main"})
#: Elements that are not main text, and words in an element's class, id or role that suggest so.
OTHER = frozenset("nav footer aside form button select menu dialog head".split())
OTHER_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo promotion banner sidebar menu nav navbar navigation breadcrumb breadcrumbs footer"
    " masthead cookie cookies consent notice notices alert popup modal overlay newsletter subscribe signup login share sharing social related"
    " recommended comment comments reply replies disqus discussion respond widget pagination pager complementary contentinfo search".split()
)
#: Names that by themselves say what an element is, alone or with words of layout.
PLAIN_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsor promo banner sidebar menu nav navbar navigation breadcrumb breadcrumbs footer masthead cookie cookies consent"
    " notice notices popup modal overlay newsletter subscribe signup login comment comments disqus widget pagination pager complementary contentinfo".split()
)
LAYOUT_NAMES = frozenset("area bar block bottom box container inner item left list outer right section top wrap wrapper".split())
COMMENTS = frozenset("comment comments reply replies disqus".split())
CONTROLS = frozenset("form button select menu".split())
TEXT = "#"
HEADING = re.compile(r"h[1-6]\b")
#: A slot is template if this share of a host's pages has it, always with one text.
#: Fewer pages than ``TEMPLATE_PAGES`` may be versions of one article.
TEMPLATE_SHARE, TEMPLATE_PAGES = 0.9, 3


class Block(NamedTuple):
    """A block of text and its elements, outermost first.

    An element is its tag, and its class, id and role names after dots.
    ``opened`` numbers the elements in page order; ``linked`` is the share of the
    text that is links.
    """

    path: tuple[str, ...]
    text: str
    opened: tuple[int, ...]
    linked: float


def blocks(page: str) -> list[Block]:
    """The blocks of text of a page, in order."""
    path: list[str] = []
    opened: list[int] = []
    found: list[Block] = []
    held: list[str] = []
    links: list[str] = []
    count, link = 0, None  # link: how many elements are around the open link

    def end_block() -> None:
        if text := " ".join(html.unescape("".join(held)).split()):
            found.append(Block(tuple(path), text, tuple(opened), sum(map(len, links)) / sum(map(len, held))))
        held.clear()
        links.clear()

    for token in TOKEN.finditer(page):
        closing, tag = token[2], (token[3] or "").lower()
        if not tag:
            if token[0][0] != "<" or token[0] == "<":
                held.append(token[0])
                if link is not None:
                    links.append(token[0])
        elif tag in INLINE:
            if tag == "a":
                link = None if closing else len(path)
            if tag == "br":
                held.append(" ")
        else:
            end_block()
            tags = [x.partition(".")[0] for x in path]
            if closing:
                if tag in tags:
                    del path[len(tags) - 1 - tags[::-1].index(tag) :]
                    del opened[len(path) :]
                    if link is not None and link > len(path):
                        link = None
                continue
            if tags and (tags[-1] == "p" or tags[-1] in CLOSES.get(tag, ())):
                path.pop()
                opened.pop()
                if link is not None and link > len(path):
                    link = None
            if tag not in VOID:
                names = {w for m in NAMES.finditer(token[4]) for w in re.findall(r"[a-z]+", (m[1] or m[2] or m[3] or "").lower())}
                path.append(".".join([tag, *sorted(names)]))
                opened.append(count)
                count += 1
    end_block()
    return found


def _named(element: str, words: frozenset[str]) -> bool:
    tag, *names = element.split(".")
    return tag not in MAIN | {"body", "html"} and not words.isdisjoint(names)


def _plainly_other(element: str) -> bool:
    """Whether an element's names leave no doubt: ``cookie-notice`` does not, ``social-policy`` does."""
    names = set(element.split(".")[1:])
    return _named(element, PLAIN_NAMES) and names <= PLAIN_NAMES | LAYOUT_NAMES


def _content(path: tuple[str, ...], main: bool = False, by_name: bool = True) -> bool:
    """Whether no element is of a kind, or outside the main text has a name, that holds other text."""
    for element in path:
        tag = element.partition(".")[0]
        if tag in OTHER or (not main and (tag == "header" or (by_name and _named(element, OTHER_NAMES)))):
            return False
        main = main or tag in MAIN
    return True


def surplus_elements(found: list[Block], fixed: set[tuple[str, ...]]) -> set[int]:
    """Numbers of the elements that hold other text by their name, or by name and content.

    Many a name proves nothing alone: a paper has a discussion. Then at least half of
    the content must be links, controls or template, or it must be a list of comments.
    """
    whole, other = Counter(), Counter()
    alike: dict[tuple[str, ...], set[int]] = {}
    surplus = set()
    for path, text, opened, linked in found:
        tags = [x.partition(".")[0] for x in path]
        share = 1.0 if path in fixed or not CONTROLS.isdisjoint(tags) else linked
        for depth, (element, number) in enumerate(zip(path, opened, strict=True)):
            if _plainly_other(element):
                surplus.add(number)
            elif _named(element, OTHER_NAMES):
                whole[number] += len(text)
                other[number] += share * len(text)
                if _named(element, COMMENTS):
                    alike.setdefault(path[: depth + 1], set()).add(number)
                    if tags[depth] == "li" or any(tags[k] in {"li", "article"} or _named(path[k], COMMENTS) for k in range(depth + 1, len(path))):
                        surplus.add(number)
    return surplus.union(*(x for x in alike.values() if len(x) > 1), (x for x in whole if 2 * other[x] >= whole[x]))




# A wrapper is a list of items [how often, element, items inside]; how often is
# "" (once), "?" (optional), "+" (repeated) or "*" (both).


def _often(a: str, b: str) -> str:
    repeated, optional = "+" in a + b or "*" in a + b, "?" in a + b or "*" in a + b
    return "*" if repeated and optional else "+" if repeated else "?" if optional else ""


def align(a: list, b: list) -> list:
    """The tightest union-free expression that covers both lists of items."""
    out = []
    for kind, i, j, k, m in SequenceMatcher(None, [x[1] for x in a], [x[1] for x in b], autojunk=False).get_opcodes():
        if kind == "equal":
            out += [[_often(x[0], y[0]), x[1], align(x[2], y[2])] for x, y in zip(a[i:j], b[k:m], strict=True)]
        else:
            out += [[_often(x[0], "?"), x[1], x[2]] for x in [*a[i:j], *b[k:m]]]
    return fold(out)


def fold(items: list) -> list:
    """Join neighbours of one kind, and runs of several kinds, into repeated groups."""
    out: list = []
    for item in items:
        out.append(item)
        for n in range(1, len(out) // 2 + 1):
            last, before = out[-n:], out[-2 * n : -n]
            if [x[1] for x in last] == [x[1] for x in before]:
                joined = [[_often(x[0], y[0]), x[1], align(x[2], y[2])] for x, y in zip(before, last, strict=True)]
                group = [["+" if "?" not in joined[0][0] else "*", joined[0][1], joined[0][2]]] if n == 1 else [["+", "", joined]]
                out[-2 * n :] = group
                break
            if n > 1 and len(out) > n and out[-n - 1][1] == "" and [x[1] for x in out[-n - 1][2]] == [x[1] for x in last]:
                out[-n - 1 :] = [["+", "", align(out[-n - 1][2], last)]]
                break
    return out


def page_items(found: list[Block]) -> list:
    """A single page's expression, from its blocks."""
    root: list = []
    spine: list[tuple[str, list]] = []
    for path, *_ in found:
        shared = 0
        while shared < min(len(spine), len(path)) and spine[shared][0] == path[shared]:
            shared += 1
        if shared == len(path) and path:  # the same kind of element again
            shared -= 1
        del spine[shared:]
        for element in path[shared:]:
            items: list = []
            (spine[-1][1] if spine else root).append(["", element, items])
            spine.append((element, items))
        (spine[-1][1] if spine else root).append(["", TEXT, []])

    def folded(items: list) -> list:
        return fold([[often, element, folded(inside)] for often, element, inside in items])

    return folded(root)


def expression(items: list) -> str:
    """A wrapper as a readable regular expression over elements and text slots."""
    parts = []
    for often, element, inside in items:
        body = TEXT if element == TEXT else expression(inside) if not element else f"<{element}>{expression(inside)}</{element.partition('.')[0]}>"
        parts.append(f"({body}){often}" if often else body)
    return "".join(parts)


def main_part(slots: dict[str, int]) -> str:
    """Path of the smallest element that holds all main text, from the text of every slot.

    Where articles or main elements are marked, it is the one with most text.
    """
    content = {tuple(path.split("/")): n for path, n in slots.items() if _content(tuple(path.split("/")))}
    marked: Counter = Counter()
    for path, n in content.items():
        for depth, element in enumerate(path):
            if element.partition(".")[0] in MAIN:
                marked[path[: depth + 1]] += n
    if marked:
        return "/".join(max(marked, key=lambda p: (marked[p], len(p), p)))
    return "/".join(os.path.commonprefix([path[:-1] for path in content]))


def page_slots(found: list[Block]) -> dict[str, list]:
    """For each element path of a page: characters, pages (1), and a mark of its texts."""
    texts: dict[str, list[str]] = {}
    for path, text, *_ in found:
        texts.setdefault("/".join(path), []).append(text)
    return {path: [sum(map(len, own)), 1, crc32("\n".join(own).encode("utf-8", "replace"))] for path, own in texts.items()}


def add_slots(slots: dict[str, list], more: dict[str, list]) -> None:
    """Add up slots of several pages; the mark becomes None where texts differ."""
    for path, (size, pages, mark) in more.items():
        if own := slots.get(path):
            slots[path] = [own[0] + size, own[1] + pages, mark if own[2] == mark else None]
        else:
            slots[path] = [size, pages, mark]


def template_slots(slots: dict[str, list], pages: int) -> list[str]:
    """Paths whose text the host repeats on its pages; none if no text differs."""
    if all(mark is not None for _, _, mark in slots.values()):
        return []
    return sorted(path for path, (_, n, mark) in slots.items() if mark is not None and n >= max(TEMPLATE_PAGES, TEMPLATE_SHARE * pages))


def _host_row(host: str, items: list, slots: dict[str, list], pages: int) -> dict:
    template = template_slots(slots, pages)
    part = main_part({path: size for path, (size, _, _) in slots.items() if path not in set(template)})
    return {"host": host, "wrapper": expression(items), "main_part": part, "template": template}


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``host``, ``wrapper`` (an expression), ``main_part`` and ``template`` of every host.

    ``template`` lists the element paths whose text the pages repeat. Every page
    takes part. Each task first joins its own pages of a host, so one wrapper per
    host and task is left to be joined, however many pages it has.
    """

    def own(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        items, slots, count = {}, {}, Counter()
        for batch in batches:
            for host, page in zip(batch["host"], batch["html"], strict=True):
                found = blocks(page)
                mine = page_items(found)
                if host not in items:
                    items[host], slots[host] = mine, {}
                elif items[host] != mine:
                    items[host] = align(items[host], mine)
                add_slots(slots[host], page_slots(found))
                count[host] += bool(found)
        yield pd.DataFrame({"host": list(items), "items": [json.dumps(x) for x in items.values()],
                            "slots": [json.dumps(x) for x in slots.values()], "pages": [count[x] for x in items]}, dtype=object)

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        items, slots = None, {}
        for mine, more in zip(rows["items"], rows["slots"], strict=True):
            mine = json.loads(mine)
            items = mine if items is None or items == mine else align(items, mine)
            add_slots(slots, json.loads(more))
        return pd.DataFrame([_host_row(rows["host"].iloc[0], items or [], slots, int(rows["pages"].sum()))], dtype=object)

    usable = pages.select(_host(), "html").where("host is not null and html is not null")
    return usable.mapInPandas(own, "host string, items string, slots string, pages long").groupBy("host").applyInPandas(
        join, "host string, wrapper string, main_part string, template array<string>")


def _host():
    found = F.lower(F.regexp_extract("url", r"^(?:[A-Za-z][\w+.-]*:)?//([^/?#]*)", 1))
    return F.when(found != "", found).alias("host")


def page_text(page: str | None, part: str | None, template: Iterable[str] = ()) -> str:
    """The blocks of ``part``, or of the page's own main part if it lacks that one.

    Template text is left out, but a heading stays with the text it stands over:
    many articles of a host may have a section of the same name.
    """
    found = blocks(page or "")
    fixed = {tuple(x.split("/")) if x else () for x in template}
    root = tuple(part.split("/")) if part else ()
    if not root or not any(x.path[: len(root)] == root for x in found):
        slots: Counter = Counter()
        for path, text, *_ in found:
            if path not in fixed:
                slots["/".join(path)] += len(text)
        root = tuple(x for x in main_part(slots).split("/") if x)
    inside = bool(root) and root[-1].partition(".")[0] not in {"body", "html"}
    part_blocks = [x for x in found if x.path[: len(root)] == root]
    surplus = surplus_elements(part_blocks, fixed)
    kept: list[str] = []
    below: tuple[str, ...] | None = None  # where the text after this block stands
    for path, text, opened, _ in reversed(part_blocks):
        if not surplus.isdisjoint(opened[len(root) :]) or not _content(path[len(root) :], inside, by_name=False):
            continue
        heading = bool(path) and HEADING.match(path[-1]) is not None
        if path not in fixed or (heading and below is not None and below[: len(path) - 1] == path[:-1]):
            kept.append(text)
            below = path
        elif not heading:
            below = None
    return "\n\n".join(reversed(kept))


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every row of ``pages``.

    Blocks come in page order, two line breaks apart, with character references
    decoded and white space as single spaces. A null or empty page has an empty text;
    one without a host is judged by itself. Other columns are dropped.
    """
    wrappers = written(infer_wrappers(pages).select(F.col("host").alias("known_host"), "main_part", "template"), "wrappers")

    @F.pandas_udf("string")
    def text(page: pd.Series, part: pd.Series, template: pd.Series) -> pd.Series:
        return pd.Series([page_text(a, b, () if c is None else c) for a, b, c in zip(page, part, template, strict=True)], dtype=object)

    rows = pages.select("page_id", "url", "html", _host())
    return rows.join(wrappers, F.col("host") == F.col("known_host"), "left").select("page_id", "url", text("html", "main_part", "template").alias("text"))


def extract_pages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    return extract_pages(spark.read.parquet(f"{base_dir}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
