"""Extract the main text of web pages with a style tree for each site.

All pages of a host are merged into one tree, whose branches are the paths of
block elements with their classes.  A branch that holds text has low entropy,
and so low importance, if its lines recur from page to page and it always has
as many of them; a branch around others has the mean importance of the text
inside.  What is much less important than the best of its page belongs to the
template, such as a menu that shows each page another choice of the same lines.

The page's own markup lowers the importance further: what it declares to be
furniture (``nav``, ``footer``, a class ``sidebar``) has none, unless only a
name says so and most of the page's own text is in there, and a branch made of
links has only the share of its text outside them.  Branches of low importance
are cut, with all that is in them, as is text outside ``article`` elements
where these hold most of the page's running text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from hashlib import blake2b
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimweave.llm.tables import read_texts
from dimweave.sources.workspace import materialize

#: Elements that stand inside a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rt rp s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is not for readers of the page.
HIDDEN = frozenset("head script style noscript template iframe svg canvas object audio video".split())
#: Elements that hold a page's main text, and are never cut as template.
MAIN = frozenset("html body main article".split())
#: Elements that hold no main text.
FURNITURE = frozenset("nav footer aside menu dialog button select textarea".split())
#: Words in a class, id or role that say the same.
FURNITURE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "login masthead menu modal nav navbar navigation newsletter notice notices popup promo promotion recommended "
    "related replies search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Names of readers' comments, which may be longer than the page's own text.
COMMENTS = frozenset("comment comments commentlist disqus_thread replies".split())
#: What the markup says of an element, from the weakest to the strongest sign of furniture.
PLAIN, NAMED, COMMENT, FIXED = range(4)
#: So many links can make a menu.
MENU_LINKS = 3
#: An open element of the first kind ends where one of the second begins.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}

_MARKUP = re.compile(
    r"""<!--(?:.*?-->|.*)|<[!?][^>]*>|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<rest>(?:[^>"']|"[^"]*"|'[^']*'|["'])*+)>""",
    re.DOTALL,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)


@dataclass(eq=False, frozen=True, slots=True)
class Branch:
    """A path of open elements: its last tag, the branch around it and what the markup says of it.

    ``within`` is the strongest sign of furniture on the element or around it.
    """

    tag: str
    path: int
    parent: Branch | None = None
    depth: int = 0
    hidden: bool = False
    sign: int = PLAIN
    within: int = PLAIN
    article: bool = False


class Block(NamedTuple):
    """A text block, the branch that it stands in, its links and the characters in them."""

    text: str
    branch: Branch
    links: int
    linked: int


def _number(*parts: object) -> int:
    return int.from_bytes(blake2b(repr(parts).encode(), digest_size=8).digest(), "little", signed=True)


def _open(parent: Branch, tag: str, rest: str) -> Branch:
    values = " ".join(_NAMES.findall(rest)).lower() if rest else ""
    names = re.findall("[a-z]+", values)
    sign = PLAIN
    if tag in FURNITURE or (tag == "header" and not parent.article):
        sign = FIXED
    elif tag not in MAIN and not COMMENTS.isdisjoint(re.findall(r"[\w-]+", values)):
        sign = COMMENT
    elif tag not in MAIN and (tag == "form" or not FURNITURE_WORDS.isdisjoint(names)):
        sign = NAMED
    return Branch(
        tag,
        _number(parent.path, tag, names, sign),
        parent,
        parent.depth + 1,
        parent.hidden or tag in HIDDEN,
        sign,
        max(parent.within, sign),
        parent.article or tag in ("article", "main"),
    )


def blocks(page: str) -> Iterator[Block]:
    """The text blocks of a page in order.

    Character references are decoded, and white space is one space.  Elements
    of one path share their branch.
    """
    root = Branch("", 0)
    stack, text, at = [root], [], 0
    branches: dict[int, Branch] = {}
    open_tags: Counter = Counter()
    link, links, linked = 0, 0, []  # the open elements around the open link, if any

    def block() -> Iterator[Block]:
        nonlocal links
        whole = " ".join(html.unescape("".join(text)).split())
        inside = min(len(whole), sum(len(html.unescape(x).strip()) for x in linked))
        text.clear()
        linked.clear()
        if whole and not stack[-1].hidden:
            yield Block(whole, stack[-1], links, inside)
        if whole:
            links = 0

    while markup := _MARKUP.search(page, at):
        text.append(page[at : markup.start()])
        if link:
            linked.append(text[-1])
        at = markup.end()
        if not markup["name"]:
            continue
        tag = markup["name"].lower()
        if tag in INLINE:
            if tag in ("br", "img"):
                text.append(" ")
            elif tag == "a":
                link = 0 if markup["end"] or "href" not in markup["rest"].lower() else len(stack)
                links += link > 0
            continue
        yield from block()
        if markup["end"]:
            if open_tags[tag]:
                while (last := stack.pop().tag) != tag:
                    open_tags[last] -= 1
                open_tags[tag] -= 1
                link = link if link <= len(stack) else 0  # a link ends with the element that it began in
        elif tag in ("script", "style", "textarea", "title"):  # their content is no markup
            end = re.compile(rf"</{tag}\b[^>]*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID:
            if stack[-1].tag == "p" or tag in ENDED_BY.get(stack[-1].tag, ()):
                open_tags[stack.pop().tag] -= 1
                link = link if link <= len(stack) else 0
            opened = _open(stack[-1], tag, markup["rest"])
            stack.append(branches.setdefault(opened.path, opened))
            open_tags[tag] += 1
    text.append(page[at:])
    yield from block()


def _style_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines of each branch of each page, and as null line how many there are; copies of a page once."""
    for batch in batches:
        rows: set[tuple] = set()
        for host, page in zip(batch["host"].to_pylist(), batch["html"].to_pylist(), strict=True):
            lines = [(x.branch.path, _number(x.text)) for x in blocks(page)]
            whole = _number(lines)
            rows.update((host, whole, path, line, 1) for path, line in lines)
            rows.update((host, whole, path, None, n) for path, n in Counter(path for path, _ in lines).items())
        columns = list(zip(*rows, strict=True)) or [[]] * 5
        types = [pa.string(), *[pa.int64()] * 4]
        names = ["host", "page", "path", "line", "lines"]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def branch_importance(pages: DataFrame, doubt: int = 5) -> DataFrame:
    """Per host, the importance of each branch with text in which something recurs, as the map ``template``.

    Pages with the same blocks are one page, however often they were fetched.
    Of a branch on m pages, a line on c of them has the importance
    1 - log c / log m, as has a number of lines that c pages have in common.
    The mean over all lines counts nine tenths, that over their numbers one
    tenth.  ``doubt`` pages of importance 1 are added, so that a few pages do
    not condemn a branch.
    """
    rows = pages.mapInArrow(_style_rows, "host string, page bigint, path bigint, line bigint, lines bigint").distinct()
    shared = rows.groupBy("host", "path", "line", "lines").agg(F.count("*").alias("c"))
    spread = F.col("c") * F.log("c")
    of_lines, of_numbers = F.col("line").isNotNull(), F.col("line").isNull()
    sums = shared.groupBy("host", "path").agg(
        F.sum(F.when(of_numbers, F.col("c"))).alias("m"),
        (F.sum(F.when(of_lines, spread)) / F.sum(F.when(of_lines, F.col("c")))).alias("line"),
        (F.sum(F.when(of_numbers, spread)) / F.sum(F.when(of_numbers, F.col("c")))).alias("number"),
    )
    own = 1 - (0.9 * F.col("line") + 0.1 * F.col("number")) / F.log("m")
    rated = sums.where("m > 1").select("host", "path", ((F.col("m") * own + doubt) / (F.col("m") + doubt)).alias("importance"))
    entries = F.collect_list(F.struct("path", "importance"))
    return rated.where("importance < 1").groupBy("host").agg(F.map_from_entries(entries).alias("template"))


def _branches(found: Iterable[Block]) -> list[Branch]:
    """All branches around the blocks, each after the one around it."""
    seen: set[Branch] = set()
    for block in found:
        branch = block.branch
        while branch and branch not in seen:
            seen.add(branch)
            branch = branch.parent
    return sorted(seen, key=lambda b: b.depth)


def _sums(found: Iterable[Block], branches: list[Branch], size: Callable[[Block], float]) -> dict[Branch, float]:
    """The sum of the blocks' sizes in each branch."""
    sums = dict.fromkeys(branches, 0)
    for block in found:
        sums[block.branch] += size(block)
    for branch in reversed(branches):
        if branch.parent:
            sums[branch.parent] += sums[branch]
    return sums


def _core(found: list[Block], branches: list[Branch]) -> set[Branch]:
    """The branches that hold more than half of the page's own text.

    That is running text outside links and furniture, and in articles where
    these hold most of it.  Names are weak signs of furniture: where little text lies
    outside the elements so named, the text in them is the page's own.
    """
    running = lambda block: len(block.text) - block.linked
    total = lambda some: sum(map(running, some))
    plain = lambda some: [b for b in some if b.branch.within == PLAIN]
    own = next((some for most in (NAMED, COMMENT) if total(some := [b for b in found if b.branch.within <= most])), [])
    articles = [b for b in own if b.branch.article]
    if 2 * total(articles) > total(own):  # else they are cards that lead to other pages
        own = articles
    if 5 * total(plain(own)) >= total(own):
        own = plain(own)
    if not total(own):  # a page of links
        own, running = found, lambda block: len(block.text)
    half = total(own) / 2
    return {branch for branch, n in _sums(own, branches, running).items() if n > half}


def main_text(page: str, template: Iterable[tuple[int, float]], least: float = 0.5) -> str:
    """The blocks in branches of at least ``least`` importance, and inside articles where these hold most of the text.

    ``template`` has the importance of branches on the page's host; others have
    1.  The page's best branch counts as 1 if it has at least ``least``.
    """
    found, recurring = list(blocks(page)), dict(template)
    branches = _branches(found)
    core = _core(found, branches)
    own = lambda x: recurring.get(x.branch.path, 1)
    sizes = (lambda x: len(x.text), lambda x: x.linked, lambda x: x.links, lambda x: len(x.text) * own(x))
    size, linked, links, weight = (_sums(found, branches, f) for f in sizes)
    best = max([least, *map(own, found)])
    around = {b for b in _branches(x for x in found if x.branch.article) if not b.article} & core

    def importance(b: Branch) -> float:
        if b.sign == FIXED or (b.sign and b not in core):
            return 0
        if b.tag in MAIN or b in around:
            return 1
        menu = links[b] >= MENU_LINKS and not b.article and b not in core
        return weight[b] / size[b] / best * (1 - linked[b] / size[b] if menu else 1)

    low: set[Branch] = set()
    for b in branches[1:]:
        if b.parent in low or importance(b) < least:
            low.add(b)
    kept = [x for x in found if x.branch not in low]
    inside = [x for x in kept if x.branch.article]
    running = lambda some: sum(len(x.text) - x.linked for x in some)
    return "\n\n".join(x.text for x in (inside if 2 * running(inside) > running(kept) else kept))


def extract_text(pages: DataFrame, id_column: str = "page_id") -> DataFrame:
    """The id, ``url`` and main ``text`` of each page, blocks parted by an empty line.

    A null or empty page has an empty text, and a page is read whole, however
    long or deeply nested.  Pages without a host in their url
    are judged by their markup alone.  Repeated pages give repeated rows; other
    columns are ignored.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^\w+://([^/?#]+)", 1))
    rows = pages.select(F.col(id_column).alias("id"), "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))
    templates = materialize(branch_importance(rows.where("host <> ''").select("host", "html")), "site-templates")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                main_text(page, template or ())
                for page, template in zip(batch["html"].to_pylist(), batch["template"].to_pylist(), strict=True)
            ]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["url"], pa.array(texts, pa.string())], ["id", "url", "text"])

    id_type = pages.select(id_column).dtypes[0][1]
    placed = rows.join(templates, "host", "left").select("id", "url", "html", "template")
    return placed.mapInArrow(extract, f"id {id_type}, url string, text string").withColumnRenamed("id", id_column)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Each page's main text and its length."""
    found = extract_text(read_texts(spark, root, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
