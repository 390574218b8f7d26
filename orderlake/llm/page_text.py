"""Extract the main text of web pages by removing what their site repeats.

Menus, notices and adverts recur on many pages of a host; articles do not. Every
element's subtree is hashed, Spark counts on how many different pages of its host each
hash occurs, and subtrees that recur are deleted. What a page itself marks as
navigation, form or comment goes as well. If a page has an article element, only
its content is text, and its paragraphs always stay.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored

#: A subtree is a template if it occurs on so many pages and this share of its host's.
#: Single paragraphs are also quoted by other articles, so they have to be on many more.
#: With a least share, a host has at most some twenty templates for each element of a page.
TEMPLATE_PAGES, TEMPLATE_SHARE, PROSE_SHARE = 5, 0.05, 0.3

EMPTY = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
PROSE = set("p h1 h2 h3 h4 h5 h6 blockquote pre li dd dt td th figcaption".split())
#: A new one of these ends an open one of the same group.
ENDS = {t: g for g in ({"li"}, {"dt", "dd"}, {"td", "th"}, {"tr"}, {"option"}) for t in g}
NEVER_TEXT = set("head script style template noscript svg canvas iframe object button select textarea title".split())
NOT_CONTENT = NEVER_TEXT | set("nav header footer aside form dialog menu".split())
CONTENT = {"article", "main"}
#: What holds a page's text is never a template, however often it recurs.
NEVER_TEMPLATE = NEVER_TEXT | CONTENT | {"", "html", "body"}
#: Names in class, id or role that mark something other than the article. A name made of
#: several words counts if all of them say so, or only tell where and in what form it stands:
#: "cookie-notice" and "site-footer" do, "has-sidebar" and "nav-open" do not.
MARK = (
    r"(ads?|advert[a-z]*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|modal"
    r"|nav[a-z]*|newsletter|notice|popup|promo[a-z]*|related|replies|respond|share|sharing|sidebar|social|sponsor[a-z]*"
    r"|subscribe|widget)"
)
MARKS = re.compile(rf"((site|page|post|main|top|bottom)[_-]+)?{MARK}([_-]+{MARK})*([_-]+(area|bar|box|buttons?|links?|list|section|[0-9]+))*")
#: These hold the page's text whatever they are called.
NEVER_MARKED = {"html", "body", "main"}
#: The only marks that count on an article element: comments are often articles too.
REPLIES = re.compile(r"comments?|replies|reply")


class Element:
    __slots__ = ("tag", "marked", "children")

    def __init__(self, tag: str, marked: bool = False):
        self.tag, self.marked, self.children = tag, marked, []


def is_marked(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    if tag in NEVER_MARKED:
        return False
    marks = REPLIES if tag == "article" else MARKS
    return any(marks.fullmatch(name) for k, v in attrs if k in ("class", "id", "role") and v for name in v.lower().split())


class PageTree(HTMLParser):
    """Builds a tree of elements and texts and closes what pages leave open.

    ``covered`` lists the outermost article and main elements that are marked or stand
    in something marked, each as the path that leads to it.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = Element("")
        self.open = [self.root]
        self.open_tags: Counter[str] = Counter()
        self.covered: list[list[Element]] = []
        self.feed(html)
        self.close()

    def end_open(self, tags: set[str], inside: set[str]) -> None:
        """Close the innermost open element of these tags, unless one of ``inside`` holds it off."""
        if not any(self.open_tags[tag] for tag in tags):
            return
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag in tags:
                self.open_tags.subtract(element.tag for element in self.open[k:])
                del self.open[k:]
                return
            if self.open[k].tag in inside:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE and tag not in EMPTY:
            self.end_open({"p"}, {"td", "th", "button", "object"})
        if tag in ENDS:
            self.end_open(ENDS[tag], {"ul", "ol", "dl", "table", "select"})
        element = Element(tag, is_marked(tag, attrs))
        self.open[-1].children.append(element)
        if tag in CONTENT and (element.marked or any(e.marked for e in self.open)) and all(e.tag != "article" for e in self.open):
            self.covered.append([*self.open, element])
        if tag not in EMPTY:
            self.open.append(element)
            self.open_tags[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self.end_open({tag}, {"td", "th"} if tag in INLINE else set())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Sections that HTML does not know are comments, up to the next ``>``."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.rawdata.find(">", i) + 1 or -1

    def handle_data(self, data: str) -> None:
        self.open[-1].children.append(data)


def inner_first(top: Element) -> list[Element]:
    """An element and all below it, each after its children. Pages may nest without limit,
    so trees are walked with lists rather than by functions that call themselves."""
    found, waiting = [], [top]
    while waiting:
        found.append(waiting.pop())
        waiting += [child for child in found[-1].children if not isinstance(child, str)]
    return found[::-1]


def digest(top: Element, found: dict[int, int]) -> int:
    """Hash a subtree by its tags and words; collect the elements that may be templates."""
    values: dict[int, int] = {}
    for element in inner_first(top):
        parts = [element.tag, *(" ".join(c.split()) if isinstance(c, str) else str(values[id(c)]) for c in element.children)]
        hashed = blake2b("\0".join(parts).encode("utf-8", "replace"), digest_size=8).digest()
        values[id(element)] = value = int.from_bytes(hashed, "little", signed=True)
        if element.tag not in INLINE and element.tag not in NEVER_TEMPLATE and element.children:
            # The last bit tells paragraphs and the like from other blocks.
            found[id(element)] = value & ~1 | (element.tag in PROSE)
    return values[id(top)]


def text_size(top: Element) -> int:
    """Characters of an element's text, without white space."""
    size, waiting = 0, [top]
    while waiting:
        for child in waiting.pop().children:
            if isinstance(child, str):
                size += sum(map(len, child.split()))
            elif child.tag not in NEVER_TEXT:
                waiting.append(child)
    return size


def content(tree: PageTree) -> tuple[Element, bool]:
    """The page's article or main element if it has just one outermost, else the page.

    If an article holds most of the page's text, it is the page's own, and marks on it
    and on what it stands in do not count.
    """
    for path in tree.covered:
        if 2 * text_size(path[-1]) > text_size(tree.root):
            for element in path:
                element.marked = False
    found, waiting = [], [tree.root]
    while waiting:
        element = waiting.pop()
        for child in element.children:
            if not isinstance(child, str) and not child.marked and child.tag not in NOT_CONTENT:
                (found if child.tag in CONTENT else waiting).append(child)
    if len(found) == 1 and found[0].tag == "main":
        inner = [c for c in found[0].children if not isinstance(c, str) and c.tag == "article" and not c.marked]
        return (inner[0] if len(inner) == 1 else found[0]), True
    return (found[0], True) if len(found) == 1 else (tree.root, False)


def extract(html: str, templates: set[int]) -> str:
    """The text of one page without its host's templates, a blank line between blocks."""
    tree = PageTree(html)
    hashes: dict[int, int] = {}
    if templates:
        digest(tree.root, hashes)
    top, is_article = content(tree)
    blocks: list[list[str]] = [[]]

    waiting: list[Element | str | None] = [top]  # None starts a new block
    while waiting:
        node = waiting.pop()
        if node is None:
            blocks.append([])
        elif isinstance(node, str):
            blocks[-1].append(node)
        elif node.tag == "br":
            blocks[-1].append(" ")
        elif node is top or node.tag in INLINE:
            waiting += node.children[::-1]
        elif node.tag not in NOT_CONTENT or (is_article and node.tag == "header"):
            repeated = hashes.get(id(node)) in templates and not (is_article and node.tag in PROSE)
            if not repeated and not node.marked:
                waiting += [None, *node.children[::-1], None]

    return "\n\n".join(filter(None, (" ".join("".join(block).split()) for block in blocks)))


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page: the id and url columns and ``text``.

    Blocks stand in page order with a blank line between them; white space inside a
    block is one space, and character references are decoded. Pages without a url
    count as one host. Null or empty html gives an empty text. Repeated rows stay
    repeated, but pages of a host with the same tags and words count as one page when
    templates are sought; an empty table gives an empty table.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url_col), "^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1)), F.lit(""))
    rows = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), host.alias("host"), F.coalesce(html_col, F.lit("")).alias("html")
    )

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole, found = [], []
            for html in batch.column("html").to_pylist():
                hashes: dict[int, int] = {}
                whole.append(digest(PageTree(html).root, hashes))
                found.append([0, *set(hashes.values())])
            columns = [batch.column("host"), pa.array(whole, pa.int64()), pa.array(found, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["host", "page", "hashes"])

    #: Hash 0 stands for the page itself, so its count is the number of pages.
    counts = stored(
        rows.select("host", "html")
        .mapInArrow(hashed, "host string, page bigint, hashes array<bigint>")
        .dropDuplicates(["host", "page"])
        .select("host", F.explode("hashes").alias("hash"))
        .groupBy("host", "hash")
        .agg(F.count("*").alias("pages"))
        .filter((F.col("pages") >= TEMPLATE_PAGES) | (F.col("hash") == 0)),
        "subtrees",
    )
    sizes = counts.filter("hash = 0").select("host", F.col("pages").alias("all_pages"))
    templates = stored(
        counts.filter("hash <> 0")
        .join(sizes, "host")
        .filter(F.col("pages") >= F.when(F.col("hash").bitwiseAND(1) == 1, PROSE_SHARE).otherwise(TEMPLATE_SHARE) * F.col("all_pages"))
        .groupBy("host")
        .agg(F.sort_array(F.collect_list("hash")).alias("templates")),
        "templates",
    )

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column("html").to_pylist(), batch.column("templates").to_pylist())
            texts = pa.array([extract(html, set(hashes or ())) for html, hashes in pairs], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), texts], ["id", "url", "text"])

    id_type, url_type = (rows.schema[c].dataType.simpleString() for c in ("id", "url"))
    found = rows.join(templates, "host", "left").select("id", "url", "html", "templates")
    found = found.mapInArrow(extracted, f"id {id_type}, url {url_type}, text string")
    return found.withColumnsRenamed({"id": id_col, "url": url_col})
