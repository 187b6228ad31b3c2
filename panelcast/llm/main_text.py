"""Main text of web pages by wrapper induction.

Pages of one host share a template. Every page's element tree is aligned with a reference
page of its host by simple tree matching, and the contents of aligned nodes are compared over
all pages of the host. Text that the reference page lacks is compared by its path of tags instead.
Nodes whose text stays the same are template; slots that vary hold content. Menus, adverts and reader comments vary too:
these go by what HTML says, or by the names that a block's author gave it, unless the block holds the article.

Only outlines of pages (tags and digests of texts) are brought together by host. Pages themselves stay
where they are until it is known which of their blocks are template.

Null pages and pages without text give an empty text. Hosts with one or two different pages have no
template beyond the markup: two pages that agree may as well be versions of one article. An empty table gives an empty result.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections.abc import Callable, Iterator
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.text import text_or_empty
from panelcast.session import broadcast_if_small, checkpointed

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark",
          "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img"}
NOT_TEXT = {"head", "title", "script", "style", "noscript", "template", "nav", "footer", "aside", "button", "select",
            "textarea", "iframe", "object", "svg", "canvas", "menu", "dialog", "audio", "video"}
# Words that say what a block is for: the first kind anywhere in a class or id, the second kind at its end only
# ("site-header", but not "header-image"). Names such as "no-sidebar" say something about another block.
PURPOSE = {"ad", "ads", "advert", "adverts", "advertisement", "breadcrumb", "breadcrumbs", "comment", "comments", "cookie",
           "cookies", "disqus", "newsletter", "pagination", "popup", "promo", "sidebar", "social", "sponsor", "sponsored", "subscribe"}
PURPOSE_LAST = {"banner", "footer", "header", "login", "masthead", "menu", "nav", "navbar", "navigation", "notice", "notices",
                "related", "share", "sharing", "toolbar", "widget"}
ABOUT_OTHERS = {"no", "has", "with", "without", "hide", "show"}
NAME_PARTS = re.compile(r"[-_]+|(?<=[a-z])(?=[A-Z])")
# An element of the first kind ends an open element of the second kind: authors may leave out these end tags.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
CLOSES |= dict.fromkeys(["p", "div", "ul", "ol", "dl", "table", "section", "article", "h1", "h2", "h3", "h4", "h5", "h6",
                         "pre", "blockquote", "footer", "header", "nav", "aside", "form", "hr", "main"], {"p"})


class Node:
    """An element, with its parts in order: text or further elements."""

    __slots__ = ("tag", "name", "parts", "parent", "size", "holds_article")

    def __init__(self, tag: str, name: str, parent: Node | None = None) -> None:
        self.tag, self.name, self.parts, self.parent, self.size, self.holds_article = tag, name, [], parent, 0, False


class _Tree(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("", "")
        self.open = [self.root]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        ended = CLOSES.get(tag, ())
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in ended:
                del self.open[depth:]
                break
            if self.open[depth].tag not in INLINE and self.open[depth].tag != "p":
                break
        named = dict(attrs)
        node = Node(tag, f"{named.get('class') or ''} {named.get('id') or ''}".strip(), self.open[-1])
        self.open[-1].parts.append(node)
        if tag not in VOID:
            self.open.append(node)

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                del self.open[depth:]
                return

    def handle_data(self, data: str) -> None:
        self.open[-1].parts.append(data)


def parse(html: str) -> Node:
    """The element tree of a page; unclosed and stray tags are tolerated."""
    tree = _Tree()
    tree.feed(html)
    tree.close()
    mark_article(tree.root)
    return tree.root


def mark_article(root: Node) -> None:
    """Mark the longest article of a page, or else its first main heading, and all that it lies in."""
    nodes = [root]
    for node in nodes:
        nodes += [part for part in node.parts if isinstance(part, Node) and part.tag not in NOT_TEXT]
    for node in reversed(nodes):
        node.size += sum(len(part) for part in node.parts if isinstance(part, str))
        if node.parent:
            node.parent.size += node.size
    article = max((node for node in nodes if node.tag in ("article", "main")), key=lambda node: node.size, default=None)
    article = article or next((node for node in nodes if node.tag == "h1"), None)
    while article:
        article.holds_article, article = True, article.parent


def purpose_in_name(name: str, inside_article: bool) -> bool:
    """Whether one of an element's classes or its id names a part that isn't content."""
    for word in name.split():
        parts = [part.lower() for part in NAME_PARTS.split(word) if part]
        if parts and parts[0] not in ABOUT_OTHERS and (
                not PURPOSE.isdisjoint(parts) or parts[-1] in PURPOSE_LAST and not (parts[-1] == "header" and inside_article)):
            return True
    return False


def excluded(node: Node, inside_article: bool) -> bool:
    """Whether HTML or the node's name says that it isn't part of an article. What holds the article stays."""
    return node.tag in NOT_TEXT or not node.holds_article and (
        node.tag == "form" or (node.tag == "header" and not inside_article) or bool(node.name) and purpose_in_name(node.name, inside_article))


class Block:
    """A block-level element or, as a leaf, a run of text; ``slot`` is its aligned node of the reference page.

    ``path`` is a checksum of the tags from the top of the page down to the block.
    """

    __slots__ = ("tag", "text", "children", "slot", "article", "path")

    def __init__(self, tag: str, article: bool, text: str = "", above: int = 0) -> None:
        self.tag, self.text, self.article = tag, text, article
        self.path = zlib.crc32(f"/{tag}".encode("utf-8", "replace"), above)
        self.children: list[Block] = []
        self.slot = -1


def block_tree(root: Node) -> Block:
    """The page as blocks, without the parts that are never content. White space within a block is one space."""
    top = Block("", False)
    stack: list[tuple[str, object, Block]] = [("open", root, top)]
    run: list[str] = []

    def end(parent: Block) -> None:
        text = " ".join("".join(run).split())
        run.clear()
        if text:
            parent.children.append(Block("#text", parent.article, text, parent.path))

    while stack:  # without recursion: broken pages can be nested very deeply
        what, part, parent = stack.pop()
        if what == "end":
            end(parent)
        elif isinstance(part, str):
            run.append(part)
        elif excluded(part, parent.article):
            if part.tag not in INLINE and part.tag not in ("script", "style"):
                end(parent)
        elif part.tag == "br":
            run.append(" ")
        elif part.tag in INLINE:
            stack += [("open", inner, parent) for inner in reversed(part.parts)]
        else:
            end(parent)
            block = Block(part.tag, parent.article or part.tag in ("article", "main"), above=parent.path)
            parent.children.append(block)
            stack.append(("end", None, block))
            stack += [("open", inner, block) for inner in reversed(part.parts)]
    end(top)
    return top


def leaves(block: Block) -> list[Block]:
    found, stack = [], [block]
    while stack:
        block = stack.pop()
        if block.tag == "#text":
            found.append(block)
        stack += reversed(block.children)
    return found


def align(page: Block, reference: Block) -> None:
    """Simple tree matching from the top: equal tags match, in order, with the most nodes matched.

    Sets the slot of every matched block of ``page`` to that of its partner. Blocks with the
    same text are preferred partners, so a notice is found again wherever it stands.
    """
    stack = [(page, reference)]
    while stack:
        a, b = stack.pop()
        a.slot = b.slot
        stack += _matched(a.children, b.children)


def _first_text(block: Block) -> tuple[str, str]:
    return block.tag, block.children[0].text if block.children else block.text


def _matched(left: list[Block], right: list[Block]) -> list[tuple[Block, Block]]:
    """Partners among two lists of children: first those with equal tags and first texts, then equal tags between them."""
    pairs, i, j = [], 0, 0
    for a, b in [*_chain([_first_text(x) for x in left], [_first_text(x) for x in right]), (len(left), len(right))]:
        pairs += [(left[i + x], right[j + y]) for x, y in _chain([x.tag for x in left[i:a]], [x.tag for x in right[j:b]])]
        pairs += zip(left[a:a + 1], right[b:b + 1])
        i, j = a + 1, b + 1
    return pairs


def _chain(left: list, right: list) -> list[tuple[int, int]]:
    """A long chain of positions, in order, at which two lists agree.

    Equal items at both ends are paired at once. Between them, the n-th of equal items is paired with the
    n-th one on the other side, and the longest rising sequence of such pairs stays. That takes little time for lists of any length.
    """
    start, end, most = 0, 0, min(len(left), len(right))
    while start < most and left[start] == right[start]:
        start += 1
    while end < most - start and left[-1 - end] == right[-1 - end]:
        end += 1
    places: dict = {}
    for j in range(len(right) - end - 1, start - 1, -1):
        places.setdefault(right[j], []).append(j)
    lasts: list[int] = []  # by length of a sequence: the smallest place at which one ends
    links: list[tuple] = []  # and that sequence, from its end
    for i in range(start, len(left) - end):
        if places.get(left[i]):
            j = places[left[i]].pop()
            length = bisect_left(lasts, j)
            lasts[length:length + 1] = [j]
            links[length:length + 1] = [(i, j, links[length - 1] if length else None)]
    middle, link = [], links[-1] if links else None
    while link:
        middle.append(link[:2])
        link = link[2]
    return [*((i, i) for i in range(start)), *reversed(middle), *((len(left) - k, len(right) - k) for k in range(end, 0, -1))]


def content(html: str) -> tuple[Block, list[Block]]:
    """A page's blocks, and those with text that may be content: the ones in an article, if the page marks one."""
    page = block_tree(parse(html))
    found = leaves(page)
    return page, [block for block in found if block.article] or found


def outline(html: str) -> str:
    """A page's blocks from top to bottom as ``depth tag digest``, one per line; the digest only where text may be content."""
    page, texts = content(html)
    chosen, lines, stack = {id(block) for block in texts}, [], [(0, page)]
    while stack:
        depth, block = stack.pop()
        digest = blake2b(block.text.encode("utf-8", "replace"), digest_size=8).hexdigest() if id(block) in chosen else ""
        lines.append(f"{depth} {block.tag} {digest}")
        stack += [(depth + 1, child) for child in reversed(block.children)]
    return "\n".join(lines) if texts else ""


def read_outline(lines: str) -> Block:
    """The blocks of an outline, with digests for texts and a slot number for every block."""
    above: list[Block] = []
    for slot, line in enumerate(lines.split("\n")):
        depth, tag, digest = line.split(" ")
        del above[int(depth):]
        block = Block(tag, False, digest, above[-1].path if above else 0)
        block.slot = slot
        if above:
            above[-1].children.append(block)
        above.append(block)
    return above[0]


class Reference:
    """A host's reference page: its numbered blocks, and where each text stands."""

    def __init__(self, lines: str) -> None:
        self.tree = read_outline(lines)
        found = leaves(self.tree)
        self.texts = {block.slot: block.text for block in found}
        self.places = {(block.path, block.text): block.slot for block in reversed(found)}


def marks(lines: str, reference: Reference) -> list[str]:
    """Slot and digest of every text of a page that may be content.

    A text that differs from its partner's takes the slot where the reference page has it under
    the same path. If it has it nowhere, its path is the slot, so that pages agree on the text without the reference page.
    """
    page, found = read_outline(lines), []
    for block in leaves(page):
        block.slot = -1
    align(page, reference.tree)
    for block in leaves(page):
        if block.text:
            slot = block.slot if reference.texts.get(block.slot) == block.text else reference.places.get((block.path, block.text))
            found.append(f"{f'/{block.path}' if slot is None else slot} {block.text}")
    return found


def _in_batches(compute: Callable[..., object], kind: pa.DataType, name: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Replace the last two columns of every batch by what ``compute`` makes of them, row by row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [compute(*pair) for pair in zip(batch.column(batch.num_columns - 2).to_pylist(), batch.column(batch.num_columns - 1).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(found, kind)], names=[*batch.schema.names[:-2], name])

    return run


def main_text(
    pages: DataFrame, keys: tuple[str, ...] = ("page_id", "url"), url_col: str = "url", html_col: str = "html", share: float = 0.8,
) -> DataFrame:
    """The ``keys`` of every page with its main ``text``: blocks in page order, one per line.

    A block is template if the same text fills the same slot on a ``share`` of the host's different pages, and on half a page more.
    So three to seven pages must all hold it, and one or two pages are never enough. Copies
    of a page count once, pages without text not at all.
    """
    host = F.lower(F.coalesce(F.regexp_extract(url_col, r"^[^/]*//([^/?#]+)", 1), F.lit("")))
    html = text_or_empty(html_col)
    page = F.struct(*[F.col(key).alias(f"k{i}") for i, key in enumerate(keys)], F.xxhash64(html).alias("html")).alias("page")
    rows = pages.select(page, host.alias("host"), html.alias("html"))

    nothing = F.lit(None).cast("string")
    outlines = rows.select("page", "host", "html", nothing.alias("unused")).mapInArrow(
        _in_batches(lambda html, _: outline(html), pa.string(), "outline"), rows.select("page", "host", F.lit("").alias("outline")).schema)
    outlines = checkpointed(outlines).where("outline != ''")
    references = outlines.groupBy("host").agg(F.min_by("outline", F.xxhash64("outline")).alias("reference"))
    known: dict[str, Reference] = {}

    def compare(lines: str, reference: str) -> list[str]:
        if reference not in known:
            if len(known) >= 200:
                known.clear()
            known[reference] = Reference(reference)
        return marks(lines, known[reference])

    aligned = outlines.join(references, "host").select("page", "host", "outline", "reference")
    aligned = checkpointed(aligned.mapInArrow(_in_batches(compare, pa.list_(pa.string()), "marks"), aligned.select(
        "page", "host", F.array(F.lit("")).alias("marks")).schema).withColumn("marks", F.transform("marks", lambda mark: F.xxhash64(mark))))

    # one vote per different page of a host
    different = aligned.select("host", F.xxhash64("marks").alias("body"), "marks").dropDuplicates(["host", "body"])
    sizes = different.groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    votes = different.select("host", F.explode(F.array_distinct("marks")).alias("mark")).groupBy("host", "mark").agg(F.count(F.lit(1)).alias("n"))
    # a host's template has at most 1 / share times as many texts as its average page
    template = checkpointed(votes.where("n > 2").join(sizes, "host").where(F.col("n") >= share * F.col("pages") + 0.5).groupBy("host").agg(
        F.collect_list("mark").alias("template")))
    places = F.filter(F.transform("marks", lambda mark, i: F.when(F.array_contains("template", mark), i)), lambda i: i.isNotNull())
    dropped = aligned.join(template, "host").select("page", places.alias("dropped")).where(F.size("dropped") > 0)
    dropped = checkpointed(dropped.dropDuplicates(["page"]))

    def extract(html: str, dropped: list[int] | None) -> str:
        gone = set(dropped or ())
        return "\n".join(block.text for i, block in enumerate(content(html)[1]) if i not in gone)

    left = rows.join(broadcast_if_small(dropped), "page", "left").select("page", "html", "dropped")
    texts = left.mapInArrow(_in_batches(extract, pa.string(), "text"), left.select("page", F.lit("").alias("text")).schema)
    return texts.select(*[F.col(f"page.k{i}").alias(key) for i, key in enumerate(keys)], "text")
