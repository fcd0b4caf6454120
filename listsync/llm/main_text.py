"""Main text of web pages by a minimum cut between content and boilerplate.

A page is cut into blocks of text.  For each block, evidence from its markup
and wording gives the odds that it is content; the costs of either label are
the capacities of its edges to the two terminals.  Edges between neighbouring
blocks, stronger the closer they lie in the document tree, make it costly to
label neighbours differently.  The minimum cut is the labelling of least total
cost.

Markup that looks like boilerplate marks all it encloses, unless that is the
page's main text, as in a form around the whole page.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from math import exp, log1p

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listsync.llm.corpus import read_corpus

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z) | <[!?][^>]*+(?:>|\Z)
                        | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
                        | <(/?)([a-zA-Z][^\s/>]*+)([^>]*+)(?:>|\Z)""", re.S | re.X)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)

# Elements whose content is not page text, and is not markup either.
RAW = {"script", "style", "title", "textarea", "iframe"}
# Elements whose text is not shown with the page: drawings, stand-ins and the source of formulas.
UNSEEN = {"svg", "object", "noscript", "template", "annotation", "annotation-xml"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that stay inside a block; all others begin and end one.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "td",
          "th", "time", "tt", "u", "var", "wbr", "math"} | UNSEEN
SPACE = {"br", "td", "th", "img"}
SYMBOLS = {"mi", "mn", "mo", "ms", "mtext"}  # parts of a formula, set apart by spaces
# Within svg and math, '/>' ends an element; these HTML elements end the drawing or formula, except in HTML_INSIDE.
FOREIGN = {"svg", "math"}
HTML_INSIDE = SYMBOLS | {"foreignobject", "desc", "annotation-xml"}
BREAKOUT = {"article", "aside", "b", "blockquote", "br", "center", "code", "dd", "div", "dl", "dt", "em", "figure", "footer",
            "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "i", "img", "li", "main", "nav", "ol", "p", "pre",
            "section", "small", "span", "strong", "sub", "sup", "table", "u", "ul"}
SELF_CLOSED = re.compile(r"""(?:^|[\s"'])/\s*$""")
# Elements that an opening tag of the same name closes.
SELF_CLOSING = {"p", "li", "dt", "dd", "option", "tr", "td", "th"}
# Elements beyond which it closes none.
ENCLOSING = {"ul", "ol", "dl", "table", "div", "section", "article", "select", "blockquote", "object", "noscript", "template"}

# Elements and words in class, id and role that mark boilerplate or the main text.
BOILERPLATE_TAGS = {"nav", "footer", "aside", "form", "button", "select", "menu", "dialog"}
BOILERPLATE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr", "header", "login", "masthead", "menu",
    "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notification", "pager", "pagination", "popup",
    "promo", "promotion", "recommended", "related", "replies", "respond", "search", "share", "sharing", "sidebar",
    "signup", "skip", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
    # German, Spanish, French, Italian, Portuguese and Dutch names of the same parts.
    "anzeige", "anzeigen", "fusszeile", "kommentar", "kommentare", "kopfzeile", "seitenleiste", "werbung",
    "anuncio", "anuncios", "comentario", "comentarios", "navegacion", "publicidad",
    "commentaire", "commentaires", "publicite", "annuncio", "commenti", "pubblicita",
    "navegacao", "publicidade", "advertentie", "reacties", "reclame",
}
# Words that join the above in names of page parts, such as "comment-list", without saying what the part is about.
LAYOUT_WORDS = {
    "area", "article", "articles", "bar", "block", "body", "bottom", "box", "button", "buttons", "col", "column",
    "container", "content", "entry", "feed", "fixed", "form", "group", "has", "holder", "icons", "inline", "inner", "is",
    "item", "items", "js", "left", "link", "links", "list", "main", "media", "module", "news", "outer", "page", "panel",
    "post", "posts", "primary", "reader", "readers", "region", "right", "row", "secondary", "section", "site", "slot",
    "stories", "story", "text", "thread", "title", "top", "unit", "user", "users", "wp", "wrap", "wrapper",
}
CONTENT_TAGS = {"article", "main"}
ARTICLE_WORDS = {"article", "articlebody", "entry", "post", "story"}
CONTENT_WORDS = ARTICLE_WORDS | {"content", "main"}
# Elements that are boilerplate even if they hold most of a page's text.
NEVER_MAIN = {"nav", "footer", "button", "select", "menu"}
LABELS = {"button", "label", "legend", "option"}
# What an article must hold to count as main text, as a share of the text outside marks or of the largest article.
LEAST_SHARE = 0.25

# Log-odds for content of each piece of evidence.
START = 0.5
IN_CONTENT = 2.5
OUTSIDE_CONTENT = -3.5  # where the page marks its main text elsewhere
IN_BOILERPLATE = -4.0   # in place of IN_CONTENT
LINKED = -3.0           # times the linked share of the text
PER_100_CHARS = 0.7     # for up to 300 characters
SENTENCE = 0.5
# Cost of a label change between neighbours in the same parent; it falls with their distance in the tree.
NEIGHBOURS = 1.5
SIBLINGS = 0.5


@dataclass
class Element:
    name: str
    depth: int
    parent: Element | None
    content: bool = False
    article: bool = False      # within an article, whose headers are its own
    boilerplate: bool = False  # by its own markup; after ``spread_marks`` also by that around it
    hidden: bool = False       # likewise
    main: bool = False         # may be the main text
    holds_main: bool = False
    size: int = 0              # characters of text outside links and labels
    unmarked: int = 0          # those outside marked elements within it
    foreign: bool = False      # in a drawing or formula, where other rules of markup hold
    formula: bool = False
    shown: bool = False        # a template that the browser puts in place
    before: Block | None = None  # the block in which an unseen element begins


@dataclass
class Block:
    parent: Element
    after: Element | None = None  # the unseen element that parts it from the block before
    parts: list[tuple[str, Element, bool]] = field(default_factory=list)  # text, its element, whether linked
    joined: Block | None = None   # the block that it goes on
    linked: int = 0
    text: str = ""


def _open(name: str, attributes: str, parent: Element) -> Element:
    names = [set(re.findall(r"[^\W\d_]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", one).lower()))
             for m in NAMES.finditer(attributes) for one in m[1].strip("\"'").split()]
    words = set().union(*names)
    page, own = name in ("body", "html"), name in CONTENT_TAGS
    article = parent.article or own or bool(words & ARTICLE_WORDS) and not page
    if parent.article:
        # Sections of an article are named after their subject: "related-work" is none of the page's parts.
        words = set().union(*(n for n in names if n <= BOILERPLATE_WORDS | LAYOUT_WORDS))
    named = bool(words & BOILERPLATE_WORDS - ({"header"} if article else set()))
    header = name == "header" and not parent.content
    return Element(name, parent.depth + 1, parent, parent.content or own or bool(words & CONTENT_WORDS), article,
                   name in BOILERPLATE_TAGS or header or named and not page and not own,
                   bool(HIDDEN.search(attributes)), own and (name == "main" or not named or bool(words & ARTICLE_WORDS)),
                   foreign=name in FOREIGN or parent.foreign and parent.name not in HTML_INSIDE,
                   formula=name == "math" or parent.formula, shown=name == "template" and "shadowroot" in attributes)


def spread_marks(elements: list[Element]) -> None:
    """Hand the marks of ``elements``, given parents first, on to the elements within.

    A mark is dropped from an element that holds <main> or a large article, or
    most of the page's text while there is little outside marked elements.
    """
    page = elements[0]
    for e in reversed(elements[1:]):
        e.parent.size += e.size
        e.parent.unmarked += 0 if e.boilerplate or e.hidden else e.unmarked
    outside = page.unmarked
    least = LEAST_SHARE * max(1, outside, *(e.size for e in elements if e.main))
    for e in reversed(elements[1:]):
        e.holds_main |= e.name == "main" or e.main and e.size >= least
        e.parent.holds_main |= e.holds_main
    for e in elements[1:]:
        most = 2 * e.size > page.size and outside < LEAST_SHARE * e.size and e.name not in NEVER_MAIN
        marked = e.boilerplate or e.hidden
        e.boilerplate = not (e.holds_main or most) and (e.boilerplate or e.parent.boilerplate)
        e.hidden = not most and (e.hidden or e.parent.hidden)
        if marked and not (e.boilerplate or e.hidden):
            outside += e.unmarked


def page_blocks(page: str) -> list[Block]:
    """The page's blocks of text in order, character references decoded, white space made single spaces."""
    at = Element("", 0, None)
    elements, blocks, block, links, position = [at], [], Block(at), 0, 0
    endless = set()
    path, opened_as = [at], {}  # open elements by depth; elements by name, the latest last

    def latest(names: Iterable[str]) -> Element | None:
        """The innermost open element with one of the names."""
        found = None
        for n in names:
            same = opened_as.get(n, [])
            while same and not (same[-1].depth <= at.depth and path[same[-1].depth] is same[-1]):
                same.pop()
            if same and (found is None or same[-1].depth > found.depth):
                found = same[-1]
        return found

    def text(raw: str) -> None:
        if raw:
            part = html.unescape(raw)
            block.parts.append((part, at, links > 0))
            if not links and at.name not in LABELS and not part.isspace():
                at.size += len(part)
                at.unmarked += len(part)

    while m := MARKUP.search(page, position):
        text(page[position:m.start()])
        position = m.end()
        name = (m[2] or m[5] or "").lower()
        if not name:
            continue
        closing, attributes = bool(m[1] or m[4]), m[3] or m[6] or ""
        ended = not closing and attributes.endswith("/") and bool(SELF_CLOSED.search(attributes))
        if name in RAW and not closing:
            if not ended and name not in endless:
                end = re.compile(rf"</{name}\b[^>]*>", re.I).search(page, position)
                if end:
                    position = end.end()
                elif name in ("script", "style"):
                    position = len(page)
                else:
                    endless.add(name)
            continue
        if at.foreign and name in BREAKOUT and not closing and at.name not in HTML_INSIDE:
            while at.foreign:
                at = at.parent
        after_formula = bool(block.parts) and block.parts[-1][1].formula
        if name in SPACE or name in SYMBOLS and after_formula and not closing:
            block.parts.append((" ", at, False))
        elif name not in INLINE and not at.formula:
            blocks.append(block)
            block, links = None, 0
        if closing:
            opened = latest([name])
            if opened is not None:
                at = opened.parent
                # Without an end tag, what follows may be the rest of the page, so only here is it known to be unseen.
                if name in UNSEEN:
                    opened.hidden |= not opened.shown
                    if block is not opened.before:
                        blocks.append(block)
                        block = Block(at, opened)
        elif name not in VOID and not (ended and (at.foreign or name in FOREIGN)):
            if name in SELF_CLOSING or at.name == "p" and name not in INLINE:
                same = latest({name, "p"} | ENCLOSING)
                if same is not None and same.name in (name, "p") and same.name in SELF_CLOSING:
                    at = same.parent
            at = _open(name, attributes, at)
            del path[at.depth:]
            path.append(at)
            opened_as.setdefault(name, []).append(at)
            at.before = block if name in UNSEEN else None
            elements.append(at)
            if name == "math" and at.parent.name == "span":
                at.parent.hidden = False  # the formula is hidden only because a picture of it is shown
            elif at.hidden and name in INLINE and not after_formula and "aria-hidden" in attributes:
                at.hidden = False  # seen, though not read aloud; after a formula it is the same once more
        if name == "a":
            links = 0 if closing else 1
        if block is None:
            block = Block(at)
    text(page[position:])
    blocks.append(block)
    spread_marks(elements)
    for b in blocks:
        if b.after is not None and b.after.hidden:
            b.joined = b.after.before.joined or b.after.before
            b.joined.parts += b.parts
            b.parts = []
    for b in blocks:
        b.linked = sum(len(part) for part, e, linked in b.parts if linked and not e.hidden)
        b.text = " ".join("".join([part for part, e, _ in b.parts if not e.hidden]).split())
    return [b for b in blocks if b.text]


def log_odds(block: Block, marked: bool) -> float:
    """How much speaks for the block being content; ``marked``: the page marks its main text."""
    z = START + PER_100_CHARS * min(len(block.text), 300) / 100 + LINKED * min(1, block.linked / len(block.text))
    z += SENTENCE * (block.text[-1] in ".!?…。")
    if block.parent.boilerplate:
        z += IN_BOILERPLATE
    elif block.parent.content:
        z += IN_CONTENT
    return z + OUTSIDE_CONTENT * (marked and not block.parent.content)


def tree_distance(a: Element, b: Element) -> int:
    """Steps between two elements over their nearest common ancestor."""
    steps = 0
    while a is not b:
        if a.depth >= b.depth:
            a = a.parent
        else:
            b = b.parent
        steps += 1
    return steps


def content_side(odds: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Labels of least total cost: True for the blocks on the content side of the minimum cut.

    A block costs log(1 + e^z) as boilerplate and log(1 + e^-z) as content; an
    edge costs its weight if its ends differ.  Flow is sent from each content
    block to the nearest boilerplate block that still takes some.  Blocks from
    which none can be reached are on the content side for good, and later
    searches leave them out, so a long page costs little more than its length.
    """
    # What both terminals would carry through a block is cut in any case; only the difference flows on.
    left = [log1p(exp(min(z, 50))) - log1p(exp(min(-z, 50))) for z in odds]
    room: list[dict[int, float]] = [{} for _ in odds]
    for a, b, w in edges:
        room[a][b] = room[a].get(b, 0) + w
        room[b][a] = room[b].get(a, 0) + w
    content = [False] * len(odds)
    for start in range(len(odds)):
        while left[start] > 1e-9 and not content[start]:
            came, queue, end = {start: start}, [start], None
            for x in queue:
                if left[x] < -1e-9:
                    end = x
                    break
                for y, c in room[x].items():
                    if c > 1e-9 and y not in came and not content[y]:
                        came[y] = x
                        queue.append(y)
            if end is None:
                for x in queue:
                    content[x] = True
                break
            path = [end]
            while path[-1] != start:
                path.append(came[path[-1]])
            steps = list(zip(path[1:], path))
            least = min(left[start], -left[end], *(room[a][b] for a, b in steps))
            for a, b in steps:
                room[a][b] -= least
                room[b][a] += least
            left[start] -= least
            left[end] += least
    return content


def main_text(page: str | None) -> str:
    """The main text of one page, a line per block; empty without any."""
    blocks = page_blocks(page or "")
    marked = any(b.parent.content and not b.parent.boilerplate for b in blocks)
    edges, last = [], {}
    for i, b in enumerate(blocks):
        if i:
            edges.append((i - 1, i, NEIGHBOURS / (1 + tree_distance(blocks[i - 1].parent, b.parent))))
        family = id(b.parent.parent or b.parent)
        if last.get(family, i - 1) < i - 1:
            edges.append((last[family], i, SIBLINGS))
        last[family] = i
    keep = content_side([log_odds(b, marked) for b in blocks], edges)
    return "\n".join(b.text for b, kept in zip(blocks, keep) if kept)


def main_text_column(page: Column) -> Column:
    """``main_text`` as a column."""
    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([main_text(p) for p in pages], dtype=object)

    return extract(page)


def page_main_text(pages: DataFrame) -> DataFrame:
    """Per row of ``pages``: page_id, url, text and n_chars (code points).

    Null, empty and purely boilerplate pages have an empty text; markup that is
    cut off or nested wrongly is read as far as it goes.
    """
    return (pages.select("page_id", "url", main_text_column(F.col("html")).alias("text"))
                 .withColumn("n_chars", F.char_length("text").cast("long")))


def page_main_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of all pages."""
    return page_main_text(read_corpus(spark, tables_dir, "pages"))
