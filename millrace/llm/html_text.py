"""The main text of raw web pages.

A page is parsed into a tree. Paragraphs give points for length and commas to the elements
around them, discounted by the share of text inside links; the best container is kept with its
siblings and others as good, without the parts that are not the article by their element, or by their class, id or role
and their points.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCK = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
PARAGRAPH = frozenset("p pre blockquote td li dd".split())
#: Elements that are parts of a text and never its container.
PART_OF_TEXT = frozenset("a b blockquote dd dl dt em figure i li ol p pre span strong table tbody tfoot thead tr ul".split())
#: Elements that are never article text.
DROPPED = frozenset(
    "applet aside audio button canvas datalist dialog embed footer frame head header iframe input map math menu nav "
    "noscript object script select style svg template textarea title video".split()
)
#: Words in a class, id or role that suggest other parts of a page.
DROPPED_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising adsense adslot sponsor sponsored sponsors promo promos promotion "
    "promoted banner banners sidebar sidebars aside rail menu menus nav navbar navigation navi breadcrumb breadcrumbs "
    "header masthead topbar footer comment comments commentlist disqus replies discussion cookie cookies consent gdpr "
    "notice notices notification notifications alert popup modal overlay newsletter subscribe subscription signup login "
    "social share sharing related recommended recommendations widget widgets toolbar pagination pager contentinfo "
    "complementary search hidden paywall disclaimer".split()
)
COMMENT_NAMES = frozenset("comment comments commentlist disqus replies respond".split())
#: Words that turn a name around, as in "has-sidebar" or "main-with-sidebar".
ABOUT_OTHERS = frozenset("has have with no without is not".split())
#: Last words that leave a name's meaning, as in "comments-area".
PLACES = frozenset(
    "area author bar block body bottom box container content entry form holder inner item left list meta outer panel right "
    "section slot text thread top wrap wrapper".split()
)
#: Elements whose id often is the topic of a part of the article.
TOPICS = frozenset("article section h1 h2 h3 h4 h5 h6".split())
#: What a name says of its element: nothing, maybe another part of the page, surely one, or reader comments.
UNNAMED, HINT, PART, COMMENTS = range(4)
#: Points that the paragraphs of an element with a hint in its name need on average: those of some 300 characters.
NAMED_POINTS = 4
#: Elements nested deeper than this count as children of the last one above, as in browsers.
MAX_DEPTH = 512
WHOLE_PAGE = frozenset(["#page", "html", "body", "main"])
#: Elements whose start closes an open element of the given kinds, up to the nearest limit.
CLOSES = {
    "li": (("li",), ("ul", "ol", "menu", "dir")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("table", "tr")),
    "th": (("td", "th"), ("table", "tr")),
}
NAME_WORD = re.compile(r"[a-z]+")
HUMP = re.compile(r"(?<=[a-z])(?=[A-Z])")
#: A tag up to its end; a quote that never closes is an ordinary character. No part is tried twice, so time stays linear.
TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>""")
ATTRIBUTE = re.compile(r"""([^\s/>=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s>]*+))?+""")
#: Where markup begins; the group matches in tags.
MARKUP = re.compile("<(?:(/?[a-zA-Z])|[/!?])")
COMMENT_END = re.compile("--!?>")
#: Elements that hold text without tags.
RAW = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.I) for tag in "iframe noembed noframes script style textarea title xmp".split()}


class Element:
    """An element of a page: its children are elements and strings."""

    __slots__ = ("tag", "dropped", "parent", "children", "points", "length", "linked", "naming", "total", "paragraphs", "depth")

    def __init__(self, tag: str, dropped: bool, parent: Element | None, naming: int = UNNAMED):
        self.tag, self.dropped, self.parent, self.naming = tag, dropped, parent, naming
        self.depth = parent.depth + 1 if parent else 0
        self.total, self.paragraphs = 0.0, 0
        self.children: list[Element | str] = []
        self.points, self.length, self.linked = 0.0, 0, 0


def is_dropped(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    """Whether an element is by its kind or style not part of an article."""
    if tag in DROPPED:
        return True
    if tag in WHOLE_PAGE:
        return False
    for name, value in attrs:
        if name == "hidden" or name == "aria-hidden" and value == "true":
            return True
        if name == "style" and value and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value, re.I):
            return True
    return False


def naming(tag: str, attrs: list[tuple[str, str | None]]) -> int:
    """What an element's class, id and role say of it. A form is by its kind another part of the page."""
    found = PART if tag == "form" else UNNAMED
    if tag in WHOLE_PAGE:
        return found
    topic = tag in TOPICS or any(name == "class" and "section" in (value or "").split() for name, value in attrs)
    for name, value in attrs:
        if name not in ("class", "id", "role") or not value:
            continue
        for one in value.split():
            words = NAME_WORD.findall(HUMP.sub("-", one).lower())
            if DROPPED_NAMES.isdisjoint(words) and COMMENT_NAMES.isdisjoint(words) or not ABOUT_OTHERS.isdisjoint(words):
                continue
            while len(words) > 1 and words[-1] in PLACES:
                words.pop()
            if words[-1] in COMMENT_NAMES:
                return COMMENTS
            sure = words[-1] in DROPPED_NAMES and not (topic and name == "id")
            found = max(found, PART if sure else HINT)
    return found


class TreeBuilder:
    """Builds the element tree of a page, closing elements that authors leave open."""

    def __init__(self) -> None:
        self.root = self.at = Element("#page", False, None)
        self.open: Counter[str] = Counter()

    def read(self, html: str) -> None:
        """Add a whole page. A tag that never ends closes the page, as in browsers."""
        at, comments_end = 0, max(html.rfind("-->"), html.rfind("--!>"))
        unclosed = set()
        while at < len(html):
            markup = MARKUP.search(html, at)
            to = markup.start() if markup else len(html)
            if to > at:
                self.at.children.append(unescape(html[at:to]))
            if not markup:
                return
            tag = TAG.match(html, to)
            if tag:
                at = tag.end()
                name = tag[2].lower()
                if tag[1]:
                    self.end(name)
                    continue
                attrs = [(k.lower(), unescape(v.strip("\"'"))) for k, v in ATTRIBUTE.findall(tag[3])]
                raw = RAW.get(name) if name not in unclosed else None
                close = raw and not tag[3].endswith("/") and raw.search(html, at)
                node = self.start(name, attrs, enter=not raw)
                if close:
                    node.children.append(html[at : close.start()] if name in ("script", "style") else unescape(html[at : close.start()]))
                    at = close.start()
                elif raw and not tag[3].endswith("/"):
                    unclosed.add(name)
                    if name in ("script", "style"):
                        return
            elif html.startswith("<!--", to) and to + 2 <= comments_end:
                at = COMMENT_END.search(html, to + 2).end()
            elif markup[1]:
                return
            else:
                at = html.find(">", to) + 1 or len(html)

    def close_to(self, tags: tuple[str, ...], limits: tuple[str, ...] = ()) -> None:
        """Close the nearest open element of the given kinds, unless a limit lies nearer."""
        if not any(self.open[t] for t in tags):
            return
        node = self.at
        while node.parent and node.tag not in tags:
            if node.tag in limits:
                return
            node = node.parent
        if node.parent:
            while self.at is not node.parent:
                self.open[self.at.tag] -= 1
                self.at = self.at.parent

    def start(self, tag: str, attrs: list[tuple[str, str | None]], enter: bool = True) -> Element:
        """Open an element; what follows is inside it, unless it can't hold any or ``enter`` is false."""
        if tag in BLOCK:
            self.close_to(("p",), ("table", "td", "th", "button", "object"))
        if tag in CLOSES:
            self.close_to(*CLOSES[tag])
        node = Element(tag, is_dropped(tag, attrs), self.at, naming(tag, attrs))
        self.at.children.append(node)
        if enter and tag not in VOID and node.depth <= MAX_DEPTH:
            self.at = node
            self.open[tag] += 1
        return node

    def end(self, tag: str) -> None:
        if tag not in VOID:
            self.close_to((tag,), () if tag in BLOCK else ("td", "th", "article", "section", "div", "body"))


def walk(root: Element) -> Iterator[tuple[Element | str, bool]]:
    """Kept elements and strings in page order; elements come twice, True on the way out."""
    stack: list[tuple[Element | str, bool]] = [(root, False)]
    while stack:
        node, leaving = stack.pop()
        if isinstance(node, str):
            yield node, True
        elif leaving:
            yield node, True
        elif not node.dropped:
            yield node, False
            stack.append((node, True))
            stack.extend((child, False) for child in reversed(node.children))


def score(root: Element) -> list[Element]:
    """Give every element its points, text length and length inside links, and number and points of all paragraphs in it.

    Returns the elements with points.
    """
    scored: dict[int, Element] = {}
    text: list[list[float]] = []
    links = 0
    for node, leaving in walk(root):
        if isinstance(node, str):
            if text:
                words = " ".join(node.split())
                text[-1][0] += len(words)
                text[-1][1] += len(words) if links else 0
                text[-1][2] += words.count(",") + words.count("、") + words.count("，")
        elif not leaving:
            links += node.tag == "a"
            node.points = 0.0
            text.append([0, 0, 0, 0, 0])
        else:
            links -= node.tag == "a"
            node.length, node.linked, commas, node.total, node.paragraphs = text.pop()
            loose = node.tag == "div" and not any(isinstance(c, Element) and c.tag in BLOCK for c in node.children)
            if node.length and (node.tag in PARAGRAPH or loose):
                points = (1 + commas + min(node.length / 100, 3)) * (1 - node.linked / node.length)
                node.total += points
                node.paragraphs += 1
                share, above = 1.0, node.parent
                while above and share > 0.2:
                    above.points += points * share
                    scored[id(above)] = above
                    share, above = share / 2, above.parent
            if text:
                for i, x in enumerate((node.length, node.linked, commas, node.total, node.paragraphs)):
                    text[-1][i] += x
    return list(scored.values())


def main_elements(root: Element) -> list[Element]:
    """The article and main elements that hold the article by their points, in page order.

    Those inside another article don't count, nor those among reader comments if there are others.
    """
    found, nested, comments = [], 0, 0
    for node, leaving in walk(root):
        if isinstance(node, Element):
            step = -1 if leaving else 1
            if node.tag in ("article", "main") and not leaving and not nested and node.naming in (UNNAMED, HINT):
                found.append((node, comments > 0))
            nested += step * (node.tag == "article")
            comments += step * (node.naming == COMMENTS)
    own = [node for node, commented in found if not commented] or [node for node, _ in found]
    most = max((node.total for node in own if node.tag == "article"), default=0)
    return [node for node in own if 3 * node.total >= most]


def drop_named(root: Element, kinds: tuple[int, ...]) -> bool:
    """Mark elements as dropped whose names, of the given kinds, speak against them; whether there are any.

    Those that hold the article stay: around an article or main element, or, where there is none or they are inside one,
    with most of its points. Reader comments stay only around such an element, and a mere hint gives way to points.
    """
    holders = set()
    for node in main_elements(root):
        while node and id(node) not in holders:
            holders.add(id(node))
            node = node.parent
    named = [node for node, leaving in walk(root) if not leaving and isinstance(node, Element) and node.naming in kinds]
    for node in named:
        scope = node.parent
        while scope.parent and scope.tag not in ("article", "main"):
            scope = scope.parent
        share = node.total / scope.total if scope.total and (scope.parent or not holders) else 0
        good = {COMMENTS: False, PART: share > 0.75, HINT: share > 0.5 or node.total >= NAMED_POINTS * max(node.paragraphs, 1)}
        node.dropped = id(node) not in holders and not good[node.naming]
    return any(node.dropped for node in named)


def around(best: Element, scored: list[Element]) -> Element:
    """The lowest element that holds the best container and all others with at least half its points."""
    path, above = {}, best
    while above:
        path[id(above)] = len(path)
        above = above.parent
    top = best
    for other in scored:
        if id(other) not in path and 2 * other.points * (1 - other.linked / max(other.length, 1)) >= best.points:
            while id(other) not in path:
                other = other.parent
            top = max(top, other, key=lambda e: path[id(e)])
    return top


def main_parts(root: Element) -> list[Element]:
    """The elements that hold the article: the best container with its siblings, or with others as good.

    A best container inside an article element stands for all of it and for all other articles with a third of its
    points or more; one inside a main element stands for all of that.
    Siblings whose text is mostly links are marked as dropped.
    """
    scored = score(root)
    for kinds in ((COMMENTS,), (PART, HINT)):
        if drop_named(root, kinds):
            scored = score(root)
    if not scored:
        return [root]
    best = max(scored, key=lambda e: e.points * (1 - e.linked / max(e.length, 1)))
    above, marked = best, {}
    while above:
        marked[above.tag] = above
        above = above.parent
    if "article" in marked:
        whole = marked["article"]
        others = [e for e in main_elements(root) if e.tag == "article" and 3 * e.total >= whole.total]
        return others if whole in others else [whole]
    if "main" in marked:
        return [marked["main"]]
    top = around(best, scored)
    while top.tag in PART_OF_TEXT and top.parent:
        top = top.parent
    if top is best and top.tag not in WHOLE_PAGE:
        top = top.parent
    elif top is best:
        return [top]
    for child in top.children:
        if isinstance(child, Element) and child.linked > child.length / 2:
            child.dropped = True
    return [top]


def main_text(html: str) -> str:
    """The article of one page: its blocks in page order, joined by one space.

    White space inside a block becomes one space. Markup without any text gives "".
    """
    builder = TreeBuilder()
    builder.read(html)
    blocks, block = [], []
    for part in main_parts(builder.root):
        for node, _ in walk(part):
            if isinstance(node, str):
                block.append(node)
            elif node.tag in BLOCK:
                blocks.append("".join(block))
                block = []
            elif node.tag == "br":
                block.append(" ")
    blocks.append("".join(block))
    return " ".join(" ".join(blocks).split())


def extract_main_text(pages: DataFrame, html_column: str = "html", text_column: str = "text") -> DataFrame:
    """Pages with the main text and its length in characters in place of the html.

    A null or empty page has an empty text. Repeated rows are kept. A column that already has
    the name of the text column or ``n_chars`` is replaced.
    """
    kept = [c for c in pages.columns if c not in (html_column, text_column, "n_chars")]
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.select(*(f"`{c}`" for c in kept)).schema)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "") for html in batch.column(batch.num_columns - 1)]
            columns = [*batch.columns[:-1], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
            yield pa.record_batch(columns, [*kept, text_column, "n_chars"])

    rows = pages.select(*(f"`{c}`" for c in kept), f"`{html_column}`")
    return rows.mapInArrow(extract, ", ".join(filter(None, [fields, f"`{text_column}` string", "n_chars long"])))
