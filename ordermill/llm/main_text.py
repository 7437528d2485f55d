"""Take the main text out of web pages by text density.

Scripts, forms, navigation, adverts, comments and the like are left out by
their tag, role or class.  For every other node of the page the number of
characters per tag is computed, lowered where the characters belong to links.
A node's score is the sum of its children's densities; the node with the
highest score holds the article.  Other parts of the page that are at least as
dense as the thinnest node on the way from there up to the body belong to it
too.  `article` and `main` marks only correct the borders of what density has
found: a marked part is taken as a whole, with its marked neighbours.  Parts
that are thinner than that, and mostly links, are dropped.

Defined results: null and empty pages have no text; broken markup is read as
far as it makes sense, with paragraphs closed by the next block; repeated rows
get equal results; an empty table gives an empty result; extra columns are
ignored.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from html.parser import HTMLParser

from pyspark.sql import DataFrame

from ordermill.llm.batches import map_texts

#: Elements that stay whatever their class, id or style.
WHOLE = frozenset(["html", "body", "article", "main"])
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article blockquote body center dd details dialog div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html "
    "li main ol p pre section summary table tbody td tfoot th thead tr ul".split())
DROPPED = frozenset(
    "aside button canvas dialog footer head header iframe input label menu nav noscript object option script select style "
    "svg template textarea title video audio".split())
#: All that a head can hold; it ends when anything else begins.
IN_HEAD = frozenset("head title base basefont bgsound link meta noscript script style template".split())
#: Elements that end when another block begins, and those that end when one of their own kind begins.
CLOSED_BY_BLOCK, CLOSED_BY_SAME = frozenset(["p", "h1", "h2", "h3", "h4", "h5", "h6"]), frozenset("li dt dd tr td th option".split())
ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu menubar form".split())
#: Words that name a part other than the article, as a whole class or id, or between hyphens in one.
WORDS = (r"(?:ad|ads|advert|adverts|advertisement|banner|breadcrumbs?|cookies?|consent|footer|gdpr|header|masthead|menu|modal|nav|navbar|"
         r"navigation|newsletter|notice|popup|promo|related|share|sharing|sidebar|social|sponsored|subscribe|toolbar|widget)")
PARTS = re.compile(rf"(?:^|\s){WORDS}(?=$|\s)", re.IGNORECASE)
JOINED = re.compile(rf"(?:^|[\s_-]){WORDS}(?=$|[\s_-])", re.IGNORECASE)
#: Names of readers' comments, which can be longer than the article; `has-comments` or `comments-open` name something else.
COMMENTS = re.compile(
    r"(?:^|\s|(?<!\bhas)(?<!\bno)(?<!\bwith)[_-])(?:comments?|respond|disqus)(?=$|[\s_]|-(?!open|closed|enabled|disabled))", re.IGNORECASE)
SPACE = re.compile(r"\s+")


class Node:
    __slots__ = ("tag", "parent", "dropped", "named", "parts", "own", "chars", "tags", "link_chars", "link_tags", "density", "score")

    def __init__(self, tag: str, parent: Node | None, dropped: bool = False, named: re.Pattern | None = None):
        self.tag, self.parent, self.dropped, self.named = tag, parent, dropped, named
        self.parts: list[Node | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.own = -1
        self.density = self.score = 0.0


def _is_extra(tag: str, attributes: dict[str, str | None]) -> bool:
    if tag in DROPPED or "hidden" in attributes or attributes.get("aria-hidden") == "true" or attributes.get("role") in ROLES:
        return True
    return tag not in WHOLE and bool(re.search(r"display\s*:\s*none", attributes.get("style") or "", re.IGNORECASE))


def _named(tag: str, attributes: dict[str, str | None]) -> re.Pattern | None:
    """Which of the patterns the class or id fits; a form, which can hold the whole page, counts as a named part."""
    name = f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
    found = next((p for p in (COMMENTS, PARTS, JOINED) if p.search(name)), None) if name != " " else None
    return PARTS if tag == "form" and found is not COMMENTS else found


class PageParser(HTMLParser):
    """Builds the nodes of a page, in document order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.now = Node("html", None)
        self.nodes = [self.root]
        self.open = [self.root]
        #: Where the open elements of each tag lie in `open`.
        self.depths: dict[str, list[int]] = {}

    def _depth(self, tags: Iterable[str]) -> int:
        """Of the innermost open element with one of the tags, 0 if there is none."""
        return max((self.depths[t][-1] for t in tags if self.depths.get(t)), default=0)

    def _end(self, depth: int) -> None:
        """Close the element at that depth and all within it."""
        while len(self.open) > depth:
            self.depths[self.open.pop().tag].pop()
        self.now = self.open[-1]

    def _close(self, tags: Iterable[str], within: Iterable[str]) -> None:
        depth = self._depth(tags)
        if depth > self._depth(within):
            self._end(depth)

    def handle_starttag(self, tag, attributes):
        if tag not in IN_HEAD and self.depths.get("head"):
            self._end(self.depths["head"][0])
        if tag == "br" or tag == "wbr":
            self.now.parts.append(" " if tag == "br" else "")
            return
        if tag in BLOCKS or tag in DROPPED or tag == "form":
            self._close(CLOSED_BY_BLOCK, ("td", "th", "table", "button", "article", "main", "section"))
        if tag in CLOSED_BY_SAME:
            same = {"dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}}.get(tag, {tag})
            self._close(same, ("ul", "ol", "dl", "table", "select"))
        found = dict(attributes)
        titled = tag == "header" and self._depth(("article", "main"))  # the article's own, not the page's
        node = Node(tag, self.now, self.now.dropped or _is_extra("div" if titled else tag, found), _named(tag, found))
        self.now.parts.append(node)
        self.nodes.append(node)
        if tag not in VOID:
            self.depths.setdefault(tag, []).append(len(self.open))
            self.open.append(node)
            self.now = node

    def handle_startendtag(self, tag, attributes):
        self.handle_starttag(tag, attributes)  # a closing slash has no meaning in HTML

    def handle_endtag(self, tag):
        if self.depths.get(tag):
            self._end(self.depths[tag][-1])

    def handle_data(self, data):
        self.now.parts.append(data)


def count(nodes: list[Node]) -> None:
    """Count characters and tags from the leaves up; `nodes` is in document order."""
    for node in reversed(nodes):
        if not node.dropped:
            if node.own < 0:
                node.own = sum(len(SPACE.sub(" ", p).strip()) for p in node.parts if isinstance(p, str))
            inside = [p for p in node.parts if isinstance(p, Node) and not p.dropped]
            node.chars = node.own + sum(p.chars for p in inside)
            node.tags = sum(p.tags + 1 for p in inside)
            node.link_chars = node.chars if node.tag == "a" else sum(p.link_chars for p in inside)
            node.link_tags = sum(p.link_tags + (p.tag == "a") for p in inside)


def drop_named(nodes: list[Node]) -> None:
    """Drop the parts whose class or id names them, first comments, then the others.

    A name can also describe what lies around the article, such as a page with a sidebar.  So a part stays if it holds
    an article or main element, or most of the text outside links.  Comments stay only if there is no other text, and
    parts with a plain name such as `ad` only if no article or main element lies outside all named parts.
    """
    count(nodes)
    holders, free, outside = set(), {None}, False
    for node in nodes:
        if node.parent in free and (not node.named or node.tag in WHOLE):
            free.add(node)
        if node.tag in ("article", "main") and not node.dropped and node.chars and node.named is not COMMENTS:
            outside = outside or node in free
            while node and node not in holders:
                holders.add(node)
                node = node.parent
    for names in (COMMENTS, PARTS, JOINED):
        plain, changed = nodes[0].chars - nodes[0].link_chars, False
        for node in nodes:
            if node.dropped:
                continue
            if node.parent and node.parent.dropped:
                node.dropped = True
            elif node.named is names and node.tag not in WHOLE and node not in holders:
                own = node.chars - node.link_chars
                if not own or (own < plain if names is COMMENTS else 2 * own < plain or (names is PARTS and outside)):
                    node.dropped = changed = True
        if changed:
            count(nodes)


def measure(nodes: list[Node]) -> None:
    """Rate every node by its counts."""
    body = nodes[0]
    share = body.link_chars / max(body.chars, 1)
    for node in reversed(nodes):
        if node.chars:
            plain = max(node.chars - node.link_chars, 1)
            base = math.log(node.chars / plain * node.link_chars + share * node.chars + math.e)
            ratio = node.chars / max(node.link_chars, 1) * max(node.tags, 1) / max(node.link_tags, 1)
            node.density = node.chars / max(node.tags, 1) * math.log(max(ratio, 1.0) + 1e-9) / max(math.log(base), 1.0)
        node.score = sum(p.density for p in node.parts if isinstance(p, Node)) or node.density


def _blocks(top: Node, least: float) -> list[str]:
    """The text of each block below `top`, in page order."""
    out, line, waiting = [], [], [iter([top])]
    ends: list[bool] = [False]
    while waiting:
        part = next(waiting[-1], None)
        if part is None:
            waiting.pop()
            if ends.pop():
                out.append("".join(line))
                line = []
        elif isinstance(part, str):
            line.append(part)
        elif not part.dropped and not (part.density < least and 2 * part.link_chars > part.chars and part.tag in BLOCKS):
            if part.tag in BLOCKS:
                out.append("".join(line))
                line = []
            waiting.append(iter(part.parts))
            ends.append(part.tag in BLOCKS)
    out.append("".join(line))
    return [text for text in (SPACE.sub(" ", t).strip() for t in out) if text]


def _up(node: Node | None) -> Iterator[Node]:
    """The node and all that hold it."""
    while node:
        yield node
        node = node.parent


def _with_marks(best: Node, nodes: list[Node]) -> set[Node]:
    """The densest node, or the marked parts that it stands for."""
    marked = {n for n in nodes if n.tag in ("article", "main") and 2 * n.link_chars < n.chars}
    around = [n for n in _up(best) if n in marked]
    if around:
        return {n for n in marked if n.parent is around[-1].parent}
    below, within, covered = {best}, set(), set()
    for node in nodes:
        if node.parent in below:
            below.add(node)
            if node.parent in covered or node in marked:
                covered.add(node)
                if node.parent not in covered:
                    within.add(node)
    plain = sum(n.chars - n.link_chars for n in within)
    return within if 2 * plain > best.chars - best.link_chars else {best}


def main_text(html: str | None) -> str:
    """The article of a page, a line for each block."""
    if not html:
        return ""
    parser = PageParser()
    parser.feed(html)
    parser.close()
    drop_named(parser.nodes)
    nodes = [n for n in parser.nodes if not n.dropped]
    measure(nodes)
    best = max(nodes, key=lambda n: n.score)
    # A paragraph or an inline element is part of an article, never all of it.
    while best.parent and (best.tag not in BLOCKS or best.tag in CLOSED_BY_BLOCK):
        best = best.parent
    least = min(n.density for n in _up(best))
    chosen = _with_marks(best, nodes)
    above = {n for c in chosen for n in _up(c)}
    tops, inside = [], set()
    for node in nodes:
        if node.parent in inside:
            inside.add(node)
        elif node in chosen or (node not in above and node.tag in BLOCKS and node.density >= least
                                and 0 < node.chars >= 2 * node.link_chars):
            inside.add(node)
            tops.append(node)
    return "\n".join(line for top in tops for line in _blocks(top, least))


def extract_main_text(pages: DataFrame, key: str = "page_id", html: str = "html", keep: Sequence[str] = ()) -> DataFrame:
    """One row per page: its main text and the number of characters in it, with the columns to `keep`."""
    def work(texts):
        made = [main_text(t) for t in texts.to_pylist()]
        return {"text": made, "n_chars": [len(t) for t in made]}

    return map_texts(pages, [key, *keep], html, "text string, n_chars long", work)
