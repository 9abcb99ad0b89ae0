"""Parse an HTML page into containers and their text: the per-row step of main text extraction.

The parser tolerates malformed HTML, is non-recursive, and runs in time linear in the page size.
"""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from html import unescape
from itertools import groupby
from typing import NamedTuple

from xxhash import xxh64_intdigest

from airtally.llm.page_parts import (
    ARTICLE,
    ASIDE_HEADING_PATTERN,
    DIGITS_PATTERN,
    FURNITURE,
    BOILERPLATE_TAGS,
    HEADER,
    HEADING_TAGS,
    HIDDEN,
    PLAIN,
    UNMARKED,
    classify_tag,
)

TAG_PATTERN = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
         |(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
         |[!?/][^>]*+>?)""",
    re.DOTALL | re.VERBOSE,
)
OVERLONG_REFERENCE_PATTERN = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")

# Text shorter than this directly in a container is more likely a byline or date than a paragraph.
PARAGRAPH_CHARS = 80

CONTAINER_TAGS = frozenset(
    "article aside center div footer form header main nav section td".split()
)
BLOCK_TAGS = CONTAINER_TAGS.union(
    HEADING_TAGS,
    """address blockquote br caption dd details dialog dl dt fieldset figcaption figure hgroup hr
    legend li menu ol p pre summary table tbody tfoot th thead tr ul""".split(),
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HIDDEN_TAG_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style template textarea title".split()
}
# Maps a start tag to the open elements it implicitly closes when their end tag is omitted.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}


@dataclass(eq=False)
class Element:
    """A block element, or an inline element whose kind is not ``PLAIN``.

    ``all_chars`` counts all text in the subtree. The other counts exclude non-``PLAIN`` elements,
    and ``loose_chars`` also excludes headings and nested containers. ``is_veiled`` is true if the
    element or any ancestor is not ``PLAIN``. ``article`` is the outermost enclosing ``<article>``.
    """

    parent: "Element | None"
    tag: str
    step: str
    kind: int = PLAIN
    claim: int = UNMARKED
    general_path: int = 0
    exact_path: int = 0
    all_chars: int = 0
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    loose_chars: int = 0
    score: float = 0.0
    blocks: int = 0
    has_headline: bool = False
    holds_content: bool = False
    heading: str | None = None
    is_veiled: bool = False
    article: "Element | None" = None


class Container(NamedTuple):
    """The elements that share an exact path. The general path ignores numbers and positions."""

    general_path: int
    exact_path: int
    score: float
    elements: list[Element]


class Page:
    """A parsed page: elements in document order, and text as (block, element, text) runs."""

    def __init__(self, html: str) -> None:
        self.elements = [Element(None, "body", "body")]
        self.runs: list[tuple[int, Element, str]] = []
        self._stack = [("body", self.elements[0])]
        self._open = Counter()
        self._siblings = Counter()
        self._block = 0
        self._read(html.removeprefix("\ufeff"))
        self._unveil_content()
        self._score()

    def containers(self) -> list[Container]:
        """Return the candidate article containers, sorted by descending score."""
        article_roots = {None: None}
        groups = defaultdict(dict)
        for element in self.elements:
            if element.kind != PLAIN or element.parent not in article_roots:
                continue
            root = article_roots[element] = _find_article_container(
                element, article_roots[element.parent]
            )
            if element.tag in CONTAINER_TAGS or not element.parent:
                candidate = root or element
                score = element.score * (
                    1 + root.claim + root.has_headline if root else 1
                )
                group = groups[candidate.general_path, candidate.exact_path]
                group[candidate] = max(score, group.get(candidate, 0))
        candidates = (
            Container(*paths, max(g.values()), list(g)) for paths, g in groups.items()
        )
        return sorted(candidates, key=lambda container: -container.score)

    def text(self, container: Container) -> str:
        """Return the container's text, one block per line, after any preceding sibling headline."""
        first = container.elements[0]
        effective_kinds = dict.fromkeys(container.elements, PLAIN)
        for element in self.elements:
            if element.parent in effective_kinds:
                effective_kinds[element] = max(
                    effective_kinds[element.parent], element.kind
                )
        body_runs, headline_runs = [], []
        for block, element, text in self.runs:
            kind = effective_kinds.get(element)
            if kind == PLAIN or (kind == HEADER and first.claim and element.heading):
                body_runs.append((block, text))
            elif (
                element.tag == "h1"
                and element.parent is first.parent
                and element.kind == PLAIN
            ):
                if not body_runs and not first.has_headline:
                    headline_runs.append((block, text))
        blocks = groupby(headline_runs + body_runs, key=lambda run: run[0])
        lines = (
            " ".join("".join(text for _, text in runs).split()) for _, runs in blocks
        )
        return "\n".join(filter(None, lines))

    def _read(self, html: str) -> None:
        pos = 0
        while match := TAG_PATTERN.search(html, pos):
            if match.start() > pos:
                self._add_text(html[pos : match.start()])
            pos = match.end()
            closing, tag, attributes = match.groups()
            if not tag or (tag := tag.lower()) in ("html", "head", "body"):
                continue
            if tag in BLOCK_TAGS:
                self._block += 1
            if closing:
                self._close(tag)
            elif attributes.endswith(("'/", '"/', " /")) and tag not in BLOCK_TAGS:
                continue
            elif tag in HIDDEN_TAG_END_PATTERNS:
                pos = HIDDEN_TAG_END_PATTERNS[tag].search(html, pos).end()
            else:
                self._start(tag, attributes)
        self._add_text(html[pos:])

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(OVERLONG_REFERENCE_PATTERN.sub(r"&#\1", text))
        element = self._stack[-1][1]
        chars = len(text.strip())
        self.runs.append((self._block, element, text))
        element.all_chars += chars
        if self._open["a"]:
            element.link_chars += chars
        else:
            element.chars += chars
            element.score += chars
            element.loose_chars += 0 if element.heading else chars
        if (
            element.heading
            and element.heading != "h1"
            and ASIDE_HEADING_PATTERN.fullmatch(text)
        ):
            if element.parent.blocks == 1 and element.parent.parent:
                element.parent.kind = max(element.parent.kind, FURNITURE)

    def _close(self, tag: str) -> None:
        remaining = self._open[tag] - 1
        while self._open[tag] > remaining >= 0:
            self._open[self._stack.pop()[0]] -= 1

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "a":
            if "href" not in attributes.lower():
                return
            self._stack[-1][1].links += 1
        elif tag in BLOCK_TAGS:
            for tag_to_close in ("p", *IMPLIED_END_TAGS.get(tag, ())):
                if self._stack[-1][1].tag == tag_to_close and tag != "br":
                    self._close(tag_to_close)
            self._stack[-1][1].blocks += 1
        if tag in VOID_TAGS:
            return
        element = self._stack[-1][1]
        classification = classify_tag(tag, "" if self._open["pre"] else attributes)
        if tag in BLOCK_TAGS or classification.kind != PLAIN:
            element = self._placed(Element(element, tag, *classification))
        self._stack.append((tag, element))
        self._open[tag] += 1

    def _placed(self, element: Element) -> Element:
        parent, step = element.parent, element.step
        element.heading = element.tag if element.tag in HEADING_TAGS else parent.heading
        element.is_veiled = parent.is_veiled or element.kind != PLAIN
        element.article = parent.article or (
            element if element.tag == "article" else None
        )
        # Siblings without a class or id can only be distinguished by position.
        self._siblings[parent, step] += step == element.tag
        exact = f"{step}:{self._siblings[parent, step]}"
        general = DIGITS_PATTERN.sub("", step)
        element.exact_path = xxh64_intdigest(exact.encode(), parent.exact_path) >> 1
        element.general_path = (
            xxh64_intdigest(general.encode(), parent.general_path) >> 1
        )
        self.elements.append(element)
        return element

    def _unveil_content(self) -> None:
        """Restore a page's only article when a name like ``content-sidebar-wrap`` misclassifies it.

        A single ``main`` is treated as content regardless of its class or id. So is a single
        ``article`` with a headline, unless another article or headline exists outside boilerplate.
        """
        landmarks = [
            element
            for element in self.elements
            if element.tag in ("main", "article", "h1")
        ]
        mains = {node for node in landmarks if node.tag == "main"}
        h1_articles = {
            node.article for node in landmarks if node.tag == "h1" and node.article
        }
        if len(mains) == 1 and all(main.is_veiled for main in mains):
            _unmark_boilerplate(*mains)
        elif len(h1_articles) == 1 and all(
            node.is_veiled for node in landmarks if node not in mains
        ):
            _unmark_boilerplate(*h1_articles)

    def _shows_article(self) -> bool:
        """Check for a non-boilerplate paragraph in an ``article`` or in a block with a headline."""
        h1_parents = {
            h1.parent for h1 in self.elements if h1.tag == "h1" and h1.parent.parent
        }
        paragraphs = (
            block for block in self.elements if block.chars >= PARAGRAPH_CHARS
        )
        return any(
            p.article or p.parent in h1_parents for p in paragraphs if not p.is_veiled
        )

    def _score(self) -> None:
        """Score text at full weight in its own container, halving it at each ancestor container."""
        page_chars = sum(element.all_chars for element in self.elements)
        has_article = self._shows_article()
        for element in reversed(self.elements[1:]):
            parent = element.parent
            parent.all_chars += element.all_chars
            element.kind = _classify_by_content(element, page_chars, has_article)
            if element.kind != PLAIN:
                continue
            parent.chars += element.chars
            parent.link_chars += element.link_chars
            parent.links += element.links
            is_content = element.tag in ("h1", "main") or element.claim == ARTICLE
            parent.holds_content |= element.holds_content or is_content
            is_unnamed = element.step == element.tag
            is_fragment = is_unnamed and (
                element.tag == "section" or not element.blocks
            )
            if element.tag not in CONTAINER_TAGS or (is_fragment and parent.parent):
                parent.score += element.score
                parent.loose_chars += 0 if element.tag == "div" else element.loose_chars
                parent.has_headline |= element.has_headline or element.tag == "h1"
            elif parent.parent:
                parent.score += element.score / 2


def _unmark_boilerplate(element: Element) -> None:
    """Reset an element and its ancestors to ``PLAIN``.

    Does nothing if any of them is hidden or has a boilerplate tag other than ``form``.
    """
    path = [element]
    while path[-1].parent:
        path.append(path[-1].parent)
    tags = {node.tag for node in path} - {"form"}
    if tags.isdisjoint(BOILERPLATE_TAGS) and all(node.kind != HIDDEN for node in path):
        for node in path:
            node.kind = PLAIN


def _classify_by_content(element: Element, page_chars: int, has_article: bool) -> int:
    """Classify link lists as boilerplate and whole-page wrappers as content, regardless of name.

    Teasers in an ``aside`` or next to the article never count as wrappers, however long they are.
    """
    if element.kind in (HEADER, FURNITURE):
        if has_article or element.tag == "aside":
            return element.kind
        min_share = (
            0.6 if element.holds_content else 0.9 if element.tag == "form" else 1
        )
        return PLAIN if element.all_chars > min_share * page_chars else element.kind
    is_menu = element.links >= 3 and element.link_chars > 3 * element.chars
    if is_menu and not (element.holds_content or element.claim == ARTICLE):
        return max(element.kind, FURNITURE)
    return element.kind


def _find_article_container(
    element: Element, enclosing: Element | None
) -> Element | None:
    """Return the article, or content container with its own paragraphs, that holds the element."""
    if element.tag == "article":
        return enclosing if enclosing and enclosing.tag == "article" else element
    has_paragraphs = element.loose_chars >= min(PARAGRAPH_CHARS, element.chars / 2) > 0
    has_content_hint = element.claim or element.has_headline
    is_article_root = element.claim == ARTICLE or (has_content_hint and has_paragraphs)
    return enclosing or (
        element if is_article_root and element.tag in CONTAINER_TAGS else None
    )
