"""Classify HTML elements as content or boilerplate from their tags and attributes."""

import re
from collections import defaultdict
from typing import NamedTuple

ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
RELEVANT_ATTRIBUTE_PATTERN = re.compile(
    "class|hidden|id|itemprop|role|style", re.IGNORECASE
)
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# CSS classes that describe a state or topic rather than the element's role in the page.
TRANSIENT_CLASS_PATTERN = re.compile(
    r"(?:has|with|no|is|tag|category|author|lang)[-_]|comments-(?:open|closed)|(?:active|odd|even)$"
)
NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
DIGITS_PATTERN = re.compile(r"\d+")

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Element kinds, ordered by increasing confidence that the element is not part of the article.
PLAIN, HEADER, FURNITURE, COMMENTS, HIDDEN = range(5)
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg video".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle adv advert adverts advertisement advertising alert aside banner breadcrumb
    breadcrumbs complementary consent contentinfo cookie cookies copyright dialog disclaimer foot
    footer gdpr login masthead menu menubar modal nav navbar navigation newsletter notice notices
    overlay pager pagination popup promo promoted rail recommended related search share sharing side
    sidebar signup social sponsor sponsored subscribe toolbar topbar trending widget widgets
    """.split()
)
COMMENT_WORDS = frozenset(
    "comment commentlist comments discussion disqus replies reply respond responses".split()
)
# Headings that introduce non-article sections.
ASIDE_HEADING_PATTERN = re.compile(
    r"\W*(?:\d+ |readers?'? |user )?(?:comments?|replies|responses|leave a (?:comment|reply)"
    r"|related (?:articles|posts|stories)|you may also like|advertisement)[\W\d]*",
    re.IGNORECASE,
)

# Content hints from an element's tag and attributes: none, generic content, or the full article.
UNMARKED, CONTENT, ARTICLE = range(3)
CONTENT_WORDS = frozenset("body content main text".split())
ARTICLE_WORDS = frozenset("article entry post story".split())


class TagClassification(NamedTuple):
    """An element's path step (e.g. ``div.left.menu``), kind and content hint (``claim``)."""

    step: str
    kind: int
    claim: int


def classify_tag(tag: str, attribute_text: str) -> TagClassification:
    """Classify a start tag by its name and attributes."""
    step, words = tag, set()
    if attribute_text and RELEVANT_ATTRIBUTE_PATTERN.search(attribute_text):
        pairs = reversed(ATTRIBUTE_PATTERN.findall(attribute_text))
        attrs = defaultdict(
            str, ((name.lower(), value.strip("\"'")) for name, value in pairs)
        )
        is_hidden = "hidden" in attrs or attrs["aria-hidden"] == "true"
        if is_hidden or HIDDEN_STYLE_PATTERN.search(attrs["style"]):
            return TagClassification(step, HIDDEN, UNMARKED)
        classes = sorted(
            name
            for name in attrs["class"].split()
            if not TRANSIENT_CLASS_PATTERN.match(name)
        )
        step = ".".join([tag, *classes])
        if attrs["id"] and not classes:
            step += "#" + DIGITS_PATTERN.sub("", attrs["id"])
        if tag not in HEADING_TAGS:
            names = " ".join([*classes, attrs["id"], attrs["role"], attrs["itemprop"]])
            words = {word.lower() for word in NAME_PART_PATTERN.findall(names)}

    if words & COMMENT_WORDS:
        kind = COMMENTS
    elif tag in BOILERPLATE_TAGS or (tag != "main" and words & BOILERPLATE_WORDS):
        kind = FURNITURE
    else:
        kind = HEADER if tag == "header" or "header" in words else PLAIN
    words.add(tag)
    hint = (
        ARTICLE
        if words & ARTICLE_WORDS
        else CONTENT if words & CONTENT_WORDS else UNMARKED
    )
    return TagClassification(step, kind, hint)
