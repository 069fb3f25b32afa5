"""Parse possibly malformed HTML into a tree of block elements and text nodes."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh32_intdigest

TEXT, FURNITURE, SUSPECT = "#text", "!", "?"
MAX_DEPTH = 48

TOKEN_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
# Numeric character references with thousands of digits exceed Python's integer string conversion limit.
OVERSIZED_CHAR_REF_PATTERN = re.compile("&#[0-9]{600,};?")
ATTRIBUTE_PATTERN = re.compile(r"""([\w-]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S+))?""")

# Tags that neither start nor end a block of text.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big body cite code data del dfn em font head html i img ins kbd mark nobr q s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
# Tags without content, treated as word separators.
VOID_TAGS = frozenset(
    "area base br col embed hr input link meta param source track".split()
)
# Maps a start tag to the open elements that it implicitly closes.
IMPLIED_END_TAGS = {
    "li": ["li"],
    "dt": ["dt", "dd"],
    "dd": ["dt", "dd"],
    "td": ["td", "th"],
    "th": ["td", "th"],
    "tr": ["td", "th", "tr"],
    "option": ["option"],
}
# Tags that are always boilerplate, and keywords in a class, id or role that suggest boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer header iframe label menu nav noscript object select svg template"
    " video".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo"
    " cookie cookies disqus footer header masthead menu modal nav navbar navigation newsletter notice pagination popup"
    " promo related replies reply share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Modifier classes such as "has-sidebar" do not identify their element, so keyword matching skips them.
MODIFIER_CLASS_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")


@dataclass(slots=True)
class PageNode:
    """An element or text node. In a wrapper, it represents the corresponding nodes across a site's pages.

    Attributes:
        label: The tag and first class or id, suffixed with ``FURNITURE`` (boilerplate) or ``SUSPECT``
            (possible boilerplate) where applicable.
        parts: Child nodes.
        literal: Hash of the text content, or ``None`` for a slot whose text varies.
        n_plain: Number of non-link characters, summed over all occurrences. Excludes nested boilerplate.
        n_linked: Number of link characters, counted the same way.
        n_seen: Number of occurrences.
        optional: Whether the node is missing from some pages.
        text: Content of a text node in a parsed page.
    """

    label: str
    parts: list[PageNode] = field(default_factory=list)
    literal: int | None = 0
    n_plain: int = 0
    n_linked: int = 0
    n_seen: int = 1
    optional: bool = False
    text: str = ""

    @property
    def tag(self) -> str:
        return self.label.partition(" ")[0]

    @property
    def is_furniture(self) -> bool:
        return self.label.endswith(FURNITURE)

    def holds(self, *tags: str) -> bool:
        """Return whether this node or a descendant has one of ``tags``, skipping nested boilerplate."""
        return self.tag in tags or any(
            child.holds(*tags) for child in self.parts if not child.is_furniture
        )


class _OpenElementStack:
    """The stack of elements enclosing the current token. Tags nested beyond ``MAX_DEPTH`` only split text blocks."""

    def __init__(self, page: PageNode) -> None:
        self.parts = [page]
        self._tags = [""]
        self._too_deep = Counter()

    def start(self, tag: str, attributes: str) -> None:
        while self._tags[-1] == "p" or self._tags[-1] in IMPLIED_END_TAGS.get(tag, ()):
            del self._tags[-1], self.parts[-1]
        if len(self._tags) >= MAX_DEPTH:
            self._too_deep[tag] += 1
        elif not attributes.endswith("/"):
            self.parts[-1].parts.append(element := PageNode(_label(tag, attributes)))
            self.parts.append(element)
            self._tags.append(tag)

    def end(self, tag: str) -> None:
        if self._too_deep.get(tag):
            self._too_deep[tag] -= 1
        elif tag in self._tags:
            n_closed = self._tags[::-1].index(tag) + 1
            del self._tags[-n_closed:], self.parts[-n_closed:]


def read_page(html: str) -> PageNode:
    """Parse HTML into a tree of non-empty blocks, decoding character references and collapsing whitespace."""
    page = PageNode("page ")
    stack = _OpenElementStack(page)
    text_buffer = []
    n_linked = 0
    in_link = False
    html = OVERSIZED_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html)
    tokens = (
        [None] * TOKEN_PATTERN.groups
        + TOKEN_PATTERN.split(html)
        + [None, "/", page.label, "", ""]
    )
    for closing, tag, attributes, text in zip(
        *(tokens[offset :: TOKEN_PATTERN.groups + 1] for offset in range(1, 5))
    ):
        tag = tag and tag.lower()
        if tag == "a":
            in_link = not closing and "href" in attributes.lower()
        elif tag in VOID_TAGS:
            text_buffer.append(" ")
        elif tag and tag not in INLINE_TAGS:
            if text_buffer and (block := " ".join("".join(text_buffer).split())):
                n_plain = max(len(block) - n_linked, 0)
                stack.parts[-1].parts.append(
                    PageNode(TEXT, n_plain=n_plain, n_linked=n_linked, text=block)
                )
            text_buffer = []
            n_linked = 0
            in_link = in_link and not closing
            if closing:
                stack.end(tag)
            else:
                stack.start(tag, attributes)
        if text:
            text_buffer.append(unescape(text))
            n_linked += len(text_buffer[-1].strip()) if in_link else 0
    _prune_and_aggregate(page, _text_length(page))
    return page


def _label(tag: str, attributes: str) -> str:
    values = {
        name: value.strip("\"'")
        for name, value in ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    names = (
        " ".join(values.get(name, "") for name in ("class", "id", "role")).split()
        if values
        else []
    )
    words = {
        word
        for name in names
        if not name.startswith(MODIFIER_CLASS_PREFIXES)
        for word in re.findall("[a-z]+", name)
    }
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    if tag in BOILERPLATE_TAGS or is_hidden:
        suffix = FURNITURE
    else:
        suffix = SUSPECT if tag == "form" or words & BOILERPLATE_KEYWORDS else ""
    return f"{tag} {re.sub('[^a-z_-]', '', names[0]) if names else ''}{suffix}"


def _text_length(part: PageNode) -> int:
    return len(part.text) + sum(map(_text_length, part.parts))


def _prune_and_aggregate(part: PageNode, page_length: int) -> None:
    """Remove empty elements and aggregate text hashes and character counts bottom-up, in place.

    A ``SUSPECT`` node is marked as boilerplate unless it appears to contain the main content.
    """
    if part.text:
        part.literal = xxh32_intdigest(part.text.encode())
        return
    for child in part.parts:
        _prune_and_aggregate(child, page_length)
    part.parts = [child for child in part.parts if child.text or child.parts]
    for child in part.parts:
        part.literal = (31 * part.literal + child.literal) & 0xFFFFFFFF
        if not child.is_furniture:
            part.n_plain += child.n_plain
            part.n_linked += child.n_linked
    if part.label.endswith(SUSPECT):
        has_article = part.holds("h1") and (
            part.holds("article") or 2 * part.n_plain > page_length
        )
        part.label = part.label.removesuffix(SUSPECT) + (
            "" if has_article or part.holds("main") else FURNITURE
        )
