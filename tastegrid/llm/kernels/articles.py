"""Extract a page's main content by matching it against the site's wrapper (its induced template)."""

from collections.abc import Iterator

from tastegrid.llm.kernels.markup import TEXT, PageNode
from tastegrid.llm.kernels.wrappers import is_similar_node, match

MatchedNode = tuple[PageNode, PageNode]

# Text repeated on at least this number and this fraction of a site's pages is template boilerplate.
TEMPLATE_PAGES, TEMPLATE_SHARE = 3, 0.2
# Minimum share of sibling text for an article container, and the weight multiplier for semantic landmarks.
DOMINANT_SHARE, LANDMARK_WEIGHT = 0.6, 4
# Block elements that make up an article. Each is kept or dropped as a unit.
PROSE_TAGS = frozenset(
    [TEXT, *"blockquote dl figure h1 h2 h3 h4 h5 h6 ol p pre table ul".split()]
)


def extract_article_text(page: PageNode, wrapper: PageNode) -> str:
    """Return the page's text from the wrapper region that holds the site's page-specific prose."""
    min_template_pages = max(TEMPLATE_PAGES, TEMPLATE_SHARE * wrapper.n_seen)

    def is_template(node: PageNode, pattern: PageNode) -> bool:
        is_static = pattern.literal is not None and pattern.n_seen >= min_template_pages
        return (
            is_static
            and node.tag not in PROSE_TAGS
            and not node.holds("article", "main")
        )

    def get_content_children(node: PageNode, pattern: PageNode) -> list[MatchedNode]:
        children = [
            pair
            for pair in match(pattern.parts, node.parts)
            if not (pair[0].is_furniture or _is_menu(*pair))
        ]
        return [pair for pair in children if not is_template(*pair)] or children

    def iter_texts(node: PageNode, pattern: PageNode) -> Iterator[str]:
        for child, child_pattern in get_content_children(node, pattern):
            yield from (
                _iter_content_texts(child)
                if child.tag in PROSE_TAGS
                else iter_texts(child, child_pattern)
            )

    region = page, wrapper
    while region[0].tag != "article" and (
        container := _find_article_container(get_content_children(*region))
    ):
        region = container
    return " ".join(iter_texts(*region))


def _is_menu(node: PageNode, pattern: PageNode) -> bool:
    is_candidate = node.tag not in PROSE_TAGS or node.tag in ("ol", "ul")
    return (
        is_candidate
        and pattern.n_linked > 2 * pattern.n_plain
        and not node.holds("article", "main", "h1", "p")
    )


def _is_layout_table(node: PageNode) -> bool:
    return node.tag == "table" and node.holds("p")


def _find_article_container(siblings: list[MatchedNode]) -> MatchedNode | None:
    """Return the sibling that contains the article, or ``None`` if the article spans the siblings."""
    containers = [
        (node, pattern)
        for node, pattern in siblings
        if node.tag not in PROSE_TAGS or _is_layout_table(node)
    ]
    if not containers:
        return None
    best_pair = best_node, _ = max(containers, key=_weight)
    if best_node.holds("main") or best_node.holds("h1") and best_node.holds("article"):
        return best_pair
    continuation_flags = (
        node.tag in ("h1", "p") or is_similar_node(node, best_node)
        for node, _ in siblings
        if node is not best_node
    )
    if not best_node.holds("h1", "article") and any(continuation_flags):
        return None
    return (
        best_pair
        if _weight(best_pair) >= DOMINANT_SHARE * sum(map(_weight, siblings))
        else None
    )


def _weight(pair: MatchedNode) -> float:
    """Score a node by its average amount of non-link text across the site, boosted by landmarks.

    Averaging prevents a short article from scoring below its sidebar.
    """
    node, pattern = pair
    n_landmarks = node.holds("article", "main") + (node.holds("h1") and node.holds("p"))
    return pattern.n_plain / pattern.n_seen * LANDMARK_WEIGHT**n_landmarks


def _iter_content_texts(node: PageNode) -> Iterator[str]:
    if node.text:
        yield node.text
    for child in node.parts:
        if not child.is_furniture:
            yield from _iter_content_texts(child)
