"""Wrappers: union-free regular expressions that describe the pages of a site (Crescenzi, Mecca and Merialdo, 2001).

Wrapper induction starts from one page and aligns it with others, generalising at each mismatch:
differing text becomes a slot, a run that repeats its neighbour becomes a repeated group, and any
other run becomes optional.
"""

import json

from tastegrid.llm.kernels.markup import TEXT, PageNode

REPEATED = "+"

# Maximum length of a repeating unit, and of a sequence before it is collapsed into an unordered group.
MAX_UNIT, MAX_SEQUENCE = 4, 48


def generalise(wrapper: PageNode, other: PageNode) -> PageNode:
    """Merge two wrappers into one that matches whatever either does. Both may be mutated and must not be reused."""
    if REPEATED in (wrapper.label, other.label):
        return _build_repeated_group([wrapper, other])
    wrapper.literal = wrapper.literal if wrapper.literal == other.literal else None
    wrapper.n_plain += other.n_plain
    wrapper.n_linked += other.n_linked
    wrapper.n_seen += other.n_seen
    wrapper.optional |= other.optional
    if _labels(wrapper.parts) == _labels(other.parts):
        wrapper.parts = list(map(generalise, wrapper.parts, other.parts))
    else:
        wrapper.parts = _merge_repetitions(
            _interleave(
                _collapse_long_sequence(wrapper.parts),
                _collapse_long_sequence(other.parts),
            )
        )
    return wrapper


def match(
    patterns: list[PageNode], nodes: list[PageNode]
) -> list[tuple[PageNode, PageNode]]:
    """Pair each page node with its matching pattern. An unmatched node is paired with itself."""
    members = [
        {member.label: member for member in _members(pattern)} for pattern in patterns
    ]
    alignment = _align(patterns, nodes)
    return [
        (node, node if row is None else members[row][node.label])
        for node, row in zip(nodes, alignment)
    ]


def is_similar_node(node: PageNode, other: PageNode) -> bool:
    """Return whether two nodes are structurally similar enough to be instances of the same pattern."""
    return (
        _structural_similarity(
            _child_labels_by_label(node), _child_labels_by_label(other)
        )
        > 1.5
    )


def serialise_wrapper(wrapper: PageNode, max_parts: int) -> str:
    """Serialise a wrapper to JSON, dropping children of boilerplate and the rarest nodes beyond ``max_parts``."""
    nodes = [wrapper]
    for node in nodes:
        if node.label != REPEATED:
            node.parts = (
                [] if node.is_furniture else _collapse_long_sequence(node.parts)
            )
        nodes += node.parts
    count_cutoff = (
        sorted(node.n_seen for node in nodes)[-max_parts - 1]
        if len(nodes) > max_parts
        else 0
    )

    def encode_node(part: PageNode) -> list:
        children = [
            encode_node(child) for child in part.parts if child.n_seen > count_cutoff
        ]
        return [
            part.label,
            children,
            part.literal,
            part.n_plain,
            part.n_linked,
            part.n_seen,
            int(part.optional),
        ]

    return json.dumps(encode_node(wrapper), separators=(",", ":"))


def load(dumped: str) -> PageNode:
    """Deserialise a wrapper from the JSON produced by ``serialise_wrapper``."""

    def decode_node(label: str, children: list, *fields: int | None) -> PageNode:
        return PageNode(label, [decode_node(*child) for child in children], *fields)

    return decode_node(*json.loads(dumped))


def expression(part: PageNode) -> str:
    """Format a wrapper in regular expression notation, with ``#text`` for a slot and ``#fixed`` for a literal."""
    if part.label == REPEATED:
        is_mixed = len(part.parts) > 1
        body = "".join(
            f"({expression(child)})?" if is_mixed else expression(child)
            for child in part.parts
        )
        return f"({body}){'*' if part.optional else '+'}"
    if part.label == TEXT:
        body = TEXT if part.literal is None else "#fixed"
    else:
        body = f"<{part.tag}>{''.join(map(expression, part.parts))}</{part.tag}>"
    return f"({body})?" if part.optional else body


def _align(patterns: list[PageNode], nodes: list[PageNode]) -> list[int | None]:
    """Return each node's pattern index in the optimal sequence alignment, or ``None`` if it is unmatched.

    A repeated group can match multiple nodes.
    """
    if _labels(patterns) == _labels(nodes):
        return list(range(len(nodes)))
    structures = list(map(_child_labels_by_label, nodes))
    scores = [
        [_structural_similarity(left, right) for right in structures]
        for left in map(_child_labels_by_label, patterns)
    ]
    best = [[0.0] * (len(nodes) + 1) for _ in range(len(patterns) + 1)]
    next_row = [
        row if pattern.label == REPEATED else row + 1
        for row, pattern in enumerate(patterns)
    ]
    for row in reversed(range(len(patterns))):
        for col in reversed(range(len(nodes))):
            best[row][col] = max(
                best[row + 1][col],
                best[row][col + 1],
                scores[row][col] + best[next_row[row]][col + 1],
            )

    alignment, row = [], 0
    while (col := len(alignment)) < len(nodes):
        if (
            row < len(patterns)
            and scores[row][col]
            and best[row][col] == scores[row][col] + best[next_row[row]][col + 1]
        ):
            alignment.append(row)
            row = next_row[row]
        elif best[row][col] == best[row][col + 1]:
            alignment.append(None)
        else:
            row += 1
    return alignment


def _interleave(patterns: list[PageNode], nodes: list[PageNode]) -> list[PageNode]:
    """Merge two sequences, generalising aligned nodes and marking unmatched ones as optional."""
    alignment = _align(patterns, nodes)
    insertions = [[] for _ in range(len(patterns) + 1)]
    last_row = -1
    for node, row in zip(nodes, alignment):
        if row is None:
            node.optional = True
            insertions[last_row + 1].append(node)
        else:
            patterns[row], last_row = generalise(patterns[row], node), row
    for row in set(range(len(patterns))).difference(alignment):
        patterns[row].optional = True
    return insertions[0] + [
        node
        for pattern, after in zip(patterns, insertions[1:])
        for node in (pattern, *after)
    ]


def _merge_repetitions(nodes: list[PageNode]) -> list[PageNode]:
    """Merge an optional run and the preceding run into a repeated group when they share a pattern."""
    merged = []
    for index, node in enumerate(nodes):
        merged.append(node)
        for start in reversed(
            range(max(0, len(merged) - 1 - MAX_UNIT), len(merged) - 1)
        ):
            if not (
                _is_optional_or_repeated(node)
                or _is_optional_or_repeated(merged[start])
            ):
                continue
            lookahead = _labels(nodes[index + 1 : index + MAX_UNIT])
            can_repeat = all(
                _is_optional_or_repeated(sibling) or sibling.label in lookahead
                for sibling in merged[start + 1 : -1]
            )
            if can_repeat and is_similar_node(merged[start], node):
                group = merged[start:]
                is_optional = all(member.optional for member in group)
                merged[start:] = [_build_repeated_group(group)]
                merged[start].optional = is_optional
                break
    return merged


def _build_repeated_group(group: list[PageNode]) -> PageNode:
    """Build a repeated group with one member per label. Members may occur in any order."""
    members = {}
    is_optional = any(node.optional for node in group)
    for member in [member for node in group for member in _members(node)]:
        member.optional = False
        members[member.label] = (
            generalise(members[member.label], member)
            if member.label in members
            else member
        )
    n_seen = max(member.n_seen for member in members.values())
    return PageNode(
        REPEATED, list(members.values()), None, n_seen=n_seen, optional=is_optional
    )


def _collapse_long_sequence(nodes: list[PageNode]) -> list[PageNode]:
    return nodes if len(nodes) <= MAX_SEQUENCE else [_build_repeated_group(nodes)]


def _members(part: PageNode) -> list[PageNode]:
    return part.parts if part.label == REPEATED else [part]


def _labels(nodes: list[PageNode]) -> list[str]:
    return [node.label for node in nodes]


def _child_labels_by_label(part: PageNode) -> dict[str, set[str]]:
    """Map each label that a node can match to the labels of its direct children."""
    return {
        member.label: {
            node.label
            for child in member.parts
            if not member.is_furniture
            for node in _members(child)
        }
        for member in _members(part)
    }


def _structural_similarity(
    structure: dict[str, set[str]], other: dict[str, set[str]]
) -> float:
    """Return 0 if two structures share no label, otherwise 1 plus the best overlap coefficient of child labels."""
    child_label_pairs = [
        (structure[label], other[label]) for label in other if label in structure
    ]
    return max(
        [
            1 + len(a & b) / min(len(a), len(b)) if a and b else 2.0
            for a, b in child_label_pairs
        ],
        default=0.0,
    )


def _is_optional_or_repeated(part: PageNode) -> bool:
    return part.optional or part.label == REPEATED
