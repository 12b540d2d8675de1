"""Parse HTML pages into trees of layout elements with text blocks as leaves, and match pairs of trees."""

from __future__ import annotations

import functools
import html
import itertools
import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Container, Generator, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import xxhash

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|</?\Z"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")

# Tags grouped by role: skipped content, line breaks, block-level layout and boilerplate.
_UNSEEN = (
    "script style title textarea select button noscript template iframe svg".split()
)
_BREAKS = frozenset("br hr".split())
_BLOCKS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header li main menu nav ol p pre section summary table td th tr ul""".split()
)
_FRAMES = frozenset("aside dialog footer form header menu nav".split())
# Keywords in a class, id or role attribute that mark an element as boilerplate.
_FRAME_WORDS = frozenset(
    """ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo
    cookie cookies footer masthead menu modal nav navbar navigation newsletter notice popup promo related share
    sidebar social sponsored""".split()
)
# Maps a start tag to the open elements it implicitly closes.
_ENDS_SIBLING = {
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}
_END_OF = {tag: re.compile(f"</{tag}[^>]*>?", re.IGNORECASE) for tag in _UNSEEN}

# When both child lists are at least this long, vectorized matching is faster and gives the same result.
_LONG_LIST = 24


@dataclass(eq=False, slots=True)
class Element:
    """A layout element. ``framing`` is true if its markup identifies it as boilerplate, such as a menu or an ad."""

    tag: str
    label: str
    parent: Element | None = None
    framing: bool = False
    children: list[Element | Block] = field(default_factory=list)


@dataclass(eq=False, slots=True)
class Block:
    """A text block with normalized whitespace. ``linked`` is true if most of it is link text."""

    text: str
    parent: Element
    linked: bool


# A flat list of nodes in document order, so that trees of any depth can be serialized and traversed. An element is
# [label, subtree size] and a leaf is [label, leaf index, text digest].
Tree = list
# A matching coroutine. It yields two trees with a node index for each, receives those nodes' match, and returns its
# own. A match is (weight, trace), where a trace is None, a list of two leaves, or a tuple of two traces.
_MatchGenerator = Generator[tuple[Tree, int, Tree, int], tuple, tuple]


class Page:
    """A parsed page with its ``blocks`` in document order, its ``tree``, and the blocks of each leaf in ``leaves``.

    Accepts malformed HTML: unclosed elements are closed with their parent, and unmatched end tags are ignored.
    """

    def __init__(self, source: str):
        self.blocks: list[Block] = []
        self.leaves: list[list[Block]] = []
        root = Element("body", "body")
        self._open, self._open_tags = [root], Counter()
        self._pieces: list[str] = []
        self._link_chars, self._in_link = 0, False
        self._read(source)
        self.tree = self._tree(root)

    def _read(self, source: str) -> None:
        position = 0
        while markup := _MARKUP.search(source, position):
            self._add_text(source[position : markup.start()])
            position = markup.end()
            closing, tag, attributes = markup.groups()
            tag = (tag or "").lower()
            if tag == "a":
                self._in_link = not closing
            elif closing:
                self._close(tag)
            elif tag in _END_OF and not (tag == "svg" and attributes.endswith("/")):
                end_tag = _END_OF[tag].search(source, position)
                position = end_tag.end() if end_tag else len(source)
            elif tag in _BREAKS:
                self._end_block()
            elif tag in _BLOCKS:
                self._begin(tag, attributes)
        self._add_text(source[position:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if text:
            self._pieces.append(html.unescape(text))
            self._link_chars += self._in_link * len(text.strip())

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                Block(text, self._open[-1], 2 * self._link_chars > len(text))
            )
            self._open[-1].children.append(self.blocks[-1])
        self._pieces, self._link_chars = [], 0

    def _begin(self, tag: str, attributes: str) -> None:
        self._close("p")
        while self._open[-1].tag in _ENDS_SIBLING.get(tag, "").split():
            self._close(self._open[-1].tag)
        label, is_boilerplate = _classify_element(tag, attributes)
        element = Element(
            tag,
            label,
            self._open[-1],
            is_boilerplate and not (tag == "header" and self._open_tags["article"]),
        )
        self._open[-1].children.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        if tag in _BLOCKS:
            self._end_block()
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            closed_tag, self._in_link = self._open.pop().tag, False
            self._open_tags[closed_tag] -= 1

    def _tree(self, root: Element) -> Tree:
        tree = [[root.label, 1]]
        stack = [(0, iter(root.children))]
        while stack:
            start, children = stack[-1]
            child = next(children, None)
            if child is None:
                tree[start][1] = len(tree) - start
                stack.pop()
            elif isinstance(child, Block):
                tree.append(["#text", len(self.leaves), digest([child])])
                self.leaves.append([child])
            else:
                stack.append((len(tree), iter(child.children)))
                tree.append([child.label, 1])
        return tree


def digest(blocks: list[Block]) -> int:
    """Hash the blocks' text to a value that fits in a signed 64-bit integer."""
    return (
        xxhash.xxh3_64_intdigest("\n".join(block.text for block in blocks).encode())
        >> 1
    )


def match_trees(exemplar: Tree, tree: Tree) -> tuple[int, list[tuple[list, list]]]:
    """Return the weight and leaf pairs of the best order-preserving match, by simple tree matching (Yang, 1991).

    Nodes match if their parents match and their labels are equal. Leaves with equal text get a higher weight.
    There is no width or depth limit, so the worst-case cost is the product of the tree sizes.
    """
    if exemplar == tree:
        pairs = [(node, node) for node in tree if node[0] == "#text"]
        return len(tree) + 2 * len(pairs), pairs

    stack = [_match_nodes(exemplar, 0, tree, 0)]
    match = None
    while stack:
        try:
            stack.append(_match_nodes(*stack[-1].send(match)))
            match = None
        except StopIteration as stop:
            stack.pop()
            match = stop.value

    pairs, traces = [], [match[1]]
    while traces:
        if isinstance(trace := traces.pop(), list):
            pairs.append(tuple(trace))
        elif trace:
            traces += trace
    return match[0], pairs


def hash_label_paths(tree: Tree) -> set[int]:
    """Hash each distinct label path. Pages with the same layout share these hashes regardless of list lengths."""
    paths, ancestors = set(), [(len(tree), 0)]
    for index, node in enumerate(tree):
        if node[0] != "#text":
            while ancestors[-1][0] <= index:
                ancestors.pop()
            path = xxhash.xxh3_64_intdigest(node[0].encode(), ancestors[-1][1])
            ancestors.append((index + node[1], path))
            paths.add(path)
    return paths


@functools.lru_cache(maxsize=4096)
def _classify_element(tag: str, attributes: str) -> tuple[str, bool]:
    """Return an element's label (its tag and first class, with digits removed) and whether it is boilerplate."""
    values = {
        name.lower(): "".join(groups).lower()
        for name, *groups in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    is_boilerplate = (
        tag in _FRAMES
        or is_hidden
        or not _FRAME_WORDS.isdisjoint(re.findall("[a-z]+", names))
    )
    return ".".join([tag, *re.sub(r"\d+", "", names).split()[:1]]), is_boilerplate


def _match_nodes(
    exemplar: Tree, left_index: int, tree: Tree, right_index: int
) -> _MatchGenerator:
    """Match an ``exemplar`` node (left) with a ``tree`` node (right) that has the same label."""
    if tree[right_index][0] == "#text":
        return _match_leaves(exemplar[left_index], tree[right_index])
    left_children = _children(exemplar, left_index)
    right_children = _children(tree, right_index)
    if len(left_children) >= _LONG_LIST and len(right_children) >= _LONG_LIST:
        return (
            yield from _match_long_lists(exemplar, left_children, tree, right_children)
        )

    # Each cell of the dynamic programming table holds a weight and the trace of child matches that produces it.
    prev_row = [(0, None)] * (len(right_children) + 1)
    for left in left_children:
        row, label = [(0, None)], exemplar[left][0]
        for index, right in enumerate(right_children):
            best = (
                row[-1] if row[-1][0] >= prev_row[index + 1][0] else prev_row[index + 1]
            )
            if label == tree[right][0]:
                if label == "#text":
                    weight, trace = _match_leaves(exemplar[left], tree[right])
                else:
                    weight, trace = yield exemplar, left, tree, right
                if prev_row[index][0] + weight > best[0]:
                    best = prev_row[index][0] + weight, (trace, prev_row[index][1])
            row.append(best)
        prev_row = row
    return prev_row[-1][0] + 1, prev_row[-1][1]


def _match_leaves(left: list, right: list) -> tuple[int, list]:
    return 3 if left[2] is not None and left[2] == right[2] else 1, [left, right]


def _match_long_lists(
    exemplar: Tree, left_nodes: list[int], tree: Tree, right_nodes: list[int]
) -> _MatchGenerator:
    """Match two lists of children without computing a weight for every pair individually.

    Children are grouped together if they differ only in text that is absent from the other list.
    The weight of two groups with no text in common depends only on their shapes.
    """
    left_trees = [_subtree(exemplar, i) for i in left_nodes]
    right_trees = [_subtree(tree, i) for i in right_nodes]
    shared_digests = _text_digests(itertools.chain(*left_trees)) & _text_digests(
        itertools.chain(*right_trees)
    )
    left_groups, left_group_ids = _deduplicate_trees(left_trees, shared_digests)
    right_groups, right_group_ids = _deduplicate_trees(right_trees, shared_digests)
    left_shapes, left_shape_ids = _deduplicate_trees(left_groups, ())
    right_shapes, right_shape_ids = _deduplicate_trees(right_groups, ())

    def compute_weights(
        left: Tree, candidates: list[Tree]
    ) -> Generator[tuple, tuple, np.ndarray]:
        weights = np.zeros(len(candidates), np.int32)
        for index, right in enumerate(candidates):
            if left[0][0] == right[0][0]:
                weights[index], _ = yield left, 0, right, 0
        return weights

    groups_by_digest = defaultdict(list)
    shape_weights = []
    text_weights = []
    for group_id, group in enumerate(right_groups):
        for text_digest in _text_digests(group):
            groups_by_digest[text_digest].append(group_id)
    for shape in left_shapes:
        shape_weights.append((yield from compute_weights(shape, right_shapes)))
    for group in left_groups:
        candidate_ids = np.fromiter(
            {i for key in _text_digests(group) for i in groups_by_digest[key]}, np.int32
        )
        text_weights.append(
            (
                candidate_ids,
                (
                    yield from compute_weights(
                        group, [right_groups[i] for i in candidate_ids]
                    )
                ),
            )
        )

    def get_row_weights(index: int) -> np.ndarray:
        weights = shape_weights[left_shape_ids[left_group_ids[index]]][right_shape_ids]
        weights.put(*text_weights[left_group_ids[index]])
        return weights[right_group_ids]

    total, traces = 1, None
    for left, right in sorted(
        _find_best_alignment(get_row_weights, len(left_nodes), len(right_nodes))
    ):
        weight, trace = yield exemplar, left_nodes[left], tree, right_nodes[right]
        total, traces = total + weight, (trace, traces)
    return total, traces


def _find_best_alignment(
    get_weights: Callable[[int], np.ndarray], height: int, width: int
) -> Iterator[tuple[int, int]]:
    """Yield the (row, column) pairs of the maximum-weight order-preserving alignment.

    To save memory, rows are recomputed in chunks from checkpoints during backtracking.
    """

    def compute_next_row(prev_row: np.ndarray, index: int) -> np.ndarray:
        row = prev_row.copy()
        np.maximum.accumulate(
            np.maximum(prev_row[1:], prev_row[:-1] + get_weights(index)), out=row[1:]
        )
        return row

    chunks = list(itertools.batched(range(height), math.isqrt(height)))
    checkpoints = [np.zeros(width + 1, np.int32)]
    for chunk in chunks[:-1]:
        checkpoints.append(functools.reduce(compute_next_row, chunk, checkpoints[-1]))
    column = width
    for chunk in reversed(chunks):
        rows = list(
            itertools.accumulate(chunk, compute_next_row, initial=checkpoints.pop())
        )
        for index in reversed(chunk):
            row = rows.pop()
            column = int(row.searchsorted(row[column]))
            if row[column] > rows[-1][column]:
                column -= 1
                yield index, column


def _size(node: list) -> int:
    return 1 if node[0] == "#text" else node[1]


def _subtree(tree: Tree, index: int) -> Tree:
    return tree[index : index + _size(tree[index])]


def _children(tree: Tree, index: int) -> list[int]:
    children = []
    child = index + 1
    end = index + tree[index][1]
    while child < end:
        children.append(child)
        child += _size(tree[child])
    return children


def _text_digests(nodes: Iterable[list]) -> set[int]:
    return {node[2] for node in nodes if node[0] == "#text"} - {None}


def _deduplicate_trees(
    trees: list[Tree], keep_digests: Container[int]
) -> tuple[list[Tree], np.ndarray]:
    """Deduplicate trees after masking leaf indices and any digests not in ``keep_digests``.

    Return the distinct trees and the index of each input tree among them.
    """

    def mask_node(node: list) -> tuple:
        return (
            ("#text", None, node[2] if node[2] in keep_digests else None)
            if node[0] == "#text"
            else tuple(node)
        )

    distinct = {}
    indices = [
        distinct.setdefault(tuple(map(mask_node, tree)), len(distinct))
        for tree in trees
    ]
    return list(distinct), np.array(indices)
