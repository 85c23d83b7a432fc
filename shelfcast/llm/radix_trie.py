"""A Patricia trie that counts duplicate byte strings and spills whole subtrees to stay within a memory budget."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from operator import attrgetter

NODE_BYTES = 400

Entry = tuple[bytes, int | None, int]


@dataclass(slots=True)
class _Node:
    """A trie node. `count` is positive for terminal nodes. `weight` is an upper bound on the subtree's memory."""

    label: bytes
    children: dict[int, _Node] = field(default_factory=dict)
    owner: int | None = None
    count: int = 0
    weight: int = 0
    spilled: bool = False


class RadixTrie:
    """Maps each string to its smallest id and its occurrence count, exposed as (string, owner, count) entries."""

    def __init__(self):
        self._root = _Node(b"")

    def insert(self, text: bytes, owner: int | None, count: int) -> bool:
        """Add `count` occurrences of a string. Return False without storing it if its subtree has been spilled."""
        node, offset, path = self._root, 0, [self._root]
        while offset < len(text):
            child = node.children.get(text[offset])
            if child is None:
                child = node.children[text[offset]] = _Node(text[offset:])
            elif child.spilled:
                return False
            elif not text.startswith(child.label, offset):
                child = node.children[text[offset]] = _split_edge(
                    child, _common_prefix_length(child.label, text, offset)
                )
            node, offset = child, offset + len(child.label)
            path.append(node)
        if not node.count:
            for path_node in path:
                path_node.weight += len(text) + NODE_BYTES
        node.count += count
        if node.owner is None or (owner is not None and owner < node.owner):
            node.owner = owner
        return True

    def spill(self, max_bytes: int) -> Iterator[Entry]:
        """Evict subtrees and yield their entries until the trie fits in `max_bytes`. The last string is never evicted.

        A spilled subtree rejects all later inserts, so the counts remaining in the trie are complete.
        """
        while self._root.weight > max_bytes:
            path = [self._root]
            while path[-1].weight > self._root.weight // 2 and (
                child := _heaviest_child(path[-1])
            ):
                path.append(child)
            subtree = path.pop()
            if subtree.weight == self._root.weight:
                return
            path[-1].children[subtree.label[0]] = _Node(subtree.label[:1], spilled=True)
            for ancestor in path:
                ancestor.weight -= subtree.weight
            yield from _iter_entries(
                subtree, b"".join(ancestor.label for ancestor in path)
            )

    def entries(self) -> Iterator[Entry]:
        return _iter_entries(self._root, b"")


def _iter_entries(root: _Node, prefix: bytes) -> Iterator[Entry]:
    key_buffer = bytearray(prefix)
    stack = [(root, len(prefix))]
    while stack:
        node, depth = stack.pop()
        key_buffer[depth:] = node.label
        if node.count:
            yield bytes(key_buffer), node.owner, node.count
        stack.extend((child, len(key_buffer)) for child in node.children.values())


def _heaviest_child(node: _Node) -> _Node | None:
    return max(
        (child for child in node.children.values() if child.weight),
        key=attrgetter("weight"),
        default=None,
    )


def _split_edge(node: _Node, length: int) -> _Node:
    """Split the edge leading to `node` after `length` bytes and return the new parent node."""
    prefix, node.label = node.label[:length], node.label[length:]
    return _Node(prefix, {node.label[0]: node}, weight=node.weight)


def _common_prefix_length(label: bytes, text: bytes, offset: int) -> int:
    """Return the length of the common prefix of `label` and `text[offset:]`.

    Assumes that the first byte matches and the full label does not.
    """
    view, low, high = memoryview(label), 1, len(label)
    while high - low > 1:
        middle = min(2 * low, (low + high) // 2)
        if text.startswith(view[low:middle], offset + low):
            low = middle
        else:
            high = middle
    return low
