"""A Patricia trie of byte strings that tracks its memory usage and can spill whole subtrees."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import numpy as np

# Approximate Python overhead per entry, including amortised node cost but excluding the key.
ENTRY_BYTES = 512


class Terminal:
    """The ``members`` stored under one key, with their minimum and total number of ``copies``."""

    def __init__(self, member: Any, copies: int):
        self.members = [member]
        self.smallest = member
        self.copies = copies

    def add(self, member: Any, copies: int) -> None:
        self.members.append(member)
        self.smallest = min(self.smallest, member)
        self.copies += copies


class _Node:
    def __init__(self, label: bytes, size: int = 0):
        self.label = label
        self.size = size
        self.children: dict[int, _Node] = {}
        self.terminal: Terminal | None = None
        self.spilled = False


class RadixTrie:
    """A path-compressed trie that groups identical keys by exact byte comparison."""

    def __init__(self) -> None:
        self._root = _Node(b"")

    @property
    def size(self) -> int:
        """Estimated upper bound on memory usage, in bytes."""
        return self._root.size

    def insert(self, key: bytes, member: Any, copies: int = 1) -> bool:
        """Insert a member under ``key``, or return False if the key's subtree has been spilled."""
        path, depth = [self._root], 0
        while depth < len(key):
            path.append(self._step(path[-1], key, depth))
            if path[-1].spilled:
                return False
            depth += len(path[-1].label)

        added_bytes = ENTRY_BYTES
        if path[-1].terminal:
            path[-1].terminal.add(member, copies)
        else:
            path[-1].terminal = Terminal(member, copies)
            added_bytes += len(key)
        for node in path:
            node.size += added_bytes
        return True

    def items(self) -> Iterator[tuple[bytes, Terminal]]:
        """Iterate over the in-memory ``(key, terminal)`` pairs."""
        return _below(self._root, b"")

    def spill(self) -> list[tuple[bytes, Terminal]]:
        """Permanently evict a large subtree and return its entries, retaining at least one key."""
        path = [self._root]
        while children := [child for child in path[-1].children.values() if child.size]:
            largest, *siblings = sorted(children, key=lambda child: -child.size)
            can_split = any(child.size for child in largest.children.values())
            exceeds_half = 2 * largest.size > self.size
            path.append(
                siblings[0] if exceeds_half and siblings and not can_split else largest
            )
            if not (exceeds_half and can_split):
                break
        subtree = path[-1]
        if subtree.size == self.size:
            return []
        entries = list(_below(subtree, b"".join(node.label for node in path[:-1])))
        for node in path:
            node.size -= subtree.size
        subtree.children, subtree.terminal, subtree.spilled = {}, None, True
        return entries

    @staticmethod
    def _step(parent: _Node, key: bytes, depth: int) -> _Node:
        """Get or create the child whose label prefixes ``key[depth:]``, splitting edges as needed."""
        child = parent.children.get(key[depth])
        if child is None:
            child = _Node(key[depth:])
        elif not key.startswith(child.label, depth):
            prefix_length = _common_prefix_length(child.label, memoryview(key)[depth:])
            split_node = _Node(child.label[:prefix_length], child.size)
            child.label = child.label[prefix_length:]
            split_node.children[child.label[0]] = child
            child = split_node
        parent.children[key[depth]] = child
        return child


def _common_prefix_length(left: bytes, right: memoryview) -> int:
    length = min(len(left), len(right))
    mismatches = np.frombuffer(left, np.uint8, length) != np.frombuffer(
        right, np.uint8, length
    )
    return int(mismatches.argmax()) if mismatches.any() else length


def _below(root: _Node, prefix: bytes) -> Iterator[tuple[bytes, Terminal]]:
    stack = [(root, prefix)]
    while stack:
        node, parent_key = stack.pop()
        key = parent_key + node.label
        if node.terminal:
            yield key, node.terminal
        stack += [(child, key) for child in node.children.values()]
