"""An adaptive radix tree, built by each task over its partition of the keys.

Each node branches on one byte and uses the smallest of four node types that fits its children. Path compression stores
non-branching bytes in the path of the node below (Leis, Kemper and Neumann, "The Adaptive Radix Tree", 2013).
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from typing import Any


class Node:
    """A leaf node. ``path`` is the edge label from its parent, and ``value`` is set if a key ends at this node."""

    __slots__ = ("path", "value")
    capacity = 0

    def __init__(self, path: bytes, value: Any = None):
        self.path, self.value = path, value

    def n_children(self) -> int:
        return 0

    def children(self) -> Iterable["Node"]:
        """Return the children, sorted by the first byte of their paths."""
        return ()

    def find(self, byte: int) -> "Node | None":
        """Return the child whose path starts with ``byte``, or ``None``."""
        return None

    def with_child(self, child: "Node") -> "Node":
        """Add a child and return this node, or a copy of the next larger node type if this one is full."""
        node = self
        if self.n_children() == self.capacity:
            node = _NEXT_NODE_TYPE[type(self)](self.path, self.value)
            for existing_child in self.children():
                node.put(existing_child)
        node.put(child)
        return node


class Node4(Node):
    """An inner node that stores its children and their first bytes in parallel sorted arrays."""

    __slots__ = ("_bytes", "_children")
    capacity = 4

    def __init__(self, path: bytes, value: Any = None):
        super().__init__(path, value)
        self._bytes, self._children = bytearray(), []

    def n_children(self) -> int:
        return len(self._children)

    def children(self) -> Iterable[Node]:
        return self._children

    def find(self, byte: int) -> Node | None:
        slot = self._bytes.find(byte)
        return self._children[slot] if slot >= 0 else None

    def put(self, child: Node) -> None:
        """Add a child, or replace the one with the same first byte."""
        slot = bisect_left(self._bytes, child.path[0])
        target = slice(slot, slot + (child.path[0] in self._bytes))
        self._bytes[target], self._children[target] = child.path[:1], [child]


class Node16(Node4):
    """Like :class:`Node4`, but looks up children with binary search."""

    __slots__ = ()
    capacity = 16

    def find(self, byte: int) -> Node | None:
        slot = bisect_left(self._bytes, byte, hi=len(self._bytes) - 1)
        return self._children[slot] if self._bytes[slot] == byte else None


class Node48(Node):
    """An inner node with a 256-entry index from byte to child slot. Slot 0 is reserved for missing children."""

    __slots__ = ("_slots", "_children")
    capacity = 48

    def __init__(self, path: bytes, value: Any = None):
        super().__init__(path, value)
        self._slots = bytearray(256)
        self._children = [None]

    def n_children(self) -> int:
        return len(self._children) - 1

    def children(self) -> Iterable[Node]:
        return [self._children[slot] for slot in self._slots if slot]

    def find(self, byte: int) -> Node | None:
        return self._children[self._slots[byte]]

    def put(self, child: Node) -> None:
        slot = self._slots[child.path[0]] or len(self._children)
        self._slots[child.path[0]], self._children[slot : slot + 1] = slot, [child]


class Node256(Node):
    """An inner node with 256 child slots, indexed directly by byte."""

    __slots__ = ("_children",)
    capacity = 256

    def __init__(self, path: bytes, value: Any = None):
        super().__init__(path, value)
        self._children = [None] * 256

    def n_children(self) -> int:
        return 256 - self._children.count(None)

    def children(self) -> Iterable[Node]:
        return list(filter(None, self._children))

    def find(self, byte: int) -> Node | None:
        return self._children[byte]

    def put(self, child: Node) -> None:
        self._children[child.path[0]] = child


_NEXT_NODE_TYPE = {Node: Node4, Node4: Node16, Node16: Node48, Node48: Node256}


class RadixTree:
    """A map from byte strings to values other than ``None``. A key may be empty or a prefix of another key."""

    def __init__(self, items: Iterable[tuple[bytes, Any]] = ()):
        self.root = Node(b"")
        for key, value in items:
            self.insert(key, value)

    def insert(self, key: bytes, value: Any) -> None:
        """Insert a key, or overwrite its value if it already exists."""
        parent, node, depth = None, self.root, 0
        while depth < len(key) and (child := node.find(key[depth])):
            if not key.startswith(child.path, depth):
                child = _split_node(child, key[depth:])
                node.put(child)
            parent = node
            node = child
            depth = depth + len(child.path)
        if depth == len(key):
            node.value = value
        elif parent:
            parent.put(node.with_child(Node(key[depth:], value)))
        else:
            self.root = node.with_child(Node(key, value))

    def walk(self) -> Iterator[tuple[Node, int]]:
        """Yield each node in preorder (key order), with its parent's index in that order, or -1 for the root."""
        stack, index = [(self.root, -1)], 0
        while stack:
            node, parent_index = stack.pop()
            yield node, parent_index
            stack += [(child, index) for child in node.children()][::-1]
            index += 1


def _split_node(node: Node, key_suffix: bytes) -> Node:
    """Split the path of ``node`` after its common prefix with ``key_suffix`` and return the new parent."""
    prefix_len = next(
        (i for i, (a, b) in enumerate(zip(node.path, key_suffix)) if a != b),
        len(key_suffix),
    )
    parent, node.path = Node(node.path[:prefix_len]), node.path[prefix_len:]
    return parent.with_child(node)
