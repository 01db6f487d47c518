"""A balanced search tree for finding the best-fit bin in logarithmic time."""

from __future__ import annotations

import random
from dataclasses import dataclass


@dataclass(slots=True)
class _Node:
    key: tuple
    priority: float
    left: _Node | None = None
    right: _Node | None = None


class Treap:
    """An ordered collection of tuples, kept balanced as a treap."""

    def __init__(self) -> None:
        self._root: _Node | None = None
        self._random = random.Random(0)

    def add(self, key: tuple) -> None:
        """Insert a key."""
        left, right = _split(self._root, key)
        self._root = _merge(_merge(left, _Node(key, self._random.random())), right)

    def pop_ceiling(self, lower_bound: tuple) -> tuple | None:
        """Remove and return the smallest key >= ``lower_bound``, or return None if there is no such key."""
        left, right = _split(self._root, lower_bound)
        key, right = _pop_first(right) if right else (None, None)
        self._root = _merge(left, right)
        return key


def _split(node: _Node | None, key: tuple) -> tuple[_Node | None, _Node | None]:
    if node is None:
        return None, None
    if node.key < key:
        node.right, right = _split(node.right, key)
        return node, right
    left, node.left = _split(node.left, key)
    return left, node


def _merge(left: _Node | None, right: _Node | None) -> _Node | None:
    if left is None or right is None:
        return left or right
    if left.priority > right.priority:
        left.right = _merge(left.right, right)
        return left
    right.left = _merge(left, right.left)
    return right


def _pop_first(node: _Node) -> tuple[tuple, _Node | None]:
    if node.left is None:
        return node.key, node.right
    key, node.left = _pop_first(node.left)
    return key, node
