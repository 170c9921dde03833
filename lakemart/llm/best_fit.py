"""Best-fit-decreasing bin packing within a single task, in O(n log n) using an AVL tree of open bins."""

from __future__ import annotations

import numpy as np

# (remaining capacity, bin ID)
Key = tuple[int, int]


def pack(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's zero-based bin ID, assigning items in decreasing size order to the tightest-fitting bin.

    Ties are broken by input order for items and by ID for bins. An item larger than ``capacity`` gets its own bin.
    """
    bin_ids = np.empty(len(sizes), np.int64)
    tree = None
    num_bins = 0
    order = np.argsort(-sizes, kind="stable")
    for item_idx, size in zip(order.tolist(), sizes[order].tolist()):
        tree, best_fit = _pop_ceiling(tree, (size, 0))
        remaining_capacity, bin_id = best_fit or (capacity, num_bins)
        num_bins = max(num_bins, bin_id + 1)
        bin_ids[item_idx] = bin_id
        if remaining_capacity >= size:
            tree = _insert(tree, (remaining_capacity - size, bin_id))
    return bin_ids


def pack_evenly(sizes: np.ndarray, count: int) -> np.ndarray:
    """Pack into at most ``count`` bins, binary searching for the minimum capacity to within 0.01% (MULTIFIT)."""
    low = 0
    high = int(sizes.sum())
    bin_ids = np.zeros(len(sizes), np.int64)
    while high - low > max(1, high // 10_000):
        capacity = (low + high) // 2
        if (candidate_bin_ids := pack(sizes, capacity)).max() < count:
            high, bin_ids = capacity, candidate_bin_ids
        else:
            low = capacity
    return _rebalance_bins(sizes, bin_ids, count)


def _rebalance_bins(sizes: np.ndarray, bin_ids: np.ndarray, count: int) -> np.ndarray:
    """Move items to the least-loaded bin while doing so reduces skew, since best fit underfills the last bins."""
    loads = np.zeros(count, np.int64)
    np.add.at(loads, bin_ids, sizes)
    while (residual_loads := np.where(sizes > 0, loads[bin_ids] - sizes, 0)).max(
        initial=0
    ) > loads.min():
        item_idx = residual_loads.argmax()
        target_bin = loads.argmin()
        loads[bin_ids[item_idx]] -= sizes[item_idx]
        loads[target_bin] += sizes[item_idx]
        bin_ids[item_idx] = target_bin
    return bin_ids


class _Node:
    """A node of an AVL tree."""

    __slots__ = ("height", "key", "left", "right")

    def __init__(self, left: _Node | None, key: Key, right: _Node | None):
        self.left, self.key, self.right = left, key, right
        self.height = 1 + max(_height(left), _height(right))


def _height(node: _Node | None) -> int:
    return node.height if node else 0


def _build_balanced_node(left: _Node | None, key: Key, right: _Node | None) -> _Node:
    """Build a node, rotating to restore the AVL invariant. The subtree heights must differ by at most two."""
    if _height(left) > _height(right) + 1:
        if _height(left.left) >= _height(inner := left.right):
            return _Node(left.left, left.key, _Node(inner, key, right))
        return _Node(
            _Node(left.left, left.key, inner.left),
            inner.key,
            _Node(inner.right, key, right),
        )
    if _height(right) > _height(left) + 1:
        if _height(right.right) >= _height(inner := right.left):
            return _Node(_Node(left, key, inner), right.key, right.right)
        return _Node(
            _Node(left, key, inner.left),
            inner.key,
            _Node(inner.right, right.key, right.right),
        )
    return _Node(left, key, right)


def _insert(node: _Node | None, key: Key) -> _Node:
    if node is None:
        return _Node(None, key, None)
    if key < node.key:
        return _build_balanced_node(_insert(node.left, key), node.key, node.right)
    return _build_balanced_node(node.left, node.key, _insert(node.right, key))


def _pop_ceiling(
    node: _Node | None, lower_bound: Key
) -> tuple[_Node | None, Key | None]:
    """Remove the smallest key >= ``lower_bound``. Return the updated tree and that key (None if there is none)."""
    if node is None:
        return None, None
    if node.key < lower_bound:
        right, popped_key = _pop_ceiling(node.right, lower_bound)
        return (
            _build_balanced_node(node.left, node.key, right) if popped_key else node
        ), popped_key
    left, popped_key = _pop_ceiling(node.left, lower_bound)
    if popped_key:
        return _build_balanced_node(left, node.key, node.right), popped_key
    right, successor = _pop_ceiling(node.right, lower_bound)
    return (
        _build_balanced_node(node.left, successor, right) if successor else node.left
    ), node.key
