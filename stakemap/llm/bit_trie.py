"""Hamming-distance self-join of 64-bit keys using a binary trie."""

from collections.abc import Iterator

import numpy as np

_MAX_PAIRS_PER_BATCH = 2**15


class BitTrie:
    """A path-compressed trie over sorted, distinct, unsigned keys, with nodes in level order.

    Keys in a node's subtree share a prefix, and ``undecided`` masks the remaining low-order bits.
    The mask is zero for leaves. An internal node's children are ``left_child`` and the next node.
    """

    def __init__(self, keys: np.ndarray):
        levels = []
        start, stop = np.array([0]), np.array([len(keys)])
        while len(start):
            suffix_mask = _smear_bits_right(keys[start] ^ keys[stop - 1])
            levels.append((start, suffix_mask))
            start, stop, suffix_mask = (
                arr[suffix_mask != 0] for arr in (start, stop, suffix_mask)
            )
            split = np.searchsorted(keys, keys[stop - 1] & ~(suffix_mask >> 1))
            start, stop = np.ravel([start, split], order="F"), np.ravel(
                [split, stop], order="F"
            )
        self.first_key, self.undecided = map(np.concatenate, zip(*levels))
        self.path = keys[self.first_key]
        self.left_child = 2 * np.cumsum(self.undecided != 0) - 1

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of index pairs for all keys within Hamming distance ``max_distance``.

        Any two keys diverge at exactly one node, so traversal starts from every sibling pair. It
        expands the shallower node and prunes a pair once its prefixes exceed the distance limit.
        """
        children = self.left_child[self.undecided != 0]
        stack = [(children, children + 1)]
        while stack:
            nodes_a, nodes_b = stack.pop()
            if len(nodes_a) > _MAX_PAIRS_PER_BATCH:
                stack.extend(
                    zip(np.array_split(nodes_a, 2), np.array_split(nodes_b, 2))
                )
                continue
            suffix_mask = self.undecided[nodes_a] | self.undecided[nodes_b]
            distances = np.bitwise_count(
                (self.path[nodes_a] ^ self.path[nodes_b]) & ~suffix_mask
            )
            within_distance = distances <= max_distance
            both_leaves = suffix_mask == 0
            if (is_match := within_distance & both_leaves).any():
                yield self.first_key[nodes_a[is_match]], self.first_key[
                    nodes_b[is_match]
                ]
            if (should_descend := within_distance & ~both_leaves).any():
                stack.append(
                    self._descend(nodes_a[should_descend], nodes_b[should_descend])
                )

    def _descend(
        self, nodes_a: np.ndarray, nodes_b: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        shallower = np.where(
            self.undecided[nodes_a] >= self.undecided[nodes_b], nodes_a, nodes_b
        )
        children = self.left_child[shallower]
        deeper = nodes_a + nodes_b - shallower
        return np.concatenate([children, children + 1]), np.concatenate(
            [deeper, deeper]
        )


def _smear_bits_right(bits: np.ndarray) -> np.ndarray:
    """Set all bits below the most significant set bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits | (bits >> shift)
    return bits
