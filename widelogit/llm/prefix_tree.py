"""Jaccard similarity join within one tile of sets, using a prefix tree.

The sets share one sort order and are stored as paths in a compressed trie. All probe sets traverse
the trie as a batch: each node is visited with the remaining probes and their overlaps with the
current prefix, which all sets in the subtree share. A probe is pruned from a subtree as soon as its
remaining items and the subtree's longest path cannot add enough overlap to meet the threshold.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np

# Number of edge items whose membership bitmaps are unpacked per batch.
_EDGE_STEP = 4096


@dataclass
class Node:
    """A trie node with the items on its incoming edge and size bounds for its subtree's sets."""

    edge: np.ndarray
    longest_path: int = 0
    smallest_set: float = np.inf
    children: dict[int, "Node"] = field(default_factory=dict)
    members: list[int] = field(default_factory=list)

    def insert(self, set_id: int, path: np.ndarray, size: int) -> None:
        """Insert a set of ``size`` items; ``path`` holds those that can overlap with other sets."""
        node, suffix = self, path
        while True:
            prefix_len = min(len(node.edge), len(suffix))
            mismatches = np.flatnonzero(node.edge[:prefix_len] != suffix[:prefix_len])
            prefix_len = mismatches[0] if len(mismatches) else prefix_len
            if prefix_len < len(node.edge):
                node._split(prefix_len)
            node.longest_path = max(node.longest_path, len(path))
            node.smallest_set = min(node.smallest_set, size)
            suffix = suffix[prefix_len:]
            if not len(suffix):
                node.members.append(set_id)
                return
            node = node.children.setdefault(int(suffix[0]), Node(suffix))

    def _split(self, index: int) -> None:
        tail = Node(
            self.edge[index:],
            self.longest_path,
            self.smallest_set,
            self.children,
            self.members,
        )
        self.edge, self.children, self.members = (
            self.edge[:index],
            {int(tail.edge[0]): tail},
            [],
        )


class Tile:
    """A batch of sorted sets. Items unique to one set are dropped, as they cannot add overlap."""

    def __init__(self, items: np.ndarray, offsets: np.ndarray, threshold: Fraction):
        self._threshold = threshold
        self.sizes = np.diff(offsets)
        _, codes, counts = np.unique(items, return_inverse=True, return_counts=True)
        shared_positions = np.flatnonzero(counts[codes] > 1)
        self._codes = np.cumsum(counts > 1)[codes[shared_positions]]
        self._offsets = np.searchsorted(shared_positions, offsets)
        self._n_codes = int(self._codes.max(initial=0)) + 1
        set_ids = np.repeat(np.arange(len(self.sizes)), np.diff(self._offsets))
        self._keys = set_ids * self._n_codes + self._codes
        self._holders = np.zeros((self._n_codes, (len(self.sizes) + 7) // 8), np.uint8)
        lengths = np.diff(self._offsets)
        self._viable = (
            lengths * threshold.denominator >= self.sizes * threshold.numerator
        )
        for set_id in np.flatnonzero(self._viable).tolist():
            self._holders[self._path(set_id), set_id >> 3] |= 128 >> (set_id & 7)

    def join(
        self, build_mask: Sequence[bool], probe_mask: Sequence[bool]
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (build set index, matching probe indices, overlaps), excluding self-matches."""
        root = Node(self._codes[:0])
        for set_id in np.flatnonzero(self._viable & build_mask).tolist():
            root.insert(set_id, self._path(set_id), int(self.sizes[set_id]))

        probes = np.flatnonzero(self._viable & probe_mask)
        stack = [(root, 0, probes, np.zeros(len(probes), np.int64))]
        while stack:
            node, depth, probes, overlaps = stack.pop()
            if len(node.edge):
                depth += len(node.edge)
                overlaps = overlaps + self._overlaps(node.edge)[probes]
                remaining = self._left_after(node.edge[-1], probes)
                max_gain = np.minimum(remaining, node.longest_path - depth)
                can_match = self._suffices(
                    overlaps + max_gain, self.sizes[probes] + node.smallest_set
                )
                probes, overlaps = probes[can_match], overlaps[can_match]
            if not len(probes):
                continue
            for set_id in node.members:
                is_match = self._suffices(
                    overlaps, self.sizes[probes] + self.sizes[set_id]
                )
                is_match &= probes != set_id
                yield set_id, probes[is_match], overlaps[is_match]
            stack.extend(
                (child, depth, probes, overlaps) for child in node.children.values()
            )

    def _path(self, set_id: int) -> np.ndarray:
        return self._codes[self._offsets[set_id] : self._offsets[set_id + 1]]

    def _overlaps(self, edge: np.ndarray) -> np.ndarray:
        """Count how many of the edge's items each set contains."""
        return sum(
            np.unpackbits(self._holders[edge[start : start + _EDGE_STEP]], axis=1)
            .sum(axis=0, dtype=np.uint16)
            .astype(np.int64)
            for start in range(0, len(edge), _EDGE_STEP)
        )

    def _left_after(self, code: int, set_ids: np.ndarray) -> np.ndarray:
        """Count the items that sort after ``code`` in each of the given sets."""
        suffix_starts = np.searchsorted(
            self._keys, set_ids * self._n_codes + code, "right"
        )
        return self._offsets[set_ids + 1] - suffix_starts

    def _suffices(self, overlaps: np.ndarray, summed_sizes: np.ndarray) -> np.ndarray:
        union_sizes = summed_sizes - overlaps
        return (
            overlaps * self._threshold.denominator
            >= union_sizes * self._threshold.numerator
        )
