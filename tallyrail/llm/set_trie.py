"""Trie-based Jaccard similarity join over a bounded number of sets."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from tallyrail.llm.arrays import lengths_to_offsets, parent_indices


class SetTrie:
    """A path-compressed trie of sets whose elements follow one global order.

    A set's path lists its elements, omitting those unique to it because they cannot contribute to
    an overlap. Paths are stored sorted, so a node is a range of paths and its edge runs to the end
    of their common prefix. Its children start where adjacent paths diverge at that depth.
    """

    def __init__(self, sets: Sequence[np.ndarray]):
        sizes = np.array([len(values) for values in sets])
        _, codes, counts = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        is_shared = counts > 1
        keep_mask = is_shared[codes]
        elements = (np.cumsum(is_shared) - 1)[codes[keep_mask]]
        paths = np.split(
            elements, lengths_to_offsets(keep_mask)[lengths_to_offsets(sizes)[1:-1]]
        )

        sort_keys = [path.astype(">u4").tobytes() for path in paths]
        self._members = np.array(sorted(range(len(sets)), key=sort_keys.__getitem__))
        self._sizes = sizes[self._members]
        self._paths = [paths[member] for member in self._members]
        self._lengths = np.array([len(path) for path in self._paths])
        self._common = np.array(
            [_common_prefix_length(*pair) for pair in pairwise(self._paths)], int
        )

        elements = np.concatenate(self._paths)
        set_idx = parent_indices(self._lengths)
        self._holds = np.zeros((is_shared.sum(), len(sets)), bool)
        self._holds[elements, set_idx] = True
        self._entries = set_idx * len(self._holds) + elements
        self._ends = np.cumsum(self._lengths)

    def similar(self, percent: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (set index, matching set indices, overlaps) at ``percent`` similarity or above.

        Each pair is reported once. All sets traverse the trie together as probes. The overlap
        accumulated at a node is reused for its whole subtree, and a probe is pruned when its
        maximum possible overlap cannot meet the threshold.
        """
        n_sets = len(self._paths)
        stack = [(0, n_sets, 0, np.arange(n_sets - 1), np.zeros(n_sets - 1, int))]
        while stack:
            low, high, depth, probes, overlaps = stack.pop()
            is_leaf = high - low == 1
            end_depth = (
                self._lengths[low] if is_leaf else self._common[low : high - 1].min()
            )
            edge = self._paths[low][depth:end_depth]
            overlaps = overlaps + self._holds[edge].sum(axis=0)[probes]

            max_extra_overlap = self._lengths[low:high].max() - end_depth
            if max_extra_overlap and end_depth:
                remaining = self._left(probes, self._paths[low][end_depth - 1])
                max_extra_overlap = np.minimum(max_extra_overlap, remaining)
            min_size_sum = self._sizes[probes] + self._sizes[low:high].min()
            can_match = (100 + percent) * (
                overlaps + max_extra_overlap
            ) >= percent * min_size_sum
            probes = probes[can_match]
            overlaps = overlaps[can_match]
            if not len(probes):
                continue
            if is_leaf:
                yield self._members[low], self._members[probes], overlaps
                continue
            split_points = (
                low + 1 + np.flatnonzero(self._common[low : high - 1] == end_depth)
            )
            for start, stop in pairwise([low, *split_points.tolist(), high]):
                # In each pair, only the set that comes first in trie order acts as the probe.
                if n_probes := np.searchsorted(probes, stop - 1):
                    stack.append(
                        (start, stop, end_depth, probes[:n_probes], overlaps[:n_probes])
                    )

    def _left(self, probes: np.ndarray, element: int) -> np.ndarray:
        """Count the elements that follow ``element`` in each probe's path."""
        starts = np.searchsorted(
            self._entries, probes * len(self._holds) + element, side="right"
        )
        return self._ends[probes] - starts


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    length = min(len(a), len(b))
    differences = np.flatnonzero(a[:length] != b[:length])
    return differences[0] if len(differences) else length
