"""A trie of sorted sets that supports batched Jaccard similarity search."""

from collections.abc import Iterator
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa

from rowgraft.llm.arrays import from_list_array, segment_ids

# Probe sets are batched so that each batch's weight table has at most this many cells.
_TABLE_CELLS = 1 << 21


@dataclass(slots=True)
class _Node:
    """A trie node: its multi-element edge, the sets ending here, and subtree pruning bounds."""

    edge: np.ndarray
    ending: np.ndarray
    longest_rest: int
    smallest_size: int
    children: list["_Node"] = field(default_factory=list)


class PrefixTree:
    """An index of sets, given as rows with a ``size``, ascending ``elements`` and ``weights``.

    The size may exceed the total weight, in which case the remainder of the set matches nothing.
    Sets must not be empty.
    """

    def __init__(self, sets: pa.RecordBatch):
        elements, offsets = from_list_array(sets["elements"])
        self._alphabet, first_indices, ranks = np.unique(
            elements, return_index=True, return_inverse=True
        )
        self._weights = from_list_array(sets["weights"])[0][first_indices]
        self._sizes = sets["size"].to_numpy()
        self._roots = self._build(
            [ranks[start:end] for start, end in pairwise(offsets)]
        )

    def search(
        self, probes: pa.RecordBatch, threshold: Fraction
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (probe indices, set indices) with Jaccard similarity >= threshold."""
        batch_size = max(
            _TABLE_CELLS // max(len(self._alphabet), 4 * len(self._sizes)), 1
        )
        for start in range(0, probes.num_rows, batch_size):
            matches = list(self._traverse(probes.slice(start, batch_size), threshold))
            if matches:
                probe_indices, set_indices = map(
                    np.concatenate, zip(*matches, strict=True)
                )
                yield start + probe_indices, set_indices

    def _build(self, paths: list[np.ndarray]) -> list[_Node]:
        total_weights = np.array([self._weights[path].sum() for path in paths])
        order = sorted(
            range(len(paths)), key=lambda i: paths[i].astype(">u4").tobytes()
        )
        roots: list[_Node] = []
        stack = [(roots, order, 0, 0)]
        while stack:
            siblings, members, depth, prefix_weight = stack.pop()
            for _, branch in groupby(
                members, key=lambda i, depth=depth: paths[i][depth]
            ):
                branch = list(branch)
                edge = _common_prefix(
                    paths[branch[0]][depth:], paths[branch[-1]][depth:]
                )
                end = depth + len(edge)
                terminal_sets = [i for i in branch if len(paths[i]) == end]
                max_remaining = total_weights[branch].max() - prefix_weight
                min_size = self._sizes[branch].min()
                siblings.append(
                    _Node(edge, np.array(terminal_sets, int), max_remaining, min_size)
                )
                path_weight = prefix_weight + self._weights[edge].sum()
                stack.append(
                    (
                        siblings[-1].children,
                        branch[len(terminal_sets) :],
                        end,
                        path_weight,
                    )
                )
        return roots

    def _traverse(
        self, probes: pa.RecordBatch, threshold: Fraction
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Accumulate overlaps depth first, pruning probes that cannot reach the threshold."""
        sizes = probes["size"].to_numpy()
        table = self._weight_table(probes)
        remaining = np.cumsum(table[::-1], axis=0, dtype=table.dtype)[::-1]
        # overlap / (a + b - overlap) >= p / q is equivalent to overlap * (p + q) >= (a + b) * p.
        size_factor = threshold.numerator
        overlap_factor = threshold.numerator + threshold.denominator
        all_probes = np.arange(probes.num_rows)
        stack = [(root, all_probes, np.zeros_like(all_probes)) for root in self._roots]
        while stack:
            node, active, overlap = stack.pop()
            max_overlap = overlap + np.minimum(
                remaining[node.edge[0], active], node.longest_rest
            )
            is_candidate = (
                max_overlap * overlap_factor
                >= (sizes[active] + node.smallest_size) * size_factor
            )
            active = active[is_candidate]
            if not len(active):
                continue
            overlap = (
                overlap[is_candidate]
                + table[node.edge].sum(axis=0, dtype=table.dtype)[active]
            )
            stack += [(child, active, overlap) for child in node.children]
            if len(node.ending):
                required = (
                    sizes[active, None] + self._sizes[node.ending]
                ) * size_factor
                probe_indices, set_indices = np.nonzero(
                    overlap[:, None] * overlap_factor >= required
                )
                yield active[probe_indices], node.ending[set_indices]

    def _weight_table(self, probes: pa.RecordBatch) -> np.ndarray:
        """Build an element-by-probe weight matrix, with 0 where the probe lacks the element."""
        elements, offsets = from_list_array(probes["elements"])
        ranks = np.minimum(
            np.searchsorted(self._alphabet, elements), len(self._alphabet) - 1
        )
        is_known = self._alphabet[ranks] == elements
        table = np.zeros((len(self._alphabet), probes.num_rows), np.int32)
        table[ranks[is_known], segment_ids(offsets)[is_known]] = self._weights[
            ranks[is_known]
        ]
        return table


def _common_prefix(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    length = min(len(first), len(last))
    mismatches = np.flatnonzero(first[:length] != last[:length])
    return first[: mismatches[0] if len(mismatches) else length]
