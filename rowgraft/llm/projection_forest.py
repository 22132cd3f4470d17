"""Random-projection trees with spill (Dasgupta and Freund, 2008; Liu et al., 2004).

Each node splits along its own random direction, near the median of its members. A vector close to
the split is assigned to both children, so two nearby vectors are separated only if the whole spill
band lies between them. Nodes use heap numbering, so a tree can be extended from any leaf.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

from rowgraft.llm.arrays import offsets_from_lengths, splitmix64, to_list_array

# A node id is the tree index followed by this many bits for the node's position in the tree.
NODE_BITS = 48
# Leaf id shared by all vectors that no tree has split.
UNSPLIT = 0
SPLIT_DTYPE = np.dtype([("node", "<i8"), ("direction", "<i4"), ("threshold", "<f4")])

_NODE_POSITION_MASK = (1 << NODE_BITS) - 1
_DIRECTIONS, _DIRECTIONS_TRIED = 1024, 3
_MIN_FIT_SAMPLES = 32
# A split must eliminate a minimum fraction of candidate pairs, plus a penalty proportional to the
# fraction of vectors spilled. Splitting a cluster too dense to meet this would lose matching pairs.
_LEAST_GAIN, _GAIN_PER_SPILL = 0.05, 1.4


@dataclass(frozen=True)
class ProjectionForest:
    """Parameters for building trees. A vector spills at most ``most_spills`` times per descent."""

    trees: int
    leaf_size: int
    margin: float
    most_spills: int
    seed: int

    def fit(self, sample: np.ndarray, size: int, leaf: int) -> np.ndarray:
        """Fit the splits below a leaf of ``size`` vectors, as deep as the sample supports."""
        points = sample.astype(np.float32)
        sample_weight = size / len(sample)
        max_leaf_samples = max(
            self.leaf_size / sample_weight, _MIN_FIT_SAMPLES if sample_weight > 1 else 1
        )
        roots = self._roots(leaf)
        all_indices = np.arange(len(points))
        stack = [(root, all_indices, np.zeros_like(all_indices)) for root in roots]
        splits = []
        while stack:
            node, members, spill_counts = stack.pop()
            can_split = (node in roots or len(members) > max_leaf_samples) and (
                node & _NODE_POSITION_MASK
            ) <= _NODE_POSITION_MASK // 2
            if can_split and (split := self._split(node, points[members])):
                direction, threshold, signed_distances = split
                splits.append((node, direction, threshold))
                is_spilled = self._spills(signed_distances, spill_counts)
                for side in (False, True):
                    in_child = ((signed_distances > 0) == side) | is_spilled
                    stack.append(
                        (
                            _child_node(node, side),
                            members[in_child],
                            (spill_counts + is_spilled)[in_child],
                        )
                    )
            elif node in roots:
                # An unsplit root compares all pairs anyway, so the other trees are redundant.
                return np.zeros(0, SPLIT_DTYPE)
        return np.array(sorted(splits), SPLIT_DTYPE)

    def leaves(
        self, vectors: np.ndarray, leaf: int, splits: np.ndarray
    ) -> pa.ListArray:
        """Return the new leaves that each vector in ``leaf`` reaches after applying ``splits``."""
        points = vectors.astype(np.float32)
        roots = self._roots(leaf)
        assignments = [self._descend(points, root, splits) for root in roots]
        rows, leaves = map(np.concatenate, zip(*assignments, strict=True))
        return to_list_array(
            leaves[np.argsort(rows, kind="stable")],
            offsets_from_lengths(np.bincount(rows)),
        )

    def _roots(self, leaf: int) -> Sequence[int]:
        return (
            [tree << NODE_BITS | 1 for tree in range(self.trees)]
            if leaf == UNSPLIT
            else [leaf]
        )

    def _spills(
        self, signed_distances: np.ndarray, spill_counts: np.ndarray
    ) -> np.ndarray:
        return (np.abs(signed_distances) <= self.margin) & (
            spill_counts < self.most_spills
        )

    def _split(
        self, node: int, points: np.ndarray
    ) -> tuple[int, float, np.ndarray] | None:
        """Find the split that leaves the fewest candidate pairs without cutting a dense cluster."""
        for direction in splitmix64(
            node * _DIRECTIONS_TRIED + np.arange(_DIRECTIONS_TRIED)
        ):
            direction = int(direction) % _DIRECTIONS
            projections = (
                points @ _random_directions(points.shape[1], self.seed)[direction]
            )
            sorted_projections = np.sort(projections)
            candidates = sorted_projections[np.arange(1, 32) * len(projections) // 32]
            left = np.searchsorted(
                sorted_projections, candidates + self.margin, side="right"
            ) / len(projections)
            right = 1 - np.searchsorted(
                sorted_projections, candidates - self.margin
            ) / len(projections)
            gains = 1 - left**2 - right**2
            gains[gains < _LEAST_GAIN + _GAIN_PER_SPILL * (left + right - 1)] = 0
            if gains.any():
                threshold = candidates[gains.argmax()]
                return direction, threshold, projections - threshold
        return None

    def _descend(
        self, points: np.ndarray, root: int, splits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        directions = _random_directions(points.shape[1], self.seed)
        rows = np.arange(len(points))
        nodes = np.full_like(rows, root)
        spill_counts = np.zeros_like(rows)
        assignments = []
        while len(rows):
            node_splits = splits[
                np.minimum(np.searchsorted(splits["node"], nodes), len(splits) - 1)
            ]
            is_internal = node_splits["node"] == nodes
            assignments.append((rows[~is_internal], nodes[~is_internal]))
            rows = rows[is_internal]
            nodes = nodes[is_internal]
            spill_counts = spill_counts[is_internal]
            node_splits = node_splits[is_internal]
            projections = np.einsum(
                "ij,ij->i", points[rows], directions[node_splits["direction"]]
            )
            signed_distances = projections - node_splits["threshold"]
            nodes = _child_node(nodes, signed_distances > 0)
            is_spilled = self._spills(signed_distances, spill_counts)
            rows = np.append(rows, rows[is_spilled])
            nodes = np.append(nodes, nodes[is_spilled] ^ 1)
            spill_counts = np.append(
                spill_counts + is_spilled, spill_counts[is_spilled] + 1
            )
        rows, nodes = map(np.concatenate, zip(*assignments, strict=True))
        return rows, nodes


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize rows in double precision without overflow. Zero rows stay zero."""
    matrix = matrix.astype(np.float64)
    max_abs = np.abs(matrix).max(axis=1, keepdims=True, initial=0)
    matrix /= np.where(max_abs > 0, max_abs, 1)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)


def _child_node(node: np.ndarray | int, side: np.ndarray | bool) -> np.ndarray | int:
    return node + (node & _NODE_POSITION_MASK) + side


@lru_cache(4)
def _random_directions(width: int, seed: int) -> np.ndarray:
    return (
        np.random.default_rng(seed).normal(size=(_DIRECTIONS, width)).astype(np.float32)
    )
