"""Wavelet matrix over a sequence of token ids (Information Systems 47, 2015).

Each plane holds one bit of every symbol, most significant first. Between planes the symbols are
stably partitioned, zeros before ones, so a position can be traced down with *rank* and up with
*select*. Symbols are the frequency ranks of the ids, which minimizes the number of planes and
leaves the upper ones sparse so that they compress well.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np

# One cumulative count is stored per block of this many bits, a space overhead of one eighth.
BLOCK_BITS = 512
# Row n has the first n bits of a block set.
_PREFIX_MASKS = np.packbits(
    np.tri(BLOCK_BITS, k=-1, dtype=bool), axis=1, bitorder="little"
).view("<u8")
_QUERY_BATCH_SIZE = 1 << 16


class BitPlane:
    """A bit vector with vectorized rank and select, padded past its end to a block boundary."""

    def __init__(self, packed: np.ndarray, length: int):
        self.packed, self.length = packed, length

    @classmethod
    def of(cls, bits: np.ndarray) -> Self:
        """Pack a boolean array into a bit plane."""
        packed = np.zeros((len(bits) // BLOCK_BITS + 1) * BLOCK_BITS // 8, np.uint8)
        packed[: -(-len(bits) // 8)] = np.packbits(bits, bitorder="little")
        return cls(packed, len(bits))

    @property
    def zeros(self) -> int:
        """The number of zero bits."""
        return self.length - int(self._ones_before[-1])

    def unpack(self) -> np.ndarray:
        """Return all bits as a boolean array."""
        return np.unpackbits(self.packed, count=self.length, bitorder="little").view(
            bool
        )

    def bits_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return self.packed[positions >> 3] >> (positions & 7) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of ones before each position."""
        block_indices, bit_offsets = np.divmod(positions, BLOCK_BITS)
        words = self._blocks[block_indices] & _PREFIX_MASKS[bit_offsets]
        return self._ones_before[block_indices] + np.bitwise_count(words).sum(
            axis=1, dtype=np.int64
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based k in ``ranks``."""
        cumulative_counts = self._ones_before
        if not bit:
            cumulative_counts = (
                np.arange(len(cumulative_counts)) * BLOCK_BITS - cumulative_counts
            )
        positions = (
            np.searchsorted(cumulative_counts, ranks, side="right") - 1
        ) * BLOCK_BITS
        step = BLOCK_BITS
        while step := step // 2:
            ones = self.rank(positions + step)
            positions += step * ((ones if bit else positions + step - ones) <= ranks)
        return positions

    def below(self, positions: np.ndarray, bits: np.ndarray | int) -> np.ndarray:
        """Map positions in this plane to the next plane, given the bit of each symbol."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)

    @cached_property
    def _blocks(self) -> np.ndarray:
        return self.packed.view("<u8").reshape(-1, BLOCK_BITS // 64)

    @cached_property
    def _ones_before(self) -> np.ndarray:
        ones_per_block = np.bitwise_count(self._blocks).sum(axis=1, dtype=np.int64)
        return np.cumulative_sum(ones_per_block, include_initial=True)


@dataclass(frozen=True)
class WaveletMatrix:
    """A token sequence stored as bit planes. ``alphabet`` maps each symbol to its token id."""

    alphabet: np.ndarray
    planes: list[BitPlane]

    @classmethod
    def of(cls, token_ids: np.ndarray) -> Self:
        """Build the matrix from a sequence of token ids."""
        counts = np.bincount(token_ids)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        id_to_symbol = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        id_to_symbol[alphabet] = np.arange(len(alphabet))
        symbols, planes = id_to_symbol[token_ids], []
        for shift in reversed(range(max(len(alphabet) - 1, 1).bit_length())):
            bits = symbols & (1 << shift) != 0
            planes.append(BitPlane.of(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        return cls(alphabet.astype("<u4"), planes)

    def __len__(self) -> int:
        return self.planes[0].length

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token id at each position."""
        symbols = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.bits_at(positions)
            symbols = 2 * symbols + bits
            positions = plane.below(positions, bits)
        return self.alphabet[symbols]

    def count(self, token_id: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of a token id in the range ``[start, end)``."""
        return len(
            self._bottom_range(token_id, start, len(self) if end is None else end)
        )

    def occurrences(self, token_id: int) -> np.ndarray:
        """Return all positions of a token id in ascending order."""
        bottom_range = self._bottom_range(token_id, 0, len(self))
        positions = np.arange(bottom_range.start, bottom_range.stop)
        for start in range(0, len(positions), _QUERY_BATCH_SIZE):
            batch = positions[start : start + _QUERY_BATCH_SIZE]
            for plane, bit in reversed(self._path(token_id)):
                batch[:] = plane.select(bit, batch - plane.zeros * bit)
        return positions

    def decode(self) -> np.ndarray:
        """Reconstruct the full sequence by inverting the partitioning from the last plane up."""
        symbols = np.zeros(len(self), np.min_scalar_type(len(self.alphabet)))
        for shift, plane in enumerate(reversed(self.planes)):
            bits = plane.unpack()
            restored = np.empty_like(symbols)
            restored[np.flatnonzero(~bits)] = symbols[: plane.zeros]
            restored[np.flatnonzero(bits)] = symbols[plane.zeros :] | 1 << shift
            symbols = restored
        return self.alphabet[symbols]

    def _path(self, token_id: int) -> list[tuple[BitPlane, int]]:
        """Return the token's ``(plane, bit)`` pairs, or an empty list if it does not occur."""
        max_shift = len(self.planes) - 1
        return [
            (plane, symbol >> (max_shift - level) & 1)
            for symbol in np.flatnonzero(self.alphabet == token_id).tolist()
            for level, plane in enumerate(self.planes)
        ]

    def _bottom_range(self, token_id: int, start: int, end: int) -> range:
        path = self._path(token_id)
        bounds = np.array([start, end])
        for plane, bit in path:
            bounds = plane.below(bounds, bit)
        return range(*bounds) if path else range(0)
