"""An exact hash table from short words to numbers, built once and broadcast as plain arrays."""

import numpy as np
import pyarrow as pa

from rowgraft.llm.arrays import offsets_from_lengths, from_binary, splitmix64

MAX_WORD_BYTES = 16
# Entry n sets every bit of a 64-bit integer except those in its n lowest bytes.
_PADDING_MASKS = np.array(
    [2**64 - 256**used_bytes for used_bytes in range(9)], np.uint64
)


class WordTable:
    """Maps distinct words of at most ``MAX_WORD_BYTES`` bytes to values.

    A word's key is the bytes of its subword ids, padded with one bits to two 64-bit integers. No id
    is all ones, so distinct words have distinct keys. Entries are sorted by hash bucket.
    """

    def __init__(self, words: pa.Array, values: np.ndarray):
        heads, tails, _ = _pack_words(words)
        self._buckets = 1 << len(words).bit_length()
        buckets = self._bucket_of(heads, tails)
        order = np.argsort(buckets)
        self._heads = heads[order]
        self._tails = tails[order]
        self._values = values[order]
        self._bounds = offsets_from_lengths(
            np.bincount(buckets, minlength=self._buckets)
        ).astype(np.int32)

    def values_of(self, words: pa.Array) -> np.ndarray:
        """Look up words of any length, returning 0 for those not in the table."""
        heads, tails, is_short = _pack_words(words)
        buckets = self._bucket_of(heads, tails)
        starts = self._bounds.take(buckets)
        ends = self._bounds.take(buckets + 1)
        values = np.zeros(len(words), self._values.dtype)
        pending = np.flatnonzero(is_short & (starts < ends))
        slots = starts.take(pending)
        while len(pending):
            is_match = self._heads.take(slots) == heads.take(pending)
            is_match &= self._tails.take(slots) == tails.take(pending)
            values[pending] = self._values.take(slots) * is_match
            unresolved = np.flatnonzero(~is_match & (slots + 1 < ends.take(pending)))
            pending = pending.take(unresolved)
            slots = slots.take(unresolved) + 1
        return values

    def _bucket_of(self, heads: np.ndarray, tails: np.ndarray) -> np.ndarray:
        return splitmix64(heads + splitmix64(tails)).view(np.int64) & (
            self._buckets - 1
        )


def _pack_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's first 16 bytes as two 64-bit integers, and whether the whole word fits."""
    data, offsets = from_binary(words)
    padded = np.concatenate([data, np.zeros(MAX_WORD_BYTES, np.uint8)])
    uint64_windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    starts, lengths = offsets[:-1], np.diff(offsets)
    heads = uint64_windows[starts] | _PADDING_MASKS.take(lengths, mode="clip")
    tails = uint64_windows[starts + 8] | _PADDING_MASKS.take(lengths - 8, mode="clip")
    return heads, tails, lengths <= MAX_WORD_BYTES
