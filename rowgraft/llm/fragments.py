"""Fast tokenization: split texts at guaranteed token boundaries and cache each fragment's ids."""

import os
from abc import ABC, abstractmethod
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from rowgraft.errors import ConfigurationError
from rowgraft.io.location import Location, PathLike
from rowgraft.llm.arrays import from_binary, to_token_id_array, to_binary, to_list_array

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# Size limit of each worker's cache of fragments and their token ids.
MEMORY_BYTES = 32 * 1024 * 1024
_FRAGMENTS_PER_BATCH = 8192


def read_vocabulary(
    spark: SparkSession, path: PathLike | None, default_name: str
) -> bytes:
    """Read a vocabulary from a local path or URI, defaulting to ``$TOKENIZER_DIR/<default_name>``.

    The content is shipped to executors, so they do not need access to the file.
    """
    if path is None:
        if TOKENIZER_DIR_ENV_VAR not in os.environ:
            raise ConfigurationError(
                f"Name a vocabulary file, or set {TOKENIZER_DIR_ENV_VAR}"
            )
        path = f"{os.environ[TOKENIZER_DIR_ENV_VAR]}/{default_name}"
    uri = str(path) if ":/" in str(path) else f"file:{Path(str(path)).resolve()}"
    return Location(spark, uri).require().read_bytes()


class FragmentEncoder(ABC):
    """Base class for encoders that tokenize a text by concatenating the ids of its fragments.

    Broadcast the encoder so that each worker reuses one instance, and its cache, across tasks.
    """

    def __init__(self) -> None:
        self._known = pa.array([], pa.large_binary())
        self._known_ids = to_token_id_array([])

    @abstractmethod
    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the adjacent UTF-8 byte pairs that are guaranteed token boundaries."""

    @abstractmethod
    def encode_fragments(self, fragments: list[str]) -> pa.ListArray:
        """Return the token ids of each fragment."""

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        data, text_offsets = from_binary(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self.cuts(data)
        is_boundary[text_offsets] = True
        fragment_offsets = np.flatnonzero(is_boundary)
        fragments = to_binary(data, fragment_offsets).dictionary_encode()
        ids = self._recall(fragments.dictionary).take(fragments.indices)
        return to_list_array(
            ids.values,
            ids.offsets.to_numpy()[np.searchsorted(fragment_offsets, text_offsets)],
        )

    def _recall(self, fragments: pa.Array) -> pa.ListArray:
        """Look up the token ids of distinct fragments, encoding and caching any misses."""
        while self._known.nbytes + self._known_ids.nbytes > MEMORY_BYTES:
            # Evict the newest entries, since frequent fragments tend to be cached early.
            n_retained = len(self._known) * 3 // 4
            self._known, self._known_ids = (
                self._known[:n_retained],
                self._known_ids[:n_retained],
            )
        fragment_indices = (
            pc.index_in(self._known, value_set=fragments).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(fragments), -1)
        cache_indices[fragment_indices[fragment_indices >= 0]] = np.flatnonzero(
            fragment_indices >= 0
        )

        miss_indices = np.flatnonzero(cache_indices < 0)
        cache_indices[miss_indices] = len(self._known) + np.arange(len(miss_indices))
        new_fragments = fragments.take(miss_indices)
        texts = new_fragments.cast(pa.large_string()).to_numpy(zero_copy_only=False)
        new_ids = [
            self.encode_fragments(texts[start : start + _FRAGMENTS_PER_BATCH].tolist())
            for start in range(0, len(texts), _FRAGMENTS_PER_BATCH)
        ]
        self._known = pa.concat_arrays([self._known, new_fragments])
        self._known_ids = pa.concat_arrays([self._known_ids, *new_ids])
        return self._known_ids.take(cache_indices)
