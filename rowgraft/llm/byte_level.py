"""Encoder backed by the ``tokenizers`` library that tokenizes each distinct fragment only once."""

import json
import string
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from rowgraft.llm.arrays import (
    offsets_from_lengths,
    from_binary,
    to_token_id_array,
    to_list_array,
)
from rowgraft.llm.fragments import FragmentEncoder

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# In UTF-8, the second-to-last byte of any non-ASCII whitespace character is one of these.
_PRECEDES_UNICODE_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])
# Byte-level vocabularies map printable bytes to Latin-1 and the rest to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = dict(
    enumerate(sorted({*range(256)} - {*_PRINTABLE_BYTES}), 0x100)
)
# The library's throughput peaks on inputs of about this many words.
_FRAGMENTS_PER_TEXT = 128


class HuggingFaceEncoder(FragmentEncoder):
    """Encoder matching ``Tokenizer.encode`` with no added special tokens, padding or truncation.

    The standard byte-level pre-tokenizer always splits where whitespace starts, and between a
    letter and punctuation. For any other kind of tokenizer, texts are encoded without splitting.
    """

    def __init__(self, tokenizer_json: bytes):
        super().__init__()
        self._content = tokenizer_json
        config = json.loads(tokenizer_json)
        self._is_plain = is_plain_byte_level(config)
        self._separates = _build_separator_table(config)

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the adjacent byte pairs that are guaranteed token boundaries."""
        is_boundary = self._separates[data[:-1].astype(np.uint16) << 8 | data[1:]]
        after_multibyte = 1 + np.flatnonzero(is_boundary[1:] & (data[1:-1] >= 0x80))
        is_boundary[after_multibyte] = ~_PRECEDES_UNICODE_SPACE[
            data[after_multibyte - 1]
        ]
        return is_boundary

    def encode_fragments(self, fragments: list[str]) -> pa.ListArray:
        """Encode fragments, concatenating those that cannot merge and splitting ids by offset."""
        if not self._is_plain:
            return to_token_id_array([self._ids(fragment) for fragment in fragments])
        data, byte_offsets = from_binary(pa.array(fragments, pa.large_string()))
        is_chunk_boundary = np.ones(len(byte_offsets), bool)
        is_chunk_boundary[1:-1] = ~self.cuts(data)[byte_offsets[1:-1] - 1]
        is_chunk_boundary[::_FRAGMENTS_PER_TEXT] = True
        chunk_offsets = np.flatnonzero(is_chunk_boundary).tolist()
        encoded = [
            self._ids("".join(fragments[start:end]))
            for start, end in pairwise(chunk_offsets)
        ]
        ids = to_token_id_array(encoded).values.to_numpy()
        return to_list_array(ids, np.searchsorted(self.offsets(ids), byte_offsets))

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """Return the byte offsets of token boundaries. Requires a plain byte-level tokenizer."""
        return offsets_from_lengths(self._lengths.take(ids))

    def decode(self, ids: np.ndarray) -> str:
        """Decode the ids of a plain byte-level tokenizer, replacing invalid UTF-8 with U+FFFD."""
        return b"".join(self._spellings.take(ids).tolist()).decode(errors="replace")

    def _ids(self, text: str) -> list[int]:
        # A single-item batch runs on the task's own core and skips the library's offset tracking.
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    @cached_property
    def _spellings(self) -> np.ndarray:
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        bytes_by_id = {
            id_: token.content.encode() for id_, token in added_tokens.items()
        }
        for token, id_ in self._tokenizer.get_vocab().items():
            if id_ not in added_tokens:
                bytes_by_id[id_] = token.translate(_NON_PRINTABLE_BYTES).encode(
                    "latin-1", "replace"
                )
        return np.array(
            [bytes_by_id.get(id_, b"") for id_ in range(max(bytes_by_id) + 1)], object
        )

    @cached_property
    def _lengths(self) -> np.ndarray:
        return np.fromiter(map(len, self._spellings), np.int32)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._content)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer


def is_plain_byte_level(config: dict) -> bool:
    """Return whether a tokenizer uses the standard split pattern and encodes bytes losslessly."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        not config.get("normalizer")
        and "merges" in model
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and all(
            chr(code_point) in model["vocab"]
            for code_point in (*_PRINTABLE_BYTES, *_NON_PRINTABLE_BYTES)
        )
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token.get(option)
            for token in config.get("added_tokens", [])
            for option in ("lstrip", "rstrip", "single_word")
        )
    )


def _build_separator_table(config: dict) -> np.ndarray:
    is_boundary = np.zeros((256, 256), bool)
    if is_plain_byte_level(config):
        is_boundary[0x21:, list(b" \t\r\n")] = True
        letters = string.ascii_letters.encode()
        punctuation = string.punctuation.encode()
        is_boundary[np.ix_(list(letters), list(punctuation))] = True
        for token in config.get("added_tokens", []):
            token_bytes = list(token["content"].encode())
            is_boundary[token_bytes[:-1], token_bytes[1:]] = False
    return is_boundary.ravel()
