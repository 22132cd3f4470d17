"""A SentencePiece BPE tokenizer that encodes by backtracking instead of iterative merging.

BPE repeatedly merges the highest-scoring adjacent pair. Its output is the only segmentation in
which every two adjacent pieces, when re-encoded from their characters, yield the same two pieces.
The encoder therefore tries the longest piece first, validates it against the previous piece and
backtracks from dead ends. Because each prefix has a unique valid segmentation, a dead end never
needs to be revisited, so encoding is linear in the length of the text.
"""

import struct
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, lru_cache
from itertools import groupby, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowgraft.errors import ConfigurationError
from rowgraft.llm.arrays import to_token_id_array
from rowgraft.llm.fragments import FragmentEncoder

SPACE_MARK = "\u2581"

# Protobuf field numbers and enum values from the SentencePiece model format.
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_ADD_PREFIX = 3
_COLLAPSE_SPACES = 4
_MARK_SPACES = 5
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_BPE_MODEL_TYPE = 2

# Map Python's surrogate escapes to U+FFFD, giving one replacement per invalid UTF-8 byte.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd")
_PAIR_CACHE_SIZE = 1 << 17


class SentencePieceModel(FragmentEncoder):
    """Encoder and decoder that matches the output of the ``sentencepiece`` library.

    Supports BPE models with byte fallback and no text normalization, as used by generative
    models. Any other model type is rejected.
    """

    def __init__(self, model_bytes: bytes):
        super().__init__()
        model_fields = dict(_fields(model_bytes))
        trainer, normalizer, denormalizer = (
            dict(_fields(model_fields.get(field, b"")))
            for field in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        pieces = [
            dict(_fields(value))
            for field, value in _fields(model_bytes)
            if field == _PIECES
        ]
        self._kinds = [piece.get(_KIND, _NORMAL) for piece in pieces]
        _require_supported(trainer, normalizer, denormalizer, set(self._kinds))
        self._adds_prefix = bool(normalizer.get(_ADD_PREFIX, 1))

        self._ids: dict[str, int] = {}
        self._scores: dict[str, float] = {}
        self._byte_ids: dict[int, int] = {}
        self._surfaces: list[bytes] = []
        for token_id, (piece, piece_type) in enumerate(
            zip(pieces, self._kinds, strict=True)
        ):
            text = piece[_TEXT].decode().replace(SPACE_MARK, " ")
            if piece_type == _NORMAL:
                self._ids[text] = token_id
                (self._scores[text],) = struct.unpack("<f", piece.get(_SCORE, bytes(4)))
                self._surfaces.append(text.encode())
            elif piece_type == _BYTE:
                self._byte_ids[int(text[1:-1], 16)] = token_id
                self._surfaces.append(bytes.fromhex(text[3:-1]))
            elif piece_type == _UNKNOWN:
                self._surfaces.append(
                    trainer.get(_UNKNOWN_SURFACE, " \u2047 ".encode())
                )
            else:
                self._surfaces.append(b"")

    def __len__(self) -> int:
        return len(self._surfaces)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids, without BOS or EOS tokens."""
        texts = pc.replace_substring(texts.cast(pa.string()), SPACE_MARK, " ")
        if self._adds_prefix:
            prefixes = pc.if_else(pc.equal(texts, ""), "", " ")
            texts = pc.binary_join_element_wise(prefixes, texts, "")
        return super().encode(texts)

    def decode(self, ids: Sequence[int]) -> str:
        """Decode token ids to text. Control tokens produce no output."""
        surfaces = list(map(self._surfaces.__getitem__, ids))
        text = "".join(
            _decode_utf8(b"".join(run)) for _, run in groupby(surfaces, key=bool)
        )
        first_type = next(
            (self._kinds[token_id] for token_id in ids if self._surfaces[token_id]),
            None,
        )
        return (
            text.removeprefix(" ")
            if self._adds_prefix and first_type == _NORMAL
            else text
        )

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Mark safe split points, between characters that are never adjacent in any piece."""
        return self._separates[data[:-1].astype(np.uint16) << 8 | data[1:]]

    def encode_fragments(self, fragments: list[str]) -> pa.ListArray:
        """Encode fragments, falling back to byte tokens for out-of-vocabulary characters."""
        encoded = []
        for fragment in fragments:
            ids = []
            for piece in self.split(fragment):
                if piece in self._ids:
                    ids.append(self._ids[piece])
                else:
                    ids.extend(self._byte_ids[byte] for byte in piece.encode())
            encoded.append(ids)
        return to_token_id_array(encoded)

    def split(self, text: str) -> list[str]:
        """Split a text into the pieces that BPE merging would produce."""
        longest_match = [*text, ""]
        for last_index, piece in self._automaton.iter(text):
            longest_match[last_index + 1 - len(piece)] = piece
        is_valid_pair = self._follows
        longest_prefix = self._shorter
        dead_ends = bytearray(len(text) // 8 + 1)
        pieces = [""]
        position = 0
        piece = longest_match[0]
        while piece:
            end = position + len(piece)
            if not dead_ends[end >> 3] >> (end & 7) & 1 and is_valid_pair(
                pieces[-1], piece
            ):
                pieces.append(piece)
                position, piece = end, longest_match[end]
            elif len(piece) > 1:
                piece = longest_prefix[piece]
            else:
                dead_ends[position >> 3] |= 1 << (position & 7)
                piece = pieces.pop()
                position -= len(piece)
        return pieces[1:]

    def _stay_apart(self, previous: str, piece: str) -> bool:
        """Check that BPE re-encodes two adjacent pieces unchanged. ``previous`` may be empty."""
        symbols = list(previous + piece)
        scores = self._scores
        while True:
            best_index, best_score = -1, -np.inf
            for index, (left, right) in enumerate(pairwise(symbols)):
                score = scores.get(left + right, best_score)
                if score > best_score:
                    best_index, best_score = index, score
            if best_index < 0:
                return symbols == ([previous, piece] if previous else [piece])
            symbols[best_index : best_index + 2] = [
                symbols[best_index] + symbols[best_index + 1]
            ]

    @cached_property
    def _follows(self) -> Callable[[str, str], bool]:
        return lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece in self._shorter:
            automaton.add_word(piece, piece)
        automaton.make_automaton()
        return automaton

    @cached_property
    def _shorter(self) -> dict[str, str]:
        """Map each multi-character piece to its longest prefix piece, or its first character."""
        longest_prefix = {}
        for piece in self._ids:
            if len(piece) > 1:
                prefixes = (piece[:length] for length in range(len(piece) - 1, 1, -1))
                longest_prefix[piece] = next(
                    filter(self._ids.__contains__, prefixes), piece[0]
                )
        return longest_prefix

    @cached_property
    def _separates(self) -> np.ndarray:
        is_boundary = np.ones((256, 256), bool)
        is_boundary[:, 0x80:0xC0] = False
        for piece in self._ids:
            for pair in pairwise(piece.encode()):
                is_boundary[pair] = False
        return is_boundary.ravel()


def _require_supported(
    trainer: dict, normalizer: dict, denormalizer: dict, piece_types: set
) -> None:
    checks = {
        "is not of the merge type": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
        "has no byte fallback": not trainer.get(_BYTE_FALLBACK),
        "puts spaces after words": trainer.get(_SPACE_AS_SUFFIX),
        "rewrites characters": normalizer.get(_CHARACTER_MAP)
        or denormalizer.get(_CHARACTER_MAP),
        "collapses white space": normalizer.get(_COLLAPSE_SPACES, 1),
        "leaves spaces unmarked": not normalizer.get(_MARK_SPACES, 1),
        "has user-defined or unused pieces": piece_types
        - {_NORMAL, _UNKNOWN, _CONTROL, _BYTE},
    }
    errors = [message for message, failed in checks.items() if failed]
    if errors:
        raise ConfigurationError(f"The SentencePiece model {', '.join(errors)}")


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        if tag & 7 == 0:
            value, position = _read_varint(message, position)
        else:
            if tag & 7 == 2:
                length, position = _read_varint(message, position)
            else:
                length = 4 if tag & 7 == 5 else 8
            value = message[position : position + length]
            position = position + length
        yield tag >> 3, value


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        byte, position = message[position], position + 1
        value = value | (byte & 0x7F) << shift
        shift = shift + 7
        if byte < 0x80:
            return value, position
