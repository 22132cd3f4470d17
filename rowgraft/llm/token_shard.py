"""File format for a shard of token ids: whole documents in a wavelet matrix, with keys and lengths.

The eight ``MAGIC`` bytes are followed by sections, each a little-endian 64-bit size and a
checksummed Zstandard frame: the document metadata as an Arrow stream, the alphabet, and then the
bit planes.
"""

import struct
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import zstandard

from rowgraft.errors import InputError
from rowgraft.llm.arrays import offsets_from_lengths
from rowgraft.llm.wavelet_matrix import BitPlane, WaveletMatrix

MAGIC = b"RGWAVE01"
_SIZE_STRUCT = struct.Struct("<Q")


@dataclass(frozen=True)
class TokenShard:
    """Tokenized documents identified by ``keys``, with ``bounds`` as their offsets in ``matrix``."""

    keys: pa.Array
    bounds: np.ndarray
    matrix: WaveletMatrix

    def to_bytes(self) -> bytes:
        """Serialize the shard to its file format."""
        documents = pa.record_batch(
            [self.keys, np.diff(self.bounds)], ["key", "n_tokens"]
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, documents.schema) as writer:
            writer.write_batch(documents)
        planes = (plane.packed for plane in self.matrix.planes)
        compressor = zstandard.ZstdCompressor(write_checksum=True)
        frames = map(
            compressor.compress, (sink.getvalue(), self.matrix.alphabet, *planes)
        )
        return MAGIC + b"".join(
            _SIZE_STRUCT.pack(len(frame)) + frame for frame in frames
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> Self:
        """Deserialize a shard, raising ``InputError`` if the content is truncated or corrupt."""
        if not content.startswith(MAGIC):
            raise InputError("The file is not a token shard")
        sections, position = [], len(MAGIC)
        try:
            while position < len(content):
                start = position + _SIZE_STRUCT.size
                position = start + _SIZE_STRUCT.unpack_from(content, position)[0]
                sections.append(zstandard.decompress(content[start:position]))
            metadata_bytes, alphabet_bytes, *packed_planes = sections
        except (struct.error, zstandard.ZstdError, ValueError) as error:
            raise InputError(f"The token shard is damaged: {error}") from error
        alphabet = np.frombuffer(alphabet_bytes, "<u4")
        if len(packed_planes) != max(len(alphabet) - 1, 1).bit_length():
            raise InputError("The token shard is damaged: it lacks bit planes")

        documents = pa.ipc.open_stream(metadata_bytes).read_next_batch()
        offsets = offsets_from_lengths(documents["n_tokens"].to_numpy())
        planes = [
            BitPlane(np.frombuffer(bits, np.uint8), int(offsets[-1]))
            for bits in packed_planes
        ]
        return cls(documents["key"], offsets, WaveletMatrix(alphabet, planes))
