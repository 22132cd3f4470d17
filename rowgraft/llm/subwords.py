"""Encode a corpus as subword ids once, and materialize it for counting, training and scoring."""

import base64
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgraft.functions.names import column
from rowgraft.io.location import PathLike
from rowgraft.io.scratch import materialize
from rowgraft.llm.arrays import (
    offsets_from_lengths,
    from_binary,
    from_list_array,
    to_binary,
    to_list_array,
)
from rowgraft.llm.fragments import FragmentEncoder, read_vocabulary
from rowgraft.llm.tasks import Columns, add_columns
from rowgraft.llm.texts import sanitize_text

DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"

# BPE merges stay within runs of letters, digits or symbols. Split long runs to keep merging linear.
_PRETOKENIZE_PATTERN = r" ?\p{L}{1,32}| ?\p{N}{1,32}| ?[^\s\p{L}\p{N}]{1,32}|\s"
_SPACE = ord(" ")
_NORMALIZATION_TABLE = np.frombuffer(
    bytes.maketrans(b"\t\n\v\f\r", b"     ").lower(), np.uint8
)


@dataclass(frozen=True)
class Vocabulary:
    """Word-start flags indexed by subword id. The id after the last subword marks end of text."""

    starts_word: np.ndarray

    @property
    def end_id(self) -> int:
        """The end-of-text token id."""
        return len(self.starts_word)

    def pack(self, ids: pa.ListArray) -> pa.Array:
        """Pack lists of ids as binary, using the smallest integer type that fits the vocabulary."""
        values, offsets = from_list_array(ids)
        return to_binary(values.astype(np.min_scalar_type(self.end_id)), offsets)

    def unpack(self, packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened ids of the packed texts and the per-text offsets."""
        return from_binary(packed, np.min_scalar_type(self.end_id))

    def words(self, packed: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the flattened words of the packed texts and the per-text offsets.

        Each word is the bytes of its ids. Encoding is lossless, so equal ids imply equal words.
        """
        ids, offsets = self.unpack(packed)
        word_offsets = np.append(np.flatnonzero(self.starts_word.take(ids)), len(ids))
        return to_binary(ids, word_offsets), np.searchsorted(word_offsets, offsets)


class BatchMetric(NamedTuple):
    """A function over a batch of packed subword ids, and its output schema."""

    compute: Callable[[pa.Array], Columns]
    schema: str


@dataclass(frozen=True)
class EncodedCorpus:
    """A materialized table with a unique ``row``, ``id``, ``held_out`` and packed ``subwords``."""

    rows: DataFrame
    vocabulary: Vocabulary

    @property
    def training_rows(self) -> DataFrame:
        """The training split: all rows that are not held out."""
        return self.rows.filter("NOT held_out")

    def measured(self, *metrics: BatchMetric) -> DataFrame:
        """Replace ``subwords`` with the columns of the given metrics, computed in a single pass."""

        def compute_metrics(packed: pa.Array) -> Columns:
            return [values for metric in metrics for values in metric.compute(packed)]

        schema = ", ".join(metric.schema for metric in metrics)
        return add_columns(
            self.rows, F.col("subwords"), compute_metrics, schema, drop=["subwords"]
        )


class WordEncoder(FragmentEncoder):
    """Byte-level BPE encoder that prefixes each word with a space and lowercases ASCII letters."""

    def __init__(self, ranks_content: bytes):
        super().__init__()
        entries = map(bytes.split, ranks_content.strip().splitlines())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in entries}

    @cached_property
    def vocabulary(self) -> Vocabulary:
        """The subword metadata needed by downstream passes."""
        starts_word = np.zeros(max(self._ranks.values()) + 1, bool)
        starts_word[
            [rank for token, rank in self._ranks.items() if token[:1] == b" "]
        ] = True
        return Vocabulary(starts_word)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Normalize each text and encode its words as subword ids."""
        data, offsets = from_binary(
            pc.binary_join_element_wise(" ", texts.cast(pa.string()), "")
        )
        return super().encode(to_binary(_NORMALIZATION_TABLE.take(data), offsets))

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask that marks a fragment boundary before every space."""
        return data[1:] == _SPACE

    def encode_fragments(self, fragments: list[str]) -> pa.ListArray:
        """Encode all words in one tokenizer call. A space not followed by a word yields no ids."""
        is_word = [fragment != " " for fragment in fragments]
        ids = np.array(
            self._encoding.encode_ordinary("".join(compress(fragments, is_word))), "i4"
        )
        word_offsets = np.append(
            np.flatnonzero(self.vocabulary.starts_word.take(ids)), len(ids)
        )
        return to_list_array(ids, word_offsets[offsets_from_lengths(is_word)])

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "words",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )


def encode_corpus(
    documents_df: DataFrame,
    held_out: Column,
    ranks_path: PathLike | None = None,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> EncodedCorpus:
    """Encode all documents using a byte-level BPE ranks file. A null ``held_out`` means false."""
    spark = documents_df.sparkSession
    encoder = WordEncoder(read_vocabulary(spark, ranks_path, DEFAULT_RANKS))
    vocabulary = encoder.vocabulary
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def encode_batch(texts: pa.Array) -> Columns:
        return [vocabulary.pack(broadcast_encoder.value.encode(texts))]

    texts_df = documents_df.select(
        F.monotonically_increasing_id().alias("row"),
        column(key).alias("id"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        sanitize_text(text).alias("text"),
    )
    encoded_df = add_columns(
        texts_df, F.col("text"), encode_batch, "subwords binary", drop=["text"]
    )
    return EncodedCorpus(materialize(encoded_df), vocabulary)
