"""Write a corpus as one sequence of token ids, in shards that can be queried without decoding.

Executors read and write shards directly through Arrow file systems. Each task attempt uses unique
file names, and only files listed in the committed ``manifest`` are read. A lost executor may
therefore leave an orphaned file, but cannot corrupt the output.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgraft.errors import ConfigurationError, InputError
from rowgraft.functions.names import column
from rowgraft.io.location import Location, PathLike
from rowgraft.io.scratch import materialize
from rowgraft.io.tables import (
    is_committed,
    create_literal_table,
    read_folders,
    require_writable,
    write_once,
)
from rowgraft.llm.arrays import (
    offsets_from_lengths,
    from_list_array,
    to_binary,
    to_list_array,
)
from rowgraft.llm.byte_level import DEFAULT_TOKENIZER, HuggingFaceEncoder
from rowgraft.llm.fragments import read_vocabulary
from rowgraft.llm.tasks import Batches, Columns, map_batches, slice_batches
from rowgraft.llm.texts import sanitize_text
from rowgraft.llm.token_shard import TokenShard
from rowgraft.llm.wavelet_matrix import WaveletMatrix
from rowgraft.session import get_shuffle_partitions

SHARD_TOKENS = 1 << 21
MANIFEST = "manifest"
# Maps Hadoop URI schemes to their Arrow equivalents where the two differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class TokenFiles:
    """Reader for a committed folder of token shards. Positions are global across all shards.

    ``shards`` lists each ``file`` with its ``start``, ``n_tokens`` and ``first_key``.
    """

    def __init__(self, spark: SparkSession, path: PathLike):
        self.folder = Location(spark, path)
        if not is_committed(self.folder / MANIFEST):
            raise InputError(f"{self.folder} holds no finished token files")
        self.shards = read_folders([self.folder / MANIFEST])
        self._key_type = self.shards.schema["first_key"].dataType.simpleString()

    def documents(self, *, packed: bool = False) -> DataFrame:
        """Return each document's ``key``, ``start``, ``n_tokens`` and ``token_ids``.

        The end-of-text token is included. If ``packed`` is true, the ids are returned as binary
        little-endian unsigned 32-bit integers.
        """

        def decode_documents(shard: TokenShard, shard_start: int) -> Columns:
            ids, offsets = shard.matrix.decode(), shard.bounds
            token_ids = (
                to_binary(ids, offsets) if packed else to_list_array(ids, offsets)
            )
            return [shard.keys, shard_start + offsets[:-1], np.diff(offsets), token_ids]

        ids_type = "binary" if packed else "array<int>"
        schema = (
            f"key {self._key_type}, start long, n_tokens long, token_ids {ids_type}"
        )
        return self._each_shard(self.shards, decode_documents, schema)

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Return the ``count`` of each ``token_id``, using rank queries instead of decoding."""
        distinct_ids = sorted(set(token_ids))

        def count_tokens(shard: TokenShard, _: int) -> Columns:
            return [
                distinct_ids,
                [shard.matrix.count(token_id) for token_id in distinct_ids],
            ]

        shard_counts_df = self._each_shard(
            self.shards, count_tokens, "token_id long, count long"
        )
        return shard_counts_df.groupBy("token_id").agg(F.sum("count").alias("count"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return each ``position`` of a token, its document ``key`` and in-document ``offset``."""

        def find_occurrences(shard: TokenShard, shard_start: int) -> Columns:
            positions = shard.matrix.occurrences(token_id)
            doc_indices = np.searchsorted(shard.bounds, positions, side="right") - 1
            return [
                shard_start + positions,
                shard.keys.take(doc_indices),
                positions - shard.bounds[doc_indices],
            ]

        schema = f"position long, key {self._key_type}, offset long"
        return self._each_shard(self.shards, find_occurrences, schema)

    def tokens(self, start: int, end: int) -> DataFrame:
        """Return the ``token_id`` at each ``position`` in [start, end), skipping other shards."""

        def read_range(shard: TokenShard, shard_start: int) -> Columns:
            positions = np.arange(
                max(start - shard_start, 0), min(end - shard_start, len(shard.matrix))
            )
            return [shard_start + positions, shard.matrix.access(positions)]

        overlaps = (F.col("start") < end) & (F.col("start") + F.col("n_tokens") > start)
        return self._each_shard(
            self.shards.filter(overlaps), read_range, "position long, token_id long"
        )

    def _each_shard(
        self,
        shards_df: DataFrame,
        func: Callable[[TokenShard, int], Columns],
        schema: str,
    ) -> DataFrame:
        uri = self.folder.uri

        def read_shards(batches: Batches) -> Iterator[Columns]:
            filesystem, folder_path = _resolve_filesystem(uri)
            for batch in batches:
                for entry in batch.to_pylist():
                    with filesystem.open_input_stream(
                        f"{folder_path}/{entry['file']}"
                    ) as file:
                        content = file.read()
                    yield func(TokenShard.from_bytes(content), entry["start"])

        num_partitions = max(
            min(shards_df.count(), get_shuffle_partitions(shards_df.sparkSession)), 1
        )
        return map_batches(
            shards_df.select("file", "start").repartition(num_partitions),
            read_shards,
            schema,
        )


def write_token_files(
    documents_df: DataFrame,
    path: PathLike,
    tokenizer: PathLike | None = None,
    *,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
    shard_tokens: int = SHARD_TOKENS,
) -> TokenFiles:
    """Tokenize documents in key order, append ``end_id`` to each, and write them to a new folder.

    A shard is flushed soon after it reaches ``shard_tokens`` ids. Texts are shuffled once, and only
    one token count per task is collected to the driver.

    A null or empty text is encoded as just ``end_id``. A text is never split across shards,
    whatever its length. Every row is written: null keys sort first, and duplicate keys are ordered
    by text hash. Empty input produces a folder with no shards. Other columns are ignored.
    """
    if end_id < 0 or shard_tokens < 1:
        raise ConfigurationError("The end id cannot be negative, nor a shard empty")
    spark = documents_df.sparkSession
    folder = Location(spark, path)
    require_writable(folder, overwrite=False)
    tokenizer_content = read_vocabulary(spark, tokenizer, DEFAULT_TOKENIZER)
    broadcast_encoder = spark.sparkContext.broadcast(
        HuggingFaceEncoder(tokenizer_content)
    )
    uri = folder.make_folder().uri

    def write_shards(batches: Batches) -> Iterator[Columns]:
        filesystem, folder_path = _resolve_filesystem(uri)
        partition_id = TaskContext.get().partitionId()
        attempt_id = uuid.uuid4().hex
        shard_start = 0
        for index, shard in enumerate(
            _build_shards(batches, broadcast_encoder.value, end_id, shard_tokens)
        ):
            file_name = f"tokens-{partition_id:06}-{index:05}-{attempt_id}.wavelet"
            with filesystem.open_output_stream(f"{folder_path}/{file_name}") as file:
                file.write(shard.to_bytes())
            yield [
                [partition_id],
                [file_name],
                [shard_start],
                [len(shard.matrix)],
                shard.keys[:1],
            ]
            shard_start += len(shard.matrix)

    sort_keys = "key", F.xxhash64("text")
    texts_df = documents_df.select(
        column(key).alias("key"), sanitize_text(text).alias("text")
    )
    key_type = texts_df.schema["key"].dataType.simpleString()
    shards_df = map_batches(
        texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
        write_shards,
        f"task int, file string, start long, n_tokens long, first_key {key_type}",
    )
    write_once(_with_global_offsets(materialize(shards_df)), folder / MANIFEST)
    return TokenFiles(spark, folder)


def _build_shards(
    batches: Batches, encoder: HuggingFaceEncoder, end_id: int, target_size: int
) -> Iterator[TokenShard]:
    buffer, buffered_tokens = [], 0
    for chunk in slice_batches(batches, "text", target_size):
        ids, offsets = from_list_array(encoder.encode(chunk["text"]))
        buffer.append(
            (chunk["key"], np.diff(offsets) + 1, np.insert(ids, offsets[1:], end_id))
        )
        buffered_tokens += len(ids) + chunk.num_rows
        if buffered_tokens >= target_size:
            yield _concat_shard_parts(buffer)
            buffer, buffered_tokens = [], 0
    if buffer:
        yield _concat_shard_parts(buffer)


def _concat_shard_parts(
    parts: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]],
) -> TokenShard:
    keys, lengths, ids = zip(*parts, strict=True)
    matrix = WaveletMatrix.of(np.concatenate(ids))
    return TokenShard(
        pa.concat_arrays(keys), offsets_from_lengths(np.concatenate(lengths)), matrix
    )


def _with_global_offsets(shards_df: DataFrame) -> DataFrame:
    """Convert task-local shard offsets to global ones by adding earlier tasks' token counts."""
    tokens_by_task = dict(
        sorted(shards_df.groupBy("task").agg(F.sum("n_tokens")).collect())
    )
    task_offsets = list(
        zip(
            tokens_by_task, accumulate(tokens_by_task.values(), initial=0), strict=False
        )
    )
    offsets_df = create_literal_table(
        shards_df.sparkSession, task_offsets, "task int, before long"
    )
    joined_df = shards_df.join(offsets_df, "task")
    return joined_df.selectExpr(
        "file", "before + start AS start", "n_tokens", "first_key"
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe=':/@')}"
    )
