"""Format DataFrames of chat turns as token ids with loss masks, and audit the output."""

from collections.abc import Collection, Iterable, Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgraft.functions.names import column, quoted
from rowgraft.io.location import PathLike
from rowgraft.io.scratch import materialize
from rowgraft.llm.byte_level import DEFAULT_TOKENIZER
from rowgraft.llm.chat_template import ChatTemplate, Turn
from rowgraft.llm.fragments import read_vocabulary
from rowgraft.llm.tasks import (
    SLICE_BYTES,
    Batches,
    Columns,
    map_batches,
    map_groups,
    slice_batches,
)
from rowgraft.llm.texts import sanitize_text
from rowgraft.operators.joins import lookup_join

SECTION_CHARS = 1 << 24
PART_CHARS = 1 << 19
# Added to each turn's role and text length, so that empty turns also count towards the part size.
_TURN_OVERHEAD_CHARS = 32
# Length of the text prefix used to range-partition a long run of turns with the same turn number.
_SAMPLED_CHARS = 256
_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars", "n_tokens")
_DIGEST_COLUMNS = ("turns_sha256", "loss_sha256")


class _ConversationPart(NamedTuple):
    """The turns of one output row, its identifying column values, and its size in characters."""

    turns: list[Turn]
    place: tuple
    chars: int


def format_conversations(
    turns_df: DataFrame,
    tokenizer: PathLike | None = None,
    *,
    key: str = "conv_id",
    order: str = "turn",
    role: str = "role",
    text: str = "text",
    learned_roles: Collection[str] = ("assistant",),
    learn_end: bool = False,
    section_chars: int = SECTION_CHARS,
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Render and tokenize each conversation.

    Returns the key, ``n_turns``, rendered ``text``, ``token_ids`` and ``loss_mask``. The mask
    covers the text of ``learned_roles`` turns, plus their end markers if ``learn_end`` is set.

    A conversation far larger than any model's context window is split into several rows, which
    yield the same ids when concatenated in ``section`` and ``part`` order. All other rows have
    ``is_whole`` set. Splitting depends only on measured size. A part ends with the turn that takes
    it past ``part_chars``. A conversation larger than ``section_chars`` is first partitioned
    across tasks into sections of about that size.

    A null role or text is treated as empty, and null keys form a single conversation. Null turn
    numbers sort last, ties are broken by role and text, and duplicate rows are kept as repeated
    turns. Other columns are ignored, and empty input returns no rows.
    """
    template = _broadcast_template(turns_df, tokenizer)
    loss_roles = frozenset(learned_roles)
    normalized_df = turns_df.select(
        # Wrap the key in a struct to make joins on it null-safe.
        F.struct(column(key).alias("key")).alias("conversation"),
        column(order).alias("turn"),
        *(sanitize_text(role).alias("role"), sanitize_text(text).alias("text")),
    )
    sorted_df = (
        _assign_sections(normalized_df, section_chars)
        .withColumn("key", F.col("conversation.key"))
        .repartition("key", "section")
        .sortWithinPartitions(
            "key", "section", F.asc_nulls_last("turn"), "role", "text"
        )
        .select("key", "section", "sections", "role", "text")
    )

    def format_batches(batches: Batches) -> Iterator[Columns]:
        for parts in _gathered(_parts(batches, part_chars)):
            conversations, part_keys, _ = zip(*parts, strict=True)
            formatted = template.value.format_all(conversations, loss_roles, learn_end)
            yield [
                *zip(*part_keys, strict=True),
                list(map(len, conversations)),
                *formatted,
            ]

    schema = (
        f"{_key_field_ddl(turns_df, key)}, section long, part int, is_whole boolean, n_turns long, "
        "text string, token_ids array<int>, loss_mask array<boolean>"
    )
    return map_batches(sorted_df, format_batches, schema)


def audit_conversations(
    formatted_df: DataFrame, tokenizer: PathLike | None = None, *, key: str = "conv_id"
) -> DataFrame:
    """Decode formatted conversations and compute checksums to reconcile against the input.

    ``turns_sha256`` hashes every role and text, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` describe the text selected by the loss mask. Unsplit conversations are hashed
    without a shuffle. Only the parts of split ones are shuffled, then hashed incrementally in order.
    """
    template = _broadcast_template(formatted_df, tokenizer)

    def decode_batches(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "token_ids"):
            encoded = zip(batch["token_ids"], batch["loss_mask"], strict=True)
            decoded = (
                _decode_and_digest(template.value, ids, mask) for ids, mask in encoded
            )
            yield [*batch.columns[:-2], *zip(*decoded, strict=True)]

    input_df = formatted_df.select(
        column(key).alias("key"),
        *("section", "part", "is_whole", F.length("text"), F.size("token_ids")),
        *("token_ids", "loss_mask"),
    )
    schema = (
        f"{_key_field_ddl(input_df, 'key')}, section long, part int, is_whole boolean, "
        "formatted_chars long, n_tokens long, "
        "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string"
    )
    # For split conversations, the digest columns hold raw text until the parts are merged.
    digest_exprs = {
        name: F.expr(f"if(is_whole, sha2({name}, 256), {name})")
        for name in _DIGEST_COLUMNS
    }
    decoded_df = materialize(
        map_batches(input_df, decode_batches, schema).withColumns(digest_exprs)
    )
    whole_df = decoded_df.filter("is_whole").select(
        "key", *_COUNT_COLUMNS, *_DIGEST_COLUMNS
    )
    sort_cols = "section", "part"
    merged_df = map_groups(
        decoded_df.filter("NOT is_whole"),
        "key",
        _merge_parts,
        whole_df.schema,
        sort_cols,
    )
    return whole_df.union(merged_df).select(
        F.col("key").alias(key),
        *(
            "n_turns",
            "turns_sha256",
            "loss_chars",
            "loss_sha256",
            "formatted_chars",
            "n_tokens",
        ),
    )


def _assign_sections(df: DataFrame, section_chars: int) -> DataFrame:
    """Add each turn's ``section`` and its conversation's section count, ``sections``."""
    chars = F.sum(F.length("role") + F.length("text") + _TURN_OVERHEAD_CHARS).alias(
        "chars"
    )
    sizes_df = df.groupBy("conversation").agg(chars)
    oversized_df = materialize(sizes_df.filter(F.col("chars") > section_chars))
    single_section_cols = {"section": F.lit(0), "sections": F.lit(1)}
    if not (total_chars := oversized_df.agg(F.sum("chars")).first()[0]):
        return df.withColumns(single_section_cols)

    # Turns with identical full text are interchangeable, so they can be split across partitions.
    tiebreaker = F.when(
        F.length("text") < _SAMPLED_CHARS, F.monotonically_increasing_id()
    )
    oversized_turns_df = lookup_join(df, oversized_df, "conversation", "left_semi")
    oversized_turns_df = materialize(oversized_turns_df.withColumn("copy", tiebreaker))
    sort_cols = (
        F.asc_nulls_last("turn"),
        "role",
        F.left("text", F.lit(_SAMPLED_CHARS)),
        "copy",
    )
    partitioned_df = oversized_turns_df.repartitionByRange(
        -(-total_chars // section_chars), "conversation", *sort_cols
    )
    sectioned_df = materialize(
        partitioned_df.drop("copy").withColumn("section", F.spark_partition_id())
    )
    counts_df = sectioned_df.groupBy("conversation").agg(
        F.count_distinct("section").alias("sections")
    )
    unsplit_df = lookup_join(df, oversized_df, "conversation", "left_anti").withColumns(
        single_section_cols
    )
    return unsplit_df.unionByName(
        lookup_join(sectioned_df, materialize(counts_df), "conversation")
    )


def _decode_and_digest(
    template: ChatTemplate, token_ids: pa.ListScalar, loss_mask: pa.ListScalar
) -> tuple[int, str, int, str]:
    """Return the turn count, the serialized turns, the loss text's length, and the loss text."""
    ids = token_ids.values.to_numpy()
    turns = template.turns(ids)
    loss_text = template.loss_text(ids, loss_mask.values.to_numpy(zero_copy_only=False))
    return (
        len(turns),
        "".join(f"{role}\n{text}\n" for role, text in turns),
        len(loss_text),
        loss_text,
    )


def _merge_parts(batches: Batches) -> Iterator[Columns]:
    counts = dict.fromkeys(_COUNT_COLUMNS, 0)
    digests = {name: sha256() for name in _DIGEST_COLUMNS}
    for batch in slice_batches(batches, "turns_sha256"):
        for name in counts:
            counts[name] += sum(batch[name].to_pylist())
        for name, digest in digests.items():
            digest.update("".join(batch[name].to_pylist()).encode())
    aggregates = *counts.values(), *(digest.hexdigest() for digest in digests.values())
    yield [batch["key"][:1], *([value] for value in aggregates)]


def _parts(batches: Batches, part_chars: int) -> Iterator[_ConversationPart]:
    for (*section_key, n_sections), rows in groupby(
        _rows(batches, "text"), itemgetter(slice(-2))
    ):
        turns, part_index, n_chars = [], 0, 0
        for *_, role, text in rows:
            if turns and n_chars >= part_chars:
                yield _ConversationPart(
                    turns, (*section_key, part_index, False), n_chars
                )
                turns, part_index, n_chars = [], part_index + 1, 0
            turns.append(Turn(role, text))
            n_chars += len(role) + len(text) + _TURN_OVERHEAD_CHARS
        yield _ConversationPart(
            turns,
            (*section_key, part_index, n_sections == 1 and part_index == 0),
            n_chars,
        )


def _gathered(parts: Iterable[_ConversationPart]) -> Iterator[list[_ConversationPart]]:
    """Group parts into batches large enough to encode efficiently."""
    buffer, n_chars = [], 0
    for part in parts:
        buffer.append(part)
        n_chars += part.chars
        if n_chars >= SLICE_BYTES:
            yield buffer
            buffer, n_chars = [], 0
    if buffer:
        yield buffer


def _rows(batches: Batches, size_col: str) -> Iterator[tuple]:
    for batch in slice_batches(batches, size_col):
        yield from zip(*(values.to_pylist() for values in batch.columns), strict=True)


def _key_field_ddl(df: DataFrame, key: str) -> str:
    return f"{quoted(key)} {df.schema[key].dataType.simpleString()}"


def _broadcast_template(df: DataFrame, path: PathLike | None) -> Broadcast:
    spark = df.sparkSession
    template = ChatTemplate(read_vocabulary(spark, path, DEFAULT_TOKENIZER))
    return spark.sparkContext.broadcast(template)
