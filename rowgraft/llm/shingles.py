"""Build a losslessly compressed set of word n-grams (shingles) per document, in one global order.

Two optimizations shrink a set without changing its overlap with any other set. N-grams unique to
one document are only counted. N-grams that occur in exactly the same documents, such as those of a
shared passage, are merged into one *element* weighted by their count. Elements sort rarest first.

Documents are read once, in batches. A batch emits one posting per distinct n-gram, with an *owner*
id (``holders``) that identifies the documents in the batch containing it, so even an n-gram found
in every document produces one posting per batch. Postings are shuffled to shards, which send their
results back to the batches. Each batch's document metadata (``roster``) passes through both
shuffles. Rows are packed arrays, which :mod:`~rowgraft.llm.relays` keeps large at any corpus size.
N-grams are compared by 64-bit hashes.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from rowgraft.llm.arrays import (
    offsets_from_lengths,
    from_binary,
    from_list_array,
    segment_ids,
    run_offsets,
    splitmix64,
    segment_sums,
    to_list_array,
)
from rowgraft.llm.relays import FAN_OUT, ShuffleRoute
from rowgraft.llm.tasks import Batches, Columns, map_batches, map_groups, slice_batches

# Bytes of input text per batch and per shard: about a million n-grams.
BATCH_BYTES = 6 * 1024 * 1024
# An element id is log2 of its document frequency, followed by this many bits of document-set hash.
_SIGNATURE_BITS = 57


def build_shingle_sets(
    texts_df: DataFrame,
    ngram_size: int,
    min_shared_ratio: Fraction,
    batch_bytes: int = BATCH_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return the shingle set's ``size``, ``elements`` and ``weights`` per ``id`` and ``text`` row.

    A set gets no elements if less than ``min_shared_ratio`` of it occurs in other documents.
    """
    total_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_shards = total_bytes // batch_bytes + 1
    id_type = texts_df.schema["id"].dataType.simpleString()
    roster_ddl = f"roster array<struct<id: {id_type}, size: long, holders: array<int>>>"
    posting_route = ShuffleRoute(
        num_shards,
        {"grams": np.uint64, "holders": np.int32, "documents": np.int32},
        lambda arrays, _: (arrays[0] % np.uint64(num_shards)).astype(
            np.min_scalar_type(num_shards)
        ),
        fan_out,
    )
    reply_route = ShuffleRoute(
        num_shards,
        {"holders": np.int32, "elements": np.int64, "weights": np.int32},
        lambda _, batch_ids: _batch_address(batch_ids),
        fan_out,
    )

    def message_schema(route: ShuffleRoute) -> str:
        payload_ddl = ", ".join(f"{name} binary" for name in route.fields)
        return f"address long, batch long, {roster_ddl}, {payload_ddl}, batches binary"

    def build_postings(batches: Batches) -> Iterator[Columns]:
        for index, chunk in enumerate(slice_batches(batches, "text", batch_bytes)):
            batch_id = TaskContext.get().partitionId() << 32 | index
            yield from _emit_postings(chunk, batch_id, ngram_size, posting_route)

    # Sort so that a retried task produces the same batches.
    postings_df = map_batches(
        texts_df.sortWithinPartitions("id", "text"),
        build_postings,
        message_schema(posting_route),
    )
    replies_df = map_groups(
        posting_route.delivered(postings_df),
        "address",
        lambda group: _emit_shard_replies(group, posting_route, reply_route),
        message_schema(reply_route),
    )
    return map_groups(
        reply_route.delivered(replies_df),
        "address",
        lambda group: _assemble_sets(group, min_shared_ratio),
        f"id {id_type}, size long, elements array<long>, weights array<int>",
    )


def hash_ngrams(text: bytes, multipliers: np.ndarray) -> np.ndarray:
    """Return the distinct n-gram hashes of a text, using one multiplier per word position.

    A non-empty text with fewer than n words produces a single n-gram.
    """
    words = text.lower().split()
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    num_ngrams = max(len(words) - len(multipliers) + 1, min(len(words), 1))
    ngrams = np.zeros(num_ngrams, np.uint64)
    for position, multiplier in enumerate(multipliers[: len(words)]):
        ngrams += word_hashes[position : position + num_ngrams] * multiplier
    ngrams.sort()
    return ngrams[run_offsets(ngrams)[:-1]]


def _batch_address(batch: np.ndarray | int) -> np.ndarray | int:
    """Return a negative shuffle address, so batch metadata never collides with a shard or relay."""
    return -1 - batch


def _emit_postings(
    records: pa.RecordBatch, batch: int, ngram_size: int, route: ShuffleRoute
) -> Iterator[Columns]:
    multipliers = splitmix64(np.arange(ngram_size)) | np.uint64(1)
    ngram_sets = [
        hash_ngrams(text, multipliers)
        for text in records["text"].cast(pa.binary()).to_pylist()
    ]
    set_sizes = np.array([len(ngrams) for ngrams in ngram_sets])
    ngrams, owners, doc_counts, memberships = _group_ngrams_by_owner(
        np.concatenate(ngram_sets), set_sizes
    )

    doc_metadata = pa.StructArray.from_arrays(
        [records["id"], set_sizes, memberships], ["id", "size", "holders"]
    )
    yield [
        [_batch_address(batch)],
        [batch],
        to_list_array(doc_metadata, [0, len(doc_metadata)]),
        *[[None]] * 4,
    ]

    # Sort by owner, because runs of the same owner compress well within a shuffle message.
    order = np.argsort(owners)
    yield route.parcels(
        batch, [values[order] for values in (ngrams, owners, doc_counts)], batch
    )


def _group_ngrams_by_owner(
    ngrams: np.ndarray, set_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.ListArray]:
    """Return the distinct n-grams, their owners and document counts, and each document's owners.

    The lowest owner ids are individual documents. The rest are document groups that share n-grams.
    """
    order = np.argsort(ngrams)
    ngrams = ngrams[order]
    doc_indices = segment_ids(offsets_from_lengths(set_sizes))[order]
    offsets = run_offsets(ngrams)
    doc_counts = np.diff(offsets).astype(np.int32)
    owners = doc_indices[offsets[:-1]]

    shared_indices = np.flatnonzero(doc_counts > 1)
    posting_lists = to_list_array(doc_indices, offsets).take(shared_indices)
    posting_docs, posting_offsets = from_list_array(posting_lists)
    signatures = segment_sums(splitmix64(posting_docs), posting_offsets)
    _, first_indices, group_ids = np.unique(
        signatures, return_index=True, return_inverse=True
    )
    owners[shared_indices] = len(set_sizes) + group_ids

    group_docs, group_offsets = from_list_array(posting_lists.take(first_indices))
    singletons = np.arange(len(set_sizes), dtype=np.int32)
    member_docs = np.append(singletons, group_docs)
    member_owners = np.append(singletons, len(set_sizes) + segment_ids(group_offsets))
    memberships = to_list_array(
        member_owners[np.argsort(member_docs)],
        offsets_from_lengths(np.bincount(member_docs)),
    )
    return ngrams[offsets[:-1]], owners, doc_counts, memberships


def _emit_shard_replies(
    group: Batches, posting_route: ShuffleRoute, reply_route: ShuffleRoute
) -> Iterator[Columns]:
    """Emit each batch's elements by owner, with their partial weights from one shard."""
    records = pa.concat_batches(list(group))
    if not records["roster"].null_count:
        yield records.columns
        return
    (ngrams, owners, doc_counts), batch_ids = posting_route.unpacked(records)
    order = np.argsort(ngrams)
    offsets = run_offsets(ngrams[order])
    doc_frequency = segment_sums(doc_counts[order], offsets)
    is_shared = doc_frequency > 1
    posting_counts = np.diff(offsets)
    order = order[np.repeat(is_shared, posting_counts)]
    doc_frequency = doc_frequency[is_shared]
    posting_counts = posting_counts[is_shared]

    batch_ids = batch_ids[order]
    owners = owners[order]
    owner_hashes = splitmix64(splitmix64(batch_ids) + owners.astype(np.uint64))
    signatures = (
        segment_sums(owner_hashes, offsets_from_lengths(posting_counts))
        >> (64 - _SIGNATURE_BITS)
    ).astype(np.int64)
    frequency_prefix = np.log2(doc_frequency).astype(np.int64) << _SIGNATURE_BITS
    elements = np.repeat(frequency_prefix | signatures, posting_counts)

    order = np.lexsort((elements, batch_ids))
    group_offsets = np.union1d(
        run_offsets(batch_ids[order]), run_offsets(elements[order])
    )
    first_indices = order[group_offsets[:-1]]
    weights = np.diff(group_offsets).astype(np.int32)
    shard_id = records["address"][0].as_py()
    yield reply_route.parcels(
        shard_id,
        [owners[first_indices], elements[first_indices], weights],
        batch_ids[first_indices],
    )


def _assemble_sets(group: Batches, min_shared_ratio: Fraction) -> Iterator[Columns]:
    """Assemble one batch's shingle sets from its document metadata and all shard replies."""
    records = pa.concat_batches(list(group))
    doc_metadata = records["roster"].flatten()
    reply_elements = from_binary(records["elements"], np.int64)[0]
    elements, first_indices, inverse_indices = np.unique(
        reply_elements, return_index=True, return_inverse=True
    )
    weights = np.bincount(
        inverse_indices, from_binary(records["weights"], np.int32)[0]
    ).astype(np.int32)
    owners = from_binary(records["holders"], np.int32)[0][first_indices]

    memberships, membership_offsets = from_list_array(doc_metadata.field("holders"))
    counts_by_owner = np.bincount(owners, minlength=memberships.max() + 1)
    indices_by_owner = to_list_array(
        np.argsort(owners), offsets_from_lengths(counts_by_owner)
    )
    element_indices, offsets = from_list_array(indices_by_owner.take(memberships))
    offsets = offsets[membership_offsets]

    set_sizes = doc_metadata.field("size").to_numpy()
    doc_indices = segment_ids(offsets)
    shared_counts = segment_sums(weights[element_indices], offsets)
    is_candidate = (
        shared_counts * min_shared_ratio.denominator
        >= set_sizes * min_shared_ratio.numerator
    )
    element_indices = element_indices[np.lexsort((element_indices, doc_indices))][
        is_candidate[doc_indices]
    ]
    offsets = offsets_from_lengths(np.diff(offsets) * is_candidate)
    yield [
        doc_metadata.field("id"),
        set_sizes,
        to_list_array(elements[element_indices], offsets),
        to_list_array(weights[element_indices], offsets),
    ]
