"""Batch top-k document retrieval using integer BM25 scoring.

Each task builds inverted index segments of bounded size from its own documents, so neither texts
nor postings are shuffled, and very common terms cause no key skew. Queries are sent to the segments
in blocks of bounded size. Each block takes two passes: one over the term dictionaries to compute
corpus-wide IDF weights, and one that searches each segment term-at-a-time with limited
accumulators. Only each task's top-k candidates are shuffled.

A term is a maximal run of digits, letters and non-ASCII characters, with A-Z lowercased.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from rowgraft.errors import ConfigurationError, InputError
from rowgraft.functions.names import column
from rowgraft.io.location import Location, PathLike
from rowgraft.io.scratch import materialize, create_scratch_folder
from rowgraft.io.tables import SUCCESS_MARKER_OPTION, is_committed, require_writable
from rowgraft.llm.arrays import offsets_from_lengths, to_binary, to_list_array
from rowgraft.llm.postings import (
    DOCUMENT_BITS,
    SEGMENT_DTYPES,
    PostingList,
    IndexSegment,
    top_k_documents,
    tokenize_terms,
)
from rowgraft.llm.tasks import (
    LARGE_ROW_OPTIONS,
    Batches,
    Columns,
    map_batches,
    slice_batches,
)
from rowgraft.llm.texts import sanitize_text
from rowgraft.operators.combine import union_by_name

SEGMENT_BYTES = 12 * 1024 * 1024
QUERY_BLOCK_BYTES = 8 * 1024 * 1024
# Per-task candidates are merged in two stages; the first is spread over this many groups.
MERGE_PARTITIONS = 256


@dataclass(frozen=True)
class BM25Params:
    """BM25 ``k1`` in tenths and ``b`` in percent. Integer scores make sums order-independent."""

    saturation_tenths: int = 20
    length_percent: int = 50

    def __post_init__(self):
        if self.saturation_tenths < 0 or not 0 <= self.length_percent <= 100:
            raise ConfigurationError(f"{self} is out of range")


class CorpusStats(NamedTuple):
    """The number of documents with at least one term, and the total term count including repeats."""

    documents: int
    terms: int


class _QueryBlock(NamedTuple):
    """A block of queries: their keys, the block's distinct terms, and each query's term IDs."""

    keys: pa.Array
    terms: pa.Array
    numbers: list[np.ndarray]


class SearchIndex:
    """A segmented inverted index stored in a directory and reusable across searches."""

    def __init__(self, spark: SparkSession, path: PathLike):
        index_dir = Location(spark, path)
        if not is_committed(index_dir):
            raise InputError(f"There is no finished index in {index_dir}")
        self._segments = spark.read.parquet(index_dir.literal)
        sums = self._segments.agg(F.sum("n_documents"), F.sum("n_terms")).first()
        self.totals = CorpusStats(*(total or 0 for total in sums))

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        path: PathLike | None = None,
        *,
        key: str = "doc_id",
        text: str = "text",
        segment_bytes: int = SEGMENT_BYTES,
    ) -> Self:
        """Index full texts of any length into a new directory, by default a temporary one.

        Null or empty texts have no terms, so they are not counted as documents and never match.
        Every other row is indexed, including duplicates and rows with a null key. Other columns
        are ignored. An empty DataFrame produces an index that returns no results.
        """
        spark = documents.sparkSession
        index_dir = (
            create_scratch_folder(spark) / "index"
            if path is None
            else Location(spark, path)
        )
        require_writable(index_dir, overwrite=False)
        documents_df = documents.select(
            column(key).alias("key"), sanitize_text(text).alias("text")
        )
        writer = _segments(documents_df, segment_bytes).write.options(
            **LARGE_ROW_OPTIONS
        )
        writer.option(SUCCESS_MARKER_OPTION, True).parquet(index_dir.path)
        return cls(spark, index_dir)

    def search(
        self,
        queries: DataFrame,
        k: int = 50,
        *,
        key: str = "item_id",
        text: str = "text",
        scoring: BM25Params = BM25Params(),
        block_bytes: int = QUERY_BLOCK_BYTES,
    ) -> DataFrame:
        """Return ``rank``, ``document`` and ``score`` for the top ``k`` documents per ``query``.

        Results are exact. Only positive scores are returned, so a null or empty query yields no
        rows, as does an empty DataFrame. Repeated terms in a query count once. Ties are broken by
        ascending document key, nulls last. Duplicate queries are removed, but different texts with
        the same key are searched separately. Other columns are ignored.
        """
        if k < 1:
            raise ConfigurationError(
                f"A search must return at least one document, not {k}"
            )
        queries_df = queries.select(
            column(key).alias("key"), sanitize_text(text).alias("text")
        )
        queries_df = materialize(queries_df.distinct())
        # In addition to its text, each query needs memory for its top-k scores in every task.
        total_bytes = (
            queries_df.agg(
                F.sum(F.octet_length("text") + F.lit(8 * k).cast("long"))
            ).first()[0]
            or 0
        )
        num_blocks = max(math.ceil(total_bytes / block_bytes), 1)
        block_id_col = F.pmod(F.xxhash64("key", "text"), F.lit(num_blocks))
        block_dfs = (
            queries_df.filter(block_id_col == block_id)
            for block_id in range(num_blocks)
        )
        return union_by_name(
            [
                materialize(self._answered(block_df, k, scoring))
                for block_df in block_dfs
            ]
        )

    def _answered(
        self, queries_df: DataFrame, k: int, scoring: BM25Params
    ) -> DataFrame:
        block = _gathered(queries_df)
        corpus_stats = self.totals
        doc_freqs = self._holders(block.terms)

        def search_partition(batches: Batches) -> Iterator[Columns]:
            return _get_top_k_candidates(
                batches, block, doc_freqs, corpus_stats, scoring, k
            )

        schema = (
            StructType()
            .add("number", "integer")
            .add("query", queries_df.schema["key"].dataType)
        )
        schema.add("document", self._segments.schema["keys"].dataType.elementType)
        candidates_df = map_batches(
            self._segments, search_partition, schema.add("score", "long")
        )
        ranked_df = candidates_df.withColumn(
            "merger", F.spark_partition_id() % MERGE_PARTITIONS
        )
        for partition_cols in (["number", "merger"], ["number"]):
            window = Window.partitionBy(partition_cols).orderBy(
                F.desc("score"), F.asc_nulls_last("document")
            )
            ranked_df = ranked_df.withColumn(
                "rank", F.row_number().over(window)
            ).filter(f"rank <= {k}")
        return ranked_df.select("query", "rank", "document", "score")

    def _holders(self, terms: pa.Array) -> np.ndarray:
        """Return the corpus-wide document frequency of each term."""

        def count_doc_freqs(batches: Batches) -> Iterator[Columns]:
            doc_freqs = np.zeros(len(terms), np.int64)
            for _, arrays in _iter_segments(batches):
                positions, term_ids = _match_query_terms(
                    arrays["spellings"], arrays["sizes"], terms
                )
                doc_freqs[term_ids] += arrays["holders"][positions]
            yield [np.flatnonzero(doc_freqs), doc_freqs[doc_freqs > 0]]

        dictionaries_df = self._segments.select("spellings", "sizes", "holders")
        partial_counts_df = map_batches(
            dictionaries_df, count_doc_freqs, "term int, holders long"
        )
        term_ids, sums = (
            partial_counts_df.groupBy("term").sum("holders").toArrow().columns
        )
        doc_freqs = np.zeros(len(terms), np.int64)
        doc_freqs[term_ids.to_numpy()] = sums.to_numpy()
        return doc_freqs


def _segments(documents_df: DataFrame, segment_bytes: int) -> DataFrame:
    """Build one row per index segment, with its documents sorted by key for tie-breaking."""

    def build_segments(batches: Batches) -> Iterator[Columns]:
        max_docs = 2**DOCUMENT_BITS
        capped_batches = (
            batch.slice(start, max_docs)
            for batch in batches
            for start in range(0, len(batch), max_docs)
        )
        for chunk in slice_batches(capped_batches, "text", segment_bytes):
            chunk = chunk.sort_by("key")
            segment = IndexSegment.of(chunk["text"])
            segment_stats = [np.count_nonzero(segment.lengths)], [
                int(segment.lengths.sum())
            ]
            arrays = (to_binary(array, np.array([0, len(array)])) for array in segment)
            yield [
                to_list_array(chunk["key"], [0, chunk.num_rows]),
                *segment_stats,
                *arrays,
            ]

    schema = StructType().add("keys", ArrayType(documents_df.schema["key"].dataType))
    schema.add("n_documents", "long").add("n_terms", "long")
    for name in IndexSegment._fields:
        schema.add(name, "binary")
    return map_batches(documents_df, build_segments, schema)


def _gathered(queries_df: DataFrame) -> _QueryBlock:
    keys, texts = (col.combine_chunks() for col in queries_df.toArrow().columns)
    terms, offsets = tokenize_terms(texts)
    term_ids = terms.indices.to_numpy()
    query_term_ids = [
        np.unique(term_ids[start:end]) for start, end in pairwise(offsets)
    ]
    return _QueryBlock(keys, terms.dictionary, query_term_ids)


def _iter_segments(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, dict[str, np.ndarray]]]:
    """Yield each segment row along with NumPy views of the array columns that were selected."""
    for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        names = [name for name in SEGMENT_DTYPES if name in row.schema.names]
        yield row, {
            name: np.frombuffer(row[name][0].as_buffer(), SEGMENT_DTYPES[name])
            for name in names
        }


def _match_query_terms(
    term_bytes: np.ndarray, term_lengths: np.ndarray, terms: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the segment dictionary positions that match a query term, and the matching term IDs."""
    term_ids = (
        pc.index_in(to_binary(term_bytes, offsets_from_lengths(term_lengths)), terms)
        .fill_null(-1)
        .to_numpy()
    )
    return np.flatnonzero(term_ids >= 0), term_ids[term_ids >= 0]


def _get_top_k_candidates(
    batches: Batches,
    block: _QueryBlock,
    doc_freqs: np.ndarray,
    corpus_stats: CorpusStats,
    scoring: BM25Params,
    k: int,
) -> Iterator[Columns]:
    """Yield each segment's top documents, pruning those scoring below the task's running top ``k``."""
    idf_ratios = (
        (2 * corpus_stats.documents + 2) / (2 * doc_freq + 1)
        for doc_freq in doc_freqs.tolist()
    )
    idf_weights = [math.floor(1000 * math.log(ratio)) for ratio in idf_ratios]
    terms_by_doc_freq = [
        ids[np.argsort(doc_freqs[ids], kind="stable")].tolist() for ids in block.numbers
    ]
    top_scores = np.ones((len(block.keys), k), np.int64)
    for row, arrays in _iter_segments(batches):
        segment = IndexSegment(**arrays)
        postings = _score_postings(
            segment, block.terms, idf_weights, corpus_stats, scoring
        )
        results = []
        for term_ids, query_top_scores in zip(
            terms_by_doc_freq, top_scores, strict=True
        ):
            query_postings = [
                postings[term_id] for term_id in term_ids if term_id in postings
            ]
            results.append(
                top_k_documents(
                    query_postings, len(segment.lengths), k, int(query_top_scores[0])
                )
            )
            query_top_scores[:] = np.sort(
                np.concatenate([query_top_scores, results[-1].scores])
            )[-k:]
        if results:
            doc_ids, scores, _ = zip(*results, strict=True)
            query_indices = np.repeat(np.arange(len(results)), list(map(len, scores)))
            doc_keys = row["keys"].flatten().take(np.concatenate(doc_ids))
            yield [
                query_indices,
                block.keys.take(query_indices),
                doc_keys,
                np.concatenate(scores),
            ]


def _score_postings(
    segment: IndexSegment,
    terms: pa.Array,
    idf_weights: list[int],
    corpus_stats: CorpusStats,
    scoring: BM25Params,
) -> dict[int, PostingList]:
    """Return BM25-scored posting lists for the query terms in the segment, keyed by term ID."""
    positions, term_ids = _match_query_terms(segment.spellings, segment.sizes, terms)
    if not len(positions):
        return {}
    # Use Python integers because this product can overflow 64 bits before the division.
    scaled_lengths = segment.lengths.astype(object) * (
        scoring.length_percent * corpus_stats.documents
    )
    length_norms = (
        100 - scoring.length_percent + scaled_lengths // corpus_stats.terms
    ).astype(np.int64)
    k1_norms = scoring.saturation_tenths * length_norms
    offsets = offsets_from_lengths(segment.holders)
    postings = {}
    for position, term_id in zip(positions.tolist(), term_ids.tolist(), strict=True):
        posting_slice = slice(offsets[position], offsets[position + 1])
        doc_ids = segment.documents[posting_slice].astype(np.int64)
        term_freqs = segment.counts[posting_slice].astype(np.int64)
        scores = idf_weights[term_id] * (
            10**9 * term_freqs // (1000 * term_freqs + k1_norms[doc_ids])
        )
        if max_score := int(scores.max()):
            postings[term_id] = PostingList(
                doc_ids[scores > 0], scores[scores > 0], max_score
            )
    return postings
