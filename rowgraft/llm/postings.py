"""Term tokenization, inverted index segments and top-k search over posting lists."""

from collections.abc import Sequence
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from rowgraft.llm.arrays import from_binary, segment_ids, run_offsets, to_binary

# Bit width of a segment-local document id.
DOCUMENT_BITS = 16

# Keep digits, letters and non-ASCII bytes, lowercasing A-Z. Map all other bytes to 0.
_TERM_BYTES = bytes(
    ord(bytes([code]).lower()) if code > 0x7F or chr(code).isalnum() else 0
    for code in range(256)
)


def tokenize_terms(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the terms of all texts in order, and each text's offsets into those terms."""
    data, offsets = from_binary(texts)
    normalized = np.frombuffer(data.tobytes().translate(_TERM_BYTES), np.uint8)
    is_term_byte = normalized != 0
    follows_term = np.concatenate([[False], is_term_byte])
    follows_term[offsets] = False
    is_term_start = is_term_byte & ~follows_term[:-1]
    term_bytes = normalized[is_term_byte]
    terms = to_binary(
        term_bytes,
        np.append(np.flatnonzero(is_term_start[is_term_byte]), len(term_bytes)),
    )
    return terms.dictionary_encode(), np.searchsorted(
        np.flatnonzero(is_term_start), offsets
    )


class IndexSegment(NamedTuple):
    """The inverted index for a contiguous range of documents, stored as flat arrays.

    ``lengths`` holds each document's term count. ``spellings`` holds the concatenated distinct
    terms, ``sizes`` their byte lengths and ``holders`` their document frequencies. ``documents``
    holds each term's document ids in ascending order, and ``counts`` the matching term frequencies.
    """

    lengths: np.ndarray
    spellings: np.ndarray
    sizes: np.ndarray
    holders: np.ndarray
    documents: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Build an inverted index segment from texts."""
        terms, text_offsets = tokenize_terms(texts)
        term_doc_pairs = np.sort(
            terms.indices.to_numpy().astype(np.int64) << DOCUMENT_BITS
            | segment_ids(text_offsets)
        )
        pair_offsets = run_offsets(term_doc_pairs)
        postings = term_doc_pairs[pair_offsets[:-1]]
        term_bytes, term_offsets = from_binary(terms.dictionary)
        doc_freqs = np.diff(run_offsets(postings >> DOCUMENT_BITS))
        doc_ids = postings % 2**DOCUMENT_BITS
        arrays = (
            np.diff(text_offsets),
            term_bytes,
            np.diff(term_offsets),
            doc_freqs,
            doc_ids,
            np.diff(pair_offsets),
        )
        return cls(
            *(
                array.astype(dtype)
                for array, dtype in zip(arrays, SEGMENT_DTYPES.values(), strict=True)
            )
        )


SEGMENT_DTYPES = {
    "lengths": "<u4",
    "spellings": "u1",
    "sizes": "<u4",
    "holders": "<u4",
    "documents": "<u2",
    "counts": "<u4",
}


class PostingList(NamedTuple):
    """A term's ascending document ids, their positive score contributions and the maximum one."""

    documents: np.ndarray
    gains: np.ndarray
    bound: int


class TopKResult(NamedTuple):
    """The top documents in rank order, their exact scores and the number of accumulators used."""

    documents: np.ndarray
    scores: np.ndarray
    accumulators: int


def top_k_documents(
    posting_lists: Sequence[PostingList], num_docs: int, k: int, min_score: int = 1
) -> TopKResult:
    """Return the top ``k`` documents scoring at least ``min_score``. Ties go to the lowest id.

    Posting lists are processed term-at-a-time and should be ordered rarest first. Once the
    remaining upper bounds cannot bring an unseen document up to the k-th best partial score, no new
    accumulators are created (MaxScore pruning). Candidates that can still reach that threshold are
    looked up in the remaining lists, so their scores are exact.
    """
    scores = np.zeros(num_docs, np.int64)
    candidates = np.zeros(0, np.int64)
    remaining_bound = sum(postings.bound for postings in posting_lists)
    threshold = min_score
    num_accumulators = 0
    for doc_ids, term_scores, upper_bound in posting_lists:
        if remaining_bound >= threshold:
            candidates = np.concatenate([candidates, doc_ids[scores[doc_ids] == 0]])
            scores[doc_ids] += term_scores
            num_accumulators = len(candidates)
        else:
            candidates = candidates[scores[candidates] + remaining_bound >= threshold]
            if not len(candidates):
                break
            positions = np.minimum(
                np.searchsorted(doc_ids, candidates), len(doc_ids) - 1
            )
            scores[candidates] += term_scores[positions] * (
                doc_ids[positions] == candidates
            )
        remaining_bound -= upper_bound
        if len(candidates) >= k:
            threshold = max(threshold, int(np.partition(scores[candidates], -k)[-k]))
    candidates = candidates[scores[candidates] >= threshold]
    top_docs = candidates[np.lexsort((candidates, -scores[candidates]))[:k]]
    return TopKResult(top_docs, scores[top_docs], num_accumulators)
