"""Test BM25 search against a reference that scores every document for every query."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from rowgraft.errors import ConfigurationError, InputError, OutputError
from rowgraft.llm.lexical_search import BM25Params, SearchIndex
from rowgraft.llm.postings import PostingList, top_k_documents
from rowgraft.llm.queries import benchmark_matches
from rowgraft.llm.queries_sql import BENCHMARK_MATCHES_SQL
from tests.comparing import assert_matches_sql, to_multiset
from tests.llm.corpora import EDGE_CASE_TEXTS, random_text
from tests.recording import recording

QUERY_SCHEMA = "item_id long, text string"


def count_terms(text: str | None) -> Counter:
    terms = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return Counter(term.encode().lower() for term in terms)


def reference_search(
    rows: list[tuple], queries: list[tuple], k: int, scoring: BM25Params
) -> list[tuple]:
    corpus = [(key, terms) for key, text in rows if (terms := count_terms(text))]
    total_length = sum(terms.total() for _, terms in corpus)
    doc_freqs = Counter(term for _, terms in corpus for term in terms)

    def score_term(term: bytes, term_freqs: Counter) -> int:
        idf = math.floor(
            1000 * math.log((2 * len(corpus) + 2) / (2 * doc_freqs[term] + 1))
        )
        length_percent = scoring.length_percent
        length_norm = (
            100
            - length_percent
            + length_percent * term_freqs.total() * len(corpus) // total_length
        )
        denominator = 1000 * term_freqs[term] + scoring.saturation_tenths * length_norm
        return idf * (10**9 * term_freqs[term] // denominator)

    results = []
    for item_id, text in set(queries):
        query_terms = count_terms(text).keys()
        scored = [
            (key, sum(score_term(term, freqs) for term in query_terms & freqs.keys()))
            for key, freqs in corpus
        ]
        scored.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        results += [
            (item_id, rank, *hit)
            for rank, hit in enumerate(scored[:k], start=1)
            if hit[1]
        ]
    return results


def make_postings(doc_ids: list[int], scores: list[int]) -> PostingList:
    return PostingList(np.array(doc_ids), np.array(scores), max(scores))


def test_accumulator_pruning_preserves_top_k():
    rng = random.Random(1)
    for _ in range(1500):
        doc_id_lists = [
            sorted(rng.sample(range(30), rng.randint(1, 30))) for _ in range(5)
        ]
        max_scores = rng.choices([1, 2, 3, 20], k=5)
        posting_lists = [
            make_postings(doc_ids, [rng.randint(1, max_score) for _ in doc_ids])
            for doc_ids, max_score in zip(
                sorted(doc_id_lists, key=len), max_scores, strict=True
            )
        ]
        k, min_score = rng.randint(1, 8), rng.choice([1, 1, 6, 25])
        totals = sum(
            np.bincount(postings.documents, postings.gains, 30)
            for postings in posting_lists
        )
        expected = [
            doc_id
            for doc_id in np.argsort(-totals, kind="stable")[:k]
            if totals[doc_id] >= min_score
        ]
        top_k = top_k_documents(posting_lists, 30, k, min_score)
        assert (list(top_k.documents), list(top_k.scores)) == (
            expected,
            list(totals[expected]),
        )


def test_common_term_contributes_to_scores_without_creating_accumulators():
    rare = make_postings([7, 8, 9], [100, 100, 100])
    common = make_postings([*range(1000)], [1, 2] * 500)
    top_k = top_k_documents([rare, common], 1000, 2)
    assert (list(top_k.documents), list(top_k.scores), top_k.accumulators) == (
        [7, 9],
        [102, 102],
        3,
    )


@pytest.mark.parametrize(
    ("segment_bytes", "block_bytes", "k", "scoring"),
    [(10**8, 10**8, 50, BM25Params()), (2000, 12_000, 4, BM25Params(12, 75))],
)
def test_ranking_matches_reference_across_segment_and_block_sizes(
    documents, cluttered, segment_bytes, block_bytes, k, scoring
):
    rng = random.Random(2)
    duplicate_text = random_text(rng, 30)
    texts = [random_text(rng, rng.randint(1, 80)) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        *[duplicate_text] * 70,
        "snake_case x-ray",
        "pad " * 300_000 + "Needle",
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, texts[3]), (None, None)]
    rng.shuffle(rows)
    query_texts = [
        *EDGE_CASE_TEXTS,
        duplicate_text,
        texts[3],
        "NEEDLE",
        "the the",
        "CASE",
        "É",
        random_text(rng, 2000),
    ]
    queries = [
        *enumerate(query_texts),
        (10, duplicate_text),
        (10, "one"),
        (None, "two"),
    ]
    index = SearchIndex.build(documents(rows), segment_bytes=segment_bytes)
    results_df = index.search(
        cluttered(QUERY_SCHEMA, queries), k, scoring=scoring, block_bytes=block_bytes
    )
    assert to_multiset(results_df) == to_multiset(
        reference_search(rows, queries, k, scoring)
    )


def test_saved_index_can_be_reloaded_but_not_overwritten(spark, table, tmp_path):
    pages_df = table(
        "url string, body string", ("b", "red fox"), ("a", "red hen"), ("c", "owl")
    )
    with pytest.raises(InputError):
        SearchIndex(spark, tmp_path / "index")
    SearchIndex.build(pages_df, tmp_path / "index", key="url", text="body")
    with pytest.raises(OutputError):
        SearchIndex.build(pages_df, tmp_path / "index", key="url", text="body")
    index = SearchIndex(spark, tmp_path / "index")
    results_df = index.search(table(QUERY_SCHEMA, (1, "Red"))).select(
        "rank", "document"
    )
    assert dict(results_df.collect()) == {1: "a", 2: "b"}
    assert index.search(table(QUERY_SCHEMA)).collect() == []
    with pytest.raises(ConfigurationError):
        index.search(table(QUERY_SCHEMA), 0)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ... ")]])
def test_returns_no_results_for_corpus_without_terms(documents, table, rows):
    assert (
        SearchIndex.build(documents(rows))
        .search(table(QUERY_SCHEMA, (1, "a")))
        .collect()
        == []
    )


def test_job_matches_sql_and_shuffles_only_candidates(spark, small_extract):
    with recording(spark) as execution:
        matches_df = benchmark_matches(spark, small_extract)
    assert_matches_sql(matches_df, small_extract, BENCHMARK_MATCHES_SQL)
    execution.assert_scalable(may_broadcast=False)
    assert execution.shuffled_rows < 3 * matches_df.count()
