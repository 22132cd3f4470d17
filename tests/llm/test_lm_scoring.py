"""Test language-model scoring against reference counts, numerical gradients and held-out text."""

import random
import zlib
from collections import Counter
from dataclasses import replace
from math import isfinite, log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowgraft.llm.arrays import offsets_from_lengths, to_token_id_array
from rowgraft.llm.attention import (
    BASE_E,
    BASE_TWO,
    Architecture,
    AttentionNetwork,
    ContextWindows,
)
from rowgraft.llm.lm_scoring import LanguageModel, score_documents, train_model
from rowgraft.llm.queries import document_likelihoods
from rowgraft.llm.subwords import Vocabulary, encode_corpus
from rowgraft.llm.word_model import compute_word_scores
from rowgraft.llm.word_table import WordTable
from tests.comparing import session_settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_key,
    folded_words,
    random_text,
    load_sample_rows,
)

TINY_ARCHITECTURE = Architecture(
    embedded=4, classes=5, width=3, hidden=4, context=6, overlap=2
)
BASE_COLUMNS = ("n_tokens", "n_known", "train_tokens", "base_score")


def reference_add_one_scores(train_texts: list, texts: list) -> list[tuple]:
    counts = Counter(
        token for text in train_texts for token in [*folded_words(text), None]
    )
    denominator = counts.total() + len(counts) + 1
    freqs_per_text = (
        [counts[token] for token in [*folded_words(text), None]] for text in texts
    )
    return [
        (
            len(freqs),
            sum(map(bool, freqs)),
            counts.total(),
            sum(log10((c + 1) / denominator) for c in freqs),
        )
        for freqs in freqs_per_text
    ]


@pytest.fixture(params=[BASE_TWO, BASE_E], ids=["base two", "base e"])
def network(request: pytest.FixtureRequest) -> AttentionNetwork:
    class_priors = np.array([0.1, 0.2, 0.3, 0.15, 0.25])
    num_parameters = len(
        AttentionNetwork.untrained(TINY_ARCHITECTURE, class_priors, 0).parameters
    )
    model = AttentionNetwork(
        TINY_ARCHITECTURE,
        class_priors,
        np.random.default_rng(1).normal(0, 0.7, num_parameters),
    )
    model.kernels = request.param
    return model


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(2)
    inputs = rng.integers(0, 9, (3, 6))
    targets = rng.integers(0, 5, (3, 6))
    score_mask = rng.random((3, 6)) < 0.7
    initial_parameters = network.parameters.copy()
    gradient = network.gradient(inputs, targets, score_mask)

    def loss(delta: np.ndarray) -> float:
        network.parameters[:] = initial_parameters + delta
        return -np.log(network.lifts(inputs, targets))[score_mask].mean()

    numerical = [
        (loss(step) - loss(-step)) / 2e-6
        for step in 1e-6 * np.eye(len(initial_parameters))
    ]
    assert gradient == pytest.approx(numerical, abs=1e-6)


def test_batched_network_matches_reference_softmax_loop(network):
    inputs = np.array([3, 0, 8, 8, 1, 5])
    targets = np.array([4, 0, 2, 1, 3, 3])
    weights, expected = network._weights, []
    for position, target in enumerate(targets):
        context = weights["embedding"][inputs[: position + 1]]
        query = context[-1] @ weights["query"]
        scores = [
            query @ (embedding @ weights["key"]) / TINY_ARCHITECTURE.width
            for embedding in context
        ]
        attention = np.exp(scores + weights["distance"][position::-1])
        attended = attention / attention.sum() @ (context @ weights["value"])
        factors = np.exp(
            np.tanh(attended + context[-1] @ weights["residual"]) @ weights["output"]
        )
        expected.append(factors[target] / (factors @ network._shares))
    assert network.lifts(inputs[None], targets[None])[0] == pytest.approx(expected)


def test_training_is_independent_of_partitioning(spark, documents):
    texts = [random_text(random.Random(seed), 150) for seed in range(200)]

    def train_parameters(num_partitions: int) -> np.ndarray:
        settings = {
            "spark.sql.shuffle.partitions": str(num_partitions),
            "spark.sql.execution.arrow.maxRecordsPerBatch": str(64 // num_partitions),
        }
        with session_settings(spark, settings):
            df = documents(enumerate(texts)).repartition(num_partitions)
            return train_model(
                encode_corpus(df, F.lit(False)), shard_tokens=4000
            ).parameters

    expected = train_parameters(1)
    assert all(
        np.array_equal(train_parameters(num_partitions), expected)
        for num_partitions in (4, 16)
    )


def test_attention_is_causal(network):
    inputs = np.array([[0, 1, 2, 3, 4, 5], [0, 1, 2, 8, 4, 5]])
    original, perturbed = network.lifts(inputs, np.ones_like(inputs))
    assert (
        np.isclose(original, perturbed, rtol=1e-12).tolist() == [True] * 3 + [False] * 3
    )


@pytest.mark.parametrize("overlap", [0, 2, 5])
def test_windows_score_each_position_once_within_document_boundaries(overlap):
    offsets = offsets_from_lengths([1, 5, 6, 7, 10, 11, 40, 1])
    windows = ContextWindows.over(offsets, 6, overlap)
    ((positions, score_mask),) = windows.batches(np.arange(len(windows.text)), 1000)
    assert positions[score_mask].tolist() == list(range(offsets[-1]))
    assert (
        np.searchsorted(offsets, positions, side="right") - 1 == windows.text[:, None]
    ).all()
    assert not score_mask[~np.isin(windows.start, offsets), :overlap].any()


def test_text_score_sums_log_probabilities_from_normalized_subword_distributions():
    vocabulary = Vocabulary(np.arange(9) % 2 == 0)
    rng = np.random.default_rng(3)
    model = LanguageModel.from_counts(
        vocabulary, np.arange(10) ** 2, TINY_ARCHITECTURE, 0
    )
    model = replace(model, parameters=rng.normal(size=len(model.parameters)))
    texts = [[], rng.integers(0, 9, 17).tolist(), [4]]

    def probability(ids: list[int], position: int) -> float:
        start = max((position - 2) // 4 * 4, 0)
        inputs = np.resize(model.embeddings[[9, *ids][start : position + 1]], 6)
        lifts = model.network().lifts(
            np.tile(inputs, (10, 1)), np.tile(model.classes, (6, 1)).T
        )
        distribution = lifts[:, position - start] * model.shares
        assert distribution.sum() == pytest.approx(1)
        return distribution[[*ids, 9][position]]

    expected = [
        sum(log10(probability(ids, position)) for position in range(len(ids) + 1))
        for ids in texts
    ]
    assert model.score_texts(vocabulary.pack(to_token_id_array(texts)))[
        0
    ] == pytest.approx(expected)


def test_model_learns_word_order_that_unigram_baseline_ignores(documents):
    rng = random.Random(4)
    pairs = [("red", "sun"), ("blue", "sea"), ("green", "tree"), ("black", "night")]

    # The filler word prevents a bigram model from predicting the noun from the colour.
    def make_phrases(count: int) -> list[str]:
        return [word for a, b in rng.choices(pairs, k=count) for word in (a, "like", b)]

    ordered = make_phrases(60)
    shuffled = ordered.copy()
    shuffled[2::3] = rng.sample(ordered[2::3], 60)
    texts = [ordered, shuffled, *(make_phrases(600) for _ in range(400))]
    df = documents(enumerate(map(" ".join, texts)))
    scores = index_by_key(score_documents(df, F.col("doc_id") < 2))
    assert scores[0]["base_score"] == pytest.approx(scores[1]["base_score"])
    assert scores[0]["score"] > scores[1]["score"] + 20
    assert scores[0]["score"] > scores[0]["base_score"] / 2


def test_scores_all_edge_case_rows(documents):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, random_text(random.Random(5), 60_000)]),
        (4, "two"),
        (4, "two"),
    ]
    rows.append((None, "one two three"))
    scored = (
        score_documents(documents(rows), F.col("doc_id") % 3 == 0).toArrow().to_pylist()
    )
    train_texts = [text for key, text in rows if key is None or key % 3]
    expected = reference_add_one_scores(train_texts, [text for _, text in rows])
    actual = sorted(tuple(row[name] for name in BASE_COLUMNS) for row in scored)
    np.testing.assert_allclose(actual, sorted(expected), rtol=1e-10)
    assert Counter(row["doc_id"] for row in scored) == Counter(key for key, _ in rows)
    assert all(isfinite(row["score"]) and row["score"] < 0 for row in scored)


def test_scores_match_reference_with_joined_and_broadcast_words(documents):
    texts = [random_text(random.Random(seed), 80) for seed in range(30)]
    corpus = encode_corpus(documents(enumerate(texts)), F.col("doc_id") >= 25)
    scores_df = compute_word_scores(corpus, most_common=50).orderBy("id")
    actual = scores_df.select(*BASE_COLUMNS).collect()
    np.testing.assert_allclose(
        actual, reference_add_one_scores(texts[:25], texts), rtol=1e-10
    )


@pytest.mark.parametrize("size", [0, 1, 3000])
def test_word_table_lookup_matches_dict(size):
    rng = random.Random(6)
    vocabulary = Vocabulary(np.zeros(65_535, bool))
    ids = [0, 255, 65_280, 65_534]
    words = [tuple(rng.choices(ids, k=rng.randint(1, 8))) for _ in range(6000)]
    value_by_word = {word: index + 1.0 for index, word in enumerate(words[:size])}
    table = WordTable(
        vocabulary.pack(to_token_id_array([*value_by_word])),
        np.array([*value_by_word.values()]),
    )
    for query_words in ([], [*words, *((*word, 0) for word in words)]):
        actual = table.values_of(vocabulary.pack(to_token_id_array(query_words)))
        assert actual.tolist() == [value_by_word.get(word, 0) for word in query_words]


def test_handles_empty_training_set_and_empty_input(documents):
    (row,) = score_documents(documents([(1, "a b")]), F.lit(True)).collect()
    assert [row[name] for name in BASE_COLUMNS] == [3, 0, 0, 0]
    assert row.score == pytest.approx(-3 * log10(50_257), rel=1e-4)
    assert score_documents(documents([]), F.lit(False)).collect() == []


def test_job_holds_out_one_fold_and_scores_it_comparably(spark, tiny_extract):
    rows = load_sample_rows(tiny_extract, "documents")
    is_held_out = [zlib.crc32(str(row["doc_id"]).encode()) % 7 == 2 for row in rows]
    train_texts = [
        row["text"]
        for row, held_out in zip(rows, is_held_out, strict=True)
        if not held_out
    ]
    result = index_by_key(document_likelihoods(spark, tiny_extract))
    scored = [result[row["doc_id"]] for row in rows]
    assert [row["held_out"] for row in scored] == is_held_out
    np.testing.assert_allclose(
        [[row[name] for name in BASE_COLUMNS] for row in scored],
        reference_add_one_scores(train_texts, [row["text"] for row in rows]),
    )
    per_subword_scores = np.array([row["score"] / row["n_subwords"] for row in scored])
    assert np.median(per_subword_scores[is_held_out]) == pytest.approx(
        np.median(per_subword_scores), rel=0.1
    )
