"""Tests for embedding deduplication against a brute-force pairwise reference."""

import numpy as np
import pytest

from rowgraft.llm import embedding_dedup
from rowgraft.llm.embedding_dedup import find_embedding_components
from rowgraft.llm.queries import near_duplicate_vector_groups
from tests.comparing import to_multiset
from tests.llm.corpora import index_by_key, reference_components, load_sample_rows

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_dedup(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = np.triu(
        (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels), 1
    )
    components = reference_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (key, degree, min_key, key == min_key)
        for key, (degree, min_key) in components.items()
    ]


def rotate_vectors(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * unit_vectors + (1 - cosine**2) ** 0.5 * orthogonal


@pytest.fixture
def search(cluttered):
    def run_search(vectors: np.ndarray, labels: np.ndarray, **options):
        rows = zip(range(len(labels)), vectors.tolist(), labels.tolist(), strict=True)
        return find_embedding_components(
            cluttered(SCHEMA, rows), within="label", **options
        )

    return run_search


@pytest.mark.parametrize("sample", [8192, 200], ids=["in one pass", "in several"])
def test_deep_trees_find_pairs_just_above_threshold_and_none_below(search, sample):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(900, 48)) + 0.5
    near = rotate_vectors(base[:700], 0.9301, rng)
    far = rotate_vectors(base[700:], 0.9299, rng)
    vectors = np.vstack([base, near, far])
    labels = np.zeros(1800, int)
    actual = index_by_key(search(vectors, labels, leaf_size=16, max_sample=sample))
    expected = brute_force_dedup(vectors, labels)
    assert all(actual[key]["n_links"] <= degree for key, degree, *_ in expected)
    assert sum(degree for _, degree, *_ in expected) == 1400
    assert sum(row["n_links"] for row in actual.values()) >= 0.99 * 1400


@pytest.mark.usefixtures("no_broadcast")
def test_skewed_cluster_is_split_and_counted_exactly(search):
    rng = np.random.default_rng(2)
    cluster = rng.normal(size=24) + rng.normal(size=(150, 24)) / 20
    chain = [rng.normal(size=(1, 24))]
    for _ in range(9):
        chain.append(rotate_vectors(chain[-1], 0.95, rng))
    vectors = np.vstack([cluster, cluster[:20], rng.normal(size=(270, 24)), *chain])
    labels = (np.arange(450) % 7 == 0) & (np.arange(450) < 400)
    result_df = search(vectors, labels.astype(int), leaf_size=16)
    assert to_multiset(result_df) == to_multiset(brute_force_dedup(vectors, labels))


def test_leaf_size_is_bounded_when_labels_are_topic_clusters(search, monkeypatch):
    rng = np.random.default_rng(3)
    labels = np.arange(6000) % 3
    leaf_sizes = []
    vectors = rotate_vectors(rng.normal(size=(3, 64))[labels], 0.7**0.5, rng)
    vectors[-300:] = rotate_vectors(vectors[:300], 0.94, rng)
    original_in_tiles = embedding_dedup._in_tiles

    def record_leaf_sizes(df, part_size):
        leaves_df = (
            df.selectExpr("`group`", "explode(leaves)").groupBy("group", "col").count()
        )
        leaf_sizes.extend(row["count"] for row in leaves_df.collect())
        return original_in_tiles(df, part_size)

    monkeypatch.setattr(embedding_dedup, "_in_tiles", record_leaf_sizes)
    total_degree = (
        search(vectors, labels, leaf_size=64).agg({"n_links": "sum"}).first()[0]
    )
    assert max(leaf_sizes) <= 2 * 64
    assert (
        0.95 * 600
        <= total_degree
        <= sum(degree for _, degree, *_ in brute_force_dedup(vectors, labels))
        == 600
    )


def test_invalid_vectors_have_no_matches(cluttered):
    nan, infinity = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [infinity, 1.0],
    ] * 2
    rows = [
        (key, vector, 1)
        for key, vector in enumerate([*invalid_vectors, [1.0, 1.0, 0.0]])
    ]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0], 2)]
    duplicates = [
        (30, [1e300, 1e300], 1),
        (31, [1e-300, 1e-300], 1),
        *[(32, [1.0, 1.0], 1)] * 2,
    ]
    df = cluttered(SCHEMA, [*rows, *duplicates, (None, [1.0, 1.0], 1)])
    assert to_multiset(find_embedding_components(df, within="label")) == to_multiset(
        [(key, 0, key, True) for key, *_ in [*rows, (None,)]]
        + [(key, 3, 30, key == 30) for key, *_ in duplicates]
    )


def test_empty_input_returns_no_rows(cluttered):
    assert find_embedding_components(cluttered(SCHEMA, [])).collect() == []


def test_job_matches_brute_force_on_sample(spark, small_extract):
    rows = sorted(
        load_sample_rows(small_extract, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors, labels = (
        np.array([row[name] for row in rows]) for name in ("embedding", "label")
    )
    assert to_multiset(
        near_duplicate_vector_groups(spark, small_extract)
    ) == to_multiset(brute_force_dedup(vectors, labels))
