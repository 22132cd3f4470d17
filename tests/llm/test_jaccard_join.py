"""Test the Jaccard join against a brute-force all-pairs comparison, using synthetic texts."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from rowgraft.errors import ConfigurationError
from rowgraft.llm import jaccard_join
from rowgraft.llm.jaccard_join import drop_near_duplicates, find_jaccard_components
from rowgraft.llm.prefix_tree import PrefixTree
from rowgraft.llm.queries import near_duplicate_groups
from rowgraft.llm.queries_sql import NEAR_DUPLICATE_GROUPS_SQL
from rowgraft.llm.relays import FAN_OUT, ShuffleRoute
from tests.comparing import assert_matches_sql, to_multiset
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    reference_components,
    folded_words,
    random_text,
)


def brute_force_jaccard_join(
    texts: list, threshold_percent: int = 75, shingle_size: int = 5
) -> list[tuple]:
    shingle_sets = [
        {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size, 0) + 1)
        }
        - {()}
        for words in map(folded_words, texts)
    ]
    pairs = (
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    )
    components = reference_components(range(len(texts)), pairs)
    return [
        (key, len(shingle_sets[key]), component_id, n_links)
        for key, (n_links, component_id) in components.items()
    ]


def make_near_duplicate_texts(seed: int) -> list[str]:
    """Return shuffled texts, including near-duplicate clusters and texts with a shared passage."""
    rng, texts = random.Random(seed), []
    passage = random_text(rng, 70)
    for cluster_size in (90, 30, 12, 5, 3, 2, 2, 1, 1):
        cluster = [random_text(rng, rng.randint(30, 120)).split()]
        while len(cluster) < cluster_size:
            words = rng.choice(cluster).copy()
            for _ in range(rng.randint(0, 2)):
                position = rng.randrange(len(words))
                words[position : position + rng.randint(0, 2)] = random_text(
                    rng, 1
                ).split()
            cluster.append(words)
        texts += map(" ".join, cluster)
    texts += [f"{passage} {random_text(rng, rng.randint(0, 25))}" for _ in range(60)]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 60))) for _ in range(60)]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(3, 4), Fraction(1)])
def test_prefix_tree_search_matches_brute_force(threshold):
    rng = random.Random(1)
    weight_by_element = {element: rng.randint(1, 5) for element in range(9)}
    sets = [sorted(rng.sample(range(9), rng.randint(1, 8))) for _ in range(200)]
    weights = [
        [weight_by_element[element] for element in elements] for elements in sets
    ]
    sizes = [sum(set_weights) + rng.choice([0, 0, 3]) for set_weights in weights]
    batch = pa.record_batch([sizes, sets, weights], ["size", "elements", "weights"])

    def is_similar(left: int, right: int) -> bool:
        overlap = sum(
            weight_by_element[element] for element in set(sets[left]) & set(sets[right])
        )
        return overlap >= threshold * (sizes[left] + sizes[right] - overlap)

    chunks = PrefixTree(batch[:120]).search(batch, threshold)
    actual = [pair for chunk in chunks for pair in zip(*chunk, strict=True)]
    assert sorted(actual) == [
        (a, b) for a in range(200) for b in range(120) if is_similar(a, b)
    ]


def test_links_and_components_match_brute_force(documents):
    long_text = random_text(random.Random(2), 100_000)
    boundary_texts = ["p q r s t u v", "P q r s t u v w", "p q r s t u v w x y"]
    texts = [
        *make_near_duplicate_texts(1),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        long_text,
        long_text[9000:],
    ]
    assert to_multiset(
        find_jaccard_components(documents(enumerate(texts)))
    ) == to_multiset(brute_force_jaccard_join(texts))


@pytest.mark.usefixtures("no_broadcast")
def test_batching_and_block_splitting_do_not_drop_or_duplicate_links(documents):
    texts = make_near_duplicate_texts(2)
    options = {"block_sets": 8, "batch_bytes": 4000, "fan_out": 4}
    components_df = find_jaccard_components(
        documents(enumerate(texts)), 0.6, 3, **options
    )
    assert to_multiset(components_df) == to_multiset(
        brute_force_jaccard_join(texts, 60, 3)
    )


def test_tile_size_is_bounded_for_templated_texts(documents, monkeypatch):
    rng, max_tile_sizes = random.Random(4), []
    passages = [random_text(rng, 25) for _ in range(14)]
    texts = [" ".join(rng.sample(passages, 4)) for _ in range(900)]
    original_map_groups = jaccard_join.map_groups

    def map_groups_spy(df, *args, **kwargs):
        max_tile_sizes.append(
            df.groupBy("tile").count().agg({"count": "max"}).first()[0]
        )
        return original_map_groups(df, *args, **kwargs)

    monkeypatch.setattr(jaccard_join, "map_groups", map_groups_spy)
    components_df = find_jaccard_components(documents(enumerate(texts)), block_sets=32)
    assert to_multiset(components_df) == to_multiset(brute_force_jaccard_join(texts))
    assert max_tile_sizes[0] < 3.5 * 32


def test_shuffle_payloads_stay_batched_with_high_shard_count():
    route = ShuffleRoute(
        800_000, {"grams": np.uint64}, lambda arrays, _: arrays[0] % 800_000
    )
    grams = np.random.default_rng(1).integers(0, 2**63, 1_000_000, np.uint64)
    addresses, _, _, packed, _ = route.parcels(7, [grams], 7)
    assert route.relays == 1 and len(addresses) <= FAN_OUT
    assert min(map(len, packed.to_pylist())) > 800 * grams.itemsize


def test_counts_large_near_duplicate_cluster_without_materializing_pairs(spark):
    template = random_text(random.Random(3), 60)
    duplicates_df = spark.range(20_000).selectExpr(
        "id AS doc_id", f"concat('{template} ', id) AS text"
    )
    summary_df = (
        find_jaccard_components(duplicates_df)
        .groupBy("component_id", "n_links")
        .count()
    )
    assert to_multiset(summary_df) == to_multiset([(0, 19_999, 20_000)])


def test_handles_null_and_duplicate_keys(documents):
    df = documents(
        [(None, "a b"), (5, "a b"), (5, "a b"), (7, "A  b"), (8, None), (8, None)]
    )
    assert to_multiset(find_jaccard_components(df)) == to_multiset(
        [
            (None, 1, None, 0),
            (5, 1, 5, 2),
            (5, 1, 5, 2),
            (7, 1, 5, 2),
            (8, 0, 8, 0),
            (8, 0, 8, 0),
        ]
    )
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        [(None, "a b"), (5, "a b"), (8, None)]
    )


@pytest.mark.parametrize("texts", [[], [None, " "], ["nothing in common", "at all"]])
def test_handles_corpora_without_candidate_pairs(documents, texts):
    assert to_multiset(
        find_jaccard_components(documents(enumerate(texts)))
    ) == to_multiset(brute_force_jaccard_join(texts))


def test_rejects_zero_threshold(documents):
    with pytest.raises(ConfigurationError):
        find_jaccard_components(documents([]), threshold=0)


def test_job_matches_sql(spark, small_extract):
    assert_matches_sql(
        near_duplicate_groups(spark, small_extract),
        small_extract,
        NEAR_DUPLICATE_GROUPS_SQL,
    )
