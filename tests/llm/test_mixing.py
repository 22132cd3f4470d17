"""Test source mixing: target allocation, document sampling and shard assignment."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, cycle

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowgraft.errors import ConfigurationError
from rowgraft.llm.mixing import MAX_URNS, mix_sources
from rowgraft.llm.queries import mixture_report
from rowgraft.llm.source_plans import compute_capped_targets
from rowgraft.llm.splitting_tree import SplittingTree, sample_hypergeometric
from tests.comparing import to_multiset, session_settings
from tests.llm.corpora import index_by_key, load_sample_rows, split_words

SCHEMA = "doc_id long, source string, words long"


def reference_allocation(
    sizes: dict, weights: dict, total: float, max_epochs: int
) -> dict:
    """Allocate the total by weight, redistributing the excess until no source exceeds its cap."""
    capped = {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        scale = (total - sum(capped.values())) / max(sum(uncapped.values()), 1)
        over_cap = [
            name
            for name in uncapped
            if scale * uncapped[name] > max_epochs * sizes[name]
        ]
        if not over_cap:
            return capped | {name: scale * weight for name, weight in uncapped.items()}
        capped |= {name: max_epochs * sizes[name] for name in over_cap}


def count_blocks_per_shard(tree: SplittingTree) -> np.ndarray:
    """Return block counts with one row per source and one column per shard."""
    return np.array(
        [
            np.bincount(
                tree.shards_of(np.full(quota, source), np.arange(quota)),
                None,
                tree.shards,
            )
            for source, quota in enumerate(tree.quotas)
        ]
    )


def test_capped_targets_match_iterative_allocation():
    rng = random.Random(1)
    for _ in range(200):
        sizes = {name: rng.choice([0, 1, 10, 500]) for name in "abcde"}
        weights = {name: rng.randint(1, 5) for name in sizes}
        total = Fraction(rng.randint(0, 5), 2) * sum(sizes.values())
        assert compute_capped_targets(sizes, weights, total, 2) == reference_allocation(
            sizes, weights, total, 2
        )
    with pytest.raises(ConfigurationError):
        compute_capped_targets({"a": 1}, {"a": -1}, Fraction(1), 1)


def test_shards_are_balanced_and_quotas_are_exact():
    counts = count_blocks_per_shard(
        SplittingTree.of([1000, 0, 1, 360, 77], shards=13, seed=2)
    )
    assert counts.sum(axis=1).tolist() == [1000, 0, 1, 360, 77]
    assert set(counts.sum(axis=0)) == {110, 111}


def test_hypergeometric_sample_frequencies_match_exact_distribution():
    subsets = [*combinations([0, 0, 0, 2, 2, 3], 2)]
    expected = Counter(tuple(np.bincount(subset, minlength=4)) for subset in subsets)
    rng = np.random.default_rng(1)
    observed = Counter(
        tuple(sample_hypergeometric(np.array([3, 0, 2, 1]), 2, rng))
        for _ in range(15_000)
    )
    assert {
        outcome: count / 1000 for outcome, count in observed.items()
    } == pytest.approx(expected, rel=0.1)


def test_shard_assignment_scales_to_billions_of_blocks_without_coarsening():
    tree = SplittingTree.of([30_000_000_000, 7], shards=1_000_000, seed=1)
    shards = tree.shards_of(np.zeros(10, int), np.arange(10) * 2_999_999_999)
    assert len(set(shards)) == 10 and 0 <= shards.min() < shards.max() < 1_000_000
    assert (
        sample_hypergeometric(tree.quotas, 10**10, np.random.default_rng(1)).sum()
        == 10**10
    )


def test_shard_block_counts_have_hypergeometric_mean_and_variance():
    counts = [
        count_blocks_per_shard(SplittingTree.of([60, 140], shards=4, seed=seed))[0, 2]
        for seed in range(600)
    ]
    assert np.mean(counts) == pytest.approx(50 * 0.3, rel=0.03)
    assert np.var(counts) == pytest.approx(50 * 0.3 * 0.7 * 150 / 199, rel=0.15)


def test_mixture_meets_targets_and_is_independent_of_partitioning(spark, cluttered):
    rng = random.Random(3)
    sources = ["hot"] * 6 + ["small", None, None, "unwanted"]
    rows = [(key, rng.choice(sources), rng.randint(1, 40)) for key in range(3000)]
    rows += [(5000, "hot", None), (5001, "hot", 0), (5002, "empty", -4)]
    weights = {"hot": 1, "small": 2, None: 1.5, "empty": 1}
    sizes = Counter()
    for _, source, size in rows:
        sizes[source] += max(size or 0, 0)
    targets = reference_allocation(sizes, weights, 0.7 * sizes.total(), 2)

    def run_mix(df) -> Counter:
        options = {"total": 0.7, "max_epochs": 2, "block_size": 50, "shard_size": 5000}
        mixture = mix_sources(df, F.col("words"), weights, **options)
        return to_multiset(
            mixture.rows.select(
                "doc_id", "source", "words", "shard", "position", "size"
            )
        )

    sampled_rows = run_mix(cluttered(SCHEMA, rows))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert run_mix(cluttered(SCHEMA, rows[::-1]).repartition(5)) == sampled_rows

    sampled_words = Counter()
    sample_counts = Counter()
    shards = defaultdict(list)
    for key, source, size, shard, position, extra in sampled_rows.elements():
        assert extra == "extra"
        sampled_words[source] += size
        sample_counts[key] += 1
        shards[shard].append((position, source, size))
    assert all(abs(sampled_words[name] - targets.get(name, 0)) <= 20 for name in sizes)
    counts_by_source = {
        name: {sample_counts[key] for key, source, _ in rows if source == name}
        for name in sizes
    }
    assert counts_by_source == {
        "hot": {0, 1},
        "small": {2},
        None: {1, 2},
        "unwanted": {0},
        "empty": {0},
    }
    for shard_rows in shards.values():
        positions, names, lengths = zip(*sorted(shard_rows), strict=True)
        assert positions == tuple(range(len(shard_rows))) and len(set(names[:40])) == 3
        assert sum(lengths) == pytest.approx(
            sampled_words.total() / len(shards), rel=0.1
        )


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(("total", "by_name"), [(1.5, False), (0.3, True), (3, False)])
def test_grouping_sources_into_urns_preserves_sampled_documents(
    cluttered, total, by_name
):
    rng = random.Random(4)
    names = [
        None,
        "",
        "Z",
        "\uffee",
        "\U0001f600",
        *(f"site {number}" for number in range(40)),
    ]
    rows = [
        (key, rng.choice(names) if key % 3 else "hot", key % 31) for key in range(3000)
    ]
    weights = dict(zip(names, cycle([0.5, 0, 3]))) if by_name else F.col("number") % 7

    def run_mix(max_urns: int) -> tuple[dict, list]:
        options = {
            "max_epochs": 2,
            "block_size": 20,
            "shard_size": 4000,
            "most_urns": max_urns,
        }
        df = cluttered(SCHEMA, rows)
        mixture = mix_sources(df, F.col("words"), weights, total=total, **options)
        sampled_rows = mixture.rows.select(
            "doc_id", "epoch", "words", "shard"
        ).collect()
        return {row[:2]: row.target for row in mixture.sources.collect()}, sampled_rows

    (expected_targets, expected_rows), (actual_targets, actual_rows) = run_mix(
        MAX_URNS
    ), run_mix(4)
    assert actual_targets == pytest.approx(expected_targets, rel=1e-14)
    assert to_multiset([row[:2] for row in actual_rows]) == to_multiset(
        [row[:2] for row in expected_rows]
    )
    shard_sizes = np.bincount(
        [row.shard for row in actual_rows], [row.words for row in actual_rows]
    )
    assert len(shard_sizes) == len({row.shard for row in expected_rows})
    assert shard_sizes == pytest.approx(shard_sizes.mean(), rel=0.15)


def test_job_handles_source_count_above_broadcast_limit(spark, tmp_path):
    num_docs = 2 * MAX_URNS
    columns = (
        "id AS doc_id",
        "if(id % 3 = 0, NULL, string(id)) AS source",
        "'one two' AS text",
    )
    spark.range(num_docs).selectExpr(*columns).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report = mixture_report(spark, str(tmp_path)).toArrow().to_pydict()
    sizes = dict.fromkeys(sorted(str(key) for key in range(num_docs) if key % 3), 2)
    sizes[None] = 2 * (num_docs - len(sizes))
    targets = reference_allocation(
        sizes, dict(zip(sizes, cycle([5, 2, 1]))), 1.5 * 2 * num_docs, 2
    )
    assert sorted(report["doc_id"]) == list(range(num_docs))
    np.testing.assert_allclose(
        report["target"], [targets[name] for name in report["source"]]
    )
    sampled_words = Counter()
    for name, words in zip(report["source"], report["taken"], strict=True):
        sampled_words[name] += words
    assert all(
        abs(sampled_words[name] - target) <= 1 for name, target in targets.items()
    )


def test_handles_duplicate_rows_null_keys_large_document_and_empty_input(cluttered):
    rows = [(1, "a", 5), (1, "a", 5), (None, "a", 5), (2, "a", 10**13)]
    for input_rows in (rows, []):
        df = cluttered(SCHEMA, input_rows)
        sampled_rows = mix_sources(
            df, F.col("words"), {"a": 1}, total=2, max_epochs=2
        ).rows.collect()
        assert to_multiset([row[:3] for row in sampled_rows]) == to_multiset(
            input_rows * 2
        )


def test_job_reports_duplicate_and_null_id_rows_individually(spark, table, tmp_path):
    rows = [
        *[(1, "a", "one two three")] * 3,
        *[(None, "a", "one two three")] * 3,
        (2, None, None),
    ]
    documents_df = table("doc_id long, source string, text string", *rows)
    documents_df.write.parquet(str(tmp_path / "documents.parquet"))
    report = mixture_report(spark, str(tmp_path)).collect()
    assert Counter(row.doc_id for row in report) == Counter(key for key, *_ in rows)
    assert sorted(row.taken for row in report) == [0, 3, 3, 3, 6, 6, 6]


def test_job_reports_standard_mixture(spark, small_extract):
    rows = load_sample_rows(small_extract, "documents")
    report = index_by_key(mixture_report(spark, small_extract))
    rows_by_source = defaultdict(list)
    for row in rows:
        assert report[row["doc_id"]]["size"] == len(split_words(row["text"]))
        rows_by_source[row["source"]].append(report[row["doc_id"]])
    sizes = {
        name: sum(row["size"] for row in rows_by_source[name])
        for name in sorted(rows_by_source)
    }
    targets = reference_allocation(
        sizes, dict(zip(sizes, cycle([5, 2, 1]))), 1.5 * sum(sizes.values()), 2
    )
    for name, source_rows in rows_by_source.items():
        assert {row["source_size"] for row in source_rows} == {sizes[name]}
        assert all(row["target"] == pytest.approx(targets[name]) for row in source_rows)
        assert all(row["taken"] <= 2 * row["size"] for row in source_rows)
        target_error = abs(sum(row["taken"] for row in source_rows) - targets[name])
        assert target_error <= max(row["size"] for row in source_rows) / 2
