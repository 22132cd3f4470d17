"""Tests for PCA whitening, checked against an in-memory NumPy implementation."""

import math

import numpy as np
import pytest

from rowgraft.errors import ConfigurationError, OutputError
from rowgraft.llm.block_matrices import BLOCKS_PER_TASK
from rowgraft.llm.queries import whitened_components
from rowgraft.llm.whitening import Whitening, apply_whitening, identity_error, whiten
from tests.llm.corpora import index_by_key, load_sample_rows
from tests.recording import recording

SCHEMA = "vec_id long, embedding array<double>"
INVALID_VECTORS = [
    None,
    [],
    [1.0, None, 2, 3],
    [math.nan] * 4,
    [0, 0, -math.inf, 0],
    [1e200] * 4,
    [1.0],
]


def make_correlated_vectors(count: int) -> np.ndarray:
    """Generate vectors whose large mean causes cancellation in the covariance unless centred first."""
    rng = np.random.default_rng(count)
    return rng.normal(size=(count, 4)) @ rng.normal(size=(4, 4)) + 1e7


def reference_whitening(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    u, singular_values, _ = np.linalg.svd(
        vectors - vectors.mean(axis=0), full_matrices=False
    )
    return u * math.sqrt(len(vectors)), singular_values**2 / (singular_values**2).sum()


def assert_allclose_up_to_sign(actual: np.ndarray, expected: np.ndarray) -> None:
    np.testing.assert_allclose(
        actual * np.sign((actual * expected).sum(axis=0)), expected, atol=1e-6
    )


@pytest.mark.parametrize("sizes", [{}, {"block_entries": 28, "blocks_per_panel": 5}])
def test_principal_components_match_reference_across_block_and_panel_sizes(
    cluttered, sizes
):
    vectors = make_correlated_vectors(120)
    vectors[1] = vectors[0]
    rows = [*enumerate(vectors.tolist()), *enumerate(INVALID_VECTORS, start=1000)]
    input_df = cluttered(SCHEMA, rows).selectExpr(
        "*", "0 AS member", "0 AS vector", "0 AS whitened"
    )
    whitened_df, whitening = whiten(input_df, components=3, **sizes)
    rows_by_id = index_by_key(whitened_df)
    expected, variance_ratios = reference_whitening(vectors)
    assert sorted(rows_by_id) == list(range(120))
    assert whitened_df.columns == [
        name for name in input_df.columns if name != "embedding"
    ]
    assert all(
        row["id"] == "extra" and row["vector"] == 0 for row in rows_by_id.values()
    )
    actual = np.array([rows_by_id[key]["whitened"] for key in range(120)])
    assert_allclose_up_to_sign(actual, expected[:, :3])
    np.testing.assert_allclose(whitening.explained, variance_ratios[:3], 1e-8)


def test_fitted_transform_applies_to_new_rows(table):
    vectors = make_correlated_vectors(40)
    whitened_df, whitening = whiten(table(SCHEMA, *enumerate(vectors.tolist())))
    assert identity_error(whitened_df) < 1e-9
    assert identity_error(
        table(SCHEMA, (1, [0.0]), (2, [6.0])), "embedding"
    ) == pytest.approx(8)
    new_df = table(SCHEMA, *[(None, vectors[3].tolist())] * 2, (5, [1.0]))
    expected = pytest.approx(index_by_key(whitened_df)[3]["whitened"])
    assert [tuple(row) for row in apply_whitening(new_df, whitening).collect()] == [
        (None, expected)
    ] * 2
    assert apply_whitening(table(SCHEMA, (5, [1.0])), whitening).collect() == []


@pytest.mark.parametrize("count", [0, 1, 30])
def test_save_and_load_round_trip_exactly(spark, table, tmp_path, count):
    fitted = whiten(
        table(SCHEMA, *enumerate(make_correlated_vectors(count).tolist())), components=3
    ).whitening
    fitted.save(spark, tmp_path / "whitening.json")
    loaded = Whitening.load(spark, tmp_path / "whitening.json")
    for actual, expected in zip(loaded, fitted, strict=True):
        np.testing.assert_array_equal(actual, expected, strict=True)
    with pytest.raises(OutputError):
        fitted.save(spark, tmp_path / "whitening.json")


def test_drops_zero_variance_components(table):
    collinear_df = table(SCHEMA, (1, [0.1, 0.2, 7.0]), (2, [0.3, 0.6, 7.0]))
    actual = dict(whiten(collinear_df).rows.collect())
    assert actual == {1: pytest.approx([-1]), 2: pytest.approx([1])}
    constant_df = table(SCHEMA, *[(1, [0.1, 0.7])] * 3)
    assert [tuple(row) for row in whiten(constant_df).rows.collect()] == [(1, [])] * 3
    with pytest.raises(ConfigurationError):
        whiten(constant_df, components=0)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, [math.nan])], [(1, [0.5, 1.0])]])
def test_whitened_components_is_empty_with_fewer_than_two_valid_vectors(
    spark, table, tmp_path, rows
):
    table(SCHEMA, *rows).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert whitened_components(spark, str(tmp_path)).collect() == []


def test_blocks_multiplied_per_task_are_bounded(spark):
    df = spark.range(2400, numPartitions=1).selectExpr(
        "array(sin(id), cos(id)) AS embedding"
    )
    with recording(spark) as execution_log:
        assert whiten(df, block_entries=12).rows.toArrow().num_rows == 2400
    assert execution_log.most_rows_in_a_task <= 2 * BLOCKS_PER_TASK


def test_whitened_components_matches_reference(spark, small_extract):
    sample = load_sample_rows(small_extract, "embeddings")
    quantized = (
        np.floor(1024 * np.array([row["embedding"] for row in sample])).astype(int)
        + 100_000
    )
    expected, variance_ratios = reference_whitening(quantized.astype(float))
    report = (
        whitened_components(spark, small_extract)
        .toPandas()
        .set_index(["vec_id", "component"])
    )
    assert len(report) == 8 * len(sample)
    report = report.loc[
        [(row["vec_id"], component) for row in sample for component in range(1, 9)]
    ]
    deviations = ((len(quantized) * quantized - quantized.sum(axis=0)) ** 2).sum(axis=1)
    assert report.deviation.tolist() == np.repeat(deviations, 8).tolist()
    assert set(report.n) == {len(sample)} and 0 <= report.identity_error.max() < 1e-9
    assert_allclose_up_to_sign(
        report.whitened.to_numpy().reshape(-1, 8), expected[:, :8]
    )
    np.testing.assert_allclose(
        report.explained, np.tile(variance_ratios[:8], len(sample)), 1e-9
    )
