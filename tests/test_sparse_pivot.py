"""Tests for the sparse pivot, which stores each area's counts in a map column."""

import random

import pytest
from pyspark.sql import functions as F

from rowgraft import Enrichment, Store, TableSource
from rowgraft.errors import InputError
from rowgraft.functions.labels import camel_label, period_label
from rowgraft.operators.pivot import get_total_column_years, pivot_by_year
from rowgraft.operators.sparse_pivot import get_sparse_count, sparse_pivot
from tests.comparing import to_multiset
from tests.recording import recording

INCIDENTS_SCHEMA = "area string, year string, category string, id string"
PIVOT_COLUMNS = {"category": "category", "period": "year", "counted": "id"}


def test_sparse_pivot_matches_wide_pivot(table):
    rng = random.Random(1)
    values = [
        "ABCDEFG",
        ["2017", "2018"],
        ["Bike theft", "BIKE THEFT", "Arson", None],
        ["x", None],
    ]
    incidents = table(
        INCIDENTS_SCHEMA, *(tuple(map(rng.choice, values)) for _ in range(60))
    )
    wide_df = pivot_by_year(incidents, "area")
    total_cols = [f"`{name}`" for name in get_total_column_years(wide_df)]
    count_cols = wide_df.columns[1 : -len(total_cols)]
    sparse_df = sparse_pivot(
        incidents,
        "area",
        **PIVOT_COLUMNS,
        label=lambda category, year: period_label(camel_label(category), year),
    )
    widened_df = sparse_df.select(
        "area",
        *(get_sparse_count(sparse_df.counts, name) for name in count_cols),
        "total",
    )
    assert to_multiset(widened_df) == to_multiset(
        wide_df.select("area", *count_cols, F.expr(" + ".join(total_cols)))
    )


def test_labels_are_verbatim_and_sorted_with_zero_counts_omitted(table):
    rows = [("A", "1", name, "x") for name in ("é", "b", "B", "b ", "b", "a-0", None)]
    rows += [("A", "0-1", "a", "x"), ("A", "", "b", "x"), ("A", None, "b", "x")]
    rows += [("B", "1", "b", None), (None, "1", "b", "x")]
    sparse_df = sparse_pivot(table(INCIDENTS_SCHEMA, *rows), "area", **PIVOT_COLUMNS)
    entries_df = sparse_df.select(
        "area", F.map_keys("counts"), F.map_values("counts"), "total"
    )
    labels = ["B-1", "a-0-1", "b -1", "b-", "b-1", "é-1"]
    assert to_multiset(entries_df) == to_multiset(
        [("A", labels, [1, 2, 1, 1, 2, 1], 9), ("B", [], [], 0)]
    )


@pytest.mark.usefixtures("any_size")
def test_high_cardinality_labels_are_joined_without_collecting_to_driver(
    spark, tmp_path
):
    incidents = spark.range(50_000).selectExpr(
        "if(id % 3 = 0, 0, id % 100) AS area",
        "'2018' AS year",
        "sha(string(id)) AS category",
        "id",
    )
    with pytest.raises(InputError, match="pivotMaxValues"):
        pivot_by_year(incidents, "area")
    store = Store(spark, tmp_path)
    with recording(spark) as metrics:
        store.save(
            "own.counts", sparse_pivot(incidents, "area", **PIVOT_COLUMNS), "area"
        )
    assert metrics.bytes_to_driver < 50_000 * 10
    source = TableSource("S", "area", store.open("own.counts"), prefix=False)
    enriched_df = Enrichment(source).apply(spark.range(101).toDF("area"))
    count_for_label = get_sparse_count(
        F.col("counts"), F.expr("sha(string(area)) || '-2018'")
    )
    num_labels = F.array_size(F.map_keys("counts"))
    totals_df = enriched_df.agg(
        F.sum(num_labels), F.count(count_for_label), F.sum(count_for_label)
    )
    assert tuple(totals_df.first()) == (50_000, 100, 67)
