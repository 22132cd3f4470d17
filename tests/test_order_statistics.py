"""Tests for exact order statistics: correctness against a Python reference, and skew handling."""

import math
import random
import statistics
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rowgraft import Enrichment, Events, WindowSource, run_configured
from rowgraft.errors import ConfigurationError
from rowgraft.functions.order_statistics import (
    commonest,
    median,
    quantile,
    trimmed_mean,
)
from rowgraft.operators.group_ranks import VALUES_PER_TASK, aggregate_groups
from rowgraft.operators.interval_join import TileSize
from rowgraft.operators.time_window import ANCHORS_BY_MODE
from tests.comparing import to_multiset, session_settings
from tests.recording import recording
from tests.test_timed import (
    answer,
    make_january_date,
    get_matching_events,
    generate_random_case,
    window,
)

QUANTILES = (0, 0.1, 0.5, 0.99, 1)


def reference_trimmed_mean(values: list[float], trim_fraction: float) -> float | None:
    trim_count = math.floor(len(values) * trim_fraction)
    return (
        statistics.fmean(sorted(values)[trim_count : len(values) - trim_count])
        if values
        else None
    )


@pytest.mark.parametrize(
    ("values_per_task", "any_size", "are_small"),
    [
        (VALUES_PER_TASK, "small tables", False),
        (25, "large tables", False),
        (VALUES_PER_TASK, "small tables", True),
    ],
    indirect=["any_size"],
)
def test_order_statistics_match_python_reference(
    table, values_per_task, any_size, are_small
):
    rng = random.Random(1)
    keys = rng.choices([None, "hot", *"abcdefgh"], [10, 30, *[1] * 8], k=900)
    rows = [
        (key, round(rng.gauss(0, 3), 1), rng.choice([None, "", *"xyé"])) for key in keys
    ]
    rows += [("hot", None, None), ("hot", math.nan, "x"), ("one", 2.5, None)]
    rows += [
        ("none", None, None),
        ("none", math.nan, None),
        ("tied", 7.0, "b"),
        ("tied", 3.0, "a"),
    ]
    aggregates = {
        **{f"at {fraction}": quantile("v.1", fraction) for fraction in QUANTILES},
        "the.key": F.count("*"),
        "trimmed": trimmed_mean("v.1", 0.25),
        "number": commonest("v.1"),
        "text": commonest("text"),
    }
    input_df = table("`the.key` string, `v.1` double, text string", *rows)
    aggregated_df = aggregate_groups(
        input_df, ["the.key"], aggregates, "found", values_per_task, are_small=are_small
    )
    actual = dict(aggregated_df.collect())
    groups = defaultdict(list)
    for key, *values in rows:
        groups[key].append(values)
    assert actual.keys() == groups.keys()
    for key, group_rows in groups.items():
        numbers = [
            value
            for value, _ in group_rows
            if value is not None and not math.isnan(value)
        ]
        texts = [text for _, text in group_rows if text is not None]
        expected = (
            *(
                np.quantile(numbers, fraction) if numbers else None
                for fraction in QUANTILES
            ),
            len(group_rows),
            reference_trimmed_mean(numbers, 0.25),
            *(
                min(statistics.multimode(sample), default=None)
                for sample in (numbers, texts)
            ),
        )
        assert tuple(actual[key]) == pytest.approx(expected), key


def test_empty_input_returns_no_groups(table):
    assert (
        aggregate_groups(
            table("k int, v int"), ["k"], {"m": median("v")}, "found"
        ).collect()
        == []
    )


def test_skewed_group_is_split_across_tasks(spark):
    df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, -1, id DIV 100) AS k", "id AS v"
    )
    aggregates = {
        "middle": median("v"),
        "mean": trimmed_mean("v", 0.1),
        "mode": commonest("v"),
    }
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with session_settings(spark, no_coalesce_conf), recording(spark) as metrics:
        actual = dict(
            aggregate_groups(
                df, ["k"], aggregates, "found", values_per_task=1500
            ).collect()
        )
    assert tuple(actual[-1]) == (44_998.5, 44_998.5, 0)
    assert metrics.most_rows_in_a_task < 30_000 / 2
    assert "percentile" not in str(metrics.plans)
    metrics.assert_scalable()


def test_all_window_modes_match_brute_force_reference(table):
    events, readings, records_df = generate_random_case(table, "date")
    aggregates = {
        "median": median("v"),
        "mean": trimmed_mean("v", 0.2),
        "mode": commonest("v"),
    }
    sources = [
        WindowSource(name, readings, window(name, 1), aggregates)
        for name in ANCHORS_BY_MODE
    ]
    enriched_rows = (
        Enrichment(sources, on_missing="ignore").apply(records_df).toArrow().to_pylist()
    )
    assert sorted(record["number"] for record in enriched_rows) == list(range(252))
    for record in enriched_rows:
        for source in sources:
            values = [
                v
                for _, v in get_matching_events(events, record, source.window)
                if v is not None
            ]
            expected_median = statistics.median(values) if values else None
            expected_mode = min(statistics.multimode(values), default=None)
            expected = (
                expected_median,
                reference_trimmed_mean(values, 0.2),
                expected_mode,
            )
            assert tuple(answer(record, source)) == pytest.approx(expected)


def test_joined_rows_for_unskewed_keys_are_aggregated_without_shuffle(spark):
    events_df = spark.range(10_000).selectExpr(
        "id % 100 AS k",
        "date_from_unix_date(int(id DIV 100)) AS day",
        "id DIV 100 AS v",
    )
    records_df = spark.range(1000).selectExpr(
        "id % 100 AS k", "date_from_unix_date(int(91 + id DIV 100)) AS ref_date"
    )
    aggregates = {"rows": "count(*)", "middle": median("v"), "mode": commonest("v")}
    source = WindowSource(
        "s", Events(events_df, "k", "day"), window("before"), aggregates
    )
    with recording(spark) as metrics:
        actual = to_multiset(Enrichment(source).apply(records_df).drop("k", "ref_date"))
    assert actual == to_multiset(
        [(count, (count - 1) / 2, 0) for count in range(91, 101)] * 100
    )
    assert metrics.shuffled_rows < 2 * (events_df.count() + records_df.count())


def test_edge_cases_give_same_results_for_unskewed_and_hot_keys(table):
    values = [-0.0, -0.0, 3.0, None, math.nan]
    events = [
        (key, make_january_date(2), value) for key in (1, None) for value in values
    ]
    events += [
        (1, None, 9.0),
        (2, make_january_date(2), None),
        *[(3, make_january_date(2), 5.0)] * 2,
    ]
    readings = Events(table("id int, day date, v double", *events), "id", "day")
    lookup_keys = [
        (1, make_january_date(3)),
        (1, make_january_date(3)),
        (1, make_january_date(1)),
        (1, None),
        (None, make_january_date(3)),
    ]
    records_df = table(
        "id int, ref_date date",
        *lookup_keys,
        *((key, make_january_date(3)) for key in (2, 3, 4)),
    )
    aggregates = {"rows": "count(*)", "middle": median("v"), "mode": commonest("v")}
    null_stats = (None, None, None)
    key1_stats = (5, 0.0, 0.0)
    expected = [
        *[key1_stats * 2] * 2,
        *[key1_stats + null_stats] * 2,
        *[null_stats * 2] * 2,
    ]
    expected += [(1, None, None) * 2, (2, 5.0, 5.0) * 2]
    for tile in (TileSize(), TileSize(ranges=2, events=2)):
        modes = ("any", "before")
        sources = [
            WindowSource(mode, readings, window(mode), aggregates, tile=tile)
            for mode in modes
        ]
        result_df = (
            Enrichment(sources, on_missing="ignore")
            .apply(records_df)
            .drop("id", "ref_date")
        )
        assert sorted(str(tuple(row)) for row in result_df.collect()) == sorted(
            map(str, expected)
        )


def test_pandas_udf_aggregate_can_be_combined_with_order_statistics(table):
    @F.pandas_udf("double")
    def value_range(values: pd.Series) -> float:
        return values.max() - values.min()

    df = table("k int, v int", (1, 2), (1, 3), (1, 7))
    aggregates = {"extent": value_range("v"), "middle": median("v")}
    (row,) = aggregate_groups(df, ["k"], aggregates, "found", are_small=True).collect()
    assert tuple(row.found) == (5, 3)


def test_configured_window_supports_sql_and_order_statistics(spark):
    readings = {
        "query": "SELECT 1 AS k, DATE '2020-01-01' AS day, id AS v FROM range(11)"
    }
    aggregates = {"top": ["quantile", "v", 0.9], "rows": "count(*)"}
    config = {
        "dataset": {"query": "SELECT explode(array(1, 2)) AS k"},
        "events": {"e": {"rows": readings, "entity": "k", "date": "day"}},
        "sources": [
            {"kind": "window", "name": "s", "events": "e", "aggregates": aggregates}
        ],
    }
    assert to_multiset(run_configured(spark, config)) == to_multiset(
        [(1, 9, 11), (2, None, None)]
    )
    aggregates["top"] = ["percentile", "v", 90]
    with pytest.raises(ConfigurationError, match="order statistic 'percentile'"):
        run_configured(spark, config)


def test_rejects_invalid_order_statistics(table):
    readings = Events(table("id int, day date, v int"), "id", "day")
    for invalid_statistic in (median("absent"), median("day")):
        with pytest.raises(ConfigurationError, match="'faulty'"):
            WindowSource("s", readings, window("any"), {"faulty": invalid_statistic})
    for statistic_fn, fraction in [
        (quantile, 1.5),
        (quantile, -0.1),
        (trimmed_mean, 0.5),
    ]:
        with pytest.raises(ConfigurationError):
            statistic_fn("v", fraction)
