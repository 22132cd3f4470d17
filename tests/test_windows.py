"""Tests for the correctness and work distribution of window aggregates and range sketches."""

import math
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rowgraft import Enrichment, Events, PeriodSource, WindowSource
from rowgraft.errors import ConfigurationError
from rowgraft.functions import aggregates as agg
from rowgraft.io.scratch import materialize
from rowgraft.operators.interval_join import TileSize, interval_join
from rowgraft.operators.range_tree import join_covering_nodes, build_range_tree
from rowgraft.operators.time_window import ANCHORS_BY_MODE, TimeWindow
from rowgraft.operators.timeline import TIME_POINT
from rowgraft.operators.windows import FIRST, LAST, DistinctWindows
from tests.comparing import to_multiset, get_physical_plan
from tests.recording import recording
from tests.test_timed import (
    answer,
    make_january_date,
    get_matching_events,
    generate_random_case,
    window,
)

SMALL_TILE = TileSize(ranges=16, events=8)


@pytest.mark.parametrize(
    ("kind", "modes", "tile", "any_size"),
    [
        ("date", list(ANCHORS_BY_MODE), TileSize(), "small tables"),
        ("date", list(ANCHORS_BY_MODE), SMALL_TILE, "large tables"),
        ("date", ["between"], SMALL_TILE, "small tables"),
        ("date", ["any"], SMALL_TILE, "small tables"),
        ("timestamp_ntz", list(ANCHORS_BY_MODE), SMALL_TILE, "small tables"),
    ],
    indirect=["any_size"],
)
def test_arbitrary_aggregates_match_brute_force(table, kind, modes, tile, any_size):
    events, readings, records_df = generate_random_case(table, kind)
    epoch_day = F.unix_date(F.col("at").cast("date"))
    aggregates = {
        "values": "sort_array(collect_list(coalesce(v, -1)))",
        "median": F.median("v"),
        "commonest": F.mode("V", deterministic=True),
        "slope": F.regr_slope("v", epoch_day),
    }
    sources = [
        WindowSource(mode, readings, window(mode, 1), aggregates, tile=tile)
        for mode in modes
    ]
    enriched_rows = (
        Enrichment(sources, on_missing="ignore").apply(records_df).toArrow().to_pylist()
    )
    assert sorted(record["number"] for record in enriched_rows) == list(range(252))
    for record in enriched_rows:
        for source in sources:
            matches = get_matching_events(events, record, source.window)
            non_null_values = [value for _, value in matches if value is not None]
            days = [
                event_time.toordinal()
                for event_time, value in matches
                if value is not None
            ]
            values, median, most_frequent, slope = answer(record, source)
            assert values == (
                sorted(-1 if value is None else value for _, value in matches) or None
            )
            assert median == (
                statistics.median(non_null_values) if non_null_values else None
            )
            assert most_frequent == min(
                statistics.multimode(non_null_values), default=None
            )
            if len(set(days)) > 1:
                assert slope == pytest.approx(
                    statistics.linear_regression(days, non_null_values).slope
                )


@pytest.mark.usefixtures("no_broadcast")
def test_records_are_shuffled_once_regardless_of_window_count(spark):
    people_df = spark.range(200).selectExpr("id", "date'2020-01-05' AS day")
    readings = Events(materialize(people_df), "id", "day")
    aggregates = {"n": "count(*)"}
    windows = [TimeWindow("after", ref_date="day", delay=-days) for days in range(1, 6)]
    sources = [
        WindowSource(f"w{time_window.delay}", readings, time_window, aggregates)
        for time_window in windows
    ]
    with recording(spark) as metrics:
        enriched_df = Enrichment(sources, on_missing="ignore").apply(
            materialize(people_df)
        )
    repartition_nodes = [
        node for node in metrics.nodes() if "REPARTITION_BY_NUM" in node["simpleString"]
    ]
    assert repartition_nodes and not any(
        "Generate" in str(node["children"]) for node in repartition_nodes
    )
    assert to_multiset(enriched_df.drop("id", "day")) == to_multiset([(1,) * 5] * 200)


def test_deduplicates_ranges_with_repeated_null_and_equivalent_anchors(table):
    rows = [
        (1, "2020-01-05"),
        (1, "2020-01-05"),
        (1, "2020-1-5"),
        (1, None),
        (None, "2020-01-06"),
    ]
    requests_df = table("id int, day string", *rows)
    after_window = TimeWindow("after", ref_date="day")
    assert (
        DistinctWindows(requests_df, ["id"], {"a": after_window}, "date").sides.count()
        == 1
    )
    both_windows = DistinctWindows(
        requests_df, ["id"], {"a": after_window, "b": TimeWindow()}, "date"
    )
    assert to_multiset(both_windows.sides.select("id", "_window.name")) == to_multiset(
        [(1, "a"), (1, "b")]
    )


def test_aggregate_can_reference_anchor_columns_in_every_batch(table):
    rows = [(1, make_january_date(day), day * 10) for day in (2, 9, 14, 29)]
    readings = Events(
        table("`the.id` int, day date, `v.1` int", *rows), "the.id", "day"
    )
    aggregates = {
        "v": "min_by(`v.1`, abs(day - anchor.ref_date))",
        "days": "count(DISTINCT day)",
    }
    source = WindowSource("s", readings, window("before", delay=5), aggregates)
    enrichment = Enrichment(source).for_batches()
    for day, expected in [(10, 90), (13, 140)]:
        records_df = table(
            "`the.id` int, ref_date date",
            *[(1, make_january_date(day))] * 2,
            (2, make_january_date(day)),
        )
        assert to_multiset(
            enrichment.apply(records_df).drop("ref_date")
        ) == to_multiset([*[(1, expected, 3)] * 2, (2, None, None)])


@pytest.mark.parametrize("given", ["v + 1", "max(absent)", "max(", agg.count], ids=str)
def test_invalid_aggregate_is_named_in_error(table, given):
    readings = Events(table("id int, day date, v int"), "id", "day")
    with pytest.raises(ConfigurationError, match="'faulty'"):
        WindowSource("s", readings, window("any"), {"sound": "max(v)", "faulty": given})


def test_empty_events_table_preserves_records_with_null_results(table):
    readings = Events(table("id int, day date, v int"), "id", "day")
    sources = [
        WindowSource("paired", readings, window("before"), {"rows": "count(*)"}),
        PeriodSource(
            "sketched", readings, window("before"), {"kinds": agg.distinct_count("v")}
        ),
    ]
    enriched_df = Enrichment(sources).apply(
        table("id int, ref_date date", (1, make_january_date(1)))
    )
    assert to_multiset(enriched_df) == to_multiset(
        [(1, make_january_date(1), None, None)]
    )


@pytest.mark.usefixtures("any_size")
def test_hot_key_with_identical_events_is_distributed_across_tasks(spark):
    events_df = spark.range(60_000, numPartitions=1).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "DATE '1970-01-01' AS day", "7 AS v"
    )
    records_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS k",
        "date_from_unix_date(int(1 + id % 20)) AS ref_date",
    )
    aggregates = {"rows": "count(*)", "middle": "median(v)"}
    source = WindowSource(
        "s",
        Events(events_df, "k", "day"),
        window("before"),
        aggregates,
        tile=TileSize(10, 200),
    )
    with recording(spark) as metrics:
        enriched_df = Enrichment(source.unprefixed()).apply(records_df)
    assert to_multiset(enriched_df.groupBy("rows", "middle").count()) == to_multiset(
        [(20_000, 7, 10_000), (1, 7, 20_000)]
    )
    join_rows_per_task = metrics.rows_by_task(f"Join.*{TIME_POINT}")
    assert sum(join_rows_per_task) == 20 * 20_000 + 20_000
    assert max(join_rows_per_task) < sum(join_rows_per_task) / 5


def test_interval_join_avoids_cross_product_for_short_ranges_on_hot_key(spark):
    events_df = spark.range(5000).selectExpr("1 AS k", f"id AS {TIME_POINT}")
    ranges_df = spark.range(5000).selectExpr(
        "1 AS k", f"id AS {FIRST}", f"id + 2 AS {LAST}"
    )
    with recording(spark) as metrics:
        assert (
            interval_join(ranges_df, events_df, ["k"], SMALL_TILE).count()
            == 3 * 5000 - 3
        )
    assert metrics.shuffled_rows < 6 * 5000


def test_range_tree_covers_each_range_with_log_n_disjoint_nodes(spark):
    sizes_df = spark.sql("SELECT explode(array(1, 2, 7, 8, 37)) AS k")
    events_df = sizes_df.selectExpr(
        "k", f"explode(sequence(0, 10 * k - 1, 10)) AS {TIME_POINT}"
    )
    merge_op = agg.MergeOp(
        lambda arrays: F.flatten(F.collect_list(arrays)), F.concat, bulky=True
    )
    partial_aggs = agg.PartialAggregateColumns(
        {"held": agg.Aggregate([agg.Part(F.collect_list(TIME_POINT), merge_op)])}
    )
    tree_df = build_range_tree(
        events_df.groupBy("k", TIME_POINT).agg(*partial_aggs.partials()),
        ["k"],
        partial_aggs,
    )
    assert tree_df.count() < 2 * events_df.count()

    starts_df = sizes_df.selectExpr("k", "explode(sequence(-5, 10 * k, 5)) AS low")
    ranges_df = starts_df.selectExpr("*", "explode(sequence(low, 10 * k, 5)) AS high")
    ranges_df = ranges_df.withColumns({FIRST: F.col("low"), LAST: F.col("high")})
    points_by_range = {tuple(row[:3]): [] for row in ranges_df.collect()}
    node_counts = Counter()
    for row in join_covering_nodes(
        ranges_df, tree_df, ["k"], ["k", "low", "high"]
    ).collect():
        points_by_range[row.k, row.low, row.high] += row.held
        node_counts[row.k, row.low, row.high] += 1
    for (size, low, high), time_points in points_by_range.items():
        assert sorted(time_points) == [
            point for point in range(0, 10 * size, 10) if low <= point <= high
        ]
        assert node_counts[size, low, high] <= 2 * math.log2(len(time_points) + 1)


def test_sketches_are_not_replicated_per_record_for_hot_key(spark):
    events_df = spark.range(200_000).selectExpr(
        "1 AS k", "date_from_unix_date(int(id % 2000)) AS day", "id DIV 2000 AS v"
    )
    records_df = spark.range(20_000).selectExpr(
        "1 AS k",
        "date_from_unix_date(int(id % 500)) AS begin_date",
        "date_from_unix_date(int(id % 500 + 999)) AS end_date",
    )
    aggregates = {"rows": agg.count(), "middle": agg.quantiles("v", 0.5)}
    source = PeriodSource(
        "s", Events(events_df, "k", "day"), window("between"), aggregates
    )
    with recording(spark) as metrics:
        enriched_df = Enrichment(source.unprefixed()).apply(materialize(records_df))
        assert (
            enriched_df.filter("rows = 100000 AND middle[0] BETWEEN 48 AND 51").count()
            == 20_000
        )
    assert "kll" not in get_physical_plan(enriched_df)
    assert max(metrics.rows_by_task("Join.*_node")) <= 500 * 2 * math.log2(1000)
    assert metrics.most_memory_in_a_task < 300e6
