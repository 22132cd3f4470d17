"""Scalability tests for partition balance, shuffle counts and scan pruning."""

import re
from collections import Counter
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgraft import (
    Crosswalk,
    Enrichment,
    Events,
    Extract,
    PeriodSource,
    TableSource,
    TimeWindow,
    VisitSource,
)
from rowgraft.functions import aggregates as agg
from rowgraft.io.scratch import materialize
from rowgraft.operators import pivot, sizes
from rowgraft.operators.joins import Lookup, join_lookup_chain, lookup_join
from rowgraft.operators.nearest import attach_nearest
from rowgraft.operators.sizes import has_few_rows, num_partitions_for_widening
from rowgraft.operators.skew import salt_hot_keys
from rowgraft.queries import enrichment as area_jobs
from rowgraft.queries import timed
from rowgraft.sources.keyed import TableFamily
from tests.comparing import to_multiset, get_physical_plan, session_settings
from tests.recording import recording

NUM_ROWS = 60_000
NUM_TASKS = 16
TIME_WINDOW = TimeWindow("between", begin_date="day", end_date="until")


@pytest.fixture
def fixed_tasks(spark, no_broadcast) -> Iterator[None]:
    """Disable AQE so that partition coalescing and splitting do not mask the library's own plan."""
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(NUM_TASKS),
    }
    with session_settings(spark, settings):
        yield


def make_skewed_df(spark, hot_key: str = "0") -> DataFrame:
    """Materialize dated rows in a single file, a third of which have the hot key."""
    df = spark.range(NUM_ROWS, numPartitions=1).selectExpr(
        "id",
        f"if(id % 3 = 0, {hot_key}, id % 5000) AS k",
        "date_from_unix_date(int(id % 97)) AS day",
        "date_from_unix_date(int(id % 97 + id % 13)) AS until",
    )
    return materialize(df)


def get_max_task_share(df: DataFrame) -> float:
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    assert len(partition_ids) == NUM_ROWS
    return max(Counter(partition_ids.to_pylist()).values()) / NUM_ROWS


def count_shuffles(df: DataFrame) -> int:
    return len(re.findall(r"\bExchange hashpartitioning", get_physical_plan(df)))


@pytest.mark.usefixtures("fixed_tasks")
class TestWithoutBroadcast:
    @pytest.mark.parametrize(
        "hot_key", ["0", "-1", "NULL"], ids=["known", "unknown", "null"]
    )
    def test_lookup_join_distributes_hot_key_across_partitions(self, spark, hot_key):
        squares = spark.range(5000).selectExpr("int(id) AS k", "id * id AS square")
        dataset = make_skewed_df(spark, hot_key)
        assert get_max_task_share(dataset.join(squares, "k", "left")) > 1 / 3
        joined_df = lookup_join(dataset, squares, "k")
        assert get_max_task_share(joined_df) < 2.5 / NUM_TASKS
        assert joined_df.filter("k >= 0 AND NOT square <=> k * k").isEmpty()

    def test_salting_is_deterministic_regardless_of_row_order(self, spark):
        def collect_salted_rows(df: DataFrame) -> Counter:
            return to_multiset(
                salt_hot_keys(df, df.select("k").distinct(), ["k"], df).dataset
            )

        dataset = make_skewed_df(spark)
        assert collect_salted_rows(dataset) == collect_salted_rows(
            dataset.sortWithinPartitions(F.desc("id"))
        )

    def test_more_shuffle_partitions_lower_hot_key_threshold(self, spark):
        dataset = spark.range(400_000).selectExpr("id", "if(id % 2000 = 0, 0, id) AS k")
        single_key_df = spark.range(1).toDF("k")
        assert salt_hot_keys(dataset, single_key_df, ["k"], dataset).table.count() == 1
        settings = {
            "spark.sql.shuffle.partitions": "4000",
            "spark.sql.adaptive.enabled": "true",
        }
        with session_settings(spark, settings):
            assert (
                salt_hot_keys(dataset, single_key_df, ["k"], dataset).table.count() >= 4
            )

    def test_temporal_lookup_distributes_hot_key_across_partitions(self, spark):
        events = Events(make_skewed_df(spark), "k", "day")
        for source in (
            VisitSource("s", events, TIME_WINDOW, prefix=False),
            PeriodSource(
                "s", events, TIME_WINDOW, {"events": agg.count()}, prefix=False
            ),
        ):
            enriched_df = Enrichment(source).apply(make_skewed_df(spark))
            assert "Join" not in get_physical_plan(enriched_df)
            assert get_max_task_share(enriched_df) < 2.5 / NUM_TASKS

    def test_chain_of_large_lookups_shuffles_dataset_once(self, spark):
        def make_mapping(from_col: str, to_col: str) -> DataFrame:
            return spark.range(5000).selectExpr(
                f"id AS {from_col}", f"id DIV 2 AS {to_col}"
            )

        crosswalks = [
            Crosswalk(pair, make_mapping(*pair), list(pair))
            for pair in ("ka", "ab", "bc")
        ]
        sources = [TableSource(key, key, make_mapping(key, "v")) for key in "bc"]
        enrichment = Enrichment(sources, crosswalks, separator="_")
        dataset = make_skewed_df(spark)
        enriched_df = enrichment.apply(dataset)
        assert get_physical_plan(enriched_df).count("Join") == 1
        assert (
            enriched_df.filter("b_v = k DIV 8 AND c_v = k DIV 16").count() == NUM_ROWS
        )
        assert set(enrichment.apply(dataset).inputFiles()) == set(
            enriched_df.inputFiles()
        )

    def test_shuffled_rows_per_batch_are_independent_of_source_size(self, spark):
        batch_df = materialize(make_skewed_df(spark).filter("id < 300"))

        def count_shuffled_rows(source_size: int) -> int:
            source_df = spark.range(source_size).selectExpr(
                "id AS k", "id AS a", "DATE '1970-01-09' AS day"
            )
            duplicate_key_df = source_df.union(source_df.filter("k = 4000"))
            sources = [
                TableSource("by_own_key", "k", duplicate_key_df),
                TableSource("by_area", "a", source_df),
                VisitSource("visit", Events(source_df, "k", "day"), TIME_WINDOW),
                PeriodSource(
                    "period",
                    Events(source_df, "a", "day"),
                    TIME_WINDOW,
                    {"events": agg.count()},
                ),
            ]
            enrichment = Enrichment(
                sources, [Crosswalk("areas", source_df, ("k", "a"))]
            ).for_batches()
            first_result = to_multiset(enrichment.apply(batch_df))
            with recording(spark) as metrics:
                assert to_multiset(enrichment.apply(batch_df)) == first_result
            return metrics.shuffled_rows

        assert count_shuffled_rows(5000) == count_shuffled_rows(50_000) < 10_000

    @pytest.mark.parametrize(
        "job", [area_jobs.enrich_deprivation, area_jobs.enrich_all_sources]
    )
    def test_run_scans_dataset_twice_including_validation(
        self, spark, tiny_extract, job
    ):
        full_path_settings = {"spark.sql.maxMetadataStringLength": "1000"}
        with session_settings(spark, full_path_settings), recording(spark) as metrics:
            job(spark, tiny_extract).toArrow()
        assert metrics.scans_of("cohort.parquet") == 2

    def test_skewed_day_for_single_entity_is_split_across_tasks(self, spark):
        timestamp_expr = "TIMESTAMP_NTZ '2020-01-01 08:00' + make_dt_interval(0, 0, 0, id / 100) AS at"
        readings = Events(
            spark.range(NUM_ROWS).selectExpr("1 AS k", timestamp_expr), "k", "at"
        )
        records = spark.sql(
            "SELECT 1 AS k, TIMESTAMP_NTZ '2020-01-01 08:05:00.5' AS until"
        )
        window = TimeWindow("before", ref_date="until")
        sources = [
            VisitSource("last", readings, window),
            PeriodSource("all", readings, window, {"events": agg.count()}),
        ]
        with recording(spark) as metrics:
            ((*_, last_timestamp, _, event_count),) = (
                Enrichment(sources).apply(records).collect()
            )
        assert (last_timestamp.microsecond, event_count) == (490_000, 30_050)
        assert metrics.most_rows_in_a_task < 2.5 * NUM_ROWS / NUM_TASKS

    def test_windows_over_same_events_share_shuffles(self, spark, tiny_extract):
        assert count_shuffles(timed.timed_before(spark, tiny_extract)) == 2
        assert count_shuffles(timed.timed_first_presence(spark, tiny_extract)) == 2
        assert count_shuffles(timed.timed_aggregate_by_mode(spark, tiny_extract)) == 2


def test_small_dataset_filters_large_lookup_with_broadcast_semi_join(spark):
    large_df = spark.range(3_000_000).selectExpr("id AS k", "id + 1 AS v")
    small_df = materialize(spark.range(5).toDF("k"))
    joined_df = lookup_join(small_df, large_df, "k")
    assert re.search(r"BroadcastHashJoin .* LeftSemi", get_physical_plan(joined_df))
    assert sorted(joined_df.collect()) == [(key, key + 1) for key in range(5)]


def test_small_dataset_stays_small_after_chain_of_large_lookups(spark):
    def make_lookup(from_col: str, to_col: str) -> Lookup:
        df = spark.range(3_000_000).selectExpr(
            f"id AS {from_col}", f"id + 1 AS {to_col}"
        )
        return Lookup(df, (from_col,))

    joined_df = join_lookup_chain(
        materialize(spark.range(2).toDF("k")),
        [make_lookup("k", "a"), make_lookup("a", "b")],
    )
    assert has_few_rows(joined_df)
    assert to_multiset(joined_df) == to_multiset([(0, 1, 2), (1, 2, 3)])


def test_unreferenced_duplicate_key_is_deduplicated_before_join(spark):
    family = TableFamily({"answer": TableSource("S", "k", make_skewed_df(spark))})
    family.check(spark.range(0).toDF("k"))
    assert family.side_by_side.table.filter("k = 0").count() == 1


def test_all_census_tables_share_one_scan_and_one_join(spark, tiny_extract):
    extract = Extract(spark, tiny_extract)
    areas = extract.hierarchy().table.select("oa")
    plan = get_physical_plan(
        Enrichment(extract.census(), on_missing="ignore").apply(areas)
    )
    assert (plan.count("FileScan"), plan.count("Join")) == (2, 1)


def test_scans_use_column_pruning_and_predicate_pushdown(spark, tiny_extract):
    plan = get_physical_plan(timed.timed_before(spark, tiny_extract))
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) <= {
        "identifier:bigint",
        "record_id:bigint,identifier:bigint,ref_date:date",
        "identifier:bigint,measured_on:date,systolic:double",
    }
    assert re.search(r"PushedFilters: \[[^]]*IsNotNull\(measured_on\)", plan)


def test_only_small_datasets_are_repartitioned_before_widening(spark):
    cores = spark.sparkContext.defaultParallelism
    assert num_partitions_for_widening(spark.range(100_000), 10_000) == (
        cores if cores > 2 else None
    )
    assert num_partitions_for_widening(spark.range(100_000), 2) is None
    assert num_partitions_for_widening(spark.range(10**12), 10_000) is None


def test_spatial_join_pairs_per_task_stay_bounded_as_grid_grows(spark, monkeypatch):
    monkeypatch.setattr(sizes, "ROWS_PER_TASK", 2000, raising=False)

    def get_max_pairs_per_task(num_points: int) -> int:
        grid = spark.range(num_points, numPartitions=1).selectExpr(
            "50 + id DIV 40 * 2e-3 AS latitude",
            "id % 40 * 3e-3 AS longitude",
            "string(id) AS lsoa",
        )
        query_points = grid.selectExpr(
            "latitude + 1e-4 AS latitude", "longitude", "lsoa AS own"
        )
        with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
            with recording(spark) as metrics:
                matches = attach_nearest(query_points, grid, "lsoa", 500).collect()
        assert len(matches) == num_points and all(
            row.lsoa == row.own for row in matches
        )
        return max(metrics.rows_by_task(r"Join \[cube"))

    assert get_max_pairs_per_task(6000) < 2 * get_max_pairs_per_task(1000)


def test_pivot_computes_each_label_once_regardless_of_area_count(spark, monkeypatch):
    call_count = spark.sparkContext.accumulator(0)

    def label_spy(category: str) -> str:
        call_count.add(1)
        return category

    monkeypatch.setattr(pivot, "camel_label", F.udf(label_spy))
    pivot_exprs = "string(2016 + id % 2) AS year", "concat('Kind', id % 3) AS category"
    wide_df = pivot.pivot_by_year(
        spark.range(3000).selectExpr("id AS area", *pivot_exprs, "id"), "lsoa"
    )
    assert (len(wide_df.collect()), len(wide_df.columns)) == (3000, 1 + 6 + 2)
    assert call_count.value == 6
