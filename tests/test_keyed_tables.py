"""Tests for stored tables: manifest metadata, scan pruning for key lookups, and bucketed joins."""

import shutil
from datetime import date

import pytest
from pyspark.sql import functions as F

from rowgraft import (
    Crosswalk,
    Enrichment,
    Events,
    PeriodSource,
    Store,
    StoredAreas,
    TableSource,
    TimeWindow,
    VisitSource,
    WindowSource,
    audit_store,
    run_configured,
)
from rowgraft.errors import ConfigurationError, DuplicateKeyError, InputError
from rowgraft.functions import aggregates as agg
from rowgraft.io import keyed_tables
from rowgraft.io.keyed_tables import PAGE_ROWS, TableLayout
from rowgraft.io.scratch import materialize
from rowgraft.io.store import TableSpec
from rowgraft.loaders.area_lookup import LOOKUP_TABLE
from rowgraft.operators.joins import read_requested_rows
from rowgraft.operators.kept_rows import SkewAwareBuckets
from rowgraft.sources.areas import UNION_TABLE_THRESHOLD
from tests.comparing import to_multiset, session_settings
from tests.recording import recording

FULL_PATHS_CONF = {"spark.sql.maxMetadataStringLength": "1000"}


def test_interrupted_build_reports_unbuilt_tables_as_missing(spark, tmp_path):
    def interrupt():
        raise KeyboardInterrupt

    specs = {
        "a.first": TableSpec(lambda: spark.range(3), "id"),
        "a.second": TableSpec(interrupt),
    }
    with pytest.raises(KeyboardInterrupt):
        Store(spark, tmp_path).build({**specs, "b.third": TableSpec(interrupt)})
    (tmp_path / "notes.txt").write_text("not a table")
    reopened = Store(spark, tmp_path)
    assert reopened.manifest() == {
        "a.first": (True, TableLayout(("id",), buckets=1, rows=3, unique=True)),
        "a.second": (False, None),
        "b.third": (False, None),
    }
    with pytest.raises(InputError, match="a.second, b.third"):
        reopened.require(reopened.expected())


def test_file_count_mismatch_raises_with_table_name(spark, tmp_path):
    store = Store(spark, tmp_path / "whole")
    store.save("own.scores", spark.range(100), "id", buckets=4)
    ignore_bucket = shutil.ignore_patterns("*_00002.*")
    shutil.copytree(tmp_path / "whole", tmp_path / "copy", ignore=ignore_bucket)
    with pytest.raises(
        InputError, match="own/scores was saved in 4 files, but now has 3"
    ):
        Store(spark, tmp_path / "copy").open("own.scores")
    spark.range(1, numPartitions=1).write.mode("append").parquet(
        f"{tmp_path}/whole/own/scores"
    )
    with pytest.raises(
        InputError, match="own/scores was saved in 4 files, but now has 5"
    ):
        store.read("own.scores")


@pytest.mark.usefixtures("any_size")
def test_duplicate_keys_are_audited_and_raise_only_when_requested(
    spark, table, tmp_path
):
    store = Store(spark, tmp_path)
    schema = "pc string, oa string, lsoa string, msoa string, lad string"
    store.save(
        LOOKUP_TABLE, table(schema, *(("P", oa, "L", None, "D") for oa in "AC")), "pc"
    )
    store.save(
        "own.twice", table("oa string, v int", *zip(["A", "B", "B"], range(3))), "oa"
    )
    store.save("own.nameless", table("oa string, v int", (None, 1), (None, 2)), "oa")
    assert to_multiset(
        audit_store(store).drop("namespace", "key_column")
    ) == to_multiset([("twice", 2, False, 1, 1), ("nameless", 0, True, 0, 2)])
    source = TableSource("S", "oa", store.open("own.twice"))
    enrichment = Enrichment(source, [StoredAreas(store).hierarchy()])
    assert to_multiset(enrichment.apply(table("oa string", ("A",)))) == to_multiset(
        [("A", 0)]
    )
    with pytest.raises(DuplicateKeyError, match="'S'.*B"):
        enrichment.apply(table("oa string", ("B",)))
    with pytest.raises(DuplicateKeyError, match="'area_lookup'.*P"):
        enrichment.apply(table("pc string", ("P",)))


@pytest.mark.parametrize(
    ("folder", "lead"),
    [("it's 100%", b"'\\\0${x}"), ("plain", b"\xff"), ("wild [1]*", b"")],
)
def test_preserves_rows_and_metadata_with_special_characters(
    spark, tmp_path, folder, lead
):
    key_expr = f"concat(string(X'{lead.hex()}'), 'é ', id) AS `the.key`"
    df = spark.range(5000).selectExpr(key_expr, "id AS `Total-2018, #2`")
    df = df.withMetadata("Total-2018, #2", {"total_of": "2018"})
    Store(spark, tmp_path / folder).save("own.t", df, "the.key", buckets=4)
    stored = Store(spark, tmp_path / folder).open("own.t")
    assert (
        stored.rows.schema[1].metadata == {"total_of": "2018"}
        and stored.rows.count() == 5000
    )
    result_df = read_requested_rows(
        stored, spark.range(4998, 5002).selectExpr(key_expr)
    )
    assert sorted(row[1] for row in result_df.collect()) == [4998, 4999]
    assert not [
        entry
        for entry in spark.catalog.listTables()
        if entry.name.startswith("rowgraft")
    ]


def test_pruned_read_returns_all_requested_rows_for_any_key_count(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_tables, "MOST_SOUGHT", 24)
    monkeypatch.setattr(keyed_tables, "SOUGHT_PER_SCAN", 11)
    day_expr = "date_from_unix_date(int(id DIV 3)) AS day"
    df = spark.range(30_000).selectExpr(day_expr, "id % 3 AS k", "id")
    store = Store(spark, tmp_path)
    store.save("own.t", df, ("day", "k"), buckets=16)
    stored = store.open("own.t")
    for num_keys, max_rows_read in [(0, 0), (20, 20 * PAGE_ROWS), (26, 29_000)]:
        keys_df = spark.range(0, num_keys * 1001, 1001).selectExpr(
            day_expr, "int(id % 3) AS k"
        )
        result_df = read_requested_rows(stored, keys_df.union(keys_df))
        assert sorted(row.id for row in result_df.collect()) == list(
            range(0, num_keys * 1001, 1001)
        )
        pruned_df = stored.part_for(keys_df)
        with recording(spark) as metrics:
            pruned_df.collect()
        assert metrics.rows_read <= max_rows_read
    unmatched_df = table(
        "day date, k bigint", (None, 0), (date(1970, 1, 2), None), (date(1969, 1, 1), 0)
    )
    assert read_requested_rows(stored, unmatched_df).isEmpty()


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    "is_stored", [True, False], ids=["stored", "copied for batches"]
)
def test_small_batch_scan_stays_bounded_when_sources_grow_tenfold(
    spark, table, tmp_path, is_stored
):
    batch_df = table("k bigint", *((key,) for key in (5, 5, 4321, 29_999, None, -1)))

    def measure_rows_read(num_rows: int) -> int:
        df = spark.range(num_rows).selectExpr(
            "id AS k", "string(id) AS a", "DATE '1970-01-09' day"
        )
        entity_table = area_table = df
        if is_stored:
            store = Store(spark, tmp_path / str(num_rows))
            store.build({f"own.{key}": TableSpec(lambda: df, key) for key in "ka"})
            entity_table = store.open("own.k")
            area_table = store.open("own.a")
            assert to_multiset(
                TableSource("S", "a", area_table, ["k"]).lookup(["7"])
            ) == to_multiset([("7", 7)])
        sources = [
            TableSource("area", "a", area_table, ["k"]),
            VisitSource("visit", Events(df, "k", "day"), TimeWindow("any")),
        ]
        crosswalks = [Crosswalk("areas", entity_table, ("k", "a"))]
        enrichment = Enrichment(
            sources, crosswalks, on_missing="ignore", separator="_"
        ).for_batches()
        enrichment.apply(batch_df)
        with recording(spark) as metrics:
            actual = to_multiset(
                enrichment.apply(batch_df).select("area_k", "visit_amt_measures")
            )
        assert actual == to_multiset(
            [(5, 1), (5, 1), (4321, 1), (29_999, 1), *[(None, None)] * 2]
        )
        return metrics.rows_read

    small_scan = measure_rows_read(30_000)
    large_scan = measure_rows_read(300_000)
    assert large_scan < 1.3 * small_scan and large_scan < 40_000


def save_readings(store: Store, num_people: int) -> None:
    """Save one reading per person per day for 1-4 January 1970, counting up from ``4 * k``."""
    columns = "id DIV 4 AS k", "date_from_unix_date(int(id % 4)) AS day", "id AS v"
    store.save(
        "own.readings", store.spark.range(4 * num_people).selectExpr(*columns), "k"
    )


@pytest.mark.usefixtures("no_broadcast")
def test_small_dataset_scan_stays_bounded_when_stored_events_grow_tenfold(
    spark, table, tmp_path
):
    records_df = table(
        "k int, ref date", *((key, date(1970, 1, 4)) for key in (5, 5, 4321, None, -1))
    )
    before_window = TimeWindow("before", ref_date="ref")

    def measure_rows_read(num_people: int) -> int:
        save_readings(store := Store(spark, tmp_path / str(num_people)), num_people)
        readings = Events(store.open("own.readings"), "k", "day", "v")
        sources = [
            VisitSource("visit", readings, before_window),
            PeriodSource("period", readings, before_window, {"total": agg.total("v")}),
            WindowSource("window", readings, before_window, {"middle": "median(v)"}),
        ]
        with recording(spark) as metrics:
            enriched_df = Enrichment(sources, on_missing="ignore", separator="_").apply(
                records_df
            )
            actual = to_multiset(
                enriched_df.select("visit_avg_v", "period_total", "window_middle")
            )
        assert actual == to_multiset(
            [*[(22, 63, 21), (None, None, None)] * 2, (17_286, 51_855, 17_285)]
        )
        return metrics.rows_read

    small_scan = measure_rows_read(10_000)
    large_scan = measure_rows_read(100_000)
    assert large_scan < 1.3 * small_scan and large_scan < 40_000


@pytest.mark.usefixtures("no_broadcast")
def test_file_pruning_loses_no_events_for_any_key_count_or_later_batch(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_tables, "MOST_SOUGHT", 2)
    save_readings(store := Store(spark, tmp_path), 2000)
    stored = store.open("own.readings")
    for num_people in (0, 2, 3, 2000):
        keys_df = spark.range(num_people).toDF("k")
        values = stored.files_for(keys_df).toArrow()["v"].to_pylist()
        assert sorted(v for v in values if v < 4 * num_people) == list(
            range(4 * num_people)
        )
        assert (len(values) < 8000) == (num_people < 2000)
    source = VisitSource(
        "last", Events(stored, "k", "day", "v"), TimeWindow("any"), prefix=False
    )
    enrichment = Enrichment(source, on_missing="ignore").for_batches()
    for key in (1, 1999):
        assert (
            enrichment.apply(spark.range(key, key + 1).toDF("k")).first().avg_v
            == 4 * key + 3
        )


def test_configured_run_reads_crosswalk_and_events_from_store(spark, tmp_path):
    save_readings(store := Store(spark, tmp_path), 10)
    store.save(
        "own.links", spark.range(10).selectExpr("string(id) AS name", "id AS k"), "name"
    )
    links = {"stored": "own.links"}
    readings = {"stored": "own.readings"}
    config = {
        "dataset": {"query": "SELECT '7' AS name"},
        "crosswalks": [
            {"kind": "table", "name": "links", "rows": links, "levels": ["name", "k"]}
        ],
        "events": {
            "e": {"rows": readings, "entity": "k", "date": "day", "variables": ["v"]}
        },
        "sources": [{"kind": "visit", "name": "last", "events": "e"}],
    }
    min_query = {
        "query": "SELECT k, min(v) AS low FROM {t} GROUP BY k",
        "tables": {"t": readings},
    }
    config["sources"].append({"kind": "sql", "name": "Q", "keys": "k", **min_query})
    enriched_df = run_configured(spark, {**config, "store": str(tmp_path)})
    assert to_multiset(enriched_df) == to_multiset(
        [("7", 7, date(1970, 1, 4), 1, 31, 28)]
    )
    with pytest.raises(ConfigurationError, match="'own.readings' needs a store"):
        run_configured(spark, config)


@pytest.mark.usefixtures("no_broadcast")
def test_hot_key_rows_are_split_across_tasks_and_read_only_when_requested(spark, table):
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 7, id) AS `a.k`", "id"
    )
    buckets = SkewAwareBuckets(df, ["a.k"])
    keys_df = table("`a.k` int", (7,), (7,), (8,), (9,), (None,))
    with recording(spark) as metrics:
        actual = buckets.requested(keys_df).toArrow()["id"].to_pylist()
    assert sorted(actual) == sorted([7, 8, *range(0, 90_000, 3)])
    assert max(metrics.rows_by_task("FileScan")) < 30_000 / 4
    with recording(spark) as metrics:
        assert to_multiset(
            buckets.requested(keys_df.where("`a.k` > 7"))
        ) == to_multiset([(8, 8)])
    assert metrics.rows_read <= 2 * PAGE_ROWS


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    "entity", ["if(id % 3 = 0, 7, id % 500)", "7L"], ids=["a third", "all"]
)
def test_batch_enrichment_matches_timestamped_visits_for_hot_key(spark, entity):
    df = spark.range(6000).selectExpr(
        f"{entity} AS k", "timestamp_seconds(id) AS at", "id AS v"
    )
    source = VisitSource(
        "last", Events(df, "k", "at", "v"), TimeWindow("before", ref_date="ref")
    )
    batch_df = spark.range(12).selectExpr("id % 4 + 5 AS k", "id * 600 AS second")
    enrichment = Enrichment(source, separator="_").for_batches()
    actual = enrichment.apply(
        batch_df.withColumn("ref", F.timestamp_seconds("second"))
    ).collect()
    events = df.select("k", "v").collect()
    assert len(actual) == 12
    for row in actual:
        earlier_values = (
            value for key, value in events if key == row.k and value < row.second
        )
        assert row.last_avg_v == max(earlier_values, default=None)


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("tables", [2, UNION_TABLE_THRESHOLD + 1])
@pytest.mark.parametrize(
    "hot_key", ["string(id % 4100)", "'7'", "NULL"], ids=["none", "7", "null"]
)
def test_census_tables_are_not_shuffled_or_scanned_for_duplicates(
    spark, tmp_path, tables, hot_key
):
    def make_census_spec(index: int) -> TableSpec:
        areas_df = spark.range(4000).where(f"id % 11 <> {index}")
        return TableSpec(
            lambda: areas_df.selectExpr("string(id) oa", f"double(id + {index}) v"),
            "oa",
        )

    store = Store(spark, tmp_path)
    specs = {f"census2011.t{index}": make_census_spec(index) for index in range(tables)}
    store.build(specs, independent=True)
    oa_expr = f"if(id % 3 = 0, {hot_key}, string(id % 4100)) AS oa"
    input_df = materialize(
        spark.range(60_000, numPartitions=1).selectExpr("id", oa_expr)
    )
    with session_settings(spark, FULL_PATHS_CONF), recording(spark) as planning_metrics:
        enriched_df = Enrichment(
            StoredAreas(store).census(), on_missing="ignore"
        ).apply(input_df)
    # Only the row matching a hot key is prefetched.
    assert planning_metrics.scans_of("census2011/") == (
        tables if hot_key == "'7'" else 0
    )
    with session_settings(spark, FULL_PATHS_CONF), recording(spark) as metrics:
        result_pdf = (
            enriched_df.withColumn("task", F.spark_partition_id()).toArrow().to_pandas()
        )
    assert (
        metrics.scans_of("census2011/"),
        metrics.shuffled_scans_of("census2011/"),
    ) == (tables, 0)
    assert sorted(result_pdf.id) == list(range(60_000))
    assert result_pdf.task.value_counts().max() < 0.3 * len(result_pdf)
    area_ids = result_pdf.oa.astype(float)
    for index in range(tables):
        expected = (area_ids + index).where(
            (area_ids < 4000) & (area_ids % 11 != index)
        )
        assert result_pdf[f"Census11_t{index}.v"].equals(expected)


@pytest.mark.usefixtures("no_broadcast")
def test_low_bucket_count_does_not_limit_join_parallelism(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.save("own.t", spark.range(9000).selectExpr("id", "-id AS v"), "id", buckets=2)
    enriched_df = Enrichment(TableSource("S", "id", store.open("own.t"))).apply(
        spark.range(9000)
    )
    assert enriched_df.select(F.spark_partition_id()).distinct().count() == 8
