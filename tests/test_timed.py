"""Tests for time-window lookups against hand-computed cases and a brute-force reference."""

import random
import statistics
from bisect import bisect_left, bisect_right
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from rowgraft import Enrichment, Events, PeriodSource, TimeWindow, VisitSource
from rowgraft.errors import ConfigurationError, MissingKeyError
from rowgraft.functions import aggregates as agg
from rowgraft.operators import instants
from rowgraft.operators.time_window import ANCHORS_BY_MODE
from rowgraft.queries.timed import QUARTILES, timed_period_quantiles
from tests.comparing import to_multiset, fetch_rows, session_settings
from tests.recording import recording


def window(mode: str, delay: float = 0) -> TimeWindow:
    return TimeWindow(
        mode, **{anchor: anchor for anchor in ANCHORS_BY_MODE[mode]}, delay=delay
    )


def make_january_date(day: int | None) -> date | None:
    return day and date(2020, 1, day)


def is_event_in_window(event_time, record: dict, time_window: TimeWindow) -> bool:
    """Return whether an event falls in a record's window (reference logic for each mode)."""
    if event_time is None or any(
        record[anchor] is None for anchor in time_window.anchors
    ):
        return False
    delay = timedelta(days=int(time_window.delay))
    match time_window.mode:
        case "before":
            return event_time < record["ref_date"] + delay
        case "after":
            return event_time > record["ref_date"] + delay
        case "between":
            return (
                record["begin_date"] + delay <= event_time <= record["end_date"] + delay
            )
        case "outside":
            return event_time < record["begin_date"] or event_time > record["end_date"]
    return True


def get_matching_events(
    events: list[tuple], record: dict, time_window: TimeWindow
) -> list[tuple]:
    return [
        (event_time, value)
        for person, event_time, value in events
        if person is not None
        and person == record["person"]
        and is_event_in_window(event_time, record, time_window)
    ]


def answer(record: dict, source) -> list:
    return [
        value for name, value in record.items() if name.startswith(f"{source.name}.")
    ]


def generate_random_case(table, time_type: str):
    """Generate events and records around the Unix epoch, with ties, nulls and one skewed key."""
    rng = random.Random(time_type)

    def random_time():
        if rng.random() < 0.08:
            return None
        if time_type == "date":
            return date(1970, 1, 1) + timedelta(days=rng.randint(-70, 70))
        jitter_us = rng.choice([0, 0, 0, -1, 1, 999_999, 1_000_000, 2_500_000])
        return datetime(1970, 1, 1) + timedelta(
            hours=6 * rng.randint(-9, 9), microseconds=jitter_us
        )

    def random_person_id():
        return rng.choice([0, 0, 0, 0, None, *range(1, 9)])

    events = [
        (random_person_id(), random_time(), rng.choice([None, *range(8)]))
        for _ in range(250)
    ]
    records = [
        (number, random_person_id(), random_time(), random_time(), random_time())
        for number in range(250)
    ]
    records += [
        (250, 77, *[events[0][1]] * 3),
        (251, events[1][0], *[events[1][1]] * 3),
    ]
    anchor_schema = (
        f"ref_date {time_type}, begin_date {time_type}, end_date {time_type}"
    )
    readings = Events(
        table(f"person int, at {time_type}, v int", *events), "person", "at", ["v"]
    )
    return events, readings, table(f"number int, person int, {anchor_schema}", *records)


@pytest.mark.parametrize(
    ("mode", "first", "delay", "busy", "seen_once"),
    [
        ("any", False, 0, (30, 1, 50), True),
        ("any", True, 0, (1, 1, 10), True),
        ("before", False, 0, (1, 1, 10), False),
        ("before", False, 1.9, (10, 3, 25.5), True),
        ("before", True, 1, (1, 1, 10), True),
        ("after", False, 0, (30, 1, 50), False),
        ("after", True, -0.9, (20, 1, 40), False),
        ("after", True, -1, (10, 3, 25.5), True),
        ("between", True, 0, (10, 3, 25.5), True),
        ("between", False, 0, (20, 1, 40), True),
        ("between", False, 10, (30, 1, 50), False),
        ("outside", True, 0, (1, 1, 10), False),
        ("outside", False, 10, (30, 1, 50), False),
    ],
)
def test_window_bounds_and_ties(table, mode, first, delay, busy, seen_once):
    day_values = [
        (1, 10),
        (10, 20),
        (10, 31),
        (10, None),
        (20, 40),
        (30, 50),
        (None, 99),
    ]
    rows = [
        *(("A", make_january_date(day), value) for day, value in day_values),
        ("B", make_january_date(10), 7),
    ]
    readings = Events(table("id string, day date, v int", *rows), "id", "day", ["v"])
    records_df = table(
        "id string, ref_date date, begin_date date, end_date date",
        *(
            (
                person,
                make_january_date(10),
                make_january_date(10),
                make_january_date(20),
            )
            for person in "ABC"
        ),
    )
    source = VisitSource("s", readings, window(mode, delay), first=first, prefix=False)
    enriched_df = Enrichment(source).apply(records_df)
    no_match = (None, None, None)
    assert to_multiset(
        enriched_df.select("id", "condition_date", "amt_measures", "avg_v")
    ) == to_multiset(
        [
            ("A", make_january_date(busy[0]), *busy[1:]),
            ("B", *((make_january_date(10), 1, 7) if seen_once else no_match)),
            ("C", *no_match),
        ]
    )


@pytest.mark.usefixtures("any_size")
@pytest.mark.parametrize("kind", ["date", "timestamp_ntz"])
@pytest.mark.parametrize("first", [False, True])
def test_visits_match_brute_force(table, kind, first):
    events, readings, records_df = generate_random_case(table, kind)
    sources = [
        VisitSource(f"{mode}{delay}", readings, window(mode, delay), first=first)
        for mode in ANCHORS_BY_MODE
        for delay in ((-3, 0, 2) if kind == "date" else (-1,))
    ]
    enriched_rows = (
        Enrichment(sources, on_missing="ignore").apply(records_df).toArrow().to_pylist()
    )
    assert sorted(record["number"] for record in enriched_rows) == list(
        range(records_df.count())
    )
    for record in enriched_rows:
        for source in sources:
            matches = get_matching_events(events, record, source.window)
            visit_time = (min if first else max)(
                (event_time for event_time, _ in matches), default=None
            )
            tied_values = [
                value for event_time, value in matches if event_time == visit_time
            ]
            non_null_values = [value for value in tied_values if value is not None]
            mean = (
                sum(non_null_values) / len(non_null_values) if non_null_values else None
            )
            assert answer(record, source) == [
                visit_time,
                len(tied_values) or None,
                mean,
            ], source.name


@pytest.mark.usefixtures("any_size")
@pytest.mark.parametrize(
    "modes", [["any"], ["between"], list(ANCHORS_BY_MODE)], ids=" ".join
)
@pytest.mark.parametrize("kind", ["date", "timestamp_ntz"])
@pytest.mark.parametrize("sketched", [False, True], ids=["running", "sketched"])
def test_period_aggregates_match_brute_force(table, modes, kind, sketched):
    events, readings, records_df = generate_random_case(table, kind)
    aggregates = {
        "rows": agg.count(),
        "days": agg.active_days(),
        "high": agg.count_if(F.col("v") > 5),
        "total": agg.total("v"),
        "least": agg.minimum("v"),
        "most": agg.maximum("v"),
        "mean": agg.mean("v"),
        "spread": agg.standard_deviation("v"),
    }
    if sketched:
        aggregates |= {
            "kinds": agg.distinct_count("v"),
            "median": agg.quantiles("v", 0.5),
        }
    sources = [
        PeriodSource(f"{mode}{delay}", readings, window(mode, delay), aggregates)
        for mode in modes
        for delay in ((-3, 20) if mode == "between" and len(modes) > 1 else (2,))
    ]
    enriched_rows = (
        Enrichment(sources, on_missing="ignore").apply(records_df).toArrow().to_pylist()
    )
    assert sorted(record["number"] for record in enriched_rows) == list(
        range(records_df.count())
    )
    for record in enriched_rows:
        for source in sources:
            matches = get_matching_events(events, record, source.window)
            non_null_values = [value for _, value in matches if value is not None]
            active_days = {event_time.toordinal() for event_time, _ in matches}
            counts = [
                len(matches),
                len(active_days),
                sum(value > 5 for value in non_null_values),
            ]
            expected = [
                *(counts if matches else [None] * 3),
                *(
                    agg_fn(non_null_values) if non_null_values else None
                    for agg_fn in (sum, min, max, statistics.mean)
                ),
                statistics.stdev(non_null_values) if len(non_null_values) > 1 else None,
            ]
            actual = answer(record, source)
            if sketched:
                assert actual.pop() == (
                    [statistics.median_low(non_null_values)]
                    if non_null_values
                    else None
                )
                assert actual.pop() == (len(set(non_null_values)) if matches else None)
            assert actual == pytest.approx(expected), source.name


@pytest.mark.parametrize("kind", ["timestamp", "timestamp_ntz"])
def test_window_respects_time_of_day_across_dst_transition(spark, kind):
    def timestamp_expr(time: str) -> str:
        return f"CAST('2020-03-29 {time}' AS {kind})"

    with session_settings(spark, {"spark.sql.session.timeZone": "Europe/London"}):
        timestamps_sql = ", ".join(
            map(timestamp_expr, ["00:30", "02:10", "02:30", "12:00"])
        )
        readings = Events(
            spark.sql(f"SELECT 1 AS id, explode(array({timestamps_sql})) AS at"),
            "id",
            "at",
        )
        records_df = spark.sql(f"SELECT 1 AS id, {timestamp_expr('02:30')} AS ref_date")
        source = PeriodSource(
            "s", readings, window("before"), {"rows": agg.count()}, prefix=False
        )
        assert Enrichment(source).apply(records_df).first().rows == 2


def test_stddev_avoids_catastrophic_cancellation(table):
    rows = [(1, make_january_date(day), 1e9 + day) for day in (3, 4, 5)]
    readings = Events(table("id int, day date, v double", *rows), "id", "day")
    records_df = table(
        "id int, begin_date date, end_date date",
        (1, make_january_date(1), make_january_date(5)),
    )
    aggregates = {"spread": agg.standard_deviation("v")}
    sources = [
        PeriodSource(mode, readings, window(mode), aggregates)
        for mode in ("any", "between")
    ]
    assert Enrichment(sources).apply(records_df).first()[-2:] == pytest.approx((1, 1))


def test_non_mergeable_aggregate_is_named_in_error(table):
    readings = Events(table("id int, day date, v int"), "id", "day")
    with pytest.raises(ConfigurationError, match="middle.*median"):
        PeriodSource("s", readings, window("any"), {"middle": F.median("v")})


def test_sketches_stay_within_error_bounds_on_large_input(spark):
    day_expr = "date_from_unix_date(int(id % 50)) AS day"
    readings = Events(
        spark.range(200_000).selectExpr("1 AS k", day_expr, "id AS v"), "k", "day"
    )
    records_df = spark.sql(
        "SELECT 1 AS k, DATE '1970-01-01' begin_date, DATE '1970-01-25' end_date"
    )
    aggregates = {"middle": agg.quantiles("v", 0.5), "kinds": agg.distinct_count("v")}
    source = PeriodSource("s", readings, window("between"), aggregates, prefix=False)
    result = Enrichment(source).apply(records_df).first()
    assert result.middle[0] == pytest.approx(100_000, abs=2000)
    assert result.kinds == pytest.approx(100_000, rel=0.05)


@pytest.mark.usefixtures("any_size")
def test_quantile_job_stays_within_error_bounds_for_every_record(spark, small_extract):
    reference_sql = """
        SELECT record_id, coalesce(list(systolic ORDER BY systolic) FILTER (systolic NOTNULL), []),
               count(DISTINCT systolic), count(DISTINCT m.site_code)
        FROM cohort JOIN measurements m USING (identifier)
        WHERE measured_on BETWEEN begin_date AND end_date GROUP BY record_id"""
    expected = {
        record_id: rest for record_id, *rest in fetch_rows(small_extract, reference_sql)
    }
    rows = timed_period_quantiles(spark, small_extract).collect()
    assert [(len(rows),)] == fetch_rows(small_extract, "SELECT count(*) FROM cohort")
    for record_id, reading_count, *estimates in rows:
        values, *distinct_counts = expected.get(record_id, [[], None, None])
        assert reading_count == (len(values) if record_id in expected else None)
        assert estimates[3:] == (
            pytest.approx(distinct_counts, rel=0.05)
            if record_id in expected
            else distinct_counts
        )
        for quantile, estimate in zip(QUARTILES.values(), estimates[:3], strict=True):
            assert (estimate is None) == (not values)
            assert bisect_left(values, estimate) <= (quantile + 0.01) * len(values)
            assert bisect_right(values, estimate) >= (quantile - 0.01) * len(values)


def test_supports_custom_aggregates(table):
    rows = [
        (1, make_january_date(day), code)
        for day, code in [(2, "z"), (9, "b"), (20, "c"), (29, "a")]
    ]
    visits = Events(table("id int, day date, code string", *rows), "id", "day")
    latest_visit = agg.Part(F.max(F.struct("day", "code")), agg.MAX)
    last_code = agg.Aggregate([latest_visit], finish=lambda visit: visit["code"])
    source = PeriodSource(
        "s", visits, window("between"), {"last_code": last_code}, prefix=False
    )
    records_df = table(
        "id int, begin_date date, end_date date",
        (1, make_january_date(1), make_january_date(28)),
    )
    assert Enrichment(source).apply(records_df).first().last_code == "c"


@pytest.mark.parametrize("kind", ["date", "timestamp_ntz"])
def test_late_arriving_rows_do_not_change_baseline(table, kind):
    arrivals = [(1, 1, 10), (5, 5, 20), (5, 8, 40), (2, 9, 99), (7, 12, 70)]
    rows = [
        (1, make_january_date(day), datetime(2020, 1, arrival_day, 9), value)
        for day, arrival_day, value in arrivals
    ]
    events_df = table("id int, day date, came timestamp_ntz, v int", *rows)
    readings = Events(events_df, "id", "day", "v", received="came")
    as_of_rows = [
        (1, day, datetime(2020, 1, day, 18)) for day in (1, 5, 6, 8, 9, 12, 13)
    ]
    records_df = table("id int, n int, ref_date timestamp_ntz", *as_of_rows)
    records_df = records_df.withColumn("ref_date", F.col("ref_date").cast(kind))
    source = VisitSource("s", readings, window("before"), prefix=False)
    baseline_df = Enrichment(source).apply(records_df).select("n", "avg_v")
    assert dict(baseline_df.collect()) == {
        1: None,
        5: 10,
        6: 20,
        8: 20,
        9: 30,
        12: 30,
        13: 70,
    }


@pytest.mark.usefixtures("any_size")
def test_preserves_record_key_when_join_key_types_differ(table):
    readings = Events(
        table("id bigint, day date", (7, make_january_date(1))), "id", "day"
    )
    records_df = table(
        "id string, ref_date string", ("007", "2020-01-05"), ("unknown", "2020-01-05")
    )
    enriched_df = Enrichment(VisitSource("s", readings, window("before"))).apply(
        records_df
    )
    assert to_multiset(enriched_df) == to_multiset(
        [
            ("007", "2020-01-05", make_january_date(1), 1),
            ("unknown", "2020-01-05", None, None),
        ]
    )
    string_key_source = VisitSource(
        "s", Events(records_df, "id", "ref_date"), window("any")
    )
    with pytest.raises(ConfigurationError, match="same type"):
        Enrichment(string_key_source).apply(readings.table)


def test_source_supports_direct_key_lookup(table):
    readings = Events(
        table("id int, day date, v string", (1, make_january_date(1), " 4 ")),
        "id",
        "day",
        "v",
    )
    requests_df = table(
        "id int, ref_date date",
        (1, make_january_date(2)),
        (1, make_january_date(2)),
        (1, make_january_date(1)),
    )
    result_df = VisitSource("s", readings, window("before")).lookup(requests_df)
    assert to_multiset(result_df) == to_multiset(
        [(1, make_january_date(2), make_january_date(1), 1, 4)]
    )


def test_null_anchor_raises_missing_key_error(table):
    readings = Events(table("id int, day date"), "id", "day")
    with pytest.raises(MissingKeyError, match="ref_date"):
        Enrichment(VisitSource("s", readings, window("after"))).apply(
            table("id int, ref_date date", (1, None))
        )


@pytest.mark.parametrize(
    "settings",
    [
        {"mode": "during"},
        {"mode": "before"},
        {"mode": "any", "ref_date": "a"},
        {"mode": "after", "ref_date": "a", "end_date": "b"},
        {"mode": "between", "begin_date": "a"},
        {"mode": "outside", "begin_date": "a", "end_date": "b", "ref_date": "c"},
    ],
)
def test_rejects_unknown_modes_and_invalid_anchors(settings):
    with pytest.raises(ConfigurationError):
        TimeWindow(**settings)


def test_rejects_arrival_time_column_where_unsupported(table):
    readings = Events(
        table("id int, day date, came date"), "id", "day", received="came"
    )
    with pytest.raises(ConfigurationError):
        VisitSource("s", readings, window("after"))
    with pytest.raises(ConfigurationError):
        PeriodSource("s", readings, window("before"), {"rows": agg.count()})


@pytest.mark.usefixtures("any_size")
@pytest.mark.parametrize("in_batches", [False, True], ids=["once", "in batches"])
def test_hot_and_sparse_keys_match_brute_force(table, monkeypatch, in_batches):
    monkeypatch.setattr(instants, "EVENTS_PER_SEQUENCE", 40)
    events, readings, records_df = generate_random_case(table, "timestamp_ntz")
    aggregates = {"rows": agg.count(), "least": agg.minimum("v"), "mean": agg.mean("v")}
    sources = [
        PeriodSource(mode, readings, window(mode, 1), aggregates)
        for mode in ANCHORS_BY_MODE
    ]
    enrichment = Enrichment(sources, on_missing="ignore")
    enriched_rows = (
        (enrichment.for_batches() if in_batches else enrichment)
        .apply(records_df)
        .toArrow()
        .to_pylist()
    )
    assert sorted(record["number"] for record in enriched_rows) == list(
        range(records_df.count())
    )
    for record in enriched_rows:
        for source in sources:
            matches = get_matching_events(events, record, source.window)
            non_null_values = [value for _, value in matches if value is not None]
            expected_stats = (
                agg_fn(non_null_values) if non_null_values else None
                for agg_fn in (min, statistics.mean)
            )
            assert answer(record, source) == pytest.approx(
                [len(matches) or None, *expected_stats]
            )


@pytest.mark.usefixtures("no_broadcast")
def test_timestamps_do_not_inflate_shuffle_for_sparse_keys(spark):
    def timestamp_expr(seconds_expr: str, alias: str) -> str:
        return f"timestamp_seconds({seconds_expr}) AS {alias}"

    people_df = spark.range(3000).selectExpr("id", "id % 500 AS k")
    readings = Events(
        people_df.selectExpr("k", timestamp_expr("id * 1000", "at")), "k", "at"
    )
    anchor_exprs = {
        "ref_date": "id * 999",
        "begin_date": "id * 500",
        "end_date": "id * 1000",
    }
    records_df = people_df.selectExpr(
        "id", "k", *(timestamp_expr(expr, name) for name, expr in anchor_exprs.items())
    )
    aggregates = {"rows": agg.count()}
    sources = [
        PeriodSource(mode, readings, window(mode), aggregates)
        for mode in ANCHORS_BY_MODE
    ]
    with recording(spark) as metrics:
        enriched_rows = (
            Enrichment(sources, on_missing="ignore", separator="_")
            .apply(records_df)
            .collect()
        )
    assert [row.between_rows + (row.outside_rows or 0) for row in enriched_rows] == [
        6
    ] * 3000
    assert metrics.shuffled_rows < 3 * (3000 + 3000)
