"""Tests for column expressions on valid strings and synthetic malformed strings."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from rowgraft.functions import dates, geo, labels, numbers, postal
from tests.comparing import session_settings


@pytest.fixture
def check(table):
    """Return a helper that asserts a column function maps each string to its expected value."""

    def assert_outputs(column_fn, expected: dict) -> None:
        input_df = table("text string", *((text,) for text in expected))
        assert (
            dict(input_df.select("text", column_fn(F.col("text"))).collect())
            == expected
        )

    return assert_outputs


def test_camel_labels(check):
    check(
        labels.camel_label,
        {
            "Anti-social behaviour": "AntiSocialBehaviour",
            "ANTI-SOCIAL BEHAVIOUR ": "AntiSocialBehaviour",
            "Assault without injury": "AssaultWITHOUTInjury",
            "Allotment raid": "AllOTmentRaid",
            "Pedlar's café, class 2b": "PedlarSCaféClass2B",
            "Low values_measures": "Lows",
            "?": "",
            None: None,
        },
    )


def test_census_initialisms_preserve_distinguishing_words(check):
    check(
        labels.census_initialism,
        {
            "Pets: with 2 cats; measures: Value": "PWITH2C",
            "Pets: without cats; measures: Value": "PWITHOUTC",
            "Height: Mean Height; measures: Value": "HMEANH",
            "HEIGHT: MEDIAN HEIGHT; MEASURES: VALUE": "HMEDIANH",
            "Children's home": "CSH",
            "geography code": "GC",
        },
    )


def test_plain_initialisms(check):
    check(
        labels.plain_initialism,
        {"Sub-scale 10% Score": "SS10S", "Mean value (2011)": "MV2011"},
    )


def test_period_labels(check):
    check(
        lambda year: labels.period_label(F.lit("A"), year),
        {"17": "A-17", "": "A", None: "A"},
    )


def test_leading_year_extracts_digits_before_dash(check):
    check(
        dates.leading_year,
        {
            "2017-03": "2017",
            "2017-13": "2017",
            "07-x": "07",
            "2017/03": None,
            "M03-17": None,
        },
    )


def test_month_start_requires_strict_year_month_format(check):
    malformed = dict.fromkeys(
        ["2017-13", "2017-00", "2017-3", " 2017-03", "2017-03\n", "2017", ""]
    )
    check(dates.month_start, {"2017-03": date(2017, 3, 1), **malformed})


@pytest.mark.parametrize("zone", ["UTC", "Europe/London", "Pacific/Kiritimati"])
def test_offset_timestamps_are_independent_of_session_time_zone(spark, check, zone):
    invalid = dict.fromkeys(
        [
            "2017-02-30T10:00:00+00:00",
            "2017-01-01T10:00:00+18:01",
            "2017-01-01T10:00:00Z",
            None,
        ]
    )
    # The first timestamp's wall-clock time falls in the Europe/London daylight saving gap.
    dst_gap = "2017-03-26T01:30:00+00:00"
    year_boundary = "2017-01-01T00:15:00+05:30"
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        check(dates.written_day, {year_boundary: date(2017, 1, 1), **invalid})
        check(
            dates.utc_time, {year_boundary: datetime(2016, 12, 31, 18, 45), **invalid}
        )
        check(dates.utc_time, {dst_gap: datetime(2017, 3, 26, 1, 30)})


def test_shift_days_truncates_fractional_days_and_preserves_time(check):
    check(lambda col: dates.shift_days(col, -1.9), {"2020-03-01": date(2020, 2, 29)})
    check(
        lambda col: dates.shift_days(col, 1.9, "timestamp_ntz"),
        {"2020-02-29 13:00:00": datetime(2020, 3, 1, 13)},
    )


def test_number_parsing_accepts_only_plain_decimals(check):
    rejected = ["81,4", "81 kg", "1e2", "NaN", "81.", ".5", "\t81", "81\n"]
    check(
        numbers.parse_number,
        {" +81.40 ": 81.4, "-1": -1.0, **dict.fromkeys([" ", *rejected])},
    )
    check(
        numbers.number_status,
        {
            "7": "ok",
            " ": "missing",
            None: "missing",
            **dict.fromkeys(rejected, "rejected"),
        },
    )


def test_postal_codes(check):
    check(postal.compact_code, {"q1  0AA": "q10AA"})
    check(postal.cleaned_code, {" q1\t0\u00a0aa\n": "Q10AA"})
    check(
        lambda code: F.array(*postal.parse_postal_code(code).values()),
        {
            "QA1B2CD": ["QA", "QA1B", "QA1B 2"],
            "Q119NH": ["Q", "Q11", "Q11 9"],
            **dict.fromkeys(["Q1 0AA", "q10aa", "Q10AA\n", "Q0AA", ""], [None] * 3),
        },
    )


def test_great_circle_distance(spark):
    def compute_distance_metres(*coordinates: float) -> float:
        return (
            spark.range(1)
            .select(geo.great_circle_metres(*map(F.lit, coordinates)))
            .first()[0]
        )

    assert compute_distance_metres(0, 0, 90, 0) == pytest.approx(10_007_543.4)
    assert compute_distance_metres(0, 179.999, 0, -179.999) == pytest.approx(
        222.39, abs=0.01
    )
