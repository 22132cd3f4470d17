"""Tests for join key quality reports and the validation checks that fail a run."""

import pytest

from rowgraft.errors import DuplicateKeyError, LookupSizeError, MissingKeyError
from rowgraft.operators import checks
from rowgraft.operators.joins import distinct_keys, requested_rows
from tests.comparing import to_multiset


@pytest.fixture
def keys(table):
    return lambda *values: table("k string", *((value,) for value in values))


def test_missing_keys_are_counted_per_source_and_column(table):
    df = table("a string, b int", ("", None), (None, None), ("x", 1))
    report_df = checks.missing_key_report(df, {"one": "a", "both": ["a", "b"]})
    assert to_multiset(report_df) == to_multiset(
        [("one", "a", 1, 3), ("both", "a", 1, 3), ("both", "b", 2, 3)]
    )
    with pytest.raises(MissingKeyError, match=r"a \(1\); b \(2\)"):
        checks.require_complete_keys(df, ["a", "b"])


def test_reports_return_zero_counts_for_empty_tables(keys):
    assert to_multiset(checks.missing_key_report(keys(), {"s": "k"})) == to_multiset(
        [("s", "k", 0, 0)]
    )
    assert to_multiset(checks.lookup_size_report(keys(), keys(), "k")) == to_multiset(
        [(0, 0, False)]
    )
    checks.require_complete_keys(keys(), "k")


def test_only_requested_duplicates_are_reported(keys):
    source_df = keys("a", "a", "a", "b", "b", "c", None, None)
    requests_df = keys("a", "a", "c", "c", None)
    assert to_multiset(
        checks.duplicate_key_report(source_df, requests_df, "k")
    ) == to_multiset([("a", 3, 2)])
    checks.require_unique_keys("s", source_df, keys("c", None), "k")


def test_duplicate_key_error_limits_example_keys(spark):
    duplicates_df = spark.range(200).selectExpr("id DIV 2 AS k")
    with pytest.raises(DuplicateKeyError) as exc_info:
        checks.require_unique_keys("s", duplicates_df, duplicates_df, "k")
    assert exc_info.value.examples == [
        (key,) for key in range(checks.MAX_KEYS_IN_MESSAGE)
    ]


def test_duplicate_requests_increase_lookup_size_limit_but_not_result_size(keys):
    source_df = keys("a", "a", "a", "b")
    report_df = checks.lookup_size_report(source_df, keys("a", "a", "", None), "k")
    assert to_multiset(report_df) == to_multiset([(3, 3, False)])
    with pytest.raises(LookupSizeError, match="'s' returned 3 rows for 2 requested"):
        checks.require_lookup_size("s", source_df, keys("a", "a"), "k")


@pytest.mark.usefixtures("any_size")
def test_duplicate_requests_do_not_fan_out_source_rows(keys):
    result_df = requested_rows(
        keys("a", "a", "b", None), keys("a", "a", "a", "z", None), "k"
    )
    assert to_multiset(result_df) == to_multiset([("a",), ("a",)])


def test_distinct_keys_keeps_empty_string_unless_drop_empty_is_set(keys):
    df = keys("a", "a", "A", " ", "", None)
    assert to_multiset(distinct_keys(df, "k")) == to_multiset(
        [("a",), ("A",), (" ",), ("",)]
    )
    assert to_multiset(distinct_keys(df, "k", drop_empty=True)) == to_multiset(
        [("a",), ("A",), (" ",)]
    )
