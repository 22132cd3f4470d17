"""Tests for person-time and area coarsening for disclosure control, using hand-computed results."""

from datetime import date

import pytest

from rowgraft.analytics.disclosure import coarsen_areas
from rowgraft.analytics.person_time import build_disjoint_spells, split_by_year
from rowgraft.errors import ConfigurationError
from rowgraft.queries.cohort import release_coarsened_extract
from tests.comparing import to_multiset


def test_each_observed_day_is_counted_once_in_its_calendar_year(table):
    periods = [
        (1, "2019-12-30", "2020-01-10"),
        (1, "2019-12-30", "2019-12-31"),
        (1, "2020-01-02", "2020-01-03"),
        (1, "2020-01-08", "2020-01-12"),
        (1, "2020-06-01", "2020-05-01"),
        (2, "2019-12-31", "2021-01-01"),
        (3, None, "2020-01-01"),
        (None, "2020-01-01", "2020-01-01"),
    ]
    parsed_periods = [
        (person_id, *(day and date.fromisoformat(day) for day in days))
        for person_id, *days in periods
    ]
    spells = build_disjoint_spells(
        table("who int, a date, b date", *parsed_periods), "who", "a", "b"
    )
    assert to_multiset(
        split_by_year(spells, "a", "b").groupBy("who", "year").sum("days")
    ) == to_multiset(
        [(1, 2019, 2), (1, 2020, 12), (2, 2019, 1), (2, 2020, 366), (2, 2021, 1)]
    )


def test_people_assigned_to_fine_area_are_excluded_from_coarse_counts(table):
    rows = [
        (1, "a", "X"),
        (2, "a", "X"),
        (None, "a", None),
        (3, "b", "X"),
        (3, "b", "X"),
    ]
    rows += [(4, "c", "Y"), (5, None, "Y"), (6, None, None), (7, None, None)]
    records = table("who int, fine string, coarse string", *rows).selectExpr(
        "*", "1 f", "2 c"
    )
    levels = ("fine", "coarse")
    coarsened_df = coarsen_areas(
        records, levels, "who", 2, {"f": "fine", "c": "coarse"}
    )
    assert coarsened_df.columns == ["f", "c", "level", "area", "people"]
    suppressed_row = (None,) * 5
    assert to_multiset(coarsened_df) == {
        (1, 2, "fine", "a", 2): 3,
        (None, 2, "coarse", "Y", 2): 2,
        suppressed_row: 4,
    }
    with pytest.raises(ConfigurationError):
        coarsen_areas(records, levels, "who", 0)


def test_released_extract_excludes_person_identifiers_and_small_groups(
    spark, tiny_extract, tmp_path
):
    release_coarsened_extract(spark, tiny_extract, tmp_path, least_people=25)
    saved_df = spark.read.parquet(str(tmp_path / "extract"))
    assert saved_df.columns == [
        "record_id",
        "level",
        "area",
        "people",
        "imd",
        "total_income",
    ]
    assert saved_df.agg({"people": "min"}).first()[0] >= 25
