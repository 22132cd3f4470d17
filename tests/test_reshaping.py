"""Tests for schema conformance, unions, joins, pivots and column naming."""

import pytest
from pyspark.sql import functions as F

from rowgraft.analytics.crime import compute_crime_rates_by_level
from rowgraft.errors import InputError
from rowgraft.loaders.census import CENSUS_NAMING_RULE
from rowgraft.loaders.deprivation import DEPRIVATION_NAMING_RULE
from rowgraft.operators import headers
from rowgraft.operators.combine import full_outer_join, union_with_label
from rowgraft.operators.conform import conform_columns, infer_types, rename_by_position
from rowgraft.operators.levels import best_fit_lookup
from rowgraft.operators.pivot import (
    normalize_incidents,
    unpivot_to_long,
    collect_pivot_values,
    get_total_column_years,
    pivot_by_year,
)
from tests.comparing import to_multiset, session_settings


@pytest.fixture
def pivot(table):
    def build_pivot(*rows, counted="id"):
        raw_df = table("id string, month string, lsoa string, kind string", *rows)
        incidents_df = normalize_incidents(
            raw_df, area="lsoa", month="month", category="kind", counted=counted
        )
        return pivot_by_year(incidents_df, "lsoa")

    return build_pivot


@pytest.fixture
def header_table(spark):
    return lambda *labels: headers.build_header_table(spark, {"t": labels}, kept=labels)


@pytest.mark.usefixtures("any_size")
def test_yearly_pivot_counts_ids_and_fills_gaps_with_zero(pivot):
    wide_df = pivot(
        ("a", "2018-01", "L1", "Burglary"),
        ("a", "2018-02", "L1", "BURGLARY "),
        (None, "2018-03", "L1", "Rowdy-street conduct"),
        ("b", "2018-04", "L1", None),
        ("c", "2019-01", "L2", "Burglary"),
        ("d", "2019-01", None, "Arson"),
        ("e", "2019/01", "L3", "Arson"),
    )
    category_columns = ["Burglary-2018", "Burglary-2019", "RowdyStreetConduct-2018"]
    assert wide_df.columns == ["lsoa", *category_columns, "Total-2018", "Total-2019"]
    assert to_multiset(wide_df) == to_multiset(
        [("L1", 2, 0, 0, 3, 0), ("L2", 0, 1, 0, 0, 1)]
    )


def test_pivot_can_count_rows_with_null_ids(pivot):
    wide_df = pivot((None, "2018-03", "L1", "Noise"), counted=F.lit(1))
    assert to_multiset(wide_df) == to_multiset([("L1", 1, 1)])


def test_pivot_without_valid_incidents_returns_only_key_column(pivot):
    wide_df = pivot(("a", None, "L1", "Arson"))
    assert (wide_df.columns, wide_df.count()) == (["lsoa"], 0)


def test_pivot_resolves_case_insensitive_column_name_collisions(pivot):
    categories = ["shop lifting", "shoplifting", "shoplifting", "total"]
    wide_df = pivot(*(("a", "2018-01", "L1", category) for category in categories))
    assert len({name.lower() for name in wide_df.columns}) == 5
    assert to_multiset(
        unpivot_to_long(wide_df, "lsoa", "title", "n", "bigint").drop("lsoa")
    ) == to_multiset(
        [
            ("ShopLifting-2018", 1),
            ("Shoplifting-2018", 2),
            ("Total-2018", 1),
            ("Total-2018", 4),
        ]
    )


def test_rejects_too_many_pivot_values(spark):
    with pytest.raises(InputError, match="pivotMaxValues"):
        collect_pivot_values(spark.range(20_000))


def test_pivot_limit_applies_to_output_columns_not_raw_labels_or_rows(
    spark, table, pivot
):
    padded_rows = [
        ("id", "2017-01", "A", "theft" + " " * spaces) for spaces in range(9)
    ]
    yearly_df = spark.range(9).selectExpr(
        "'A' AS lsoa", "string(id) AS year", "id AS incidents"
    )
    with session_settings(spark, {"spark.sql.pivotMaxValues": "3"}):
        assert to_multiset(pivot(*padded_rows)) == to_multiset([("A", 9, 9)])
        areas_df = table("lsoa string, lad string, residents bigint", ("A", "D", 10))
        assert compute_crime_rates_by_level(yearly_df, areas_df).count() == 27


def test_total_columns_keep_their_names_when_category_is_named_total(pivot):
    wide_df = pivot(("a", "2017-01", "A", "Total"), ("b", "2017-01", "A", "Theft"))
    assert wide_df.columns == ["lsoa", "Theft-2017", "Total-2017#2", "Total-2017"]
    assert to_multiset(wide_df) == to_multiset([("A", 1, 1, 2)])
    assert get_total_column_years(wide_df) == {"Total-2017": "2017"}


def test_unpivot_preserves_nulls_and_special_characters_in_names(table):
    wide_df = table("k int, `it's.a\\b` int, c int", (1, None, 3))
    long_df = unpivot_to_long(wide_df, "k", "name", "v", "int")
    assert to_multiset(long_df) == to_multiset([(1, "it's.a\\b", None), (1, "c", 3)])
    assert (
        unpivot_to_long(wide_df.select("k"), "k", "name", "v", "int").dtypes
        == long_df.dtypes
    )


def test_conform_ignores_missing_columns_only_when_optional(table):
    df = table("a int, b int, c int")
    conformed_df = conform_columns(
        df, "f", rename={"a": "x", "gone": "y"}, drop=["b"], drop_if_present=["gone"]
    )
    assert conformed_df.columns == ["x", "c"]
    with pytest.raises(InputError, match="gone"):
        conform_columns(df, "f", drop=["gone"])
    with pytest.raises(InputError, match="should have 2 columns"):
        rename_by_position(df, "f", ["x", "y"])


def test_inferred_types_fit_all_values_and_keep_codes_as_strings(table):
    columns = {
        "key": ("1", "2", "string"),
        "whole.number": ("-12", None, "bigint"),
        "fraction": ("3", "2.5e3", "double"),
        "flag": ("TRUE", "false", "boolean"),
        "day": ("2020-02-29", None, "date"),
        "no_day": ("2020-02-29", "2021-02-29", "string"),
        "code": ("7", "007", "string"),
        "long_code": ("7", "9" * 20, "string"),
        "empty": (None, None, "string"),
    }
    first_row, second_row, expected_types = zip(*columns.values(), strict=True)
    raw_df = table(
        ", ".join(f"`{name}` string" for name in columns), first_row, second_row
    )
    assert infer_types(raw_df, keep="key").dtypes == list(
        zip(columns, expected_types, strict=True)
    )


def test_union_matches_columns_by_name(table):
    dfs_by_label = {
        "old": table("a int, b int", (1, 2), (1, 2)),
        "new": table("c int, a int", (3, 4)),
    }
    assert to_multiset(union_with_label(dfs_by_label, "part")) == to_multiset(
        [("old", 1, 2, None), ("old", 1, 2, None), ("new", 4, None, 3)]
    )


def test_full_outer_join_keeps_unmatched_keys_and_drops_null_keys(table):
    dfs = [
        table("k string, a int", ("x", 1), (None, 9)),
        table("k string, b int", ("y", 2), (None, 9)),
        table("k string, c int", ("y", 3), ("x", None)),
    ]
    assert to_multiset(full_outer_join(dfs, "k")) == to_multiset(
        [("x", 1, None, None), ("y", None, 2, 3)]
    )


def test_best_fit_picks_most_frequent_parent_and_breaks_ties_by_lowest_code(table):
    lads_by_oa = {"O1": ["B", "B", "A"], "O2": ["B", "A", None, None], "O3": [None]}
    lookup_df = table(
        "oa string, lad string",
        *((oa, lad) for oa in lads_by_oa for lad in lads_by_oa[oa]),
    )
    assert to_multiset(best_fit_lookup(lookup_df, "oa", ["lad"])) == to_multiset(
        [("O1", "B"), ("O2", "A")]
    )


def test_short_names_follow_column_order(header_table):
    dictionary_df = headers.build_data_dictionary(
        header_table("Two cats", "geography code"), CENSUS_NAMING_RULE
    )
    assert headers.validate_short_names(dictionary_df) == {"t": ["TC", "oa"]}


@pytest.mark.parametrize(
    ("labels", "complaint"),
    [(["Two cats", "Tame cows"], "repeated"), (["a " * 61], "over 60")],
)
def test_rejects_invalid_short_names(header_table, labels, complaint):
    with pytest.raises(InputError, match=complaint):
        headers.validate_short_names(
            headers.build_data_dictionary(header_table(*labels), CENSUS_NAMING_RULE)
        )


def test_header_report_evaluates_each_naming_rule(header_table):
    headers_df = header_table("Mean age", "Median age")
    report_df = headers.header_report(
        headers_df, [DEPRIVATION_NAMING_RULE, CENSUS_NAMING_RULE], by="table_name"
    )
    assert to_multiset(report_df) == to_multiset(
        [("t", "plain", 2, 1, 2, False), ("t", "census", 2, 2, 7, True)]
    )
