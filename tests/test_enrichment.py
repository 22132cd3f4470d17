"""Tests for joining keyed sources: row preservation, column names and order, and key validation."""

from functools import partial

import pandas as pd
import pytest
from pyspark.sql import functions as F

from rowgraft import (
    Crosswalk,
    Enrichment,
    FunctionSource,
    TableSource,
    per_pandas_batch,
)
from rowgraft.errors import (
    ConfigurationError,
    DuplicateKeyError,
    InputError,
    LookupSizeError,
    MissingKeyError,
    UnreachableKeyError,
)
from tests.comparing import to_multiset


@pytest.fixture
def areas(table):
    rows = [
        ("P1", "O1", "M1"),
        ("P2", "O1", "M1"),
        ("P3", "O2", "M2"),
        ("P9", "O9", "M9"),
    ]
    lookup_df = table("pc string, oa string, msoa string", *rows)
    return Crosswalk("areas", lookup_df, ("pc", "oa", "msoa"))


@pytest.fixture
def income(table):
    rows = [("M1", 100), ("M9", 1), ("M9", 2), (None, 7)]
    return TableSource("Income", "msoa", table("msoa string, v int", *rows))


@pytest.fixture
def codes(table):
    return lambda *values: table("pc string", *((value,) for value in values))


@pytest.mark.usefixtures("any_size")
class TestKeys:
    def test_preserves_duplicate_rows_and_ignores_unrequested_duplicate_keys(
        self, areas, income, codes
    ):
        enriched_df = Enrichment(income, [areas]).apply(codes("P1", "P1", "P3"))
        assert enriched_df.columns == ["pc", "msoa", "Income.v"]
        assert to_multiset(enriched_df) == to_multiset(
            [("P1", "M1", 100), ("P1", "M1", 100), ("P3", "M2", None)]
        )

    def test_strict_mode_counts_null_derived_keys_as_missing(
        self, areas, income, codes
    ):
        with pytest.raises(
            MissingKeyError, match=r"msoa \(3, needed by Income\)"
        ) as exc_info:
            Enrichment(income, [areas]).apply(codes("P1", "ZZ", "", None))
        assert exc_info.value.counts == {"pc": 1, "msoa": 3}

    def test_report_mode_preserves_rows_and_null_keys_never_match(
        self, areas, income, codes, caplog
    ):
        enriched_df = Enrichment(income, [areas], on_missing="report").apply(
            codes("P1", "ZZ", None)
        )
        assert to_multiset(enriched_df) == to_multiset(
            [("P1", "M1", 100), ("ZZ", None, None), (None, None, None)]
        )
        assert "pc (1, needed by areas); msoa (2, needed by Income)" in caplog.text

    def test_duplicate_key_error_includes_source_and_key(self, areas, income, codes):
        with pytest.raises(DuplicateKeyError, match="'Income'.*M9") as exc_info:
            Enrichment(income, [areas]).apply(codes("P1", "P9"))
        assert exc_info.value.examples == [("M9",)]

    def test_detects_duplicates_when_sources_share_join_key(self, table, income):
        other_source = TableSource(
            "Other", "msoa", table("msoa string, w int", ("M1", 5), ("M9", 6))
        )
        enrichment = Enrichment([other_source, income])
        assert to_multiset(
            enrichment.apply(table("msoa string", ("M1",)))
        ) == to_multiset([("M1", 5, 100)])
        with pytest.raises(DuplicateKeyError, match="'Income'"):
            enrichment.apply(table("msoa string", ("M9",)))

    def test_composite_key_matches_on_all_columns(self, table):
        source_df = table(
            "area string, year int, n int", ("A", 1, 10), ("A", 2, 20), ("A", None, 30)
        )
        input_df = table(
            "year int, area string", (1, "A"), (3, "A"), (None, "A"), (1, "a")
        )
        source = TableSource("S", ("area", "year"), source_df)
        assert to_multiset(
            Enrichment(source, on_missing="ignore").apply(input_df)
        ) == to_multiset(
            [(1, "A", 10), (3, "A", None), (None, "A", None), (1, "a", None)]
        )

    def test_direct_join_matches_keys_missing_from_crosswalks(
        self, table, areas, income, codes
    ):
        notes = TableSource(
            "Notes", "pc", table("pc string, note string", ("ZZ", "new estate"))
        )
        enriched_df = Enrichment([income, notes], [areas], on_missing="ignore").apply(
            codes("ZZ")
        )
        assert to_multiset(enriched_df) == to_multiset(
            [("ZZ", None, None, "new estate")]
        )

    def test_join_key_can_come_from_another_source(self, table, income):
        homes_df = table("person int, msoa string", (1, "M1"))
        sources = [income, TableSource("Homes", "person", homes_df, prefix=False)]
        enriched_df = Enrichment(sources, on_missing="ignore").apply(
            table("person int", (1,), (2,))
        )
        assert enriched_df.columns == ["person", "Income.v", "msoa"]
        assert to_multiset(enriched_df) == to_multiset(
            [(1, 100, "M1"), (2, None, None)]
        )

    def test_match_count_includes_key_only_source(self, table, areas, codes):
        key_only_source = TableSource("Listed", "oa", table("oa string", ("O1",)))
        enriched_df = Enrichment(key_only_source, [areas], match_count="listed").apply(
            codes("P1", "P3")
        )
        assert to_multiset(enriched_df) == to_multiset(
            [("P1", "O1", 1), ("P3", "O2", 0)]
        )

    @pytest.mark.parametrize("keys", [("1", "01", "2"), ("1", "unknown")])
    def test_rejects_incompatible_join_key_types(self, table, keys):
        string_df = table("k string, v int", *((key, 7) for key in keys))
        bigint_df = table("k bigint, v int", (1, 7), (2, 7))
        for source_df, input_df in [(string_df, bigint_df), (bigint_df, string_df)]:
            source = TableSource("S", "k", source_df)
            crosswalk = Crosswalk("x", source_df, ("k", "v"))
            for operation in (
                Enrichment(source).apply,
                source.lookup,
                Enrichment(
                    TableSource("V", "v", bigint_df.limit(1)), [crosswalk]
                ).apply,
                partial(crosswalk.translate, origin="k", targets="v"),
            ):
                with pytest.raises(ConfigurationError, match="'k'.*same type"):
                    operation(input_df.select("k"))

    def test_matches_integer_keys_of_different_widths(self, table):
        sources = [
            TableSource(dtype, "k", table(f"k {dtype}, v int", (1, 7)))
            for dtype in ("short", "long")
        ]
        enriched_df = Enrichment(sources).apply(table("k int", (1,), (65_537,)))
        assert to_multiset(enriched_df) == to_multiset(
            [(1, 7, 7), (65_537, None, None)]
        )

    def test_empty_input_returns_all_columns(self, areas, income, codes):
        enriched_df = Enrichment(income, [areas]).apply(codes())
        assert (enriched_df.columns, enriched_df.count()) == (
            ["pc", "msoa", "Income.v"],
            0,
        )


def test_unmatched_key_is_not_treated_as_missing(table, income):
    assert to_multiset(
        Enrichment(income).apply(table("msoa string", ("ZZ",)))
    ) == to_multiset([("ZZ", None)])


def test_nan_key_is_treated_as_missing(table):
    source = TableSource(
        "S", "k", table("k double, v int", (float("nan"), 1), (2.0, 2))
    )
    input_df = table("k double", (float("nan"),), (2.0,))
    with pytest.raises(MissingKeyError):
        Enrichment(source).apply(input_df)
    enriched_df = Enrichment(source.unprefixed(), on_missing="ignore").apply(input_df)
    assert to_multiset(enriched_df.select("v")) == to_multiset([(None,), (2,)])


def test_cannot_derive_finer_grained_key(table, areas):
    source = TableSource("Census", "oa", table("oa string, n int"))
    with pytest.raises(UnreachableKeyError, match="oa"):
        Enrichment(source, [areas]).apply(table("msoa string", ("M1",)))


def test_source_groups_expand_in_order_after_derived_keys(table, areas, income, codes):
    def generate_census_sources():
        for name in ("b", "a"):
            yield TableSource(
                name, "oa", table("`x.y-1` int, oa string", (ord(name), "O1"))
            )

    enrichment = Enrichment(
        [generate_census_sources(), [income]],
        [areas],
        separator="_",
        match_count="matched",
    )
    enriched_df = enrichment.apply(codes("P1", "P3"))
    assert enriched_df.columns == [
        "pc",
        "oa",
        "msoa",
        "b_x.y-1",
        "a_x.y-1",
        "Income_v",
        "matched",
    ]
    assert to_multiset(enriched_df) == to_multiset(
        [("P1", "O1", "M1", 98, 97, 100, 3), ("P3", "O2", "M2", None, None, None, 0)]
    )


def test_sources_sharing_a_table_are_filtered_independently(table):
    source_df = table(
        "k int, file string, cells array<int>", (1, "a", [1, None]), (1, "b", [3])
    )
    columns = {"first": ("cells", 0), "second": ("cells", 1)}
    sources = [
        TableSource(name, "k", source_df, columns, where=F.col("file") == name)
        for name in "abc"
    ]
    enriched_df = Enrichment(sources).apply(table("k int", (1,)))
    assert to_multiset(enriched_df) == to_multiset([(1, 1, None, 3, None, None, None)])


@pytest.mark.parametrize("name", ["v", "V"])
def test_rejects_column_name_collisions(table, income, name):
    with pytest.raises(ConfigurationError, match="more than once"):
        Enrichment(income.unprefixed()).apply(
            table(f"msoa string, {name} int", ("M1", 1))
        )
    with pytest.raises(ConfigurationError, match="more than once"):
        Enrichment([income, income.select(**{name: "v"})]).apply(
            table("msoa string", ("M1",))
        )


def test_error_lists_all_missing_source_columns(table):
    with pytest.raises(InputError, match=r"\['k', 'b', 'c'\]"):
        TableSource("S", "k", table("a int"), ["a", "b", "c"])


def test_rejects_invalid_config(spark, income):
    with pytest.raises(ConfigurationError, match="on_missing"):
        Enrichment(income, on_missing="skip")
    with pytest.raises(TypeError, match="neither a source nor a group"):
        Enrichment(["income"])
    with pytest.raises(ConfigurationError, match="enrich_stream"):
        Enrichment(income).apply(spark.readStream.format("rate").load())


def test_lookup_accepts_list_of_keys(income):
    assert to_multiset(income.lookup(["M1", "M1", "unknown", None])) == to_multiset(
        [("M1", 100)]
    )


@pytest.mark.usefixtures("any_size")
def test_lookup_size_error_includes_returned_and_requested_counts(table):
    source_df = table("k int, v int", (1, 1), (1, 2), (1, 3))
    enrichment = Enrichment(TableSource("S", "k", source_df, check_size=True))
    with pytest.raises(LookupSizeError, match="'S' returned 3 rows for 2 requested"):
        enrichment.apply(table("k int", (1,), (1,)))


def test_function_source_receives_distinct_non_null_keys(codes):
    received_keys = []

    def add_key_length(keys_df):
        received_keys.extend(keys_df.collect())
        return keys_df.withColumn("n", F.length("pc"))

    enrichment = Enrichment(
        FunctionSource("Own", "pc", add_key_length), on_missing="ignore"
    )
    enriched_df = enrichment.apply(codes("P1", "P1", "", None))
    assert to_multiset(received_keys) == to_multiset([("P1",), ("",)])
    assert to_multiset(enriched_df) == to_multiset(
        [("P1", 2), ("P1", 2), ("", 0), (None, None)]
    )


def test_rejects_duplicate_keys_from_function_source(codes):
    source = FunctionSource(
        "Own", "pc", lambda keys_df: keys_df.selectExpr("*", "explode(array(1, 2))")
    )
    with pytest.raises(DuplicateKeyError, match="'Own'.*P1"):
        Enrichment(source).apply(codes("P1"))


def test_supports_pandas_input_and_transform(spark, areas, income):
    def halve_income(pdf):
        non_null_pdf = pdf.dropna()
        return pd.DataFrame(
            {"pc": non_null_pdf["pc"], "half": non_null_pdf["Income.v"] / 2}
        )

    input_df = spark.createDataFrame(pd.DataFrame({"pc": ["P1", "P3"]}))
    transform = per_pandas_batch(halve_income, "pc string, half double")
    assert to_multiset(
        Enrichment(income, [areas], transform=transform).apply(input_df)
    ) == to_multiset([("P1", 50)])


@pytest.mark.parametrize(
    ("rows", "expected"), [(0, []), (2, ["P1", "P2"]), (3, ["P1", "P2"])]
)
def test_preview_limits_rows_before_validation_and_filtering(
    areas, income, codes, rows, expected
):
    enrichment = Enrichment(
        income, [areas], transform=lambda df: df.where("`Income.v` > 0")
    )
    preview_df = enrichment.preview(
        codes("ZZ", "P3", "P2", "P9", "P1"), rows, order_by="pc"
    )
    assert sorted(row.pc for row in preview_df.collect()) == expected
