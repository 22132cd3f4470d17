"""Tests for mapping keys through crosswalks and deriving join keys missing from a dataset."""

from datetime import date

import pytest

from rowgraft import Crosswalk, derive_keys
from rowgraft.errors import ConfigurationError, DuplicateKeyError, UnreachableKeyError
from rowgraft.plans.routes import find_hops
from tests.comparing import to_multiset

LEVELS = ("pc", "oa", "lad")


@pytest.fixture
def lookup(table):
    return table(
        "pc string, oa string, lad string",
        ("P1", "O1", "D1"),
        ("P2", "O1", "D1"),
        ("P3", "O1", None),
        ("P4", "O2", "D1"),
        ("P5", "O2", "D2"),
        ("P6", None, "D3"),
    )


@pytest.fixture
def steps(table):
    """Return a factory for single-row crosswalks with one-letter levels, all set to 1."""

    def make_crosswalk(levels: str, **options) -> Crosswalk:
        df = table(", ".join(f"{level} int" for level in levels), (1,) * len(levels))
        return Crosswalk(levels, df, list(levels), **options)

    return make_crosswalk


def describe_hops(hops):
    return [(hop.crosswalk.name, hop.origin, "".join(hop.targets)) for hop in hops]


@pytest.mark.usefixtures("any_size")
class TestConflicts:
    def test_deduplicates_mappings_and_ignores_null_targets(self, table, lookup):
        keyed_df = derive_keys(
            table("oa string", ("O1",)), "lad", [Crosswalk("x", lookup, LEVELS)]
        )
        assert to_multiset(keyed_df) == to_multiset([("O1", "D1")])

    def test_rejects_requested_key_with_conflicting_targets(self, table, lookup):
        with pytest.raises(DuplicateKeyError, match="'areas'.*O2"):
            derive_keys(
                table("oa string", ("O2",)), "lad", [Crosswalk("areas", lookup, LEVELS)]
            )

    def test_detects_conflict_on_intermediate_key(self, table, lookup):
        homes_df = table("person int, oa string", (1, "O1"), (2, "O2"))
        crosswalks = [
            Crosswalk("homes", homes_df, ("person", "oa")),
            Crosswalk("areas", lookup, LEVELS),
        ]
        assert to_multiset(
            derive_keys(table("person int", (1,)), "lad", crosswalks)
        ) == to_multiset([(1, "O1", "D1")])
        with pytest.raises(DuplicateKeyError, match="'areas'.*O2"):
            derive_keys(table("person int", (2,)), "lad", crosswalks)

    def test_quarantined_key_is_logged_and_maps_to_null(self, table, lookup, caplog):
        crosswalk = Crosswalk("areas", lookup, LEVELS, on_conflict="set_aside")
        keyed_df = crosswalk.translate(
            table("oa string", ("O1",), ("O2",), (None,)), "oa", "lad"
        )
        assert to_multiset(keyed_df) == to_multiset(
            [("O1", "D1"), ("O2", None), (None, None)]
        )
        assert "['O2']" in caplog.text


def test_checks_conflicts_per_level_for_duplicate_finest_key(table):
    df = table(
        "pc string, oa string, lad string", ("P1", "O1", "D1"), ("P1", "O2", "D1")
    )
    crosswalk = Crosswalk("areas", df, LEVELS, on_conflict="set_aside")
    keyed_df = derive_keys(table("pc string", ("P1",)), LEVELS, [crosswalk])
    assert to_multiset(keyed_df) == to_multiset([("P1", None, "D1")])


def test_writes_all_quarantined_keys(spark, caplog):
    df = spark.range(101).selectExpr("id DIV 2 AS person", "id AS home")
    crosswalk = Crosswalk("homes", df, ("person", "home"), on_conflict="set_aside")
    derive_keys(df.select("person"), "home", [crosswalk])
    (message,) = caplog.messages
    assert "50 person keys" in message
    assert to_multiset(spark.read.parquet(message.split()[-1])) == to_multiset(
        [(n, ["home"]) for n in range(50)]
    )


def test_returns_null_for_empty_crosswalk_or_conflicting_date_key(table, caplog):
    day = date(2020, 1, 1)
    for rows in ([], [(day, 1), (day, 2)]):
        mapping_df = table("day date, week int", *rows)
        crosswalk = Crosswalk(
            "weeks", mapping_df, ("day", "week"), ordered=False, on_conflict="set_aside"
        )
        assert to_multiset(
            crosswalk.translate(table("day date", (day,)), "day", "week")
        ) == to_multiset([(day, None)])
    assert caplog.text.count(repr([day])) == 1


def test_conflict_report_counts_targets(lookup):
    assert to_multiset(Crosswalk("areas", lookup, LEVELS).conflicts()) == to_multiset(
        [("oa", "lad", "O2", 2)]
    )


@pytest.mark.parametrize(
    ("origin", "target"), [("oa", "pc"), ("oa", "oa"), ("oa", "ward"), ("ward", "oa")]
)
def test_rejects_finer_equal_and_unknown_levels(lookup, origin, target):
    with pytest.raises(ConfigurationError):
        Crosswalk("areas", lookup, LEVELS).mapping(origin, target)


def test_unordered_crosswalk_is_bidirectional(lookup):
    crosswalk = Crosswalk("peers", lookup.filter("lad = 'D2'"), LEVELS, ordered=False)
    assert to_multiset(crosswalk.mapping("lad", ["pc", "oa"])) == to_multiset(
        [("D2", "P5", "O2")]
    )


def test_keys_derived_from_same_column_share_one_hop(steps):
    assert describe_hops(find_hops(["a"], ["d", "b", "a"], [steps("abcd")])) == [
        ("abcd", "a", "bd")
    ]


def test_selects_route_with_fewest_hops(steps):
    crosswalks = [steps("ab"), steps("bc"), steps("cd"), steps("ax"), steps("xd")]
    assert describe_hops(find_hops(["a"], ["d"], crosswalks)) == [
        ("ax", "a", "x"),
        ("xd", "x", "d"),
    ]


def test_breaks_ties_by_column_then_crosswalk_order(steps):
    crosswalks = [steps("bz"), steps("ayz"), steps("az")]
    assert describe_hops(find_hops(["b", "a"], ["z"], crosswalks)) == [
        ("ayz", "a", "z")
    ]


@pytest.mark.usefixtures("any_size")
def test_multi_hop_route_retains_intermediate_keys(table, steps):
    crosswalks = [steps("de"), steps("dc", ordered=False), steps("bc"), steps("ab")]
    keyed_df = derive_keys(table("a int", (1,), (2,)), ["e", "b"], crosswalks)
    assert keyed_df.columns == list("abcde")
    assert to_multiset(keyed_df) == to_multiset(
        [(1, 1, 1, 1, 1), (2, None, None, None, None)]
    )


def test_error_lists_all_unreachable_keys(steps):
    with pytest.raises(UnreachableKeyError, match=r"\['a', 'z'\]"):
        find_hops(["b"], ["z", "c", "a"], [steps("abc")])
