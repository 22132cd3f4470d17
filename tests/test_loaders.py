"""Tests for loading published files into a store and enriching a dataset from that store."""

import shutil
from pathlib import Path

import pytest

from rowgraft import Enrichment, Store, StoredAreas, audit_store, compile_sources
from rowgraft.errors import ConfigurationError, InputError, OutputError
from rowgraft.io.batches import UpsertTable
from rowgraft.io.tables import SUCCESS_MARKER
from rowgraft.loaders.area_lookup import LOOKUP_TABLE
from rowgraft.loaders.compile_all import LOAD_JOBS, NAMESPACES
from rowgraft.loaders.police import (
    POLICE_FILE_TYPES,
    STREET,
    load_police_families,
    load_police_files,
    classify_files,
)
from rowgraft.loaders.refresh import YearlyTotals
from tests.comparing import to_multiset
from tests.files import (
    DEPRIVATION_HEADER,
    RAW_FILES,
    INCOME_HEADER,
    make_income_file,
    write_files,
    get_modification_times,
)
from tests.recording import recording

EXPECTED_ROW_COUNTS = [
    (*LOOKUP_TABLE.split("."), 2),
    ("public", "indexmultipledeprivation", 1),
    ("census2011", "homes", 1),
    ("census2011", "pets", 2),
    ("raw", "crimes_street", 4),
    ("raw", "crimes_outcomes", 1),
    ("raw", "crimes_stopsearch", 1),
    ("compiled", "income", 2),
    ("compiled", "crimes_street_type_yearly", 2),
    ("compiled", "crimes_outcomes_yearly", 1),
]
COLLIDING_HEADERS = "geography code,geography,Two cats,Tame cows\n"


@pytest.fixture(scope="module")
def downloads(tmp_path_factory):
    return write_files(tmp_path_factory.mktemp("street downloads"), RAW_FILES)


@pytest.fixture(scope="module")
def store(spark, downloads, tmp_path_factory):
    root = tmp_path_factory.mktemp("store")
    assert to_multiset(compile_sources(spark, "all", downloads, root)) == to_multiset(
        EXPECTED_ROW_COUNTS
    )
    return Store(spark, root)


def test_lookup_is_keyed_by_postal_code_without_spaces(store):
    lookup_df = StoredAreas(store).hierarchy().table
    assert lookup_df.columns == [
        "postal_code",
        "oa",
        "lsoa",
        "msoa",
        "lad",
        "FID",
        "pc",
    ]
    assert ("Q1  0AA", "O1", "L1", "M1", "D1", 1, "Q10AA") in to_multiset(lookup_df)


def test_income_files_are_joined_by_area(store):
    nulls = [None] * 4
    assert to_multiset(store.read("compiled.income")) == to_multiset(
        [
            ("M1", 0, 2, None, 4, *nulls, 2, 2, None, 4, *nulls),
            ("M2", *nulls, 1, 2, None, 4, *nulls, 3, 2, None, 4),
        ]
    )


def test_raw_police_tables_preserve_source_values(store):
    street_df = store.read("raw.crimes_street")
    assert (
        street_df.columns
        == "count month longitude latitude lsoa crime_type outcome".split()
    )
    assert ("c", "2019-02", None, None, "L2", "Burglary", None) in to_multiset(
        street_df
    )
    assert to_multiset(store.read("raw.crimes_stopsearch")) == to_multiset(
        [
            (
                "On foot",
                "yesterday",
                52.5,
                -1.5,
                "18-25",
                "A",
                "B",
                " Tools ",
                "Let go",
                True,
                None,
            )
        ]
    )


def test_data_dictionaries_map_short_names_to_source_headers(store):
    census, deprivation = (f"dictionary.{name}" for name in store.tables("dictionary"))
    assert ("pets", 5, "Pets: with 2 cats; measures: Value", "PWITH2C") in to_multiset(
        store.read(census)
    )
    assert to_multiset(
        store.read(deprivation).select("column_no", "short_name")
    ) == to_multiset([(1, "lsoa"), (5, "IOMDIS"), (6, "NR")])


@pytest.mark.usefixtures("any_size")
def test_enriches_postal_code_from_all_stored_sources(store, table):
    areas = StoredAreas(store)
    sources = [
        areas.income(),
        areas.deprivation("only_scores"),
        areas.crime(),
        areas.census(),
    ]
    enriched_df = Enrichment(sources, [areas.hierarchy()]).apply(
        table("pc string", ("Q10AA",))
    )
    (record,) = enriched_df.collect()
    assert record["Income.net_inc_bef_housing"] == 2
    assert [
        item for item in record.asDict().items() if not item[0].startswith("Income.")
    ] == [
        *(("pc", "Q10AA"), ("oa", "O1"), ("lsoa", "L1"), ("msoa", "M1")),
        ("IndexMultipleDeprivation.imd", 12.5),
        ("CrimesOutcome.CaseDropped-2018", 1),
        ("CrimesOutcome.Total-2018", 1),
        ("CrimesStreet.Burglary-2018", 2),
        ("CrimesStreet.Burglary-2019", 0),
        ("CrimesStreet.RowdyConduct-2018", 0),
        ("CrimesStreet.Total-2018", 2),
        ("CrimesStreet.Total-2019", 0),
        ("Census11_homes.HMEANS", None),
        ("Census11_pets.PWITH2C", 4),
    ]


def test_rejects_unknown_mode_unknown_measure_and_empty_store(spark, store, tmp_path):
    with pytest.raises(ConfigurationError, match="only_scores"):
        StoredAreas(store).deprivation("ranks")
    with pytest.raises(ConfigurationError, match="total_income"):
        StoredAreas(store).income(["wealth"])
    with pytest.raises(InputError, match="no census tables"):
        StoredAreas(Store(spark, tmp_path)).census()


def test_audit_checks_sources_against_hierarchy_without_writing(store):
    original_mtimes = get_modification_times(Path(store.root.path))
    assert to_multiset(audit_store(store)) == to_multiset(
        [
            ("census2011", "homes", "oa", 1, True, 0, 1),
            ("census2011", "pets", "oa", 2, True, 0, 0),
            ("compiled", "crimes_outcomes_yearly", "lsoa", 1, True, 0, 1),
            ("compiled", "crimes_street_type_yearly", "lsoa", 2, True, 0, 0),
            ("compiled", "income", "msoa", 2, True, 0, 0),
            ("public", "indexmultipledeprivation", "lsoa", 1, True, 0, 1),
        ]
    )
    assert get_modification_times(Path(store.root.path)) == original_mtimes


@pytest.mark.parametrize(
    "left_out", ["homes", SUCCESS_MARKER], ids=["absent", "unfinished"]
)
def test_missing_census_table_raises_with_table_name(spark, store, tmp_path, left_out):
    def get_ignored_names(folder: str, names: list[str]) -> list[str]:
        return [left_out] if "homes" in [*names, Path(folder).name] else []

    incomplete_store = Store(
        spark,
        shutil.copytree(store.root.path, tmp_path / "store", ignore=get_ignored_names),
    )
    assert [
        name
        for name, entry in incomplete_store.manifest().items()
        if not entry.finished
    ] == ["census2011.homes"]
    for operation in (
        StoredAreas(incomplete_store).census,
        lambda: audit_store(incomplete_store),
    ):
        with pytest.raises(InputError, match="table census2011.homes$"):
            operation()
    assert len(StoredAreas(incomplete_store).census(["pets"])) == 1


@pytest.mark.parametrize("name", LOAD_JOBS)
def test_load_does_not_overwrite_existing_table(store, downloads, name):
    job, path = LOAD_JOBS[name]
    with pytest.raises(OutputError, match="already exist"):
        job(store, downloads / path)


@pytest.mark.parametrize(
    ("name", "file", "content", "complaint"),
    [
        (
            "income",
            "1netannualincome.csv",
            make_income_file(2, header="a,b,c,d,e"),
            "MSOA name",
        ),
        (
            "income",
            "1netannualincome.csv",
            make_income_file(2, header=f"{INCOME_HEADER},x"),
            "have 5",
        ),
        ("area_lookup", "", "pcd7,oa11cd\n", "lsoa11cd"),
        ("deprivation", "", "LSOA code (2011),Score\n", "LSOA name"),
        ("deprivation", "", f"{DEPRIVATION_HEADER},Night Rate\n", "repeated"),
        ("census", "zoo.csv", COLLIDING_HEADERS, "repeated"),
        ("census", "zoo.csv", f"geography code,geography,{'a ' * 61}\n", "over 60"),
        ("census", "zoo.csv", "geography code,Cats\n", "geography"),
        (
            "crime_outcomes",
            "2018-01/2018-01-town-outcomes.csv",
            "Crime ID,Month\n",
            "Reported by",
        ),
    ],
)
def test_schema_drift_fails_load_before_writing(
    spark, tmp_path, name, file, content, complaint
):
    job, path = LOAD_JOBS[name]
    input_dir = write_files(
        tmp_path / "in", {**RAW_FILES, f"{path}/{file}".rstrip("/"): content}
    )
    with pytest.raises(InputError, match=complaint):
        job(Store(spark, tmp_path / "store"), input_dir / path)
    assert not (tmp_path / "store").exists()


@pytest.mark.parametrize("what", [None, "ALL", "income"])
def test_compile_sources_is_noop_unless_target_is_all(spark, downloads, tmp_path, what):
    assert compile_sources(spark, what, downloads, tmp_path / "store").isEmpty()
    assert not (tmp_path / "store").exists()


def test_failed_compilation_resumes_on_rerun(spark, downloads, tmp_path):
    invalid_dir = write_files(
        tmp_path / "in", {**RAW_FILES, "census2011/pets.csv": COLLIDING_HEADERS}
    )
    root = tmp_path / "store"
    with pytest.raises(InputError, match="repeated"):
        compile_sources(spark, "all", invalid_dir, root)
    assert all((root / namespace).is_dir() for namespace in NAMESPACES)
    with pytest.raises(InputError, match="dictionary.census2011"):
        audit_store(Store(spark, root))
    (root / "compiled" / "crimes_street_type_yearly" / SUCCESS_MARKER).unlink()
    raw_mtimes = get_modification_times(root / "raw")

    assert to_multiset(compile_sources(spark, "all", downloads, root)) == to_multiset(
        EXPECTED_ROW_COUNTS
    )
    assert raw_mtimes and get_modification_times(root / "raw") == raw_mtimes


def test_all_police_file_types_are_inspected_in_one_scan(spark, downloads, tmp_path):
    combined_store = Store(spark, tmp_path / "together")
    per_type_store = Store(spark, tmp_path / "apart")
    with recording(spark) as metrics:
        load_police_families(combined_store, downloads / "crime")
    assert (
        sum(node["nodeName"].startswith("Scan text") for node in metrics.nodes()) == 1
    )
    for file_type in POLICE_FILE_TYPES:
        load_police_files(per_type_store, downloads / "crime", file_type)
    assert combined_store.expected() == per_type_store.expected()
    for name in per_type_store.expected():
        assert combined_store.read(name).columns == per_type_store.read(name).columns
        assert to_multiset(combined_store.read(name)) == to_multiset(
            per_type_store.read(name)
        )

    with recording(spark) as metrics:
        load_police_families(
            Store(spark, combined_store.root, resume=True), tmp_path / "gone"
        )
    assert metrics.rows_read == 0


def test_missing_police_file_type_fails_combined_load(spark, tmp_path):
    stop_search_files = {
        path: text for path, text in RAW_FILES.items() if "stop-and-search" in path
    }
    input_dir = write_files(tmp_path / "in", stop_search_files)
    with pytest.raises(InputError, match="no files to read"):
        load_police_families(Store(spark, tmp_path / "store"), input_dir / "crime")


def test_files_are_classified_by_relative_path(spark, tmp_path):
    csv_content = "a\n1\n"
    paths = [
        "street/x-outcomes.csv",
        "a/b/c street.csv",
        "Street.csv",
        "street.txt",
        "other.csv",
    ]
    root = write_files(tmp_path / "stop-and-search", dict.fromkeys(paths, csv_content))
    assert to_multiset(classify_files(spark, root)) == to_multiset(
        [(paths[0], "street", 1), (paths[0], "outcomes", 1), (paths[1], "street", 1)]
    )


class TestYearlyTotals:
    @pytest.fixture
    def delivery(self, table):
        rows_by_file = {
            "one": [
                ("L1", "2018-01", "a"),
                ("L1", "2018-01", "a"),
                ("L2", "2018-01", None),
            ],
            "two": [("L1", "2018-12", "late"), ("L1", "2019-01", "b")],
            "undated": [("L1", None, "c"), (None, "2018-01", "d")],
        }
        schema = "file_path string, lsoa string, month string, count string"
        return lambda *names: table(
            schema, *((name, *row) for name in names for row in rows_by_file[name])
        )

    def test_merge_is_idempotent_for_redelivered_files(self, spark, delivery, tmp_path):
        totals = YearlyTotals(spark, tmp_path, "outcomes")
        for names in ([], ["one"], ["one", "two", "undated"], ["two"]):
            totals.merge(delivery(*names))
        assert to_multiset(totals.read()) == to_multiset(
            [("L1", "2018", 3), ("L1", "2019", 1), ("L2", "2018", 0)]
        )
        assert to_multiset(totals.files()) == to_multiset(
            [("one", 2), ("two", 3), ("undated", 3)]
        )

    def test_merge_folder_skips_already_processed_files(self, spark, tmp_path):
        crime_dir = write_files(tmp_path, RAW_FILES) / "crime"
        totals = YearlyTotals(spark, tmp_path / "totals", "incidents")
        assert totals.merge_folder(crime_dir, STREET) == 2

        processed_path = "crime/2018-01/2018-01-town-street.csv"
        write_files(
            tmp_path,
            {"crime/new street.csv": RAW_FILES[processed_path], processed_path: ""},
        )
        assert [totals.merge_folder(crime_dir, STREET) for _ in range(2)] == [1, 0]
        assert to_multiset(totals.read()) == to_multiset(
            [("L1", "2018", 3), ("L2", "2019", 1)]
        )
        assert ("new street.csv", 2) in to_multiset(totals.files())

    def test_interrupted_merge_is_not_committed(
        self, spark, delivery, tmp_path, monkeypatch
    ):
        def interrupt(*args):
            raise KeyboardInterrupt

        YearlyTotals(spark, tmp_path, "outcomes").merge(delivery("one"))
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(UpsertTable, "upsert", interrupt)
            YearlyTotals(spark, tmp_path, "outcomes").merge(delivery("two"))

        restarted = YearlyTotals(spark, tmp_path, "outcomes")
        restarted.merge(delivery("undated"))
        assert to_multiset(restarted.files()) == to_multiset(
            [("one", 1), ("undated", 2)]
        )
        restarted.merge(delivery("two"))
        assert ("L1", "2018", 3) in to_multiset(restarted.read())
