"""Tests for enrichment runs that write their output, and for file, SQL and database sources."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from rowgraft import (
    Crosswalk,
    Csv,
    Enrichment,
    TableSource,
    enrich_new_records,
    enrich_or_quarantine,
    enrich_to_files,
    refresh_source,
)
from rowgraft.errors import (
    ConfigurationError,
    MissingKeyError,
    OutputError,
)
from rowgraft.io.formats import PARQUET
from rowgraft.io.tables import SUCCESS_MARKER
from rowgraft.queries import enrichment as jobs
from rowgraft.sources.extract import Extract
from tests.comparing import to_multiset
from tests.files import get_modification_times


@pytest.fixture
def enrichment(table):
    areas = Crosswalk(
        "areas", table("pc string, lsoa string", ("P1", "L1")), ("pc", "lsoa")
    )
    return Enrichment(
        TableSource("S", "lsoa", table("lsoa string, v int", ("L1", 5))), [areas]
    )


@pytest.fixture
def records(table):
    return lambda *postcodes: table("id int, pc string", *enumerate(postcodes))


def test_missing_key_error_writes_no_output(enrichment, records, tmp_path):
    with pytest.raises(MissingKeyError):
        enrich_to_files(enrichment, records("P1", "ZZ"), tmp_path / "out")
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("file_format", [PARQUET, Csv()], ids=repr)
def test_report_mode_writes_output_and_logs_missing_keys(
    enrichment, records, tmp_path, caplog, file_format
):
    lenient = replace(enrichment, on_missing="report")
    saved_df = enrich_to_files(
        lenient, records("P1", "", None), tmp_path / "out", file_format
    )
    assert saved_df.count() == 3
    assert caplog.text.count("pc (1, needed by areas); lsoa (2, needed by S)") == 1


def test_output_path_is_validated_before_keys(enrichment, records, tmp_path):
    with pytest.raises(OutputError):
        enrich_to_files(enrichment, records("ZZ"), tmp_path / "absent" / "out")


def test_csv_output_has_header_and_configured_separator(enrichment, records, tmp_path):
    enrich_to_files(enrichment, records("P1"), tmp_path / "out", Csv(separator=";"))
    (csv_file,) = (tmp_path / "out").glob("*.csv")
    assert csv_file.read_text() == "id;pc;lsoa;S.v\n0;P1;L1;5\n"


@pytest.mark.usefixtures("any_size")
def test_every_record_is_either_enriched_or_quarantined(
    spark, enrichment, records, tmp_path
):
    dataset = records("P1", "ZZ", None)
    saved_df = enrich_or_quarantine(
        enrichment, dataset, tmp_path / "out", tmp_path / "held"
    )
    assert to_multiset(saved_df) == to_multiset([(0, "P1", "L1", 5)])
    assert to_multiset(spark.read.parquet(str(tmp_path / "held"))) == to_multiset(
        [(1, "ZZ", None, ["lsoa"]), (2, None, None, ["pc", "lsoa"])]
    )


def test_incremental_runs_append_only_new_records_and_retry_incomplete_run(
    enrichment, records, tmp_path
):
    def run_incremental(num_records: int):
        saved_df = enrich_new_records(
            enrichment, records(*["P1"] * num_records), "id", tmp_path / "out"
        )
        return to_multiset(saved_df.select("id", "run_no"))

    assert run_incremental(1) == to_multiset([(0, 1)])
    first_run_mtimes = get_modification_times(tmp_path / "out")
    assert run_incremental(2) == run_incremental(2) == to_multiset([(0, 1), (1, 2)])
    (tmp_path / "out" / "0000000002-rows" / SUCCESS_MARKER).unlink()
    assert run_incremental(3) == to_multiset([(0, 1), (1, 2), (2, 2)])
    assert first_run_mtimes.items() <= get_modification_times(tmp_path / "out").items()


def test_enrich_all_sources_writes_columns_in_source_order(
    spark, tiny_extract, tmp_path
):
    jobs.enrich_all_sources(spark, tiny_extract, tmp_path)
    saved_columns = spark.read.parquet(str(tmp_path / "enriched")).columns
    leading_columns = [
        *Extract(spark, tiny_extract).table("cohort").columns,
        "oa",
        "lsoa",
        "msoa",
    ]
    source_names = list(
        dict.fromkeys(
            name.split(".")[0] for name in saved_columns[len(leading_columns) :]
        )
    )
    assert saved_columns[: len(leading_columns)] == leading_columns
    assert source_names[:3] == ["Income", "CrimesOutcome", "CrimesStreet"]
    assert [name[:9] for name in source_names[3:]] == ["Census11_"] * 25


def test_refresh_matches_full_recompute(table, records, tmp_path):
    old_source = TableSource(
        "S", "pc", table("pc string, a int, gone int", ("P1", 1, 1))
    )
    new_source = TableSource(
        "S", "pc", table("pc string, a int, b int, c int", ("P2", 2, 3, 4))
    )
    other_source = old_source.named("Other")
    saved_df = enrich_to_files(
        Enrichment([old_source, other_source]), records("P1", "P2"), tmp_path / "out"
    )
    refreshed_df = refresh_source(
        saved_df, new_source, tmp_path / "out", overwrite=True
    )
    expected_df = Enrichment([new_source, other_source]).apply(records("P1", "P2"))
    assert (refreshed_df.columns, to_multiset(refreshed_df)) == (
        expected_df.columns,
        to_multiset(expected_df),
    )


@pytest.mark.parametrize(("prefix", "own"), [(True, "own"), (False, ["nested"])])
def test_refresh_replaces_only_columns_from_refreshed_source(
    spark, table, tmp_path, prefix, own
):
    def make_site_source(value: int) -> TableSource:
        return TableSource(
            "site", "k", table("k int, v int", (1, value)), prefix=prefix
        )

    site_enrichment = Enrichment(
        [make_site_source(1), make_site_source(7).named("site_staff").select(n="v")],
        separator="_",
    )
    dataset = table("k int", (1,)).withColumn("site_code", F.lit(own))
    original_df = enrich_to_files(site_enrichment, dataset, tmp_path / "old")
    saved_df = spark.read.parquet(str(tmp_path / "old"))
    refreshed_df = refresh_source(
        saved_df, make_site_source(2), tmp_path / "new", separator="_"
    )
    assert (refreshed_df.columns, to_multiset(refreshed_df)) == (
        original_df.columns,
        to_multiset([(1, own, 2, 7)]),
    )


def test_refresh_requires_explicit_replaces_for_untagged_columns(table, tmp_path):
    saved_df = table("k int, `S.v` int", (1, 1))
    new_source = TableSource("S", "k", table("k int, v int"))
    with pytest.raises(ConfigurationError, match="S.v"):
        refresh_source(saved_df, new_source, tmp_path / "out")
    assert to_multiset(
        refresh_source(saved_df, new_source, tmp_path / "out", replaces="S.v")
    ) == to_multiset([(1, None)])
