"""Derive, translate and look up keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgraft.functions import aggregates as agg
from rowgraft.io.location import PathLike
from rowgraft.io.scratch import materialize
from rowgraft.io.store import TableSpec, Store
from rowgraft.io.tables import save_output
from rowgraft.operators.checks import find_duplicate_keys
from rowgraft.operators.groups import find_connected_components
from rowgraft.operators.joins import distinct_keys, requested_rows
from rowgraft.operators.time_window import TimeWindow
from rowgraft.plans.enrichment import Enrichment, derive_keys
from rowgraft.queries.common import (
    core_area_sources,
    resolve_output_folder,
    total_income,
)
from rowgraft.sources.extract import Extract, census_table_name
from rowgraft.sources.timed import Events, PeriodSource

READINGS_TABLE = "raw.measurements"


def derive_area_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add all four area codes to each record by direct lookup on its postal code.

    These allow a dataset to be grouped by area or shared without postal codes. Mapping directly
    to each level avoids ambiguity when an output area spans two districts.
    """
    data = Extract(spark, sf_dir)
    hierarchy = data.hierarchy()
    keyed = derive_keys(data.table("cohort"), hierarchy.levels, [hierarchy])
    return keyed.select("record_id", *hierarchy.levels)


def derive_keys_from_area(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich incidents whose only area key is an LSOA. Ambiguous parent codes resolve to null.

    Deprivation is joined on the LSOA and income on its parent MSOA. All incident rows are
    preserved, including duplicates.
    """
    data = Extract(spark, sf_dir)
    crosswalks = [data.hierarchy(on_conflict="set_aside")]
    incidents = data.table("street_crimes").withColumnRenamed("lsoa_code", "lsoa")
    keyed = derive_keys(incidents, ("msoa", "lad"), crosswalks)
    sources = [source.unprefixed() for source in core_area_sources(data)]
    enriched = Enrichment(sources, crosswalks, on_missing="report").apply(keyed)
    return enriched.select(
        "crime_id", "crime_month", "lsoa", "msoa", "lad", "imd", "total_income"
    )


def derive_keys_multihop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join area income to each reading via its identifier, address, postal code and MSOA.

    The join path is inferred from the crosswalks. People with multiple addresses stay unmatched,
    and if a hop has no match, the keys derived so far are kept. Returns one row per reading.
    """
    data = Extract(spark, sf_dir)
    crosswalks = [data.hierarchy(), *data.registers(on_conflict="set_aside")]
    enrichment = Enrichment(
        total_income(data).unprefixed(), crosswalks, on_missing="report"
    )
    readings = data.table("measurements").select(
        "identifier", "measured_on", "systolic"
    )
    return enrichment.apply(readings)


def map_hierarchy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every finer-to-coarser code mapping in the area hierarchy, in long format.

    This lets other tools translate between any two levels. A code that belongs to two coarser
    areas has a row for each, and an unmapped code has a null ``to_code``.
    """
    return Extract(spark, sf_dir).hierarchy().all_mappings()


def map_peer_identifiers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map identifiers to registry numbers and back. Only one-to-one links round-trip.

    Records with a non-null ``back_identifier`` can be safely linked to the register. Returns one
    row per record.
    """
    data = Extract(spark, sf_dir)
    links, _ = data.registers(on_conflict="set_aside")
    records = data.table("cohort").select("record_id", "identifier")
    with_registry_no = links.translate(records, "identifier", "registry_no")
    renamed = with_registry_no.withColumnRenamed("identifier", "own_identifier")
    round_trip = links.translate(renamed, "registry_no", "identifier")
    return round_trip.toDF("record_id", "identifier", "registry_no", "back_identifier")


def lookup_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return only the census rows for the cohort's output areas.

    This is the census subset that a study needs to retain or share. Each row is returned once,
    regardless of how many records match it.
    """
    data = Extract(spark, sf_dir)
    cohort_areas = data.hierarchy().translate(
        distinct_keys(data.table("cohort"), "pc"), "pc", "oa"
    )
    rows = requested_rows(data.census_rows(), cohort_areas, "oa")
    return rows.select(
        census_table_name(F.col("file_name")).alias("table_name"), "oa", "cells"
    )


def distinct_lookup_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct non-null, non-empty postal codes, without normalizing them.

    This is all an external provider needs to run a lookup for the cohort.
    """
    return distinct_keys(Extract(spark, sf_dir).table("cohort"), "pc", drop_empty=True)


def identifier_groups(
    spark: SparkSession, sf_dir: str, output: PathLike | None = None
) -> DataFrame:
    """Save a crosswalk that assigns one key to all identifiers linked by shared registry numbers.

    This avoids double-counting people who were registered more than once. Each group is a
    connected component of the link graph, keyed by its smallest identifier.
    """
    links = Extract(spark, sf_dir).table("person_links")
    groups = find_connected_components(links, "identifier", "registry_no")
    crosswalk = groups.withColumnRenamed("group", "group_identifier")
    return save_output(
        crosswalk, resolve_output_folder(spark, output, "groups") / "identifier_groups"
    )


def shared_registry_histories(
    spark: SparkSession, sf_dir: str, output: PathLike | None = None
) -> DataFrame:
    """Summarize the readings of each identifier that shares a registry number with another.

    This helps a reviewer distinguish duplicate registrations from mistyped numbers. Few people
    are affected, so their readings are looked up in a store of all readings keyed by identifier.
    The store is built in ``output``, or reused if a previous run created it there.
    """
    data = Extract(spark, sf_dir)
    store = Store(spark, resolve_output_folder(spark, output, "histories"), resume=True)
    store.build(
        {READINGS_TABLE: TableSpec(lambda: data.table("measurements"), "identifier")}
    )
    links = distinct_keys(data.table("person_links"), ("registry_no", "identifier"))
    shared_links = requested_rows(
        links, find_duplicate_keys(links, "registry_no"), "registry_no"
    )
    aggregates = {
        "readings": agg.count(),
        "first_on": agg.minimum("measured_on"),
        "last_on": agg.maximum("measured_on"),
        "avg_systolic": agg.mean("systolic"),
    }
    readings = Events(store.open(READINGS_TABLE), "identifier", "measured_on")
    source = PeriodSource(
        "history", readings, TimeWindow("any"), aggregates, prefix=False
    )
    return Enrichment(source, on_missing="ignore").apply(materialize(shared_links))
