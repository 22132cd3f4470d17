"""Data quality reports that catch errors and missing data before an expensive run or load."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgraft.analytics.sketches import find_hot_keys
from rowgraft.functions.numbers import number_status, parse_number
from rowgraft.io.location import PathLike
from rowgraft.io.scratch import materialize
from rowgraft.io.tables import save_output
from rowgraft.loaders.census import CENSUS_NAMING_RULE
from rowgraft.loaders.deprivation import DEPRIVATION_NAMING_RULE
from rowgraft.operators import checks, headers
from rowgraft.operators.combine import union_with_label
from rowgraft.plans.enrichment import Enrichment, derive_keys
from rowgraft.queries.common import (
    RECORD_PERIOD,
    baseline_visit_source,
    resolve_output_folder,
    total_income,
)
from rowgraft.sources.extract import Extract
from rowgraft.sources.keyed import TableSource
from rowgraft.sources.timed import VisitSource

# Midway between the frequency at which a key must be reported (1%) and the lower cutoff (0.5%).
CATCH_ALL_THRESHOLD = 0.0075


def missing_key_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count records missing each key of a typical run, including derived keys and anchor dates.

    These records would fail a strict run. Returns one row per source and key column.
    """
    data = Extract(spark, sf_dir)
    sources = [
        data.residents().named("census"),
        data.deprivation().named("deprivation"),
        total_income(data).named("income"),
        baseline_visit_source(data),
        VisitSource("period", data.readings("systolic"), RECORD_PERIOD),
    ]
    enrichment = Enrichment(sources, [replace(data.hierarchy(), name="crosswalk")])
    return enrichment.missing_key_report(data.table("cohort"))


def duplicate_key_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report duplicate keys in person links and index-date readings that would cause join fan-out.

    These duplicates would cause either table to be rejected as a keyed source. Duplicate keys that
    match no cohort record are omitted.
    """
    data = Extract(spark, sf_dir)
    cohort = data.table("cohort").withColumnRenamed("ref_date", "key_date")
    readings = data.table("measurements").withColumnRenamed("measured_on", "key_date")
    links = data.table("person_links")
    reports = {
        "measurements": checks.duplicate_key_report(
            readings, cohort, ("identifier", "key_date")
        ),
        "person_links": checks.duplicate_key_report(links, cohort, "identifier"),
    }
    return union_with_label(reports, "source")


def lookup_size_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare requested and returned row counts for cohort lookups against three tables.

    More rows returned than requested is a quick sign that a table is not unique on its join key.
    """
    data = Extract(spark, sf_dir)
    cohort = data.table("cohort")
    keyed_tables = {
        "area_lookup": (data.hierarchy().table, "pc"),
        "person_links": (data.table("person_links"), "identifier"),
        "measurements": (data.table("measurements"), "identifier"),
    }
    reports = {
        name: checks.lookup_size_report(table, cohort, key)
        for name, (table, key) in keyed_tables.items()
    }
    return union_with_label(reports, "source")


def crosswalk_conflict_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List all crosswalk keys that map to multiple targets and would be excluded as ambiguous.

    A run logs only a few examples; this is the full list to send to the register's owner.
    """
    data = Extract(spark, sf_dir)
    crosswalks = [data.hierarchy(), *data.registers()]
    return union_with_label({cw.name: cw.conflicts() for cw in crosswalks}, "crosswalk")


def source_coverage_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count, per district, the records whose area occurs in each source.

    Open data often covers only part of the country, and gaps that follow district borders would
    bias an analysis. Records with no matching area are counted under a null district.
    """
    data = Extract(spark, sf_dir)
    census = data.census_rows()
    total_files = census.agg(F.count_distinct("file_name")).scalar()
    files_per_area = census.groupBy("oa").agg(F.count("*").alias("files"))
    covered_areas = {
        "with_income": data.table("income_estimates").selectExpr("msoa_code AS msoa"),
        "with_deprivation": data.table("deprivation").selectExpr("lsoa_code AS lsoa"),
        "with_street_crime": data.table("street_crimes").selectExpr(
            "lsoa_code AS lsoa"
        ),
        "with_full_census": files_per_area.filter(F.col("files") == total_files).select(
            "oa"
        ),
    }
    sources = [
        _key_presence_source(name, areas) for name, areas in covered_areas.items()
    ]
    per_postal_code = (
        data.table("cohort").groupBy("pc").agg(F.count("*").alias("records"))
    )
    hierarchy = data.hierarchy()
    keyed = derive_keys(per_postal_code, hierarchy.levels, [hierarchy])
    records = F.col("records")
    per_area = keyed.groupBy(*hierarchy.targets_of("pc")).agg(
        F.sum(records).alias("records")
    )
    flagged = Enrichment(sources, on_missing="ignore").apply(materialize(per_area))
    counts = [
        F.sum(F.when(F.col(name), records).otherwise(0)).alias(name)
        for name in covered_areas
    ]
    return flagged.groupBy("lad").agg(F.sum(records).alias("records"), *counts)


def approx_frequent_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find catch-all postal and area codes using approximate counts from a single scan.

    Keys on at least 1% of rows are always reported, and keys below 0.5% never are. A default code,
    such as a hospital's own, assigns many people the variables of an area they do not live in.
    """
    data = Extract(spark, sf_dir)
    keys = {"cohort": "pc", "street_crimes": "lsoa_code"}
    hot_keys = {
        name: find_hot_keys(data.table(name), key, CATCH_ALL_THRESHOLD)
        for name, key in keys.items()
    }
    return union_with_label(hot_keys, "dataset")


def typed_measurements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse weight strings as numbers and report the values that fail to parse.

    Averages silently ignore unparseable values. Every reading is preserved here, with a ``status``
    of ``ok``, ``missing`` or ``rejected``.
    """
    raw_weight = F.col("weight_kg")
    status = number_status(raw_weight)
    return (
        Extract(spark, sf_dir)
        .table("measurements")
        .select(
            "identifier",
            "measured_on",
            "received_at",
            parse_number(raw_weight).alias("weight"),
            status.alias("status"),
            F.when(status == "rejected", raw_weight).alias("rejected_text"),
        )
    )


def header_check_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether each file's headers produce valid short names under each naming rule.

    A load fails on duplicate or overlong names. This finds all affected files at once, using only
    their headers.
    """
    data = Extract(spark, sf_dir)
    file_headers = data.census_headers().unionByName(data.deprivation_headers())
    return headers.header_report(
        file_headers, [DEPRIVATION_NAMING_RULE, CENSUS_NAMING_RULE], by="file_name"
    )


def data_dictionary(
    spark: SparkSession, sf_dir: str, output: PathLike | None = None
) -> DataFrame:
    """Save a data dictionary mapping published census and deprivation headers to column names.

    Column names are abbreviated to initials, so analysts need this table to interpret them.
    """
    data = Extract(spark, sf_dir)
    census = headers.build_data_dictionary(data.census_headers(), CENSUS_NAMING_RULE)
    deprivation = headers.build_data_dictionary(
        data.deprivation_headers(), DEPRIVATION_NAMING_RULE
    )
    combined = census.unionByName(deprivation)
    entries = combined.select("table_name", "column_no", "label", "short_name")
    return save_output(
        entries, resolve_output_folder(spark, output, "dictionary") / "data_dictionary"
    )


def _key_presence_source(name: str, keys: DataFrame) -> TableSource:
    """Build a source with a single flag column, ``name``, that is true for the given keys."""
    flagged = keys.distinct().withColumn(name, F.lit(True))
    return TableSource(name, keys.columns, flagged, prefix=False, unique=True)
