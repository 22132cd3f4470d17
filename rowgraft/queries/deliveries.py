"""Built-in jobs for records and sources delivered separately from an extract."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rowgraft.io.csv_files import read_csv
from rowgraft.io.formats import Csv
from rowgraft.io.location import PathLike
from rowgraft.io.scratch import materialize
from rowgraft.loaders.police import STREET, compile_yearly_counts
from rowgraft.operators.pivot import diff_yearly_totals
from rowgraft.plans.enrichment import Enrichment
from rowgraft.plans.runs import (
    enrich_in_order,
    enrich_new_records,
    enrich_to_files,
    refresh_source,
)
from rowgraft.queries.common import by_area, core_area_sources
from rowgraft.sources.external import csv_source
from rowgraft.sources.extract import SCHEMAS, Extract
from rowgraft.sources.keyed import TableSource

PLACE_COLUMNS = ("usertype", "lsoa11nm", "ladnm", "ladnmw")


def scored_records_csv(
    data: Extract, input_path: PathLike, output: PathLike
) -> DataFrame:
    """Enrich a CSV cohort with income and deprivation, and save rows with an IMD score as CSV."""
    cohort = read_csv(data.spark, input_path, SCHEMAS["cohort"])
    enrichment = by_area(
        data, *core_area_sources(data), transform=lambda df: df.dropna(subset="imd")
    )
    return enrich_to_files(enrichment, cohort, output, Csv(separator=";"))


def records_in_input_order(
    data: Extract, input_path: PathLike, output: PathLike, *, overwrite: bool = False
) -> DataFrame:
    """Enrich CSV records that have no ID with income and deprivation, and save them in input order.

    This lets the data owner align the output row by row with a file that was never shared. Neither
    file has a row number column. Returns the output read back from storage, with each record's
    position in ``row_no``.
    """
    cohort_schema = StructType.fromDDL(SCHEMAS["cohort"])
    input_schema = StructType(
        [field for field in cohort_schema if field.name != "record_id"]
    )
    numbered_records = read_csv(
        data.spark, input_path, input_schema, row_number="row_no"
    )
    enrichment = by_area(data, *core_area_sources(data))
    saved = enrich_in_order(
        enrichment, numbered_records, "row_no", output, Csv(), overwrite=overwrite
    )
    return read_csv(data.spark, output, saved.schema, row_number="row_no")


def place_names(records: DataFrame, lookup_path: PathLike, dialect: Csv) -> DataFrame:
    """Enrich records with the postal code type and area names from a delimited lookup file."""
    source = csv_source(
        records.sparkSession, "place", "pc", lookup_path, PLACE_COLUMNS, dialect=dialect
    )
    return Enrichment(source, on_missing="report", separator="_").apply(records)


def extend_saved_cohort(
    data: Extract, incoming_records: DataFrame, output: PathLike
) -> DataFrame:
    """Enrich records not yet in the saved output with income and IMD score, and append them."""
    enrichment = by_area(data, *core_area_sources(data))
    return enrich_new_records(enrichment, incoming_records, "record_id", output)


def save_with_street_crime(
    data: Extract, raw_street: DataFrame, output: PathLike
) -> DataFrame:
    """Save the cohort enriched with yearly counts from one release of the street crime files."""
    enrichment = Enrichment(
        _street_crime_source(raw_street), [data.hierarchy()], on_missing="report"
    )
    return enrich_to_files(enrichment, data.table("cohort"), output)


def refresh_street_crime(
    saved_cohort: DataFrame, raw_street: DataFrame, output: PathLike
) -> DataFrame:
    """Save the cohort with counts from a newer crime release, and return the changed yearly totals.

    Late-arriving incidents revise earlier years, so analyses of those years may need to be rerun.
    """
    refreshed_cohort = refresh_source(
        saved_cohort, _street_crime_source(raw_street), output
    )
    return diff_yearly_totals(saved_cohort, refreshed_cohort, "record_id", "lsoa")


def _street_crime_source(raw_street: DataFrame) -> TableSource:
    counts = materialize(compile_yearly_counts(raw_street, STREET))
    return TableSource("CrimesStreet", "lsoa", counts, unique=True)
