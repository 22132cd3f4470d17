"""Helpers shared across jobs."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from rowgraft.functions.names import quote_identifiers
from rowgraft.io.location import Location, PathLike
from rowgraft.io.scratch import create_job_folder
from rowgraft.operators.time_window import TimeWindow
from rowgraft.plans.enrichment import Enrichment
from rowgraft.sources.base import Source
from rowgraft.sources.extract import Extract
from rowgraft.sources.keyed import TableSource
from rowgraft.sources.timed import VisitSource

logger = logging.getLogger(__name__)

BEFORE_INDEX_DATE = TimeWindow("before", ref_date="ref_date")
RECORD_PERIOD = TimeWindow("between", begin_date="begin_date", end_date="end_date")


def resolve_output_folder(
    spark: SparkSession, output: PathLike | None, job_name: str
) -> Location:
    """Create and return the output folder for a job's tables."""
    folder = (
        create_job_folder(spark, job_name)
        if output is None
        else Location(spark, output).make_folder()
    )
    logger.info("Saving the tables of %s in %s", job_name, folder)
    return folder


def by_area(
    data: Extract, *sources: Source, on_missing: str = "report", **options
) -> Enrichment:
    """Build an enrichment that derives area keys from postal codes and adds unprefixed columns."""
    unprefixed_sources = [source.unprefixed() for source in sources]
    return Enrichment(
        unprefixed_sources, [data.hierarchy()], on_missing=on_missing, **options
    )


def build_enriched_cohort(data: Extract, *sources: Source) -> DataFrame:
    """Enrich the cohort from the given sources, leaving null handling to the caller."""
    return by_area(data, *sources, on_missing="ignore").apply(data.table("cohort"))


def total_income(data: Extract) -> TableSource:
    """Return the income source restricted to the ``total_income`` column."""
    return data.income(["total_income"]).select("total_income")


def core_area_sources(data: Extract) -> list[TableSource]:
    """Return sources for the two area variables most studies use: ``total_income`` and ``imd``."""
    return [total_income(data), data.deprivation("only_scores")]


def baseline_visit_source(data: Extract) -> VisitSource:
    """Return a source for systolic pressure at the last visit before the record's index date."""
    return VisitSource("baseline", data.readings("systolic"), BEFORE_INDEX_DATE)


def load_lsoa_deprivation(data: Extract) -> DataFrame:
    """Load the deprivation table with columns renamed to ``lsoa``, ``lad`` and ``residents``."""
    column_mapping = {"lsoa_code": "lsoa", "lad_code": "lad", "pop_total": "residents"}
    return data.table("deprivation").withColumnsRenamed(column_mapping)


def packed(columns: Iterable[str], prefix: str, element_type: str, alias: str) -> str:
    """Build a SQL array expression from the columns starting with ``prefix``, preserving order."""
    elements = ", ".join(
        quote_identifiers(name for name in columns if name.startswith(prefix))
    )
    return f"CAST(array({elements}) AS array<{element_type}>) AS {alias}"
