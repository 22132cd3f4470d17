"""Join the built-in area sources to records whose only geographic key is a postal code.

Postal codes are matched exactly, without normalisation. Records whose code is not in the hierarchy
are kept with null keys and values, unless the job documents otherwise.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgraft.functions.dates import age_in_year_of
from rowgraft.functions.postal import cleaned_code
from rowgraft.io.location import PathLike
from rowgraft.io.store import Store
from rowgraft.operators.pivot import get_total_column_years
from rowgraft.operators.time_window import TimeWindow
from rowgraft.plans.enrichment import Enrichment
from rowgraft.plans.runs import enrich_or_quarantine, enrich_to_files
from rowgraft.queries.common import (
    baseline_visit_source,
    by_area,
    core_area_sources,
    resolve_output_folder,
    packed,
)
from rowgraft.session import run_concurrently
from rowgraft.sources.areas import CENSUS_PREFIX, AreaSources, StoredAreas
from rowgraft.sources.extract import Extract
from rowgraft.sources.timed import VisitSource

PREVIEW_RECORDS = 256
FOLLOW_UP_AFTER_DAYS = 30
WATCHED_DOMAINS = ("income", "health", "crime")
MAX_DEPRIVED_DECILE = 3


def enrich_all_sources(
    spark: SparkSession, sf_dir: str, output: PathLike | None = None
) -> DataFrame:
    """Enrich every record with all income, crime and census variables from 28 sources.

    Saves the wide table and returns it with each column group packed into an array.
    """
    data = Extract(spark, sf_dir)
    output_path = resolve_output_folder(spark, output, "all-sources") / "enriched"
    return attach_all_area_variables(data, data.table("cohort"), output_path)


def stored_area_variables(
    store: Store, records: DataFrame, output: PathLike
) -> DataFrame:
    """Enrich records from all 29 sources in a compiled store, including deprivation.

    The source files are loaded once, and the stored tables are then reused read-only to enrich any
    number of datasets. The result is saved and returned as in :func:`enrich_all_sources`.
    """
    return attach_all_area_variables(
        StoredAreas(store), records, output, with_deprivation=True
    )


def attach_all_area_variables(
    areas: AreaSources,
    records: DataFrame,
    output: PathLike,
    *,
    with_deprivation: bool = False,
) -> DataFrame:
    """Enrich records as in :func:`enrich_all_sources`, using sources from an extract or a store."""
    source_loaders = [areas.income, areas.crime, areas.census]
    if with_deprivation:
        source_loaders.append(areas.deprivation)
    sources = run_concurrently(areas.spark, source_loaders)
    enrichment = Enrichment(sources, [areas.hierarchy()], on_missing="report")
    wide_df = enrich_to_files(enrichment, records, output)
    array_exprs = [
        packed(wide_df.columns, "Income.", "double", "income_cells"),
        packed(
            get_total_column_years(wide_df),
            "CrimesOutcome.",
            "bigint",
            "outcome_totals",
        ),
        packed(
            get_total_column_years(wide_df), "CrimesStreet.", "bigint", "street_totals"
        ),
        packed(wide_df.columns, CENSUS_PREFIX, "double", "census_cells"),
    ]
    if with_deprivation:
        array_exprs.append(
            packed(
                wide_df.columns, f"{sources[-1].name}.", "double", "deprivation_cells"
            )
        )
    return wide_df.selectExpr("record_id", "oa", "lsoa", "msoa", *array_exprs)


def enrich_income(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich each record with the 16 income measures for its MSOA.

    The measures cover four types of household income, each with its confidence limits. They are a
    proxy for personal income, which studies rarely have. Returns one row per record.
    """
    data = Extract(spark, sf_dir)
    income = data.income()
    enriched = by_area(data, income).apply(data.table("cohort"))
    return enriched.select("record_id", "pc", "msoa", *income.columns)


def enrich_deprivation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich each record with all 53 deprivation measures for its LSOA.

    Use this when a study needs individual domains, such as health or education, as well as the
    overall score. Returns one row per record; a suppressed measure is null without affecting others.
    """
    data = Extract(spark, sf_dir)
    deprivation = data.deprivation("everything")
    enriched = by_area(data, deprivation).apply(data.table("cohort"))
    return enriched.select("record_id", "lsoa", *deprivation.columns)


def enrich_crime(
    spark: SparkSession, sf_dir: str, output: PathLike | None = None
) -> DataFrame:
    """Enrich records with yearly outcome and street crime counts.

    Saves the wide table and returns the counts as two arrays. Each array holds the counts by
    category and year, followed by the yearly totals. Zero means the area had no such incidents;
    null means the area is absent from the police files.
    """
    data = Extract(spark, sf_dir)
    enrichment = Enrichment(data.crime(), [data.hierarchy()], on_missing="report")
    output_path = resolve_output_folder(spark, output, "crime") / "enriched"
    wide_df = enrich_to_files(enrichment, data.table("cohort"), output_path)
    return wide_df.selectExpr(
        "record_id",
        "lsoa",
        packed(wide_df.columns, "CrimesOutcome.", "bigint", "outcome_cells"),
        packed(wide_df.columns, "CrimesStreet.", "bigint", "street_cells"),
    )


def enrich_census(
    spark: SparkSession, sf_dir: str, output: PathLike | None = None
) -> DataFrame:
    """Enrich the address register with all census tables.

    Saves the wide table and returns the census values as one array. The enriched register can be
    reused by every study that links to it. ``tables_matched`` distinguishes areas missing from some
    files from areas whose values were suppressed.
    """
    data = Extract(spark, sf_dir)
    enrichment = Enrichment(
        data.census(),
        [data.hierarchy()],
        on_missing="report",
        match_count="tables_matched",
    )
    output_path = resolve_output_folder(spark, output, "census") / "enriched"
    wide_df = enrich_to_files(enrichment, data.table("addresses"), output_path)
    array_expr = packed(wide_df.columns, CENSUS_PREFIX, "double", "census_cells")
    return wide_df.selectExpr("address_id", "oa", "tables_matched", array_expr)


def enrich_strict(
    spark: SparkSession, sf_dir: str, output: PathLike | None = None
) -> DataFrame:
    """Enrich records whose postal code resolves to an area, and quarantine the rest.

    Use this when an analysis must distinguish an invalid postal code from an area with no data. A
    resolved record is kept even if its area is missing from a source. Saves the ``enriched`` and
    ``quarantine`` tables.
    """
    data = Extract(spark, sf_dir)
    folder = resolve_output_folder(spark, output, "strict")
    enrichment = by_area(data, *core_area_sources(data), on_missing="fail")
    saved = enrich_or_quarantine(
        enrichment, data.table("cohort"), folder / "enriched", folder / "quarantine"
    )
    return saved.select("record_id", "pc", "lsoa", "msoa", "total_income", "imd")


def enrich_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Preview a filtered enrichment on the first ``PREVIEW_RECORDS`` records by ``record_id``.

    This catches incorrect keys, names or filters before an expensive run on the full cohort. The
    filter is applied after the limit, so fewer rows may be returned.
    """
    data = Extract(spark, sf_dir)
    enrichment = by_area(
        data,
        *core_area_sources(data),
        transform=lambda df: df.dropna(subset="total_income"),
    )
    preview_df = enrichment.preview(
        data.table("cohort"), PREVIEW_RECORDS, order_by="record_id"
    )
    return preview_df.select("record_id", "lsoa", "msoa", "total_income", "imd")


def enrich_study_extract(
    spark: SparkSession, sf_dir: str, output: PathLike | None = None
) -> DataFrame:
    """Build and save an analysis table with area variables and baseline and follow-up readings.

    The baseline is the last visit before the index date. The follow-up is the first visit more
    than 30 days after the index date. The saved table keeps all cohort columns.
    """
    data = Extract(spark, sf_dir)
    cohort = data.table("cohort")
    baseline_source = baseline_visit_source(data)
    follow_up_window = TimeWindow(
        "after", ref_date="ref_date", delay=FOLLOW_UP_AFTER_DAYS
    )
    sources = [
        *(source.unprefixed() for source in core_area_sources(data)),
        baseline_source,
        VisitSource("followup", baseline_source.events, follow_up_window, first=True),
    ]
    enrichment = Enrichment(
        sources, [data.hierarchy()], on_missing="report", separator="_"
    )
    saved = enrich_to_files(
        enrichment, cohort, resolve_output_folder(spark, output, "study") / "enriched"
    )
    return saved.select("record_id", *saved.columns[len(cohort.columns) :])


def enrich_post_transform(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the domains in which each record's area is among the most deprived.

    Demonstrates a ``transform`` that changes the output grain: each record produces one row per
    domain in ``WATCHED_DOMAINS`` that falls in the three most deprived deciles, and may produce none.
    """
    data = Extract(spark, sf_dir)
    return by_area(data, data.deprivation(), transform=_select_deprived_domains).apply(
        data.table("cohort")
    )


def enrich_repaired_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalise postal codes (remove whitespace, uppercase), flag the changed ones, and enrich.

    Many unmatched codes are valid apart from spacing or case. Comparing the ``repaired`` records
    with the rest shows whether excluding them would bias a study.
    """
    data = Extract(spark, sf_dir)
    raw_records = data.table("cohort").withColumnRenamed("pc", "typed_pc")
    cleaned_records = raw_records.withColumn("pc", cleaned_code(F.col("typed_pc")))
    is_repaired = (~F.col("pc").eqNullSafe(F.col("typed_pc"))).alias("repaired")
    enriched = by_area(data, *core_area_sources(data)).apply(cleaned_records)
    return enriched.select(
        "record_id", "pc", is_repaired, "lsoa", "msoa", "total_income", "imd"
    )


def _select_deprived_domains(enriched: DataFrame) -> DataFrame:
    domain_structs = [
        F.struct(
            F.lit(domain).alias("domain"),
            "lsoa",
            F.col(f"{domain}_decile").alias("decile"),
            F.col(f"{domain}_score").alias("score"),
        )
        for domain in WATCHED_DOMAINS
    ]
    age = age_in_year_of(F.col("ref_date"), F.col("birth_year")).alias("age")
    exploded = enriched.select("record_id", F.inline(F.array(*domain_structs)), age)
    return exploded.filter(F.col("decile") <= MAX_DEPRIVED_DECILE)
