"""Descriptive statistics, quantile binning, weighting and risk scoring for the enriched cohort."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgraft.analytics.disclosure import coarsen_areas
from rowgraft.analytics.models import fit_risk_model, score_risk
from rowgraft.analytics.person_time import build_disjoint_spells, split_by_year
from rowgraft.analytics.raking import rake
from rowgraft.analytics.screening import screen_variables
from rowgraft.analytics.sketches import (
    estimate_people_per_area,
    estimate_quantiles_by_group,
)
from rowgraft.functions.aggregates import active_days
from rowgraft.functions.dates import age_in_year_of
from rowgraft.io.location import PathLike
from rowgraft.io.scratch import materialize, scratch_scope
from rowgraft.io.tables import save_output
from rowgraft.loaders.area_lookup import AREA_LEVELS
from rowgraft.operators.joins import lookup_join
from rowgraft.operators.ranking import add_quantile_bands
from rowgraft.plans.enrichment import Enrichment, derive_keys
from rowgraft.queries.common import (
    RECORD_PERIOD,
    baseline_visit_source,
    by_area,
    build_enriched_cohort,
    core_area_sources,
    load_lsoa_deprivation,
    resolve_output_folder,
    total_income,
)
from rowgraft.queries.timed import HIGH_SYSTOLIC
from rowgraft.sources.extract import Extract
from rowgraft.sources.keyed import TableSource
from rowgraft.sources.timed import Events, PeriodSource

AGE_BANDS = ("0_15", "16_59", "60_plus")
DAYS_PER_YEAR = 365.25
MIN_PEOPLE_PER_AREA = 10
RAKING_ITERATIONS = 10
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
TEST_START_DATE = "2018-01-01"
# Readings outside this range are data entry errors, such as 0 and 999.
PLAUSIBLE_SYSTOLIC_RANGE = (60, 260)
# Columns in the readmission feature table that are not used as model features.
RISK_NON_FEATURE_COLUMNS = ("record_id", "split", "readmitted")


def cohort_by_deprivation_decile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise size, age, area income, readmission rate and baseline systolic pressure by decile.

    This is the baseline characteristics table of a study report. Means are computed over records
    and ignore nulls. Records with a null decile are grouped into a separate row.
    """
    data = Extract(spark, sf_dir)
    decile_source = data.deprivation().select("imd_decile")
    enriched = build_enriched_cohort(
        data, decile_source, total_income(data), baseline_visit_source(data)
    )
    return enriched.groupBy("imd_decile").agg(
        F.count("*").alias("records"),
        F.count_distinct("identifier").alias("people"),
        F.avg(_age()).alias("mean_age"),
        F.avg("total_income").alias("mean_income"),
        F.avg(F.col("readmitted").cast("int")).alias("readmitted_share"),
        F.avg("avg_systolic").alias("mean_systolic"),
    )


def cohort_person_time_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute high blood pressure days per 1,000 person-years, by deprivation decile and year.

    Raw counts would be misleading because observation time varies and a person's records can
    overlap. Each observed person-day is counted once, as is each observed day with a systolic
    reading of 140 or more. A person's area is taken from their first record.
    """
    data = Extract(spark, sf_dir)
    cohort = data.table("cohort").dropna(subset="identifier")
    period_columns = RECORD_PERIOD.anchors
    spells = materialize(
        split_by_year(
            build_disjoint_spells(cohort, "identifier", *period_columns),
            *period_columns,
        )
    )
    high_readings = data.table("measurements").filter(
        F.col("systolic") >= HIGH_SYSTOLIC
    )
    events = Events(high_readings, "identifier", "measured_on")
    source = PeriodSource(
        "raised", events, RECORD_PERIOD, {"raised": active_days()}, prefix=False
    )
    enriched_spells = (
        Enrichment(source, on_missing="ignore").apply(spells).fillna(0, "raised")
    )
    yearly_totals = enriched_spells.groupBy("identifier", "year").agg(
        F.sum("days").alias("days"), F.sum("raised").alias("raised")
    )
    postal_codes = materialize(
        cohort.groupBy("identifier").agg(F.min_by("pc", "record_id").alias("pc"))
    )
    decile_enrichment = by_area(
        data, data.deprivation().select("imd_decile"), on_missing="ignore"
    )
    yearly_with_decile = yearly_totals.join(
        decile_enrichment.apply(postal_codes), "identifier"
    )
    decile_totals = yearly_with_decile.groupBy("imd_decile", "year").agg(
        F.count("*").alias("people"),
        F.sum("days").alias("person_days"),
        F.sum("raised").alias("raised_days"),
    )
    person_years = F.col("person_days") / DAYS_PER_YEAR
    return decile_totals.withColumn("rate", 1000 * F.col("raised_days") / person_years)


def release_coarsened_extract(
    spark: SparkSession,
    sf_dir: str,
    output: PathLike | None = None,
    least_people: int = MIN_PEOPLE_PER_AREA,
) -> DataFrame:
    """Save the cohort for release, with areas coarsened for disclosure control.

    Each record is assigned the finest area shared by at least ``least_people`` people (default 10).
    A postal code or an exact small-area score can identify a household, so the saved ``extract``
    omits postal codes, person identifiers, and area codes or variables finer than the record's
    ``level``.
    """
    data = Extract(spark, sf_dir)
    levels = AREA_LEVELS[1:]
    records = data.table("cohort").select("record_id", "identifier", "pc")
    output_path = resolve_output_folder(spark, output, "release") / "extract"
    variable_levels = {"imd": "lsoa", "total_income": "msoa"}
    with scratch_scope():
        with_area_keys = materialize(
            derive_keys(records, levels, [data.hierarchy()]).drop("pc")
        )
        enriched = materialize(
            by_area(data, *core_area_sources(data)).apply(with_area_keys)
        )
        coarsened = coarsen_areas(
            enriched, levels, "identifier", least_people, variable_levels
        )
        release_records = coarsened.select(
            "record_id", "level", "area", "people", *variable_levels
        )
        return save_output(release_records, output_path)


def cohort_income_quintiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign records to area income quintiles, where 1 is the lowest. Ties share a quintile.

    Quintiles are computed within the cohort rather than nationally, so the groups are similar in
    size. Records with a null income get a null quintile.
    """
    data = Extract(spark, sf_dir)
    enriched = build_enriched_cohort(data, total_income(data))
    incomes = materialize(enriched.select("record_id", "msoa", "total_income"))
    return add_quantile_bands(
        incomes, "total_income", 5, below="poorer_records", band="quintile"
    )


def cohort_raking_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rake record weights to population totals by district, deprivation decile and age band.

    Only includes areas with a decile and residents in every age band, and records with a known age.
    """
    data = Extract(spark, sf_dir)
    population_columns = [F.col(f"pop_{band}") for band in AGE_BANDS]
    all_bands_populated = " AND ".join(f"pop_{band} > 0" for band in AGE_BANDS)
    areas = (
        load_lsoa_deprivation(data)
        .dropna(subset="imd_decile")
        .filter(all_bands_populated)
    )
    total_population = F.sum(sum(population_columns)).alias("target")
    band_totals = areas.agg(*map(F.sum, population_columns)).toDF(*AGE_BANDS)
    district_targets = areas.groupBy("lad").agg(total_population)
    class_targets = {
        "imd_decile": areas.groupBy("imd_decile").agg(total_population),
        "age_band": band_totals.unpivot([], list(AGE_BANDS), "age_band", "target"),
    }

    enriched = build_enriched_cohort(
        data, TableSource("areas", "lsoa", areas, ["lad", "imd_decile"])
    )
    band = (
        F.when(_age() < 16, "0_15")
        .when(_age() < 60, "16_59")
        .when(_age() >= 60, "60_plus")
    )
    records = enriched.select(
        "record_id", "lad", "imd_decile", band.alias("age_band")
    ).dropna()
    return rake(
        materialize(records), "lad", district_targets, class_targets, RAKING_ITERATIONS
    )


def screen_area_variables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile every income, deprivation and census variable, and correlate it with readmission.

    Use this to screen hundreds of variables for completeness, variance and association with the
    outcome before joining any of them. All records are weighted equally.
    """
    data = Extract(spark, sf_dir)
    levels = ("oa", "lsoa", "msoa")
    records = derive_keys(data.table("cohort"), levels, [data.hierarchy()])
    variables = data.area_variables().drop("slot")
    return screen_variables(
        records, levels, "readmitted", data.area_values(), variables
    )


def approx_people_per_area(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct people per MSOA, per district and overall.

    Record counts overstate an area's sample size when people have multiple records. ``records`` is
    exact; ``people`` has a standard error of under 1%.
    """
    data = Extract(spark, sf_dir)
    levels = ("msoa", "lad")
    with_area_keys = derive_keys(data.table("cohort"), levels, [data.hierarchy()])
    return estimate_people_per_area(with_area_keys, "identifier", levels)


def approx_measure_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate systolic quantiles by the deprivation decile of each person's first record.

    Unlike the mean, these quantiles are robust to data entry errors such as 0 and 999. Readings
    for people with no decile are grouped into a separate row.
    """
    data = Extract(spark, sf_dir)
    identified_records = data.table("cohort").dropna(subset="identifier")
    postal_codes = identified_records.groupBy("identifier").agg(
        F.min_by("pc", "record_id").alias("pc")
    )
    decile_enrichment = by_area(
        data, data.deprivation().select("imd_decile"), on_missing="ignore"
    )
    deciles = decile_enrichment.apply(postal_codes).select("identifier", "imd_decile")
    non_null_readings = data.table("measurements").dropna(subset="systolic")
    readings = lookup_join(non_null_readings, deciles, "identifier")
    return estimate_quantiles_by_group(readings, "imd_decile", "systolic", QUANTILES)


def readmission_risk_model(
    spark: SparkSession, sf_dir: str, output: PathLike | None = None
) -> DataFrame:
    """Train a readmission model on labelled records before 2018, save it, and score all records.

    This measures the predictive power of area variables and a baseline reading. Later labelled
    records are marked ``test`` in ``split`` and held out of training for unbiased evaluation.
    """
    records = materialize(build_risk_features(Extract(spark, sf_dir)))
    feature_columns = records.drop(*RISK_NON_FEATURE_COLUMNS).columns
    model = fit_risk_model(
        records.filter("split = 'train'"), feature_columns, "readmitted"
    )
    model.save(
        (resolve_output_folder(spark, output, "risk") / "readmission_model").path
    )
    return score_risk(model, records).select("record_id", "split", "risk")


def build_risk_features(data: Extract) -> DataFrame:
    """Build the readmission model's feature table from an extract, for training or scoring."""
    systolic = F.when(
        F.col("avg_systolic").between(*PLAUSIBLE_SYSTOLIC_RANGE), F.col("avg_systolic")
    )
    features = {
        "is_female": F.col("sex") == "F",
        "is_male": F.col("sex") == "M",
        "age": _age(),
        "imd": F.col("imd"),
        "total_income": F.col("total_income"),
        "systolic": systolic,
        "lacks_systolic": systolic.isNull(),
    }
    split = (
        F.when(F.isnull("readmitted"), "unlabelled")
        .when(F.col("ref_date") < F.lit(TEST_START_DATE).cast("date"), "train")
        .otherwise("test")
    )
    enriched = build_enriched_cohort(
        data, *core_area_sources(data), baseline_visit_source(data)
    )
    return enriched.withColumns({**features, "split": split}).select(
        *RISK_NON_FEATURE_COLUMNS, *features
    )


def _age() -> Column:
    return age_in_year_of(F.col("ref_date"), F.col("birth_year"))
