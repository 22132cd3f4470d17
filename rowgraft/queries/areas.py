"""Derive new area sources from the published ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgraft.analytics.areas import (
    aggregate_census_counts,
    summarise_deprivation_by_district,
)
from rowgraft.analytics.models import (
    compute_census_shares,
    cluster_areas,
    impute_by_regression,
)
from rowgraft.io.location import PathLike
from rowgraft.io.scratch import materialize
from rowgraft.io.tables import save_output
from rowgraft.operators.joins import lookup_join
from rowgraft.plans.enrichment import Enrichment
from rowgraft.queries.common import (
    load_lsoa_deprivation,
    resolve_output_folder,
    total_income,
)
from rowgraft.sources.extract import DOMAINS, Extract

CLUSTER_FILES = (
    "tenure.csv",
    "household_composition.csv",
    "qualifications_students.csv",
)
CLUSTERS = 8


def census_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up census counts to LSOA, MSOA and district, for datasets with only coarser area codes.

    Means and medians are non-additive and are excluded. An output area that crosses a boundary
    is counted once, in the parent area with the most of its postal codes.
    """
    extract = Extract(spark, sf_dir)
    hierarchy = extract.hierarchy()
    measures = extract.census_measures()
    return aggregate_census_counts(
        extract.census_rows(), measures, hierarchy.table, hierarchy.targets_of("oa")
    )


def district_deprivation_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise deprivation per district, weighting each neighbourhood by population.

    Intended for datasets with only a district code. A mean can mask local deprivation, so the
    result also includes the share of neighbourhoods in the worst decile and the most deprived one.
    """
    return summarise_deprivation_by_district(
        load_lsoa_deprivation(Extract(spark, sf_dir))
    )


def area_clusters(
    spark: SparkSession, sf_dir: str, output: PathLike | None = None
) -> DataFrame:
    """Cluster output areas by tenure, household and qualification shares, and save the result.

    The k-means label (k=8) can replace dozens of correlated census features in a model. Cluster
    IDs are categorical, not ordinal.
    """
    shares_df = compute_census_shares(
        Extract(spark, sf_dir).census_rows(), CLUSTER_FILES
    )
    output_path = resolve_output_folder(spark, output, "clusters") / "area_clusters"
    return save_output(cluster_areas(shares_df, CLUSTERS), output_path)


def impute_area_income(
    spark: SparkSession, sf_dir: str, output: PathLike | None = None
) -> DataFrame:
    """Impute missing MSOA income from mean LSOA deprivation scores, and save the result.

    This lets analyses retain records in areas with no published income. Published values are never
    changed, and ``imputed`` flags the estimates.
    """
    extract = Extract(spark, sf_dir)
    score_columns = [f"{domain}_score" for domain in DOMAINS]
    lsoa_to_msoa_df = extract.hierarchy().mapping("lsoa", "msoa").dropna()
    lsoa_scores_df = lookup_join(
        lsoa_to_msoa_df,
        extract.deprivation().select(*score_columns).rows(),
        "lsoa",
        "inner",
    )
    msoa_scores_df = lsoa_scores_df.groupBy("msoa").agg(
        *(F.avg(score).alias(score) for score in score_columns)
    )
    income_source = total_income(extract).select(published="total_income").unprefixed()
    areas_df = materialize(
        Enrichment(income_source, on_missing="ignore").apply(msoa_scores_df)
    )
    imputed_df = impute_by_regression(areas_df, score_columns, "published").select(
        "msoa",
        "published",
        F.isnull("published").alias("imputed"),
        "predicted",
        F.coalesce("published", "predicted").alias("total_income"),
    )
    return save_output(
        imputed_df, resolve_output_folder(spark, output, "income") / "filled_income"
    )
