"""Roll up area-level sources to coarser geographic levels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgraft.io.scratch import materialize
from rowgraft.operators.joins import lookup_join
from rowgraft.operators.levels import explode_levels, best_fit_lookup
from rowgraft.operators.sizes import num_partitions_for_rows

# Census headers matching this pattern are averages, which cannot be summed.
AVERAGE_PATTERN = "Mean |Median "

# Cells packed into each row during aggregation. One row per cell would make shuffles 10x larger.
CELLS_PER_ROW = 16

_BLOCK = "_block"


def aggregate_census_counts(
    census_df: DataFrame,
    measures_df: DataFrame,
    lookup_df: DataFrame,
    levels: Sequence[str],
) -> DataFrame:
    """Roll up output-area census counts to each of the coarser ``levels``.

    ``census_df`` has ``oa``, ``file_name`` and ``cells``; ``measures_df`` has the ``label`` of each
    ``file_name`` and ``cell_no``. ``reporting_areas`` counts the non-null values in each ``amount``.

    Output areas are range-partitioned by the area hierarchy into equal-sized blocks. All levels are
    partially aggregated within each block, then the partial sums are merged. A larger census has
    more blocks, so per-task aggregation state stays bounded even if one area covers everything.
    """
    start = F.col("start")
    offsets = range(CELLS_PER_ROW)
    chunk_starts = F.sequence(
        F.lit(0), F.greatest(F.size("cells") - 1, F.lit(0)), F.lit(CELLS_PER_ROW)
    )
    (num_rows,) = census_df.agg(F.sum(F.size(chunk_starts))).first()
    num_partitions = num_partitions_for_rows(census_df.sparkSession, num_rows or 0)
    ranged_df = best_fit_lookup(lookup_df, "oa", levels).repartitionByRange(
        num_partitions, *reversed(levels), "oa"
    )
    area_blocks_df = materialize(ranged_df.withColumn(_BLOCK, F.spark_partition_id()))
    # Force a sort-merge join: sorted codes compress so well that Spark would broadcast millions.
    area_blocks_df = area_blocks_df.repartition(num_partitions, "oa").hint("merge")
    joined_df = census_df.repartition(num_partitions, "oa").join(area_blocks_df, "oa")
    agg_exprs = {
        f"{name}_{offset}": agg_func(F.get("cells", start + offset))
        for offset in offsets
        for name, agg_func in (("amount", F.sum), ("areas", F.count))
    }
    group_keys = ["level", "area", "file_name", "start"]
    block_totals_df = (
        explode_levels(
            joined_df.repartition(num_partitions, _BLOCK, "file_name"), levels
        )
        .withColumn("start", F.explode(chunk_starts))
        .groupBy(_BLOCK, *group_keys)
        .agg(*(agg_expr.alias(name) for name, agg_expr in agg_exprs.items()))
    )
    area_totals_df = (
        block_totals_df.repartition(num_partitions, *group_keys)
        .groupBy(group_keys)
        .agg(*(F.sum(name).alias(name) for name in agg_exprs))
    )
    cell_structs = [
        F.struct(
            (start + offset + 1).alias("cell_no"),
            F.col(f"amount_{offset}").alias("amount"),
            F.col(f"areas_{offset}").alias("reporting_areas"),
        )
        for offset in offsets
    ]
    cell_totals_df = area_totals_df.select(
        "level", "area", "file_name", F.inline(F.array(*cell_structs))
    )
    additive_df = measures_df.filter(~F.col("label").rlike(AVERAGE_PATTERN)).select(
        "file_name", "cell_no"
    )
    return lookup_join(cell_totals_df, additive_df, additive_df.columns, "left_semi")


def summarise_deprivation_by_district(lsoa_df: DataFrame) -> DataFrame:
    """Aggregate deprivation per ``lad``.

    ``lsoa_df`` must also have ``lsoa``, ``residents``, ``imd_score`` and ``imd_decile``.
    """
    score = F.col("imd_score")
    decile = F.col("imd_decile")
    weight = F.when(score.isNotNull() & (F.col("residents") > 0), F.col("residents"))
    most_deprived_key = F.when(score.isNotNull(), F.struct(-score, "lsoa"))
    return lsoa_df.groupBy("lad").agg(
        F.count("*").alias("neighbourhoods"),
        F.sum("residents").alias("residents"),
        F.try_divide(F.sum(score * weight), F.sum(weight)).alias("mean_imd"),
        F.try_divide(F.count_if(decile == 1), F.count(decile)).alias(
            "worst_decile_share"
        ),
        F.min(most_deprived_key)["lsoa"].alias("worst_lsoa"),
    )
