"""Raking (iterative proportional fitting): weight a sample to match known marginal totals.

A record's weight is the product of one factor per margin. The first margin, such as the district,
may have any cardinality and is fitted in Spark. The others are low-cardinality classifications,
such as deciles and age bands, whose factors are kept on the driver between iterations. Records are
counted once; each iteration (sweep) is then a single aggregation over those counts.
"""

import math
from collections import defaultdict
from collections.abc import Hashable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from rowgraft.errors import ConfigurationError
from rowgraft.io.scratch import materialize
from rowgraft.operators.joins import lookup_join

ValuesByClass = Mapping[str, Mapping[Hashable, float]]

# Maximum number of class combinations across the low-cardinality classifications.
MAX_COMBINATIONS = 10_000


def rake(
    df: DataFrame,
    area_col: str,
    area_targets_df: DataFrame,
    class_target_dfs: Mapping[str, DataFrame],
    sweeps: int,
) -> DataFrame:
    """Add a ``weight``, fitted in each sweep to ``area_col`` and then to each classification.

    Each target table has its margin's column and a ``target`` column. Every area and class in
    ``df`` must have a target. Targets with no matching records are ignored.
    """
    if sweeps < 1 or not class_target_dfs:
        raise ConfigurationError(
            "Raking takes at least one sweep and one classification"
        )
    targets = _collect_class_targets(class_target_dfs)
    class_cols = list(targets)
    counts_df = df.groupBy(area_col, *class_cols).agg(F.count("*").alias("records"))
    nested_df = counts_df.groupBy(area_col).agg(
        F.collect_list(F.struct(*class_cols, "records")).alias("cells")
    )
    areas_df = materialize(nested_df.join(area_targets_df, area_col))
    if areas_df.isEmpty():
        return df.withColumn("weight", F.lit(None).cast("double"))

    factors = {name: dict.fromkeys(by_class, 1.0) for name, by_class in targets.items()}
    for _ in range(sweeps):
        cells_df = _fit_area_factors(areas_df, area_col, factors)
        weighted_count = F.sum(F.col("records") * F.col("area_factor")).alias("mass")
        cell_totals = (
            cells_df.groupBy(class_cols).agg(weighted_count).take(MAX_COMBINATIONS + 1)
        )
        _check_combination_limit(len(cell_totals), class_cols)
        factors = _fit_class_factors(cell_totals, targets, factors)

    weight = F.col("area_factor") * _class_factor(F.struct(*class_cols), factors)
    weights_df = cells_df.select(area_col, *class_cols, weight.alias("weight"))
    return lookup_join(df, weights_df, [area_col, *class_cols])


def _collect_class_targets(target_dfs: Mapping[str, DataFrame]) -> ValuesByClass:
    targets = {
        name: dict(target_df.select(name, "target").take(MAX_COMBINATIONS + 1))
        for name, target_df in target_dfs.items()
    }
    _check_combination_limit(math.prod(map(len, targets.values())), [*target_dfs])
    return targets


def _check_combination_limit(num_combinations: int, class_cols: Sequence[str]) -> None:
    if num_combinations > MAX_COMBINATIONS:
        raise ConfigurationError(
            f"{class_cols} form over {MAX_COMBINATIONS} combinations"
        )


def _class_factor(cell: Column, factors: ValuesByClass) -> Column:
    return math.prod(
        F.map_from_arrays(F.lit(list(by_class)), F.lit(list(by_class.values())))[
            cell[name]
        ]
        for name, by_class in factors.items()
    )


def _fit_area_factors(
    areas_df: DataFrame, area_col: str, factors: ValuesByClass
) -> DataFrame:
    """Return one row per cell, with the factor that scales its area to the target total."""

    def add_weighted_count(acc: Column, cell: Column) -> Column:
        return acc + cell["records"] * _class_factor(cell, factors)

    weighted_total = F.aggregate("cells", F.lit(0.0), add_weighted_count)
    fitted_df = areas_df.withColumn("area_factor", F.col("target") / weighted_total)
    return fitted_df.select(area_col, "area_factor", F.inline("cells"))


def _fit_class_factors(
    cell_totals: Sequence[Row], targets: ValuesByClass, factors: ValuesByClass
) -> ValuesByClass:
    """Rescale each classification in turn, given each cell's area-weighted count (``mass``)."""
    new_factors = {name: dict(by_class) for name, by_class in factors.items()}
    for name in targets:
        marginals = defaultdict(float)
        for cell in cell_totals:
            marginals[cell[name]] += cell.mass * math.prod(
                new_factors[key][cell[key]] for key in new_factors
            )
        for value, total in marginals.items():
            new_factors[name][value] *= targets[name][value] / total
    return new_factors
