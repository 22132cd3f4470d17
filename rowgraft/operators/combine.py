"""Unions and joins of multiple DataFrames."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgraft.functions.keys import has_key
from rowgraft.functions.names import Names, normalize_names


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    if len(dfs) <= 1:
        return dfs[0]
    # Spark analyses the whole plan at every union, so use a balanced tree to avoid quadratic cost.
    middle = len(dfs) // 2
    left = union_by_name(dfs[:middle])
    right = union_by_name(dfs[middle:])
    return left.unionByName(right, allowMissingColumns=True)


def union_with_label(dfs_by_name: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union named DataFrames, prepending a ``label_col`` column with each row's source name."""
    labelled_dfs = [
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs_by_name.items()
    ]
    return union_by_name(labelled_dfs)


def full_outer_join(dfs: Sequence[DataFrame], keys: Names) -> DataFrame:
    """Full outer join all DataFrames on ``keys``. Rows with a missing key are dropped."""
    keys = list(normalize_names(keys))
    keyed_dfs = [df.filter(has_key(df, keys)) for df in dfs]
    return reduce(lambda acc, df: acc.join(df, keys, "full"), keyed_dfs)
