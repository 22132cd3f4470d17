"""Data quality checks to run on a compiled store before it is used."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgraft.io.keyed_tables import KeyedTable
from rowgraft.io.store import Store
from rowgraft.io.tables import create_literal_table
from rowgraft.loaders.area_lookup import AREA_LEVELS, LOOKUP_TABLE
from rowgraft.operators.combine import union_by_name
from rowgraft.session import run_concurrently

_AREAS = AREA_LEVELS[1:]
_SOURCE_SCHEMA = (
    "namespace string, table_name string, key_column string, recorded_unique boolean"
)


def audit_store(store: Store) -> DataFrame:
    """Check that all expected tables exist, then return one audit row per area-keyed source table.

    A source whose vintage differs from the hierarchy's joins without error but leaves records with
    nulls, so its codes are compared with the hierarchy's at the level of its ``key_column``.
    ``areas`` counts the source's distinct codes, ``unknown_areas`` those missing from the
    hierarchy, and ``absent_areas`` the hierarchy codes missing from the source. ``unique_key`` is
    true if the key is unique according to both the table metadata and the current data. Only the
    key columns of the saved tables are read, and nothing is written.
    """
    table_names = store.expected()
    store.require(dict.fromkeys([*table_names, LOOKUP_TABLE]))
    tables = run_concurrently(
        store.spark, [partial(store.open, name) for name in table_names]
    )
    sources = [
        (name, table)
        for name, table in zip(table_names, tables, strict=True)
        if isinstance(table, KeyedTable)
        and table.keys in [(level,) for level in _AREAS]
    ]
    sources_df = create_literal_table(
        store.spark,
        [
            (source_id, *name.split(".", 1), *table.keys, table.layout.unique)
            for source_id, (name, table) in enumerate(sources)
        ],
        f"source int, {_SOURCE_SCHEMA}",
    )
    hierarchy_df = store.read(LOOKUP_TABLE).unpivot(
        [], list(_AREAS), "key_column", "code"
    )
    known_codes_df = (
        hierarchy_df.dropna().distinct().withColumn("is_known", F.lit(True))
    )
    source_code_dfs = [
        table.rows.selectExpr(
            f"{source_id} AS source", f"'{level}' AS key_column", f"{level} AS code"
        )
        for source_id, (_, table) in enumerate(sources)
        for level in table.keys
    ]
    empty_df = create_literal_table(
        store.spark, [], "source int, key_column string, code string"
    )
    code_counts_df = (
        union_by_name([empty_df, *source_code_dfs])
        .dropna()
        .groupBy("source", "key_column", "code")
        .count()
    )
    source_stats_df = (
        code_counts_df.join(known_codes_df, ["key_column", "code"], "left")
        .groupBy("source")
        .agg(
            F.count("*").alias("areas"),
            F.count("is_known").alias("shared"),
            F.max("count").alias("most_rows"),
        )
    )
    level_counts_df = known_codes_df.groupBy("key_column").agg(
        F.count("*").alias("in_hierarchy")
    )
    metrics_df = (
        sources_df.join(source_stats_df, "source", "left")
        .join(level_counts_df, "key_column", "left")
        .fillna(0)
    )
    return metrics_df.selectExpr(
        "namespace",
        "table_name",
        "key_column",
        "areas",
        "recorded_unique AND most_rows <= 1 AS unique_key",
        "areas - shared AS unknown_areas",
        "in_hierarchy - shared AS absent_areas",
    )
