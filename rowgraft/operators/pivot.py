"""Pivot incidents to one row per area with a count per category and year, and unpivot the result.

Incidents have the columns ``area``, ``year``, ``category`` and ``id``. Only rows with a non-null id
are counted, and ids are not deduplicated.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowgraft.errors import InputError
from rowgraft.functions.dates import leading_year
from rowgraft.functions.labels import camel_label, period_label
from rowgraft.functions.names import (
    Names,
    quote_identifiers,
    normalize_names,
    column,
    quoted,
    text_literal,
)
from rowgraft.io.scratch import materialize
from rowgraft.operators.joins import lookup_join

TOTAL_LABEL = "Total"

# Column metadata key that stores the title when it cannot be used as the column name.
TITLE_METADATA_KEY = "title"
# Metadata key that marks a total column and stores its year, as a category may be named Total too.
TOTAL_YEAR_METADATA_KEY = "total_of"


def normalize_incidents(
    rows: DataFrame, *, area: str, month: str, category: str, counted: str | Column
) -> DataFrame:
    """Project rows onto the incident schema, dropping those with a null area or year.

    ``counted`` is the id column; pass a literal to count every row.
    """
    incidents = rows.select(
        column(area).alias("area"),
        leading_year(column(month)).alias("year"),
        column(category).alias("category"),
        (column(counted) if isinstance(counted, str) else counted).alias("id"),
    )
    return incidents.filter("area IS NOT NULL AND year IS NOT NULL")


def count_by_year(incidents: DataFrame) -> DataFrame:
    """Count ``incidents`` per ``area`` and ``year`` across all categories."""
    return incidents.groupBy("area", "year").agg(F.count("id").alias("incidents"))


def count_by_label(incidents: DataFrame) -> DataFrame:
    """Count ``incidents`` and rows ``without_id`` per ``area``, ``year`` and normalized ``label``.

    Categories with the same label are summed. A null category produces a null label.
    """
    counts = _count_by_raw_category(incidents)
    # Computing a label costs far more than looking it up, so compute it once per category.
    categories = counts.select("category").distinct()
    labels = materialize(categories.withColumn("label", camel_label(F.col("category"))))
    labelled = lookup_join(counts, labels, "category").repartition("area", "year")
    return labelled.groupBy("area", "year", "label").agg(
        F.sum("incidents").alias("incidents"), F.sum("without_id").alias("without_id")
    )


def pivot_by_year(incidents: DataFrame, key: str) -> DataFrame:
    """Pivot to one row per area: ``key``, each observed ``<Label>-<year>``, then ``Total-<year>``.

    Empty cells are filled with 0. Incidents without a category count towards the totals only.
    """
    counts = _count_by_raw_category(incidents)
    title = period_label(camel_label(F.col("category")), F.col("year"))
    # Materialize so that Spark does not push the expensive title expression below ``distinct``.
    category_years = materialize(
        counts.select("category", "year").distinct().withColumn("title", title)
    )
    pivot_values = collect_pivot_values(category_years.select("title", "year"))
    titles = sorted(
        {cell_title for cell_title, _ in pivot_values if cell_title is not None}
    )
    years = sorted({year for _, year in pivot_values})
    if not years:
        return counts.select(F.col("area").alias(key))

    slot_indices = F.array(
        _index_of(titles, "title"), len(titles) + _index_of(years, "year")
    )
    # Joining on a struct makes the category comparison null-safe.
    join_key = F.struct("category", "year").alias("kind")
    slot_lookup = category_years.select(
        join_key, F.array_compact(slot_indices).alias("slots")
    )
    counts_with_slots = lookup_join(counts.select("*", join_key), slot_lookup, "kind")
    wide_df = (
        counts_with_slots.select("area", F.explode("slots").alias("slot"), "incidents")
        .repartition("area")
        .groupBy("area")
        .pivot("slot", list(range(len(titles) + len(years))))
        .sum("incidents")
    )
    return _name_pivot_columns(wide_df, key, titles, years)


def get_total_column_years(wide_df: DataFrame) -> dict[str, str]:
    """Map each total column's name to its year, using metadata that survives enriching and saving."""
    return {
        field.name: field.metadata[TOTAL_YEAR_METADATA_KEY]
        for field in wide_df.schema
        if TOTAL_YEAR_METADATA_KEY in field.metadata
    }


def diff_yearly_totals(
    before: DataFrame, after: DataFrame, key: str, *extra_columns: str
) -> DataFrame:
    """Return ``old_total`` and ``new_total`` for each ``key`` and ``year`` whose total changed.

    A year missing from one side has a null total there. ``extra_columns`` are taken from ``after``.
    """
    years = sorted(
        {
            *get_total_column_years(before).values(),
            *get_total_column_years(after).values(),
        }
    )

    def build_totals_sql(wide_df: DataFrame, alias: str) -> str:
        columns_by_year = {
            year: quoted(name) for name, year in get_total_column_years(wide_df).items()
        }
        elements_sql = ", ".join(columns_by_year.get(year, "NULL") for year in years)
        return f"CAST(array({elements_sql}) AS array<bigint>) AS {alias}"

    old_totals = before.selectExpr(quoted(key), build_totals_sql(before, "old_total"))
    new_totals = after.selectExpr(
        *quote_identifiers([key, *extra_columns]), build_totals_sql(after, "new_total")
    )
    zipped_totals = F.arrays_zip(
        F.lit(years).cast("array<string>").alias("year"), "old_total", "new_total"
    )
    exploded = new_totals.join(old_totals, key).select(
        *quote_identifiers([key, *extra_columns]), F.inline(zipped_totals)
    )
    changed = exploded.filter("NOT old_total <=> new_total")
    return changed.select(
        quote_identifiers([key, "year", *extra_columns, "old_total", "new_total"])
    )


def unpivot_to_long(
    wide_df: DataFrame, keys: Names, name: str, value: str, kind: str
) -> DataFrame:
    """Unpivot a wide table to one row per cell, including null cells.

    Each row has the keys, the column title as ``name``, and the ``value`` cast to SQL type ``kind``.
    """
    keys = normalize_names(keys)
    value_fields = [field for field in wide_df.schema if field.name not in keys]
    titles_sql = ", ".join(
        text_literal(field.metadata.get(TITLE_METADATA_KEY, field.name))
        for field in value_fields
    )
    values_sql = ", ".join(quote_identifiers(field.name for field in value_fields))
    exploded = wide_df.selectExpr(
        *quote_identifiers(keys), f"posexplode(array({values_sql})) AS (_slot, _value)"
    )
    return exploded.selectExpr(
        *quote_identifiers(keys),
        f"CAST(array({titles_sql})[_slot] AS STRING) AS {quoted(name)}",
        f"CAST(_value AS {kind}) AS {quoted(value)}",
    )


def collect_pivot_values(values: DataFrame) -> list[tuple]:
    """Collect the distinct rows that will become pivot columns.

    Like Spark's built-in pivot, this fails if there are more than ``spark.sql.pivotMaxValues``.
    """
    max_values = int(values.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    distinct_rows = values.distinct().take(max_values + 1)
    if len(distinct_rows) > max_values:
        raise InputError(
            f"{values.columns} has over {max_values} values; see spark.sql.pivotMaxValues"
        )
    return [tuple(row) for row in distinct_rows]


def _count_by_raw_category(incidents: DataFrame) -> DataFrame:
    """Pre-aggregate the incidents in a single scan, so later steps read far fewer rows."""
    counts = incidents.groupBy("area", "year", "category").agg(
        F.count("id").alias("incidents"), F.count_if(F.isnull("id")).alias("without_id")
    )
    return materialize(counts)


def _name_pivot_columns(
    wide_df: DataFrame, key: str, titles: list[str], years: list[str]
) -> DataFrame:
    """Name the pivot columns, adding a numeric suffix to titles that collide case-insensitively."""
    total_columns = [
        (f"{TOTAL_LABEL}-{year}", {TOTAL_YEAR_METADATA_KEY: year}) for year in years
    ]
    name_counts = Counter(name.lower() for name, _ in total_columns)
    category_columns = []
    for title in titles:
        name_counts[title.lower()] += 1
        occurrence = name_counts[title.lower()]
        category_columns.append(
            (title, {})
            if occurrence == 1
            else (f"{title}#{occurrence}", {TITLE_METADATA_KEY: title})
        )
    filled_columns = (
        F.expr(f"coalesce(`{slot}`, 0)").alias(name, metadata=metadata)
        for slot, (name, metadata) in enumerate([*category_columns, *total_columns])
    )
    return wide_df.select(F.col("area").alias(key), *filled_columns)


def _index_of(values: Sequence[str], name: str) -> Column:
    values_array = F.expr(
        f"CAST(array({', '.join(map(text_literal, values))}) AS array<string>)"
    )
    return (F.array_position(values_array, F.col(name)) - 1).cast("int")
