"""Run an enrichment and save the output, with support for quarantine and incremental loads."""

import logging
from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowgraft.errors import MissingKeyError
from rowgraft.functions.names import (
    Names,
    quote_identifiers,
    normalize_names,
    column,
    require_columns,
)
from rowgraft.io.batches import AppendTable
from rowgraft.io.formats import PARQUET, FileFormat
from rowgraft.io.location import Location, PathLike
from rowgraft.io.scratch import materialize, scratch_scope
from rowgraft.io.tables import require_writable, save_output
from rowgraft.operators.checks import require_complete_keys
from rowgraft.operators.ordinals import sort_by_row_number
from rowgraft.plans.enrichment import SOURCE_METADATA_KEY, Enrichment, Transform
from rowgraft.sources.base import Source

logger = logging.getLogger(__name__)

RUN_NUMBER = "run_no"


def enrich_to_files(
    enrichment: Enrichment,
    dataset: DataFrame,
    output: PathLike,
    file_format: FileFormat = PARQUET,
    *,
    overwrite: bool = False,
) -> DataFrame:
    """Enrich and save the dataset, then read it back. Fail fast on an invalid output path."""
    require_writable(Location(dataset.sparkSession, output), overwrite)
    write = partial(
        save_output, path=output, file_format=file_format, overwrite=overwrite
    )
    with scratch_scope():
        return enrichment.save(dataset, write, file_format)


def enrich_in_order(
    enrichment: Enrichment,
    dataset: DataFrame,
    row_number: str,
    output: PathLike,
    file_format: FileFormat = PARQUET,
    *,
    overwrite: bool = False,
) -> DataFrame:
    """Like :func:`enrich_to_files`, but preserve row order across files sorted by name.

    ``row_number`` names a column of evenly distributed integers, such as the one ``read_csv`` can
    add. It is dropped from the output. A transform must keep it but may drop or duplicate rows.
    """
    require_writable(Location(dataset.sparkSession, output), overwrite)
    row_number_col = column(row_number)
    stats_df = dataset.agg(
        F.min(row_number_col),
        F.max(row_number_col),
        F.count_if(row_number_col.isNull()),
    )
    lower_bound, upper_bound, null_count = stats_df.first()
    if null_count:
        raise MissingKeyError({row_number: null_count})

    def write_sorted(enriched_df: DataFrame) -> DataFrame:
        require_columns(enriched_df, [row_number], "The result of the transform")
        sorted_df = sort_by_row_number(
            enriched_df, row_number, lower_bound or 0, upper_bound or 0
        )
        return save_output(sorted_df, output, file_format, overwrite=overwrite)

    with scratch_scope():
        return enrichment.save(dataset, write_sorted, file_format)


def enrich_or_quarantine(
    enrichment: Enrichment, dataset: DataFrame, output: PathLike, quarantine: PathLike
) -> DataFrame:
    """Enrich in ``fail`` mode. If records have missing keys, quarantine them and retry the rest."""
    strict_enrichment = replace(enrichment, on_missing="fail")
    try:
        return enrich_to_files(strict_enrichment, dataset, output)
    except MissingKeyError as exc:
        logger.warning("%s. They go to %s.", exc, quarantine)
    with scratch_scope():
        valid_df, invalid_df = strict_enrichment.split(dataset)
        save_output(invalid_df, quarantine)
        return enrich_to_files(strict_enrichment, valid_df, output)


def enrich_new_records(
    enrichment: Enrichment, dataset: DataFrame, record_key: Names, output: PathLike
) -> DataFrame:
    """Enrich and append records not yet in the output table, and return the full table.

    Each run commits its records atomically, tagged with its ``run_no``. Earlier runs are never
    rewritten, and an interrupted run leaves no committed data.
    """
    output_table = AppendTable(dataset.sparkSession, output)
    keys = normalize_names(record_key)
    last_run = output_table.last_batch()
    run_number = (last_run or 0) + 1

    def append_batch(enriched_df: DataFrame) -> DataFrame:
        return output_table.append(
            enriched_df.withColumn(RUN_NUMBER, F.lit(run_number)), run_number
        )

    with scratch_scope():
        if last_run is not None:
            new_records_df = dataset.join(
                output_table.read().select(quote_identifiers(keys)),
                list(keys),
                "left_anti",
            )
            dataset = materialize(
                new_records_df.select(quote_identifiers(dataset.columns))
            )
        if last_run is None or not dataset.isEmpty():
            require_complete_keys(dataset, keys)
            enrichment.save(dataset, append_batch, output_table.file_format)
    return output_table.read()


def refresh_source(
    saved_df: DataFrame,
    source: Source,
    output: PathLike,
    *,
    replaces: Names | None = None,
    separator: str = ".",
    on_missing: str = "report",
    overwrite: bool = False,
) -> DataFrame:
    """Replace one source's columns in an enriched dataset with a new version and save the result.

    This is equivalent to a full rerun, without deriving keys or joining the other sources again.
    Stale columns are identified by their source metadata, never by name. CSV does not preserve
    column metadata, so for CSV input, list the stale columns in ``replaces``.
    """
    source_columns = (
        field.name
        for field in saved_df.schema
        if field.metadata.get(SOURCE_METADATA_KEY) == source.name
    )
    column_names = saved_df.columns
    stale_columns = normalize_names(source_columns if replaces is None else replaces)
    require_columns(saved_df, stale_columns, "The saved dataset")
    retained_columns = [name for name in column_names if name not in stale_columns]
    insert_index = (
        column_names.index(stale_columns[0]) if stale_columns else len(retained_columns)
    )

    def restore_column_order(df: DataFrame) -> DataFrame:
        return df.select(
            quote_identifiers(
                [
                    *retained_columns[:insert_index],
                    *df.columns[len(retained_columns) :],
                    *retained_columns[insert_index:],
                ]
            )
        )

    enrichment = Enrichment(
        source,
        on_missing=on_missing,
        separator=separator,
        transform=restore_column_order,
    )
    return enrich_to_files(
        enrichment,
        saved_df.select(quote_identifiers(retained_columns)),
        output,
        overwrite=overwrite,
    )


def per_pandas_batch(
    function: Callable[[pd.DataFrame], pd.DataFrame], schema: StructType | str
) -> Transform:
    """Wrap a pandas function as a transform or source function that runs on the executors."""

    def transform(df: DataFrame) -> DataFrame:
        column_names = df.columns

        def map_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            return (
                function(batch.set_axis(column_names, axis="columns"))
                for batch in batches
            )

        # mapInPandas cannot handle dots in column names, so use positional names and restore the
        # originals in each batch.
        return df.toDF(
            *(f"_{index}" for index in range(len(column_names)))
        ).mapInPandas(map_batches, schema)

    return transform
