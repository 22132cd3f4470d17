"""Loader for the indices of deprivation: scores, ranks, deciles and populations per LSOA."""

from functools import cache

from pyspark.sql import DataFrame

from rowgraft.functions.labels import plain_initialism
from rowgraft.functions.names import require_columns
from rowgraft.io.csv_files import find_csv_files, union_csv_files
from rowgraft.io.location import PathLike
from rowgraft.io.store import TableSpec, Store
from rowgraft.operators.conform import conform_columns
from rowgraft.operators.headers import (
    NamingRule,
    validate_short_names,
    build_data_dictionary,
    build_header_table,
)

DEPRIVATION_NAME = "indexmultipledeprivation"
DEPRIVATION_TABLE = f"public.{DEPRIVATION_NAME}"
DEPRIVATION_DICTIONARY = f"dictionary.{DEPRIVATION_NAME}"

DEPRIVATION_NAMING_RULE = NamingRule("plain", plain_initialism, {"LC2011": "lsoa"})

# The short column name of the overall score.
MAIN_SCORE = "IOMDIS"

# Source headers of the key column and of the columns that only describe the area.
KEY_HEADER = "LSOA code (2011)"
DESCRIPTIVE_HEADERS = (
    "LSOA name (2011)",
    "Local Authority District code (2013)",
    "Local Authority District name (2013)",
)


def load_deprivation(store: Store, path: PathLike) -> DataFrame:
    """Load the file with short column names, and save the data dictionary for those names."""

    @cache
    def build_tables() -> tuple[DataFrame, DataFrame]:
        files = find_csv_files(store.spark, path)
        raw_df = union_csv_files(store.spark, files, _declared_type)
        measures_df = conform_columns(raw_df, str(path), drop=DESCRIPTIVE_HEADERS)
        require_columns(measures_df, [KEY_HEADER], str(path))
        headers_df = build_header_table(
            store.spark, {DEPRIVATION_NAME: raw_df.columns}, measures_df.columns
        )
        dictionary_df = build_data_dictionary(headers_df, DEPRIVATION_NAMING_RULE)
        return (
            measures_df.toDF(*validate_short_names(dictionary_df)[DEPRIVATION_NAME]),
            dictionary_df,
        )

    measures_spec = TableSpec(lambda: build_tables()[0], "lsoa")
    dictionary_spec = TableSpec(lambda: build_tables()[1])
    store.build(
        {DEPRIVATION_TABLE: measures_spec, DEPRIVATION_DICTIONARY: dictionary_spec}
    )
    return store.read(DEPRIVATION_TABLE)


def _declared_type(header: str) -> str:
    return (
        "string" if header == KEY_HEADER or header in DESCRIPTIVE_HEADERS else "double"
    )
