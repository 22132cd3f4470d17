"""Loader for census key statistics, published as a folder of files with one row per output area."""

from functools import partial

from pyspark.sql import DataFrame

from rowgraft.errors import InputError
from rowgraft.functions.labels import census_initialism
from rowgraft.io.csv_files import FileListing, union_csv_files
from rowgraft.io.keyed_tables import choose_bucket_count
from rowgraft.io.location import Location, PathLike
from rowgraft.io.store import TableSpec, Store
from rowgraft.operators.headers import (
    NamingRule,
    validate_short_names,
    build_data_dictionary,
    build_header_table,
)

CENSUS_NAMESPACE = "census2011"
CENSUS_DICTIONARY = f"dictionary.{CENSUS_NAMESPACE}"

CENSUS_NAMING_RULE = NamingRule("census", census_initialism, {"GC": "oa"})

# Source headers of the key column, its duplicate, and the unused columns present in some files.
KEY_HEADER = "geography code"
DUPLICATE_KEY_HEADER = "geography"
UNUSED_HEADERS = ("index", "Rural Urban", "date")

_DROPPED_HEADERS = (DUPLICATE_KEY_HEADER, *UNUSED_HEADERS)


def load_census(store: Store, folder: PathLike) -> dict[str, DataFrame]:
    """Load each CSV file in a folder as a table of the same name, and save the data dictionary.

    The headers of all files are validated before any table is written. All tables use the same
    bucketing, so that they can be joined without a shuffle.
    """
    listing = FileListing(store.spark, folder)
    layouts = {
        uri: layout
        for layout, uris in listing.csv_files(_is_census_file).items()
        for uri in uris
    }
    uri_by_table = {
        listing.path_of(uri).removesuffix(".csv"): uri for uri in sorted(layouts)
    }
    header_by_table = {
        table: layouts[uri].header for table, uri in uri_by_table.items()
    }
    for table, header in header_by_table.items():
        if missing := [
            name for name in (KEY_HEADER, DUPLICATE_KEY_HEADER) if name not in header
        ]:
            raise InputError(f"{table}.csv lacks the columns {missing}")

    nonblank_headers = {
        name for header in header_by_table.values() for name in header if name.strip()
    }
    headers_df = build_header_table(
        store.spark, header_by_table, nonblank_headers - {*_DROPPED_HEADERS}
    )
    dictionary_df = build_data_dictionary(headers_df, CENSUS_NAMING_RULE)
    short_names = validate_short_names(dictionary_df)

    def read_census_table(table: str) -> DataFrame:
        uri = uri_by_table[table]
        raw_df = union_csv_files(store.spark, {layouts[uri]: [uri]}, _declared_type)
        return raw_df.drop(*_DROPPED_HEADERS).toDF(*short_names[table])

    num_buckets = choose_bucket_count(store.spark, Location(store.spark, folder).size())
    table_specs = {
        f"{CENSUS_NAMESPACE}.{table}": TableSpec(
            partial(read_census_table, table), "oa", num_buckets
        )
        for table in uri_by_table
    }
    store.build(
        {**table_specs, CENSUS_DICTIONARY: TableSpec(lambda: dictionary_df)},
        independent=True,
    )
    return {table: store.read(f"{CENSUS_NAMESPACE}.{table}") for table in uri_by_table}


def _is_census_file(relative_path: str) -> bool:
    return relative_path.endswith(".csv") and "/" not in relative_path


def _declared_type(header: str) -> str:
    return "string" if header == KEY_HEADER or header in _DROPPED_HEADERS else "double"
