"""Loaders for the monthly police files: street crime, outcomes, and stop and search."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgraft.io.csv_files import CsvFiles, FileListing, count_records, union_csv_files
from rowgraft.io.location import PathLike
from rowgraft.io.store import TableSpec, Store
from rowgraft.operators.conform import conform_columns
from rowgraft.operators.pivot import normalize_incidents, pivot_by_year
from rowgraft.session import run_concurrently


@dataclass(frozen=True)
class PoliceFileType:
    """A type (``family``) of monthly file, identified by the ``marker`` substring in its path.

    A file type with a ``category`` column is also aggregated into yearly counts per area.
    """

    marker: str
    raw_table: str
    kept_headers: Mapping[str, str]
    dropped_headers: tuple[str, ...]
    category: str | None = None
    yearly_table: str | None = None

    def owns(self, relative_path: str) -> bool:
        """Return whether a path, relative to the root folder, is a CSV file of this type."""
        return relative_path.endswith(".csv") and self.marker in relative_path


# Source headers shared by the incident files: those to keep, mapped to their column names, and
# those to drop. The id is named "count" because it is the column that the yearly tables count.
INCIDENT_HEADERS = {
    "Crime ID": "count",
    "Month": "month",
    "Longitude": "longitude",
    "Latitude": "latitude",
    "LSOA code": "lsoa",
}
DROPPED_INCIDENT_HEADERS = ("Reported by", "Falls within", "Location", "LSOA name")

STREET = PoliceFileType(
    marker="street",
    raw_table="raw.crimes_street",
    kept_headers={
        **INCIDENT_HEADERS,
        "Crime type": "crime_type",
        "Last outcome category": "outcome",
    },
    dropped_headers=(*DROPPED_INCIDENT_HEADERS, "Context"),
    category="crime_type",
    yearly_table="compiled.crimes_street_type_yearly",
)
OUTCOMES = PoliceFileType(
    marker="outcomes",
    raw_table="raw.crimes_outcomes",
    kept_headers={**INCIDENT_HEADERS, "Outcome type": "outcome"},
    dropped_headers=DROPPED_INCIDENT_HEADERS,
    category="outcome",
    yearly_table="compiled.crimes_outcomes_yearly",
)
STOP_AND_SEARCH = PoliceFileType(
    marker="stop-and-search",
    raw_table="raw.crimes_stopsearch",
    kept_headers={
        "Type": "type",
        "Date": "date",
        "Latitude": "latitude",
        "Longitude": "longitude",
        "Age range": "age",
        "Self-defined ethnicity": "self_defined_ethnicity",
        "Officer-defined ethnicity": "officer_ethnicity",
        "Object of search": "object_of_search",
        "Outcome": "outcome",
        "Outcome linked to object of search": "outcome_to_search",
        "Removal of more than just outer clothing": "removal_of_inner_clothing",
    },
    dropped_headers=(
        "Part of a policing operation",
        "Policing operation",
        "Gender",
        "Legislation",
    ),
)
POLICE_FILE_TYPES = (STREET, OUTCOMES, STOP_AND_SEARCH)

# Data types of the non-string source columns.
DECLARED_TYPES = {
    "Longitude": "double",
    "Latitude": "double",
    "Outcome linked to object of search": "boolean",
    "Removal of more than just outer clothing": "boolean",
}


def classify_files(spark: SparkSession, root: PathLike) -> DataFrame:
    """Return the relative ``file_path``, ``family`` and ``data_rows`` for each file of each type."""
    listing = FileListing(spark, root)
    files = listing.csv_files(
        lambda path: any(family.owns(path) for family in POLICE_FILE_TYPES)
    )
    markers = F.explode(F.lit([family.marker for family in POLICE_FILE_TYPES])).alias(
        "family"
    )
    path = listing.paths_of(F.col("uri")).alias("file_path")
    candidates_df = count_records(spark, files).select(path, markers, "data_rows")
    return candidates_df.filter(F.contains("file_path", "family"))


def compile_yearly_counts(raw_df: DataFrame, family: PoliceFileType) -> DataFrame:
    """Pivot to one row per LSOA, with a count per category and year followed by yearly totals."""
    incidents_df = normalize_incidents(
        raw_df, area="lsoa", month="month", category=family.category, counted="count"
    )
    return pivot_by_year(incidents_df, "lsoa")


def read_police_files(
    spark: SparkSession,
    files: CsvFiles,
    family: PoliceFileType,
    uri_column: str | None = None,
) -> DataFrame:
    """Read files of one type and conform them to the schema of its raw table."""
    unioned_df = union_csv_files(
        spark, files, DECLARED_TYPES.get, uri_column=uri_column
    )
    source_label = f"Every {family.marker} file"
    return conform_columns(
        unioned_df,
        source_label,
        rename=family.kept_headers,
        drop=family.dropped_headers,
    )


def load_police_files(
    store: Store, root: PathLike, family: PoliceFileType, files: CsvFiles | None = None
) -> DataFrame:
    """Save a file type's raw rows and any yearly counts, and return the last table saved.

    Files are discovered under ``root``, unless the caller has already listed them in ``files``.
    """

    def build_raw_table() -> DataFrame:
        input_files = files or FileListing(store.spark, root).csv_files(family.owns)
        return read_police_files(store.spark, input_files, family)

    def build_yearly_table() -> DataFrame:
        return compile_yearly_counts(store.read(family.raw_table), family)

    table_specs = {family.raw_table: TableSpec(build_raw_table)}
    if family.yearly_table:
        table_specs[family.yearly_table] = TableSpec(build_yearly_table, "lsoa")
    store.build(table_specs)
    return store.read(family.yearly_table or family.raw_table)


def load_police_families(store: Store, root: PathLike) -> None:
    """Load all file types, listing the folder and scanning the file layouts only once.

    Files are not opened if the raw table for their type is already in the store.
    """
    pending_families = [
        family for family in POLICE_FILE_TYPES if not store.holds(family.raw_table)
    ]
    files_by_marker = {}
    if pending_families:
        listing = FileListing(store.spark, root)
        files = listing.csv_files(
            lambda path: any(family.owns(path) for family in pending_families)
        )
        files_by_marker = {
            family.marker: _select_csv_files(family, files, listing)
            for family in pending_families
        }
    load = partial(load_police_files, store, root)
    run_concurrently(
        store.spark,
        [
            partial(load, family, files_by_marker.get(family.marker))
            for family in POLICE_FILE_TYPES
        ],
    )


def _select_csv_files(
    family: PoliceFileType, files: CsvFiles, listing: FileListing
) -> CsvFiles:
    """Filter ``files`` to one type. The layout of the first matching file sets the column order."""
    uris_by_layout = {
        layout: matching_uris
        for layout, uris in files.items()
        if (matching_uris := [uri for uri in uris if family.owns(listing.path_of(uri))])
    }
    return dict(sorted(uris_by_layout.items(), key=lambda item: min(item[1])))
