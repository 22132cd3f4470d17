"""Loader for household income estimates, published as four files with one row per MSOA."""

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from rowgraft.io.csv_files import read_csv_with_preamble
from rowgraft.io.formats import Csv
from rowgraft.io.location import Location, PathLike
from rowgraft.io.store import TableSpec, Store
from rowgraft.operators.combine import full_outer_join
from rowgraft.operators.conform import conform_columns, rename_by_position
from rowgraft.session import run_concurrently

INCOME_TABLE = "compiled.income"
INCOME_DIALECT = Csv(encoding="latin-1")


class IncomeFile(NamedTuple):
    """A source file's name and the number of preamble lines before its header."""

    name: str
    title_lines: int


# Maps each measure to its source file.
INCOME_FILES = {
    "net_annual_income": IncomeFile("1netannualincome.csv", 2),
    "net_inc_aft_housing": IncomeFile("1netannualincomeahc.csv", 4),
    "net_inc_bef_housing": IncomeFile("1netannualincomebhc.csv", 4),
    "total_income": IncomeFile("1totalannualincome.csv", 2),
}

# Source headers of the columns that only describe the area.
DESCRIPTIVE_HEADERS = (
    "MSOA name",
    "Local authority code",
    "Local authority name",
    "Region code",
    "Region name",
)


def measure_columns(measure: str) -> list[str]:
    """Return the column names for an estimate, its confidence limits, and the interval width."""
    return [measure, f"{measure}_upper_ci", f"{measure}_lower_ci", f"{measure}_ci"]


def compile_income(dfs_by_measure: Mapping[str, DataFrame]) -> DataFrame:
    """Join the per-measure tables, each an area code and four values, into one row per MSOA."""
    typed_dfs = []
    for measure, df in dfs_by_measure.items():
        columns = measure_columns(measure)
        renamed_df = rename_by_position(
            df, f"The file for {measure}", ["msoa", *columns]
        )
        typed_dfs.append(
            renamed_df.selectExpr(
                "msoa", *(f"double({name}) AS {name}" for name in columns)
            )
        )
    return full_outer_join(typed_dfs, "msoa")


def load_income(store: Store, folder: PathLike) -> DataFrame:
    """Load the four files in a folder as one table with 16 measure columns."""

    def read_income_file(file: IncomeFile) -> DataFrame:
        path = Location(store.spark, folder) / file.name
        raw_df = read_csv_with_preamble(
            store.spark, path, file.title_lines, INCOME_DIALECT
        )
        return conform_columns(raw_df, file.name, drop=DESCRIPTIVE_HEADERS)

    def build_income_table() -> DataFrame:
        read_tasks = [partial(read_income_file, file) for file in INCOME_FILES.values()]
        dfs = run_concurrently(store.spark, read_tasks)
        return compile_income(dict(zip(INCOME_FILES, dfs, strict=True)))

    store.build({INCOME_TABLE: TableSpec(build_income_table, "msoa")})
    return store.read(INCOME_TABLE)
