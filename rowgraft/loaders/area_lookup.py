"""Loader for the lookup from postal codes to the census areas that contain them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowgraft.functions.names import require_columns
from rowgraft.functions.postal import compact_code
from rowgraft.io.csv_files import find_csv_files, union_csv_files
from rowgraft.io.location import PathLike
from rowgraft.io.store import TableSpec, Store

LOOKUP_TABLE = "public.area_lookup11"

# The levels of the area hierarchy, finest to coarsest: postal code, output area, lower and middle
# super output area, and local authority district.
AREA_LEVELS = ("pc", "oa", "lsoa", "msoa", "lad")

# Maps the source headers of the code columns to their column names in the table.
CODE_COLUMNS = {
    "pcd7": "postal_code",
    "oa11cd": "oa",
    "lsoa11cd": "lsoa",
    "msoa11cd": "msoa",
    "ladcd": "lad",
}


def conform_area_lookup(raw_df: DataFrame) -> DataFrame:
    """Rename the code columns after their levels and add ``pc``, the postal code without spaces."""
    require_columns(raw_df, CODE_COLUMNS, "The area lookup")
    renamed_df = raw_df.withColumnsRenamed(CODE_COLUMNS)
    return renamed_df.withColumn("pc", compact_code(F.col("postal_code")))


def load_area_lookup(store: Store, path: PathLike) -> DataFrame:
    """Load the lookup file, keeping all of its rows and columns."""

    def build_lookup() -> DataFrame:
        files = find_csv_files(store.spark, path)
        return conform_area_lookup(
            union_csv_files(store.spark, files, {"FID": "bigint"}.get)
        )

    store.build({LOOKUP_TABLE: TableSpec(build_lookup, "pc")})
    return store.read(LOOKUP_TABLE)
