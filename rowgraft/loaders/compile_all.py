"""Build the full store of area sources from a folder of downloads."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rowgraft.io.location import Location, PathLike
from rowgraft.io.store import Store
from rowgraft.loaders.area_lookup import LOOKUP_TABLE, load_area_lookup
from rowgraft.loaders.census import CENSUS_DICTIONARY, CENSUS_NAMESPACE, load_census
from rowgraft.loaders.deprivation import (
    DEPRIVATION_DICTIONARY,
    DEPRIVATION_TABLE,
    load_deprivation,
)
from rowgraft.loaders.income import INCOME_TABLE, load_income
from rowgraft.loaders.police import (
    POLICE_FILE_TYPES,
    OUTCOMES,
    STOP_AND_SEARCH,
    STREET,
    load_police_families,
    load_police_files,
)
from rowgraft.session import run_concurrently

logger = logging.getLogger(__name__)

NAMESPACES = ("public", CENSUS_NAMESPACE, "raw", "compiled")

# Tables present in every complete store. The census load adds one more per input file.
FIXED_TABLES = (
    LOOKUP_TABLE,
    INCOME_TABLE,
    DEPRIVATION_TABLE,
    DEPRIVATION_DICTIONARY,
    CENSUS_DICTIONARY,
    *(
        name
        for family in POLICE_FILE_TYPES
        for name in (family.raw_table, family.yearly_table)
        if name
    ),
)

POLICE_FOLDER = "crime"

# Maps each job name to its loader and its input path, relative to the downloads folder.
LOAD_JOBS = {
    "income": (load_income, "income"),
    "area_lookup": (load_area_lookup, "area_lookup.csv"),
    "crime_street": (partial(load_police_files, family=STREET), POLICE_FOLDER),
    "crime_outcomes": (partial(load_police_files, family=OUTCOMES), POLICE_FOLDER),
    "stop_search": (partial(load_police_files, family=STOP_AND_SEARCH), POLICE_FOLDER),
    "census": (load_census, "census2011"),
    "deprivation": (load_deprivation, "deprivation.csv"),
}


def compile_sources(
    spark: SparkSession, target: str | None, downloads: PathLike, root: PathLike
) -> DataFrame:
    """Run all load jobs, and return the row count of every table in the store at ``root``.

    A full load is expensive, so nothing is created unless ``target`` is ``"all"``. Rerunning after
    an interruption keeps the completed tables and builds the rest.
    """
    store = Store(spark, root, resume=True)
    if target == "all":
        folder = Location(spark, downloads).require()
        for namespace in NAMESPACES:
            store.create_namespace(namespace)
        store.expect(FIXED_TABLES)
        non_police_jobs = [
            (job, path) for job, path in LOAD_JOBS.values() if path != POLICE_FOLDER
        ]
        jobs = [(load_police_families, POLICE_FOLDER), *non_police_jobs]
        run_concurrently(
            spark, [partial(job, store, folder / path) for job, path in jobs]
        )
    else:
        logger.warning(
            "Nothing was created. Give the argument 'all' to load every source."
        )
    return store.row_counts(NAMESPACES)
