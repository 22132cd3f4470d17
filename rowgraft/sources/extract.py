"""Reader for a study extract: a directory of Parquet tables with study data and open data.

The open-data files in an extract have already been ingested as tables, so the area sources are
built from those tables, using the same functions as the load jobs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowgraft.errors import InputError
from rowgraft.functions.names import Names
from rowgraft.io.location import Location, PathLike
from rowgraft.io.scratch import materialize_for_session
from rowgraft.loaders.area_lookup import conform_area_lookup
from rowgraft.loaders.census import CENSUS_NAMING_RULE
from rowgraft.loaders.deprivation import DEPRIVATION_NAME
from rowgraft.loaders.income import INCOME_FILES, compile_income
from rowgraft.loaders.police import (
    OUTCOMES,
    STOP_AND_SEARCH,
    STREET,
    PoliceFileType,
    compile_yearly_counts,
)
from rowgraft.operators.headers import validate_short_names, build_data_dictionary
from rowgraft.operators.pivot import unpivot_to_long
from rowgraft.sources.areas import CENSUS_PREFIX, AreaSources
from rowgraft.sources.crosswalk import Crosswalk
from rowgraft.sources.keyed import TableSource
from rowgraft.sources.timed import Events

# The deprivation domains, each with a score, a rank and a decile, and the population columns.
DOMAINS = (
    "imd income employment education health crime barriers environment child_income older_income "
    "young_people adult_skills geo_barriers wider_barriers indoors outdoors"
).split()
POPULATIONS = ("pop_total", "pop_0_15", "pop_16_59", "pop_60_plus", "pop_working_age")

POPULATION_FILE = "usual_resident_population.csv"
PEER_IDENTIFIERS = ("identifier", "registry_no", "address_id")

_DESCRIPTIVE_COLUMNS = ("lsoa_name", "lad_code", "lad_name")
_INCOME_FIGURES = ("income", "upper_ci", "lower_ci", "ci")
_DEPRIVATION_FILE = "deprivation.csv"
_LOCATION_SCHEMA = (
    "reported_by string, falls_within string, longitude double, latitude double, "
    "location_text string, lsoa_code string, lsoa_name string"
)

SCHEMAS = {
    "cohort": (
        "record_id bigint, identifier bigint, pc string, ref_date date, begin_date date, "
        "end_date date, site_code string, sex string, birth_year int, readmitted boolean, "
        "remarks string"
    ),
    "measurements": (
        "identifier bigint, measured_on date, received_at timestamp_ntz, site_code string, "
        "systolic double, diastolic double, weight_kg string"
    ),
    "person_links": "identifier bigint, registry_no string, address_id bigint",
    "addresses": "address_id bigint, pc string, address_line string",
    "area_lookup": (
        "pcd7 string, pcd8 string, pcds string, dointr string, doterm string, usertype string, "
        "oa11cd string, lsoa11cd string, msoa11cd string, ladcd string, lsoa11nm string, "
        "msoa11nm string, ladnm string, ladnmw string, fid bigint"
    ),
    "street_crimes": (
        f"crime_id string, crime_month string, {_LOCATION_SCHEMA}, crime_type string, "
        "last_outcome_category string, context_text string, file_path string"
    ),
    "crime_outcomes": (
        f"crime_id string, outcome_month string, {_LOCATION_SCHEMA}, outcome_type string, file_path string"
    ),
    "stop_searches": (
        "search_type string, search_date string, in_operation boolean, policing_operation string, "
        "latitude double, longitude double, gender string, age_range string, "
        "self_defined_ethnicity string, officer_defined_ethnicity string, legislation string, "
        "object_of_search string, outcome string, outcome_linked boolean, "
        "clothing_removed boolean, file_path string"
    ),
    "income_estimates": (
        "msoa_code string, msoa_name string, la_code string, la_name string, region_code string, "
        "region_name string, income double, upper_ci double, lower_ci double, ci double, "
        "file_name string"
    ),
    "deprivation": ", ".join(
        [f"{name} string" for name in ("lsoa_code", *_DESCRIPTIVE_COLUMNS)]
        + [
            f"{name}_score double, {name}_rank bigint, {name}_decile bigint"
            for name in DOMAINS
        ]
        + [f"{name} bigint" for name in POPULATIONS]
    ),
    "census_rows": (
        "geography_code string, file_name string, geography string, row_index bigint, "
        "census_year int, rural_urban string, cells array<double>"
    ),
    "file_headers": (
        "file_name string, column_no int, header_text string, held_in string, cell_no int"
    ),
}

# For each police file type: its ingested table, and the projection onto the raw table's schema.
_POLICE_TABLES = {
    STREET.marker: (
        "street_crimes",
        "crime_id AS count, crime_month AS month, longitude, latitude, lsoa_code AS lsoa, "
        "crime_type, last_outcome_category AS outcome",
    ),
    OUTCOMES.marker: (
        "crime_outcomes",
        "crime_id AS count, outcome_month AS month, longitude, latitude, lsoa_code AS lsoa, "
        "outcome_type AS outcome",
    ),
    STOP_AND_SEARCH.marker: (
        "stop_searches",
        "search_type AS type, search_date AS date, latitude, longitude, age_range AS age, "
        "self_defined_ethnicity, officer_defined_ethnicity AS officer_ethnicity, "
        "object_of_search, outcome, outcome_linked AS outcome_to_search, "
        "clothing_removed AS removal_of_inner_clothing",
    ),
}


def census_table_name(file_name: Column) -> Column:
    """Derive a census table name from its file name by removing the ``.csv`` extension."""
    return F.regexp_replace(file_name, r"\.csv\z", "")


class Extract(AreaSources):
    """Reads the tables in :data:`SCHEMAS`, each stored at ``<folder>/<name>.parquet``."""

    main_score = "imd_score"

    def __init__(self, spark: SparkSession, folder: PathLike):
        super().__init__(spark)
        self.folder = Location(spark, folder)

    def path(self, name: str) -> Location:
        """Return the location of a table."""
        return self.folder / f"{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name).literal)

    def police_rows(self, family: PoliceFileType) -> DataFrame:
        """Return a police file type's rows in its raw table schema, plus ``file_path``."""
        table_name, projection = _POLICE_TABLES[family.marker]
        return self.table(table_name).selectExpr(*projection.split(", "), "file_path")

    def readings(
        self, *variables: str, entity: Names = "identifier", **options
    ) -> Events:
        """Return the measurements as events keyed by ``entity``."""
        return Events(
            self.table("measurements"), entity, "measured_on", variables, **options
        )

    def registers(self, on_conflict: str = "fail") -> list[Crosswalk]:
        """Return the crosswalks between person identifiers and from address to postal code."""

        def build_crosswalk(
            name: str, levels: Sequence[str], ordered: bool
        ) -> Crosswalk:
            df = self.table(name)
            return Crosswalk(name, df, levels, ordered=ordered, on_conflict=on_conflict)

        return [
            build_crosswalk("person_links", PEER_IDENTIFIERS, ordered=False),
            build_crosswalk("addresses", ("address_id", "pc"), ordered=True),
        ]

    def census_headers(self) -> DataFrame:
        """Return the headers of the census tables' key and measure columns."""
        headers = self._headers().filter(
            F.col("held_in").isin("geography_code", "cells")
        )
        return headers.withColumn("table_name", census_table_name(F.col("file_name")))

    def census_measures(self) -> DataFrame:
        """Return the census measure headers, each with its 1-based ``cell_no``."""
        return self.census_headers().filter("cell_no > 0")

    def deprivation_headers(self) -> DataFrame:
        """Return the deprivation table's headers, excluding descriptive columns."""
        file_headers = self._headers().filter(F.col("file_name") == _DEPRIVATION_FILE)
        headers = file_headers.filter(~F.col("held_in").isin(*_DESCRIPTIVE_COLUMNS))
        return headers.withColumn("table_name", F.lit(DEPRIVATION_NAME))

    def census_rows(self) -> DataFrame:
        """Return ``oa``, ``file_name`` and the ``cells`` array of measures for all census rows."""
        return self.table("census_rows").selectExpr(
            "geography_code AS oa", "file_name", "cells"
        )

    def area_variables(self) -> DataFrame:
        """Return the ``file_name``, ``column_no`` and ``slot`` of each non-crime measure."""
        headers = self.table("file_headers")
        is_cell = F.col("cell_no") > 0
        measures = [*_INCOME_FIGURES, *self._deprivation().drop("lsoa").columns]
        slot = F.when(is_cell, F.col("cell_no").cast("string")).otherwise(
            F.col("held_in")
        )
        measure_headers = headers.filter(is_cell | F.col("held_in").isin(measures))
        return measure_headers.select("file_name", "column_no", slot.alias("slot"))

    def area_values(self) -> DataFrame:
        """Return :meth:`area_variables` in long format, with ``level``, ``area`` and ``value``."""

        def unpivot_measures(wide_df: DataFrame, level: str) -> DataFrame:
            long_df = unpivot_to_long(
                wide_df, ["area", "file_name"], "slot", "value", "double"
            )
            return long_df.withColumn("level", F.lit(level))

        estimates = self.table("income_estimates")
        income = estimates.selectExpr(
            "msoa_code AS area", "file_name", *_INCOME_FIGURES
        )
        deprivation = self._deprivation().withColumn(
            "file_name", F.lit(_DEPRIVATION_FILE)
        )
        census = self.census_rows().select("oa", "file_name", F.posexplode("cells"))
        census = census.selectExpr(
            "oa", "file_name", "string(pos + 1)", "col", "'oa' AS level"
        )
        values = unpivot_measures(income, "msoa").union(census)
        values = values.union(
            unpivot_measures(deprivation.withColumnRenamed("lsoa", "area"), "lsoa")
        )
        return values.join(self.area_variables(), ["file_name", "slot"]).drop("slot")

    def residents(self) -> TableSource:
        """Return a source of ``residents`` per ``oa``, the census population file's first measure."""
        is_population_file = F.col("file_name") == POPULATION_FILE
        columns = {"residents": ("cells", 0)}
        return TableSource(
            "Population", "oa", self.census_rows(), columns, where=is_population_file
        )

    def census(self, tables: Sequence[str] | None = None) -> list[TableSource]:
        measure_headers = self.census_measures().withColumn(
            "column_no", F.col("cell_no")
        )
        columns_by_table = validate_short_names(
            build_data_dictionary(measure_headers, CENSUS_NAMING_RULE)
        )
        if missing := [
            table for table in tables or () if table not in columns_by_table
        ]:
            raise InputError(
                f"The extract {self.folder} lacks the census tables {missing}"
            )
        census_df = self.census_rows()
        return [
            TableSource(
                CENSUS_PREFIX + table,
                "oa",
                census_df,
                {
                    name: ("cells", index)
                    for index, name in enumerate(columns_by_table[table])
                },
                where=F.col("file_name") == f"{table}.csv",
            )
            for table in tables
            or sorted(columns_by_table, key=lambda table: f"{table}.csv")
        ]

    def _headers(self) -> DataFrame:
        return self.table("file_headers").withColumnRenamed("header_text", "label")

    def _lookup(self) -> DataFrame:
        return conform_area_lookup(self.table("area_lookup"))

    def _income(self, measures: Sequence[str]) -> DataFrame:
        estimates = self.table("income_estimates")

        def select_estimates(measure: str) -> DataFrame:
            measure_df = estimates.filter(
                F.col("file_name") == INCOME_FILES[measure].name
            )
            return measure_df.select("msoa_code", *_INCOME_FIGURES)

        income_df = compile_income(
            {measure: select_estimates(measure) for measure in measures}
        )
        return materialize_for_session(income_df) if len(measures) > 1 else income_df

    def _deprivation(self) -> DataFrame:
        measures = self.table("deprivation").drop(*_DESCRIPTIVE_COLUMNS)
        return measures.withColumnRenamed("lsoa_code", "lsoa")

    def _yearly_counts(self, family: PoliceFileType) -> DataFrame:
        return materialize_for_session(
            compile_yearly_counts(self.police_rows(family), family)
        )
