"""Generate a deliberately dirty copy of a sample extract. All edge-case values are synthetic.

A third of the rows share one hot key, other values are nulled or replaced with edge cases,
and rows are duplicated. Only the constraints that an extract guarantees are preserved.
"""

import random
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rowgraft.sources.extract import SCHEMAS

EDGE_CASE_STRINGS = [
    " outer spaces ",
    'a "quoted" word, a comma; a semicolon | a bar',
    '"',
    '""',
    "ends in a backslash\\",
    '\\"escaped\\"',
    "line\nbreak",
    "carriage\rreturn",
    "both\r\nendings\r\n",
    "\n\nblank lines\n\n",
    "#not a comment",
    "\ttab\u00a0no-break",
    "Привет 世界 🙂",
    "null",
    " ",
]
_EDGE_CASE_MONTHS = [
    "2017-13",
    "2017-3",
    " 2017-03",
    "2017-03 ",
    "2017-03\n",
    "17-03",
    "-2017",
    "٢٠١٧-03",
]
_EDGE_CASE_CATEGORIES = [
    "Mean value",
    "a LOT with little",
    "It's 2nd-hand",
    "Ünusual_kind",
    "?!",
    "Measures",
]
_EDGE_CASE_CATEGORIES += ["Total"]
_EDGE_CASE_DATES = [
    date(1, 1, 2),
    date(1582, 10, 10),
    date(1969, 12, 31),
    date(1970, 1, 1),
    date(9998, 1, 1),
]
_EDGE_CASE_SEARCH_DATES = [
    "2017-02-30T10:00:00+00:00",
    "2016-02-29T23:30:00-18:00",
    "2017-01-01T00:00:00+18:01",
    "2017-01-01T24:00:00+00:00",
    "2017-01-01T10:00:00Z",
    "unknown",
]

DIRTY_VALUES_BY_COLUMN = {
    "pc": ["", " ", "q10aa", "Q1 0AA", "Q10AA ", "Q10AA\n", "Q1'0AA"],
    "remarks": ["", *EDGE_CASE_STRINGS],
    "context_text": ["", *EDGE_CASE_STRINGS],
    "object_of_search": EDGE_CASE_STRINGS,
    "ladnm": EDGE_CASE_STRINGS,
    "la_name": ["Two\nlines", 'St "Mary\'s", Café'],
    "site_code": ["s01", "S01 "],
    "ref_date": _EDGE_CASE_DATES[1:],
    "begin_date": _EDGE_CASE_DATES,
    "end_date": _EDGE_CASE_DATES,
    "measured_on": _EDGE_CASE_DATES,
    "weight_kg": [
        "+80",
        "-0.5",
        "80.",
        ".5",
        "1e2",
        "80\n",
        "\t80",
        "８０",
        "Infinity",
    ],
    "crime_month": _EDGE_CASE_MONTHS,
    "outcome_month": _EDGE_CASE_MONTHS,
    "crime_type": _EDGE_CASE_CATEGORIES,
    "outcome_type": _EDGE_CASE_CATEGORIES,
    "search_date": _EDGE_CASE_SEARCH_DATES,
    "latitude": [90.0, -90.0, 91.0, 0.0],
    "longitude": [180.0, -180.0, 181.0, -0.0],
    "pop_total": [0, -5],
    "identifier": [0, -1, 2**62],
}
SKEWED_KEY_COLUMNS = {
    "identifier",
    "pc",
    "lsoa_code",
    "crime_id",
    "registry_no",
    "file_path",
}

PROTECTED_COLUMNS_BY_TABLE = {
    "cohort": {"record_id"},
    "measurements": {"received_at"},
    "addresses": {"address_id"},
    "area_lookup": {"pcd7", "pcd8", "pcds", "dointr", "usertype", "fid"},
    "income_estimates": {"file_name", "msoa_code"},
    "deprivation": {"lsoa_code", "lsoa_name", "lad_code", "lad_name"},
    "census_rows": {"geography_code", "file_name", "geography", "cells"},
    "file_headers": {"file_name", "column_no", "header_text", "held_in", "cell_no"},
}
TABLES_ALLOWING_DUPLICATES = {
    "measurements",
    "person_links",
    "street_crimes",
    "crime_outcomes",
    "stop_searches",
}


def write_dirty_extract(sample_dir: Path, output_dir: Path) -> None:
    """Copy the extract in ``sample_dir`` to ``output_dir``, corrupting it deterministically."""
    rng = random.Random(5)
    for table_name in SCHEMAS:
        table = pq.read_table(sample_dir / f"{table_name}.parquet")
        rows = table.to_pylist()
        for column in table.column_names:
            if column not in PROTECTED_COLUMNS_BY_TABLE.get(table_name, ()):
                _corrupt_column(rows, column, rng)
        if table_name in TABLES_ALLOWING_DUPLICATES:
            rows += rng.sample(rows, len(rows) // 10)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema),
            output_dir / f"{table_name}.parquet",
        )


def _corrupt_column(rows: list[dict], column: str, rng: random.Random) -> None:
    hot_key = rows[0][column]
    for row in rows:
        random_value = rng.random()
        if random_value < 0.05 and column != "file_path":
            row[column] = None
        elif random_value < 0.2 and column in DIRTY_VALUES_BY_COLUMN:
            row[column] = rng.choice(DIRTY_VALUES_BY_COLUMN[column])
        elif random_value > 2 / 3 and column in SKEWED_KEY_COLUMNS:
            row[column] = hot_key
