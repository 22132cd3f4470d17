"""Small synthetic test files in the publishers' formats."""

from collections.abc import Mapping
from pathlib import Path

from rowgraft.loaders.income import INCOME_FILES

INCIDENT_HEADER = "Crime ID,Month,Reported by,Falls within,Longitude,Latitude,Location,LSOA code,LSOA name"
STREET_HEADER = f"{INCIDENT_HEADER},Crime type,Last outcome category,Context"
SEARCH_HEADER = (
    "Type,Date,Part of a policing operation,Policing operation,Latitude,Longitude,Gender,"
    "Age range,Self-defined ethnicity,Officer-defined ethnicity,Legislation,Object of search,"
    "Outcome,Outcome linked to object of search,Removal of more than just outer clothing"
)
INCOME_HEADER = (
    "MSOA code,MSOA name,Local authority code,Local authority name,Region code,Region name,"
    "Income (£),Upper (£),Lower (£),Width (£)"
)
DEPRIVATION_HEADER = (
    "LSOA code (2011),LSOA name (2011),Local Authority District code (2013),"
    "Local Authority District name (2013),Index of Multiple Deprivation (IMD) Score,Noise Rank"
)


def make_income_file(
    num_title_lines: int, *rows: str, header: str = INCOME_HEADER
) -> bytes:
    """Build an income CSV with two empty trailing columns and an empty final row."""
    titles = ['"Estimates in £, modelled', "", "All areas", ""][:num_title_lines]
    lines = [
        *titles,
        *(f"{line},," for line in (header, *rows, "," * header.count(","))),
    ]
    return "\r\n".join(lines).encode("latin-1")


RAW_FILES = {
    "area_lookup.csv": (
        "pcd7,oa11cd,lsoa11cd,msoa11cd,ladcd,FID\nQ1  0AA,O1,L1,M1,D1,1\nQ1  0AB,O2,L2,M2,D1,2\n"
    ),
    "deprivation.csv": f'{DEPRIVATION_HEADER}\nL1,"Town, north",D1,Town,12.5,\n',
    "census2011/pets.csv": (
        "date,geography,geography code,Rural Urban,Pets: with 2 cats; measures: Value\n"
        "2011,O1,O1,Total,4\n2011,O2,O2,Total,\n"
    ),
    "census2011/homes.csv": (
        "geography code,geography,Homes: Mean size; measures: Value\nO2,O2,2.5\n"
    ),
    "census2011/notes.txt": "not a table",
    "crime/2018-01/2018-01-town-street.csv": (
        f"{STREET_HEADER}\n"
        'a,2018-01,F,F,-1.5,52.5,Road,L1,Town,Burglary,Open,"two\nlines"\n'
        ",2018-01,F,F,,,Road,L1,Town,Rowdy conduct,,\n"
    ),
    "crime/late/2019-02/2019-02-town-street.csv": (
        "Crime type,LSOA code,Month,Crime ID\nBurglary,L1,2018-12,b\nBurglary,L2,2019-02,c\n"
    ),
    "crime/2018-01/2018-01-town-outcomes.csv": (
        f"{INCIDENT_HEADER},Outcome type\na,2018-02,F,F,-1.5,52.5,Road,L1,Town,Case dropped\n"
    ),
    "crime/2018-01/2018-01-town-stop-and-search.csv": (
        f"{SEARCH_HEADER}\nOn foot,yesterday,,,52.5,-1.5,F,18-25,A,B,Rule 4, Tools ,Let go,True,\n"
    ),
    "crime/2018-01/street.csv.bak": "not a table",
    **{
        f"income/{name}": make_income_file(
            num_titles, f"M{1 + n % 2},Café,D1,Town,R1,Vale,{n},2,,4"
        )
        for n, (name, num_titles) in enumerate(INCOME_FILES.values())
    },
}


def write_files(base_dir: Path, contents: Mapping[str, str | bytes]) -> Path:
    """Write files under ``base_dir``, encoding text as UTF-8 and preserving line endings."""
    for name, content in contents.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return base_dir


def get_modification_times(base_dir: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of each file under ``base_dir``."""
    return {
        path: path.stat().st_mtime_ns for path in base_dir.rglob("*") if path.is_file()
    }
