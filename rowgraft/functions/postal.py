"""Normalization and parsing of United Kingdom postal codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A postal code without spaces. Capture groups: 1 outward code, 2 area letters, 3 sector digit.
POSTAL_CODE_PATTERN = r"\A(([A-Z]{1,2})[0-9][0-9A-Z]?)([0-9])[A-Z]{2}\z"


def compact_code(code: Column) -> Column:
    """Remove spaces from a postal code to match the key format of the area hierarchy."""
    return F.replace(code, F.lit(" "), F.lit(""))


def cleaned_code(typed: Column) -> Column:
    """Normalize a manually entered postal code by uppercasing it and removing all whitespace."""
    return F.upper(F.regexp_replace(typed, r"[\s\p{Z}]", ""))


def is_well_formed(code: Column) -> Column:
    """Check that a compact postal code has a valid format, without checking that it exists."""
    return code.rlike(POSTAL_CODE_PATTERN)


def parse_postal_code(code: Column) -> dict[str, Column]:
    """Extract the area, outward code and sector of a compact code, all null if it is malformed."""
    valid_code = F.when(is_well_formed(code), code)
    return {
        "postal_area": F.regexp_extract(valid_code, POSTAL_CODE_PATTERN, 2),
        "outward": F.regexp_extract(valid_code, POSTAL_CODE_PATTERN, 1),
        "sector": F.regexp_replace(valid_code, POSTAL_CODE_PATTERN, "$1 $3"),
    }
