"""Derive column names from the long headers and category labels of open-data files."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Substrings kept in full in abbreviated names, in the order they are applied. With initials alone,
# "with" and "without" or "mean" and "median" would collide.
UNABBREVIATED_WORDS = ("without", "with", "median", "mean", "lot", "little")

# Uninformative words that end every census header, in the order they are removed.
BOILERPLATE_WORDS = ("Value", "Measures")


def camel_label(text: Column) -> Column:
    """``Anti-social behaviour`` becomes ``AntiSocialBehaviour``, whatever its case and spacing."""
    return F.regexp_replace(_clean_census_label(text), r"[^\p{L}\p{N}]", "")


def plain_initialism(header: Column) -> Column:
    """The initials and digits: ``Sub-scale 10% Score`` becomes ``SS10S``."""
    return _keep_uppercase_and_digits(_to_title_case(F.lower(header)))


def census_initialism(header: Column) -> Column:
    """Abbreviate, preserving keywords: ``Age: Mean Age; measures: Value`` becomes ``AMEANA``."""
    return _keep_uppercase_and_digits(_clean_census_label(header))


def period_label(label: Column, year: Column) -> Column:
    """Return ``<label>-<year>``, just the label if there is no year, or null for a null label."""
    return F.when(year != "", F.concat(label, F.lit("-"), year)).otherwise(label)


def _clean_census_label(text: Column) -> Column:
    normalized = F.lower(text)
    for word in UNABBREVIATED_WORDS:
        normalized = F.replace(normalized, F.lit(word), F.lit(" ".join(word)))
    return F.regexp_replace(_to_title_case(normalized), "|".join(BOILERPLATE_WORDS), "")


def _to_title_case(text: Column) -> Column:
    """Capitalize words. Unlike ``initcap``, digits, hyphens and apostrophes are also boundaries."""
    tokens = F.regexp_extract_all(text, F.lit(r"\p{L}+|\P{L}+"), 0)
    capitalized = F.transform(
        tokens, lambda token: F.overlay(token, F.upper(F.substring(token, 1, 1)), 1, 1)
    )
    return F.array_join(capitalized, "")


def _keep_uppercase_and_digits(text: Column) -> Column:
    return F.regexp_replace(text, r"[^\p{Lu}\p{N}]", "")
