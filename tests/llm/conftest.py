"""Fixtures for the corpus tests."""

from collections.abc import Callable, Iterable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "id row key size rule kept N_WORDS score held_out profile node secrets redacted token_ids "
    "decoded epoch shard position draw column_0 odd.`name`"
).split()


@pytest.fixture(scope="session")
def cluttered(table) -> Callable[..., DataFrame]:
    """Return a factory for two-partition DataFrames with an extra column per conflicting name."""

    def build_df(schema: str, rows: Iterable[tuple]) -> DataFrame:
        extra_cols = (F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
        return table(schema, *rows).coalesce(2).select("*", *extra_cols)

    return build_df


@pytest.fixture(scope="session")
def documents(cluttered) -> Callable[[Iterable[tuple]], DataFrame]:
    """Return a factory for DataFrames of ``(doc_id, text)`` rows plus the conflicting columns."""
    return lambda rows: cluttered("doc_id long, text string", rows)
