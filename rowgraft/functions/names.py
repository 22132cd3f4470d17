"""Helpers for column names, which in this project often contain dots, dashes and spaces."""

from collections import Counter
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructField, StructType

from rowgraft.errors import InputError

Names = str | Iterable[str]


def normalize_names(names: Names) -> tuple[str, ...]:
    """Convert a single name or an iterable of names to a tuple."""
    return (names,) if isinstance(names, str) else tuple(names)


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, so ``Income.total`` is not parsed as a struct field."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Quote each name as a SQL identifier."""
    return [quoted(name) for name in names]


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping special characters."""
    return F.col(quoted(name))


def find_duplicate_names(names: Iterable[str]) -> list[str]:
    """Return the names that collide under Spark's case-insensitive column resolution."""
    names = list(names)
    counts = Counter(name.lower() for name in names)
    return sorted({name for name in names if counts[name.lower()] > 1})


def require_columns(df: DataFrame, names: Iterable[str], table_label: str) -> None:
    """Raise an error listing all ``names`` that are missing from ``df``."""
    existing = set(df.columns)
    missing = [name for name in names if name not in existing]
    if missing:
        raise InputError(f"{table_label} lacks the columns {missing}")


def get_aggregate_input_columns(df: DataFrame, aggregate: Column) -> list[str]:
    """Return the columns an aggregate references. Spark raises if the aggregate fails analysis."""
    references = df.agg(aggregate)._jdf.queryExecution().analyzed().references().toSeq()
    return [references.apply(index).name() for index in range(references.size())]


def has_python_udf(df: DataFrame) -> bool:
    """Return whether the DataFrame's analyzed plan contains a Python UDF."""
    pattern = (
        df.sparkSession._jvm.org.apache.spark.sql.catalyst.trees.TreePattern.PYTHON_UDF()
    )
    return df._jdf.queryExecution().analyzed().containsPattern(pattern)


def with_column_metadata(
    df: DataFrame, metadata: Mapping[str, dict[str, str]]
) -> DataFrame:
    """Add metadata entries to the given columns. The entries are preserved in Parquet files."""
    fields = [
        StructField(
            field.name,
            field.dataType,
            field.nullable,
            field.metadata | metadata.get(field.name, {}),
        )
        for field in df.schema
    ]
    # DataFrame.to handles hundreds of columns in one call, but would rebuild every nested value.
    # The metadata it sets is only written to files if the columns are re-aliased.
    if all(isinstance(field.dataType, AtomicType) for field in fields):
        return df.to(StructType(fields)).toDF(*df.columns)
    updated_fields = (field for field in fields if field.name in metadata)
    return df.withColumns(
        {
            field.name: column(field.name).alias(field.name, metadata=field.metadata)
            for field in updated_fields
        }
    )


def text_literal(value: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
