"""Helpers for comparing Spark results with expected rows or reference SQL, and inspecting plans."""

import io
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def fetch_rows(data_dir: str | Path, sql: str) -> list[tuple]:
    """Run a DuckDB query against an extract and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(result_df: DataFrame, data_dir: str | Path, sql: str) -> None:
    """Assert equal column names, order and types, and equal rows up to floating-point error."""
    with connect_duckdb(data_dir) as connection:
        connection.register("result", result_df.toArrow())
        connection.execute(f"CREATE TABLE expected AS {sql}")
        columns = [row[:2] for row in connection.sql("DESCRIBE expected").fetchall()]
        assert [
            row[:2] for row in connection.sql("DESCRIBE result").fetchall()
        ] == columns

        sort_columns = sorted(
            columns, key=lambda column: column[1].startswith("DOUBLE")
        )
        order_by = ", ".join(f'"{name}"' for name, _ in sort_columns)
        actual, expected = (
            pa.table(connection.sql(f"FROM {table} ORDER BY {order_by}"))
            for table in ("result", "expected")
        )
    assert actual.num_rows == expected.num_rows
    for name, data_type in columns:
        assert actual[name].is_null() == expected[name].is_null(), name
        if data_type == "DOUBLE":
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-9, 1e-13, err_msg=name
            )
        else:
            assert actual[name] == expected[name], name


def to_multiset(data: DataFrame | list) -> Counter:
    """Convert rows to a multiset of tuples for order-insensitive comparison."""
    rows = data.collect() if isinstance(data, DataFrame) else data
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After execution, this is the final adaptive plan."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().split("== Initial Plan ==")[0]
