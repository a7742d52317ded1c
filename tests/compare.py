"""Helpers for comparing a Spark result with a DuckDB query over the same files."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run the query in DuckDB with each table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def sorted_rows(table: pa.Table) -> list[tuple]:
    """Return sorted rows with timestamps as naive UTC. Floats are the last sort key, as they may differ slightly."""
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table
    ]

    def sort_key(row: tuple) -> tuple:
        floats = [value for value in row if isinstance(value, float)]
        return (
            repr([None if isinstance(value, float) else value for value in row]),
            floats,
        )

    return sorted(
        zip(*(column.to_pylist() for column in columns), strict=True), key=sort_key
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns and rows, including duplicates and ignoring row order."""
    assert actual.column_names == expected.column_names
    for got, wanted in zip(sorted_rows(actual), sorted_rows(expected), strict=False):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} instead of {wanted}"
    assert actual.num_rows == expected.num_rows


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that the DataFrame matches the query result and return its row count."""
    actual = result_df.toArrow()
    assert_same_table(actual, run_sql(data_dir, sql))
    return actual.num_rows


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
