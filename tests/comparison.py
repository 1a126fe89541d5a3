"""Comparing a query's result with what DuckDB computes from the same files."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.plans.datasets import SCHEMAS


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run DuckDB SQL with each raw input as a view."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return pa.table(connection.sql(statement))


def assert_matches_sql(result: DataFrame, data_dir: str, statement: str) -> None:
    """The same columns, types and rows, in any order; doubles to nine significant digits."""
    actual, expected = _normalise_timestamps(result.toArrow()), _normalise_timestamps(
        run_sql(data_dir, statement)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    order = [(name, "ascending") for name in actual.schema.names]
    actual, expected = actual.sort_by(order), expected.sort_by(order)
    for name in actual.schema.names:
        if actual[name].equals(expected[name]):
            continue
        for position, pair in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            assert _values_match(*pair), (
                name,
                pair,
                expected.slice(position, 1).to_pylist(),
            )


def _normalise_timestamps(table: pa.Table) -> pa.Table:
    """The table with instants as UTC times, which is how the SQL states them."""
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.schema.names, types)))


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return (
            math.isclose(actual, expected)
            or math.isnan(actual)
            and math.isnan(expected)
        )
    return actual == expected
