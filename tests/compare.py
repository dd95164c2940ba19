"""Helpers for comparing a job's output with the result of its reference SQL statement."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from roomair.sources.dataset import SCHEMAS
from roomair.statements import expand_statements


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL against a dataset in DuckDB, expanding any references to named statements."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        return connection.sql(expand_statements(sql)).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring order. Floats are compared with a tolerance."""
    assert {field.name: field.type for field in actual.schema} == {
        field.name: field.type for field in expected.schema
    }, f"{actual.schema} is not {expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        (mismatch_indices,) = np.nonzero(~_match_mask(actual[name], expected[name]))
        assert not mismatch_indices.size, (
            f"{name} differs in {mismatch_indices.size} rows, such as "
            f"{actual.take(mismatch_indices[:1]).to_pylist()} for {expected.take(mismatch_indices[:1]).to_pylist()}"
        )


def assert_matches_statement(df: DataFrame, statement_name: str, data_dir: str) -> None:
    """Assert that the DataFrame matches the result of running the named SQL statement on the dataset."""
    assert_same_rows(df.toArrow(), run_sql("FROM {{" + statement_name + "}}", data_dir))


def _match_mask(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    nulls_match = pc.equal(left.is_null(), right.is_null()).to_numpy()
    if pa.types.is_floating(left.type):
        return nulls_match & np.isclose(
            left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-9, equal_nan=True
        )
    return nulls_match & pc.equal(left, right).fill_null(True).to_numpy()
