"""Helpers for comparing a job's result with reference SQL run on the same tables."""

import io
import math
import re
from collections.abc import Callable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from shoptrail.plain_sql import plain_sql, with_definitions
from shoptrail.sources.schemas import SCHEMAS


def connect_duckdb(source: str | Path) -> duckdb.DuckDBPyConnection:
    """Return an in-process connection with a view for each input table in the source directory."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for table in SCHEMAS:
        path = Path(source) / f"{table}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')")
    return connection


def _normalize_type(data_type: pa.DataType) -> pa.DataType:
    if pa.types.is_timestamp(data_type):
        return pa.timestamp("us")
    if pa.types.is_list(data_type):
        return pa.list_(data_type.value_type)
    return data_type


def _normalize_table(table: pa.Table) -> pa.Table:
    return table.cast(
        pa.schema([(field.name, _normalize_type(field.type)) for field in table.schema])
    )


def to_sorted_rows(table: pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, with timestamps as naive UTC datetimes."""
    rows = zip(*[column.to_pylist() for column in _normalize_table(table).columns])
    sort_key_mask = [not pa.types.is_floating(field.type) for field in table.schema]
    return sorted(
        rows,
        key=lambda row: [
            (value is None, value)
            for value, is_sort_key in zip(row, sort_key_mask)
            if is_sort_key
        ],
    )


def _same_value(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def assert_same_table(got: pa.Table, wanted: pa.Table) -> None:
    """Assert that the schemas (column names, order and types) and rows match, ignoring row order."""
    assert (
        _normalize_table(got).schema == _normalize_table(wanted).schema
    ), f"{_normalize_table(got).schema}\nis not\n{_normalize_table(wanted).schema}"
    for actual_row, expected_row in zip(to_sorted_rows(got), to_sorted_rows(wanted)):
        if actual_row != expected_row:
            assert all(
                map(_same_value, actual_row, expected_row)
            ), f"{actual_row} is not {expected_row}"
    assert (
        got.num_rows == wanted.num_rows
    ), f"{got.num_rows} rows instead of {wanted.num_rows}"


def rows(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples."""
    return to_sorted_rows(df.toArrow())


def run_duckdb_query(source: str, statement: str) -> pa.Table:
    """Run a statement that may use the shared subqueries, such as `actions` and `clicks`."""
    return connect_duckdb(source).sql(with_definitions(statement)).to_arrow_table()


def run_reference_sql(job: Callable, source: str) -> pa.Table:
    return connect_duckdb(source).sql(plain_sql(job)).to_arrow_table()


def assert_matches_reference_sql(df: DataFrame, job: Callable, source: str) -> None:
    assert_same_table(df.toArrow(), run_reference_sql(job, source))


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_shuffled_rows(df: DataFrame) -> float:
    """Run a query and sum the row counts of its shuffle stages, each accurate to three significant digits."""
    return sum(
        map(
            float,
            re.findall(r"ShuffleQueryStage .*rowCount=([\d.E+]+)", get_final_plan(df)),
        )
    )


def job_name(job: Callable) -> str:
    return job.__name__


def make_test_params(values: list, usually: int) -> list:
    """Return test parameters where the first `usually` values run by default and the rest are marked exhaustive."""
    return [
        *values[:usually],
        *[
            pytest.param(value, marks=pytest.mark.exhaustive)
            for value in values[usually:]
        ],
    ]
