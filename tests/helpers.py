"""Helpers for comparing Spark results with DuckDB and for building test cases."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.sql_checks import with_dependencies


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session settings."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


@contextmanager
def running_selected(request, run):
    """Submit ``run`` with the parameters of a module's selected tests. Yield futures by test ID.

    Planning dominates query time on small tables, so several queries run concurrently.
    """
    tests = [test for test in request.session.items if test.module is request.module]
    pool = ThreadPoolExecutor(4)
    try:
        yield {test.nodeid: pool.submit(run, **test.callspec.params) for test in tests}
    finally:
        pool.shutdown(cancel_futures=True)


def create_df(spark, rows, schema):
    """Create a DataFrame from tuples via Arrow, which avoids starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as tuples, sorted with nulls last."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def get_executed_plan(df):
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def connect_duckdb(directory):
    """Open a DuckDB connection with a view for each Parquet file in a directory."""
    connection = duckdb.connect(config={"threads": 1})
    for path in Path(directory).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def run_sql(directory, query):
    """Return the rows of a DuckDB query, which may reference the library's queries by name."""
    return connect_duckdb(directory).sql(with_dependencies(query)).fetchall()


def assert_same_rows(actual, directory, query):
    """Assert that an Arrow table matches the schema and rows of a DuckDB query on a directory."""
    connection = connect_duckdb(directory)
    actual_rel = connection.from_arrow(actual)
    expected_rel = connection.sql(query)
    assert list(zip(actual_rel.columns, actual_rel.types)) == list(
        zip(expected_rel.columns, expected_rel.types)
    )
    actual_rows = actual_rel.order("ALL").fetchall()
    expected_rows = expected_rel.order("ALL").fetchall()
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == tuple(map(_approx_if_float, expected_row))
    assert len(actual_rows) == len(expected_rows)


def assert_sorted(actual, order):
    """Assert that an Arrow table is sorted by ``order``, nulls last. ``-col`` means descending."""
    keys = [
        (key.lstrip("-"), "descending" if key[0] == "-" else "ascending")
        for key in order.split()
    ]
    key_table = actual.select([name for name, _ in keys])
    assert key_table.to_pylist() == key_table.sort_by(keys).to_pylist()


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )
