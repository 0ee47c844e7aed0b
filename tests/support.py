"""Test helpers for comparing results, inspecting query plans and running SQL statements."""

import datetime
import re
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from pixelmill.queries import statements
from pixelmill.queries.catalog import get_all_queries
from pixelmill.schemas import TABLE_SCHEMAS
from pixelmill.session import SparkThreadPool, create_small_dataframe
from pixelmill.sources.tables import table_path


def collect_rows(df):
    return df.toArrow().to_pylist()


@cache
def run_side_by_side(spark, tables_dir, query_names):
    """Run catalog queries concurrently and return completed futures of Arrow tables by name."""
    queries = get_all_queries()

    def run_query(name):
        return queries[name](spark, tables_dir).toArrow()

    with SparkThreadPool(spark, threads=5) as pool:
        return {name: pool.submit(run_query, name) for name in query_names}


def read_rows(tables_dir, table_name, filters=None):
    return pq.read_table(
        table_path(tables_dir, table_name), filters=filters
    ).to_pylist()


def make_table(spark, table_name, rows):
    """Create a DataFrame from dicts using the named table's schema. Missing keys become null."""
    columns = create_small_dataframe(spark, [], TABLE_SCHEMAS[table_name]).columns
    return create_small_dataframe(
        spark,
        ([row.get(key) for key in columns] for row in rows),
        TABLE_SCHEMAS[table_name],
    )


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two lists of dicts match in any row order, with floats within ``tolerance``."""
    assert len(actual) == len(expected)
    if not expected:
        return
    assert list(actual[0]) == list(expected[0])
    float_columns = {
        name for row in expected for name, value in row.items() if _is_inexact(value)
    }

    def sort_key(row):
        exact_values = [
            repr(_to_python(value))
            for name, value in row.items()
            if name not in float_columns
        ]
        return exact_values, [
            f"{value:.6g}" for value in row.values() if isinstance(value, float)
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        for name, value in expected_row.items():
            assert _values_match(actual_row[name], value, tolerance), (
                name,
                sort_key(expected_row)[0][:5],
            )


def run_statement(query_name, tables_dir):
    """Run a query's SQL statement in DuckDB and return the result as an Arrow table."""
    connection = duckdb.connect()
    for view in TABLE_SCHEMAS:
        path = Path(table_path(tables_dir, view))
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(
                f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{files}')"
            )
    return pa.table(connection.sql(statements.build_statement(query_name)).arrow())


def get_executed_plan(df):
    """Execute the query and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffle_schemas(df):
    """Return the schema of each shuffle in the query plan, such as ``struct<id:bigint>``."""
    stack = [df._jdf.queryExecution().executedPlan().initialPlan()]
    schemas = []
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            schemas.append(node.schema().catalogString())
        stack += (node.children().apply(i) for i in range(node.children().size()))
    return schemas


def count_nodes(plan, node_name):
    return len(re.findall(rf"(?:^|[-)] ){node_name}\b", plan, flags=re.MULTILINE))


def _is_inexact(value):
    is_vector = isinstance(value, list | np.ndarray) and len(value) > 0
    return isinstance(value[0] if is_vector else value, float)


def _values_match(actual, expected, tolerance):
    if actual is None or not _is_inexact(expected):
        return _to_python(actual) == _to_python(expected)
    if isinstance(expected, float) and actual == expected:
        return True
    actual = np.asarray(actual)
    expected = np.asarray(expected)
    return actual.shape == expected.shape and np.allclose(
        actual, expected, tolerance, tolerance, True
    )


def _to_python(value):
    if isinstance(value, datetime.datetime) and value.tzinfo:
        return value.astimezone(datetime.UTC).replace(tzinfo=None)
    return value.tolist() if isinstance(value, np.ndarray | np.generic) else value
