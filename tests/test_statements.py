"""Tests that query results match their reference SQL."""

import pyarrow as pa
import pytest

from pixelmill.queries import statements
from tests.support import assert_same_rows, run_side_by_side, run_statement

QUERIES = tuple(statements.names())


def kind(data_type):
    if pa.types.is_list(data_type):
        return f"list of {kind(data_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


@pytest.mark.parametrize("tables", ["sf0.01", "awkward", "empty"], indirect=True)
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, tables, name):
    actual = run_side_by_side(spark, tables, QUERIES)[name].result()
    expected = run_statement(name, tables)
    assert [(field.name, kind(field.type)) for field in actual.schema] == [
        (field.name, kind(field.type)) for field in expected.schema
    ]
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
