"""Compare corpus query results with their reference SQL, run in DuckDB."""

import duckdb
import pyarrow as pa
import pytest

from pixelmill.llm import queries
from tests.support import assert_same_rows, collect_rows


@pytest.mark.parametrize("name", ["exact_copies", "archive_pages", "nearest_vectors"])
def test_query_matches_reference_sql(spark, data_dir, name):
    tables_dir = f"{data_dir}/sf0.01"
    connection = duckdb.connect()
    for view in ("documents", "pages", "embeddings"):
        connection.sql(
            f"CREATE VIEW {view} AS SELECT * FROM '{tables_dir}/{view}.parquet'"
        )
    expected = pa.table(connection.sql(queries.statement(name)).arrow())
    assert_same_rows(
        collect_rows(getattr(queries, name)(spark, tables_dir)), expected.to_pylist()
    )
