"""Read and write Parquet tables with explicit schemas."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pixelmill.schemas import TABLE_SCHEMAS
from pixelmill.session import run_concurrently
from pixelmill.sources import folders

# Small row groups let Spark split even a few files into one partition per core.
SPLITTABLE_WRITE_OPTIONS = {"parquet.block.size": 2 * 2**20}


def table_path(tables_dir: str, name: str) -> str:
    """Return the path of table ``name`` under ``tables_dir``; it may be a file or a directory."""
    return f"{tables_dir}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema_name: str) -> DataFrame:
    """Read ``path`` with the named schema from ``schemas.TABLE_SCHEMAS``."""
    return spark.read.schema(TABLE_SCHEMAS[schema_name]).parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its declared schema."""
    return read_parquet(spark, table_path(tables_dir, name), name)


def read_stream(
    spark: SparkSession,
    path: str,
    schema_name: str,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory; a file path is read as a single-file stream."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[schema_name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if folders.is_file(spark, path):
        # The file source accepts only directories and globs, so convert the file name to a glob.
        parent, slash, name = path.rpartition("/")
        path = f"{parent}{slash}{{{name}}}"
    return reader.parquet(path)


def write_and_reload(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    options: Mapping | None = None,
) -> DataFrame:
    """Write a new table and read it back. An existing path is never overwritten."""
    df.write.options(**options or {}).partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_tables(
    spark: SparkSession, tables_dir: str, tables: Mapping[str, DataFrame]
) -> None:
    """Write the named DataFrames concurrently as new tables under ``tables_dir``."""
    writes = (
        partial(df.write.parquet, table_path(tables_dir, name))
        for name, df in tables.items()
    )
    run_concurrently(spark, *writes)


def publish_tables(
    spark: SparkSession, tables_dir: str, tables: Mapping[str, DataFrame]
) -> None:
    """Idempotent ``write_tables``: publish each table atomically and skip existing tables."""

    def publish(df, path):
        if not folders.exists(spark, path):
            with folders.draft_of(spark, path) as staging_path:
                df.write.parquet(staging_path)

    paths = (table_path(tables_dir, name) for name in tables)
    run_concurrently(
        spark, *(partial(publish, *pair) for pair in zip(tables.values(), paths))
    )


def validate_columns(df: DataFrame, schema_name: str, columns: Sequence[str]) -> None:
    """Raise ``ValueError`` unless ``df`` has ``columns`` with the types declared in the schema."""
    expected_schema = StructType.fromDDL(TABLE_SCHEMAS[schema_name])
    actual_types = dict(df.dtypes)
    errors = [
        f"{name} is {actual_types.get(name, 'missing')} but should be {expected}"
        for name in columns
        if actual_types.get(name)
        != (expected := expected_schema[name].dataType.simpleString())
    ]
    if errors:
        raise ValueError(f"not a table of {schema_name}: " + "; ".join(errors))
