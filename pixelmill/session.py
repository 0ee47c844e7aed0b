"""SparkSession configuration and helpers for running Spark jobs."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Spark's defaults suit cheap rows of about 100 bytes. An image is about 12 KB and expensive to
# process, so use fewer rows per batch and less input per task.
SMALL_BATCH_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": "128",
    "spark.sql.execution.arrow.maxBytesPerBatch": "3m",
}
SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "256k"}
WIDE_ROW_SETTINGS = {
    **SMALL_BATCH_SETTINGS,
    **SMALL_FILE_SETTINGS,
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a SparkSession; ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("pixelmill")
    if master:
        builder = builder.master(master)
    spark = builder.config(map=settings or {}).getOrCreate()
    set_defaults(spark, WIDE_ROW_SETTINGS)
    return spark


def set_defaults(spark: SparkSession, settings: dict[str, str]) -> list[str]:
    """Apply the settings that are not already set on the session and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def temporary_defaults(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply ``set_defaults`` for the duration of a ``with`` block."""
    applied_keys = set_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism."""
    return spark.sparkContext.defaultParallelism


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from model-sized local data, using Arrow to avoid Python tasks."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


class SparkThreadPool(ThreadPoolExecutor):
    """Thread pool whose Spark jobs inherit the caller's job group and scheduler pool."""

    def __init__(self, spark: SparkSession, threads: int = 1):
        super().__init__(threads)
        self._spark = spark

    def submit(self, action: Callable, /, *args, **kwargs) -> Future:
        """Schedule ``action(*args, **kwargs)`` on the next available thread."""
        return super().submit(
            inheritable_thread_target(self._spark)(action), *args, **kwargs
        )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with SparkThreadPool(spark, len(actions)) as pool:
        futures = [pool.submit(action) for action in actions]
        return [future.result() for future in futures]
