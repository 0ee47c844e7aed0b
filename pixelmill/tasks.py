"""Run this package's Python functions on executors that do not have it installed."""

import io
import zipfile
from collections.abc import Callable
from importlib.resources import files
from threading import Lock
from weakref import WeakSet

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelmill.sources import folders

_supplied_contexts, _lock = WeakSet(), Lock()


def arrow_udf(return_type: str) -> Callable[[Callable], Callable[..., Column]]:
    """Ship this package to the executors and return a ``functions.arrow_udf`` decorator."""
    ship_package(SparkSession.active())
    return F.arrow_udf(return_type)


def map_in_arrow(df: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Ship this package to the executors and apply ``func`` with ``DataFrame.mapInArrow``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def ship_package(spark: SparkSession) -> None:
    """Zip this package into the shared directory for executors to fetch, once per application."""
    sc = spark.sparkContext
    with _lock:
        if sc in _supplied_contexts:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            _add_modules(archive, files(__package__), __package__)
        path = folders.new_shared_path(spark, "code") + ".zip"
        folders.create_file(spark, path, buffer.getvalue())
        sc.addPyFile(folders.qualify_path(spark, path))
        _supplied_contexts.add(sc)


def _add_modules(archive, package_dir, prefix):
    for entry in package_dir.iterdir():
        if entry.is_dir():
            _add_modules(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
