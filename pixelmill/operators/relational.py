"""Aggregation and join patterns that handle skewed keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixelmill.session import parallelism
from pixelmill.sources.folders import get_shared_root

MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_NAMES = 10_000
SALTS_PER_CORE = 4


def get_latest_records(
    rows: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Return the row with the highest version for each key.

    Rows with the same key and version must be exact duplicates. Uses an aggregate rather than a
    window, so duplicates are combined before the shuffle.
    """
    latest_values = [
        F.max_by(name, version_col).alias(name)
        for name in rows.columns
        if name not in keys
    ]
    return rows.groupBy(*keys).agg(*latest_values).select(*rows.columns)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so the result survives executor loss."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


def with_salt(rows: DataFrame, salt_by: Column) -> DataFrame:
    """Add a ``salt`` column with enough values to spread a hot key evenly across all cores."""
    n_salts = SALTS_PER_CORE * parallelism(rows.sparkSession)
    return rows.withColumn(
        "salt", F.coalesce(F.pmod(F.xxhash64(salt_by), n_salts), F.lit(0))
    )


def with_group_extrema(
    rows: DataFrame,
    keys: Sequence[str],
    salt_by: Column,
    **extrema: tuple[Callable[[str], Column], str],
) -> DataFrame:
    """Add per-group minima or maxima to each row, e.g. ``last=(F.max, "step")``.

    A window or a plain join would send a whole group to one task. Instead, groups are salted, only
    their partial aggregates are combined, and the result is joined back on the salted key.
    """
    salted = with_salt(rows, salt_by)
    salted_key = [*keys, "salt"]
    partial_extrema = salted.groupBy(*salted_key).agg(
        *(agg_fn(column).alias(name) for name, (agg_fn, column) in extrema.items())
    )
    group_window = Window.partitionBy(*keys)
    group_extrema = partial_extrema.withColumns(
        {name: agg_fn(name).over(group_window) for name, (agg_fn, _) in extrema.items()}
    )
    return salted.join(group_extrema.hint("shuffle_hash"), salted_key).drop("salt")


def join_lookup(
    rows: DataFrame, lookup: DataFrame, key: str, salt_by: Column, how: str = "inner"
) -> DataFrame:
    """Inner- or left-join possibly skewed ``rows`` to a narrow lookup with one row per key.

    A small lookup is broadcast. Otherwise ``rows`` is salted, and each lookup row is replicated
    only for the salts that occur with its join key.
    """
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), key, how)
    salted = materialize(with_salt(rows, salt_by))
    salted_lookup = salted.select(key, "salt").distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, "salt"], how).drop("salt")


def broadcast_if_small(names: DataFrame) -> DataFrame:
    """Add a broadcast hint to a small name lookup table; leave a larger one to a shuffle join."""
    is_small = (
        len(names.select(F.lit(1)).take(MAX_BROADCAST_NAMES + 1)) <= MAX_BROADCAST_NAMES
    )
    return F.broadcast(names) if is_small else names
