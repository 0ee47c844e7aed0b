"""Shared DataFrame helpers for the corpus operators, including materialisation and skew joins."""

import math
import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelmill.sources.folders import Scratch, new_shared_path
from pixelmill.sources.tables import write_and_reload

MAX_HOT_KEYS = 100_000
MIN_ROWS_PER_SALT = 100
SLICE_BYTES = 2**20


def text_or_empty(column: Column | str) -> Column:
    """Return the column as valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def materialise(df: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """Write ``df`` to shared storage and reload it, so it is computed once and survives executor loss.

    A table written to ``scratch`` is deleted with that folder; otherwise it is kept for its readers.
    """
    if scratch:
        return write_and_reload(df, f"{scratch.path}/{uuid.uuid4().hex}")
    return write_and_reload(df, new_shared_path(df.sparkSession, "corpus"))


def join_skewed(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    count_column: str,
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a materialised ``lookup``, salting hot keys to mitigate skew.

    ``lookup`` has one row per key, and its ``count_column`` holds that key's row count in ``df``.
    A key with more than ``1 / MAX_HOT_KEYS`` of the total count is spread over several tasks by the
    hash of ``salt_by``. There are fewer than ``MAX_HOT_KEYS`` such keys, and only they are
    broadcast, so the query plan is the same at any scale.
    """
    total_rows = lookup.agg(F.sum(count_column)).first()[0] or 0
    rows_per_salt = max(MIN_ROWS_PER_SALT, math.ceil(total_rows / MAX_HOT_KEYS))
    n_salts = F.ceil(F.col(count_column) / rows_per_salt)
    hot_keys = lookup.filter(F.col(count_column) > rows_per_salt).select(
        *keys, n_salts.alias("_salts")
    )
    salt = F.pmod(F.xxhash64(salt_by), F.coalesce("_salts", F.lit(1)))
    salted = df.join(F.broadcast(hot_keys), list(keys), "left").withColumn(
        "_salt", salt
    )
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt", "_salts"
    )


def select_and_deduplicate(
    df: DataFrame, key: Column, selected_keys: DataFrame
) -> DataFrame:
    """Return one full row for each ``key`` listed in the single-column ``selected_keys``.

    Ties between rows with the same key are broken by the row hash.
    """
    keyed = df.select(
        key.alias("identity"), row_hash(df).alias("order"), F.struct("*").alias("row")
    )
    matches = keyed.join(
        selected_keys.toDF("identity").hint("merge"), "identity", "left_semi"
    )
    return (
        matches.groupBy("identity")
        .agg(F.min_by("row", "order").alias("row"))
        .select("row.*")
    )


def row_hash(df: DataFrame) -> Column:
    """Return a 64-bit hash of all columns except those containing maps, which Spark cannot hash."""
    return F.xxhash64(
        *(df[i] for i, (_, dtype) in enumerate(df.dtypes) if "map<" not in dtype)
    )


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split Arrow batches into slices of about ``limit`` bytes of text to bound task memory."""
    for batch in batches:
        yield from slice_by_size(batch, pc.binary_length(batch[column]), limit)


def slice_by_size(
    batch: pa.RecordBatch, sizes: pa.Array, limit: int
) -> Iterator[pa.RecordBatch]:
    """Yield contiguous slices whose total size is at most ``limit`` plus the size of one row."""
    slice_ids = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    for start, end in pairwise([*starts, len(batch)]):
        yield batch.slice(start, end - start)
