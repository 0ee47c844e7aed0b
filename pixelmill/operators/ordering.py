"""Exact row numbers and ranks without sorting a whole group in one task.

Rows are range-partitioned into buckets by sort key. Each bucket is numbered independently, then
offset by a prefix sum of the bucket sizes. The input is scanned once for the rows and again for
the sizes, so pass it through ``relational.materialize`` if it is expensive to compute.
"""

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixelmill.functions.draws import KEY_BITS

BUCKET_ROW_BITS = 14
MIN_RANDOM_BUCKET_BITS = 8
REGION_BITS = 17  # one task sums the sizes of at most 2 ** REGION_BITS buckets
RATIO_BUCKETS = 4096


class RowOrder(NamedTuple):
    """A sort key, a bucket id that is non-decreasing in the key, and its bit width if known."""

    key: Column
    bucket: Column
    bucket_bits: int | None


def id_order(key: Column) -> RowOrder:
    """Order by an integer key that is unique within its group.

    Uniqueness limits a bucket to ``2 ** BUCKET_ROW_BITS`` rows, regardless of key distribution.
    """
    return RowOrder(key, F.shiftright(key, BUCKET_ROW_BITS), None)


def random_order(key: Column, n_rows: int) -> RowOrder:
    """Order by a ``draws.random_key``, using its high bits to form evenly sized buckets.

    The bucket count scales with ``n_rows``, so each has at most about ``2 ** BUCKET_ROW_BITS`` rows.
    """
    bucket_bits = max(MIN_RANDOM_BUCKET_BITS, n_rows.bit_length() - BUCKET_ROW_BITS)
    return RowOrder(key, F.shiftright(key, KEY_BITS - bucket_bits), bucket_bits)


def conditional_order(
    condition: Column, if_true: RowOrder, if_false: RowOrder
) -> RowOrder:
    """Order by ``if_true`` in groups that meet the condition and by ``if_false`` otherwise."""
    key = F.when(condition, if_true.key).otherwise(if_false.key)
    return RowOrder(
        key, F.when(condition, if_true.bucket).otherwise(if_false.bucket), None
    )


def number_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order: RowOrder,
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Add each row's zero-based ``position`` within its group, and the ``group_size``.

    The columns in ``group_cols`` must not contain nulls.
    """
    bucketed = df.withColumn("_bucket", order.bucket)
    sizes = bucketed.groupBy(*group_cols, "_bucket").agg(F.count("*").alias("_size"))
    offsets = _offsets_by_region(
        sizes, group_cols, order.bucket_bits or _bucket_span(bucketed).bit_length()
    )
    bucket_window = Window.partitionBy(*group_cols, "_bucket").orderBy(
        order.key, *tie_breakers
    )
    ranked = bucketed.withColumn("_rank", F.row_number().over(bucket_window))
    joined = ranked.join(offsets, [*group_cols, "_bucket"], "left")
    return joined.select(
        *df.columns, F.expr("_start + _rank - 1 AS position"), "group_size"
    )


def search_sorted(bounds: Sequence[tuple[int, ...]], *key_cols: Column) -> Column:
    """Count the sorted ``bounds`` at or below a row's composite integer key, by binary search."""
    bounds_array = F.from_json(F.lit(json.dumps(bounds)), "ARRAY<ARRAY<BIGINT>>")
    key = F.array(*key_cols)
    steps = F.lit([2**bit for bit in range(len(bounds).bit_length(), -1, -1)])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda n, step: F.when(
            F.get(bounds_array, n + step - 1) <= key, n + step
        ).otherwise(n),
    )


def rank_by_ratio(df: DataFrame, ratio_col: str) -> DataFrame:
    """Add ``place``, the one-based descending rank by ``ratio_col``; ties share a rank.

    Ratios are usually in [0, 1], but values outside that range are also ranked.
    """
    clamped = F.greatest(F.least(ratio_col, F.lit(1.0)), F.lit(0.0))
    bucketed = df.withColumn("_bucket", F.floor(clamped * -RATIO_BUCKETS))
    sizes = bucketed.groupBy("_bucket").agg(F.count("*").alias("_size"))
    offsets = F.broadcast(_starts(sizes, []))  # only one row per bucket
    rank_in_bucket = F.rank().over(
        Window.partitionBy("_bucket").orderBy(F.desc(ratio_col))
    )
    global_rank = (F.col("_start") + rank_in_bucket).cast("int")
    return bucketed.join(offsets, "_bucket", "left").select(
        *df.columns, global_rank.alias("place")
    )


def _bucket_span(bucketed):
    return bucketed.selectExpr("max(_bucket) - min(_bucket)").first()[0] or 0


def _starts(sizes, group_cols):
    """Compute each bucket's offset (the exclusive prefix sum of ``_size``) and group size."""
    group_window = Window.partitionBy(*group_cols)
    offset = F.sum("_size").over(group_window.orderBy("_bucket")) - F.col("_size")
    group_size = F.sum("_size").over(group_window)
    return sizes.select(
        *group_cols, "_bucket", offset.alias("_start"), group_size.alias("group_size")
    )


def _offsets_by_region(sizes, group_cols, bucket_bits):
    """Scale ``_starts`` to any number of buckets by recursively aggregating them into regions."""
    if bucket_bits <= REGION_BITS:
        return _starts(sizes, group_cols)
    region_key = [*group_cols, "_region"]
    sizes = sizes.withColumn("_region", F.shiftright("_bucket", REGION_BITS))
    region_sizes = (
        sizes.groupBy(*region_key)
        .agg(F.sum("_size"))
        .toDF(*group_cols, "_bucket", "_size")
    )
    region_offsets = _offsets_by_region(
        region_sizes, group_cols, bucket_bits - REGION_BITS
    )
    local_offsets = _starts(sizes, region_key).selectExpr(
        *region_key, "_bucket", "_start AS _offset"
    )
    joined = local_offsets.join(
        region_offsets.withColumnRenamed("_bucket", "_region"), region_key, "left"
    )
    return joined.selectExpr(
        *group_cols, "_bucket", "_start + _offset AS _start", "group_size"
    )
