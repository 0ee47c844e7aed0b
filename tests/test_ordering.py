"""Tests for row numbering, ranking and grouping that avoid processing a group in a single task."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pixelmill.operators import ordering, relational
from pixelmill.operators.batching import shuffled_order
from pixelmill.session import create_small_dataframe
from tests.support import get_executed_plan, collect_rows


@pytest.mark.parametrize(
    "ids",
    [
        range(-20_000, 40_000, 7),
        [-(2**63), -1, 0, 2**63 - 1],
        [base + offset for base in (0, 2**14, 2**39, 2**62) for offset in range(-3, 3)],
        [5],
    ],
)
def test_rows_are_numbered_by_id_within_their_group(spark, ids):
    groups = {"all": list(ids), "some": list(ids)[::3]}
    df = create_small_dataframe(
        spark,
        [(name, i) for name in groups for i in groups[name]],
        "g STRING, id BIGINT",
    )
    numbered_df = ordering.number_rows(
        df.repartition(5), ["g"], ordering.id_order(F.col("id"))
    )
    assert sorted(map(tuple, numbered_df.collect())) == [
        (name, i, position, len(group_ids))
        for name, group_ids in groups.items()
        for position, i in enumerate(group_ids)
    ]


def test_shuffled_order_gives_uncorrelated_permutations_per_epoch(spark):
    n = 20_000
    image_epochs_df = spark.range(n).select(
        F.col("id").alias("image_id"), F.explode(F.lit([0, 1])).alias("epoch")
    )
    numbered_df = ordering.number_rows(
        image_epochs_df, ["epoch"], shuffled_order(42, "epoch", n)
    )
    positions = (
        numbered_df.orderBy("epoch", "image_id")
        .toArrow()["position"]
        .to_numpy()
        .reshape(2, n)
    )
    assert (np.sort(positions) == np.arange(n)).all()
    assert abs(np.corrcoef([np.arange(n), *positions]) - np.eye(3)).max() < 5 / np.sqrt(
        n
    )


def test_bucket_count_scales_with_row_count_without_changing_positions(spark):
    ids_df = spark.range(3000).selectExpr("id AS image_id", "'train' AS split")
    coarse_order, fine_order = (
        shuffled_order(42, 0, n_rows) for n_rows in (3000, 2**40)
    )
    assert (coarse_order.bucket_bits, fine_order.bucket_bits) == (8, 27)
    positions = [
        sorted(ordering.number_rows(ids_df, ["split"], order).collect())
        for order in (coarse_order, fine_order)
    ]
    assert positions[0] == positions[1]


@pytest.mark.parametrize("n_bounds", [0, 1, 7, 8])
def test_search_sorted_counts_bounds_at_or_below_key(spark, n_bounds):
    bounds = [(i // 2, 2**62 + i) for i in range(n_bounds)]
    keys = [(major, 2**62 + minor) for major in range(-1, 5) for minor in range(-1, 9)]
    keys_df = create_small_dataframe(spark, keys, "major BIGINT, minor BIGINT")
    counts = keys_df.select(
        ordering.search_sorted(bounds, keys_df.major, keys_df.minor)
    ).collect()
    assert counts == [(sum(bound <= key for bound in bounds),) for key in keys]


def test_rank_by_ratio_handles_ties_and_out_of_range_values(spark):
    ratios = [7.0, 1.0, 1.0, 0.50001, 0.5, 0.5, 0.0, -3.0]
    ranked_df = ordering.rank_by_ratio(
        create_small_dataframe(spark, zip(ratios), "share DOUBLE"), "share"
    )
    assert ranked_df.orderBy("place").collect() == list(
        zip(ratios, [1, 2, 2, 4, 5, 5, 7, 8])
    )


def test_skewed_group_is_split_across_partitions(spark, with_settings):
    skewed_df = spark.range(9000).select(
        "id", F.when(F.col("id") < 8000, "hot").otherwise("cold").alias("g")
    )
    with with_settings({"spark.sql.adaptive.enabled": "false"}):
        extrema_df = relational.with_group_extrema(
            skewed_df, ["g"], F.col("id"), last=(F.max, "id")
        )
        result = collect_rows(extrema_df.withColumn("task", F.spark_partition_id()))
    assert len(result) == 9000
    assert {(row["g"], row["last"]) for row in result} == {
        ("hot", 7999),
        ("cold", 8999),
    }
    assert np.bincount([row["task"] for row in result]).max() < 3000


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookup_uses_salted_join(spark, with_settings, monkeypatch, how):
    monkeypatch.setattr(relational, "MAX_BROADCAST_ROWS", 10)
    skewed_df = spark.range(9000).selectExpr(
        "if(id < 8000, 0, nullif(id % 100, 7)) AS key", "id"
    )
    lookup_df = spark.range(50).selectExpr("id AS key", "id + 1 AS value")
    spark_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with with_settings(spark_conf):
        joined_df = relational.join_lookup(
            skewed_df, lookup_df, "key", F.col("id"), how
        )
        result = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert Counter(row[:3] for row in result) == Counter(
        skewed_df.join(lookup_df, "key", how).collect()
    )
    assert np.bincount([row.task for row in result]).max() < 3000


def test_only_small_lookups_are_broadcast(spark, with_settings):
    with with_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for size, is_broadcast in [
            (10, True),
            (relational.MAX_BROADCAST_NAMES + 1, False),
        ]:
            joined_df = spark.range(100).join(
                relational.broadcast_if_small(spark.range(size)), "id"
            )
            assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) == is_broadcast
