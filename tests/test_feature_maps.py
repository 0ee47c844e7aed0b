"""Test layer operations on captured feature maps in cases SQL cannot express or does not cover."""

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from pixelmill.model import Model
from pixelmill.operators import feature_maps, features, normalization
from pixelmill.operators.dataset import valid_images
from pixelmill.queries import feature_maps as queries
from pixelmill.session import create_small_dataframe
from pixelmill.sources.models import read_model
from pixelmill.sources.tables import read_table
from tests.support import assert_same_rows, collect_rows, make_table

DEFAULT_MAP_KEYS = {
    "capture_id": 0,
    "branch": 0,
    "run_id": "r",
    "block_no": 1,
    "batch_id": 0,
}


def test_batch_norm_matches_hand_computed_values(spark):
    tensor = {"channels": 1, "height": 2, "width": 2, "data": [1.0, 2.0, 3.0, 4.0]}
    maps_df = make_table(spark, "branch_maps", [DEFAULT_MAP_KEYS | {"tensor": tensor}])
    normalized = normalization.batch_normalize(
        maps_df, Model.initial("m", (1,), seed=0)
    ).first()
    assert normalized.tensor.data == pytest.approx(
        [-1.341635, -0.447212, 0.447212, 1.341635]
    )
    stats = normalization.running_stats(normalization.channel_stats(maps_df)).first()
    assert (stats.running_mean, stats.running_var) == pytest.approx((0.25, 1.066667))


def test_variance_is_numerically_stable_for_large_means(spark):
    data = [1e9 + 0.1] * 4 + [1e9 + offset for offset in range(4)]
    tensor = {"channels": 2, "height": 2, "width": 2, "data": data}
    maps_df = make_table(
        spark,
        "branch_maps",
        [DEFAULT_MAP_KEYS | {"capture_id": i, "tensor": tensor} for i in range(9)],
    )
    stats = (
        normalization.channel_stats(maps_df.repartition(4)).orderBy("channel").collect()
    )
    assert [row.var_biased for row in stats] == [0, pytest.approx(1.25)]


@pytest.mark.parametrize("momentum", [0.1, 0.9, 0.001])
def test_running_stats_match_ema_recurrence_on_long_series(spark, momentum):
    rng, n_batches = np.random.default_rng(0), 9000
    batch_ids = np.cumsum(rng.integers(1, 50, n_batches)) - 1000
    moments = rng.random((n_batches, 2)) * 10.0 ** rng.integers(-3, 12, (n_batches, 1))
    rows = [
        ("r", 1, 0, 0, batch_id, 5, *mean_var)
        for batch_id, mean_var in zip(batch_ids, moments)
    ]
    schema = (
        "run_id STRING, block_no INT, branch INT, channel INT, batch_id BIGINT, n BIGINT, "
        "mean DOUBLE, var_unbiased DOUBLE"
    )
    actual = normalization.running_stats(
        create_small_dataframe(spark, rows, schema), momentum
    )
    actual = actual.orderBy("batch_id").toArrow()
    expected = [np.array([0.0, 1.0])]
    for mean_var in moments:
        expected.append((1 - momentum) * expected[-1] + momentum * mean_var)
    assert actual["batches_seen"].to_pylist() == list(range(1, n_batches + 1))
    assert_allclose(
        np.column_stack([actual["running_mean"], actual["running_var"]]),
        expected[1:],
        1e-11,
    )


def test_dropout_zeroes_or_doubles_each_value(spark, tables):
    maps_df = feature_maps.deduplicate_valid_maps(
        read_table(spark, tables, "branch_maps")
    )
    before = collect_rows(
        maps_df.select("capture_id", "branch", "tensor.*").orderBy(
            "capture_id", "branch"
        )
    )
    after = collect_rows(queries.dropout(spark, tables).orderBy("capture_id", "branch"))
    assert [row | {"data": len(row["data"])} for row in after] == [
        row | {"data": len(row["data"])} for row in before
    ]
    inputs, outputs = (
        np.array([v for row in rows for v in row["data"]]) for rows in (before, after)
    )
    assert ((outputs == 0) | (outputs == 2 * inputs)).all()
    n_nonzero = np.count_nonzero(inputs)
    assert abs(np.count_nonzero(outputs) - n_nonzero / 2) <= 2.5 * np.sqrt(n_nonzero)


def test_dropout_masks_are_reproducible_and_uncorrelated(spark):
    tensor = {"channels": 2, "height": 20, "width": 20, "data": [1.0] * 800}
    rows = [
        DEFAULT_MAP_KEYS | {"capture_id": i // 3, "branch": i % 3, "tensor": tensor}
        for i in range(12)
    ]
    maps_df = make_table(spark, "branch_maps", rows)

    def run_dropout(df, *args, **kwargs):
        dropout_df = feature_maps.dropout(df, *args, **kwargs).sort(
            "capture_id", "branch"
        )
        return np.reshape([row.tensor.data for row in dropout_df.collect()], (-1, 400))

    baseline = run_dropout(maps_df, 42, 0, rate=0.2)
    assert (baseline == run_dropout(maps_df.repartition(5), 42, 0, rate=0.2)).all()
    assert set(baseline.ravel()) == {0, 1.25} and (
        baseline == 0
    ).mean() == pytest.approx(0.2, abs=0.02)
    masks = np.vstack(
        [
            baseline,
            run_dropout(maps_df, 42, 1, rate=0.2),
            run_dropout(maps_df, 43, 0, rate=0.2),
        ]
    )
    assert abs(np.corrcoef(masks) - np.eye(len(masks))).max() < 0.25
    assert (run_dropout(maps_df, 42, 0, rate=0.0) == 1).all()
    assert (run_dropout(maps_df, 42, 0, training=False) == 1).all()


def test_fused_block_matches_sequential_layers(spark, awkward_tables):
    model = read_model(spark, awkward_tables, "compact")
    images_df = valid_images(read_table(spark, awkward_tables, "images"))
    gated_df = features.with_branch_gates(images_df, model)
    branch0_df, branch1_df, branch2_df = (
        features.convolve(gated_df, model, branch).selectExpr(
            "image_id AS capture_id",
            f"{branch} AS branch",
            f"gates[{branch}] AS gate",
            "tensor",
        )
        for branch in range(3)
    )
    convolved_df = (
        branch0_df.union(branch1_df).union(branch2_df).withColumn("block_no", F.lit(1))
    )
    normalized_df = normalization.batch_normalize_eval(
        feature_maps.max_pool(convolved_df), model
    )
    mixed_df = feature_maps.mix_branches(feature_maps.apply_relu(normalized_df))
    fused_df = features.block_features(images_df, model).selectExpr(
        "image_id AS capture_id", "tensor.*"
    )
    assert_same_rows(
        collect_rows(mixed_df.select("capture_id", "tensor.*")), collect_rows(fused_df)
    )


def test_head_on_last_block_matches_full_forward_pass(spark, awkward_tables):
    model = read_model(spark, awkward_tables, "compact")
    images_df = valid_images(read_table(spark, awkward_tables, "images"))
    stepwise_df = features.head_logits(
        features.block_features(images_df, model, depth=3), model
    )
    end_to_end_df = features.score(images_df, model)
    assert_same_rows(
        *(
            collect_rows(df.select("image_id", "logits"))
            for df in (stepwise_df, end_to_end_df)
        )
    )
