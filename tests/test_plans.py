"""Tests for the physical plan properties that determine how queries scale on a large cluster."""

import re

import pytest

from pixelmill.model import Model
from pixelmill.operators import batching, features
from pixelmill.queries.catalog import get_all_queries
from pixelmill.sources.tables import read_table
from tests.support import count_nodes, get_executed_plan, get_shuffle_schemas

JVM_ONLY_QUERIES = [
    "to_tensor",
    "assign_batches",
    "load_test_batches",
    "channel_stats",
    "running_stats",
    "batch_normalize",
    "batch_normalize_eval",
    "dropout",
    "mix_branches",
    "linear_features",
    "evaluate_metric",
    "class_accuracy",
    "prediction_changes",
    "accuracy_by_source",
    "loss_curve_smoothed",
    "loss_curve_binned",
    "epoch_summary",
]
ROW_WISE_QUERIES = [
    "random_flip",
    "color_jitter",
    "prepare_images",
    "head_logits",
    "block_features",
]
SINGLE_INFERENCE_QUERIES = [
    "evaluate_model",
    "sampled_accuracy",
    "confusion_matrix",
    "worst_predictions",
    "compare_models",
    "accuracy_under_augmentation",
    "gate_profile",
    "head_gradients",
    "load_splits",
]


@pytest.fixture
def plan_of(spark, data_dir):
    return lambda name: get_executed_plan(
        get_all_queries()[name](spark, f"{data_dir}/sf0.001")
    )


@pytest.mark.parametrize("name", JVM_ONLY_QUERIES)
def test_relational_queries_avoid_python_udfs_single_partitions_and_cross_joins(
    plan_of, name
):
    assert not re.search(
        "Python|InArrow|SinglePartition|Cartesian|NestedLoop", plan_of(name)
    )


@pytest.mark.parametrize("name", ROW_WISE_QUERIES + SINGLE_INFERENCE_QUERIES)
def test_pixels_are_scanned_and_sent_to_python_once(plan_of, name):
    plan = plan_of(name)
    assert len(re.findall(r"FileScan parquet \[[^\]]*image#", plan)) == 1
    assert count_nodes(plan, "ArrowEvalPython") == 1
    assert name in SINGLE_INFERENCE_QUERIES or "Exchange" not in plan


@pytest.mark.parametrize(
    ("name", "n_shuffles"),
    [
        ("channel_stats", 0),
        ("running_stats", 0),
        ("batch_normalize", 1),
        ("load_test_batches", 1),
        ("load_splits", 1),
    ],
)
def test_tensors_are_shuffled_at_most_once(
    spark, data_dir, without_broadcasts, monkeypatch, name, n_shuffles
):
    monkeypatch.setattr(batching, "MAX_BROADCAST_PLACES", 0)
    shuffle_schemas = get_shuffle_schemas(
        get_all_queries()[name](spark, f"{data_dir}/sf0.001")
    )
    assert sum("data:array" in schema for schema in shuffle_schemas) == n_shuffles


def test_label_and_size_reports_prune_pixel_data(plan_of, with_settings):
    with with_settings({"spark.sql.maxMetadataStringLength": "1000"}):
        for name in (
            "dataset_profile",
            "with_class_names",
            "select_split",
            "accuracy_by_source",
        ):
            assert "data:array<int>" not in plan_of(name)
        assert "EqualTo(split,test)" in plan_of("worst_predictions")


def test_top_k_reports_apply_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit.*Partial", plan_of("worst_predictions"))
    assert "TakeOrderedAndProject" in plan_of("first_batch")


@pytest.mark.parametrize(("n_files", "is_spread"), [(1, True), (20, False)])
def test_expensive_inference_repartitions_when_few_input_splits_have_rows(
    spark, tmp_path, with_settings, monkeypatch, n_files, is_spread
):
    monkeypatch.setattr(features, "parallelism", lambda _: 4)
    spark.range(0, 2000, 1, n_files).toDF("image_id").write.parquet(f"{tmp_path}/ids")
    with with_settings({"spark.sql.files.maxPartitionBytes": "400"}):
        source_df = spark.read.parquet(f"{tmp_path}/ids")
        assert source_df.rdd.getNumPartitions() >= 4 * features.MIN_SPLITS_PER_CORE
        result_df = features.repartition_for_inference(
            [Model.initial("m", (128, 64, 32), 0)], source_df
        )
        counts_df = (
            result_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
        partition_sizes = [row["count"] for row in counts_df.collect()]
    assert sum(partition_sizes) == 2000 and max(partition_sizes) < 600
    assert (result_df is not source_df) == is_spread
