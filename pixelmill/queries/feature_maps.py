"""Queries that apply individual layers of a block to the captured feature maps."""

from pyspark.sql import DataFrame, SparkSession

from pixelmill.operators import feature_maps, normalization
from pixelmill.queries import SEED
from pixelmill.sources.models import read_model
from pixelmill.sources.tables import read_table


def channel_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the per-channel mean and variances of each captured batch."""
    return normalization.channel_stats(_rows(spark, tables_dir))


def running_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track each normalisation layer's running statistics across batches."""
    return normalization.running_stats(channel_stats(spark, tables_dir))


def batch_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply train-mode batch normalisation with the compact model's scale and shift."""
    model = read_model(spark, tables_dir, "compact")
    return _flatten_maps(normalization.batch_normalize(_rows(spark, tables_dir), model))


def batch_normalize_eval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply eval-mode batch normalisation with the compact model's running statistics."""
    model = read_model(spark, tables_dir, "compact")
    return _flatten_maps(
        normalization.batch_normalize_eval(_read_valid_maps(spark, tables_dir), model)
    )


def max_pool(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Downsample the feature maps by a factor of two with overlapping 3x3 max pooling."""
    return _flatten_maps(feature_maps.max_pool(_read_valid_maps(spark, tables_dir)))


def rectify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply ReLU to the feature maps."""
    return _flatten_maps(feature_maps.apply_relu(_read_valid_maps(spark, tables_dir)))


def dropout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply seeded dropout at rate 0.5 to the feature maps, doubling the retained values."""
    return _flatten_maps(
        feature_maps.dropout(_read_valid_maps(spark, tables_dir), SEED, epoch=0)
    )


def mix_branches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the gate-weighted sum of each capture's three branches."""
    mixed = feature_maps.mix_branches(read_table(spark, tables_dir, "branch_maps"))
    return mixed.select("capture_id", "tensor.*")


def _rows(spark, tables_dir):
    return feature_maps.filter_valid_rows(read_table(spark, tables_dir, "branch_maps"))


def _read_valid_maps(spark, tables_dir):
    return feature_maps.deduplicate_valid_maps(
        read_table(spark, tables_dir, "branch_maps")
    )


def _flatten_maps(maps):
    return maps.select(*feature_maps.MAP_KEY, "tensor.*")
