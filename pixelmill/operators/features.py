"""Feature columns computed from valid images or vectors. Each row is processed independently."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelmill.functions import inference, pictures, scores, tensors
from pixelmill.functions.numeric import all_finite
from pixelmill.kernels.network import CONV_PADDING
from pixelmill.model import Model
from pixelmill.operators.dataset import with_class_names
from pixelmill.session import parallelism

LARGE_MODEL_THRESHOLD = (
    100_000  # at or above this size, inference cost outweighs shuffle cost
)
MIN_SPLITS_PER_CORE = 4


def repartition_for_inference(models: Sequence[Model], df: DataFrame) -> DataFrame:
    """Repartition a scan if too few file splits would leave cores idle while expensive models run.

    A table whose rows are spread over many splits is not shuffled. The split count alone is not
    enough to decide, because a Parquet row group is read entirely by one of the splits it spans.
    """
    n_cores = parallelism(df.sparkSession)
    is_expensive = sum(model.size for model in models) >= LARGE_MODEL_THRESHOLD
    if is_expensive and not _has_enough_parallelism(df, n_cores):
        return df.repartition(n_cores, "image_id")
    return df


def with_channel_means(images: DataFrame) -> DataFrame:
    """Add ``means``: the mean of each colour channel, in 0..1."""
    return images.withColumn("means", pictures.channel_means(F.col("image")))


def linear_features(
    vectors: DataFrame, column: str, weight: np.ndarray, bias: np.ndarray
) -> DataFrame:
    """Add ``outputs`` of a fully connected layer, dropping wrong-length or non-finite vectors."""
    vector = F.col(column).cast("array<double>")
    valid_vectors = vectors.filter(
        (F.size(vector) == weight.shape[1]) & all_finite(vector)
    )
    return valid_vectors.withColumn("outputs", tensors.linear(vector, weight, bias))


def with_branch_gates(images: DataFrame, model: Model) -> DataFrame:
    """Add ``gates``: the branch weights of the first block."""
    means = pictures.channel_means(F.col("image"))
    gates = tensors.sigmoid(tensors.linear(means, *model.layer("block1.gate")))
    return images.withColumn("gates", gates)


def head_logits(rows: DataFrame, model: Model) -> DataFrame:
    """Add ``logits`` by applying only the model's head.

    The input is ``tensor``, the last block's output, or ``image`` if the model has no blocks.
    """
    if model.widths:
        means = tensors.channel_means(F.col("tensor"))
    else:
        means = pictures.channel_means(F.col("image"))
    return rows.withColumn("logits", tensors.linear(means, *model.layer("head")))


def convolve(
    images: DataFrame, model: Model, branch: int = 0, padding: int = CONV_PADDING
) -> DataFrame:
    """Add ``tensor``: the image convolved with the filters of one branch of the first block."""
    convolved = inference.convolution(F.col("image"), model, branch, padding)
    return images.withColumn("tensor", convolved)


def block_features(images: DataFrame, model: Model, depth: int = 1) -> DataFrame:
    """Add ``tensor``: the eval-mode output of block number ``depth``."""
    return images.withColumn(
        "tensor", inference.block_output(F.col("image"), model, depth)
    )


def pooled_features(images: DataFrame, model: Model) -> DataFrame:
    """Add ``features``: the pooled input vector of the model's head."""
    image = F.col("image")
    if not model.widths:
        return images.withColumn("features", pictures.channel_means(image))
    return images.withColumn("features", inference.pooled_features(image, model))


def score(images: DataFrame, model: Model, precision: str = "float64") -> DataFrame:
    """Add the model's eval-mode ``logits``. ``float32`` takes about half the time."""
    return images.withColumn(
        "logits", inference.logits(F.col("image"), model, precision=precision)
    )


def decode_predictions(scored: DataFrame, classes: DataFrame) -> DataFrame:
    """Return the predicted class, class name and probability for each scored image."""
    logits = F.col("logits")
    predicted = scored.select(
        "image_id",
        scores.prediction(logits).alias("prediction"),
        scores.top_probability(logits).alias("probability"),
    )
    decoded = with_class_names(predicted, classes, label="prediction")
    return decoded.select("image_id", "prediction", "class_name", "probability")


def _has_enough_parallelism(df, n_cores):
    """Check that there are enough partitions and none exceeds half the average rows per core."""
    if df.rdd.getNumPartitions() < MIN_SPLITS_PER_CORE * n_cores:
        return False
    partition_sizes = (
        df.select(F.spark_partition_id().alias("split_no")).groupBy("split_no").count()
    )
    max_rows, total_rows = partition_sizes.agg(F.max("count"), F.sum("count")).first()
    return not total_rows or 2 * n_cores * max_rows <= total_rows
