"""Feature extraction, scoring and evaluation queries for the saved models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelmill.operators import evaluation, features
from pixelmill.operators.dataset import valid_images
from pixelmill.plans import scoring
from pixelmill.queries import SEED
from pixelmill.sources.folders import new_shared_path
from pixelmill.sources.models import load_models, read_model
from pixelmill.sources.tables import read_table


def channel_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the mean of each colour channel for every valid image."""
    images = valid_images(read_table(spark, tables_dir, "images"))
    return _explode_vector(
        features.with_channel_means(images), "image_id", "means", "channel", "mean"
    )


def linear_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the full model's last gate layer to every valid embedding."""
    layer = read_model(spark, tables_dir, "full").layer("block3.gate")
    embeddings = read_table(spark, tables_dir, "embeddings")
    outputs = features.linear_features(embeddings, "embedding", *layer)
    return _explode_vector(outputs, "vec_id", "outputs", "unit", "value")


def branch_gates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the branch gate weights of the full model's first block for every valid image."""
    images, model = _load_images_and_model(spark, tables_dir, "full")
    gates = features.with_branch_gates(valid_images(images), model)
    return _explode_vector(gates, "image_id", "gates", "branch", "gate")


def head_logits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the head-only model's logits for every valid image."""
    images, model = _load_images_and_model(spark, tables_dir, "head")
    logits = features.head_logits(valid_images(images), model)
    return _explode_vector(logits, "image_id", "logits", "class_index", "logit")


def convolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the compact model's first convolution to every valid image."""
    images, model = _load_images_and_model(spark, tables_dir, "compact")
    return features.convolve(valid_images(images), model).select("image_id", "tensor.*")


def block_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the compact model's first block to every valid image."""
    images, model = _load_images_and_model(spark, tables_dir, "compact")
    return features.block_features(valid_images(images), model).select(
        "image_id", "tensor.*"
    )


def pooled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the medium model's pooled features (the head's input) per valid image."""
    images, model = _load_images_and_model(spark, tables_dir, "medium")
    image_features = scoring.store_features(
        images, model, new_shared_path(spark, "features")
    )
    return image_features.select("image_id", "features")


def score_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the full model's logits per valid image and return predictions with class names."""
    images, model = _load_images_and_model(spark, tables_dir, "full")
    logits = scoring.score_images(images, model, new_shared_path(spark, "scores"))
    return features.decode_predictions(
        logits, read_table(spark, tables_dir, "class_names")
    )


def evaluate_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the compact model's accuracy per split."""
    return evaluation.evaluate_model(
        *_load_images_and_model(spark, tables_dir, "compact"), SEED
    )


def model_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the full model's accuracy, top-3 accuracy, loss and Brier score per split."""
    return evaluation.model_metrics(*_load_images_and_model(spark, tables_dir, "full"))


def sampled_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the full model's accuracy per split from a 10% sample."""
    return evaluation.sampled_accuracy(
        *_load_images_and_model(spark, tables_dir, "full"), share=0.1, seed=SEED
    )


def gate_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the compact model's gate weights by class and branch."""
    return evaluation.gate_profile(
        *_load_images_and_model(spark, tables_dir, "compact")
    )


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the medium model's confusion matrix on the test split."""
    class_names = read_table(spark, tables_dir, "class_names")
    return evaluation.confusion_matrix(
        *_load_images_and_model(spark, tables_dir, "medium"), class_names
    )


def worst_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the compact model's ten highest-loss test examples per class."""
    return evaluation.worst_predictions(
        *_load_images_and_model(spark, tables_dir, "compact")
    )


def accuracy_under_augmentation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the compact model's test accuracy under horizontal flips and each jitter extreme."""
    images, model = _load_images_and_model(spark, tables_dir, "compact")
    return evaluation.accuracy_under_augmentation(
        images, model, evaluation.EXTREME_AUGMENTATIONS
    )


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank all saved models by test accuracy."""
    models = load_models(read_table(spark, tables_dir, "model_params"))
    return evaluation.compare_models(read_table(spark, tables_dir, "images"), models)


def _load_images_and_model(spark, tables_dir, model_name):
    return read_table(spark, tables_dir, "images"), read_model(
        spark, tables_dir, model_name
    )


def _explode_vector(rows, key, vector, index, value):
    # Use posexplode_outer because posexplode adds an empty-array filter that recomputes the vector.
    return rows.select(key, F.posexplode_outer(vector).alias(index, value))
