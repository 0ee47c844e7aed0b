"""Predictions and metrics computed from the logits logged by previous runs."""

from pyspark.sql import DataFrame, SparkSession

from pixelmill.operators import metrics
from pixelmill.sources.tables import read_table


def predict_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the predicted class (argmax) for each logged logit vector."""
    return metrics.predict_class(_read_eval_logits(spark, tables_dir))


def class_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert each valid logit vector to class probabilities."""
    return metrics.class_probabilities(_read_eval_logits(spark, tables_dir))


def mark_correct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag each logged prediction as correct, incorrect or not evaluable."""
    return metrics.mark_correct(_read_eval_logits(spark, tables_dir))


def count_correct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the evaluated, correct and skipped rows in each logged evaluation."""
    return metrics.count_correct(_read_eval_logits(spark, tables_dir))


def evaluate_metric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute accuracy, top-3 accuracy and true-class probability per evaluation and split."""
    return metrics.evaluate(
        _read_eval_logits(spark, tables_dir), metrics.STANDARD_METRICS
    )


def cross_entropy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the mean cross-entropy loss per evaluation and split."""
    return metrics.cross_entropy(_read_eval_logits(spark, tables_dir))


def loss_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute quantiles of the per-image loss for each evaluation and split."""
    return metrics.loss_quantiles(_read_eval_logits(spark, tables_dir))


def class_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute per-class accuracy, with class names, for each run's latest test evaluation."""
    class_names = read_table(spark, tables_dir, "class_names")
    return metrics.class_accuracy(_read_eval_logits(spark, tables_dir), class_names)


def prediction_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report predictions that became correct or incorrect between each run's evaluations."""
    return metrics.prediction_changes(_read_eval_logits(spark, tables_dir))


def accuracy_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute accuracy per image source, using each run's latest evaluation."""
    images = read_table(spark, tables_dir, "images")
    return metrics.accuracy_by_source(_read_eval_logits(spark, tables_dir), images)


def _read_eval_logits(spark, tables_dir):
    return read_table(spark, tables_dir, "eval_logits")
