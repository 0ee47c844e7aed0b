"""Queries that run a streaming job over all available input and return its results."""

from pyspark.sql import DataFrame, SparkSession

from pixelmill.plans.ingest import build_ingest_report
from pixelmill.sources.folders import new_shared_path
from pixelmill.sources.models import read_model
from pixelmill.sources.tables import read_stream, read_table, table_path
from pixelmill.streaming import images, monitors


def stream_ingest_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the batch files as a stream and return a per-file ingestion report."""
    file_stream, output_dir = _open(spark, tables_dir, "record_files")
    images.ingest_records(file_stream, output_dir).awaitTermination()
    return build_ingest_report(spark, output_dir)


def stream_score_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify the images as a stream with the compact model."""
    image_stream, output_dir = _open(spark, tables_dir, "images")
    model = read_model(spark, tables_dir, "compact")
    class_names = read_table(spark, tables_dir, "class_names")
    images.score_images(image_stream, model, class_names, output_dir).awaitTermination()
    return images.read_predictions(spark, output_dir)


def stream_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each evaluation's accuracy from the stream of logged logits."""
    logit_stream, output_dir = _open(spark, tables_dir, "eval_logits")
    monitors.follow_accuracy(logit_stream, output_dir).awaitTermination()
    return monitors.read_accuracy(spark, output_dir)


def stream_loss_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate each run's loss and diverged batches by hour from the stream of logged steps."""
    step_stream, output_dir = _open(spark, tables_dir, "train_steps")
    monitors.follow_hourly_loss(step_stream, output_dir).awaitTermination()
    return monitors.read_hourly_loss(spark, output_dir)


def stream_best_epoch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track each run's best test accuracy from the stream of logged epochs."""
    epoch_stream, output_dir = _open(spark, tables_dir, "train_epochs")
    monitors.follow_best_epoch(epoch_stream, output_dir).awaitTermination()
    return monitors.read_best_epoch(spark, output_dir)


def _open(spark, tables_dir, name):
    return read_stream(spark, table_path(tables_dir, name), name), new_shared_path(
        spark, "stream"
    )
