"""Streaming image decoding and classification."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pixelmill.model import Model
from pixelmill.operators.dataset import valid_images
from pixelmill.operators.features import decode_predictions, score
from pixelmill.plans import ingest
from pixelmill.session import SMALL_FILE_SETTINGS, parallelism, temporary_defaults
from pixelmill.sources.records import follow_record_folder
from pixelmill.streaming.runner import start

PREDICTION_SCHEMA = (
    "image_id BIGINT, prediction INT, class_name STRING, probability DOUBLE"
)


def ingest_records(
    files: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Run ``plans.ingest.ingest_records`` on each micro-batch of files.

    The job is idempotent, so it handles both replayed micro-batches and redelivered files without
    accumulating streaming state.
    """

    def ingest_batch(batch_df, _batch_id):
        ingest.ingest_records(batch_df, output_dir)

    return start(files.writeStream.foreachBatch(ingest_batch), output_dir, every)


def classify_records(
    files: DataFrame, model: Model, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Run the idempotent ``plans.ingest.classify_records`` job on each micro-batch of files."""

    def classify_batch(batch_df, _batch_id):
        ingest.classify_records(batch_df, model, output_dir)

    return start(files.writeStream.foreachBatch(classify_batch), output_dir, every)


def classify_folder(
    spark: SparkSession,
    input_dir: str,
    model: Model,
    output_dir: str,
    root: str | None = None,
) -> None:
    """Run ``classify_records`` on the files currently in ``input_dir`` and wait for it to finish.

    By default, Spark runs one listing task per new file and reads at most 32 files per task,
    regardless of size. It reads both settings while the query runs rather than at startup, so the
    overrides must stay in place until termination.
    """
    conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            parallelism(spark)
        )
    }
    with temporary_defaults(spark, SMALL_FILE_SETTINGS | conf):
        file_stream = follow_record_folder(spark, input_dir, root)
        classify_records(file_stream, model, output_dir).awaitTermination()


def score_images(
    images: DataFrame,
    model: Model,
    classes: DataFrame,
    output_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append a prediction for each valid image; the file sink guarantees exactly-once output."""
    predictions = decode_predictions(score(valid_images(images), model), classes)
    writer = predictions.writeStream.format("parquet").option(
        "path", f"{output_dir}/predictions"
    )
    return start(writer, output_dir, every)


def read_predictions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the predictions committed so far by ``score_images``."""
    return spark.read.schema(PREDICTION_SCHEMA).parquet(f"{output_dir}/predictions")
