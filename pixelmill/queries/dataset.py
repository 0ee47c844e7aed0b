"""Queries that ingest, validate, profile and batch the image table."""

from pyspark.sql import DataFrame, SparkSession

from pixelmill.operators import batching, dataset
from pixelmill.operators.augment import JITTER_COLUMNS
from pixelmill.plans import ingest
from pixelmill.queries import SEED
from pixelmill.schemas import TEST
from pixelmill.sources.folders import new_shared_path
from pixelmill.sources.tables import read_table, table_path


def ingest_image_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the raw batch files, write them to an image table and return its rows."""
    output_dir = new_shared_path(spark, "ingest")
    ingest.ingest_records(read_table(spark, tables_dir, "record_files"), output_dir)
    images = ingest.read_ingested(spark, output_dir, "images")
    return images.select(
        "file_path", "record_index", "image_id", "split", "label", "image.data"
    )


def validate_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the valid examples, quarantine the remaining rows and return each image's status."""
    raw_images = spark.read.parquet(table_path(tables_dir, "images"))
    return ingest.validate_images(
        raw_images, new_shared_path(spark, "validate")
    ).statuses()


def select_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the IDs, labels and dimensions of the test images without reading pixel data."""
    test_images = dataset.select_split(read_table(spark, tables_dir, "images"), TEST)
    return test_images.select(
        "image_id", "label", "image.channels", "image.height", "image.width"
    )


def with_class_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each image's label with its class name."""
    images = read_table(spark, tables_dir, "images").select(
        "image_id", "split", "label"
    )
    return dataset.with_class_names(
        images, read_table(spark, tables_dir, "class_names")
    )


def dataset_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the size and class balance of the image table by split and class."""
    images, class_names = (
        read_table(spark, tables_dir, name) for name in ("images", "class_names")
    )
    return dataset.dataset_profile(images, class_names)


def shuffle_epoch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the shuffled order of the training examples for each of the first two epochs."""
    return batching.shuffle_epoch(
        read_table(spark, tables_dir, "images"), SEED, epochs=[0, 1]
    )


def assign_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each example a batch and slot within its split, in source order with batch size 50."""
    ids = dataset.examples(read_table(spark, tables_dir, "images")).select(
        "image_id", "split"
    )
    return batching.assign_batches(ids).drop("position")


def batch_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report shapes and label counts per batch of valid images, and whether it can be stacked."""
    return batching.batch_shapes(read_table(spark, tables_dir, "images"))


def load_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the first epoch's model inputs with their sampled augmentation parameters."""
    inputs = batching.load_splits(
        read_table(spark, tables_dir, "images"), SEED, epoch=0
    )
    metadata_columns = ["image_id", "split", "label", "position", "batch_id"]
    return inputs.select(*metadata_columns, "flipped", *JITTER_COLUMNS, "tensor.data")


def first_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the first shuffled, augmented training batch of the first epoch."""
    batch = batching.first_batch(read_table(spark, tables_dir, "images"), SEED, epoch=0)
    return batch.select(
        "position", "image_id", "label", "flipped", *JITTER_COLUMNS, "tensor.data"
    )


def load_test_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the test examples as dense, scaled batches with their IDs and labels."""
    return batching.load_test_batches(read_table(spark, tables_dir, "images"))
