"""Jobs that ingest images into tables and quarantine invalid records."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pixelmill.functions import inference, pictures, scores
from pixelmill.model import Model
from pixelmill.operators.dataset import examples, validation_status
from pixelmill.operators.features import repartition_for_inference
from pixelmill.schemas import IMAGE_TYPE, N_CLASSES
from pixelmill.session import run_concurrently, create_small_dataframe
from pixelmill.sources import folders, records
from pixelmill.sources.tables import validate_columns, write_and_reload

FILE_KEY_SCHEMA = "file_path STRING, digest STRING"
RECORD_KEY_SCHEMA = (
    "file_path STRING, record_index BIGINT, image_id BIGINT, split STRING"
)
INGESTED_TABLES = {
    "files": f"{FILE_KEY_SCHEMA}, split STRING, file_no BIGINT, is_changed BOOLEAN",
    "completed": FILE_KEY_SCHEMA,
    "images": f"{RECORD_KEY_SCHEMA}, label INT, image {IMAGE_TYPE}",
    "predictions": f"{RECORD_KEY_SCHEMA}, label INT, prediction INT, probability DOUBLE",
    "quarantine": f"{RECORD_KEY_SCHEMA}, record BINARY, reason STRING",
}


class ValidationResult(NamedTuple):
    """The stored valid examples, and the quarantined rows with their ``status``."""

    examples: DataFrame
    quarantine: DataFrame

    def statuses(self) -> DataFrame:
        """Return the validation ``status`` of every ``image_id``."""
        passed = self.examples.select("image_id", F.lit("ok").alias("status"))
        return passed.unionByName(self.quarantine.select("image_id", "status"))


def validate_images(images: DataFrame, output_dir: str) -> ValidationResult:
    """Write valid rows unchanged to ``examples``, partitioned by split, and quarantine the rest."""
    validate_columns(images, "images", ["image_id", "split", "label", "image"])
    failed = images.withColumn("status", validation_status()).filter(
        F.col("status") != "ok"
    )
    tables = run_concurrently(
        images.sparkSession,
        lambda: write_and_reload(examples(images), f"{output_dir}/examples", ["split"]),
        lambda: write_and_reload(failed, f"{output_dir}/quarantine"),
    )
    return ValidationResult(*tables)


def ingest_records(
    files: DataFrame, output_dir: str, n_classes: int = N_CLASSES
) -> None:
    """Decode batch files into the ``images`` (partitioned by split) and ``quarantine`` tables.

    ``files`` is a ``record_files`` table or the result of ``records.read_record_folder``. The
    ``files`` output table tracks each file's digest and number, so record ids are stable across
    redeliveries, and ``completed`` lists fully ingested files.

    Ingestion is idempotent: reruns, later loads and restarts after a failure at any point never
    duplicate a record. If a known path arrives with different content, all its records are
    quarantined.
    """
    _ingest(files, output_dir, n_classes, "images", records.as_images)


def classify_records(files: DataFrame, model: Model, output_dir: str) -> None:
    """Like ``ingest_records``, but store a model's ``predictions`` instead of the images."""

    def add_predictions(accepted):
        logits = F.col("logits")
        repartitioned = repartition_for_inference([model], accepted)
        return repartitioned.withColumn(
            "logits", inference.logits(F.col("pixels"), model)
        ).withColumns(
            {
                "prediction": scores.prediction(logits),
                "probability": scores.top_probability(logits),
            }
        )

    _ingest(files, output_dir, model.n_classes, "predictions", add_predictions)


def read_ingested(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read one of the ``INGESTED_TABLES``, or return an empty DataFrame if it does not exist."""
    path = f"{output_dir}/{name}"
    schema = INGESTED_TABLES[name]
    if not folders.exists(spark, path):
        return create_small_dataframe(spark, [], schema)
    return spark.read.schema(schema).parquet(path)


def build_ingest_report(spark: SparkSession, output_dir: str) -> DataFrame:
    """Report accepted and bad-label counts, trailing bytes and a pixel checksum for each file."""
    channel_sums = pictures.channel_sums(F.col("image"))
    pixel_sum = F.aggregate(
        channel_sums, F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    files = read_ingested(spark, output_dir, "files").select("file_path", "split")
    accepted = read_ingested(spark, output_dir, "images").select(
        *files.columns, pixel_sum.alias("total")
    )
    rejected = read_ingested(spark, output_dir, "quarantine").select(
        *files.columns, "reason", F.octet_length("record").alias("size")
    )
    combined = files.unionByName(accepted, True).unionByName(rejected, True)
    tail_size = F.when(F.col("reason") == "incomplete", F.col("size")).otherwise(0)
    return combined.groupBy(*files.columns).agg(
        F.count("total").alias("n_accepted"),
        F.count_if(F.col("reason") == "bad_label").alias("n_bad_label"),
        F.sum(tail_size).cast("int").alias("tail_bytes"),
        F.coalesce(F.sum("total"), F.lit(0)).alias("pixel_sum"),
    )


def _ingest(
    files, output_dir, n_classes, name, transform: Callable[[DataFrame], DataFrame]
):
    spark = files.sparkSession
    read_table = partial(read_ingested, spark, output_dir)
    is_initial_load = not folders.exists(spark, f"{output_dir}/files")
    known_files, completed = (
        (None, None)
        if is_initial_load
        else (read_table("files"), read_table("completed"))
    )
    with folders.Scratch(spark) as scratch:
        staged = records.cut_files(
            files, f"{scratch.path}/records", n_classes, skip=completed
        )
        incomplete_filter = (
            None
            if is_initial_load
            else _incomplete_files_filter(staged.copies, known_files)
        )
        _append(records.number_files(staged.copies, known_files), output_dir, "files")
        accepted, rejected = records.identify(staged, read_table("files"))
        if incomplete_filter is not None:
            accepted = accepted.join(
                read_table(name).filter(incomplete_filter), "image_id", "left_anti"
            )
            rejected = rejected.join(
                read_table("quarantine").filter(incomplete_filter),
                "image_id",
                "left_anti",
            )
        transformed = transform(accepted)
        run_concurrently(
            spark,
            lambda: _append(transformed, output_dir, name, "split"),
            lambda: _append(rejected, output_dir, "quarantine"),
        )
        _append(
            staged.copies.select("file_path", "digest").distinct(),
            output_dir,
            "completed",
        )


def _incomplete_files_filter(staged_files, known_files):
    """Build a SQL predicate covering records of partially ingested files; None if there are none.

    Ids increase with file numbers, so Parquet statistics let the scan skip earlier loads.
    """
    incomplete_files = known_files.join(
        staged_files, ["file_path", "digest"], "left_semi"
    )
    min_ids = incomplete_files.groupBy("split").agg(F.min(records.first_id())).collect()
    predicates = [
        f"split = '{split}' AND image_id >= {min_id}" for split, min_id in min_ids
    ]
    return " OR ".join(predicates) or None


def _append(rows, output_dir, name, *partition_by):
    conformed = rows.to(StructType.fromDDL(INGESTED_TABLES[name]))
    conformed.write.mode("append").partitionBy(*partition_by).parquet(
        f"{output_dir}/{name}"
    )
