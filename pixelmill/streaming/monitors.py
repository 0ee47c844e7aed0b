"""Streaming jobs that maintain metric tables from the scores and logs of active training runs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pixelmill.operators import history, metrics
from pixelmill.plans.history import History
from pixelmill.session import parallelism, temporary_defaults
from pixelmill.sources.keyed_table import KeyedTable
from pixelmill.streaming.runner import start

MAX_LISTED_RUNS = 1000

# Duplicates can arrive at any time, so state never expires. Store it on disk, not on the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Schema and key columns for each metric table.
METRIC_TABLES = {
    "accuracy": (
        "run_id STRING, epoch INT, split STRING, n BIGINT, n_correct BIGINT, accuracy DOUBLE",
        metrics.EVALUATION_KEY,
    ),
    "hourly_loss": (
        "run_id STRING, hour_start TIMESTAMP, n_steps BIGINT, n_diverged BIGINT, mean_loss DOUBLE",
        ["run_id", "hour_start"],
    ),
    "best_epoch": (
        "run_id STRING, n_epochs BIGINT, best_epoch INT, best_accuracy DOUBLE",
        ["run_id"],
    ),
}


def follow_accuracy(
    logits: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Track accuracy per run, epoch and split from a stream of ``eval_logits`` rows."""
    evaluations = metrics.evaluate_predictions(logits).groupBy(*metrics.EVALUATION_KEY)
    return _start_upsert_stream(
        evaluations.agg(*metrics.accuracy_aggregates()), output_dir, "accuracy", every
    )


def read_accuracy(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest metrics written by ``follow_accuracy``."""
    return _read_metrics(spark, output_dir, "accuracy")


def follow_hourly_loss(
    steps: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Track steps, diverged steps and mean loss per run and UTC hour, counting every attempt."""
    timestamped_steps = steps.filter(F.col("logged_at").isNotNull())
    deduplicated_steps = timestamped_steps.dropDuplicates(
        [*history.STEP_KEY, "attempt"]
    )
    hourly_df = deduplicated_steps.groupBy(
        "run_id", F.window("logged_at", "1 hour")
    ).agg(
        F.count("*").alias("n_steps"),
        F.count_if(history.has_diverged()).alias("n_diverged"),
        history.mean_loss_per_image().alias("mean_loss"),
    )
    metrics_df = hourly_df.withColumn("hour_start", F.col("window.start")).drop(
        "window"
    )
    return _start_upsert_stream(metrics_df, output_dir, "hourly_loss", every)


def read_hourly_loss(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest metrics written by ``follow_hourly_loss``."""
    return _read_metrics(spark, output_dir, "hourly_loss")


def follow_best_epoch(
    epochs: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Track each run's best test accuracy from a stream of ``train_epochs`` rows.

    A retried epoch can lower or invalidate the best accuracy, so a running maximum would be wrong.
    Instead, the latest attempts are upserted into a history table and the best epoch is recomputed
    for each run in the micro-batch.
    """

    def update_best_epochs(batch_df, batch_id):
        spark = batch_df.sparkSession
        epoch_table = History.at(spark, f"{output_dir}/history").epochs
        epoch_table.upsert(batch_df)
        run_epochs = epoch_table.read(
            partial(_filter_epochs_by_runs, batch_df.select("run_id").distinct())
        )
        best_epochs = history.peaks(run_epochs).select(
            "run_id",
            "n_epochs",
            F.col("epoch").alias("best_epoch"),
            F.col("test_accuracy").alias("best_accuracy"),
        )
        _upsert(best_epochs, batch_id, output_dir, "best_epoch")

    return start(epochs.writeStream.foreachBatch(update_best_epochs), output_dir, every)


def read_best_epoch(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest output of ``follow_best_epoch``, excluding runs left with no valid epoch."""
    return _read_metrics(spark, output_dir, "best_epoch").filter(F.col("n_epochs") > 0)


def _filter_epochs_by_runs(runs, epochs):
    """Filter epochs to the given runs, using predicate pushdown when there are few run IDs."""
    run_ids = [run_id for (run_id,) in runs.take(MAX_LISTED_RUNS + 1)]
    if len(run_ids) <= MAX_LISTED_RUNS:
        return epochs.filter(F.col("run_id").isin(run_ids))
    return history.join_runs(epochs, runs)


def _get_metric_table(spark, output_dir, name):
    base_schema, key_columns = METRIC_TABLES[name]
    schema = f"{base_schema}, micro_batch BIGINT"
    return KeyedTable(spark, f"{output_dir}/{name}", schema, key_columns, "micro_batch")


def _read_metrics(spark, output_dir, name):
    return _get_metric_table(spark, output_dir, name).read().drop("micro_batch")


def _upsert(df, batch_id, output_dir, name):
    """Upsert metrics with the micro-batch ID as the row version, making replays idempotent."""
    versioned_df = df.withColumn("micro_batch", F.lit(batch_id).cast("bigint"))
    _get_metric_table(df.sparkSession, output_dir, name).upsert(versioned_df)


def _start_upsert_stream(metrics_df, output_dir, name, every):
    spark = metrics_df.sparkSession
    writer = metrics_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: _upsert(batch_df, batch_id, output_dir, name)
    )
    # The state partition count is fixed on the query's first run, and AQE does not adjust it.
    shuffle_conf = {"spark.sql.shuffle.partitions": str(parallelism(spark))}
    with temporary_defaults(spark, STATE_STORE_SETTINGS | shuffle_conf):
        return start(writer, output_dir, every)
