"""Deterministic training from a checkpoint, with each update applied exactly once.

Batches are processed in source order, without dropout or augmentation. Use ``plans.experiments``
to resume runs with shuffling, dropout and augmentation.
"""

from pyspark.sql import DataFrame, SparkSession

from pixelmill.operators import staging
from pixelmill.operators.batching import BATCH_SIZE, source_order
from pixelmill.operators.dataset import packed_examples
from pixelmill.operators.gradients import (
    UPDATES_PER_ROUND,
    PassOptions,
    apply_update,
    run_round,
)
from pixelmill.schemas import TRAIN
from pixelmill.session import create_small_dataframe
from pixelmill.sources import folders
from pixelmill.sources.checkpoints import Checkpoint, last_checkpoint, save_checkpoint
from pixelmill.sources.tables import table_path

LOSS_LOG_SCHEMA = "update_no BIGINT, epoch INT, n BIGINT, lr DOUBLE, loss DOUBLE"


def continue_training(
    images: DataFrame,
    run_dir: str,
    epochs: int,
    start: Checkpoint | None = None,
    updates_per_epoch: int | None = None,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Train up to a total of ``epochs`` epochs and return the loss log of all updates so far.

    Training resumes from the latest complete checkpoint in ``run_dir``, falling back to ``start``
    if there is none. By default, each batch triggers one update. If ``updates_per_epoch`` is set,
    batches are distributed round-robin across that many updates.
    """
    spark = images.sparkSession
    checkpoint = last_checkpoint(spark, run_dir) or start
    if checkpoint is None:
        raise ValueError(f"{run_dir} holds no checkpoint and no start was given")
    learner, first_epoch = checkpoint
    if first_epoch < epochs:
        packed = packed_examples(images, TRAIN, learner.model.n_classes)
        with staging.stage(packed) as staged, folders.Scratch(spark) as scratch:
            plan, batches_per_update = _plan_rounds(
                staged.batch_count(batch_size), updates_per_epoch
            )
            stacked = staging.stack_batches(staged, batch_size, source_order(), plan)
            stored_batches = staging.store_batches(stacked, plan, scratch)
            for epoch in range(first_epoch, epochs):
                options = PassOptions(epoch, batches_per_update=batches_per_update)
                learner, losses = _run_epoch(learner, stored_batches, options)
                # Save the epoch's loss log as part of its checkpoint to keep the two consistent.
                log_tables = {
                    "losses": create_small_dataframe(
                        spark, losses, LOSS_LOG_SCHEMA
                    ).coalesce(1)
                }
                save_checkpoint(
                    spark, run_dir, Checkpoint(learner, epoch + 1), log_tables
                )
    return read_loss_log(spark, run_dir)


def read_loss_log(spark: SparkSession, run_dir: str) -> DataFrame:
    """Return one row per update up to the latest checkpoint, with the pre-update loss."""
    paths = [
        table_path(version_dir, "losses")
        for version_dir in folders.iter_complete_versions(spark, run_dir)
    ]
    if not paths:
        return create_small_dataframe(spark, [], LOSS_LOG_SCHEMA)
    return spark.read.schema(LOSS_LOG_SCHEMA).parquet(*paths)


def _plan_rounds(n_batches, updates_per_epoch):
    if updates_per_epoch:
        return staging.alternating_rounds(n_batches, updates_per_epoch), None
    return staging.rounds_of(n_batches, UPDATES_PER_ROUND), 1


def _run_epoch(learner, stored_batches, options):
    losses, epoch = [], options.epoch
    for batches, n_batches in stored_batches.rounds():
        for (totals,) in run_round(batches, n_batches, [learner], options):
            learner = apply_update(learner, totals, epoch)
            learning_rate = learner.schedule.at(epoch)
            losses.append(
                (learner.adam.updates_done, epoch, totals.n, learning_rate, totals.loss)
            )
    return learner, losses
