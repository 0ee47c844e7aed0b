"""Deterministic passes of a saved model over the training examples in source order.

All passes run in double precision, without dropout or augmentation.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelmill.functions import scores
from pixelmill.model import (
    NORM_INITIAL_VALUES,
    AdamState,
    Learner,
    Model,
    RateSchedule,
    is_trainable,
)
from pixelmill.operators import staging
from pixelmill.operators.batching import BATCH_SIZE, source_order
from pixelmill.operators.dataset import examples, packed_examples, select_split
from pixelmill.operators.evaluation import compute_metric_sums
from pixelmill.operators.gradients import (
    PassOptions,
    PassTotals,
    apply_update,
    run_round,
)
from pixelmill.operators.normalization import get_norm_layers
from pixelmill.operators.relational import materialize
from pixelmill.schemas import TEST, TRAIN
from pixelmill.session import (
    SMALL_BATCH_SETTINGS,
    create_small_dataframe,
    temporary_defaults,
)
from pixelmill.sources.folders import Scratch
from pixelmill.sources.models import save_model
from pixelmill.sources.tables import read_table


def run_full_pass(
    images: DataFrame, model: Model, batch_size: int = BATCH_SIZE, backward: bool = True
) -> PassTotals | None:
    """Run all training batches in train mode in a single round; return None if there are none."""
    with temporary_defaults(images.sparkSession, SMALL_BATCH_SETTINGS):
        ids = materialize(
            examples(images, TRAIN, model.n_classes).select("split", "image_id")
        )
        staged = staging.StagedExamples.of(
            packed_examples(images, TRAIN, model.n_classes), ids
        )
        n_batches = staged.batch_count(batch_size)
        if not n_batches:
            return None
        plan = staging.rounds_of(n_batches, n_batches)
        batches = staging.stack_batches(staged, batch_size, source_order(), plan)
        return run_round(
            batches, n_batches, [Learner(model)], PassOptions(backward=backward)
        )[0][0]


def network_gradients(
    images: DataFrame, model: Model, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Compute the mean training loss and its gradient with respect to each trainable parameter.

    Convolution biases cancelled by a normalisation layer have no gradient and are excluded.
    """
    totals = run_full_pass(images, model, batch_size)
    cancelled_biases = {
        layer.replace(".norm", ".conv.bias")
        for layer in get_norm_layers(model).values()
    }
    rows = [
        (name, gradient.ravel(), totals.n, totals.loss)
        for name, gradient in (totals.gradients.items() if totals else ())
        if name not in cancelled_biases
    ]
    schema = "param_name STRING, data ARRAY<DOUBLE>, n BIGINT, loss DOUBLE"
    gradients = create_small_dataframe(images.sparkSession, rows, schema)
    return gradients.select(
        "param_name", F.posexplode("data").alias("pos", "gradient"), "n", "loss"
    )


def train_step(
    images: DataFrame,
    model: Model,
    adam: AdamState,
    output_dir: str,
    learning_rate: float = RateSchedule.start,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Apply one update over all training batches and return the updated model parameters.

    The model and optimiser state are saved to ``output_dir``.
    """
    spark = images.sparkSession
    learner = Learner(model, adam, RateSchedule(learning_rate))
    if totals := run_full_pass(images, model, batch_size):
        learner = apply_update(learner, totals)
    save_model(spark, output_dir, learner.model, learner.adam)
    return read_table(spark, output_dir, "model_params")


def train_epoch(
    images: DataFrame,
    model: Model,
    n_updates: int,
    learning_rate: float = RateSchedule.start,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Train for one epoch, accumulating gradients into ``n_updates`` updates.

    Return the training loss before each update and the test metrics after it.
    """
    spark = images.sparkSession
    learner = Learner(model, schedule=RateSchedule(learning_rate))
    updates = []
    snapshots = []
    packed = packed_examples(images, n_classes=model.n_classes)
    with staging.stage(packed) as staged, Scratch(spark) as scratch:
        plan = staging.consecutive_rounds(staged.batch_count(batch_size), n_updates)
        stacked = staging.stack_batches(staged, batch_size, source_order(), plan)
        for batches, n_batches in staging.store_batches(
            stacked, plan, scratch
        ).rounds():
            ((totals,),) = run_round(batches, n_batches, [learner])
            learner = apply_update(learner, totals)
            updates.append((learner.adam.updates_done, totals.n, totals.loss))
            snapshots.append(learner.model)
        metrics = {"loss": scores.cross_entropy, "correct": scores.accuracy}
        metric_sums = compute_metric_sums(
            select_split(staged.rows, TEST), snapshots, metrics
        )

    def get_test_metrics(index):
        loss = (
            metric_sums[index, TEST, "loss"] / staged.counts[TEST]
            if staged.counts[TEST]
            else None
        )
        return loss, int(metric_sums[index, TEST, "correct"])

    rows = ((*update, *get_test_metrics(index)) for index, update in enumerate(updates))
    schema = (
        "update_no BIGINT, n BIGINT, loss DOUBLE, test_loss DOUBLE, test_correct BIGINT"
    )
    return create_small_dataframe(spark, rows, schema)


def refresh_running_stats(
    images: DataFrame, model: Model, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Recompute each normalisation layer's running and average statistics from scratch."""
    initial_stats = {
        name: np.full_like(tensor, NORM_INITIAL_VALUES[name.rpartition(".")[2]])
        for name, tensor in model.weights.items()
        if not is_trainable(name)
    }
    totals = run_full_pass(
        images, model.with_tensors(initial_stats), batch_size, backward=False
    )
    running, average = (
        (totals.running(initial_stats), totals.average)
        if totals
        else (initial_stats, {})
    )

    def get_moments(tensors, layer, channel):
        names = (f"{layer}.mean", f"{layer}.var")
        return [tensors[name][channel] if tensors else None for name in names]

    rows = (
        (
            *layer_key,
            channel,
            *get_moments(running, layer, channel),
            *get_moments(average, layer, channel),
        )
        for layer_key, layer in get_norm_layers(model).items()
        for channel in range(len(initial_stats[f"{layer}.mean"]))
    )
    schema = (
        "block_no INT, branch INT, channel INT, running_mean DOUBLE, running_var DOUBLE, "
        "average_mean DOUBLE, average_var DOUBLE"
    )
    return create_small_dataframe(images.sparkSession, rows, schema)
