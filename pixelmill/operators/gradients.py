"""Synchronous data-parallel training rounds.

A round is one Spark job that computes the gradients for several updates in parallel; the optimiser
then applies those updates in order. Later gradients are therefore stale by a few updates. To
compensate, each is computed at weights extrapolated from the last optimiser step (Chen et al.,
2018). Several batches can be accumulated into one update, using the gradient of their mean loss
(Goyal et al., 2017). Several learners can share the job so that the batches are read only once.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelmill.kernels import arrow, color, network
from pixelmill.model import MAX_MODEL_VALUES, NORM_MOMENTUM, Learner, is_trainable
from pixelmill.operators.sums import CHUNK_SCHEMA, ArrayAccumulator, task_count
from pixelmill.tasks import map_in_arrow

LOSS_SCHEMA = "run_id STRING, batch_id BIGINT, n BIGINT, lr DOUBLE, loss DOUBLE"
LOSS_COLUMNS = ["run_id", "batch_id", "n", "lr", "loss"]
MAX_COLLECTED_LOSSES = 1024
BATCHES_PER_TASK = 1000
UPDATES_PER_ROUND = 8
MAX_ROUND_VALUES = (
    2 * MAX_MODEL_VALUES
)  # covers all of a round's gradients, collected together

LossSink = Callable[[pa.Table | DataFrame], None]


@dataclass(frozen=True)
class PassOptions:
    """Options for a training pass.

    ``epoch`` determines the learning rate and, with ``seed``, the dropout masks. ``backward``
    enables gradient computation. If ``batches_per_update`` is unset, all batches in a round are
    accumulated into one update.
    """

    epoch: int = 0
    seed: int = 0
    precision: str = "float64"
    batches_per_update: int | None = None
    backward: bool = True


class WeightTrajectory(NamedTuple):
    """Learner state for training passes; ``moves`` holds the predicted weight deltas per update."""

    weights: network.Weights
    moves: network.Weights
    dropout: float
    draws: str | None


class PassTotals(NamedTuple):
    """One learner's results, aggregated over the batches of one update.

    Loss, gradients and ``average`` statistics are means over the images. ``recent`` is the batches'
    contribution to the running statistics, exponentially weighted by batch order.
    """

    n: int
    n_batches: int
    loss: float
    gradients: network.Weights
    recent: network.Weights
    average: network.Weights

    def running(self, previous_stats: network.Weights) -> network.Weights:
        """Return the running statistics after one moving-average update per batch."""
        decay = (1 - NORM_MOMENTUM) ** self.n_batches
        return {
            name: decay * previous_stats[name] + increment
            for name, increment in self.recent.items()
        }


def run_round(
    batches_df: DataFrame,
    n_batches: int,
    learners: Sequence[Learner],
    options: PassOptions = PassOptions(),
    log_losses: LossSink | None = None,
) -> list[list[PassTotals]]:
    """Run ``n_batches`` stacked batches in train mode and return totals by update and learner.

    ``log_losses`` receives the per-batch losses as ``LOSS_SCHEMA`` rows. Small results are
    collected with the gradients and passed as an Arrow table; larger ones are passed as a
    DataFrame that is only valid during the callback.
    """
    spark = batches_df.sparkSession
    batches_per_update = options.batches_per_update or n_batches
    update_sizes = [
        min(batches_per_update, n_batches - start)
        for start in range(0, n_batches, batches_per_update)
    ]
    count_gradient_values(learners, len(update_sizes))
    shapes = _accumulator_shapes(learners)
    acc = ArrayAccumulator(
        {
            (update_idx, *key): shapes[key]
            for update_idx in range(len(update_sizes))
            for key in shapes
        }
    )
    n_tasks = task_count(spark, n_batches, 1, BATCHES_PER_TASK)
    tasks_per_update = min(n_tasks, batches_per_update)
    trajectories_bc = spark.sparkContext.broadcast(
        [
            estimate_trajectory(learner, len(update_sizes), options)
            for learner in learners
        ]
    )
    task = _GradientTask(trajectories_bc, learners, update_sizes, options)
    results_df = map_in_arrow(
        batches_df.coalesce(n_tasks), task.run, f"{CHUNK_SCHEMA}, {LOSS_SCHEMA}"
    )
    try:
        if (
            acc.can_fetch(tasks_per_update)
            and n_batches * len(learners) <= MAX_COLLECTED_LOSSES
        ):
            _reduce_on_driver(results_df, acc, log_losses)
        else:
            _reduce_on_cluster(results_df, acc, tasks_per_update, log_losses)
    finally:
        trajectories_bc.destroy()
    return [
        [
            _build_pass_totals(acc, (update_idx, learner_idx), learner.model, size)
            for learner_idx, learner in enumerate(learners)
        ]
        for update_idx, size in enumerate(update_sizes)
    ]


def apply_update(learner: Learner, totals: PassTotals, epoch: int = 0) -> Learner:
    """Return the learner with updated running statistics and one Adam step at the epoch's rate."""
    model = learner.model.with_tensors(totals.running(learner.model.weights))
    model, adam = learner.adam.step(model, totals.gradients, learner.schedule.at(epoch))
    return replace(learner, model=model, adam=adam)


def count_gradient_values(learners: Sequence[Learner], n_updates: int) -> int:
    """Return the number of gradient values in a round; raise ``ValueError`` if over the limits."""
    n_values = sum(learner.model.size for learner in learners)
    if n_values > MAX_MODEL_VALUES or n_updates * n_values > MAX_ROUND_VALUES:
        raise ValueError(
            "too many values for one round; train fewer models or updates at once"
        )
    return n_updates * n_values


def estimate_trajectory(
    learner: Learner, n_updates: int, options: PassOptions
) -> WeightTrajectory:
    """Return a learner's weights and the predicted weight deltas per update in the round."""
    deltas = (
        learner.adam.last_move(learner.schedule.at(options.epoch))
        if n_updates > 1
        else {}
    )
    deltas = {name: delta.astype(options.precision) for name, delta in deltas.items()}
    weights = learner.model.weights_as(options.precision)
    return WeightTrajectory(weights, deltas, learner.dropout, learner.draws)


def run_batch_passes(
    batch_id: int,
    samples: pa.StructArray,
    trajectories: Sequence[WeightTrajectory],
    update_idx: int,
    options: PassOptions,
) -> Iterator[network.BatchResult]:
    """Yield each learner's result for a batch, using the weights predicted for ``update_idx``."""
    labels = samples.field("label").to_numpy()
    images = arrow.unpack(samples.field("pixels"))
    inputs = {None: images}
    for weights, deltas, dropout, augmentation_field in trajectories:
        if augmentation_field not in inputs:
            inputs[augmentation_field] = color.augment(
                images, *arrow.to_augmentation_params(samples.field(augmentation_field))
            )
        dropout_rng = np.random.default_rng([options.seed, options.epoch, batch_id])
        predicted_weights = weights | {
            name: weights[name] + update_idx * delta for name, delta in deltas.items()
        }
        yield network.train_pass(
            predicted_weights,
            inputs[augmentation_field],
            labels,
            dropout,
            dropout_rng,
            options.backward,
        )


def _accumulator_shapes(learners):
    shapes = {}
    for learner_idx, learner in enumerate(learners):
        shapes[learner_idx, "n"] = shapes[learner_idx, "loss"] = ()
        for name, tensor in learner.model.weights.items():
            for kind in ("gradient",) if is_trainable(name) else ("recent", "average"):
                shapes[learner_idx, kind, name] = tensor.shape
    return shapes


class _GradientTask:
    """Process one partition's batches and emit per-update partial sums and per-batch losses."""

    def __init__(self, trajectories_bc, learners, update_sizes, options):
        self.courses = trajectories_bc
        self.sizes = update_sizes
        self.options = options
        self.shapes = _accumulator_shapes(learners)
        self.settings = [
            (learner.model.name, learner.schedule.at(options.epoch))
            for learner in learners
        ]

    def run(self, arrow_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow.raise_malloc_thresholds()
        acc_by_update = defaultdict(lambda: ArrayAccumulator(self.shapes))
        losses = []
        for record_batch in arrow_batches:
            batch_positions = zip(
                record_batch["batch_id"].to_pylist(), record_batch["turn"].to_pylist()
            )
            for (batch_id, position_in_round), samples in zip(
                batch_positions, record_batch["members"]
            ):
                losses.extend(
                    self.run_batch(
                        batch_id, position_in_round, samples.values, acc_by_update
                    )
                )
        if losses:
            chunks = [
                acc.to_pieces(update_idx * len(acc.vector))
                for update_idx, acc in acc_by_update.items()
            ]
            tables = [pa.Table.from_batches(chunks), pa.Table.from_pylist(losses)]
            yield from pa.concat_tables(tables, promote_options="default").to_batches()

    def run_batch(self, batch_id, position_in_round, samples, acc_by_update):
        n, (update_idx, position_in_update) = len(samples), divmod(
            position_in_round, self.sizes[0]
        )
        # The running statistics' moving average unrolls to a weighted sum; this is the batch's weight.
        share = NORM_MOMENTUM * (1 - NORM_MOMENTUM) ** (
            self.sizes[update_idx] - 1 - position_in_update
        )
        results = run_batch_passes(
            batch_id, samples, self.courses.value, update_idx, self.options
        )
        for learner_idx, ((run_id, learning_rate), result) in enumerate(
            zip(self.settings, results)
        ):
            _accumulate_batch(acc_by_update[update_idx], learner_idx, result, n, share)
            yield dict(
                zip(LOSS_COLUMNS, (run_id, batch_id, n, learning_rate, result.loss / n))
            )


def _accumulate_batch(acc, learner_idx, result, n, share):
    acc.add((learner_idx, "n"), n)
    acc.add((learner_idx, "loss"), result.loss)
    for name, gradient in result.gradients.items():
        acc.add((learner_idx, "gradient", name), gradient)
    for name, statistic in result.statistics.items():
        acc.add((learner_idx, "recent", name), share * statistic)
        acc.add((learner_idx, "average", name), n * statistic)


def _reduce_on_driver(results_df, acc, log_losses):
    results_table = results_df.toArrow()
    acc.add_fetched(results_table)
    if log_losses:
        log_losses(
            results_table.select(LOSS_COLUMNS).filter(results_table["piece"].is_null())
        )


def _reduce_on_cluster(results_df, acc, n_tasks, log_losses):
    is_chunk = F.col("piece").isNotNull()
    try:
        if log_losses:
            log_losses(results_df.persist().filter(~is_chunk).select(*LOSS_COLUMNS))
        acc.add_distributed(results_df.filter(is_chunk).drop(*LOSS_COLUMNS), n_tasks)
    finally:
        results_df.unpersist()


def _build_pass_totals(acc, key, model, n_batches):
    n = int(acc[*key, "n"])
    trainable_names = [name for name in model.weights if is_trainable(name)]
    statistic_names = [name for name in model.weights if not is_trainable(name)]
    return PassTotals(
        n,
        n_batches,
        float(acc[*key, "loss"]) / n,
        {name: acc[*key, "gradient", name] / n for name in trainable_names},
        {name: acc[*key, "recent", name] for name in statistic_names},
        {name: acc[*key, "average", name] / n for name in statistic_names},
    )
