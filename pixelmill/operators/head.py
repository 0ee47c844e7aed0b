"""Loss and derivatives of the classification head, over rows of ``split, label, features``."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelmill.functions import scores, tensors
from pixelmill.kernels import network
from pixelmill.model import Model
from pixelmill.operators.sums import CHUNK_SCHEMA, ArrayAccumulator
from pixelmill.schemas import SPLITS, TRAIN
from pixelmill.tasks import map_in_arrow


class HeadPassResult(NamedTuple):
    """Mean training loss and derivatives, and the accuracy of each non-empty split.

    The loss and derivatives are None if there are no training rows.
    ``gradient`` has one row per class: the weight gradients followed by the bias gradient.
    ``curvature`` is the Hessian with respect to the same parameters, in flattened order.
    """

    loss: float | None
    gradient: np.ndarray | None
    curvature: np.ndarray | None
    accuracy: dict[str, float]


def head_gradients(features: DataFrame, model: Model) -> DataFrame:
    """Compute the mean loss over all rows and its gradient for each head parameter."""
    weight, bias = model.layer("head")
    n_features = weight.shape[1]
    logits = F.col("logits")
    label = F.col("label")
    scored = features.withColumn(
        "logits", tensors.linear(F.col("features"), weight, bias)
    )
    by_class = scored.withColumn("loss", scores.cross_entropy(logits, label)).select(
        "features",
        "label",
        "loss",
        F.posexplode(scores.probabilities(logits)).alias("unit", "p"),
    )
    error = F.col("p") - (F.col("unit") == label).cast("double")

    def gradient_struct(param_name, pos, value):
        fields = {"param_name": F.lit(param_name), "pos": pos, "gradient": F.avg(value)}
        return F.struct(*(column.alias(name) for name, column in fields.items()))

    weight_grads = (
        gradient_struct(
            "head.weight", F.col("unit") * n_features + i, error * F.col("features")[i]
        )
        for i in range(n_features)
    )
    aggregated = by_class.groupBy("unit").agg(
        F.array(
            *weight_grads, gradient_struct("head.bias", F.col("unit"), error)
        ).alias("derivatives"),
        F.count("*").alias("n"),
        F.avg("loss").alias("loss"),
    )
    return aggregated.select(F.inline("derivatives"), "n", "loss")


def head_to_matrix(model: Model) -> np.ndarray:
    """Return the head's weight matrix with the bias appended as the last column."""
    return np.column_stack(model.layer("head"))


def matrix_to_head_tensors(matrix: np.ndarray) -> network.Weights:
    """Split a matrix into the head's weight and bias; the inverse of ``head_to_matrix``."""
    return {"head.weight": matrix[:, :-1], "head.bias": matrix[:, -1]}


def run_head_pass(
    features: DataFrame, n_tasks: int, matrix: np.ndarray, curvature: bool = False
) -> HeadPassResult:
    """Compute the head's loss, derivatives and accuracy in a single scan.

    Intended for iterative fitting, where updating the weights must not trigger recompilation.
    """
    shapes = {"loss": (), "gradient": matrix.shape}
    shapes |= {(counter, split): () for counter in ("n", "correct") for split in SPLITS}
    if curvature:
        shapes["curvature"] = (matrix.size, matrix.size)

    def aggregate_partition(
        arrow_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sums = ArrayAccumulator(shapes)
        for batch in arrow_batches:
            for split in SPLITS:
                split_batch = batch.filter(pc.equal(batch["split"], split))
                if len(split_batch):
                    _accumulate_rows(
                        partial_sums, split_batch, split, matrix, curvature
                    )
        yield partial_sums.to_pieces()

    sums = ArrayAccumulator(shapes)
    sums.add_distributed(
        map_in_arrow(features.coalesce(n_tasks), aggregate_partition, CHUNK_SCHEMA),
        n_tasks,
    )
    n = {split: int(sums["n", split]) for split in SPLITS}
    accuracy = {
        split: float(sums["correct", split]) / n[split] for split in SPLITS if n[split]
    }
    if not n[TRAIN]:
        return HeadPassResult(None, None, None, accuracy)
    hessian = sums["curvature"] / n[TRAIN] if curvature else None
    return HeadPassResult(
        float(sums["loss"]) / n[TRAIN], sums["gradient"] / n[TRAIN], hessian, accuracy
    )


def _accumulate_rows(sums, batch, split, matrix, curvature):
    features = batch["features"].flatten().to_numpy()
    labels = batch["label"].to_numpy()
    inputs = np.column_stack([features.reshape(len(batch), -1), np.ones(len(batch))])
    logits = inputs @ matrix.T
    sums.add(("n", split), len(batch))
    sums.add(("correct", split), (logits.argmax(axis=1) == labels).sum())
    if split != TRAIN:
        return
    loss, errors = network.cross_entropy(logits, labels)
    sums.add("loss", loss)
    sums.add("gradient", errors.T @ inputs)
    if curvature:
        n_classes, n_inputs = matrix.shape
        probabilities = errors + np.eye(n_classes)[labels]
        weighted = (probabilities[:, :, None] * inputs[:, None, :]).reshape(
            len(batch), -1
        )
        block_mask = np.kron(np.eye(n_classes), np.ones((n_inputs, n_inputs)))
        block_diagonal = block_mask * np.tile(weighted.T @ inputs, n_classes)
        sums.add("curvature", block_diagonal - weighted.T @ weighted)
