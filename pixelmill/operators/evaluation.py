"""Evaluation reports for stored models on an image table.

Each report scans the pixel data once, regardless of how many models or variants it scores.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import partial
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixelmill.functions import inference, pictures, scores
from pixelmill.functions.draws import is_drawn
from pixelmill.model import Model
from pixelmill.operators.augment import FLIP_AND_JITTER
from pixelmill.operators.dataset import examples, with_class_names
from pixelmill.operators.features import score, repartition_for_inference
from pixelmill.operators.metrics import accuracy_aggregates, metric_means
from pixelmill.schemas import N_CLASSES, TEST, TRAIN
from pixelmill.session import create_small_dataframe

# Horizontal flip, plus the lower and upper bound of each default colour jitter range.
EXTREME_AUGMENTATIONS = {
    "mirror": pictures.mirror,
    "brightness_low": partial(pictures.brightness, factor=Fraction(4, 5)),
    "brightness_high": partial(pictures.brightness, factor=Fraction(6, 5)),
    "contrast_low": partial(pictures.contrast, factor=Fraction(4, 5)),
    "contrast_high": partial(pictures.contrast, factor=Fraction(6, 5)),
    "saturation_low": partial(pictures.saturation, factor=Fraction(4, 5)),
    "saturation_high": partial(pictures.saturation, factor=Fraction(6, 5)),
    "hue_low": partial(pictures.hue, shift=Fraction(-1, 10)),
    "hue_high": partial(pictures.hue, shift=Fraction(1, 10)),
}

MODEL_METRICS = {
    "accuracy": scores.accuracy,
    "top3": scores.top_k(3),
    "cross_entropy": scores.cross_entropy,
    "brier": scores.brier,
}

# Five worst-case (p = 0.5) standard errors of a proportion, multiplied by sqrt(sample size).
MARGIN_FACTOR = 2.5


def compute_metric_sums(
    packed: DataFrame,
    models: Sequence[Model],
    metrics: Mapping[str, scores.Metric],
    augmentation_params: Sequence[Column | None] = (),
    precision: str = "float64",
) -> Counter:
    """Score packed examples with several models in one scan, each with its own augmentation.

    Returns each metric's sum, keyed by (model index, split, metric name).
    """
    if not models:
        return Counter()
    outputs = (
        inference.logits(F.col("pixels"), model, params, precision)
        for model, params in zip_longest(models, augmentation_params)
    )
    df = repartition_for_inference(models, packed)
    scored = df.select(
        "split", "label", F.posexplode(F.array(*outputs)).alias("at", "logits")
    )
    logits, label = F.col("logits"), F.col("label")
    sums = (
        F.sum(metric(logits, label)).alias(name) for name, metric in metrics.items()
    )
    totals = (
        scored.groupBy("at", "split").agg(*sums).collect()
    )  # one row per model and split
    return Counter(
        {(row.at, row["split"], name): row[name] for row in totals for name in metrics}
    )


def model_metrics(
    images: DataFrame,
    model: Model,
    metrics: Mapping[str, scores.Metric] = MODEL_METRICS,
) -> DataFrame:
    """Compute each metric from the model's logits and the labels, averaged per split."""
    scored = score(
        repartition_for_inference([model], _select_model_examples(images, model)), model
    )
    values = {
        name: metric(F.col("logits"), F.col("label"))
        for name, metric in metrics.items()
    }
    return metric_means(scored, ["split"], values)


def evaluate_model(images: DataFrame, model: Model, seed: int) -> DataFrame:
    """Compute accuracy per split, plus training accuracy under the augmentation of epoch 0."""
    image = F.col("image")
    label = F.col("label")
    is_train = F.col("split") == TRAIN
    params = F.when(is_train, FLIP_AND_JITTER.draws(seed, 0))
    outcomes = _select_model_examples(images, model).select(
        "split",
        (inference.prediction(image, model) == label).alias("correct"),
        F.when(is_train, inference.prediction(image, model, params) == label).alias(
            "still_correct"
        ),
    )
    return outcomes.groupBy("split").agg(
        *accuracy_aggregates(),
        F.avg(F.col("still_correct").cast("int")).alias("augmented_accuracy"),
    )


def sampled_accuracy(
    images: DataFrame, model: Model, share: float, seed: int
) -> DataFrame:
    """Estimate accuracy and margin of error per split, using ``share`` as the sampling fraction."""
    is_sampled = is_drawn(share, seed, "sample")
    masked = _select_model_examples(images, model).select(
        "image_id", "split", "label", F.when(is_sampled, F.col("image")).alias("image")
    )
    is_correct = inference.prediction(F.col("image"), model) == F.col("label")
    totals = (
        repartition_for_inference([model], masked)
        .withColumn("correct", is_correct.cast("int"))
        .groupBy("split")
        .agg(
            F.count("*").alias("n"),
            F.count("correct").alias("n_sampled"),
            F.avg("correct").alias("accuracy"),
        )
    )
    return totals.withColumn(
        "margin", F.try_divide(F.lit(MARGIN_FACTOR), F.sqrt("n_sampled"))
    )


def confusion_matrix(images: DataFrame, model: Model, classes: DataFrame) -> DataFrame:
    """Count test examples per label and prediction, including zero-count cells."""
    prediction = inference.prediction(F.col("image"), model).alias("prediction")
    predicted = _select_model_examples(images, model, TEST).select(
        "label", prediction, F.lit(1).alias("n")
    )
    n_classes = model.n_classes
    empty_cells = images.sparkSession.range(
        0, n_classes**2, numPartitions=1
    ).selectExpr(
        f"int(id div {n_classes}) AS label",
        f"int(id % {n_classes}) AS prediction",
        "0 AS n",
    )
    cells = predicted.unionByName(empty_cells).groupBy("label", "prediction")
    fraction = F.try_divide("n", F.sum("n").over(Window.partitionBy("label")))
    matrix = cells.agg(F.sum("n").alias("n")).withColumn("label_share", fraction)
    for column in ("label", "prediction"):
        matrix = with_class_names(matrix, classes, label=column, name=f"{column}_name")
    return matrix.select(
        "label", "prediction", "label_name", "prediction_name", "n", "label_share"
    )


def worst_predictions(
    images: DataFrame, model: Model, per_class: int = 10
) -> DataFrame:
    """Return the highest-loss test examples per class; each task first computes a local top-k."""
    losses = score(_select_model_examples(images, model, TEST), model).select(
        "label",
        "image_id",
        scores.prediction(F.col("logits")).alias("prediction"),
        scores.cross_entropy(F.col("logits"), F.col("label")).alias("loss"),
    )
    # Round to six decimals so identical images stay in id order despite floating-point noise.
    loss_window = Window.partitionBy("label").orderBy(
        F.round("loss", 6).desc(), "image_id"
    )
    ranked = losses.withColumn("place", F.row_number().over(loss_window))
    top_losses = ranked.filter(F.col("place") <= per_class)
    return top_losses.select("label", "place", "image_id", "prediction", "loss")


def compare_models(images: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Return each model's parameter count, test accuracy and test loss, ranked by accuracy."""
    outputs = (
        F.struct(
            F.lit(model.name).alias("model_name"),
            inference.logits(F.col("image"), model).alias("logits"),
        )
        for model in models
    )
    n_shared_classes = min((model.n_classes for model in models), default=N_CLASSES)
    test_df = repartition_for_inference(
        models, examples(images, TEST, n_shared_classes)
    )
    scored = test_df.select("label", F.inline(F.array(*outputs)))
    logits, label = F.col("logits"), F.col("label")
    totals = (
        scored.withColumn("correct", scores.prediction(logits) == label)
        .groupBy("model_name")
        .agg(
            *accuracy_aggregates(),
            F.avg(scores.cross_entropy(logits, label)).alias("loss"),
        )
    )
    sizes = [(model.name, model.n_params) for model in models]
    comparison = _fill_missing_counts(
        totals, sizes, "model_name STRING, n_params BIGINT", ["n", "n_correct"]
    )
    accuracy_window = Window.orderBy(
        F.desc("n_correct")
    )  # unpartitioned: only one row per model
    return comparison.withColumn("place", F.rank().over(accuracy_window))


def accuracy_under_augmentation(
    images: DataFrame, model: Model, variants: Mapping[str, pictures.Transform]
) -> DataFrame:
    """Compute test accuracy for the baseline (``none``) and each variant.

    ``n_changed`` counts the predictions that differ from the baseline.
    """
    image = F.col("image")
    views = {"none": image} | {
        name: transform(image) for name, transform in variants.items()
    }
    predictions = F.array(
        *(inference.prediction(view, model) for view in views.values())
    )
    scored = _select_model_examples(images, model, TEST).select(
        "label", predictions.alias("predictions")
    )
    prediction_map = F.map_from_arrays(F.lit(list(views)), "predictions")
    by_variant = scored.select(
        "*", F.explode(prediction_map).alias("variant", "prediction")
    )
    n, n_correct, accuracy = accuracy_aggregates()
    n_changed = F.count_if(F.col("prediction") != F.col("predictions")[0]).alias(
        "n_changed"
    )
    outcomes = by_variant.withColumn("correct", F.col("prediction") == F.col("label"))
    totals = outcomes.groupBy("variant").agg(n, n_correct, n_changed, accuracy)
    names = [(name,) for name in views]
    return _fill_missing_counts(
        totals, names, "variant STRING", ["n", "n_correct", "n_changed"]
    )


def gate_profile(images: DataFrame, model: Model) -> DataFrame:
    """Compute the mean, min and max gate per class, block and branch over all examples."""
    gate_keys = [
        [block, branch]
        for block, count in enumerate(model.branches, 1)
        for branch in range(count)
    ]
    gates = _select_model_examples(images, model).select(
        "label",
        F.posexplode(inference.gates(F.col("image"), model)).alias("at", "gate"),
    )
    gate_key = F.lit(gate_keys)[F.col("at")]
    return gates.groupBy(
        "label", gate_key[0].alias("block_no"), gate_key[1].alias("branch")
    ).agg(
        F.count("*").alias("n"),
        F.avg("gate").alias("mean_gate"),
        F.min("gate").alias("min_gate"),
        F.max("gate").alias("max_gate"),
    )


def _select_model_examples(images, model, split=None):
    return examples(images, split, model.n_classes)


def _fill_missing_counts(totals, groups, schema, count_cols):
    """Return one row per group, filling counts with 0 for groups that have no examples."""
    groups_df = create_small_dataframe(totals.sparkSession, groups, schema)
    return groups_df.join(totals, groups_df.columns[0], "left").fillna(0, count_cols)
