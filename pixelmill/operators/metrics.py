"""Predictions and metrics from logged scores, one row per run, epoch and image.

Logs contain duplicate rows. Each operator reduces the logits to the scalars it needs before
deduplicating, so the score vectors are not shuffled.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixelmill.functions import scores
from pixelmill.operators.dataset import with_class_names
from pixelmill.operators.relational import join_lookup, with_group_extrema
from pixelmill.schemas import N_CLASSES, TEST

SCORE_KEY = ["run_id", "epoch", "image_id"]
EVALUATION_KEY = ["run_id", "epoch", "split"]

STANDARD_METRICS = {
    "accuracy": scores.accuracy,
    "top3": scores.top_k(3, N_CLASSES),
    "label_probability": partial(scores.label_probability, n_classes=N_CLASSES),
}
LOSS = partial(scores.cross_entropy, n_classes=N_CLASSES)
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_ACCURACY = 1000  # rank error is at most 0.1% of the row count


def is_evaluable() -> Column:
    """Return a predicate matching rows whose logits, label and split are all valid."""
    has_valid_metadata = scores.is_valid_label(F.col("label")) & scores.is_valid_split(
        F.col("split")
    )
    return has_valid_metadata & scores.has_valid_logits(F.col("logits"))


def evaluate_logits(score_log: DataFrame, **values: scores.Metric) -> DataFrame:
    """Apply each named function to the logits and label of every evaluable row.

    Returns deduplicated rows with the key, split, label and one column per function.
    """
    columns = [
        metric(F.col("logits"), F.col("label")).alias(name)
        for name, metric in values.items()
    ]
    return (
        score_log.filter(is_evaluable())
        .select(*SCORE_KEY, "split", "label", *columns)
        .distinct()
    )


def evaluate_predictions(score_log: DataFrame) -> DataFrame:
    """Return deduplicated evaluable rows with ``prediction`` and ``correct`` columns."""
    predictions = evaluate_logits(
        score_log, prediction=lambda logits, _: scores.prediction(logits)
    )
    return predictions.withColumn("correct", F.col("prediction") == F.col("label"))


def accuracy_aggregates() -> list[Column]:
    """Return the ``n``, ``n_correct`` and ``accuracy`` aggregates of a ``correct`` column."""
    n, n_correct = F.count("*"), F.count_if("correct")
    return [
        n.alias("n"),
        n_correct.alias("n_correct"),
        (n_correct / n).alias("accuracy"),
    ]


def predict_class(score_log: DataFrame) -> DataFrame:
    """Return each row's ``prediction``, or null if its logits are invalid."""
    return score_log.select(
        *SCORE_KEY, _prediction_or_null().alias("prediction")
    ).distinct()


def class_probabilities(score_log: DataFrame) -> DataFrame:
    """Compute the softmax ``probabilities`` of each row with valid logits."""
    # Scalar columns can be deduplicated by hash aggregation; an array would force a sort.
    logit_cols = [f"logit{index}" for index in range(N_CLASSES)]
    valid_scores = score_log.filter(scores.has_valid_logits(F.col("logits")))
    deduplicated = valid_scores.groupBy(*SCORE_KEY).agg(
        *(
            F.first(F.get("logits", index)).alias(name)
            for index, name in enumerate(logit_cols)
        )
    )
    vectors = deduplicated.select(*SCORE_KEY, F.array(*logit_cols).alias("logits"))
    probabilities = scores.probabilities(F.col("logits"), N_CLASSES)
    return vectors.select(*SCORE_KEY, probabilities.alias("probabilities"))


def mark_correct(score_log: DataFrame) -> DataFrame:
    """Flag whether each prediction matches its label; null if the logits or label are invalid."""
    label = F.col("label")
    correct = F.when(scores.is_valid_label(label), _prediction_or_null() == label)
    return score_log.select(*SCORE_KEY, "label", correct.alias("correct")).distinct()


def count_correct(score_log: DataFrame) -> DataFrame:
    """Count evaluated, correct and skipped rows per run and epoch."""
    correct = F.when(
        is_evaluable(), scores.prediction(F.col("logits")) == F.col("label")
    )
    deduplicated = score_log.select(*SCORE_KEY, correct.alias("correct")).distinct()
    return deduplicated.groupBy("run_id", "epoch").agg(
        F.count("correct").alias("n_judged"),
        F.count_if("correct").alias("n_correct"),
        F.count_if(F.isnull("correct")).alias("n_skipped"),
    )


def evaluate(score_log: DataFrame, metrics: Mapping[str, scores.Metric]) -> DataFrame:
    """Compute the mean of each metric per run, epoch and split, weighting images equally."""
    metrics_by_col = {
        f"metric{index}": metric for index, metric in enumerate(metrics.values())
    }
    values = dict(zip(metrics, map(F.col, metrics_by_col)))
    return metric_means(
        evaluate_logits(score_log, **metrics_by_col), EVALUATION_KEY, values
    )


def metric_means(
    df: DataFrame, group_cols: Sequence[str], values: Mapping[str, Column]
) -> DataFrame:
    """Return one row per group and ``metric``, with the group size ``n`` and mean ``value``."""
    means = (
        F.struct(
            F.lit(name).alias("metric"), F.avg(value.cast("double")).alias("value")
        )
        for name, value in values.items()
    )
    aggregated = df.groupBy(*group_cols).agg(
        F.count("*").alias("n"), F.array(*means).alias("means")
    )
    return aggregated.select(*group_cols, "n", F.inline("means")).select(
        *group_cols, "metric", "n", "value"
    )


def cross_entropy(score_log: DataFrame) -> DataFrame:
    """Compute the mean cross-entropy loss per run, epoch and split."""
    evaluations = evaluate_logits(score_log, loss=LOSS).groupBy(*EVALUATION_KEY)
    return evaluations.agg(F.count("*").alias("n"), F.avg("loss").alias("loss"))


def loss_quantiles(score_log: DataFrame) -> DataFrame:
    """Compute the maximum loss and approximate ``QUANTILES`` per run, epoch and split."""
    quantiles = F.percentile_approx("loss", list(QUANTILES.values()), QUANTILE_ACCURACY)
    evaluations = evaluate_logits(score_log, loss=LOSS).groupBy(*EVALUATION_KEY)
    return evaluations.agg(
        F.count("*").alias("n"),
        F.max("loss").alias("max_loss"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def class_accuracy(score_log: DataFrame, classes: DataFrame) -> DataFrame:
    """Compute per-class recall and precision for each run's latest test evaluation."""
    per_class = F.array(
        *(
            F.expr(
                f"struct({label} AS label, count_if(label = {label}) AS n,"
                f" count_if(prediction = {label}) AS n_predicted,"
                f" count_if(correct AND label = {label}) AS n_correct)"
            )
            for label in range(N_CLASSES)
        )
    )
    predictions = evaluate_predictions(score_log.filter(F.col("split") == TEST))
    evaluations = predictions.groupBy("run_id", "epoch").agg(per_class.alias("counts"))
    latest = evaluations.groupBy("run_id").agg(
        F.max("epoch").alias("epoch"), F.max_by("counts", "epoch").alias("counts")
    )
    counts = latest.select("run_id", "epoch", F.inline("counts"))
    return with_class_names(counts, classes).select(
        "run_id",
        "label",
        "class_name",
        "epoch",
        "n",
        "n_predicted",
        "n_correct",
        F.try_divide("n_correct", "n").alias("class_recall"),
        F.try_divide("n_correct", "n_predicted").alias("class_precision"),
    )


def prediction_changes(score_log: DataFrame) -> DataFrame:
    """Count changed, newly correct and newly incorrect predictions between evaluated epochs.

    Each image is compared with its own previous row. The comparisons are aggregated per run and
    epoch pair first, then restricted to pairs that are consecutive evaluations within the run.
    """
    image_window = Window.partitionBy("run_id", "image_id").orderBy("epoch")
    lagged = evaluate_predictions(score_log).withColumns(
        {
            f"{name}_before": F.lag(name).over(image_window)
            for name in ("epoch", "prediction", "correct")
        }
    )
    counts = {
        "n": F.count("*"),
        "n_changed": F.count_if(F.col("prediction") != F.col("prediction_before")),
        "n_gained": F.count_if(F.col("correct") & ~F.col("correct_before")),
        "n_lost": F.count_if(~F.col("correct") & F.col("correct_before")),
    }
    epoch_pairs = lagged.groupBy("run_id", "epoch", "epoch_before").agg(
        *(count.alias(name) for name, count in counts.items())
    )
    preceding_window = Window.partitionBy("run_id").orderBy("epoch")
    preceding_window = preceding_window.rangeBetween(Window.unboundedPreceding, -1)
    is_consecutive = F.col("epoch_before") == F.col("previous_epoch")
    return (
        epoch_pairs.withColumn("previous_epoch", F.max("epoch").over(preceding_window))
        .filter(F.col("previous_epoch").isNotNull())
        .groupBy("run_id", "epoch", "previous_epoch")
        .agg(
            *(
                F.sum(F.when(is_consecutive, F.col(name)).otherwise(0)).alias(name)
                for name in counts
            )
        )
    )


def accuracy_by_source(score_log: DataFrame, images: DataFrame) -> DataFrame:
    """Compute accuracy per image source across every run's latest evaluation."""
    predictions = with_group_extrema(
        evaluate_predictions(score_log),
        ["run_id"],
        F.col("image_id"),
        last_epoch=(F.max, "epoch"),
    )
    sources = images.filter(F.col("source_id").isNotNull()).select(
        "image_id", "source_id"
    )
    latest = predictions.filter("epoch = last_epoch").select(
        "run_id", "image_id", "correct"
    )
    joined = join_lookup(latest, sources, "image_id", F.col("run_id"))
    n, n_correct, accuracy = accuracy_aggregates()
    return joined.groupBy("source_id").agg(
        n,
        F.count_distinct("image_id").alias("n_images"),
        F.count_distinct("run_id").alias("n_runs"),
        n_correct,
        accuracy,
    )


def _prediction_or_null():
    return F.when(
        scores.has_valid_logits(F.col("logits")), scores.prediction(F.col("logits"))
    )
