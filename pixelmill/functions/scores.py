"""Expressions over a row's class scores (logits) and its label.

A *metric* is any function of logits and label that returns one number per row. All expressions
support any number of classes. Passing ``n_classes`` unrolls their sums, which keeps them inside
whole-stage code generation; this is worthwhile for logged scores, where no model is run.
"""

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from pixelmill.functions.numeric import all_finite, let
from pixelmill.schemas import N_CLASSES, SPLITS

Metric = Callable[[Column, Column], Column]


def is_valid_label(label: Column, n_classes: int = N_CLASSES) -> Column:
    """Check that the label is a valid class index."""
    return label.between(0, n_classes - 1)


def is_valid_split(split: Column) -> Column:
    """Check that the split is exactly ``train`` or ``test``."""
    return split.isin(*SPLITS)


def has_valid_logits(logits: Column) -> Column:
    """Check that there is one finite logit per class."""
    return (F.size(logits) == N_CLASSES) & all_finite(logits)


def prediction(logits: Column) -> Column:
    """Return the argmax of the logits, breaking ties by lowest class index."""
    return (F.array_position(logits, F.array_max(logits)) - 1).cast("int")


def probabilities(logits: Column, n_classes: int | None = None) -> Column:
    """Return the softmax of the logits."""

    def normalize(total):
        return _map_classes(
            logits, n_classes, lambda score, _: _shifted_exp(score, logits) / total
        )

    total = _sum_shifted_exp(logits, n_classes)
    return normalize(total) if n_classes else let(total, normalize)


def top_probability(logits: Column) -> Column:
    """Return the softmax probability of the predicted class."""
    return 1 / _sum_shifted_exp(logits, None)


def label_probability(
    logits: Column, label: Column, n_classes: int | None = None
) -> Column:
    """Return the softmax probability of the label."""
    return _shifted_exp(F.get(logits, label), logits) / _sum_shifted_exp(
        logits, n_classes
    )


def cross_entropy(
    logits: Column, label: Column, n_classes: int | None = None
) -> Column:
    """Compute the cross-entropy loss, ``logsumexp(logits) - logits[label]``, without overflow."""
    return (
        F.array_max(logits)
        - F.get(logits, label)
        + F.log(_sum_shifted_exp(logits, n_classes))
    )


def brier(logits: Column, label: Column) -> Column:
    """Compute the Brier score: the squared distance of the probabilities from the one-hot label."""

    def squared_error(probability, index):
        return (probability - (label == index).cast("int")) ** 2

    return _sum_over_classes(probabilities(logits), None, squared_error)


def accuracy(logits: Column, label: Column) -> Column:
    """Return 1 if all logits are finite and the prediction matches the label, otherwise 0."""
    return (all_finite(logits) & (prediction(logits) == label)).cast("double")


def top_k(k: int, n_classes: int | None = None) -> Metric:
    """Build a top-``k`` accuracy metric, breaking ties by lowest class index."""

    def metric(logits, label):
        label_score = F.get(logits, label)

        def outranks_label(score, index):
            return (
                F.when(label > index, score >= label_score)
                .otherwise(score > label_score)
                .cast("double")
            )

        return (_sum_over_classes(logits, n_classes, outranks_label) < k).cast("double")

    return metric


def _shifted_exp(score, logits):
    return F.exp(score - F.array_max(logits))


def _sum_shifted_exp(logits, n_classes):
    return _sum_over_classes(
        logits, n_classes, lambda score, _: _shifted_exp(score, logits)
    )


def _map_classes(values, n_classes, term_fn):
    if n_classes:
        return F.array(*(term_fn(F.get(values, i), i) for i in range(n_classes)))
    return F.transform(values, term_fn)


def _sum_over_classes(values, n_classes, term_fn):
    if n_classes:
        return reduce(
            operator.add, (term_fn(F.get(values, i), i) for i in range(n_classes))
        )
    return F.aggregate(F.transform(values, term_fn), F.lit(0.0), lambda acc, x: acc + x)
