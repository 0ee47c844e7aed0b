"""Batch normalisation of valid feature maps, using aggregations, windows and joins."""

import math
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pixelmill.functions import tensors
from pixelmill.model import NORM_MOMENTUM, NORM_INITIAL_VALUES, Model
from pixelmill.operators.feature_maps import MAP_KEY
from pixelmill.operators.ordering import id_order, number_rows
from pixelmill.operators.relational import materialize, with_salt
from pixelmill.session import create_small_dataframe

LAYER_KEY = ["run_id", "block_no", "branch"]
BATCH_KEY = [*LAYER_KEY, "batch_id"]

# Below this weight, a batch's contribution to a running statistic is lost in double precision.
NEGLIGIBLE_WEIGHT = 1e-100


def channel_stats(
    feature_maps: DataFrame, group_cols: Sequence[str] = tuple(BATCH_KEY)
) -> DataFrame:
    """Compute the count, mean, and biased and unbiased variance per group and channel.

    Statistics cover all spatial positions. Each feature map is reduced to its moments during the
    scan, so no tensor is shuffled. The moments are then deduplicated, so each map counts once.
    """
    tensor = F.col("tensor")
    channel_key = [*group_cols, "channel"]
    channel_moments = F.transform(
        tensors.channel_indices(tensor),
        lambda index: tensors.moments(tensors.plane(tensor, index)),
    )
    key_cols = list(dict.fromkeys([*group_cols, *MAP_KEY]))
    moments = feature_maps.select(
        *key_cols, F.posexplode(channel_moments).alias("channel", "of")
    )
    deduplicated = moments.select(*key_cols, "channel", "of.*").dropDuplicates(
        [*key_cols, "channel"]
    )

    # Maps of equal area have equal weight, so unweighted aggregates can merge them.
    # Each group has only a few distinct areas.
    area_stats = deduplicated.groupBy(*channel_key, "n").agg(
        F.expr(
            "struct(sum(n) AS n, avg(mean) AS mean, avg(var) + var_pop(mean) AS var) AS part"
        )
    )
    group_stats = area_stats.groupBy(*channel_key).agg(
        F.sum("part.n").alias("n"),
        F.expr("sum(part.n * part.mean) / sum(part.n) AS mean"),
        F.collect_list("part").alias("parts"),
    )
    sum_of_squares = "aggregate(parts, 0D, (total, p) -> total + p.n * (p.var + pow(p.mean - mean, 2)))"
    stats = group_stats.selectExpr(
        *channel_key, "n", "mean", f"{sum_of_squares} / n AS var_biased"
    )
    return stats.withColumn(
        "var_unbiased", F.col("var_biased") * F.try_divide("n", F.col("n") - 1)
    )


def running_stats(stats: DataFrame, momentum: float = NORM_MOMENTUM) -> DataFrame:
    """Compute the running mean and variance per layer and channel after each batch of ``stats``.

    ``r = (1 - momentum) * r + momentum * s`` unrolls to a weighted cumulative sum. A long series
    is split into segments, each of which also gets a copy of the previous one; older batches have
    negligible weight. This bounds the rows per task and keeps the weights from overflowing.
    """
    if not 0 < momentum < 1:
        raise ValueError(f"momentum must lie strictly between 0 and 1, not {momentum}")
    decay_rate = 1 - momentum
    series_key = [*LAYER_KEY, "channel"]
    segment_size = math.ceil(math.log(NEGLIGIBLE_WEIGHT, decay_rate))
    valid_stats = stats.filter(F.col("n") > 1).select(
        *series_key, "batch_id", "mean", "var_unbiased"
    )
    numbered = number_rows(
        materialize(valid_stats), series_key, id_order(F.col("batch_id"))
    )

    position = F.col("position")
    segment_start = position - position % segment_size
    max_start = F.least(segment_start + segment_size, F.col("group_size") - 1)
    starts = F.sequence(segment_start, max_start, F.lit(segment_size))
    segments = numbered.withColumn("start", F.explode(starts))
    cumulative_window = Window.partitionBy(*series_key, "start").orderBy("position")
    cumulative_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    decay = F.pow(decay_rate, position - F.col("start"))

    def moving_average(stat_col, initial):
        weighted_sum = (
            momentum * decay * F.sum(F.col(stat_col) / decay).over(cumulative_window)
        )
        return weighted_sum + initial * F.pow(decay_rate, position + 1)

    running_cols = {
        "batches_seen": position + 1,
        "running_mean": moving_average("mean", NORM_INITIAL_VALUES["mean"]),
        "running_var": moving_average("var_unbiased", NORM_INITIAL_VALUES["var"]),
    }
    without_overlap = segments.withColumns(running_cols).filter(
        position >= F.col("start")
    )
    return without_overlap.select(*series_key, "batch_id", *running_cols)


def batch_normalize(feature_maps: DataFrame, model: Model) -> DataFrame:
    """Normalise each feature map using its batch statistics and the model's scale and shift.

    Maps that match no model layer are skipped, as are batches with one value per channel.
    Batches are salted to spread aggregation and normalisation across tasks. Duplicates share a
    batch and salt, so the single tensor shuffle is reused for deduplication.
    """
    salted = with_salt(_join_layer_params(feature_maps, model), F.col("capture_id"))
    salted_key = [*BATCH_KEY, "salt"]
    partial_stats = channel_stats(salted, salted_key).repartition(*BATCH_KEY)
    channel_window = Window.partitionBy(*BATCH_KEY, "channel")
    total_count = F.sum("n").over(channel_window)

    def weighted_mean(value):
        return F.sum(F.col("n") * value).over(channel_window) / total_count

    deviation = F.col("mean") - F.col("batch_mean")
    moments = (
        partial_stats.withColumns(
            {"batch_mean": weighted_mean(F.col("mean")), "batch_n": total_count}
        )
        .withColumn(
            "batch_var", weighted_mean(F.col("var_biased") + deviation * deviation)
        )
        .filter(F.col("batch_n") > 1)
    )
    channel_moments = F.sort_array(
        F.collect_list(F.struct("channel", "batch_mean", "batch_var"))
    )
    batch_stats = moments.groupBy(*BATCH_KEY, "salt").agg(
        channel_moments["batch_mean"].alias("mean"),
        channel_moments["batch_var"].alias("var"),
    )
    repartitioned = salted.drop("mean", "var").repartition(*salted_key)
    joined = repartitioned.dropDuplicates([*salted_key, "capture_id"]).join(
        batch_stats.hint("merge"), salted_key
    )
    return _apply_normalization(joined).select(*feature_maps.columns)


def batch_normalize_eval(feature_maps: DataFrame, model: Model) -> DataFrame:
    """Normalise maps using the model's running statistics, skipping any that match no layer."""
    return _apply_normalization(_join_layer_params(feature_maps, model)).select(
        *feature_maps.columns
    )


def get_norm_layers(model: Model) -> dict[tuple[int, int], str]:
    """Return the normalisation layer names, keyed by block and branch number."""
    pattern = re.compile(r"(block(\d+)\.branch(\d+)\.norm)\.gamma")
    matches = filter(None, map(pattern.fullmatch, model.weights))
    return {(int(match[2]), int(match[3])): match[1] for match in matches}


def _join_layer_params(feature_maps, model):
    rows = (
        (
            *layer_key,
            *(model.weights[f"{layer}.{param}"] for param in NORM_INITIAL_VALUES),
        )
        for layer_key, layer in get_norm_layers(model).items()
    )
    param_schema = ", ".join(f"{param} ARRAY<DOUBLE>" for param in NORM_INITIAL_VALUES)
    layers = create_small_dataframe(
        feature_maps.sparkSession, rows, f"block_no INT, branch INT, {param_schema}"
    )
    joined = feature_maps.join(
        F.broadcast(layers), ["block_no", "branch"]
    )  # model size is already validated
    return joined.filter(F.col("tensor.channels") == F.size("gamma"))


def _apply_normalization(feature_maps):
    params = {param: F.col(param) for param in NORM_INITIAL_VALUES}
    return feature_maps.withColumn(
        "tensor", tensors.normalize(F.col("tensor"), **params)
    )
