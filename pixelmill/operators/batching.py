"""Ordering examples and grouping them into mini-batches.

Positions are computed from ids alone; pixel data is joined only when the output needs it.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixelmill.functions import pictures
from pixelmill.functions.draws import shuffle_key
from pixelmill.functions.scores import is_valid_label, is_valid_split
from pixelmill.operators.augment import FLIP_AND_JITTER, AugmentationConfig, augment
from pixelmill.operators.dataset import examples, valid_images
from pixelmill.operators.ordering import (
    RowOrder,
    search_sorted,
    conditional_order,
    id_order,
    number_rows,
    random_order,
)
from pixelmill.operators.relational import materialize
from pixelmill.schemas import TEST, TRAIN
from pixelmill.session import parallelism

BATCH_SIZE = 50
MAX_BROADCAST_PLACES = 1_000_000
ROWS_PER_RANGE = 50_000
MAX_RANGES = 100_000


def source_order() -> RowOrder:
    """Return the ordering by ascending ``image_id``."""
    return id_order(F.col("image_id"))


def shuffled_order(seed: int, epoch: int | str, n_rows: int) -> RowOrder:
    """Return a random ordering that depends only on the seed, ids and epoch (value or column)."""
    return random_order(shuffle_key(seed, epoch), n_rows)


def assign_batch_positions(
    ids: DataFrame, batch_size: int, order: RowOrder
) -> DataFrame:
    """Like ``assign_batches``, but without materializing; ``ids`` should be cheap to rescan."""
    if batch_size < 1:
        raise ValueError("a batch needs room for at least one image")
    slot_expr = f"position % {batch_size:d}"
    return number_rows(ids, ["split"], order, ["image_id"]).select(
        *ids.columns,
        "position",
        F.expr(f"position div {batch_size} AS batch_id"),
        F.expr(f"int({slot_expr}) AS slot"),
        F.expr(
            f"int(least({batch_size}, group_size - position + {slot_expr})) AS batch_size"
        ),
    )


def gather_batches(
    rows: DataFrame,
    ids: DataFrame,
    n_rows: int,
    batch_size: int,
    order: RowOrder,
    fields: Sequence[Column | str],
) -> DataFrame:
    """Group one split into a row per batch: ``batch_id`` and ordered ``members`` with ``fields``.

    ``ids`` holds the materialized ``split`` and ``image_id`` of the ``n_rows`` rows. It alone is
    used to compute boundaries for at most ``MAX_RANGES`` key ranges of whole batches. The wide rows
    are then range-partitioned in a single shuffle, and sorted and batched within each range.
    """
    n_partitions = min(
        max(parallelism(rows.sparkSession), n_rows // ROWS_PER_RANGE), MAX_RANGES
    )
    batches_per_range = max(1, math.ceil(n_rows / batch_size / n_partitions))
    sort_key = (order.key, F.col("image_id"))
    is_boundary = f"position > 0 AND position % {batches_per_range * batch_size} = 0"
    # Filtering on position turns the row-numbering join into an inner join. Without the merge hint,
    # Spark would collect and broadcast the rank of every image.
    positions = assign_batch_positions(ids.hint("merge"), batch_size, order)
    boundaries = sorted(positions.filter(is_boundary).select(*sort_key).collect())

    bucketed = rows.withColumn("stretch", search_sorted(boundaries, *sort_key))
    rank = F.row_number().over(Window.partitionBy("stretch").orderBy(*sort_key)) - 1
    ranked = bucketed.repartitionById(n_partitions, "stretch").withColumn("rank", rank)
    batch_id = F.expr(
        f"stretch * {batches_per_range}L + rank div {batch_size} AS batch_id"
    )
    members = F.sort_array(F.collect_list("member")).alias("members")
    batches = ranked.withColumn("member", F.struct("rank", *fields)).groupBy(
        "stretch", batch_id
    )
    return batches.agg(members).drop("stretch")


def assign_batches(
    rows: DataFrame, batch_size: int = BATCH_SIZE, order: RowOrder | None = None
) -> DataFrame:
    """Add ``position``, ``batch_id``, ``slot`` and ``batch_size`` within each split.

    The order defaults to the source order. A partial last batch is kept. All columns of ``rows``
    are materialized and shuffled, so drop pixel data first.
    """
    return assign_batch_positions(
        materialize(rows), batch_size, order or source_order()
    )


def shuffle_epoch(images: DataFrame, seed: int, epochs: Sequence[int]) -> DataFrame:
    """Return each training example's shuffled ``position`` in each of the given epochs."""
    ids = materialize(examples(images, TRAIN).select("image_id", "label"))
    ids_by_epoch = ids.select(F.explode(F.lit(list(epochs))).alias("epoch"), "*")
    order = shuffled_order(seed, "epoch", ids.count())
    return number_rows(ids_by_epoch, ["epoch"], order, ["image_id"]).drop("group_size")


def batch_shapes(images: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Batch all valid images of each split, and count images and labels per batch and shape.

    A batch is ``stackable`` when all its images have the same shape and a valid label.
    """
    dims = ["channels", "height", "width"]
    metadata = valid_images(images.filter(is_valid_split(F.col("split")))).select(
        "split", "image_id", "label", *(f"image.{dim}" for dim in dims)
    )
    batched = assign_batches(metadata, batch_size).repartition("split", "batch_id")
    shapes = batched.groupBy("split", "batch_id", *dims).agg(
        F.count("*").alias("n_images"),
        F.count_if(is_valid_label(F.col("label"))).alias("n_labels"),
    )
    has_one_shape = F.count("*").over(Window.partitionBy("split", "batch_id")) == 1
    return shapes.withColumn(
        "stackable", has_one_shape & (F.col("n_labels") == F.col("n_images"))
    )


def load_splits(
    images: DataFrame,
    seed: int,
    epoch: int,
    batch_size: int = BATCH_SIZE,
    augmentation: AugmentationConfig = FLIP_AND_JITTER,
) -> DataFrame:
    """Build one epoch's model input, shuffling and augmenting only the training examples.

    Returns one row per train or test example with its ``position``, ``batch_id``, augmentation
    parameters and ``tensor`` scaled to 0..1.
    """
    example_df = examples(images).select("image_id", "split", "label", "image")
    ids = materialize(example_df.select("split", "image_id"))
    is_train = F.col("split") == TRAIN
    n_rows = ids.count()
    order = conditional_order(
        is_train, shuffled_order(seed, epoch, n_rows), source_order()
    )
    positions = assign_batch_positions(ids, batch_size, order).select(
        "image_id", "position", "batch_id"
    )
    # Broadcast the positions when they are small enough, to avoid shuffling pixel data.
    join_strategy = "broadcast" if n_rows <= MAX_BROADCAST_PLACES else "merge"
    batched = example_df.join(positions.hint(join_strategy), "image_id")
    return augment(
        batched, F.when(is_train, augmentation.draws(seed, epoch)), as_tensor=True
    )


def first_batch(
    images: DataFrame,
    seed: int,
    epoch: int,
    batch_size: int = BATCH_SIZE,
    augmentation: AugmentationConfig = FLIP_AND_JITTER,
) -> DataFrame:
    """Return training batch 0 of ``load_splits``, using a top-k instead of a full sort."""
    keyed = examples(images, TRAIN).select(
        shuffle_key(seed, epoch).alias("key"), "image_id", "label", "image"
    )
    # Each task emits one batch of candidates, so the task count must not grow with the table.
    coalesced = keyed.coalesce(parallelism(images.sparkSession))
    top_k = coalesced.orderBy("key", "image_id").limit(batch_size)
    batch = top_k.agg(
        F.sort_array(F.collect_list(F.struct(*keyed.columns))).alias("rows")
    )
    rows = batch.select(F.posexplode("rows").alias("position", "row")).select(
        F.col("position").cast("bigint"), "row.image_id", "row.label", "row.image"
    )
    return augment(rows, augmentation.draws(seed, epoch), as_tensor=True)


def load_test_batches(images: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Return the test examples in source order, with one row of dense, scaled data per batch."""
    test_df = examples(images, TEST).select("split", "image_id", "label", "image.data")
    ids = materialize(test_df.select("split", "image_id"))
    fields = ["image_id", "label", "data"]
    return gather_batches(
        test_df, ids, ids.count(), batch_size, source_order(), fields
    ).select(
        "batch_id",
        F.size("members").alias("n"),
        F.col("members.image_id").alias("image_ids"),
        F.col("members.label").alias("labels"),
        pictures.scale_pixels(F.flatten("members.data")).alias("data"),
    )
