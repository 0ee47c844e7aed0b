"""Layer operations over a table of captured feature maps, one ``tensor`` per capture and branch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelmill.functions import tensors
from pixelmill.functions.numeric import is_finite

MAP_KEY = ["capture_id", "branch"]


def filter_valid_rows(maps: DataFrame) -> DataFrame:
    """Return the rows with positive dimensions and complete, finite data, keeping duplicates."""
    return maps.filter(tensors.is_valid(F.col("tensor")))


def deduplicate_valid_maps(maps: DataFrame) -> DataFrame:
    """Return the valid feature maps, deduplicated on ``MAP_KEY``."""
    return filter_valid_rows(maps).dropDuplicates(MAP_KEY)


def max_pool(
    maps: DataFrame, kernel_size: int = 3, stride: int = 2, padding: int = 1
) -> DataFrame:
    """Apply max pooling to every valid feature map."""
    return maps.withColumn(
        "tensor", tensors.max_pool(F.col("tensor"), kernel_size, stride, padding)
    )


def apply_relu(maps: DataFrame) -> DataFrame:
    """Replace the negative values of every valid feature map with 0."""
    return maps.withColumn("tensor", tensors.relu(F.col("tensor")))


def dropout(
    maps: DataFrame, seed: int, epoch: int, rate: float = 0.5, training: bool = True
) -> DataFrame:
    """Randomly zero values in every valid map and rescale the rest; a no-op in eval mode."""
    if not 0 <= rate < 1:
        raise ValueError(f"the dropout rate must be at least 0 and below 1, not {rate}")
    if not training:
        return maps
    mask_seed = F.xxhash64(F.lit(seed), F.lit(epoch), *MAP_KEY)
    return maps.withColumn("tensor", tensors.dropout(F.col("tensor"), rate, mask_seed))


def mix_branches(maps: DataFrame, n_branches: int = 3) -> DataFrame:
    """Compute the gate-weighted sum of the branch feature maps for each capture.

    Captures with a missing, invalid or differently shaped branch are dropped. The input may contain
    invalid and duplicate rows: one aggregation both deduplicates and pivots branches into columns.
    """
    branch_cols = [f"branch{index}" for index in range(n_branches)]

    def aggregate_branch(index):
        branch_value = F.when(F.col("branch") == index, F.struct("gate", "tensor"))
        return F.any_value(branch_value, ignoreNulls=True).alias(branch_cols[index])

    valid_maps = maps.filter(
        is_finite(F.col("gate")) & tensors.is_valid(F.col("tensor"))
    )
    captures = valid_maps.groupBy("capture_id").agg(
        *map(aggregate_branch, range(n_branches))
    )
    outputs = [F.col(f"{name}.tensor") for name in branch_cols]
    for output in outputs:
        shape_matches = output.isNotNull() & (
            tensors.shape(output) == tensors.shape(outputs[0])
        )
        captures = captures.filter(shape_matches)
    mixed = tensors.weighted_sum(
        outputs, [F.col(f"{name}.gate") for name in branch_cols]
    )
    return captures.select("capture_id", mixed.alias("tensor"))
