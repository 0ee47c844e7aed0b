"""Batch inference jobs that run a model over an image table and write its outputs."""

from pyspark.sql import DataFrame

from pixelmill.model import Model
from pixelmill.operators import features
from pixelmill.operators.dataset import valid_images
from pixelmill.sources.tables import write_and_reload

METADATA_COLUMNS = ["image_id", "split", "label"]


def score_images(
    images: DataFrame, model: Model, output_path: str, precision: str = "float64"
) -> DataFrame:
    """Write the ``logits`` of every valid image to a new table and return it."""
    inputs = features.repartition_for_inference([model], valid_images(images))
    return write_and_reload(
        features.score(inputs, model, precision).select(*METADATA_COLUMNS, "logits"),
        output_path,
    )


def store_features(images: DataFrame, model: Model, output_path: str) -> DataFrame:
    """Write each valid image's pooled ``features`` (the head's input) to a table and return it."""
    inputs = features.repartition_for_inference([model], valid_images(images))
    return write_and_reload(
        features.pooled_features(inputs, model).select(*METADATA_COLUMNS, "features"),
        output_path,
    )
