"""Filtering, validation and profiling of an image table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixelmill.functions import pictures
from pixelmill.functions.scores import is_valid_label, is_valid_split
from pixelmill.operators.relational import broadcast_if_small
from pixelmill.schemas import N_CLASSES


def select_split(images: DataFrame, split: str) -> DataFrame:
    """Return the rows of one predefined split; matching is case- and whitespace-sensitive."""
    return images.filter(F.col("split") == split)


def valid_images(images: DataFrame) -> DataFrame:
    """Return the rows that the network can score, regardless of size, split or label."""
    return images.filter(pictures.is_valid(F.col("image")))


def examples(
    images: DataFrame, split: str | None = None, n_classes: int = N_CLASSES
) -> DataFrame:
    """Return the rows usable for training and evaluation.

    An example has a valid image of the standard size, a valid label and a valid split.
    """
    image = F.col("image")
    in_split = (
        is_valid_split(F.col("split")) if split is None else F.col("split") == split
    )
    is_usable_image = pictures.has_example_size(image) & pictures.is_valid(image)
    return images.filter(
        in_split & is_valid_label(F.col("label"), n_classes) & is_usable_image
    )


def packed_examples(
    images: DataFrame, split: str | None = None, n_classes: int = N_CLASSES
) -> DataFrame:
    """Return the examples as ``image_id, split, label, pixels``, with one byte per pixel value."""
    pixels = pictures.pack(F.col("image")).alias("pixels")
    return examples(images, split, n_classes).select(
        "image_id", "split", "label", pixels
    )


def validation_status() -> Column:
    """Return ``ok`` for a valid example, otherwise the name of the first failed check."""
    image = F.col("image")
    checks = {
        "missing": image["data"].isNotNull(),
        "bad_shape": pictures.has_valid_shape(image),
        "bad_pixel": pictures.has_valid_pixels(image),
        "other_size": pictures.has_example_size(image),
        "bad_split": is_valid_split(F.col("split")),
        "bad_label": is_valid_label(F.col("label")),
    }
    failures = (F.when(passed, None).otherwise(name) for name, passed in checks.items())
    return F.coalesce(*failures, F.lit("ok"))


def with_class_names(
    df: DataFrame, classes: DataFrame, label: str = "label", name: str = "class_name"
) -> DataFrame:
    """Add the class name for column ``label``; null if the label is null or unknown."""
    lookup = classes.select(
        F.col("label").alias(label), F.col("class_name").alias(name)
    )
    return df.join(broadcast_if_small(lookup), label, "left").select(*df.columns, name)


def dataset_profile(images: DataFrame, classes: DataFrame) -> DataFrame:
    """Count rows per raw split and label value, with each group's fraction of its split."""
    counts = images.groupBy("split", "label").agg(F.count("*").alias("n_images"))
    fraction = F.col("n_images") / F.sum("n_images").over(Window.partitionBy("split"))
    profile = with_class_names(counts.withColumn("split_share", fraction), classes)
    return profile.select("split", "label", "class_name", "n_images", "split_share")
