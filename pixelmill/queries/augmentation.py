"""Augmentation queries that flip, colour-adjust and rescale valid images."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pixelmill.functions import pictures
from pixelmill.operators import augment
from pixelmill.operators.dataset import valid_images
from pixelmill.queries import SEED
from pixelmill.schemas import TEST, TRAIN
from pixelmill.sources.tables import read_table

STRONGER, WEAKER, HUE_SHIFT = 1.125, 0.875, 0.1


def random_flip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flip each image horizontally with probability 0.5, using a fixed seed."""
    return _flatten_images(
        augment.random_flip(_read_valid_images(spark, tables_dir), SEED, epoch=0),
        "flipped",
    )


def adjust_brightness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Increase the brightness of every image by 12.5%."""
    return _flatten_images(
        augment.adjust_brightness(_read_valid_images(spark, tables_dir), STRONGER)
    )


def adjust_contrast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Increase the contrast of every image by 12.5%."""
    return _flatten_images(
        augment.adjust_contrast(_read_valid_images(spark, tables_dir), STRONGER)
    )


def adjust_saturation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Increase the saturation of every image by 12.5%."""
    return _flatten_images(
        augment.adjust_saturation(_read_valid_images(spark, tables_dir), STRONGER)
    )


def adjust_hue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shift the hue of every image by 0.1 of a full rotation."""
    return _flatten_images(
        augment.adjust_hue(_read_valid_images(spark, tables_dir), HUE_SHIFT)
    )


def color_jitter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the first epoch's colour jitter to every image and include the sampled parameters."""
    jittered = augment.color_jitter(
        _read_valid_images(spark, tables_dir), SEED, epoch=0
    )
    return _flatten_images(jittered, *augment.JITTER_COLUMNS)


def to_tensor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert every image to a tensor with values in [0, 1]."""
    return augment.to_tensor(_read_valid_images(spark, tables_dir)).select(
        "image_id", "tensor.*"
    )


def prepare_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert both splits to tensors, applying five fixed transforms to the train split only."""
    train_transforms = [
        pictures.mirror,
        partial(pictures.saturation, factor=WEAKER),
        partial(pictures.hue, shift=-HUE_SHIFT),
        partial(pictures.contrast, factor=STRONGER),
        partial(pictures.brightness, factor=WEAKER),
    ]
    prepared = augment.apply_split_transforms(
        _read_valid_images(spark, tables_dir), {TRAIN: train_transforms, TEST: []}
    )
    return prepared.select(
        "image_id", "split", "tensor.height", "tensor.width", "tensor.data"
    )


def _read_valid_images(spark, tables_dir):
    return valid_images(read_table(spark, tables_dir, "images"))


def _flatten_images(images, *draws):
    return images.select(
        "image_id", "image.height", "image.width", *draws, "image.data"
    )
