"""Reproducible augmentation and scaling of the ``image`` column of valid images.

None of these steps triggers a shuffle. Randomness depends only on seed, epoch and ``image_id``.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelmill.functions import pictures
from pixelmill.functions.draws import uniform_sql

IDENTITY_JITTER_PARAMS = {
    "brightness": 1.0,
    "contrast": 1.0,
    "saturation": 1.0,
    "hue": 0.0,
}
JITTER_COLUMNS = (*IDENTITY_JITTER_PARAMS, "jitter_order")


@dataclass(frozen=True)
class AugmentationConfig:
    """Horizontal flip probability and colour jitter ranges; 0 disables a stage.

    Brightness, contrast and saturation factors are sampled uniformly from 1 +/- their range, and
    the hue shift from 0 +/- its range. The jitter stages run in a random order per image.
    """

    flip: float = 0.5
    brightness: float = 0.2
    contrast: float = 0.2
    saturation: float = 0.2
    hue: float = 0.1

    def __post_init__(self):
        values = (
            self.flip,
            self.brightness,
            self.contrast,
            self.saturation,
            2 * self.hue,
        )
        if not all(0 <= value <= 1 for value in values):
            raise ValueError(
                "hue must lie in 0..0.5 and the other augmentation settings in 0..1"
            )

    def draws(self, seed: int, epoch: int, salt: str = "") -> Column:
        """Sample augmentation parameters as a struct of ``flipped`` and the ``JITTER_COLUMNS``.

        A different ``salt`` gives an independent sample for the same seed and epoch.
        """

        def sample_sql(stream, scale=1.0, offset=0.0):
            return f"{uniform_sql(seed, epoch, salt + stream)} * {float(scale)}D + {offset}D"

        jitter_exprs = [
            f"{sample_sql(stage, 2 * getattr(self, stage), identity - getattr(self, stage))} AS {stage}"
            for stage, identity in IDENTITY_JITTER_PARAMS.items()
        ]
        stage_codes = [
            stage[0] for stage in IDENTITY_JITTER_PARAMS if getattr(self, stage)
        ]
        orders = [repr("".join(order)) for order in permutations(stage_codes)]
        flip_expr = f"{sample_sql('flip')} < {float(self.flip)}D AS flipped"
        order_expr = f"array({', '.join(orders)})[int({sample_sql('order', len(orders))})] AS jitter_order"
        return F.expr(f"struct({', '.join([flip_expr, *jitter_exprs, order_expr])})")


FLIP_AND_JITTER = AugmentationConfig()
FLIP_ONLY = AugmentationConfig(brightness=0, contrast=0, saturation=0, hue=0)
NO_AUGMENTATION = replace(FLIP_ONLY, flip=0)


def random_flip(
    images: DataFrame, seed: int, epoch: int, probability: float = 0.5
) -> DataFrame:
    """Randomly flip images horizontally and record the outcome in ``flipped``."""
    params = replace(FLIP_ONLY, flip=probability).draws(seed, epoch)
    return augment(images, params).drop(*JITTER_COLUMNS)


def adjust_brightness(images: DataFrame, factor: float | Fraction) -> DataFrame:
    """Scale the brightness of every image by ``factor``."""
    return images.withColumn("image", pictures.brightness(F.col("image"), factor))


def adjust_contrast(images: DataFrame, factor: float | Fraction) -> DataFrame:
    """Scale the contrast of every image by ``factor`` around its mean grey level."""
    return images.withColumn("image", pictures.contrast(F.col("image"), factor))


def adjust_saturation(images: DataFrame, factor: float | Fraction) -> DataFrame:
    """Scale the saturation of every image by ``factor``."""
    return images.withColumn("image", pictures.saturation(F.col("image"), factor))


def adjust_hue(images: DataFrame, shift: float | Fraction) -> DataFrame:
    """Rotate the hue of every image by ``shift``, a fraction of the colour wheel."""
    return images.withColumn("image", pictures.hue(F.col("image"), shift))


def color_jitter(
    images: DataFrame,
    seed: int,
    epoch: int,
    config: AugmentationConfig = FLIP_AND_JITTER,
) -> DataFrame:
    """Apply random colour jitter without flipping, and add the ``JITTER_COLUMNS``."""
    params = replace(config, flip=0).draws(seed, epoch)
    return augment(images, params).drop("flipped")


def augment(images: DataFrame, params: Column, as_tensor: bool = False) -> DataFrame:
    """Apply each row's augmentation parameters and add them as columns.

    Null parameters leave the image unchanged. With ``as_tensor``, the ``image`` column is replaced
    by a ``tensor`` scaled to 0..1.
    """
    augmented = pictures.augment_image(F.col("image"), F.col("_draws"), as_tensor)
    return images.withColumn("_draws", params).select(
        *(name for name in images.columns if name != "image"),
        F.coalesce("_draws.flipped", F.lit(False)).alias("flipped"),
        *(f"_draws.{name}" for name in JITTER_COLUMNS),
        augmented.alias("tensor" if as_tensor else "image"),
    )


def to_tensor(images: DataFrame) -> DataFrame:
    """Replace ``image`` with a ``tensor`` scaled to 0..1."""
    return images.withColumn("tensor", pictures.to_tensor(F.col("image"))).drop("image")


def apply_split_transforms(
    images: DataFrame, pipelines: Mapping[str, Sequence[pictures.Transform]]
) -> DataFrame:
    """Apply each split's transforms in order, followed by ``to_tensor``, in a single scan.

    A transform is any function from an image column to an image column. It receives null for
    rows of other splits. Splits missing from ``pipelines`` are dropped.
    """
    df = images.filter(F.col("split").isin(*pipelines))
    results = []
    for index, (split, transforms) in enumerate(pipelines.items()):
        temp_col = f"_picture{index}"
        in_split = F.col("split") == split
        df = df.withColumn(temp_col, F.when(in_split, F.col("image")))
        for transform in transforms:
            df = df.withColumn(temp_col, transform(F.col(temp_col)))
        results.append(F.when(in_split, F.col(temp_col)))
    return to_tensor(
        df.withColumn("image", F.coalesce(*results)).select(*images.columns)
    )
