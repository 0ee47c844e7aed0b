"""Test that Python worker memory stays bounded with Spark's default batch sizes."""

import numpy as np
import pyarrow as pa
from numpy.testing import assert_allclose

from pixelmill.functions import inference, pictures
from pixelmill.kernels import arrow
from pixelmill.operators import gradients
from pixelmill.plans import updates
from pixelmill.session import WIDE_ROW_SETTINGS
from pixelmill.tasks import map_in_arrow
from tests import awkward, brute_force


def as_plain_function(_return_type):
    return lambda func: func


def test_convolution_yields_feature_maps_in_bounded_chunks(spark, monkeypatch):
    monkeypatch.setattr(inference, "arrow_udf", as_plain_function)
    monkeypatch.setattr(arrow, "STACK_VALUES", 500)
    rng = np.random.default_rng(0)
    model = awkward.make_randomized_model("m", (8,))
    sizes = [None, (8, 8), (9, 30), (8, 8), None, (8, 8), (30, 9), None] * 5
    images = [size and awkward.make_image(rng, *size) for size in sizes]
    column = pa.array(images)
    chunks = list(
        inference.convolution([column[:7], column[:0], column[7:]], model, 0, 2)
    )
    assert max(len(chunk) - chunk.null_count for chunk in chunks) <= 3

    weight, bias = model.layer("block1.branch0.conv")
    for size, image, feature_map in zip(
        sizes, images, pa.concat_arrays(chunks).to_pylist(), strict=True
    ):
        if size is None:
            assert feature_map is None
        else:
            convolved = brute_force.convolve(
                np.reshape(image["data"], (1, 3, *size)) / 255, weight
            )
            assert_allclose(
                feature_map["data"],
                (convolved + bias[:, None, None]).ravel(),
                atol=1e-12,
            )


def test_full_pass_limits_arrow_batch_size(spark, monkeypatch):
    def map_with_size_check(df, task, schema):
        def check_batch_size(batch):
            if batch.nbytes > 4 * 2**20:
                raise MemoryError(f"{batch.nbytes} bytes at once")
            return batch

        return map_in_arrow(
            df, lambda batches: task(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(gradients, "map_in_arrow", map_with_size_check)
    monkeypatch.setattr(gradients, "task_count", lambda *_: 1)
    session = spark.newSession()
    fields = "3 AS channels, 32 AS height, 32 AS width, array_repeat(int(id % 256), 3072) AS data"
    images_df = session.range(2000).selectExpr(
        "id AS image_id",
        "'train' AS split",
        "int(id % 10) AS label",
        f"struct({fields}) AS image",
    )
    assert (
        updates.run_full_pass(images_df, awkward.make_randomized_model("m", ())).n
        == 2000
    )
    assert not any(session.conf.get(key, None) for key in WIDE_ROW_SETTINGS)


def test_unpack_yields_images_in_bounded_chunks(monkeypatch):
    monkeypatch.setattr(pictures, "arrow_udf", as_plain_function)
    pixels = np.random.default_rng(0).integers(0, 256, (150, 3072), np.uint8)
    chunks = list(pictures.unpack([pa.array([row.tobytes() for row in pixels])]))
    assert [len(chunk) for chunk in chunks] == [64, 64, 22]
    assert pa.concat_arrays(chunks).field("data").to_pylist() == pixels.tolist()
