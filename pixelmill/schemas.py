"""Schemas of the tables that the library reads and writes.

Image and feature map ``data`` arrays are flattened in CHW order: channel c, row y, column x is at
index ``(c * height + y) * width + x``.
Indexes, epochs and steps are zero-based; epoch -1 denotes the evaluation before training.
"""

N_CLASSES = 10
TRAIN, TEST = SPLITS = ("train", "test")

CHANNELS = 3
MIN_SIDE = 8  # Each of the three blocks halves the height and width
EXAMPLE_SIDE = 32
EXAMPLE_SHAPE = (CHANNELS, EXAMPLE_SIDE, EXAMPLE_SIDE)
EXAMPLE_VALUES = CHANNELS * EXAMPLE_SIDE * EXAMPLE_SIDE

IMAGE_TYPE = "STRUCT<channels: INT, height: INT, width: INT, data: ARRAY<INT>>"
TENSOR_TYPE = "STRUCT<channels: INT, height: INT, width: INT, data: ARRAY<DOUBLE>>"

TABLE_SCHEMAS = {
    "images": (
        f"image_id BIGINT, split STRING, label INT, image {IMAGE_TYPE}, source_id BIGINT, "
        "added_at TIMESTAMP"
    ),
    "record_files": "file_path STRING, file_bytes BINARY, modified_at TIMESTAMP",
    "class_names": "class_name STRING, label INT",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
    "model_params": (
        "model_name STRING, param_name STRING, shape ARRAY<INT>, data ARRAY<DOUBLE>, "
        "trainable BOOLEAN"
    ),
    "adam_state": "param_name STRING, updates_done BIGINT, m ARRAY<DOUBLE>, v ARRAY<DOUBLE>",
    "train_runs": (
        "run_id STRING, base_lr DOUBLE, batch_size INT, dropout_rate DOUBLE, widths ARRAY<INT>, "
        "planned_epochs INT, started_at TIMESTAMP, note STRING"
    ),
    "train_steps": (
        "run_id STRING, epoch INT, step BIGINT, attempt INT, n BIGINT, lr DOUBLE, loss DOUBLE, "
        "logged_at TIMESTAMP"
    ),
    "train_epochs": (
        "run_id STRING, epoch INT, attempt INT, train_accuracy DOUBLE, test_accuracy DOUBLE, "
        "seconds DOUBLE, logged_at TIMESTAMP"
    ),
    "eval_logits": (
        "run_id STRING, epoch INT, image_id BIGINT, split STRING, label INT, "
        "logits ARRAY<DOUBLE>, scored_at TIMESTAMP"
    ),
    "branch_maps": (
        "capture_id BIGINT, branch INT, run_id STRING, block_no INT, batch_id BIGINT, "
        f"image_id BIGINT, gate DOUBLE, tensor {TENSOR_TYPE}"
    ),
}
