"""Small test tables covering edge cases. All data, including the corrupt files, is synthetic."""

import datetime
import math

import numpy as np

from pixelmill.model import AdamState, Model, is_trainable
from pixelmill.sources.models import adam_state_to_dataframe, model_to_dataframe
from pixelmill.sources.tables import table_path
from tests.support import collect_rows, make_table

NAN, INF = math.nan, math.inf
MAX_INT = 2**31 - 1
MODEL_WIDTHS = {
    "full": (4, 64, 2),
    "medium": (3, 2, 8),
    "compact": (8, 4, 4),
    "compact_b": (2, 2, 2),
    "head": (),
}


def make_image(rng, height=32, width=32, channels=3, label=None):
    """Generate a noise image, tinted by ``label`` if given to provide a learnable signal."""
    data = rng.integers(0, 256 if label is None else 90, (channels, height, width))
    if label is not None:
        data += 80 * np.array([label % 3, label // 3 % 3, label // 9]).reshape(3, 1, 1)
    return {
        "channels": channels,
        "height": height,
        "width": width,
        "data": data.ravel().tolist(),
    }


def make_example_rows(count, split, first_id=0, seed=0):
    rng = np.random.default_rng(seed)
    labels = rng.integers(0, 10, count).tolist()
    return [
        {
            "image_id": first_id + i,
            "split": split,
            "label": y,
            "image": make_image(rng, label=y),
        }
        for i, y in enumerate(labels)
    ]


def image_rows():
    rng = np.random.default_rng(1)
    valid = make_image(rng)
    edge_cases = [
        None,
        valid | {"data": None},
        valid | {"data": []},
        valid | {"height": None},
        valid | {"channels": None},
        valid | {"height": -32, "width": -32},
        valid | {"height": MAX_INT, "width": MAX_INT},
        valid | {"data": valid["data"][1:]},
        *(
            valid | {"data": [*valid["data"][1:], value]}
            for value in (None, -1, -7, 256)
        ),
        *(valid | {"data": [value] * 3072} for value in (0, 128, 255)),
        make_image(rng, 0, 0),
        make_image(rng, 7, 40),
        make_image(rng, channels=1),
        make_image(rng, channels=4),
        *(make_image(rng, *size) for size in [(8, 8), (9, 15), (33, 17), (16, 64)]),
        valid,
        valid,
    ]
    rows = make_example_rows(117, "train") + make_example_rows(57, "test", seed=2)
    rows += [
        {"split": split, "label": 3, "image": image}
        for image in edge_cases
        for split in ("train", "test")
    ]
    rows += [
        {"split": split, "label": 1, "image": valid}
        for split in (None, "", "Train", "test ")
    ]
    rows += [
        {"split": "train", "label": label, "image": valid} for label in (None, -1, 10)
    ]
    ids = [
        -(2**63),
        2**63 - 1,
        *range(-20, 20),
        *rng.integers(-(2**62), 2**62, len(rows)),
    ]
    return [
        row | {"image_id": int(ids[i]), "source_id": None if i % 11 == 0 else i % 4}
        for i, row in enumerate(rng.permutation(rows))
    ]


def make_record(label, seed):
    pixels = make_image(np.random.default_rng(seed), label=label % 10)["data"]
    return bytes([label, *pixels])


def record_file_rows():
    batch_bytes = b"".join(make_record(seed % 10, seed) for seed in range(60))
    files = [
        ("a/data_batch_1.bin", batch_bytes),
        ("a/data_batch_1.bin", batch_bytes),
        (
            "with space/data_batch_002.bin",
            make_record(3, 1) + make_record(200, 2) + make_record(3, 1) + b"\x01\xff",
        ),
        ("test_batch.bin", make_record(9, 4) + make_record(0, 5) + make_record(10, 6)),
        ("b/test_batch.bin", make_record(1, 7)[:-1]),
        ("b/data_batch_3.bin", b""),
        ("test_batch.bin.d/data_batch_4.bin", bytes([0, *[255] * 3072])),
    ]
    ignored_names = [
        "DATA_BATCH_1.BIN",
        "data_batch_.bin",
        "data_batch_٣.bin",
        "data_batch_1xbin",
        "my_test_batch.bin",
        "test_batch.bin\n",
        "data_batch_5.bin/notes.txt",
    ]
    files += [(f"c/{name}", make_record(1, 8)) for name in ignored_names]
    return [
        {"file_path": path, "file_bytes": data, "modified_at": make_timestamp(0)}
        for path, data in files
    ]


def make_timestamp(minutes):
    start = datetime.datetime(2025, 3, 31, 22, 0, tzinfo=datetime.UTC)
    return start + datetime.timedelta(minutes=minutes)


def step_rows():
    rng, rows = np.random.default_rng(3), []
    steps_by_run = {
        "long": range(-60, 4300),
        "one": [7],
        "far": [0, 1, 2**61],
        "Ü": range(0, 900, 30),
    }
    for run_id, steps in steps_by_run.items():
        for step in steps:
            for attempt in range(
                rng.choice(4, p=[0.05, 0.75, 0.15, 0.05]) or run_id != "long"
            ):
                rows.append(
                    {
                        "run_id": run_id,
                        "epoch": min(step // 500 + attempt // 2, 99),
                        "step": step,
                        "attempt": attempt,
                        "n": _maybe_edge_case(rng, 50, [None, 0, -5, 7]),
                        "lr": _maybe_edge_case(rng, 0.003, [None, NAN, INF, 0.01]),
                        "loss": _maybe_edge_case(
                            rng, rng.random(), [None, NAN, INF, -INF, 1e30]
                        ),
                        "logged_at": _maybe_edge_case(
                            rng, make_timestamp(step % 240 + 50_000 * attempt), [None]
                        ),
                    }
                )
    return _with_duplicates(rng, rows)


def epoch_rows():
    rng = np.random.default_rng(4)
    rows = [
        {
            "run_id": run_id,
            "epoch": epoch,
            "attempt": attempt,
            "train_accuracy": _maybe_edge_case(rng, rng.random(), [None, NAN, INF]),
            "test_accuracy": _maybe_edge_case(
                rng, rng.integers(5) / 4, [None, NAN, -INF]
            ),
            "seconds": _maybe_edge_case(rng, 12.5, [None, 0.0, -1.0, INF]),
            "logged_at": _maybe_edge_case(
                rng, make_timestamp(-50_000 * attempt), [None]
            ),
        }
        for run_id in [
            "long",
            "Ü",
            "unlisted",
            *(f"run{number}" for number in range(30)),
        ]
        for epoch in range(-1, rng.integers(0, 7))
        for attempt in range(rng.integers(0, 3))
    ]
    return _with_duplicates(rng, rows)


def run_rows():
    rng = np.random.default_rng(5)
    return [
        {
            "run_id": run_id,
            "base_lr": _maybe_edge_case(rng, rng.choice([0.003, 0.03]), [None, NAN]),
            "batch_size": _maybe_edge_case(rng, rng.choice([50, 64, 128]), [None]),
            "dropout_rate": _maybe_edge_case(rng, rng.choice([0.0, 0.5]), [None, INF]),
            "planned_epochs": _maybe_edge_case(rng, 50, [None]),
            "started_at": make_timestamp(0),
        }
        for run_id in ["long", "Ü", "silent", *(f"run{number}" for number in range(30))]
    ]


def logit_rows():
    rng = np.random.default_rng(6)
    edge_cases = [None, [], [1.0] * 9, [1.0] * 11, [0.0] * 10, [-0.0] * 5 + [0.0] * 5]
    edge_cases += [
        [1.0] * 9 + [value] for value in (None, NAN, INF, -INF, 1000.0, -900.0)
    ]
    rows = [
        {
            "run_id": run_id,
            "epoch": epoch,
            "image_id": int(image_id) + id_offset,
            "split": _maybe_edge_case(
                rng, rng.choice(["train", "test"]), [None, "Test"]
            ),
            "label": _maybe_edge_case(rng, rng.integers(10), [None, -1, 10]),
            "logits": _maybe_edge_case(
                rng, (rng.integers(-4, 4, 10) / 2).tolist(), edge_cases
            ),
        }
        for run_id, epochs in {"a": [-1, 0, 5], "b": [3], "c": [1, 2, 9]}.items()
        for epoch in epochs
        for id_offset in [1000 * (epoch == 2)]
        for image_id in rng.choice(np.arange(-60, 60), 100, replace=False)
    ]
    rows.append({"run_id": "b", "epoch": 4, "image_id": 1, "split": "test", "label": 1})
    return _with_duplicates(rng, rows)


def map_rows():
    rng, rows = np.random.default_rng(7), []
    shapes = [(4, 7, 7), (4, 4, 5), (4, 1, 1), (4, 2, 1), (2, 3, 3), (8, 6, 3)]

    def make_tensor(shape):
        data = rng.normal(100, 3, shape) * rng.choice([-1, 1])
        data[0] = 0.1
        return dict(
            zip(("channels", "height", "width"), shape), data=data.ravel().tolist()
        )

    valid = make_tensor(shapes[0])
    invalid = [
        None,
        valid | {"data": None},
        valid | {"width": 6},
        valid | {"height": -7, "width": -7},
    ]
    invalid += [
        valid | {"data": [*valid["data"][1:], value]}
        for value in (None, NAN, INF, -INF)
    ]
    invalid += [
        valid | {"channels": 0, "data": []},
        valid | dict.fromkeys(["channels", "height", "width"], MAX_INT),
    ]
    for capture_id in range(240):
        shape = shapes[rng.integers(len(shapes))]
        capture_fields = {
            "capture_id": capture_id,
            "run_id": rng.choice(["a", "b"]),
            "block_no": rng.choice([1, 2, 3, 3, 4]),
            "batch_id": 0 if capture_id % 3 == 0 else rng.integers(-5, 20) * 10_000,
        }
        for branch in range(_maybe_edge_case(rng, 3, [2, 4])):
            tensor = _maybe_edge_case(
                rng, make_tensor(shape), [*invalid, make_tensor((4, 5, 4))]
            )
            gate = _maybe_edge_case(rng, rng.random(), [None, NAN, 2.0, -1.0])
            rows.append(
                capture_fields | {"branch": branch, "gate": gate, "tensor": tensor}
            )
    return _with_duplicates(rng, rows)


def embedding_rows():
    valid = np.random.default_rng(8).normal(size=(5, 64)).tolist()
    invalid = [
        None,
        [],
        valid[0][1:],
        *([*valid[0][1:], value] for value in (None, NAN, INF)),
    ]
    return [
        {"vec_id": i, "embedding": vector} for i, vector in enumerate(valid + invalid)
    ]


def make_randomized_model(name, widths, seed=0, **options):
    """Create a model with every tensor randomly perturbed from its initial value."""
    rng = np.random.default_rng(seed)
    model = Model.initial(name, widths, seed, **options)
    perturbed_weights = {
        key: value + rng.uniform(-0.1, 0.1, value.shape)
        for key, value in model.weights.items()
    }
    return model.with_tensors(perturbed_weights)


ROW_GENERATORS = {
    "images": image_rows,
    "record_files": record_file_rows,
    "embeddings": embedding_rows,
    "train_runs": run_rows,
    "train_steps": step_rows,
    "train_epochs": epoch_rows,
    "eval_logits": logit_rows,
    "branch_maps": map_rows,
}


def write_tables(spark, tables_dir, empty=False):
    """Write all test tables; with ``empty``, populate only class names, models and Adam state."""
    models = {
        name: make_randomized_model(name, widths)
        for name, widths in MODEL_WIDTHS.items()
    }
    rows = {
        name: [] if empty else make_rows() for name, make_rows in ROW_GENERATORS.items()
    }
    rows["class_names"] = [{"class_name": f"class {y}", "label": y} for y in range(10)]
    rows["model_params"] = [
        row
        for model in models.values()
        for row in collect_rows(model_to_dataframe(spark, model))
    ]
    for name in rows:
        make_table(spark, name, rows[name]).repartition(3).write.parquet(
            table_path(tables_dir, name)
        )
    compact = models["compact"]
    rng = np.random.default_rng(9)
    shapes = {
        key: value.shape for key, value in compact.weights.items() if is_trainable(key)
    }
    m, v = (
        {key: rng.uniform(low, 0.1, shape) for key, shape in shapes.items()}
        for low in (-0.1, 0)
    )
    state_df = adam_state_to_dataframe(spark, AdamState(120, m, v), compact)
    state_df.write.parquet(table_path(tables_dir, "adam_state"))
    return str(tables_dir)


def _maybe_edge_case(rng, default, edge_cases):
    return edge_cases[rng.integers(len(edge_cases))] if rng.random() < 0.12 else default


def _with_duplicates(rng, rows):
    return list(rng.permutation(rows + rows[::7] + rows[:1] * 40))
