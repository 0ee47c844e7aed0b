"""Load and save models and optimiser state as tables with one row per tensor."""

import math
from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelmill.model import MAX_MODEL_VALUES, AdamState, Model, is_trainable
from pixelmill.schemas import TABLE_SCHEMAS
from pixelmill.session import create_small_dataframe
from pixelmill.sources.tables import read_table, write_tables


def load_models(params: DataFrame) -> list[Model]:
    """Load all models in ``model_params``, sorted by name, validating size, shapes and values."""
    tensors = defaultdict(dict)
    for row in _collect_with_size_check(params, "data"):
        name, context = (
            row["param_name"],
            f"{row['param_name']} of model {row['model_name']!r}",
        )
        if row["trainable"] != is_trainable(name):
            raise ValueError(f"{context} has the wrong trainable flag")
        tensors[row["model_name"]][name] = _to_validated_tensor(
            row["data"], row["shape"], context
        )
    return [
        Model(name, dict(sorted(tensors[name].items()))) for name in sorted(tensors)
    ]


def load_model(params: DataFrame, name: str) -> Model:
    """Load the named model from a ``model_params`` table."""
    models = load_models(params.where(F.col("model_name") == name))
    if not models:
        raise ValueError(f"there is no stored model {name!r}")
    return models[0]


def read_model(spark: SparkSession, tables_dir: str, name: str) -> Model:
    """Read the named model from ``tables_dir``."""
    return load_model(read_table(spark, tables_dir, "model_params"), name)


def load_adam_state(state_df: DataFrame, model: Model) -> AdamState:
    """Load the optimiser state for ``model`` from an ``adam_state`` table."""
    rows = {row["param_name"]: row for row in _collect_with_size_check(state_df, "m")}
    update_counts = {row["updates_done"] for row in rows.values()}
    if set(rows) != set(filter(is_trainable, model.weights)) or len(update_counts) != 1:
        raise ValueError(f"the optimiser state does not belong to model {model.name!r}")

    def load_moments(column):
        return {
            name: _to_validated_tensor(
                row[column], model.weights[name].shape, f"moment {column} of {name}"
            )
            for name, row in rows.items()
        }

    return AdamState(int(update_counts.pop()), load_moments("m"), load_moments("v"))


def model_to_dataframe(spark: SparkSession, model: Model) -> DataFrame:
    """Convert a model, including its running statistics, to a ``model_params`` DataFrame."""
    rows = (
        (model.name, name, tensor.shape, tensor.ravel(), is_trainable(name))
        for name, tensor in model.weights.items()
    )
    return create_small_dataframe(spark, rows, TABLE_SCHEMAS["model_params"]).coalesce(
        1
    )


def adam_state_to_dataframe(
    spark: SparkSession, state: AdamState, model: Model
) -> DataFrame:
    """Convert the optimiser state for ``model`` to an ``adam_state`` DataFrame."""

    def flatten_moment(moments, name):
        return (
            moments[name].ravel()
            if name in moments
            else np.zeros(model.weights[name].size)
        )

    rows = (
        (
            name,
            state.updates_done,
            flatten_moment(state.m, name),
            flatten_moment(state.v, name),
        )
        for name in filter(is_trainable, model.weights)
    )
    return create_small_dataframe(spark, rows, TABLE_SCHEMAS["adam_state"]).coalesce(1)


def save_model(
    spark: SparkSession, tables_dir: str, model: Model, state: AdamState | None = None
) -> None:
    """Write ``model_params`` and, if ``state`` is given, ``adam_state`` to ``tables_dir``."""
    tables = {"model_params": model_to_dataframe(spark, model)}
    if state is not None:
        tables["adam_state"] = adam_state_to_dataframe(spark, state, model)
    write_tables(spark, tables_dir, tables)


def _collect_with_size_check(df, values):
    """Check the total size of column ``values``, then collect rows with arrays as NumPy vectors."""
    df = df.coalesce(1)
    size = df.selectExpr(f"sum(size({values}))").first()[0] or 0
    if size > MAX_MODEL_VALUES:
        raise ValueError(
            f"{size} values are more than the {MAX_MODEL_VALUES} that can be loaded"
        )
    return df.toArrow().to_pandas().to_dict("records")


def _to_validated_tensor(values, shape, context):
    if len(values) != math.prod(shape):
        raise ValueError(
            f"{context} has {len(values)} values instead of {math.prod(shape)}"
        )
    if not np.isfinite(values).all():
        raise ValueError(f"{context} has values that are not finite")
    return values.reshape(shape)
