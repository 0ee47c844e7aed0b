"""Queries for gradients, optimiser updates, training runs and hyperparameter tuning."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelmill.model import Learner
from pixelmill.operators import head
from pixelmill.operators.dataset import examples, packed_examples
from pixelmill.operators.features import pooled_features
from pixelmill.plans import experiments, resume, tuning, updates
from pixelmill.plans import head as head_plans
from pixelmill.plans.training import Recipe, RunSettings
from pixelmill.queries import SEED
from pixelmill.schemas import TRAIN
from pixelmill.sources.checkpoints import Checkpoint
from pixelmill.sources.folders import new_shared_path
from pixelmill.sources.models import load_adam_state, read_model
from pixelmill.sources.tables import read_table

NARROW_RECIPE = Recipe(widths=(8, 4, 4))
TWO_EPOCHS = RunSettings(SEED, epochs=2)
THREE_EPOCHS = RunSettings(SEED, epochs=3)
HOLDOUT_RESULT_COLUMNS = ["n_train", "n_holdout", "holdout_accuracy", "place"]
EPOCH_RESULT_COLUMNS = ["lr", "mean_loss", "train_accuracy", "test_accuracy"]


def head_gradients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the head-only model's training loss and gradients."""
    model = read_model(spark, tables_dir, "head")
    features = pooled_features(examples(_read_images(spark, tables_dir), TRAIN), model)
    return head.head_gradients(features, model)


def network_gradients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the compact model's training loss and its gradient with respect to each weight."""
    model = read_model(spark, tables_dir, "compact")
    return updates.network_gradients(_read_images(spark, tables_dir), model)


def refresh_running_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute the compact model's normalisation statistics on the train split."""
    model = read_model(spark, tables_dir, "compact")
    return updates.refresh_running_stats(_read_images(spark, tables_dir), model)


def train_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update the compact model once on the full train split, save it and return its parameters."""
    learner = _load_learner(spark, tables_dir)
    output_dir = new_shared_path(spark, "step")
    params = updates.train_step(
        _read_images(spark, tables_dir), learner.model, learner.adam, output_dir
    )
    param_values = params.select(
        "param_name", "trainable", F.posexplode("data").alias("pos", "value")
    )
    return param_values.select("param_name", "pos", "trainable", "value")


def train_epoch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train ``compact_b`` for one epoch of five updates, computing test metrics after each."""
    model = read_model(spark, tables_dir, "compact_b")
    return updates.train_epoch(_read_images(spark, tables_dir), model, n_updates=5)


def resume_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the compact model through epoch 14, then resume from the checkpoint for epoch 15."""
    images = _read_images(spark, tables_dir)
    run_dir = new_shared_path(spark, "resume")
    checkpoint = Checkpoint(_load_learner(spark, tables_dir), next_epoch=14)
    resume.continue_training(
        images, run_dir, epochs=15, start=checkpoint, updates_per_epoch=2
    )
    return resume.continue_training(images, run_dir, epochs=16, updates_per_epoch=2)


def train_head_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the head-only model for all 50 epochs of the step learning rate schedule."""
    model = read_model(spark, tables_dir, "head")
    return head_plans.train_head_schedule(_read_images(spark, tables_dir), model)


def refit_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save a new head for the medium model, and compare both heads on each example."""
    model = read_model(spark, tables_dir, "medium")
    return head_plans.refit_head(
        _read_images(spark, tables_dir), model, new_shared_path(spark, "refit")
    )


def fit_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a narrow classifier for three epochs, save it and return its test predictions."""
    images = _read_images(spark, tables_dir)
    output_dir = new_shared_path(spark, "fit")
    predictions = experiments.fit_classifier(
        images, output_dir, "classifier", NARROW_RECIPE, THREE_EPOCHS
    )
    return predictions.select("image_id", "label", "prediction", "probability")


def fit_custom_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a five-class model on merged label pairs, with blocks of 2, 4 and 1 branches."""
    images = examples(_read_images(spark, tables_dir)).withColumn(
        "label", F.expr("int(label div 2)")
    )
    recipe = Recipe(widths=(16, 8, 8), branches=(2, 4, 1), n_classes=5)
    output_dir = new_shared_path(spark, "fit")
    predictions = experiments.fit_classifier(
        images, output_dir, "custom", recipe, THREE_EPOCHS
    )
    return predictions.selectExpr(
        "image_id", "label AS target", "prediction", "probabilities", "n_params"
    )


def recover_experiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interrupt the ``fit_classifier`` experiment before epoch 1 is saved, then resume it."""
    images = _read_images(spark, tables_dir)
    output_dir = new_shared_path(spark, "fit")

    def interrupt_training(epoch):
        if epoch == 1:
            raise InterruptedError

    with suppress(InterruptedError):
        packed = packed_examples(images)
        experiments.fit(
            packed,
            output_dir,
            "classifier",
            NARROW_RECIPE,
            THREE_EPOCHS,
            on_epoch=interrupt_training,
        )
    progress_columns = ["planned_epochs", "attempt", "n_batches", "n_images"]
    return experiments.resume(images, output_dir).select(
        "epoch", *progress_columns, *EPOCH_RESULT_COLUMNS
    )


def parallel_training_parity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare parallel and sequential training of a narrow classifier over five epochs."""
    settings = RunSettings(SEED, epochs=5)
    return tuning.compare_parallelism(
        _read_images(spark, tables_dir), NARROW_RECIPE, settings
    )


def train_and_evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest batch files, train a full-width model for two epochs and return per-epoch metrics."""
    files = read_table(spark, tables_dir, "record_files")
    output_dir = new_shared_path(spark, "run")
    report = experiments.train_and_evaluate(
        files, output_dir, "classifier", Recipe(), TWO_EPOCHS
    )
    return report.select("epoch", "n_train", "n_test", *EPOCH_RESULT_COLUMNS)


def tune_learning_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank three initial learning rates, a factor of ten apart, by holdout accuracy."""
    candidates = tuning.recipe_grid(NARROW_RECIPE, rates=[0.0003, 0.003, 0.03])
    ranked = tuning.tune(_read_images(spark, tables_dir), candidates, TWO_EPOCHS)
    return ranked.select("lr", *HOLDOUT_RESULT_COLUMNS)


def tune_width_dropout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank two width configurations, with and without dropout, by holdout accuracy."""
    candidates = tuning.recipe_grid(
        NARROW_RECIPE, widths=[(8, 4, 4), (16, 8, 4)], dropouts=[0.0, 0.5]
    )
    ranked = tuning.tune(_read_images(spark, tables_dir), candidates, TWO_EPOCHS)
    return ranked.select("widths", "dropout_rate", "n_params", *HOLDOUT_RESULT_COLUMNS)


def augmentation_ablation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare narrow classifiers trained with no augmentation, flips, and flips plus jitter."""
    return tuning.augmentation_ablation(
        _read_images(spark, tables_dir), NARROW_RECIPE, TWO_EPOCHS
    )


def compare_architectures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the full-width basic and enhanced networks, training each for 50 epochs."""
    images = _read_images(spark, tables_dir)
    output_dir = new_shared_path(spark, "architectures")
    return tuning.compare_architectures(images, output_dir, Recipe(), RunSettings(SEED))


def _read_images(spark, tables_dir):
    return read_table(spark, tables_dir, "images")


def _load_learner(spark, tables_dir):
    model = read_model(spark, tables_dir, "compact")
    return Learner(
        model, load_adam_state(read_table(spark, tables_dir, "adam_state"), model)
    )
