"""Prepare, score, train on and evaluate tables of labelled images."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pixelmill.model import Learner, RateSchedule
from pixelmill.operators import batching, evaluation
from pixelmill.operators.dataset import packed_examples
from pixelmill.plans import experiments, head, ingest, resume, scoring, tuning
from pixelmill.plans.history import History
from pixelmill.plans.training import Recipe, RunSettings
from pixelmill.queries import SEED
from pixelmill.queries.catalog import get_all_queries
from pixelmill.session import build_session
from pixelmill.sources.checkpoints import Checkpoint
from pixelmill.sources.models import load_adam_state, load_model
from pixelmill.sources.records import follow_record_folder, read_record_folder
from pixelmill.sources.tables import read_parquet, read_stream
from pixelmill.streaming import images as image_streams
from pixelmill.streaming import monitors

MAX_DISPLAY_ROWS = 100
# For runs without spark-submit: Spark's default memory cannot hold a large batch file per core.
LOCAL_DRIVER_CONF = {"spark.driver.memory": "6g"}

MONITORS = {
    "accuracy": ("eval_logits", monitors.follow_accuracy, monitors.read_accuracy),
    "hourly-loss": (
        "train_steps",
        monitors.follow_hourly_loss,
        monitors.read_hourly_loss,
    ),
    "best-epoch": (
        "train_epochs",
        monitors.follow_best_epoch,
        monitors.read_best_epoch,
    ),
}


def _widths(text):
    return tuple(int(width) for width in text.split("-"))


def _branches(text):
    return _widths(text) if "-" in text else int(text)


def _path_option(help_text):
    return {"required": True, "metavar": "PATH", "help": help_text}


IMAGE_OPTIONS = {"--images": _path_option("Parquet table of images")}
OUTPUT_OPTIONS = {"--output": _path_option("where the job keeps its tables")}
MODEL_OPTIONS = {
    "--models": _path_option("Parquet table of model tensors"),
    "--model": {"required": True, "help": "name of the model in that table"},
}
FILE_OPTIONS = {
    "--files": _path_option("binary batch files: a folder, a pattern or one file"),
    "--root": {"metavar": "PATH", "help": "know files by their path below this folder"},
    "--as-table": {
        "action": "store_true",
        "help": "--files is a Parquet table of the files",
    },
}
CLASS_OPTIONS = {"--n-classes": {"type": int, "default": Recipe.n_classes}}
SEED_OPTIONS = {
    "--seed": {"type": int, "default": SEED, "help": "fixes every random choice"}
}
BATCH_OPTIONS = {"--batch-size": {"type": int, "default": RunSettings.batch_size}}
EPOCH_OPTIONS = {
    "--epochs": {"type": int, "default": RunSettings.epochs, "help": "epochs in all"}
}
PRECISIONS = ["float32", "float64"]
TRAINING_OPTIONS = {
    **SEED_OPTIONS,
    **BATCH_OPTIONS,
    **EPOCH_OPTIONS,
    **CLASS_OPTIONS,
    "--batches-per-update": {"type": int, "default": RunSettings.batches_per_update},
    "--updates-per-round": {"type": int, "default": RunSettings.updates_per_round},
    "--precision": {"choices": PRECISIONS, "default": RunSettings.precision},
    "--widths": {
        "type": _widths,
        "default": Recipe.widths,
        "help": "such as 128-64-32",
    },
    "--branches": {
        "type": _branches,
        "default": Recipe.branches,
        "help": "such as 3 or 2-4-1",
    },
    "--dropout": {"type": float, "default": Recipe.dropout},
    "--rate": {
        "type": float,
        "default": RateSchedule.start,
        "help": "starting learning rate",
    },
    "--milestones": {"type": int, "nargs": "*", "default": RateSchedule.milestones},
    "--decay": {
        "type": float,
        "default": RateSchedule.decay,
        "help": "factor at each milestone",
    },
}
NAME_OPTIONS = {
    "--name": {"default": "classifier", "help": "name of the model and id of the run"}
}
STREAMING_OPTIONS = {
    "--every": {"help": "keep running, looking for input as often as '1 minute'"}
}
COMMON_OPTIONS = {
    "--report": {
        "metavar": "PATH",
        "help": "write the report there instead of showing it",
    },
    "--master": {"help": "Spark master, if spark-submit does not set it"},
    "--conf": {
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
        "help": "Spark setting",
    },
}

COMMANDS = {}


def command(*option_groups: dict):
    """Register a function of (spark, args) as a subcommand named after the function."""

    def register(handler):
        options = {
            flag: spec for group in option_groups for flag, spec in group.items()
        }
        COMMANDS[handler.__name__.replace("_", "-")] = handler, options
        return handler

    return register


@command(FILE_OPTIONS, OUTPUT_OPTIONS, CLASS_OPTIONS)
def ingest_records(spark, args):
    """Incrementally ingest batch files into an image table, quarantining invalid records."""
    ingest.ingest_records(_files(spark, args), args.output, args.n_classes)
    return ingest.read_ingested(spark, args.output, "images").groupBy("split").count()


@command(IMAGE_OPTIONS, OUTPUT_OPTIONS)
def validate_images(spark, args):
    """Write the valid examples of an image table and quarantine the rest."""
    validated = ingest.validate_images(spark.read.parquet(args.images), args.output)
    return validated.statuses().groupBy("status").count()


@command(
    IMAGE_OPTIONS,
    OUTPUT_OPTIONS,
    SEED_OPTIONS,
    BATCH_OPTIONS,
    {"--epoch": {"type": int, "default": 0}},
)
def load_splits(spark, args):
    """Write one epoch's augmented, scaled and batched model input."""
    batched_df = batching.load_splits(
        _read_images(spark, args), args.seed, args.epoch, args.batch_size
    )
    batched_df.write.partitionBy("split").parquet(args.output)


@command(
    IMAGE_OPTIONS,
    MODEL_OPTIONS,
    OUTPUT_OPTIONS,
    {"--precision": {"choices": PRECISIONS, "default": "float64"}},
)
def score_images(spark, args):
    """Write a saved model's logits for every valid image."""
    scoring.score_images(
        _read_images(spark, args), _read_model(spark, args), args.output, args.precision
    )


@command(IMAGE_OPTIONS, MODEL_OPTIONS, OUTPUT_OPTIONS)
def store_features(spark, args):
    """Write a saved model's feature vector (the input to its head) for every valid image."""
    scoring.store_features(
        _read_images(spark, args), _read_model(spark, args), args.output
    )


@command(IMAGE_OPTIONS, MODEL_OPTIONS, SEED_OPTIONS)
def evaluate_model(spark, args):
    """Report a saved model's accuracy on each split."""
    return evaluation.evaluate_model(
        _read_images(spark, args), _read_model(spark, args), args.seed
    )


@command(IMAGE_OPTIONS, MODEL_OPTIONS)
def model_metrics(spark, args):
    """Report a saved model's accuracy, top-3 accuracy, loss and Brier score on each split."""
    return evaluation.model_metrics(_read_images(spark, args), _read_model(spark, args))


@command(IMAGE_OPTIONS, OUTPUT_OPTIONS, NAME_OPTIONS, TRAINING_OPTIONS)
def fit(spark, args):
    """Train a classifier on an image table and save it with its logs."""
    packed_df = packed_examples(_read_images(spark, args), n_classes=args.n_classes)
    return experiments.fit(
        packed_df,
        args.output,
        args.name,
        _build_recipe(args),
        _build_run_settings(args),
    )


@command(IMAGE_OPTIONS, OUTPUT_OPTIONS)
def resume_run(spark, args):
    """Resume the interrupted run in the output folder with its saved settings."""
    return experiments.resume(_read_images(spark, args), args.output)


@command(FILE_OPTIONS, OUTPUT_OPTIONS, NAME_OPTIONS, TRAINING_OPTIONS)
def train_and_evaluate(spark, args):
    """Run an experiment end to end, from batch files to a saved model, logs and learning curves."""
    files = _files(spark, args)
    training_args = (_build_recipe(args), _build_run_settings(args))
    return experiments.train_and_evaluate(files, args.output, args.name, *training_args)


@command(
    IMAGE_OPTIONS,
    OUTPUT_OPTIONS,
    BATCH_OPTIONS,
    EPOCH_OPTIONS,
    {flag: spec | {"required": False} for flag, spec in MODEL_OPTIONS.items()},
    {
        "--adam-state": {
            "metavar": "PATH",
            "help": "moments to start from; zero by default",
        },
        "--first-epoch": {"type": int, "default": 0},
        "--updates-per-epoch": {"type": int, "help": "by default one per batch"},
    },
)
def continue_training(spark, args):
    """Continue training from the output folder's latest checkpoint, or else from a saved model."""
    initial_checkpoint = None
    if args.models:
        learner = Learner(_read_model(spark, args))
        if args.adam_state:
            state_df = read_parquet(spark, args.adam_state, "adam_state")
            learner = Learner(learner.model, load_adam_state(state_df, learner.model))
        initial_checkpoint = Checkpoint(learner, args.first_epoch)
    sizes = (args.updates_per_epoch, args.batch_size)
    return resume.continue_training(
        _read_images(spark, args), args.output, args.epochs, initial_checkpoint, *sizes
    )


@command(
    IMAGE_OPTIONS,
    MODEL_OPTIONS,
    OUTPUT_OPTIONS,
    {"--max-passes": {"type": int, "default": head.MAX_PASSES}},
)
def refit_head(spark, args):
    """Fit and save a new head on a saved model's frozen blocks."""
    return head.refit_head(
        _read_images(spark, args),
        _read_model(spark, args),
        args.output,
        args.max_passes,
    )


@command(
    IMAGE_OPTIONS,
    TRAINING_OPTIONS,
    {
        "--try-rates": {"type": float, "nargs": "+", "default": ()},
        "--try-widths": {"type": _widths, "nargs": "+", "default": ()},
        "--try-dropouts": {"type": float, "nargs": "+", "default": ()},
        "--holdout": {
            "type": float,
            "default": tuning.HOLDOUT_SHARE,
            "help": "share held out",
        },
    },
)
def tune(spark, args):
    """Run a hyperparameter grid search, ranked by accuracy on held-out training examples."""
    grid = tuning.recipe_grid(
        _build_recipe(args), args.try_rates, args.try_widths, args.try_dropouts
    )
    return tuning.tune(
        _read_images(spark, args), grid, _build_run_settings(args), args.holdout
    )


@command(IMAGE_OPTIONS, TRAINING_OPTIONS)
def compare_augmentations(spark, args):
    """Train without augmentation, with flips, and with flips and jitter."""
    return tuning.augmentation_ablation(
        _read_images(spark, args), _build_recipe(args), _build_run_settings(args)
    )


@command(IMAGE_OPTIONS, TRAINING_OPTIONS)
def compare_parallelism(spark, args):
    """Compare parallel and sequential training by epoch."""
    return tuning.compare_parallelism(
        _read_images(spark, args), _build_recipe(args), _build_run_settings(args)
    )


@command(IMAGE_OPTIONS, OUTPUT_OPTIONS, TRAINING_OPTIONS)
def compare_architectures(spark, args):
    """Train the basic and the enhanced network and compare their peak test accuracy."""
    training_args = (_build_recipe(args), _build_run_settings(args))
    return tuning.compare_architectures(
        _read_images(spark, args), args.output, *training_args
    )


@command(
    OUTPUT_OPTIONS,
    {
        "--step-logs": {"nargs": "*", "default": (), "metavar": "PATH"},
        "--epoch-logs": {"nargs": "*", "default": (), "metavar": "PATH"},
        "--compact": {
            "action": "store_true",
            "help": "also rewrite the history as one part",
        },
    },
)
def merge_history(spark, args):
    """Merge step and epoch logs into the stored history and report each run's progress."""
    history = History.at(spark, args.output)
    history.merge(
        [read_parquet(spark, path, "train_steps") for path in args.step_logs],
        [read_parquet(spark, path, "train_epochs") for path in args.epoch_logs],
    )
    if args.compact:
        history.compact()
    return history.progress()


@command(FILE_OPTIONS, OUTPUT_OPTIONS, STREAMING_OPTIONS)
def stream_ingest(spark, args):
    """Decode batch files as they arrive in a folder."""
    files = _read_file_stream(spark, args)
    image_streams.ingest_records(files, args.output, args.every).awaitTermination()


@command(FILE_OPTIONS, MODEL_OPTIONS, OUTPUT_OPTIONS, STREAMING_OPTIONS)
def stream_classify(spark, args):
    """Classify the records of batch files as they arrive in a folder."""
    files = _read_file_stream(spark, args)
    model = _read_model(spark, args)
    image_streams.classify_records(
        files, model, args.output, args.every
    ).awaitTermination()


@command(
    IMAGE_OPTIONS,
    MODEL_OPTIONS,
    {"--classes": _path_option("Parquet table of class names")},
    OUTPUT_OPTIONS,
    STREAMING_OPTIONS,
)
def stream_scores(spark, args):
    """Classify images as they arrive."""
    images = read_stream(spark, args.images, "images")
    model = _read_model(spark, args)
    classes = read_parquet(spark, args.classes, "class_names")
    image_streams.score_images(
        images, model, classes, args.output, args.every
    ).awaitTermination()


@command(
    {
        "figures": {"choices": MONITORS},
        "--log": _path_option("folder where the log arrives"),
    },
    OUTPUT_OPTIONS,
    STREAMING_OPTIONS,
)
def monitor(spark, args):
    """Maintain a metrics table from the scores or logs of active training runs."""
    schema_name, start_stream, read_metrics = MONITORS[args.figures]
    start_stream(
        read_stream(spark, args.log, schema_name), args.output, args.every
    ).awaitTermination()
    return read_metrics(spark, args.output)


@command(
    {
        "name": {
            "choices": get_all_queries(),
            "metavar": "NAME",
            "help": "one of: %(choices)s",
        },
        "--tables": _path_option("folder that holds <table>.parquet"),
    }
)
def query(spark, args):
    """Run a predefined query over a folder of tables."""
    return get_all_queries()[args.name](spark, args.tables)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all registered subcommands."""
    parser = argparse.ArgumentParser(prog="pixelmill", description=__doc__)
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        summary = inspect.getdoc(handler)
        subcommand = subcommands.add_parser(name, help=summary, description=summary)
        subcommand.set_defaults(run=handler)
        for flag, spec in (options | COMMON_OPTIONS).items():
            subcommand.add_argument(flag, **spec)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand, and show or write its report if it has one."""
    args = build_parser().parse_args(argv)
    spark_conf = LOCAL_DRIVER_CONF | dict(
        setting.split("=", 1) for setting in args.conf
    )
    report = args.run(build_session(args.master, spark_conf), args)
    if report is not None and args.report:
        report.write.parquet(args.report)
    elif report is not None:
        report.show(MAX_DISPLAY_ROWS, truncate=40)


def _read_images(spark: SparkSession, args) -> DataFrame:
    return read_parquet(spark, args.images, "images")


def _files(spark: SparkSession, args) -> DataFrame:
    if args.as_table:
        return read_parquet(spark, args.files, "record_files")
    return read_record_folder(spark, args.files, args.root)


def _read_file_stream(spark: SparkSession, args) -> DataFrame:
    if args.as_table:
        return read_stream(spark, args.files, "record_files")
    return follow_record_folder(spark, args.files, args.root)


def _read_model(spark: SparkSession, args):
    return load_model(read_parquet(spark, args.models, "model_params"), args.model)


def _build_recipe(args) -> Recipe:
    schedule = RateSchedule(args.rate, tuple(args.milestones), args.decay)
    architecture = {"branches": args.branches, "n_classes": args.n_classes}
    return Recipe(args.widths, args.dropout, schedule, **architecture)


def _build_run_settings(args) -> RunSettings:
    sizes = (args.epochs, args.batch_size, args.batches_per_update)
    return RunSettings(args.seed, *sizes, args.precision, args.updates_per_round)
