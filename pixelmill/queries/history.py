"""Learning curves and reports built from the step and epoch logs of previous runs."""

from pyspark.sql import DataFrame, SparkSession

from pixelmill.operators import history
from pixelmill.plans.history import History, split_by_month
from pixelmill.sources.folders import new_shared_path
from pixelmill.sources.tables import read_table


def loss_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each run's loss by step, deduplicating replayed steps."""
    return history.loss_curve(_read_steps(spark, tables_dir))


def loss_curve_smoothed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute a trailing 50-step moving average of each run's loss."""
    return history.loss_curve_smoothed(_read_steps(spark, tables_dir))


def loss_curve_binned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Downsample each run's loss curve to at most 50 points, preserving spikes."""
    return history.loss_curve_binned(_read_steps(spark, tables_dir))


def epoch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report train accuracy, test accuracy and duration per run and epoch."""
    return history.epoch_report(
        _read_epochs(spark, tables_dir), _read_runs(spark, tables_dir)
    )


def accuracy_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each run's train and test accuracy by epoch in long format."""
    return history.accuracy_curves(_read_epochs(spark, tables_dir))


def best_epoch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each run's best test accuracy and the epoch that reached it."""
    return history.best_epoch(_read_epochs(spark, tables_dir))


def epoch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise each epoch's loss, learning rate, throughput and train/test accuracy gap."""
    return history.epoch_summary(
        _read_steps(spark, tables_dir), _read_epochs(spark, tables_dir)
    )


def hyperparameter_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank the learning rate, dropout and batch size settings by their best run."""
    return history.hyperparameter_leaderboard(
        _read_runs(spark, tables_dir), _read_epochs(spark, tables_dir)
    )


def merge_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge step and epoch logs into a history store by month and report each run's progress."""
    history_store = History.at(spark, new_shared_path(spark, "history"))
    history_store.merge(
        split_by_month(_read_steps(spark, tables_dir)),
        split_by_month(_read_epochs(spark, tables_dir)),
    )
    return history_store.progress()


def _read_steps(spark, tables_dir):
    return read_table(spark, tables_dir, "train_steps")


def _read_epochs(spark, tables_dir):
    return read_table(spark, tables_dir, "train_epochs")


def _read_runs(spark, tables_dir):
    return read_table(spark, tables_dir, "train_runs")
