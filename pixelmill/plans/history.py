"""Incremental updates to training history from late, duplicated or replayed log batches."""

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelmill.operators.history import EPOCH_KEY, STEP_KEY, run_progress
from pixelmill.schemas import TABLE_SCHEMAS
from pixelmill.session import run_concurrently
from pixelmill.sources.keyed_table import KeyedTable

SECONDS_PER_DAY = 86_400


class History(NamedTuple):
    """Tables holding the latest attempt of each step and epoch, for every run."""

    steps: KeyedTable
    epochs: KeyedTable

    @classmethod
    def at(cls, spark: SparkSession, history_dir: str) -> "History":
        """Open the history stored in ``history_dir``; it is empty if the directory is new."""
        return cls(
            KeyedTable(
                spark,
                f"{history_dir}/steps",
                TABLE_SCHEMAS["train_steps"],
                STEP_KEY,
                "attempt",
            ),
            KeyedTable(
                spark,
                f"{history_dir}/epochs",
                TABLE_SCHEMAS["train_epochs"],
                EPOCH_KEY,
                "attempt",
            ),
        )

    def merge(
        self, steps: Iterable[DataFrame] = (), epochs: Iterable[DataFrame] = ()
    ) -> None:
        """Upsert batches of step and epoch logs. Merging is idempotent and order-independent."""
        merges = (partial(_merge, *args) for args in zip(self, (steps, epochs)))
        run_concurrently(self.steps.spark, *merges)

    def compact(self) -> None:
        """Compact each table into a single part, so later reads avoid a shuffle."""
        run_concurrently(self.steps.spark, self.steps.compact, self.epochs.compact)

    def progress(self) -> DataFrame:
        """Return the training progress of each run."""
        return run_progress(self.steps.read(), self.epochs.read())


def split_by_month(log: DataFrame) -> list[DataFrame]:
    """Split a log into one batch per UTC month of ``logged_at``, and one for any null timestamps."""
    unix_day = F.floor(F.unix_seconds("logged_at") / SECONDS_PER_DAY).cast("int")
    months = log.select(F.trunc(F.date_from_unix_date(unix_day), "month")).distinct()
    return [
        log.filter(_month_filter(month)) for (month,) in months.collect()
    ]  # only 12 rows per year


def _month_filter(month):
    """Build a timestamp range predicate that can be pushed down to skip other months."""
    if month is None:
        return F.col("logged_at").isNull()
    start = datetime(month.year, month.month, 1, tzinfo=UTC)
    end = (start + timedelta(days=31)).replace(day=1)
    return (F.col("logged_at") >= start) & (F.col("logged_at") < end)


def _merge(table, batches):
    for batch in batches:
        table.upsert(batch)
