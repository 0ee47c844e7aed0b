"""Upserts into plain Parquet."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pixelmill.operators.relational import get_latest_records
from pixelmill.session import create_small_dataframe
from pixelmill.sources import folders

MAX_PARTS = 8
# Compact a part only when the combined size of newer parts reaches this fraction of its size.
COMPACTION_RATIO = 0.5
CHANGES, MERGED_SINCE = "changes", "since"


@dataclass(frozen=True)
class KeyedTable:
    """Merge-on-read table that keeps the row with the highest ``version`` for each key.

    Each upsert is written as a separate part; upserts are idempotent and may arrive out of order.
    Above ``MAX_PARTS``, the newest parts of similar size are compacted. This keeps write
    amplification logarithmic, and small upserts never rewrite a large history.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    version: str

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> DataFrame:
        """Return the latest row per key, applying ``key_filter`` before the shuffle."""
        parts = self._parts()
        df = key_filter(self._rows(parts))
        return get_latest_records(df, self.keys, self.version) if len(parts) > 1 else df

    def upsert(self, rows: DataFrame) -> None:
        """Insert rows with new keys and update existing rows if the incoming version is higher."""
        self._write(rows, CHANGES)
        parts = self._parts()
        if len(parts) > MAX_PARTS:
            sizes = [folders.size(self.spark, part) for part in parts]
            count = 1
            while (
                count < len(parts)
                and sum(sizes[:count]) >= COMPACTION_RATIO * sizes[count]
            ):
                count += 1
            self._merge(parts[:count])

    def compact(self) -> None:
        """Compact all parts into a single plain Parquet table with one row per key."""
        self._merge(self._parts())

    def superseded(self) -> list[str]:
        """Return directories replaced by compaction, safe to delete once active readers finish."""
        active_parts = set(self._parts())
        version_dirs = folders.iter_complete_versions(self.spark, self.path)
        return [path for path in version_dirs if path not in active_parts]

    def _parts(self):
        """Return the active parts, newest first.

        A compacted part's name records the oldest version it covers.
        """
        parts = []
        for path in folders.iter_versions(self.spark, self.path):
            is_covered = parts and folders.version_number(
                path
            ) >= _oldest_covered_version(parts[-1])
            if not is_covered and folders.is_complete(self.spark, path):
                parts.append(path)
                if _oldest_covered_version(path) == 0:
                    break
        return parts

    def _rows(self, parts):
        if not parts:
            return create_small_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*parts)

    def _merge(self, parts):
        if len(parts) > 1:
            self._write(
                self._rows(parts), f"{MERGED_SINCE}{_oldest_covered_version(parts[-1])}"
            )

    def _write(self, rows, tag):
        # Sort by key so selective reads can skip most of a part using Parquet statistics.
        with folders.new_version(self.spark, self.path, tag) as version_dir:
            latest_df = get_latest_records(rows, self.keys, self.version)
            latest_df.sortWithinPartitions(*self.keys).write.parquet(version_dir)


def _oldest_covered_version(part):
    tag = part.rpartition("-")[2]
    return (
        folders.version_number(part)
        if tag == CHANGES
        else int(tag.removeprefix(MERGED_SINCE))
    )
