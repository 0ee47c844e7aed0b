"""Read and write indexed web archives (WARC).

Writing produces ``archives/*.warc.gz`` and a Parquet ``index`` with the file, offset, length, URL
and digest of every record. Reading takes a selection of index rows, sorts them by offset and
coalesces nearby records into one range read, so its cost scales with the selection.

Tasks open the archives with ``pyarrow.fs``, which supports mounted folders, HDFS and object stores.
Each task attempt writes its own files, and Spark commits the index rows of only one attempt, so
orphan files from a lost executor are never indexed or read.
"""

import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pixelmill.llm import warc_format
from pixelmill.llm.frames import (
    join_skewed,
    get_shuffle_partitions,
    materialise,
    text_or_empty,
    slice_text_batches,
)
from pixelmill.sources import folders
from pixelmill.tasks import map_in_arrow

MIN_REVISIT_BYTES = 1000
MAX_ARCHIVE_BYTES = 2**30
MAX_GAP_BYTES = 64 * 2**10
MAX_READ_BYTES = 4 * 2**20
INDEX_SCHEMA = (
    "page_id BIGINT, url STRING, record_type STRING, payload_digest STRING, "
    "file STRING, offset BIGINT, length BIGINT"
)
RECORD_SCHEMA = (
    "page_id BIGINT, url STRING, record_type STRING, refers_to BIGINT, payload_bytes BIGINT, "
    "payload_digest STRING, payload BINARY"
)


class Extent(NamedTuple):
    """The byte range of a record within an archive file."""

    file: str
    start: int
    end: int


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    max_archive_bytes: int = MAX_ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per ``page_id, url, html`` row to a new folder and return the index.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the largest ``page_id`` is written
    as a response and the others as revisits of it. Null html becomes an empty payload. Duplicate
    rows each get a record, and a row with a null id is never the target of a revisit. The index
    stores URLs unchanged; headers escape control characters and spaces, and use ``about:blank`` for
    a missing URL. Other columns are ignored, and empty input produces an empty index. Records are
    timestamped with ``captured_at``, which defaults to the current time.
    """
    spark = pages.sparkSession
    archives_path = f"{output_dir}/archives"
    folders.create_folder(spark, archives_path)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    writer = _ArchiveWriter(
        folders.qualify_path(spark, archives_path),
        date,
        max_archive_bytes,
        _ddl_to_arrow_schema(INDEX_SCHEMA),
    )
    index_df = map_in_arrow(
        _mark_revisits(pages, min_revisit_bytes), writer.write, INDEX_SCHEMA
    )
    index_df.write.parquet(f"{output_dir}/index")
    return read_index(spark, output_dir)


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the index written by ``write_archives``; filter it to select records."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{archive_dir}/index")


def read_records(
    index_df: DataFrame,
    archive_dir: str,
    max_gap_bytes: int = MAX_GAP_BYTES,
    max_read_bytes: int = MAX_READ_BYTES,
) -> DataFrame:
    """Parse one ``RECORD_SCHEMA`` row from the archives for each row of ``index_df``.

    Archives are partitioned into splits of ``max_read_bytes``, so a large file is read in parallel.
    A corrupt record raises an error.
    """
    spark = index_df.sparkSession
    extents = index_df.selectExpr("file", "offset AS start", "offset + length AS end")
    split_id = F.expr(f"start div {max_read_bytes}")
    repartitioned_df = extents.repartition(
        get_shuffle_partitions(spark), "file", split_id
    )
    folder = folders.qualify_path(spark, f"{archive_dir}/archives")
    reader = partial(
        _read_partition,
        folder,
        max_gap_bytes,
        max_read_bytes,
        _ddl_to_arrow_schema(RECORD_SCHEMA),
    )
    return map_in_arrow(
        repartitioned_df.sortWithinPartitions("file", "start"), reader, RECORD_SCHEMA
    )


def coalesce(
    extents: Iterable[Extent], max_gap: int, max_read: int
) -> Iterator[list[Extent]]:
    """Group one file's sorted extents so each group can be fetched with a single range read."""
    group = []
    for extent in extents:
        if group and (
            extent.start - group[-1].end > max_gap
            or extent.end - group[0].start > max_read
        ):
            yield group
            group = []
        group.append(extent)
    if group:
        yield group


def _mark_revisits(pages, min_revisit_bytes):
    # Deduplicate on SHA-256, since SHA-1 is vulnerable to collision attacks.
    payloads = pages.select(
        F.col("page_id").cast("long"),
        "url",
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    payload_groups = payloads.groupBy("content").agg(
        F.max("page_id").alias("response_id"), F.count("*").alias("n_pages")
    )
    duplicates = materialise(payload_groups.where("n_pages > 1"))
    joined_df = join_skewed(
        payloads, duplicates, ["content"], "n_pages", "page_id", "left"
    )
    is_revisit = (
        f"length(payload) >= {min_revisit_bytes} AND NOT page_id <=> response_id"
    )
    refers_to = f"if({is_revisit}, response_id, NULL) AS refers_to"
    return joined_df.selectExpr("page_id", "url", "payload", refers_to)


class _ArchiveWriter(NamedTuple):
    """Streams one partition's pages into archive files and yields their index rows."""

    folder: str
    date: str
    max_archive_bytes: int
    schema: pa.Schema

    def write(self, batches):
        filesystem, root = _resolve_filesystem(self.folder)
        slices = slice_text_batches(batches, "payload")
        for first_slice in slices:
            filename = f"{uuid.uuid4().hex}.warc.gz"
            with filesystem.open_output_stream(
                f"{root}/{filename}", compression=None
            ) as archive:
                for pages in chain([first_slice], slices):
                    yield self.append(archive, filename, pages)
                    if archive.tell() >= self.max_archive_bytes:
                        break

    def append(self, archive, filename, pages):
        index_rows = []
        buffer = bytearray()
        start = archive.tell()
        for page_id, url, payload, refers_to in _rows(pages):
            record = warc_format.build_record(page_id, url, payload, refers_to)
            member = warc_format.serialise(record, self.date)
            location = (filename, start + len(buffer), len(member))
            index_rows.append(
                (page_id, url, record.record_type, record.payload_digest, *location)
            )
            buffer += member
        archive.write(buffer)
        return _to_record_batch(index_rows, self.schema)


def _read_partition(folder, max_gap, max_read, schema, batches):
    extents = (Extent(*row) for batch in batches for row in _rows(batch))
    records, batch_bytes = [], 0
    for member in _fetch_extents(folder, extents, max_gap, max_read):
        records.append(warc_format.parse_record(member))
        batch_bytes += len(member) + records[-1].payload_bytes
        if batch_bytes >= max_read:
            yield _to_record_batch(records, schema)
            records, batch_bytes = [], 0
    if records:
        yield _to_record_batch(records, schema)


def _fetch_extents(folder, extents, max_gap, max_read):
    filesystem, root = _resolve_filesystem(folder)
    for filename, file_extents in groupby(extents, lambda extent: extent.file):
        with filesystem.open_input_file(f"{root}/{filename}") as archive:
            for group in coalesce(file_extents, max_gap, max_read):
                offset = group[0].start
                buffer = archive.read_at(group[-1].end - offset, offset)
                yield from (
                    buffer[extent.start - offset : extent.end - offset]
                    for extent in group
                )


def _resolve_filesystem(folder):
    return fs.FileSystem.from_uri(quote(folder, safe=":/@"))


def _ddl_to_arrow_schema(ddl):
    return to_arrow_schema(StructType.fromDDL(ddl))


def _rows(batch):
    return zip(*(column.to_pylist() for column in batch.columns))


def _to_record_batch(rows, schema):
    return pa.record_batch([list(column) for column in zip(*rows)], schema=schema)
