"""Test batch file decoding and image table validation."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from pixelmill.plans import ingest
from pixelmill.queries import dataset, streams
from pixelmill.sources.models import read_model
from pixelmill.sources.tables import read_table
from tests import awkward, brute_force
from tests.support import assert_same_rows, collect_rows, read_rows, make_table


def is_good(record):
    return len(record) == 3073 and record[0] < 10


def expected_report(file_rows):
    return [
        {
            "file_path": path,
            "split": split,
            "n_accepted": sum(map(is_good, records)),
            "n_bad_label": sum(
                len(record) == 3073 and record[0] > 9 for record in records
            ),
            "tail_bytes": sum(len(record) % 3073 for record in records),
            "pixel_sum": sum(sum(record[1:]) for record in records if is_good(record)),
        }
        for path, (split, records) in brute_force.parse_batch_files(file_rows).items()
    ]


def read_ingested_tables(spark, output_dir):
    return {
        name: collect_rows(ingest.read_ingested(spark, str(output_dir), name))
        for name in ingest.INGESTED_TABLES
    }


def assert_same_contents(actual, expected):
    for name, rows in expected.items():
        assert_same_rows(actual[name], rows)


def write_file(path, seeds):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(b"".join(awkward.make_record(seed % 10, seed) for seed in seeds))


def test_ingests_every_valid_record_as_an_image(spark, tables):
    files = brute_force.parse_batch_files(read_rows(tables, "record_files"))
    expected = [
        {
            "file_path": path,
            "record_index": record_index,
            "split": split,
            "label": record[0],
            "data": list(record[1:]),
        }
        for path, (split, records) in files.items()
        for record_index, record in enumerate(records)
        if is_good(record)
    ]
    actual = collect_rows(dataset.ingest_image_records(spark, tables))
    assert len({row.pop("image_id") for row in actual}) == len(actual)
    assert_same_rows(actual, expected)


def test_streaming_ingest_reports_every_batch_file(spark, tables):
    expected = expected_report(read_rows(tables, "record_files"))
    assert_same_rows(
        collect_rows(streams.stream_ingest_records(spark, tables)), expected
    )


def test_images_and_quarantine_reconcile_with_source_files(spark, tmp_path):
    file_rows = awkward.record_file_rows()
    ingest.ingest_records(make_table(spark, "record_files", file_rows), str(tmp_path))
    ingested = read_ingested_tables(spark, tmp_path)
    assert {path.name for path in tmp_path.glob("images/*/")} == {
        "split=train",
        "split=test",
    }
    rejected = ingested["quarantine"]
    assert {
        (row["file_path"], row["record_index"], row["reason"]) for row in rejected
    } == {
        ("with space/data_batch_002.bin", 1, "bad_label"),
        ("with space/data_batch_002.bin", 3, "incomplete"),
        ("test_batch.bin", 2, "bad_label"),
        ("b/test_batch.bin", 0, "incomplete"),
    }
    encoded = [
        row | {"record": bytes([row["label"], *row["image"]["data"]])}
        for row in ingested["images"]
    ]
    all_rows = sorted(
        encoded + ingested["quarantine"], key=lambda row: row["record_index"]
    )
    for path, (_, expected) in brute_force.parse_batch_files(file_rows).items():
        assert [
            row["record"] for row in all_rows if row["file_path"] == path
        ] == expected


def test_ingest_is_idempotent_and_order_independent(spark, tmp_path):
    file_rows = awkward.record_file_rows()
    ingest.ingest_records(make_table(spark, "record_files", file_rows), f"{tmp_path}/a")
    expected = read_ingested_tables(spark, tmp_path / "a")
    for subdir in ("a", "b"):
        ingest.ingest_records(
            make_table(spark, "record_files", file_rows[::-1]), f"{tmp_path}/{subdir}"
        )
        assert_same_contents(read_ingested_tables(spark, tmp_path / subdir), expected)


def test_incremental_ingest_preserves_ids_and_recovers_from_partial_write(
    spark, tmp_path, monkeypatch
):
    file_rows = awkward.record_file_rows()
    original_append = ingest._append

    def simulate_partial_write(df, output_dir, name, *partition_by):
        if name == "completed":
            raise InterruptedError
        original_append(
            df if name == "files" else df.filter("record_index < 2"),
            output_dir,
            name,
            *partition_by,
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ingest, "_append", simulate_partial_write)
        ingest.ingest_records(
            make_table(spark, "record_files", file_rows[:4]), str(tmp_path)
        )
    partial_images = read_ingested_tables(spark, tmp_path)["images"]
    for batch in (file_rows[2:], file_rows):
        ingest.ingest_records(make_table(spark, "record_files", batch), str(tmp_path))
    final_images = read_ingested_tables(spark, tmp_path)["images"]
    assert all(row in final_images for row in partial_images)
    assert len({row["image_id"] for row in final_images}) == len(final_images)
    assert_same_rows(
        collect_rows(ingest.build_ingest_report(spark, str(tmp_path))),
        expected_report(file_rows),
    )


def test_quarantines_redelivered_file_with_changed_content(spark, tmp_path):
    def make_file_version(minute):
        content = awkward.make_record(minute, minute) * minute
        return {
            "file_path": "test_batch.bin",
            "file_bytes": content,
            "modified_at": awkward.make_timestamp(minute),
        }

    for minutes in ([3, 2], [1, 2, 3]):
        ingest.ingest_records(
            make_table(spark, "record_files", map(make_file_version, minutes)),
            str(tmp_path),
        )
    ingested = read_ingested_tables(spark, tmp_path)
    assert [row["label"] for row in ingested["images"]] == [2, 2]
    rejected = sorted(
        (row["record"][0], row["reason"]) for row in ingested["quarantine"]
    )
    assert rejected == [(label, "changed_file") for label in (1, 3, 3, 3)]


def test_validation_stores_every_row_unchanged(spark, awkward_tables, tmp_path):
    images_df = read_table(spark, awkward_tables, "images")
    valid_df, invalid_df = ingest.validate_images(images_df, str(tmp_path))
    assert {path.name for path in tmp_path.glob("examples/*/")} == {
        "split=train",
        "split=test",
    }
    assert valid_df.count() == len(
        brute_force.examples(awkward_tables, "train", "test")
    )
    assert invalid_df.select("status").distinct().count() == 6
    assert_same_rows(
        collect_rows(valid_df.unionByName(invalid_df.drop("status"))),
        collect_rows(images_df),
    )


def test_validation_checks_schema_before_writing(spark, awkward_tables, tmp_path):
    images_df = read_table(spark, awkward_tables, "images")
    invalid_schema_df = images_df.drop("split").withColumn(
        "label", F.col("label").cast("string")
    )
    with pytest.raises(
        ValueError, match="split is missing.*label is string but should be int"
    ):
        ingest.validate_images(invalid_schema_df, str(tmp_path))
    assert not list(tmp_path.iterdir())
