"""Tests that streams and upserts give the same tables regardless of batching, restarts or replays."""

import pyarrow.parquet as pq
import pytest

from pixelmill.operators import features
from pixelmill.operators.dataset import valid_images
from pixelmill.plans import ingest
from pixelmill.plans.history import split_by_month
from pixelmill.sources import keyed_table
from pixelmill.sources.models import read_model
from pixelmill.sources.tables import read_stream, read_table, table_path
from pixelmill.streaming import images, monitors
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_rows,
    run_statement,
    read_rows,
    make_table,
)
from tests.test_ingest import expected_report


def simulate_file_arrivals(tables, table_name, input_dir):
    """Write a table as four Parquet files, yielding the input directory after every second file."""
    table = pq.read_table(table_path(tables, table_name))
    input_dir.mkdir()
    for part in range(4):
        pq.write_table(
            table[part::4],
            input_dir / f"{part}.parquet",
            use_deprecated_int96_timestamps=True,
        )
        if part % 2:
            yield str(input_dir)


def fail_once_after(monkeypatch, target, attr_name):
    """Patch a sink to fail once after writing, so that the restart replays the micro-batch."""
    original = getattr(target, attr_name)

    def write_then_fail(*args):
        original(*args)
        monkeypatch.setattr(target, attr_name, original)
        raise InterruptedError("made-up stop")

    monkeypatch.setattr(target, attr_name, write_then_fail)


@pytest.mark.parametrize(
    ("name", "follow", "read", "statement"),
    [
        (
            "eval_logits",
            monitors.follow_accuracy,
            monitors.read_accuracy,
            "stream_accuracy",
        ),
        (
            "train_steps",
            monitors.follow_hourly_loss,
            monitors.read_hourly_loss,
            "stream_loss_windows",
        ),
        (
            "train_epochs",
            monitors.follow_best_epoch,
            monitors.read_best_epoch,
            "stream_best_epoch",
        ),
    ],
)
def test_monitors_recover_from_failures(
    spark, awkward_tables, tmp_path, monkeypatch, name, follow, read, statement
):
    output_dir = f"{tmp_path}/out"
    for input_dir in simulate_file_arrivals(awkward_tables, name, tmp_path / "inbox"):
        stream_df = read_stream(spark, input_dir, name, files_per_trigger=1)
        fail_once_after(monkeypatch, keyed_table.KeyedTable, "upsert")
        with pytest.raises(Exception, match="made-up stop"):
            follow(stream_df, output_dir).awaitTermination()
        follow(stream_df, output_dir).awaitTermination()
    expected = run_statement(statement, awkward_tables).to_pylist()
    assert_same_rows(collect_rows(read(spark, output_dir)), expected)


def test_later_attempts_lower_then_retract_best_accuracy(spark, tmp_path):
    def process_batch(*entries):
        rows = [
            dict(zip(("epoch", "attempt", "test_accuracy"), entry), run_id="r")
            for entry in entries
        ]
        make_table(spark, "train_epochs", rows).write.mode("append").parquet(
            f"{tmp_path}/inbox"
        )
        stream_df = read_stream(spark, f"{tmp_path}/inbox", "train_epochs")
        monitors.follow_best_epoch(stream_df, f"{tmp_path}/out").awaitTermination()
        return monitors.read_best_epoch(spark, f"{tmp_path}/out").collect()

    assert process_batch((0, 0, 0.5), (1, 1, 0.9)) == [("r", 2, 1, 0.9)]
    assert process_batch((1, 2, 0.4), (1, 0, 0.99)) == [("r", 2, 0, 0.5)]
    assert process_batch((0, 1, None), (1, 3, float("nan"))) == []


def test_ingestion_recovers_from_failures(spark, awkward_tables, tmp_path, monkeypatch):
    output_dir = f"{tmp_path}/out"
    for input_dir in simulate_file_arrivals(
        awkward_tables, "record_files", tmp_path / "inbox"
    ):
        stream_df = read_stream(spark, input_dir, "record_files", files_per_trigger=1)
        fail_once_after(monkeypatch, ingest, "ingest_records")
        with pytest.raises(Exception, match="made-up stop"):
            images.ingest_records(stream_df, output_dir).awaitTermination()
        images.ingest_records(stream_df, output_dir).awaitTermination()
    expected = expected_report(read_rows(awkward_tables, "record_files"))
    assert_same_rows(
        collect_rows(ingest.build_ingest_report(spark, output_dir)), expected
    )


def test_scoring_resumes_without_duplicates(spark, awkward_tables, tmp_path):
    model = read_model(spark, awkward_tables, "compact")
    output_dir = f"{tmp_path}/out"
    classes_df = read_table(spark, awkward_tables, "class_names")
    for input_dir in simulate_file_arrivals(
        awkward_tables, "images", tmp_path / "inbox"
    ):
        for _ in range(2):
            stream_df = read_stream(spark, input_dir, "images", files_per_trigger=1)
            images.score_images(
                stream_df, model, classes_df, output_dir
            ).awaitTermination()
    batch_scores_df = features.score(
        valid_images(read_table(spark, awkward_tables, "images")), model
    )
    expected = collect_rows(features.decode_predictions(batch_scores_df, classes_df))
    assert_same_rows(collect_rows(images.read_predictions(spark, output_dir)), expected)


def test_split_by_month_uses_utc_boundaries(spark, awkward_tables):
    batches = [
        collect_rows(month_df)
        for month_df in split_by_month(read_table(spark, awkward_tables, "train_steps"))
    ]
    months = [
        {row["logged_at"].month if row["logged_at"] else 0 for row in rows}
        for rows in batches
    ]
    assert sorted(map(sorted, months)) == [[0], [3], [4], [5], [6]]
    assert sum(map(len, batches)) == len(read_rows(awkward_tables, "train_steps"))


def test_small_upserts_do_not_rewrite_or_shuffle_large_table(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MAX_PARTS", 2)
    schema = "run_id STRING, attempt INT"
    table = keyed_table.KeyedTable(spark, str(tmp_path), schema, ["run_id"], "attempt")
    table.upsert(spark.range(50_000).selectExpr("string(id) AS run_id", "0 AS attempt"))
    (base_part,) = table._parts()
    for attempt in range(1, 12):
        table.upsert(
            spark.range(attempt).selectExpr(
                "string(id) AS run_id", f"{attempt} AS attempt"
            )
        )
    assert table._parts()[-1] == base_part and len(table._parts()) <= 4
    assert len(table.superseded()) + len(table._parts()) == len(
        list(tmp_path.glob("*/"))
    )
    assert dict(table.read().groupBy("attempt").count().collect()) == {
        0: 49_989,
        11: 11,
    }

    runs_df = spark.range(10, 12).selectExpr("string(id) AS run_id")
    filtered_df = table.read(lambda df: monitors._filter_epochs_by_runs(runs_df, df))
    assert "PushedFilters: [In(run_id" in get_executed_plan(filtered_df)
    assert sorted(filtered_df.collect()) == [("10", 11), ("11", 0)]
