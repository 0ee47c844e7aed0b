import hashlib
import re

import pytest
from pyspark.sql import functions as F

from pixelmill.llm import dedup
from tests.llm.corpora import (
    DOC_SCHEMA,
    collect_by_id,
    make_dataframe,
    make_documents,
    generate_text,
    collect_sorted_tuples,
)
from tests.support import count_nodes, get_executed_plan


def test_duplicate_groups_match_brute_force_with_multiple_rounds_and_skew(spark):
    long_text = generate_text(0, 200_000)
    texts = [
        None,
        "",
        " ",
        "\t\n",
        "a b",
        "a  b",
        "a\x0b\r\nb",
        "a \tb",
        " a b",
        "A b",
        "a\xa0b",
    ]
    texts += [
        long_text,
        long_text + "!",
        long_text.replace(" ", "\n"),
        *(generate_text(i % 40, 5) for i in range(200)),
    ]
    texts += ["hot text"] * 350
    rows = collect_by_id(
        dedup.mark_exact_duplicates(
            make_documents(spark, texts, partitions=9), fan_in=2
        )
    )
    normalized = [re.sub(r"[ \t-\r]+", " ", text or "") for text in texts]
    assert len(rows) == len(texts)
    for doc_id, text in enumerate(normalized):
        keep_id = normalized.index(text)
        digest = hashlib.sha256(text.encode()).digest()
        assert tuple(rows[doc_id].values()) == (
            doc_id,
            keep_id,
            normalized.count(text),
            doc_id == keep_id,
            digest,
        )


def test_merge_runs_uses_logarithmic_rounds_and_no_python_udfs(spark):
    fingerprints = spark.range(17).selectExpr(
        "id",
        "unhex('00000001') AS digest",
        "1 AS n_bytes",
        "1L AS witness",
        "int(id) AS rank",
    )
    merged = dedup.merge_runs(fingerprints, fan_in=4)
    plan = get_executed_plan(merged)
    assert (count_nodes(plan, "Window"), "Python" in plan) == (3, False)
    assert collect_sorted_tuples(merged.select("keep_id", "group_size")) == [(0, 17)]


def test_digest_collision_does_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(dedup, "_digest", lambda text: F.lit(b"same"))
    marked = dedup.mark_exact_duplicates(make_documents(spark, ["one", "two", "one"]))
    assert collect_sorted_tuples(marked.select("doc_id", "keep_id")) == [
        (0, 0),
        (1, 1),
        (2, 0),
    ]


def test_full_fingerprint_collision_raises(spark, monkeypatch):
    original_fingerprint = dedup._fingerprint
    monkeypatch.setattr(
        dedup, "_fingerprint", lambda text: original_fingerprint(F.left(text, F.lit(1)))
    )
    with pytest.raises(ValueError, match="different texts"):
        dedup.mark_exact_duplicates(make_documents(spark, ["two", "ten"]))


def test_dedup_keeps_one_full_row_per_text_with_nulls_duplicates_and_conflicting_columns(
    spark,
):
    schema = f"{DOC_SCHEMA}, keep_id STRING, digest INT, row MAP<INT, INT>"
    rows = [(5, "a", "x", 1, {1: 2})] * 2 + [
        (None, "a", "y", 2, None),
        (None, "b", None, 3, None),
    ]
    docs = make_dataframe(spark, rows, schema)
    deduped = dedup.drop_exact_duplicates(docs)
    assert (deduped.columns, collect_sorted_tuples(deduped)) == (
        docs.columns,
        [rows[0], rows[3]],
    )


def test_dedup_handles_empty_input(spark):
    assert dedup.drop_exact_duplicates(make_dataframe(spark, [])).collect() == []
