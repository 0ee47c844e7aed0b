from collections import defaultdict

import pytest

from pixelmill.llm import sharding
from tests.llm.corpora import (
    DOC_SCHEMA,
    make_dataframe,
    make_documents,
    generate_text,
    collect_sorted_tuples,
)


def expected_shards(rows, max_bytes, prefix=""):
    """Assign shard names to (ID, hash bits, byte size) rows by recursively splitting buckets."""
    if (
        sum(size for *_, size in rows) <= max_bytes
        or len({bits for _, bits, _ in rows}) == 1
    ):
        return [(doc_id, f"s{prefix}") for doc_id, *_ in rows]
    children = (
        (prefix + bit, [row for row in rows if row[1][len(prefix)] == bit])
        for bit in "01"
    )
    return [
        assignment
        for child_prefix, child_rows in children
        for assignment in expected_shards(child_rows, max_bytes, child_prefix)
    ]


@pytest.mark.parametrize("max_broadcast_shards", [0, 1000])
def test_shard_assignments_match_recursive_splitting(
    spark, monkeypatch, max_broadcast_shards
):
    monkeypatch.setattr(sharding, "MAX_BROADCAST_SHARDS", max_broadcast_shards)
    monkeypatch.setattr(sharding, "BITS_PER_PASS", 5)
    docs = make_documents(
        spark, [None, "", "é" * 5000, *(generate_text(i, i % 50) for i in range(300))]
    )
    hashed = docs.select(
        "doc_id", sharding._shard_hash(docs, ["doc_id"]), "text"
    ).collect()
    rows = [
        (doc_id, f"{bits:063b}", len((text or "").encode()))
        for doc_id, bits, text in hashed
    ]
    shards = sharding.plan_shards(docs, max_bytes=2000)
    assigned = sharding.assign_shards(docs, shards).select("doc_id", "shard")
    assert sorted(collect_sorted_tuples(assigned)) == sorted(
        expected_shards(rows, 2000)
    )
    assert collect_sorted_tuples(
        shards.filter("oversized").select("n_rows", "n_bytes")
    ) == [(1, 10_000)]


def test_write_shards_preserves_rows_and_respects_size_limit_with_hot_key(
    spark, tmp_path
):
    sources = ["hot"] * 100 + [None] * 5 + [f"site{i % 30}" for i in range(90)]
    rows = [(i, "x" * 100, source, "old", i) for i, source in enumerate(sources)]
    rows += [rows[-1], (None, None, None, None, None)]
    docs = make_dataframe(
        spark, rows, f"{DOC_SCHEMA}, source STRING, shard STRING, hash INT"
    )
    written = sharding.write_shards(
        docs, str(tmp_path), max_bytes=1500, keys=["source"]
    )
    assert collect_sorted_tuples(written.drop("shard")) == collect_sorted_tuples(
        docs.drop("shard")
    )
    shard_sizes = defaultdict(int)
    shards_by_source = defaultdict(set)
    for row in written.collect():
        shard_sizes[row.shard] += len(row.text or "")
        shards_by_source[row.source].add(row.shard)
    assert max(shard_sizes.values()) <= 1500
    assert [
        source for source, shards in shards_by_source.items() if len(shards) > 1
    ] == ["hot"]
    assert len(list(tmp_path.glob("rows/*/*.parquet"))) == len(shard_sizes)
    manifest = spark.read.parquet(f"{tmp_path}/directory")
    assert (
        dict(collect_sorted_tuples(manifest.select("shard", "n_bytes"))) == shard_sizes
    )


def test_write_shards_uses_one_task_per_shard_for_uniform_keys(spark, tmp_path):
    docs = spark.range(3000).selectExpr("id AS doc_id", "'0123456789' AS text")
    sharding.write_shards(docs, str(tmp_path), max_bytes=1000)
    task_ids = [path.name.split("-")[1] for path in tmp_path.glob("rows/*/*.parquet")]
    assert len(set(task_ids)) == len(task_ids) >= 30


def test_write_shards_handles_empty_input(spark, tmp_path):
    assert (
        sharding.write_shards(make_dataframe(spark, []), str(tmp_path)).collect() == []
    )
