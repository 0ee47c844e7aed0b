"""Exact deduplication by a tree merge of sorted digest runs, using only built-in expressions.

Every input partition has a rank and starts with one run: its distinct fingerprints, each with its
minimum id and row count. In round t, ``fan_in`` neighbouring ranks send their runs to the rank that
is a multiple of ``fan_in ** t``, as in a binomial reduction. Digests are range-partitioned with one
merge tree per range, so even the root merge is distributed over all tasks, and a text takes one
entry per run regardless of how many duplicates it has.

Entries merge only when the SHA-256 digest, the text length and an independent second hash all match.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixelmill.llm.frames import (
    join_skewed,
    select_and_deduplicate,
    get_shuffle_partitions,
    materialise,
)

FAN_IN = 8
RANGES_PER_PARTITION = 16
FINGERPRINT_COLUMNS = ["digest", "n_bytes", "witness"]
# Matches any whitespace run except a single space, which needs no replacement.
IRREGULAR_WHITESPACE_PATTERN = (
    r"(?:[\x09-\x0D]|\x20(?=[\x20\x09-\x0D]))[\x20\x09-\x0D]*"
)


def normalise_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace to one space, treating null as an empty string."""
    return F.regexp_replace(
        F.coalesce(text, F.lit("")), IRREGULAR_WHITESPACE_PATTERN, " "
    )


def mark_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    fan_in: int = FAN_IN,
    compare_texts: bool = True,
) -> DataFrame:
    """Return each row's id, ``keep_id``, ``group_size``, ``kept`` and binary SHA-256 ``digest``.

    Texts are compared after ``normalise_whitespace``, so null and empty texts form one group. The
    smallest id in each group is kept; a null id is kept only if the group has no other. Repeated
    rows are counted and returned once per occurrence. Other columns are ignored, and empty input
    produces empty output.

    ``compare_texts`` adds a byte-for-byte comparison within each group, which costs one shuffle of
    the texts and raises on a fingerprint collision.
    """
    texts = docs.select(
        F.col(id_column).alias("id"), normalise_whitespace(text_column).alias("text")
    )
    fingerprints = materialise(
        texts.select("id", *_fingerprint("text"), F.spark_partition_id().alias("rank"))
    )
    groups = materialise(merge_runs(fingerprints, fan_in))
    if compare_texts:
        _check_fingerprint_collisions(texts, groups)
    return join_skewed(
        fingerprints, groups, FINGERPRINT_COLUMNS, "group_size", "id"
    ).select(
        F.col("id").alias(id_column),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    compare_texts: bool = True,
) -> DataFrame:
    """Return exactly one row per text, as chosen by ``mark_exact_duplicates``, with all columns."""
    marked = mark_exact_duplicates(
        docs, id_column, text_column, compare_texts=compare_texts
    )
    key = F.struct(
        id_column, _digest(normalise_whitespace(text_column)).alias("digest")
    )
    return select_and_deduplicate(
        docs, key, marked.filter("kept").select(F.struct(id_column, "digest"))
    )


def merge_runs(fingerprints: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Reduce rows of ``id``, fingerprint and ``rank`` to ``keep_id`` and ``group_size`` per text."""
    if fan_in < 2:
        raise ValueError("a merge needs at least two runs")
    max_rank = fingerprints.agg(F.max("rank")).first()[0] or 0
    n_ranges = RANGES_PER_PARTITION * get_shuffle_partitions(fingerprints.sparkSession)
    leading_bits = F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("long")
    runs = (
        fingerprints.groupBy("rank", *FINGERPRINT_COLUMNS)
        .agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
        .withColumn("digest_range", F.shiftright(leading_bits * n_ranges, 32))
    )
    stride = 1
    while stride <= max_rank:
        stride *= fan_in
        runs = _merge_round(runs, stride)
    return runs.select(*FINGERPRINT_COLUMNS, "keep_id", "group_size")


def _merge_round(runs, stride):
    """Shuffle each run to its parent rank, then sort and merge entries with equal fingerprints."""
    parent_runs = runs.withColumn("rank", F.col("rank") - F.col("rank") % stride)
    run_window = Window.partitionBy("digest_range", "rank").orderBy(
        *FINGERPRINT_COLUMNS
    )
    peer_window = run_window.rangeBetween(Window.currentRow, Window.currentRow)
    merged = parent_runs.withColumns(
        {
            "keep_id": F.min("keep_id").over(peer_window),
            "group_size": F.sum("group_size").over(peer_window),
            "is_first": F.row_number().over(run_window) == F.rank().over(run_window),
        }
    )
    return merged.filter("is_first").drop("is_first")


def _digest(text):
    return F.unhex(F.sha2(text, 256))


def _fingerprint(text):
    exprs = (_digest(text), F.octet_length(text), F.xxhash64(text))
    return [expr.alias(name) for expr, name in zip(exprs, FINGERPRINT_COLUMNS)]


def _check_fingerprint_collisions(texts, groups):
    df = texts.select("id", "text", *_fingerprint("text"))
    duplicate_groups = groups.filter("group_size > 1")
    duplicates = join_skewed(
        df, duplicate_groups, FINGERPRINT_COLUMNS, "group_size", "id"
    )
    collision_flags = duplicates.groupBy(*FINGERPRINT_COLUMNS, "keep_id").agg(
        (F.min("text") != F.max("text")).alias("differ")
    )
    count, example_id = (
        collision_flags.filter("differ").agg(F.count("*"), F.min("keep_id")).first()
    )
    if count:
        raise ValueError(
            f"{count} fingerprints cover different texts, such as that of {example_id}"
        )
