"""Size-bounded sharding by extendible hashing (Fagin et al., 1979), using only Spark built-ins.

A shard holds the rows whose hash starts with its prefix. All rows start in one bucket, and a bucket
is split on its next bit only if it exceeds the byte limit. Shards therefore depend only on the
rows, and adding rows to a corpus splits only the shards that overflow.

The leading ``KEY_BITS`` of the hash come from the key and the rest from the whole row. Rows with
the same key are co-located as long as they fit, and a hot key is split like any other bucket.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelmill.llm.frames import row_hash, materialise
from pixelmill.sources.folders import Scratch

MAX_SHARD_BYTES = 64 * 2**20
HASH_BITS = 63
KEY_BITS = 36
BITS_PER_PASS = 12
MAX_BROADCAST_SHARDS = 100_000


def plan_shards(
    docs: DataFrame,
    max_bytes: int = MAX_SHARD_BYTES,
    keys: Sequence[str] = ("doc_id",),
    text_column: str = "text",
) -> DataFrame:
    """Return one row per non-empty shard: ``shard, depth, prefix, n_rows, n_bytes, oversized``.

    A row's size is the UTF-8 byte length of its text, or zero for null. Null keys are treated like
    any other key. A single row and its exact duplicates cannot be split: if they exceed
    ``max_bytes`` they get their own shard, flagged ``oversized``. An empty table has no shards.
    """
    if max_bytes < 1:
        raise ValueError("a shard must hold at least one byte")
    row_sizes = docs.select(
        _shard_hash(docs, keys), F.octet_length(text_column).alias("n_bytes")
    )
    sizes_by_hash = row_sizes.groupBy("hash").agg(
        F.count("*").alias("n_rows"),
        F.coalesce(F.sum("n_bytes"), F.lit(0)).alias("n_bytes"),
    )
    with Scratch(docs.sparkSession) as scratch:
        pending, leaves = materialise(sizes_by_hash, scratch), []
        for first in range(0, HASH_BITS, BITS_PER_PASS):
            last = min(first + BITS_PER_PASS, HASH_BITS)
            buckets = materialise(
                _compute_bucket_sizes(pending, first, last, max_bytes), scratch
            )
            leaves.append(_select_leaf_buckets(buckets))
            split_prefixes = buckets.filter(f"splits AND depth = {last}").select(
                "prefix"
            )
            if split_prefixes.isEmpty():
                break
            pending = pending.join(
                split_prefixes, _hash_prefix(last) == F.col("prefix"), "left_semi"
            )
        shards = reduce(DataFrame.unionByName, leaves).selectExpr(
            "concat('s', lpad(bin(prefix), depth, '0')) AS shard",
            *("depth", "prefix", "n_rows", "n_bytes"),
            f"n_bytes > {max_bytes} AS oversized",
        )
        return materialise(shards)


def assign_shards(
    docs: DataFrame, shards: DataFrame, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add or replace the ``shard`` column, using the ``plan_shards`` result for the same table.

    The directory is indexed by just enough hash bits to have a few slots per shard. A shallower
    shard spans several slots; the rare deeper ones share a slot and are distinguished by prefix.
    """
    n_shards, max_depth = shards.agg(F.count("*"), F.max("depth")).first()
    bits = min(max_depth or 0, n_shards.bit_length() + 1)
    slots = f"""CASE WHEN depth > {bits} THEN array(shiftright(prefix, depth - {bits}))
        ELSE sequence(shiftleft(prefix, {bits} - depth), shiftleft(prefix + 1, {bits} - depth) - 1)
        END"""
    directory = shards.select(
        F.explode(F.expr(slots)).alias("slot"), "depth", "prefix", "shard"
    )
    directory = directory.hint(
        "broadcast" if n_shards <= MAX_BROADCAST_SHARDS else "shuffle_hash"
    )
    hashed_df = docs.select(
        _shard_hash(docs, keys), F.struct("*").dropFields("shard").alias("row")
    )
    join_condition = (_hash_prefix(bits) == F.col("slot")) & F.expr(
        f"shiftright(hash, {HASH_BITS} - depth) = prefix"
    )
    return hashed_df.join(directory, join_condition, "left").select("row.*", "shard")


def write_shards(
    docs: DataFrame,
    output_dir: str,
    max_bytes: int = MAX_SHARD_BYTES,
    keys: Sequence[str] = ("doc_id",),
    text_column: str = "text",
) -> DataFrame:
    """Write one Parquet file per shard under ``rows`` and the shard plan under ``directory``.

    Returns the rows as read back, with their ``shard``. Neither folder may already exist. There are
    more tasks than shards, so a task's work is bounded by ``max_bytes`` rather than corpus size.
    """
    spark = docs.sparkSession
    shards = plan_shards(docs, max_bytes, keys, text_column)
    sharded_df = assign_shards(docs, shards, keys)
    path = f"{output_dir}/rows"
    bits = max(1, shards.count().bit_length())
    repartitioned_df = sharded_df.repartitionById(2**bits, _writer_partition(bits))
    repartitioned_df.write.partitionBy("shard").parquet(path, compression="zstd")
    shards.write.parquet(f"{output_dir}/directory")
    return spark.read.schema(sharded_df.schema).parquet(path)


def _shard_hash(docs, keys):
    row_bits = HASH_BITS - KEY_BITS
    key_hash = F.shiftrightunsigned(F.xxhash64(*keys), 64 - KEY_BITS)
    content_hash = F.shiftrightunsigned(row_hash(docs), 64 - row_bits)
    return (F.shiftleft(key_hash, row_bits) + content_hash).alias("hash")


def _writer_partition(bits):
    """Map each shard to a partition id by its prefix.

    Shards deeper than ``bits`` are hashed instead, since a hot key's shards share leading bits.
    """
    return F.expr(
        f"""int(if(length(shard) - 1 <= {bits},
        conv(rpad(substr(shard, 2), {bits}, '0'), 2, 10), pmod(xxhash64(shard), {2**bits})))"""
    )


def _hash_prefix(depth):
    return F.shiftright("hash", HASH_BITS - depth)


def _compute_bucket_sizes(sizes_by_hash, first, last, max_bytes):
    """Aggregate non-empty buckets at depths ``first`` to ``last`` to decide splits in one pass."""
    totals = [F.sum(name).alias(name) for name in ("n_rows", "n_bytes")]
    deepest = sizes_by_hash.groupBy(_hash_prefix(last).alias("finest")).agg(
        *totals, F.min("hash").alias("low"), F.max("hash").alias("high")
    )
    ancestors = deepest.withColumn(
        "depth", F.explode(F.sequence(F.lit(first), F.lit(last)))
    )
    buckets = ancestors.groupBy(
        "depth", F.expr(f"shiftright(finest, {last} - depth) AS prefix")
    )
    needs_split = (F.sum("n_bytes") > max_bytes) & (F.min("low") < F.max("high"))
    return buckets.agg(*totals, needs_split.alias("splits"))


def _select_leaf_buckets(buckets):
    """Return the unsplit buckets that are either the root or a child of a split bucket."""
    child_buckets = buckets.filter("splits").selectExpr(
        "depth + 1 AS depth", "explode(array(2 * prefix, 2 * prefix + 1)) AS prefix"
    )
    unsplit_buckets = buckets.filter("NOT splits")
    return unsplit_buckets.join(
        child_buckets, ["depth", "prefix"], "left_semi"
    ).unionByName(unsplit_buckets.filter("depth = 0"))
