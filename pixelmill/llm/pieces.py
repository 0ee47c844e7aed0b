"""SentencePiece encoding and decoding of whole texts.

Texts are split into words, which ``lattice`` encodes. Frequent words are encoded once and broadcast
as a size-limited lexicon. Texts are then dictionary-encoded and packed into blocks, each of which
lists its rare words (those missing from the lexicon). A single shuffle distributes the blocks; rare
words are encoded within each partition, and the word indices are replaced by token ids.
"""

import math
from functools import cached_property, lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pixelmill.llm import lattice
from pixelmill.llm.frames import (
    SLICE_BYTES,
    slice_by_size,
    materialise,
    text_or_empty,
    slice_text_batches,
)
from pixelmill.llm.piece_model import PieceModel
from pixelmill.session import parallelism
from pixelmill.sources.folders import Scratch
from pixelmill.tasks import arrow_udf, map_in_arrow

MAX_LEXICON_BYTES = 128 * 2**20
MAX_BUFFERED_WORDS = 500_000
IDS_PER_SLICE = SLICE_BYTES // 4
# Sized to avoid spilling: a task sorts the edges of all its words, about 10 KB per word.
LATTICES_PER_TASK = 10_000
WORDS_PER_TASK = 5_000_000
ROUTES_PER_TASK = 8
BLOCK_BYTES = 2 * SLICE_BYTES
BLOCK_SCHEMA = "route INT, block BIGINT, packed BINARY, rare ARRAY<STRING>"

_TOKEN_IDS_TYPE = pa.list_(pa.int32())


class Lexicon:
    """Word-to-token-ids lookup, most frequent first. Stored compressed and decompressed lazily."""

    def __init__(self, entries: pa.Table):
        sorted_entries = entries.sort_by(
            [("count", "descending"), ("word", "ascending")]
        )
        self._packed = _to_parquet(sorted_entries.select(["word", "ids"]))

    @cached_property
    def ids(self) -> pa.ListArray:
        """The token ids of each word, in lexicon order."""
        return (
            _from_parquet(self._packed, ["ids"])["ids"]
            .combine_chunks()
            .cast(_TOKEN_IDS_TYPE)
        )

    def find(self, words: pa.Array) -> np.ndarray:
        """Return each word's index in the lexicon, or -1 if it is missing."""
        known_words, hashes, indices = self._index
        if not len(known_words):
            return np.full(len(words), -1, np.int32)
        indices = indices.take(np.searchsorted(hashes, _hash_words(words)), mode="clip")
        return np.where(pc.equal(known_words.take(indices), words), indices, -1)

    @cached_property
    def _index(self):
        known_words = _from_parquet(self._packed, ["word"])["word"].combine_chunks()
        chunks = (
            known_words[i : i + 2**16] for i in range(0, len(known_words) + 1, 2**16)
        )
        hashes = np.concatenate([_hash_words(chunk) for chunk in chunks])
        indices = np.argsort(hashes).astype(np.int32)
        return known_words, hashes[indices], indices


def encode(
    docs: DataFrame,
    model: PieceModel,
    text_column: str = "text",
    verify: bool = False,
    max_lexicon_bytes: int = MAX_LEXICON_BYTES,
) -> DataFrame:
    """Replace the text column with its ``token_ids``, overwriting any column of that name.

    Null and empty texts have no tokens. Each row is encoded independently, including duplicates,
    and other columns are preserved. The ids match ``sentencepiece`` for any text or word length.

    ``verify`` adds a ``round_trip`` column indicating whether the ids decode to the original text.
    """
    added_schema = StructType.fromDDL(
        "token_ids ARRAY<INT>" + (", round_trip BOOLEAN" if verify else "")
    )
    spark = docs.sparkSession
    passthrough = docs.drop(text_column, *added_schema.names)
    text = text_or_empty(text_column)
    piece_table = lattice.build_piece_table(spark, model)
    with Scratch(spark) as scratch:
        word_counts = materialise(
            count_words(docs.select(text.alias("text")), model), scratch
        )
        freq_split = _split_by_frequency(word_counts, max_lexicon_bytes)
        common_words = word_counts.filter(F.col("count") >= freq_split.min_count)
        common_words = common_words.repartition(
            _estimate_task_count(spark, freq_split.n_common), "word"
        )
        lexicon = Lexicon(
            lattice.encode_words(common_words, piece_table, model).toArrow()
        )

    # The partition key is independent of row order, so task retries partition rows identically.
    first_route = F.spark_partition_id() * ROUTES_PER_TASK
    partition_key = first_route + F.pmod(F.hash(text), ROUTES_PER_TASK)
    passthrough_columns = [
        passthrough[i].alias(f"other{i}") for i in range(len(passthrough.columns))
    ]
    keyed_docs = docs.select(
        *passthrough_columns, text.alias("text"), partition_key.alias("route")
    )
    # Broadcast once per phase so workers release the lexicon column the other phase decompressed.
    pack_broadcast, unpack_broadcast = (
        spark.sparkContext.broadcast((model, lexicon)) for _ in range(2)
    )
    blocks = map_in_arrow(
        keyed_docs, partial(_pack_blocks, pack_broadcast), BLOCK_SCHEMA
    )
    repartitioned = blocks.repartitionById(
        _estimate_task_count(spark, freq_split.n_rare_uses, freq_split.n_uses), "route"
    )
    schema = StructType([*keyed_docs.schema[: len(passthrough_columns)], *added_schema])
    unpack = partial(_unpack_blocks, unpack_broadcast, verify)
    encoded = map_in_arrow(
        _with_rare_ids(repartitioned, piece_table, model), unpack, schema
    )
    return encoded.toDF(*passthrough.columns, *added_schema.names)


def decode_tokens(token_ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of token ids to text; null input returns null.

    Control pieces are dropped and invalid UTF-8 bytes become U+FFFD. SentencePiece represents
    spaces as U+2581, so that character decodes to a space.
    """

    @arrow_udf("STRING")
    def decode(ids: pa.Array) -> pa.Array:
        slices = slice_by_size(
            pa.record_batch({"ids": ids}), ids.value_lengths(), IDS_PER_SLICE
        )
        texts = [model.texts(batch["ids"]) for batch in slices]
        return pa.chunked_array(texts, pa.string()).combine_chunks()

    return decode(token_ids)


def token_count(text: Column | str, model: PieceModel) -> Column:
    """Count the tokens ``encode`` would produce, at much lower cost and without a shuffle."""

    @arrow_udf("BIGINT")
    def count(texts: pa.Array) -> pa.Array:
        encoder, totals = model.word_encoder(), []
        count_tokens = lru_cache(MAX_BUFFERED_WORDS)(
            lambda word: len(encoder.encode(word))
        )
        for batch in slice_text_batches([pa.record_batch({"text": texts})], "text"):
            words = model.words(batch["text"])
            dict_encoded = pc.dictionary_encode(words.values)
            lengths = np.fromiter(
                map(count_tokens, _to_python_objects(dict_encoded.dictionary)), np.int64
            )
            cum_counts = np.concatenate(
                [[0], lengths[dict_encoded.indices.to_numpy()].cumsum()]
            )
            totals.append(np.diff(cum_counts[words.offsets.to_numpy()]))
        return pa.chunked_array(totals, pa.int64()).combine_chunks()

    return count(text_or_empty(text))


def count_words(texts: DataFrame, model: PieceModel) -> DataFrame:
    """Return the ``count`` of each ``word`` in ``text``, pre-aggregating before the shuffle."""
    partial_counts = map_in_arrow(
        texts, partial(_count_partition_words, model), "word STRING, count BIGINT"
    )
    return (
        partial_counts.repartition("word")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


class _FrequencySplit(NamedTuple):
    """The common-word threshold, number of common words, and rare and total word occurrences."""

    min_count: int
    n_common: int
    n_rare_uses: int
    n_uses: int


def _split_by_frequency(word_counts, max_bytes):
    """Find the lowest power-of-two count threshold that guarantees common words fit ``max_bytes``.

    Words that occur once are never common, since broadcasting them would save no work.
    """
    max_entry_bytes = (
        5 * F.octet_length("word") + 20
    )  # Word, one id per byte, offsets and hash
    buckets = word_counts.groupBy(F.length(F.bin("count")).alias("bits")).agg(
        F.sum(max_entry_bytes).alias("n_bytes"),
        F.count("*").alias("n"),
        F.sum("count").alias("uses"),
    )
    rare_buckets = sorted(buckets.collect())
    n_common = 0
    n_occurrences = sum(row.uses for row in rare_buckets)
    while (
        rare_buckets
        and rare_buckets[-1].bits > 1
        and rare_buckets[-1].n_bytes <= max_bytes
    ):
        bucket = rare_buckets.pop()
        max_bytes = max_bytes - bucket.n_bytes
        n_common = n_common + bucket.n
    min_count = 2 ** rare_buckets[-1].bits if rare_buckets else 1
    return _FrequencySplit(
        min_count, n_common, sum(row.uses for row in rare_buckets), n_occurrences
    )


def _estimate_task_count(spark, n_lattices, n_words=0):
    n_tasks = max(n_lattices / LATTICES_PER_TASK, n_words / WORDS_PER_TASK)
    return max(parallelism(spark), math.ceil(n_tasks))


def _with_rare_ids(blocks, piece_table, model):
    """Return each block's payload and rare-word token ids; a dummy word's row holds the payload."""
    words = blocks.selectExpr(
        "*", "posexplode(array_prepend(rare, ' ')) AS (place, word)"
    )
    payload_sql = "if(place = 0, packed, NULL) AS packed"
    words = words.selectExpr("block", "route", "place", "word", payload_sql)
    by_block = lattice.encode_words(words, piece_table, model).groupBy("route", "block")
    sorted_words = F.sort_array(
        F.collect_list(F.when(F.col("place") > 0, F.struct("place", "ids")))
    )
    aggregated = by_block.agg(
        F.any_value("packed", True).alias("packed"), sorted_words["ids"].alias("ids")
    )
    return aggregated.select("packed", "ids")


def _count_partition_words(model, batches):
    partial_counts = []
    for batch in slice_text_batches(batches, "text"):
        counts = pc.value_counts(model.words(batch["text"]).values)
        partial_counts.append(pa.table(counts.flatten(), names=["word", "count"]))
        if sum(map(len, partial_counts)) > 2 * MAX_BUFFERED_WORDS:
            partial_counts = [_merge_word_counts(partial_counts)]
            if len(partial_counts[0]) > MAX_BUFFERED_WORDS:
                yield from partial_counts.pop().to_batches()
    if partial_counts:
        yield from _merge_word_counts(partial_counts).to_batches()
    partial_counts.clear()
    _release_memory()


def _merge_word_counts(partial_counts):
    by_word = pa.concat_tables(partial_counts).group_by("word", use_threads=False)
    return by_word.aggregate([("count", "sum")]).rename_columns(["word", "count"])


def _pack_blocks(shared, batches):
    """Dictionary-encode texts into ``BLOCK_SCHEMA`` rows.

    Common words use their lexicon index; rare words get negative indices starting at -1.
    """
    model, lexicon = shared.value
    by_route = (
        batch.filter(pc.equal(batch["route"], route))
        for batch in batches
        for route in batch["route"].unique()
    )
    for block_id, batch in enumerate(slice_text_batches(by_route, "text", BLOCK_BYTES)):
        words = model.words(batch["text"])
        dict_encoded = pc.dictionary_encode(words.values)
        indices = lexicon.find(dict_encoded.dictionary)
        rare_words = dict_encoded.dictionary.filter(indices < 0)
        indices[indices < 0] = -1 - np.arange(len(rare_words))
        word_indices = pa.ListArray.from_arrays(
            words.offsets, indices[dict_encoded.indices.to_numpy()]
        )
        payload = pa.table(batch).append_column(
            "text_hash", pa.array(_hash_words(batch["text"]))
        )
        payload = payload.append_column("words", word_indices).drop_columns(
            ["text", "route"]
        )
        packed = _to_parquet(payload, use_byte_stream_split=["words.list.element"])
        rare_column = pa.ListArray.from_arrays([0, len(rare_words)], rare_words)
        columns = [batch["route"][:1], [block_id], [packed], rare_column]
        yield pa.record_batch(columns, names=["route", "block", "packed", "rare"])
        _release_memory()


def _unpack_blocks(shared, verify, batches):
    model, lexicon = shared.value
    for packed, rare_ids in (pair for batch in batches for pair in zip(*batch.columns)):
        (block,) = _from_parquet(packed.as_py()).combine_chunks().to_batches()
        for rows in slice_by_size(block, block["words"].value_lengths(), IDS_PER_SLICE):
            token_ids = _expand_to_token_ids(
                rows["words"], lexicon.ids, rare_ids.values.cast(_TOKEN_IDS_TYPE)
            )
            rows = rows.append_column("token_ids", token_ids)
            if verify:
                hashes_match = (
                    _hash_words(model.texts(token_ids)) == rows["text_hash"].to_numpy()
                )
                rows = rows.append_column("round_trip", pa.array(hashes_match))
            yield rows.drop_columns(["words", "text_hash"])
        _release_memory()


def _expand_to_token_ids(word_indices, common_ids, rare_ids):
    """Expand each list of word indices into a flat list of token ids."""
    indices = word_indices.flatten().to_numpy()
    offsets = word_indices.offsets.to_numpy()
    matched_ids = common_ids.take(indices[indices >= 0])
    positions = (
        np.where(indices < 0, len(matched_ids) - indices, np.cumsum(indices >= 0)) - 1
    )
    ids = pa.concat_arrays([matched_ids, rare_ids]).take(positions)
    return pa.ListArray.from_arrays(ids.offsets.take(offsets - offsets[0]), ids.values)


def _release_memory():
    """Release Arrow's pooled buffers so a reused worker doesn't retain each phase's peak memory."""
    pa.default_memory_pool().release_unused()


def _to_parquet(table, **options):
    sink = pa.BufferOutputStream()
    pq.write_table(table, sink, compression="zstd", use_dictionary=False, **options)
    return sink.getvalue().to_pybytes()


def _from_parquet(parquet_bytes, columns=None):
    return pq.ParquetFile(pa.py_buffer(parquet_bytes)).read(columns, use_threads=False)


def _hash_words(words):
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, _to_python_objects(words.cast(pa.binary()))),
        np.uint64,
    )


def _to_python_objects(strings):
    """Convert an Arrow array to Python objects, several times faster than ``to_pylist``."""
    return strings.to_numpy(zero_copy_only=False)
