"""Predefined corpus queries, each taking a Spark session and a directory of tables."""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelmill.llm import (
    dedup,
    html_text,
    jaccard,
    language,
    packing,
    pieces,
    pii,
    search,
    sharding,
    warc,
)
from pixelmill.llm.piece_model import PieceModel
from pixelmill.sources.folders import new_shared_path
from pixelmill.sources.tables import table_path

N_NEIGHBOURS = 5
QUERY_STRIDE = 50


def read_corpus(
    spark: SparkSession, tables_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table: ``documents``, ``pages`` or ``embeddings``."""
    return spark.read.parquet(table_path(tables_dir, name))


def statement(name: str) -> str:
    """Load a query's independent DuckDB reference SQL, which only a few queries have."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write documents to shards of at most 64 MiB of text and return their shard assignments."""
    sharded = sharding.write_shards(
        read_corpus(spark, tables_dir), new_shared_path(spark, "shards")
    )
    return sharded.selectExpr(
        "doc_id",
        "shard",
        "length(shard) - 1 AS depth",
        "nvl(octet_length(text), 0L) AS n_bytes",
    )


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language, training on the two thirds that are not ``held_out``.

    ``score`` is the margin over the second-best language; ``rejected`` flags too small a margin.
    """
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_corpus(spark, tables_dir).withColumn("held_out", is_held_out)
    dictionaries = language.fit_dictionaries(docs.filter("NOT held_out"))
    return language.identify_languages(docs, dictionaries).selectExpr(
        "doc_id", "held_out", "lang_pred", "margin AS score", "rejected"
    )


def extract_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract each page's main text, removing navigation, ads, comments and markup."""
    pages = read_corpus(spark, tables_dir, "pages")
    extracted = html_text.extract_main_text(pages, html_text.fit_default_tree(spark))
    return extracted.select("page_id", "url", "text", "n_chars")


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return all PII spans per document, with counts and a digest of the unobfuscated ones."""
    with_spans = pii.detect_pii(read_corpus(spark, tables_dir).select("doc_id", "text"))
    with_spans = with_spans.withColumn(
        "plain", F.filter("spans", lambda span: ~span["disguised"])
    )
    count_exprs = (
        f"bigint(size(filter(plain, s -> s.kind = '{kind}'))) AS n_{kind}"
        for kind in pii.PII_KINDS
    )
    return with_spans.select(
        "doc_id",
        *map(F.expr, count_exprs),
        F.sha2(_format_spans("plain"), 256).alias("base_sha256"),
        _format_spans("spans").alias("spans"),
        (F.size("spans") - F.size("plain")).cast("long").alias("n_disguised"),
    )


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC files, then read them back and return each record's metadata."""
    archive_dir = new_shared_path(spark, "warc")
    index = warc.write_archives(read_corpus(spark, tables_dir, "pages"), archive_dir)
    return warc.read_records(index, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and flag whether they decode back to its text."""
    docs = read_corpus(spark, tables_dir).select("doc_id", "text")
    encoded = pieces.encode(docs, PieceModel.load(), verify=True)
    return encoded.selectExpr(
        "doc_id", "size(token_ids) AS n_tokens", "token_ids", "round_trip"
    )


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's cluster and link count at word 5-gram Jaccard similarity >= 0.8."""
    clusters = jaccard.cluster_near_duplicates(read_corpus(spark, tables_dir))
    return clusters.select("doc_id", "class_id", "class_size", "n_links", "kept")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th vector by quantised integer inner product."""
    vectors = search.quantise(read_corpus(spark, tables_dir, "embeddings"))
    index = search.build_pivot_index(vectors, search.choose_pivots(vectors))
    return search.top_k(
        index.filter(F.col("vec_id") % QUERY_STRIDE == 0), index, N_NEIGHBOURS
    )


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split documents into SentencePiece token sequences and assign each a batch and slot."""
    return pack_texts(read_corpus(spark, tables_dir))


def pack_texts(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Count the tokens in each ``text`` and batch the documents with ``packing.pack_sequences``."""
    n_tokens = pieces.token_count("text", PieceModel.load(model_path))
    return packing.pack_sequences(docs.select("doc_id", n_tokens.alias("n_tokens")))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map each document to the one retained by exact deduplication, ignoring whitespace."""
    return dedup.mark_exact_duplicates(read_corpus(spark, tables_dir)).selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def _format_spans(spans_column: str) -> Column:
    formatted = F.transform(
        spans_column, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(formatted, ",")
