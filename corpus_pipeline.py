"""Turn raw documents into token batches: filter by language, deduplicate, redact PII and pack.

Every stage is a function of ``(spark, docs, sf_dir)``. All but the last return document rows.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelmill.llm import dedup, jaccard, language, pii
from pixelmill.llm.queries import pack_texts, read_corpus
from pixelmill.sources.folders import new_shared_path
from pixelmill.sources.tables import write_and_reload


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit language dictionaries on labelled documents and drop rows with no confident match.

    Texts that are null or contain no letters are also dropped. Remaining rows are unchanged.
    """
    prediction = language.predict_language("text", language.fit_dictionaries(docs))
    return docs.filter(~prediction["rejected"])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace and keeping one row with the smallest id."""
    return dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (word 5-gram Jaccard similarity >= 0.8)."""
    return jaccard.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace plain and obfuscated PII with tags and recompute ``n_chars``, keeping all rows."""
    redacted_df = docs.withColumn("text", pii.redact_pii("text"))
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document tokens into batches; a document with no tokens keeps a row with no batch."""
    return pack_texts(docs)


STAGES = [
    ("language_id", keep_identified),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("pii", mask_personal_data),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply ``STAGES`` to the documents in ``sf_dir`` and return the last stage's table.

    Each stage is written under its name in ``output_dir``, by default a new shared folder, and
    read back for the next. An empty table passes through all stages as an empty table.
    """
    docs = read_corpus(spark, sf_dir)
    output_dir = output_dir or new_shared_path(spark, "pipeline")
    for name, stage in STAGES:
        docs = write_and_reload(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line or ``spark-submit``."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder that gets one table per stage")
    args = parser.parse_args()
    run(
        SparkSession.builder.appName("corpus-pipeline").getOrCreate(),
        args.tables,
        args.output,
    )


if __name__ == "__main__":
    main()
