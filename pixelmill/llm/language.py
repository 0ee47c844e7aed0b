"""Compression-based language identification (Benedetto et al., 2002).

Each language is modelled by a zstandard raw-content dictionary of sample passages. A text is
compressed with each dictionary, and the language that gives the smallest output is the prediction.
"""

import re
from collections.abc import Mapping

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pixelmill.llm.frames import text_or_empty
from pixelmill.session import create_small_dataframe
from pixelmill.tasks import arrow_udf

UNDETERMINED = "und"
MIN_MARGIN = 0.02
PASSAGES_PER_LANGUAGE = 1000
PASSAGE_CHARS = 256
MAX_LANGUAGES = 256
OVERSAMPLING_FACTOR = 4
# Try the fast level first, and fall back to the higher one unless a language is clearly best.
COMPRESSION_LEVELS = (4, 9)
CLEAR_MARGIN, CLEAR_LEAD_BYTES = 0.1, 16
# Compress in independent chunks, or a long text would match itself rather than the dictionary.
CHUNK_BYTES = 2048
# zstandard stores barely compressible input raw. This zero prefix makes it compress even one word.
CHUNK_PREFIX = bytes(64)
PREDICTION_SCHEMA = "STRUCT<lang: STRING, margin: DOUBLE, rejected: BOOLEAN>"

_LETTER_OR_NUMERAL = re.compile(r"[^\W\d_]")


def fit_dictionaries(
    docs: DataFrame,
    passages_per_language: int = PASSAGES_PER_LANGUAGE,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "lang",
) -> dict[str, bytes]:
    """Build one dictionary per language from a bounded, deterministic sample of labelled rows.

    Each dictionary has up to ``passages_per_language`` distinct passages of ``PASSAGE_CHARS``, each
    from a random offset in a random document. More than ``MAX_LANGUAGES`` labels raise a
    ``ValueError``. Unlabelled rows and passages without letters are ignored. Languages are ordered
    by descending frequency.
    """
    labelled = docs.filter(
        F.col(label_column).isNotNull() & (F.col(text_column) != "")
    ).select(
        F.col(label_column).alias("lang"),
        text_or_empty(text_column).alias("text"),
        F.xxhash64(id_column, text_column).alias("draw"),
    )
    counts = labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"{label_column} has more than {MAX_LANGUAGES} values")

    # Downsample during the scan to a few thousand rows per language, regardless of its frequency.
    steps = [
        (lang, max(1, n // (OVERSAMPLING_FACTOR * passages_per_language)))
        for lang, n in counts
    ]
    step_lookup = F.broadcast(
        create_small_dataframe(docs.sparkSession, steps, "lang STRING, step BIGINT")
    )
    sample = labelled.join(step_lookup, "lang").filter("pmod(draw, step) = 0")
    start_expr = (
        f"1 + pmod(xxhash64(draw), greatest(1, length(text) - {PASSAGE_CHARS} + 1))"
    )
    passages = sample.selectExpr(
        "lang", f"substr(text, {start_expr}, {PASSAGE_CHARS}) AS passage"
    )
    row_number = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.xxhash64("passage"))
    )
    selected = (
        passages.filter(F.col("passage").rlike(r"\p{L}"))
        .distinct()
        .withColumn("place", row_number)
        .filter(F.col("place") <= passages_per_language)
    )
    contents = selected.groupBy("lang").agg(
        F.concat_ws(" ", F.sort_array(F.collect_list("passage")))
    )
    lang_texts = dict(contents.collect())
    by_frequency = sorted((-n, lang) for lang, n in counts)
    return {
        lang: _normalise_text(lang_texts[lang])
        for _, lang in by_frequency
        if lang in lang_texts
    }


def predict_language(
    text: Column | str,
    dictionaries: Mapping[str, bytes],
    min_margin: float = MIN_MARGIN,
) -> Column:
    """Predict the language of the whole text as a struct of ``lang``, ``margin`` and ``rejected``.

    The margin, in 0..1, is the fraction of bytes saved relative to the second-best language, or to
    using no dictionary if there is only one language. A prediction below ``min_margin`` is rejected
    but still reports the best language. Ties go to the first entry in ``dictionaries``. If the text
    is null or has no letters, or ``dictionaries`` is empty, the result is ``und`` with margin 0,
    and is rejected.
    """
    broadcast_dictionaries = SparkSession.active().sparkContext.broadcast(
        dict(dictionaries)
    )

    @arrow_udf(PREDICTION_SCHEMA)
    def classify(texts: pa.Array) -> pa.Array:
        classifier = _LanguageClassifier(broadcast_dictionaries.value)
        predictions = [classifier.classify(value.as_py()) for value in texts]
        columns = {
            "lang": pa.array(
                [lang or UNDETERMINED for lang, _ in predictions], pa.string()
            ),
            "margin": pa.array([margin for _, margin in predictions], pa.float64()),
            "rejected": pa.array(
                [lang is None or margin < min_margin for lang, margin in predictions],
                pa.bool_(),
            ),
        }
        return pa.StructArray.from_arrays(columns.values(), list(columns))

    return classify(text_or_empty(text))


def identify_languages(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = MIN_MARGIN,
    text_column: str = "text",
) -> DataFrame:
    """Add or replace ``lang_pred``, ``margin`` and ``rejected`` using ``predict_language``."""
    pred = predict_language(text_column, dictionaries, min_margin)
    return docs.withColumns(
        {
            "lang_pred": pred["lang"],
            "margin": pred["margin"],
            "rejected": pred["rejected"],
        }
    )


class _LanguageClassifier:
    """Classifies texts using a prebuilt compressor for each compression level and language."""

    def __init__(self, dictionaries):
        self.languages = list(dictionaries)
        contents = [dictionaries[lang] for lang in self.languages]
        if len(contents) == 1:
            contents.append(b"")
        self.levels = [
            [_make_compressor(content, level) for content in contents]
            for level in COMPRESSION_LEVELS
        ]

    def classify(self, text):
        """Return the best language and margin, or ``(None, 0.0)`` with no languages or letters."""
        if not self.languages or not _has_letter(text):
            return None, 0.0
        data = _normalise_text(text)
        chunks = [
            CHUNK_PREFIX + data[i : i + CHUNK_BYTES]
            for i in range(0, len(data), CHUNK_BYTES)
        ]
        for compressors in self.levels:
            sizes = [compressed_size(chunks) for compressed_size in compressors]
            best_idx = min(range(len(self.languages)), key=sizes.__getitem__)
            best_size = sizes.pop(best_idx)
            second_best_size = min(sizes)
            margin = max(0.0, 1 - best_size / second_best_size)
            if (
                margin >= CLEAR_MARGIN
                and second_best_size - best_size >= CLEAR_LEAD_BYTES
            ):
                break
        return self.languages[best_idx], margin


def _make_compressor(content, level):
    """Return a function that sums the compressed sizes of chunks, excluding per-frame overhead."""
    parameters = zstandard.ZstdCompressionParameters.from_level(
        level,
        source_size=CHUNK_BYTES,
        dict_size=PASSAGES_PER_LANGUAGE * PASSAGE_CHARS,
        write_content_size=False,
        min_match=4,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=parameters
    )
    overhead = len(compressor.compress(CHUNK_PREFIX))
    return lambda chunks: sum(
        max(1, len(compressor.compress(chunk)) - overhead) for chunk in chunks
    )


def _normalise_text(text):
    return f" {text.lower()}".encode()


def _has_letter(text):
    return any(match[0].isalpha() for match in _LETTER_OR_NUMERAL.finditer(text))
