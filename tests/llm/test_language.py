import zlib

import pytest

from pixelmill.llm import language, queries
from tests.llm.corpora import (
    DOC_SCHEMA,
    SYLLABLES,
    collect_by_id,
    make_dataframe,
    make_documents,
    generate_text,
    collect_sorted_tuples,
)
from tests.support import read_rows

LABELLED_SCHEMA = f"{DOC_SCHEMA}, lang STRING"
TRAINING_ROWS = [
    (i, generate_text(i, 80, lang), lang) for i, lang in enumerate(list(SYLLABLES) * 40)
]


@pytest.fixture(scope="module")
def dictionaries(spark):
    invalid_rows = [
        (900, None, "north"),
        (901, "123 !", "digits"),
        (None, generate_text(1, 50), None),
    ]
    return language.fit_dictionaries(
        make_dataframe(spark, TRAINING_ROWS + invalid_rows, LABELLED_SCHEMA)
    )


def predict_languages(spark, texts, dictionaries):
    rows = collect_by_id(
        language.identify_languages(make_documents(spark, texts), dictionaries)
    )
    return [(rows[i]["lang_pred"], rows[i]["rejected"]) for i in range(len(texts))]


def test_identifies_languages_of_held_out_documents(spark, data_dir):
    rows = collect_by_id(queries.identify_languages(spark, f"{data_dir}/sf0.01"))
    docs = read_rows(f"{data_dir}/sf0.01", "documents")
    held_out = [doc for doc in docs if zlib.crc32(str(doc["doc_id"]).encode()) % 3 == 1]
    assert {doc_id for doc_id, row in rows.items() if row["held_out"]} == {
        doc["doc_id"] for doc in held_out
    }
    n_correct = sum(rows[doc["doc_id"]]["lang_pred"] == doc["lang"] for doc in held_out)
    assert n_correct / len(held_out) > 0.97
    assert len(rows) == len(docs) and all(
        0 <= row["score"] <= 1 for row in rows.values()
    )
    assert sum(row["rejected"] for row in rows.values()) < 0.02 * len(docs)


def test_prediction_uses_full_text_and_texts_without_letters_are_undetermined(
    spark, dictionaries
):
    mixed_text = (
        generate_text("a", 2000, "east") + " " + generate_text("b", 100_000, "south")
    )
    texts = [generate_text("c", 12, "east"), mixed_text, None, "", "12 ½ ² …"]
    expected = [("east", False), ("south", False), *[("und", True)] * 3]
    assert predict_languages(spark, texts, dictionaries) == expected


def test_unknown_languages_and_ties_are_rejected(spark, dictionaries):
    identical_dictionaries = {"b": dictionaries["east"], "a": dictionaries["east"]}
    assert predict_languages(
        spark, [generate_text("d", 50, "east")], identical_dictionaries
    ) == [("b", True)]
    unknown_language_text = generate_text("e", 200).translate(
        {code: code + 0x3CF for code in range(97, 123)}
    )
    assert predict_languages(spark, [unknown_language_text], dictionaries)[0][1]


def test_handles_single_language_no_languages_and_empty_input(spark, dictionaries):
    texts = [generate_text("f", 50, "east")]
    assert predict_languages(spark, texts, {"east": dictionaries["east"]}) == [
        ("east", False)
    ]
    empty_dictionaries = language.fit_dictionaries(
        make_dataframe(spark, [], LABELLED_SCHEMA)
    )
    assert predict_languages(spark, texts, empty_dictionaries) == [("und", True)]
    assert predict_languages(spark, [], dictionaries) == []


def test_training_sample_is_bounded_and_independent_of_partitioning(
    spark, dictionaries
):
    assert sorted(dictionaries) == sorted(SYLLABLES)
    single_partition, multi_partition = (
        language.fit_dictionaries(
            make_dataframe(spark, TRAINING_ROWS, LABELLED_SCHEMA, n),
            passages_per_language=4,
        )
        for n in (1, 7)
    )
    assert single_partition == multi_partition
    assert all(
        0 < len(dictionary) <= 4 * (language.PASSAGE_CHARS + 1)
        for dictionary in single_partition.values()
    )


def test_preserves_duplicate_rows_and_overwrites_conflicting_columns(
    spark, dictionaries
):
    docs = make_dataframe(
        spark,
        [(None, generate_text("g", 30), "old")] * 2,
        f"{DOC_SCHEMA}, lang_pred STRING",
    )
    predictions = language.identify_languages(docs, dictionaries)
    assert (
        collect_sorted_tuples(predictions.select("doc_id", "lang_pred"))
        == [(None, "north")] * 2
    )
