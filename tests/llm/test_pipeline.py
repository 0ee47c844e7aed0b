import corpus_pipeline
from pixelmill.llm.piece_model import PieceModel
from tests.llm.corpora import (
    SYLLABLES,
    collect_by_id,
    replace_random_words,
    make_dataframe,
    generate_text,
)

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, kept STRING"


def run(spark, tmp_path, texts):
    rows = [
        (i, text, lang, None, len(text or ""), "clash")
        for i, (text, lang) in enumerate(texts)
    ]
    make_dataframe(spark, rows + rows[:1], DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    return corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/stages")


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    valid_docs = [
        (generate_text(i, 200, lang), lang)
        for i, lang in enumerate(list(SYLLABLES) * 20)
    ]
    # The email and IP addresses are synthetic.
    pii_text = generate_text("p", 100) + " jo [at] example [dot] com or 192.0.2.1"
    valid_docs += [(pii_text, None), (generate_text("long", 30_000), "north")]
    invalid_docs = [(None, "north"), ("", None), ("12 34", "east")]
    duplicates = [
        (valid_docs[1][0].replace(" ", "\n "), "south"),
        (replace_random_words(valid_docs[2][0], 0, 2), "east"),
    ]
    packed = run(spark, tmp_path, valid_docs + invalid_docs + duplicates).collect()

    stage_names = [name for name, _ in corpus_pipeline.STAGES[:-1]]
    first_stage, *later_stages = (
        spark.read.parquet(f"{tmp_path}/stages/{name}") for name in stage_names
    )
    assert first_stage.filter("doc_id = 0").count() == 2
    stages = [collect_by_id(stage) for stage in (first_stage.distinct(), *later_stages)]
    assert [sorted(stage.keys() ^ range(len(valid_docs))) for stage in stages] == [
        [65, 66],
        [66],
        [],
        [],
    ]
    redacted = stages[-1]
    assert redacted[60]["text"] == generate_text("p", 100) + " [EMAIL] or [IP]"
    assert redacted[60]["n_chars"] == len(redacted[60]["text"])
    assert all(
        redacted[i] == stages[0][i] and redacted[i]["kept"] == "clash"
        for i in range(60)
    )
    processor = PieceModel.load().normaliser()
    for doc_id, doc in redacted.items():
        n_tokens = sum(row.n_tokens for row in packed if row.doc_id == doc_id)
        assert n_tokens == len(processor.encode(doc["text"]))


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert run(spark, tmp_path, []).collect() == []
