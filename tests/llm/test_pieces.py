import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from pixelmill.llm import pieces, queries
from pixelmill.llm.piece_model import MAX_WORD_BYTES, PieceModel
from tests.llm.corpora import (
    DOC_SCHEMA,
    collect_by_id,
    make_dataframe,
    make_documents,
    generate_text,
    collect_sorted_tuples,
)
from tests.support import read_rows

EDGE_CASE_TEXTS = [
    *(None, "", " ", "  two  spaces   ", " " * 40 + "a", "line\r\n\r\r\tend\n", "\x00"),
    *(
        "<s> <0x41> <unk>",
        "ﬁ Ａ é é",
        "😀𝄞 日本語のテキスト привет",
        "aaaaaaaaa ......... ======",
    ),
    "Internationalisation's unquestionably self.assertEqual(x[0], 12345);\r\n",
]
LONG_WORDS = [
    *(
        "a" * 100_000,
        "да" * 3000,
        " " * 5000,
        "=" * 2001,
        "ation" * 700,
        "日本語𝄞龘" * 300,
    ),
    *("龘" * 400, "的" * 400, generate_text(1, 2000, "south").replace(" ", "")),
]


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


def generate_piece_texts(processor, n_texts):
    """Concatenate random pieces so that BPE merges compete across piece boundaries."""
    rng = random.Random(0)
    return [
        processor.decode(rng.choices(range(259, 9000), k=30)) for _ in range(n_texts)
    ]


def encode_and_collect(spark, texts, model, **options):
    encoded = pieces.encode(make_documents(spark, texts), model, **options)
    rows = collect_by_id(
        encoded.withColumn("text", pieces.decode_tokens("token_ids", model))
    )
    return [(rows[i]["token_ids"], rows[i]["text"]) for i in range(len(rows))]


def test_encode_documents_matches_sentencepiece_and_round_trips(spark, data_dir, model):
    rows = collect_by_id(queries.encode_documents(spark, f"{data_dir}/sf0.001"))
    processor = model.normaliser()
    for doc in read_rows(f"{data_dir}/sf0.001", "documents"):
        ids = processor.encode(doc["text"])
        assert tuple(rows.pop(doc["doc_id"]).values())[1:] == (len(ids), ids, True)
    assert not rows


@pytest.mark.parametrize("max_lexicon_bytes", [0, 3000])
def test_bpe_encoding_matches_sentencepiece_for_any_lexicon_size(
    spark, model, max_lexicon_bytes
):
    processor = model.normaliser()
    texts = EDGE_CASE_TEXTS + generate_piece_texts(processor, 300)
    expected = [(processor.encode(text or ""), text or "") for text in texts]
    assert (
        encode_and_collect(spark, texts, model, max_lexicon_bytes=max_lexicon_bytes)
        == expected
    )


def test_unigram_encoding_matches_sentencepiece(spark, model):
    # Reuse the vocabulary with synthetic scores that are exactly representable in float32.
    proto = ModelProto.FromString(model.content)
    rng = random.Random(1)
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece in proto.pieces:
        piece.score = -rng.randrange(2**13, 2**16) / 2**13
    processor = SentencePieceProcessor(model_proto=proto.SerializeToString())
    texts = [EDGE_CASE_TEXTS[-1], "𝄞 Ａ", *generate_piece_texts(processor, 100)]
    actual = encode_and_collect(spark, texts, PieceModel(proto.SerializeToString()))
    # Compare sorted IDs because permutations of the same pieces tie, e.g. "aa a" and "a aa".
    assert [(sorted(ids), text) for ids, text in actual] == [
        (sorted(processor.encode(t)), t) for t in texts
    ]


def test_long_texts_and_words_match_sentencepiece_and_round_trip(spark, model):
    texts = [generate_text(0, 400_000), *LONG_WORDS]
    processor = model.normaliser()
    assert encode_and_collect(spark, texts, model) == [
        (processor.encode(text), text) for text in texts
    ]


def test_word_byte_length_is_bounded(model):
    words = model.words(pa.array(LONG_WORDS)).values.to_pylist()
    assert (
        max(len(word.encode()) for word in words) <= MAX_WORD_BYTES + 4 * model.longest
    )


def test_token_counts_match_sentencepiece(spark, model):
    processor = model.normaliser()
    texts = EDGE_CASE_TEXTS + LONG_WORDS + generate_piece_texts(processor, 50)
    counts = make_documents(spark, texts).select(
        "doc_id", pieces.token_count("text", model)
    )
    assert dict(collect_sorted_tuples(counts)) == {
        i: len(processor.encode(t or "")) for i, t in enumerate(texts)
    }


def test_encode_handles_duplicate_rows_conflicting_columns_and_empty_input(
    spark, model
):
    docs = make_dataframe(
        spark,
        [(None, "the", "x", 1, 2)] * 2,
        f"{DOC_SCHEMA}, rare STRING, key INT, token_ids INT",
    )
    encoded = pieces.encode(docs, model, max_lexicon_bytes=0)
    assert encoded.columns == ["doc_id", "rare", "key", "token_ids"]
    assert (
        collect_sorted_tuples(encoded)
        == [(None, "x", 1, model.normaliser().encode("the"))] * 2
    )
    assert encode_and_collect(spark, [], model) == []


def test_decode_handles_null_special_and_invalid_ids(spark, model):
    word_id = model.normaliser().encode("the")[0]
    invalid_byte_id = model.byte_ids[0xFF]
    id_lists = [
        None,
        [],
        [1, word_id, word_id, 2],
        [word_id, invalid_byte_id],
        [word_id, None, -1, 10**6],
    ]
    df = make_dataframe(spark, enumerate(id_lists), "at INT, ids ARRAY<INT>")
    texts = [
        text
        for _, text in collect_sorted_tuples(
            df.select("at", pieces.decode_tokens("ids", model))
        )
    ]
    assert texts == [None, "", "the the", "the�", "the" + " ⁇ " * 3]
