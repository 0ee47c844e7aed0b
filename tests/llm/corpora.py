"""Small test corpora. All words, people and addresses are synthetic."""

import random

from pixelmill.session import create_small_dataframe

DOC_SCHEMA = "doc_id BIGINT, text STRING"
SYLLABLES = {
    "north": "sk ald ur thor vik heim und ga stor ja".split(),
    "south": "la mi co rea pe llo ni sa qui do".split(),
    "east": "shi ka zu mo ryo tsu ha ne wa chi".split(),
}


def generate_text(seed, n_words, language="north"):
    rng = random.Random(f"{language}:{seed}")
    words = (
        rng.choices(SYLLABLES[language], k=rng.randint(1, 3)) for _ in range(n_words)
    )
    return " ".join(map("".join, words))


def replace_random_words(text, seed, n_edits):
    """Replace ``n_edits`` randomly chosen words in the text with new ones."""
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"new{seed}x{i}"
    return " ".join(words)


def make_dataframe(spark, rows, schema=DOC_SCHEMA, partitions=3):
    return create_small_dataframe(spark, rows, schema).repartition(partitions)


def make_documents(spark, texts, partitions=3):
    return make_dataframe(spark, enumerate(texts), partitions=partitions)


def collect_by_id(df, key="doc_id"):
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def collect_sorted_tuples(df):
    return sorted(map(tuple, df.collect()), key=repr)
