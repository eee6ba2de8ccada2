"""Helpers for building small test corpora. All words, keys and chat turns are synthetic."""

import random

from pyspark.sql import functions as F

from cabstand.operators.columns import create_small_df

SYLLABLES = "ba be di do fa ge hu ka li lo mi mu na ne po ra ri sa ta tu vé zü".split()
DOCUMENT_SCHEMA = "doc_id long, text string"

# Output and intermediate column names used by the operators, plus some names that need quoting.
CLASHING_COLUMNS = (
    "kept",
    "id",
    "node",
    "key",
    "count",
    "text_key",
    "_salt",
    "_own0",
    "a.b",
    "x y",
)


def generate_words(count, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def sentences(count, seed, length=9):
    words = generate_words(count * length, seed)
    return [" ".join(words[i::count]).capitalize() + "." for i in range(count)]


def generate_text(n_sentences, seed):
    return " ".join(sentences(n_sentences, seed))


def replace_random_words(text, n_words, seed):
    """Return the text with ``n_words`` randomly chosen words replaced."""
    tokens = text.split()
    positions = random.Random(seed).sample(range(len(tokens)), n_words)
    for position, word in zip(positions, generate_words(n_words, f"edit {seed}")):
        tokens[position] = word
    return " ".join(tokens)


def make_df(spark, rows, schema=DOCUMENT_SCHEMA, partitions=3):
    return create_small_df(spark, rows, schema).coalesce(partitions)


def make_documents_df(spark, texts, partitions=3):
    return make_df(spark, enumerate(texts), partitions=partitions)


def with_clashing_columns(df):
    return df.select("*", *(F.lit("mine").alias(name) for name in CLASHING_COLUMNS))


def assert_clashing_columns_preserved(df, overwritten_cols=()):
    """Assert that each column added by :func:`with_clashing_columns` appears once, unchanged."""
    assert len(set(df.columns)) == len(df.columns)
    rows = df.collect()
    assert rows and all(
        row[name] == "mine"
        for row in rows
        for name in {*CLASHING_COLUMNS} - {*overwritten_cols}
    )


def collect_ordered_column(df, column, order_by="doc_id"):
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[order_by])]
