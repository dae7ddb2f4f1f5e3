"""Helpers for building and checking small test corpora. All texts are synthetic."""

import random

from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "É é ß İ",
    "a\x00b \x1c\x85\u00a0c",
    "😀 漢字\u3000かな",
    "w" * 70_000,
    "ab " * 30_000,
]


def documents(spark, texts, partitions=3):
    """Create a DataFrame of documents, using each text's index as its ``doc_id``."""
    return create_df(spark, DOCUMENT_SCHEMA, *enumerate(texts)).repartition(partitions)


def generate_words(seed, num_words, vocabulary=5_000):
    return [
        f"w{word_id}"
        for word_id in random.Random(seed).choices(range(vocabulary), k=num_words)
    ]


def collect_by_doc_id(df, *columns):
    """Collect the values of ``columns``, sorted by ``doc_id``."""
    sorted_rows = sorted(
        df.select("doc_id", *columns).collect(), key=lambda row: row[0]
    )
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in sorted_rows]


def with_clashing_columns(docs, *names):
    """Add the given columns, columns that collide with operators' internal names, and one that needs quoting."""
    internal_names = [
        "row",
        "checksum",
        "_row",
        "_checksum",
        "key",
        "node",
        "_results",
        "_group",
        "_cut",
        "_found",
        "a.b",
    ]
    return docs.withColumns({name: F.lit("mine") for name in [*internal_names, *names]})


def assert_input_columns_preserved(result, docs, replaced=()):
    passthrough_cols = [
        name for name in docs.columns if name not in ("doc_id", "text", *replaced)
    ]
    assert len(set(result.columns)) == len(result.columns)
    assert {row[name] for row in result.collect() for name in passthrough_cols} == {
        "mine"
    }
