"""Tests for substring deduplication against brute-force n-gram counting."""

import re
from collections import Counter

import numpy as np
import pytest

from rowmend.llm import repeats
from rowmend.llm.substring_dedup import (
    DIFFERENCE_COVERS,
    remove_repeated_passages,
    with_repeated_passages,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    collect_by_doc_id,
    documents,
    generate_words,
    with_clashing_columns,
)
from tests.support import create_df, collect_sorted_rows


def tokenize(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def remove_duplicate_passages(texts, window):
    tokenized = [tokenize(text) for text in texts]
    ngrams_per_doc = [
        [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for words in tokenized
    ]
    counts = Counter(ngram for ngrams in ngrams_per_doc for ngram in ngrams)
    for words, ngrams in zip(tokenized, ngrams_per_doc):
        removed = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        yield len(words), len(removed), [
            word for pos, word in enumerate(words) if pos not in removed
        ]


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_covers_generate_all_residues(period):
    cover = DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("window", [1, 12, 35, 70])
def test_detects_duplicates_at_any_offset_unless_shorter_than_window(
    spark, monkeypatch, window
):
    texts = [*EDGE_CASE_TEXTS, " ".join(generate_words(0, 400, vocabulary=2))]
    for offset in range(60):
        for length in (window - 1, window, window + 7):
            passage = generate_words(f"{offset} {length}", length)
            for prefix_len, suffix_len in ((offset, 0), (offset * offset % 23, 5)):
                texts.append(
                    " ".join(
                        [
                            *generate_words(len(texts), prefix_len),
                            *passage,
                            *generate_words(f"end {len(texts)}", suffix_len),
                        ]
                    )
                )
    monkeypatch.setattr(repeats, "BUCKET_MARKS", 2_000)
    actual = collect_by_doc_id(
        with_repeated_passages(documents(spark, texts), window),
        "n_words",
        "n_removed",
        "kept_text",
    )
    assert [(*counts, tokenize(kept_text)) for *counts, kept_text in actual] == list(
        remove_duplicate_passages(texts, window)
    )


def test_kept_text_preserves_whitespace_and_spans_use_character_offsets(spark):
    texts = [" é😀\ta  b\nc\n\nend ", "a b c", "A b c\n", None]
    assert collect_by_doc_id(
        with_repeated_passages(documents(spark, texts), 3), "kept_text", "removed_spans"
    ) == [
        (" é😀\tend ", [(4, 10)]),
        ("", [(0, 5)]),
        ("A b c\n", []),
        (None, []),
    ]


def test_rows_with_duplicate_or_null_ids_are_separate_documents(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (1, "d e f"),
        (None, "g h i x"),
        (None, "j k l"),
        (2, "y g h i"),
    ]
    rows += [(3, ""), (4, None)]
    docs = with_clashing_columns(
        create_df(spark, DOCUMENT_SCHEMA, *rows), "kept_text", "n_words", "anchors"
    )
    result = remove_repeated_passages(docs, 3)
    assert result.columns == docs.columns
    expected = [
        (1, "d e f"),
        (2, "y "),
        (3, ""),
        (4, None),
        (None, "j k l"),
        (None, "x"),
    ]
    assert collect_sorted_rows(result.select("doc_id", "text")) == expected
    assert_input_columns_preserved(result, docs)


def test_empty_input(spark):
    assert with_repeated_passages(create_df(spark, DOCUMENT_SCHEMA)).isEmpty()


def test_hot_fingerprint_does_not_cause_bucket_skew():
    size = 10_000
    fingerprints = {
        name: np.full(size, 7, dtype)
        for name, dtype in [("route", np.uint64), ("fingerprint", np.uint32)]
    }
    fingerprints |= {
        "row": np.arange(size),
        "checksum": np.zeros(size, np.int32),
        "place": np.zeros(size, np.int32),
    }
    bucketed = repeats._assign_buckets(fingerprints, 20, list(repeats.ROW_KEY))
    assert bucketed["is_settled"].sum() == size
    assert np.bincount(bucketed["bucket"]).max() < 1.2 * size / 20
