"""Tests for the vectorised text helpers against pure Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rowmend.llm.arrays import rolling_hashes
from rowmend.llm.batches import BatchCache, iter_slices
from rowmend.llm.words import Words

TEXTS = st.lists(st.none() | st.text("ab\x00é😀 \n\x0b\x1c", max_size=80), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_words_hashes_and_spans_match_regex_tokenizer(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    matches_per_text = [
        list(re.finditer(r"[^\x20\x09-\x0D]+", text or "")) for text in texts
    ]
    expected_words = [match[0] for matches in matches_per_text for match in matches]
    assert words.strings().to_pylist() == expected_words
    assert (
        len(set(zip(expected_words, words.hashes())))
        == len(set(expected_words))
        == len(set(words.hashes()))
    )
    expected_spans = [
        [{"start": matches[0].start(), "end": matches[-1].end()}] if matches else []
        for matches in matches_per_text
    ]
    assert words.spans(np.ones(len(words), bool)).to_pylist() == expected_spans


def test_long_words_that_differ_in_one_byte_have_different_hashes():
    texts = [
        "a" * offset + "b" + "a" * (size - offset)
        for size in (7, 8, 47, 48, 200)
        for offset in range(size + 1)
    ]
    assert len(set(Words(pa.array(texts)).hashes())) == len(texts)


@settings(deadline=None)
@given(st.lists(st.integers(0, 1), max_size=60), st.integers(1, 12))
def test_rolling_hashes_match_only_for_equal_windows(values, window_size):
    windows = [
        tuple(values[start : start + window_size])
        for start in range(len(values) - window_size + 1)
    ]
    hashes = rolling_hashes(np.array(values, np.uint64), window_size)
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


def test_iter_slices_splits_by_size_without_gaps_or_overlap():
    values = pa.array(["a" * 4, None, "b" * 25, "c" * 4, "d" * 4, ""])
    assert [
        (batch_slice.start, batch_slice.stop) for batch_slice in iter_slices(values, 10)
    ] == [(0, 3), (3, 5), (5, 6)]


def test_batch_cache_reuses_results_until_full():
    cache_misses = []
    cache = BatchCache(
        lambda words: cache_misses.extend(words) or [word.upper() for word in words],
        capacity=3,
    )
    assert [cache(words) for words in (["ab"], ["ab", "cd"], ["ab"])] == [
        ["AB"],
        ["AB", "CD"],
        ["AB"],
    ]
    assert cache_misses == ["ab", "cd", "ab"]
