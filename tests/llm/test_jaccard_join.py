"""Tests for the parity-sketch Jaccard join against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowmend.llm import jaccard_join
from rowmend.llm.arrays import sizes_to_offsets
from rowmend.llm.components import connected_components
from rowmend.llm.jaccard_join import drop_near_duplicates, with_near_duplicate_groups
from rowmend.llm.parity_sketch import ShingleSets, JaccardThreshold
from rowmend.llm.scratch import ScratchSpace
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


def brute_force_jaccard_groups(texts, shingle_words, percent):
    sets = []
    for text in texts:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(words) - shingle_words + 1, bool(words)))
        sets.append({tuple(words[start : start + shingle_words]) for start in starts})
    groups = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        overlap = len(sets[i] & sets[j])
        if overlap and 100 * overlap >= percent * (
            len(sets[i]) + len(sets[j]) - overlap
        ):
            low, high = sorted((groups[i], groups[j]))
            groups = [low if group == high else group for group in groups]
    return list(zip(map(len, sets), groups))


def generate_near_duplicates(seed):
    """Generate texts of varying length and chains of edited variants, many near the similarity threshold."""
    rng, texts = random.Random(seed), []
    for size in [*range(1, 14), 20, 33, 50, 80, 130, 400]:
        variants = [generate_words(size, size)]
        for _ in range(12):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(0, 1 + size // 60)):
                pos = rng.choice([len(words), rng.randrange(len(words) + 1)])
                words[pos : pos + rng.randint(0, 1)] = generate_words(
                    rng.random(), rng.randint(0, 2)
                )
            variants.append(words)
        texts += [" ".join(words) for words in variants]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("shingle_words", "percent"), [(3, 90), (5, 80), (1, 100)])
def test_groups_match_brute_force(spark, shingle_words, percent):
    texts = [
        *generate_near_duplicates(percent),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One  two\nTHREE",
        "one two three",
        "é",
        "É",
    ]
    result = with_near_duplicate_groups(documents(spark, texts), shingle_words, percent)
    assert collect_by_doc_id(
        result, "n_shingles", "component_id"
    ) == brute_force_jaccard_groups(texts, shingle_words, percent)


def test_groups_match_brute_force_when_dense_cluster_spans_many_tiles(
    spark, monkeypatch
):
    rng = random.Random(1)
    template = generate_words(1, 100)
    texts = []
    for _ in range(300):
        changed_positions = set(rng.sample(range(24), rng.randint(1, 9)))
        texts.append(
            " ".join(
                f"other{pos}" if pos in changed_positions else word
                for pos, word in enumerate(template)
            )
        )
    monkeypatch.setattr(jaccard_join, "TILE_WEIGHT", 6_000)
    monkeypatch.setattr("rowmend.llm.scratch.MAX_BROADCAST_ROWS", 0)
    expected = brute_force_jaccard_groups(texts, 1, 94)
    assert 20 < len({group for _, group in expected}) < 250
    assert (
        collect_by_doc_id(
            with_near_duplicate_groups(documents(spark, texts), 1, 94),
            "n_shingles",
            "component_id",
        )
        == expected
    )


def test_variants_similar_only_to_original_skip_cross_tile_comparison(
    spark, monkeypatch
):
    original = [f"w{pos}" for pos in range(200)]
    variants = [
        [*original[:pos], f"new{pos}", *original[pos + 1 :]] for pos in range(200)
    ]
    build_tiles = jaccard_join._tiles_of_strays
    cross_tile_counts = []

    def build_tiles_spy(members):
        cross_tile_counts.append(build_tiles(members).count())
        return build_tiles(members)

    monkeypatch.setattr(jaccard_join, "TILE_WEIGHT", 6_000)
    monkeypatch.setattr(jaccard_join, "_tiles_of_strays", build_tiles_spy)
    result = with_near_duplicate_groups(
        documents(spark, map(" ".join, [*variants, original])), 1, 99
    )
    assert (set(collect_by_doc_id(result, "component_id")), cross_tile_counts) == (
        {0},
        [0],
    )


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    rows = [
        (2, "a b"),
        (2, "a b"),
        (3, "A  b"),
        (2, "c"),
        (None, "c"),
        (None, "d"),
        (None, "d"),
    ]
    rows += [(5, ""), (6, ""), (7, None)]
    docs = with_clashing_columns(
        create_df(spark, DOCUMENT_SCHEMA, *rows), "component_id", "shingles"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "text")) == [
        (2, "a b"),
        (2, "c"),
        (5, ""),
        (6, ""),
        (7, None),
        (None, "d"),
    ]
    assert_input_columns_preserved(deduplicated_df, docs)


def test_empty_input(spark):
    assert with_near_duplicate_groups(create_df(spark, DOCUMENT_SCHEMA)).isEmpty()


@settings(deadline=None, max_examples=300)
@given(
    st.integers(70, 100),
    st.integers(1, 600),
    st.floats(0, 1),
    st.integers(20, 64),
    st.integers(0, 99),
)
def test_sets_at_threshold_share_enough_blocks(
    percent, overlap, left_fraction, hash_bits, seed
):
    """Vary the hash width to cover sparse sketches: narrow hashes all fall into the first block."""
    n_different = overlap * (100 - percent) // percent
    hashes = np.random.default_rng(seed).choice(
        2 ** (hash_bits - 1) - 1, overlap + n_different, replace=False
    )
    hashes = hashes.astype(np.uint64) * np.uint64(2)
    n_left_only = int(n_different * left_fraction)
    pair = [np.sort(hashes[: n_left_only + overlap]), np.sort(hashes[n_left_only:])]
    sets = ShingleSets(
        np.concatenate(pair), sizes_to_offsets([len(shingles) for shingles in pair])
    )
    threshold = JaccardThreshold(percent)
    blocks = threshold.blocks(sets)
    keys = [set(blocks["key"][blocks["owner"] == set_index]) for set_index in (0, 1)]
    band = min(
        blocks["band"][blocks["owner"] == set_index].max() for set_index in (0, 1)
    )
    for set_index in (0, 1):
        mask = (blocks["owner"] == set_index) & (blocks["band"] == band)
        n_shared_blocks = len(set(blocks["key"][mask]) & keys[1 - set_index])
        assert n_shared_blocks >= blocks["in_common"][mask][0]
        assert np.count_nonzero(mask) - n_shared_blocks <= blocks["slack"][mask][0]
    assert list(threshold.spanning_links(sets, np.array([4, 9]))) == [(9, 4)]


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(200), 200)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [
        (999, leaf) for leaf in range(500, 600)
    ]
    with ScratchSpace() as scratch:
        actual = dict(
            connected_components(
                create_df(spark, "node long, parent long", *edges), scratch
            ).collect()
        )
    assert actual == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(501, 600), 999], 500
    )
